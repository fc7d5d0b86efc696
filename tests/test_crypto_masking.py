"""Unpadded AES-ECB against published FIPS-197 vectors, key forms, masking and zero padding."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dropline.functions.crypto import (aes_ecb_decrypt, aes_ecb_encrypt, hex_key, rewrap_key, sha256_key, text_key,
                                       to_hex_lower)
from dropline.functions.masking import mask_pattern, zero_pad

PLAIN = "00112233445566778899aabbccddeeff"
# FIPS-197 appendix C example vectors (AES-128 and AES-256).
VECTORS = [("000102030405060708090a0b0c0d0e0f", "69c4e0d86a7b0430d8cdb78070b4c55a"),
           ("000102030405060708090a0b0c0d0e0f101112131415161718191a1b1c1d1e1f", "8ea2b7ca516745bfeafc49904b496089")]


@pytest.mark.parametrize("key,cipher", VECTORS)
def test_fips197_vectors_and_round_trip(spark, key, cipher):
    df = spark.createDataFrame([(PLAIN, key)], "p string, k string")
    enc = aes_ecb_encrypt(F.unhex("p"), hex_key(F.col("k")))
    row = df.select(to_hex_lower(enc).alias("c"), to_hex_lower(aes_ecb_decrypt(enc, hex_key(F.col("k")))).alias("b")).first()
    assert row.c == cipher
    assert row.b == PLAIN


def test_two_block_input_and_key_forms(spark):
    df = spark.createDataFrame([("438C57D7D3F015122A63DC530B17D0AB", "243306338a2880340cfc42094bda442a", "2024-03-28")],
                               "w string, k string, d string")
    plain = F.encode("w", "US-ASCII")
    for key in (hex_key(F.col("k")), text_key(F.col("k")), sha256_key(F.col("d"))):
        enc = aes_ecb_encrypt(plain, key)
        row = df.select(F.length(enc).alias("n"), (aes_ecb_decrypt(enc, key) == plain).alias("ok")).first()
        assert row.n == 32 and row.ok


def test_sha256_key_is_digest_of_text(spark):
    df = spark.createDataFrame([("2024-03-28",)], "d string")
    assert df.select(F.hex(sha256_key(F.col("d")))).first()[0].lower() == hashlib.sha256(b"2024-03-28").hexdigest()


def test_rewrap_key_is_64_hex_digits(spark):
    df = spark.createDataFrame([("243306338a2880340cfc42094bda442a", "2024-03-28")], "k string, d string")
    out = df.select(rewrap_key(F.col("k"), F.col("d")).alias("e")).first().e
    assert len(out) == 64 and out == out.lower()


def test_input_not_multiple_of_16_fails(spark):
    df = spark.createDataFrame([("abc", "000102030405060708090a0b0c0d0e0f")], "p string, k string")
    with pytest.raises(Exception):
        df.select(aes_ecb_encrypt(F.encode("p", "UTF-8"), hex_key(F.col("k")))).collect()


def brute_force_mask(value: str, pattern: str, mask: str = "*") -> str:
    out, i = [], 0
    for ch in pattern:
        if i >= len(value):
            break
        if ch == "%":
            out.append(value[i])
            i += 1
        elif ch == mask:
            out.append(mask)
            i += 1
        else:
            out.append(ch)
    return "".join(out)


@pytest.mark.parametrize("value", ["4881622478079872", "4881", "48816224780798721234", "4881 6224 7807", ""])
@pytest.mark.parametrize("pattern", ["%%%%%%******%%%%", "%%%%-****-****-%%%%", "****%%"])
def test_mask_pattern_matches_brute_force(spark, value, pattern):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(mask_pattern(F.col("v"), pattern).alias("m")).first().m == brute_force_mask(value, pattern)


@pytest.mark.parametrize("value,expected", [("D113098", "00000D113098"), ("D 11", "00000000D011"),
                                            ("ABCDEFGHIJKLMN", "ABCDEFGHIJKLMN"), ("123456789012", "123456789012")])
def test_zero_pad_never_truncates(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(zero_pad(F.col("v"), 12).alias("p")).first().p == expected
