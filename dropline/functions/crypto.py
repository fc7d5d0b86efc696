"""Column encryption: unpadded AES-ECB over native ``aes_encrypt``/``aes_decrypt``.

Spark offers ECB only with PKCS padding. For input that is a whole number of
16-byte blocks, PKCS adds exactly one block of padding, so the unpadded
ciphertext is the padded one without its last block; decryption appends the
encrypted padding block (the encryption of empty input) before decrypting.
Keys are columns (joined from a key table), never literals, so they do not show
up in query plans or logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_key(col: Column) -> Column:
    """Key bytes from hex text (16, 24 or 32 bytes)."""
    return F.unhex(col)


def text_key(col: Column) -> Column:
    """Key bytes from the UTF-8 text itself."""
    return F.encode(col, "UTF-8")


def sha256_key(col: Column) -> Column:
    """A 32-byte key: the SHA-256 digest of the UTF-8 text."""
    return F.unhex(F.sha2(col, 256))


def _whole_blocks(data: Column) -> Column:
    return F.when((F.length(data) % 16) != 0,
                  F.raise_error(F.lit("AES-ECB without padding needs a multiple of 16 bytes"))).otherwise(data)


def aes_ecb_encrypt(data: Column, key: Column) -> Column:
    """Unpadded AES-ECB; input not a multiple of 16 bytes fails the job."""
    checked = _whole_blocks(data)
    return F.substring(F.aes_encrypt(checked, key, F.lit("ECB"), F.lit("PKCS")), 1, F.length(data))


def aes_ecb_decrypt(cipher: Column, key: Column) -> Column:
    checked = _whole_blocks(cipher)
    pad_block = F.aes_encrypt(F.lit(b"").cast("binary"), key, F.lit("ECB"), F.lit("PKCS"))
    return F.aes_decrypt(F.concat(checked, pad_block), key, F.lit("ECB"), F.lit("PKCS"))


def to_hex_lower(b: Column) -> Column:
    return F.lower(F.hex(b))


def rewrap_key(clear_key_text: Column, date_text: Column) -> Column:
    """A clear key's ASCII text encrypted (AES-256-ECB, no padding) under SHA-256 of the date text, as hex."""
    return to_hex_lower(aes_ecb_encrypt(F.encode(clear_key_text, "US-ASCII"), sha256_key(date_text)))
