"""Fixed-width slicing, header/trailer stripping and exact line numbers over split files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dropline.operators.keys import KeyTableService, body_keys, build_key_table, header_keys
from dropline.plans.cards import trailer_status
from dropline.session import local_path
from dropline.sources.fixed_width import (CARD_BODY_LAYOUT, FieldSpec, decode_line, enable_single_byte_charsets,
                                          read_numbered_lines, slice_fields, strip_header_trailer)


def _lines(spark, files: dict[str, list[bytes]]):
    rows = [(f, i + 1, bytearray(b)) for f, ls in files.items() for i, b in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_unit_file_header_key_and_short_body_lines(spark):
    enable_single_byte_charsets(spark)
    # Made-up key file: a 97-character header with the share key at 66, three short body lines, a trailer.
    header = b"H01" + b"2024-03-28T08:10:14".ljust(32) + b"2024-03-28" + b"KEYFEED".ljust(20) + b"A" * 32
    assert len(header) == 97
    files = {"k.txt": [header, b"D01123", b"D01", b"", b"T010000000003"]}
    keys = header_keys(_lines(spark, files)).collect()
    assert [k.wrapped_key for k in keys] == ["A" * 32]
    body = strip_header_trailer(_lines(spark, files), 1, 1).withColumn("text", decode_line(F.col("line")))
    got = [r.enc_key for r in body.orderBy("line_no").select(*slice_fields(F.col("text"), CARD_BODY_LAYOUT)).collect()]
    assert got == [None, None, None]


def test_slicing_rules(spark):
    enable_single_byte_charsets(spark)
    # Made-up body line: a windows-1252 name, an amount, a zero date and a key cut short by the line end.
    line = b"D01" + b" 4881 6224 ".ljust(16) + "José Núñez".encode("cp1252").ljust(40) + b"000000001234.56" \
        + b"00000000" + b"ABCD"
    df = spark.createDataFrame([(bytearray(line),), (bytearray(b"D01NA"),)], "line binary")
    rows = df.select(*slice_fields(decode_line(F.col("line")), CARD_BODY_LAYOUT)).collect()
    r = rows[0]
    assert (r.rec_type, r.card_no, r.holder_name) == ("D01", "4881 6224", "José Núñez")
    assert str(r.amount) == "1234.56" and r.txn_date is None and r.enc_key == "ABCD"
    assert rows[1].card_no == "NA" and rows[1].holder_name is None


@pytest.mark.parametrize("h,t", [(1, 1), (0, 1), (2, 0), (None, None), (3, 3)])
def test_strip_matches_brute_force_with_gaps(spark, h, t):
    rows = [("a", n, bytearray(b"x")) for n in (1, 2, 3, 4, 5)] + [("b", n, bytearray(b"y")) for n in (2, 5, 9)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line binary")
    got = sorted((r.file_name, r.line_no, r.body_line_no) for r in strip_header_trailer(df, h, t).collect())
    exp = []
    for f in ("a", "b"):
        nums = sorted(n for ff, n, _ in rows if ff == f)
        kept = nums[(h or 0): len(nums) - (t or 0)] if len(nums) > (h or 0) + (t or 0) else []
        exp += [(f, n, i + 1) for i, n in enumerate(kept)]
    assert got == sorted(exp)


def test_numbered_lines_do_not_depend_on_splits(spark, tmp_dir):
    folder = local_path(tmp_dir)
    expected = {}
    for k in range(3):
        lines = [f"L{k}-{i:04d}".encode() + b" " * (i % 7) for i in range(400)]
        lines[17] = b""
        with open(f"{folder}/f{k}.txt", "wb") as f:
            f.write(b"\r\n".join(lines))
        expected.update({(f"f{k}.txt", i + 1): l for i, l in enumerate(lines)})
    results = []
    for split in ("128MB", "1KB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            rows = read_numbered_lines(spark, f"{tmp_dir}/*.txt").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        got = {(r.file_name, r.line_no): bytes(r.line) for r in rows}
        results.append(got)
    assert results[0] == expected and results[1] == expected


def test_trailer_status(spark):
    files = {"ok.txt": [b"H01", b"D01", b"D01", b"T010000000002"], "bad.txt": [b"H01", b"D01", b"T010000000005"],
             "none.txt": [b"H01", b"D01", b"D01"], "junk.txt": [b"H01", b"T01ABCDEFGHIJ"]}
    got = {r.file_name: (r.body_lines, r.trailer_count, r.status) for r in trailer_status(_lines(spark, files)).collect()}
    assert got == {"ok.txt": (2, 2, "ok"), "bad.txt": (1, 5, "mismatch"), "none.txt": (1, None, "no_trailer"),
                   "junk.txt": (0, None, "mismatch")}


def test_key_table_unwraps_each_distinct_key_once(spark):
    pad = b" " * 82
    files = {"cardkey_20240328_1.txt": [b"H01", pad + b"K" * 32, pad + b"K" * 32, pad + b"M" * 32, b"T01"],
             "cardkey_20240329_2.txt": [b"H01", pad + b"K" * 32, b"T01"]}
    keys = body_keys(_lines(spark, files)).select("file_date", "wrapped_key").distinct()
    vault = spark.createDataFrame([("K" * 32, "0123456789abcdef0123456789abcdef")], "wrapped_key string, clear_key string")
    calls = []

    class Counting(KeyTableService):
        def unwrap(self, k):
            calls.append(k.count())
            return super().unwrap(k)

    table = build_key_table(keys, Counting(vault), F.col("file_date")).collect()
    assert calls == [2]
    got = {(r.file_date, r.wrapped_key): r.encrypted_key for r in table}
    assert got[("20240328", "M" * 32)] is None
    assert got[("20240328", "K" * 32)] != got[("20240329", "K" * 32)]
