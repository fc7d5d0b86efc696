"""Schema-driven date filters, the keyed current-state merge and file manifests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.functions.predicates import schema_date_predicate
from dropline.session import local_path
from dropline.sinks.merge import latest_snapshot, merge_newest
from dropline.sources.files import file_manifest

D = dt.date(2024, 3, 28)


def test_schema_date_predicate_types_and_names(spark):
    rows = [("2024-03-28", 2024, "03", "x"), ("2024-03-28", 2023, "03", "y"), ("2024-03-27", 2024, "03", "z"),
            ("2024-03-28", 2024, "3", "w")]
    df = spark.createDataFrame(rows, "POS_DT string, Pos_Yr int, pos_mo string, pos_other string")
    pred = schema_date_predicate(df.schema, D)
    assert [r.pos_other for r in df.where(pred).collect()] == ["x"]
    ints = spark.createDataFrame([(2024, 3), (2024, 4)], "pos_yr bigint, pos_mo short")
    assert ints.where(schema_date_predicate(ints.schema, D)).count() == 1
    none = T.StructType([T.StructField("pos_day", T.StringType()), T.StructField("v", T.IntegerType())])
    assert schema_date_predicate(none, D) is None


def _refs(spark, rows):
    return spark.createDataFrame(rows, "pur_ref_no string, version int, update_date date, update_time string, v string")


def test_merge_keeps_newest_whatever_the_batch_order(spark, tmp_dir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    a = [("R1", 1, d1, "10:00:00", "old"), ("R2", 1, d1, "10:00:00", "only"), ("R3", 2, d1, "09:00:00", "v2")]
    b = [("R1", 1, d2, "08:00:00", "newer"), ("R1", 1, d2, "08:00:00", "newer"), ("R3", 1, d2, "23:00:00", "v1"),
         ("R4", 1, None, None, "new key")]
    want = {"R1": "newer", "R2": "only", "R3": "v2", "R4": "new key"}
    for order, path in (((a, b), f"{tmp_dir}/ab"), ((b, a), f"{tmp_dir}/ba"), ((a + b,), f"{tmp_dir}/all")):
        for batch in order:
            merge_newest(spark, _refs(spark, batch), path, "pur_ref_no")
        got = {r.pur_ref_no: r.v for r in spark.read.parquet(latest_snapshot(spark, path)).collect()}
        assert got == want


def test_manifest_lists_zero_byte_files(spark, tmp_dir):
    d = local_path(tmp_dir)
    os.makedirs(f"{d}/out/sub")
    for name, size in (("out/a.csv", 3), ("out/sub/empty.ctl", 0), ("out/.hidden", 1)):
        with open(f"{d}/{name}", "wb") as f:
            f.write(b"x" * size)
    got = sorted((r.file_location.rsplit("/", 1)[-1], r.file_size) for r in
                 file_manifest(spark, folder=f"{tmp_dir}/out").collect())
    assert got == [("a.csv", 3), ("empty.ctl", 0)]
    assert file_manifest(spark, folder=f"{tmp_dir}/out").where(F.col("file_created_datetime").isNull()).count() == 0
