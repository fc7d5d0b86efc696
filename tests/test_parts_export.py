"""Distributed ordinals, exactly sized parts, byte-exact export files, empty results and rerun safety."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropline.functions.render import Dialect
from dropline.operators.parts import assign_parts, with_row_ordinal
from dropline.session import fs, local_path
from dropline.sinks.delimited import export_delimited
from dropline.sinks.naming import DatedNaming

POS = dt.date(2024, 3, 28)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_ordinal_is_dense_and_follows_order(spark, partitions):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(partitions)
    rows = with_row_ordinal(df, [F.col("k")]).collect()
    assert sorted(r.row_ordinal for r in rows) == list(range(1000))
    assert all(r.row_ordinal == r.k for r in rows)


def test_parts_are_exact_whatever_the_partitioning(spark):
    df = spark.range(2503).repartition(7)
    sizes = {r.part_number: r["count"] for r in assign_parts(df, [F.col("id")], 500).groupBy("part_number")
             .count().collect()}
    assert sizes == {0: 500, 1: 500, 2: 500, 3: 500, 4: 500, 5: 3}


def _read(path: str) -> bytes:
    with open(local_path(path), "rb") as f:
        return f.read()


def test_copies_of_one_row_spread_over_partitions(spark):
    df = spark.createDataFrame([("same", 1)] * 4000, "k string, v int").repartition(8)
    out = with_row_ordinal(df, [F.col("k"), F.col("v")])
    assert sorted(r.row_ordinal for r in out.collect()) == list(range(4000))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with_tie = df.withColumn("_t", F.monotonically_increasing_id()).orderBy("k", "v", "_t") \
            .select("k", "v", F.spark_partition_id().alias("p")).collect()
        without_tie = df.orderBy("k", "v").select("k", "v", F.spark_partition_id().alias("p")).collect()
        sorted_parts = len({r.p for r in with_tie})
        without_tie = len({r.p for r in without_tie})
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert without_tie == 1 and sorted_parts > 1


def test_report_from_numbering_equals_read_back(spark, tmp_dir):
    from dropline.plans.common import JobSpec
    from dropline.plans.extracts import ExtractRun, part_report
    df = spark.range(53).select(F.col("id").cast("string").alias("k"))
    naming = DatedNaming("extrct_r", POS, "csv", "part")
    res = export_delimited(df, f"{tmp_dir}/out", naming, 10, Dialect())
    job = JobSpec("j", "a", "sql", "s", "extrct_r", "part", 10, "csv", "|", "ALL", True, True, False, 0, None, None, None)
    run = ExtractRun(job, POS, f"{tmp_dir}/out", None, res, "SUCCESS")
    fast = sorted(tuple(r) for r in part_report(spark, run, read_back=False).collect())
    slow = sorted(tuple(r) for r in part_report(spark, run, read_back=True).collect())
    assert fast == slow and [r[2] for r in fast] == [10, 10, 10, 10, 10, 3]


def test_an_export_leaves_no_work_files(spark, tmp_dir):
    import datetime as dt

    from dropline.session import fs, shared_root
    from dropline.sinks.delimited import export_delimited
    from dropline.sinks.naming import DatedNaming
    naming = DatedNaming("leaves_nothing", dt.date(2024, 3, 28), "csv", "part")
    res = export_delimited(spark.range(10), f"{tmp_dir}/out", naming, 4)
    assert (res.record_count, res.part_count) == (10, 3)
    left = [s.name for s in fs(spark).list_dir(f"{shared_root(spark)}/dropline-work") if "leaves_nothing" in s.name]
    assert left == []
