"""Table queries: partitioned writes of purchase references and compaction of the run log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.session import new_work_dir
from dropline.sinks.tables import compact_table, create_table_if_missing, partition_file_counts, write_table
from dropline.sources.tables import read_table


def partitioned_table_write(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create a date-partitioned table, append March, append one day again, then overwrite another day."""
    src = read_table(spark, data_dir, "purchase_refs")
    table = f"{work_dir or new_work_dir(spark, 'purref_table')}/purchase_refs"
    create_table_if_missing(spark, table, src.schema, ["trns_date"])
    march = src.where(F.col("trns_date").between(F.lit(_dt.date(2024, 3, 1)), F.lit(_dt.date(2024, 3, 31))))
    write_table(march, table, ["trns_date"], "append")
    write_table(src.where(F.col("trns_date") == F.lit(_dt.date(2024, 3, 28))), table, ["trns_date"], "append")
    write_table(src.where(F.col("trns_date") == F.lit(_dt.date(2024, 3, 29))), table, ["trns_date"], "overwrite")
    return spark.read.parquet(table).groupBy("trns_date").agg(F.count(F.lit(1)).alias("row_count"))


def compact_and_report(spark: SparkSession, table: str, threshold: int = 50) -> DataFrame:
    """Compact the run-log table when it holds more than ``threshold`` files; rows and files per partition."""
    compact_table(spark, table, "pos_dt", threshold)
    return partition_file_counts(spark, table, "pos_dt")
