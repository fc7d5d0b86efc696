"""Table scans: the named Parquet tables of a data folder, and partitioned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               where: Column | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a (partitioned) table with a column list and a filter.

    A filter on a partition column prunes folders before any file is opened.
    """
    df = spark.read.format(fmt).load(path)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df
