"""Run log: one row per job run, appended to a table partitioned by ``pos_dt``.

Defaults follow the log's conventions: a missing message or target is ``''``,
a run without a manifest logs ``['']`` for paths and ``[0]`` for sizes, and a
failure message reads ``<ErrorClass>: <text>``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import fs

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job_nm", T.StringType(), False),
    T.StructField("pos_dt", T.StringType(), False),
    T.StructField("scheduler_id", T.StringType()),
    T.StructField("job_start_datetime", T.TimestampNTZType()),
    T.StructField("job_end_datetime", T.TimestampNTZType()),
    T.StructField("job_status", T.StringType(), False),
    T.StructField("job_message", T.StringType()),
    T.StructField("area_nm", T.StringType()),
    T.StructField("job_seq", T.IntegerType()),
    T.StructField("extract_file_path", T.ArrayType(T.StringType())),
    T.StructField("target_file_path", T.StringType()),
    T.StructField("files_size", T.ArrayType(T.LongType())),
])


def failure_message(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def apply_log_defaults(runs: DataFrame) -> DataFrame:
    """Fill the log's defaults and enforce the schema: message and target ``''``, paths ``['']``, sizes ``[0]``.

    Paths and sizes are paired by position; a run whose path array is null or
    empty logs the defaults for both.
    """
    no_files = F.col("extract_file_path").isNull() | (F.size("extract_file_path") == 0)
    out = runs.select(
        F.col("job_nm").cast("string"), F.col("pos_dt").cast("string"),
        F.col("scheduler_id").cast("string"),
        F.col("job_start_datetime").cast("timestamp_ntz"), F.col("job_end_datetime").cast("timestamp_ntz"),
        F.col("job_status").cast("string"),
        F.coalesce(F.col("job_message").cast("string"), F.lit("")).alias("job_message"),
        F.col("area_nm").cast("string"), F.col("job_seq").cast("int"),
        F.when(no_files, F.array(F.lit(""))).otherwise(F.col("extract_file_path")).alias("extract_file_path"),
        F.coalesce(F.col("target_file_path").cast("string"), F.lit("")).alias("target_file_path"),
        F.when(no_files | F.col("files_size").isNull(), F.array(F.lit(0).cast("long")))
        .otherwise(F.col("files_size").cast("array<bigint>")).alias("files_size"))
    for c in ("job_nm", "pos_dt", "job_status"):
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(F.lit(f"run log {c} is null")))
                             .otherwise(F.col(c)))
    return out


def run_row(spark: SparkSession, job_nm: str, pos_dt: str, job_status: str,
            start: _dt.datetime | None, end: _dt.datetime | None, message: str | None = None,
            area_nm: str | None = None, job_seq: int | None = None, scheduler_id: str | None = None,
            target: str | None = None, manifest: DataFrame | None = None) -> DataFrame:
    """One run-log row; the files and sizes come from a manifest ``(file_location, file_size)``.

    The manifest's rows are gathered into the row's two arrays in path order, as
    the log stores them; a manifest holds one row per delivered file.
    """
    if manifest is None:
        files = spark.createDataFrame([(None, None)], "extract_file_path array<string>, files_size array<bigint>")
    else:
        files = (manifest.agg(F.sort_array(F.collect_list(F.struct("file_location", "file_size"))).alias("f"))
                 .select(F.col("f.file_location").alias("extract_file_path"),
                         F.col("f.file_size").cast("array<bigint>").alias("files_size")))

    def ts(v: _dt.datetime | None):
        return F.lit(v.isoformat(sep=" ") if v else None).cast("timestamp_ntz")

    return apply_log_defaults(files.select(
        F.lit(job_nm).alias("job_nm"), F.lit(pos_dt).alias("pos_dt"),
        F.lit(scheduler_id).cast("string").alias("scheduler_id"),
        ts(start).alias("job_start_datetime"), ts(end).alias("job_end_datetime"),
        F.lit(job_status).alias("job_status"), F.lit(message).cast("string").alias("job_message"),
        F.lit(area_nm).cast("string").alias("area_nm"), F.lit(job_seq).cast("int").alias("job_seq"),
        "extract_file_path", F.lit(target).cast("string").alias("target_file_path"), "files_size"))


def append_run_log(rows: DataFrame, table_path: str) -> None:
    """Append rows to the run-log table (created on first write), partitioned by ``pos_dt``."""
    apply_log_defaults(rows).write.mode("append").partitionBy("pos_dt").parquet(table_path)


def read_run_log(spark: SparkSession, table_path: str) -> DataFrame:
    if not fs(spark).exists(table_path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(table_path)


def run_rows(spark: SparkSession, runs: list[dict]) -> DataFrame:
    """Run-log rows from small per-run records (driver metadata: one dict per run).

    Each dict holds the run-log columns; ``files`` may give ``[(path, size), ...]``
    in place of the two arrays.
    """
    rows = []
    for r in runs:
        files = r.get("files")
        paths = [p for p, _ in files] if files else r.get("extract_file_path")
        sizes = [int(s) for _, s in files] if files else r.get("files_size")
        rows.append((r["job_nm"], r["pos_dt"], r.get("scheduler_id"), r.get("job_start_datetime"),
                     r.get("job_end_datetime"), r["job_status"], r.get("job_message"), r.get("area_nm"),
                     r.get("job_seq"), paths, r.get("target_file_path"), sizes))
    return apply_log_defaults(spark.createDataFrame(rows, RUN_LOG_SCHEMA))
