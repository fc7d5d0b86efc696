"""Run-log queries: restart lists, delivered volume, run-time percentiles and partition scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.sources.tables import read_table

RUN_LOG = "run_log"


def _status(col: str = "job_status") -> F.Column:
    return F.upper(F.trim(F.col(col)))


def failed_run_restart_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job and date pairs whose latest run did not succeed.

    The latest runs of a group are those with the greatest start time (null
    starts count only when all are null). Everything comes from one partial
    aggregation: ``min`` over structs ordered latest-first, so a hot job and date
    is combined map-side instead of gathering in one task.
    """
    df = read_table(spark, data_dir, RUN_LOG).select(
        F.trim("job_nm").alias("job_nm"), F.trim("pos_dt").alias("pos_dt"), "job_start_datetime",
        _status().alias("st"), "job_message")
    latest_first = [F.col("job_start_datetime").isNull().alias("no_start"),
                    (-F.unix_micros(F.col("job_start_datetime").cast("timestamp"))).alias("neg_start")]
    tie = F.when(F.col("st") == "FAILED", 1).when(F.col("st") == "RUNNING", 2).otherwise(3)
    g = df.groupBy("job_nm", "pos_dt").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("st") == "FAILED", 1)).alias("failed_runs"),
        F.min(F.struct(*latest_first, (F.col("st") != "SUCCESS").alias("not_ok"))).alias("_ok"),
        F.min(F.struct(*latest_first, tie.alias("tie"), F.col("st"), F.col("job_message").isNull().alias("nm"),
                       F.col("job_message"))).alias("_last"))
    return g.where(F.col("_ok.not_ok")).select(
        "job_nm", "pos_dt", F.col("_last.st").alias("last_status"), "runs", "failed_runs",
        F.col("_last.job_message").alias("last_message"))


def job_bytes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes delivered per job and month from successful runs' path and size arrays."""
    df = read_table(spark, data_dir, RUN_LOG).where(_status() == "SUCCESS").select(
        "job_nm", F.substring("pos_dt", 1, 7).alias("month"), "extract_file_path", "files_size")
    runs = df.groupBy("job_nm", "month").agg(F.count(F.lit(1)).alias("runs"))
    pairs = (df.select("job_nm", "month",
                       F.posexplode("extract_file_path").alias("i", "path"), "files_size")
             .where(F.col("path").isNotNull() & (F.col("path") != ""))
             .select("job_nm", "month", "path",
                     F.coalesce(F.try_element_at("files_size", F.col("i") + 1), F.lit(0)).alias("size")))
    agg = pairs.groupBy("job_nm", "month").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("path").alias("distinct_files"),
        F.sum("size").alias("bytes"))
    return (runs.join(agg, ["job_nm", "month"], "left")
            .select("job_nm", "month", "runs", F.coalesce("files", F.lit(0)).alias("files"),
                    F.coalesce("distinct_files", F.lit(0)).alias("distinct_files"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))


def duration_seconds(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))) / 1e6


def approx_run_duration_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Runs, longest run and approximate median and 90th percentile of run time per job."""
    df = (read_table(spark, data_dir, RUN_LOG)
          .where(F.col("job_start_datetime").isNotNull() & F.col("job_end_datetime").isNotNull())
          .select("job_nm", duration_seconds("job_start_datetime", "job_end_datetime").alias("d")))
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (df.groupBy("job_nm").agg(F.count(F.lit(1)).alias("runs"), F.max("d").alias("max_seconds"), q.alias("q"))
            .select("job_nm", "runs", "max_seconds", F.col("q")[0].alias("p50_seconds"),
                    F.col("q")[1].alias("p90_seconds")))


def run_log_partition_scan(spark: SparkSession, data_dir: str, pos_dt: str = "2024-03-28",
                           work_dir: str | None = None) -> DataFrame:
    """One business date of the run log stored partitioned by pos_dt, reading only that partition."""
    from dropline.session import new_work_dir
    from dropline.sinks.runlog import RUN_LOG_SCHEMA
    table = f"{work_dir or new_work_dir(spark, 'run_log_table')}/run_log"
    (read_table(spark, data_dir, RUN_LOG).write.mode("overwrite").partitionBy("pos_dt").parquet(table))
    return (spark.read.schema(RUN_LOG_SCHEMA).parquet(table)
            .where(F.col("pos_dt") == F.lit(pos_dt))
            .select("job_nm", "job_status", "job_start_datetime", "job_end_datetime", "extract_file_path"))


# Reference SQL (DuckDB dialect) for the run-log queries.

FAILED_RUN_RESTART_LIST_SQL = """
WITH r AS (SELECT trim(job_nm) AS job_nm, trim(pos_dt) AS pos_dt, job_start_datetime AS s,
                  upper(trim(job_status)) AS st, job_message FROM run_log),
k AS (SELECT *, row_number() OVER (PARTITION BY job_nm, pos_dt ORDER BY s DESC NULLS LAST,
                 CASE st WHEN 'FAILED' THEN 1 WHEN 'RUNNING' THEN 2 ELSE 3 END, st, job_message ASC NULLS LAST) AS rn,
             max(s) OVER (PARTITION BY job_nm, pos_dt) AS ms FROM r),
g AS (SELECT job_nm, pos_dt, count(*) AS runs, count(*) FILTER (WHERE st = 'FAILED') AS failed_runs,
             bool_or(st = 'SUCCESS' AND (s = ms OR ms IS NULL)) AS any_ok FROM k GROUP BY 1, 2)
SELECT g.job_nm, g.pos_dt, k.st AS last_status, g.runs, g.failed_runs, k.job_message AS last_message
FROM g JOIN k ON k.job_nm = g.job_nm AND k.pos_dt = g.pos_dt AND k.rn = 1 WHERE NOT g.any_ok
"""

JOB_BYTES_BY_MONTH_SQL = """
WITH r AS (SELECT job_nm, substr(pos_dt, 1, 7) AS month, extract_file_path AS p, files_size AS z FROM run_log
           WHERE upper(trim(job_status)) = 'SUCCESS'),
runs AS (SELECT job_nm, month, count(*) AS runs FROM r GROUP BY 1, 2),
pairs AS (SELECT job_nm, month, p[i] AS path, coalesce(z[i], 0) AS size
          FROM (SELECT job_nm, month, p, z, generate_subscripts(p, 1) AS i FROM r WHERE p IS NOT NULL)),
agg AS (SELECT job_nm, month, count(*) AS files, count(DISTINCT path) AS distinct_files, sum(size) AS bytes
        FROM pairs WHERE path IS NOT NULL AND path <> '' GROUP BY 1, 2)
SELECT runs.job_nm, runs.month, runs.runs, coalesce(agg.files, 0) AS files,
       coalesce(agg.distinct_files, 0) AS distinct_files, CAST(coalesce(agg.bytes, 0) AS BIGINT) AS bytes
FROM runs LEFT JOIN agg USING (job_nm, month)
"""

RUN_LOG_PARTITION_SCAN_SQL = """
SELECT job_nm, job_status, job_start_datetime, job_end_datetime, extract_file_path FROM run_log
WHERE pos_dt = '2024-03-28'
"""

RUN_STATUS_SQL = """
WITH r AS (SELECT job_nm, pos_dt, job_start_datetime, upper(trim(job_status)) AS st,
                  CASE upper(trim(job_status)) WHEN 'SUCCESS' THEN 4 WHEN 'FAILED' THEN 3 WHEN 'RUNNING' THEN 2
                       ELSE 1 END AS rk FROM run_log),
k AS (SELECT *, row_number() OVER (PARTITION BY job_nm, pos_dt
                                   ORDER BY job_start_datetime DESC NULLS LAST, rk DESC, st DESC) AS rn FROM r)
SELECT job_nm, pos_dt, count(*) AS runs, max(job_start_datetime) AS latest_start,
       max(CASE WHEN rn = 1 THEN st END) AS latest_status, bool_or(st = 'SUCCESS') AS succeeded_once
FROM k GROUP BY job_nm, pos_dt
"""
