"""Transfer-attempt queries: final status per file, delivery verdicts, export casts and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.render import bool_text, float_text, timestamp_text
from dropline.operators.transfers import delivery_verdicts, final_attempts
from dropline.sources.tables import read_table

TRANSFERS = "transfer_status"


def transfer_final_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file: attempts, the final attempt's status, bytes, end time and total duration."""
    return final_attempts(read_table(spark, data_dir, TRANSFERS)).select(
        "file_path", "attempts", "final_attempt", "final_status", "bytes_transferred", "ended_at",
        "duration_seconds")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery verdict per job and business date from the final attempt of every file."""
    finals = final_attempts(read_table(spark, data_dir, TRANSFERS))
    return delivery_verdicts(finals, read_table(spark, data_dir, "extract_jobs"))


def whole_second(ts: Column) -> Column:
    """A zone-less timestamp cut to its second, through its text so that no time zone has a say."""
    return F.substring(ts.cast("string"), 1, 19).cast("timestamp_ntz")


def export_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers to text and timestamps truncated to the whole second, as the source queries cast them."""
    df = read_table(spark, data_dir, TRANSFERS)
    return df.select("transfer_id", F.col("attempt").cast("string").alias("attempt_text"),
                     F.col("bytes_transferred").cast("string").alias("bytes_text"),
                     whole_second(F.col("started_at")).alias("started_sec"),
                     whole_second(F.col("ended_at")).alias("ended_sec"))


def export_value_rendering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps, booleans and floats rendered the way delivered files carry them."""
    df = read_table(spark, data_dir, TRANSFERS)
    done = F.lower(F.trim("status")) == "completed"
    return df.select("transfer_id", timestamp_text(F.col("started_at")).alias("started_text"),
                     F.coalesce(bool_text(F.when(F.col("status").isNotNull(), done)), F.lit("")).alias("done_text"),
                     F.coalesce(float_text(F.col("bytes_transferred") / F.lit(1_000_000.0)), F.lit("")).alias(
                         "ratio_text"))


# Reference SQL (DuckDB dialect) for the transfer queries.

FINAL_ATTEMPTS_SQL = """
t AS (SELECT DISTINCT * FROM transfer_status),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY attempt DESC, transfer_id DESC) AS rn,
             first_value(started_at) OVER (PARTITION BY file_path ORDER BY attempt ASC, transfer_id ASC) AS first_start
      FROM t)
"""

TRANSFER_FINAL_STATUS_SQL = "WITH " + FINAL_ATTEMPTS_SQL + """
SELECT r.file_path, a.attempts, r.attempt AS final_attempt, upper(trim(r.status)) AS final_status,
       r.bytes_transferred, r.ended_at,
       CAST(date_sub('second', r.first_start, r.ended_at) AS BIGINT) AS duration_seconds
FROM r JOIN (SELECT file_path, count(DISTINCT transfer_id) AS attempts FROM t GROUP BY 1) a USING (file_path)
WHERE rn = 1
"""

DELIVERY_AUDIT_SQL = "WITH " + FINAL_ATTEMPTS_SQL + """,
f AS (SELECT job_nm, pos_dt, file_path, upper(trim(status)) AS st, bytes_transferred FROM r WHERE rn = 1),
g AS (SELECT job_nm, pos_dt, count(*) AS files, count(*) FILTER (WHERE st = 'COMPLETED') AS completed,
             count(*) FILTER (WHERE st IN ('FAILED', 'CANCELLED')) AS failed,
             CAST(coalesce(sum(CASE WHEN st = 'COMPLETED' THEN coalesce(bytes_transferred, 0) ELSE 0 END), 0)
                  AS BIGINT) AS bytes
      FROM f GROUP BY job_nm, pos_dt)
SELECT g.job_nm, g.pos_dt, g.files, g.completed, g.failed, g.bytes,
       (g.failed = 0 AND g.completed = g.files
        AND (coalesce(j.allow_zero_file, false) OR (g.files > 0 AND g.bytes > 0))) AS passed
FROM g LEFT JOIN extract_jobs j USING (job_nm)
"""

EXPORT_CASTS_SQL = """
SELECT transfer_id, CAST(attempt AS VARCHAR) AS attempt_text, CAST(bytes_transferred AS VARCHAR) AS bytes_text,
       date_trunc('second', started_at) AS started_sec, date_trunc('second', ended_at) AS ended_sec
FROM transfer_status
"""
