"""Key files of all inbound days at once: one key file and one run-log row per date, failed dates included."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.dates import first_eight_digit_run
from dropline.operators.keys import KeyService, body_keys, build_key_table
from dropline.plans.common import JobSpec
from dropline.plans.inbound_days import write_key_files
from dropline.session import stored
from dropline.sinks.delivery import set_files_aside
from dropline.sinks.runlog import append_run_log, read_run_log


def run_key_file_days(spark: SparkSession, lines: DataFrame, service: KeyService, job: JobSpec, out_dir: str, run_log: str,
                      clock: _dt.datetime) -> DataFrame:
    """Write the body key file of every date in ``lines`` to ``<out_dir>/<yyyyMMdd>/`` and log one run per date.

    The key service unwraps each distinct key once, for all dates. A date with a key that it can't unwrap fails, and so does
    one without keys unless the job allows empty results. A failed date stops no other and leaves no key file in use: one
    from an earlier run is set aside. Files without a date in their name are left out. Clear keys are neither stored nor
    logged. Returns ``file_date, pos_dt, key_count, failed_keys``.
    """
    dates = lines.select(first_eight_digit_run(F.col("file_name")).alias("file_date")).where("file_date is not null").distinct()
    needed = body_keys(lines, job.header_rows or 0, job.footer_rows or 0).where("file_date is not null")
    # A key that the service knows twice still gets one row.
    keys = stored(build_key_table(needed.select("file_date", "wrapped_key").distinct(), service,
                                  F.date_format(F.to_date("file_date", "yyyyMMdd"), "yyyy-MM-dd"))
                  .groupBy("file_date", "wrapped_key").agg(F.min("encrypted_key").alias("encrypted_key")), "all-day-keys")
    counts = keys.groupBy("file_date").agg(F.count("*").alias("key_count"), F.count_if(F.col("encrypted_key").isNull()).alias("failed_keys"))
    pos_dt = F.date_format(F.to_date("file_date", "yyyyMMdd"), "yyyy-MM-dd")
    message = (F.when(F.col("failed_keys") > 0, F.format_string("KeyUnwrapError: %d key(s) cannot be unwrapped for %s", "failed_keys", "pos_dt"))
               .when((F.col("key_count") == 0) & ~F.lit(bool(job.allow_zero_record)), F.format_string("EmptyResultError: no keys for %s", "pos_dt"))
               .otherwise(""))
    days = stored(dates.join(counts, "file_date", "left").fillna(0, ["key_count", "failed_keys"])
                  .withColumn("pos_dt", pos_dt).withColumn("job_message", message), "key-file-days")

    failed = days.where("job_message <> ''")
    name = F.concat(F.lit(f"{job.base_file_name}_"), "file_date", F.lit(f".{job.file_extension}"))
    stored(set_files_aside(failed.select(F.concat_ws("/", F.lit(out_dir), "file_date", name).alias("path")), "path"), "old-key-files")
    written = write_key_files(keys.join(failed, "file_date", "left_anti"), job, out_dir, clock)

    at = F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")
    there = F.col("target_path").isNotNull()
    append_run_log(days.join(written.select("file_date", "target_path", "target_size"), "file_date", "left").select(
        F.lit(job.job_nm).alias("job_nm"), "pos_dt", F.lit(None).cast("string").alias("scheduler_id"), at.alias("job_start_datetime"),
        at.alias("job_end_datetime"), F.when(F.col("job_message") == "", "SUCCESS").otherwise("FAILED").alias("job_status"), "job_message",
        F.lit(job.area_nm).alias("area_nm"), F.lit(1).alias("job_seq"), F.when(there, F.array("target_path")).alias("extract_file_path"),
        F.lit(out_dir).alias("target_file_path"), F.when(there, F.array("target_size")).alias("files_size")).coalesce(1), run_log)
    return days.select("file_date", "pos_dt", "key_count", "failed_keys")


def key_file_statuses(spark: SparkSession, days: DataFrame, out_dir: str, run_log: str) -> DataFrame:
    """What the run log and the output folder tell of each date in ``days``: status, message and the key file in use."""
    from dropline.plans.handoff import files_below
    log = read_run_log(spark, run_log).select(F.date_format(F.col("pos_dt").cast("date"), "yyyy-MM-dd").alias("pos_dt"), "job_status", "job_message")
    files = files_below(spark, out_dir).select(F.col("folder").alias("file_date"), F.col("file_name").alias("key_file"))
    return (days.join(log, "pos_dt").join(files, "file_date", "left")
            .select("pos_dt", "key_count", "failed_keys", "job_status", "job_message", "key_file"))
