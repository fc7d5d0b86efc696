"""Late rows: dates whose source rows changed after their extract are extracted and delivered again, all in one pass."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.render import Dialect
from dropline.plans.common import JobSpec
from dropline.plans.handoff import files_below
from dropline.session import stored
from dropline.sinks.delimited import export_delimited_by_date
from dropline.sinks.delivery import deliver_files, set_files_aside
from dropline.sinks.runlog import append_run_log, failure_message
from dropline.sources.delimited import read_control_record, read_delimited


def is_late(day: str, changed: str) -> Column:
    """Whether a row changed after the day that follows its date, when its extract has run; unknown times aren't late."""
    return F.coalesce(F.col(changed) > F.date_add(day, 1), F.lit(False))


def delivered_files(spark: SparkSession, folder: str, job: JobSpec) -> DataFrame:
    """(day, path, file_name, is_control) of the job's dated files directly in ``folder``."""
    part = rf"_\Q{job.part_suffix}\E-[0-9]+" if job.part_suffix else ""
    name = rf"^\Q{job.base_file_name}\E_([0-9]{{8}})({part}\.\Q{job.file_extension}\E|\.ctl)$"
    return (files_below(spark, folder).where((F.col("folder") == "") & F.col("file_name").rlike(name))
            .select(F.to_date(F.regexp_extract("file_name", name, 1), "yyyyMMdd").alias("day"), "path", "file_name",
                    F.col("file_name").endswith(".ctl").alias("is_control")))


def reextract_late_dates(spark: SparkSession, source: DataFrame, date_col: str, changed_col: str, job: JobSpec, out_dir: str,
                         target: str, run_log: str, clock: _dt.datetime) -> None:
    """Extract every date with late rows again, with all its rows, and replace its files in ``target``.

    All dates are exported by one set of jobs. At the target, the old control files are taken out of use first, then the
    old parts; new parts follow, and a date's control file comes last, only if all its parts arrived. Each of these dates
    gets a run-log row. A failed export leaves the date's earlier delivery as it is. Dates without late rows stay untouched.
    """
    # One row per date: a calendar's worth at most.
    late = [r[0] for r in source.where(is_late(date_col, changed_col)).select(date_col).distinct().orderBy(date_col).collect()]
    if not late:
        return
    exports = export_delimited_by_date(source.where(F.col(date_col).isin(late)), date_col, out_dir, job.naming, job.batch_size, job.dialect(),
                                       columns=source.columns, clock=clock, dates=late)
    errors = {day: failure_message(e) for day, e in exports.items() if isinstance(e, Exception)}
    days = spark.createDataFrame([(day, errors.get(day)) for day in late], "day date, error string")
    exported = F.broadcast(days.where("error is null").select("day"))

    old = stored(delivered_files(spark, target, job).join(exported, "day"), "late-old-files")
    for controls in (True, False):
        stored(set_files_aside(old.where(F.col("is_control") == controls), "path"), "late-aside")
    new = stored(delivered_files(spark, out_dir, job).join(exported, "day")
                 .withColumn("target_path", F.concat_ws("/", F.lit(target.rstrip("/")), "file_name")), "late-new-files")
    parts = stored(deliver_files(new.where("not is_control"), "path"), "late-parts")
    missing = new.join(parts.where("status <> 'Completed'").select("target_path"), "target_path", "left_semi").select("day").distinct()
    controls = stored(deliver_files(new.where("is_control").join(missing, "day", "left_anti"), "path"), "late-controls")

    copied = parts.unionByName(controls).where("status = 'Completed'").select("target_path", "target_size")
    done = (new.join(copied, "target_path", "left").groupBy("day")
            .agg(F.count_if(F.col("target_size").isNull()).alias("lacking"),
                 F.array_sort(F.collect_list(F.when(F.col("target_size").isNotNull(), F.struct("target_path", "target_size")))).alias("f")))
    message = F.coalesce("error", F.when(F.col("lacking") > 0, F.format_string("DeliveryError: %d files not delivered", "lacking")), F.lit(""))
    at = F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")
    append_run_log(days.join(done, "day", "left").select(
        F.lit(job.job_nm).alias("job_nm"), F.col("day").cast("string").alias("pos_dt"), F.lit(None).cast("string").alias("scheduler_id"),
        at.alias("job_start_datetime"), at.alias("job_end_datetime"), F.when(message == "", "SUCCESS").otherwise("FAILED").alias("job_status"),
        message.alias("job_message"), F.lit(job.area_nm).alias("area_nm"), F.lit(1).alias("job_seq"), F.col("f.target_path").alias("extract_file_path"),
        F.lit(target).alias("target_file_path"), F.col("f.target_size").alias("files_size")).coalesce(1), run_log)


def delivered_dates(spark: SparkSession, folder: str, job: JobSpec, columns: list[str]) -> DataFrame:
    """Per date what ``folder`` now holds: ``day, file_count, row_count, control_count``, read from the files."""
    dialect: Dialect = job.dialect()
    day = lambda name: F.to_date(F.regexp_extract(name, "_([0-9]{8})[^0-9]", 1), "yyyyMMdd").alias("day")
    files = delivered_files(spark, folder, job).where("not is_control").groupBy("day").agg(F.count("*").cast("int").alias("file_count"))
    prefix = f"{folder.rstrip('/')}/{job.base_file_name}_*"
    rows = read_delimited(spark, f"{prefix}.{job.file_extension}", dialect, columns).groupBy(day("part_file")).agg(F.count("*").alias("row_count"))
    controls = read_control_record(spark, f"{prefix}.ctl", dialect).select(day("_metadata.file_name"), F.col("record_count").alias("control_count"))
    return (files.join(rows, "day", "left").join(controls, "day", "left")
            .select("day", "file_count", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "control_count"))
