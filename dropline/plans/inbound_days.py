"""Inbound card archives of many days at once: expand, decrypt, validate, build key files, deliver, quarantine.

Each step takes the table of files that the step before has written, and adds each file's state. A file that fails a
step goes to quarantine with its reason and stops no other file and no other date. Only the names and sizes of files
are ever gathered per date; their content stays in tasks.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.dates import first_eight_digit_run
from dropline.functions.render import header_line, render_line
from dropline.operators.archives import expand_to_table, list_archives
from dropline.operators.decrypt import decrypt_files
from dropline.operators.keys import KeyService, build_key_table
from dropline.plans.common import JobSpec
from dropline.session import fs, new_work_dir, stored
from dropline.sinks.delivery import deliver_files
from dropline.sinks.files import write_named_files
from dropline.sinks.runlog import append_run_log
from dropline.sources.fixed_width import CARD_BODY_KEY, decode_line, slice_field


@dataclass(frozen=True)
class InboundPlaces:
    """Where good files, bad files and the run log go."""

    target: str
    quarantine: str
    run_log: str


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files under ``folder`` as rows of path and content; none if the folder is missing."""
    if not fs(spark).exists(folder):
        return spark.createDataFrame([], "path string, length bigint, content binary")
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length", "content")


def try_aes_ecb(content: Column, key: Column) -> Column:
    """The plain content, or null if the key or the content is wrong."""
    return F.try_aes_decrypt(content, key, F.lit("ECB"), F.lit("PKCS"))


def check_card_files(files: DataFrame) -> DataFrame:
    """The state of each decrypted card file: its date, lines, distinct body keys, and why it is bad, if it is.

    A good file ends in a trailer that counts the lines between the first and the last.
    """
    name = F.substring_index("path", "/", -1)
    read = files.select("path", name.alias("file_name"), first_eight_digit_run(name).alias("file_date"),
                        F.split(decode_line(F.col("content")), "\n", -1).alias("lines")).withColumn("n", F.size("lines"))
    between = F.greatest(F.col("n") - 2, F.lit(0))
    last = F.element_at("lines", -1)
    counted = last.rlike("^T01[0-9]{10}") & (F.substring(last, 4, 10).cast("long") == between)
    keys = F.transform(F.slice("lines", 2, between), lambda line: slice_field(line, CARD_BODY_KEY))
    return read.select("path", "file_name", "file_date", F.col("n").cast("long").alias("row_count"),
                       F.when(F.col("file_date").isNull(), "no date in its name").when(~counted, "trailer missing or wrong").alias("reason"),
                       F.array_distinct(F.filter(keys, lambda k: k.isNotNull())).alias("keys"))


def _unreadable(files: DataFrame, path: str, reason: str) -> DataFrame:
    name = F.substring_index(path, "/", -1)
    return files.select(F.col(path).alias("path"), name.alias("file_name"), first_eight_digit_run(name).alias("file_date"),
                        F.lit(None).cast("long").alias("row_count"), F.lit(reason).alias("reason"), F.array().cast("array<string>").alias("keys"))


def prepare_inbound_days(spark: SparkSession, archives: str, system: str, system_keys: DataFrame, service: KeyService,
                         job: JobSpec, places: InboundPlaces, clock: _dt.datetime) -> DataFrame:
    """Prepare all archives that match ``archives``, of whatever dates, and log one run per date.

    Members are decrypted with the key of ``system`` in ``system_keys`` and checked. The key service unwraps each
    distinct body key once; a file that needs a key it lacks is bad. Good files are delivered under their date, then the
    date's key file with the keys of its good files, re-encrypted under the date. Clear keys are never written. Bad files, archives
    that can't be expanded and members that can't be decrypted are copied to quarantine. A date with a failed copy is
    logged as FAILED and gets no key file. Returns the files with their place and copy status.
    """
    expanded, members = expand_to_table(spark, list_archives(spark, archives))
    work = new_work_dir(spark, "inbound-days")
    decrypted = stored(decrypt_files(read_whole_files(spark, members), system_keys, F.lit(system), f"{work}/decrypted", try_aes_ecb), "decrypted")
    files = stored(check_card_files(read_whole_files(spark, f"{work}/decrypted"))
                   .unionByName(_unreadable(decrypted.where("output_path is null"), "source_path", "not decrypted"))
                   .unionByName(_unreadable(expanded.where("status <> 'ok'"), "archive_path", "archive not expanded")), "checked-files")

    day = F.to_date("file_date", "yyyyMMdd")
    needed = files.where("reason is null").select("path", "file_date", F.explode("keys").alias("wrapped_key"))
    keys = stored(build_key_table(needed.select("file_date", "wrapped_key").distinct(), service,
                                  F.date_format(day, "yyyy-MM-dd")), "day-keys")
    locked = needed.join(keys.where("encrypted_key is null"), ["file_date", "wrapped_key"], "left_semi").select("path", F.lit(True).alias("locked")).distinct()
    judged = files.join(locked, "path", "left").withColumn("reason", F.when(F.col("locked"), "key can't be unwrapped").otherwise(F.col("reason")))
    good = F.col("reason").isNull()
    # The last two parts of a path tell files of one name apart, as each source folder has its own.
    place = F.concat_ws("/", F.when(good, places.target).otherwise(places.quarantine), F.coalesce("file_date", F.lit("undated")), F.substring_index("path", "/", -2))
    judged = stored(judged.select("path", "file_name", "file_date", "row_count", "reason", "keys", place.alias("target_path")), "judged-files")
    copies = stored(deliver_files(judged, "path"), "inbound-copies")
    delivered = judged.join(copies.select(F.col("target_path"), "status", "target_size"), "target_path")

    failed = delivered.where("status <> 'Completed'").select("file_date").distinct()
    day_keys = (delivered.where("reason is null").select("file_date", F.explode("keys").alias("wrapped_key")).distinct()
                .join(failed, "file_date", "left_anti").join(keys, ["file_date", "wrapped_key"]))
    key_files = write_key_files(day_keys, job, places.target, clock)
    everything = delivered.select("file_date", "target_path", "target_size", "status", "reason").unionByName(key_files)
    append_run_log(day_runs(everything, job, places.target, clock), places.run_log)
    return delivered.drop("keys")


def write_key_files(day_keys: DataFrame, job: JobSpec, target: str, clock: _dt.datetime) -> DataFrame:
    """Write one key file per date that has keys straight to the target; each appears there complete."""
    name = F.concat(F.lit(f"{job.base_file_name}_"), F.col("file_date"), F.lit(f".{job.file_extension}"))
    table = day_keys.select(F.to_date("file_date", "yyyyMMdd").cast("string").alias("date_of_key"), F.lit(clock.date().isoformat()).alias("date_of_generated_key"),
                            "encrypted_key", F.col("wrapped_key").alias("hsm_key"), name.alias("data_file_name"), "file_date")
    dialect, columns = job.dialect(), table.columns[:-1]
    end = F.lit(dialect.line_end)
    lines = table.select("file_date", "data_file_name", render_line(table, columns, dialect).alias("line")).groupBy("file_date", "data_file_name")
    text = F.concat(F.lit(header_line(columns, dialect)), end, F.array_join(F.array_sort(F.collect_list("line")), dialect.line_end), end)
    files = lines.agg(text.alias("text")).select(F.concat_ws("/", F.lit(target), "file_date", "data_file_name").alias("path"), F.encode("text", "UTF-8").alias("content"))
    return stored(write_named_files(files), "key-files").select(
        F.substring_index(F.substring_index("path", "/", -2), "/", 1).alias("file_date"), F.col("path").alias("target_path"),
        F.col("size_bytes").alias("target_size"), F.lit("Completed").alias("status"), F.lit(None).cast("string").alias("reason"))


def day_runs(files: DataFrame, job: JobSpec, target: str, clock: _dt.datetime) -> DataFrame:
    """One run-log row per date with its delivered files; the message tells what failed or went to quarantine."""
    bad, failed = F.count_if(F.col("reason").isNotNull()), F.count_if(F.col("status") != "Completed")
    there = F.col("reason").isNull() & (F.col("status") == "Completed")
    days = files.groupBy(F.coalesce(F.to_date("file_date", "yyyyMMdd").cast("string"), F.lit("undated")).alias("pos_dt")).agg(
        bad.alias("bad"), failed.alias("failed"),
        F.array_sort(F.collect_list(F.when(there, F.struct("target_path", "target_size")))).alias("f"))
    message = (F.when(F.col("failed") > 0, F.format_string("DeliveryError: %d copies failed", "failed"))
               .when(F.col("bad") > 0, F.format_string("%d files in quarantine", "bad")).otherwise(""))
    at = F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")
    return days.select(F.lit(job.job_nm).alias("job_nm"), "pos_dt", F.lit(None).cast("string").alias("scheduler_id"), at.alias("job_start_datetime"),
                       at.alias("job_end_datetime"), F.when(F.col("failed") > 0, "FAILED").otherwise("SUCCESS").alias("job_status"),
                       message.alias("job_message"), F.lit(job.area_nm).alias("area_nm"), F.lit(1).alias("job_seq"),
                       F.col("f.target_path").alias("extract_file_path"), F.lit(target).alias("target_file_path"), F.col("f.target_size").alias("files_size"))


def inbound_files_in_place(spark: SparkSession, places: InboundPlaces, key_extension: str = "key") -> DataFrame:
    """Every file now at the target and in quarantine, with its lines and digest; for key files, the number of keys."""
    is_key = F.col("path").endswith(f".{key_extension}")
    breaks = F.size(F.split(F.decode("content", "ISO-8859-1"), "\n", -1)).cast("long")
    both = [read_whole_files(spark, folder).withColumn("place", F.lit(place)) for place, folder in (("target", places.target), ("quarantine", places.quarantine))]
    return both[0].unionByName(both[1]).select(
        "place", F.substring_index("path", "/", -1).alias("file_name"), F.when(is_key, breaks - 2).otherwise(breaks).alias("row_count"),
        F.when(~is_key, F.sha2("content", 256)).alias("sha256"))
