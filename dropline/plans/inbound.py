"""Inbound preparation: expand archives, decrypt members, parse card files and build the day's key file.

Each step hands the next a manifest DataFrame of files, as the steps of a job do:
the expanded members replace the archive, decrypted outputs replace encrypted
members, and the new key file is added at the end. Delivery copies the final
manifest to the target folder.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.operators.archives import expand_to_table, list_archives
from dropline.operators.decrypt import decrypt_files, select_inputs
from dropline.operators.keys import KeyService, build_key_table, header_keys
from dropline.plans.cards import body_key_file, run_key_file_job
from dropline.plans.common import JobSpec
from dropline.sinks.delivery import deliver_files
from dropline.sources.fixed_width import read_numbered_lines


@dataclass
class InboundRun:
    key_table: DataFrame
    manifest: DataFrame | None
    status: str
    message: str = ""
    delivered: DataFrame | None = None


def _manifest(paths: DataFrame, path_col: str, size_col: str) -> DataFrame:
    return paths.select(F.col(path_col).alias("file_location"), F.col(size_col).alias("file_size"),
                        F.current_timestamp().alias("file_created_datetime"))


def inbound_preparation(spark: SparkSession, archive_glob: str, job: JobSpec, pos_dt: _dt.date,
                        generated: _dt.date, service: KeyService, out_dir: str, target_dir: str | None = None,
                        keys: DataFrame | None = None, system_of: Column | None = None) -> InboundRun:
    """Run the inbound steps for one business date; the key file fails (and is not written) on a missing key."""
    rows, _ = expand_to_table(spark, list_archives(spark, archive_glob))
    bad = rows.where(F.col("status") != "ok").select("archive_name", "message").limit(1).collect()
    if bad:
        raise ValueError(f"cannot expand {bad[0].archive_name}: {bad[0].message}")
    manifest = _manifest(rows, "output_path", "size_bytes")
    if keys is not None:
        files = select_inputs(spark, manifest=manifest)
        plain = decrypt_files(files, keys, system_of if system_of is not None else F.lit("default"),
                              f"{out_dir.rstrip('/')}/decrypted")
        stored = plain.collect()
        manifest = spark.createDataFrame([(r.output_path, r.size_bytes) for r in stored],
                                         "file_location string, file_size bigint").withColumn(
            "file_created_datetime", F.current_timestamp())
    lines = read_numbered_lines(spark, [r.file_location for r in manifest.collect()])
    if (job.key_section or "body") == "header":
        first = lines.agg(F.min("file_name").alias("file_name"))
        ks = header_keys(lines.join(first, "file_name", "left_semi")).select("wrapped_key").distinct()
        table = build_key_table(ks, service, F.lit(pos_dt.isoformat())).select(
            F.lit(pos_dt.isoformat()).alias("date_of_key"), F.lit(generated.isoformat()).alias("date_of_generated_key"),
            "encrypted_key", F.lit(job.naming(pos_dt).data_name()).alias("data_file_name"))
    else:
        table = body_key_file(spark, lines, service, pos_dt, generated, job.header_rows, job.footer_rows,
                              job.naming(pos_dt).data_name())
    run = run_key_file_job(spark, table, job, pos_dt, f"{out_dir.rstrip('/')}/keys", manifest)
    delivered = None
    if run.status == "SUCCESS" and target_dir is not None:
        targets = run.manifest.select(F.col("file_location").alias("file_path"),
                                      F.concat(F.lit(target_dir.rstrip("/") + "/"),
                                               F.substring_index("file_location", "/", -1)).alias("target_path"))
        delivered = deliver_files(targets)
    return InboundRun(run.table, run.manifest, run.status, run.message, delivered)
