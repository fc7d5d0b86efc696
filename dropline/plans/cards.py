"""Inbound card-file queries: parsing, stripping, trailer checks, keys, masking and key files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.crypto import aes_ecb_decrypt, aes_ecb_encrypt, hex_key, sha256_key, text_key, to_hex_lower
from dropline.functions.masking import mask_pattern
from dropline.operators.keys import (KeyService, KeyTableService, KeyUnwrapError, body_keys, build_key_table,
                                     first_file_per_date, header_keys, with_text)
from dropline.plans.common import load_job
from dropline.session import new_work_dir
from dropline.sources.fixed_width import (CARD_BODY_LAYOUT, FieldSpec, enable_single_byte_charsets, line_ranks,
                                          slice_field, slice_fields, strip_header_trailer)
from dropline.sources.tables import read_table

LINES = "card_lines"
VAULT = "key_vault"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    enable_single_byte_charsets(spark)
    return read_table(spark, data_dir, LINES)


def cardkey_fixed_width_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body lines of all card files sliced into typed columns by offset and size (windows-1252)."""
    body = with_text(strip_header_trailer(_lines(spark, data_dir), 1, 1))
    return body.select("file_name", "line_no", *slice_fields(F.col("text"), CARD_BODY_LAYOUT))


def cardkey_header_trailer_strip(spark: SparkSession, data_dir: str, header_rows: int = 1,
                                 footer_rows: int = 1) -> DataFrame:
    """Every file without its first ``header_rows`` and last ``footer_rows`` lines, in order."""
    kept = strip_header_trailer(_lines(spark, data_dir), header_rows, footer_rows)
    return kept.select("file_name", "line_no", "body_line_no", "line")


def trailer_status(lines: DataFrame) -> DataFrame:
    """Per file: body lines, the trailer's count and ok / no_trailer / mismatch."""
    ranked = with_text(line_ranks(lines))
    last = ranked.where(F.col("_pos") == F.col("_n"))
    is_t01 = F.col("text").startswith("T01")
    digits = F.substring("text", 4, 10)
    count = F.when(is_t01 & digits.rlike(r"^[0-9]{10}$"), digits.cast("long"))
    per = last.select("file_name", F.greatest(F.col("_n") - 2, F.lit(0)).cast("long").alias("body_lines"),
                      count.alias("trailer_count"), is_t01.alias("_t01"))
    status = (F.when(~F.col("_t01"), "no_trailer")
              .when(F.col("trailer_count") == F.col("body_lines"), "ok").otherwise("mismatch"))
    return per.select("file_name", "body_lines", "trailer_count", status.alias("status"))


def trailer_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailer count against body lines for every inbound file."""
    return trailer_status(_lines(spark, data_dir))


def key_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct wrapped keys per file date, from body lines and from the first file's header."""
    lines = _lines(spark, data_dir)
    body = (body_keys(lines).groupBy("file_date", "wrapped_key")
            .agg(F.countDistinct("file_name").alias("file_count")).withColumn("mode", F.lit("body")))
    first = first_file_per_date(lines)
    head = (header_keys(lines.join(first.select("file_name"), "file_name", "left_semi"))
            .groupBy("file_date", "wrapped_key").agg(F.countDistinct("file_name").alias("file_count"))
            .withColumn("mode", F.lit("header")))
    return body.unionByName(head).where(F.col("file_date").isNotNull()).select(
        "mode", "file_date", "wrapped_key", "file_count")


def _date_text(file_date: F.Column) -> F.Column:
    return F.date_format(F.to_date(file_date, "yyyyMMdd"), "yyyy-MM-dd")


def key_table_all_dates(spark: SparkSession, data_dir: str, service: KeyService | None = None) -> DataFrame:
    """The re-wrapped body key table of every file date, unwrapping each distinct key once."""
    service = service or KeyTableService(read_table(spark, data_dir, VAULT))
    keys = body_keys(_lines(spark, data_dir)).where(F.col("file_date").isNotNull()) \
        .select("file_date", "wrapped_key").distinct()
    table = build_key_table(keys, service, _date_text(F.col("file_date")))
    return table.select(_date_text(F.col("file_date")).alias("date_of_key"), F.col("wrapped_key").alias("hsm_key"),
                        "encrypted_key",
                        F.concat(F.lit("cardkey_body_"), F.col("file_date"), F.lit(".key")).alias("data_file_name"))


def unwrap_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and body keys that the key table cannot unwrap, with the files and lines needing them."""
    lines = _lines(spark, data_dir)
    keys = header_keys(lines, require_h01=True).unionByName(body_keys(lines))
    vault = read_table(spark, data_dir, VAULT).select("wrapped_key")
    needs = keys.groupBy("wrapped_key").agg(F.countDistinct("file_name").alias("file_count"),
                                            F.min("file_name").alias("first_file"),
                                            F.count(F.lit(1)).alias("line_count"))
    return needs.join(vault, "wrapped_key", "left_anti")


def card_number_masking(spark: SparkSession, data_dir: str, pattern: str = "%%%%%%******%%%%",
                        mask_char: str = "*") -> DataFrame:
    """Card numbers of body lines masked with a keep/mask/insert pattern."""
    body = with_text(strip_header_trailer(_lines(spark, data_dir), 1, 1))
    card = slice_field(F.col("text"), FieldSpec("card_no", 4, 16))
    return (body.select("file_name", "line_no", card.alias("card_no")).where(F.col("card_no").isNotNull())
            .select("file_name", "line_no", mask_pattern(F.col("card_no"), pattern, mask_char).alias("masked")))


def column_encryption_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wrapped key encrypted three ways (hex key, text key, SHA-256 of a date) and decrypted back."""
    kv = read_table(spark, data_dir, VAULT)
    plain = F.encode(F.col("wrapped_key"), "US-ASCII")
    keys = {"hex": hex_key(F.col("clear_key")), "text": text_key(F.col("clear_key")),
            "sha": sha256_key(F.date_format("valid_from", "yyyy-MM-dd"))}
    enc = {k: aes_ecb_encrypt(plain, v) for k, v in keys.items()}
    ok = None
    for k, v in keys.items():
        back = aes_ecb_decrypt(enc[k], v) == plain
        ok = back if ok is None else ok & back
    return kv.select("wrapped_key", to_hex_lower(enc["hex"]).alias("enc_hex_key"),
                     to_hex_lower(enc["text"]).alias("enc_text_key"), to_hex_lower(enc["sha"]).alias("enc_sha_key"),
                     F.coalesce(ok, F.lit(False)).alias("roundtrip_ok"))


def file_group_key(name: F.Column) -> F.Column:
    """``d1_d2`` for names shaped ``<text>_<d1>_<digits>_<d2>.<ext>``, else the last run of exactly eight digits."""
    two = F.regexp_extract(name, r"^.*_([0-9]{8})_[0-9]+_([0-9]{8})\.[^.]*$", 0)
    d1 = F.regexp_extract(name, r"^.*_([0-9]{8})_[0-9]+_([0-9]{8})\.[^.]*$", 1)
    d2 = F.regexp_extract(name, r"^.*_([0-9]{8})_[0-9]+_([0-9]{8})\.[^.]*$", 2)
    last = F.regexp_extract(name, r"^.*(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.when(two != "", F.concat(d1, F.lit("_"), d2)).when(last != "", last)


def file_derived_control_records(file_lines: DataFrame) -> DataFrame:
    """Control records derived from files: (file_name, lines) rows grouped by the date key of the name."""
    per_file = file_lines.withColumn("date_of_data", file_group_key(F.col("file_name"))) \
        .where(F.col("date_of_data").isNotNull())
    return per_file.groupBy("date_of_data").agg(
        F.sum(F.greatest(F.col("lines") - 1, F.lit(0))).cast("long").alias("number_of_records"),
        F.countDistinct("file_name").alias("file_count"),
        F.array_join(F.array_sort(F.collect_set("file_name")), ",").alias("source_file_name"))


def file_derived_control(spark: SparkSession, data_dir: str, generated: str = "20240329") -> DataFrame:
    """Control records of the inbound card files grouped by the date in their names.

    The records are also written, fully quoted with the generation date, as one
    control file; no matching file fails the run.
    """
    from dropline.sinks.control import write_file_derived_control
    lines = _lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    records = file_derived_control_records(per_file)
    write_file_derived_control(spark, records, generated, f"{new_work_dir(spark, 'file_control')}/cardkey.ctl")
    return records


def _day_files(lines: DataFrame, pos_dt: _dt.date) -> DataFrame:
    from dropline.functions.dates import first_eight_digit_run
    return lines.where(first_eight_digit_run(F.col("file_name")) == F.lit(pos_dt.strftime("%Y%m%d")))


def body_key_file(spark: SparkSession, lines: DataFrame, service: KeyService, pos_dt: _dt.date,
                  generated: _dt.date, header_rows: int | None, footer_rows: int | None,
                  file_name: str) -> DataFrame:
    """The key table of one day from body keys: one row per distinct key."""
    # The date comes from the file names: of a constant date, plans would show the key made from it.
    keys = body_keys(lines, header_rows or 0, footer_rows or 0).select("file_date", "wrapped_key").distinct()
    table = build_key_table(keys, service, _date_text(F.col("file_date")))
    return table.select(F.lit(pos_dt.isoformat()).alias("date_of_key"),
                        F.lit(generated.isoformat()).alias("date_of_generated_key"), "encrypted_key",
                        F.col("wrapped_key").alias("hsm_key"), F.lit(file_name).alias("data_file_name"))


def write_key_file(spark: SparkSession, table: DataFrame, out_dir: str, job, pos_dt: _dt.date):
    """Write the key file (header, minimal quoting) after checking every key was unwrapped.

    Fails without writing anything when a key is missing. Returns the manifest of the new file.
    """
    from dropline.functions.render import Dialect
    from dropline.sinks.delimited import export_delimited
    from dropline.sources.files import file_manifest
    missing = table.where(F.col("encrypted_key").isNull()).count()
    if missing:
        raise KeyUnwrapError(f"{missing} key(s) cannot be unwrapped for {pos_dt}")
    dialect = Dialect(delimiter=job.delimiter or "|", quoting=job.quoting or "MINIMAL", header=True)
    res = export_delimited(table, out_dir, job.naming(pos_dt), 1, dialect, write_control=False,
                           order_by=[F.col(c).asc_nulls_first() for c in table.columns])
    return file_manifest(spark, paths=res.files)


class KeyFileRun:
    """Outcome of a key-file job: the key table, the day's manifest (key file added) and the status."""

    def __init__(self, table: DataFrame, manifest: DataFrame | None, status: str, message: str = ""):
        self.table, self.manifest, self.status, self.message = table, manifest, status, message


def run_key_file_job(spark: SparkSession, table: DataFrame, job, pos_dt: _dt.date, out_dir: str,
                     manifest: DataFrame | None = None, run_log: str | None = None) -> KeyFileRun:
    """Write the day's key file and add it to the manifest; a key that cannot be unwrapped fails the run.

    The key table is materialised once (without clear keys) so the check and the
    file see the same rows. With ``run_log``, status, message and manifest are logged there.
    """
    from dropline.sinks.runlog import append_run_log, failure_message, run_row
    stored = f"{new_work_dir(spark, 'key_table')}/table"
    table.write.mode("overwrite").parquet(stored)
    table = spark.read.parquet(stored)
    try:
        added = write_key_file(spark, table, out_dir, job, pos_dt)
        run = KeyFileRun(table, added if manifest is None else manifest.unionByName(added), "SUCCESS")
    except KeyUnwrapError as exc:
        run = KeyFileRun(table, manifest, "FAILED", failure_message(exc))
    if run_log:
        append_run_log(run_row(spark, job.job_nm, pos_dt.isoformat(), run.status, None, None, run.message, job.area_nm, 1,
                               target=out_dir, manifest=run.manifest), run_log)
    return run


def cardkey_body_key_file(spark: SparkSession, data_dir: str, job_nm: str = "inbnd_cardkey_body_d",
                          pos_dt: _dt.date = _dt.date(2024, 3, 28), generated: _dt.date = _dt.date(2024, 3, 29),
                          service: KeyService | None = None, work_dir: str | None = None) -> DataFrame:
    """A day's body key file: distinct body keys of the day's files, unwrapped once, re-encrypted.

    Writes the key file (unless a key cannot be unwrapped) and returns the key table.
    """
    job = load_job(spark, data_dir, job_nm)
    service = service or KeyTableService(read_table(spark, data_dir, VAULT))
    day = _day_files(_lines(spark, data_dir), pos_dt)
    table = body_key_file(spark, day, service, pos_dt, generated, job.header_rows, job.footer_rows,
                          job.naming(pos_dt).data_name())
    work = work_dir or new_work_dir(spark, job_nm)
    return run_key_file_job(spark, table, job, pos_dt, f"{work}/outbound/{job.area_nm}", run_log=f"{work}/run_log").table


def cardkey_header_key_file(spark: SparkSession, data_dir: str, job_nm: str = "inbnd_cardkey_header_d",
                            pos_dt: _dt.date = _dt.date(2024, 3, 28), generated: _dt.date = _dt.date(2024, 3, 29),
                            service: KeyService | None = None, work_dir: str | None = None) -> DataFrame:
    """A day's key table from the share key in line 1 of the day's first file (at most one row)."""
    job = load_job(spark, data_dir, job_nm)
    service = service or KeyTableService(read_table(spark, data_dir, VAULT))
    day = _day_files(_lines(spark, data_dir), pos_dt)
    first = day.select("file_name").agg(F.min("file_name").alias("file_name"))
    keys = header_keys(day.join(first, "file_name", "left_semi")).select("file_date", "wrapped_key").distinct()
    if day.limit(1).count() == 0:
        raise FileNotFoundError(f"no inbound file for {pos_dt}")
    table = build_key_table(keys, service, _date_text(F.col("file_date"))).select(F.lit(pos_dt.isoformat()).alias("date_of_key"),
                         F.lit(generated.isoformat()).alias("date_of_generated_key"), "encrypted_key",
                         F.lit(job.naming(pos_dt).data_name()).alias("data_file_name"))
    work = work_dir or new_work_dir(spark, job_nm)
    return run_key_file_job(spark, table, job, pos_dt, f"{work}/outbound/{job.area_nm}", run_log=f"{work}/run_log").table


# Reference SQL (DuckDB dialect) for the card-file queries. Lines are decoded with invalid bytes
# replaced, which keeps the ASCII record type, card number, header key and trailer fields in place.

_CARD_TEXT_SQL = """
t AS (SELECT file_name, line_no, decode(line, 'replace') AS text,
             count(*) OVER (PARTITION BY file_name) AS n FROM card_lines)
"""

TRAILER_COUNT_CHECK_SQL = "WITH " + _CARD_TEXT_SQL + r"""
SELECT file_name, CAST(greatest(n - 2, 0) AS BIGINT) AS body_lines,
       CASE WHEN starts_with(text, 'T01') AND regexp_matches(substr(text, 4, 10), '^[0-9]{10}$')
            THEN CAST(substr(text, 4, 10) AS BIGINT) END AS trailer_count,
       CASE WHEN NOT starts_with(text, 'T01') THEN 'no_trailer'
            WHEN regexp_matches(substr(text, 4, 10), '^[0-9]{10}$') AND CAST(substr(text, 4, 10) AS BIGINT) = n - 2
            THEN 'ok' ELSE 'mismatch' END AS status
FROM t WHERE line_no = n
"""

CARD_NUMBER_MASKING_SQL = "WITH " + _CARD_TEXT_SQL + """,
c AS (SELECT file_name, line_no, nullif(trim(substr(text, 4, 16)), '') AS card FROM t
      WHERE line_no > 1 AND line_no < n AND length(text) >= 4)
SELECT file_name, line_no, substr(card, 1, 6) || substr(repeat('*', 6), 1, greatest(least(length(card) - 6, 6), 0))
       || substr(card, 13, 4) AS masked
FROM c WHERE card IS NOT NULL
"""

FILE_DERIVED_CONTROL_SQL = r"""
WITH f AS (SELECT file_name, count(*) AS lines FROM card_lines GROUP BY 1),
k AS (SELECT file_name, lines,
             CASE WHEN regexp_matches(file_name, '^.*_([0-9]{8})_[0-9]+_([0-9]{8})\.[^.]*$')
                  THEN regexp_extract(file_name, '^.*_([0-9]{8})_[0-9]+_([0-9]{8})\.[^.]*$', 1) || '_'
                       || regexp_extract(file_name, '^.*_([0-9]{8})_[0-9]+_([0-9]{8})\.[^.]*$', 2)
                  ELSE nullif(regexp_extract(file_name, '^.*(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1), '') END AS d
      FROM f)
SELECT d AS date_of_data, CAST(sum(greatest(lines - 1, 0)) AS BIGINT) AS number_of_records,
       count(DISTINCT file_name) AS file_count,
       string_agg(DISTINCT file_name, ',' ORDER BY file_name) AS source_file_name
FROM k WHERE d IS NOT NULL GROUP BY d
"""

KEY_COLLECTION_SQL = "WITH " + _CARD_TEXT_SQL + r""",
fd AS (SELECT DISTINCT file_name, regexp_extract(file_name, '(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1) AS file_date
       FROM card_lines),
first AS (SELECT file_date, min(file_name) AS file_name FROM fd GROUP BY 1),
b AS (SELECT t.file_name, fd.file_date, nullif(trim(substr(text, 83, 32)), '') AS k FROM t JOIN fd USING (file_name)
      WHERE line_no > 1 AND line_no < n AND length(text) >= 83),
h AS (SELECT t.file_name, first.file_date, nullif(trim(substr(text, 66, 32)), '') AS k FROM t
      JOIN first USING (file_name) WHERE line_no = 1 AND length(text) >= 66)
SELECT 'body' AS mode, file_date, k AS wrapped_key, count(DISTINCT file_name) AS file_count FROM b
WHERE k IS NOT NULL AND file_date <> '' GROUP BY 2, 3
UNION ALL
SELECT 'header', file_date, k, count(DISTINCT file_name) FROM h WHERE k IS NOT NULL AND file_date <> '' GROUP BY 2, 3
"""

UNWRAP_FAILURES_SQL = "WITH " + _CARD_TEXT_SQL + """,
keys AS (SELECT file_name, nullif(trim(substr(text, 66, 32)), '') AS k FROM t
         WHERE line_no = 1 AND starts_with(text, 'H01') AND length(text) >= 66
         UNION ALL
         SELECT file_name, nullif(trim(substr(text, 83, 32)), '') FROM t
         WHERE line_no > 1 AND line_no < n AND length(text) >= 83)
SELECT k AS wrapped_key, count(DISTINCT file_name) AS file_count, min(file_name) AS first_file, count(*) AS line_count
FROM keys WHERE k IS NOT NULL AND k NOT IN (SELECT wrapped_key FROM key_vault) GROUP BY k
"""


def quarantine_failed_trailers(spark: SparkSession, lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the lines of files whose trailer count is wrong or missing to a new quarantine table.

    Returns the lines of the files that passed, for key collection.
    """
    status = trailer_status(lines)
    bad = status.where(F.col("status") != "ok").select("file_name", "status")
    lines.join(bad, "file_name").write.parquet(quarantine_path)
    return lines.join(bad.select("file_name"), "file_name", "left_anti")
