"""Campaign-document queries: scans, projections, flattening, discovery, checks and document extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.functions.documents import (campaign_fields, flatten_fields, is_json_object, json_object, normalise_documents,
                                          parse_once, promote_iso_utc, top_level_text, valid_date_text)
from dropline.plans.common import DEFAULT_CLOCK, load_job, resolve_pos_dt
from dropline.session import new_work_dir, ship_package
from dropline.sources.tables import read_table

DOCS = "campaign_docs"

# Delivery columns of the flattened campaign extract, in order.
TIER_FIELDS = ["tier_id", "tier_name", "start_progress", "end_progress", "unit", "point_amount", "group_id", "remain"]
SCALAR_FIELDS = ["campaign_id", "cis_id", "campaign_name"]

RAGGED_COLUMNS = ["campaign_id", "cis_id", "campaign_name", "updated_at", "pos_dt", "channel", "tiers", "owner"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCS)


def variant_docs(docs: DataFrame) -> DataFrame:
    """Documents parsed once into a VARIANT ``v`` with ``parsed`` (one JSON object) and the typed record ``c``."""
    df = parse_once(docs, json_object(F.col("doc")), "v").withColumn("parsed", F.col("v").isNotNull())
    fields = campaign_fields(F.col("v"))
    return df.withColumn("c", F.when(F.col("parsed"), F.struct(*[c.alias(n) for n, c in fields.items()])))


def parsed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are one JSON object, with the typed record in ``c`` (each document parsed once)."""
    return variant_docs(_docs(spark, data_dir)).where("parsed")


def campaign_doc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document parsed into a typed record; documents that do not parse keep only their id."""
    df = variant_docs(_docs(spark, data_dir))
    created = F.date_trunc("millisecond", F.try_to_timestamp(F.col("c.created_at"))).cast("timestamp")
    return df.select("doc_id", "parsed", F.col("c.oid").alias("oid"),
                     *[F.col(f"c.{n}").alias(n) for n in SCALAR_FIELDS], F.col("c.pos_dt").alias("pos_dt"),
                     created.alias("created_at"), F.col("c.tiers").alias("tiers"))


def first_tier_projection(parsed: DataFrame) -> DataFrame:
    """Scalar fields plus element 0 of ``tiers`` (null for a missing, null or empty array)."""
    first = F.get(F.col("c.tiers"), 0)
    return parsed.select(F.col("c.oid").alias("_id"), *[F.col(f"c.{n}").alias(n) for n in SCALAR_FIELDS],
                         *[first[f].alias(f"tier_{f}") for f in TIER_FIELDS])


def tier_first_element_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_tier_projection(parsed_docs(spark, data_dir))


def run_stamp_fields(spark: SparkSession, data_dir: str, pos_date: str = "2024-03-28",
                     clock: _dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Every document with the run's business date and the given run clock (UTC) added."""
    epoch = int(clock.replace(tzinfo=_dt.timezone.utc).timestamp())
    return _docs(spark, data_dir).select("doc_id", F.lit(pos_date).alias("pos_date"),
                                         F.timestamp_seconds(F.lit(epoch)).alias("run_time"), "doc")


def ragged_document_flatten(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Documents aligned to a column list by top-level field name."""
    names = columns or RAGGED_COLUMNS
    df = parse_once(_docs(spark, data_dir), top_level_text(F.col("doc")), "m").where("m is not null")
    return df.select("doc_id", *flatten_fields(F.col("m"), names))


def document_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of top-level keys in first-seen order over documents ordered by ingestion time, then id.

    Keys keep their order in the document. Per key a partial aggregate keeps
    the earliest (ingested_at, doc_id, position); only the distinct keys are ranked.
    """
    df = _docs(spark, data_dir)
    keys = df.select("doc_id", "ingested_at",
                     F.posexplode(F.map_keys(top_level_text(F.col("doc")))).alias("pos", "field_name"))
    per = keys.groupBy("field_name").agg(F.min(F.struct("ingested_at", "doc_id", "pos")).alias("_f"),
                                         F.countDistinct("doc_id").alias("doc_count"))
    w = Window.orderBy(F.col("_f.ingested_at"), F.col("_f.doc_id"), F.col("_f.pos"))
    return per.select("field_name", F.col("_f.doc_id").alias("first_doc_id"),
                      F.row_number().over(w).cast("int").alias("position"), "doc_count")


def iso_timestamp_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """``updated_at`` promoted to an instant when it is ISO-8601 UTC text, else left as text only."""
    df = parse_once(_docs(spark, data_dir), top_level_text(F.col("doc")), "m").where("m is not null")
    raw = F.element_at(F.col("m"), F.lit("updated_at"))
    return df.select("doc_id", raw.alias("updated_raw"), promote_iso_utc(raw).alias("updated_ts")) \
        .withColumn("promoted", F.col("updated_ts").isNotNull())


def document_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended JSON rewritten into plain compact JSON at any depth, key order kept."""
    ship_package(spark)
    out = _docs(spark, data_dir).select("doc_id", normalise_documents(F.col("doc")).alias("doc_json"))
    return out.where(F.col("doc_json").isNotNull())


def docs_of_date(spark: SparkSession, data_dir: str, pos_dt: str) -> DataFrame:
    return parsed_docs(spark, data_dir).where(F.col("c.pos_dt") == F.lit(pos_dt))


def document_control_record(spark: SparkSession, data_dir: str, pos_dt: str = "2024-03-28",
                            clock: _dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Count of the date's documents with the run clock and date, picked by field name."""
    from dropline.sinks.control import write_control_record
    epoch = int(clock.replace(tzinfo=_dt.timezone.utc).timestamp())
    record = docs_of_date(spark, data_dir, pos_dt).agg(
        F.count(F.lit(1)).alias("record_count"), F.timestamp_seconds(F.lit(epoch)).alias("timestamp"),
        F.lit(pos_dt).alias("pos_date"))
    write_control_record(spark, record, f"{new_work_dir(spark, 'document_control')}/"
                                        f"extrct_campaign_ctl_{pos_dt.replace('-', '')}.ctl")
    return record


def quarantine_reasons(docs: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check (not_json, id_mismatch, no_pos_dt, bad_tiers) or null."""
    docs = parse_once(docs, json_object(F.col("doc")), "_v")
    v = F.col("_v")
    oid = F.try_variant_get(v, '$._id["$oid"]', "string")
    pos = F.try_variant_get(v, "$.pos_dt", "string")
    tiers = F.try_variant_get(v, "$.tiers", "variant")
    bad_tiers = tiers.isNotNull() & ~F.is_variant_null(tiers) & ~F.schema_of_variant(tiers).startswith("ARRAY")
    reason = (F.when(v.isNull(), "not_json")
              .when(oid.isNull() | (oid != F.col("doc_id")), "id_mismatch")
              .when(pos.isNull() | ~valid_date_text(pos), "no_pos_dt")
              .when(bad_tiers, "bad_tiers"))
    return docs.withColumn("reason", reason).drop("_v")


def valid_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every check, to be passed on to extraction."""
    return quarantine_reasons(docs).where(F.col("reason").isNull()).drop("reason")


def document_parse_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Documents failing a check, with the first failing reason; they are written to a quarantine folder."""
    checked = quarantine_reasons(_docs(spark, data_dir))
    out = f"{work_dir or new_work_dir(spark, 'doc_quarantine')}/quarantine"
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("doc_id", "reason", "ingested_at")


def late_documents_by_date(spark: SparkSession, data_dir: str, cutoff_hour: int = 6) -> DataFrame:
    """Business dates with documents ingested after their extract ran (d + 1 day at ``cutoff_hour``)."""
    df = parsed_docs(spark, data_dir).where(valid_date_text(F.col("c.pos_dt")))
    d = F.to_date(F.col("c.pos_dt"))
    cutoff = F.date_add(d, 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {cutoff_hour} HOURS")
    late = F.col("ingested_at") > cutoff
    return (df.select(d.alias("pos_dt"), "ingested_at", late.alias("late"))
            .groupBy("pos_dt").agg(F.count(F.when(F.col("late"), 1)).alias("late_docs"),
                                   F.count(F.lit(1)).alias("total_docs"),
                                   F.max(F.when(F.col("late"), F.col("ingested_at"))).alias("last_ingested_at"))
            .where("late_docs > 0"))


def first_documents_by_id(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """The ``n`` documents with the smallest ids, projected to the delivery columns (top-k by id)."""
    df = parsed_docs(spark, data_dir).orderBy("doc_id").limit(n)
    tiers = F.col("c.tiers")
    return df.select("doc_id", *[F.col(f"c.{x}").alias(x) for x in SCALAR_FIELDS],
                     F.when(tiers.isNotNull(), F.size(tiers)).cast("int").alias("tier_count"))


def json_array_parts(spark: SparkSession, data_dir: str, batch_size: int = 2000,
                     pos_dt: _dt.date = _dt.date(2024, 6, 28), work_dir: str | None = None) -> DataFrame:
    """All parsed documents as numbered JSON-array files; stats read back from the written files."""
    from dropline.sinks.json_parts import export_json_arrays, json_part_stats
    from dropline.sinks.naming import DatedNaming
    naming = DatedNaming("extrct_campaign_js", pos_dt, "json", "part")
    docs = _docs(spark, data_dir).where(is_json_object(F.col("doc"))).select("doc_id", "doc")
    out = f"{work_dir or new_work_dir(spark, 'json_parts')}/out"
    res = export_json_arrays(docs, "doc", out, naming, batch_size, [F.col("doc_id")])
    stats = json_part_stats(spark, res.files)
    names = spark.createDataFrame([(k, naming.data_name(k)) for k in range(res.part_count)],
                                  "part_number int, file_name string")
    return names.join(stats, "file_name", "left").select("part_number", "file_name", "doc_count", "null_fields")


def daily_campaign_csv_extract(spark: SparkSession, data_dir: str, run_date: _dt.date = _dt.date(2024, 4, 1),
                               job_nm: str = "extrct_campaign_csv_d", work_dir: str | None = None) -> DataFrame:
    """The day's documents flattened to fixed columns as pipe-delimited parts with a document control record."""
    from dropline.plans.extracts import part_report, run_dated_extract
    job = load_job(spark, data_dir, job_nm)
    pos_dt = resolve_pos_dt(spark, data_dir, run_date, job.date_offset)
    rows = first_tier_projection(docs_of_date(spark, data_dir, pos_dt.isoformat()))
    work = work_dir or new_work_dir(spark, job_nm)
    run = run_dated_extract(spark, job, rows, pos_dt, None, f"{work}/outbound/{job.area_nm}", None,
                            f"{work}/run_log", order_by=[F.col("_id").asc_nulls_first()])
    return part_report(spark, run)


def daily_campaign_json_extract(spark: SparkSession, data_dir: str, run_date: _dt.date = _dt.date(2024, 4, 1),
                                job_nm: str = "extrct_campaign_json_d", work_dir: str | None = None) -> DataFrame:
    """The day's documents, normalised, as numbered JSON-array parts; one row per part read back."""
    from dropline.sinks.json_parts import export_json_arrays, json_part_stats
    from dropline.sinks.runlog import append_run_log, run_row
    from dropline.sources.files import file_manifest
    ship_package(spark)
    job = load_job(spark, data_dir, job_nm)
    pos_dt = resolve_pos_dt(spark, data_dir, run_date, job.date_offset)
    docs = docs_of_date(spark, data_dir, pos_dt.isoformat()).select(
        "doc_id", normalise_documents(F.col("doc")).alias("doc_json"))
    naming = job.naming(pos_dt)
    work = work_dir or new_work_dir(spark, job_nm)
    res = export_json_arrays(docs, "doc_json", f"{work}/outbound/{job.area_nm}", naming, job.batch_size,
                             [F.col("doc_id")])
    append_run_log(run_row(spark, job.job_nm, pos_dt.isoformat(), "SUCCESS", DEFAULT_CLOCK, DEFAULT_CLOCK, None,
                           job.area_nm, 1, manifest=file_manifest(spark, paths=res.files)), f"{work}/run_log")
    stats = json_part_stats(spark, res.files)
    names = spark.createDataFrame([(k, naming.data_name(k)) for k in range(res.part_count)],
                                  "part_number int, file_name string")
    return names.join(stats, "file_name", "left").select("part_number", "file_name", "doc_count", "first_doc_id")


# Reference SQL (DuckDB dialect) for the document queries.

_VALID_DOC = "coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false)"

RUN_STAMP_FIELDS_SQL = """
SELECT doc_id, '2024-03-28' AS pos_date, TIMESTAMP '2024-03-29 02:00:00' AS run_time, doc FROM campaign_docs
"""

DOCUMENT_CONTROL_RECORD_SQL = f"""
SELECT count(*) AS record_count, TIMESTAMP '2024-03-29 02:00:00' AS "timestamp", '2024-03-28' AS pos_date
FROM campaign_docs WHERE {_VALID_DOC} AND json_extract_string(doc, '$.pos_dt') = '2024-03-28'
"""

FIRST_DOCUMENTS_BY_ID_SQL = f"""
SELECT doc_id, json_extract_string(doc, '$.campaign_id') AS campaign_id, json_extract_string(doc, '$.cis_id') AS cis_id,
       json_extract_string(doc, '$.campaign_name') AS campaign_name,
       CAST(CASE WHEN json_type(doc, '$.tiers') = 'ARRAY' THEN json_array_length(doc, '$.tiers') END AS INTEGER)
         AS tier_count
FROM campaign_docs WHERE {_VALID_DOC} ORDER BY doc_id LIMIT 300
"""

LATE_DOCUMENTS_BY_DATE_SQL = rf"""
WITH d AS (SELECT json_extract_string(doc, '$.pos_dt') AS p, ingested_at FROM campaign_docs WHERE {_VALID_DOC}),
v AS (SELECT CAST(p AS DATE) AS pos_dt, ingested_at FROM d
      WHERE regexp_matches(p, '^\d{{4}}-\d{{2}}-\d{{2}}$') AND try_cast(p AS DATE) IS NOT NULL)
SELECT pos_dt, count(*) FILTER (WHERE ingested_at > pos_dt + INTERVAL 1 DAY + INTERVAL 6 HOUR) AS late_docs,
       count(*) AS total_docs,
       max(ingested_at) FILTER (WHERE ingested_at > pos_dt + INTERVAL 1 DAY + INTERVAL 6 HOUR) AS last_ingested_at
FROM v GROUP BY pos_dt HAVING count(*) FILTER (WHERE ingested_at > pos_dt + INTERVAL 1 DAY + INTERVAL 6 HOUR) > 0
"""

TIER_FIRST_ELEMENT_SQL = f"""
SELECT json_extract_string(doc, '$._id."$oid"') AS _id, json_extract_string(doc, '$.campaign_id') AS campaign_id,
       json_extract_string(doc, '$.cis_id') AS cis_id, json_extract_string(doc, '$.campaign_name') AS campaign_name,
       json_extract_string(doc, '$.tiers[0].tier_id') AS tier_tier_id,
       json_extract_string(doc, '$.tiers[0].tier_name') AS tier_tier_name,
       TRY_CAST(json_extract(doc, '$.tiers[0].start_progress') AS DOUBLE) AS tier_start_progress,
       TRY_CAST(json_extract(doc, '$.tiers[0].end_progress') AS DOUBLE) AS tier_end_progress,
       json_extract_string(doc, '$.tiers[0].unit') AS tier_unit,
       TRY_CAST(json_extract(doc, '$.tiers[0].point_amount') AS BIGINT) AS tier_point_amount,
       json_extract_string(doc, '$.tiers[0].group_id') AS tier_group_id,
       TRY_CAST(json_extract(doc, '$.tiers[0].remain') AS BIGINT) AS tier_remain
FROM campaign_docs WHERE {_VALID_DOC}
"""

ISO_TIMESTAMP_PROMOTION_SQL = rf"""
WITH d AS (SELECT doc_id, json_extract_string(doc, '$.updated_at') AS r FROM campaign_docs WHERE {_VALID_DOC})
SELECT doc_id, r AS updated_raw,
       CASE WHEN regexp_matches(r, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?Z$')
            THEN CAST(replace(replace(r, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS updated_ts,
       regexp_matches(coalesce(r, ''), '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?Z$') AS promoted
FROM d
"""

DOCUMENT_FIELD_DISCOVERY_SQL = f"""
WITH d AS (SELECT doc_id, ingested_at, json_keys(doc) AS ks FROM campaign_docs WHERE {_VALID_DOC}),
k AS (SELECT doc_id, ingested_at, unnest(ks) AS field_name, unnest(generate_series(1, len(ks))) AS pos FROM d),
f AS (SELECT field_name, min((ingested_at, doc_id, pos)) AS fk, count(DISTINCT doc_id) AS doc_count FROM k GROUP BY 1)
SELECT field_name, fk[2] AS first_doc_id, CAST(row_number() OVER (ORDER BY fk) AS INTEGER) AS position, doc_count
FROM f
"""

DOCUMENT_PARSE_QUARANTINE_SQL = rf"""
SELECT doc_id, reason, ingested_at FROM (
  SELECT doc_id, ingested_at, CASE
    WHEN NOT {_VALID_DOC} THEN 'not_json'
    WHEN json_extract_string(doc, '$._id."$oid"') IS NULL
      OR json_extract_string(doc, '$._id."$oid"') <> doc_id THEN 'id_mismatch'
    WHEN json_extract_string(doc, '$.pos_dt') IS NULL
      OR NOT regexp_matches(json_extract_string(doc, '$.pos_dt'), '^\d{{4}}-\d{{2}}-\d{{2}}$')
      OR try_cast(json_extract_string(doc, '$.pos_dt') AS DATE) IS NULL THEN 'no_pos_dt'
    WHEN json_type(doc, '$.tiers') IS NOT NULL AND json_type(doc, '$.tiers') NOT IN ('ARRAY', 'NULL') THEN 'bad_tiers'
  END AS reason FROM campaign_docs) WHERE reason IS NOT NULL
"""

DAILY_CAMPAIGN_CSV_EXTRACT_SQL = f"""
WITH n AS (SELECT count(*) AS c FROM campaign_docs
           WHERE {_VALID_DOC} AND json_extract_string(doc, '$.pos_dt') = '2024-03-28'),
p AS (SELECT CAST(range AS INTEGER) AS part_number
      FROM range(0, CAST(greatest(ceil((SELECT c FROM n) / 10000.0), 1) AS BIGINT)))
SELECT part_number, 'extrct_campaign_20240328_part-' || part_number || '.csv' AS file_name,
       CAST(least(10000, (SELECT c FROM n) - 10000 * part_number) AS BIGINT) AS row_count,
       (SELECT c FROM n) AS control_count, true AS reconciled
FROM p
"""
