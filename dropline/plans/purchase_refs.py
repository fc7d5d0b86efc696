"""Purchase-reference queries: source reads, the dated query, audits and the current-state merge."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.dates import business_calendar, date_parts, shift_business_days
from dropline.functions.masking import zero_pad
from dropline.operators.parts import all_columns_order, assign_parts
from dropline.plans.common import DEFAULT_CLOCK, holidays
from dropline.sources.tables import read_table

SOURCE = "purchase_refs"

# Source column names of the dated query, in order, and the table columns they come from.
DATED_QUERY_COLUMNS = [
    ("org_code", "OrgCode"), ("pur_ref_no", "PurRefNo"), ("pur_no", "PurNo"), ("client_code", "ClientCode"),
    ("debtor_code", "DebtorCode"), ("trns_date", "TrnsDate"), ("doc_date", "DocDate"), ("currency", "Currency"),
    ("fac_fee_amt", "FacFeeAmt"), ("fac_fee_wht", "FacFeeWht"), ("update_by", "UpdateBy"),
    ("update_date", "UpdateDate"), ("update_time", "UpdateTime"), ("version", "Version"),
    ("class_level", "ClassLevel"), ("maturity_date", "MaturityDate"), ("close_date", "CloseDate"),
    ("are_reverse_ar", "AREReverseAR"), ("are_reverse_ap", "AREReverseAP"),
    ("prev_are_reverse_ar", "PrevAREReverseAR"), ("prev_are_reverse_ap", "PrevAREReverseAP"),
]

DATED_QUERY_SQL = ("SELECT " + ", ".join(f"{c} AS {a}" for c, a in DATED_QUERY_COLUMNS)
                   + " FROM purchase_ref_view WHERE trns_date = :pos_dt")


SOURCE_READ_QUERY = "SELECT * FROM purchase_ref_view"


def purref_source_read(spark: SparkSession, data_dir: str, query: str = SOURCE_READ_QUERY) -> DataFrame:
    """The whole purchase-reference source with its declared schema, row for row.

    The source query runs against the registered view; query text that does not
    parse or resolve fails before any row is returned. The scan is split by file
    blocks, so the read is parallel whatever the source size.
    """
    return run_source_query(spark, read_table(spark, data_dir, SOURCE), "purchase_ref_view", query, {})


def run_source_query(spark: SparkSession, source: DataFrame, view: str, query: str, args: dict) -> DataFrame:
    """Run query text against a registered view with bound parameters (never spliced into the text).

    Invalid query text raises when the plan is analysed, before any row is returned.
    """
    source.createOrReplaceTempView(view)
    return spark.sql(query, args=args)


def purref_dated_query(spark: SparkSession, data_dir: str, pos_dt: _dt.date = _dt.date(2024, 3, 28)) -> DataFrame:
    """One business date's rows with the source's column list and names; remark is not selected."""
    return run_source_query(spark, read_table(spark, data_dir, SOURCE), "purchase_ref_view",
                            DATED_QUERY_SQL, {"pos_dt": pos_dt})


def query_control_record(spark: SparkSession, data_dir: str, pos_dt: str = "2024-03-28",
                         clock: _dt.datetime = DEFAULT_CLOCK,
                         names: tuple[str, str, str] = ("record_count", "timestamp", "pos_date"),
                         out_dir: str | None = None) -> DataFrame:
    """The SQL extract's control record: count of the date's rows, run clock and date, named by position.

    The record is also written as ``extrct_purref_<yyyyMMdd>.ctl`` (fully quoted, with
    header) into ``out_dir``; a rerun replaces that file.
    """
    from dropline.session import new_work_dir
    from dropline.sinks.control import write_control_record
    rows = read_table(spark, data_dir, SOURCE).where(F.col("trns_date") == F.lit(pos_dt).cast("date"))
    epoch = int(clock.replace(tzinfo=_dt.timezone.utc).timestamp())
    record = rows.agg(F.count(F.lit(1)), F.timestamp_seconds(F.lit(epoch)), F.lit(pos_dt)).toDF(*names)
    out = out_dir or new_work_dir(spark, "query_control")
    write_control_record(spark, record, f"{out}/extrct_purref_{pos_dt.replace('-', '')}.ctl")
    return record


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that occur more than once.

    Equal rows have equal hashes, so only rows whose hash repeats are compared in
    full; of all others no more than the hash is shuffled. Grouping by all columns
    then treats nulls as equal, exactly the repeat rule.
    """
    df = read_table(spark, data_dir, SOURCE)
    row_hash = F.xxhash64(*df.columns)
    repeated = df.groupBy(row_hash.alias("_hash")).count().where("count > 1").select("_hash")
    suspects = df.withColumn("_hash", row_hash).join(repeated, "_hash", "left_semi")
    return (suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where("copies > 1")
            .select("pur_ref_no", "version", "trns_date", "copies"))


def late_row_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates with rows updated after the day their extract ran (trns_date + 1)."""
    df = read_table(spark, data_dir, SOURCE).select("trns_date", "update_date")
    late = F.col("update_date") > F.date_add("trns_date", 1)
    return (df.groupBy("trns_date")
            .agg(F.count(F.when(late, 1)).alias("late_rows"), F.count(F.lit(1)).alias("total_rows"),
                 F.max(F.when(late, F.col("update_date"))).alias("last_update_date"))
            .where("late_rows > 0"))


def approx_distinct_clients_per_date(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimates of distinct clients and debtors per business date."""
    df = read_table(spark, data_dir, SOURCE).select("trns_date", "client_code", "debtor_code")
    return df.groupBy("trns_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("client_code", rsd).alias("clients"),
        F.approx_count_distinct("debtor_code", rsd).alias("debtors"))


def zero_pad_identifiers(spark: SparkSession, data_dir: str, width: int = 12) -> DataFrame:
    """Distinct debtor codes zero-padded to ``width`` without truncation."""
    codes = read_table(spark, data_dir, SOURCE).select("debtor_code").where("debtor_code is not null").distinct()
    return codes.select("debtor_code", zero_pad(F.col("debtor_code"), width).alias("padded"))


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE).select("trns_date").where("trns_date is not null").distinct()


def date_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """String partition columns of every trns_date and doc_date value."""
    df = read_table(spark, data_dir, SOURCE)
    dates = (df.select(F.col("trns_date").alias("pos_dt"))
             .union(df.select(F.col("doc_date").alias("pos_dt")))
             .where("pos_dt is not null").distinct())
    return dates.select("pos_dt", *[c.alias(n) for n, c in date_parts(F.col("pos_dt")).items()])


def business_day_shift(spark: SparkSession, data_dir: str, offsets: tuple[int, ...] = (-2, -1, 0, 1, 2)) -> DataFrame:
    """Every distinct business date shifted by each offset, skipping weekends and holidays."""
    dates = business_dates(spark, data_dir)
    cal = business_calendar(dates, "trns_date", holidays(spark, data_dir), max(abs(n) for n in offsets))
    grid = dates.withColumn("n", F.explode(F.array(*[F.lit(n) for n in offsets])))
    return (shift_business_days(grid, "trns_date", F.col("n"), cal, "shifted", "is_business_day")
            .select("trns_date", F.col("n").cast("int"), "shifted", "is_business_day"))


def numbered_parts(spark: SparkSession, data_dir: str, batch_size: int = 25000,
                   pos_dt: _dt.date = _dt.date(2024, 6, 28), base: str = "extrct_purref_full") -> DataFrame:
    """Part assignment of the whole table ordered by pur_ref_no, version, then all columns.

    One row per part with its size and first and last keys; every part but the
    last holds exactly ``batch_size`` rows.
    """
    df = read_table(spark, data_dir, SOURCE)
    parted = assign_parts(df, all_columns_order(df, ["pur_ref_no", "version"]), batch_size, keep=["pur_ref_no"])
    name = F.format_string(f"{base}_{pos_dt:%Y%m%d}_part-%d.csv", F.col("part_number"))
    stats = (parted.groupBy("part_number")
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.min_by("pur_ref_no", "row_ordinal").alias("first_pur_ref_no"),
                  F.max_by("pur_ref_no", "row_ordinal").alias("last_pur_ref_no")))
    empty = spark.createDataFrame([(0, 0, None, None)],
                                  "part_number int, row_count bigint, first_pur_ref_no string, last_pur_ref_no string")
    stats = stats.unionByName(empty.join(stats.select("part_number"), "part_number", "left_anti"))
    return stats.select("part_number", name.alias("file_name"), "row_count", "first_pur_ref_no", "last_pur_ref_no")


def schema_date_filter(spark: SparkSession, data_dir: str, pos_dt: _dt.date = _dt.date(2024, 3, 28),
                       tables: tuple[str, ...] = ("run_log", "purchase_refs")) -> DataFrame:
    """Per table, the row count after the schema-driven date filter and whether a filter applied."""
    from dropline.functions.predicates import schema_date_predicate
    out = None
    for name in tables:
        df = read_table(spark, data_dir, name)
        pred = schema_date_predicate(df.schema, pos_dt)
        filtered = df.where(pred) if pred is not None else df
        row = filtered.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(pred is not None).alias("filtered"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def purref_current_state_merge(spark: SparkSession, data_dir: str, split: _dt.date = _dt.date(2024, 4, 1),
                               work_dir: str | None = None) -> DataFrame:
    """Newest version of every reference after merging two batches into a stored table."""
    from dropline.sinks.merge import merge_newest
    from dropline.session import new_work_dir
    df = read_table(spark, data_dir, SOURCE)
    table = f"{work_dir or new_work_dir(spark, 'purref_state')}/current_state"
    cols = ["pur_ref_no", "version", "trns_date", "client_code", "fac_fee_amt", "update_date", "update_time"]
    for batch in (df.where(F.col("trns_date") < F.lit(split)), df.where(~(F.col("trns_date") < F.lit(split)))):
        merge_newest(spark, batch.select(*cols), table, key="pur_ref_no")
    from dropline.sinks.merge import latest_snapshot
    return spark.read.parquet(latest_snapshot(spark, table)).select(
        "pur_ref_no", "version", "trns_date", "client_code", "fac_fee_amt", "update_date")


# Reference SQL (DuckDB dialect) over the source tables, used to check the queries above.

PURREF_SOURCE_READ_SQL = "SELECT * FROM purchase_refs"

PURREF_DATED_QUERY_SQL = ("SELECT " + ", ".join(f"{c} AS {a}" for c, a in DATED_QUERY_COLUMNS)
                          + " FROM purchase_refs WHERE trns_date = DATE '2024-03-28'")

QUERY_CONTROL_RECORD_SQL = """
SELECT count(*) AS record_count, TIMESTAMP '2024-03-29 02:00:00' AS "timestamp", '2024-03-28' AS pos_date
FROM purchase_refs WHERE trns_date = DATE '2024-03-28'
"""

DUPLICATE_ROW_AUDIT_SQL = """
SELECT pur_ref_no, version, trns_date, count(*) AS copies
FROM purchase_refs
GROUP BY pur_ref_no, org_code, pur_no, client_code, debtor_code, trns_date, doc_date, currency, fac_fee_amt,
         fac_fee_wht, update_by, update_date, update_time, version, class_level, maturity_date, close_date,
         are_reverse_ar, are_reverse_ap, prev_are_reverse_ar, prev_are_reverse_ap, remark
HAVING count(*) > 1
"""

LATE_ROW_DATES_SQL = """
SELECT trns_date,
       count(*) FILTER (WHERE update_date > trns_date + INTERVAL 1 DAY) AS late_rows,
       count(*) AS total_rows,
       max(update_date) FILTER (WHERE update_date > trns_date + INTERVAL 1 DAY) AS last_update_date
FROM purchase_refs GROUP BY trns_date
HAVING count(*) FILTER (WHERE update_date > trns_date + INTERVAL 1 DAY) > 0
"""

DISTINCT_CLIENTS_PER_DATE_SQL = """
SELECT trns_date, count(*) AS rows, count(DISTINCT client_code) AS clients, count(DISTINCT debtor_code) AS debtors
FROM purchase_refs GROUP BY trns_date
"""

ZERO_PAD_IDENTIFIERS_SQL = """
SELECT debtor_code,
       lpad(replace(debtor_code, ' ', '0'), CAST(greatest(length(debtor_code), 12) AS INTEGER), '0') AS padded
FROM (SELECT DISTINCT debtor_code FROM purchase_refs WHERE debtor_code IS NOT NULL)
"""

DATE_PARTITION_COLUMNS_SQL = """
SELECT d AS pos_dt, strftime(d, '%Y') AS ptn_yyyy, strftime(d, '%m') AS ptn_mm, strftime(d, '%d') AS ptn_dd,
       lpad(CAST(quarter(d) AS VARCHAR), 2, '0') AS ptn_qtr, CAST(year(d) + 543 AS VARCHAR) AS ptn_yyyy_be
FROM (SELECT trns_date AS d FROM purchase_refs UNION SELECT doc_date FROM purchase_refs) WHERE d IS NOT NULL
"""

BUSINESS_CALENDAR_SQL = """
hol AS (SELECT DISTINCT CAST(trim(line, ' \t\r\n') AS DATE) AS d FROM holiday_files
        WHERE trim(line, ' \t\r\n') <> ''),
cal AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2021-01-01', DATE '2027-12-31', INTERVAL 1 DAY) t(g)),
cal2 AS (SELECT d, isodow(d) <= 5 AND d NOT IN (SELECT d FROM hol) AS bd FROM cal),
cal3 AS (SELECT d, bd, sum(CASE WHEN bd THEN 1 ELSE 0 END) OVER (ORDER BY d) AS rk FROM cal2)
"""

BUSINESS_DAY_SHIFT_SQL = "WITH " + BUSINESS_CALENDAR_SQL + """,
dates AS (SELECT DISTINCT trns_date FROM purchase_refs WHERE trns_date IS NOT NULL),
grid AS (SELECT trns_date, n FROM dates, (VALUES (-2), (-1), (0), (1), (2)) v(n))
SELECT g.trns_date, CAST(g.n AS INTEGER) AS n, t.d AS shifted, c.bd AS is_business_day
FROM grid g JOIN cal3 c ON c.d = g.trns_date
JOIN cal3 t ON t.bd AND t.rk = c.rk + g.n + CASE WHEN NOT c.bd AND g.n <= 0 THEN 1 ELSE 0 END
"""

NUMBERED_PARTS_SQL = """
WITH o AS (
  SELECT pur_ref_no, row_number() OVER (ORDER BY pur_ref_no ASC NULLS FIRST, version ASC NULLS FIRST,
      org_code ASC NULLS FIRST, pur_no ASC NULLS FIRST, client_code ASC NULLS FIRST, debtor_code ASC NULLS FIRST,
      trns_date ASC NULLS FIRST, doc_date ASC NULLS FIRST, currency ASC NULLS FIRST, fac_fee_amt ASC NULLS FIRST,
      fac_fee_wht ASC NULLS FIRST, update_by ASC NULLS FIRST, update_date ASC NULLS FIRST,
      update_time ASC NULLS FIRST, class_level ASC NULLS FIRST, maturity_date ASC NULLS FIRST,
      close_date ASC NULLS FIRST, are_reverse_ar ASC NULLS FIRST, are_reverse_ap ASC NULLS FIRST,
      prev_are_reverse_ar ASC NULLS FIRST, prev_are_reverse_ap ASC NULLS FIRST, remark ASC NULLS FIRST) - 1 AS i
  FROM purchase_refs)
SELECT CAST(i // 25000 AS INTEGER) AS part_number,
       'extrct_purref_full_20240628_part-' || CAST(i // 25000 AS VARCHAR) || '.csv' AS file_name,
       count(*) AS row_count, arg_min(pur_ref_no, i) AS first_pur_ref_no, arg_max(pur_ref_no, i) AS last_pur_ref_no
FROM o GROUP BY i // 25000
"""

SCHEMA_DATE_FILTER_SQL = """
SELECT 'run_log' AS table_name, true AS filtered, count(*) AS row_count FROM run_log WHERE pos_dt = '2024-03-28'
UNION ALL
SELECT 'purchase_refs', false, count(*) FROM purchase_refs
"""

CURRENT_STATE_MERGE_SQL = """
SELECT pur_ref_no, version, trns_date, client_code, fac_fee_amt, update_date FROM (
  SELECT *, row_number() OVER (PARTITION BY pur_ref_no ORDER BY version DESC NULLS LAST,
      update_date DESC NULLS LAST, update_time DESC NULLS LAST, trns_date DESC NULLS LAST,
      client_code DESC NULLS LAST, fac_fee_amt DESC NULLS LAST) AS rn
  FROM purchase_refs) WHERE rn = 1
"""
