"""Dated extracts: one business date of a source as numbered parts, control file, delivery, run log.

``run_dated_extract`` is the whole job: it resolves the business date from the
run date, selects that date's rows, exports exactly sized parts with a control
record counted from the written rows, delivers the parts and then the control
file, and appends a run-log row. The report reads the written parts back.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.functions.render import Dialect
from dropline.plans.common import DEFAULT_CLOCK, JobSpec, load_job, resolve_pos_dt
from dropline.session import fs, new_work_dir
from dropline.sinks.delimited import EmptyResultError, ExportResult, export_delimited
from dropline.sinks.delivery import deliver_files
from dropline.sinks.naming import DatedNaming
from dropline.sinks.publish import set_date_aside
from dropline.sinks.runlog import append_run_log, failure_message, run_rows
from dropline.sources.delimited import count_records, read_control_record
from dropline.sources.files import file_manifest
from dropline.sources.tables import read_table

PURCHASE_REF_SOURCE = "purchase_refs"

REPORT_SCHEMA = "part_number int, file_name string, row_count bigint, control_count bigint, reconciled boolean"


@dataclass
class ExtractRun:
    job: JobSpec
    pos_dt: _dt.date
    out_dir: str
    target_dir: str | None
    export: ExportResult | None
    status: str
    message: str = ""


def run_dated_extract(spark: SparkSession, job: JobSpec, source: DataFrame, pos_dt: _dt.date,
                      date_col: str | None, out_dir: str, target_dir: str | None = None,
                      run_log_path: str | None = None, clock: _dt.datetime = DEFAULT_CLOCK,
                      batch_size: int | None = None, order_by: list[Column] | None = None,
                      raise_on_failure: bool = True) -> ExtractRun:
    """Export ``source`` rows of ``pos_dt`` for ``job``; deliver to ``target_dir``; log the run.

    With ``date_col`` None the source is taken as already restricted to the date. After a failed run neither folder has
    files of the date in use: a receiver never finds a control file without its data, nor an earlier run's data.
    """
    rows = source if date_col is None else source.where(F.col(date_col) == F.lit(pos_dt))
    naming = job.naming(pos_dt)
    start, error = clock, None
    try:
        result = export_delimited(rows, out_dir, naming, batch_size or job.batch_size, job.dialect(),
                                  order_by=order_by, allow_zero_record=job.allow_zero_record, clock=clock)
        if target_dir is not None:
            deliver_in_order(spark, result, target_dir, naming)
        status, message = "SUCCESS", ""
    except Exception as exc:
        result, status, message, error = None, "FAILED", failure_message(exc), exc
        for folder in filter(None, (target_dir, out_dir)):
            set_date_aside(spark, folder, naming)
    if run_log_path is not None:
        files = [(st.path, st.length) for p in (result.files + [result.control_file] if result else [])
                 for st in fs(spark).list_files(p, False)]
        append_run_log(run_rows(spark, [{
            "job_nm": job.job_nm, "pos_dt": pos_dt.isoformat(), "job_status": status, "job_start_datetime": start,
            "job_end_datetime": clock, "job_message": message, "area_nm": job.area_nm, "job_seq": 1,
            "target_file_path": target_dir, "files": files or None}]), run_log_path)
    run = ExtractRun(job, pos_dt, out_dir, target_dir, result, status, message)
    if error is not None and (raise_on_failure or not isinstance(error, EmptyResultError)):
        raise error
    return run


def deliver_in_order(spark: SparkSession, result: ExportResult, target_dir: str, naming: DatedNaming) -> None:
    """Replace the date's files at the target: set them aside, control file first, then copy parts and control file.

    Fails if any copy is not completed.
    """
    set_date_aside(spark, target_dir, naming)
    for batch in (result.files, [result.control_file] if result.control_file else []):
        if not batch:
            continue
        manifest = spark.createDataFrame(
            [(p, f"{target_dir.rstrip('/')}/{p.rsplit('/', 1)[-1]}") for p in batch],
            "file_path string, target_path string")
        bad = deliver_files(manifest).where(F.col("status") != "Completed").select("file_path").collect()
        if bad:
            raise IOError(f"delivery failed for {[r.file_path for r in bad]}")


def part_report(spark: SparkSession, run: ExtractRun, dialect: Dialect | None = None,
                read_back: bool = True) -> DataFrame:
    """Rows per published part, the control count and whether they reconcile.

    With ``read_back`` the parts are parsed again (a full second read of the
    export); without it the rows per part come from the exact numbering (every
    part but the last holds ``batch_size`` rows) and only the control file is read.
    """
    if run.export is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    dialect = dialect or run.job.dialect()
    if read_back:
        counts = count_records(spark, run.export.files, dialect)
    else:
        n, parts = run.export.record_count, run.export.part_count
        size = -(-n // parts) if parts else 0
        b = run.export.batch_size or size
        counts = spark.createDataFrame(
            [(p.rsplit("/", 1)[-1], max(0, min(b, n - k * b))) for k, p in enumerate(run.export.files)],
            "file_name string, row_count bigint")
    control_count = read_control_record(spark, run.export.control_file, dialect).first()["record_count"]
    names = spark.createDataFrame([(k, run.job.naming(run.pos_dt).data_name(k)) for k in range(run.export.part_count)],
                                  "part_number int, file_name string")
    joined = names.join(counts, "file_name", "left")
    total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))
    return joined.select("part_number", "file_name", "row_count",
                         F.lit(control_count).cast("long").alias("control_count"),
                         (total == F.lit(control_count)).alias("reconciled"))


def daily_purref_extract(spark: SparkSession, data_dir: str, run_date: _dt.date = _dt.date(2024, 4, 1),
                         job_nm: str = "extrct_purref_d", work_dir: str | None = None) -> DataFrame:
    """The daily purchase-reference extract for the business day before ``run_date``.

    Parts are fully quoted pipe-delimited CSV in UTF-8 with CRLF line ends, ordered
    by all columns; returns one row per part with its read-back row count and the
    control count.
    """
    job = load_job(spark, data_dir, job_nm)
    pos_dt = resolve_pos_dt(spark, data_dir, run_date, job.date_offset)
    work = work_dir or new_work_dir(spark, job_nm)
    run = run_dated_extract(spark, job, read_table(spark, data_dir, PURCHASE_REF_SOURCE), pos_dt, "trns_date",
                            f"{work}/outbound/{job.area_nm}", f"{work}/lake/{job.area_nm}", f"{work}/run_log")
    return part_report(spark, run)


def empty_result_policy(spark: SparkSession, data_dir: str, pos_dt: _dt.date = _dt.date(2024, 7, 1),
                        jobs: tuple[str, ...] = ("extrct_purref_d", "extrct_purref_full_d"),
                        work_dir: str | None = None) -> DataFrame:
    """Each job run for a date: written, header-only part 0 when empty results are allowed, else failed."""
    work = work_dir or new_work_dir(spark, "empty_result_policy")
    source = read_table(spark, data_dir, PURCHASE_REF_SOURCE)
    rows = []
    for job_nm in jobs:
        job = load_job(spark, data_dir, job_nm)
        out = f"{work}/{job_nm}/outbound"
        run = run_dated_extract(spark, job, source, pos_dt, "trns_date", out, None, f"{work}/run_log",
                                raise_on_failure=False)
        n = run.export.record_count if run.export else 0
        outcome = "failed" if run.status != "SUCCESS" else ("written" if n > 0 else "header_only")
        naming = job.naming(pos_dt)
        files = [s for s in fs(spark).list_dir(out) if not s.is_dir and naming.owns(s.name)
                 and s.name != naming.control_name()]
        rows.append((job_nm, n, outcome, len(files)))
    return spark.createDataFrame(rows, "job_nm string, record_count bigint, outcome string, files int")


def date_range_backfill(spark: SparkSession, data_dir: str, first: _dt.date = _dt.date(2024, 3, 1),
                        last: _dt.date = _dt.date(2024, 3, 31), batch_size: int = 1000,
                        job_nm: str = "extrct_purref_d", work_dir: str | None = None) -> DataFrame:
    """The daily extract for every business day of a range, in one pass; parts and reconciliation per day."""
    from dropline.functions.dates import business_calendar
    from dropline.plans.common import holidays
    from dropline.sinks.delimited import export_delimited_by_date
    job = load_job(spark, data_dir, job_nm)
    span = spark.createDataFrame([(first,), (last,)], "d date")
    cal = business_calendar(span, "d", holidays(spark, data_dir))
    days = [r.day for r in cal.where(F.col("day").between(F.lit(first), F.lit(last)) & F.col("is_business_day"))
            .orderBy("day").collect()]
    work = work_dir or new_work_dir(spark, f"{job_nm}-backfill")
    out = f"{work}/outbound/{job.area_nm}"
    source = read_table(spark, data_dir, PURCHASE_REF_SOURCE).where(F.col("trns_date").isin(days))
    results = export_delimited_by_date(source, "trns_date", out, job.naming, batch_size, job.dialect(),
                                       columns=read_table(spark, data_dir, PURCHASE_REF_SOURCE).columns,
                                       allow_zero_record=job.allow_zero_record, clock=DEFAULT_CLOCK, dates=days)
    runs, report = [], []
    h = fs(spark)
    for d in days:
        res = results[d]
        ok = isinstance(res, ExportResult)
        files = [(st.path, st.length) for p in (res.files + [res.control_file] if ok else [])
                 for st in h.list_files(p, False)]
        runs.append({"job_nm": job.job_nm, "pos_dt": d.isoformat(), "job_status": "SUCCESS" if ok else "FAILED",
                     "job_start_datetime": DEFAULT_CLOCK, "job_end_datetime": DEFAULT_CLOCK,
                     "job_message": "" if ok else failure_message(res), "area_nm": job.area_nm, "job_seq": 1,
                     "files": files})
        if ok:
            report.append((d, res.files, res.control_file, res.part_count))
    append_run_log(run_rows(spark, runs), f"{work}/run_log")
    all_files = [p for _, files, _, _ in report for p in files]
    counts = count_records(spark, all_files, job.dialect())
    ctl_read = read_control_record(spark, [c for _, _, c, _ in report], job.dialect()).select(
        F.col("_metadata.file_name").alias("ctl_name"), F.col("record_count").alias("control_count"))
    ctl = spark.createDataFrame(
        [(d, ctlp.rsplit("/", 1)[-1], parts, job.naming(d).data_name(parts - 1)) for d, _, ctlp, parts in report],
        "pos_dt date, ctl_name string, part_count int, last_file string").join(ctl_read, "ctl_name")
    per_day = (counts.withColumn("pos_dt", F.to_date(F.regexp_extract("file_name", r"_([0-9]{8})_", 1), "yyyyMMdd"))
               .groupBy("pos_dt").agg(F.sum("row_count").alias("written")))
    last_rows = counts.select(F.col("file_name").alias("last_file"), F.col("row_count").alias("last_part_rows"))
    return (ctl.join(per_day, "pos_dt", "left").join(last_rows, "last_file", "left")
            .select("pos_dt", F.col("control_count").alias("record_count"), "part_count",
                    F.coalesce("last_part_rows", F.lit(0)).cast("long").alias("last_part_rows"),
                    (F.coalesce("written", F.lit(0)) == F.col("control_count")).alias("reconciled")))


def hot_client_extract(spark: SparkSession, data_dir: str, client: str = "C0000007",
                       run_date: _dt.date = _dt.date(2024, 4, 1), job_nm: str = "extrct_purref_hot_d",
                       batch_size: int | None = None, work_dir: str | None = None) -> DataFrame:
    """One client's rows of the business date as exactly sized parts; per part its rows and fee total.

    The sort that numbers rows range-partitions on all columns, so a client holding
    a large share of the rows is still spread over many tasks.
    """
    from dropline.functions.render import Dialect
    job = load_job(spark, data_dir, job_nm)
    pos_dt = resolve_pos_dt(spark, data_dir, run_date, job.date_offset)
    src = read_table(spark, data_dir, PURCHASE_REF_SOURCE).where(F.col("client_code") == F.lit(client))
    work = work_dir or new_work_dir(spark, job_nm)
    run = run_dated_extract(spark, job, src, pos_dt, "trns_date", f"{work}/outbound/{job.area_nm}", None,
                            f"{work}/run_log", batch_size=batch_size)
    dialect = job.dialect()
    from dropline.sources.delimited import read_delimited
    cols = read_table(spark, data_dir, PURCHASE_REF_SOURCE).columns
    back = read_delimited(spark, run.export.files, dialect, cols)
    fees = back.groupBy(F.col("part_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("fac_fee_amt").cast("decimal(18,2)")).alias("fee_total"))
    names = spark.createDataFrame([(k, job.naming(pos_dt).data_name(k)) for k in range(run.export.part_count)],
                                  "part_number int, file_name string")
    return names.join(fees, "file_name", "left").select(
        "part_number", "file_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("fee_total", F.lit(0)).cast("decimal(28,2)").alias("fee_total"))


def delimited_line_render(spark: SparkSession, data_dir: str, pos_dt: _dt.date = _dt.date(2024, 3, 28)) -> DataFrame:
    """The date's rows as byte-exact delimited lines: pipe, every field quoted, backslash escapes."""
    from dropline.functions.render import Dialect, render_line
    df = read_table(spark, data_dir, PURCHASE_REF_SOURCE).where(F.col("trns_date") == F.lit(pos_dt))
    return df.select("pur_ref_no", "version", render_line(df, df.columns, Dialect()).alias("line"))


def export_day(spark: SparkSession, data_dir: str, pos_dt: _dt.date, batch_size: int, out_dir: str,
               job_nm: str = "extrct_purref_d") -> ExportResult:
    """Export one date of purchase references with the job's dialect and names, ordered by all columns."""
    job = load_job(spark, data_dir, job_nm)
    rows = read_table(spark, data_dir, PURCHASE_REF_SOURCE).where(F.col("trns_date") == F.lit(pos_dt))
    return export_delimited(rows, out_dir, job.naming(pos_dt), batch_size, job.dialect(), clock=DEFAULT_CLOCK)


def delimited_read_back(spark: SparkSession, data_dir: str, pos_dt: _dt.date = _dt.date(2024, 3, 28),
                        batch_size: int = 500, work_dir: str | None = None) -> DataFrame:
    """Write the date's parts and control file, then read every value back exactly."""
    from dropline.sources.delimited import read_delimited
    out = f"{work_dir or new_work_dir(spark, 'read_back')}/out"
    res = export_day(spark, data_dir, pos_dt, batch_size, out)
    cols = read_table(spark, data_dir, PURCHASE_REF_SOURCE).columns
    back = read_delimited(spark, res.files, Dialect(), cols)
    control = read_control_record(spark, res.control_file).first()["record_count"]
    return back.select("part_file", "pur_ref_no", "pur_no", "client_code", "remark",
                       F.col("fac_fee_amt").cast("decimal(18,2)").alias("fac_fee_amt"),
                       F.lit(control).cast("long").alias("control_count"))


def extract_part_manifest(spark: SparkSession, data_dir: str, pos_dt: _dt.date = _dt.date(2024, 3, 28),
                          batch_size: int = 400, work_dir: str | None = None) -> DataFrame:
    """The manifest (name, size, records, time) of an extract's written parts and control file."""
    out = f"{work_dir or new_work_dir(spark, 'part_manifest')}/out"
    res = export_day(spark, data_dir, pos_dt, batch_size, out)
    manifest = file_manifest(spark, paths=res.files + [res.control_file]).withColumn(
        "file_name", F.substring_index("file_location", "/", -1))
    counts = count_records(spark, res.files, Dialect())
    control = read_control_record(spark, res.control_file).first()["record_count"]
    rows = counts.unionByName(spark.createDataFrame([(res.control_file.rsplit("/", 1)[-1], control)],
                                                    "file_name string, row_count bigint"))
    return manifest.join(rows, "file_name").select("file_name", F.col("file_size"), F.col("row_count").alias("rows"),
                                                   "file_created_datetime")


def folder_report(spark: SparkSession, folder: str, dialect: Dialect = Dialect()) -> DataFrame:
    """Every visible file of a folder with its data rows (record_count for control files)."""
    files = [s for s in fs(spark).list_dir(folder) if not s.is_dir and not s.name.startswith((".", "_"))]
    data = [s.path for s in files if not s.name.endswith(".ctl")]
    counts = count_records(spark, data, dialect)
    ctl_rows = [(s.name, read_control_record(spark, s.path, dialect).first()["record_count"])
                for s in files if s.name.endswith(".ctl")]
    return counts.unionByName(spark.createDataFrame(ctl_rows, "file_name string, row_count bigint"))


def full_table_export(spark: SparkSession, data_dir: str, table: str = "lineitem", batch_size: int = 100_000,
                      pos_dt: _dt.date = _dt.date(2024, 6, 28), work_dir: str | None = None) -> DataFrame:
    """Bulk export of a whole table as numbered parts ordered by all columns; per part rows read back.

    Rows that are equal in every column are interchangeable, so the order by all
    columns makes every part's content repeatable.
    """
    from dropline.sinks.naming import DatedNaming
    naming = DatedNaming(f"extrct_{table}_full", pos_dt, "csv", "part")
    df = read_table(spark, data_dir, table)
    out = f"{work_dir or new_work_dir(spark, f'{table}_export')}/out"
    res = export_delimited(df, out, naming, batch_size, Dialect(), clock=DEFAULT_CLOCK)
    job = JobSpec(f"extrct_{table}_full", "bulk", "table", table, naming.base, "part", batch_size, "csv", "|", "ALL",
                  True, True, False, 0, None, None, None)
    return part_report(spark, ExtractRun(job, pos_dt, out, None, res, "SUCCESS"))


# Reference SQL (DuckDB dialect) for the extract reports: rows of the date, cut into parts.

DAILY_PURREF_EXTRACT_SQL = """
WITH n AS (SELECT count(*) AS c FROM purchase_refs WHERE trns_date = DATE '2024-03-28'),
p AS (SELECT CAST(range AS INTEGER) AS part_number
      FROM range(0, CAST(greatest(ceil((SELECT c FROM n) / 100000.0), 1) AS BIGINT)))
SELECT part_number, 'extrct_purref_20240328_part-' || part_number || '.csv' AS file_name,
       CAST(least(100000, (SELECT c FROM n) - 100000 * part_number) AS BIGINT) AS row_count,
       (SELECT c FROM n) AS control_count, true AS reconciled
FROM p
"""

HOT_CLIENT_EXTRACT_SQL = """
WITH r AS (SELECT fac_fee_amt, row_number() OVER (ORDER BY pur_ref_no, org_code, pur_no, client_code, debtor_code,
              trns_date, doc_date, currency, fac_fee_amt, fac_fee_wht, update_by, update_date, update_time, version,
              class_level, maturity_date, close_date, are_reverse_ar, are_reverse_ap, prev_are_reverse_ar,
              prev_are_reverse_ap, remark) - 1 AS i
           FROM purchase_refs WHERE client_code = 'C0000007' AND trns_date = DATE '2024-03-28'),
g AS (SELECT CAST(i // 50000 AS INTEGER) AS part_number, count(*) AS row_count,
             CAST(coalesce(sum(fac_fee_amt), 0) AS DECIMAL(28, 2)) AS fee_total FROM r GROUP BY 1)
SELECT part_number, 'extrct_purref_hot_20240328_part-' || part_number || '.csv' AS file_name, row_count, fee_total
FROM g
UNION ALL
SELECT 0, 'extrct_purref_hot_20240328_part-0.csv', 0, CAST(0 AS DECIMAL(28, 2)) WHERE NOT EXISTS (SELECT 1 FROM r)
"""

DATE_RANGE_BACKFILL_SQL = """
WITH hol AS (SELECT DISTINCT CAST(trim(line, ' \t\r\n') AS DATE) AS d FROM holiday_files
             WHERE trim(line, ' \t\r\n') <> ''),
days AS (SELECT CAST(g AS DATE) AS pos_dt
         FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(g)
         WHERE isodow(g) <= 5 AND CAST(g AS DATE) NOT IN (SELECT d FROM hol)),
c AS (SELECT d.pos_dt, count(p.trns_date) AS record_count FROM days d
      LEFT JOIN purchase_refs p ON p.trns_date = d.pos_dt GROUP BY d.pos_dt)
SELECT pos_dt, record_count, CAST(greatest(ceil(record_count / 1000.0), 1) AS INTEGER) AS part_count,
       CAST(CASE WHEN record_count = 0 THEN 0 ELSE record_count - 1000 * ((record_count - 1) // 1000) END AS BIGINT)
         AS last_part_rows,
       true AS reconciled
FROM c
"""

EMPTY_RESULT_POLICY_SQL = """
WITH n AS (SELECT count(*) AS c FROM purchase_refs WHERE trns_date = DATE '2024-07-01')
SELECT j.job_nm, n.c AS record_count,
       CASE WHEN n.c > 0 THEN 'written' WHEN j.allow_zero_record THEN 'header_only' ELSE 'failed' END AS outcome,
       CAST(CASE WHEN n.c > 0 THEN greatest(ceil(n.c / j.batch_size), 1) WHEN j.allow_zero_record THEN 1 ELSE 0 END
            AS INTEGER) AS files
FROM extract_jobs j, n WHERE j.job_nm IN ('extrct_purref_d', 'extrct_purref_full_d')
"""
