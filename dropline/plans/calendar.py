"""Calendar queries: the holiday calendar, dated file names and run-date resolution."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.dates import (business_calendar, date_parts, holiday_calendar as _holiday_calendar,
                                      render_date_format, shift_business_days, yyyymmdd)
from dropline.plans.common import holidays
from dropline.sources.tables import read_table


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holidays over all holiday files, with the number of files listing each."""
    return _holiday_calendar(read_table(spark, data_dir, "holiday_files"))


def _days(first: _dt.date, last: _dt.date) -> F.Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def dated_file_names(spark: SparkSession, data_dir: str, first: _dt.date = _dt.date(2024, 1, 1),
                     last: _dt.date = _dt.date(2024, 6, 30),
                     formats: tuple[str, ...] = ("YYYYMMDD", "YYYY-MM-DD", "YYYYMD")) -> DataFrame:
    """Every job's dated file pattern and control-file name for each day and date format."""
    jobs = read_table(spark, data_dir, "extract_jobs").select("job_nm", "base_file_name")
    grid = (jobs.withColumn("pos_dt", _days(first, last))
            .withColumn("date_format", F.explode(F.array(*[F.lit(f) for f in formats]))))
    text = None
    for f in formats:
        e = render_date_format(F.col("pos_dt"), f)
        text = F.when(F.col("date_format") == f, e) if text is None else text.when(F.col("date_format") == f, e)
    grid = grid.withColumn("date_text", text)
    stem = F.concat("base_file_name", F.lit("_"), "date_text")
    return grid.select("job_nm", "pos_dt", "date_format", "date_text",
                       F.concat(stem, F.lit("*")).alias("file_pattern"),
                       F.concat(stem, F.lit(".ctl")).alias("control_file_name"))


def run_date_resolution(spark: SparkSession, data_dir: str, first: _dt.date = _dt.date(2024, 1, 1),
                        last: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """Each job's business date, date parts and dated names for every run date in the range."""
    jobs = read_table(spark, data_dir, "extract_jobs")
    grid = jobs.withColumn("run_date", _days(first, last))
    max_off = jobs.agg(F.max(F.abs("date_offset"))).first()[0] or 0
    cal = business_calendar(grid, "run_date", holidays(spark, data_dir), int(max_off))
    shifted = shift_business_days(grid, "run_date", F.col("date_offset"), cal, "pos_dt")
    d = F.col("pos_dt")
    stem = F.concat("base_file_name", F.lit("_"), yyyymmdd(d))
    data_name = F.concat(stem, F.when(F.col("part_suffix").isNotNull(),
                                      F.concat(F.lit("_"), "part_suffix", F.lit("-0"))).otherwise(F.lit("")),
                         F.lit("."), "file_extension")
    return shifted.select("job_nm", "run_date", "pos_dt", *[c.alias(n) for n, c in date_parts(d).items()],
                          data_name.alias("data_file_name"), F.concat(stem, F.lit(".ctl")).alias("control_file_name"))


# Reference SQL (DuckDB dialect) for the calendar queries.

HOLIDAY_CALENDAR_SQL = """
SELECT CAST(x AS DATE) AS holiday, CAST(count(DISTINCT file_name) AS INTEGER) AS file_count
FROM (SELECT trim(line, ' \t\r\n') AS x, file_name FROM holiday_files) WHERE x <> '' GROUP BY 1
"""

DATED_FILE_NAMES_SQL = """
WITH d AS (SELECT CAST(g AS DATE) AS pos_dt
           FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) t(g)),
f AS (SELECT * FROM (VALUES ('YYYYMMDD'), ('YYYY-MM-DD'), ('YYYYMD')) v(date_format)),
g AS (SELECT j.job_nm, j.base_file_name, d.pos_dt, f.date_format,
             CASE f.date_format WHEN 'YYYYMMDD' THEN strftime(d.pos_dt, '%Y%m%d')
                                WHEN 'YYYY-MM-DD' THEN strftime(d.pos_dt, '%Y-%m-%d')
                                ELSE strftime(d.pos_dt, '%Y') || CAST(month(d.pos_dt) AS VARCHAR)
                                     || CAST(day(d.pos_dt) AS VARCHAR) END AS date_text
      FROM extract_jobs j, d, f)
SELECT job_nm, pos_dt, date_format, date_text, base_file_name || '_' || date_text || '*' AS file_pattern,
       base_file_name || '_' || date_text || '.ctl' AS control_file_name FROM g
"""

def _run_date_resolution_sql() -> str:
    from dropline.plans.purchase_refs import BUSINESS_CALENDAR_SQL
    return "WITH " + BUSINESS_CALENDAR_SQL + """,
r AS (SELECT j.*, CAST(g AS DATE) AS run_date FROM extract_jobs j,
      generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) t(g)),
s AS (SELECT r.*, t.d AS pos_dt FROM r JOIN cal3 c ON c.d = r.run_date
      JOIN cal3 t ON t.bd AND t.rk = c.rk + r.date_offset
                     + CASE WHEN NOT c.bd AND r.date_offset <= 0 THEN 1 ELSE 0 END)
SELECT job_nm, run_date, pos_dt, strftime(pos_dt, '%Y') AS ptn_yyyy, strftime(pos_dt, '%m') AS ptn_mm,
       strftime(pos_dt, '%d') AS ptn_dd, lpad(CAST(quarter(pos_dt) AS VARCHAR), 2, '0') AS ptn_qtr,
       CAST(year(pos_dt) + 543 AS VARCHAR) AS ptn_yyyy_be,
       base_file_name || '_' || strftime(pos_dt, '%Y%m%d')
         || CASE WHEN part_suffix IS NOT NULL THEN '_' || part_suffix || '-0' ELSE '' END
         || '.' || file_extension AS data_file_name,
       base_file_name || '_' || strftime(pos_dt, '%Y%m%d') || '.ctl' AS control_file_name
FROM s"""


RUN_DATE_RESOLUTION_SQL = _run_date_resolution_sql()
