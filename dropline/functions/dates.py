"""Business dates: holiday calendars, business-day shifts, date parts and dated names.

The calendar is a small table with one row per calendar day over the span of
the input dates (plus a margin), so its size is bounded by the number of days,
never by the number of data rows. It is broadcast into the joins that use it.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Characters stripped around a holiday line: blanks, tabs, CR and LF.
_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"

# Margin in calendar days added around the input span before a shift, on top of
# one week per business day of offset; long holiday runs stay inside it.
_CALENDAR_MARGIN_DAYS = 400


def clean_line(col: Column) -> Column:
    """Trim blanks, tabs, CR and LF from both ends of a text line."""
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def parse_holiday_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Turn holiday-file lines into dates; blank lines are skipped, bad dates fail the job.

    Returns the input columns plus ``holiday`` (DATE).
    """
    text = clean_line(F.col(line_col))
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull()
    return (lines.withColumn("_text", text)
            .where(F.col("_text") != "")
            .withColumn("holiday", F.when(strict, parsed).otherwise(
                F.raise_error(F.concat(F.lit("invalid holiday date: "), F.col("_text")))).cast("date"))
            .drop("_text"))


def holiday_calendar(lines: DataFrame, line_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """Distinct holidays with the number of distinct files that list each one."""
    return (parse_holiday_lines(lines, line_col)
            .groupBy("holiday")
            .agg(F.countDistinct(file_col).cast("int").alias("file_count")))


def read_holiday_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read holiday text files into (file_name, line) rows."""
    return (spark.read.text(path_glob)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))


def is_weekday(d: Column) -> Column:
    """Monday to Friday (dayofweek: 1 = Sunday ... 7 = Saturday)."""
    return ~F.dayofweek(d).isin(1, 7)


def business_calendar(dates: DataFrame, date_col: str, holidays: DataFrame,
                      max_abs_offset: int = 0) -> DataFrame:
    """One row per calendar day spanning ``dates`` with a margin: (day, is_business_day, bd_rank).

    ``bd_rank`` counts business days up to and including the day. The span comes
    from a min/max aggregate of the input, so nothing is collected to the driver.
    The ranking window runs over the calendar only (bounded by the day span).
    """
    margin = _CALENDAR_MARGIN_DAYS + 7 * (abs(max_abs_offset) + 1)
    span = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence(F.date_sub("lo", margin), F.date_add("hi", margin))).alias("day"))
    hol = holidays.select(F.col("holiday").alias("day")).distinct().withColumn("_hol", F.lit(True))
    cal = (days.join(F.broadcast(hol), "day", "left")
           .withColumn("is_business_day", is_weekday(F.col("day")) & F.col("_hol").isNull())
           .drop("_hol"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.withColumn("bd_rank", F.sum(F.col("is_business_day").cast("long")).over(w))


def shift_business_days(df: DataFrame, date_col: str, offset: Column | int, calendar: DataFrame,
                        out_col: str = "shifted", flag_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the business day ``offset`` business days from ``date_col``.

    With rank(d) the number of business days up to and including d, the result is
    the business day of rank rank(d) + n, plus one when d is not a business day and
    n <= 0: a Saturday goes to Friday for -1 and to Monday for 0 and +1.
    """
    n = offset if isinstance(offset, Column) else F.lit(offset)
    cal = F.broadcast(calendar.select(F.col("day").alias("_d"), F.col("is_business_day").alias("_bd"),
                                      F.col("bd_rank").alias("_rank")))
    bdays = F.broadcast(calendar.where("is_business_day")
                        .select(F.col("day").alias(out_col), F.col("bd_rank").alias("_target")))
    out = (df.withColumn("_n", n)
           .join(cal, F.col(date_col) == F.col("_d"), "left")
           .withColumn("_target", F.col("_rank") + F.col("_n")
                       + F.when(~F.col("_bd") & (F.col("_n") <= 0), 1).otherwise(0))
           .join(bdays, "_target", "left"))
    if flag_col:
        out = out.withColumn(flag_col, F.col("_bd"))
    return out.drop("_n", "_d", "_bd", "_rank", "_target")


def shift_one_date(spark: SparkSession, run_date: _dt.date, offset: int, holidays: DataFrame) -> _dt.date:
    """Resolve one job parameter: ``run_date`` moved by ``offset`` business days."""
    one = spark.createDataFrame([(run_date,)], "run_date date")
    cal = business_calendar(one, "run_date", holidays, offset)
    row = shift_business_days(one, "run_date", offset, cal, "pos_dt").first()
    return row["pos_dt"]


def date_parts(d: Column) -> dict[str, Column]:
    """String partition columns of a date: year, month, day, two-digit quarter, Buddhist-era year."""
    return {
        "ptn_yyyy": F.date_format(d, "yyyy"),
        "ptn_mm": F.date_format(d, "MM"),
        "ptn_dd": F.date_format(d, "dd"),
        "ptn_qtr": F.lpad(F.quarter(d).cast("string"), 2, "0"),
        "ptn_yyyy_be": (F.year(d) + 543).cast("string"),
    }


_TOKEN = re.compile(r"YYYY|MM|DD|M|D")


def render_date_format(d: Column, fmt: str) -> Column:
    """Render a date with a marker format: YYYY year, MM/DD zero-padded, M/D without padding.

    Any other character is copied as is.
    """
    pieces: list[Column] = []
    pos = 0
    for m in _TOKEN.finditer(fmt):
        if m.start() > pos:
            pieces.append(F.lit(fmt[pos:m.start()]))
        tok = m.group(0)
        pieces.append({
            "YYYY": F.date_format(d, "yyyy"),
            "MM": F.date_format(d, "MM"),
            "DD": F.date_format(d, "dd"),
            "M": F.month(d).cast("string"),
            "D": F.dayofmonth(d).cast("string"),
        }[tok])
        pos = m.end()
    if pos < len(fmt):
        pieces.append(F.lit(fmt[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def yyyymmdd(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def first_eight_digit_run(name: Column) -> Column:
    """The first run of exactly eight consecutive digits in a name, or null."""
    r = F.regexp_extract(name, r"(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)", 1)
    return F.when(r != "", r)
