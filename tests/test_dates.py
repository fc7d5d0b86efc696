"""Holiday calendars, business-day shifts, date parts and dated names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dropline.functions.dates import (business_calendar, date_parts, first_eight_digit_run, holiday_calendar,
                                      render_date_format, shift_business_days)

D = dt.date

# (date, holidays, offset, expected) in 2024.
SHIFT_CASES = [
    (D(2024, 8, 19), [], 1, D(2024, 8, 20)),
    (D(2024, 8, 19), [], -1, D(2024, 8, 16)),
    (D(2024, 8, 19), [], 0, D(2024, 8, 19)),
    (D(2024, 8, 19), [D(2024, 8, 19)], 1, D(2024, 8, 20)),
    (D(2024, 8, 20), [D(2024, 8, 19)], -1, D(2024, 8, 16)),
    (D(2024, 8, 19), [D(2024, 8, 19), D(2024, 8, 20)], 1, D(2024, 8, 21)),
    (D(2024, 8, 21), [D(2024, 8, 19), D(2024, 8, 20)], -2, D(2024, 8, 15)),
    (D(2024, 8, 30), [D(2024, 8, 30)], 1, D(2024, 9, 2)),
]


def _holidays(spark, days):
    return spark.createDataFrame([(d,) for d in days], "holiday date")


@pytest.mark.parametrize("day,hols,n,expected", SHIFT_CASES)
def test_business_day_shift_cases(spark, day, hols, n, expected):
    df = spark.createDataFrame([(day,)], "d date")
    cal = business_calendar(df, "d", _holidays(spark, hols), abs(n))
    assert shift_business_days(df, "d", n, cal, "s").first()["s"] == expected


def brute_force_shift(day: dt.date, n: int, hols: set[dt.date]) -> dt.date:
    """Walk day by day: n business days forward or back; a non-business day first rolls forward when n <= 0."""
    def bd(x):
        return x.weekday() < 5 and x not in hols
    x = day
    if n <= 0 and not bd(x):
        while not bd(x):
            x += dt.timedelta(1)
    elif n > 0 and not bd(x):
        while not bd(x):
            x += dt.timedelta(1)
        n -= 1
    step = 1 if n > 0 else -1
    for _ in range(abs(n)):
        x += dt.timedelta(step)
        while not bd(x):
            x += dt.timedelta(step)
    return x


def test_shift_matches_brute_force_on_weekends_and_holidays(spark):
    hols = {D(2024, 3, 29), D(2024, 4, 1), D(2024, 4, 2)}
    days = [D(2024, 3, 23) + dt.timedelta(i) for i in range(16)]
    grid = spark.createDataFrame([(d, n) for d in days for n in range(-3, 4)], "d date, n int")
    cal = business_calendar(grid, "d", _holidays(spark, sorted(hols)), 3)
    got = {(r.d, r.n): r.s for r in shift_business_days(grid, "d", F.col("n"), cal, "s").collect()}
    for (d, n), s in got.items():
        assert s == brute_force_shift(d, n, hols), (d, n)


def test_holiday_union_trims_dedupes_and_counts_files(spark):
    # Two made-up holiday files covering January 1-3 and 3-5, with blanks, CR and a blank line.
    lines = spark.createDataFrame([("a.txt", 1, "2024-01-01"), ("a.txt", 2, " 2024-01-02 \r"), ("a.txt", 3, ""),
                                   ("a.txt", 4, "2024-01-03"), ("b.txt", 1, "2024-01-03"), ("b.txt", 2, "2024-01-04"),
                                   ("b.txt", 3, "\t2024-01-05"), ("b.txt", 4, "2024-01-05")],
                                  "file_name string, line_no int, line string")
    got = sorted((r.holiday, r.file_count) for r in holiday_calendar(lines).collect())
    assert [d for d, _ in got] == [D(2024, 1, i) for i in range(1, 6)]
    assert dict(got)[D(2024, 1, 3)] == 2


def test_invalid_holiday_line_fails(spark):
    lines = spark.createDataFrame([("a.txt", 1, "2024-13-01")], "file_name string, line_no int, line string")
    with pytest.raises(Exception):
        holiday_calendar(lines).collect()


@pytest.mark.parametrize("day,qtr,be", [(D(2023, 10, 31), "04", "2566"), (D(1999, 1, 1), "01", "2542")])
def test_date_parts(spark, day, qtr, be):
    row = spark.createDataFrame([(day,)], "d date").select(
        *[c.alias(n) for n, c in date_parts(F.col("d")).items()]).first()
    assert (row.ptn_qtr, row.ptn_yyyy_be) == (qtr, be)
    assert (row.ptn_yyyy, row.ptn_mm, row.ptn_dd) == (f"{day.year}", f"{day.month:02d}", f"{day.day:02d}")


@pytest.mark.parametrize("fmt,expected", [("YYYYMMDD", "20240305"), ("YYYY-MM-DD", "2024-03-05"),
                                          ("YYYYMD", "202435"), ("DD/MM/YYYY", "05/03/2024")])
def test_render_date_format(spark, fmt, expected):
    df = spark.createDataFrame([(D(2024, 3, 5),)], "d date")
    assert df.select(render_date_format(F.col("d"), fmt).alias("t")).first().t == expected


def test_first_eight_digit_run(spark):
    df = spark.createDataFrame([("cardkey_20240409_000006_20240410.txt",), ("CARDKEY_20240328_000000.txt",),
                                ("x_123456789.txt",), ("none.txt",)], "n string")
    got = [r.d for r in df.select(first_eight_digit_run(F.col("n")).alias("d")).collect()]
    assert got == ["20240409", "20240328", None, None]
