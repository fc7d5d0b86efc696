"""Byte-exact delimited lines and value text, against a plain Python rendering of the same dialect."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.functions.render import Dialect, bool_text, float_text, render_line, timestamp_text


def expected_line(values: list, delimiter: str = "|") -> str:
    """Every field quoted; quote and backslash escaped by a backslash; null and empty as ""."""
    out = []
    for v in values:
        t = "" if v is None else v
        out.append('"' + t.replace("\\", "\\\\").replace('"', '\\"') + '"')
    return delimiter.join(out)


# Made-up field values for the test: quotes, pipes, backslashes, tabs, CR/LF, edge blanks, Thai text, emoji.
ODD = ['x"y', "p\\q", "a|b", " edge ", "tab\there", "cr\rlf\n", "ยืนยัน", "😀", "NA", "null", "", None, "\\\"", "end\\"]


def test_odd_values_render_exactly(spark):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(ODD)], "v string, i int")
    got = {r.i: r.line for r in df.select("i", render_line(df, ["v"], Dialect()).alias("line")).collect()}
    for i, v in enumerate(ODD):
        assert got[i] == expected_line([v])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=3, max_size=3))
def test_random_rows_render_exactly(spark, values):
    df = spark.createDataFrame([tuple(values)], "a string, b string, c string")
    assert df.select(render_line(df, ["a", "b", "c"], Dialect()).alias("l")).first().l == expected_line(values)


def test_typed_values_render_like_delivered_files(spark):
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("m", T.DecimalType(18, 2)),
                           T.StructField("i", T.IntegerType()), T.StructField("b", T.BooleanType())])
    df = spark.createDataFrame([(dt.date(2024, 3, 28), decimal.Decimal("-0.50"), 7, True)], schema)
    assert df.select(render_line(df, df.columns, Dialect()).alias("l")).first().l == '"2024-03-28"|"-0.50"|"7"|"True"'


@pytest.mark.parametrize("value", [1e7, 1e-5, 0.1, 1e16, 1e15, 123.456, -0.0, 2.5e-4, 1 / 3, 0.098612, 100.0])
def test_float_text_is_python_repr(spark, value):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(float_text(F.col("x")).alias("t")).first().t == repr(value)


def test_timestamp_and_bool_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), True), (dt.datetime(2024, 1, 1, 0, 0, 0, 120), False),
                                (None, None)], "t timestamp_ntz, b boolean")
    got = [(r.t, r.b) for r in df.select(timestamp_text(F.col("t")).alias("t"), bool_text(F.col("b")).alias("b"))
           .collect()]
    assert got == [("2024-01-01 00:00:00", "True"), ("2024-01-01 00:00:00.000120", "False"), (None, None)]


def test_minimal_quoting(spark):
    df = spark.createDataFrame([("plain", 'q"x', "a|b")], "a string, b string, c string")
    line = df.select(render_line(df, df.columns, Dialect(quoting="MINIMAL")).alias("l")).first().l
    assert line == 'plain|"q""x"|"a|b"'
