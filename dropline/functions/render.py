"""Value rendering: typed columns to the text consumers expect in delivered files.

Rendering follows the conventions of the files the jobs deliver: booleans as
``True``/``False``, timestamps as ``yyyy-MM-dd HH:mm:ss`` with six fraction
digits only when the fraction is not zero, decimals as plain digits, floats the
way Python prints them, nested values as compact JSON. Everything except float
text is a native expression; float text uses a vectorised pandas UDF because the
shortest round-trip digit rule is Python's own.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def python_float_text(values: pd.Series) -> pd.Series:
    """Floats as Python's ``repr``: shortest round-trip digits, ``.0`` for whole numbers,
    exponent form (``1e-05``, ``1e+16``) below 1e-4 and from 1e16 up."""
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def float_text(col: Column) -> Column:
    """Python float text of a numeric column (see ``python_float_text``)."""
    from pyspark.sql import SparkSession

    from dropline.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return python_float_text(col.cast("double"))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` only when the fraction is not zero."""
    text = ts.cast("string")
    return F.when(F.length(text) == 19, text).otherwise(F.rpad(text, 26, "0"))


def bool_text(b: Column) -> Column:
    return F.when(b.isNull(), F.lit(None).cast("string")).when(b, F.lit("True")).otherwise(F.lit("False"))


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Text of one typed value; null stays null."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BooleanType):
        return bool_text(col)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_text(col)
    if isinstance(dtype, T.TimestampType):
        # Instants are written as UTC wall-clock time, whatever the session time zone.
        return timestamp_text(F.to_utc_timestamp(col, F.current_timezone()))
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float_text(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.decode(col, "UTF-8")
    return col.cast("string")


@dataclass(frozen=True)
class Dialect:
    """Delimited-file dialect.

    ``quoting`` is ``ALL`` (every field quoted, quote and escape characters escaped
    with ``escape``) or ``MINIMAL`` (only fields holding the delimiter, a quote, CR
    or LF are quoted, quotes doubled). Null and empty text render the same.
    """

    delimiter: str = "|"
    quoting: str = "ALL"
    quote: str = '"'
    escape: str = "\\"
    line_end: str = "\r\n"
    header: bool = True
    encoding: str = "UTF-8"


def quote_field(text: Column, dialect: Dialect) -> Column:
    q, e = dialect.quote, dialect.escape
    t = F.coalesce(text, F.lit(""))
    if dialect.quoting.upper() == "ALL":
        inner = F.replace(F.replace(t, F.lit(e), F.lit(e + e)), F.lit(q), F.lit(e + q)) if e else \
            F.replace(t, F.lit(q), F.lit(q + q))
        return F.concat(F.lit(q), inner, F.lit(q))
    needs = (F.instr(t, dialect.delimiter) > 0) | (F.instr(t, q) > 0) | t.rlike("[\r\n]")
    return F.when(needs, F.concat(F.lit(q), F.replace(t, F.lit(q), F.lit(q + q)), F.lit(q))).otherwise(t)


def render_line(df: DataFrame, columns: list[str], dialect: Dialect) -> Column:
    """One delimited line (no terminator) from ``columns`` in order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [quote_field(value_text(F.col(c), types[c]), dialect) for c in columns]
    return F.concat_ws(dialect.delimiter, *fields)


def header_line(names: list[str], dialect: Dialect) -> str:
    """The header line for ``names`` in the same dialect, computed on the driver (names only)."""
    out = []
    for n in names:
        if dialect.quoting.upper() == "ALL":
            if dialect.escape:
                inner = n.replace(dialect.escape, dialect.escape * 2).replace(dialect.quote,
                                                                                dialect.escape + dialect.quote)
            else:
                inner = n.replace(dialect.quote, dialect.quote * 2)
            out.append(f"{dialect.quote}{inner}{dialect.quote}")
        else:
            needs = any(ch in n for ch in (dialect.delimiter, dialect.quote, "\r", "\n"))
            out.append(f'{dialect.quote}{n.replace(dialect.quote, dialect.quote * 2)}{dialect.quote}' if needs else n)
    return dialect.delimiter.join(out)
