"""Control files in the two file-derived layouts.

The partition control record (``date_of_data|date_of_generated_data|
number_of_records|source_file_name``) is written unquoted with a header and no
final newline; the file-derived control records quote every field. Both are one
small file written by the driver from an aggregate of a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.render import Dialect, header_line
from dropline.session import fs

CONTROL_COLUMNS = ["date_of_data", "date_of_generated_data", "number_of_records", "source_file_name"]


def _text(values) -> list[str]:
    return ["" if v is None else str(v) for v in values]


def write_partition_control(spark: SparkSession, record: DataFrame, path: str) -> str:
    """One record, unquoted and pipe-delimited, header first, no final newline."""
    rows = record.select(*CONTROL_COLUMNS).collect()
    if len(rows) != 1:
        raise ValueError(f"a partition control record has one row, got {len(rows)}")
    body = "|".join(CONTROL_COLUMNS) + "\n" + "|".join(_text(rows[0]))
    tmp = f"{path}.inprogress"
    fs(spark).write_bytes(tmp, body.encode("utf-8"))
    fs(spark).rename(tmp, path)
    return path


def write_file_derived_control(spark: SparkSession, records: DataFrame, generated: str, path: str) -> str:
    """All records, every field quoted, with ``date_of_generated_data`` filled in."""
    d = Dialect(delimiter="|", quoting="ALL", line_end="\n")
    rows = (records.withColumn("date_of_generated_data", F.lit(generated))
            .select(*CONTROL_COLUMNS).orderBy("date_of_data").collect())
    if not rows:
        raise FileNotFoundError("no file matched, so there is no control record to write")
    lines = [header_line(CONTROL_COLUMNS, d)] + [header_line(_text(r), d) for r in rows]
    tmp = f"{path}.inprogress"
    fs(spark).write_bytes(tmp, ("\n".join(lines) + "\n").encode("utf-8"))
    fs(spark).rename(tmp, path)
    return path


def write_control_record(spark: SparkSession, record: DataFrame, path: str, dialect: Dialect = Dialect()) -> str:
    """Write a one-row control record (header plus row) in ``dialect``; a rerun replaces the file.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    from dropline.functions.render import value_text
    from dropline.session import fs as _fs
    cols = record.columns
    text_row = record.select(*[value_text(F.col(f"`{c}`"), record.schema[c].dataType).alias(c) for c in cols]).collect()
    if len(text_row) != 1:
        raise ValueError(f"a control record has one row, got {len(text_row)}")
    body = header_line(cols, dialect) + dialect.line_end + header_line(_text(text_row[0]), dialect) + dialect.line_end
    h = _fs(spark)
    tmp = f"{path}.inprogress"
    h.write_bytes(tmp, body.encode("utf-8"))
    if h.exists(path):
        h.set_aside(path)
    h.rename(tmp, path)
    return path
