"""Delimited files whose quoted values hold line breaks, read in splits: one large file keeps many tasks busy.

A split may start inside a value, where a line break ends no record. Whether it does is told by the number of quotes
before it. Each split's quotes are counted first; their running sum per file gives the state at each split's start. The
lines of a split are then joined to records, and the few records that cross a split's end are put together afterwards.
Values come back exactly, CR LF included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.functions.render import Dialect
from dropline.session import ship_package

# Records that lie in one split, ends of records begun in an earlier one, and beginnings of records that go on.
WHOLE, END, BEGINNING = 0, 1, 2
PIECES = "file string, block long, kind int, record string"


def _quotes(lines: pa.Array, dialect: Dialect) -> np.ndarray:
    """Quotes per line that open or close a value; doubled ones cancel out."""
    bare = pc.replace_substring_regex(lines, re.escape(dialect.escape) + ".", "") if dialect.escape else lines
    return pc.count_substring(bare, dialect.quote).to_numpy(zero_copy_only=False)


class _Joiner:
    """Joins the lines of one split after the other to records."""

    def __init__(self, dialect: Dialect):
        self.dialect, self.at, self.held, self.kind, self.odd, self.header = dialect, None, [], WHOLE, 0, False

    def begin(self, at: tuple[str, int], inside: bool) -> Iterator[tuple]:
        yield from self.end()
        self.at, self.odd, self.kind = at, int(inside), END if inside else WHOLE
        self.header = self.dialect.header and at[1] == 0

    def end(self) -> Iterator[tuple]:
        """What is left at the end of a split goes on in the next one."""
        if self.held:
            yield *self.at, END if self.kind == END else BEGINNING, "\n".join(self.held) + "\n"
        self.held = []

    def add(self, lines: pa.Array) -> Iterator[tuple]:
        after = (self.odd + np.cumsum(_quotes(lines, self.dialect))) % 2
        before = np.concatenate([[self.odd], after[:-1]])
        for line, inside, open_after in zip(lines.to_pylist(), before.tolist(), after.tolist()):
            if inside or open_after:
                self.held.append(line)
                if open_after:
                    continue
                line, self.held = "\n".join(self.held), []
            if self.header:
                self.header = False
            else:
                yield *self.at, self.kind, line
            self.kind = WHOLE
        self.odd = int(after[-1])


def quoted_records(spark: SparkSession, path: str | list[str], dialect: Dialect = Dialect()) -> DataFrame:
    """The records of all files as text without their line end: ``file`` and ``record``; headers are left out.

    Splits that start inside a value are broadcast by file and offset. They are few unless values are longer than splits.
    """
    ship_package(spark)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *place)
    bare = F.regexp_replace("value", re.escape(dialect.escape) + ".", "") if dialect.escape else F.col("value")
    quotes = F.length(bare) - F.length(F.replace(bare, F.lit(dialect.quote), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = (lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).withColumn("inside", F.sum("quotes").over(earlier) % 2 == 1)
              .where("inside").select("file", "block", "inside"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joiner = _Joiner(dialect)
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int64(), pa.int32(), pa.string()))],
                                                        names=["file", "block", "kind", "record"])
        for batch in batches:
            out, files, blocks = [], batch.column("file"), batch.column("block").to_numpy(zero_copy_only=False)
            same = pc.equal(files.slice(1), files.slice(0, len(files) - 1)).to_numpy(zero_copy_only=False) if len(files) else np.empty(0, bool)
            starts = [0, *(np.flatnonzero(~same | (np.diff(blocks) != 0)) + 1).tolist(), len(files)] if len(files) else []
            for a, b in zip(starts, starts[1:]):
                at = (files[a].as_py(), int(blocks[a]))
                if at != joiner.at:
                    out += joiner.begin(at, bool(batch.column("inside")[a].as_py()))
                out += joiner.add(batch.column("value").slice(a, b - a))
            yield table(out)
        yield table(list(joiner.end()))

    pieces = lines.join(F.broadcast(inside), ["file", "block"], "left").select("value", "file", "block", "inside").mapInArrow(join, PIECES)
    whole = pieces.where(F.col("kind") == WHOLE).select("file", "record")
    in_order = Window.partitionBy("file").orderBy("block", "kind")
    crossing = (pieces.where(F.col("kind") != WHOLE).withColumn("number", F.count_if(F.col("kind") == BEGINNING).over(in_order))
                .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
                .select("file", F.array_join("parts.record", "").alias("record")))
    every = whole.unionByName(crossing)
    return every.withColumn("record", F.when(F.col("record").endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))) if dialect.line_end == "\r\n" else every


def read_quoted(spark: SparkSession, path: str | list[str], columns: list[str], dialect: Dialect = Dialect()) -> DataFrame:
    """All values as text, empty ones as null, with the ``file`` they come from."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {"sep": dialect.delimiter, "quote": dialect.quote, "escape": dialect.escape or dialect.quote, "mode": "FAILFAST",
               "charToEscapeQuoteEscaping": dialect.escape or dialect.quote, "maxCharsPerColumn": "-1", "lineSep": "\n"}
    records = quoted_records(spark, path, dialect).where("record <> ''")
    return records.select("file", F.from_csv("record", F.lit(schema.toDDL()), options).alias("r")).select("file", "r.*")
