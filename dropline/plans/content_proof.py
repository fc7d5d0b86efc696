"""Proof of content: a delivery keeps a fingerprint of its rows, so that a changed value shows even when counts agree.

A fingerprint is the number of rows and the sums of two row hashes. It is the same for any order and split of the
rows, is added up in the reading tasks, and takes one small row per date. Only dates whose fingerprints differ are
then compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.functions.render import Dialect, render_line, value_text
from dropline.session import stored
from dropline.sources.quoted import read_quoted

DELIVERY = "delivery_date"


def hashed_rows(df: DataFrame, columns: list[str], day: str) -> DataFrame:
    """Each row's date and two hashes of ``columns`` as a delimited file tells them: values as text, null as empty text."""
    texts = [F.coalesce(value_text(F.col(f"`{c}`"), df.schema[c].dataType), F.lit("")) for c in columns]
    return df.select(F.col(day).alias(DELIVERY), F.xxhash64(*texts).alias("h1"), F.xxhash64(F.lit("second"), *texts).alias("h2"))


def fingerprints(hashed: DataFrame) -> DataFrame:
    """One fingerprint per date: ``row_count``, ``sum1``, ``sum2``. Those of disjoint parts may be added up."""
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).cast("decimal(38,0)")
    return hashed.groupBy(DELIVERY).agg(F.count("*").alias("row_count"), total("h1").alias("sum1"), total("h2").alias("sum2"))


def write_deliveries(df: DataFrame, date_col: str, folder: str, dialect: Dialect = Dialect(header=False)) -> None:
    """Write all dates' rows in one pass: delimited files in a folder per date, large dates in several files."""
    lines = df.select(F.col(date_col).alias(DELIVERY), render_line(df, df.columns, dialect).alias("line"))
    (lines.hint("rebalance", DELIVERY).write.partitionBy(DELIVERY).option("lineSep", dialect.line_end).text(folder))


def keep_fingerprints(df: DataFrame, date_col: str, path: str) -> None:
    """Store the fingerprints of the rows that are delivered."""
    fingerprints(hashed_rows(df, df.columns, date_col)).write.parquet(path)


def read_deliveries(spark: SparkSession, columns: list[str], folder: str, dialect: Dialect = Dialect(header=False)) -> DataFrame:
    """All delivered rows as text, with their delivery's date. Large files are read in splits."""
    day = F.regexp_extract("file", f"/{DELIVERY}=([^/]*)/", 1).cast("date")
    return read_quoted(spark, folder, columns, dialect).withColumn(DELIVERY, day).drop("file")


def prove_deliveries(source: DataFrame, date_col: str, folder: str, kept: str, dialect: Dialect = Dialect(header=False)) -> DataFrame:
    """Compare each date's delivery with the source by whole rows.

    Returns ``source_rows, delivered_rows, missing_rows, extra_rows, intact`` per date. Repeated rows count each time.
    The delivered files are read once for their fingerprints. Where these equal the kept ones, both sides hold the same
    rows; rows of other dates are counted by hash on both sides.
    """
    spark = source.sparkSession
    delivered = hashed_rows(read_deliveries(spark, source.columns, folder, dialect), source.columns, DELIVERY)
    found = fingerprints(delivered).select(DELIVERY, *[F.col(c).alias(f"found_{c}") for c in ("row_count", "sum1", "sum2")])
    days = stored(spark.read.parquet(kept).join(found, DELIVERY, "full"), "fingerprints")
    same = F.col("sum1").eqNullSafe(F.col("found_sum1")) & F.col("sum2").eqNullSafe(F.col("found_sum2")) & (F.col("row_count") == F.col("found_row_count"))
    suspects = F.broadcast(days.where(~F.coalesce(same, F.lit(False))).select(DELIVERY))  # a calendar's dates at most
    both = (hashed_rows(source, source.columns, date_col).withColumn("side", F.lit(1))
            .unionByName(delivered.withColumn("side", F.lit(-1))).join(suspects, DELIVERY, "left_semi"))
    more = both.groupBy(DELIVERY, "h1", "h2").agg(F.sum("side").alias("more")).groupBy(DELIVERY).agg(
        F.sum(F.greatest("more", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("extra"))
    counts = {"source_rows": "row_count", "delivered_rows": "found_row_count", "missing_rows": "missing", "extra_rows": "extra"}
    return (days.join(more, DELIVERY, "left")
            .select(F.col(DELIVERY).alias(date_col), *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in counts.items()])
            .withColumn("intact", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)))
