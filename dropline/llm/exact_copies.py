"""Finds texts that are equal byte for byte, with an extendible-hash index whose pages are read by one task each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.llm.common import save
from dropline.sources.tables import read_table

# Pages hold this many rows, or more in tables so large that their number would pass PAGES.
PAGE_ROWS, PAGES = 1000, 1 << 16


def even_blanks(text: Column | str) -> Column:
    """The text with each run of ASCII blanks and line ends as one blank; null gives empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def page_directory(keys: DataFrame, page_rows: int) -> tuple[DataFrame, int]:
    """The pages of an extendible-hash index, and the number of leading key bits that its directory covers.

    ``keys`` has distinct 64-bit ``key`` values and their ``rows``. A page that would hold more than ``page_rows`` rows
    is split by the next bit, which doubles the directory once its bits no longer suffice. The first splits are certain,
    as the average page would be overfull, so splitting starts there and ends at most three bits deeper; a page that is
    overfull even then stays. Returns the directory: a ``cell`` for each value of those bits, and its ``page``.
    """
    total = keys.agg(F.sum("rows")).first()[0] or 0
    first = max(0, (total // page_rows).bit_length() - 1)
    deepest = first + 3
    cells = save(keys.groupBy(F.shiftrightunsigned("key", 64 - deepest).alias("cell")).agg(F.sum("rows").alias("rows")), "cells")
    split = cells.select("cell", "rows", F.explode(F.sequence(F.lit(first), F.lit(deepest))).alias("bits"))
    split = split.withColumn("page", F.expr(f"cell div shiftleft(1L, {deepest} - bits)"))
    fits = split.groupBy("bits", "page").agg(F.sum("rows").alias("held")).where((F.col("held") <= page_rows) | (F.col("bits") == deepest))
    page = F.min(F.struct("bits", "page"))
    return save(split.join(fits, ["bits", "page"]).groupBy("cell").agg(page.alias("page")), "directory"), deepest


def equal_texts(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """One row per document with the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` needs ``doc_id``; other columns don't matter. Equal values of ``text`` form a group, of which the row with
    the least ``doc_id`` stays; rows without an id come last, and of rows with the same id one stays. ``keep_id`` is null
    only where the whole group has no ids. Null text counts as empty. ``text_sha256`` is the digest of ``text``.

    Hashes are counted first, without texts, to lay out the index. The texts then go to their pages, where rows with
    equal hashes are told apart by their bytes. A text with more copies than a page has rows gets further pages, dealt
    out by row, whose groups are joined at the end through one text each. The directory and the list of such texts are
    broadcast; neither has more than about ``8 * PAGES`` rows, whatever the table's size.
    """
    text = F.coalesce(text, F.lit(""))
    keys = save(docs.select(F.xxhash64(text).alias("key")).groupBy("key").agg(F.count("*").alias("rows")), "keys")
    page_rows = max(PAGE_ROWS, (keys.agg(F.sum("rows")).first()[0] or 0) // PAGES)
    directory, bits = page_directory(keys.where(F.col("rows") <= page_rows), page_rows)
    common = keys.where(F.col("rows") > page_rows).select("key", F.ceil(F.col("rows") / page_rows).alias("pages"))

    rows = (docs.select("doc_id", text.alias("text")).withColumn("row", F.monotonically_increasing_id())
            .withColumn("key", F.xxhash64("text")).withColumn("cell", F.shiftrightunsigned("key", 64 - bits))
            .join(F.broadcast(directory), "cell", "left").join(F.broadcast(common), "key", "left")
            .withColumn("owner", F.when(F.col("pages").isNull(), F.xxhash64("page")).otherwise(F.xxhash64("key", F.pmod(F.xxhash64("row"), "pages")))))
    same = Window.partitionBy("owner", "key", "text").orderBy(F.asc_nulls_last("doc_id"), "row")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = (rows.repartition("owner")
             .withColumn("head", F.first(F.struct("doc_id", "row")).over(whole)).withColumn("size", F.count("*").over(whole))
             .select("doc_id", "row", "head", "size", F.sha2("text", 256).alias("text_sha256"), "key",
                     F.when(F.col("pages").isNotNull(), F.col("head.row")).alias("part"),
                     F.when(F.col("pages").isNotNull() & (F.col("head.row") == F.col("row")), F.col("text")).alias("text")))
    found = save(found, "pages")
    parts = found.where("text is not null").select("key", "text", "part", "head", "size")
    least = F.min_by("head", F.struct(F.col("head.doc_id").isNull(), "head"))
    groups = parts.groupBy("key", "text").agg(least.alias("first"), F.sum("size").alias("all"))
    joined = save(parts.join(groups, ["key", "text"]).select("part", "first", "all"), "common-texts")
    head = F.coalesce("first", "head")
    return (found.drop("text").join(F.broadcast(joined), "part", "left")
            .select("doc_id", head["doc_id"].alias("keep_id"), F.coalesce("all", "size").alias("group_size"),
                    (head["row"] == F.col("row")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with the copy that stays; texts are equal if they differ only in the width of blanks."""
    return equal_texts(read_table(spark, data_dir, "documents"), even_blanks("text"))
