"""Benchmark decontamination by winnowing: shared fingerprints lead to the benchmark windows that occur in documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dropline.llm.common import joined_ids, key_filter, may_contain, save, text_slices
from dropline.session import ship_package
from dropline.sources.tables import read_table

SPANS = "struct<n_words:bigint,spans:array<struct<start:bigint,size:int,fingerprint:bigint,words:string>>>"

# Bytes of words in lower-cased UTF-8: digits, a-z, and every byte of a non-ASCII character.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[0x30:0x3A] = _WORD_BYTE[0x61:0x7B] = _WORD_BYTE[0x80:] = True
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """The words of some texts: their bytes' bounds in ``data``, hashes, and each text's first word."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, at: int, size: int) -> str:
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[at:at + size], self.ends[at:at + size],
                                                        strict=True)).decode()


def find_words(texts: list[str]) -> Words:
    """Lower-case A-Z and find all words, for all texts at once; a blank keeps the texts apart."""
    parts = [t.encode() for t in texts]
    data = b" ".join(parts).lower()
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_WORD_BYTE[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # A word's polynomial hash is a difference of prefix sums, moved to the word's own start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * _powers(_BASE, len(raw)), dtype=np.uint64)])
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    hashes = _mix((sums[ends] - sums[starts]) * _powers(inverse, len(raw) + 1)[starts])
    bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_fingerprints(words: Words, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The least hash of ``gram`` consecutive words in each window of ``size`` words, and which windows lie in one text.

    Equal windows have equal fingerprints, so a shared run of ``size`` words is never missed.
    """
    gram = min(gram, size)
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
    grams = np.zeros(len(words.hashes) - gram + 1, dtype=np.uint64)
    for i in range(gram):
        grams = grams * _BASE + words.hashes[i:i + len(grams)]
    grams = _mix(grams)
    least = grams[:n].copy()
    for i in range(1, size - gram + 1):
        np.minimum(least, grams[i:i + n], out=least)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    return least, text[:n] == text[size - 1:]


def item_windows(items: DataFrame, size: int = 10, gram: int = 5) -> DataFrame:
    """Each distinct window of the benchmark with its fingerprint and the ids of the items that hold it.

    A window is ``size`` consecutive words, or a shorter item's whole words.
    """
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            for text in part:
                words = find_words([text])
                n = min(size, len(words.hashes))
                least, _ = window_fingerprints(words, n, gram) if n else ([], None)
                out.append({"n_words": len(words.hashes), "spans": [
                    {"start": i, "size": n, "fingerprint": int(h.astype(np.int64)), "words": words.text(i, n)}
                    for i, h in enumerate(least)]})
        return pa.array(out, type=texts_type)

    texts_type = _arrow_type()
    found = items.select("item_id", F.arrow_udf(windows, SPANS)("text").alias("found"))
    return (found.select("item_id", F.explode("found.spans").alias("w"))
            .groupBy(F.col("w.fingerprint").alias("fingerprint"), F.col("w.words").alias("words"),
                     F.col("w.size").alias("size"))
            .agg(F.collect_set("item_id").alias("items")))


def _arrow_type() -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("words", pa.string())])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span))])


def find_contamination(documents: DataFrame, items: DataFrame, size: int = 10, gram: int = 5) -> DataFrame:
    """Find every document word that lies in a window of ``size`` words shared with a benchmark item.

    Both sides keep the least hash of ``gram`` words in each sliding window. A
    filter of fixed size drops document windows whose fingerprint no item has; the
    others are joined with the items' fingerprints and compared word by word.

    Returns per document: ``doc_id, n_words, n_hit, n_items, items`` (ids of the
    items with occurring windows). A null or wordless text has no words and no
    hits. Repeated documents each get a row. A null ``item_id`` counts for hits but
    not as an item; an item that occurs twice counts once. Without items nothing is hit. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    windows = save(item_windows(items, size, gram), "benchmark-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # at most `size` values
    bits = spark.sparkContext.broadcast(key_filter(windows, "fingerprint"))
    out_type = _arrow_type()

    def candidates(texts: pa.Array) -> pa.Array:
        out: list[dict] = []
        for part in text_slices(texts):
            words = find_words(part)
            rows = [{"n_words": int(n), "spans": []} for n in np.diff(words.first)]
            for n in sizes:
                least, whole = window_fingerprints(words, n, gram)
                at = np.flatnonzero(may_contain(bits.value, least) & whole)
                owner = np.searchsorted(words.first, at, side="right") - 1
                for i, doc in zip(at.tolist(), owner.tolist(), strict=True):
                    rows[doc]["spans"].append({"start": i - int(words.first[doc]), "size": n,
                                               "fingerprint": int(least[i].astype(np.int64)), "words": words.text(i, n)})
            out += rows
        return pa.array(out, type=out_type)

    found = save(documents.select("doc_id", F.arrow_udf(candidates, SPANS)("text").alias("found"))
                 .select("doc_id", F.monotonically_increasing_id().alias("row"), "found.n_words", "found.spans"),
                 "document-windows")
    shared = (found.select("row", F.explode("spans").alias("s")).select("row", "s.*")
              .join(windows, ["fingerprint", "words", "size"])
              .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
                                  .alias("hits"),
                                  F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    zero = F.struct(F.lit(0).cast(LongType()).alias("n"), F.lit(0).cast(LongType()).alias("end"))
    covered = F.aggregate("hits", zero, lambda a, h: F.struct(
        (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], a["end"]))).alias("n"),
        F.greatest(a["end"], h["end"]).alias("end")))["n"]
    no_items = F.array().cast(items.select(F.array("item_id")).schema[0].dataType)
    return (found.select("doc_id", "row", "n_words").join(shared, "row", "left")
            .select("doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", no_items).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the ``benchmark`` table, with a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(joined_ids(F.col("items")), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
