"""SimHash near-duplicates: fingerprints meet at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dropline.llm.common import held, save
from dropline.llm.components import connected_components
from dropline.session import ship_package
from dropline.sources.tables import read_table

# The binary Golay code: every 23-bit word lies within 3 bits of exactly one of its 4,096 code words.
GOLAY_POLYNOMIAL = 0b101011100011
CODE_BITS, COVERING_RADIUS = 23, 3
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width; they cover the 64 bits once
MAX_DISTANCE = 4
BLOCK = 16_384  # rows of an anchor that are compared in one task


def fingerprint_text(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if it is set in over half of their XXH64."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    votes, n = np.zeros(64, dtype=np.int64), len(words) - size + 1
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), dtype="<u8", count=n)
    for i in range(0, n, 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null or wordless texts give 0."""
    def fingerprints(texts: pa.Array) -> pa.Array:
        held("fingerprints")
        values = [fingerprint_text(t.as_py(), shingle) for t in texts]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each word by the code's polynomial: 0 for code words."""
    out = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        out ^= ((out >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return out


@cache
def _offsets() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per syndrome, the differences of at most radius + 1 bits to its code words: first index, differences, home flags."""
    flips = np.array([sum(1 << b for b in c) for n in range(COVERING_RADIUS + 2) for c in combinations(range(CODE_BITS), n)])
    syndromes = _syndrome(flips)
    order = np.argsort(syndromes, kind="stable")
    first = np.searchsorted(syndromes[order], np.arange(2049))
    return first, flips[order], np.bitwise_count(flips[order]) <= COVERING_RADIUS


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each fingerprint at each anchor in reach: row numbers, anchors (segment and code word), and whether it is at home.

    Two fingerprints that differ in 4 bits at most differ in one bit at most in one of three segments. There, the anchor
    within the covering radius of one is within the radius plus one of the other.
    """
    first, flips, home = _offsets()
    rows, keys, homes = [], [], []
    for number, (low, width) in enumerate(SEGMENTS):
        part = ((fingerprints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        syndrome = _syndrome(part)
        count = first[syndrome + 1] - first[syndrome]
        row = np.repeat(np.arange(len(part)), count)
        at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[syndrome][row]
        rows.append(row)
        keys.append((part[row] ^ flips[at]) | (number << CODE_BITS))
        homes.append(home[at])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _spanning_links(prints: np.ndarray, home: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``limit`` bits of one at home: one link fewer than each group has members."""
    group, links = np.arange(len(prints)), []
    for i in np.flatnonzero(home).tolist():
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= limit)
        if len(near) == 1:
            continue
        found, at = np.unique(group[near], return_index=True)
        if len(found) > 1:
            links += [(i, int(near[j])) for g, j in zip(found, at, strict=True) if g != group[i]]
            group[np.isin(group, found)] = group[i]
    return links


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the fingerprints connected by steps of at most 4 bits.

    ``fingerprints`` has one distinct 64-bit column ``fingerprint``. Each is sent to its anchors. An anchor with more
    than ``BLOCK`` rows is split: its homes meet its rows in blocks, each in a task of its own.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 50_000):
                prints = batch.column(0).slice(i, 50_000).to_numpy(zero_copy_only=False).view(np.uint64)
                row, anchor, home = anchors(prints)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int32)), pa.array(prints[row].view(np.int64)), pa.array(home)],
                    names=["anchor", "fingerprint", "home"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # rows of the last cell so far; its others may follow in the next batch
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cell = rows["anchor"].to_numpy(np.int64) << 32 | rows["cell"].to_numpy(np.int64)
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1])
            yield links(rows, bounds)
            rest = rows.iloc[bounds[-1]:]
        if rest is not None:
            yield links(rest, np.array([0, len(rest)]))

    def links(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        prints, home = rows["fingerprint"].to_numpy().view(np.uint64), rows["home"].to_numpy(bool)
        found = [(a + i, a + j) for a, b in pairwise(bounds.tolist())
                 for i, j in _spanning_links(prints[a:b], home[a:b], MAX_DISTANCE)]
        pairs = prints.view(np.int64)[np.array(found, dtype=np.int64).reshape(-1, 2)]
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    placed = save(fingerprints.mapInArrow(spread, "anchor int, fingerprint long, home boolean"), "anchored")
    # One row per anchor, 12,288 at most.
    blocks = F.broadcast(placed.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Block (i, j) compares the homes of part i with all rows of part j; a row at home in part i goes to all (i, *) too.
    cells = F.when(F.col("home"), F.array_union(F.transform(every, lambda j: block * F.col("blocks") + j),
                                                F.transform(every, lambda i: i * F.col("blocks") + block))
                   ).otherwise(F.transform(every, lambda i: i * F.col("blocks") + block))
    return (placed.join(blocks, "anchor").select("anchor", F.explode(cells).alias("cell"), "fingerprint", "home")
            .repartition("anchor", "cell").sortWithinPartitions("anchor", "cell").mapInPandas(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most 4 differing bits.

    Returns ``doc_id, fingerprint`` (64-bit) and ``component_id``, the least ``doc_id`` reachable. Only distinct
    fingerprints are compared, so copies cost one row. Null and wordless texts have fingerprint 0 and link like any
    other. Repeated rows each get a row. A null ``doc_id`` belongs to its group but never names it. An empty table gives
    no rows. Other columns are ignored.
    """
    return near_duplicate_groups(documents, shingle).select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``root``, which also tells groups without any ``doc_id`` apart."""
    ship_package(documents.sparkSession)
    prints = save(documents.select("doc_id", simhash("text", shingle).alias("fingerprint")), "fingerprints")
    least = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_links(least.select("fingerprint")))
    rooted = save(least.join(roots, F.col("fingerprint") == F.col("node"), "left")
                  .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (prints.join(rooted.join(names, "root").select("fingerprint", "component_id", "root"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id", "root"))


def documents_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
