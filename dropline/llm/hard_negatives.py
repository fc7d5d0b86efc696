"""Finds hard negatives by inner product: rows of another label that are near an anchor, but less near than a positive."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropline.llm.common import save
from dropline.session import ship_package

# Vectors and anchors meet in blocks of about this many rows, so a task's memory doesn't depend on the tables' size.
BLOCK_ROWS = 1 << 14
FOCUS, SEEDS = 5, 256


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    lists = lists.combine_chunks()
    n = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(n), width))
    out[np.arange(width) < n[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0)) for t in tables)


class LengthBucket:
    """Vectors of similar length, with their directions sorted by each coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max(initial=0)
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(directions, axis=0)
        self.values = np.take_along_axis(directions, self.order, axis=0)

    def seeds(self, anchor: np.ndarray) -> np.ndarray:
        """Some rows that are likely near ``anchor``: those furthest in the direction of its greatest coordinate."""
        if not len(anchor):
            return np.arange(min(SEEDS, len(self.vectors)))
        f = np.abs(anchor).argmax()
        return self.order[-SEEDS:, f] if anchor[f] > 0 else self.order[:SEEDS, f]

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """All rows whose inner product with ``anchor`` can be ``least`` or more.

        In each of the anchor's greatest coordinates, the angle between the two leaves a range of values. A row must lie
        in the range of every one of them.
        """
        length = np.linalg.norm(anchor)
        everything = np.arange(len(self.vectors))
        if least <= 0:
            return everything
        if length * self.longest < least * (1 - 1e-9):
            return everything[:0]
        cosine = min(1.0, least / (length * self.longest)) * (1 - 1e-9)
        hits, used = np.zeros(len(self.vectors), dtype=np.uint8), 0
        for f in np.argsort(-np.abs(anchor))[:FOCUS]:
            own = anchor[f] / length
            slack = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - own ** 2)) + 1e-9
            low = -1.0 if own <= -cosine else own * cosine - slack
            high = 1.0 if own >= cosine else own * cosine + slack
            first, last = np.searchsorted(self.values[:, f], [low - 1e-9, high + 1e-9])
            if last - first < len(everything):
                hits[self.order[first:last, f]] += 1
                used += 1
        return np.flatnonzero(hits == used) if used else everything

    def near(self, anchor: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows with an inner product of ``least`` or more, and their inner products."""
        rows = self.candidates(anchor, least)
        scores = (self.vectors if len(rows) == len(self.vectors) else self.vectors[rows]) @ anchor
        enough = scores >= least
        return rows[enough], scores[enough]


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties by id, then by row."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return enough[np.lexsort((rows[enough], ids[enough], -scores[enough]))[:k]]
    return np.lexsort((rows, ids, -scores))


def _kth(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


FOUND = "anchor long, place int, id long, row long, score double"


def _found(parts: list[tuple]) -> pa.Table:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64())
    names = ("anchor", "place", "id", "row", "score")
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[]] * len(names)
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})


def _nearest_of_label(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor, the ``k`` best other rows of its label in a block."""
    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        width, parts = _width(anchors, block), []
        vectors, wanted = _matrix(block["vector"], width), _matrix(anchors["vector"], width)
        label, ids, rows = (block[c].to_numpy() for c in ("label", "id", "row"))
        own, own_row = anchors["label"].to_numpy(), anchors["row"].to_numpy()
        for value in np.unique(own):
            members = np.flatnonzero(label == value)
            bucket = LengthBucket(vectors[members])
            for i in np.flatnonzero(own == value) if len(members) else ():
                seeds = bucket.seeds(wanted[i])
                seeds = seeds[rows[members[seeds]] != own_row[i]]
                near, scores = bucket.near(wanted[i], _kth(bucket.vectors[seeds] @ wanted[i], k))
                near = members[near]
                other = rows[near] != own_row[i]
                near, scores = near[other], scores[other]
                top = _best(scores, ids[near], rows[near], k)
                parts.append((np.full(len(top), own_row[i]), np.zeros(len(top)), ids[near[top]], rows[near[top]], scores[top]))
        return _found(parts)
    return search


def _nearest_below(k: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and positive, the ``k`` best rows of other labels in a block, within the positive's range of scores."""
    def search(anchors: pa.Table, block: pa.Table) -> pa.Table:
        width, parts = _width(anchors, block), []
        bucket, wanted = LengthBucket(_matrix(block["vector"], width)), _matrix(anchors["vector"], width)
        label, ids, rows = (block[c].to_numpy() for c in ("label", "id", "row"))
        own, own_row = anchors["label"].to_numpy(), anchors["row"].to_numpy()
        for i, positives in enumerate(anchors["positives"].to_pylist()):
            ranges = [(p["place"], least * p["score"], most * p["score"]) for p in positives if least * p["score"] <= most * p["score"]]
            if not ranges:
                continue
            seeds = bucket.seeds(wanted[i])
            sample = bucket.vectors[seeds[label[seeds] != own[i]]] @ wanted[i]
            enough = _kth(sample[100 * sample <= min(high for _, _, high in ranges)], k)
            near, scores = bucket.near(wanted[i], max(enough, min(low for _, low, _ in ranges) / 100 - 1e-6))
            other = label[near] != own[i]
            near, scores = near[other], scores[other]
            for place, low, high in ranges:
                inside = np.flatnonzero((100 * scores >= low) & (100 * scores <= high))
                top = inside[_best(scores[inside], ids[near[inside]], rows[near[inside]], k)]
                parts.append((np.full(len(top), own_row[i]), np.full(len(top), place), ids[near[top]], rows[near[top]], scores[top]))
        return _found(parts)
    return search


def _search(anchors: DataFrame, vectors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], k: int) -> DataFrame:
    """The best ``k`` rows per anchor and place over all blocks, numbered from 1 in ``rank``."""
    last = vectors.agg(F.max("block")).first()[0] or 0
    groups = max(1, -(-anchors.count() // BLOCK_ROWS))
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block")
    met = (anchors.select("*", every).groupBy("block", "part")
           .cogroup(vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("block", "part"))
           .applyInArrow(search, FOUND))
    by_score = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row")
    return met.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    ``vectors`` has ``id`` (a whole number), ``label`` and ``vector``. A row's score is its inner product with the anchor;
    ties go to the smaller id. The positives are the anchor's best ``positives`` other rows of its label, and the negatives
    the best ``negatives`` rows of other labels whose score is ``least`` to ``most`` per cent of the positive's. A positive
    with a negative score has none. Rows with a null id or label, a null vector, or a null or non-finite component take no part.
    Each row of a repeated id counts. Shorter vectors count as if they ended in zeros. Scores are exact for whole components.

    Rows are sorted by length into blocks, each with a sorted list per coordinate. The ranges that an anchor's greatest
    coordinates allow cut the block's rows down to candidates, which are then scored. Anchors and rows meet block by
    block, and each pair of blocks returns its best rows only. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = save(vectors.select(F.col("id").cast("long").alias("id"), F.xxhash64("label").alias("label"), F.col("vector").cast("array<double>").alias("vector"),
                               F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("row"),
                               F.col("label").isNotNull().alias("known"))
                .where(F.col("known") & F.col("id").isNotNull() & finite).drop("known"), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    blocks = save(rows.drop("is_anchor").repartitionByRange(max(1, -(-rows.count() // BLOCK_ROWS)), length.desc(), "row")
                  .withColumn("block", F.spark_partition_id()), "length-blocks")
    anchors = rows.where("is_anchor").drop("is_anchor")
    near = save(_search(anchors, blocks, _nearest_of_label(positives), positives), "positives")
    known = near.groupBy("anchor").agg(F.collect_list(F.struct(F.col("rank").alias("place"), "id", "score")).alias("positives"))
    anchors = save(anchors.join(known, anchors["row"] == known["anchor"]).drop("anchor"), "anchors")
    found = _search(anchors, blocks, _nearest_below(negatives, least, most), negatives)
    pairs = anchors.select(F.col("id").alias("anchor_id"), F.col("row").alias("anchor"), F.inline("positives"))
    pairs = pairs.select("anchor_id", "anchor", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.select("anchor", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(pairs, ["anchor", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
