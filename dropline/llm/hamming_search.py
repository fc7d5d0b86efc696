"""Exact top-k search among binary codes by multi-index hashing with growing radii."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.llm.common import save
from dropline.session import ship_package
from dropline.sources.tables import read_table

CODE_BITS, SEGMENTS = 64, 4
SEGMENT_BITS = CODE_BITS // SEGMENTS


def sign_code(vector: Column | str) -> Column:
    """A vector's 64-bit code: bit i tells if the sum of its elements i, i + 64, i + 128... is positive.

    Null elements and NaN count as 0. A null or empty vector has no code.
    """
    def codes(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors:
            values = np.nan_to_num(np.array(v.as_py() or [], dtype=np.float64))
            values = np.pad(values, (0, -len(values) % CODE_BITS)).reshape(-1, CODE_BITS).sum(axis=0)
            out.append(int(np.packbits(values > 0, bitorder="little").view("<i8")[0]) if v.as_py() else None)
        return pa.array(out, pa.int64())

    return F.arrow_udf(codes, "long")(vector)


def _segments(code: str) -> Column:
    """The code's segments, as an array of ``number`` and ``value``."""
    return F.array(*[F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(code, i * SEGMENT_BITS)
                              .bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int").alias("value"))
                     for i in range(SEGMENTS)])


def _at_distance(value: Column | str, radius: int) -> Column:
    """All segment values that differ from ``value`` in exactly ``radius`` bits."""
    every = np.arange(1 << SEGMENT_BITS, dtype=np.int32)
    flips = every[np.bitwise_count(every) == radius]

    def probes(values: pa.Array) -> pa.Array:
        found = values.to_numpy(zero_copy_only=False).astype(np.int32)[:, None] ^ flips
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(flips), pa.array(found.ravel()))

    return F.arrow_udf(probes, "array<int>")(value)


def nearest_codes(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by Hamming distance; ties go to the smaller id.

    Both tables have ``id`` and a 64-bit ``code``; rows with a null in either are left out. Codes are indexed by four
    segments. Round r looks up all segment values r bits away. A code that no round up to r has met differs by more than
    r bits in each segment, so a query is finished once its k-th distance is below 4 (r + 1); the last round covers all.
    Equal codes are searched once, with their ``k`` least ids, so copies cost nothing. Returns ``query_id, rank,
    neighbour_id, distance``: fewer than ``k`` rows only if there are fewer vectors, none for an empty table. A vector
    finds itself; repeated ids count once per code.
    """
    ship_package(vectors.sparkSession)
    by_id = Window.partitionBy("code").orderBy("id")
    ids = save(vectors.dropna(subset=["id", "code"]).select("id", "code").distinct()
               .withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k).drop("n"), "code-ids")
    index = save(ids.select("code").distinct().select("code", F.inline(_segments("code"))), "code-index")
    queries = save(queries.dropna(subset=["id", "code"]).select("id", F.col("code").alias("query")).distinct(), "queries")
    waiting = save(queries.select("query").distinct().withColumn("bound", F.lit(CODE_BITS)), "waiting")
    best = done = None
    by_distance = Window.partitionBy("query").orderBy("distance", "id")
    for radius in range(SEGMENT_BITS + 1):
        met = (waiting.select("query", "bound", F.inline(_segments("query")))
               .select("query", "bound", "number", F.explode(_at_distance("value", radius)).alias("value"))
               .join(index.hint("shuffle_hash"), ["number", "value"])  # the probes outgrow any broadcast
               .withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).cast("int"))
               .where("distance <= bound").select("query", "code", "distance").distinct()
               .join(ids, "code").select("query", "id", "distance"))
        if best is not None:
            met = met.unionAll(best.join(waiting, "query", "left_semi").select("query", "id", "distance")).distinct()
        best = save(met.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k), "nearest")
        covered = SEGMENTS * (radius + 1)
        kth = best.where(F.col("rank") == k).select("query", F.col("distance").alias("kth"))
        state = save(waiting.select("query").join(kth, "query", "left")
                     .select("query", F.coalesce("kth", F.lit(CODE_BITS)).alias("bound")), "waiting")
        last = radius == SEGMENT_BITS
        waiting = state.where(F.col("bound") >= covered)
        ended = best if last else best.join(state.where(F.col("bound") < covered), "query", "left_semi")
        done = ended if done is None else done.unionAll(ended)
        if last or waiting.isEmpty():
            break
    return (queries.join(done, "query")
            .select(queries["id"].alias("query_id"), "rank", done["id"].alias("neighbour_id"), "distance"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to each one whose id is divisible by 50."""
    codes = save(read_table(spark, data_dir, "embeddings")
                 .select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code")), "codes")
    return nearest_codes(codes.where("id % 50 = 0"), codes)
