"""Shared pieces of the corpus operators: written intermediate tables, bounded text slices, a fixed-size key filter."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.session import new_work_dir

FILTER_BITS = 1 << 24


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage at a table that survives lost executors, runs costly
    steps once, and lets the planner choose join strategies by true file sizes.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _return_memory() -> None:
    """Give freed memory back to the system, where the C library can; it otherwise stays with the process."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


_held: tuple = (None, None, lambda: None)


def held(owner: object, make: Callable[[], object] = lambda: None, release: Callable[[], None] = lambda: None) -> object:
    """What ``make`` gives, kept by a Python worker for its next tasks until another ``owner`` asks.

    Workers serve one operator after the other. Each operator's memory of words then takes the place of the one before;
    ``release`` clears memory that lives elsewhere.
    """
    global _held
    if _held[0] != owner:
        _held[2]()
        _held = (None, None, lambda: None)
        _return_memory()
        _held = (owner, make(), release)
    return _held[1]


def text_slices(texts: pa.Array, max_chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow column in order (null as empty), in lists of about ``max_chars`` characters.

    A longer text forms a list of its own, so working memory follows the longest
    text instead of the Arrow batch.
    """
    part: list[str] = []
    held = 0
    for value in texts:
        text = value.as_py() or ""
        if part and held + len(text) > max_chars:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bit per residue of the 64-bit column ``key``: ``FILTER_BITS`` bits (2 MB), whatever the number of keys.

    A key that is in the table always passes :func:`may_contain`; others pass at a
    rate that grows with the table, so callers still join the rows that pass.
    """
    slot = F.col(key).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = (keys.where(F.col(key).isNotNull())
             .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for bucket, bits in parts:
        out[(bucket - 1) * 4096: bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return out


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` pass the filter."""
    slot = keys & np.uint64(FILTER_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def joined_ids(ids: Column) -> Column:
    """An array of ids as one text: sorted as strings and comma-joined."""
    return F.concat_ws(",", F.array_sort(F.transform(ids, lambda i: i.cast("string"))))
