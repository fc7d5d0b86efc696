"""Keyed upsert into a current-state table that keeps the newest row of every key.

The table is a series of immutable snapshots (``snapshot=<n>`` folders); a merge
reads the latest snapshot, unions the new batch, keeps the newest row per key
with a partial aggregation (so a hot key is combined map-side), and writes the
next snapshot. Readers always see a complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.session import fs

# Columns compared, in order, to decide which of two rows of a key is newer.
NEWEST_ORDER = ("version", "update_date", "update_time")


def latest_snapshot(spark: SparkSession, table_path: str) -> str | None:
    snaps = [s for s in fs(spark).list_dir(table_path) if s.is_dir and s.name.startswith("snapshot=")]
    if not snaps:
        return None
    return max(snaps, key=lambda s: int(s.name.split("=", 1)[1])).path


def newest_per_key(df: DataFrame, key: str, order: tuple[str, ...] = NEWEST_ORDER) -> DataFrame:
    """One row per key: greatest by ``order``, ties broken by the remaining columns (deterministic)."""
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in (*order, *rest)]) \
        .select(*df.columns)


def merge_newest(spark: SparkSession, batch: DataFrame, table_path: str, key: str,
                 order: tuple[str, ...] = NEWEST_ORDER) -> str:
    """Merge ``batch`` into the table: new keys are inserted, newer rows replace stored ones.

    Returns the path of the snapshot written.
    """
    current = latest_snapshot(spark, table_path)
    n = 0 if current is None else int(current.rstrip("/").rsplit("=", 1)[1]) + 1
    merged = batch if current is None else spark.read.parquet(current).select(*batch.columns).unionByName(batch)
    target = f"{table_path.rstrip('/')}/snapshot={n:06d}"
    newest_per_key(merged, key, order).write.mode("errorifexists").parquet(target)
    return target
