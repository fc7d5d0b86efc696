"""Global row ordinals and exactly sized parts, without funnelling rows through one task.

A global ``row_number()`` needs a single partition. Instead the input is range
partitioned and sorted by the caller's key, the sorted rows are materialised
once as a table in the shared folder (so a lost executor does not change the
numbering), rows are counted per partition, and each partition's offset (one
row per partition) is broadcast and added to the local position. Part numbers
are then ``ordinal div batch_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.session import new_work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_row_ordinal(df: DataFrame, order_by: list[Column], ordinal_col: str = "row_ordinal") -> DataFrame:
    """Add a 0-based global ordinal following ``order_by`` (ties broken arbitrarily)."""
    return ordinal_with_total(df, order_by, ordinal_col)[0]


def ordinal_with_total(df: DataFrame, order_by: list[Column], ordinal_col: str = "row_ordinal",
                       keep: list[str] | None = None, folder: str | None = None) -> tuple[DataFrame, int]:
    """``with_row_ordinal`` plus the total row count, known from the per-partition counts.

    The sorted rows, tagged with their partition and local position, are written
    once as a Parquet table in the shared folder; that cuts the lineage, so a lost
    executor cannot renumber rows. Counting rows per partition then reads only the
    partition column, and the offsets (one row per partition) are broadcast.
    Only the columns in ``keep`` (default: all) are written. The table lies in
    ``folder``, for callers that remove it after use, or else in a new work folder.
    """
    spark = df.sparkSession
    # A last sort key from the input position splits groups of equal rows (copies can be a large
    # share of a table) over several range partitions; equal rows are interchangeable, so the
    # numbering is still a valid order by ``order_by``.
    tagged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .orderBy(*order_by, F.col("_tie"))
              .drop("_tie")
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS))
              .select(*(df.columns if keep is None else keep), "_pid", "_local"))
    path = f"{folder or new_work_dir(spark, 'ordinal')}/rows"
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    counts = sorted((r["_pid"], r["n"]) for r in stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], 0
    for pid, n in counts:
        offsets.append((pid, run))
        run += n
    off = spark.createDataFrame(offsets, "_pid int, _offset long")
    out = (stored.join(F.broadcast(off), "_pid")
           .withColumn(ordinal_col, F.col("_offset") + F.col("_local"))
           .drop("_pid", "_local", "_offset"))
    return out, run


def assign_parts(df: DataFrame, order_by: list[Column], batch_size: int,
                 part_col: str = "part_number", ordinal_col: str = "row_ordinal",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``row_ordinal`` and ``part_number``: row i goes to part floor(i / batch_size)."""
    return parts_with_total(df, order_by, batch_size, part_col, ordinal_col, keep)[0]


def parts_with_total(df: DataFrame, order_by: list[Column], batch_size: int, part_col: str = "part_number",
                     ordinal_col: str = "row_ordinal", keep: list[str] | None = None,
                     folder: str | None = None) -> tuple[DataFrame, int]:
    """``assign_parts`` plus the total row count."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    out, total = ordinal_with_total(df, order_by, ordinal_col, keep, folder)
    return out.withColumn(part_col, F.floor(F.col(ordinal_col) / F.lit(batch_size)).cast("int")), total


def all_columns_order(df: DataFrame, first: list[str] | None = None) -> list[Column]:
    """Ascending, nulls first, on ``first`` then every remaining column."""
    first = first or []
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]
