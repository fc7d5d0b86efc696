"""Partitioned tables: create if missing, append or overwrite partitions, compact small files.

Tables are Parquet folders partitioned by a business-date column. Overwrite uses
dynamic partition overwrite, so only the partitions present in the new rows are
replaced. Compaction rewrites each crowded partition through a staging folder
and then swaps the files in, one partition at a time; it assumes a single
writer and no concurrent readers during the swap (Parquet has no transactions).
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import fs


def create_table_if_missing(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> bool:
    """Create an empty partitioned table with ``schema`` unless one exists; True when created."""
    if fs(spark).exists(path):
        return False
    spark.createDataFrame([], schema).write.partitionBy(*partition_by).parquet(path)
    return True


def write_table(df: DataFrame, path: str, partition_by: list[str], mode: str = "append") -> None:
    """Append, or overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def data_files(spark: SparkSession, path: str) -> list:
    h = fs(spark)
    start = len(h.qualify(path))
    return [s for s in h.list_files(path) if s.name.endswith(".parquet") and "/_" not in s.path[start:]]


def files_per_partition(spark: SparkSession, path: str) -> dict[str, list]:
    out: dict[str, list] = defaultdict(list)
    root = fs(spark).qualify(path).rstrip("/")
    for s in data_files(spark, path):
        rel = s.path[len(root) + 1:]
        out[rel.rsplit("/", 1)[0] if "/" in rel else ""].append(s)
    return dict(out)


def compact_table(spark: SparkSession, path: str, partition_col: str, threshold: int = 50,
                  files_per_partition_after: int = 1) -> bool:
    """Rewrite every partition to ``files_per_partition_after`` files when the table has more than ``threshold``.

    Returns True when the table was compacted. Rows are unchanged. New files are complete before any old one is
    touched; a ``ready`` mark with the names of the files they replace then starts the swap, which sets those aside before
    new ones move in. A run that finds such a mark of a stopped run finishes its swap first; files added since then stay. The replaced files stay under ``_compaction-*/old``, which
    readers of the table skip.
    """
    h = fs(spark)
    for found in h.list_dir(path):
        if found.name.startswith("_compaction-") and h.exists(f"{found.path}/ready"):
            _swap_in(spark, path, found.path)
    before = files_per_partition(spark, path)
    if sum(len(v) for v in before.values()) <= threshold:
        return False
    replaced = [s for files in before.values() for s in files]
    table = read_partitioned(spark, path, partition_col, [s.path for s in replaced])
    work = f"{path.rstrip('/')}/_compaction-{uuid.uuid4().hex[:12]}"
    values = table.select(F.collect_set(partition_col)).first()[0]  # one value per folder
    place = F.coalesce(F.array_position(F.lit(sorted(values)), F.col(partition_col)), F.lit(0)).cast("int") if values else F.lit(0)
    share = F.pmod(F.monotonically_increasing_id(), F.lit(files_per_partition_after)).cast("int")
    (table.withColumn("_file", place * files_per_partition_after + share)
     .repartitionById((len(values) + 1) * files_per_partition_after, "_file").drop("_file")
     .write.partitionBy(partition_col).parquet(f"{work}/new"))
    h.write_bytes(f"{work}/ready", "\n".join(s.name for s in replaced).encode())
    _swap_in(spark, path, work)
    h.delete(f"{work}/new", recursive=True)
    return True


def _swap_in(spark: SparkSession, path: str, work: str) -> None:
    """Replace each partition's files by those in ``work``; safe to repeat from any point."""
    h = fs(spark)
    root, mark = h.qualify(path).rstrip("/"), f"compacted-{work.rstrip('/')[-12:]}-"
    replaced = set(h.read_bytes(f"{work}/ready").decode().split("\n"))
    current = files_per_partition(spark, path)
    for part, files in files_per_partition(spark, f"{work}/new").items():
        h.mkdirs(f"{work}/old/{part}")
        for old in current.get(part, []):
            if old.name in replaced:
                h.rename(old.path, f"{work}/old/{part}/{old.name}")
        for new in files:
            h.rename(new.path, f"{root}/{part}/{mark}{new.name}")
    h.rename(f"{work}/ready", f"{work}/done")


def read_partitioned(spark: SparkSession, path: str, partition_col: str, files: list[str] | None = None) -> DataFrame:
    """Read a partitioned table, or only some of its files, keeping the partition column as text (no type inference)."""
    data_schema = spark.read.parquet(*[s.path for s in data_files(spark, path)[:1]]).schema
    schema = T.StructType([f for f in data_schema.fields if f.name != partition_col]
                          + [T.StructField(partition_col, T.StringType())])
    return spark.read.schema(schema).option("basePath", path).parquet(*(files or [path]))


def partition_file_counts(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """(partition value, row_count, file_count) of a partitioned table."""
    files = read_partitioned(spark, path, partition_col).select(partition_col,
                                                                F.col("_metadata.file_path").alias("_f"))
    return files.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"),
                                            F.countDistinct("_f").cast("int").alias("file_count"))
