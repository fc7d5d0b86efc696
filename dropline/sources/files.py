"""File manifests: location, size and time of every file under a folder or in a list.

Listing goes through the session's Hadoop FileSystem, which (unlike a binaryFile
scan) also reports zero-byte files. A manifest is metadata, one row per file.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import FileStatus, fs, ship_package, stored

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_location", T.StringType(), False),
    T.StructField("file_size", T.LongType(), False),
    T.StructField("file_created_datetime", T.TimestampType(), False),
])


def manifest_rows(statuses: list[FileStatus]) -> list[tuple]:
    return [(s.path, s.length, _dt.datetime.fromtimestamp(s.modification_time_ms / 1000, _dt.timezone.utc))
            for s in statuses]


def file_manifest(spark: SparkSession, paths: list[str] | None = None, folder: str | None = None,
                  recursive: bool = True) -> DataFrame:
    """Manifest of the given files, or of every file under ``folder`` (hidden and marker files skipped)."""
    h = fs(spark)
    if folder is not None:
        sts = [s for s in h.list_files(folder, recursive) if not s.name.startswith((".", "_"))]
    else:
        sts = []
        for p in paths or []:
            sts.extend(h.list_files(p, False))
    return spark.createDataFrame(manifest_rows(sts), MANIFEST_SCHEMA)


def line_counts(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """(path, lines) of the files below ``root`` whose names match the glob; empty files have no row."""
    # The metadata column holds an encoded URI, listings hold plain paths.
    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n")
             .text(root).select(F.regexp_replace(uri, "^file:/+", "file:/").alias("path")))
    return lines.groupBy("path").agg(F.count("*").alias("lines"))


def files_in_tree(spark: SparkSession, root: str) -> DataFrame:
    """(path) of every file below ``root``, hidden and marker files skipped; none if the folder is missing.

    Tasks list the folders, one level of the tree after the other, so trees of very many folders don't pass the driver.
    """
    ship_package(spark)
    tasks = spark.sparkContext.defaultParallelism

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        from dropline.sinks.delivery import _arrow_fs
        for pdf in batches:
            for folder in pdf["path"]:
                filesystem, path = _arrow_fs(folder)
                found = filesystem.get_file_info(pafs.FileSelector(path, allow_not_found=True))
                if found:
                    yield pd.DataFrame({"path": [f"{folder}/{i.base_name}" for i in found],
                                        "is_dir": [i.type == pafs.FileType.Directory for i in found]})

    level = spark.createDataFrame([(fs(spark).qualify(root).rstrip("/"),)], "path string")
    levels = []
    while not levels or not level.isEmpty():
        levels.append(stored(level.repartition(tasks, "path").mapInPandas(listed, "path string, is_dir boolean"), "listing"))
        level = levels[-1].where("is_dir").select("path")
    found = levels[0]
    for deeper in levels[1:]:
        found = found.union(deeper)
    return found.where(~F.col("is_dir") & ~F.substring_index("path", "/", -1).rlike("^[._]")).select("path")


def count_lines(files: DataFrame) -> DataFrame:
    """(path, lines) of every file named by ``path``, read piece by piece in tasks; an empty file has no line."""
    spark = files.sparkSession
    ship_package(spark)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from dropline.sinks.delivery import _CHUNK, _arrow_fs
        for pdf in batches:
            lines = []
            for uri in pdf["path"]:
                filesystem, path = _arrow_fs(uri)
                n, last = 0, b"\n"
                with filesystem.open_input_stream(path) as f:
                    while piece := f.read(_CHUNK):
                        n, last = n + piece.count(b"\n"), piece[-1:]
                lines.append(n + (last != b"\n"))
            yield pd.DataFrame({"path": pdf["path"], "lines": lines})

    return (files.select("path").distinct().repartition(spark.sparkContext.defaultParallelism, "path")
            .mapInPandas(count, "path string, lines bigint"))
