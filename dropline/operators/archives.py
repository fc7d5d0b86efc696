"""Archive expansion: every member of every ZIP archive, expanded inside tasks.

Archives are listed with a ``binaryFile`` scan that reads only path and length;
each task opens its archives itself and streams members out, so archive size is
not limited by a row's 2 GB ceiling. Members are written under a fresh folder
per run, never over an existing one. A corrupt archive, or one with a member
path that would escape the output folder (absolute or ``..``), is reported as
failed and yields no member rows. Nested archives are expanded level by level,
each level a distributed job, up to a depth limit; an archive that contains
itself (same digest as an ancestor) stops the expansion with an error.
"""

from __future__ import annotations

import hashlib
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import new_work_dir, ship_package

EXPANSION_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("member_path", T.StringType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

_CHUNK = 4 * 1024 * 1024


class ArchiveError(RuntimeError):
    """Raised when nested expansion loops or exceeds its depth limit."""


def _fs(uri: str):
    from dropline.sinks.delivery import _arrow_fs
    return _arrow_fs(uri)


def safe_member(name: str) -> str | None:
    """The normalised member path, or None when it is absolute or climbs out with ``..``."""
    if name.startswith("/") or "\\" in name or (len(name) > 1 and name[1] == ":"):
        return None
    norm = posixpath.normpath(name)
    if norm == ".." or norm.startswith("../") or norm.startswith("/"):
        return None
    return norm


def count_lines(chunks: Iterator[bytes], sep: bytes) -> tuple[int, int, str]:
    """Bytes, ``sep``-separated line count (0 for empty) and SHA-256 of a byte stream."""
    size = seps = 0
    carry = b""
    h = hashlib.sha256()
    for c in chunks:
        h.update(c)
        size += len(c)
        buf = carry + c
        seps += buf.count(sep)
        carry = buf[-(len(sep) - 1):] if len(sep) > 1 else b""
    return size, (seps + 1 if size else 0), h.hexdigest()


def _expand_one(archive_uri: str, out_root: str, line_sep: bytes) -> list[tuple]:
    sfs, src = _fs(archive_uri)
    name = archive_uri.rstrip("/").rsplit("/", 1)[-1]
    # Archives of one name in different folders get folders of their own.
    stem = f"{name.rsplit('.', 1)[0]}-{hashlib.sha256(archive_uri.encode()).hexdigest()[:12]}"
    rows: list[tuple] = []
    try:
        with sfs.open_input_file(src) as raw, zipfile.ZipFile(raw) as zf:
            infos = [i for i in zf.infolist() if not i.is_dir()]
            bad = [i.filename for i in infos if safe_member(i.filename) is None]
            if bad:
                return [(archive_uri, name, None, None, None, None, None, "failed",
                         f"member path escapes the output folder: {bad[0]}")]
            dfs, dst_root = _fs(f"{out_root.rstrip('/')}/{stem}")
            for info in infos:
                member = safe_member(info.filename)
                dst = f"{dst_root}/{member}"
                dfs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                with zf.open(info) as fin, dfs.open_output_stream(dst) as fout:
                    def chunks():
                        while True:
                            b = fin.read(_CHUNK)
                            if not b:
                                return
                            fout.write(b)
                            yield b
                    size, lines, digest = count_lines(chunks(), line_sep)
                out_uri = f"{out_root.rstrip('/')}/{stem}/{member}"
                rows.append((archive_uri, name, member, out_uri, size, lines, digest, "ok", ""))
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, ValueError, OSError,
            NotImplementedError, RuntimeError) as exc:
        return [(archive_uri, name, None, None, None, None, None, "failed", f"{type(exc).__name__}: {exc}")]
    return rows


def expand_archives(archives: DataFrame, out_root: str, path_col: str = "path", line_sep: bytes = b"\r\n") -> DataFrame:
    """Expand every archive named in ``path_col`` into ``out_root/<archive stem>-<path digest>/``.

    Returns ``EXPANSION_SCHEMA`` rows: one per member of a valid archive, or one
    ``failed`` row per rejected archive. The result is written by the caller's
    action; archives spread over tasks by path hash.
    """
    spark = archives.sparkSession
    ship_package(spark)
    n = spark.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [r for p in pdf["p"] for r in _expand_one(p, out_root, line_sep)]
            yield pd.DataFrame(rows, columns=[f.name for f in EXPANSION_SCHEMA.fields])

    return (archives.select(F.col(path_col).alias("p")).repartition(n, "p")
            .mapInPandas(run, EXPANSION_SCHEMA))


def list_archives(spark: SparkSession, glob: str) -> DataFrame:
    """Archive paths and sizes under a glob, without reading their content."""
    return spark.read.format("binaryFile").load(glob).select("path", "length")


def expand_to_table(spark: SparkSession, archives: DataFrame, label: str = "expanded",
                    path_col: str = "path", line_sep: bytes = b"\r\n") -> tuple[DataFrame, str]:
    """Expand into a fresh folder and materialise the expansion rows once (so members are written once).

    Returns (rows, output folder).
    """
    work = new_work_dir(spark, label)
    out = f"{work}/members"
    expand_archives(archives, out, path_col, line_sep).write.parquet(f"{work}/manifest")
    return spark.read.parquet(f"{work}/manifest"), out


def expand_nested(spark: SparkSession, archives: DataFrame, max_depth: int = 8,
                  path_col: str = "path") -> DataFrame:
    """Expand archives within archives until none remain; one row per final non-archive file.

    Columns: member_path (archive and member names from the outer archive, joined
    by ``/``), file_name, size_bytes, depth (enclosing archives), output_path.
    """
    level = archives.select(F.col(path_col).alias("path"),
                            F.substring_index(F.col(path_col), "/", -1).alias("chain"),
                            F.array().cast("array<string>").alias("ancestors"))
    finals = None
    for depth in range(1, max_depth + 1):
        rows, _ = expand_to_table(spark, level.select("path"), f"nested-{depth}")
        failed = rows.where(F.col("status") != "ok").select("archive_name", "message").limit(1).collect()
        if failed:
            raise ArchiveError(f"cannot expand {failed[0].archive_name}: {failed[0].message}")
        joined = rows.join(level.withColumnRenamed("path", "archive_path"), "archive_path")
        joined = joined.withColumn("member_chain", F.concat_ws("/", "chain", "member_path"))
        if joined.where(F.array_contains("ancestors", F.col("sha256"))).limit(1).count():
            raise ArchiveError("an archive expands into itself")
        is_zip = F.lower(F.col("member_path")).endswith(".zip")
        done = joined.where(~is_zip).select(F.col("member_chain").alias("member_path"),
                                            F.substring_index("member_path", "/", -1).alias("file_name"),
                                            "size_bytes", F.lit(depth).alias("depth"), "output_path")
        finals = done if finals is None else finals.unionByName(done)
        nxt = joined.where(is_zip)
        if nxt.limit(1).count() == 0:
            return finals
        level = nxt.select(F.col("output_path").alias("path"), F.col("member_chain").alias("chain"),
                           F.array_union("ancestors", F.array(F.col("sha256"))).alias("ancestors"))
    raise ArchiveError(f"archives nested deeper than {max_depth} levels")
