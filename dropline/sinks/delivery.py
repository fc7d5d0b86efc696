"""Bulk file delivery: copy every file of a manifest to a target, one status row per file.

Copies run inside tasks (one Arrow batch of manifest rows at a time) with
``pyarrow.fs``, so the driver only plans. Each copy streams to a temporary name
beside the target and is then moved into place, so a retried task simply
redoes the copy: the result is the same whether a task ran once or several
times. A copy is ``Completed`` when the target exists with the source's size and
SHA-256 digest; a refused copy is tried again. Delivered sources are taken out of
use in a step of its own, once the statuses are stored.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import aside_name, is_aside_of, local_path, ship_package, stored

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("source_size", T.LongType()),
    T.StructField("target_size", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])

_CHUNK = 8 * 1024 * 1024
_FIRST_CHUNK = 64 * 1024


@cache
def _local_fs():
    from pyarrow import fs as pafs
    return pafs.LocalFileSystem()


def _arrow_fs(uri: str):
    uri = local_path(uri)
    if "://" not in uri:
        return _local_fs(), uri
    from pyarrow import fs as pafs
    if uri.startswith("s3a://"):  # Hadoop's name for the scheme
        uri = "s3://" + uri[len("s3a://"):]
    return pafs.FileSystem.from_uri(uri)


def _chunks(stream) -> Iterator[bytes]:
    """The stream's bytes; the first read is short, as each read takes memory for all that it asks for."""
    size = _FIRST_CHUNK
    while b := stream.read(size):
        yield b
        size = _CHUNK


def _digest(filesystem, path: str) -> tuple[int, str]:
    h = hashlib.sha256()
    n = 0
    with filesystem.open_input_stream(path) as f:
        for b in _chunks(f):
            n += len(b)
            h.update(b)
    return n, h.hexdigest()


def create_file(filesystem, path: str):
    """Open a new file for writing; its folder is made only if that fails, not looked up for every file."""
    try:
        return filesystem.open_output_stream(path)
    except FileNotFoundError:
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return filesystem.open_output_stream(path)


def _size(filesystem, path: str):
    from pyarrow import fs as pafs
    info = filesystem.get_file_info(path)
    return info.size if info.type == pafs.FileType.File else None


def _set_aside_copies(filesystem, path: str) -> list[str]:
    """Where :func:`set_files_aside` has put the file, if it did."""
    from pyarrow import fs as pafs
    folder, name = path.rsplit("/", 1)
    here = filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
    return [i.path for i in here if is_aside_of(i.base_name, name)]


def _move(filesystem, path: str, target: str) -> None:
    """Move a file; the checksum that Hadoop keeps beside files on local disks goes along, or it would judge the next one."""
    from pyarrow import fs as pafs
    if isinstance(filesystem, pafs.LocalFileSystem):
        beside, there = ("/.".join(p.rsplit("/", 1)) + ".crc" for p in (path, target))
        if _size(filesystem, beside) is not None:
            filesystem.move(beside, there)
    filesystem.move(path, target)


def copy_file(source: str, target: str) -> tuple[int, str]:
    """Copy one file through a temporary name beside the target; a failed copy leaves nothing there.

    Returns the size and SHA-256 digest of the source's bytes, taken as they are read.
    """
    sfs, src = _arrow_fs(source)
    dfs, dst = _arrow_fs(target)
    parent, name = dst.rsplit("/", 1)
    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.inprogress"
    h, n = hashlib.sha256(), 0
    try:
        with sfs.open_input_stream(src) as fin, create_file(dfs, tmp) as fout:
            for b in _chunks(fin):
                n += len(b)
                h.update(b)
                fout.write(b)
        dfs.move(tmp, dst)
    except OSError:
        if _size(dfs, tmp) is not None:
            dfs.delete_file(tmp)
        raise
    return n, h.hexdigest()


def deliver_one(source: str, target: str, copy: Callable[[str, str], tuple[int, str] | None], attempts: int, wait: float) -> tuple:
    """Copy until the target holds the source's bytes, ``attempts`` times at most; returns a ``DELIVERY_SCHEMA`` row.

    The pause before a further attempt starts at ``wait`` seconds and doubles each time.
    """
    sfs, src = _arrow_fs(source)
    dfs, dst = _arrow_fs(target)
    size = _size(sfs, src)
    if size is None:
        found = _size(dfs, dst)
        if found is not None and _digest(dfs, dst) in map(partial(_digest, sfs), _set_aside_copies(sfs, src)):
            return source, target, found, found, "Completed", "", 0  # an earlier run delivered it
        return source, target, None, found, "Failed", "source missing", 0
    message = ""
    for attempt in range(attempts):
        if attempt and wait:
            time.sleep(wait * 2 ** (attempt - 1))
        try:
            sent = copy(source, target) or _digest(sfs, src)
            if _digest(dfs, dst) == sent:
                return source, target, sent[0], sent[0], "Completed", "", attempt + 1
            message = "size or digest differs"
        except OSError as exc:
            message = f"{type(exc).__name__}: {exc}"
    return source, target, size, _size(dfs, dst), "Failed", message, attempts


def deliver_files(manifest: DataFrame, source_col: str = "file_path", target_col: str = "target_path",
                  parallelism: int | None = None, attempts: int = 5, wait: float = 1.0,
                  copy: Callable[[str, str], tuple[int, str] | None] = copy_file) -> DataFrame:
    """Copy ``source_col`` to ``target_col`` for every manifest row; returns ``DELIVERY_SCHEMA`` rows.

    The manifest is hash-partitioned by source path so copies spread over tasks. One file's failure stops no other.
    ``copy`` moves the bytes of one file and raises ``OSError`` when the target refuses them. It may
    return the size and SHA-256 digest of the source's bytes, as :func:`copy_file` does; else the source is read again.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    n = parallelism or spark.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [deliver_one(s, t, copy, attempts, wait) for s, t in zip(pdf["src"], pdf["dst"])]
            yield pd.DataFrame(rows, columns=[f.name for f in DELIVERY_SCHEMA.fields])

    return (manifest.select(F.col(source_col).alias("src"), F.col(target_col).alias("dst"))
            .repartition(n, "src")
            .mapInPandas(run, DELIVERY_SCHEMA))


def set_files_aside(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Take files out of use in tasks: each stays in its folder under a hidden name; returns (path, in_use).

    Use it for delivered sources, after their statuses are stored, and for files that a new delivery replaces. A file
    that is gone already counts as done, so the step may be repeated. The returned frame is lazy: run one action on it.
    """
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            in_use = []
            for uri in pdf["path"]:
                filesystem, path = _arrow_fs(uri)
                if _size(filesystem, path) is not None:
                    folder, name = path.rsplit("/", 1)
                    _move(filesystem, path, f"{folder}/{aside_name(name)}")
                in_use.append(_size(filesystem, path) is not None)
            yield pd.DataFrame({"path": pdf["path"], "in_use": in_use})

    return files.select(F.col(path_col).alias("path")).mapInPandas(run, "path string, in_use boolean")


def move_files(moves: DataFrame) -> None:
    """Move ``source`` to ``target`` for every row, in tasks; both lie on one file system and the target's folder exists.

    A file that an earlier attempt of the task has moved counts as done.
    """
    spark = moves.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for source, target in zip(pdf["source"], pdf["target"]):
                (filesystem, src), (_, dst) = _arrow_fs(source), _arrow_fs(target)
                if _size(filesystem, src) is not None or _size(filesystem, dst) is None:
                    _move(filesystem, src, dst)
            yield pdf[["target"]]

    stored(moves.select("source", "target").repartition(spark.sparkContext.defaultParallelism, "source")
           .mapInPandas(run, "target string"), "moved")
