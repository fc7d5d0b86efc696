"""Session-level helpers: shared work folders and Hadoop file-system access.

All file work goes through the Hadoop FileSystem API of the running session, so
the same code runs against a local disk in tests and HDFS, S3A or ABFS on a
cluster. Work folders live under the shared folder named by
``spark.checkpoint.dir``; only when that is unset (local runs, tests) does the
library pick a fresh temporary folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When the
    session names none, a fresh local folder is created and registered, in
    local mode only: on a cluster, other machines could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="dropline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/dropline-work/{label}-{uuid.uuid4().hex[:12]}"
    fs(spark).mkdirs(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back: its steps, such as copies of files, run exactly here."""
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class FileStatus:
    path: str
    length: int
    modification_time_ms: int
    is_dir: bool

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]


def aside_name(name: str) -> str:
    """The hidden name under which a replaced or delivered file stays in its folder."""
    return f".superseded-{uuid.uuid4().hex[:8]}-{name}"


def is_aside_of(hidden: str, name: str) -> bool:
    return re.fullmatch(r"\.superseded-[0-9a-f]{8}-" + re.escape(name), hidden) is not None


class HadoopFS:
    """Thin access to the session's Hadoop FileSystem for driver-side metadata work.

    Used for listing, renaming and removing files the library itself wrote, and
    for small control files. Data rows never pass through here.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path  # looked up once: each lookup by name takes several calls

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def qualify(self, path: str) -> str:
        p = self._path(path)
        return str(p.getFileSystem(self._conf).makeQualified(p).toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_files(self, path: str, recursive: bool = True) -> list[FileStatus]:
        """All files under ``path`` (zero-byte files included), sorted by path."""
        if not self.exists(path):
            return []
        out: list[FileStatus] = []
        folders = [self._path(path)]
        while folders:  # one call per level; unlike listFiles, it starts no process per file on local disks
            level = self._spark.sparkContext._gateway.new_array(self._path, len(folders))
            for i, folder in enumerate(folders):
                level[i] = folder
            folders = []
            for st in self._fs(path).listStatus(level):
                if not st.isDirectory():
                    out.append(FileStatus(str(st.getPath().toString()), int(st.getLen()),
                                          int(st.getModificationTime()), False))
                elif recursive:
                    folders.append(st.getPath())
        out.sort(key=lambda s: s.path)
        return out

    def list_dir(self, path: str) -> list[FileStatus]:
        if not self.exists(path):
            return []
        out = []
        for st in self._fs(path).listStatus(self._path(path)):
            out.append(FileStatus(str(st.getPath().toString()), int(st.getLen()),
                                  int(st.getModificationTime()), bool(st.isDirectory())))
        out.sort(key=lambda s: s.path)
        return out

    def rename(self, src: str, dst: str) -> None:
        fs = self._fs(src)
        if not fs.rename(self._path(src), self._path(dst)):
            raise IOError(f"could not move {src} to {dst}")

    def set_aside(self, path: str) -> None:
        """Take a file that this run didn't make out of use: it stays in its folder under a hidden name."""
        folder, name = path.rsplit("/", 1)
        self.rename(path, f"{folder}/{aside_name(name)}")

    def delete(self, path: str, recursive: bool = False) -> None:
        self._fs(path).delete(self._path(path), recursive)

    def write_bytes(self, path: str, data: bytes) -> None:
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def read_bytes(self, path: str) -> bytes:
        fs = self._fs(path)
        length = int(fs.getFileStatus(self._path(path)).getLen())
        stream = fs.open(self._path(path))
        try:
            buf = self._jvm.java.io.ByteArrayOutputStream()
            self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, False)
            data = bytes(buf.toByteArray())
        finally:
            stream.close()
        assert len(data) == length
        return data


def fs(spark: SparkSession) -> HadoopFS:
    return HadoopFS(spark)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code in tasks can open local paths."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (``addPyFile`` of a zip, once per context).

    Operators that run Python inside tasks (pandas UDFs, ``mapInPandas``) call this
    so they also work where the package is not installed on the executors. The
    zip is written under the shared root, which every executor can read.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("dropline", os.path.relpath(full, pkg_dir)))
    target = f"{shared_root(spark)}/dropline-pyfiles/{key}-{uuid.uuid4().hex[:8]}/dropline.zip"
    fs(spark).write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)
