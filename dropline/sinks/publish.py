"""Rerun-safe publishing: stage, check, then replace one dataset's files for one date.

New files are written to a staging folder first. Only when every staged file is
complete are the earlier files of the same dataset and date set aside under hidden
names (matched by their exact dated names) and the staged files moved in. The
control file is written last, so its presence means the date is complete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dropline.session import fs, stored
from dropline.sinks.delivery import move_files, set_files_aside
from dropline.sinks.naming import DatedNaming

# Up to so many files are moved one by one, which takes less time than starting tasks for them.
FEW_FILES = 100


def set_date_aside(spark: SparkSession, folder: str, naming: DatedNaming) -> None:
    """Take the date's earlier files in ``folder`` out of use, control file first; none is deleted."""
    h = fs(spark)
    earlier = [s for s in h.list_dir(folder) if not s.is_dir and naming.owns(s.name)]
    earlier.sort(key=lambda s: s.name != naming.control_name())
    few = earlier if len(earlier) <= FEW_FILES else earlier[:1]
    for st in few:
        h.set_aside(st.path)
    if rest := earlier[len(few):]:
        files = spark.createDataFrame([(s.path,) for s in rest], "file_path string")
        stored(set_files_aside(files.repartition(spark.sparkContext.defaultParallelism, "file_path")), "date-aside")


def publish(spark: SparkSession, staged: list[tuple[str, str]], out_dir: str, naming: DatedNaming,
            control: tuple[str, bytes] | None = None) -> list[str]:
    """Move ``staged`` (source path, final name) into ``out_dir``, replacing that date's files.

    Returns the final paths, control file last.
    """
    h = fs(spark)
    h.mkdirs(out_dir)
    set_date_aside(spark, out_dir, naming)
    moves = [(src, f"{out_dir.rstrip('/')}/{name}") for src, name in staged]
    if len(moves) > FEW_FILES:
        move_files(spark.createDataFrame(moves, "source string, target string"))
    else:
        for src, dst in moves:
            h.rename(src, dst)
    final = [dst for _, dst in moves]
    if control is not None:
        name, data = control
        dst = f"{out_dir.rstrip('/')}/{name}"
        tmp = f"{out_dir.rstrip('/')}/.{name}.inprogress"
        h.write_bytes(tmp, data)
        h.rename(tmp, dst)
        final.append(dst)
    return final
