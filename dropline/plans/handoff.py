"""Hand-offs of whole folder trees: every dataset's dated files go from the outbound side to the lake.

All hand-offs run as one set of Spark jobs over file manifests, so their number
costs no extra steps: choose, set the earlier files aside, copy, reconcile, and
publish each control file last.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.session import fs, stored
from dropline.sinks.control import CONTROL_COLUMNS
from dropline.sinks.delivery import deliver_files, set_files_aside
from dropline.sinks.files import write_named_files
from dropline.sources.files import count_lines, files_in_tree

HANDOFF = ["folder", "prefix"]


def files_below(spark: SparkSession, root: str) -> DataFrame:
    """(folder, file_name, path) of every file below ``root``; folders are relative to it."""
    start = len(fs(spark).qualify(root).rstrip("/")) + 2
    rel = F.substring("path", start, 2 ** 31 - 1)
    return files_in_tree(spark, root).select(F.regexp_extract(rel, "^(.*)/[^/]*$", 1).alias("folder"),
                                             F.substring_index(rel, "/", -1).alias("file_name"), "path")


def with_prefix(files: DataFrame, bases: DataFrame) -> DataFrame:
    """Files named ``<base>_<yyyyMMdd>...`` with that ``prefix`` and its ``date``, for any of the ``base`` rows.

    Bases may hold underscores and digits, so every underscore of a name is tried.
    """
    words = F.split("file_name", "_")
    cuts = files.where(F.size(words) > 1).select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    named = cuts.select(*files.columns, F.array_join(F.slice(words, F.lit(1), F.col("cut")), "_").alias("base"),
                        F.substring(F.element_at(words, F.col("cut") + 1), 1, 8).alias("date"))
    dated = named.where(F.col("date").rlike("^[0-9]{8}$") & F.try_to_date("date", "yyyyMMdd").isNotNull())
    return (dated.join(bases.select("base").distinct(), "base")
            .select(*files.columns, F.concat_ws("_", "base", "date").alias("prefix"), "date"))


def _ends(*endings: str) -> Column:
    name = F.lower("file_name")
    found = [name.endswith(e) for e in endings]
    return found[0] if len(found) == 1 else found[0] | found[1]


def hand_off_folders(spark: SparkSession, source_root: str, target_root: str, bases: DataFrame,
                     generated: _dt.date, header_lines: int = 1) -> DataFrame:
    """Run the hand-off of every folder, ``base`` row and date that has a dated file on either side.

    Control (``.ctl``) and temporary (``.tmp``) files aren't delivered. The target's earlier files of the same prefix are
    set aside under hidden names, its control file included. A hand-off without a file to deliver fails and changes
    nothing; one with a file that doesn't arrive publishes no control file. Neither stops the others. A control record counts the
    lines of the delivered files without ``header_lines`` of each.

    Returns per hand-off ``folder, prefix, status, source_files``: status ``delivered``, ``incomplete`` or ``no files``,
    and the delivered names in byte order.
    """
    source = stored(with_prefix(files_below(spark, source_root), bases), "handoff-source")
    target = stored(with_prefix(files_below(spark, target_root), bases), "handoff-target")
    chosen = source.where(~_ends(".ctl", ".tmp"))
    earlier = (target.where(~_ends(".ctl") | (F.col("file_name") == F.concat("prefix", F.lit(".ctl"))))
               .join(chosen, HANDOFF, "left_semi"))
    stored(set_files_aside(earlier.select("path").distinct(), "path"), "handoff-aside")

    root = F.lit(target_root.rstrip("/"))
    copies = chosen.select(F.col("path").alias("file_path"), F.concat_ws("/", root, "folder", "file_name").alias("target_path"))
    statuses = stored(deliver_files(copies.distinct()), "handoff-statuses")
    counted = chosen.join(count_lines(chosen), "path", "left").withColumn("records", F.greatest(F.coalesce("lines", F.lit(0)) - header_lines, F.lit(0)))
    outcomes = stored(
        counted.join(statuses.select(F.col("file_path").alias("path"), "status"), "path", "left")
        .groupBy(*HANDOFF, "date")
        .agg(F.every(F.coalesce(F.col("status") == "Completed", F.lit(False))).alias("whole"),
             F.sum("records").alias("records"), F.array_sort(F.collect_list("file_name")).alias("source_files")), "handoff-outcomes")

    record = F.concat_ws("|", "date", F.lit(f"{generated:%Y%m%d}"), "records", F.array_join("source_files", ","))
    controls = outcomes.where("whole").select(
        F.concat(F.concat_ws("/", root, "folder", "prefix"), F.lit(".ctl")).alias("path"),
        F.encode(F.concat(F.lit("|".join(CONTROL_COLUMNS) + "\n"), record), "UTF-8").alias("content"))
    stored(write_named_files(controls), "handoff-controls")
    status = F.when(F.col("whole"), "delivered").when(~F.col("whole"), "incomplete").otherwise("no files")
    return (source.select(*HANDOFF).union(target.select(*HANDOFF)).distinct().join(outcomes, HANDOFF, "left")
            .select(*HANDOFF, status.alias("status"), "source_files"))


def target_after_handoff(spark: SparkSession, target_root: str, outcomes: DataFrame) -> DataFrame:
    """The files now in the target folders of the given hand-offs.

    Returns ``folder, file_name, status, source_files, path``: status ``delivered``, ``control`` (published now, with the
    comma-joined names it covers) or ``kept``.
    """
    done = outcomes.where("status = 'delivered'")
    new = (done.select("folder", F.explode("source_files").alias("file_name"), F.lit("delivered").alias("status"),
                       F.lit(None).cast("string").alias("source_files")).distinct()
           .union(done.select("folder", F.concat("prefix", F.lit(".ctl")), F.lit("control"), F.array_join("source_files", ","))))
    return (files_below(spark, target_root).join(outcomes, "folder", "left_semi").join(new, ["folder", "file_name"], "left")
            .select("folder", "file_name", F.coalesce("status", F.lit("kept")).alias("status"), "source_files", "path"))
