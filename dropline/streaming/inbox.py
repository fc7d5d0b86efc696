"""Consume-once inbox: process complete inbound files as they land, exactly once, across restarts.

The inbox is a Structured Streaming file source (``binaryFile``: one row per
complete file, bytes untouched). Progress lives in the checkpoint, so a restart
resumes after the last committed batch. Each micro-batch's result is written to
its own ``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it. The paths of a batch's files
are stored with it, and files move to the archive folder only once their batch is
committed, at the end of this run or at the start of the next. A batch that is
replayed therefore always finds its files. A file that arrives under a name used
before, with another time or size, is a new file: it is processed too, and the
archive keeps both. Producers must move files into the inbox complete (rename),
never write them in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.session import stored
from dropline.sinks.delivery import move_files

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def card_file_summary(files: DataFrame, encoding: str = "windows-1252", sep: str = "\r\n") -> DataFrame:
    """Per inbound card file: body lines (all but the first and last) and distinct body keys."""
    from dropline.sources.fixed_width import CARD_BODY_KEY, slice_field
    lines = F.split(F.decode("content", encoding), sep)
    body = F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 2, F.lit(0)))
    keys = F.array_distinct(F.array_compact(F.transform(F.col("body"), lambda line: slice_field(line, CARD_BODY_KEY))))
    # Lines stay in their file's row: as rows of their own, each would carry the whole file.
    return (files.select(F.substring_index("path", "/", -1).alias("file_name"), body.alias("body"))
            .select("file_name", F.size("body").cast("long").alias("body_lines"), F.size(keys).cast("long").alias("distinct_keys")))


def run_inbox(spark: SparkSession, inbox: str, checkpoint: str, sink: str, archive: str,
              process: Callable[[DataFrame], DataFrame] = card_file_summary,
              max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 256 * 1024 ** 2) -> None:
    """Process every complete file now in the inbox, then stop (``availableNow``).

    Batches are cut by size, so that their number doesn't grow with that of small files, or by ``max_files_per_trigger``.
    """
    from dropline.session import fs
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.option(*limit).load(inbox)

    h = fs(spark)
    h.mkdirs(archive)
    inputs = f"{sink.rstrip('/')}-inputs"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (process(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}"))
        batch.select("path", F.unix_millis("modificationTime").alias("modified"), "length").distinct().write.mode("overwrite").parquet(f"{inputs}/batch={batch_id}")

    archive_committed(spark, inbox, checkpoint, inputs, archive)
    readmit_used_names(spark, inbox, checkpoint, inputs)
    q = (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    archive_committed(spark, inbox, checkpoint, inputs, archive)


def _waiting_files(spark: SparkSession, inbox: str, checkpoint: str, inputs: str) -> DataFrame | None:
    """Files in the inbox whose path a committed batch has read; ``done`` if it was this very file."""
    from dropline.session import fs
    h = fs(spark)
    committed = [int(s.name) for s in h.list_dir(f"{checkpoint.rstrip('/')}/commits") if s.name.isdigit()]
    waiting = [(s.path, s.modification_time_ms, s.length) for s in h.list_files(inbox) if not s.name.startswith((".", "_"))]
    if not committed or not waiting or not h.list_dir(inputs):
        return None
    read = (spark.read.schema("path string, modified long, length long, batch int").parquet(inputs)
            .where(F.col("batch") <= max(committed)).select("path", F.col("modified").alias("then"), F.col("length").alias("size")))
    same = (F.col("then") == F.col("modified")) & (F.col("size") == F.col("length"))
    return (spark.createDataFrame(waiting, "path string, modified long, length long").join(read, "path")
            .groupBy("path").agg(F.max(F.coalesce(same, F.lit(True))).alias("done")))


def readmit_used_names(spark: SparkSession, inbox: str, checkpoint: str, inputs: str) -> None:
    """Move new files with names used before to folders of their own, as the stream reads each path only once."""
    from dropline.session import fs
    h, waiting = fs(spark), _waiting_files(spark, inbox, checkpoint, inputs)
    for row in waiting.where("not done").collect() if waiting else ():
        folder = f"{inbox.rstrip('/')}/again-{uuid.uuid4().hex[:12]}"
        h.mkdirs(folder)
        h.rename(row.path, f"{folder}/{row.path.rsplit('/', 1)[-1]}")


def archive_committed(spark: SparkSession, inbox: str, checkpoint: str, inputs: str, archive: str) -> None:
    """Move the inbox files of committed batches to the archive folder; files moved earlier are left alone."""
    from dropline.session import fs
    waiting = _waiting_files(spark, inbox, checkpoint, inputs)
    if waiting is None:
        return
    name = F.substring_index("path", "/", -1)
    done = waiting.where("done").select(F.col("path").alias("source"), name.alias("name"))
    taken = spark.createDataFrame([(s.name, True) for s in fs(spark).list_dir(archive)], "name string, taken boolean")
    again = F.row_number().over(Window.partitionBy("name").orderBy("source")) > 1
    prefix = F.when(again | F.col("taken"), F.concat(F.substring(F.expr("uuid()"), 1, 8), F.lit("-"))).otherwise("")
    moves = done.join(taken, "name", "left").select("source", F.concat(F.lit(f"{archive.rstrip('/')}/"), prefix, "name").alias("target"))
    move_files(stored(moves, "inbox-moves"))


def inbox_results(spark: SparkSession, sink: str) -> DataFrame:
    """Final result over all batches: one row per file with the number of times it was processed."""
    out = spark.read.parquet(sink)
    return out.groupBy("file_name").agg(F.first("body_lines").alias("body_lines"),
                                        F.first("distinct_keys").alias("distinct_keys"),
                                        F.count(F.lit(1)).cast("int").alias("times_processed"))
