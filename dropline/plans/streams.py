"""Streaming queries over the tables read as streams: live delivery verdicts and run status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropline.session import new_work_dir
from dropline.sources.tables import read_table
from dropline.streaming import status


def table_stream(spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 256 * 1024 ** 2) -> DataFrame:
    """A table's Parquet files read as a file stream (new files in the folder arrive as new batches).

    The table may be one file or a folder of files. Streams take a single file only by a pattern, hence the brackets.
    Batches are cut by size, so that many small files don't each cost a round of state updates.
    """
    schema = read_table(spark, data_dir, name).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet"))


def transfer_audit_stream(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Delivery verdicts maintained from transfer status rows arriving as a stream.

    ``source_dir`` may name a landing folder of transfer-status Parquet files; by
    default the table file itself is streamed.
    """
    work = work_dir or new_work_dir(spark, "transfer_audit_stream")
    stream = table_stream(spark, source_dir or data_dir, "transfer_status") if source_dir is None else \
        spark.readStream.schema(read_table(spark, data_dir, "transfer_status").schema) \
        .option("maxFilesPerTrigger", 1).parquet(source_dir)
    status.transfer_audit_stream(spark, stream, f"{work}/state", f"{work}/checkpoint")
    return status.transfer_audit_result(spark, f"{work}/state", read_table(spark, data_dir, "extract_jobs"))


def run_status_stream(spark: SparkSession, data_dir: str, source_dir: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Latest status of every job and business date from run-log rows arriving as a stream."""
    work = work_dir or new_work_dir(spark, "run_status_stream")
    stream = table_stream(spark, data_dir, "run_log") if source_dir is None else \
        spark.readStream.schema(read_table(spark, data_dir, "run_log").schema) \
        .option("maxFilesPerTrigger", 1).parquet(source_dir)
    status.run_status_stream(spark, stream, f"{work}/state", f"{work}/checkpoint")
    return status.run_status_result(spark, f"{work}/state")
