"""Streaming delivery verdicts and run status, kept as streaming aggregates.

Both streams keep one aggregate per key in the state store and emit changed keys
each micro-batch (update mode). ``foreachBatch`` writes the changed rows of batch
``n`` to ``batch=n`` with overwrite, so a replayed batch replaces its own output.
The current value of a key is its row from the latest batch. Repeated input rows
do not change the transfer state: a file's final attempt is a ``max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.operators.transfers import delivery_verdicts, normalised_status


def _write_updates(stream: DataFrame, sink: str, checkpoint: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/batch={batch_id}")

    q = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current aggregate of every key: the row written by the latest batch."""
    out = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(sink)
    others = [c for c in schema.fieldNames() if c not in keys]
    best = F.max_by(F.struct(*others), "batch_id").alias("_v")
    return out.groupBy(*keys).agg(best).select(*keys, "_v.*")


FILE_STATE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("final", T.StructType([
        T.StructField("attempt", T.IntegerType()), T.StructField("transfer_id", T.LongType()),
        T.StructField("status", T.StringType()), T.StructField("bytes_transferred", T.LongType()),
        T.StructField("job_nm", T.StringType()), T.StructField("pos_dt", T.StringType())])),
])


def transfer_audit_stream(spark: SparkSession, transfers: DataFrame, sink: str, checkpoint: str) -> None:
    """Run the per-file final-attempt aggregate over a stream of transfer status rows."""
    state = transfers.groupBy("file_path").agg(F.max(F.struct(
        "attempt", "transfer_id", normalised_status(F.col("status")).alias("status"), "bytes_transferred",
        "job_nm", "pos_dt")).alias("final"))
    _write_updates(state, sink, checkpoint)


def transfer_audit_result(spark: SparkSession, sink: str, jobs: DataFrame) -> DataFrame:
    """Delivery verdicts from the current per-file state."""
    files = latest_per_key(spark, sink, ["file_path"], FILE_STATE)
    finals = files.select("file_path", F.col("final.job_nm").alias("job_nm"), F.col("final.pos_dt").alias("pos_dt"),
                          F.col("final.status").alias("final_status"),
                          F.col("final.bytes_transferred").alias("bytes_transferred"))
    return delivery_verdicts(finals, jobs)


RUN_STATE = T.StructType([
    T.StructField("job_nm", T.StringType()), T.StructField("pos_dt", T.StringType()),
    T.StructField("runs", T.LongType()), T.StructField("latest_start", T.TimestampNTZType()),
    T.StructField("latest", T.StructType([
        T.StructField("start", T.TimestampNTZType()), T.StructField("rank", T.IntegerType()),
        T.StructField("status", T.StringType())])),
    T.StructField("succeeded_once", T.BooleanType()),
])


def run_status_stream(spark: SparkSession, runs: DataFrame, sink: str, checkpoint: str) -> None:
    """Run the per job-and-date status aggregate over a stream of run-log rows."""
    st = F.upper(F.trim("job_status"))
    # Among rows with the same start, SUCCESS wins over FAILED, then RUNNING, then others.
    rank = F.when(st == "SUCCESS", 4).when(st == "FAILED", 3).when(st == "RUNNING", 2).otherwise(1)
    state = runs.groupBy("job_nm", "pos_dt").agg(
        F.count(F.lit(1)).alias("runs"), F.max("job_start_datetime").alias("latest_start"),
        F.max(F.struct(F.col("job_start_datetime").alias("start"), rank.alias("rank"), st.alias("status")))
        .alias("latest"),
        F.max(st == "SUCCESS").alias("succeeded_once"))
    _write_updates(state, sink, checkpoint)


def run_status_result(spark: SparkSession, sink: str) -> DataFrame:
    cur = latest_per_key(spark, sink, ["job_nm", "pos_dt"], RUN_STATE)
    return cur.select("job_nm", "pos_dt", "runs", "latest_start", F.col("latest.status").alias("latest_status"),
                      "succeeded_once")
