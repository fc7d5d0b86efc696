"""Extract audit: per written part, its data records and whether its header is the expected one.

Parts are read with the delimited reader in multi-line mode, so a quoted line
break inside a value does not start a record. Multi-line files are read whole
by one task each, in order, so the first record of every file is its header:
the row with the smallest ``monotonically_increasing_id`` of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropline.functions.render import Dialect
from dropline.sources.delimited import delimited_reader, read_control_record


def audit_parts(spark: SparkSession, paths: list[str], expected_header: list[str], control_path: str,
                dialect: Dialect = Dialect()) -> DataFrame:
    """(file_name, row_count, header_ok, control_count, total_ok) for every part file."""
    width = len(expected_header) + 1  # one more, which must be absent from the header
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    rows = (delimited_reader(spark, dialect, header=False).option("mode", "PERMISSIVE").schema(schema).csv(paths)
            .select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("_id"),
                    F.array(*[F.coalesce(F.col(f"c{i}"), F.lit("")) for i in range(width)]).alias("fields")))
    per = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"), F.min_by("fields", "_id").alias("_head"))
    expected = F.array(*[F.lit(h) for h in [*expected_header, ""]])
    control = read_control_record(spark, control_path, dialect).first()["record_count"]
    out = per.select("file_name", (F.col("_n") - 1).alias("row_count"), (F.col("_head") == expected).alias("header_ok"),
                     F.lit(control).cast("long").alias("control_count"))
    total = out.agg(F.sum("row_count").alias("t")).withColumn("_k", F.lit(1))
    return (out.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .select("file_name", "row_count", "header_ok", "control_count",
                    (F.col("t") == F.col("control_count")).alias("total_ok")))
