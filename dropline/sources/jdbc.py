"""Relational sources: a query's result read in parallel through Spark's JDBC reader.

The query runs at the source as a derived table, so its own joins and filters
stay there; Spark splits the read into ``num_partitions`` range queries on a
numeric, date or timestamp column. Partitions are separate queries without a
shared snapshot, which is why exports count the rows they actually write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(spark: SparkSession, url: str, query: str, *, partition_column: str | None = None,
               lower_bound=None, upper_bound=None, num_partitions: int | None = None, fetch_size: int = 10_000,
               driver: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``query`` from a JDBC source, split on ``partition_column`` when given.

    ``query`` is wrapped as ``(query) q`` in ``dbtable`` because the ``query``
    option cannot be combined with a partition column. Credentials go in
    ``properties`` (never into the URL, so they stay out of plans and logs).
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
              .option("fetchsize", fetch_size))
    if driver:
        reader = reader.option("driver", driver)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
