"""Partitioned reads from a relational results database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, query: str, *, partition_column: str | None = None,
                lower_bound: int | None = None, upper_bound: int | None = None,
                num_partitions: int = 1, properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query`` over JDBC.

    With a numeric ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel tasks; without it a
    single task reads the result.  Filters and column selections applied to the
    returned DataFrame are pushed into the database query where the dialect allows.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
