"""Catalog and database sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table of the session catalog (Hive metastore or Spark's own), by name."""
    return spark.table(name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A database table over JDBC; connection details come from the caller.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run by parallel tasks (the bounds only
    decide the split; rows outside them are still read). Without them a single
    task reads the table, which suits small dimension tables only.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if driver is not None:
        reader = reader.option("driver", driver)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
