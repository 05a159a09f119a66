"""Writing report tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows sent per batched INSERT round trip.
DEFAULT_BATCH_SIZE = 1000
# Most concurrent connections the write opens.
DEFAULT_MAX_CONNECTIONS = 8


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_connections: int = DEFAULT_MAX_CONNECTIONS,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to a database table in batched inserts.

    Each task writes its rows in batches of ``batch_size`` within one
    transaction; at most ``max_connections`` tasks write at once (Spark
    coalesces to that many partitions). Connection details come from the
    caller. ``column_types`` sets the column types used when Spark creates the
    table, e.g. ``"day VARCHAR(8), city VARCHAR(64)"``.
    """
    writer = (
        df.write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", max_connections)
        .option("isolationLevel", "READ_COMMITTED")
    )
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if driver is not None:
        writer = writer.option("driver", driver)
    if column_types is not None:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
