"""Replacing one day of day-partitioned catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DAY = "day"


def replace_table_day(spark: SparkSession, day: str, contents: dict[str, DataFrame], files_path: str) -> None:
    """Let each catalog table named in ``contents`` hold exactly those rows on ``day``; other days stay.

    An empty frame clears the day. All rows are first written to new folders below ``files_path``.
    Then each table's partition is pointed at its folder, which moves no data. If a table
    refuses, those switched before it are switched back and the error is raised, so a failure
    leaves the day's earlier contents. ``day`` must be digits.
    """
    if not day.isdigit():
        raise ValueError(f"day must be digits, got {day!r}")
    target = f"{files_path.rstrip('/')}/{day}-{uuid.uuid4().hex}"
    for table, rows in contents.items():
        rows.drop(DAY).write.parquet(f"{target}/{table}")
    switched: list[tuple[str, str]] = []
    try:
        for table in contents:
            spark.sql(f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS PARTITION ({DAY} = '{day}')", {"table": table})
            switched.append((table, _location(spark, table, day)))
            _set_location(spark, table, day, f"{target}/{table}")
    except BaseException:
        for table, earlier in switched:
            _set_location(spark, table, day, earlier)
        raise


def _location(spark: SparkSession, table: str, day: str) -> str:
    described = spark.sql(f"DESCRIBE EXTENDED IDENTIFIER(:table) PARTITION ({DAY} = '{day}')", {"table": table})
    return next(row["data_type"] for row in described.collect() if row["col_name"] == "Location")


def _set_location(spark: SparkSession, table: str, day: str, location: str) -> None:
    text = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE IDENTIFIER(:table) PARTITION ({DAY} = '{day}') SET LOCATION '{text}'", {"table": table})
