"""Reading the day-partitioned access fact table back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.plans.ingest import KEPT
from logstats.schemas import ACCESS_FACT, ACCESS_FACT_COLUMNS, LIVE_ROWS
from logstats.sinks import live


def read_fact_table(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The access fact table under ``path`` with ``day`` kept as text.

    The schema is given, so partition discovery does not turn ``20240315``
    into a number and no file footer is read to plan the query. With ``day``
    only that folder is listed and read (partition pruning). Exactly the eight
    fact columns are returned, whatever folder levels a writer added below
    ``day``. Of a live table (:mod:`logstats.sinks.live`) the rows of its current
    version are returned.
    """
    if live.is_live_table(spark, path):
        folders = live.read_version(spark, path).of(KEPT, None if day is None else [day])
        return live.read_rows(spark, path, LIVE_ROWS, folders).select(*ACCESS_FACT_COLUMNS)
    df = spark.read.schema(ACCESS_FACT).parquet(path)
    if day is not None:
        df = df.where(F.col("day") == day)
    return df.select(*ACCESS_FACT_COLUMNS)
