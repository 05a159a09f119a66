"""Continuous ingest of shipped raw log lines with Structured Streaming.

Source: Parquet files of shipped lines (``file_name, line_no, line,
shipped_at``) landing in a folder, picked up in arrival order.

Each micro-batch is added to the live fact table by
:func:`logstats.plans.livefacts.add_lines`, which knows the lines that the table has taken.
A micro-batch that is repeated after a stop therefore adds only what is still missing, redelivered
copies are written once however late they come, and several streams, backfills and
nightly loads can feed the same table. Source offsets are kept in the checkpoint folder.

**Late lines** (event time days before the ship time) go to their own
``day=`` folder: the partition value comes from the event time, not from the
arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logstats.functions.logtime import DEFAULT_ZONE
from logstats.functions.urls import DEFAULT_SITE_PREFIX
from logstats.operators.iprange import RangeTableStats, measured_range_table
from logstats.plans.livefacts import add_lines
from logstats.schemas import ACCESS_LINES


def start_batches(
    spark: SparkSession,
    source_path: str,
    take: Callable[[DataFrame], None],
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a query that hands shipped lines landing under ``source_path`` to ``take``, batch by batch.

    With ``available_now`` it processes what has landed and stops; otherwise
    it runs every ``processing_time``. Each micro-batch takes at most
    ``max_files_per_trigger`` landed files (``None``: all that are there).
    """
    reader = spark.readStream.schema(ACCESS_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(lambda batch, _: take(batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_ingest(
    spark: SparkSession,
    source_path: str,
    ranges: DataFrame,
    table_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    range_stats: RangeTableStats | None = None,
) -> StreamingQuery:
    """Start the query that adds shipped lines to the live fact table in ``table_path``.

    The address ranges are checked once here (overlaps fail the start) and
    joined to every micro-batch as a static, size-checked table.
    """
    stats = range_stats if range_stats is not None else measured_range_table(ranges)

    def take(batch: DataFrame) -> None:
        add_lines(spark, table_path, batch, ranges, zone, site_prefix, stats)

    return start_batches(spark, source_path, take, checkpoint_path, available_now, processing_time, max_files_per_trigger)
