"""The live fact table: streams, backfills and nightly loads add raw log lines to it.

**Each line counts once.** Beside its facts and rejected lines the table keeps, for
every log file, the runs of line numbers that it has taken. A load drops the lines in those
runs, whoever brought them, and its own runs join the table in the same step as its rows
(see :mod:`logstats.sinks.live`). So a load that is repeated, cut short or overlaps
another one neither loses nor doubles a line. If another load has taken some of the same
lines meanwhile, the later one drops its rows and starts over.

Runs are merged as they are added. A file day has a handful of them however many loads
brought it, so looking lines up costs the same all day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.functions.logtime import DEFAULT_ZONE
from logstats.functions.urls import DEFAULT_SITE_PREFIX
from logstats.operators.iprange import RangeTableStats, measured_range_table
from logstats.plans.ingest import KEPT, REJECTED, classify_raw_lines, outcomes_with_city
from logstats.schemas import LIVE_ROWS, TAKEN_LINES
from logstats.sinks import live
from logstats.sinks.fs import count_files, remove_tree

LINE_KEY = ["file_name", "line_no"]
TAKEN = "taken"
# Runs never cross a multiple of this, so that a huge log file is many small groups.
_BLOCK = 1_000_000


def file_day(file_name: str = "file_name") -> Column:
    """The day in a log file's name, ``none`` without one."""
    return F.coalesce(F.nullif(F.regexp_extract(file_name, r"([0-9]{8})", 1), F.lit("")), F.lit("none"))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Runs of line numbers (``file_name, first, last``) joined where they touch; none may overlap."""
    in_order = Window.partitionBy("file_name", F.floor(F.col("first") / _BLOCK)).orderBy("first")
    starts = F.coalesce(F.lag("last").over(in_order) + 1 != F.col("first"), F.lit(True))
    numbered = runs.withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(in_order))
    merged = numbered.groupBy("file_name", F.floor(F.col("first") / _BLOCK).alias("_block"), "_run")
    return merged.agg(F.min("first").alias("first"), F.max("last").alias("last")).select("file_name", "first", "last")


def _joined_with_runs(lines: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    runs = runs.select(F.col("file_name").alias("_file"), F.floor(F.col("first") / _BLOCK).alias("_block"), "first", "last")
    inside = (F.col("line_no") >= F.col("first")) & (F.col("line_no") <= F.col("last"))
    same_block = F.floor(F.col("line_no") / _BLOCK) == F.col("_block")
    return lines.join(runs, (F.col("file_name") == F.col("_file")) & same_block & inside, how)


def take_lines(
    spark: SparkSession, table: str, lines: DataFrame, rows: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Add what ``rows`` makes of those lines that ``table`` has not taken yet; returns the days of the kept rows.

    ``lines`` have a ``file_name`` and a ``line_no``, and lines equal in both are copies.
    ``rows`` returns the columns to store, with ``outcome`` and ``day``.
    """
    file_days = {r[0] for r in lines.select(file_day()).distinct().collect()}

    def taken(version: live.Version) -> DataFrame:
        return live.read_rows(spark, table, TAKEN_LINES, version.of(TAKEN, file_days)).select("file_name", "first", "last")

    while True:
        seen = now = live.read_version(spark, table)
        new = _joined_with_runs(lines.dropDuplicates(LINE_KEY), taken(seen), "left_anti")
        batch = live.new_batch(table)
        rows(new).hint("rebalance", live.OUTCOME, live.DAY).write.partitionBy(live.OUTCOME, live.DAY).parquet(batch)
        added = live.written_folders(spark, batch)
        if not added:
            return []
        days = sorted({live.day_of(f) for f in added if f"/{live.OUTCOME}={KEPT}/" in f})
        places = _joined_with_runs(lines.select(*LINE_KEY).distinct(), taken(seen), "left_anti")
        own = places.select("file_name", F.col("line_no").alias("first"), F.col("line_no").alias("last"))
        while now is seen or _joined_with_runs(places, taken(now), "left_semi").isEmpty():
            replaced, runs_batch = now.of(TAKEN, file_days), live.new_batch(table)
            runs = merge_runs(taken(now).unionByName(own)).select("*", F.lit(TAKEN).alias(live.OUTCOME), file_day().alias(live.DAY))
            runs.hint("rebalance", live.DAY).write.partitionBy(live.OUTCOME, live.DAY).parquet(runs_batch)
            with_runs = [*added, *live.written_folders(spark, runs_batch)]
            if live.list_change(spark, table, with_runs, replaced, days, lambda v: v.of(TAKEN, file_days) == replaced):
                return days
            remove_tree(spark, runs_batch)
            now = live.read_version(spark, table)
        remove_tree(spark, batch)


def add_lines(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    ranges: DataFrame,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    range_stats: RangeTableStats | None = None,
) -> list[str]:
    """Add raw log lines (``file_name, line_no, line``) to the fact table; returns the days that gained facts.

    Lines that the table has taken before, from any load, are left out. Rejected
    lines are stored with their reason. Fails if the address ranges overlap.
    """
    stats = range_stats if range_stats is not None else measured_range_table(ranges)
    return take_lines(spark, table, lines, lambda new: stored_rows(new, ranges, stats, zone, site_prefix))


def stored_rows(
    lines: DataFrame,
    ranges: DataFrame,
    range_stats: RangeTableStats | None = None,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
) -> DataFrame:
    """Raw lines as the table stores them: facts under their event day, rejected lines under their file's day."""
    classified = classify_raw_lines(lines, zone=zone, site_prefix=site_prefix, carry=LINE_KEY)
    rows = outcomes_with_city(classified, ranges, range_stats=range_stats, carry=LINE_KEY)
    return rows.withColumn(live.DAY, F.when(F.col(live.OUTCOME) == KEPT, F.col(live.DAY)).otherwise(file_day()))


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines of the table: ``file_name, line_no, line, reason``."""
    rows = live.read_rows(spark, table, LIVE_ROWS, live.read_version(spark, table).of(REJECTED))
    return rows.select(*LINE_KEY, "line", "reason")


def compact_days(spark: SparkSession, table: str, first_open_day: str, rows_per_file: int = 1_000_000) -> list[str]:
    """Merge the data files of every day before ``first_open_day``; returns the days merged.

    Such a day ends up with one file per started ``rows_per_file`` rows, each written by one task, and
    holds the rows it held before. Readers switch from the old files to the new ones in one
    step; old files stay for readers that still use them. Lines that arrive later
    lie in files of their own until the next run. If one of the days changes while its files
    are merged, the run starts over.
    """
    while True:
        version = live.read_version(spark, table)
        closed = [f for f in version.of(KEPT) if live.day_of(f) < first_open_day]
        files: dict[str, int] = {}
        for folder, count in zip(closed, count_files(spark, [f"{table.rstrip('/')}/{f}" for f in closed])):
            files[live.day_of(folder)] = files.get(live.day_of(folder), 0) + count
        split = [f for f in closed if files[live.day_of(f)] > 1]
        rows = live.read_rows(spark, table, LIVE_ROWS, split)
        wanted = {r["day"]: -(-r["count"] // rows_per_file) for r in rows.groupBy("day").count().collect()}
        merged = sorted(day for day, count in wanted.items() if count != files[day])
        if not merged:
            return []
        first_task, tasks = {}, 0
        for day in merged:
            first_task[day], tasks = tasks, tasks + wanted[day]
        plan = spark.createDataFrame([(d, first_task[d], wanted[d]) for d in merged], "day string, _first int, _tasks int")
        task = F.col("_first") + F.pmod(F.xxhash64(*LINE_KEY), F.col("_tasks")).cast("int")
        replaced = [f for f in split if live.day_of(f) in first_task]
        spread = live.read_rows(spark, table, LIVE_ROWS, replaced).join(F.broadcast(plan), "day").repartitionById(tasks, task)
        batch = live.new_batch(table)
        spread.drop("_first", "_tasks", live.BATCH).write.option("maxRecordsPerFile", 0).partitionBy(live.OUTCOME, live.DAY).parquet(batch)
        if live.list_change(spark, table, live.written_folders(spark, batch), replaced):
            return merged
        remove_tree(spark, batch)
