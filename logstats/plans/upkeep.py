"""Jobs that keep the live fact table and its reports right: nightly loads, corrected files, new address ranges, audits.

Each job changes the table in one step and leaves days without a difference alone.
Reports are republished from the days that the table says have changed since, so any of these
jobs can simply be run again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.functions.ipaddr import ipv4_to_number
from logstats.functions.logtime import DEFAULT_ZONE
from logstats.functions.urls import DEFAULT_SITE_PREFIX
from logstats.operators.iprange import attach_city, measured_range_table
from logstats.plans.ingest import KEPT, REJECTED
from logstats.plans.livefacts import LINE_KEY, TAKEN, add_lines, file_day, merge_runs, stored_rows
from logstats.plans.publish import publish_changed_days
from logstats.schemas import ACCESS_FACT_COLUMNS, LIVE_ROWS, TAKEN_LINES
from logstats.sinks import live
from logstats.sinks.fs import remove_tree


def facts_of(spark: SparkSession, table: str, version: live.Version) -> DataFrame:
    """The facts of one version of the table, with the file and number of their lines."""
    rows = live.read_rows(spark, table, LIVE_ROWS, version.of(KEPT))
    return rows.select(*ACCESS_FACT_COLUMNS, *LINE_KEY)


def nightly_update(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    ranges: DataFrame,
    reports_root: str,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
) -> list[str]:
    """Add a night's log lines, then republish the video reports of every day with new facts; returns these days."""
    add_lines(spark, table, lines, ranges, zone, site_prefix)
    return publish_changed_days(spark, table, reports_root)


def replace_files(
    spark: SparkSession,
    table: str,
    lines: DataFrame,
    ranges: DataFrame,
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
) -> tuple[live.Version, live.Version]:
    """Put the lines of corrected log files in place of all that these files brought before.

    Only folders with rows of these files are rewritten. Returns the table's versions before and after.
    """
    stats = measured_range_table(ranges)
    files = lines.select("file_name").distinct()
    file_days = {r[0] for r in files.select(file_day()).distinct().collect()}
    while True:
        before = live.read_version(spark, table)
        rows = live.read_rows(spark, table, LIVE_ROWS, [*before.of(KEPT), *before.of(REJECTED, file_days)])
        holding = rows.join(files, "file_name", "left_semi").select(live.BATCH, live.OUTCOME, live.DAY).distinct().collect()
        replaced = [f"{live.BATCH}={b}/{live.OUTCOME}={o}/{live.DAY}={d}" for b, o, d in holding]
        old_runs = before.of(TAKEN, file_days)
        left = live.read_rows(spark, table, LIVE_ROWS, replaced).join(files, "file_name", "left_anti").drop(live.BATCH)
        new = stored_rows(lines.dropDuplicates(LINE_KEY), ranges, stats, zone, site_prefix)
        batch = live.new_batch(table)
        both = left.unionByName(new).hint("rebalance", live.OUTCOME, live.DAY)
        both.write.partitionBy(live.OUTCOME, live.DAY).parquet(batch)
        other_runs = live.read_rows(spark, table, TAKEN_LINES, old_runs).join(files, "file_name", "left_anti")
        number = F.col("line_no")
        new_runs = lines.select(*LINE_KEY).distinct().select("file_name", number.alias("first"), number.alias("last"))
        runs = merge_runs(other_runs.select("file_name", "first", "last").unionByName(new_runs))
        runs.withColumn(live.DAY, file_day()).hint("rebalance", live.DAY).write.partitionBy(live.DAY).parquet(f"{batch}/{live.OUTCOME}={TAKEN}")
        added = live.written_folders(spark, batch)
        days = {live.day_of(f) for f in [*replaced, *added] if f"/{live.OUTCOME}={KEPT}/" in f}
        if live.list_change(spark, table, added, [*replaced, *old_runs], days, lambda v: v.of(TAKEN, file_days) == old_runs):
            return before, live.read_version(spark, table)
        remove_tree(spark, batch)


def replacement_summary(spark: SparkSession, table: str, files: DataFrame, before: live.Version, after: live.Version) -> DataFrame:
    """What replacing ``files`` did to each day: ``day, withdrawn, added, rows, traffic``."""
    marked = F.broadcast(files.select("file_name", F.lit(True).alias("replaced")))
    old = facts_of(spark, table, before).withColumn("now", F.lit(False))
    new = facts_of(spark, table, after).withColumn("now", F.lit(True))
    rows = old.unionByName(new).select("day", "traffic", "now", "file_name").join(marked, "file_name", "left")
    return rows.groupBy("day").agg(
        F.count_if(F.col("replaced") & ~F.col("now")).alias("withdrawn"),
        F.count_if(F.col("replaced") & F.col("now")).alias("added"),
        F.count_if("now").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("now"), F.col("traffic"))), F.lit(0)).alias("traffic"),
    )


def refresh_cities(spark: SparkSession, table: str, ranges: DataFrame) -> tuple[live.Version, live.Version]:
    """Give every stored fact its city by ``ranges``; returns the table's versions before and after.

    Days on which no city changes are not rewritten. Fails if the ranges overlap.
    """
    stats = measured_range_table(ranges)
    while True:
        before = live.read_version(spark, table)
        facts = live.read_rows(spark, table, LIVE_ROWS, before.of(KEPT))
        looked_up = attach_city(facts.withColumn("old_city", F.col("city")).drop("city"), ipv4_to_number(F.col("ip")), ranges, stats=stats)
        days = [r[0] for r in looked_up.where(~F.col("city").eqNullSafe(F.col("old_city"))).select(live.DAY).distinct().collect()]
        if not days:
            return before, before
        replaced, batch = before.of(KEPT, days), live.new_batch(table)
        changed = live.read_rows(spark, table, LIVE_ROWS, replaced).drop("city", live.BATCH)
        renewed = attach_city(changed, ipv4_to_number(F.col("ip")), ranges, stats=stats)
        renewed.hint("rebalance", live.DAY).write.partitionBy(live.OUTCOME, live.DAY).parquet(batch)
        if live.list_change(spark, table, live.written_folders(spark, batch), replaced, days):
            return before, live.read_version(spark, table)
        remove_tree(spark, batch)


def city_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts per day and city before and after a change: ``day, city, rows_before, rows_after``."""
    rows = before.select("day", "city", F.lit(0).alias("now")).unionByName(after.select("day", "city", F.lit(1).alias("now")))
    return rows.groupBy("day", "city").agg(F.count_if(F.col("now") == 0).alias("rows_before"), F.count_if(F.col("now") == 1).alias("rows_after"))


def audit_facts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Days on which ``stored`` does not hold exactly the facts of ``expected``: ``day, expected, stored, missing, surplus``.

    Facts are compared by all their columns and copies count. Both sides are counted per
    distinct fact in one aggregation, so neither is sorted or joined.
    """
    columns = list(ACCESS_FACT_COLUMNS)
    sides = expected.select(*columns, F.lit(1).alias("e"), F.lit(0).alias("s")).unionByName(
        stored.select(*columns, F.lit(0).alias("e"), F.lit(1).alias("s")))
    facts = sides.groupBy(*columns).agg(F.sum("e").alias("e"), F.sum("s").alias("s"))
    days = facts.groupBy("day").agg(
        F.sum("e").alias("expected"), F.sum("s").alias("stored"),
        F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("s") - F.col("e"), F.lit(0))).alias("surplus"),
    )
    return days.where("missing > 0 or surplus > 0")
