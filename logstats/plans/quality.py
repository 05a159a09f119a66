"""Data-quality reports on the shipped logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.functions.fields import field, split_all
from logstats.functions.logtime import DEFAULT_ZONE, day_key
from logstats.functions.urls import DEFAULT_SITE_PREFIX
from logstats.plans.ingest import classify_formatted_lines, format_raw_lines

# Normalized time of a line whose time did not parse (the epoch, shown in the
# report zone Asia/Shanghai).
EPOCH_FALLBACK_TIME = "1970-01-01 08:00:00"

# The shipping day in a log file name such as ``edge-03/access-20240301.log.0``.
_FILE_DAY = r"access-([0-9]{8})"


def late_lines_by_day(
    access_lines: DataFrame,
    zone: str = DEFAULT_ZONE,
    fallback_time: str = EPOCH_FALLBACK_TIME,
) -> DataFrame:
    """Lines shipped in a later day's file than their event day.

    One row per ``(event_day, file_day)`` with ``file_day > event_day`` and
    the number of distinct ``(file_name, line_no)`` lines. Lines are filtered
    before the copies are removed: copies are identical, so they are late
    together, and only late lines are shuffled.
    """
    formatted = format_raw_lines(access_lines, zone=zone, carry=("file_name", "line_no"))
    late = (
        formatted.where(F.col("reason").isNull() & (F.col("time") != fallback_time))
        .select(
            "file_name",
            "line_no",
            day_key("time").alias("event_day"),
            F.regexp_extract("file_name", _FILE_DAY, 1).alias("file_day"),
        )
        .where((F.col("file_day") != "") & (F.col("file_day") > F.col("event_day")))
    )
    return (
        late.dropDuplicates(["file_name", "line_no"])
        .groupBy("event_day", "file_day")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def reject_reasons_by_file(
    formatted_lines: DataFrame, site_prefix: str = DEFAULT_SITE_PREFIX
) -> DataFrame:
    """Rejected formatted lines per file and reason, and their share of the file.

    One aggregation counts every ``(file, outcome)`` pair; the per-file total
    is a window over that small result, not a second pass over the lines.
    """
    classified = classify_formatted_lines(formatted_lines, site_prefix=site_prefix, carry=("file_name",))
    per_outcome = classified.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    file_total = F.sum("lines").over(Window.partitionBy("file_name"))
    return (
        per_outcome.withColumn("_file_rows", file_total)
        .where(F.col("reason").isNotNull())
        .select(
            "file_name",
            "reason",
            "lines",
            (F.col("lines").cast("double") / F.col("_file_rows")).alias("share"),
        )
    )


# Status class of a three-digit HTTP status: its first digit followed by 'xx'.
_STATUS = r"^([1-5])[0-9]{2}\z"
OTHER_STATUS = "other"


def status_mix(
    access_lines: DataFrame,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Per event day, kept raw lines by HTTP status class and their share.

    One row per ``(day, status_class)``: ``status_class`` is ``1xx`` to
    ``5xx`` for a three-digit status token (token 8), else ``other``;
    ``lines`` counts distinct ``(file_name, line_no)``; ``share`` is
    ``lines`` over the day's kept lines. Copies are identical, so the status
    is read before the copies are removed and only three short columns are
    shuffled; the day total is a window over the small per-class result.
    """
    tokens = split_all(F.col("line"), " ")
    status = field(tokens, 8)
    klass = F.regexp_extract(status, _STATUS, 1)
    formatted = format_raw_lines(
        access_lines.select("file_name", "line_no", "line"), zone=zone, carry=("file_name", "line_no")
    )
    per_line = (
        formatted.where(F.col("reason").isNull())
        .select(
            "file_name",
            "line_no",
            day_key("time").alias("day"),
            F.when(klass != "", F.concat(klass, F.lit("xx"))).otherwise(F.lit(OTHER_STATUS)).alias(
                "status_class"
            ),
        )
        .dropDuplicates(["file_name", "line_no"])
    )
    per_class = per_line.groupBy("day", "status_class").agg(F.count(F.lit(1)).alias("lines"))
    day_total = F.sum("lines").over(Window.partitionBy("day"))
    return per_class.select(
        "day", "status_class", "lines", (F.col("lines").cast("double") / day_total).alias("share")
    )


def edge_node(file_name: Column | str) -> Column:
    """The edge node of a log file name: the text before its first ``/``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def edge_node_lag(
    access_lines: DataFrame,
    zone: str = DEFAULT_ZONE,
    fallback_time: str = EPOCH_FALLBACK_TIME,
) -> DataFrame:
    """Per edge node and ship day, how far shipping trails the events.

    Considers the distinct ``(file_name, line_no)`` lines that the format
    step keeps, whose time parsed (not ``fallback_time``) and whose file name
    carries a ship day. One row per ``(edge_node, ship_day)``: ``lines``,
    ``late_lines`` (event day before the ship day, as in
    :func:`late_lines_by_day`) and ``median_delay_sec``, the lower median
    (the ``ceil(n/2)``-th smallest) of ship time minus event time in whole
    seconds. A line shipped more than once counts with its first shipping.

    The median is exact without gathering a group's lines: the lines are
    first counted per ``(edge_node, ship_day, delay)`` (partial aggregation
    before the shuffle), and a running count over those distinct delays finds
    the middle one. A busy node's day therefore costs as many rows as it has
    distinct delays, not as many as it has lines.
    """
    formatted = format_raw_lines(
        access_lines.select("file_name", "line_no", "line", "shipped_at"),
        zone=zone,
        carry=("file_name", "line_no", "shipped_at"),
        with_event_seconds=True,
    )
    per_copy = (
        formatted.where(F.col("reason").isNull() & (F.col("time") != fallback_time))
        .select(
            "file_name",
            "line_no",
            day_key("time").alias("event_day"),
            (F.unix_seconds("shipped_at") - F.col("event_seconds")).alias("delay"),
        )
        .withColumn("ship_day", F.regexp_extract("file_name", _FILE_DAY, 1))
        .where(F.col("ship_day") != "")
    )
    per_line = per_copy.groupBy("file_name", "line_no").agg(
        F.min("delay").alias("delay"),
        F.any_value("event_day").alias("event_day"),
        F.any_value("ship_day").alias("ship_day"),
    )
    keys = ["edge_node", "ship_day"]
    histogram = (
        per_line.withColumn("edge_node", edge_node("file_name"))
        .groupBy(*keys, "delay")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("ship_day") > F.col("event_day")).alias("late"),
        )
    )
    upto = Window.partitionBy(*keys).orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = histogram.select(
        *keys,
        "delay",
        "late",
        F.sum("n").over(upto).alias("_upto"),
        F.sum("n").over(whole).alias("_lines"),
    )
    return ranked.groupBy(*keys).agg(
        F.max("_lines").alias("lines"),
        F.sum("late").alias("late_lines"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_lines"), F.col("delay"))).alias("median_delay_sec"),
    )
