"""The ingest half of the pipeline: raw server lines to the access fact table.

Three steps, each one narrow ``select`` over the input with no shuffle:

1. **format**: a raw line (single-space separated; ip at token 0, bracketed
   time at tokens 3-4, traffic at 9, quoted URL at 11) becomes four text
   fields ``time, url, traffic, ip`` with the time normalized to local
   wall-clock text. Lines under 12 tokens are set aside as ``short_line``.
2. **clean**: a tab-separated formatted line becomes a typed fact row
   ``url, cms_type, cms_id, traffic, ip, city, time, day`` or a rejected line
   with the first failing check: ``short_line``, ``bad_traffic``,
   ``off_site_url``, ``bad_cms_id``, ``bad_time``.
3. **city**: the client address is looked up in an address-range table
   (:mod:`logstats.operators.iprange`); no match gives ``'unknown'``.

Kept plus rejected rows always equal the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.functions.fields import (
    field,
    parse_long,
    split_all,
    split_dropping_trailing_empty,
    strip_double_quotes,
)
from logstats.functions.ipaddr import ipv4_to_number
from logstats.functions.logtime import DEFAULT_ZONE, day_key, log_time_instant, normalize_log_time
from logstats.functions.urls import DEFAULT_SITE_PREFIX, content_path, content_type_and_id
from logstats.operators.barrier import compute_once
from logstats.operators.iprange import RangeTableStats, attach_city
from logstats.schemas import ACCESS_FACT_COLUMNS

# Reasons a line is set aside, in the order they are checked.
SHORT_LINE = "short_line"
BAD_TRAFFIC = "bad_traffic"
OFF_SITE_URL = "off_site_url"
BAD_CMS_ID = "bad_cms_id"
BAD_TIME = "bad_time"
REJECT_REASONS = (SHORT_LINE, BAD_TRAFFIC, OFF_SITE_URL, BAD_CMS_ID, BAD_TIME)

# Top folder level of a one-pass output: kept fact rows or rejected lines.
OUTCOME = "outcome"
KEPT = "kept"
REJECTED = "rejected"

# A raw line needs tokens up to the URL at position 11.
RAW_MIN_TOKENS = 12
# A formatted line needs time, url, traffic and ip.
FORMATTED_MIN_FIELDS = 4


def format_raw_lines(
    lines: DataFrame,
    line_col: str = "line",
    zone: str = DEFAULT_ZONE,
    carry: Sequence[str] = (),
    with_event_seconds: bool = False,
) -> DataFrame:
    """Every raw line with ``time, url, traffic, ip`` and ``reason``.

    ``reason`` is ``'short_line'`` for lines under 12 tokens (their four
    fields are null) and null otherwise. ``carry`` columns and the raw line
    (as ``line``) pass through. ``with_event_seconds`` adds ``event_seconds``,
    the event instant in seconds since the epoch (null when the time does not
    parse or the line is short).

    The line is split once into a token array that the later projections
    read, and the result passes through
    :func:`~logstats.operators.barrier.compute_once`, so the split and the
    time parse run once per line however often later steps use the fields.
    """
    keep = [F.col(c) for c in carry]
    tokens = lines.select(*keep, F.col(line_col).alias("line"), split_all(F.col(line_col), " ").alias("_tok"))
    picked = tokens.select(
        *keep,
        "line",
        _has_raw_fields(F.col("_tok")).alias("_ok"),
        F.concat_ws(" ", field(F.col("_tok"), 3), field(F.col("_tok"), 4)).alias("_raw_time"),
        strip_double_quotes(field(F.col("_tok"), 11)).alias("_url"),
        field(F.col("_tok"), 9).alias("_traffic"),
        field(F.col("_tok"), 0).alias("_ip"),
    )
    ok = F.col("_ok")
    extra = (
        [F.when(ok, F.unix_seconds(log_time_instant("_raw_time"))).alias("event_seconds")]
        if with_event_seconds
        else []
    )
    return compute_once(
        picked.select(
            *keep,
            "line",
            F.when(ok, normalize_log_time("_raw_time", zone)).alias("time"),
            F.when(ok, F.col("_url")).alias("url"),
            F.when(ok, F.col("_traffic")).alias("traffic"),
            F.when(ok, F.col("_ip")).alias("ip"),
            F.when(~ok, F.lit(SHORT_LINE)).alias("reason"),
            *extra,
        ),
        pass_through=[*carry, "line"],
    )


def _has_raw_fields(tokens: Column) -> Column:
    """Whether a split raw line reaches the URL token."""
    return F.size(tokens) >= RAW_MIN_TOKENS


def short_raw_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The raw lines the format step sets aside, as ``line, reason``.

    The same rows as the rejects of :func:`format_raw_lines`, found by
    splitting each line and counting its tokens only: no time is parsed.
    """
    ok = _has_raw_fields(split_all(F.col(line_col), " "))
    return lines.where(~ok).select(F.col(line_col).alias("line"), F.lit(SHORT_LINE).alias("reason"))


def format_access_log(lines: DataFrame, line_col: str = "line", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Kept raw lines as ``time, url, traffic, ip`` text."""
    return (
        format_raw_lines(lines, line_col, zone)
        .where(F.col("reason").isNull())
        .select("time", "url", "traffic", "ip")
    )


def formatted_line(formatted: DataFrame) -> DataFrame:
    """Render ``time, url, traffic, ip`` as one tab-joined line in ``line``."""
    return formatted.withColumn(
        "line",
        F.concat_ws(
            "\t",
            *[F.coalesce(F.col(c), F.lit("")) for c in ("time", "url", "traffic", "ip")],
        ),
    )


def classify_formatted_lines(
    lines: DataFrame,
    line_col: str = "line",
    site_prefix: str = DEFAULT_SITE_PREFIX,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every formatted line with its typed fields and ``reason`` (null when kept).

    Output columns: ``carry..., line, url, cms_type, cms_id, traffic, ip,
    time, day, reason``. The checks run in the order of :data:`REJECT_REASONS`
    and the first failure wins. As in :func:`format_raw_lines`, the split and
    the URL path are computed once per line, also when later filters on
    ``reason`` would otherwise repeat them.
    """
    keep = [F.col(c) for c in carry]
    split = lines.select(
        *keep,
        F.col(line_col).alias("line"),
        split_dropping_trailing_empty(F.col(line_col), "\t").alias("_f"),
    )
    fields = split.select(
        *keep,
        "line",
        F.coalesce(F.size("_f"), F.lit(0)).alias("_n"),
        field(F.col("_f"), 0).alias("time"),
        field(F.col("_f"), 1).alias("url"),
        parse_long(field(F.col("_f"), 2)).alias("traffic"),
        field(F.col("_f"), 3).alias("ip"),
    )
    pathed = fields.select(
        *keep, "line", "_n", "time", "url", "traffic", "ip",
        content_path(F.col("url"), site_prefix).alias("_path"),
    )
    path = F.col("_path")
    cms_type, cms_id, id_ok = content_type_and_id(path)
    reason = (
        F.when(F.col("_n") < FORMATTED_MIN_FIELDS, F.lit(SHORT_LINE))
        .when(F.col("traffic").isNull(), F.lit(BAD_TRAFFIC))
        .when(path.isNull(), F.lit(OFF_SITE_URL))
        .when(~id_ok, F.lit(BAD_CMS_ID))
        .when(F.length("time") < 10, F.lit(BAD_TIME))
    )
    return compute_once(
        pathed.select(
            *keep,
            "line",
            "url",
            cms_type.alias("cms_type"),
            cms_id.alias("cms_id"),
            "traffic",
            "ip",
            "time",
            day_key("time").alias("day"),
            reason.alias("reason"),
        ),
        pass_through=[*carry, "line"],
    )


def rejected_log_lines(
    lines: DataFrame, line_col: str = "line", site_prefix: str = DEFAULT_SITE_PREFIX
) -> DataFrame:
    """Formatted lines that the clean job sets aside: ``line, reason``."""
    return (
        classify_formatted_lines(lines, line_col, site_prefix)
        .where(F.col("reason").isNotNull())
        .select("line", "reason")
    )


def facts_with_city(
    classified: DataFrame,
    ranges: DataFrame,
    carry: Sequence[str] = (),
    range_stats: RangeTableStats | None = None,
) -> DataFrame:
    """Kept classified rows with their city, in fact-table column order."""
    kept = classified.where(F.col("reason").isNull()).select(
        *carry, "url", "cms_type", "cms_id", "traffic", "ip", "time", "day"
    )
    with_city = attach_city(kept, ipv4_to_number(F.col("ip")), ranges, stats=range_stats)
    return with_city.select(*carry, *ACCESS_FACT_COLUMNS)


def facts_without_city(classified: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Kept classified rows as fact rows without ``city``.

    For reports that never read the city: the same rows as
    :func:`facts_with_city`, with no address-range join to run.
    """
    return classified.where(F.col("reason").isNull()).select(
        *carry, *[c for c in ACCESS_FACT_COLUMNS if c != "city"]
    )


def outcomes_with_city(
    classified: DataFrame,
    ranges: DataFrame,
    range_stats: RangeTableStats | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every classified row once, as a fact row or a rejected line.

    Columns: ``outcome`` (:data:`KEPT` or :data:`REJECTED`), the fact columns
    (null on rejected rows), then ``line`` and ``reason`` (null on kept
    rows), then the ``carry`` columns. Writing this one frame partitioned by ``outcome`` produces the
    fact table and the rejects from a single scan and parse of the input.
    Only kept rows carry an address into the city lookup.
    """
    kept = F.col("reason").isNull()
    with_city = attach_city(
        classified, F.when(kept, ipv4_to_number(F.col("ip"))), ranges, stats=range_stats
    )
    return with_city.select(
        F.when(kept, F.lit(KEPT)).otherwise(F.lit(REJECTED)).alias(OUTCOME),
        *[F.when(kept, F.col(c)).alias(c) for c in ACCESS_FACT_COLUMNS],
        F.when(~kept, F.col("line")).alias("line"),
        "reason",
        *carry,
    )


def clean_access_log(
    lines: DataFrame,
    ranges: DataFrame,
    line_col: str = "line",
    site_prefix: str = DEFAULT_SITE_PREFIX,
    range_stats: RangeTableStats | None = None,
) -> DataFrame:
    """Access fact rows of the formatted lines that pass every check.

    Raises :class:`~logstats.operators.iprange.OverlappingRangesError` when
    the address ranges overlap.
    """
    classified = classify_formatted_lines(lines, line_col, site_prefix)
    return facts_with_city(classified, ranges, range_stats=range_stats)


def classify_raw_lines(
    lines: DataFrame,
    line_col: str = "line",
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Raw lines run through format and then clean in one narrow pass (no shuffle).

    The formatted fields are joined by tabs and parsed exactly as a formatted
    line would be, so the result equals running the two jobs one after the
    other. Output columns are those of :func:`classify_formatted_lines`, with
    ``line`` holding the raw line.
    """
    staged = (
        formatted_line(
            format_raw_lines(lines, line_col, zone, carry).withColumnRenamed("line", "_raw_line")
        )
        .withColumnRenamed("line", "_formatted_line")
        .withColumnRenamed("reason", "_raw_reason")
    )
    parsed = classify_formatted_lines(
        staged, "_formatted_line", site_prefix, carry=(*carry, "_raw_line", "_raw_reason")
    )
    return parsed.select(
        *carry,
        F.col("_raw_line").alias("line"),
        "url",
        "cms_type",
        "cms_id",
        "traffic",
        "ip",
        "time",
        "day",
        F.coalesce(F.col("_raw_reason"), F.col("reason")).alias("reason"),
    )


def ingest_raw_access_log(
    lines: DataFrame,
    ranges: DataFrame,
    line_col: str = "line",
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
    range_stats: RangeTableStats | None = None,
) -> DataFrame:
    """Access fact rows straight from raw lines (format, then clean, then city)."""
    classified = classify_raw_lines(lines, line_col, zone, site_prefix)
    return facts_with_city(classified, ranges, range_stats=range_stats)


def rejected_raw_lines(
    lines: DataFrame,
    line_col: str = "line",
    zone: str = DEFAULT_ZONE,
    site_prefix: str = DEFAULT_SITE_PREFIX,
) -> DataFrame:
    """Raw lines that format or clean set aside: ``line, reason``."""
    return (
        classify_raw_lines(lines, line_col, zone, site_prefix)
        .where(F.col("reason").isNotNull())
        .select("line", "reason")
    )
