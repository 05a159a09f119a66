"""Address-range lookup as a Spark join.

A plain ``ip BETWEEN start AND end`` join has no equality key, so Spark can
only plan it as a nested-loop join. Here every range is exploded over the
fixed-width address buckets it touches (``address >> bucket_bits``) and the
lookup becomes an equi-join on the bucket plus the ``BETWEEN`` test. With
disjoint ranges the exploded table has at most ``ranges + 2**(32 - bucket_bits)``
rows, so its size is known before the join is planned:

* when it is within ``broadcast_row_limit`` it is broadcast and the log side
  is never shuffled;
* otherwise both sides are shuffled on ``(bucket, salt)``. The log side's salt
  is a hash of the row, the range side is replicated once per salt value, so
  a hot address (a crawler, or a bucket holding a third of all rows) is split
  over ``salt_buckets`` tasks instead of landing in one.

Ranges must not overlap, or one log row would match twice; :func:`range_table_stats`
checks that in the same pass that measures the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.sinks.fs import file_signature

# Width of the address buckets the ranges are exploded over (a /16 network).
DEFAULT_BUCKET_BITS = 16
# Exploded range rows below which the range side is broadcast; about 40 bytes
# a row, so the default keeps the broadcast under roughly 80 MB.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000
# Copies of the range side in the shuffled plan, and so the number of tasks
# one hot bucket is spread over.
DEFAULT_SALT_BUCKETS = 16

UNKNOWN_CITY = "unknown"


class OverlappingRangesError(ValueError):
    """The address-range table holds ranges that share an address."""


@dataclass(frozen=True)
class RangeTableStats:
    ranges: int
    exploded_rows: int
    overlapping: int
    inverted: int


def _valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.select(
        F.col("ip_start").cast("bigint").alias("ip_start"),
        F.col("ip_end").cast("bigint").alias("ip_end"),
        F.col("city"),
    ).where(F.col("ip_start") <= F.col("ip_end"))


def explode_ranges(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """One row per (range, bucket it touches): ``bucket, ip_start, ip_end, city``.

    Ranges with ``ip_start > ip_end`` hold no address and are left out.
    """
    valid = _valid_ranges(ranges)
    buckets = F.sequence(
        F.shiftright("ip_start", bucket_bits), F.shiftright("ip_end", bucket_bits)
    )
    return valid.select(F.explode(buckets).alias("bucket"), "ip_start", "ip_end", "city")


def overlapping_range_flags(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Every valid range with ``overlaps_earlier``: true when some range that
    starts no later (ties broken by end) shares an address with it.

    Any earlier range that overlaps range ``b`` also covers ``b.ip_start``, so
    it appears in ``b``'s start bucket. A running maximum of ``ip_end`` over
    each bucket, in start order, finds such ranges with one window partitioned
    by bucket: no pairs are formed.
    """
    exploded = explode_ranges(ranges, bucket_bits)
    w = (
        Window.partitionBy("bucket")
        .orderBy("ip_start", "ip_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        exploded.withColumn("prev_max_end", F.max("ip_end").over(w))
        .where(F.col("bucket") == F.shiftright("ip_start", bucket_bits))
        .select(
            "ip_start",
            "ip_end",
            "city",
            "bucket",
            F.coalesce(F.col("prev_max_end") >= F.col("ip_start"), F.lit(False)).alias(
                "overlaps_earlier"
            ),
        )
    )


def range_table_stats(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> RangeTableStats:
    """Size and validity of a range table, measured with one small Spark job."""
    flags = overlapping_range_flags(ranges, bucket_bits).select(
        "ip_start", "ip_end", "overlaps_earlier", F.lit(False).alias("inverted")
    )
    inverted_rows = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        F.col("ip_start").cast("bigint").alias("ip_start"),
        F.col("ip_end").cast("bigint").alias("ip_end"),
        F.lit(False).alias("overlaps_earlier"),
        F.lit(True).alias("inverted"),
    )
    valid = ~F.col("inverted")
    span = F.shiftright("ip_end", bucket_bits) - F.shiftright("ip_start", bucket_bits) + 1
    row = flags.unionByName(inverted_rows).agg(
        F.count(F.lit(1)).alias("ranges"),
        F.coalesce(F.sum(F.when(valid, span)), F.lit(0)).alias("exploded_rows"),
        F.count_if(F.col("overlaps_earlier")).alias("overlapping"),
        F.count_if(F.col("inverted")).alias("inverted"),
    ).first()
    return RangeTableStats(
        ranges=int(row["ranges"]),
        exploded_rows=int(row["exploded_rows"]),
        overlapping=int(row["overlapping"]),
        inverted=int(row["inverted"]),
    )


_MEASURED: dict[tuple, RangeTableStats] = {}


def measured_range_table(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> RangeTableStats:
    """:func:`range_table_stats`, remembered for the session while the table's
    files are unchanged.

    An address-range table is reference data read by every fact query; the
    key is the table's plan plus each input file's path, length and
    modification time, so a rewritten table is measured again. Tables with no
    input files (built in memory) are measured every time.
    """
    files = ranges.inputFiles()
    if not files:
        return range_table_stats(ranges, bucket_bits)
    spark = ranges.sparkSession
    try:
        signature = file_signature(spark, list(files))
        app = spark.sparkContext.applicationId
    except AttributeError:
        # no JVM gateway (a Spark Connect session): measure every time
        return range_table_stats(ranges, bucket_bits)
    key = (app, ranges.semanticHash(), signature, bucket_bits)
    if key not in _MEASURED:
        _MEASURED[key] = range_table_stats(ranges, bucket_bits)
    return _MEASURED[key]


def attach_city(
    df: DataFrame,
    ip_number: Column,
    ranges: DataFrame,
    *,
    city_col: str = "city",
    default_city: str = UNKNOWN_CITY,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
    broadcast_row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    stats: RangeTableStats | None = None,
    fail_on_overlap: bool = True,
) -> DataFrame:
    """Left-join ``df`` to the range holding ``ip_number``; adds ``city_col``.

    Rows whose address is null or falls in a gap get ``default_city``. Every
    input row is kept exactly once. ``ranges`` has ``ip_start, ip_end, city``
    with inclusive bounds.
    """
    stats = stats if stats is not None else measured_range_table(ranges, bucket_bits)
    if fail_on_overlap and stats.overlapping:
        raise OverlappingRangesError(
            f"{stats.overlapping} address ranges overlap an earlier range; "
            "a lookup would count their rows twice"
        )
    ranges_x = explode_ranges(ranges, bucket_bits).select(
        F.col("bucket").alias("_r_bucket"),
        F.col("ip_start").alias("_r_start"),
        F.col("ip_end").alias("_r_end"),
        F.col("city").alias("_r_city"),
    )
    left = df.withColumn("_ip_num", ip_number).withColumn(
        "_ip_bucket", F.shiftright("_ip_num", bucket_bits)
    )
    between = (F.col("_ip_num") >= F.col("_r_start")) & (F.col("_ip_num") <= F.col("_r_end"))
    if stats.exploded_rows <= broadcast_row_limit:
        joined = left.join(
            F.broadcast(ranges_x),
            (F.col("_ip_bucket") == F.col("_r_bucket")) & between,
            "left",
        )
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        right = ranges_x.withColumn("_r_salt", salts)
        row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
        left = left.withColumn("_salt", F.pmod(row_hash, F.lit(salt_buckets)).cast("int"))
        joined = left.join(
            right,
            (F.col("_ip_bucket") == F.col("_r_bucket"))
            & (F.col("_salt") == F.col("_r_salt"))
            & between,
            "left",
        ).drop("_salt", "_r_salt")
    return joined.withColumn(
        city_col, F.coalesce(F.col("_r_city"), F.lit(default_city))
    ).drop("_ip_num", "_ip_bucket", "_r_bucket", "_r_start", "_r_end", "_r_city")


def range_conflicts(ranges: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Pairs of ranges that share an address, plus ranges with start > end.

    Columns ``a_start, a_end, b_start, b_end``: ``a`` is the range with the
    lower start (ties by end), ``b`` the other; an inverted range gives one
    row with ``b`` null. The window in :func:`overlapping_range_flags` finds
    the ranges that overlap an earlier one; only those are joined back to their
    start bucket to name the partners, so the work grows with the conflicts,
    not with the square of a bucket.
    """
    flags = overlapping_range_flags(ranges, bucket_bits)
    late = flags.where("overlaps_earlier").select(
        F.col("bucket").alias("_bucket"),
        F.col("ip_start").alias("b_start"),
        F.col("ip_end").alias("b_end"),
    )
    earlier = explode_ranges(ranges, bucket_bits).select(
        F.col("bucket").alias("_bucket"),
        F.col("ip_start").alias("a_start"),
        F.col("ip_end").alias("a_end"),
    )
    a_before_b = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_end") <= F.col("b_end"))
    )
    # Exploded rows of two distinct but identical ranges are indistinguishable,
    # so identical ranges are matched with a tie-break on a row identity.
    pairs = (
        late.join(earlier, "_bucket")
        .where(a_before_b & (F.col("a_end") >= F.col("b_start")))
        .select("a_start", "a_end", "b_start", "b_end")
    )
    identical = (
        _valid_ranges(ranges)
        .groupBy("ip_start", "ip_end")
        .agg(F.count(F.lit(1)).alias("k"))
        .where("k > 1")
    )
    # A group of k identical ranges yields k*(k-1)/2 pairs; the join above
    # yields each a <= b combination including (a, a), which are removed here
    # and replaced by the exact count.
    self_pairs = F.col("a_start") == F.col("b_start")
    self_pairs = self_pairs & (F.col("a_end") == F.col("b_end"))
    distinct_pairs = pairs.where(~self_pairs)
    identical_pairs = identical.select(
        F.col("ip_start").alias("a_start"),
        F.col("ip_end").alias("a_end"),
        F.col("ip_start").alias("b_start"),
        F.col("ip_end").alias("b_end"),
        F.explode(F.sequence(F.lit(1), (F.col("k") * (F.col("k") - 1) / 2).cast("bigint"))).alias("_n"),
    ).drop("_n")
    inverted = ranges.where(F.col("ip_start") > F.col("ip_end")).select(
        F.col("ip_start").cast("bigint").alias("a_start"),
        F.col("ip_end").cast("bigint").alias("a_end"),
        F.lit(None).cast("bigint").alias("b_start"),
        F.lit(None).cast("bigint").alias("b_end"),
    )
    return distinct_pairs.unionByName(identical_pairs).unionByName(inverted)
