"""Equi-joins that stay balanced when a few keys hold much of the data.

A shuffle join sends every row of one key to one task. When one key holds a
third of the rows, that task does a third of the work, and for a join of a
table with itself it produces the square of that key's rows alone. Adaptive
execution can split such partitions when the session enables it; this
operator does so itself, whatever the session settings:

1. One aggregation counts rows per key; keys holding at least ``hot_fraction``
   of all rows are *hot*. There can be at most ``1 / hot_fraction`` of them,
   so the hot key list is small by construction and is collected and
   broadcast.
2. Rows of cold keys join as usual.
3. Rows of hot keys join on ``(key, salt)``: each left row gets a salt from a
   hash of its content, and each right row is copied once per salt value, so
   a hot key's work is spread over ``salt_buckets`` tasks.

The result equals the plain join; only the work is laid out differently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of all rows from which a key counts as hot.
DEFAULT_HOT_FRACTION = 0.01
# Tasks a hot key's rows are spread over.
DEFAULT_SALT_BUCKETS = 32


def hot_keys(df: DataFrame, keys: Sequence[str], hot_fraction: float = DEFAULT_HOT_FRACTION) -> list[tuple]:
    """Key values holding at least ``hot_fraction`` of the rows (at most ``1/hot_fraction``).

    One job: rows are counted per key once, and both the total and the
    ``ceil(1/hot_fraction)`` largest counts (a per-task top-k) are read from
    that one aggregation, so no more than that many keys reach the driver.
    No key outside them can be hot: with the threshold rounded up, at most
    ``1/hot_fraction`` keys reach it.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    largest = counts.orderBy(F.desc("_n")).limit(math.ceil(1 / hot_fraction))
    no_key = [F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys]
    total = counts.agg(F.sum("_n").alias("_n")).select(*no_key, "_n", F.lit(True).alias("_total"))
    rows = largest.withColumn("_total", F.lit(False)).unionByName(total).collect()
    rows_in_all = next((r["_n"] for r in rows if r["_total"]), None) or 0
    threshold = max(1, math.ceil(rows_in_all * hot_fraction))
    return [tuple(r[k] for k in keys) for r in rows if not r["_total"] and r["_n"] >= threshold]


def join_with_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    hot_fraction: float = DEFAULT_HOT_FRACTION,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``left_keys == right_keys``.

    Output columns are those of ``left`` then ``right`` (names must differ).
    Null keys never match.
    """
    hot = [h for h in hot_keys(left.where(_all_not_null(left_keys)), left_keys, hot_fraction)]
    cond = _equal(left_keys, right_keys)
    if not hot:
        return left.join(right, cond, "inner")
    schema = ", ".join(f"{k} {left.schema[k].dataType.simpleString()}" for k in left_keys)
    hot_df = F.broadcast(left.sparkSession.createDataFrame(hot, schema).withColumn("_hot", F.lit(True)))
    left_marked = left.join(hot_df, list(left_keys), "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
    right_hot_df = hot_df.select(*[F.col(lk).alias(rk) for lk, rk in zip(left_keys, right_keys)], "_hot")
    right_marked = right.join(right_hot_df, list(right_keys), "left").withColumn(
        "_hot", F.coalesce("_hot", F.lit(False))
    )
    left_cols, right_cols = left.columns, right.columns

    cold = left_marked.where(~F.col("_hot")).select(*left_cols).join(
        right_marked.where(~F.col("_hot")).select(*right_cols), cond, "inner"
    )
    salted_left = (
        left_marked.where(F.col("_hot"))
        .select(*left_cols)
        .withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.lit(salt_buckets)))
    )
    salted_right = (
        right_marked.where(F.col("_hot"))
        .select(*right_cols)
        .withColumn("_rsalt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    )
    hot_join = salted_left.join(salted_right, cond & (F.col("_salt") == F.col("_rsalt")), "inner").drop(
        "_salt", "_rsalt"
    )
    return cold.unionByName(hot_join)


def _all_not_null(cols: Sequence[str]):
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def _equal(left_keys: Sequence[str], right_keys: Sequence[str]):
    out = F.lit(True)
    for lk, rk in zip(left_keys, right_keys):
        out = out & (F.col(lk) == F.col(rk))
    return out
