"""The address-range lookup, conflict report and range merge, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logstats.operators.iprange import (
    OverlappingRangesError,
    attach_city,
    measured_range_table,
    range_conflicts,
    range_table_stats,
)
from logstats.operators.ranges import merge_adjacent_ranges

SCHEMA = "ip_start long, ip_end long, city string"


def _brute_city(ranges, ip):
    if ip is None:
        return "unknown"
    hits = [c for s, e, c in ranges if s <= ip <= e]
    return hits[0] if hits else "unknown"


def _random_disjoint_ranges(rng, n, max_gap=3 * 65536, max_len=4 * 65536):
    out, pos = [], rng.randrange(0, 1000)
    for _ in range(n):
        pos += rng.randrange(0, max_gap)
        length = rng.choice([1, 2, rng.randrange(1, max_len)])
        out.append((pos, pos + length - 1, rng.choice(["A", "B", "C", "Écrinville", "Écrinville "])))
        pos += length
    return out


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "salted-shuffle"])
def test_lookup_matches_brute_force(spark, limit):
    rng = random.Random(7)
    ranges = _random_disjoint_ranges(rng, 300)
    top = ranges[-1][1]
    ips = [rng.randrange(0, top + 10) for _ in range(2000)]
    ips += [s for s, _, _ in ranges[:50]] + [e for _, e, _ in ranges[:50]] + [None, None]
    # a hot address, a third of all rows
    ips += [ranges[3][0]] * 1000
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id long, ip_num long")
    rdf = spark.createDataFrame(ranges, SCHEMA)
    got = attach_city(df, F.col("ip_num"), rdf, broadcast_row_limit=limit, salt_buckets=4)
    result = {r["id"]: r["city"] for r in got.collect()}
    assert len(result) == len(ips) and got.count() == len(ips)
    assert all(result[i] == _brute_city(ranges, ip) for i, ip in enumerate(ips))


def test_lookup_plan_is_a_hash_join(spark):
    ranges = spark.createDataFrame([(0, 100, "a")], SCHEMA)
    df = spark.createDataFrame([(5,)], "ip_num long")
    plan = attach_city(df, F.col("ip_num"), ranges)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_overlap_is_an_error(spark):
    ranges = spark.createDataFrame([(0, 100, "a"), (100, 200, "b")], SCHEMA)
    with pytest.raises(OverlappingRangesError):
        attach_city(spark.createDataFrame([(5,)], "ip_num long"), F.col("ip_num"), ranges)


def _brute_conflicts(ranges):
    rows = []
    valid = [(s, e) for s, e, _ in ranges if s <= e]
    for i in range(len(valid)):
        for j in range(i + 1, len(valid)):
            a, b = sorted([valid[i], valid[j]])
            if a[0] <= b[1] and b[0] <= a[1]:
                rows.append((a[0], a[1], b[0], b[1]))
    rows += [(s, e, None, None) for s, e, _ in ranges if s > e]
    return sorted(rows, key=str)


def test_conflicts_match_brute_force(spark):
    rng = random.Random(11)
    ranges = _random_disjoint_ranges(rng, 60)
    # made-up faults: overlaps, a duplicate, a range inside another, an inverted one
    ranges += [(ranges[5][0] + 1, ranges[7][1], "X"), ranges[10], (ranges[20][0], ranges[20][0], "Y"),
               (500, 400, "Z"), (0, 2**32 - 1, "ALL")]
    got = range_conflicts(spark.createDataFrame(ranges, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == _brute_conflicts(ranges)
    stats = range_table_stats(spark.createDataFrame(ranges, SCHEMA))
    assert stats.inverted == 1 and stats.overlapping > 0


def test_valid_table_has_no_conflicts(spark, sf_small):
    ranges = spark.read.parquet(f"{sf_small}/ip_ranges.parquet")
    assert range_conflicts(ranges).count() == 0
    assert range_table_stats(ranges).overlapping == 0


def _brute_merge(ranges):
    out = []
    for s, e, c in sorted(ranges):
        if out and out[-1][1] + 1 == s and out[-1][2] == c:
            out[-1] = (out[-1][0], e, c)
        else:
            out.append((s, e, c))
    return out


def test_merge_matches_brute_force(spark):
    rng = random.Random(3)
    ranges = []
    pos = 0
    for _ in range(400):
        length = rng.randrange(1, 50)
        ranges.append((pos, pos + length - 1, rng.choice(["A", "B", "a", "Écrinville", "Écrinville"])))
        pos += length + rng.choice([0, 0, 0, 1, 5])
    rng.shuffle(ranges)
    got = merge_adjacent_ranges(spark.createDataFrame(ranges, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == _brute_merge(ranges)


def test_measurement_is_redone_when_the_table_changes(spark, workdir):
    path = f"{workdir}/ranges"
    spark.createDataFrame([(0, 10, "a"), (20, 30, "b")], SCHEMA).write.parquet(path)
    assert measured_range_table(spark.read.parquet(path)).overlapping == 0
    assert measured_range_table(spark.read.parquet(path)).ranges == 2
    spark.createDataFrame([(0, 10, "a"), (5, 30, "b"), (40, 50, "c")], SCHEMA).write.mode("overwrite").parquet(path)
    again = measured_range_table(spark.read.parquet(path))
    assert again.overlapping == 1 and again.ranges == 3
    with pytest.raises(OverlappingRangesError):
        attach_city(spark.createDataFrame([(5,)], "ip_num long"), F.col("ip_num"), spark.read.parquet(path))
