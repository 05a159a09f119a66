"""The hot-key join against a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from logstats.operators.skewjoin import hot_keys, join_with_hot_keys
from logstats.plans import people
from tests.helpers import assert_same_rows, rows_of


def test_hot_keys_are_bounded(spark):
    df = spark.createDataFrame([(i % 7 if i % 2 else 1,) for i in range(1000)], "k long")
    assert hot_keys(df, ["k"], 0.2) == [(1,)]
    assert len(hot_keys(df, ["k"], 0.01)) <= 100


def test_join_with_hot_keys_equals_plain_join(spark):
    # made-up rows: id 7 on a third of the left rows, nulls that never match
    left = spark.createDataFrame(
        [(7 if i % 3 == 0 else i, f"a{i}") for i in range(600)] + [(None, "n")], "lk long, a string"
    )
    right = spark.createDataFrame(
        [(7, f"b{j}") for j in range(40)] + [(j, f"c{j}") for j in range(100)] + [(None, "m")], "rk long, b string"
    )
    got = join_with_hot_keys(left, right, ["lk"], ["rk"], hot_fraction=0.1, salt_buckets=5)
    assert_same_rows(rows_of(got), rows_of(left.join(right, F.col("lk") == F.col("rk"))))


def test_self_join_with_a_hot_id(spark):
    # made-up students: id 1 reused by a third of the rows, duplicates included
    rows = [(1 if i % 3 == 0 else i + 2, f"s{i % 50}", "p", "e") for i in range(300)] + [(None, "x", "p", "e")]
    students = spark.createDataFrame(rows, "id long, name string, phone string, email string")
    got = people.self_join_on_id(students)
    left = students.select(*[F.col(c).alias(f"l_{c}") for c in students.columns])
    right = students.select(*[F.col(c).alias(f"r_{c}") for c in students.columns])
    assert_same_rows(rows_of(got), rows_of(left.join(right, F.col("l_id") == F.col("r_id"))))
    assert got.count() == 100 * 100 + 200
