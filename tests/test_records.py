"""User functions over typed records match the same logic written with Spark functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from logstats import jobs
from logstats.operators.records import map_batches, map_records
from tests.helpers import assert_same_rows, rows_of


def test_map_records_matches_built_in_functions(spark, odd):
    people = jobs.json_scan(spark, odd)

    def describe(r):
        name = r["name"]
        return {"name": name, "label": None if name is None else f"{name.strip().upper()}:{r['age']}"}

    got = map_records(people, describe, "name string, label string")
    label = F.concat(F.upper(F.trim("name")), F.lit(":"), F.coalesce(F.col("age").cast("string"), F.lit("None")))
    want = people.select("name", F.when(F.col("name").isNotNull(), label).alias("label"))
    assert_same_rows(rows_of(got), rows_of(want))


def test_map_batches_may_drop_and_add_rows(spark):
    # made-up rows: a null value and a repeated key
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (3, "c")], "k long, v string").repartition(3)

    def twice_known(batch):
        kept = batch[batch["v"].notna()]
        return kept.loc[kept.index.repeat(2)].reset_index(drop=True)

    got = map_batches(df, twice_known, "k long, v string")
    assert rows_of(got) == {(1, "a"): 2, (2, "b"): 2, (3, "c"): 2}
