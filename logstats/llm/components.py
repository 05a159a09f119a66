"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node ties its larger, then its
    smaller neighbours to the smallest one it knows. Links never become more, and
    the number of steps grows with the logarithm of a component's size.
    """
    tidy = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links, before = scratch.table(links.select(*tidy).where("a != b").distinct()), None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = scratch.table(smaller.select(*tidy).distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b")).distinct()
