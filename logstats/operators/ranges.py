"""Coalescing adjacent address ranges.

Two ranges merge when one ends exactly one address before the next begins and
both carry the same city text. Every range has at most one such successor
(starts are unique in a disjoint table), so the merges form chains, and a
merged range is a chain from its head to its tail.

The chain head of every range is found by pointer jumping: each range points
at its predecessor, and each round replaces the pointer by the pointer's
pointer. After ``ceil(log2(longest chain))`` rounds every range points at its
head. Each round is one equi-join; no window spans the whole table and no
group holds more than one chain, so the work is spread over the cluster
whatever the city distribution. Lineage is cut each round with a reliable
checkpoint so that the plan stays small and a lost executor recomputes only
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on pointer-jumping rounds: 2**64 exceeds any chain length.
_MAX_ROUNDS = 64


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def chain_heads(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, head`` for every node, where ``head`` is the first node of its chain.

    ``nodes`` has a unique ``id``; ``edges`` has ``src, dst`` with at most one
    incoming and one outgoing edge per node and no cycles.
    """
    pointers = nodes.select("id").join(
        edges.select(F.col("dst").alias("id"), F.col("src").alias("parent")), "id", "left"
    )
    pointers = _checkpoint(
        pointers.select("id", F.coalesce("parent", "id").alias("ptr"))
    )
    for _ in range(_MAX_ROUNDS):
        hop = pointers.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"))
        nxt = _checkpoint(
            pointers.join(hop, "ptr", "left").select(
                "id", F.coalesce("ptr2", "ptr").alias("ptr"), (F.col("ptr2") != F.col("ptr")).alias("moved")
            )
        )
        moved = nxt.where("moved").limit(1).count()
        pointers = nxt.select("id", "ptr")
        if not moved:
            break
    return pointers.select("id", F.col("ptr").alias("head"))


def merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Maximal ranges ``ip_start, ip_end, city`` of adjacent same-city ranges.

    No address gains or loses a city; gaps stay gaps. City text is compared
    exactly, with no case or Unicode folding.
    """
    r = ranges.select(
        F.col("ip_start").cast("bigint").alias("ip_start"),
        F.col("ip_end").cast("bigint").alias("ip_end"),
        "city",
    )
    nodes = r.select(F.col("ip_start").alias("id"))
    succ = r.select(
        F.col("ip_start").alias("dst"), F.col("city").alias("_dst_city")
    )
    edges = (
        r.select(
            F.col("ip_start").alias("src"),
            (F.col("ip_end") + 1).alias("dst"),
            F.col("city").alias("_src_city"),
        )
        .join(succ, "dst")
        .where(F.col("_src_city") == F.col("_dst_city"))
        .select("src", "dst")
    )
    heads = chain_heads(nodes, edges)
    return (
        r.join(heads, r["ip_start"] == heads["id"])
        .groupBy("head")
        .agg(
            F.min("ip_start").alias("ip_start"),
            F.max("ip_end").alias("ip_end"),
            F.first("city").alias("city"),
        )
        .select("ip_start", "ip_end", "city")
    )
