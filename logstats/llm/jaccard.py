r"""Groups of near-duplicate documents by an exact Jaccard join of their word n-grams.

Two documents link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. Most sets are ruled out at once: one that has more than a quarter of its shingles
to itself links with nothing. The others are looked up in the inverted lists of their
rarest shingles, by exact frequency. Sets that are alike share one of the rarest quarter of theirs,
and as a rare shingle's list stays short however large the corpus is, few unlike sets meet.

Large groups never become all pairs. Each set is first compared with the one or two
that it meets in most lists; what proves alike forms components, and further pairs are
compared only where a list holds members of different components. As every
remaining pair is compared, no connection is lost.

Words are runs of other than ASCII white space, A to Z in lower case. A text with
fewer than five words has its whole sequence as its one shingle. A text without words,
or null, has none and links with nothing. Repeated rows belong to one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logstats.llm.components import connected_components
from logstats.llm.scratch import Scratch, counted_broadcast
from logstats.llm.textblocks import byte_texts, derive, mix, shingles_of, slices, texts_as_int64, words_of

WIDTH = 5
PERCENT = 75
#: Shingles with a hash up to this one, three in eight, are looked for in other texts before any others are.
FIRST_LOOK = np.uint64(3 << 61)
#: Sets in a bucket, on average; a task holds two buckets at a time when it compares pairs.
BUCKET_SETS = 2048
#: Rounds of comparing members of a list with a few others, if many pairs are left, before all of these are compared.
ROUNDS = 1
#: Members of a list up to which its pairs are written before their outlines are looked at.
SHORT_LIST = 16


def _sets_of(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The hashed shingles of each text, in ascending order."""
    text, value = shingles_of(words_of(texts), width)
    order = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[order], np.arange(1, len(texts)))
    return [np.unique(s) for s in np.split(value[order], bounds)]


def _set_hash(s: np.ndarray) -> np.ndarray:
    return mix(s).sum(dtype=np.uint64) + np.uint64(len(s))


def _outline(s: np.ndarray) -> np.ndarray:
    """1024 bits: whether an odd number of members hashes to each. Two outlines differ in no more bits than their sets in members."""
    odd = np.bincount((mix(s) & np.uint64(1023)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _fine_outline(s: np.ndarray) -> bytes:
    """An outline that grows with the set, of at least one and a half bits a member; nothing where 1024 bits are as many."""
    bits = 1 << (3 * len(s) // 2).bit_length()
    if bits <= 1024:
        return b""
    odd = np.bincount((mix(s) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two fine outlines differ; the longer one is folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum()) if len(x) else 0


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two members of a list, the smaller set first, can still be alike, given their sizes and places."""
    size_a, size_b, at_a, at_b = (F.col(x) for x in (f"{a}.size", f"{b}.size", f"{a}.place", f"{b}.place"))
    share = F.ceil(percent * (size_a + size_b) / (100 + percent))
    reach = F.least(at_a, at_b) + 1 + F.least(size_a - at_a, size_b - at_b) - 1
    return (size_a * 100 >= size_b * percent) & (at_a <= size_a - F.ceil(2 * percent * size_a / (100 + percent))) & (reach >= share)


def near_duplicate_components(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, width: int = WIDTH
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))

    def measure(texts: pa.Array) -> list[pa.Array]:
        sets = _sets_of(byte_texts(texts), width)
        return [texts_as_int64(np.array([_set_hash(s) for s in sets], np.uint64)), pa.array([len(s) for s in sets], pa.int32())]

    with Scratch(documents.sparkSession) as scratch:
        texts = _distinct_texts(rows, scratch)
        measured = scratch.table(derive(texts, "text", "node long, size int", measure, ("text",)))
        sets = _Sets(_described(texts, _not_alone(texts, measured, percent, width, scratch), width, scratch), percent, scratch)
        lists = scratch.table(_shared_lists(_rarest_shared(sets.described, percent)))

        links = scratch.table(sets.alike(_first_pairs(lists, percent)))
        for seed in range(ROUNDS + 1):
            groups = connected_components(links, scratch)
            apart, n_members, n_pairs = _lists_apart(lists, groups, scratch)
            if seed == ROUNDS or n_pairs <= 4 * n_members:
                break
            links = scratch.table(links.union(sets.alike(_some_pairs(apart, seed, percent))))
        # then every pair of a list whose components are still apart
        groups = connected_components(links.union(sets.alike(_all_pairs(apart, sets.outlines, percent))), scratch)

        members = rows.select("doc_id", "copy").join(measured, "copy").join(groups, "node", "left")
        members = members.withColumn("component", F.coalesce("component", "node"))
        least = members.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
        own = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
        return scratch.table(members.join(least, "component", "left").select("doc_id", F.col("size").cast("long").alias("n_shingles"), own.alias("component_id")), keep=True)


def _distinct_texts(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``copy`` and ``text`` of each distinct text; only texts that occur more than once are shuffled."""
    repeated = scratch.table(rows.groupBy("copy").count().where("count > 1").select("copy"))
    once = rows.join(counted_broadcast(repeated), "copy", "left_anti").select("copy", "text")
    firsts = rows.join(counted_broadcast(repeated), "copy", "left_semi").select("copy", "text").dropDuplicates(["copy"])
    return once.union(scratch.table(firsts))


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct pairs of different nodes, the smaller one first."""
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct()


def _not_alone(texts: DataFrame, measured: DataFrame, percent: int, width: int, scratch: Scratch) -> DataFrame:
    """``copy`` and ``node`` of one text for each set that may link with another one.

    Sets that are alike have most of their shingles in common, so a set with too many that no other
    set has is alone. Three shingles in eight are enough to tell this of nearly all such sets.
    """

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets_of(byte_texts(part.column("text")), width)
                looked_at = [s[: np.searchsorted(s, FIRST_LOOK)] for s in sets]
                nodes = np.repeat(np.array([_set_hash(s) for s in sets], np.uint64), [len(s) for s in looked_at])
                yield pa.RecordBatch.from_arrays([texts_as_int64(np.concatenate(looked_at)), texts_as_int64(nodes)], ["key", "node"])

    owners = texts.select("text").mapInArrow(first_look, "key long, node long").groupBy("key").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = owners.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    sets = measured.where("size > 0").groupBy("node").agg(F.min("copy").alias("copy"), F.min("size").alias("size"))
    return scratch.table(sets.join(own, "node", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("size")).select("copy", "node"))


def _described(texts: DataFrame, chosen: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """The sets of the ``chosen`` texts with their outlines and their smallest shingle."""

    def describe(texts: pa.Array) -> list[pa.Array]:
        sets = _sets_of(byte_texts(texts), width)
        packed = [_packed(s) for s in sets]
        least = np.array([mix(s).min() for s in sets], np.uint64)
        outlines = pa.array([_outline(s).view(np.int64) for s in sets], pa.list_(pa.int64()))
        return [pa.array([len(p) // 5 for p in packed], pa.int32()), texts_as_int64(least), outlines, pa.array([_fine_outline(s) for s in sets], pa.binary()), pa.array(packed, pa.binary())]

    texts = texts.join(counted_broadcast(chosen), "copy").select("node", "text")
    return scratch.table(derive(texts, "text", "size int, least long, outline array<long>, fine binary, members binary", describe, ("text",)))


def _rarest_shared(described: DataFrame, percent: int) -> DataFrame:
    """``key``, ``node``, ``size`` and ``place`` of the shingles by which a set is looked up.

    ``place`` is the shingle's place in its set from rare to frequent. Of two sets that are alike, each has a shingle
    of the other among as many of its first ones as it may lack, and one more. Shingles of one set only come first and meet nothing.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "members"):
                sets = [_unpacked(packed) for packed in part.column("members").to_pylist()]
                row = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays([texts_as_int64(np.concatenate(sets)), part.column("node").take(row), part.column("size").take(row)], ["key", "node", "size"])

    shingles = described.select("node", "size", "members").mapInArrow(members, "key long, node long, size int")
    shared = shingles.withColumn("frequency", F.count("*").over(Window.partitionBy("key"))).where("frequency > 1")
    of_set = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("frequency", "key")) - 1
    return shared.withColumn("place", place.cast("int")).where(F.col("place") <= F.col("size") - F.ceil(percent * F.col("size") / 100)).drop("frequency")


def _shared_lists(found: DataFrame) -> DataFrame:
    """Lists with two members or more: each member with the one before it and with the least node so far.

    Members stand in order of their size, so neighbours are of similar size.
    """
    order = Window.partitionBy("key").orderBy("size", "node")
    member = F.struct("node", "size", "place")
    found = found.withColumns(
        {
            "previous": F.lag(member).over(order),
            "next": F.lead("node").over(order),
            "hub": F.min(member).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    return found.where("previous is not null or next is not null").drop("next")


def _first_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """At most two pairs for each node: with the set that most often stands before it, and with its most frequent hub.

    Sets that are alike meet in many lists, unlike ones in few, so these pairs already join most of a group.
    """
    tries = lists.select(F.struct("node", "size", "place").alias("own"), F.posexplode(F.array("previous", "hub")).alias("way", "other"))
    tries = tries.where(_may_link("other", "own", percent)).select("way", F.col("own.node").alias("node"), F.col("other.node").alias("other"))
    most = tries.groupBy("node", "way", "other").count().groupBy("node", "way").agg(F.max(F.struct("count", "other")).alias("most"))
    return _ordered(most, "node", "most.other")


def _lists_apart(lists: DataFrame, groups: DataFrame, scratch: Scratch) -> tuple[DataFrame, int, int]:
    """Lists whose members are in several components, their number of members, and the pairs that may have to be compared."""
    members = lists.select("key", "node", "size", "place").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    kinds = members.groupBy("key", "component").count().groupBy("key")
    kinds = kinds.agg(F.count("*").alias("n"), F.sum("count").alias("members"), F.max("count").alias("most"), F.max_by("component", "count").alias("largest"))
    kinds = scratch.table(kinds.where("n > 1").drop("n"))
    n_members, n_pairs = kinds.agg(F.sum("members"), F.sum(F.expr("(members - most) * members"))).first()
    return scratch.table(members.join(kinds.select("key", "largest", "members"), "key")), n_members or 0, n_pairs or 0


def _either_way(percent: int) -> Column:
    """Whether members ``a`` and ``b`` of a list are in different components and may be alike."""
    a_smaller = F.struct("a.size", "a.node") < F.struct("b.size", "b.node")
    alike = F.when(a_smaller, _may_link("a", "b", percent)).otherwise(_may_link("b", "a", percent))
    return (F.col("a.component") != F.col("b.component")) & alike


def _outlines_allow(a: str, b: str, percent: int) -> Column:
    """Whether the outlines of ``a`` and ``b`` leave it possible that their sets reach the threshold."""
    differing = sum(F.bit_count(F.col(f"{a}.outline")[i].bitwiseXOR(F.col(f"{b}.outline")[i])) for i in range(16))
    total = F.col(f"{a}.size") + F.col(f"{b}.size")
    return (100 + percent) * (total - differing) >= 2 * percent * total


def _some_pairs(members: DataFrame, seed: int, percent: int) -> DataFrame:
    """Each member of a list with the first one and the one before it, in an order that ``seed`` shuffles."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("node", F.lit(seed)))
    b = F.struct("node", "size", "place", "component")
    tries = members.select(b.alias("b"), F.array(F.lag(b).over(order), F.first(b).over(order)).alias("others"))
    return _ordered(tries.select("b", F.explode("others").alias("a")).where(_either_way(percent)), "a.node", "b.node")


def _all_pairs(members: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a list, may be alike and are in different components.

    In each list the largest component's members are only compared with the others, not among themselves.
    In long lists the join itself looks at the outlines, so that a large group just below the
    threshold gives no pairs; members of short lists, which are most, travel without them.
    """
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    possible = (F.col("a.key") == F.col("b.key")) & once & _either_way(percent)

    def joined(members: DataFrame, possible: Column) -> DataFrame:
        a, b = members.where("component != largest").alias("a"), members.alias("b")
        return a.join(b, possible).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    short = members.where(F.col("members") <= SHORT_LIST)
    long = members.where(F.col("members") > SHORT_LIST).join(outlines.select("node", "outline"), "node")
    return _ordered(joined(short, possible).union(joined(long, possible & _outlines_allow("a", "b", percent))), "a", "b")


class _Sets:
    """Compares whole sets, of just the nodes at hand."""

    def __init__(self, described: DataFrame, percent: int, scratch: Scratch):
        self.described, self._percent, self._scratch = described, percent, scratch
        self.outlines = described.select("node", "least", "size", "outline")
        self._fine = described.where("length(fine) > 0").select("node", "fine")

    def alike(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``) whose sets reach the threshold."""
        pairs = self._scratch.table(self._not_ruled_out(pairs))
        nodes = F.array(*(F.struct(F.col(x).alias("node"), F.col(f"least_{x}").alias("least")) for x in ("a", "b")))
        wanted = self._scratch.table(pairs.select(F.explode(nodes).alias("n")).select("n.*").distinct())
        sets, percent = self.described.select("node", "members"), self._percent
        # Nodes are dealt into buckets by their smallest shingle, which sets that are alike mostly share, and
        # the pairs between two buckets form a cell: a set goes to each cell that needs it once, not to
        # each pair. A shingle that is the smallest of very many sets has several buckets.
        buckets = max(1, -(-wanted.count() // BUCKET_SETS))
        split = self._scratch.table(wanted.groupBy("least").count().where(F.col("count") > BUCKET_SETS))
        for x in ("a", "b"):
            parts = split.select(F.col("least").alias(f"least_{x}"), F.ceil(F.col("count") / BUCKET_SETS).alias(f"parts_{x}"))
            pairs = pairs.join(counted_broadcast(parts), f"least_{x}", "left")
        part = {x: F.pmod(F.xxhash64(x), F.coalesce(f"parts_{x}", F.lit(1))) for x in ("a", "b")}
        bucket = [F.pmod(F.xxhash64(f"least_{x}", part[x]), F.lit(buckets)) for x in ("a", "b")]
        pairs = pairs.select("a", "b", (F.least(*bucket) * buckets + F.greatest(*bucket)).alias("cell"))
        places = pairs.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("node")).distinct()

        def compare(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
            members = {node: _unpacked(packed) for node, packed in zip(sets["node"], sets["members"], strict=True)}
            alike = [_reaches(members[a], members[b], percent) for a, b in zip(pairs["a"], pairs["b"], strict=True)]
            return pairs.loc[np.array(alike, bool), ["a", "b"]]

        return pairs.groupBy("cell").cogroup(sets.join(counted_broadcast(places), "node").groupBy("place")).applyInPandas(compare, "a long, b long")

    def _not_ruled_out(self, pairs: DataFrame) -> DataFrame:
        """The pairs that the outlines of their sets leave possible; outlines are far smaller than sets.

        Sets of more than a few hundred members fill the short outlines, so what these leave is looked at in the fine ones.
        """
        a, b = (self.outlines.select(F.col("node").alias(x), F.struct("size", "outline").alias(f"set_{x}"), F.col("least").alias(f"least_{x}")) for x in ("a", "b"))
        left = pairs.join(a, "a").join(b, "b").where(_outlines_allow("set_a", "set_b", self._percent))
        left = self._scratch.table(left.select("a", "b", "least_a", "least_b", (F.col("set_a.size") + F.col("set_b.size")).alias("total")))
        a, b = (self._fine.select(F.col("node").alias(x), F.col("fine").alias(f"fine_{x}")) for x in ("a", "b"))
        percent = self._percent

        def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                differing = [_differing_bits(x or b"", y or b"") for x, y in zip(batch.column("fine_a").to_pylist(), batch.column("fine_b").to_pylist(), strict=True)]
                total = batch.column("total").to_numpy()
                yield batch.select(["a", "b", "least_a", "least_b"]).filter(pa.array((100 + percent) * (total - np.array(differing, np.int64)) >= 2 * percent * total))

        return left.join(a, "a", "left").join(b, "b", "left").select("a", "b", "least_a", "least_b", "total", "fine_a", "fine_b").mapInArrow(possible, "a long, b long, least_a long, least_b long")


def _packed(s: np.ndarray) -> bytes:
    """A set's members as hashes of five bytes, of which even a hundred thousand hardly ever hold two alike."""
    return np.unique(mix(s) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    members = np.zeros((len(packed) // 5, 8), np.uint8)
    members[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return members.view(np.uint64).ravel()


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)
