"""Passages that documents share, found by chaining seeds collinearly.

Every document gives seeds: hashes of four words, thinned so that any run of
seven words keeps at least one. They are this short and dense because a passage with one
word in five changed has no longer run of equal words. One shared seed is enough to compare two documents. Two seeds in a row
are one more seed: a phrase of a passage may stand in other documents before, two phrases in a row seldom do. A seed that several documents have ties each of them
to the first document with it, so a passage in many documents gives as many ties as it
has copies, not as many as it has pairs.

Most seeds stand in one document only. A bit map of fixed size tells every task which ones may be
repeated, and only those move. Each brings an outline of the words on either side, as most
repeated seeds are common phrases: two documents are compared at a seed only if the outlines agree on one side.

The seeds that two documents share are joined into fragments and chained in order by a Fenwick tree, with a cost for
gaps. From the best chain on, the documents are aligned word by word at each fragment, which bridges
small edits and finds where the passages really begin and end. A passage that a better chain has placed in the
earlier document is not placed there again.

Documents are ordered by id. A document without an id takes no part, and rows with
the same id count as one document. Null, empty and short texts share no passage, and one word repeated over and over is none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.counting import is_marked, marked_hashes
from logstats.llm.scratch import Scratch, counted_broadcast
from logstats.llm.textblocks import Words, byte_texts, derive, mix, shingles_of, slices, texts_as_int64, words_of

MIN_WORDS = 50
SEED_WORDS = 4
#: Of this many successive runs of words (a power of two), the one with the smallest hash is a seed.
WINDOW = 4
#: Words that an edit inside a passage may span on either side.
MAX_GAP = 16
#: Share of a passage's words that both documents must have.
LEAST_ALIKE = 0.8

#: Words on either side of a seed in its outline: a passage with the seed in its middle has this many on both.
OUTLINE_WORDS = (MIN_WORDS - SEED_WORDS) // 2

_CHAIN = "doc_id long, first_id long, starts array<int>, first_starts array<int>"
PASSAGE = "doc_id long, start_word int, end_word int, n_words int, first_id long, first_start_word int, matching_words int"


def outlines(words: Words, text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outlines of the words before and after seeds: a word sets one of 64 bits."""
    at, first, stop = words.first[text] + place, words.first[text], words.first[text + 1]
    bits = np.uint64(1) << (words.hash & np.uint64(63))
    left, right = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for step in range(1, OUTLINE_WORDS + 1):
        before, after = at - step, at + SEED_WORDS - 1 + step
        left |= np.where(before >= first, bits[np.maximum(before, 0)], 0).astype(np.uint64)
        right |= np.where(after < stop, bits[np.minimum(after, len(bits) - 1)], 0).astype(np.uint64)
    return left, right


def seeds_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word position and hash of each seed, then of each two seeds in a row."""
    text, value = shingles_of(words, SEED_WORDS)
    counts = np.maximum(np.diff(words.first) - SEED_WORDS + 1, 0)
    n = int(counts.sum())  # shingles of texts shorter than a seed stand after the others
    text, value = text[:n], value[:n]
    if n < WINDOW:
        return text[:0], text[:0], value[:0]
    bits = np.uint64(n.bit_length())
    begins = np.flatnonzero(words.text[: len(words.text) - SEED_WORDS + 1] == words.text[SEED_WORDS - 1 :])
    one_word = np.ones(n, bool)  # one word over and over: no seed, and the last choice of its window
    for i in range(1, SEED_WORDS):
        one_word &= words.hash[begins + i] == words.hash[begins]
    ranked = (np.where(one_word, ~np.uint64(0), value) >> bits << bits) | np.arange(n, dtype=np.uint64)
    least, width = ranked, 1
    while width < WINDOW:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    within = text[: n - WINDOW + 1] == text[WINDOW - 1 :]
    chosen = np.unique(least[within] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    chosen = chosen[~one_word[chosen]]
    before = np.cumsum(counts) - counts
    text, place, value = text[chosen], chosen - before[text[chosen]], value[chosen]
    row = np.flatnonzero(text[1:] == text[:-1])
    both = mix(value[row] + mix(value[row + 1]))
    return np.concatenate([text, text[row]]), np.concatenate([place, place[row]]), np.concatenate([value, both])


class Fenwick:
    """The largest value (with its label) among places below a bound, while values are added."""

    def __init__(self, n: int):
        self._best = [(-np.inf, -1)] * (n + 1)

    def add(self, place: int, value: float, label: int) -> None:
        place += 1
        while place < len(self._best):
            self._best[place] = max(self._best[place], (value, label))
            place += place & -place

    def below(self, place: int) -> tuple[float, int]:
        found = (-np.inf, -1)
        while place > 0:
            found = max(found, self._best[place])
            place -= place & -place
        return found


def chains(at: np.ndarray, first_at: np.ndarray) -> list[list[tuple[int, int]]]:
    """Chains of shared seeds, given their places in both documents in ascending order, best chain first.

    A chain is a list of where its fragments begin in both documents.

    A chain's score is the number of words its fragments cover less half a word for each
    word of a gap; a fragment joins the chain before it only if that raises its score.
    """
    diagonal = at - first_at
    new = np.ones(len(at), bool)
    new[1:] = (diagonal[1:] != diagonal[:-1]) | (at[1:] - at[:-1] > WINDOW + MAX_GAP)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at)) - 1
    x1, x2, y1, y2 = at[heads], at[tails], first_at[heads], first_at[tails]
    if len(heads) == 1:
        return [[(int(x1[0]), int(y1[0]))]]
    rank = {y: i for i, y in enumerate(np.unique(np.concatenate([y1, y2])).tolist())}
    tree, score, back = Fenwick(len(rank)), np.zeros(len(heads)), np.full(len(heads), -1)
    waiting = iter(np.argsort(x2, kind="stable").tolist())
    ready = next(waiting)
    for i in np.argsort(x1, kind="stable").tolist():
        while ready is not None and x2[ready] < x1[i]:
            tree.add(rank[int(y2[ready])], score[ready] + 0.5 * float(x2[ready] + y2[ready]), ready)
            ready = next(waiting, None)
        best, j = tree.below(rank[int(y1[i])])
        gain = best - 0.5 * float(x1[i] + y1[i])
        score[i] = x2[i] - x1[i] + SEED_WORDS + max(gain, 0)
        back[i] = j if gain > 0 else -1
    out, used = [], np.zeros(len(heads), bool)
    for last in np.argsort(-score, kind="stable").tolist():
        i, chain = last, []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((int(x1[i]), int(y1[i])))
            i = back[i]
        if chain:
            out.append(chain[::-1])
    return out


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of rows sorted by both documents and place; a pair of documents may go on in the next batch."""
    held = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        held = rows if held is None else np.concatenate([held, rows], axis=1)
        edges = np.flatnonzero((held[0, 1:] != held[0, :-1]) | (held[1, 1:] != held[1, :-1])) + 1
        if len(edges):
            yield _chain_batch(held[:, : edges[-1]], edges[:-1])
            held = held[:, edges[-1] :]
    if held is not None and held.shape[1]:
        yield _chain_batch(held, np.empty(0, np.int64))


def _chain_batch(rows: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Chains of each pair of documents; a few seeds between outlines that hardly agree are common phrases."""
    out = []
    for a, b in zip([0, *edges.tolist()], [*edges.tolist(), rows.shape[1]], strict=True):
        if b - a < 3 and not rows[4, a:b].any():
            continue
        fragments = [f for chain in chains(rows[2, a:b], rows[3, a:b]) for f in chain]
        if fragments:
            out.append((int(rows[0, a]), int(rows[1, a]), *map(list, zip(*fragments, strict=True))))
    names = ["doc_id", "first_id", "starts", "first_starts"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    columns = zip(*out, strict=True) if out else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _extend(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words from the starts of two word sequences on: where each begins in both, and its length.

    After a difference, three equal words within the next ``MAX_GAP`` words take up the thread.
    """
    i, j, runs = 0, 0, []
    while True:
        n = min(len(a) - i, len(b) - j)
        differing = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(differing[0]) if len(differing) else n
        if run:
            runs.append((i, j, run))
        i, j = i + run, j + run
        x, y = a[i : i + MAX_GAP + 2], b[j : j + MAX_GAP + 2]
        if len(x) < 3 or len(y) < 3:
            return runs
        equal = x[:, None] == y
        again = np.argwhere(equal[:-2, :-2] & equal[1:-1, 1:-1] & equal[2:, 2:])
        if not len(again):
            return runs
        step, first_step = again[np.argmin(again.sum(axis=1))].tolist()
        if step == first_step:  # words were replaced one for one; some between may be equal
            runs += [(i + k, j + k, 1) for k in np.flatnonzero(equal.diagonal()[:step]).tolist()]
        i, j = i + step, j + first_step


def align(a: np.ndarray, b: np.ndarray, start: int, first_start: int) -> np.ndarray:
    """Runs of equal words around an equal seed, in order: a row each with its places in ``a`` and ``b`` and its length."""
    left = [(start - i - n, first_start - j - n, n) for i, j, n in _extend(a[:start][::-1], b[:first_start][::-1])]
    right = [(start + i, first_start + j, n) for i, j, n in _extend(a[start:], b[first_start:])]
    return np.array(left[::-1] + right, np.int64)


def alike_parts(runs: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """The parts of an alignment that are passages: start and stop in ``a``, start and stop in ``b``, matching words.

    A part scores its matching words less the words of its gaps, and no part keeps an end that lowers its
    score. Where the best part is not alike enough, its longest stretch that is takes its place.
    What lies beside a part is searched in the same way.
    """
    at, first_at, length = runs.T
    stop, first_stop = at + length, first_at + length
    matching = np.concatenate([[0], np.cumsum(length)])
    gap = np.zeros(len(runs), np.int64)
    gap[1:] = np.cumsum(np.maximum(at[1:] - stop[:-1], first_at[1:] - first_stop[:-1]))
    found, waiting = [], [(0, len(runs))]
    while waiting:
        low, high = waiting.pop()
        if matching[high] - matching[low] < LEAST_ALIKE * MIN_WORDS:
            continue
        before, after = matching[low:high] - gap[low:high], matching[low + 1 : high + 1] - gap[low:high]
        rise = after - np.minimum.accumulate(before)
        j = high - int(np.argmax(rise[::-1]))
        i = low + int(np.argmin(before[: j - low]))
        if (i, j) == (low, high):
            words, same = int(stop[j - 1] - at[i]), int(matching[j] - matching[i])
            if same >= LEAST_ALIKE * words:
                if words >= MIN_WORDS:
                    found.append((int(at[i]), int(stop[j - 1]), int(first_at[i]), int(first_stop[j - 1]), same))
                continue
            before, after = matching[low:high] - LEAST_ALIKE * at[low:high], matching[low + 1 : high + 1] - LEAST_ALIKE * stop[low:high]
            begins = np.searchsorted(-np.minimum.accumulate(before), -after - 1e-6)
            longest = int(np.argmax(stop[low:high] - at[low:high][begins]))
            i, j = low + int(begins[longest]), low + longest + 1
        waiting += [(low, i), (i, j), (j, high)]
    return found


def passages_at(a: np.ndarray, b: np.ndarray, fragments: Iterable[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Passages around ``fragments`` (places in ``a`` and ``b``), each as start and stop in ``a``, start in ``b`` and matching words."""
    found, walked = [], {}
    for start, first_start in fragments:
        if any(x <= start < x_stop and y <= first_start < y_stop for x, x_stop, y, y_stop, _ in found):
            continue
        if any(x <= start < x_stop for x, x_stop in walked.get(start - first_start, ())):
            continue
        runs = align(a, b, start, first_start)
        for x, y, n in runs.tolist():
            walked.setdefault(x - y, []).append((x, x + n))
        # a passage that better chains have placed elsewhere in the earlier document is not reported again
        found += [part for part in alike_parts(runs) if not any(x <= part[0] and part[1] <= x_stop for x, x_stop, *_ in found)]
    return [(x, x_stop, y, matching) for x, x_stop, y, _, matching in found]


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in PASSAGE.split(", ")]
    kinds = [pa.int64(), *[pa.int32()] * 3, pa.int64(), *[pa.int32()] * 2]
    for batch in batches:
        out = []
        for doc_id, first_id, starts, first_starts, words, first_words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = passages_at(np.frombuffer(words, np.uint32), np.frombuffer(first_words, np.uint32), zip(starts, first_starts, strict=True))
            out += [(doc_id, a, b, b - a, first_id, c, n) for a, b, c, n in found]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


_MAP_BITS = 27


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties of seeds, sorted by seed, document and place, to the first document with each; a seed may go on in the next batch."""
    names = ["doc_id", "first_id", "place", "first_place", "sure"]
    head = None
    for batch in batches:
        rows = [c.to_numpy() for c in batch.columns]
        if head is not None:
            rows = [np.concatenate([[h], c]) for h, c in zip(head, rows, strict=True)]
        seed, doc_id, place, left, right = rows
        begins = np.ones(len(seed), bool)
        begins[1:] = seed[1:] != seed[:-1]
        first = np.maximum.accumulate(np.where(begins, np.arange(len(seed)), 0))
        head = [c[first[-1]] for c in rows] if len(seed) else head
        tied = np.flatnonzero(doc_id > doc_id[first])
        first = first[tied]
        agreement = np.maximum(_agreement(left[tied], left[first]), _agreement(right[tied], right[first]))
        agree = agreement > 0.5
        tied, first = tied[agree], first[agree]
        columns = doc_id[tied], doc_id[first], place[tied].astype(np.int32), place[first].astype(np.int32), agreement[agree] > 0.6
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _agreement(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of bits that outlines have in common. Unrelated words share about a third, half at most."""
    one, other = one.view(np.uint64), other.view(np.uint64)
    return np.bitwise_count(one & other) / np.maximum(np.maximum(np.bitwise_count(one), np.bitwise_count(other)), 1)


def _count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            value, times = np.unique(seeds_of(words_of(byte_texts(part.column("text"))))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([texts_as_int64(value), pa.array(np.minimum(times, 2), pa.int32())], ["seed", "times"])


def count_seeds(rows: DataFrame) -> DataFrame:
    """How often each seed occurs in the column ``text``; a count from two on may be too low, but stays above one.

    Nearly all seeds of a task differ, so they are dealt out first and counted then: a table of
    counts in each task that reads texts would take hundreds of megabytes and save no rows.
    """
    return rows.mapInArrow(_count_seeds, "seed long, times int").repartition("seed").groupBy("seed").agg(F.sum("times").alias("times"))


def shared_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of fifty words or more that a document shares with an earlier one.

    Returns ``doc_id``, ``start_word`` and ``end_word`` (exclusive), ``n_words``, and where the earlier
    document ``first_id`` has the passage, with the number of words both have. Words
    are separated by ASCII white space and compared with A to Z in lower case.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")

    with Scratch(documents.sparkSession) as early:  # written, so that the counts' shuffle goes before seeds move
        repeated = documents.sparkSession.sparkContext.broadcast(marked_hashes(early.table(count_seeds(rows).where("times > 1").select("seed")), _MAP_BITS))

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["seed", "doc_id", "place", "left", "right"]
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(byte_texts(part.column("text")))
                number, place, value = seeds_of(words)
                again = is_marked(repeated.value, value)
                number, place, value = number[again], place[again], value[again]
                left, right = outlines(words, number, place)
                yield pa.RecordBatch.from_arrays([texts_as_int64(value), part.column("doc_id").take(pa.array(number)), pa.array(place, pa.int32()), texts_as_int64(left), texts_as_int64(right)], names)

    def number_words(texts: pa.Array) -> list[pa.Array]:
        words = words_of(byte_texts(texts))
        numbers = (words.hash & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return [pa.array([w.tobytes() for w in np.split(numbers, words.first[1:-1])], pa.binary())]

    with Scratch(documents.sparkSession) as scratch:
        seeds = rows.mapInArrow(seed, "seed long, doc_id long, place int, left long, right long")
        matches = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "place").mapInArrow(_matched, "doc_id long, first_id long, place int, first_place int, sure boolean")
        matches = matches.repartition("doc_id", "first_id").sortWithinPartitions("doc_id", "first_id", "place", "first_place")
        found = scratch.table(matches.mapInArrow(_chained, _CHAIN))

        involved = scratch.table(found.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct())
        texts = rows.join(counted_broadcast(involved), "doc_id").dropDuplicates(["doc_id"])
        numbered = scratch.table(derive(texts, "text", "words binary", number_words, ("text",)))
        first_numbered = numbered.select(F.col("doc_id").alias("first_id"), F.col("words").alias("first_words"))
        pairs = found.join(numbered, "doc_id").join(first_numbered, "first_id").select("doc_id", "first_id", "starts", "first_starts", "words", "first_words")
        return scratch.table(pairs.mapInArrow(_aligned, PASSAGE).distinct(), keep=True)


def remove_passages(documents: DataFrame, passages: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the words of their ``passages``; documents that had nothing else are left out.

    Other documents and the white space around the remaining words stay as they are.
    """
    spans_of = f"spans-{uuid.uuid4().hex}"
    spans = passages.groupBy(F.col("doc_id").alias(f"{spans_of}-id")).agg(F.collect_list(F.struct("start_word", "end_word")).alias(spans_of))
    marked = documents.join(counted_broadcast(spans, counted=passages), F.col("doc_id") == F.col(f"{spans_of}-id"), "left")
    columns = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(text).to_pylist(), batch.column(spans_of).to_pylist()
            left = [_without(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            keep = pa.array([not s or bool(t.strip()) for t, s in zip(left, spans, strict=True)], pa.bool_())
            arrays = [pa.array(left, pa.string()) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, columns).filter(keep)

    return marked.select(*columns, spans_of).mapInArrow(cut, documents.schema)


def _without(text: str, spans: list[dict]) -> str:
    raw = text.encode()
    words = words_of([raw])
    keep = np.ones(len(raw), bool)
    for span in spans:
        stop = words.start[span["end_word"]] if span["end_word"] < len(words.start) else len(raw) + 1
        keep[words.start[span["start_word"]] - 1 : stop - 1] = False
    return np.frombuffer(raw, np.uint8)[keep].tobytes().decode()
