"""Phrases that occur far more often than their parts would by chance, for each language.

1. Words and word pairs are counted by their hashes. Those with enough occurrences are marked in a bit
   map of fixed size, which every task gets; then three words in a row, if both their pairs are marked. As a phrase is never
   more frequent than a part of it, phrases with an unmarked part need no counting. A full map only lets more phrases through; none is lost.
2. Each task counts the remaining phrases of its texts in automata, one for each language and
   range of first words (:mod:`logstats.llm.automaton`). The automata of a range are then added up.
3. The count of a phrase's first words lies on its own path. Its last words are looked up in
   the automaton of their range, to which all phrases are sent that ask for it.

Scores are whole numbers of any size while they are computed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.automaton import CountAutomaton, Phrase, build, compose, union
from logstats.llm.counting import is_marked, marked_hashes
from logstats.llm.scratch import Scratch
from logstats.llm.textblocks import Words, byte_texts, mix, slices, texts_as_int64, words_of
from logstats.operators.topk import top_n_per_group

LONGEST = 5
NO_LANGUAGE = "und"

_ENDS_PIECE = np.array([b in b".,;:!?" or 10 <= b <= 13 for b in range(256)])
_WORD = np.array([b not in b" \t" and not _ENDS_PIECE[b] for b in range(256)])
_SLICE = 1 << 19
_MAP_BITS = 26
_RANGES = 64
_SALTS = 16
# Phrases a task holds before it passes their counts on.
_HELD = 200_000

_AUTOMATON = "lang string, range int, counts array<long>, edge array<int>, words array<string>, targets array<int>"


def _languages(column: pa.Array) -> list[str]:
    return [NO_LANGUAGE if lang is None else lang for lang in column.to_pylist()]


def _hashed(words: Words, languages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and, for each but the last, of it and the next one; and whether these two stand in one piece."""
    codes = mix(np.array([zlib.crc32(lang.encode()) + 1 for lang in languages], np.uint64))
    one = words.hash + codes[words.text]
    pieces = np.cumsum(_ENDS_PIECE[np.frombuffer(words.buffer, np.uint8)])[words.start]
    two = mix(one[:-1] * np.uint64(3) + words.hash[1:] * np.uint64(5))
    return mix(one), two, pieces[:-1] == pieces[1:]


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            one, two, together = _hashed(words_of(byte_texts(part.column("text")), _WORD), _languages(part.column("lang")))
            values, counts = np.unique(np.concatenate([one, two[together]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([texts_as_int64(values), pa.array(counts, pa.int64())], ["hash", "count"])


def _triples(words: Words, two: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where three words in a row begin whose pairs are both ``linked``, and their hashes."""
    starts = np.flatnonzero(linked[:-1] & linked[1:])
    return starts, mix(two[starts] * np.uint64(7) + words.hash[starts + 2])


def _frequent(texts: DataFrame, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Maps of 2**26 bits in which the hashes of all frequent words and word pairs, and of three frequent words in a row, are marked."""

    def marked(hashes: DataFrame) -> np.ndarray:
        counts = hashes.groupBy("hash").agg(F.sum("count").alias("count"))
        return marked_hashes(counts.where(F.col("count") >= at_least).select("hash"), _MAP_BITS)

    pairs = marked(texts.mapInArrow(_count_hashes, "hash long, count long"))
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                words = words_of(byte_texts(part.column("text")), _WORD)
                _, two, together = _hashed(words, _languages(part.column("lang")))
                values, counts = np.unique(_triples(words, two, together & is_marked(shared.value, two))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([texts_as_int64(values), pa.array(counts, pa.int64())], ["hash", "count"])

    return pairs, marked(texts.mapInArrow(count_triples, "hash long, count long"))


def range_of(word: str) -> int:
    return zlib.crc32(word.encode()) % _RANGES


def _automata(counts: dict[str, dict[bytes, int]]) -> Iterator[tuple[str, int, CountAutomaton]]:
    for lang, phrases in counts.items():
        by_range: dict[int, list[bytes]] = {}
        for phrase in phrases:
            by_range.setdefault(zlib.crc32(phrase.partition(b" ")[0]) % _RANGES, []).append(phrase)
        for number, own in by_range.items():
            yield lang, number, build(sorted((tuple(phrase.decode().split(" ")), phrases[phrase]) for phrase in own))


def _add_phrases(counts: dict[str, dict[bytes, int]], texts: list[bytes], languages: list[str], frequent: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to ``counts`` of each language the words and phrases of ``texts`` whose parts of up to three words are all marked as frequent.

    A phrase is held as its bytes with single spaces, which takes a fraction of the memory of separate words.
    """
    words = words_of(texts, _WORD)
    one, two, together = _hashed(words, languages)
    linked = together & is_marked(frequent[0], two)
    three, value = _triples(words, two, linked)
    tripled = np.zeros(len(one), bool)
    tripled[three[is_marked(frequent[1], value)]] = True
    starts, key = np.flatnonzero(is_marked(frequent[0], one)), one
    for width in range(1, LONGEST + 1):
        if width > 1:
            starts = starts[starts + width - 1 < len(one)]
            starts = starts[linked[starts + width - 2] if width == 2 else tripled[starts + width - 3]]
            longer = np.zeros_like(key)
            longer[starts] = mix(key[starts] * np.uint64(7) + words.hash[starts + width - 1])
            key = longer
        _, first, repeats = np.unique(key[starts], return_index=True, return_counts=True)
        first = starts[first]
        spans = words.text[first].tolist(), words.start[first].tolist(), words.end[first + width - 1].tolist()
        for text, start, end, count in zip(*spans, repeats.tolist(), strict=True):
            phrase, own = b" ".join(words.buffer[start:end].split()), counts.setdefault(languages[text], {})
            own[phrase] = own.get(phrase, 0) + count


def count_phrases(texts: DataFrame, at_least: int) -> DataFrame:
    """Words and phrases of up to five words with ``at_least`` occurrences in their language.

    ``texts`` has ``lang`` and ``text``. Returns one automaton per language and range of first words.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent(texts, at_least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, dict[bytes, int]] = {}
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                _add_phrases(counts, byte_texts(part.column("text")), _languages(part.column("lang")), frequent.value)
                if sum(map(len, counts.values())) > _HELD:
                    yield from packed(counts)
                    counts = {}
        yield from packed(counts)

    def packed(counts: dict[str, dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % _SALTS
        kinds = pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.int32()
        names = "lang", "range", "counts", "edge", "words", "targets", "salt"
        for lang, number, a in _automata(counts):  # one at a time, as a built automaton takes more memory than its counts
            row = lang, number, a.counts, a.edge, a.words, a.targets, salt
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row, kinds, strict=True)], names)

    def added(least: int):
        def add(frame: pd.DataFrame) -> pd.DataFrame:
            return _as_frame(frame["lang"][0], frame["range"][0], union(_from_frame(frame), least))
        return add

    parts = texts.mapInArrow(count, f"{_AUTOMATON}, salt int")
    return parts.groupBy("lang", "range", "salt").applyInPandas(added(1), _AUTOMATON).groupBy("lang", "range").applyInPandas(added(at_least), _AUTOMATON)


def _from_frame(frame: pd.DataFrame) -> Iterable[CountAutomaton]:
    return [CountAutomaton(*(column.tolist() for column in row)) for row in frame[["counts", "edge", "words", "targets"]].itertuples(index=False)]


def _as_frame(lang: str, number: int, a: CountAutomaton) -> pd.DataFrame:
    return pd.DataFrame({"lang": [lang], "range": [number], "counts": [a.counts], "edge": [a.edge], "words": [a.words], "targets": [a.targets]})


def _cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every way to cut each phrase in two: the count of its first words, and the range to ask for its last ones."""
    schema = pa.schema([("lang", pa.string()), ("range", pa.int32()), ("phrase", pa.string()), ("a", pa.int64()), ("k", pa.int32()), ("l", pa.int64())])
    for batch in batches:
        for lang, _, *automaton in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts: dict[Phrase, int] = {}
            rows = []
            for phrase, count in CountAutomaton(*automaton).phrases():
                counts[phrase] = count
                rows += [(lang, range_of(phrase[k]), " ".join(phrase), count, k, counts[phrase[:k]]) for k in range(1, len(phrase))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _look_up(asked: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """Add ``last``, the last words of each cut, their count ``r`` and the score."""
    if asked.empty:
        return pd.DataFrame(columns=["lang", "phrase", "a", "k", "l", "r", "n", "last", "score"])
    last = [tuple(p.split(" ")[k:]) for p, k in zip(asked["phrase"], asked["k"], strict=True)]
    found = dict(compose(build((p, 1) for p in sorted(set(last))), _from_frame(counted)[0]))
    r = [found[p] for p in last]
    score = [1000 * int(a) * int(n) // (int(lc) * rc) for a, n, lc, rc in zip(asked["a"], asked["n"], asked["l"], r, strict=True)]
    return asked[["lang", "phrase", "a", "k", "l"]].assign(r=r, n=asked["n"], last=[" ".join(p) for p in last], score=score)


def find_collocations(documents: DataFrame, at_least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language in ``documents`` (``lang``, ``text``).

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line ends. A phrase is two to five
    words in a row within a piece, with ``at_least`` occurrences. Cut in two, it scores a thousand
    times its count ``a`` times all words ``n`` of the language over the counts ``l`` and ``r`` of its parts, rounded
    down; its worst cut counts, the first of equals. A phrase that never occurs outside a longer
    one is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ranked by score and count, then phrase. A null
    language is ``und``, a null text is empty. Other columns are ignored; an empty table gives none.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    with Scratch(documents.sparkSession) as scratch:
        automata = scratch.table(count_phrases(texts, at_least))
        totals = texts.mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
        asked = automata.mapInArrow(_cuts, "lang string, range int, phrase string, a long, k int, l long").join(scratch.table(totals), "lang")
        cuts = scratch.table(asked.groupBy("lang", "range").cogroup(automata.groupBy("lang", "range")).applyInPandas(
            _look_up, "lang string, phrase string, a long, k int, l long, r long, n long, last string, score long"))
        worst = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut")).select("lang", "phrase", "cut.*")
        # a phrase inside one with the same count is inside one that is a single word longer, too
        head = cuts.where("a >= l and k > 1 and k = size(split(phrase, ' ')) - 1").select("lang", F.expr("substring_index(phrase, ' ', k)").alias("phrase"))
        tail = cuts.where("a >= r and k = 1 and last like '% %'").select("lang", F.col("last").alias("phrase"))
        alone = worst.join(head.union(tail).distinct(), ["lang", "phrase"], "left_anti")
        ranked = top_n_per_group(alone, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
        return scratch.table(ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), keep=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE):
            counts = np.diff(words_of(byte_texts(part.column("text")), _WORD).first)
            yield pa.RecordBatch.from_arrays([pa.array(_languages(part.column("lang"))), pa.array(counts, pa.int64())], ["lang", "n"])
