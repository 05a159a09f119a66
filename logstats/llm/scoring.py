"""How likely documents are under a language model learnt from the corpus.

Two scores for every document, as log10 probabilities of the same tokens: one from exact counts of
single words, one from the bit-wise model in :mod:`logstats.llm.contextmix`.

The word counts grow with the corpus, so they stay in a table. Words that make up more than one in
300,000 tokens, of which there can only be as many, go to every task; the others are joined to
the documents that hold them. The model's tables have a fixed size, but every training text is counted in them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.llm import contextmix
from logstats.llm.counting import corpus_counts
from logstats.llm.scratch import Scratch
from logstats.llm.textblocks import byte_texts, slices

#: The token at the end of every document; no word holds a line feed.
END = b"\n"
_COMMON = 300_000
_SMOOTHING = 0.1
_SLICE = 1 << 21
# Distinct words that a task holds before it passes their counts on.
_HELD = 500_000


@dataclass
class LanguageModel:
    """Word counts as a table (``word, count``), their sum and number, the common ones at hand, and the bit-wise model."""

    counts: DataFrame
    tokens: int
    distinct: int
    common: dict[bytes, int]
    tree: contextmix.CodeTree
    tables: np.ndarray


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])

    for batch in batches:
        for text in byte_texts(batch.column(0)):
            counts.update(text.lower().split())
            counts[END] += 1
            if len(counts) > _HELD:
                yield packed()
                counts.clear()
    yield packed()


def fit_language_model(texts: DataFrame, scratch: Scratch) -> LanguageModel:
    """Learn from every row of ``texts`` (``text``; null is empty). The counts are kept in ``scratch``."""
    texts = texts.select("text")
    counts = scratch.table(texts.mapInArrow(_count_tokens, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    common = {bytes(r["word"]): r["count"] for r in counts.where(F.col("count") * _COMMON > total["tokens"]).toLocalIterator()}

    def count_bytes(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        words = batch.column(0).to_pylist()
        raw = np.frombuffer(b"".join(word + b" " for word in words), np.uint8)
        np.add.at(sums, raw, np.repeat(batch.column(1).to_numpy(), [len(word) + 1 for word in words]))

    tree = contextmix.CodeTree(corpus_counts(counts, 256, count_bytes))
    shared = texts.sparkSession.sparkContext.broadcast(tree)

    def count_turns(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices(batch, "text", _SLICE):
            contextmix.count_turns(sums, [contextmix.normalized(t) for t in byte_texts(part.column("text"))], shared.value)

    turns = corpus_counts(texts, 2 * contextmix.CONTEXTS << contextmix.SLOT_BITS, count_turns)
    return LanguageModel(counts, total["tokens"], total["distinct"], common, tree, contextmix.evidence(turns))


def score_texts(documents: DataFrame, model: LanguageModel, scratch: Scratch) -> DataFrame:
    """``documents`` with scores in place of ``text``.

    Added columns: ``n_tokens`` (words and one end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` and ``score``, the log10 probabilities from word counts and from the bit-wise model, and
    ``bits_per_byte`` of the latter. A null text is empty. Columns with these names are replaced.
    """
    added = T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    kept = [f for f in documents.schema.fields if f.name not in (*added.names, "text")]
    rare = T.StructType.fromDDL("part long, rare array<struct<word: binary, times: long>>")
    schema = T.StructType([*(T.StructField(f"c{i}", f.dataType) for i, f in enumerate(kept)), *added.fields, *rare.fields])
    scale = np.log10(model.tokens + _SMOOTHING * (model.distinct + 1))
    common = {word: float(np.log10(count + _SMOOTHING)) for word, count in model.common.items()}
    tokens = model.tokens
    shared = documents.sparkSession.sparkContext.broadcast((common, model.tree, model.tables))
    pairs = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, tree, tables = shared.value
        part = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in slices(batch, "text", _SLICE):
                texts = [contextmix.normalized(t) for t in byte_texts(rows.column("text"))]
                n_tokens, known, base, others = [], [], [], []
                for text in texts:
                    words = Counter(text.split())
                    words[END] = 1
                    found = [(times, common[word]) for word, times in words.items() if word in common]
                    n_tokens.append(words.total())
                    known.append(sum(times for times, _ in found))
                    base.append(sum(times * value for times, value in found) - words.total() * scale)
                    others.append([(word, times) for word, times in words.items() if word not in common])
                scores = contextmix.log10_probabilities(texts, tree, tables)
                sizes = np.array([len(t) for t in texts])
                made = [pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()), pa.array([tokens] * len(texts), pa.int64()),
                        pa.array(base, pa.float64()), pa.array(scores), pa.array(-scores / sizes / np.log10(2)),
                        pa.array(np.arange(part, part + len(texts))), pa.array(others, pairs)]
                part += len(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *made], schema.names)

    scored = scratch.table(documents.select(*(f.name for f in kept), "text").mapInArrow(score, schema), keep=True)
    words = scored.select("part", F.inline("rare")).join(model.counts, "word", "left")
    value = F.log10(F.coalesce("count", F.lit(0)) + _SMOOTHING)
    sums = words.groupBy("part").agg(F.sum(F.col("times") * value).alias("value"), F.sum(F.when(F.col("count") > 0, F.col("times"))).alias("times"))
    joined = scored.join(scratch.table(sums, keep=True), "part", "left")
    whole = {"n_known": F.col("n_known") + F.coalesce("times", F.lit(0)), "base_score": F.col("base_score") + F.coalesce("value", F.lit(0.0))}
    return joined.select(*(F.col(f"c{i}").alias(f.name) for i, f in enumerate(kept)), *(whole.get(n, F.col(n)).alias(n) for n in added.names))
