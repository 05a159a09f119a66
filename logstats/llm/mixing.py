"""Mixing sources: sample documents so that tokens meet target shares.

Targets are shares of all tokens by source, by language and by topic. Iterative
proportional fitting rakes the table of token counts by these three until every
margin is met. The ratio of fitted to present tokens is the weight of a document in that
cell; weights times a common factor, at most one, are the sampling probabilities
that keep the wanted number of tokens.

Topics are clusters of word use, found by k-means over all documents. Whether a document
is drawn depends on its id and text, so a repeated run draws the same ones.
Null sources and languages are values of their own. Tokens are those of a byte-level BPE
vocabulary, so texts in scripts without spaces weigh what they cost in training. An empty or
null text has no tokens and is drawn with the probability of its cell.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.bpe import codec_of
from logstats.llm.scratch import Scratch
from logstats.llm.textblocks import byte_texts, derive, words_of

DIMENSIONS = ("source", "lang", "topic")
N_TOPICS = 8
FEATURES = 32
#: Combinations of source, language and topic that raking can hold in the driver's memory.
MOST_CELLS = 2_000_000


@dataclass
class Mixture:
    """What to aim at: ``keep`` of all tokens, with each dimension's shares.

    A dimension without explicit shares is flattened: its present shares to the power of ``flatten``.
    """

    keep: float = 0.8
    flatten: float = 0.7
    shares: dict[str, dict] = field(default_factory=dict)


def word_use(texts: list[bytes]) -> np.ndarray:
    """The word use of each text: signed hashed counts of unit length."""
    words = words_of(texts)
    place = words.text * FEATURES + (words.hash % np.uint64(FEATURES)).astype(np.int64)
    sign = 1.0 - 2.0 * ((words.hash >> np.uint64(40)) & np.uint64(1)).astype(float)
    use = np.bincount(place, sign, len(texts) * FEATURES).reshape(-1, FEATURES)
    use = np.sign(use) * np.sqrt(np.abs(use))
    return use / np.maximum(np.linalg.norm(use, axis=1, keepdims=True), 1e-12)


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Fit cells to the targets of each dimension in turn; ``members`` gives each cell's value in a dimension.

    Targets are rescaled to the total of the cells; a value without tokens is left out.
    """
    fitted = tokens.astype(float)
    total = fitted.sum()
    if not total:
        return fitted
    goals = []
    for member, target in zip(members, targets, strict=True):
        goal = np.where(np.bincount(member, tokens, len(target)) > 0, target, 0.0)
        goals.append(goal * total / goal.sum())
    for _ in range(rounds):
        change = 0.0
        for member, goal in zip(members, goals, strict=True):
            now = np.bincount(member, fitted, len(goal))
            factor = np.divide(goal, now, out=np.ones(len(goal)), where=now > 0)
            change = max(change, np.abs(factor[now > 0] - 1).max(initial=0))
            fitted *= factor[member]
        if change < tolerance:
            break
    return fitted


def probabilities(tokens: np.ndarray, weights: np.ndarray, keep: float) -> np.ndarray:
    """``min(1, c * weight)`` with the ``c`` that keeps the share ``keep`` of all tokens."""
    low, high = 0.0, 1.0 / max(weights[weights > 0].min(initial=1.0), 1e-12)
    for _ in range(100):
        c = (low + high) / 2
        low, high = (c, high) if (np.minimum(1, c * weights) * tokens).sum() < keep * tokens.sum() else (low, c)
    return np.minimum(1, high * weights)


def calibrate(cells: pd.DataFrame, mixture: Mixture) -> pd.DataFrame:
    """``cells`` (a row for each combination, with ``n_tokens``) with ``weight`` and ``probability``."""
    tokens = cells["n_tokens"].to_numpy(float)
    members, targets = [], []
    for name in DIMENSIONS:
        member, values = pd.factorize(cells[name], use_na_sentinel=False)
        present = np.bincount(member, tokens, len(values))
        given = mixture.shares.get(name)
        wanted = present**mixture.flatten if given is None else np.array([given.get(None if pd.isna(v) else v, 0.0) for v in values])
        members.append(member)
        targets.append(wanted)
    fitted = rake(tokens, members, targets)
    weight = np.divide(fitted, tokens, out=np.ones(len(tokens)), where=tokens > 0)
    return cells.assign(weight=weight, probability=probabilities(tokens, weight, mixture.keep))


def draw_mixture(
    documents: DataFrame, rank_file: bytes, mixture: Mixture | None = None, doc_id: str = "doc_id", text: str = "text", keep_text: bool = False
) -> DataFrame:
    """``documents`` with ``topic``, ``n_tokens`` (by the vocabulary in ``rank_file``), ``weight``, ``probability`` and ``sampled``.

    ``documents`` has the columns ``source`` and ``lang``; columns with the added names are replaced. Raises ``ValueError`` if there are more
    combinations of source, language and topic than ``MOST_CELLS``; group the sources then.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    mixture = mixture or Mixture()
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def measure(texts: pa.Array) -> list[pa.Array]:
        texts = byte_texts(texts)
        _, ends = codec_of(shared.value).encode_all(texts)
        return [pa.array(np.diff(ends), pa.int64()), pa.array(list(word_use(texts)), pa.list_(pa.float64()))]

    with Scratch(documents.sparkSession) as scratch:
        # kept for the result, so that texts are encoded once
        measured = scratch.table(derive(documents, text, "n_tokens long, word_use array<double>", measure, () if keep_text else (text,)), keep=True)
        worded = measured.where(F.exists("word_use", lambda x: x != 0))
        different = worded.agg(F.count_distinct(F.xxhash64("word_use"))).first()[0]
        centres = np.zeros((1, FEATURES))
        if different > 1:  # k-means takes no more clusters than there are different points
            clusters = KMeans(k=min(N_TOPICS, different), seed=7, maxIter=10)
            centres = np.array(clusters.fit(worded.select(array_to_vector("word_use").alias("features"))).clusterCenters())

        def nearest(use: np.ndarray) -> np.ndarray:
            return ((centres**2).sum(axis=1) - 2 * use @ centres.T).argmin(axis=1).astype(np.int32)

        @F.pandas_udf("int")
        def topic(use: pd.Series) -> pd.Series:
            return pd.Series(nearest(np.stack(use)))

        made = ("topic", "n_tokens", "word_use", "weight", "probability", "sampled")
        placed = measured.select(*(c for c in measured.columns if c not in made), topic("word_use").alias("topic"), "n_tokens")
        cells = placed.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens"))
        cells = scratch.table(cells)
        if (n := cells.count()) > MOST_CELLS:
            raise ValueError(f"{n} combinations of source, language and topic; at most {MOST_CELLS} can be raked")
        cells = calibrate(cells.toPandas(), mixture)

    rows = [tuple(None if pd.isna(v) else v for v in r) for r in cells[[*DIMENSIONS, "weight", "probability"]].itertuples(index=False)]
    kinds, of_cell = dict(documents.dtypes), f"{uuid.uuid4().hex}-"
    table = documents.sparkSession.createDataFrame(rows, f"`{of_cell}source` {kinds['source']}, `{of_cell}lang` {kinds['lang']}, `{of_cell}topic` int, weight double, probability double")
    same = [F.col(name).eqNullSafe(F.col(f"{of_cell}{name}")) for name in DIMENSIONS]
    # as many rows as there are cells, which is checked above
    joined = placed.join(F.broadcast(table), same, "left").drop(*(f"{of_cell}{name}" for name in DIMENSIONS))
    chance = F.pmod(F.xxhash64(F.lit("draw"), F.col(doc_id), F.col("n_tokens")), F.lit(1 << 40)) / float(1 << 40)
    return joined.withColumn("sampled", chance < F.col("probability"))
