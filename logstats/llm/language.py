"""Language identification by sparse logistic regression over character n-grams.

A text becomes the TF-IDF values of its character n-grams (one to three
characters, hashed). The classifier is trained with follow-the-regularised-leader
under an elastic-net penalty on a bounded sample of labelled texts, and a
temperature fitted on texts kept from that training turns its output into
probabilities. N-gram document frequencies come from every labelled text.

A text that is null or has no letter is ``und`` with score 0. Only the text
decides: equal texts get equal answers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm import ftrl
from logstats.llm.counting import corpus_counts
from logstats.llm.textblocks import derive, slices

N_FEATURES = 1 << 16
#: Labelled texts of each language that the classifier learns from, about.
TEXTS_PER_LANGUAGE = 800
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
#: Makes TF-IDF values, which shrink with the number of n-grams, of order one.
_SCALE = 30.0


@dataclass
class LanguageModel:
    """Languages in the order of the weights' columns; inverse document frequency is part of the weights."""

    languages: list[str]
    weights: np.ndarray
    temperature: float


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each text, as arrays by n, and where the texts' n-grams begin and end.

    Two separators stand between texts, so no n-gram spans two of them.
    """
    lower = [t.lower() for t in texts]
    points = np.frombuffer(("\0\0" + "\0\0".join(lower) + "\0\0\0").encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(t) + 2 for t in lower])
    bounds = np.stack([ends - [len(t) for t in lower] - 1, ends], axis=1)
    a, b, c = points[:-2], points[1:-1], points[2:]
    one = a * np.uint32(0x9E3779B1)
    two = (one ^ b) * np.uint32(0x85EBCA6B)
    three = (two ^ (two >> np.uint32(15)) ^ c) * np.uint32(0xC2B2AE35)
    return np.stack([one, two, three]) >> np.uint32(16), bounds


def _answer(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    grams, bounds = _grams([t or "" for t in texts])
    # the weights of a text's n-grams, summed: differences of running sums at its bounds
    sums = np.zeros((grams.shape[1] + 1, len(model.languages)))
    each = model.weights[grams[0]]
    each += model.weights[grams[1]]
    each += model.weights[grams[2]]
    np.cumsum(each, axis=0, out=sums[1:])
    n = (bounds[:, 1] - bounds[:, 0])[:, None]
    p = ftrl.softmax((sums[bounds[:, 1]] - sums[bounds[:, 0]]) * _SCALE / (3 * n) / model.temperature)
    known = np.array([t is not None and _LETTER.search(t) is not None for t in texts])
    best = p.argmax(axis=1)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], np.where(known, p.max(axis=1), 0.0)


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text and a language.

    The sample takes about ``texts_per_language`` texts of each language by a
    hash of the text, all of them where there are fewer; copies count once. Without any labelled
    row the model knows no language and answers ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices(batch, "text"):
            grams, bounds = _grams(part.column("text").to_pylist())
            for start, end in bounds:
                seen = np.zeros(N_FEATURES, bool)
                seen[grams[:, start:end]] = True
                total[:N_FEATURES] += seen
            total[N_FEATURES] += len(bounds)

    frequency = corpus_counts(rows.select("text"), N_FEATURES + 1, add)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1

    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((N_FEATURES, 1)), 1.0)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / counts[k]))])
    number = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    sample = rows.where(place < share[F.col("lang")]).select("text", number[F.col("lang")].alias("label"), place.alias("place")).distinct()

    def featurise(texts: pa.Array) -> list[pa.Array]:
        grams, bounds = _grams(texts.to_pylist())
        found = [np.unique(grams[:, a:b], return_counts=True) for a, b in bounds]
        ends = pa.array(np.cumsum([0, *(len(f) for f, _ in found)], dtype=np.int32))
        values = [c / (3 * (b - a)) for (_, c), (a, b) in zip(found, bounds, strict=True)]
        return [
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f for f, _ in found]).astype(np.int32))),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values).astype(np.float32))),
        ]

    added = "feature array<int>, value array<float>"
    table = derive(sample, "text", added, featurise, ("text",)).toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    examples = [
        (f.values.to_numpy(), f.values.to_numpy() * 0 + v.values.to_numpy() * _SCALE * idf[f.values.to_numpy()])
        for f, v in zip(table["feature"], table["value"], strict=True)
    ]
    held = np.arange(len(labels)) % 5 == 4
    learnt = [e for e, h in zip(examples, held, strict=True) if not h]
    weights = ftrl.fit(learnt, labels[~held], N_FEATURES, len(languages), l1=0.02, l2=0.02)
    logits = np.array([x @ weights[f] for (f, x), h in zip(examples, held, strict=True) if h]).reshape(-1, len(languages))
    temperature = ftrl.fit_temperature(logits, labels[held])
    return LanguageModel(languages, weights * idf[:, None], temperature)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score", keep_text: bool = False
) -> DataFrame:
    """``documents`` with the language of each whole text and its calibrated probability."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        languages, scores = _answer(texts.to_pylist(), shared.value)
        return [pa.array(languages, pa.string()), pa.array(scores)]

    return derive(documents, text, f"{lang} string, {score} double", compute, () if keep_text else (text,))
