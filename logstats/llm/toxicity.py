"""Toxicity scores that see through disguised spelling.

Insults are often disguised: digits and signs for letters (``1d!0t``), letters
drawn out (``idioooot``) or spaced (``i d i o t``). A disguised word is read as
a noisy channel's output: its characters span a lattice of the letters that
may have been meant, and a Viterbi search finds the likeliest letters under a
character language model counted over the whole corpus. The restored words are
then scored together with the plain ones.

The score rests on how words begin and on whole words: among those that occur
mostly in toxic texts of a bounded labelled sample, a logistic regression
trained with follow-the-regularised-leader weighs how much each one tells.

A null or empty text has no words and gets the score of a text that shows
nothing. Equal texts get equal scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm import ftrl
from logstats.llm.counting import corpus_counts
from logstats.llm.textblocks import Words, byte_texts, derive, slices, texts_as_int64, words_of

#: Labelled texts to learn from, about.
TRAINING_TEXTS = 20_000
#: Bytes of a word's beginning that make a feature, besides the whole word.
PREFIXES = (4, 5, 6)
#: A feature must occur in this many distinct training texts, and this share of them must be toxic.
LEAST_TEXTS, LEAST_SHARE = 5, 0.75

#: Letters that a sign may stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "*": "aeiou"}
#: Log-probabilities of the channel: a letter disguised, one written twice, and one drawn out further.
_DISGUISED, _DOUBLED, _DRAWN_OUT = -1.0, -5.0, -0.5

LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True

_SIGNS = re.escape("".join(DISGUISES)).encode()
#: A letter before a sign, a word that begins with signs, a letter three times in a row, or three letters apart from each other.
_SUSPECT = re.compile(rb"[a-z][" + _SIGNS + rb"]|(?<![^\s])[" + _SIGNS + rb"]{1,2}[a-z]|([a-z])\1\1|(?<![^\W_])[a-z]([ ._-])[a-z](?:\2[a-z])+(?![^\W_])")
_WORD = re.compile(rb"[a-z" + _SIGNS + rb"]+")
_SPACED = re.compile(rb"(?<![^\W_])[a-z]([ ._-])[a-z" + _SIGNS + rb"](?:\1[a-z" + _SIGNS + rb"])+(?![^\W_])")
_RUN_OF_SIGNS = re.compile(rb"([^a-z\s])\1\1+")
_DRAWN_OUT_LETTER = re.compile(rb"([a-z])\1{3,}")

_SYMBOLS = 27
_ORDER = 4


@dataclass
class CharacterModel:
    """Log-probability of a letter after three others; symbol 0 is a word's edge."""

    log_p: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def restore(self, word: str) -> str:
        """The likeliest letters behind a disguised word."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 1 << 17:
                self.known.clear()
            found = self.known[word] = self._viterbi(word)
        return found

    def _viterbi(self, word: str) -> str:
        # a path's state is its last three symbols; its value the log-probability and, linked from the last one back, the letters
        paths: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
        for i, sign in enumerate(word):
            reached: dict[tuple[int, int, int], tuple[float, tuple]] = {}
            repeated = word[max(0, i - 1) : i] == sign
            run = word[max(0, i - 2) : i + 3]
            drawn_out = _DRAWN_OUT if sign * 3 in run else _DOUBLED
            options = [(sign, 0.0)] if sign.isalpha() else [(c, _DISGUISED) for c in DISGUISES[sign]]
            for (a, b, c), (p, letters) in paths.items():
                steps = [((b, c, ord(x) - 96), p + cost + self.log_p[a, b, c, ord(x) - 96], (letters, x)) for x, cost in options]
                if repeated:
                    steps.append(((a, b, c), p + drawn_out, letters))
                for state, q, read in steps:
                    if state not in reached or q > reached[state][0]:
                        reached[state] = (q, read)
            paths = reached
        link, out = max(((p + self.log_p[a, b, c, 0], letters) for (a, b, c), (p, letters) in paths.items()), key=itemgetter(0))[1], []
        while link:
            link, letter = link
            out.append(letter)
        return "".join(reversed(out))


@dataclass
class ToxicityModel:
    """Telling features (sorted hashes), their weights, and the score of a text that has none of them."""

    characters: CharacterModel
    features: np.ndarray
    weights: np.ndarray
    bias: float


def count_characters(documents: DataFrame, text: str = "text") -> CharacterModel:
    """The character language model of all texts."""
    size = _SYMBOLS**_ORDER
    symbol = np.zeros(256, np.int64)
    symbol[97:123] = np.arange(1, 27)

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in slices(batch, text):
            s = symbol[np.frombuffer(words_buffer(byte_texts(part.column(text))), np.uint8)]
            code = ((s[:-3] * _SYMBOLS + s[1:-2]) * _SYMBOLS + s[2:-1]) * _SYMBOLS + s[3:]
            total += np.bincount(code, minlength=size)

    # what stands before a word's edge does not matter to the next word
    counts = corpus_counts(documents.select(text), size, add).reshape([_SYMBOLS] * _ORDER).astype(float)
    counts[:, :, 0] = counts[:, :, 0].sum(axis=(0, 1))
    counts[:, 0] = counts[:, 0].sum(axis=0)
    shorter = counts.sum(axis=0) + 0.1
    shorter /= shorter.sum(axis=-1, keepdims=True)
    p = counts + 2.0 * shorter
    return CharacterModel(np.log(p / p.sum(axis=-1, keepdims=True)))


def words_buffer(texts: list[bytes]) -> bytes:
    """All texts in lower case (A to Z), three line feeds around each."""
    from logstats.llm.textblocks import LOWER_ASCII

    return b"\n\n\n" + b"\n\n\n".join(texts).translate(LOWER_ASCII) + b"\n\n\n"


def restored_words(text: bytes, characters: CharacterModel) -> bytes:
    """The words of a lower-cased text that look disguised, restored and joined by blanks."""
    if not _SUSPECT.search(text):
        return b""
    out = []
    for found in _SPACED.finditer(text):
        out.append(characters.restore(found[0][::2].decode()))
    for chunk in text.split():
        if _SUSPECT.search(chunk):
            for word in _WORD.findall(_DRAWN_OUT_LETTER.sub(rb"\1\1\1", _RUN_OF_SIGNS.sub(b" ", chunk))):
                if not word.isdigit() and _SUSPECT.search(word):
                    out.append(characters.restore(word.decode()))
    return " ".join(out).encode()


def _features(texts: list[bytes], characters: CharacterModel) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every feature of plain and restored words, repeats included."""
    from logstats.llm.textblocks import LOWER_ASCII

    lower = [t.translate(LOWER_ASCII) for t in texts]
    plain, restored = words_of(lower, LETTERS), words_of([restored_words(t, characters) for t in lower], LETTERS)
    found = [_word_features(w) for w in (plain, restored)]
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    length, numbers, hashes = words.end - words.start, [words.text], [words.hash ^ np.uint64(1)]
    for n in PREFIXES:
        long = length >= n
        numbers.append(words.text[long])
        hashes.append(words.prefix_hash(n)[long])
    return np.concatenate(numbers), np.concatenate(hashes)


def fit_toxicity_model(
    documents: DataFrame, labelled: DataFrame, text: str = "text", toxic: str = "toxic", training_texts: int = TRAINING_TEXTS
) -> ToxicityModel:
    """Count characters over all ``documents`` and learn from the rows of ``labelled`` with a label.

    About ``training_texts`` distinct texts are taken by a hash, all where there
    are fewer; copies count once. Without labelled texts every score is the same.
    """
    characters = count_characters(documents, text)
    rows = labelled.select(F.coalesce(text, F.lit("")).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = min(1.0, training_texts / max(1, rows.count()))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(place < share).groupBy("text").agg(F.max("toxic").alias("toxic"))
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(characters)

    def presence(batches):
        """How many toxic and other texts of this task have each feature."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                number, value = _features(byte_texts(part.column("text")), shared.value)
                order = np.lexsort((number, value))
                number, value = number[order], value[order]
                new = np.ones(len(value), bool)
                new[1:] = (value[1:] != value[:-1]) | (number[1:] != number[:-1])
                found.append((value[new], part.column("toxic").to_numpy()[number[new]]))
        if found:
            value, label = (np.concatenate(x) for x in zip(*found, strict=True))
            value, place = np.unique(value, return_inverse=True)
            n, n_toxic = np.bincount(place), np.bincount(place, weights=label)
            for i in range(0, len(value), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays([texts_as_int64(value[part]), pa.array(n[part]), pa.array(n_toxic[part].astype(np.int64))], ["feature", "n", "n_toxic"])

    telling = (
        sample.mapInArrow(presence, "feature long, n long, n_toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where((F.col("n") >= LEAST_TEXTS) & (F.col("n_toxic") >= LEAST_SHARE * F.col("n")))
    )
    features = np.sort(telling.toPandas()["feature"].to_numpy(np.int64).view(np.uint64))
    shared_features = context.broadcast(features)

    def matches(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_matches(byte_texts(texts), shared.value, shared_features.value), pa.list_(pa.int32()))]

    table = derive(sample, "text", "found array<int>", matches, ("text",)).groupBy("found", "toxic").count().toPandas()
    weights = _weigh(table, len(features))
    return ToxicityModel(characters, features, weights[:-1], weights[-1])


def _matches(texts: list[bytes], characters: CharacterModel, features: np.ndarray) -> list[np.ndarray]:
    """The numbers of the telling features in each text."""
    number, value = _features(texts, characters)
    if len(features):
        place = np.minimum(np.searchsorted(features, value), len(features) - 1)
        hit = features[place] == value
        number, place = number[hit], place[hit]
    else:
        number = place = np.empty(0, np.int64)
    pairs = np.unique(number * (len(features) + 1) + place)
    number, place = np.divmod(pairs, len(features) + 1)
    return np.split(place.astype(np.int32), np.searchsorted(number, np.arange(1, len(texts))))


def _weigh(table, n_features: int) -> np.ndarray:
    """Weights of the features and, last, the bias: log-odds of label 1."""
    examples, labels = [], []
    for found, toxic, count in sorted(zip(table["found"].map(lambda x: sorted(x)), table["toxic"], table["count"], strict=True)):
        f = np.array([*found, n_features], np.int64)
        examples += [(f, np.ones(len(f)))] * int(count)
        labels += [int(toxic)] * int(count)
    if not examples:
        return np.zeros(n_features + 1)
    w = ftrl.fit(examples, np.array(labels), n_features + 1, 2, alpha=1.0, l1=0.05, l2=0.001, epochs=10)
    odds = w[:, 1] - w[:, 0]
    odds[:-1] = np.maximum(odds[:-1], 0)  # a telling feature never speaks for a text
    return odds


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", keep_text: bool = False) -> DataFrame:
    """``documents`` with the probability that each whole text is toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        m = shared.value
        odds = [m.weights[f].sum() + m.bias for f in _matches(byte_texts(texts), m.characters, m.features)]
        return [pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))]

    return derive(documents, text, f"{score} double", compute, () if keep_text else (text,))
