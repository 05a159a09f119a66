"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each phrase is the shortest run of
characters from its place on that has not been a phrase before. Texts that would
compress each other well share many phrases. The phrase set is hashed into a
minimum-hash signature with one hash function: the hash range is cut into bins,
and each bin keeps its smallest member. The share of agreeing bins among those
that either text fills estimates the likeness of the phrase sets.

A null text counts as empty. Empty texts are alike, and like nothing else.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.textblocks import _power_tables, derive, mix

BIN_BITS = 7
#: Documents in a run of neighbours that one task step goes through.
RUN_ROWS = 4096


def parse(text: str, start: int, known: set[str]) -> list[int]:
    """Ends of the phrases of ``text`` from ``start`` on; adds them to ``known``.

    Every beginning of a known phrase is known too, so the search for the
    end can start at the length of the phrase before.
    """
    ends, n, guess = [], len(text), 1
    while start < n:
        end = min(start + guess, n)
        if text[start:end] in known:
            end += 1
            while end <= n and text[start:end] in known:
                end += 1
            if end > n:
                break
        else:
            while end - 1 > start and text[start : end - 1] not in known:
                end -= 1
        known.add(text[start:end])
        ends.append(end)
        start, guess = end, end - start
    return ends


def signature(text: str, ends: list[int]) -> np.ndarray:
    """Minimum-hash signature of the phrases of ``text`` that end at ``ends``; an empty bin is 0."""
    out = np.zeros(1 << BIN_BITS, np.uint16)
    if ends:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        up, down = _power_tables(len(points) + 1)
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(mix(points + np.uint64(1)) * up[: len(points)], out=sums[1:])
        bounds = np.array([0, *ends])
        phrases = np.sort(mix((sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]]))
        bins, smallest = np.unique(phrases >> np.uint64(64 - BIN_BITS), return_index=True)
        out[bins.astype(np.int64)] = np.maximum(phrases[smallest] & np.uint64(0xFFFF), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the phrase sets behind two signatures."""
    filled = np.count_nonzero(a | b)
    return np.count_nonzero((a == b) & (a > 0)) / filled if filled else 1.0


def encode(s: np.ndarray) -> str:
    return base64.b64encode(s.tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint16)


def fingerprint_texts(documents: DataFrame, text: str = "text", fingerprint: str = "fingerprint", keep_text: bool = False) -> DataFrame:
    """``documents`` with the fingerprint of each whole text."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([encode(signature(t or "", parse(t or "", 0, set()))) for t in texts.to_pylist()], pa.string())]

    return derive(documents, text, f"{fingerprint} string", compute, () if keep_text else (text,))


def compare_with_spliced(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's likeness to the next one, and to itself with its last quarter replaced from there.

    The next document is the one that follows in ascending ``doc_id`` (nulls
    first, equal ids by text hash); the first follows the last. The edited
    text replaces the last quarter of the characters by as many from the start of
    the next text, or all of it. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Documents are dealt into runs of neighbouring ids. The document that starts a
    run is also sent to the run before it, so no run waits for another.
    """
    lowest = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(doc_id), F.lit(lowest)).alias("key"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    count, first = rows.agg(F.count("*"), F.min("key")).first()
    shares = [i / max(1, count // RUN_ROWS) for i in range(1, count // RUN_ROWS)]
    starts = rows.agg(F.percentile_approx("key", shares, 100_000)).first()[0] if shares else []
    starts = np.array(sorted({first if first is not None else lowest, *starts}), np.int64)
    last = len(starts) - 1

    @F.pandas_udf("array<int>")
    def runs(keys):
        """Twice the number of each run that needs the document, plus one where it only follows the run's last."""
        values = keys.to_numpy(np.int64)
        run = np.searchsorted(starts, values, "right") - 1
        opens = starts[run] == values
        return keys.__class__([[2 * r, 2 * (r - 1 if r else last) + 1] if o else [2 * r] for r, o in zip(run.tolist(), opens.tolist(), strict=True)])

    dealt = (
        rows.withColumn("run", F.explode(runs("key")))
        .withColumn("pair", F.shiftright("run", 1))
        .repartition("pair")
        .sortWithinPartitions("run", "key", F.xxhash64("text"))
        .select("run", "doc_id", "text")
    )
    return dealt.mapInArrow(_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    before = None
    for batch in batches:
        out = []
        for run, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if before and before[0] == run | 1 and run & 1:
                continue  # a further row with the id that opens the next run
            cut, known = len(text) - len(text) // 4, set()
            head = parse(text[:cut], 0, known)
            shared = known.copy()
            ends = head + parse(text, head[-1] if head else 0, known)
            own = signature(text, ends)
            if before and before[0] >> 1 == run >> 1:
                out.append(_compared(before, text, own))
            before = (run, doc_id, text, own, head, shared)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _compared(row: tuple, following: str, of_following: np.ndarray) -> tuple:
    """The result row of a document, given the text and signature of the next one."""
    _, doc_id, text, own, head, shared = row
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    of_edited = signature(edited, head + parse(edited, head[-1] if head else 0, shared))
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, encode(own), encode(of_edited), likeness(own, of_edited), likeness(own, of_following)
