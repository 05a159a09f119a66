"""Work on many texts at once: slices of Arrow batches and their words as numpy arrays.

The operators of this package read whole texts inside Spark tasks. A batch is
cut into slices of bounded size, the bytes of a slice are joined into one
buffer, and words, their hashes and their shingles come from array operations
over that buffer. A text longer than a slice is a slice of its own.

Hashes are 64 bits wide and depend on nothing but the bytes of a word, so
every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19

LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: ``[^\x20\x09-\x0D]+``: everything but ASCII white space.
SPACED_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (finalizer of a public splitmix generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_STEP = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash's base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        size = max(2 * SLICE_BYTES, n + 1)
        for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``limit`` bytes of text each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def byte_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def derive(
    df: DataFrame,
    text: str,
    added: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with the columns ``added`` (as DDL), which ``compute`` makes from slices of the text column.

    ``compute`` gets an Arrow array of texts and returns one array for each
    added column. A column of ``df`` with the name of an added one is replaced.
    """
    added = StructType.fromDDL(added)
    gone = {n.lower() for n in (*added.names, *drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names, places = [f.name for f in kept] + added.names, [df.columns.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                made = compute(part.column(text))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places] + made, names)

    return df.mapInArrow(run, StructType(kept + added.fields))


@dataclass
class Words:
    """Words of several texts in order: word ``i`` is ``buffer[start[i]:end[i]]``.

    Text ``t`` holds the words ``first[t]`` to ``first[t + 1]``; ``text`` names
    the text of each word; ``offset[t]`` is where text ``t`` begins in the buffer.
    """

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    offset: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word (of the whole word, if shorter)."""
        return _span_hash(self.sums, self.start, np.minimum(self.start + length, self.end))


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes ``start[i]`` to ``end[i]`` of ``raw``."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power_tables(len(raw) + 1)[0][: len(raw)], out=sums[1:])
    return _span_hash(sums, start, end)


def words_of(texts: list[bytes], word_bytes: np.ndarray = SPACED_WORD) -> Words:
    """The lower-cased (A to Z) words of ``texts``: longest runs of the bytes in ``word_bytes``.

    A line feed separates the texts in the buffer and is never a word byte.
    """
    buffer = b"\n" + b"\n".join(texts).translate(LOWER_ASCII) + b"\n"
    raw = np.frombuffer(buffer, np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    offset = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    first = np.searchsorted(start, offset)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * _power_tables(len(raw) + 1)[0][: len(raw)], out=sums[1:])
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(buffer, start, end, text, first, offset, _span_hash(sums, start, end), sums)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``width`` words, in order.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    h, n = words.hash, len(words.hash)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    text, value = np.empty(0, np.int64), np.empty(0, np.uint64)
    if n >= width:
        whole = words.text[: n - width + 1] == words.text[width - 1 :]
        total = np.zeros(n - width + 1, np.uint64)
        for i in range(width):
            total += h[i : n - width + 1 + i] * factors[i]
        text, value = words.text[: n - width + 1][whole], mix(total[whole])
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        values = [(h[a : a + c] * factors[:c]).sum(dtype=np.uint64) + np.uint64(c) for a, c in zip(words.first[short], counts[short], strict=True)]
        text = np.concatenate([text, short])
        value = np.concatenate([value, mix(np.array(values, np.uint64))])
    return text, value


def texts_as_int64(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Arrow's signed 64-bit integers, bit for bit."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
