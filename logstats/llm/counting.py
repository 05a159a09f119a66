"""Counts over a whole corpus in an array of fixed length.

Every task fills an array of its own, and Spark adds the arrays block by
block. Memory and the result that reaches the driver depend on the length of
the array, not on the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16
_SALTS = 32


def corpus_counts(df: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum over all rows of what ``add`` counts into an array of ``size`` 64-bit integers.

    ``add`` gets the task's array and an Arrow batch of ``df``. An empty table gives zeros.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            add(total, batch)
        salt = TaskContext.get().partitionId() % _SALTS
        full = [b for b in range(-(-size // BLOCK)) if total[b * BLOCK : (b + 1) * BLOCK].any()]
        packed = [_pack(total[b * BLOCK : (b + 1) * BLOCK]) for b in full]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([salt] * len(full), pa.int32()), pa.array(packed, pa.binary())], ["block", "salt", "counts"])

    def added(frames: pd.DataFrame) -> pd.DataFrame:
        total = sum(map(_unpack, frames["counts"]))
        return pd.DataFrame({"block": frames["block"][:1], "salt": [0], "counts": [_pack(total)]})

    schema = "block int, salt int, counts binary"
    parts = df.mapInArrow(count, schema)
    sums = parts.groupBy("block", "salt").applyInPandas(added, schema).groupBy("block").applyInPandas(added, schema)
    out = np.zeros(size, np.int64)
    for row in sums.collect():
        block = _unpack(row["counts"])
        out[row["block"] * BLOCK : row["block"] * BLOCK + len(block)] = block
    return out


def marked_hashes(hashes: DataFrame, bits: int) -> np.ndarray:
    """A map of 2**``bits`` bits in which the 64-bit ``hashes`` (one column) are marked by their lowest bits.

    Spark fills the map in pieces, so its size is all that reaches the driver.
    """
    # Spark's bitmap functions number places and buckets from 1; a bucket has 32768 bits
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    pieces = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in pieces.toLocalIterator():
        first = (row["bucket"] - 1) * 4096
        out[first : first + 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are marked; one that was never marked may be taken for another that was."""
    place = (hashes & np.uint64(8 * len(marks) - 1)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _pack(counts: np.ndarray) -> bytes:
    """Compressed counts in the narrowest type that holds them, led by the type's size."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + zlib.compress(counts.astype(kind).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed[1:]), f"u{packed[0]}").astype(np.int64)
