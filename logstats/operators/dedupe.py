"""Removing redelivered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct ``key``; the rows sharing a key must be copies.

    Rows are shuffled by the key first: copies are rare, and sorting the text
    columns to look for them before the shuffle costs more than it saves. No
    value is trimmed or folded.
    """
    return df.repartition(*key).dropDuplicates(list(key))
