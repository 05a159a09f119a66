"""Applying a user function to every typed record.

Field access and column arithmetic need no Python: use ``select``. For
logic that Spark's functions cannot express, :func:`map_batches` hands the
function whole Arrow-transferred pandas batches (``mapInPandas``), one batch
per call and many calls per task, so the work stays partitioned as the input
is and no row passes through the driver. :func:`map_records` wraps a
per-record function on top of it for code written one record at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _schema(df: DataFrame, schema: T.StructType | str) -> T.StructType:
    """``schema`` as a struct type; DDL text is parsed by the session."""
    if isinstance(schema, T.StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to each pandas batch of ``df``; the batches it returns,
    typed by ``schema``, form the result. ``fn`` may change the row count."""
    out = _schema(df, schema)
    names = out.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)[names]

    return df.mapInPandas(run, out)


def map_records(
    df: DataFrame,
    fn: Callable[[Mapping[str, Any]], Mapping[str, Any]],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to every record, given as a mapping of field name to value
    (missing values as ``None``); each returned mapping becomes one row of
    ``schema``. Runs inside :func:`map_batches`, one Python call per record."""
    out = _schema(df, schema)
    names = out.fieldNames()
    # pandas carries an integer column holding nulls as floats; restore the
    # integers so that the function sees the record's own values
    integral = [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType)
    ]

    def per_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.astype({c: "Int64" for c in integral})
        records = batch.astype(object).where(batch.notna(), None).to_dict("records")
        rows = [fn(r) for r in records]
        return pd.DataFrame([[row.get(n) for n in names] for row in rows], columns=names)

    return map_batches(df, per_batch, out)
