"""Delimited text parsed by position into typed columns.

The text is split on every occurrence of the delimiter with no quoting rules,
so a quoted field holding the delimiter splits. Fields map to the schema by
position; a missing field is null, extra fields are ignored and an empty field
stays ``''``. Integer columns accept only an optional sign followed by ASCII
digits within range; anything else is null.

Parsing is one ``select`` of column expressions: no RDD, no Python per row.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.functions.fields import field, parse_int, parse_long, split_all

_PY_TO_SPARK = {
    int: T.LongType(),
    str: T.StringType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
}


def schema_of_record(record_type: type) -> T.StructType:
    """A Spark schema from a dataclass: ``int`` is 64-bit, every field nullable."""
    hints = typing.get_type_hints(record_type)
    return T.StructType(
        [
            T.StructField(f.name, _PY_TO_SPARK[hints[f.name]], True)
            for f in dataclasses.fields(record_type)
        ]
    )


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_long(text)
    if isinstance(data_type, T.IntegerType):
        return parse_int(text)
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def parse_delimited(
    df: DataFrame, line_col: str, delimiter: str, schema: T.StructType
) -> DataFrame:
    """Split ``line_col`` on ``delimiter`` and bind the fields to ``schema`` by position."""
    parts = split_all(F.col(line_col), delimiter)
    return df.select(
        *[
            _typed(field(parts, i), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )
