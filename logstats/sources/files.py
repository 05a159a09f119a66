"""File readers: text lines, JSON Lines, CSV and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.operators.barrier import compute_once

_CORRUPT = "_corrupt_record"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``.

    Lines end at a line feed only, so a carriage return inside a line stays;
    a carriage return just before the line feed belongs to the line ending
    and is dropped. Nothing else is trimmed.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def read_json_union(spark: SparkSession, path: str, stated: T.StructType | None = None) -> DataFrame:
    """JSON Lines whose schema is the union of the fields of all records, in order of their names.

    ``stated`` fields are always there, with their stated types, also where no record has them.

    Spark's JSON reader infers the schema (a field seen with several types
    widens, e.g. to string); the lines are then parsed with that schema and
    lines that hold no JSON object (empty, truncated, plain text, arrays) give
    no row. Inference reads the whole input, so that no rare field is missed.
    """
    inferred = spark.read.json(path).schema
    fields = {f.name: f for f in inferred.fields if f.name != _CORRUPT}
    fields |= {f.name: f for f in (stated.fields if stated else [])}
    schema = T.StructType([fields[name] for name in sorted(fields)])
    return parse_json_objects(spark.read.text(path), "value", schema)


def parse_json_objects(df: DataFrame, line_col: str, schema: T.StructType) -> DataFrame:
    """Parse a column of JSON texts into ``schema``'s columns.

    Only texts holding a JSON object give a row. An integer field takes only
    a JSON integer number: a string (``"27"``), a fraction (``27.5``) or a
    value out of range is null, and the rest of the record is kept. Integer
    fields are read as ``VARIANT`` and typed explicitly, so no value can fail
    the record and the result does not depend on the session's JSON settings.
    """
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    read_schema = T.StructType(
        [
            T.StructField(f.name, T.VariantType()) if isinstance(f.dataType, integral) else f
            for f in schema.fields
        ]
    )
    objects = df.where(F.json_object_keys(line_col).isNotNull())
    records = compute_once(objects.select(F.from_json(line_col, read_schema).alias("record")))

    def typed(f: T.StructField):
        value = F.col("record")[f.name]
        if isinstance(f.dataType, integral):
            is_integer = F.schema_of_variant(value) == F.lit("BIGINT")
            value = F.when(is_integer, F.try_variant_get(value, "$", f.dataType.simpleString()))
        return value.alias(f.name)

    return records.select(*[typed(f) for f in schema.fields])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row, column types inferred from the data.

    Blank fields read as null; blanks around values are kept. Inference is a
    full pass over the input; for recurring loads pass an explicit schema.
    """
    return spark.read.csv(path, header=True, inferSchema=True)


def read_parquet_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Parquet with its stored schema, only ``columns`` read from storage."""
    return spark.read.parquet(path).select(*columns)
