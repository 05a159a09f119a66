"""Token totals by source, language and tokenizer version, kept up to date by changes.

A change inserts a document, deletes it or revises its token count. Each change
becomes signed amounts, and totals are sums of signed amounts, so they follow
from any set of batches in any order without reading documents again. A batch is
committed under its id by one rename: a batch that failed midway is not seen, and
committing an id again changes nothing.

A null source, language or tokenizer version is a group of its own; a null count
counts as 0. Groups whose documents and tokens both come to zero are left out.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm.bpe import codec_of
from logstats.llm.textblocks import byte_texts, derive
from logstats.sinks.fs import list_folders, path_exists, rename_path

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, rank_file: bytes, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of each whole text in place of the text; a null text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    def compute(texts: pa.Array) -> list[pa.Array]:
        _, ends = codec_of(shared.value).encode_all(byte_texts(texts))
        return [pa.array(np.diff(ends), pa.int64())]

    return derive(documents, text, f"{n_tokens} long", compute, (text,))


def signed_amounts(changes: DataFrame) -> DataFrame:
    """Documents and tokens that a batch of changes adds to each group.

    ``changes`` has the group's columns, ``change`` (``insert``, ``delete`` or
    ``revise``), ``n_tokens`` (the count inserted, deleted or now valid) and
    ``old_tokens`` (the count that a revision replaces). Any other kind of change fails the batch.
    """
    now, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    kind = F.col("change")
    documents = F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0)
    unknown = F.raise_error(F.concat(F.lit("unknown kind of change: "), F.coalesce(kind, F.lit("null"))))
    tokens = F.when(kind == "insert", now).when(kind == "delete", -now).when(kind == "revise", now - old).otherwise(unknown)
    return changes.groupBy(*GROUP).agg(F.sum(documents).alias("n_documents"), F.sum(tokens).alias("n_tokens"))


def commit_batch(spark: SparkSession, ledger: str, batch_id: str, changes: DataFrame) -> bool:
    """Add the amounts of ``changes`` to the ledger folder under ``batch_id``; False if that id is there already."""
    target = f"{ledger.rstrip('/')}/batch={batch_id}"
    if path_exists(spark, target):
        return False
    staged = f"{ledger.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    signed_amounts(changes).write.parquet(staged)
    return rename_path(spark, staged, target)


def token_totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Current documents and tokens of each group over all committed batches; a ledger without any has no groups."""
    schema = "source string, lang string, tokenizer string, n_documents long, n_tokens long"
    committed = [f"{ledger.rstrip('/')}/{name}" for name in list_folders(spark, ledger) if name.startswith("batch=")]
    batches = spark.read.schema(schema).parquet(*committed) if committed else spark.createDataFrame([], schema)
    totals = batches.groupBy(*GROUP).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_documents != 0 or n_tokens != 0")
