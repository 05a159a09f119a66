"""The operators with production settings over a folder of tables.

Every function takes a session and a folder that holds ``<table>.parquet``,
works on all rows and whole texts, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm import bpe, collocations, fingerprints, jaccard, language, licenses, mixing, neighbours, passages, scoring, toxicity
from logstats.llm.scratch import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(of: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    fold = _fold(4)
    model = language.fit_language_model(documents.where(fold != 2))
    held_out = F.coalesce(fold == 2, F.lit(False)).alias("held_out")
    return language.identify_languages(documents.select("doc_id", held_out, "text"), model)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    fold = _fold(3)
    labels = _table(spark, folder, "labels").where(fold != 1).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(documents, documents.join(labels, "doc_id"))
    held_out = F.coalesce(fold == 1, F.lit(False)).alias("held_out")
    scored = toxicity.score_toxicity(documents.select("doc_id", held_out, "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and digests of its token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.digest_round_trip(_table(spark, folder, "documents").select("doc_id", "text"), ranks)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced from the next one."""
    return fingerprints.compare_with_spliced(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, by exact search."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document: five-word shingles, Jaccard similarity 0.75 or more."""
    return jaccard.near_duplicate_components(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with an earlier one, small edits included."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its sampling probability under flattened source, language and topic shares."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return mixing.draw_mixture(documents, ranks)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand best collocations of each language."""
    return collocations.find_collocations(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model learnt from nine tenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    with Scratch(spark) as scratch:
        model = scoring.fit_language_model(documents.where(~held_out), scratch)
        return scoring.score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"), model, scratch)
