"""Prepare a table of documents for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, and returns a table that is
written and read back before the next stage starts, so a lost executor costs a stage at most.
The stages keep the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; the last
one replaces the text by its token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.llm import bpe, jaccard, language, mixing, passages
from logstats.llm.scratch import Scratch, counted_broadcast


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (null or without a letter) and fill in languages that are missing."""
    model = language.fit_language_model(docs)
    name = f"found_{uuid.uuid4().hex}"
    found = language.identify_languages(docs, model, lang=name, score=f"{name}_score", keep_text=True).where(F.col(name) != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", name)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once; documents without an id stay."""
    groups = jaccard.near_duplicate_components(docs).where("doc_id is not null")
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(counted_broadcast(others), "doc_id", "left_anti")
    repeated = counted_broadcast(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of fifty words or more that an earlier document has too."""
    return passages.remove_passages(docs, passages.shared_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come closer to each other in tokens."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return mixing.draw_mixture(docs, ranks, keep_text=True).where("sampled").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_texts(docs, ranks).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document that the stages keep of ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.table(STAGES[-1][1](spark, docs, sf_dir), keep=True)
