"""Every pipeline stage on a few documents with nulls, repeats and columns of its own."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from logstats.llm.scratch import Scratch


def _text(seed, n=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(n))


def test_stages_keep_clean_documents_and_take_out_the_others(spark):
    passage = _text("passage", 60)
    texts = {1: _text(1), 2: _text(2) + " " + passage, 3: _text(1), 4: _text(4) + " " + passage, 5: "12 + 3", 6: None, 7: _text(7), 8: ""}
    docs = spark.createDataFrame(
        [(i, t, "en" if i != 7 else None, "web", len(t or "")) for i, t in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, "")
        kept[name] = {r["doc_id"]: r for r in after.collect()}
        assert stage(spark, docs.limit(0), "").collect() == []
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
            docs = spark.createDataFrame(list(kept[name].values()), docs.schema)
    assert set(kept["language ID"]) == {1, 2, 3, 4, 7} and kept["language ID"][7]["lang"] == "en"
    assert set(kept["near duplicates"]) == {1, 2, 4, 7}
    cut = kept["repeated passages"]
    assert cut[2]["text"] == texts[2] and cut[4]["text"].strip() == _text(4) and cut[4]["n_chars"] == len(cut[4]["text"])
    assert set(kept["source mixture"]) <= set(cut)
    assert all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in kept["token ids"].values())


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 300, 1, 1).select(F.expr("repeat(cast(id % 10 as string), 100000)").alias("text"))
    with Scratch(spark) as scratch:
        found = [r["size"] for r in scratch.table(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 30_000_000 and max(found) < 6_000_000
