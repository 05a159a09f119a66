"""Conversation repair, collocations and language model scores against brute force, and odd rows of other text operators."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstats.llm import automaton, collocations, contextmix, conversations, language, licenses, mixing, rollups, scoring, toxicity
from logstats.llm.scratch import Scratch

TURNS = "conv_id long, turn long, role string, text string"


def _every_repair(rows, i=0, roles="", cost=0, audit=""):
    """Cost and audit of every way to edit ``rows`` that costs no more than deleting them all."""
    if cost > 3 * len(rows) or roles and not re.fullmatch("s?(ua)*u?", roles):
        return
    if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for r in "ua":
        yield from _every_repair(rows, i, roles + r, cost + 2, audit + "I")
    if i < len(rows):
        yield from _every_repair(rows, i + 1, roles, cost + 3, audit + "D")
        if rows[i] != "-":
            cut_off = rows[i].isupper()
            yield from _every_repair(rows, i + 1, roles + rows[i].lower(), cost + cut_off, audit + "K")
            for r in "ua":
                yield from _every_repair(rows, i + 1, roles + r, cost + 2 + cut_off, audit + "R")


def test_cheapest_edits_equal_trying_all():
    r = random.Random(1)
    for _ in range(400):
        rows = "".join(r.choice("suaSUA-o") for _ in range(r.randrange(5)))
        assert conversations.cheapest_edits(rows) == min(_every_repair(rows))
    assert conversations.cheapest_edits("ua" * 3000) == (0, "K" * 6000)


def test_repaired_conversations(spark):
    # made-up chat turns: a gap, a repeat, a blank turn, a text cut off, a wrong speaker, nulls
    turns = spark.createDataFrame([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"),
        (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 2, "assistant", "Two."),
        (3, None, "user", None), (3, None, None, "Lost."), (4, 5, "assistant", "Why?"), (4, 5, "assistant", "Why?"),
        (None, 1, "user", "A."), (None, 2, "assistant", "B.")], TURNS)
    repairs = conversations.find_repairs(turns.withColumn("audit", F.lit("own")))
    assert {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()} == {
        1: (1, 0, 0, 1, 0, 1, "KKK"), 2: (0, 0, 1, 0, 1, 3, "KDK"), 3: (0, 1, 0, 0, 1, 6, "DD"), 4: (0, 0, 1, 0, 1, 5, "IKD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    kept = {(r["conv_id"], r["position"]): (r["edit"], r["role"], r["text"]) for r in conversations.repaired_turns(turns, repairs).collect()}
    assert kept[4, 0] == ("I", "user", "") and kept[4, 1] == ("K", "assistant", "Why?") and len(kept) == 9
    digests = dict(conversations.repair_digests(turns, repairs).collect())
    assert digests[2] == hashlib.sha256(b"user:One?\nassistant:Two.").hexdigest() and digests[3] == hashlib.sha256(b"").hexdigest()
    assert conversations.find_repairs(turns.limit(0)).collect() == []


def test_automata_add_up_and_answer():
    r = random.Random(2)
    shards = [Counter(tuple(r.choices("abcd", k=r.randrange(1, 5))) for _ in range(300)) for _ in range(4)]
    made = [automaton.build(sorted(s.items())) for s in shards]
    total = sum(shards, Counter())
    assert dict(automaton.union(made).phrases()) == total
    assert list(automaton.union(made, 9).phrases()) == sorted((p, n) for p, n in total.items() if n >= 9)
    asked = automaton.build([(p, 1) for p in sorted({*list(total)[:50], ("x",), ("a", "x")})])
    assert dict(automaton.compose(asked, automaton.union(made))) == {p: total[p] for p in list(total)[:50]}
    assert list(automaton.build([]).phrases()) == [] and len(made[0].counts) < len(shards[0])


def test_collocations_equal_brute_force(spark):
    r = random.Random(3)
    words = ["New", "york", "city", "of", "the", "é", "a,b", "x\ty", "\n"]
    rows = [(r.choice(["en", None]), " ".join(r.choices(words, k=r.randrange(40)))) for _ in range(150)] + [("en", None), ("fr", "")]
    found = collocations.find_collocations(spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)), at_least=20, best=30)
    n, f = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            w = piece.split()
            n[lang or "und"] += len(w)
            f.update((lang or "und", tuple(w[i : i + k])) for k in range(1, 6) for i in range(len(w) - k + 1))
    phrases = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= 20}
    inside = {(lang, p[i:j]) for (lang, p), a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[lang, p[i:j]] == a}
    expected = set()
    for lang in ("en", "und"):
        ranked = []
        for (of, p), a in phrases.items():
            if of == lang and (of, p) not in inside:
                score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
        expected |= {(lang, i, p.decode(), -a, l, r_, n[lang], -s) for i, (s, a, p, l, r_) in enumerate(sorted(ranked)[:30], 1)}
    assert {tuple(row) for row in found.collect()} == expected and expected
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_rare_phrases_of_frequent_pairs_are_not_counted(spark):
    texts = spark.createDataFrame([("en", "a b x. b c. a b. b c d")] * 5 + [("en", "a b c d")], "lang string, text string")
    counts = {}
    collocations._add_phrases(counts, [b"a b c d"], ["en"], collocations._frequent(texts, 5))
    assert counts == {"en": {b"a": 1, b"b": 1, b"c": 1, b"d": 1, b"a b": 1, b"b c": 1, b"c d": 1, b"b c d": 1}}


def test_counted_phrases_take_little_memory():
    r = random.Random(5)
    texts = [" ".join(f"word{r.randrange(10**6)}" for _ in range(4000)).encode()]
    everything = np.full((2, 1 << 10), 255, np.uint8)
    collocations._add_phrases({}, texts, ["en"], everything)  # fills tables that are kept for all texts
    counts = {}
    tracemalloc.start()
    collocations._add_phrases(counts, texts, ["en"], everything)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 250 * 5 * 4000


def test_likelihoods(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices(["the", "Cat", "sat", "on", "mats"], [9, 3, 2, 2, 1], k=60)) for _ in range(200)]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = [(1, texts[0]), (2, "".join(r.choices("abcdefghij ", k=300))), (3, None), (4, ""), (4, "the " * 100_000), (None, "zebra the")]
    with Scratch(spark) as scratch:
        model = scoring.fit_language_model(train, scratch)
        scored = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("own")), model, scratch)
        got = {(row["doc_id"], row["n_tokens"]): row for row in scored.collect()}
        none = scoring.score_texts(train.limit(0), scoring.fit_language_model(train.limit(0), scratch), scratch)
        assert none.collect() == []
    counts = Counter(w for t in texts for w in [*t.lower().split(), "\n"])
    total, distinct = counts.total(), len(counts)
    for doc_id, text in rows:
        tokens = [*(text or "").lower().split(), "\n"]
        row = got[doc_id, len(tokens)]
        assert (row["n_known"], row["train_tokens"], row["part"]) == (sum(t in counts for t in tokens), total, "own")
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens), rel_tol=1e-9)
        assert row["score"] < 0
    assert got[1, 61]["bits_per_byte"] < 1 < 3 < got[2, len(rows[1][1].split()) + 1]["bits_per_byte"]


def test_probabilities_of_all_next_bytes_add_up_to_one():
    tree = contextmix.CodeTree(np.arange(256))
    total = np.zeros(2 * contextmix.CONTEXTS << contextmix.SLOT_BITS, np.int64)
    contextmix.count_turns(total, [b"abab cab\n"] * 9, tree)
    texts = [b"ab" + bytes([b]) for b in range(1, 256)] + [b"ab\0"]
    alone = contextmix.log10_probabilities([b"ab"], tree, contextmix.evidence(total))[0]
    assert math.isclose(sum(10 ** (p - alone) for p in contextmix.log10_probabilities(texts, tree, contextmix.evidence(total))), 1, rel_tol=1e-4)


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "plain words here", "en"), (2, "½ ²", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id = 1"))
    assert dict(language.identify_languages(docs, model).select("doc_id", "lang_pred").collect()) == {1: "en", 2: "und"}


def test_score_of_a_text_without_signs_is_the_share_of_such_texts_that_are_toxic(spark):
    texts = spark.range(18_200).select(F.concat(F.lit("word "), F.chr(97 + F.col("id") % 26), F.chr(97 + F.floor(F.col("id") / 26) % 26), F.chr(97 + F.floor(F.col("id") / 676))).alias("text"), (F.col("id") < 200).cast("int").alias("toxic"))
    shuffled = texts.withColumn("toxic", (F.pmod(F.xxhash64("text"), F.lit(91)) == 0).cast("int"))
    model = toxicity.fit_toxicity_model(shuffled, shuffled)
    score = toxicity.score_toxicity(spark.createDataFrame([("quite unseen",)], "text string"), model).first()["score"]
    assert 0.006 < score < 0.02


def test_long_disguised_word_is_restored(spark):
    characters = toxicity.count_characters(spark.createDataFrame([("unbelievablyextraordinarynincompoopishness " * 50,)], "text string"))
    assert toxicity.restored_words(b"unbeli3vablyextraordinaryn1ncompoopishn3ss", characters) == b"unbelievablyextraordinarynincompoopishness"


def test_ledger_without_batches_and_with_unknown_changes(spark, workdir):
    assert rollups.token_totals(spark, f"{workdir}/none").collect() == []
    changes = spark.createDataFrame([("s", "en", "v", "insrt", 5, 0)], "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long")
    with pytest.raises(Exception, match="unknown kind of change: insrt"):
        rollups.commit_batch(spark, f"{workdir}/ledger", "b1", changes)
    assert rollups.token_totals(spark, f"{workdir}/ledger").collect() == []


def test_licence_places_equal_brute_force():
    r, permitted = random.Random(6), frozenset(licenses.PERMITTED)
    for _ in range(200):
        text = " ".join(r.choices(["mit", "MIT", "license", "general", "public", "apache", "x"], k=30))
        words = text.lower().split()
        starts = [i for i in range(30) for p in licenses.BASE_PHRASES if words[i : i + len(p.split())] == p.split()]
        found = licenses.scan_text(text.encode(), permitted)
        assert found[:4] == (30, len(starts), min(starts, default=None), max(starts, default=None))
    assert licenses.scan_text(b"BSD license. All rights reserved.", permitted)[6] is True
    assert licenses.scan_text(b"All rights reserved.", permitted)[6] is False


def test_raked_shares_meet_their_targets():
    r = np.random.default_rng(7)
    tokens, members = r.integers(1, 100, 60), [np.repeat(np.arange(6), 10), np.tile(np.arange(10), 6)]
    targets = [r.random(6), r.random(10)]
    fitted = mixing.rake(tokens, members, targets)
    for member, target in zip(members, targets, strict=True):
        assert np.allclose(np.bincount(member, fitted), target / target.sum() * tokens.sum(), rtol=1e-3)
    assert Fraction(int(fitted.sum().round())) == tokens.sum()
