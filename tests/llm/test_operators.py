"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from logstats.llm import bpe, fingerprints, ftrl, jaccard, language, licenses, mixing, neighbours, passages, rollups, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _words(seed, n, vocabulary=4000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", None, "kept") for i, t in texts], SCHEMA)


ODD_TEXTS = [(None, "no id"), (1, None), (2, ""), (3, " \n\t"), (4, "a"), (4, "a"), (5, "ü 漢字 é"), (6, "long " * 30000), (7, "12 + 3")]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_encoding_equals_direct_merging_and_decodes(ranks):
    codec, r = bpe.codec_of(ranks), random.Random(3)
    direct = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    for i in range(500):
        text = "".join(r.choice(["ab", "the", " ", "é", "漢", "7", "aaaa" * r.randrange(20), "\n", "-"]) for _ in range(i % 90))
        ids = codec.encode(text).tolist()
        assert ids == direct.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_pieces_found_faster_are_those_of_the_split_pattern(ranks):
    codec, r = bpe.codec_of(ranks), random.Random(5)
    parts = ["'", "'s", "'ll", "'re", "'S", "’t", "we", "é", "e\u0301", "漢", "7", "½", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "-", "_", "😀"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(16))) for _ in range(20000)]
    assert codec._split.__self__.pattern != bpe.SPLIT_PATTERN
    assert [codec._split(t) for t in texts] == [regex.findall(bpe.SPLIT_PATTERN, t) for t in texts]


def test_many_texts_at_once_encode_as_each_alone(ranks, monkeypatch):
    codec, r = bpe.codec_of(ranks), random.Random(7)
    direct = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    parts = ["'", "'s", "'ll", "'re", "'S", "\u2019t", "we", "é", "e\u0301", "漢", "7", "½", " ", "  ", "\n", "\0", "\x1c", "\x85", "\u3000", "-", "_", "😀", "ab" * 40]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(16))) for _ in range(5000)] + [""]
    monkeypatch.setattr(bpe, "REMEMBERED_IDS", 5000)
    codec = bpe.Codec(codec.ranks)
    for some in (texts[:1], texts[1:2500], texts[2500:], [""]):
        ids, ends = codec.encode_all([t.encode() for t in some])
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == direct.encode_ordinary_batch(some)


def test_counting_tokens_of_new_words_takes_little_memory(ranks):
    r = random.Random(11)
    texts = [" ".join("".join(r.choices("abcdefghijklmnop", k=9)) for _ in range(20_000)).encode() for _ in range(10)]
    codec = bpe.codec_of(ranks)
    codec.encode_all([b"first"])
    tracemalloc.start()
    for text in texts:
        codec.encode_all([text])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 20_000_000


def test_encoded_table_round_trips_odd_rows(spark, ranks):
    docs = _documents(spark, ODD_TEXTS)
    back = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    assert sorted(r["text"] for r in back.collect()) == sorted(t or "" for _, t in ODD_TEXTS)
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_licence_phrases_tags_and_places(spark):
    texts = [(1, "Released under the MIT\n * License. The Apache-License, too: mit license"), (2, "x"), (3, None), (4, "# SPDX-License-Identifier: GPL-2.0-only OR (ISC AND BSD-3-Clause)"), (5, "SPDX-License-Identifier: MIT OR")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(_documents(spark, texts)).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (11, 3, 3, 9)
    assert found[1]["base_labels"] == "apache,mit" and found[1]["permitted"]
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["labels"], found[3]["score"]) == (0, None, "", 0)
    assert found[4]["labels"] == "bsd,gpl,isc" and found[4]["permitted"]
    assert found[5]["labels"] == ""


def test_expression_precedence():
    assert licenses.postfix("a OR b AND c WITH d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licenses.postfix("(a OR b) AND c */") == ["a", "b", "or", "c", "and"]
    assert licenses.postfix("(a OR b") is licenses.postfix("AND b") is None


def test_language_of_held_out_texts(spark):
    r = random.Random(5)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ver", "lich"]}
    rows = [(i, " ".join("".join(r.choices(syllables[k], k=3)) for _ in range(12)), k) for i in range(300) for k in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id % 3 != 0"))
    answers = language.identify_languages(docs.where("doc_id % 3 = 0"), model)
    assert answers.where("lang = lang_pred and score > 0.5").count() == 200
    odd = language.identify_languages(_documents(spark, ODD_TEXTS), model)
    assert "text" not in odd.columns and odd.schema["score"].dataType.simpleString() == "double"
    assert {r["doc_id"] for r in odd.where("lang_pred = 'und' and score = 0").collect()} == {1, 2, 3, 7}
    assert language.fit_language_model(docs.limit(0)).languages == ["und"]


def test_disguised_insults_are_restored_and_scored(spark):
    # "blorfy" and "grunzel" are made-up insults
    r, plain = random.Random(6), ["table", "river", "window", "garden", "music", "paper", "stone", "letter"]
    text = lambda *more: " ".join(r.sample([*r.choices(plain, k=20), *more], 20 + len(more)))
    rows = [(i, text(*["blorfy", "grunzel"][i % 2 : i % 2 + 1] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs)
    assert [model.characters.restore(w) for w in ("bl0rfy", "blooooorfy", "grunz3l")] == ["blorfy", "blorfy", "grunzel"]
    cases = [(1, "you b l o r f y one"), (2, "a gr#nz3l"), (3, "bl0rfy!"), (4, "river stone 0 1 2"), (5, None), (6, "")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(_documents(spark, cases), model).collect()}
    assert scores[1] > 0.7 and scores[3] > 0.7 and max(scores[4], scores[5], scores[6]) < 0.3


def test_token_totals_follow_changes_once(spark, workdir):
    schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", None, None)], schema)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 7, 10), ("a", "en", "v1", "delete", 5, None), (None, "en", "v1", "delete", 0, None)], schema)
    assert rollups.commit_batch(spark, workdir, "one", first)
    assert rollups.commit_batch(spark, workdir, "two", second)
    assert not rollups.commit_batch(spark, workdir, "two", second)
    assert [tuple(r) for r in rollups.token_totals(spark, workdir).collect()] == [("a", "en", "v1", 1, 7)]


def test_phrases_are_those_of_a_plain_parser():
    for seed in range(50):
        text = "".join(random.Random(seed).choices("abc", k=seed * 7))
        known, phrase, ends = set(), "", []
        for i, c in enumerate(text):
            phrase += c
            if phrase not in known:
                known.add(phrase)
                ends.append(i + 1)
                phrase = ""
        assert fingerprints.parse(text, 0, set()) == ends


def test_fingerprints_of_neighbouring_documents(spark):
    texts = {1: "abcd" * 50, 2: None, 3: "xyzw" * 50, 5: "abcd" * 50}
    found = {r["doc_id"]: r for r in fingerprints.compare_with_spliced(_documents(spark, texts.items())).collect()}
    assert found[1]["fingerprint"] == found[5]["fingerprint"] and found[5]["near_next"] == 1
    assert found[2]["n_chars"] == 0 and found[2]["near_edited"] == 1 and found[1]["near_next"] == 0
    assert fingerprints.compare_with_spliced(_documents(spark, ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert fingerprints.compare_with_spliced(_documents(spark, [])).count() == 0


def test_exact_and_relaxed_search():
    r = np.random.default_rng(1)
    vectors, ids = r.normal(size=(3000, 6)), np.arange(3000)
    truth = [set(np.argsort(-(vectors @ q))[:11]) - {i} for i, q in enumerate(vectors[:50])]
    recall = {}
    for factor in (1.0, 1.5):
        best = neighbours._Best(ids[:50], vectors[:50], 10)
        neighbours.search_tree(neighbours.build_tree(ids, vectors), best, factor)
        recall[factor] = np.mean([len(set(b) & set(np.array(sorted(t, key=lambda x: -(vectors[x] @ q)))[:10])) / 10 for b, t, q in zip(best.id, truth, vectors, strict=False)])
    assert recall[1.0] == 1 and recall[1.5] >= 0.9


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (2, [2.0, 0.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 20)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]


def _near_duplicates(spark, texts):
    return {(row["doc_id"], row["component_id"]) for row in jaccard.near_duplicate_components(_documents(spark, texts)).collect()}


def _linked(texts):
    """Each document with its component, by comparing all pairs of sets."""
    sets = [(i, {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()) for i, t in texts]
    links = [(i, j) for i, a in sets for j, b in sets if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(3, 4)]
    component = {i: i for i, _ in sets}
    for _ in sets:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return set(component.items())


def test_near_duplicates_equal_brute_force(spark):
    texts, r = [], random.Random(9)
    for group in range(12):
        base = _words(group, r.choice([3, 6, 12, 40, 160]))
        for _ in range(6):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = f"new{r.random()}"
            texts.append((len(texts) + 10, " ".join(copy)))
    texts += ODD_TEXTS[1:]
    assert _near_duplicates(spark, texts) == _linked(texts)


def test_long_near_duplicates_equal_brute_force(spark):
    texts, r = [], random.Random(4)
    for group, size in enumerate([600, 1500, 4000]):
        base = _words(group, size, 10**6)
        for share in (50, 40, 37, 34, 31, 25):  # one word in 35 changed is about the threshold
            copy = list(base)
            for at in r.sample(range(size), size // share):
                copy[at] = f"new{r.random()}"
            texts.append((len(texts), " ".join(copy)))
        texts.append((len(texts), " ".join(base)))
    got = _near_duplicates(spark, texts)
    assert got == _linked(texts)
    assert len({component for _, component in got}) > 3


def test_a_large_group_is_looked_up_by_no_more_shingles_than_a_set_may_lack(spark, monkeypatch):
    base, listed, lists_of = _words(5, 60, 10**6), [], jaccard._shared_lists

    def counted(found):
        lists = lists_of(found)
        listed.append(lists.count())
        return lists

    monkeypatch.setattr(jaccard, "_shared_lists", counted)
    texts = [(i, " ".join([*base[:-1], f"new{i}"])) for i in range(200)] + [(i, " ".join(_words(i, 60, 10**6) + base[:12])) for i in range(200, 260)]
    assert _near_duplicates(spark, texts) == {(i, 0) for i in range(200)} | {(i, i) for i in range(200, 260)}
    assert 0 < listed[0] <= 200 * 15  # a quarter of the 56 shingles and one more


def test_fine_outlines_never_differ_more_than_their_sets():
    r = np.random.default_rng(1)
    for n, k, both in [(900, 800, 0), (900, 700, 650), (5000, 4000, 3000), (3000, 3000, 3000), (3000, 9000, 1000), (20, 3000, 20)]:
        members = r.integers(0, 1 << 63, n + k, dtype=np.uint64)
        a, b = members[:n], np.concatenate([members[:both], members[n : n + k - both]])
        differing = jaccard._differing_bits(jaccard._fine_outline(a), jaccard._fine_outline(b))
        assert differing <= n + k - 2 * both
        if both == 0:
            assert differing > (n + k) / 7  # enough to rule the pair out


def test_shared_passages_are_found_and_cut(spark):
    passage = _words("p", 70)
    edited = [*passage[:30], "changed", *passage[31:]]
    texts = [(1, " ".join(_words(1, 90) + passage)), (2, " ".join(_words(2, 40) + edited + _words(3, 30))), (3, " ".join(passage)), (4, " ".join(_words(4, 200) + passage[:30])), *ODD_TEXTS[6:]]
    docs = _documents(spark, texts)
    found = passages.shared_passages(docs)
    assert {(r["doc_id"], r["start_word"], r["end_word"], r["first_id"]) for r in found.collect()} == {(2, 40, 110, 1), (3, 0, 70, 1)}
    left = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert 3 not in left and left[2].split() == _words(2, 40) + _words(3, 30)
    assert all(left[i] == t for i, t in texts if i not in (2, 3))


def _shared(spark, *texts):
    """Start, end and first document of each passage that the last of ``texts`` shares with the others."""
    docs = _documents(spark, [(i, " ".join(words)) for i, words in enumerate(texts, 1)])
    return {(r["start_word"], r["end_word"], r["first_id"]) for r in passages.shared_passages(docs).where(F.col("doc_id") == len(texts)).collect()}


def test_seeds_are_dealt_out_before_they_are_counted(spark):
    text = " ".join(f"w{i}" for i in range(30))
    counts = passages.count_seeds(spark.createDataFrame([(text,), (text,), (None,)], "text string"))
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("MapInArrow") and plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")
    assert {r["times"] for r in counts.collect()} == {2}


def test_both_passages_around_unshared_words_are_found(spark):
    one, two = _words("one", 100, 10**9), _words("two", 100, 10**9)
    assert _shared(spark, one + _words(5, 30, 10**9) + two, one + _words(6, 30, 10**9) + two) == {(0, 100, 1), (130, 230, 1)}


def test_passage_ends_before_unshared_words_and_chance_matches(spark):
    passage, chance = _words("p", 50, 10**9), ["of", "the", "same"]
    texts = [_words(i, 20, 10**9) + passage + _words(i + 2, 15, 10**9) + chance + _words(i + 4, 30, 10**9) for i in (10, 11)]
    assert _shared(spark, *texts) == {(20, 70, 1)}


def test_repeated_line_is_a_passage_and_repeated_word_is_none(spark):
    line = _words("line", 12, 10**9)
    assert _shared(spark, _words(20, 20, 10**9) + line * 5 + _words(21, 20, 10**9), _words(22, 30, 10**9) + line * 5 + _words(23, 30, 10**9)) == {(30, 90, 1)}
    assert _shared(spark, ["so"] * 80 + _words(24, 20, 10**9), _words(25, 20, 10**9) + ["so"] * 80) == set()


def test_passage_with_one_word_in_five_changed_is_found(spark):
    passage = _words("edited", 60, 10**9)
    edited = [f"changed{i}" if i % 5 == 4 else word for i, word in enumerate(passage)]
    assert _shared(spark, _words(30, 40, 10**9) + passage + _words(31, 40, 10**9), _words(32, 40, 10**9) + edited + _words(33, 40, 10**9)) == {(40, 99, 1)}


def test_passage_of_phrases_seen_before_is_found(spark):
    passage = _words("phrases", 52, 10**9)
    # each six words of the passage stand in an earlier document of their own, among changing words
    earlier = [[w for k in range(40) for w in _words(f"{i} {k}", 9, 10**9) + passage[i : i + 6]] for i in range(47)]
    found = _shared(spark, *earlier, _words(40, 20, 10**9) + passage + _words(41, 20, 10**9), _words(42, 20, 10**9) + passage + _words(43, 20, 10**9))
    assert found == {(20, 72, 48)}


def test_raking_meets_every_margin():
    tokens = np.array([50.0, 30.0, 15.0, 5.0])
    members = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    fitted = mixing.rake(tokens, members, [np.array([0.5, 0.5]), np.array([0.6, 0.4])])
    assert np.allclose(np.bincount(members[0], fitted), 50) and np.allclose(np.bincount(members[1], fitted), [60, 40])
    p = mixing.probabilities(tokens, fitted / tokens, 0.5)
    assert p.max() <= 1 and np.isclose((p * tokens).sum(), 50)


def test_mixture_of_odd_rows(spark, ranks):
    drawn = mixing.draw_mixture(_documents(spark, ODD_TEXTS), ranks)
    assert drawn.count() == len(ODD_TEXTS) and drawn.where("probability is null").count() == 0


def test_mixture_counts_tokens_of_texts_without_spaces(spark, ranks):
    texts = [(1, "漢字仮名交じり文" * 200), (2, "plain words " * 20), (3, None)]
    drawn = {r["doc_id"]: r["n_tokens"] for r in mixing.draw_mixture(_documents(spark, texts), ranks).collect()}
    assert drawn == {i: len(bpe.codec_of(ranks).encode(t or "")) for i, t in texts} and drawn[1] > 200


def test_words_ending_in_signs_or_drawn_out_far_are_restored():
    characters = toxicity.CharacterModel(np.full((27,) * 4, -3.0))
    # insults made up for the test
    assert toxicity.restored_words(b"you a55, what an idi" + b"o" * 40 + b"t", characters).split() == [b"ass", b"idiot"]


def test_language_model_learns_from_copies_once(spark, monkeypatch):
    learnt, fit = [], ftrl.fit
    monkeypatch.setattr(ftrl, "fit", lambda examples, *a, **b: learnt.extend(examples) or fit(examples, *a, **b))
    rows = [("the same text again", "en")] * 300 + [(f"text number {i}", "en") for i in range(10)] + [(f"ein Satz {i}", "de") for i in range(10)]
    language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert len(learnt) == 17  # four fifths of 21 different texts


def test_regression_separates_classes():
    examples = [(np.array([i % 2, 2 + i % 3]), np.ones(2)) for i in range(200)]
    labels = np.arange(200) % 2
    weights = ftrl.fit(examples, labels, 5, 2)
    assert all((x @ weights[f]).argmax() == y for (f, x), y in zip(examples, labels, strict=True))


def test_best_chain_decides_where_a_passage_is_placed():
    # the longest run of seeds in line comes first
    best = passages.chains(np.array([0, 20, 50, 80]), np.array([300, 320, 350, 0]))[0]
    assert best == [(0, 300)]
    shared = np.arange(1, 61, dtype=np.uint32)
    twice = np.concatenate([shared, np.arange(100, 150, dtype=np.uint32), shared])
    for order, place in (([(0, 110), (0, 0)], 110), ([(0, 0), (0, 110)], 0)):
        assert passages.passages_at(shared, twice, order) == [(0, 60, place, 60)]


def test_words_of_passages_are_cut_whatever_the_columns_are_called(spark):
    passage = " ".join(_words("p", 60, 10**9))
    docs = _documents(spark, [(1, passage), (2, "rest " + passage)]).withColumn("_spans", F.lit(7)).withColumn("spans", F.lit("x"))
    left = passages.remove_passages(docs, passages.shared_passages(docs))
    assert left.columns == docs.columns and [(r["doc_id"], r["text"].strip(), r["_spans"]) for r in left.orderBy("doc_id").collect()] == [(1, passage, 7), (2, "rest", 7)]
    assert passages.shared_passages(docs.limit(0)).collect() == []
