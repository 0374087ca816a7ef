"""Operators that learn: accuracy on texts they have not seen. All texts are made up for the tests."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from formcast.llm.language import tell_languages
from formcast.llm.modelling import PAIRS, score_by_difference
from formcast.llm.quality import fit_quality, score_quality, score_text

LETTERS = {"en": "thewasndiofr", "xx": "uxqjzvkyoeai", "ru": "приветкакдл"}


def prose(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_quality_network_tells_unseen_texts_apart(spark):
    rng = random.Random(1)
    good = [prose(rng, LETTERS["en"], rng.randint(3, 300)) for _ in range(160)]
    poor = [prose(rng, LETTERS["en"], 40) + " " + " ".join(w + "###" for w in prose(rng, LETTERS["en"], 60).split()) for _ in range(160)]
    rows = [(i, t, q) for i, (t, q) in enumerate([(t, 1) for t in good] + [(t, 0) for t in poor])]
    labelled = spark.createDataFrame([r for r in rows if r[0] % 4] + [(900, "no label", None), (901, None, 1)], "doc_id long, text string, quality int")
    network = fit_quality(labelled)
    unseen = spark.createDataFrame([(*r, 0.0) for r in rows if not r[0] % 4] + [(900, None, None, 1.0), (901, "", None, 1.0)], "doc_id long, text string, quality int, score double")
    scored = score_quality(unseen, network).collect()
    right = [(r["score"] >= 0.3) == r["quality"] for r in scored if r["quality"] is not None]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)
    nothing = fit_quality(labelled.limit(0))
    assert score_text(nothing, "anything") == 0.5


def test_long_texts_score_alike_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    labelled = spark.createDataFrame([(i, prose(rng, LETTERS["en"], 50) + "!!" * (i % 2), i % 2) for i in range(40)], "doc_id long, text string, quality int")
    network = fit_quality(labelled)
    text = prose(rng, LETTERS["en"], 5000) + "!!"
    whole = score_text(network, text)
    monkeypatch.setattr("formcast.llm.quality.BLOCK", 640)
    assert abs(score_text(network, text) - whole) < 1e-5


def test_languages_of_mixed_texts(spark):
    rng = random.Random(3)
    known = spark.createDataFrame([(i, prose(rng, LETTERS[lang], 80), lang) for i, lang in enumerate(["en", "xx", "ru"] * 30)] + [(99, "unknown", None)], "doc_id long, text string, lang string")
    one, two = prose(rng, LETTERS["en"], 50), prose(rng, LETTERS["xx"], 20)
    texts = [one, f"{one} {two}", prose(rng, LETTERS["ru"], 30), None, "", "12 34 --", two, f"{two}\U0001f600 {one}"]
    documents = spark.createDataFrame([(i, t, "?", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, spans int")
    rows = {r["doc_id"]: r for r in tell_languages(documents, known).collect()}
    assert [rows[i]["lang_pred"] for i in range(8)] == ["en", "en", "ru", "und", "und", "und", "xx", "en"]
    assert [s["lang"] for s in rows[1]["spans"]] == ["en", "xx"]
    assert abs(rows[1]["spans"][1]["start"] - len(one) - 1) <= 16
    assert rows[7]["spans"][-1]["end"] == len(texts[7])
    assert rows[3]["spans"] == [] and rows[3]["score"] == 0
    assert {r["lang_pred"] for r in tell_languages(documents, known.limit(0)).collect()} == {"und"}


def test_target_like_texts_score_higher(spark):
    rng = random.Random(4)
    common = [prose(rng, LETTERS["en"], 1) for _ in range(200)]
    special = [prose(rng, LETTERS["en"], 1) for _ in range(200)]
    texts = [" ".join(rng.choices(special if i % 3 == 0 else common, k=60)) for i in range(300)]
    rows = [(i, t, True if i % 3 == 0 and i % 2 else None) for i, t in enumerate(texts)] + [(300, None, None), (301, "", True), (302, "word", True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r["doc_id"]: r for r in score_by_difference(spark, documents, documents.filter("target")).collect()}
    unseen = {i: found[i]["score"] for i in range(300) if i % 3 or not i % 2}
    assert min(s for i, s in unseen.items() if i % 3 == 0) > max(s for i, s in unseen.items() if i % 3)
    assert found[300]["n_tokens"] == 0 and found[300]["score"] is None and found[302]["n_tokens"] == 1
    empty = spark.createDataFrame([], "doc_id long, text string, target boolean")
    assert score_by_difference(spark, empty, empty).count() == 0


def test_losses_follow_from_plain_counts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(60)]
    target = {i for i in range(60) if i % 4 == 0}
    counts = {True: Counter(), False: Counter()}
    for i, text in enumerate(texts):
        words = text.split()
        counts[i in target].update([*words, *pairwise(words)])
    every = counts[True] + counts[False]
    known = {gram for gram, n in every.items() if n > 1}

    def loss(words, model, own):
        size = sum(model[g] for g in known) / 2
        total = 0.0
        for i, word in enumerate(words):
            alone = (max(model[word] * (word in known) - own, 0) + 1) / (size + len(known) + 1)
            before = max(model[words[i - 1]] * (words[i - 1] in known) - own, 0) if i else 0
            pair = (words[i - 1], word)
            after = min(max(model[pair] * (pair in known) - own, 0), before) if i else 0
            total -= math.log(PAIRS * after / before + (1 - PAIRS) * alone if before else alone)
        return total / len(words)

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in score_by_difference(spark, documents, documents.filter("doc_id % 4 = 0")).collect():
        words = texts[row["doc_id"]].split()
        assert row["background_loss"] == pytest.approx(loss(words, every, 1), abs=1e-4)
        assert row["target_loss"] == pytest.approx(loss(words, counts[True], row["doc_id"] in target), abs=1e-4)


def test_rare_ngrams_of_large_corpora_are_known(spark):
    # 1,100,000 words, each twice and between the same neighbours.
    words = "transform(sequence(id % 1000 * 1100, id % 1000 * 1100 + 1099), x -> string(x))"
    documents = spark.range(2000).selectExpr("id as doc_id", f"array_join({words}, ' ') as text")
    rows = score_by_difference(spark, documents, documents.filter("doc_id < 10")).collect()
    assert len(rows) == 2000
    assert all(r["background_loss"] < 1 for r in rows)
