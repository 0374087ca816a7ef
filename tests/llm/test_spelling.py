import random
import re
from collections import Counter

import pytest

from formcast.llm.spelling import spelling_groups


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(texts):
    counts = Counter(word.encode().lower().decode() for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    most = {a: min(others, key=lambda b: (-words[b], b)) for a, others in near.items() if others}
    form = {a: b for a, b in most.items() if words[b] >= 2 * words[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}


def test_equals_comparing_all_words(spark):
    draw = random.Random(2)
    texts = []
    # Made-up slips: each word loses, gains or changes letters at random.
    for word in ["banana", "Straßen", "élèves", "letter", "aaaaaa", "committee"]:
        for _ in range(120):
            slip = word
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                at = draw.randrange(len(slip))
                slip = slip[:at] + draw.choice(["", "a", "e", "é"]) + slip[at + draw.choice([0, 1]) :]
            texts.append(" ".join([slip] * draw.choice([1, 3, 9])))
    texts += [None, "", "…’ 123", "x" * 50_000]
    documents = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    found = spelling_groups(spark, documents).select("word", "form", "root", "n", "n_near", "form_n")
    expected = brute_force(texts)
    assert len(expected) > 100 and any(row[1] and row[1] != row[2] for row in expected)
    assert {tuple(row) for row in found.collect()} == expected


def test_empty_table_and_bad_ratio(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling_groups(spark, empty).count() == 0
    with pytest.raises(ValueError, match="times"):
        spelling_groups(spark, empty, times=1)
