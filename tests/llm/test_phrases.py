import random
import re
from collections import Counter

from formcast.llm.phrases import collocations


def brute_force(rows, longest, least, absorbed, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            n[lang or "und"] += len(words)
            f.update((lang or "und", words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    found = {}
    for (lang, words), a in f.items():
        longer = [b for (other, w), b in f.items() if other == lang and b >= least and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if len(words) > 1 and a >= least and not any(100 * b >= absorbed * a for b in longer):
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (left * right), k) for k, (left, right) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


def test_equals_counting_everything(spark):
    draw = random.Random(4)
    words = ["in", "front", "of", "new", "York", "ÄRGER", "the", "en", "house"]
    rows = [("".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(60)), draw.choice(["en", "de", None])) for _ in range(40)]
    rows += [("new york city new york city", "en")] * 30 + [(None, "en"), ("", None), (". ,", "de"), ("word " * 3000, "de")]
    documents = spark.createDataFrame([(*row, "clash") for row in rows], "text string, lang string, phrase string").repartition(5)
    for longest in (2, 3, 4):
        found = collocations(spark, documents, longest=longest, least=5, top=40)
        assert {tuple(row) for row in found.collect()} == brute_force(rows, longest, 5, 50, 40)


def test_an_empty_table_gives_no_phrases(spark):
    assert collocations(spark, spark.createDataFrame([], "text string, lang string")).count() == 0
