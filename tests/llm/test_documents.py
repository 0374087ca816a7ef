"""Operators on whole documents, against brute-force versions on small rows. All texts are made up for the tests."""

import hashlib
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from formcast.llm.contamination import edit_distance, find_test_items
from formcast.llm import license_texts
from formcast.llm.license_texts import LICENSES
from formcast.llm.licenses import find_licenses, known_licenses
from formcast.llm.lines import dedup_lines
from formcast.llm.mixing import mix_sources
from formcast.llm.personal_data import STRICT, find_personal_data
from formcast.llm.rules import MEASURES, ablations, apply_policy, quality_ledger
from formcast.llm.similar import similar_documents
from formcast.llm.words import find_words, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score double, copies string"


def table(spark, texts, sources=None):
    """Documents with columns whose names operators use themselves."""
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, 0.5, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def odd_texts():
    rng = random.Random(5)
    base = prose(rng, 60)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (3, 30, 59)]
    far = " ".join(w if i % 4 else "other" for i, w in enumerate(words))
    return [
        base, base.upper(), *near, far, base, None, "", " \n\t ", "one two three", "One two  three", "one two four",
        prose(rng, 9000), "x" * 50_000, "a b " * 40, "ä ö \U0001f600 " * 7, "\n".join([prose(rng, 5)] * 3), prose(rng, 5),
    ]


def test_words_and_windows_match_a_regular_expression():
    texts = odd_texts()
    words = find_words(pa.array(texts))
    expected = [WORD.findall(t or "") for t in texts]
    assert words.counts.tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, words.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(words.hashes.tolist()))
    assert len(windows(words, 5)[0]) == sum(max(0, len(e) - 4) for e in expected)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_similar_documents_equal_all_pairs(spark):
    texts = odd_texts()
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(spark, table(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert similar_documents(spark, table(spark, [])).count() == 0


def test_lines_one_word_from_an_earlier_line_go(spark):
    rng = random.Random(2)
    line = prose(rng, 25)
    words = line.split()
    changed = " ".join([*words[:9], "new", *words[10:]])
    added = " ".join([*words[:20], "new", *words[20:]])
    left_out = " ".join(words[:4] + words[5:])
    two = " ".join(["new", *words[1:12], "new", *words[13:]])
    other = prose(rng, 25)
    texts = [f"{line}\n{other}", changed, f"start of this text\n{added}\nend of this text", left_out, two, f"{other}\n{other}", "short\nshort", None, ""]
    found = {r["doc_id"]: r for r in dedup_lines(spark, table(spark, texts)).collect()}
    assert found[0]["text"] == texts[0]
    assert found[1]["text"] == "" and found[3]["text"] == "" and found[5]["text"] == ""
    assert found[2]["text"] == "start of this text\nend of this text"
    # Two changes away from the first line, but only one from the line with one of them at most.
    assert found[4]["text"] == two
    assert found[6]["text"] == texts[6] and found[7]["text"] is None and found[8]["text"] == ""
    assert [found[i]["n_removed"] for i in range(9)] == [0, 1, 1, 1, 0, 2, 0, 0, 0]
    assert found[0]["copies"] == "x"
    assert dedup_lines(spark, table(spark, [])).count() == 0


def word_distance(a, b):
    a, b = a.split(), b.split()
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(8)
    texts = []
    for n, edits in [(48, 2), (60, 2), (60, 3), (97, 2), (99, 4), (130, 4), (200, 2), (200, 8), (200, 9), (420, 16), (420, 40), (3000, 64)]:
        line = prose(rng, n)
        changed = line.split()
        for at in sorted(rng.sample(range(n), edits), reverse=True):
            changed[at : at + 1] = rng.choice([["new"], ["new", changed[at]], []])
        texts += [line, " ".join(changed)]
    found = {r["doc_id"]: r["n_removed"] for r in dedup_lines(spark, table(spark, texts)).collect()}

    def bound(n):
        return 1 if n < 50 else min(64, 2 ** (n // 50).bit_length())

    for i in range(0, len(texts), 2):
        # The bound is that of the longer line.
        near = word_distance(texts[i], texts[i + 1]) <= max(bound(len(t.split())) for t in texts[i : i + 2])
        assert (found[i], found[i + 1]) == (0, int(near)), i
    assert sum(found.values()) >= 7


def test_short_lines_and_white_space_count_as_words_do(spark):
    short = "we sat by the old mill and ate our bread"
    texts = [
        f"{short}\none two three\na b c", short.replace("mill", "observatory"), short.replace("old ", ""), f"and {short}",
        " one  two\tthree \r\nnew words here\r\n \n\na b c\r", short.replace("ate our", "had no"),
    ]
    found = {r["doc_id"]: r for r in dedup_lines(spark, table(spark, texts)).collect()}
    # The third text has nine words, too few for a near match.
    assert [found[i]["n_removed"] for i in range(6)] == [0, 1, 0, 1, 2, 0]
    assert found[4]["text"] == "new words here\r\n \n"


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = rng.choices(["a", "b", "c", None, "Z"], weights=[60, 10, 10, 10, 1], k=3000)
    texts = [None if i % 97 == 0 else prose(rng, rng.randint(0, 20)) for i in range(3000)]
    rows = mix_sources(spark, table(spark, texts, sources)).collect()
    sizes = [len(WORD.findall(t or "")) for t in texts]
    totals = Counter()
    for source, size in zip(sources, sizes, strict=True):
        totals[source] += size
    # Weights by code point, null last; what is over three times a source goes to the others.
    weights = dict(zip(["Z", "a", "b", "c", None], [1, 2, 3, 1, 2], strict=True))
    targets, free = {}, set(weights)
    while True:
        level = (sum(totals.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * totals[s]}
        if not over:
            break
        targets |= {s: 3 * totals[s] for s in over}
        free -= over
    targets |= {s: level * weights[s] for s in free}
    taken = Counter()
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == totals[r["source"]] and r["taken"] == r["size"] * r["copies"] <= 3 * r["size"]
        assert r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 40 for s in targets)
    again = {r["doc_id"]: r["copies"] for r in mix_sources(spark, table(spark, texts, sources)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in rows}
    assert mix_sources(spark, table(spark, [])).count() == 0


def nearest_part(pattern, text):
    """Edit distance to the nearest part of a text, by the usual table."""
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for word in text:
        new = [0]
        for i, own in enumerate(pattern):
            new.append(min(row[i] + (own != word), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_edit_distance_equals_the_full_table():
    rng = np.random.default_rng(1)
    for _ in range(300):
        pattern, text = (rng.integers(0, 4, rng.integers(low, 90)).astype(np.uint64) for low in (1, 0))
        assert edit_distance(pattern, text)[0] == nearest_part(pattern.tolist(), text.tolist())


def test_test_items_are_found_with_a_share_of_changed_words(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (40, 25, 8)] + [None, ""]
    words = items[0].split()
    within = " ".join(w for i, w in enumerate(words) if i not in (2, 9, 17, 25, 31, 38))
    beyond = " ".join("new" if i % 4 == 0 else w for i, w in enumerate(words))
    texts = [f"{prose(rng, 30)} {items[0]} {prose(rng, 9)} {items[2]}", f"{prose(rng, 30)} {within.upper()} {prose(rng, 30)}", beyond, items[1], prose(rng, 500), None, "", items[1]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_test_items(table(spark, texts), benchmark).collect()}
    assert found == {(0, 0, 0), (0, 2, 0), (1, 0, 6), (3, 1, 0), (7, 1, 0)}
    assert find_test_items(table(spark, texts), benchmark.limit(0)).count() == 0


def test_licences_are_found_in_any_spelling(spark):
    full = next(t for name, t in known_licenses(spark).collect() if name == "MIT")
    texts = [
        f"Copyright (c) 2020 Someone\n{full.upper()}",
        "text\nLicenced under the Apache Licence - version 2.0\nmore",
        "licensed under the apache license, version 2.0.",
        "not a licence", None, "", "©",
    ]
    found = {tuple(r) for r in find_licenses(table(spark, texts), known_licenses(spark)).collect()}
    assert found == {(0, -1, "MIT"), (1, 1, "Apache-2.0"), (2, -1, "Apache-2.0")}


def test_wrapped_licences_are_found_under_any_copyright_line(spark):
    known = dict(reversed(LICENSES[:6:2]))
    # Made-up names.
    owners = ["Copyright (c) 2020 Jane Roe", "(c) 2020 Jane Roe", "© 2020 Jane Roe", "Copyright 2020 Jane Roe", "Copyright Jane Roe", "# © Jane Roe"]
    # At one of these widths, a line of the ISC terms begins with "copyright notice".
    wrapped = [(name, "\n\n".join(textwrap.fill(p, width) for p in known[name].split("\n\n"))) for name in ("ISC", "MIT") for width in range(60, 82)]
    assert any("\ncopyright notice" in text for name, text in wrapped if name == "ISC")
    texts = [(name, f"{owner}\n\n{text}") for name, text in wrapped for owner in owners]
    found = {(r["doc_id"], r["license"]) for r in find_licenses(table(spark, [t for _, t in texts]), known_licenses(spark)).filter("line = -1").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(texts)}


def test_common_licences_are_known(spark):
    folder = Path(license_texts.__file__).parent / "license_files"
    texts = {path.stem: path.read_text() for path in folder.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    bsd = {name: text for name, text in LICENSES if name.startswith("BSD")}
    lines = {"GPL-2.0": "GPL-2.0", "GPL-3.0": "GPL-3.0-or-later", "BSD-3-Clause": "BSD-3-Clause"}
    cases = [*texts.items(), *bsd.items(), *((name, f"# SPDX-License-Identifier: {spdx}") for name, spdx in lines.items())]
    found = {(r["doc_id"], r["license"]) for r in find_licenses(table(spark, [t for _, t in cases]), known_licenses(spark)).filter("line = -1").collect()}
    assert len(bsd) == 2 and found == {(i, name) for i, (name, _) in enumerate(cases)}


def brute_measures(text):
    words, seen, repeats = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_rule_measures_equal_brute_force(spark):
    texts = [*odd_texts(), "a\n\na\n \nb\na", "#*$%&|<>" * 3, "w1 w2 w3 w4 w5 w6 w1 w2 w3 w4 w5"]
    ledger = apply_policy(quality_ledger(table(spark, texts)), "base-1").cache()
    rows = {r["doc_id"]: r for r in ledger.collect()}
    assert {i: tuple(rows[i][m] for m in MEASURES[:5]) for i in rows} == {i: brute_measures(t) for i, t in enumerate(texts)}
    failing = {i: n < 10 or 100 * again > 20 * n for i, (n, _, _, _, again) in enumerate(map(brute_measures, texts))}
    assert {i: not r["kept"] for i, r in rows.items()} == failing
    report = {r["rule"]: (r["failing"], r["only_failing"]) for r in ablations(ledger, "base-1").collect()}
    short = [i for i, t in enumerate(texts) if brute_measures(t)[0] < 10]
    assert report["few_words"][0] == len(short) and sum(n for _, n in report.values()) <= sum(failing.values())


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 * (int(d) > 4)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """Strict spans by the plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m)),
        "phone": lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    found = [(m.start(), STRICT.index(k), k, m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "", re.ASCII) if checks[k](m[0])]
    return [f"{k}:{start}:{end}" for start, _, k, end in sorted(found)]


def test_strict_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers, some of them not valid.
    texts = [
        "mail me: a.b@c.example.org or x@y, \U0001f600 z@q.com_w@e.fr.", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.1", "4111 1111 1111 1111, 4111-1111-1111-1112 49927398716",
        "+1 (555) 555-0100 call +44 20 7946 0958. +12 3", "9" * 30_000, "a" * 30_000, "1" * 14 + " " + "0" * 16, None, "", "+4111111111111111", "token = 'abcd1234efgh5678'",
        "é 1.2.3.4 " * 50,
    ]
    rng = random.Random(9)
    texts += ["".join(rng.choices("01239.@+- (ab_\n", k=300)) for _ in range(150)]
    for r in find_personal_data(spark, table(spark, texts)).collect():
        strict = [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["strict"]]
        assert strict == plain_spans(texts[r["doc_id"]]), texts[r["doc_id"]]
    assert find_personal_data(spark, table(spark, [])).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_spans_far_into_long_texts_and_overlapping_ones(spark):
    # Made-up secrets: the first overlaps an address, the other ones lie far into long texts.
    fill = "é words " * 400
    texts = [f"{fill}token=abcd1234efgh5678 {fill}a.b@example.org", "password=username1234@example.org token=abcd1234efgh5678", "a.b@example.org, " * 5000]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark, table(spark, texts), threshold=0.0).collect()}
    assert [(s["kind"], s["start"]) for s in found[0]] == [("secret", len(fill)), ("email", 2 * len(fill) + 23)]
    assert [(s["kind"], s["start"]) for s in found[1]] == [("email", 9), ("secret", 34)]
    assert [s["start"] for s in found[2]] == list(range(0, 17 * 5000, 17))


def test_documents_that_share_a_template_are_not_compared(spark):
    rng = random.Random(4)
    template = prose(rng, 160)
    texts = [f"{template} {prose(rng, 40)}" for _ in range(60)]
    texts.append(f"{template} {' '.join(texts[0].split()[160:190])} {prose(rng, 10)}")
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(spark, table(spark, texts)).collect()}
    assert found == {i: 0 if i == 60 else i for i in range(61)}
