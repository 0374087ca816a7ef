"""Find personal data: fixed patterns for what has a strict form, and a trained classifier for the rest.

Strict patterns find e-mail and IP addresses, payment cards and international phone numbers. Looser patterns
find what may be personal: long numbers and assigned secrets. Several simple labelers (form, a gazetteer of
prefixes, words in front, length) vote on every span, strict or loose. How far to trust each labeler is
estimated by expectation-maximisation from how they agree, without labelled data, and a logistic classifier
is trained on the result. Only the counts of each combination of votes leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.sources.store import stored

KINDS = ["email", "ip", "card", "phone", "number", "secret"]
STRICT = KINDS[:4]
# Possessive repeats and looks behind keep the time linear in long runs of digits or letters; matches are the same.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9])[0-9](?:[\x20().-]?[0-9]){8,}+",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key)\x20?[=:]\x20?[\"']?[A-Za-z0-9_/+-]{8,}+",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
"""A text without this has no match, so the pattern is not tried."""
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
PREFIXES = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|255)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "number": r"^(?:0[1-9]|1[2-9]|[2-9])",
    "secret": r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]",
}
"""What personal data of each kind often begins or ends with: domains, issuers, calling codes."""
PERSONAL_WORDS = r"(?i)(?:mail|contact|phone|tel|call|mobile|fax|card|account|iban|address|login|user|token|secret|password|key)"
OTHER_WORDS = r"(?i)(?:version|isbn|issn|order|item|page|figure|population|total|sum|id)[\s:#.]*$"
LENGTHS = {"email": (6, 60), "ip": (7, 15), "card": (16, 19), "phone": (11, 18), "number": (10, 19), "secret": (16, 80)}
CONTEXT = 30
PIECE = 1000


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 if over 9.

    No card has over 19 digits.
    """
    backwards = F.reverse(digits)
    doubled = F.translate(backwards, "0123456789", "0246813579")
    pairs = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.when(i % 2 == 1, F.substr(backwards, i, F.lit(1))).otherwise(F.substr(doubled, i, F.lit(1))).cast("int"),
    )
    return F.when(F.length(digits) > 19, False).otherwise(F.aggregate(pairs, F.lit(0), lambda a, b: a + b) % 10 == 0)


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern passes the kind's checks."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array: each step adds what lies 1, 2, 4 and so on places back, so long arrays take few steps."""
    steps = F.expr("transform(sequence(0, 30), i -> shiftleft(1, i))")

    def step(totals: Column, back: Column) -> Column:
        added = F.transform(totals, lambda x, i: F.when(i >= back, add(x, F.get(totals, i - back))).otherwise(x))
        return F.when(back < F.size(totals), added).otherwise(totals)

    return F.aggregate(steps, numbers, step)


def find_matches(text: Column, kind: str) -> Column:
    """The pattern's matches from left to right: array of (start, end, value), code points, end exclusive."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    parts = F.struct(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0).alias("values"), F.split(text, PATTERNS[kind], -1).alias("gaps"))

    def spans(x: Column) -> Column:
        sizes = F.transform(x["values"], lambda value, i: F.length(value) + F.length(F.get(x["gaps"], i)))
        return _bound(running(sizes, lambda a, b: a + b), lambda ends: F.transform(
            x["values"], lambda value, i: F.struct((F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"))
        ))

    found = _bound(parts, spans)
    maybe = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike(PATTERNS[kind])
    return F.when(maybe, found).otherwise(none)


def _votes(kind: str, pieces: Column, span: Column) -> Column:
    """The labelers' votes as one number: digits to base 3 (0 against, 1 for, 2 abstains)."""
    value = span["value"]
    # Two pieces of the text hold what stands in front, so that it isn't searched from its beginning for every span.
    begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
    piece = F.floor(begin / PIECE).cast("int")
    near = F.concat(F.get(pieces, piece), F.coalesce(F.get(pieces, piece + 1), F.lit("")))
    before = F.substr(near, begin % PIECE + 1, F.least(span["start"], F.lit(CONTEXT)))
    form = F.lit(2) if kind == "secret" else (_luhn(_digits(value)) if kind == "number" else _holds(kind, value)).cast("int")
    prefix = value.rlike(PREFIXES[kind]).cast("int")
    words = F.when(before.rlike(PERSONAL_WORDS), 1).when(before.rlike(OTHER_WORDS), 0).otherwise(2)
    if kind == "secret":
        words = F.lit(1)
    length = F.length(value).between(*LENGTHS[kind]).cast("int")
    return form + 3 * prefix + 9 * words + 27 * length


def _checked_spans(kind: str) -> Column:
    """The matches in the column of that kind which pass its checks, with the labelers' votes."""
    passed = F.filter(kind, lambda s: _holds(kind, s["value"]))
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(passed, lambda s: F.struct(s["start"].alias("start"), rank, s["end"].alias("end"), _votes(kind, F.col("pieces"), s).alias("votes")))


LABELERS = 4


def _vote(code: int, labeler: int) -> int:
    return code // 3**labeler % 3


def estimate(counts: dict[tuple[str, int], int], rounds: int = 50) -> dict[tuple[str, int], float]:
    """Probability that spans are personal, for each (kind, votes), by expectation-maximisation.

    Each labeler has one chance of each vote on personal spans and one on others, in all kinds alike; each
    kind has its own share of personal spans. Starts from the majority of votes. ``counts`` has at most
    6 * 3**4 entries, however many spans there are.
    """
    belief = {}
    for key in counts:
        votes = [v for v in (_vote(key[1], j) for j in range(LABELERS)) if v < 2]
        belief[key] = (1 + sum(votes)) / (2 + len(votes))
    for _ in range(rounds):
        chance = [[[1.0, 1.0, 1.0] for _ in range(2)] for _ in range(LABELERS)]
        share = {kind: [1.0, 1.0] for kind in KINDS}
        for key, n in counts.items():
            for truth, weight in ((1, belief[key] * n), (0, (1 - belief[key]) * n)):
                share[key[0]][truth] += weight
                for j in range(LABELERS):
                    chance[j][truth][_vote(key[1], j)] += weight
        for key in counts:
            odds = math.log(share[key[0]][1] / share[key[0]][0])
            for j in range(LABELERS):
                v = _vote(key[1], j)
                odds += math.log(chance[j][1][v] / sum(chance[j][1])) - math.log(chance[j][0][v] / sum(chance[j][0]))
            belief[key] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _features(key: tuple[str, int]) -> list[int]:
    """Which of the classifier's weights a span uses: its kind, and each labeler's vote within that kind."""
    kind = KINDS.index(key[0])
    return [kind] + [len(KINDS) + (kind * LABELERS + j) * 3 + _vote(key[1], j) for j in range(LABELERS)]


def train(counts: dict[tuple[str, int], int], belief: dict[tuple[str, int], float], steps: int = 300) -> dict[tuple[str, int], float]:
    """Logistic classifier of spans fitted to the estimated probabilities; returns its score per (kind, votes)."""
    weights = [0.0] * (len(KINDS) * (1 + 3 * LABELERS))
    total = sum(counts.values()) or 1
    score = dict.fromkeys(counts, 0.5)
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for key, n in counts.items():
            for f in _features(key):
                slope[f] += (score[key] - belief[key]) * n / total
        weights = [w - 4 * s for w, s in zip(weights, slope, strict=True)]
        score = {key: 1 / (1 + math.exp(-sum(weights[f] for f in _features(key)))) for key in counts}
    return score


def find_personal_data(spark: SparkSession, documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per row of ``documents``: doc_id and spans, an array of (start, kind, end, strict, score) in text order.

    Strict spans are always there. Loose ones are added if the classifier gives ``threshold`` or more and no
    strict span overlaps them. Null and empty texts have no spans. Spans of different kinds may overlap;
    equal rows get equal results. Columns other than doc_id and text are ignored.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pieces = F.when(F.length("text") > PIECE, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), 0)).otherwise(F.array("text"))
    rows = rows.select("doc_id", pieces.alias("pieces"), *(find_matches(F.col("text"), kind).alias(kind) for kind in KINDS))
    spans = [_checked_spans(kind) for kind in KINDS]
    found = stored(spark, rows.select("doc_id", F.concat(*spans[:4]).alias("strict"), F.concat(*spans[4:]).alias("loose")), "personal_spans")
    every = found.select(F.explode(F.concat("strict", "loose")).alias("span")).groupBy("span.rank", "span.votes").count()
    counts = {(KINDS[r["rank"]], r["votes"]): r["count"] for r in every.collect()}
    scores = train(counts, estimate(counts))
    table = [F.lit(x) for key, score in sorted(scores.items()) for x in (KINDS.index(key[0]) * 100 + key[1], round(score, 4))]
    score_of = F.create_map(*table) if table else F.expr("cast(map() as map<int,double>)")

    def scored(span: Column, strict: bool) -> Column:
        kind = F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)
        score = F.element_at(score_of, span["rank"] * 100 + span["votes"])
        return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), kind.alias("kind"), F.lit(strict).alias("strict"), score.alias("score"))

    # Of the strict spans that start before a loose one ends, the farthest end decides whether they overlap.
    reach = running(F.transform("strict", lambda s: s["end"]), F.greatest)
    halving = F.expr("transform(sequence(0, 30), i -> shiftleft(1, 30 - i))")

    def overlaps(x: Column) -> Column:
        starts_before = F.aggregate(
            halving, F.lit(0), lambda at, step: F.when(F.get("strict", at + step - 1)["start"] < x["end"], at + step).otherwise(at)
        )
        return F.coalesce(F.get("reach", starts_before - 1) > x["start"], F.lit(False))

    found = found.withColumn("strict", F.array_sort("strict")).withColumn("reach", reach)
    free = F.filter("loose", lambda x: ~overlaps(x))
    added = F.filter(F.transform(free, lambda s: scored(s, False)), lambda s: s["score"] >= threshold)
    return found.select("doc_id", F.array_sort(F.concat(F.transform("strict", lambda s: scored(s, True)), added)).alias("spans"))
