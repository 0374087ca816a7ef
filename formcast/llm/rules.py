"""Quality rules as a ledger: measure every text once, store which rules it fails as bits, decide later.

A policy is a set of rules. Applying another one, or asking what a rule alone removes, reads the stored bits
and no text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.llm.words import SPACE, find_words, small_batches, span_hashes, text_bytes, windows

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True


def _share(part: str, whole: str, most: float) -> Column:
    return F.col(part) > F.lit(most) * F.col(whole)


def rules() -> dict[str, Column]:
    """Every rule, true where a text fails it, in the order of the bits. Append new rules, don't reorder."""
    return {
        "few_words": F.col("n_words") < 10,
        "repeated_words": F.lit(100) * F.col("n_repeat_words") > F.lit(20) * F.col("n_words"),
        "symbols": _share("n_symbols", "n_words", 0.1),
        "capitals": _share("n_capitals", "n_letters", 0.4),
        "repeated_lines": _share("n_dup_lines", "n_lines", 0.5),
        "long_words": _share("word_chars", "n_words", 15.0),
        "short_words": F.col("word_chars") < F.lit(2.5) * F.col("n_words"),
    }


POLICIES = {
    "base-1": ["few_words", "repeated_words"],
    "web-1": ["few_words", "repeated_words", "symbols", "capitals", "repeated_lines", "long_words", "short_words"],
}
"""Rules by policy and version. A changed policy gets a new name, so that stored decisions stay explained."""


def policy_mask(policy: str) -> int:
    return sum(1 << list(rules()).index(rule) for rule in POLICIES[policy])


def _again(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its group has it elsewhere too, and whether its group had it before."""
    keys = hashes ^ (groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    more[order[1:]] |= same
    more[order[:-1]] |= same
    return more, before


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text."""
    data, offsets = text_bytes(texts)
    n = len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    words = find_words(texts)
    hashes, at = windows(words, WINDOW)
    more, _ = _again(words.text_of[at], hashes)
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, at[more], 1)
    np.add.at(cover, at[more] + WINDOW, -1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    # Lines end at each line feed and at the end of each text.
    feeds = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([feeds, offsets[1:]]))
    text_of = np.concatenate([np.searchsorted(offsets, feeds, side="right") - 1, np.arange(n)])
    text_of = np.sort(text_of)
    starts = np.empty_like(ends)
    starts[1:] = ends[:-1]
    starts[:1] = 0
    starts = np.where(np.concatenate([[False], text_of[1:] == text_of[:-1]]), starts + 1, offsets[text_of])
    filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
    full = filled[ends] > filled[starts]
    _, before = _again(text_of[full], span_hashes(data, starts[full], ends[full]))
    return {
        "n_words": words.counts,
        "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(text_of[full][before], minlength=n),
        "n_repeat_words": np.diff(repeated[words.first]),
        "n_lines": np.bincount(text_of[full], minlength=n),
        "n_capitals": per_text(_CAPITAL[data]),
        "n_letters": per_text(_LETTER[data]),
    }


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, the measures, and failed (bit i: rule i failed).

    A null text is measured like an empty one. Equal rows get equal results; other columns are ignored.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4 << 20):
            found = measure_texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], ["doc_id", *MEASURES])

    id_type = dict(documents.dtypes)["doc_id"]
    rows = documents.select("doc_id", "text").mapInArrow(measured, f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(rules().values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.withColumn("failed", failed.cast("long"))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """``ledger`` with kept: whether no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(policy)) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: how many texts fail it, and how many fail no other (they return without it)."""
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count(F.lit(1)).alias("texts"))
    names = list(rules())
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]))).alias("r")
    return (
        counts.select("failed", "texts", each)
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("texts")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("only_failing"),
        )
    )
