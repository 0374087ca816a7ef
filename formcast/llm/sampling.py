"""Choosing the rows that a classifier learns from, and those held out to judge it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fixed fifth by id, and all without one."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def drawn(rows: DataFrame, label: str, per_label: int, *by: str) -> DataFrame:
    """About ``per_label`` of ``rows`` for each label value, drawn by hash of the columns ``by``; null labels never.

    At most a thousand label values are expected.
    """
    rows = rows.filter(F.col(label).isNotNull())
    share = F.lit(0.0)
    for value, count in rows.groupBy(label).count().collect():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / count))).otherwise(share)
    place = F.pmod(F.xxhash64(*by), F.lit(1 << 20)) / float(1 << 20)
    return rows.filter(place < share)


def labelled_sample(rows: DataFrame, label: str, per_label: int, longest: int) -> DataFrame:
    """Text and label of about ``per_label`` rows of each label value.

    Texts over ``longest`` characters are left out, so that the sample has a size bound.
    """
    return drawn(rows.filter(F.length("text") <= longest), label, per_label, "doc_id", "text").select("text", label)
