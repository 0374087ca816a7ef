"""Group the spelling variants of words: slips, and forms that differ in one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Near words are found by
asymmetric chunks. One word gives disjoint chunks, of which a single edit leaves all but one whole; the other gives
its grams at every place where such chunks can stand, which is at most one letter further on or back. Halves alone
are shared by thousands of words, so the half that was hit is cut in two once more, and both words are joined on the
three quarters that the edit leaves whole. Every pair found is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.words import find_words, small_batches
from formcast.sources.store import stored

CHUNKS = 4
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to A-Z, a-z or U+00C0 to U+00FF, whose UTF-8 is the byte C3 and one more."""
    lead = data == 0xC3
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs (word, n): runs of letters, with A-Z as a-z. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = find_words(batch.column("text"), lower=True, in_word=_letters)
            _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            data = words.data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
            texts = pa.array([data[start:end] for start, end in spans], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([texts, pa.array(counts, pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _whole_parts(length: Column, word: Column) -> Column:
    """What an edit of one chunk leaves of a word of ``length`` letters, for each chunk: its number, and what stands before and after.

    ``word`` is that word, or one with a letter more or less; then what stands after is taken from its end.
    """
    half = F.floor(length / 2)
    bounds = [F.lit(0), F.floor(length / 4), half, half + F.floor((length - half + 1) / 2), length]

    def part(chunk: int) -> Column:
        after = length - bounds[chunk + 1]
        return F.struct(
            length.cast("int").alias("length"),
            F.lit(chunk).alias("chunk"),
            F.left(word, bounds[chunk].cast("int")).alias("before"),
            F.right(word, after.cast("int")).alias("after"),
        )

    return F.array(*[part(chunk) for chunk in range(CHUNKS)])


def near_words(words: DataFrame) -> DataFrame:
    """Ordered pairs of near words, each once: the columns of ``words`` (word and n), and those of the other as near and near_n."""
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_whole_parts(length, F.col("word"))).alias("part"))
    grams = words.select(
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
        F.explode(F.concat(*[_whole_parts(length + shift, F.col("word")) for shift in (-1, 0, 1)])).alias("part"),
    )
    keyed = [side.withColumn("part", F.xxhash64("part")) for side in (chunks, grams)]
    found = keyed[0].join(keyed[1], "part").filter(F.levenshtein("word", "near", 1) == 1)
    return found.drop("part").dropDuplicates(["word", "near"])


def _followed(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to (word, root); ``forms`` has word and form, for words that have one.

    A step of the loop doubles how far each word has been followed. A form is far more frequent than its word, so
    no chain is longer than the number of times that a count can be doubled.
    """
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(spark, roots.join(further, "root", "left"), "word_roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further is not null").isEmpty():
            return roots


def spelling_groups(spark: SparkSession, documents: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Each word of at least ``shortest`` letters and ``least`` occurrences with the form it is a variant of.

    Reads only text. Returns word, form, root, n (occurrences), n_near (how many words are near) and form_n. The form
    is the most frequent near word (of equally frequent ones the first in code point order) if it occurs at least
    ``times`` times as often, else null; ``times`` must be over 1. The root is the last word reached from form to
    form, or the word itself. Null and empty texts have no words; repeated rows count as often as they occur; an
    empty table gives none.
    """
    if times <= 1:
        raise ValueError("times must be over 1")
    counts = word_counts(documents).filter((F.length("word") >= shortest) & (F.col("n") >= least))
    words = stored(spark, counts, "frequent_words")
    most = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    is_form = -F.col("most.minus") >= times * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("most.near")).alias("form"),
        F.when(is_form, -F.col("most.minus")).alias("form_n"),
    )
    joined = stored(spark, joined, "word_forms")
    roots = _followed(spark, joined.filter("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
