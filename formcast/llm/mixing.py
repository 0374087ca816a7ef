"""Mix the sources of a corpus to target weights, without sorting any documents.

Every document gets a fixed pseudo-random place between 0 and 1 by hashing. A source's words are summed in
4,096 ranges of places; the budget ends inside one of them, and only that range is summed again in 4,096
finer ones. The result is one threshold per source: documents placed below it are in the mix. A larger
budget gives a higher threshold, so a smaller mix is always part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.operators.joins import join_per_fold
from formcast.sources.store import stored

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of places in each of the two sums, as a power of two.
BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words to take from each source, one row per source (columns source and source_size come in).

    Sources in code point order, null last, have ``weights`` in turn and share the words of all sources.
    No target exceeds ``max_repeats`` times the source's size; what is over goes to the others by weight.
    That is min(limit, weight * level) for one common level, found from running sums over the sources in the
    order in which they reach their limits. The windows without a key hold one row per source only.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighted = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(max_repeats))
    everyone = Window.partitionBy()
    filled = Window.orderBy((F.col("limit") / F.col("weight")).desc(), F.col("source").desc_nulls_first())
    free = filled.rowsBetween(Window.unboundedPreceding, 0)
    capped = filled.rowsBetween(1, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(capped), F.lit(0.0))) / F.sum("weight").over(free)
    # The level is the lowest one found while the sources left free stay under their limits.
    levels = weighted.withColumn("_level", level)
    levels = levels.withColumn("_fits", F.col("_level") * F.col("weight") <= F.col("limit"))
    common = F.max(F.when(F.col("_fits"), F.col("_level"))).over(everyone)
    return levels.withColumn("target", F.least(F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _last_fitting(sums: DataFrame, step: str, out: str) -> DataFrame:
    """Per source, the first range at which the running sum passes what is still to take, and the sum before it."""
    order = Window.partitionBy("source_key").orderBy(step)
    running = sums.withColumn("_upto", F.sum("words").over(order))
    over = F.col("_upto") > F.col("wanted")
    return (
        running.filter(over)
        .groupBy("source_key")
        .agg(F.min_by(F.struct(F.col(step).alias("range"), (F.col("_upto") - F.col("words")).alias("before"), "words"), step).alias(out))
    )


def mix_sources(
    spark: SparkSession,
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
) -> DataFrame:
    """How often each document enters the mix, one row per document.

    Reads doc_id, text and source; other columns are ignored. Returns doc_id, size (words), source,
    source_size, target, copies and taken (size times copies). All documents of a source are taken as often
    as its target allows whole, and those under the threshold once more, so taken words miss the target by
    less than the documents that share one of 2**24 places. Null texts have no words; null sources are one
    source; rows alike in doc_id and text share a place, so they are taken alike. An empty table gives none.
    """
    place = F.xxhash64("doc_id", "text")
    sized = documents.select(
        "doc_id",
        "source",
        F.xxhash64("source", F.col("source").isNull()).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(place, 64 - BITS).alias("coarse"),
        (F.shiftrightunsigned(place, 64 - 2 * BITS) % (1 << BITS)).alias("fine"),
    )
    sized = stored(spark, sized, "sized_documents")
    per_source = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source.select("source", "source_size"), weights, max_repeats)
    whole = F.least(F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)) + 1e-9), F.lit(max_repeats)).cast("int")
    plan = stored(
        spark,
        targets.withColumn("source_key", F.xxhash64("source", F.col("source").isNull()))
        .withColumn("whole", whole)
        .withColumn("wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .drop("source"),
        "source_targets",
    )
    count = plan.count()
    coarse = join_per_fold(sized.groupBy("source_key", "coarse").agg(F.sum("size").alias("words")), plan.select("source_key", "wanted"), ["source_key"], count=count)
    plan = plan.join(_last_fitting(coarse, "coarse", "first"), "source_key", "left")
    inside = join_per_fold(
        sized.select("source_key", "coarse", "fine", "size"),
        plan.select("source_key", F.col("first.range").alias("coarse"), (F.col("wanted") - F.col("first.before")).alias("wanted")),
        ["source_key", "coarse"],
        count=count,
    )
    fine = inside.groupBy("source_key", "fine", "wanted").agg(F.sum("size").alias("words"))
    plan = plan.join(_last_fitting(fine, "fine", "second"), "source_key", "left")
    # The range in which the budget ends is taken when that comes nearer to the target.
    left = F.col("wanted") - F.col("first.before") - F.col("second.before")
    last = F.col("second.range") + (2 * left > F.col("second.words")).cast("int")
    plan = stored(spark, plan.select("source_key", "source_size", "target", "whole", F.col("first.range").alias("at_coarse"), last.alias("at_fine")), "source_thresholds")
    below = (F.col("coarse") < F.col("at_coarse")) | ((F.col("coarse") == F.col("at_coarse")) & (F.col("fine") < F.col("at_fine")))
    # Without a threshold what is wanted covers the source, or nothing is.
    copies = F.when(F.col("whole") >= max_repeats, max_repeats).otherwise(F.col("whole") + F.coalesce(below, F.lit(False)).cast("int"))
    mixed = join_per_fold(sized, plan, ["source_key"], count=count).withColumn("copies", copies)
    return mixed.select("doc_id", "size", "source", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
