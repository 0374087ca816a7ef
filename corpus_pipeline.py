"""From raw documents to a training mix: five stages, each written as Parquet before the next one reads it.

Every stage is a function of (spark, docs, tables_dir), where ``docs`` has the columns of the documents table
and ``tables_dir`` holds the tables that stages look things up in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.contamination import find_test_items
from formcast.llm.lines import dedup_lines
from formcast.llm.mixing import mix_sources
from formcast.llm.quality import fit_quality, score_quality
from formcast.llm.queries import KEEP_FROM, labelled_documents, read
from formcast.llm.similar import similar_documents
from formcast.sources.store import stored


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality network doesn't reject."""
    network = fit_quality(labelled_documents(docs, read(spark, tables_dir, "labels")))
    return score_quality(docs, network).filter(F.col("score") >= KEEP_FROM).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that stand earlier in the corpus; documents made of nothing else go."""
    cleaned = dedup_lines(spark, docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones, and one of rows that repeat both id and text.

    Rows with one id and different texts stay or go together. Rows without an id are told apart by their texts.
    """
    no_id = F.col("doc_id").isNull()
    key = F.struct(no_id.alias("no_id"), "doc_id", F.when(no_id, F.sha2("text", 256)).alias("digest"))
    docs = docs.dropDuplicates(["doc_id", "text"])
    groups = similar_documents(spark, docs.select(key.alias("doc_id"), "text")).filter(F.col("doc_id") != F.col("component_id"))
    gone = groups.select("doc_id.*").distinct().select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.when(no_id, F.sha2("text", 256)).eqNullSafe(F.col("_digest"))
    return docs.join(gone, same, "left_anti")


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; those without an id are told apart by their texts."""
    key = F.coalesce(F.concat(F.lit("id "), F.col("doc_id").cast("string")), F.concat(F.lit("text "), F.sha2("text", 256)))
    found = find_test_items(docs.select(key.alias("doc_id"), "text"), read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found.withColumnRenamed("doc_id", "_found"), key == F.col("_found"), "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix, each as often as it is taken, numbered by the column copy."""
    plan = mix_sources(spark, docs).filter("copies > 0").select(F.col("doc_id").alias("_id"), "copies").dropDuplicates(["_id"])
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
