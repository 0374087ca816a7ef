"""The text operators applied to a folder of tables (documents, labels, benchmark), one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.llm.contamination import find_test_items
from formcast.llm.language import tell_languages
from formcast.llm.layout import shard_by_curve
from formcast.llm.licenses import find_licenses, known_licenses
from formcast.llm.lines import dedup_lines
from formcast.llm.mixing import mix_sources
from formcast.llm.modelling import score_by_difference
from formcast.llm.personal_data import STRICT, find_personal_data
from formcast.llm.phrases import collocations as find_collocations
from formcast.llm.quality import fit_quality, score_quality
from formcast.llm.rules import MEASURES, apply_policy, quality_ledger
from formcast.llm.sampling import drawn, held_out
from formcast.llm.similar import similar_documents
from formcast.session import new_output_dir

KEEP_FROM = 0.3
"""Lowest quality score of a document that counts as good."""


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def labelled_documents(documents: DataFrame, labels: DataFrame, per_label: int = 500, longest: int = 20_000) -> DataFrame:
    """Documents to learn quality from: labelled, not held out and not over ``longest`` characters, about ``per_label`` of each label.

    They are chosen by id, length and label. Only the chosen ids, whose number is bounded, then meet the texts.
    """
    known = documents.filter(~held_out(F.col("doc_id")) & (F.length("text") <= longest)).select("doc_id")
    known = known.join(labels.select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id").dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").join(F.broadcast(drawn(known, "quality", per_label, "doc_id")), "doc_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    network = fit_quality(labelled_documents(documents, read(spark, tables_dir, "labels")))
    scored = score_quality(documents, network)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness to the documents labelled good, against all documents."""
    return score_by_difference(spark, read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").filter("quality = 1"))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_documents(spark, read(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_lines(spark, read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mix_sources(spark, read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_test_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_licenses(read(spark, tables_dir, "documents"), known_licenses(spark))


def rule_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = apply_policy(quality_ledger(read(spark, tables_dir, "documents")), "web-1")
    base = apply_policy(ledger.drop("kept"), "base-1")
    return apply_policy(base.select("doc_id", *MEASURES, "failed", (~F.col("kept")).alias("base_failed")), "web-1")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = documents.filter(~held_out(F.col("doc_id")))
    told = tell_languages(documents, known)
    return told.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = find_personal_data(spark, read(spark, tables_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document went when all were written in eight shards of equal row counts."""
    sharded = shard_by_curve(spark, read(spark, tables_dir, "documents"), new_output_dir(spark, "sharded_documents"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_collocations(spark, read(spark, tables_dir, "documents"))
