"""The queries over small tables that the tests build."""

import zlib

import pytest

import corpus_pipeline
from formcast.llm import queries

ITEM = "which of the seven rivers that cross the northern plain reaches the cold sea first in spring"
NO_LETTER = ["×", "÷ 5", "。、", "१२३", "٠١٢", "", None]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good = "The river runs past the old mill and the children of the village play there in summer"
    texts = [(i, f"{good} {i}" if i % 2 else "win win win click click $$$ now now", "en") for i in range(200)]
    texts += [(1000 + i, text, "en") for i, text in enumerate(NO_LETTER)]
    spark.createDataFrame(texts, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_texts_without_a_letter_have_no_language(spark, tables):
    rows = {row["doc_id"]: row for row in queries.document_languages(spark, tables).collect()}
    assert {rows[1000 + i]["lang_pred"] for i in range(len(NO_LETTER))} == {"und"}
    assert all(rows[i]["lang_pred"] == "en" and rows[i]["score"] > 0.9 for i in range(200))


def test_quality_is_learnt_and_held_out_documents_are_marked(spark, tables):
    rows = queries.quality_scores(spark, tables).collect()
    assert len(rows) == 200 + len(NO_LETTER)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    assert all(row["predicted"] == row["doc_id"] % 2 for row in rows if row["doc_id"] < 200)


def test_documents_without_an_id_that_hold_a_test_item_go(spark, tables):
    rows = [(None, f"so {ITEM} and more"), (None, "a clean text without an id"), (5, f"{ITEM}!"), (6, "another clean text")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_test_items(spark, documents, tables)
    assert {row["text"] for row in kept.collect()} == {rows[1][1], rows[3][1]}
