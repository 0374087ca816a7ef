"""The pipeline's stages on tables with nulls and repeated rows."""

import corpus_pipeline
from formcast.llm.queries import read


def test_stages_keep_columns_and_never_add_documents(spark, odd):
    docs = read(spark, odd, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, odd), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left, name
        left = docs.count()
    mixed = corpus_pipeline.mix(spark, docs, odd)
    assert mixed.columns == [*columns, "copy"]
    assert mixed.join(docs, "doc_id", "left_anti").filter("doc_id is not null").count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one), (1, one), (2, f"{one} more"), (None, f"{one} end"), (None, two), (None, two), (None, f"{two} more"), (3, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 4 and {(1, one), (3, three), (None, None)} < set(left)
    assert sum(i is None and (t or "").startswith(two) for i, t in left) == 1
