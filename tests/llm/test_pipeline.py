"""The corpus pipeline as a whole, and on a table without documents."""

import os

import corpus_pipeline


def test_every_stage_keeps_the_columns_of_documents(spark, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = table("sf0.001", "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns, name
        docs = after.checkpoint()
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before


def test_no_documents_give_no_sequences(spark, table, tmp_path):
    table("sf0.001", "documents").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    table("sf0.001", "labels").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
