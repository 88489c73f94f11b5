import corpus_pipeline
from ledgerline.llm import queries

from ..conftest import data_dir


def test_each_stage_passes_on_documents_and_the_last_packs_them(spark):
    base = data_dir("sf0.001")
    docs = queries.documents(spark, base)
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, base))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0
    packed = corpus_pipeline.run(spark, base)
    assert packed.selectExpr("inline(pieces)").select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_odd_and_empty_tables(spark, odd, none):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").collect() == []
        stage(spark, odd, "").count()
