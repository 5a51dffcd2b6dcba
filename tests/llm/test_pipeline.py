import corpus_pipeline
from crustline.tables import read_table


def test_whole_run(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert result.columns[:2] == ["doc_id", "piece"]


def test_empty_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.count() == 0
