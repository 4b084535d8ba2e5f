import corpus_pipeline
from edgestream.llm.storage import table


def test_stages_return_documents_and_then_packs(spark, tiny):
    docs = table(spark, tiny, "documents")
    names = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        docs = stage(spark, docs, tiny).cache()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == names and 0 < docs.count() <= before
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)
