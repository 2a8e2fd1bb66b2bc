"""The corpus pipeline: stages keep the columns of documents and their decisions take effect."""

import corpus_pipeline
from boardwalk.llm.common import documents


def test_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = documents(spark, folder)
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test_stage")
        counts.append(docs.count())
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    rules, exact, near, mix, tokens = counts[1:]
    assert counts[0] > rules > exact >= near > 0
    assert mix == tokens > 0
