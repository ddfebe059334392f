"""The corpus pipeline over a small made-up corpus: each stage drops what it should and no more."""

import corpus_pipeline
from samples import prose

from starforge.session import new_run_folder


def test_stages_drop_what_they_should(spark):
    folder = new_run_folder(spark, "pipeline-test")
    item = prose(30, 77)
    rows = [(k, prose(90, k), "en", "a", 0) for k in range(40)]
    rows += [(50, None, "en", "a", 0), (51, "1 2 3", "en", "a", 0), (52, prose(20, 52), "en", "a", 0),
             (53, prose(90, 3), "en", "b", 0), (54, " ".join([prose(60, 54), item, prose(9, 55)]), "en", "b", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, gone = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        gone.append(before - {r.doc_id for r in docs.select("doc_id").collect()})
    assert gone == [{50, 51}, {52}, {53}, {54}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(40))
