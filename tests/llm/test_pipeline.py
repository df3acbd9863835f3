"""The pipeline's stages: what each one removes or changes."""

import corpus_pipeline


def test_stages(spark, data_dir):
    source = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, source))
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert {r.doc_id for r in kept.select("doc_id").collect()} <= ids and kept.count() > 0
        docs = kept
    assert docs.count() == docs.select("doc_id").distinct().count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    rows = packed.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert all(len(r.ids) == r.length for r in rows)


def test_near_copies_with_shared_or_no_ids(spark):
    texts = [" ".join(f"{word}{k}" for k in range(60)) for word in ("red", "blue", "green", "grey")]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[3])], "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
