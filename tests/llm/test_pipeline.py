"""The corpus pipeline: what each stage leaves, on a few made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    words = "the cat and the dog sat on a mat in the sun while {} birds were singing to it".format
    texts = [words("five"), words("five"), words("some") + " near a lake", "#### $$$$ !!!!", None]
    docs = spark.createDataFrame(
        [(k, t, "en", "s", 1) for k, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    leak = spark.createDataFrame([(1, texts[2])], "item_id long, text string")
    leak.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.collect()})
    assert left[0] == {0, 1, 2} and left[2] == {0, 2}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert 2 not in {r.doc_id for r in result.collect()}
