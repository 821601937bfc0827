"""The stages one after the other over a small corpus."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    words = "the quality of ordinary language shows in long pieces that return in every other sentence we read".split()
    rows = [(i, " ".join(rng.choices(words, k=90)), "en", f"s{i % 12}", 0) for i in range(60)]
    rows += [(100 + i, rows[7][1], "en", "s1", 0) for i in range(5)] + [(200, "short", None, None, None), (None,) * 5]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.restored and r.ids for r in out) and {r.doc_id for r in out} <= set(range(60))
