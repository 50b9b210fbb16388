"""The stages together: what each removes is gone, clean documents arrive whole."""

from __future__ import annotations

import random

import corpus_pipeline


def test_small_corpus(spark, tmp_path):
    random.seed(9)
    words = [f"w{i}" for i in range(2000)]

    def prose(n=120):
        return " ".join(random.choices(words, k=n))

    notice = "this very line stands in many documents"
    passage = prose(40)
    clean = {i: prose() for i in range(60)}
    texts = clean | {100: "too short", 101: clean[3], 102: clean[4] + "\n" + passage}
    texts |= {i: prose() + "\n" + notice for i in (200, 201, 202)} | {300: None}
    rows = [(i, text, "en", "src", len(text or "")) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in clean], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == documents.schema.names
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(texts) - set(kept[0]) == {100, 300}
    assert set(kept[1]) == set(kept[0])
    assert [i for i in (200, 201, 202) if notice in kept[1][i]] == [202]
    assert set(kept[1]) - set(kept[2]) == {101}
    assert set(kept[2]) - set(kept[3]) == {102}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept[3])
