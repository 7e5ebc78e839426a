"""The corpus pipeline on a small made-up corpus."""

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, documents, tmp_path):
    clean = [(i, " ".join(f"w{i}x{j}" for j in range(40))) for i in range(20)]
    passage = " ".join(f"shared{j}" for j in range(60))
    docs = documents(*clean, (50, clean[0][1]), (51, clean[1][1] + " " + passage), (52, clean[2][1] + " end " + passage), (53, None)).drop("row", "id")
    # the credential is invented for this test
    docs = docs.union(documents((60, "once upon a time token=abcdef0123456789ab the end")).drop("row", "id"))
    labels = spark.createDataFrame([(i, 0, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(docs)
    assert all(k.columns == before.columns for k in kept[:-1])
    assert {r.doc_id for r in kept[1].collect()} == {*range(20), 51, 52, 53, 60}
    texts = {r.doc_id: r.text for r in kept[3].collect()}
    assert all(texts[i] == text for i, text in clean)
    assert passage in texts[51] and "shared5" not in texts[52] and "[secret]" in texts[60]
    assert {r.doc_id for r in kept[4].collect()} == set(texts)
