"""The pipeline's stages on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 9)))
    clean = [" ".join(word() for _ in range(120)) for _ in range(30)]
    item = " ".join(word() for _ in range(30))
    rows = [*enumerate(clean), (100, clean[3]), (101, clean[4] + " more"), (102, "too short"), (103, clean[5][:400] + " " + item + " " + clean[6][:400]), (104, None)]
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {row["doc_id"] for row in packed.collect()} == set(range(30))
    assert packed.agg({"offset": "min", "sequence_id": "min"}).first()[0] == 0
