"""Laws of the learned jobs: splits, trees, forests, encodings and word vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingscope.plans import encoding, ratings, text
from ratingscope.sources.tables import read_table


def test_hash_split_is_layout_independent(spark, sf001):
    ex = read_table(spark, sf001, "rating_examples")
    a = {r["example_id"]: r["part"] for r in ratings.train_validation_split(ex).collect()}
    b = {r["example_id"]: r["part"] for r in ratings.train_validation_split(ex.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b
    n_train = ex.where(F.col("split") == "train").count()
    assert len(a) == n_train
    share = sum(v == "validation" for v in a.values()) / n_train
    assert abs(share - 0.25) <= 3 / np.sqrt(n_train)


def test_tree_and_forest_predictions(spark, sf001):
    ex = read_table(spark, sf001, "rating_examples")
    n_test = ex.where(F.col("split") == "test").count()
    tree = ratings.decision_tree_predictions(ex, 5).collect()
    assert len(tree) == n_test and all(1 <= r["prediction"] <= 5 for r in tree)
    assert len({r["prediction"] for r in tree}) <= 2**5
    forest = ratings.forest_test_rmse(ex).first()["test_rmse"]
    train_mean = ex.where(F.col("split") == "train").agg(F.avg("overall")).first()[0]
    baseline = ex.where(F.col("split") == "test").agg(
        F.sqrt(F.avg((F.col("overall") - F.lit(train_mean)) ** 2))
    ).first()[0]
    assert 0 <= forest < baseline


def test_tree_tuning_report_laws(spark, sf001):
    ex = read_table(spark, sf001, "rating_examples")
    report = ratings.tree_tuning_report(ex).first()
    errors = {d: report[f"valid_rmse_depth_{d}"] for d in ratings.DEPTHS}
    assert min(errors.values()) == errors[report["best_depth"]]
    assert all(e >= 0 for e in errors.values()) and report["test_rmse"] >= 0
    flipped = ex.withColumn("overall", F.when(F.col("split") == "test", 6 - F.col("overall")).otherwise(F.col("overall")))
    other = ratings.tree_tuning_report(flipped).first()
    assert all(other[f"valid_rmse_depth_{d}"] == errors[d] for d in ratings.DEPTHS)
    sweep = ratings.tree_depth_sweep(ex).collect()
    assert {r["depth"] for r in sweep} == set(ratings.DEPTHS)
    assert len({(r["n_fit"], r["n_valid"]) for r in sweep}) == 1


def test_category_encoding_mean_projection(spark, sf001):
    pt = read_table(spark, sf001, "product_text")
    report = encoding.category_encoding_stats(pt).first()
    shares = np.array(report["meanVector_categoryOneHot"])
    assert report["count_total"] == pt.count() and shares.sum() == pytest.approx(1.0)
    assert len(report["meanVector_categoryPCA"]) == 15
    rows = encoding.category_pca(pt).collect()
    by_index = {}
    for r in rows:
        by_index.setdefault(r["categoryIndex"], set()).add(tuple(np.round(r["categoryPCA"], 12)))
    assert all(len(v) == 1 for v in by_index.values())
    mean_pca = np.mean([r["categoryPCA"] for r in rows], axis=0)
    assert np.allclose(mean_pca, report["meanVector_categoryPCA"], atol=1e-9)
    one_hot = encoding.category_one_hot(pt).collect()
    assert np.allclose(np.mean([r["categoryOneHot"] for r in one_hot], axis=0), shares)


def test_word_vectors_vocabulary_and_embeddings(spark, sf001):
    tokens = text.tokenize_titles(read_table(spark, sf001, "product_text"))
    model, vocab = text.word_vectors(tokens, min_count=5, partitions=1)
    table = text.vocabulary_table(spark, model, vocab).collect()
    counts = {}
    for r in tokens.collect():
        for t in r["tokens"]:
            counts[t] = counts.get(t, 0) + 1
    assert {r["word"]: r["occurrences"] for r in table} == {w: c for w, c in counts.items() if c >= 5}
    vectors = {r["word"]: np.array(r["vector"]) for r in table}
    assert all(v.shape == (16,) and np.isfinite(v).all() for v in vectors.values())
    for r in text.embed_tokens(spark, model, tokens, "asin").join(tokens, "asin").limit(50).collect():
        expected = sum((vectors.get(t, np.zeros(16)) for t in r["tokens"]), np.zeros(16)) / len(r["tokens"])
        assert np.allclose(r["vector"], expected, atol=1e-6)
    syn = text.synonyms(text.vocabulary_table(spark, model, vocab), queries=[table[0]["word"]], k=5).collect()
    sims = [r["similarity"] for r in sorted(syn, key=lambda r: r["rank"])]
    assert sims == sorted(sims, reverse=True) and all(-1 <= s <= 1 for s in sims)
    assert table[0]["word"] not in {r["word"] for r in syn}


def test_title_embeddings_use_the_saved_vocabulary_model(spark, sf001, scratch):
    run = f"{scratch}/run"
    vocabulary = {r["word"]: np.array(r["vector"]) for r in text.train_title_vectors(spark, sf001, run, min_count=5, partitions=1).collect()}
    assert vocabulary
    emb = text.title_embeddings(spark, sf001, run)
    tokens = {r["asin"]: r["tokens"] for r in text.tokenize_titles(read_table(spark, sf001, "product_text")).collect()}
    for r in emb.limit(40).collect():
        toks = tokens[r["asin"]]
        expected = sum((vocabulary.get(t, np.zeros(16)) for t in toks), np.zeros(16)) / len(toks)
        assert np.allclose(r["vector"], expected, atol=1e-6)
