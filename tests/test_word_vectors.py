"""Skip-gram word vectors: what counts as near, what the vectors tell, how the work is spread."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from ratingscope.plans import text


def made_up_texts(spark, groups=4, words=12, texts=600):
    """Texts made up for the test: the words of a text belong to one group."""
    rng = np.random.default_rng(7)
    rows = [(n, [f"g{n % groups}-{w}" for w in rng.integers(0, words, 20)]) for n in range(texts)]
    return spark.createDataFrame(rows, "doc_id int, tokens array<string>")


def test_vectors_do_not_depend_on_the_number_of_tasks(spark):
    tokens = made_up_texts(spark)
    one, many = (text.word_vectors(tokens, min_count=5, partitions=n)[0] for n in (1, 6))
    assert one.words.equals(many.words)
    assert np.allclose(one.vectors @ one.vectors.T, many.vectors @ many.vectors.T, atol=1e-3)


def test_words_used_alike_are_nearest(spark):
    model, vocab = text.word_vectors(made_up_texts(spark), min_count=5)
    found = text.synonyms(text.vocabulary_table(spark, model, vocab), queries=["g0-0", "g3-5"], k=10)
    assert found.where(F.substring("word", 1, 2) != F.substring("query", 1, 2)).count() == 0
    assert found.count() == 20


def test_a_word_that_stands_alone_has_a_vector(spark):
    tokens = spark.createDataFrame([(["alone"],), (["alone"],), (["a", "b"],), (["b", "a"],)], "tokens array<string>")
    model, _ = text.word_vectors(tokens, min_count=2)
    assert model.vectors.shape == (3, 16) and np.isfinite(model.vectors).all()
    assert (np.abs(model.vectors).max(axis=1) > 0).all()
