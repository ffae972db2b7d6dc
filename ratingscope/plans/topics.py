"""What reviews talk about: topics learned from all review texts, and each review's shares.

The vocabulary is counted over all texts. Its size is bounded, since the topics' word weights
lie on the driver while they are learned (latent Dirichlet allocation).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.operators.models import MODEL_SEED
from ratingscope.operators.topic_model import fit_topics, with_topic_shares
from ratingscope.session import new_run_dir, settled
from ratingscope.sources.sinks import write_table
from ratingscope.sources.tables import read_table

# Executors need not have this package installed: the functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPICS = 10
VOCABULARY = 10_000
#: A word in more than this share of all texts tells no topic apart, nor does one in fewer than MIN_TEXTS.
COMMON_SHARE = 0.3
MIN_TEXTS = 5
TOP_WORDS = 10
TOPIC_WORDS_SCHEMA = "topic int, rank int, word string, weight double"
#: Each pass reads one of so many parts of the texts.
PARTS = 5
TEXTS_PER_TASK = 25_000


def topic_vocabulary(texts: DataFrame, size: int = VOCABULARY) -> list[str]:
    """The words in most of ``texts (words)``, without those in nearly all or hardly any; ties by text."""
    n = texts.count()
    counts = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    useful = counts.where((F.col("n") >= MIN_TEXTS) & (F.col("n") <= F.lit(COMMON_SHARE * n)))
    return [row["word"] for row in useful.orderBy(F.desc("n"), "word").limit(size).collect()]


def numbered_words(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``texts`` with ``terms``, the places of its words in ``vocabulary``, instead of ``words``."""

    def numbered(batches):
        known = pa.array(vocabulary)
        for batch in batches:
            words = batch.column("words")
            found = pc.index_in(words.flatten(), value_set=known)
            kept = np.concatenate([[0], np.cumsum(found.is_valid().to_numpy(zero_copy_only=False))])
            ends = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))])
            terms = pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), found.drop_null())
            yield batch.drop_columns(["words"]).append_column("terms", terms)

    kept = texts.drop("words")
    return texts.select(*kept.columns, "words").mapInArrow(numbered, kept.withColumn("terms", F.array(F.lit(0))).schema)


def review_topics(reviews: DataFrame, topics: int = TOPICS, passes: int = 20) -> tuple[DataFrame, DataFrame]:
    """Each review's ``topic_shares``, and ``(topic, rank, word, weight)`` of the heaviest words.

    Reviews with a null text are left out. Words are runs of letters in lower case, two at
    least. A text without a word of the vocabulary belongs to all topics alike. Each pass
    learns from another fifth of the texts, so 20 passes see every text four times.
    """
    spark = reviews.sparkSession
    words = F.filter(F.split(F.lower("reviewText"), r"[^\p{L}']+"), lambda word: F.length(word) > 1)
    columns = ("reviewerID", "asin", "overall", "unixReviewTime")
    texts = settled(reviews.where("reviewText IS NOT NULL").select(*columns, words.alias("words")), "review_words")
    vocabulary = topic_vocabulary(texts)
    if not vocabulary:
        alike = F.array_repeat(F.lit(1.0 / topics), topics)
        return texts.select(*columns, alike.alias("topic_shares")), spark.createDataFrame([], TOPIC_WORDS_SCHEMA)
    part = F.pmod(F.xxhash64(*columns, "words"), F.lit(PARTS)).cast("int")
    numbered = numbered_words(texts.withColumn("part", part), vocabulary).repartition(-(-texts.count() // TEXTS_PER_TASK))
    path = new_run_dir(spark, "review_terms")
    numbered.write.partitionBy("part").parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)
    model = fit_topics([stored.where(F.col("part") == n) for n in range(PARTS)], len(vocabulary), topics, passes, MODEL_SEED)
    weights = model.weights / model.weights.sum(axis=1, keepdims=True)
    heaviest = [
        (topic, rank, vocabulary[word], float(row[word]))
        for topic, row in enumerate(weights)
        for rank, word in enumerate(np.argsort(-row, kind="stable")[:TOP_WORDS], start=1)
    ]
    return with_topic_shares(stored.select(*columns, "terms"), model), spark.createDataFrame(heaviest, TOPIC_WORDS_SCHEMA)


def run_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn ten topics, save their heaviest words and return every review's shares."""
    shares, words = review_topics(read_table(spark, data_dir, "reviews"))
    write_table(words.coalesce(1), f"{new_run_dir(spark, 'review_topics')}/topic_words")
    return shares
