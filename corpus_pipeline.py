"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with
the columns of the ``documents`` table; the last returns packed sequences. Between stages
the documents are written as Parquet to the shared folder and read again, so a lost
executor costs the work of one stage at most.

    quality rules             texts that fail a rule go
    line deduplication        passages that an earlier document holds are cut, and scraps go
    near-duplicates           one document of each group stays
    benchmark decontamination documents that hold a benchmark item go
    packing                   what is left fills sequences of 2048 tokens
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm import decontamination, line_windows, packing, quality, simhash
from ratingscope.llm.storage import read_documents, store


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the cut leaves with too few words go; ``n_chars`` follows the text."""
    cut = line_windows.remove_repeated_lines(docs)
    left = cut.where((F.col("n_removed_lines") == 0) | quality.ENOUGH_WORDS.passes(F.col("text")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_documents(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.place_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed sequences' places."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
