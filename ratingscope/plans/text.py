"""Word-vector jobs over processed product titles and free-text documents.

Tokens are the lower-cased text split at every single space. The vocabulary and its
occurrence counts are exact (a partial-aggregated count per token); the skip-gram vectors
are learned, so only their shape is fixed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import space_tokens
from ratingscope.operators.models import token_counts
from ratingscope.operators.vectors import cosine_top_k
from ratingscope.operators.word_vectors import WordVectors, fit_word_vectors, with_mean_vector
from ratingscope.session import new_run_dir, scratch_root
from ratingscope.sources.sinks import write_json_document, write_table
from ratingscope.sources.tables import read_table, table_path
from ratingscope.streaming.tables import is_complete

SYNONYM_QUERIES = ("piano", "rice", "laptop")
VOCABULARY_SCHEMA = "word string, occurrences bigint, vector array<double>"


def tokenize_titles(product_text: DataFrame) -> DataFrame:
    """``(asin, tokens)``: lower-cased titles split at single spaces."""
    return product_text.select("asin", space_tokens(F.col("title")).alias("tokens"))


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, tokens)``; a null text gives no tokens."""
    return documents.where(F.col("text").isNotNull()).select("doc_id", space_tokens(F.col("text")).alias("tokens"))


def word_vectors(tokens: DataFrame, min_count: int = 100, partitions: int | None = None, **params):
    """Fit word vectors unless the vocabulary is empty.

    Returns ``(model_or_None, vocabulary)`` where ``vocabulary`` is ``(word, occurrences)``
    of the tokens occurring at least ``min_count`` times.
    """
    vocab = token_counts(tokens).where(F.col("occurrences") >= min_count).checkpoint()
    if vocab.limit(1).count() == 0:
        return None, vocab
    return fit_word_vectors(tokens, vocab, partitions=partitions, **params), vocab


def vocabulary_table(spark: SparkSession, model, vocab: DataFrame) -> DataFrame:
    """``(word, occurrences, vector)`` of the vocabulary; no rows if it is empty."""
    if model is None:
        return spark.createDataFrame([], VOCABULARY_SCHEMA)
    return vocab.join(spark.createDataFrame(model.table()), "word").select("word", F.col("occurrences").cast("bigint"), "vector")


def embed_tokens(spark: SparkSession, model, tokens: DataFrame, key: str, size: int = 16) -> DataFrame:
    """``(key, vector)``: mean of known word vectors over all tokens (unknown count as zero)."""
    if model is None:
        zeros = F.array_repeat(F.lit(0.0), size)
        return tokens.select(key, zeros.alias("vector"))
    return with_mean_vector(tokens.select(key, "tokens"), model)


def synonyms(vocabulary: DataFrame, queries=SYNONYM_QUERIES, k: int = 10) -> DataFrame:
    """``(query, rank, word, similarity)``: the ``k`` vocabulary words nearest each query word."""
    parts = [
        cosine_top_k(vocabulary, "word", "vector", query_id=q, k=k).select(
            F.lit(q).alias("query"), "rank", "word", "similarity"
        )
        for q in queries
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_titles(read_table(spark, data_dir, "product_text"))


def train_title_vectors(spark: SparkSession, data_dir: str, run: str, min_count: int = 100, partitions: int | None = None) -> DataFrame:
    """Train title word vectors; write the vocabulary table and, if any, the model.

    The model is saved at ``<run>/model`` so that later jobs embed with the same vectors.
    """
    tokens = tokenize_titles(read_table(spark, data_dir, "product_text")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, vocab = word_vectors(tokens, min_count=min_count, partitions=partitions)
        if model is not None:
            write_table(spark.createDataFrame(model.table()), f"{run}/model")
        write_table(vocabulary_table(spark, model, vocab), f"{run}/vocabulary")
    finally:
        tokens.unpersist()
    return spark.read.parquet(f"{run}/vocabulary")


def saved_title_model(spark: SparkSession, run: str):
    """The model :func:`train_title_vectors` saved in ``run``; None for an empty vocabulary."""
    vocabulary = spark.read.parquet(f"{run}/vocabulary")
    return None if vocabulary.limit(1).count() == 0 else WordVectors.from_table(spark.read.parquet(f"{run}/model").toArrow())


def shared_title_vectors(spark: SparkSession, data_dir: str, min_count: int = 100, partitions: int | None = None) -> str:
    """The folder with the title vectors of this table and these settings, trained only once.

    A note under the checkpoint folder, named for the table's files and the settings, leads
    to the folder of the run that trained them; a changed table has another name.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, "product_text"))
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0]
    note = f"{scratch_root(spark)}/ratingscope/title-vectors/{state}-{min_count}-{partitions}"
    if not is_complete(spark, note):
        run = new_run_dir(spark, "title_vectors")
        train_title_vectors(spark, data_dir, run, min_count, partitions)
        spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(note)
    return spark.read.parquet(note).agg(F.min("run")).first()[0]


def word2vec_vocabulary(spark: SparkSession, data_dir: str, min_count: int = 100, partitions: int | None = None) -> DataFrame:
    """Title word vectors; the model lies beside the vocabulary table."""
    return spark.read.parquet(f"{shared_title_vectors(spark, data_dir, min_count, partitions)}/vocabulary")


def run_word2vec_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return word2vec_vocabulary(spark, data_dir)


def title_embeddings(spark: SparkSession, data_dir: str, run: str | None = None, min_count: int = 100) -> DataFrame:
    """Embed every processed title with the vectors trained in ``run``.

    Without ``run``, these are the vectors that :func:`word2vec_vocabulary` returns.
    """
    run = run or shared_title_vectors(spark, data_dir, min_count)
    tokens = tokenize_titles(read_table(spark, data_dir, "product_text"))
    return embed_tokens(spark, saved_title_model(spark, run), tokens, "asin")


def run_title_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_embeddings(spark, data_dir)


def title_synonyms(spark: SparkSession, data_dir: str, queries=SYNONYM_QUERIES, min_count: int = 100) -> DataFrame:
    """Neighbours of the query words, with row and vocabulary counts; saves one record."""
    run = new_run_dir(spark, "title_synonyms")
    vocabulary = train_title_vectors(spark, data_dir, run, min_count)
    counts = read_table(spark, data_dir, "product_text").agg(F.count("*").alias("count_total")).crossJoin(
        vocabulary.agg(F.count("*").alias("size_vocabulary"))
    )
    write_table(synonyms(vocabulary, queries).crossJoin(counts), f"{run}/synonyms")
    stored = spark.read.parquet(f"{run}/synonyms")
    record = counts
    for i, q in enumerate(queries):
        pairs = (
            stored.where(F.col("query") == q)
            .agg(F.array_sort(F.collect_list(F.struct("rank", "word", "similarity"))).alias("s"))
            .select(F.transform("s", lambda e: F.struct(e["word"], e["similarity"])).alias(f"word_{i}_synonyms"))
        )
        record = record.crossJoin(pairs)
    write_json_document(record.select(F.struct(*record.columns).alias("r")), "r", f"{run}/record.json")
    return stored


def run_title_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_synonyms(spark, data_dir)


def document_word_vectors(spark: SparkSession, data_dir: str, min_count: int = 100, partitions: int | None = None) -> DataFrame:
    """Vocabulary, exact occurrence counts and learned vectors over all documents."""
    run = new_run_dir(spark, "document_word_vectors")
    # Tokens feed both the exact counts and the training; keep them for the job's length.
    tokens = tokenize_documents(read_table(spark, data_dir, "documents")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, vocab = word_vectors(tokens, min_count=min_count, partitions=partitions)
        write_table(vocabulary_table(spark, model, vocab), f"{run}/vocabulary")
    finally:
        tokens.unpersist()
    return spark.read.parquet(f"{run}/vocabulary")


def run_document_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_word_vectors(spark, data_dir)


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

TITLE_TOKENS_SQL = "SELECT asin, string_split(lower(title), ' ') AS tokens FROM product_text"
