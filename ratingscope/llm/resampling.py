"""Drawing documents so that their words come to look like those of a target corpus.

Words fall into a fixed number of buckets. A bucket's gain is the log ratio of its share in
the target to its share in the documents, and a document's weight is the mean gain of its
words. Adding Gumbel noise, derived from the document's id, to the weight and taking the
highest sums draws without replacement in proportion to the weights.

The cutoff among all sums is found exactly without sorting them: every task names the median
of its remaining values, and the median of those, weighted by how many values remain in each
task, is the next pivot. At least a quarter of the remaining values lies on either side of
it, so each round discards that much for sure. Then only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents, store

RUN_WORDS = 1
BUCKETS = 10_000
SEED = 2024
LEAST_WORDS = 20
DRAWN_PERCENT = 10
#: Lower case for A to Z; every other ASCII byte but digits and letters becomes a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def features_of(words: list[bytes], run_words: int = RUN_WORDS) -> Counter:
    """How often every run of up to ``run_words`` consecutive words occurs."""
    found = Counter(words)
    for width in range(2, run_words + 1):
        found.update(b" ".join(words[at : at + width]) for at in range(len(words) - width + 1))
    return found


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts (text)`` fall into each bucket, added up per task first."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for feature, n in features_of(words_of(text.as_py()), run_words).items():
                    counts[zlib.crc32(feature) % buckets] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(each, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    own_all, target_all = float(own.sum()) + len(own), float(target.sum()) + len(target)
    return [math.floor(1000 * math.log((t + 1) * own_all / ((s + 1) * target_all))) for s, t in zip(own.tolist(), target.tolist())]


def noise(doc_id: int, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, the same for an id at every run."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored_documents(documents: DataFrame, gains: list[int], run_words: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)``; a null id has no score."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                found = features_of(words, run_words)
                n = found.total()
                weight = sum(gains[zlib.crc32(feature) % len(gains)] * times for feature, times in found.items()) // n if n else 0
                rows.append((doc_id, len(words), n, weight, None if doc_id is None else weight + noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(each, "doc_id long, n_words long, n_features long, weight long, score long")


def _sides(pivot: int | None):
    """Per task: how many values lie above, at and below the pivot, and the medians of both sides."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy() for batch in batches)])
        above, below = (values, values[:0]) if pivot is None else (values[values > pivot], values[values < pivot])
        medians = [int(np.partition(side, len(side) // 2)[len(side) // 2]) if len(side) else None for side in (above, below)]
        row = [len(above), len(values) - len(above) - len(below), len(below), *medians]
        yield pa.RecordBatch.from_arrays([pa.array([value], pa.int64()) for value in row], ["above", "same", "below", "above_median", "below_median"])

    return each


def _weighted_median(medians: list[tuple[int, int]]) -> int:
    """The value at which half of the weights is reached, from ``(value, weight)``."""
    half, reached = sum(weight for _, weight in medians) / 2, 0
    for value, weight in sorted(medians):
        reached += weight
        if reached >= half:
            break
    return value


def nth_largest(values: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th largest, from 1, of a table with one column of longs, and how many are larger.

    The driver gets one row per task and round. Every round reads only what remains, and
    nulls don't count.
    """
    name = values.columns[0]
    left, larger, pivot = values.where(F.col(name).isNotNull()), 0, None
    while True:
        tasks = left.mapInArrow(_sides(pivot), "above long, same long, below long, above_median long, below_median long").collect()
        above, same = sum(row["above"] for row in tasks), sum(row["same"] for row in tasks)
        if n <= above:
            side = "above"
            left = left if pivot is None else left.where(F.col(name) > pivot)
        elif n <= above + same:
            return pivot, larger + above
        elif pivot is None or not sum(row["below"] for row in tasks):
            raise ValueError("there are fewer values than that")
        else:
            side = "below"
            left, larger, n = left.where(F.col(name) < pivot), larger + above + same, n - above - same
        pivot = _weighted_median([(row[f"{side}_median"], row[side]) for row in tasks if row[side]])


def ranked(winners: DataFrame) -> DataFrame:
    """``winners`` with ``rank``, from 1, by falling ``score`` and rising ``doc_id``.

    Sorted ranges are numbered within their tasks, and the sizes of the ranges before are added.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            columns = [*batch.columns, pa.array(np.full(len(batch), part), pa.int32()), pa.array(np.arange(at + 1, at + 1 + len(batch)))]
            at += len(batch)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "place"])

    shape = ", ".join(f"{name} {kind}" for name, kind in winners.dtypes)
    placed = store(winners.orderBy(F.desc("score"), "doc_id").mapInArrow(numbered, f"{shape}, part int, place long"), "sorted-winners")
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))  # one row per task
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    return placed.join(F.broadcast(before), "part").select(*winners.columns, (F.col("place") + F.col("earlier")).alias("rank"))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
    run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of ``documents (doc_id, text)`` to resemble ``target (text)``.

    Returns ``(doc_id, n_features, weight, score, rank)`` per document; ``rank`` is null where
    a document isn't drawn. Only documents of at least ``least_words`` words take part. A null
    text has no words and weight 0. A null id has no score and is never drawn. Rows that repeat
    the last drawn id with the same score are all drawn. Other columns are ignored, and an
    empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(documents, run_words, buckets), bucket_counts(target, run_words, buckets))
    scored = store(scored_documents(documents, gains, run_words, seed), "resampling-scores")
    taking_part = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    wanted = scored.where(taking_part).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    entrants = scored.where(taking_part)
    cutoff, larger = nth_largest(entrants.select("score"), wanted)
    ties = entrants.where(F.col("score") == cutoff)
    last_id = -nth_largest(ties.select((-F.col("doc_id")).alias("low_id")), wanted - larger)[0]
    drawn = taking_part & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.col("doc_id") <= last_id)))
    others = scored.where(~drawn | F.col("score").isNull()).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(scored.where(drawn).select(*columns)).union(others)


def run_resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of ``benchmark``."""
    return resample(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
