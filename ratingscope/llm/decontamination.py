"""Finding benchmark passages in a corpus, also when reworded.

Passages are compared in a latent space. The words of the benchmark are weighted by how few
documents hold them, and a randomised singular value decomposition of weighted passages,
computed over the executors, gives each word a short vector. Stretches of every document
are summed up in that space and compared with the benchmark's passages by cosine.
Candidates are then checked on the words themselves: enough of the passage's words must
stand in the document in the same order, and so must enough of the rarer half of its words,
which carries the answer.

Word frequencies, the decomposition and the search all cover every word of every document.
Texts are split into words once per block of 10,000 benchmark items; later passes read the
words' numbers. Blocks bound what each task holds. Documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents, store

WORDS = re.compile(r"[^\W_]+")
BLOCK_ITEMS = 10_000
DIMENSIONS = 64
PASSAGE_WORDS = 32
SUM_WORDS = 1_024
TARGETS = 1_000
STRETCHES = (16, 24, 32, 48, 64)
STEP = 4
LEAST_COSINE = 0.6
LEAST_IN_ORDER = 0.6
LEAST_ANSWER = 0.6
ANSWER_PART = 0.5
BATCH_WORDS = 1 << 16


class Passages:
    """A block of the benchmark as word numbers; 0 stands for words that it doesn't hold."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.item_ids: list[int] = []
        self.words: list[np.ndarray] = []
        for item_id, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in WORDS.findall(text.lower())]
            parts = -(-len(words) // STRETCHES[-1])  # long items are several passages
            for part in np.array_split(np.array(words, np.int64), parts) if parts else []:
                self.item_ids.append(item_id)
                self.words.append(part)

    def encode(self, text: str) -> bytes:
        words = WORDS.findall(text.lower())
        return np.fromiter(map(self.numbers.get, words, repeat(0)), "<u4", len(words)).tobytes()


def _encoded(documents: DataFrame, passages: Passages) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [passages.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["doc_id", "words"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(each, "doc_id long, words binary")


def _rarity(encoded: DataFrame, n_words: int) -> np.ndarray:
    """The inverse document frequency of every benchmark word over all documents; 0 for number 0."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros(n_words + 1, np.int64), 0
        for batch in batches:
            documents += len(batch)
            for words in batch.column(0):
                counts[np.unique(np.frombuffer(words.as_py(), "<u4"))] += 1
        counts[0] = documents
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["word", "n"])

    counts = np.zeros(n_words + 1)
    for row in encoded.select("words").mapInArrow(each, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]  # one row per word of the block
    rarity = np.log((counts[0] + 1) / (counts + 1)) + 0.01
    rarity[0] = 0
    return rarity


def gram_product(passage: np.ndarray, words: np.ndarray, rarity: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``A'(A right)``, with A the passages' TF-IDF rows of unit length.

    ``words[i]`` stands in the passage numbered ``passage[i]``.
    """
    total = np.zeros(right.shape, np.float32)
    known = words > 0
    cells, counts = np.unique(passage[known].astype(np.int64) * len(rarity) + words[known], return_counts=True)
    if not len(cells):
        return total
    row, word = np.divmod(cells, len(rarity))
    value = counts * rarity[word]
    value = (value / np.sqrt(np.bincount(row, value * value))[row]).astype(np.float32)[:, None]
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    seen = np.add.reduceat(right[word] * value, begins)
    spread = seen[np.cumsum(np.diff(row, prepend=row[0]) > 0)] * value
    by_word = np.argsort(word, kind="stable")
    begins = np.flatnonzero(np.diff(word[by_word], prepend=-1))
    total[word[by_word][begins]] = np.add.reduceat(spread[by_word], begins)
    return total


def _corpus_product(encoded: DataFrame, rarity: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``gram_product`` over the passages of all documents.

    Each task adds up its own passages. The tasks' sums are cut into ranges of words and
    added per range on the executors, so the driver receives one sum in all.
    """
    width = right.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(right.shape)
        for batch in batches:
            texts, size = [], 0
            for at, text in enumerate(batch.column(0), 1):
                texts.append(np.frombuffer(text.as_py(), "<u4"))
                size += len(texts[-1])
                if size >= BATCH_WORDS or at == len(batch):
                    passages = np.cumsum([0, *(-(-len(words) // PASSAGE_WORDS) for words in texts)])
                    passage = np.concatenate([first + np.arange(len(words)) // PASSAGE_WORDS for first, words in zip(passages, texts)])
                    total += gram_product(passage, np.concatenate(texts), rarity, right)
                    texts, size = [], 0
        parts = [total[at : at + SUM_WORDS].astype(np.float32).tobytes() for at in range(0, len(total), SUM_WORDS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(total.as_py(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array([total.tobytes() for total in sums.values()], pa.binary())], ["part", "total"])

    shape = "part long, total binary"
    summed = encoded.select("words").mapInArrow(multiply, shape).repartition("part").mapInArrow(add, shape)
    total = np.zeros(right.shape)
    for row in summed.collect():  # one row per SUM_WORDS words of the block
        total[row["part"] * SUM_WORDS :][:SUM_WORDS] = np.frombuffer(row["total"]).reshape(-1, width)
    return total


def latent_words(encoded: DataFrame, passages: Passages, rarity: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A vector per word: its rarity times its place in the passages' leading directions.

    The passages' Gram matrix is multiplied once with random vectors; the directions come
    from the product alone (the Nyström form of the randomised decomposition), so the
    documents are passed once. The benchmark's own passages count as much as all of theirs.
    """
    size = min(dimensions + 8, len(rarity))
    start = np.linalg.qr(np.random.default_rng(5).standard_normal((len(rarity), size)))[0].astype(np.float32)
    found = _corpus_product(encoded, rarity, start)
    own = gram_product(np.repeat(np.arange(len(passages.words)), [len(words) for words in passages.words]), np.concatenate(passages.words), rarity, start)
    found = found + (np.linalg.norm(found) / max(np.linalg.norm(own), 1e-9) or 1.0) * own
    inner = start.T @ found
    strengths, axes = np.linalg.eigh((inner + inner.T) / 2)
    held = strengths > strengths[-1] * 1e-6
    directions = np.linalg.svd(found @ (axes[:, held] / np.sqrt(strengths[held])), full_matrices=False)[0][:, :dimensions]
    return (directions * rarity[:, None]).astype(np.float32)


def word_places(passage: np.ndarray) -> dict[int, int]:
    """Where each word stands in ``passage``, as bits."""
    places: dict[int, int] = {}
    for at, word in enumerate(passage.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    return places


def in_order(words: list[int], places: dict[int, int], length: int) -> int:
    """The length of the longest common subsequence of ``words`` and a passage of ``length`` words at ``places``."""
    row = full = (1 << length) - 1
    for met in filter(None, map(places.get, words)):
        matched = row & met
        row = (row + matched | row - matched) & full
    return length - row.bit_count()


def _searcher(passages: Passages, rarity: np.ndarray, vectors: np.ndarray):
    lengths = np.array([len(words) for words in passages.words])
    targets = np.array([vectors[words].sum(axis=0) for words in passages.words], np.float32)
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    stretch_of = np.array(STRETCHES)[np.searchsorted(STRETCHES, lengths)]
    by_rarity = [sorted(set(words.tolist()), key=lambda word: (-rarity[word], word)) for words in passages.words]
    answers = [set(words[: math.ceil(len(words) * ANSWER_PART)]) for words in by_rarity]
    places = [word_places(words) for words in passages.words]
    groups = [own[at : at + TARGETS] for stretch in STRETCHES for own in [np.flatnonzero(stretch_of == stretch)] for at in range(0, len(own), TARGETS)]

    def candidates(words: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """``(begin, end, passage, cosine)`` of stretches near a passage."""
        sums = sum(vectors[words[at::STEP]] for at in range(STEP)).astype(np.float64).cumsum(axis=0)
        known = (words > 0).reshape(-1, STEP).sum(axis=1).cumsum()
        for own in groups:
            stretch = stretch_of[own[0]]
            long, step = stretch // STEP, max(1, stretch // STEP // 4)
            ends = np.arange(long, len(sums), step)
            ends = ends[known[ends] - known[ends - long] >= LEAST_IN_ORDER * lengths[own].min()]
            here = (sums[ends] - sums[ends - long]).astype(np.float32)
            here /= np.maximum(np.linalg.norm(here, axis=1, keepdims=True), 1e-9)
            cosines = here @ targets[own].T
            for row, column in np.argwhere(cosines >= LEAST_COSINE):
                end = (int(ends[row]) + 1) * STEP
                yield end - int(stretch), end, int(own[column]), float(cosines[row, column])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pad = STRETCHES[-1]

        def leaks(doc_ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
            starts = np.cumsum([pad, *(len(text) + pad for text in texts)])
            words = np.zeros(-(-(int(starts[-1]) + pad) // STEP) * STEP, np.int64)
            for start, text in zip(starts, texts):
                words[start : start + len(text)] = text
            begins, ends = starts.tolist(), [start + len(text) for start, text in zip(starts.tolist(), texts)]
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for begin, end, passage, cosine in candidates(words):
                doc = min(max(0, bisect_right(begins, (begin + end) // 2) - 1), len(texts) - 1)
                around = words[max(begin - STEP * 4, begins[doc]) : min(end + STEP * 4, ends[doc])].tolist()
                answered = len(answers[passage].intersection(around)) / len(answers[passage])
                if answered < LEAST_ANSWER:
                    continue
                ordered = in_order(around, places[passage], int(lengths[passage])) / int(lengths[passage])
                if ordered >= LEAST_IN_ORDER:
                    key = doc, passages.item_ids[passage]
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (ordered, answered, cosine))
            columns = [[doc_ids[doc] for doc, _ in best], [item for _, item in best], *([value[k] for value in best.values()] for k in range(3))]
            kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, kinds)], ["doc_id", "item_id", "in_order", "answered", "cosine"])

        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        for batch in batches:
            for doc_id, words in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(np.frombuffer(words.as_py(), "<u4"))
                if sum(map(len, texts[-1:])) + len(texts) * pad >= BATCH_WORDS or len(texts) >= 128:
                    yield leaks(doc_ids, texts)
                    doc_ids, texts = [], []
        if texts:
            yield leaks(doc_ids, texts)

    return each


def find_leaks(documents: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(doc_id, item_id, in_order, answered, cosine)`` per document and benchmark item found in it.

    ``in_order`` is the share of the item's words that stand in the document in order,
    ``answered`` that of the rarer half of its words. Items of over 64 words are found by any of their
    parts. Null and empty texts and items match nothing; rows that share an id share their
    findings; an empty table or benchmark gives no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    shape = "doc_id long, item_id long, in_order double, answered double, cosine double"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = F.ceil(F.count("*") / block_items).cast("int")
    n_blocks = items.agg(blocks).first()[0]
    found = spark.createDataFrame([], shape)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()  # about block_items rows
        passages = Passages([tuple(row) for row in sorted(rows)])
        if not passages.words:
            continue
        encoded = store(_encoded(documents, passages), "benchmark-words", compression="zstd")
        rarity = _rarity(encoded, len(passages.numbers))
        vectors = latent_words(encoded, passages, rarity)
        found = found.union(encoded.mapInArrow(_searcher(passages, rarity, vectors), shape))
    return found.groupBy("doc_id", "item_id").agg(*(F.max(name).alias(name) for name in ("in_order", "answered", "cosine")))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; null ids stay."""
    leaking = store(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaking-documents")
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)


def run_find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
