"""What each of several text filters removes, alone and after the others, in every order.

A document's fate depends only on which filters it fails. So the corpus is reduced to counts
per part and set of failed filters, 32 cells for five filters, and everything else follows
from those cells.

How many documents survive each set of filters comes from a walk over all sets in Gray-code
order: one filter is switched on or off at a time. Every cell counts the active filters that
it fails. Where that count leaves zero, the cell's documents drop out of the running total of
survivors; where it returns to zero, they come back. A filter's effect at any step of any
order is the difference of two of those stored totals.

Duplicates need no join: every text names its first document, and the other documents with
that text are the difference to all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents, store

#: Few words, repetitive words, shouting, markup signs, and a text that an earlier document has.
FILTERS = "ABCDE"
LEAST_WORDS = 200
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes of UTF-8 that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))
COPY = 1 << FILTERS.index("E")
COUNTS = ("n", "n_good", "n_toxic")
MOST_FILTERS = 8


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * len(text.translate(None, CONTINUED)),
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column(2)]
        masks = pa.array([failed_filters(text) for text in texts], pa.int32())
        digests = pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), masks, digests], ["doc_id", "part", "mask", "digest"])


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, n, n_good, n_toxic)``: documents per source and set of failed filters.

    ``documents`` has ``doc_id, text, source``; a null text is empty and a null source is the
    part ``''``. ``labels (doc_id, quality, toxic)`` tells good and toxic documents; those
    without a label are neither. Of rows with equal texts only one passes filter E: the one
    with the smallest ``doc_id``, nulls last. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    marked = texts.mapInArrow(_marked, "doc_id long, part string, mask int, digest binary")
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("n_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("n_toxic"),
    )
    labelled = marked.join(known, "doc_id", "left").select(
        "digest", F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "mask", F.lit(1).alias("n"), *(F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS[1:])
    )
    rows = store(labelled, "failed-filters")
    own = [name for name in rows.columns if name != "digest"]
    everyone = rows.groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in COUNTS))
    first = rows.groupBy("digest").agg(F.min(F.struct(*own)).alias("first")).select("first.*")
    firsts = first.groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in COUNTS))
    as_copies = F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask")
    moved = firsts.select("part", as_copies, *((-F.col(name)).alias(name) for name in COUNTS))
    cells = firsts.union(moved).union(everyone.select("part", as_copies, *COUNTS))
    return cells.groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in COUNTS)).where("n > 0")


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every set of filters, from ``cells[mask]``; both may hold several counts."""
    masks = np.arange(len(cells))
    active_failures = np.zeros(len(cells), np.int64)
    left = np.zeros_like(cells)
    running, state = cells.sum(axis=0), 0
    left[0] = running
    for step in range(1, len(cells)):
        bit = step & -step
        state ^= bit
        change = 1 if state & bit else -1
        before = active_failures == 0
        active_failures[(masks & bit) > 0] += change
        after = active_failures == 0
        running = running - cells[before & ~after].sum(axis=0) + cells[after & ~before].sum(axis=0)
        left[state] = running
    return left


def order_steps(cells: np.ndarray, names: str) -> dict[str, list]:
    """Columns with one value per order of the filters and step, from ``cells[mask] = (n, good, toxic)``."""
    left = survivors(cells)
    states, bits = np.arange(len(cells)), [1 << number for number in range(len(names))]
    every, filters = len(cells) - 1, len(names)
    failing = [int(cells[(states & bit) > 0, 0].sum()) for bit in bits]
    unique = [int(left[every & ~bit, 0] - left[every, 0]) for bit in bits]
    # A set of k filters stands before a given one in k! (filters - 1 - k)! orders.
    shapley = [
        sum(factorial(k := int(state).bit_count()) * factorial(filters - 1 - k) * int(left[state, 0] - left[state | bit, 0]) for state in states if not state & bit)
        for bit in bits
    ]
    found: dict[str, list] = {name: [] for name in ("filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")}
    for order in permutations(range(filters)):
        state, label = 0, "".join(names[number] for number in order)
        for step, number in enumerate(order, 1):
            after = state | bits[number]
            removed, good, toxic = (int(lost) for lost in left[state] - left[after])
            row = label, step, int(left[after, 0]), removed, failing[number] - removed, unique[number], good, toxic, shapley[number]
            for column, value in zip(found.values(), row):
                column.append(value)
            state = after
    return found


def filter_interactions(cells: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from ``(part, mask, n, n_good, n_toxic)``.

    Bit k of ``mask`` stands for the k-th letter of ``names``, of which there are up to eight.
    ``kept`` counts the documents left after the step and ``removed`` those that it takes away;
    ``good_lost`` and ``toxic_lost`` are the labelled ones among these. ``redundant`` counts
    documents that fail the filter but went earlier, ``unique_fails`` those that fail no other,
    and ``shapley`` sums what the filter removes over all orders. No cells give no rows.
    """
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"give one to {MOST_FILTERS} filters")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.zeros((1 << len(names), len(COUNTS)), np.int64)
                for cell in held:
                    table[cell["mask"]] = [cell[name] for name in COUNTS]
                steps = order_steps(table, names)
                whole = {"part": [part] * len(steps["step"]), **steps}
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int32() if name == "step" else None) for name, column in whole.items()], list(whole))

    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    gathered = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))  # at most one per mask
    return gathered.mapInArrow(each, f"part string, filter_order string, step int, {counts}")


def run_audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters act on every source's documents, in all 120 orders."""
    return filter_interactions(failure_cells(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")))
