"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits: each is 1 if it is set in over half of the hashes of the text's
word shingles. Two documents are linked if their fingerprints differ in at most
``max_bits`` bits, and linked documents form a component.

Links are found with an inverted index over byte positions. Up to four differing bits
touch at most four of the eight bytes, so a linked pair shares at least four bytes at
their positions. Of any four positions, one of twenty chosen triples has three, so every
linked pair meets in the posting list of a triple's bytes; those lists are short, where a
list for a single byte would hold a 256th of the corpus. Within a list the shared
positional bytes of each pair are tallied, pairs below the guaranteed minimum are left
out, and the bits of the others are counted.

Only distinct fingerprints are indexed, so exact copies cost nothing. A long posting list
is split into blocks that are compared two at a time, and a comparison returns a spanning
forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.components import connected_components
from ratingscope.llm.storage import read_documents, store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK_ROWS = 1024
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number; zero without a word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    last = ends[words_per_shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, last)), "<u8", len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` per row; a null text counts as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py() or b"", words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(each, "doc_id long, bits long")


def position_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions, of which any four positions contain one.

    The positions form three classes. A triple is taken if it lies in one class, or has two
    positions in a class and the third in the next class.
    """
    chosen = []
    for triple in combinations(range(8), 3):
        a, b, c = sorted(position % 3 for position in triple)
        if a == c or (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3):
            chosen.append(triple)
    return chosen


def _posting_keys(bits: Column) -> Column:
    byte = [F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255)) for position in range(8)]
    return F.array(
        *(
            F.lit(number << 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c]
            for number, (a, b, c) in enumerate(position_triples())
        )
    )


def _linked(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in few enough bits."""
    differing = np.ascontiguousarray(one ^ other)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    linked = shared >= 8 - max_bits
    linked[linked] = np.bitwise_count(differing[linked].view(np.uint64)) <= max_bits
    return linked


def _spanning_forest(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the links among ``bits`` connect, one less than nodes."""
    left = np.unique(bits)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = _linked(left, node, max_bits)
            yield from ((int(node), int(other)) for other in left[near])
            reached.extend(left[near])
            left = left[~near]


def _links_in_lists(max_bits: int, short: int = 8):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            begins = np.flatnonzero(np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]) if len(rows) else np.empty(0, np.int64)
            sizes = np.diff(np.r_[begins, len(rows)])
            own_size = np.repeat(sizes, sizes)
            own_list = np.repeat(np.arange(len(sizes)), sizes)
            found = []
            for step in range(1, short):  # short lists: every pair, all lists at once
                a = np.flatnonzero((own_size[:-step] <= short) & (own_list[:-step] == own_list[step:])) if len(rows) > step else []
                if len(a):
                    near = _linked(rows[a, 3], rows[a + step, 3], max_bits)
                    found.append(np.column_stack([rows[a[near], 3], rows[a[near] + step, 3]]))
            for k in np.flatnonzero(sizes > short):
                forest = list(_spanning_forest(rows[begins[k] : begins[k] + sizes[k], 3], max_bits))
                found.append(np.array(forest, np.int64).reshape(-1, 2))
            pairs = np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([held, np.column_stack([column.to_numpy() for column in batch.columns])])
            if not len(rows):
                continue
            whole = len(rows) - int((rows[::-1, :3] == rows[-1, :3]).all(axis=1).cumprod().sum())
            held = rows[whole:]  # the last list may go on in the next batch
            yield links(rows[:whole])
        yield links(held)

    return each


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints that connect all those within ``max_bits`` bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees links of up to 4 differing bits")
    postings = distinct_bits.select("bits", F.explode(_posting_keys(F.col("bits"))).alias("list"))
    long_lists = store(
        postings.groupBy("list").agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
        .select("list", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")),
        "long-posting-lists",
    )
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: block != F.col("own"))
    pairs = F.transform(others, lambda block: F.struct(F.least("own", block).alias("low"), F.greatest("own", block).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    placed = (
        postings.join(long_lists, "list", "left")
        .withColumn("own", own)
        .withColumn("pair", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)))
        .select("list", F.col("pair.low").cast("long").alias("low"), F.col("pair.high").cast("long").alias("high"), "bits")
    )
    gathered = placed.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")
    return gathered.mapInArrow(_links_in_lists(max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``documents (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` of the component. Null and blank texts have
    fingerprint zero and are linked like any other. Rows that repeat an id keep their own
    rows. A null id never names a component, unless all ids of it are null. Other columns
    are ignored; an empty table gives an empty result.
    """
    marked = store(fingerprints(documents, words_per_shingle), "fingerprints")
    distinct = store(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store(rooted.join(names, "root").select("bits", "component_id"), "fingerprint-components")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(documents: DataFrame, **settings: int) -> DataFrame:
    """``documents`` without those whose component has a smaller id; null ids stay."""
    groups = near_duplicates(documents, **settings)
    repeated = store(groups.where("doc_id != component_id").select("doc_id").distinct(), "repeated-documents")
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_documents(spark, data_dir))
