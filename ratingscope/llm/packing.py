"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces, with the remainder first. What
matters for packing a piece is its length alone, and there are only as many lengths as a
sequence has tokens. So the packing is worked out on a histogram of lengths, whose size
doesn't depend on the corpus, and the executors then hand out the places.

The histogram is first reduced by dominance: where one set of up to three pieces can take
the place of any other set that holds its longest piece, that sequence is fixed for good.
A pair that fills a sequence exactly is such a set, and so is the best companion where no
two others fit. What remains is packed best fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents, store
from ratingscope.llm.tokens import TextEncoder, text_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, rank long"


@dataclass(frozen=True)
class Run:
    """Places for pieces of one length: ``each`` side by side in every one of ``sequences``."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    each: int = 1


class Packer:
    """Turns counts per length into runs of places, reduction first."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left = size, {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.runs: list[Run] = []
        self.sequences = 0

    def _take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def _fix(self, members: list[int], n: int) -> None:
        offset = 0
        for length in members:
            self.runs.append(Run(length, self.sequences, n, offset))
            self._take(length, n)
            offset += length
        self.sequences += n

    def _largest(self, most: int, used: list[int]) -> int | None:
        """The longest piece of at most ``most`` tokens beside those in ``used``."""
        at = bisect_left(self.lengths, most + 1) - 1
        while at >= 0 and self.left[self.lengths[at]] <= used.count(self.lengths[at]):
            at -= 1
        return self.lengths[at] if at >= 0 else None

    def _smallest(self, used: list[int], n: int) -> list[int]:
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(n - len(found), self.left[length] - used.count(length))
            if len(found) == n:
                break
        return found

    def _dominating(self, longest: int) -> list[int] | None:
        """The set with ``longest`` that can replace every other, if it has up to three pieces."""
        room = self.size - longest
        second = self._largest(room, [longest])
        if second is None or second == room:
            return [longest] if second is None else [longest, second]
        small = self._smallest([longest], 3)
        if len(small) < 2 or small[0] + small[1] > room:
            return [longest, second]
        third = self._largest(room - second, [longest, second])
        if third is None or (len(small) == 3 and sum(small) <= room):
            return None
        # Of any two pieces that fit, the smaller has at most half the room.
        half = self._largest(room // 2, [longest])
        return [longest, second, third] if half is not None and third >= half else None

    def reduce(self) -> None:
        for longest in sorted(self.left, reverse=True):
            while longest in self.left and (members := self._dominating(longest)):
                most = min(self.left[length] // members.count(length) for length in set(members))
                # The set was judged with all its pieces at hand; the last ones are judged anew.
                self._fix(members, most if len(members) < 3 else max(1, most - 2))

    def best_fit(self) -> None:
        open_rooms: list[tuple[int, int, int]] = []  # room, first sequence, sequences
        for length in sorted(self.left, reverse=True):
            n = self.left.pop(length)
            while n:
                at = bisect_left(open_rooms, (length, -1, -1))
                if at < len(open_rooms):
                    room, first, sequences = open_rooms.pop(at)
                else:
                    room, first, sequences = self.size, self.sequences, -(-n // (self.size // length))
                    self.sequences += sequences
                each = min(room // length, n)
                used = min(sequences, n // each)
                self.runs.append(Run(length, first, used, self.size - room, each))
                n -= used * each
                if room > each * length:
                    insort(open_rooms, (room - each * length, first, used))
                if used < sequences:
                    insort(open_rooms, (room, first + used, sequences - used))
        self.lengths = []


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Places for ``counts[length]`` pieces of every length from 1 to ``size``."""
    packer = Packer(counts, size)
    packer.reduce()
    packer.best_fit()
    return packer.runs


def cut_pieces(n_ids: int, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece of a document; only the first may be shorter."""
    first = n_ids % size or min(size, n_ids)
    return [(0, first), *((start, size) for start in range(first, n_ids, size))]


def tokenized_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces with their ids, and their rank among their task's pieces of the same length."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with text_encoder(tokenizer) as encoder:
            yield from pieces(encoder, batches)

    def pieces(encoder: TextEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 256):
                columns: list[list] = [[] for _ in names]
                for doc_id, text in zip(batch.column(0)[at : at + 256].to_pylist(), batch.column(1)[at : at + 256].to_pylist()):
                    ids = encoder.encode(text)
                    for number, (start, length) in enumerate(cut_pieces(len(ids) // 4, size)):
                        row = doc_id, number, start, length, ids[4 * start : 4 * (start + length)], part, seen[length]
                        seen[length] += 1
                        for column, value in zip(columns, row):
                            column.append(value)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, PIECES)


def _placing(runs: list[Run]):
    """Looks up the place of the k-th piece of a length."""
    by_length: dict[int, list[tuple[int, Run]]] = {}
    for run in runs:
        before = by_length.setdefault(run.length, [])
        begin = before[-1][0] + before[-1][1].sequences * before[-1][1].each if before else 0
        before.append((begin, run))
    tables = {length: np.array([(begin, run.first_sequence, run.offset, run.each) for begin, run in found], np.int64) for length, found in by_length.items()}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            place = np.zeros((len(batch), 2), np.int64)
            for one in np.unique(length):
                at, table = length == one, tables[int(one)]
                begin, sequence, offset, side_by_side = table[np.searchsorted(table[:, 0], rank[at], "right") - 1].T
                across, beside = np.divmod(rank[at] - begin, side_by_side)
                place[at] = np.column_stack([sequence + across, offset + beside * one])
            kept = [batch.column(name) for name in ("part", "length", "task_rank")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(place[:, 0]), pa.array(place[:, 1])], ["part", "length", "rank", "sequence_id", "offset"])

    return each


def packed_pieces(documents: DataFrame, tokenizer: str | None, size: int) -> tuple[DataFrame, DataFrame]:
    """The stored pieces and their places, both keyed by ``part``, ``length`` and ``rank``."""
    pieces = store(tokenized_pieces(documents, tokenizer or tokenizer_path(), size), "token-pieces", compression="zstd")
    counts = store(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    runs = pack_lengths(histogram, size)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    earlier = F.sum("n").over(before) - F.col("n")
    offsets = store(counts.select("part", "length", earlier.alias("earlier")), "rank-offsets")
    keys = pieces.select("part", "length", "rank").join(offsets, ["part", "length"])
    ranked = keys.select("part", "length", F.col("rank").alias("task_rank"), (F.col("rank") + F.col("earlier")).alias("rank"))
    places = store(ranked.mapInArrow(_placing(runs), "part int, length int, rank long, sequence_id long, offset long"), "piece-places")
    return pieces, places


def _placed(pieces: DataFrame, places: DataFrame, content: str) -> DataFrame:
    joined = pieces.join(places, ["part", "length", "rank"])
    return joined.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), content, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of ``documents (doc_id, text)`` with its ids and its place in a sequence.

    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)``; ``ids`` are
    little-endian unsigned 32-bit numbers. Each document ends with the end id, so null and
    empty texts are pieces of one token. Repeated rows and ids are packed row by row, other
    columns are ignored, and an empty table gives no sequences. ``tokenizer`` is a file that
    all executors can read.
    """
    return _placed(*packed_pieces(documents, tokenizer, size), "ids")


def place_documents(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """:func:`pack_documents` with a checksum of the ids, taken before the shuffle, in their stead."""
    pieces, places = packed_pieces(documents, tokenizer, size)
    return _placed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), places, "ids_crc32")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' pieces, with a checksum of their ids."""
    return place_documents(read_documents(spark, data_dir))
