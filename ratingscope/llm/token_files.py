"""Token ids in binary files that give any token without decoding a block.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of every id, and a
bitmap tells which ids go on; level 1 holds the next chunk of just those, and so on. Small
ids take one byte. The position of a token's next chunk is the number of continuation bits
before it, which a directory of counts per 512 bits gives in constant time.

A file's layout, all numbers little-endian:

    magic "TOKDAC1\\n", then unsigned 64-bit: levels, documents, ids
    document ids (signed 64-bit) and null flags (8-bit), one per document
    first id of each document and the end of the last (unsigned 64-bit)
    per level: number of chunks (unsigned 64-bit), chunks (8-bit), bitmap (8-bit, lowest
    bit first, padded to 64 bytes), counts before each 512 bits (unsigned 64-bit)

Documents are sorted by id over all files, and a document lies in one file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.storage import open_store, publish, read_documents, store
from ratingscope.llm.tokens import TextEncoder, text_encoder, tokenizer_path
from ratingscope.session import new_run_dir

MAGIC = b"TOKDAC1\n"
BLOCK_BITS = 512
FILE_IDS = 4_000_000
FILES = "file string, part int, number int, n_docs long, n_ids long"


def _bytes_of(values, kind: str) -> bytes:
    return np.asarray(values, kind).tobytes()


def encode_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> list[bytes]:
    """The parts of a file with these documents; ``ids`` holds all their tokens in a row."""
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (BLOCK_BITS // 8)))
        in_block = np.bitwise_count(bitmap.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.uint64)
        counts = np.concatenate([[0], np.cumsum(in_block)])
        levels += [_bytes_of([len(rest)], "<u8"), _bytes_of(rest & 0xFF, "u1"), bitmap.tobytes(), _bytes_of(counts, "<u8")]
        rest = rest[more] >> 8
    head = [MAGIC, _bytes_of([len(levels) // 4, len(doc_ids), len(ids)], "<u8")]
    documents = [_bytes_of([doc or 0 for doc in doc_ids], "<i8"), _bytes_of([doc is None for doc in doc_ids], "u1")]
    return [*head, *documents, _bytes_of(np.cumsum([0, *lengths]), "<u8"), *levels]


class TokenFile:
    """Reads one file; every array is a view of its bytes."""

    def __init__(self, data: bytes):
        self.data, self.at = data, len(MAGIC)
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        levels, documents, self.n_ids = map(int, self._next(3, "<u8"))
        numbers, missing = self._next(documents, "<i8"), self._next(documents, "u1")
        self.doc_ids = [None if gone else int(number) for number, gone in zip(numbers, missing)]
        self.starts = self._next(documents + 1, "<u8").astype(np.int64)
        self.levels = []
        for _ in range(levels):
            size = int(self._next(1, "<u8")[0])
            blocks = -(-size // BLOCK_BITS)
            self.levels.append((self._next(size, "u1"), self._next(blocks * BLOCK_BITS // 8, "u1"), self._next(blocks + 1, "<u8")))

    def _next(self, n: int, kind: str) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def _continued_before(self, level: int, at: int) -> int:
        _, bitmap, counts = self.levels[level]
        block, byte = at // BLOCK_BITS, at // 8
        whole = int(np.bitwise_count(bitmap[block * BLOCK_BITS // 8 : byte]).sum())
        part = int(bitmap[byte] & ((1 << at % 8) - 1)).bit_count() if at % 8 else 0
        return int(counts[block]) + whole + part

    def token(self, at: int) -> int:
        """The id at place ``at`` of the file."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[at]) << 8 * level
            if not bitmap[at // 8] >> at % 8 & 1:
                break
            at = self._continued_before(level, at)
        return value

    def tokens(self, begin: int, end: int) -> np.ndarray:
        """The ids at places ``begin`` to ``end``, read from their own chunks only."""
        value, places = np.zeros(end - begin, "<u4"), np.arange(end - begin)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if begin == end:
                break
            value[places] |= chunks[begin:end].astype("<u4") << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[begin // 8 : -(-end // 8)], bitorder="little")
            more = bits[begin % 8 : begin % 8 + end - begin].astype(bool)
            begin = self._continued_before(level, begin)
            places, end = places[more], begin + int(more.sum())
        return value

    def document(self, number: int) -> np.ndarray:
        return self.tokens(int(self.starts[number]), int(self.starts[number + 1]))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None, file_ids: int = FILE_IDS) -> DataFrame:
    """Write the ids of ``documents (doc_id, text)`` in order of ``doc_id`` to files of about ``file_ids`` ids.

    Returns ``(file, part, number, n_docs, n_ids)``; ``part`` and ``number`` order the files.
    """
    path = tokenizer or tokenizer_path()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with text_encoder(path) as encoder:
            yield from files(encoder, batches)

    def files(encoder: TextEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        found: list[bytes] = []
        held = 0

        def finished() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), "<u4")
            file = publish(folder, f"tokens-{part:06d}-{number:06d}.dac", encode_file(doc_ids, [len(one) // 4 for one in found], ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([file]), pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(doc_ids)]), pa.array([len(ids)])],
                ["file", "part", "number", "n_docs", "n_ids"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                found.append(encoder.encode(text.as_py()))
                held += len(found[-1]) // 4
                if held >= file_ids:
                    yield finished()
                    doc_ids, found, held, number = [], [], 0, number + 1
        if found:
            yield finished()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(ordered.mapInArrow(each, FILES), "token-file-list")


def _documents_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        files, path = open_store(row["file"])
        with files.open_input_stream(path) as source:
            tokens = TokenFile(source.read())
        checks = [zlib.crc32(tokens.document(number)) for number in range(len(tokens.doc_ids))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(tokens.doc_ids, pa.int64()), pa.array(tokens.starts[:-1] + row["before"]), pa.array(np.diff(tokens.starts)), pa.array(checks, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, as read from the files.

    ``start`` counts the ids of all documents before it. One row per file is ordered for
    that, not the documents.
    """
    before = F.sum("n_ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_ids")
    placed = store(files.select("file", before.alias("before")), "token-file-starts")
    spread = placed.repartition(placed.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(_documents_in, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(documents: DataFrame, tokenizer: str | None = None, file_ids: int = FILE_IDS) -> DataFrame:
    """Write the token files of ``documents`` and read them back.

    Each document ends with the end id, so null and empty texts are one id long. A null
    ``doc_id`` sorts first; repeated ids and rows are documents of their own, in any order
    among themselves. Other columns are ignored. An empty table gives no files and no rows.
    """
    return read_token_files(write_token_files(documents, new_run_dir(documents.sparkSession, "token-files"), tokenizer, file_ids))


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return encode_documents(read_documents(spark, data_dir))
