"""Removing passages that repeat across documents, by overlapping windows of three pieces.

A line of up to 16 words is a piece. Longer lines are cut after each sentence, and longer
sentences after every 16 words, so a passage of over 50 words is at least four pieces,
however few lines it fills. Every three consecutive pieces are hashed. A window found more
than once in the corpus keeps its first occurrence, in order of document id and place; all
pieces that later occurrences cover are removed. Overlapping windows merge, so a longer
passage goes as a whole. Single short lines that merely recur stay, and so do a few short
sentences in a row within longer lines.

Windows are grouped by their hash with map-side minimums, so a line that stands in a third
of all documents is one row per task in the shuffle. The list of pieces to cut grows with the
corpus, so it meets the texts in a shuffle at every size and is never broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_128_digest

from ratingscope.llm.storage import read_documents, store

WINDOW_PIECES = 3
PIECE_WORDS = 16
#: Thai to Lao, Burmese, Khmer, kana and Chinese characters: written without blanks, two count as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
PIECE = re.compile(rf"(?:\s*(?:[^\s{UNSPACED}]{{1,24}}|[{UNSPACED}]{{1,2}})){{1,{PIECE_WORDS}}}(?:\s+$)?")
SENTENCE_END = re.compile(r"""[.!?\u2026]["')\]\u00bb\u201d]?(?=\s)|[\u3002\uff01\uff1f]""")


def _is_short(text: str) -> bool:
    """Whether ``text`` is one piece. Mostly its words, and its length for overlong ones, tell; else the pattern does."""
    if len(text.split()) + len(text) // 24 <= PIECE_WORDS and (text.isascii() or max(text) < UNSPACED[0]):
        return True
    first = PIECE.match(text)
    return not first or first.end() == len(text)


def line_pieces(line: str) -> list[str]:
    """The pieces of a line, each with the blanks before it; joined they give the line."""
    if _is_short(line):
        return [line]
    ends = [0, *(end.end() for end in SENTENCE_END.finditer(line)), len(line)]
    sentences = [line[begin:end] for begin, end in zip(ends, ends[1:]) if begin < end]
    return [piece for sentence in sentences for piece in ([sentence] if _is_short(sentence) else PIECE.findall(sentence))]


def _windows(width: int):
    """Places and 128-bit hashes of the windows that hold a word; white space around pieces doesn't count.

    Every piece is hashed once, and a window's hash is a sum of its pieces' hashes, each
    multiplied by a number of its place.
    """
    factors = [np.uint64(pow(0x9E3779B97F4A7C15, at + 1, 1 << 64)) for at in range(width)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                texts = [[piece.strip(" \t\r") for line in (text or "").split("\n") for piece in line_pieces(line)] for text in part.column(2).to_pylist()]
                sizes = np.array([len(pieces) for pieces in texts])
                row, place = np.repeat(np.arange(len(texts)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                found = b"".join(xxh3_128_digest(piece.encode("utf-8", "replace")) for pieces in texts for piece in pieces)
                hashes, filled = np.frombuffer(found, "<u8").reshape(-1, 2), np.array([piece != "" for pieces in texts for piece in pieces])
                n = max(0, len(row) - width + 1)
                steps = [slice(at, at + n) for at in range(width)]
                kept = np.flatnonzero((row[:n] == row[len(row) - n :]) & np.any([filled[step] for step in steps], axis=0))
                windows = sum(hashes[step][kept] * factor for step, factor in zip(steps, factors)).view(np.int64)
                own = [part.column(number).take(pa.array(row[kept])) for number in range(2)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(place[kept]), *(pa.array(windows[:, half].copy()) for half in range(2))], ["doc_id", "text_hash", "at", "h1", "h2"])

    return each


def repeated_places(documents: DataFrame, width: int = WINDOW_PIECES) -> DataFrame:
    """``(doc_id, text_hash, places)``: the pieces, from 0, that later occurrences cover."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    shape = StructType([texts.schema["doc_id"], *(StructField(name, LongType()) for name in ("text_hash", "at", "h1", "h2"))])
    windows = store(texts.mapInArrow(_windows(width), shape), "line-windows")
    own = F.struct("doc_id", "text_hash", "at")
    firsts = windows.groupBy("h1", "h2").agg(F.min(own).alias("first"), F.max(own).alias("last"))
    firsts = store(firsts.where("first != last").drop("last"), "repeated-windows")
    later = windows.join(firsts, ["h1", "h2"]).where(own != F.col("first"))
    covered = later.select("doc_id", "text_hash", F.explode(F.sequence(F.col("at"), F.col("at") + width - 1)).alias("at"))
    return covered.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places"))


def without_pieces(text: str, places: list[int]) -> tuple[str, int]:
    """``text`` without the pieces at ``places``, and the number of lines that lost any.

    A few short sentences of a longer line, 16 words at most in a row, are no passage and stay.
    """
    lines = [line_pieces(line) for line in text.split("\n")]
    pieces = [(piece, len(line) > 1) for line in lines for piece in line]
    gone, run = set(places), []
    for at in sorted(gone):
        run.append(at)
        if at + 1 not in gone:
            if any(pieces[place][1] for place in run) and _is_short(" ".join(pieces[place][0] for place in run)):
                gone.difference_update(run)
            run = []
    kept, n_cut, at = [], 0, 0
    for line in lines:
        left = [piece for place, piece in enumerate(line, at) if place not in gone]
        if left:
            kept.append("".join(left).lstrip() if at in gone else "".join(left))
        n_cut += len(left) < len(line)
        at += len(line)
    return "\n".join(kept), n_cut


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_lines", LongType())]))
def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Null where there is nothing to cut."""
    rows = (without_pieces(text.as_py(), gone.as_py()) if gone.is_valid else None for text, gone in zip(texts, places))
    cut = [dict(zip(("text", "n_lines"), row)) if row else None for row in rows]
    return pa.array(cut, pa.struct([("text", pa.string()), ("n_lines", pa.int64())]))


def remove_repeated_lines(documents: DataFrame, width: int = WINDOW_PIECES) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and ``n_removed_lines``.

    ``n_removed_lines`` counts the lines removed in whole or in part. Texts of fewer than
    ``width`` pieces, null and empty texts stay as they are. Within one text, too, the first
    occurrence stays. Rows equal in id and text count as one document and are cut alike;
    rows that share only the id are documents of their own. Other columns are kept; one
    named ``n_removed_lines`` is replaced.
    """
    removed = store(repeated_places(documents, width), "removed-lines")
    kept = [name for name in documents.columns if name != "n_removed_lines"]
    rows = documents.select(F.struct(*kept).alias("row"))  # so no column name can clash
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    joined = rows.join(removed.hint("merge"), same, "left")
    cut = joined.select("row", _cut(F.when(F.col("places").isNotNull(), F.col("row.text")), "places").alias("cut"))
    return cut.select(
        *(F.coalesce("cut.text", "row.text").alias(name) if name == "text" else F.col(f"row.`{name}`") for name in kept),
        F.coalesce("cut.n_lines", F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def run_remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
