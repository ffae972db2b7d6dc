"""The language of a text, by a string kernel over its character n-grams.

Two texts are as alike as the share of n-grams of one to three characters that both hold,
however often (a blended-spectrum presence kernel, scaled by both texts' sizes). A classifier
by kernel ridge regression is learned per language, one against the rest. It compares a text
with a few hundred landmark texts instead of the whole training set (Nyström's method).

A long text holds nearly every n-gram, so texts are taken in pieces of 2,000 characters and
a text's score is the mean of its pieces' scores, weighted by their length. The pieces of a
batch are scored together, by one product with the landmarks and one with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents

PIECE_CHARS = 2_000
GRAM_CHARS = 3
#: N-grams are numbered by a hash; a few thousand are in use, so they rarely meet.
BUCKETS = 1 << 16
#: Texts per language that the classifier learns from, and those of them that are landmarks.
FIT_TEXTS = 1_000
LANDMARKS = 32
RIDGE = 1e-2
UNKNOWN = "und"
BATCH_PIECES = 128


def pieces_of(text: str) -> list[str]:
    """Pieces of ``PIECE_CHARS`` characters; each but the last goes on so far that no n-gram is cut."""
    return [text[at : at + PIECE_CHARS + GRAM_CHARS - 1] for at in range(0, max(1, len(text)), PIECE_CHARS)]


def gram_numbers(piece: str) -> np.ndarray:
    """The numbers of the n-grams of ``piece``; digits and ASCII signs count as blanks."""
    points = np.frombuffer(piece.lower().encode("utf-32-le", "replace"), "<u4").copy()
    points[points < ord("a")] = ord(" ")
    grams, found = np.zeros(len(points) + 1, np.uint32), []
    for _ in range(GRAM_CHARS):
        grams = grams[: len(points)] * np.uint32(0x01000193) + points + np.uint32(1)
        found.append(grams * np.uint32(0x9E3779B1) >> np.uint32(16))
        grams, points = grams[:-1], points[1:]
    return np.concatenate(found)


def presence(pieces: list[str]) -> np.ndarray:
    """One row per piece, with a one for every n-gram that it holds."""
    held = np.zeros((len(pieces), BUCKETS), np.uint8)
    for row, piece in zip(held, pieces):
        row[gram_numbers(piece)] = 1
    return held


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: N-grams that a landmark holds, and which landmark holds which, scaled by its size.
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, pieces: list[str]) -> np.ndarray:
        held = presence(pieces)
        sizes = np.sqrt(np.maximum(1, np.count_nonzero(held, axis=1))).astype(np.float32)
        return held[:, self.grams].astype(np.float32) @ self.landmarks / sizes[:, None]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Per text and language, near 1 if the text is in it and near -1 if not."""
        pieces = [(number, piece) for number, text in enumerate(texts) for piece in pieces_of(text)]
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for at in range(0, len(pieces), BATCH_PIECES):
            owners, batch = zip(*pieces[at : at + BATCH_PIECES])
            sizes = np.array([len(piece) for piece in batch])
            np.add.at(total, list(owners), self.kernel(list(batch)) @ self.weights * sizes[:, None])
            np.add.at(length, list(owners), sizes)
        return total / np.maximum(1, length)[:, None]


def fit_classifiers(examples: list[tuple[str, str]], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from ``(language, text)`` pairs; ``landmarks`` texts of each language serve as such."""
    languages = sorted({language for language, _ in examples})
    chosen = [text for language in languages for text in [text for own, text in examples if own == language][:landmarks]]
    held = presence(chosen)
    grams = np.flatnonzero(held.any(axis=0))
    scaled = (held[:, grams] / np.sqrt(np.maximum(1, held.sum(axis=1, dtype=np.int64)))[:, None]).astype(np.float32).T
    model = LanguageModel(languages, grams, scaled, np.zeros((len(chosen), len(languages)), np.float32))
    if not examples:
        return model
    among = scaled.astype(np.float64).T @ scaled
    known = np.concatenate([model.kernel([text for _, text in examples[at : at + BATCH_PIECES]]) for at in range(0, len(examples), BATCH_PIECES)]).astype(np.float64)
    own = np.array([language for language, _ in examples])
    wanted = np.where(own[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    squares = known.T @ known / len(examples) + ridge * among + 1e-9 * np.eye(len(among))
    return LanguageModel(languages, grams, scaled, np.linalg.solve(squares, known.T @ wanted / len(examples)).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame, fit_texts: int = FIT_TEXTS, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn the languages of ``labelled (doc_id, text, lang)``.

    The classifier is fitted on about ``fit_texts`` texts per language, one piece of each,
    chosen by a hash. Equal pieces count once, and rows without a language or a letter don't
    count. The driver holds one row per language and the chosen pieces.
    """
    usable = labelled.where(F.col("lang").isNotNull())
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return fit_classifiers([])
    rates = F.create_map(*(F.lit(part) for lang, n in counts.items() for part in (lang, min(1.0, fit_texts / n))))
    draw = F.xxhash64("doc_id", "text")
    chosen = usable.where(has_letter(F.col("text")) & (F.pmod(draw, F.lit(1 << 30)) < rates[F.col("lang")] * (1 << 30)))
    pieces = F.greatest(F.lit(1), F.ceil(F.length("text") / PIECE_CHARS))
    begin = F.pmod(F.shiftright(draw, 32), pieces) * PIECE_CHARS + 1
    piece = F.substring("text", begin.cast("int"), F.lit(PIECE_CHARS))
    rows = chosen.select("lang", piece.alias("piece")).distinct().withColumn("draw", F.xxhash64("piece")).collect()
    return fit_classifiers([(row["lang"], row["piece"]) for row in sorted(rows, key=lambda row: (row["draw"], row["lang"]))], landmarks)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``documents (doc_id, text)``.

    ``score`` runs from 0 to 1. A text that is null or holds no letter is ``und`` with score
    0, and so is every text if the model knows no language. Repeated rows are judged one by
    one, other columns are ignored, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column(1).to_pylist()
                readable = [number for number, text in enumerate(texts) if text is not None and known.languages]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                found = known.scores([texts[number] for number in readable]) if readable else []
                for number, row in zip(readable, found):
                    best = int(row.argmax())
                    names[number], scores[number] = known.languages[best], float(np.clip((1 + row[best]) / 2, 0, 1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    text = F.col("text").cast("string")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(has_letter(text), text).alias("text"))
    return texts.mapInArrow(each, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by their id, that the classifier never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    documents = read_documents(spark, data_dir)
    model = fit_languages(documents.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(documents, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
