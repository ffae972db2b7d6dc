"""Language identification on texts made up for the tests."""

import random
import zlib

from pyspark.sql import functions as F

from ratingscope.llm import language

ENDINGS = {"x": "ation ing the of ", "y": "ung der sch ein ", "z": "это что как не "}
DOCUMENT = "doc_id long, text string, lang string, source string, score string"


def text_in(name: str, seed: int, n_words: int) -> str:
    """Words that end the way their made-up language likes."""
    rng, endings = random.Random(seed), ENDINGS[name].split()
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(0, 4))) + rng.choice(endings) for _ in range(n_words))


def test_held_out_documents_are_told_apart(spark):
    rows = [(n, text_in("xyz"[n % 3], n, 5 + n % 200), "xyz"[n % 3], "s", "old") for n in range(600)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    model = language.fit_languages(frame.where(~language.is_held_out(F.col("doc_id"))), fit_texts=60, landmarks=10)
    found = {row["doc_id"]: row for row in language.identify_languages(frame, model).collect()}
    held_out = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2]
    assert len(found) == 600 and len(held_out) > 100
    assert sum(found[n]["lang_pred"] == lang for n, _, lang, *_ in held_out) >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_odd_texts_and_tables(spark):
    long_text = text_in("x", 1, 40_000)
    rows = [(1, None), (2, ""), (3, " 12 !?\n"), (4, long_text), (5, "\U0001f600"), (None, text_in("y", 2, 50)), (6, "a"), (6, "a")]
    known = spark.createDataFrame([(n, text_in("xy"[n % 2], n, 80), "xy"[n % 2] if n < 50 else None, "s", "") for n in range(60)], DOCUMENT)
    frame = spark.createDataFrame([(n, text, None, None, None) for n, text in rows], DOCUMENT)
    model = language.fit_languages(known)
    found = language.identify_languages(frame, model).collect()
    names = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in found}
    assert len(found) == len(rows) and [names[n] for n in (1, 2, 3, 5)] == [("und", 0.0)] * 4
    assert names[4][0] == "x" and names[None][0] == "y" and names[6][0] in "xy"
    nothing = language.fit_languages(frame)
    assert {row["lang_pred"] for row in language.identify_languages(frame, nothing).collect()} == {"und"}
    assert language.identify_languages(frame.limit(0), model).count() == 0


def test_kernel_counts_shared_grams():
    grams = lambda text: {text[at : at + width] for width in (1, 2, 3) for at in range(len(text) - width + 1)}
    texts = ["the cat", "a hat", "zzz"]
    model = language.fit_classifiers([("x", text) for text in texts], landmarks=3)
    for row, one in zip(model.kernel(texts), texts):
        for found, other in zip(row, texts):
            expected = len(grams(one) & grams(other)) / (len(grams(one)) * len(grams(other))) ** 0.5
            assert abs(found - expected) < 1e-5


def test_pieces_cut_no_gram():
    text = "".join(chr(ord("a") + n % 26) for n in range(2 * language.PIECE_CHARS + 1))
    assert [len(piece) for piece in language.pieces_of(text)] == [language.PIECE_CHARS + 2, language.PIECE_CHARS + 1, 1]
