"""Resampling towards a target corpus against a plain computation, on rows made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ratingscope.llm import resampling

DOCUMENT = "doc_id long, text string, rank string, part int, score string"


def plain_result(documents, target, percent):
    lower = str.maketrans({chr(65 + n): chr(97 + n) for n in range(26)})
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    own = Counter(bucket(word) for _, text in documents for word in words(text))
    wanted = Counter(bucket(word) for text in target for word in words(text))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))))
    found, entrants = {}, []
    for doc_id, text in documents:
        held = words(text)
        weight = math.floor(sum(gain(bucket(word)) for word in held) / len(held)) if held else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found[doc_id] = [len(held), weight, score, None]
        if len(held) >= 20:
            entrants.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(entrants)[: percent * len(entrants) // 100], 1):
        found[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in found.items()}


def test_draw_matches_a_plain_computation(spark):
    rng = random.Random(2)
    vocabulary = ["Été", "x1", "the", "of", "ß", *("w" + str(n) for n in range(300))]
    text = lambda low, high, n: rng.choice(["; ", "_", " "]).join(rng.choice(vocabulary[low:high]) for _ in range(n))
    documents = [(n, text(0, rng.choice([20, 300]), rng.randint(0, 90))) for n in range(400)] + [(900, None), (901, "")]
    target = [text(0, 20, 40) for _ in range(10)] + [None]
    frame = spark.createDataFrame([(*row, "r", 1, "s") for row in documents], DOCUMENT).repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=25).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == plain_result(documents, target, 25)
    assert len(found) == len(documents)


@pytest.mark.parametrize("spread", [3, 10**9])
def test_cutoff_is_exact_with_and_without_ties(spark, spread):
    rng = random.Random(spread)
    values = [rng.randint(-spread, spread) for _ in range(700)]
    frame = spark.createDataFrame([(value,) for value in [*values, None]], "score long").repartition(7)
    for n in (1, 2, 350, 699, 700):
        cutoff = sorted(values, reverse=True)[n - 1]
        assert resampling.nth_largest(frame, n) == (cutoff, sum(value > cutoff for value in values))
    with pytest.raises(ValueError):
        resampling.nth_largest(frame, 701)


def test_runs_of_several_words_and_odd_tables(spark):
    assert resampling.features_of([b"a", b"b", b"a", b"b"], 2) == {b"a": 2, b"b": 2, b"a b": 2, b"b a": 1}
    text = "one two three four " * 6
    frame = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    target = spark.createDataFrame([(None,)], "text string")
    found = resampling.resample(frame, target, percent=50, run_words=2).collect()
    assert sorted((row["doc_id"] or 0, row["n_features"], row["rank"] or 0) for row in found) == [(0, 47, 0), (1, 47, 1), (1, 47, 2), (2, 0, 0)]
    assert resampling.resample(frame.limit(0), target).count() == 0
