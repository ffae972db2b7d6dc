"""Latent Dirichlet allocation by online variational Bayes, many texts at a time in every task.

Texts are lists of word numbers. Spark spreads them over the tasks; a task finds the topics of
its texts in batches of arrays. Only the topics' word weights come to the driver.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package installed: the functions travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A text is settled once a step changes its topics' word counts by less than this on average.
SETTLED = 1e-3
MAX_ROUNDS = 50
#: Texts are padded to the next of these numbers of different words, so that arrays hold many.
WIDTHS = np.array([half << power for power in range(2, 24) for half in (2, 3)])
CELLS = 16_384
LONGEST_STEP = 16
#: How slowly later passes change the topics: pass ``n`` counts ``(DELAY + n) ** -DECAY``.
DELAY, DECAY = 1024, 0.51


@dataclass(frozen=True)
class TopicModel:
    """``weights``: a row per topic, a column per word. ``prior``: each topic's count before any word."""

    weights: np.ndarray
    prior: np.ndarray

    def word_factors(self) -> np.ndarray:
        """Per topic and word, the exponent of the expected log probability; a last column for padding."""
        factors = _exp_digamma(self.weights) / _exp_digamma(self.weights.sum(axis=1, keepdims=True))
        return np.pad(factors, ((0, 0), (0, 1)), constant_values=1.0).astype(np.float32)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    low = x * (x + 3)
    steps = (2 * x + 3) * (2 * low + 2) / (low * (low + 2))  # 1/x + 1/(x+1) + 1/(x+2) + 1/(x+3)
    y = x + 4
    square = 1 / (y * y)
    return y * np.exp(-0.5 / y - square * (1 / 12 - square * (1 / 120 - square / 252)) - steps)


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    square = 1 / (y * y)
    return sum(1 / (x + n) ** 2 for n in range(6)) + 1 / y + square / 2 + square / y * (1 / 6 - square * (1 / 30 - square / 42))


def _padded(terms: pa.ListArray, n_words: int):
    """``(rows, words, counts)`` for texts of like width: each text's different words and how often it has them."""
    text = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
    cell, often = np.unique(text * n_words + terms.flatten().to_numpy(zero_copy_only=False), return_counts=True)
    text, word = np.divmod(cell, n_words)
    different = np.bincount(text, minlength=len(terms))
    place = np.arange(len(text)) - (np.cumsum(different) - different)[text]
    width = np.where(different > 0, WIDTHS[np.searchsorted(WIDTHS, different)], 0)
    for size in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == size)
        chosen = width[text] == size
        at = (np.searchsorted(rows, text[chosen]), place[chosen])
        words, counts = np.full((len(rows), size), n_words), np.zeros((len(rows), size), np.float32)
        words[at], counts[at] = word[chosen], often[chosen]
        yield rows, words, counts


def _chunks(rows: np.ndarray, width: int):
    size = max(CELLS // width, 1)
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _factors_of(factors: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(factors[:, words].transpose(1, 0, 2))


def _per_word(share: np.ndarray, factors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts / (np.matmul(share[:, None, :], factors)[:, 0, :] + np.float32(1e-30))


def _topic_counts(factors: np.ndarray, prior: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many words of each text belong to each topic, the prior included.

    Plain steps creep towards the answer, so every third one starts from where the two before
    it point (squared extrapolation). Texts leave as soon as they are settled.
    """

    def step(found, factors, counts):
        share = _exp_digamma(found)
        return prior + share * np.matmul(factors, _per_word(share, factors, counts)[:, :, None])[:, :, 0]

    prior = prior.astype(np.float32)
    result = prior + counts.sum(axis=1, keepdims=True) / np.float32(len(prior))
    left = np.arange(len(words))
    for _ in range(MAX_ROUNDS):
        unsettled = []
        for rows in _chunks(left, words.shape[1]):
            here, often, found = _factors_of(factors, words[rows]), counts[rows], result[rows]
            for _ in range(4):
                one = step(found, here, often)
                two = step(one, here, often)
                change = one - found
                bend = two - one - change
                length = np.sqrt((change**2).sum(axis=1) / ((bend**2).sum(axis=1) + np.float32(1e-20)))
                length = np.clip(length, 1, LONGEST_STEP)[:, None]
                ahead = found + 2 * length * change + length**2 * bend
                ahead = np.where((ahead < prior).any(axis=1, keepdims=True), two, ahead)
                found = step(ahead, here, often)
            result[rows] = found
            unsettled.append(rows[np.abs(found - ahead).mean(axis=1) >= SETTLED])
        left = np.concatenate(unsettled)
        if not len(left):
            break
    return result


def _learn_pass(texts: DataFrame, model: TopicModel) -> np.ndarray | None:
    """Per topic: the weight of each word in ``texts``, the sum of the log shares, and the number of texts."""
    factors, prior = model.word_factors(), model.prior
    topics, n_words = model.weights.shape

    def sums(batches):
        total = np.zeros((topics, n_words + 3))
        for batch in batches:
            for _, words, counts in _padded(batch.column("terms"), n_words):
                found = _topic_counts(factors, prior, words, counts)
                share = _exp_digamma(found)
                total[:, -2] += np.log(share / _exp_digamma(found.sum(axis=1, keepdims=True))).sum(axis=0, dtype=float)
                total[:, -1] += len(words)
                for rows in _chunks(np.arange(len(words)), words.shape[1]):
                    often = _per_word(share[rows], _factors_of(factors, words[rows]), counts[rows])
                    for topic in range(topics):
                        total[topic, :-2] += np.bincount(words[rows].ravel(), (often * share[rows, topic, None]).ravel(), n_words + 1)
        if total[0, -1]:
            total[:, :-2] *= factors
            yield pa.RecordBatch.from_pydict({"topic": pa.array(range(topics), pa.int32()), "sums": pa.array(list(total))})

    def added(parts: pa.Table) -> pa.Table:
        total = np.sum([part.values.to_numpy() for part in parts["sums"]], axis=0)
        return pa.table({"topic": parts["topic"][:1], "sums": pa.array([total])})

    schema = "topic int, sums array<double>"
    found = texts.select("terms").mapInArrow(sums, schema).groupBy("topic").applyInArrow(added, schema).toArrow().sort_by("topic")
    return np.stack([row.values.to_numpy() for row in found["sums"]]) if found.num_rows else None


def _moved_prior(prior: np.ndarray, log_shares: np.ndarray, pace: float) -> np.ndarray:
    """A Newton step towards the prior under which the mean ``log_shares`` are likeliest."""
    slope = log_shares - np.log(_exp_digamma(prior) / _exp_digamma(prior.sum()))
    bend = -_trigamma(prior)
    shift = (slope / bend).sum() / (1 / _trigamma(prior.sum()) + (1 / bend).sum())
    moved = prior - pace * (slope - shift) / bend
    return moved if (moved > 0).all() else prior


def fit_topics(parts: list[DataFrame], n_words: int, topics: int, passes: int, seed: int) -> TopicModel:
    """Learn ``topics`` from texts ``(terms)``, one of the ``parts`` after the other in each pass."""
    model = TopicModel(np.random.default_rng(seed).gamma(100, 1 / 100, (topics, n_words)), np.full(topics, 1 / topics))
    for number in range(passes):
        found = _learn_pass(parts[number % len(parts)], model)
        if found is None:
            continue
        pace = (DELAY + number + 1) ** -DECAY
        weights = (1 - pace) * model.weights + pace * (found[:, :n_words] * len(parts) + 1 / topics)
        model = TopicModel(weights, _moved_prior(model.prior, found[:, -2] / found[:, -1], pace))
    return model


def with_topic_shares(texts: DataFrame, model: TopicModel) -> DataFrame:
    """``texts`` with ``topic_shares`` in place of ``terms``; a text without terms belongs to all topics alike."""
    factors, prior = model.word_factors(), model.prior
    topics, n_words = model.weights.shape

    def shares(batches):
        for batch in batches:
            result = np.full((batch.num_rows, topics), 1 / topics)
            for rows, words, counts in _padded(batch.column("terms"), n_words):
                found = _topic_counts(factors, prior, words, counts).astype(float)
                result[rows] = found / found.sum(axis=1, keepdims=True)
            column = pa.ListArray.from_arrays(np.arange(len(result) + 1, dtype=np.int32) * topics, result.ravel())
            yield batch.drop_columns(["terms"]).append_column("topic_shares", column)

    kept = texts.drop("terms")
    return texts.select(*kept.columns, "terms").mapInArrow(shares, kept.withColumn("topic_shares", F.array(F.lit(0.0))).schema)
