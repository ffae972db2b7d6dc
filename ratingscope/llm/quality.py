"""Heuristic quality rules, run as a cascade that stops at the first rule a text fails.

Every rule is a test on the text alone. What a rule costs and how many texts it turns away
are measured on a bounded sample, and the rules then run in order of rejections per second
of work, so that most junk is gone before the dear rules see it. The order changes the
time taken, never the verdict: a text is kept if it passes all rules.

All measures are built-in functions, evaluated inside the scan's own tasks without a
shuffle. Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import read_documents, store

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _removed(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def word_characters(text: Column) -> Column:
    """Characters outside white space."""
    return F.length(text) - _removed(text, f"[^{SPACE}]+")


def symbol_count(text: Column) -> Column:
    return _removed(text, f"[^{SYMBOLS}]+")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))


def repeated_lines(lines: Column) -> Column:
    """Lines equal to an earlier one."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside a window of ``width`` words that occurs again in the text.

    Windows are compared by 64-bit hash. Most texts repeat none, which a distinct count
    tells. Otherwise the hashes are sorted with their places, equal neighbours give the
    places of repeated windows, and overlapping windows count each word once.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
        again = _with(placed, lambda rows: F.filter(rows, lambda row, k: (
            ((k > 0) & (F.get(rows, k - 1)["value"] == row["value"])).__or__(F.coalesce(F.get(rows, k + 1)["value"] == row["value"], F.lit(False)))
        )))
        starts = F.array_sort(F.transform(again, lambda row: row["at"]))
        gaps = _with(starts, lambda places: F.transform(places, lambda at, k: F.least(F.lit(width), F.coalesce(F.get(places, k + 1) - at, F.lit(width)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def counted(found: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(found) - width),
            lambda at: F.xxhash64(*(F.get(found, at + step) for step in range(width))),
        )
        repeats = _with(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))
        return F.when(F.size(found) > width, repeats).otherwise(0)

    return _with(words, counted)


@dataclass(frozen=True)
class Rule:
    """``passes`` maps a text column to a boolean that is never null."""

    name: str
    passes: Callable[[Column], Column]


def _share_at_most(part: Callable[[Column], Column], whole: Callable[[Column], Column], most: float) -> Callable[[Column], Column]:
    return lambda text: part(text) <= whole(text) * F.lit(most)


def _word_count(text: Column) -> Column:
    return F.size(words_of(text))


#: A text of under 50 words says too little, one whose words mostly repeat says it again and again.
ENOUGH_WORDS = Rule("enough words", lambda text: _word_count(text) >= 50)
BASE_RULES = (
    ENOUGH_WORDS,
    Rule("few repeated words", lambda text: _with(words_of(text), lambda words: 100 * repeated_words(words) <= 50 * F.size(words))),
)
#: Markup debris, shouting, templates of equal lines, and character soup or unspaced blobs.
STYLE_RULES = (
    Rule("few symbols", _share_at_most(symbol_count, _word_count, 0.3)),
    Rule("mostly lower case", _share_at_most(lambda text: _removed(text, r"\P{Lu}+"), word_characters, 0.5)),
    Rule("few repeated lines", lambda text: _with(lines_with_words(text), lambda lines: repeated_lines(lines) <= 0.7 * F.size(lines))),
    Rule("words of usual length", lambda text: (word_characters(text) >= 2 * _word_count(text)) & (word_characters(text) <= 25 * _word_count(text))),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by falling rejections per second, as measured on about ``sample_rows`` rows.

    The sample bounds what is measured, not what is judged. On an empty table the rules keep
    their order.
    """
    rows = documents.count()
    if not rows:
        return list(rules)
    text = F.coalesce("text", F.lit(""))
    sample = store(documents.select(text.alias("text")).sample(min(1.0, sample_rows / rows), seed=7), "rule-sample").coalesce(1)

    def measured(test: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(~test)).first()[0]
        return rejected, time.perf_counter() - began

    reading = min(measured(F.length("text") >= 0)[1] for _ in range(2))
    gain = {}
    for rule in rules:
        rejected, seconds = measured(rule.passes(F.col("text")))
        gain[rule.name] = rejected / max(seconds - reading, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_failure(text: Column, rules: list[Rule]) -> Column:
    """The name of the first rule that ``text`` fails, null if it passes all. Later rules aren't evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(~rule.passes(text), rule.name)
    return verdict.otherwise(None) if rules else F.lit(None).cast("string")


def assess(documents: DataFrame, rules: tuple[Rule, ...] = STYLE_RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict per row of ``documents (doc_id, text)``.

    ``base_failed`` tells texts of under 50 words and those more than half repeated; they
    skip the cascade. ``failed_rule`` names the cascade's rule that a text failed. A null or
    blank text has no words and fails. Repeated ids and rows are judged one by one, other
    columns are ignored, and an empty table gives an empty result.
    """
    ordered = order_rules(documents, rules, sample_rows)
    text = F.coalesce("text", F.lit(""))
    measured = documents.select("doc_id", text.alias("text")).select("*", words_of(F.col("text")).alias("words"))
    measured = measured.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        word_characters(F.col("text")).cast("long").alias("word_chars"),
        symbol_count(F.col("text")).cast("long").alias("n_symbols"),
        _with(lines_with_words(F.col("text")), repeated_lines).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    judged = judged.withColumn("failed_rule", F.when(~F.col("base_failed"), first_failure(F.col("text"), ordered)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule"
    )


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + STYLE_RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents`` whose text passes every rule, with all their columns."""
    text = F.coalesce("text", F.lit(""))
    return documents.where(first_failure(text, order_rules(documents, rules, sample_rows)).isNull())


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return assess(read_documents(spark, data_dir))
