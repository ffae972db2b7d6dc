"""Review typing, validation and reviewer activity summaries.

Raw reviews carry votes as text (``[2, 3]``), dates as text (``MM D, YYYY``) and ratings
that may be NaN. These jobs type them with built-in expressions, roll them up per
reviewer with one partial-aggregated shuffle, and describe the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null, round_half_even, vote_pair, year_from_suffix
from ratingscope.operators.profiling import describe, missing_percent
from ratingscope.session import new_run_dir
from ratingscope.sources.csv import NA_TOKENS, read_csv_declared
from ratingscope.sources.sinks import nested_object, write_json_document, write_table
from ratingscope.sources.tables import REVIEWS_SCHEMA, read_table

REVIEWER_MEASURES = ("number_products_rated", "avg_ratings", "reviewing_since", "helpful_votes", "total_votes")
REVIEW_NUMERIC_MEASURES = ("overall", "helpful_votes", "total_votes", "review_year", "unixReviewTime")
PARSED_COLUMNS = (
    "reviewerID", "asin", "overall", "helpful_votes", "total_votes", "review_year", "unixReviewTime",
)


def parse_review_fields(reviews: DataFrame) -> DataFrame:
    """Typed review fields: votes from ``helpful``, year from ``reviewTime``, NaN ratings null."""
    helpful_votes, total_votes = vote_pair(F.col("helpful"))
    return reviews.select(
        "reviewerID",
        "asin",
        nan_to_null(F.col("overall")).alias("overall"),
        helpful_votes.alias("helpful_votes"),
        total_votes.alias("total_votes"),
        year_from_suffix(F.col("reviewTime")).alias("review_year"),
        F.col("unixReviewTime").cast("bigint").alias("unixReviewTime"),
    )


def validate_reviews(reviews: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed fields plus ``problems``: present but unusable fields, in field order.

    ``helpful`` is flagged when present and either vote count failed to parse, ``overall``
    when NaN, ``reviewTime`` when present and no year could be read. Missing (null) values
    are never flagged. ``keep_raw`` adds the raw text of the checked fields.
    """
    helpful_votes, total_votes = vote_pair(F.col("helpful"))
    year = year_from_suffix(F.col("reviewTime"))
    problems = F.array_compact(
        F.array(
            F.when(F.col("helpful").isNotNull() & (helpful_votes.isNull() | total_votes.isNull()), F.lit("helpful")),
            F.when(F.isnan("overall"), F.lit("overall")),
            F.when(F.col("reviewTime").isNotNull() & year.isNull(), F.lit("reviewTime")),
        )
    )
    raw = [
        F.col("helpful").alias("raw_helpful"),
        F.col("overall").alias("raw_overall"),
        F.col("reviewTime").alias("raw_reviewTime"),
    ]
    return reviews.select(
        "reviewerID",
        "asin",
        nan_to_null(F.col("overall")).alias("overall"),
        helpful_votes.alias("helpful_votes"),
        total_votes.alias("total_votes"),
        year.alias("review_year"),
        F.col("unixReviewTime").cast("bigint").alias("unixReviewTime"),
        problems.alias("problems"),
        *(raw if keep_raw else []),
    )


def reviewer_rollup(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: products rated, mean rating, first year, summed votes.

    Every row counts, repeats included; a null reviewer id is not a reviewer. Partial
    aggregation before the shuffle keeps heavy reviewers from skewing a task.
    """
    parsed = parse_review_fields(reviews).where(F.col("reviewerID").isNotNull())
    return parsed.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("review_year").alias("reviewing_since"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def reviewer_summary(rollup: DataFrame, exact: bool = True, digits: int = 2) -> DataFrame:
    """``(measure, statistic, value)`` describing the rollup's five measures, rounded.

    ``exact`` quartiles interpolate between order statistics; otherwise they are
    observed values from a bounded sketch, for very many reviewers.
    """
    stats = describe(rollup, REVIEWER_MEASURES, exact=exact)
    return stats.select("measure", "statistic", round_half_even(F.col("value"), digits).alias("value"))


def review_numeric_describe(reviews: DataFrame) -> DataFrame:
    """``(measure, statistic, value)`` over the typed numeric review fields, not rounded."""
    return describe(parse_review_fields(reviews), REVIEW_NUMERIC_MEASURES)


def run_review_fields_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw review fields and write the typed review table."""
    out = new_run_dir(spark, "review_fields_parsed")
    write_table(parse_review_fields(read_table(spark, data_dir, "reviews")), out)
    return spark.read.parquet(out)


def run_review_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed reviews and, with their raw text, the rows that have problems."""
    run = new_run_dir(spark, "review_ingest_validation")
    checked = validate_reviews(read_table(spark, data_dir, "reviews"), keep_raw=True)
    write_table(checked, f"{run}/checked")
    stored = spark.read.parquet(f"{run}/checked")
    write_table(stored.drop("raw_helpful", "raw_overall", "raw_reviewTime"), f"{run}/typed")
    write_table(stored.where(F.size("problems") > 0), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/typed")


def run_reviewer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with their declared schema and write the per-reviewer table."""
    out = new_run_dir(spark, "reviewer_rollup")
    write_table(reviewer_rollup(read_table(spark, data_dir, "reviews")), out)
    return spark.read.parquet(out)


def _write_summary(reviews: DataFrame, exact: bool, label: str) -> DataFrame:
    spark = reviews.sparkSession
    run = new_run_dir(spark, label)
    write_table(reviewer_rollup(reviews), f"{run}/rollup")
    summary = reviewer_summary(spark.read.parquet(f"{run}/rollup"), exact=exact)
    write_table(summary, f"{run}/summary")
    stored = spark.read.parquet(f"{run}/summary")
    write_json_document(nested_object(stored, "measure", "statistic", "value"), "object", f"{run}/report.json")
    return stored


def run_reviewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the reviewer measures with exact quartiles; write ``{measure: {statistic: value}}``."""
    return _write_summary(read_table(spark, data_dir, "reviews"), True, "reviewer_summary")


def run_reviewer_summary_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """As :func:`run_reviewer_summary`, from reviews exported as CSV files."""
    return _write_summary(read_csv_declared(spark, csv_path, REVIEWS_SCHEMA, NA_TOKENS), True, "reviewer_summary_csv")


def run_reviewer_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`run_reviewer_summary`, with sketch-based quartiles for very many reviewers."""
    return _write_summary(read_table(spark, data_dir, "reviews"), False, "reviewer_summary_approx")


def run_review_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_numeric_describe(read_table(spark, data_dir, "reviews"))


def run_reviews_missing_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_percent(read_table(spark, data_dir, "reviews"))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

# Typed review fields: votes split at the first comma after stripping brackets, the
# year from the last four characters, NaN ratings as null.
PARSED_REVIEWS_SQL = r"""
SELECT reviewerID, asin,
       CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
       CASE WHEN regexp_full_match(trim(h1, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(h1, ' ') AS BIGINT) END AS helpful_votes,
       CASE WHEN regexp_full_match(trim(h2, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(h2, ' ') AS BIGINT) END AS total_votes,
       CASE WHEN regexp_full_match(right(reviewTime, 4), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(right(reviewTime, 4) AS DOUBLE) END AS review_year,
       unixReviewTime,
       helpful AS raw_helpful, overall AS raw_overall, reviewTime AS raw_reviewTime
FROM (
  SELECT *,
         CASE WHEN strpos(s, ',') > 0 THEN substr(s, 1, strpos(s, ',') - 1) ELSE s END AS h1,
         CASE WHEN strpos(s, ',') > 0 THEN substr(s, strpos(s, ',') + 1) END AS h2
  FROM (SELECT *, trim(helpful, '[]') AS s FROM reviews)
)
"""

REVIEW_FIELDS_PARSED_SQL = f"""
SELECT reviewerID, asin, overall, helpful_votes, total_votes, review_year, unixReviewTime
FROM ({PARSED_REVIEWS_SQL})
"""

REVIEW_INGEST_VALIDATION_SQL = f"""
SELECT reviewerID, asin, overall, helpful_votes, total_votes, review_year, unixReviewTime,
       list_filter([
         CASE WHEN raw_helpful IS NOT NULL AND (helpful_votes IS NULL OR total_votes IS NULL) THEN 'helpful' END,
         CASE WHEN isnan(raw_overall) THEN 'overall' END,
         CASE WHEN raw_reviewTime IS NOT NULL AND review_year IS NULL THEN 'reviewTime' END
       ], lambda x: x IS NOT NULL) AS problems
FROM ({PARSED_REVIEWS_SQL})
"""

REVIEWER_ROLLUP_SQL = f"""
SELECT reviewerID,
       count(asin)::BIGINT AS number_products_rated,
       avg(overall) AS avg_ratings,
       min(review_year) AS reviewing_since,
       sum(helpful_votes)::BIGINT AS helpful_votes,
       sum(total_votes)::BIGINT AS total_votes
FROM ({PARSED_REVIEWS_SQL})
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
"""


def describe_sql(source: str, measures, rounded: bool) -> str:
    """Reference SQL of :func:`ratingscope.operators.profiling.describe` over ``source``."""
    cols = ", ".join(f"{m}::DOUBLE AS {m}" for m in measures)
    value = "round_even(value * 100, 0) / 100" if rounded else "value"
    return f"""
WITH wide AS (SELECT {cols} FROM ({source})),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(measures)}))),
stats AS (
  SELECT measure, count(value)::DOUBLE AS "count", avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS "min", quantile_cont(value, 0.25) AS "25%", quantile_cont(value, 0.5) AS "50%",
         quantile_cont(value, 0.75) AS "75%", max(value) AS "max"
  FROM long GROUP BY measure
)
SELECT measure, statistic, {value} AS value
FROM stats UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, std, "min", "25%", "50%", "75%", "max"))
"""


REVIEWER_SUMMARY_SQL = describe_sql(REVIEWER_ROLLUP_SQL, REVIEWER_MEASURES, rounded=True)
REVIEW_NUMERIC_DESCRIBE_SQL = describe_sql(REVIEW_FIELDS_PARSED_SQL, REVIEW_NUMERIC_MEASURES, rounded=False)

REVIEWS_MISSING_PERCENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0::DOUBLE * count_if({c} IS NULL{' OR isnan(' + c + ')' if c == 'overall' else ''}) "
    f"/ count(*) AS percent_missing FROM reviews"
    for c in ("reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary", "unixReviewTime", "reviewTime")
)
