"""Further activity profiles of reviews and product relations.

* helpfulness by review year: how many reviews each year brought, their mean rating,
  and the share of votes that found them helpful;
* repeat reviews: reviewer and product pairs with more than one review row, telling
  exact copies of a row from genuinely repeated reviews;
* related reciprocity: per relation kind, how many links are answered by a link back;
* reviewer cohorts: reviewers grouped by the year of their first review, and how many of
  them reviewed (and how often) in each year since;
* product rating history: each product's ratings month by month, and up to that month;
* rating words: words of review texts with the mean rating of reviews with and without them.

All are aggregations whose group keys spread the hot product over many groups (years,
reviewer-product pairs, product pairs), with partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.functions.columns import nan_to_null
from ratingscope.operators.relations import related_entries
from ratingscope.plans.reviews import PARSED_REVIEWS_SQL, parse_review_fields
from ratingscope.sources.tables import read_table


def review_helpfulness_by_year(reviews: DataFrame) -> DataFrame:
    """Per review year: reviews, ratings, mean rating, summed votes and the helpful share.

    ``helpful_share`` is helpful votes over total votes, null when no vote was cast.
    Reviews without a readable year are left out.
    """
    parsed = parse_review_fields(reviews).where(F.col("review_year").isNotNull())
    out = parsed.groupBy("review_year").agg(
        F.count("*").alias("n_reviews"),
        F.count("overall").alias("n_ratings"),
        F.avg("overall").alias("mean_rating"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )
    share = F.when(F.col("total_votes") > 0, F.col("helpful_votes") / F.col("total_votes"))
    return out.select("*", share.alias("helpful_share"))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """Reviewer and product pairs with more than one review row.

    ``n_rows`` counts the rows; ``n_distinct_rows`` counts distinct rows (told apart by a
    64-bit hash of all columns, so long review texts are not shuffled), and their
    difference is the number of exact copies.
    """
    keyed = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
    hashable = [c for c, t in reviews.dtypes if "map<" not in t]
    # The hash passes over nulls, so which columns are null is hashed, too.
    row = F.xxhash64(*hashable, *[F.col(c).isNull() for c in hashable])
    # One exchange on (reviewerID, asin) of narrow rows serves both aggregation levels.
    narrow = keyed.select("reviewerID", "asin", row.alias("row_hash")).repartition("reviewerID", "asin")
    return (
        narrow.groupBy("reviewerID", "asin", "row_hash")
        .agg(F.count("*").alias("copies"))
        .groupBy("reviewerID", "asin")
        .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


def related_reciprocity(products: DataFrame) -> DataFrame:
    """Per relation: distinct links between two different products, and the links whose
    target lists the source back under the same relation."""
    links = (
        related_entries(products)
        .where(F.col("related_asin").isNotNull() & (F.col("related_asin") != F.col("asin")))
        .select("relation", F.col("asin").alias("source"), F.col("related_asin").alias("target"))
        .distinct()
    )
    back = links.select("relation", F.col("target").alias("source"), F.col("source").alias("target")).withColumn(
        "answered", F.lit(True)
    )
    marked = links.join(back, ["relation", "source", "target"], "left")
    out = marked.groupBy("relation").agg(
        F.count("*").alias("n_links"), F.count("answered").alias("n_reciprocal")
    )
    return out.select("*", (F.col("n_reciprocal") / F.col("n_links")).alias("reciprocal_share"))


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Per first-review year (cohort) and review year: active reviewers and their reviews.

    A reviewer's cohort is the least readable review year; reviews without a readable
    year count toward neither. Reviews are first reduced to one row per reviewer and
    year (at most one per calendar year, however heavy the reviewer), then joined to the
    reviewer's cohort and counted per (cohort, year).
    """
    dated = parse_review_fields(reviews).where(F.col("reviewerID").isNotNull() & F.col("review_year").isNotNull())
    per_reviewer_year = dated.groupBy("reviewerID", "review_year").agg(F.count("*").alias("n"))
    cohorts = per_reviewer_year.groupBy("reviewerID").agg(F.min("review_year").alias("cohort_year"))
    joined = per_reviewer_year.join(cohorts, "reviewerID")
    return joined.groupBy("cohort_year", "review_year").agg(
        F.count("*").alias("active_reviewers"), F.sum("n").cast("bigint").alias("n_reviews")
    )


def product_rating_history(reviews: DataFrame) -> DataFrame:
    """Per product and UTC month with ratings: their count and mean, and both up to the month's end.

    Reviews without a product, time or rating are left out. Ratings are aggregated by month
    first, so the running totals of a hot product walk over its months, not its reviews.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    rated = reviews.select("asin", F.trunc(day, "month").alias("month"), nan_to_null(F.col("overall")).alias("rating"))
    monthly = rated.dropna().groupBy("asin", "month").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    to_date = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_to_date = F.sum("n").over(to_date)
    return monthly.select(
        "asin",
        "month",
        F.col("n").alias("n_ratings"),
        (F.col("total") / F.col("n")).alias("mean_rating"),
        n_to_date.alias("n_ratings_to_date"),
        (F.sum("total").over(to_date) / n_to_date).alias("mean_rating_to_date"),
    )


def rating_words(reviews: DataFrame, min_reviews: int = 100) -> DataFrame:
    """Words in at least ``min_reviews`` rated reviews, with the mean rating with and without them.

    Words are the lower-cased text split at single spaces; a review counts once per word.
    ``mean_rating_without`` is null for a word that every review holds.
    """
    rated = reviews.select("reviewText", nan_to_null(F.col("overall")).alias("rating")).dropna()
    words = rated.select("rating", F.explode(F.array_distinct(F.split(F.lower("reviewText"), " "))).alias("word"))
    per_word = words.groupBy("word").agg(F.count("*").alias("n_reviews"), F.sum("rating").alias("total"))
    overall = rated.agg(F.count("*").alias("n_all"), F.sum("rating").alias("total_all"))
    return per_word.where(F.col("n_reviews") >= min_reviews).crossJoin(overall).select(
        "word",
        "n_reviews",
        (F.col("total") / F.col("n_reviews")).alias("mean_rating"),
        F.try_divide(F.col("total_all") - F.col("total"), F.col("n_all") - F.col("n_reviews")).alias("mean_rating_without"),
    )


def run_product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rating_history(read_table(spark, data_dir, "reviews"))


def run_rating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_words(read_table(spark, data_dir, "reviews"))


def run_review_helpfulness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_helpfulness_by_year(read_table(spark, data_dir, "reviews"))


def run_repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_reviews(read_table(spark, data_dir, "reviews"))


def run_reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_cohorts(read_table(spark, data_dir, "reviews"))


def run_related_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_reciprocity(read_table(spark, data_dir, "products"))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

REVIEW_HELPFULNESS_BY_YEAR_SQL = f"""
SELECT review_year, count(*)::BIGINT AS n_reviews, count(overall)::BIGINT AS n_ratings, avg(overall) AS mean_rating,
       sum(helpful_votes)::BIGINT AS helpful_votes, sum(total_votes)::BIGINT AS total_votes,
       CASE WHEN sum(total_votes) > 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_share
FROM ({PARSED_REVIEWS_SQL}) WHERE review_year IS NOT NULL GROUP BY review_year
"""

REPEAT_REVIEWS_SQL = """
SELECT reviewerID, asin, count(*)::BIGINT AS n_rows, count(DISTINCT r)::BIGINT AS n_distinct_rows
FROM (SELECT reviewerID, asin, reviews AS r FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL)
GROUP BY reviewerID, asin HAVING count(*) > 1
"""

RELATED_RECIPROCITY_SQL = """
WITH links AS (
  SELECT DISTINCT relation, asin AS source, related_asin AS target
  FROM (SELECT asin, kv.key AS relation, unnest(kv.value) AS related_asin
        FROM (SELECT asin, unnest(map_entries(related)) AS kv FROM products))
  WHERE related_asin IS NOT NULL AND related_asin <> asin
)
SELECT l.relation, count(*)::BIGINT AS n_links, count(b.source)::BIGINT AS n_reciprocal,
       count(b.source) / count(*) AS reciprocal_share
FROM links l LEFT JOIN links b ON b.relation = l.relation AND b.source = l.target AND b.target = l.source
GROUP BY l.relation
"""

REVIEWER_COHORTS_SQL = f"""
WITH d AS (SELECT reviewerID, review_year FROM ({PARSED_REVIEWS_SQL})
           WHERE reviewerID IS NOT NULL AND review_year IS NOT NULL),
c AS (SELECT reviewerID, min(review_year) AS cohort_year FROM d GROUP BY reviewerID)
SELECT c.cohort_year, d.review_year, count(DISTINCT d.reviewerID)::BIGINT AS active_reviewers,
       count(*)::BIGINT AS n_reviews
FROM d JOIN c USING (reviewerID)
GROUP BY c.cohort_year, d.review_year
"""

PRODUCT_RATING_HISTORY_SQL = """
WITH rated AS (
  SELECT asin, date_trunc('month', make_timestamp(unixReviewTime * 1000000))::DATE AS month, overall
  FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
), months AS (SELECT DISTINCT asin, month FROM rated)
SELECT m.asin, m.month, count_if(r.month = m.month)::BIGINT AS n_ratings,
       avg(r.overall) FILTER (r.month = m.month) AS mean_rating,
       count(*)::BIGINT AS n_ratings_to_date, avg(r.overall) AS mean_rating_to_date
FROM months m JOIN rated r ON r.asin = m.asin AND r.month <= m.month
GROUP BY m.asin, m.month
"""

RATING_WORDS_SQL = """
WITH rated AS (
  SELECT row_number() OVER () AS id, string_split(lower(reviewText), ' ') AS words, overall
  FROM reviews WHERE reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
), held AS (SELECT DISTINCT id, unnest(words) AS word, overall FROM rated)
SELECT word, count(*)::BIGINT AS n_reviews, avg(overall) AS mean_rating,
       ((SELECT sum(overall) FROM rated) - sum(overall)) / nullif((SELECT count(*) FROM rated) - count(*), 0) AS mean_rating_without
FROM held GROUP BY word HAVING count(*) >= 100
"""
