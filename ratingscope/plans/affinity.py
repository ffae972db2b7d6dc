"""Products that go together: by the words of their titles, and by who reviews them.

* similar titles: an exact search for the nearest word sets. Short titles meet at every set of
  words that they hold, where the first few holders are enough; long ones at their rarer words;
* co-reviewed products: products that most of a product's reviewers also reviewed;
* association rules: sets of products with common reviewers, and what goes with a set.

Products with the same words are compared once, as one title. Word lists and reviewers of
any length are split, never cut short.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.columns import space_tokens
from ratingscope.operators.joins import numbered, skew_join
from ratingscope.operators.pairs import best_of_each, pairs_across_groups, pairs_within_groups
from ratingscope.session import settled
from ratingscope.sources.tables import read_table

TOP = 10
#: Titles of up to so many words are looked up by all sets of their words, at most 2 to this power.
SHORT_TITLE = 7


def title_words(title: Column) -> Column:
    """The distinct words of a title in code-point order, joined by single spaces."""
    return F.array_join(F.array_sort(F.array_remove(F.array_distinct(space_tokens(title)), "")), " ")


def _rarest_first(titles: DataFrame) -> DataFrame:
    """``(title_id, size, words)`` with numbers for words, the rarest word first."""
    words = settled(titles.select("title_id", F.explode(F.split("words", " ")).alias("word")), "title_words")
    counts = words.groupBy("word").agg(F.count("*").alias("n")).orderBy("n", "word")
    found = skew_join(words, numbered(counts, "number").select("word", "number"), "word")
    return found.groupBy("title_id").agg(F.count("*").cast("int").alias("size"), F.array_sort(F.collect_list("number")).alias("words"))


def _least_shared(size: Column, least: float) -> Column:
    """How many words a title of ``size`` words must share to be as similar as ``least``."""
    return F.greatest(F.ceil(size * F.lit(least) - 1e-9), F.lit(1)).cast("int")


def _subsets(words: Column) -> Column:
    """All sets of some of the ``words``, in their order."""
    none = F.array(F.array().cast("array<int>"))
    return F.aggregate(words, none, lambda found, word: F.concat(found, F.transform(found, lambda part: F.concat(part, F.array(word)))))


def _near_short_titles(short: DataFrame, least: float, top: int) -> DataFrame:
    """``(a, b, similarity)`` with the ``top`` nearest titles of each; farther ones may be missing or rank too low.

    Of the titles that hold what ``a`` and ``b`` share, the smaller ones are at least as similar
    to ``a`` as ``b`` is. So the first few holders of each set of words are enough, however many there are.
    """
    parts = short.select("title_id", "size", F.explode(_subsets(F.col("words"))).alias("part"))
    parts = settled(parts.where(F.size("part") >= _least_shared(F.col("size"), least)), "title_parts")
    first = best_of_each(parts, "part", [F.asc("size"), F.asc("title_id")], top + 1)  # one may be the title itself
    holders = first.groupBy("part").agg(F.collect_list(F.struct(F.col("title_id").alias("b"), F.col("size").alias("b_size"))).alias("holders"))
    met = skew_join(parts, holders, "part").select(F.col("title_id").alias("a"), "size", F.size("part").alias("shared"), F.inline("holders"))
    near = met.where("a != b").select("a", "b", (F.col("shared") / (F.col("size") + F.col("b_size") - F.col("shared"))).alias("similarity"))
    return near.where(F.col("similarity") >= least).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))


def _digits(size: Column) -> Column:
    """The number of binary digits of a size; sizes with as many are about the same."""
    return F.length(F.bin(size))


def _rarest_shared(titles: DataFrame, least: float) -> DataFrame:
    """``(key, title_id, size, words, most)``: a row for all that may be the rarest words shared with a title of ``digits``.

    That is one word, or two for titles of under 16 words, which hold few pairs of words.
    ``most`` words can be shared then, as none rarer than these is.
    """
    together = F.when((F.col("digits") <= 4) & F.lit(least * (SHORT_TITLE + 1) > 1), 2).otherwise(1)
    rare = F.slice("words", F.lit(1), F.col("size") - _least_shared(F.col("size"), least) + together)
    rare = titles.withColumn("together", together).withColumn("rare", rare)
    two = F.flatten(F.transform("rare", lambda word, at: F.transform(F.slice("rare", at + 2, F.col("size")), lambda other: F.array(word, other))))
    found = F.when(F.col("together") == 2, two).otherwise(F.transform("rare", lambda word: F.array(word)))
    rare = rare.withColumn("rarest", F.explode(found))
    most = F.col("size") - F.array_position("words", F.element_at("rarest", -1)).cast("int") + F.col("together")
    return rare.select(F.struct("rarest", "digits").alias("key"), "title_id", "size", "words", most.alias("most"))


def _near_long_titles(titles: DataFrame, least: float) -> DataFrame:
    """``(a, b, similarity)`` for all titles as similar as ``least`` of which one at least is long.

    The rarest words that they share are among the rarer words of each, and they are about as long.
    """
    size = F.col("size")
    alike = F.sequence(_digits(_least_shared(size, least)), _digits(F.floor(size / F.lit(least) + 1e-9)))
    long = titles.where(size > SHORT_TITLE).withColumn("digits", F.explode(alike))
    others = titles.where(size >= _least_shared(F.lit(SHORT_TITLE + 1), least)).withColumn("digits", _digits(size))
    left, right = (settled(_rarest_shared(side, least), "title_postings") for side in (long, others))
    pairs = pairs_across_groups(left, right, "key")
    a, b = F.col("left.size"), F.col("right.size")
    enough = F.least("left.most", "right.most") >= (a + b) * F.lit(least / (1 + least)) - 1e-9
    near = pairs.where((F.col("left.title_id") != F.col("right.title_id")) & enough)
    met = F.struct(F.col("left.title_id").alias("a"), F.col("right.title_id").alias("b"), b.alias("b_size"), (a + b).alias("both"), "left.key.rarest", F.array_intersect("left.words", "right.words").alias("common"))
    near = near.select(F.inline(F.array(met)))  # so that the filters below don't compare the words again
    once = near.where(F.slice("common", F.lit(1), F.size("rarest")) == F.col("rarest"))  # a pair may meet several times
    shared = F.size("common")
    found = once.select("a", "b", "b_size", (shared / (F.col("both") - shared)).alias("similarity")).where(F.col("similarity") >= least)
    found = settled(found, "near_long_titles")
    return found.drop("b_size").union(found.where(F.col("b_size") <= SHORT_TITLE).select("b", "a", "similarity"))


def near_word_sets(titles: DataFrame, least: float, top: int) -> DataFrame:
    """``(a, b, similarity)`` with the ``top`` nearest others of each of ``titles (title_id, words)``.

    ``words`` are distinct and joined by single spaces. The similarity of two titles is the
    number of their common words over the number of all their words, and ``least`` at least.
    Of equally near titles those with smaller ids count. Others beyond the ``top`` may come
    too, never with too high a similarity.
    """
    ordered = settled(_rarest_first(titles), "title_word_numbers")
    return _near_short_titles(ordered.where(F.col("size") <= SHORT_TITLE), least, top).union(_near_long_titles(ordered, least))


def similar_titles(product_text: DataFrame, least: float = 0.5, top: int = TOP) -> DataFrame:
    """``(asin, rank, similar_asin, similarity)``: the ``top`` products with the most similar titles.

    Ties go to the smaller id. Titles without words and products without a title as similar
    as ``least`` have no rows.
    """
    named = product_text.select("asin", title_words(F.col("title")).alias("words")).where("words != ''")
    # Numbers in the order of each title's smallest id stand for the titles.
    distinct = named.groupBy("words").agg(F.min("asin").alias("asin")).orderBy("asin", "words")
    titles = settled(numbered(distinct, "title_id").select("title_id", "words"), "distinct_titles")
    products = settled(skew_join(named, titles, "words").select("title_id", "asin"), "titled_products")
    near = near_word_sets(titles, least, top + 1)
    # Of each title, its ``top`` nearest titles and as many products are enough, and one more for the product itself.
    nearest = best_of_each(near, "a", [F.desc("similarity"), F.asc("b")], top + 1).select("a", F.col("b").alias("title_id"), "similarity")
    itself = titles.select(F.col("title_id").alias("a"), "title_id", F.lit(1.0).alias("similarity"))
    members = best_of_each(products, "title_id", [F.asc("asin")], top + 1).drop("rank")
    candidates = nearest.union(itself).join(members, "title_id")
    best = best_of_each(candidates, "a", [F.desc("similarity"), F.asc("asin")], top + 1)
    lists = best.groupBy(F.col("a").alias("title_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "asin", "similarity"))).alias("best"))
    listed = skew_join(products, lists, "title_id")
    others = F.slice(F.filter("best", lambda other: other["asin"] != F.col("asin")), 1, top)
    ranked = listed.select("asin", F.posexplode(others).alias("at", "other"))
    return ranked.select("asin", (F.col("at") + 1).alias("rank"), F.col("other.asin").alias("similar_asin"), "other.similarity")


def reviewed_products(reviews: DataFrame) -> DataFrame:
    """Distinct ``(reviewerID, asin)`` with a product id."""
    return reviews.select("reviewerID", "asin").where("asin IS NOT NULL AND reviewerID IS NOT NULL").distinct()


def co_reviewed_products(reviews: DataFrame, top: int = TOP) -> DataFrame:
    """``(asin, rank, other_asin, n_shared)``: the products that most of a product's reviewers also reviewed.

    Repeated reviews count once and every reviewer counts, however active. Ties go to the
    smaller id.
    """
    reviewed = settled(reviewed_products(reviews), "reviewed_products")
    # Numbers in the order of the ids stand for them, as there are many more pairs than products.
    products = settled(numbered(reviewed.select("asin").distinct().orderBy("asin"), "product"), "product_numbers")
    reviewed = settled(skew_join(reviewed, products, "asin").select("reviewerID", "product"), "numbered_products")
    pairs = pairs_within_groups(reviewed, "reviewerID", "product")
    low, high = F.least("left.product", "right.product").cast("bigint"), F.greatest("left.product", "right.product")
    shared = pairs.select((F.shiftleft(low, 32) + high).alias("pair")).groupBy("pair").agg(F.count("*").alias("n_shared"))
    low, high = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    ends = F.explode(F.array(F.struct(low.alias("product"), high.alias("other")), F.struct(high.alias("product"), low.alias("other"))))
    both_ways = shared.select(ends.alias("ends"), "n_shared").select("ends.*", "n_shared")
    best = best_of_each(both_ways, "product", [F.desc("n_shared"), F.asc("other")], top)
    others = products.select(F.col("product").alias("other"), F.col("asin").alias("other_asin"))
    return best.join(products, "product").join(others, "other").select("asin", "rank", "other_asin", "n_shared")


def product_association_rules(reviews: DataFrame, min_support: float = 0.02) -> DataFrame:
    """``(antecedent, consequent, n_reviewers, support, confidence, lift)`` of frequent product sets.

    A set is frequent if at least ``min_support`` of all reviewers with a product reviewed all
    of it. Each frequent set of two or more gives a rule per member. Rare products can't be
    part of one, so they are left out of the baskets first; that bounds a basket by the
    number of frequent products.
    """
    bought = settled(reviewed_products(reviews), "baskets")
    n = bought.select("reviewerID").distinct().count()
    least = max(1, ceil(round(min_support * n, 6)))  # rounded, as 0.02 * 350 is a little over 7
    frequent = bought.groupBy("asin").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("asin")
    kept = skew_join(bought, frequent, "asin", "left_semi")
    baskets = settled(kept.groupBy("reviewerID").agg(F.collect_list("asin").alias("items")), "frequent_baskets")
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, baskets.count()))).fit(baskets)
    found = settled(sets.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), "frequent_sets")
    rules = found.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    before = found.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    after = found.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("freq") / F.col("n_antecedent")
    return rules.join(before, "antecedent").join(after, "consequent").select(
        "antecedent",
        "consequent",
        F.col("freq").alias("n_reviewers"),
        (F.col("freq") / F.lit(n)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / F.lit(n))).alias("lift"),
    )


def run_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_titles(read_table(spark, data_dir, "product_text"))


def run_co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_reviewed_products(read_table(spark, data_dir, "reviews"))


def run_product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_association_rules(read_table(spark, data_dir, "reviews"))


# ---- reference SQL (DuckDB dialect, input tables as views of the same name) -------------

SIMILAR_TITLES_SQL = """
WITH named AS (
    SELECT asin, list_distinct(list_filter(string_split(lower(title), ' '), lambda w: w <> '')) AS words FROM product_text
), pairs AS (
    SELECT a.asin, b.asin AS similar_asin, len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS both_sizes
    FROM named a JOIN named b ON a.asin <> b.asin
), near AS (
    SELECT asin, similar_asin, shared::DOUBLE / (both_sizes - shared) AS similarity FROM pairs WHERE shared > 0
), ranked AS (
    SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, similar_asin)::INT AS rank, similar_asin, similarity
    FROM near WHERE similarity >= 0.5
)
SELECT asin, rank, similar_asin, similarity FROM ranked WHERE rank <= 10
"""

CO_REVIEWED_PRODUCTS_SQL = """
WITH reviewed AS (SELECT DISTINCT "reviewerID" AS reviewer, asin FROM reviews WHERE asin IS NOT NULL),
shared AS (
    SELECT a.asin, b.asin AS other_asin, count(*)::BIGINT AS n_shared
    FROM reviewed a JOIN reviewed b ON a.reviewer = b.reviewer AND a.asin <> b.asin GROUP BY ALL
), ranked AS (
    SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY n_shared DESC, other_asin)::INT AS rank, other_asin, n_shared FROM shared
)
SELECT asin, rank, other_asin, n_shared FROM ranked WHERE rank <= 10
"""
