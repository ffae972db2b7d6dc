"""Product affinity against brute force, with hot words and very active reviewers split."""

import random

import pytest

from ratingscope.operators.joins import numbered
from ratingscope.plans import affinity


def test_titles_of_common_words_find_each_other(spark):
    rng = random.Random(2)
    words = ["the", "of", "and", "new", *(f"w{n}" for n in range(25))]
    titles = [(f"p{n:03d}", " ".join(rng.choice(words[: rng.choice([4, 29])]) for _ in range(rng.randint(1, 8)))) for n in range(150)]
    titles += [("q1", "The  of "), ("q2", "of the"), ("q3", " "), ("q4", "É é"), ("q5", "é")]
    sets = {asin: {word for word in title.lower().split(" ") if word} for asin, title in titles}
    expected = set()
    for asin, own in sets.items():
        near = [(-len(own & other) / len(own | other), name) for name, other in sets.items() if name != asin and own & other]
        near = sorted(pair for pair in near if pair[0] <= -0.5)[:10]
        expected |= {(asin, rank, name, -similarity) for rank, (similarity, name) in enumerate(near, 1)}
    found = affinity.similar_titles(spark.createDataFrame(titles, "asin string, title string"))
    assert {tuple(row) for row in found.collect()} == expected


@pytest.mark.parametrize("least", [0.1, 0.5, 0.7])
def test_long_and_short_titles_find_each_other(spark, least):
    rng = random.Random(5)
    sets = {n: set(rng.sample(range(80), rng.choice([2, 5, 7, 8, 9, 12, 15, 17, 40, 60]))) for n in range(60)}
    for n in range(60, 180):  # made-up variants of earlier titles, with words taken away and added
        start = sorted(sets[rng.randrange(60)])
        sets[n] = set(rng.sample(start, max(1, len(start) * rng.randint(5, 10) // 10))) | set(rng.sample(range(80), rng.randint(0, 3)))
    sets = {n: words for n, words in sets.items() if words not in [sets[m] for m in range(n) if m in sets]}
    titles = spark.createDataFrame([(n, " ".join(f"w{word}" for word in words)) for n, words in sets.items()], "title_id int, words string")
    found = {}
    for a, b, similarity in affinity.near_word_sets(titles, least, 3).collect():
        found.setdefault(a, set()).add((-similarity, b))
    for a, own in sets.items():
        near = sorted((-len(own & other) / len(own | other), b) for b, other in sets.items() if b != a)
        assert sorted(found.get(a, ()))[:3] == [pair for pair in near if -pair[0] >= least][:3]


def test_titles_of_common_words_bring_few_pairs(spark):
    """All 500 titles are alike by half, which makes 249,500 pairs; the nearest few of each are enough."""
    titles = spark.createDataFrame([(n, f"piano rice w{n}") for n in range(500)], "title_id int, words string")
    assert 500 * 3 <= affinity.near_word_sets(titles, 0.5, 3).count() <= 500 * 4


@pytest.mark.parametrize("share", [0.02, 0.1, 0.3])
def test_rules_match_brute_force(spark, share):
    rng = random.Random(3)
    baskets = {f"r{n}": {f"p{int(rng.random() ** 2 * 12)}" for _ in range(rng.randint(1, 6))} for n in range(50)}
    baskets["busy"] = {f"p{n}" for n in range(300)}
    reviews = [(reviewer, asin) for reviewer, basket in baskets.items() for asin in basket] * 2 + [("none", None)]
    n, least = len(baskets), share * len(baskets) - 1e-9
    held = lambda items: sum(items <= basket for basket in baskets.values())
    frequent, expected = [{asin} for asin in baskets["busy"] if held({asin}) >= least], {}
    singles = frequent
    while frequent:
        larger = {frozenset(one | other) for one in frequent for other in singles if not other <= one}
        frequent = [set(items) for items in larger if held(items) >= least]
        for items in frequent:
            for asin in items:
                confidence = held(items) / held(items - {asin})
                expected[tuple(sorted(items - {asin})), asin] = (held(items), held(items) / n, confidence, confidence / (held({asin}) / n))
    found = affinity.product_association_rules(spark.createDataFrame(reviews, "reviewerID string, asin string"), share).collect()
    assert len(found) == len(expected) and bool(expected) == (share < 0.3)
    for row in found:
        assert tuple(row)[2:] == pytest.approx(expected[tuple(row["antecedent"]), row["consequent"]])


def test_sorted_ids_get_numbers_in_their_order(spark):
    """Ties between products go to the smaller number, which must be the smaller id."""
    ids = spark.createDataFrame([(f"B{n * 7919 % 1000}",) for n in range(1000)], "asin string").repartition(5)
    found = {row["asin"]: row["n"] for row in numbered(ids.orderBy("asin"), "n").collect()}
    assert found == {asin: n for n, asin in enumerate(sorted(found))} and len(found) == 1000
