"""The filter audit against a brute-force run of every order, on rows made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from ratingscope.llm import filter_audit


def failures(rows):
    """The filters that each row fails, as a set of letters, by plain rules."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": any((other or "") == text and number < doc_id for number, other, _ in rows),
        }
        found.append({name for name, failed in fails.items() if failed})
    return found


def test_every_order_matches_a_plain_run(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["é" * 3, "Ab", "x", "y#", *map(str, range(300))]) for _ in range(n))
    texts = [text(rng.choice([0, 3, 210, 400])) for _ in range(25)] + [None, "", "a " * 250, " ".join(map(str, range(250)))]
    rows = [(n, rng.choice(texts), rng.choice(["s", "t", None])) for n in range(120)]
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 140, 2)] + [(None, 1, 1)]
    documents = spark.createDataFrame([(*row, "extra", 1) for row in rows], "doc_id long, text string, source string, part string, mask int")
    cells = filter_audit.failure_cells(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(row["part"], row["filter_order"], row["step"]): tuple(row)[3:] for row in filter_audit.filter_interactions(cells).collect()}

    fails = failures(rows)
    good = {n for n, quality, _ in labels if quality == 1}
    toxic = {n for n, _, flag in labels if flag == 1}
    expected, shapley = {}, Counter()
    for part in ("s", "t", ""):
        members = [(row[0], failed) for row, failed in zip(rows, fails) if (row[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [n for n, failed in left if name in failed]
                left = [member for member in left if name not in member[1]]
                redundant = sum(name in failed for _, failed in members) - len(removed)
                unique = sum(failed == {name} for _, failed in members)
                expected[part, order, step] = (len(left), len(removed), redundant, unique, len(good & {*removed}), len(toxic & {*removed}))
                shapley[part, name] += len(removed)
    assert found == {(part, order, step): (*values, shapley[part, order[step - 1]]) for (part, order, step), values in expected.items()}


def test_walk_gives_the_survivors_of_every_set_of_filters():
    cells = np.random.default_rng(1).integers(0, 9, (64, 1))
    left = filter_audit.survivors(cells)
    assert [int(row[0]) for row in left] == [int(sum(cells[mask, 0] for mask in range(64) if not mask & state)) for state in range(64)]


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, "same", "s"), (4, "same", "s"), (4, "same", "s"), (None, None, None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = {(row["part"], row["mask"]): row["n"] for row in filter_audit.failure_cells(rows, labels).collect()}
    assert cells == {("s", 1): 1, ("s", 17): 2, ("", 1): 1}
    assert filter_audit.filter_interactions(filter_audit.failure_cells(rows.limit(0), labels)).count() == 0
