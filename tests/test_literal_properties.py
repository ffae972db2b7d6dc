"""Property test: the JVM fast path and Python parsing agree on generated literal cells.

All cells are generated for the test, including deliberately broken ones.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingscope.functions import literals as L

CHARS = st.characters(codec="utf-8", exclude_categories=("Cs",), include_characters="'\"\\:,[]{}() \t\n")
WORD = st.text(alphabet=CHARS, max_size=6)
SPACE = st.sampled_from(["", " ", "  ", "\t", "\n"])


@st.composite
def quoted(draw):
    w = draw(WORD)
    style = draw(st.sampled_from(["single", "double", "repr", "u"]))
    if style == "single":
        return f"'{w}'"
    if style == "double":
        return f'"{w}"'
    if style == "u":
        return "u" + repr(w)
    return repr(w)


@st.composite
def seq(draw, item):
    items = draw(st.lists(item, max_size=4))
    sp = draw(SPACE)
    body = f",{sp}".join(items)
    if items and draw(st.booleans()):
        body += ","
    opener, closer = ("(", ")") if draw(st.integers(0, 5)) == 0 else ("[", "]")
    return f"{opener}{sp}{body}{sp}{closer}"


@st.composite
def mapping(draw, value):
    keys = draw(st.lists(quoted(), max_size=4))
    sp = draw(SPACE)
    return "{" + f",{sp}".join(f"{k}:{sp}{draw(value)}" for k in keys) + "}"


INTS = st.one_of(st.integers(-(10**10), 10**10).map(str), st.sampled_from(["007", "None", "True", "1.5", "-0"]))


def maybe_broken(cell):
    return st.one_of(st.just(cell), st.integers(0, max(len(cell) - 1, 0)).map(lambda i: cell[:i]))


CATEGORY_CELLS = seq(seq(st.one_of(quoted(), st.just("None")))).flatmap(maybe_broken)
RANK_CELLS = mapping(INTS).flatmap(maybe_broken)
RELATED_CELLS = mapping(seq(st.one_of(quoted(), st.just("None")))).flatmap(maybe_broken)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck), database=None, derandomize=True)
@given(
    cats=st.lists(CATEGORY_CELLS, min_size=300, max_size=300),
    ranks=st.lists(RANK_CELLS, min_size=300, max_size=300),
    related=st.lists(RELATED_CELLS, min_size=300, max_size=300),
)
def test_fast_path_equals_python(spark, cats, ranks, related):
    df = spark.createDataFrame(list(zip(cats, ranks, related)), "c string, s string, r string")
    fast = df.select(
        L.parse_category_paths(F.col("c")), L.parse_sales_ranks(F.col("s")), L.parse_related_lists(F.col("r"))
    ).collect()
    slow = df.select(
        L._parse_category_paths(F.col("c")),
        L._entries_to_map(L._parse_sales_ranks(F.col("s"))),
        L._entries_to_map(L._parse_related_lists(F.col("r"))),
    ).collect()
    for cell, a, b in zip(zip(cats, ranks, related), fast, slow):
        assert tuple(a) == tuple(b), cell
