"""Typing of catalog cells written as Python literals.

Feed cells hold Python list and dict literals: single or double quotes, ``\\xNN``
escapes, ``u''`` prefixes, tuples and trailing commas. JSON readers get several of
these wrong, so each cell goes through :func:`ast.literal_eval` (which never executes
code) inside an Arrow-batched pandas UDF, followed by a shape check.

Every parser returns a struct ``(value, status)``:

* ``ok``: a valid literal of exactly the required shape;
* ``loose``: a valid literal of the right nesting whose leaves (or whole lists) include
  ``None``, or whose leaves include a non-text scalar; ``value`` keeps ``None`` as null
  and other scalars as text;
* ``bad``: not a literal (empty, cut off, ``NaN``) or the wrong nesting; ``value`` is null;
* null status for a null cell.

Maps come back as arrays of key/value entries and are turned into Spark maps on the
JVM side with ``map_from_entries``.

Most cells are plain: quoted strings without quotes, backslashes or control characters
inside, integers of at most nine digits, and no repeated map key. For those, JSON
parsing with single quotes allowed gives exactly the Python value, so they are parsed
by ``from_json`` in the JVM and only the other cells reach Python (plain rows pass a
null to the UDF, which Spark evaluates on every row of its batch).
"""

from __future__ import annotations

import ast
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
_SEQUENCES = (list, tuple)


def _joined_surrogates(value):
    """``value`` with escaped surrogate pairs as one character; a lone surrogate is a ValueError."""
    if isinstance(value, str):
        return value if value.isascii() else value.encode("utf-16", "surrogatepass").decode("utf-16")
    if isinstance(value, dict):
        return {_joined_surrogates(k): _joined_surrogates(v) for k, v in value.items()}
    if isinstance(value, _SEQUENCES):
        return [_joined_surrogates(v) for v in value]
    return value


def literal_value(text: str):
    """``(True, value)`` for a valid Python literal, else ``(False, None)``; tuples come as lists."""
    try:
        return True, _joined_surrogates(ast.literal_eval(text))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None


def _leaf(x):
    """A list element as text: ``(text_or_None, exact)``; exact means it was a str."""
    if isinstance(x, str):
        return x, True
    if x is None:
        return None, False
    return str(x), False


def category_paths(text: str | None):
    """Parse a list of lists of strings."""
    if text is None:
        return None, None
    valid, v = literal_value(text)
    if not valid or not isinstance(v, _SEQUENCES):
        return None, "bad"
    paths, exact = [], True
    for path in v:
        if path is None:
            exact = False
            paths.append(None)
            continue
        if not isinstance(path, _SEQUENCES):
            return None, "bad"
        row = []
        for x in path:
            leaf, ok = _leaf(x)
            exact &= ok
            row.append(leaf)
        paths.append(row)
    return paths, "ok" if exact else "loose"


def sales_ranks(text: str | None):
    """Parse a mapping of string to 32-bit integer, as a list of entries."""
    if text is None:
        return None, None
    valid, v = literal_value(text)
    if not valid or not isinstance(v, dict):
        return None, "bad"
    entries, exact = [], True
    for k, r in v.items():
        if not isinstance(k, str):
            return None, "bad"
        if type(r) is int and INT32_MIN <= r <= INT32_MAX:
            entries.append({"key": k, "value": r})
        elif r is None:
            exact = False
            entries.append({"key": k, "value": None})
        else:
            return None, "bad"
    return entries, "ok" if exact else "loose"


def related_lists(text: str | None):
    """Parse a mapping of string to list of strings, as a list of entries."""
    if text is None:
        return None, None
    valid, v = literal_value(text)
    if not valid or not isinstance(v, dict):
        return None, "bad"
    entries, exact = [], True
    for k, ids in v.items():
        if isinstance(k, str) and ids is None:
            exact = False
            entries.append({"key": k, "value": None})
            continue
        if not isinstance(k, str) or not isinstance(ids, _SEQUENCES):
            return None, "bad"
        row = []
        for x in ids:
            leaf, ok = _leaf(x)
            exact &= ok
            row.append(leaf)
        entries.append({"key": k, "value": row})
    return entries, "ok" if exact else "loose"


def _batch(parser, texts: pd.Series) -> pd.DataFrame:
    values, statuses = [], []
    for t in texts:
        v, s = parser(None if t is None or (isinstance(t, float) and pd.isna(t)) else t)
        values.append(v)
        statuses.append(s)
    return pd.DataFrame({"value": values, "status": statuses})


_TEXT = T.StringType()
_PATHS = T.ArrayType(T.ArrayType(_TEXT))
_RANK_ENTRIES = T.ArrayType(
    T.StructType([T.StructField("key", _TEXT), T.StructField("value", T.IntegerType())])
)
_RELATED_ENTRIES = T.ArrayType(
    T.StructType([T.StructField("key", _TEXT), T.StructField("value", T.ArrayType(_TEXT))])
)


def _parsed(value_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("value", value_type), T.StructField("status", _TEXT)])


def _category_paths_batch(texts: pd.Series) -> pd.DataFrame:
    return _batch(category_paths, texts)


def _sales_ranks_batch(texts: pd.Series) -> pd.DataFrame:
    return _batch(sales_ranks, texts)


def _related_lists_batch(texts: pd.Series) -> pd.DataFrame:
    return _batch(related_lists, texts)


# The parsers are pure functions, but they are declared non-deterministic: otherwise
# Catalyst copies the call into every filter it pushes below the projection that holds
# it, and each copy is a separate pass through Python.
_parse_category_paths = F.pandas_udf(_category_paths_batch, _parsed(_PATHS)).asNondeterministic()
_parse_sales_ranks = F.pandas_udf(_sales_ranks_batch, _parsed(_RANK_ENTRIES)).asNondeterministic()
_parse_related_lists = F.pandas_udf(_related_lists_batch, _parsed(_RELATED_ENTRIES)).asNondeterministic()


# Plain literal grammar, as Java regular expressions (W: whitespace both parsers skip).
# Repeats are possessive: they never back off, so long lists don't deepen the matcher's stack.
_W = r"[ \t\n]*"
_S = r"""(?:'[^'"\\\x00-\x1f]*'|"[^'"\\\x00-\x1f]*")"""
_STRINGS = rf"\[{_W}(?:{_S}(?:{_W},{_W}{_S})*+)?{_W}\]"
_INT = r"-?[0-9]{1,9}"
PLAIN_PATHS = rf"^[ \t]*\[{_W}(?:{_STRINGS}(?:{_W},{_W}{_STRINGS})*+)?{_W}\]{_W}$"
PLAIN_RANKS = rf"^[ \t]*\{{{_W}(?:{_S}{_W}:{_W}{_INT}(?:{_W},{_W}{_S}{_W}:{_W}{_INT})*+)?{_W}\}}{_W}$"
PLAIN_RELATED = rf"^[ \t]*\{{{_W}(?:{_S}{_W}:{_W}{_STRINGS}(?:{_W},{_W}{_S}{_W}:{_W}{_STRINGS})*+)?{_W}\}}{_W}$"
_KEY = r"""(['"][^'"\\\x00-\x1f]*['"])[ \t\n]*:"""


def _distinct_keys(c: Column) -> Column:
    keys = F.regexp_extract_all(c, F.lit(_KEY), 1)
    return F.size(F.array_distinct(keys)) == F.size(keys)


def _with_fast_path(c: Column, plain: Column, schema: str, slow) -> Column:
    fast = F.when(plain, F.from_json(c, schema, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}))
    slow_result = slow(F.when(fast.isNull(), c))
    return F.struct(
        F.coalesce(fast, slow_result["value"]).alias("value"),
        F.when(fast.isNotNull(), F.lit("ok")).otherwise(slow_result["status"]).alias("status"),
    )


def _entries_to_map(p: Column) -> Column:
    return F.struct(F.map_from_entries(p["value"]).alias("value"), p["status"].alias("status"))


def parse_category_paths(c: Column) -> Column:
    """struct<value: array<array<string>>, status: string> of a category-path literal."""
    return _with_fast_path(c, c.rlike(PLAIN_PATHS), "array<array<string>>", _parse_category_paths)


def parse_sales_ranks(c: Column) -> Column:
    """struct<value: map<string,int>, status: string> of a sales-rank literal."""
    plain = c.rlike(PLAIN_RANKS) & _distinct_keys(c)
    return _with_fast_path(c, plain, "map<string,int>", lambda x: _entries_to_map(_parse_sales_ranks(x)))


def parse_related_lists(c: Column) -> Column:
    """struct<value: map<string,array<string>>, status: string> of a related literal."""
    plain = c.rlike(PLAIN_RELATED) & _distinct_keys(c)
    return _with_fast_path(c, plain, "map<string,array<string>>", lambda x: _entries_to_map(_parse_related_lists(x)))
