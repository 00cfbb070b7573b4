"""Lookup joins with a checked broadcast.

A lookup (region index, code crosswalk, symptom list) is broadcast only after
a bounded count proves it small: ``limit(n + 1).count()`` reads at most
``n + 1`` rows however large the table is.  Beyond the bound the join falls
back to an ordinary shuffle join that adaptive execution can still convert.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is sent whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


_checked: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1.

    The answer is remembered for the same DataFrame object, so a lookup
    shared by several joins is counted once.
    """
    key = (max_rows,)
    try:
        known = _checked.get(df, {})
    except TypeError:
        known = {}
    if "rows" in known:
        return known["rows"] <= max_rows
    if key not in known:
        known[key] = df.limit(max_rows + 1).count() <= max_rows
        try:
            _checked[df] = known
        except TypeError:
            pass
    return known[key]


def remember_rows(df: DataFrame, rows: int) -> None:
    """Record an exact row count already computed for ``df``, so size checks need no new job."""
    try:
        known = _checked.setdefault(df, {})
    except TypeError:
        return
    known["rows"] = rows


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven under the bound."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact-like table to a small lookup, broadcasting the lookup if proven small."""
    return df.join(maybe_broadcast(lookup, max_rows), on, how)


def enrich_by_key(df: DataFrame, index_keys: DataFrame, key: str = "key") -> DataFrame:
    """Add the index's ``country_code`` by exact region key; rows with unknown keys are dropped."""
    return lookup_join(df, index_keys.select(key, "country_code"), key, "inner")


def translate_codes(
    df: DataFrame,
    lookup: DataFrame,
    left: str,
    right: str,
    value: str,
    out: str,
) -> DataFrame:
    """Translate a code through a lookup with differently named keys.

    The lookup is deduplicated first, rows without a match keep a NULL
    translation, and the source code is never used as a fallback.
    """
    pairs = lookup.select(F.col(right).alias("__code"), F.col(value).alias(out)).distinct()
    joined = lookup_join(df, pairs, F.col(left) == F.col("__code"), "left")
    return joined.drop("__code")


def unmatched(
    df: DataFrame,
    lookup: DataFrame,
    left: str,
    right: str,
) -> DataFrame:
    """Rows of ``df`` with a non-NULL ``left`` value that matches no ``right`` value."""
    keys = lookup.select(F.col(right).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    return lookup_join(
        df.where(F.col(left).isNotNull()), keys, F.col(left) == F.col("__ref"), "left_anti"
    )


def count_unmatched(df: DataFrame, lookup: DataFrame, left: str, right: str) -> DataFrame:
    """One row: orphan rows and distinct orphan values of a reference column."""
    return unmatched(df, lookup, left, right).agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct(F.col(left)).alias("orphan_values"),
    )
