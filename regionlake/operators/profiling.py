"""Profiling operators: counts, value frequencies, coverage, summaries and top-k.

Each returns a small DataFrame computed by Spark aggregates with map-side
combining; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_count(df: DataFrame, label: str) -> DataFrame:
    """One row: ``table`` and its number of rows."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(label).alias("table"), "rows"
    )


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Rows per value of a column; NULL is a group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def top_k(df: DataFrame, key: str | Column, k: int, count_name: str = "rows", key_name: str | None = None) -> DataFrame:
    """The ``k`` most frequent keys, ties broken by key ascending (NULL last), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its own k best, and only those reach the final merge.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    counts = df.groupBy(key_col.alias(name)).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    best = counts.orderBy(F.desc(count_name), F.asc_nulls_last(name)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc_nulls_last(name))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), name, count_name)


def date_coverage(dates: DataFrame, label: str, col: str = "d") -> DataFrame:
    """Distinct valid days, first day and last day of a date column (NULLs ignored)."""
    return dates.agg(
        F.count_distinct(col).cast("bigint").alias("distinct_days"),
        F.min(col).alias("first_day"),
        F.max(col).alias("last_day"),
    ).select(F.lit(label).alias("table"), "distinct_days", "first_day", "last_day")


def null_profile(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Per column: NULL count and table row count, from one scan."""
    wide = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("__rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols],
    )
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in cols])
    return wide.select(F.lit(label).alias("table"), "__rows", F.explode(entries).alias("e")).select(
        "table", "e.column", "e.nulls", F.col("__rows").alias("rows")
    )


def numeric_summary(df: DataFrame, label: str, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample stddev, min, approximate quartiles and max.

    Typed columns only, so min and max compare numbers, not text.  Quartiles
    come from one ``percentile_approx`` per column, whose rank error is at
    most count / ``accuracy``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("bigint").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.explode(entries).alias("e")).select(F.lit(label).alias("table"), "e.*")


def sorted_distinct(df: DataFrame, cols: list[str], order: list[str], ordinal: str = "ordinal") -> DataFrame:
    """Distinct value combinations numbered 1..N in the given order.

    The numbering window sees only the distinct combinations, which Spark
    has already reduced map-side.
    """
    pairs = df.select(*cols).distinct()
    w = Window.orderBy(*[F.asc(c) for c in order])
    return pairs.select(F.row_number().over(w).cast("int").alias(ordinal), *cols)


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the ``n`` rows with the smallest key."""
    return df.orderBy(F.asc(key)).limit(n)
