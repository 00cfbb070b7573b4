"""Row-preserving and row-expanding table operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlake.functions.numbers import narrow_to_int


def project_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the listed columns in order; names with spaces or hyphens are allowed."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def narrow_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Narrow double columns to integers in one projection (2.7 -> 2, -2.7 -> -2)."""
    return df.withColumns({c: narrow_to_int(c) for c in cols})


def cast_strings(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert text columns; text that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_flag(df: DataFrame, flag: str) -> DataFrame:
    return df.where(F.col(flag))


def filter_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unpivot_wide(
    df: DataFrame,
    ids: list[str],
    value_cols: list[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """One row per (input row, value column); NULL values are kept.

    The DataFrame method keeps NULLs, unlike SQL ``UNPIVOT`` without
    ``INCLUDE NULLS``.  The expansion is a narrow operator (no shuffle).
    """
    if not value_cols:
        raise ValueError("nothing to unpivot")
    return df.unpivot(ids, value_cols, name_col, value_col)


def spread(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows over at least the cluster's parallelism before a row expansion.

    A compact input (a wide table is small in bytes) can arrive as one file
    split; expanding it hundreds of times inside that one task would
    serialise the job.  An explicit partition count is kept by adaptive
    execution, unlike a rebalance, which would coalesce the small input
    back into one partition.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
    return df.repartition(partitions, *cols)


def one_row_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keep one version per key, chosen deterministically.

    Exact repeats collapse, and among conflicting versions the greatest by
    ``values`` in order (NULL lowest) wins.  This is an aggregate, so the
    choice is combined map-side before the shuffle and a key held by many
    rows never gathers them in one task.
    """
    best = F.max(F.struct(*[F.col(v) for v in values])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])
