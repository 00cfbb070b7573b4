"""Approximate aggregates with stated error bounds.

* distinct counts: mergeable HLL sketches (``hll_sketch_agg``), which stay in
  an exact list mode for small groups and use 2^lg_k registers beyond;
* quantiles: ``percentile_approx``, whose rank error is at most
  count / accuracy;
* heavy hitters: a Misra-Gries summary per partition, merged by a
  group-by.  Each partition emits at most ``k`` counters, so the shuffle is
  bounded by ``k`` rows per task however many distinct items there are, and
  every estimate undercounts by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlake.session import ensure_checkpoint_dir


def approx_distinct(col: str | Column, lg_k: int = 14) -> Column:
    """Estimated distinct count, rounded; relative standard error about 1.04 / 2^(lg_k / 2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("bigint")


def approx_median(col: str | Column, accuracy: int = 1000) -> Column:
    """A value whose rank is within count / accuracy of the middle rank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, 0.5, accuracy)


def _misra_gries(running: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from all."""
    if len(running) <= k:
        return running
    cut = running.nlargest(k + 1).iloc[-1]
    reduced = running - cut
    return reduced[reduced > 0]


def misra_gries_summaries(df: DataFrame, item: str, k: int) -> DataFrame:
    """Per partition: at most ``k`` (item, lower-bound count) rows plus the partition's item total.

    The total is carried on a row whose item is NULL.  Counting inside a
    partition is vectorised with pandas over Arrow batches.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[item].dropna()
            total += len(values)
            running = running.add(values.value_counts(), fill_value=0).astype("int64")
            running = _misra_gries(running, k)
        out = pd.DataFrame({"item": list(running.index) + [None], "lower": list(running.values) + [total]})
        yield out.astype({"lower": "int64"})

    return df.select(F.col(item).cast("string").alias(item)).mapInPandas(summarize, "item string, lower bigint")


def heavy_hitters(df: DataFrame, item: str, min_share: float, k: int = 2000) -> DataFrame:
    """Items holding at least ``min_share`` of the non-NULL rows, with estimated counts.

    Estimates undercount by at most N / (k + 1).  Every item with at least
    ``min_share`` of N is returned; an item below ``min_share - 1 / (k + 1)``
    never is.  Summaries are checkpointed so the total and the counts come
    from one pass over the input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    merged = misra_gries_summaries(df, item, k).groupBy("item").agg(F.sum("lower").alias("approx")).checkpoint()
    total_row = merged.where(F.col("item").isNull()).first()
    total = int(total_row["approx"]) if total_row else 0
    threshold = (min_share - 1.0 / (k + 1)) * total
    return merged.where(F.col("item").isNotNull() & (F.col("approx") >= threshold) & (F.col("approx") > 0)).select(
        F.col("item").alias(item), F.col("approx").cast("bigint").alias("approx_events")
    )
