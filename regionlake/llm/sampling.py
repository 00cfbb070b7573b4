"""Bounded samples of labelled rows, for classifiers that are fitted once and then applied to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def bounded_sample(frame: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``frame`` at most, drawn evenly from all of it; all rows if it has no more."""
    total = frame.count()
    return frame if total <= rows else frame.sample(fraction=rows / total, seed=seed)
