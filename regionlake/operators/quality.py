"""Data-quality checks that produce a report instead of stopping at the first failure.

Every check yields rows ``(check, table, column, expected, actual, passed)``.
:func:`enforce` is the separate step that raises when a report holds a failed
row, so a pipeline can write its report before failing.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.schemas import REPORT_DDL

_COMPARISONS = {
    "count_equal": operator.eq,
    "count_grew": operator.gt,
    "not_null": operator.eq,
}


class QualityCheckFailed(ValueError):
    """Raised by :func:`enforce`; carries the failed report rows."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        lines = ", ".join(
            f"{r['check']} {r['table']}{'.' + r['column'] if r['column'] else ''}: "
            f"expected {r['expected']}, actual {r['actual']}"
            for r in failed
        )
        super().__init__(f"{len(failed)} quality check(s) failed: {lines}")


def check_row(check: str, table: str, column: str | None, expected: int, actual: int) -> dict:
    """One report row; ``check`` names the comparison of actual against expected."""
    if check not in _COMPARISONS:
        raise ValueError(f"unknown check {check!r}; expected one of {sorted(_COMPARISONS)}")
    passed = bool(_COMPARISONS[check](actual, expected))
    return {
        "check": check,
        "table": table,
        "column": column,
        "expected": int(expected),
        "actual": int(actual),
        "passed": passed,
    }


def report(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """A report DataFrame from check rows."""
    cols = ["check", "table", "column", "expected", "actual", "passed"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], REPORT_DDL)


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """NULL count of each column in one scan."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return {c: int(row[c]) for c in columns}


def not_null_rows(table: str, df: DataFrame, columns: list[str]) -> list[dict]:
    """Report rows of NOT NULL checks for several columns of one table (one scan)."""
    counts = null_counts(df, columns)
    return [check_row("not_null", table, c, 0, counts[c]) for c in columns]


def unpivot_cardinality(wide_rows: int, long_rows: int, value_columns: int) -> None:
    """Long rows must equal wide rows times value columns."""
    if long_rows != wide_rows * value_columns:
        raise AssertionError(
            f"unpivot produced {long_rows} rows, expected {wide_rows} x {value_columns} = "
            f"{wide_rows * value_columns}"
        )


def no_fanout(before: int, after: int, what: str = "joins") -> None:
    """The row count must survive a chain of left joins."""
    if before != after:
        raise AssertionError(f"{what} changed the row count from {before} to {after}")


def enforce(report_df: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckFailed` when any report row failed; else return the report."""
    failed = [r.asDict() for r in report_df.where(~F.col("passed")).collect()]
    if failed:
        raise QualityCheckFailed(failed)
    return report_df
