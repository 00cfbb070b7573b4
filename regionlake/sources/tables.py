"""Readers of the raw inputs.

Raw inputs arrive either as Parquet tables (one per dataset inside a raw
folder) or as the publishers' delimited files.  The delimited readers bind
declared schemas by position, keep every column nullable, and turn a field
that does not parse into NULL without dropping its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlake.schemas import ALL_TABLES, CASES_DDL, MOBILITY_DDL, NEWS_DDL, POLICY_DDL


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw dataset stored as ``<raw_dir>/<name>.parquet``."""
    if name not in ALL_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {ALL_TABLES}")
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


class RawTables:
    """Lazy access to every raw dataset of one raw folder."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = raw_table(self.spark, self.raw_dir, name)
        return self._frames[name]

    def path(self, name: str) -> str:
        return raw_path(self.raw_dir, name)


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with names taken from the header; every column is a string."""
    return spark.read.csv(path, header=True, sep=sep, inferSchema=False, mode="PERMISSIVE")


def scan_csv_typed(spark: SparkSession, path: str, ddl: str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV bound to a positional schema; an unparsable field becomes NULL.

    The header line, when present, is skipped rather than matched, so raw
    names with spaces map onto the declared names.
    """
    return (
        spark.read.schema(ddl)
        .option("header", header)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_cases_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_typed(spark, path, CASES_DDL)


def scan_mobility_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_typed(spark, path, MOBILITY_DDL)


def scan_policy_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_typed(spark, path, POLICY_DDL)


def news_file_paths(folder: str, days: list[str]) -> list[str]:
    """Paths of the daily news export files ``<yyyyMMdd>.export.CSV``."""
    return [f"{folder.rstrip('/')}/{d}.export.CSV" for d in days]


def scan_news_tsv(spark: SparkSession, folder: str, days: list[str]) -> DataFrame:
    """Headerless tab-separated news export files of the given file days."""
    return scan_csv_typed(spark, news_file_paths(folder, days), NEWS_DDL, header=False, sep="\t")


def scan_tsv_lookup(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Tab-separated lookup whose header names carry trailing blanks; renamed by position."""
    df = spark.read.csv(path, header=True, sep="\t", inferSchema=False)
    if len(df.columns) != len(names):
        raise ValueError(f"{path}: expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)
