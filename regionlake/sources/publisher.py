"""The raw tables as their publishers deliver them: CSV and tab-separated files in one folder.

``<table>.csv`` with a header for the region index, cases, mobility, searches
and policy; ``fips_crosswalk.tsv`` with a header; and one headerless
tab-separated ``<yyyyMMdd>.export.CSV`` per day of news.  Each can be a file or
a folder of part files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regionlake.schemas import CASES_DDL, MOBILITY_DDL, NEWS_DDL, POLICY_DDL
from regionlake.sources.tables import news_file_paths

CROSSWALK_DDL = "country_name string, fips_10_4 string, iso_3166_1 string"


class PublisherFiles:
    """Lazy access to the raw tables of a folder of files, under the names that ``RawTables`` gives them.

    Fields keep their blanks, and quoted ones may hold separators, doubled
    quotes and line breaks; only empty text is NULL.  Because of the line
    breaks one task reads each file, so large tables should come as folders of
    part files.  ``news_days`` (``yyyyMMdd``) chooses the news files; by default
    all are read.
    """

    def __init__(self, spark: SparkSession, folder: str, news_days: list[str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.news_days = ["*"] if news_days is None else news_days

    def _read(self, path: str | list[str], ddl: str | None = None, sep: str = ",", header: bool = True) -> DataFrame:
        reader = self.spark.read.options(header=header, sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n")
        return (reader.schema(ddl) if ddl else reader).csv(path)

    @cached_property
    def region_index(self) -> DataFrame:
        return self._read(f"{self.folder}/region_index.csv")

    @cached_property
    def search_trends(self) -> DataFrame:
        return self._read(f"{self.folder}/search_trends.csv")

    @cached_property
    def case_reports(self) -> DataFrame:
        return self._read(f"{self.folder}/case_reports.csv", CASES_DDL)

    @cached_property
    def mobility_reports(self) -> DataFrame:
        return self._read(f"{self.folder}/mobility_reports.csv", MOBILITY_DDL)

    @cached_property
    def policy_responses(self) -> DataFrame:
        return self._read(f"{self.folder}/policy_responses.csv", POLICY_DDL)

    @cached_property
    def fips_crosswalk(self) -> DataFrame:
        return self._read(f"{self.folder}/fips_crosswalk.tsv", CROSSWALK_DDL, sep="\t")

    @cached_property
    def news_events(self) -> DataFrame:
        return self._read(news_file_paths(self.folder, self.news_days), NEWS_DDL, sep="\t", header=False)
