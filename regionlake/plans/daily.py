"""The daily run: staged tables and warehouse follow the files that arrive.

``landing`` holds the raw tables as folders ``<table>.parquet`` to which the
publishers' files are added.  Under ``root`` the run keeps

* ``_files/<table>``: Spark's record of the files that were read, so each is read once;
* ``staged/<table>/load=<n>``: what the files of one run became;
* ``loads/table=<table>/version=<n>``: that a load is complete, and how much it brought;
* ``warehouse``: the dimensions, the search fact (a :class:`SearchStore`) and the daily fact by date;
* ``merges/version=<n>``: which loads the warehouse has taken in.

A load counts once it is in ``loads``, and the warehouse has it once it is in
``merges``.  Whatever a stopped run left unfinished is written again, to the
same places, by the next.  Regions and country codes are taken to stay as they
are: after a change to those lookups, build the tables anew.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.functions.dates import parse_date
from regionlake.plans import staging
from regionlake.plans.symptoms import SearchStore
from regionlake.plans.warehouse import (
    CALENDAR_START,
    dim_region_frame,
    dim_time_frame,
    fact_daily_frame,
    feed_cases_frame,
    feed_mobility_frame,
    feed_news_frame,
    feed_policy_frame,
    last_calendar_day,
)
from regionlake.sources.sinks import current_version, is_complete, read_table, write_partitions, write_table
from regionlake.sources.tables import RawTables

RAW_NAMES = {
    "cases": "case_reports",
    "mobility": "mobility_reports",
    "searches": "search_trends",
    "news": "news_events",
    "policy": "policy_responses",
}
LOAD_DDL = "newest_day date, new_rows bigint, staged_rows bigint"
MERGE_DDL = "table string, loads int, calendar_end date"


def report_day(name: str) -> Column:
    """The day that a raw row was reported for; of news, the day of its file."""
    if name in ("cases", "mobility"):
        return F.col("date")
    if name == "searches":
        return parse_date("date", "yyyy-MM-dd")
    return parse_date("DATEADDED" if name == "news" else "date", "yyyyMMdd")


def staged_frame(name: str, rows: DataFrame, lookups: RawTables) -> DataFrame:
    """Raw rows of one dataset as rows of its staged table."""
    if name == "news":
        return staging.news_frame(rows, staging.crosswalk_frame(lookups.fips_crosswalk))
    if name == "policy":
        return staging.policy_frame(rows, lookups.region_index)
    keys = staging.region_keys_frame(lookups.region_index)
    if name == "searches":
        packed = staging.search_wide_frame(rows, keys, for_files=True)
        return staging.searches_frame(packed, staging.search_symptom_names(rows))
    return staging.cases_frame(rows, keys) if name == "cases" else staging.mobility_frame(rows, keys)


class DailyTables:
    """Staged tables and warehouse under ``root``, kept up to date with the files in ``landing``."""

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark, self.landing, self.root = spark, landing, root
        self.search_store = SearchStore(spark, f"{root}/warehouse/searches")

    # ------------------------------------------------------------------ staged tables

    def loads(self, name: str) -> int:
        return current_version(self.spark, f"{self.root}/loads/table={name}")

    def staged(self, name: str, after: int = 0) -> DataFrame:
        """A staged table, or only what came after its first ``after`` loads."""
        schema, loads = staging.STAGED_SCHEMAS[name], self.loads(name)
        if loads <= after:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, load int").parquet(f"{self.root}/staged/{name}")
        return rows.where(F.col("load").between(after + 1, loads)).drop("load")

    def stage_new_files(self, name: str) -> None:
        """Stage the files of one dataset that were not read before, as one load.

        Loads aren't divided by country: a day's rows would end in a tiny file for each.
        """
        folder = f"{self.landing}/{RAW_NAMES[name]}.parquet"

        def stage(batch: DataFrame, batch_id: int) -> None:
            load = batch_id + 1
            done = f"{self.root}/loads/table={name}/version={load}"
            if is_complete(self.spark, done):
                return
            rows = staged_frame(name, batch, RawTables(batch.sparkSession, self.landing))
            written = write_table(rows, f"{self.root}/staged/{name}/load={load}")
            brought = batch.agg(F.max(report_day(name)).alias("newest_day"), F.count(F.lit(1)).alias("new_rows"))
            write_table(brought.withColumn("staged_rows", F.lit(written).cast("bigint")), done, count_rows=False)

        stream = self.spark.readStream.schema(self.spark.read.parquet(folder).schema).parquet(folder)
        writer = stream.writeStream.foreachBatch(stage).option("checkpointLocation", f"{self.root}/_files/{name}")
        writer.trigger(availableNow=True).start().awaitTermination()

    # ------------------------------------------------------------------ warehouse

    def merged(self) -> tuple[dict[str, int], dt.date | None]:
        """The number of loads per table that the warehouse has, and the last day of its calendar."""
        merges = current_version(self.spark, f"{self.root}/merges")
        if not merges:
            return dict.fromkeys(RAW_NAMES, 0), None
        rows = read_table(self.spark, f"{self.root}/merges/version={merges}", schema=MERGE_DDL).collect()
        return {row["table"]: row["loads"] for row in rows}, rows[0]["calendar_end"]

    def fact_daily(self) -> DataFrame:
        return read_table(self.spark, f"{self.root}/warehouse/fact_daily")

    def feeds(self, after: dict[str, int] | None = None) -> list[DataFrame]:
        """Cases, mobility, national policy and news as staged, or only what came after some loads."""
        tables = {name: self.staged(name, after[name] if after else 0) for name in ("cases", "mobility", "policy", "news")}
        tables["policy"] = tables["policy"].where(F.col("Jurisdiction") == "NAT_TOTAL")
        return list(tables.values())

    def write_days(self, regions: DataFrame, end: dt.date, days: list[dt.date] | None) -> None:
        """Write the daily fact of some days, or of the whole calendar, from the staged tables."""
        chosen = F.lit(True) if days is None else F.col("date").isin(days)
        cases, mobility, policy, news = (table.where(chosen) for table in self.feeds())
        fact = fact_daily_frame(
            regions, feed_cases_frame(cases), feed_mobility_frame(mobility), feed_policy_frame(policy), feed_news_frame(news),
            CALENDAR_START, end,
        ).where(chosen)
        path = f"{self.root}/warehouse/fact_daily"
        if days is None:
            write_table(fact, path, "date", count_rows=False)
        elif days:
            write_partitions(fact, path, ["date"])

    def update_warehouse(self) -> None:
        """Take the loads that the warehouse does not have yet into its calendar, dimensions and facts.

        Of the daily fact, only days are written that new rows are about, or
        that the calendar gained.
        """
        before, known_end = self.merged()
        loads = {name: self.loads(name) for name in RAW_NAMES}
        if loads == before:
            return
        merge = current_version(self.spark, f"{self.root}/merges") + 1
        fresh = self.feeds(after=before)
        end = max(last_calendar_day(fresh), known_end or CALENDAR_START)
        raw = RawTables(self.spark, self.landing)
        regions = dim_region_frame(raw.region_index)
        write_table(regions, f"{self.root}/warehouse/dim_region", count_rows=False)
        calendar = dim_time_frame(self.spark, CALENDAR_START, end)
        write_table(calendar.coalesce(1), f"{self.root}/warehouse/dim_time", count_rows=False)

        days = None
        if known_end:
            reported = reduce(DataFrame.unionByName, [table.select("date") for table in fresh])
            gained = calendar.select("date").where(F.col("date") > F.lit(known_end))
            inside = F.col("date").between(F.lit(CALENDAR_START), F.lit(end))
            # never more than the calendar has days
            days = [row["date"] for row in reported.union(gained).where(inside).distinct().collect()]
        self.write_days(regions, end, days)
        self.search_store.add(self.staged("searches", before["searches"]), staging.search_symptom_names(raw.search_trends), load=merge)

        rows = [(name, count, end) for name, count in loads.items()]
        write_table(self.spark.createDataFrame(rows, MERGE_DDL).coalesce(1), f"{self.root}/merges/version={merge}", count_rows=False)

    # ------------------------------------------------------------------ report

    def summary(self, before: dict[str, int]) -> DataFrame:
        """Per table: the newest day and the rows that came after the loads ``before``, and all staged rows."""
        known = [(name, before[name], self.loads(name)) for name in RAW_NAMES]
        tables = self.spark.createDataFrame(known, "table string, seen int, loads int")
        brought = self.spark.read.schema(f"{LOAD_DDL}, table string, version int").parquet(f"{self.root}/loads")
        new = F.col("version") > F.col("seen")
        rows = tables.join(brought, "table", "left").where("version IS NULL OR version <= loads")
        return rows.groupBy("table").agg(
            F.max(F.when(new, F.col("newest_day"))).alias("newest_day"),
            F.coalesce(F.sum(F.when(new, F.col("new_rows"))), F.lit(0)).cast("bigint").alias("new_rows"),
            F.coalesce(F.sum(F.when(new, F.col("staged_rows"))), F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce(F.sum("staged_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        )


def update(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Stage the files that arrived since the last run, bring the warehouse up to date and report what was added."""
    tables = DailyTables(spark, landing, root)
    before, _ = tables.merged()
    for name in RAW_NAMES:
        tables.stage_new_files(name)
    tables.update_warehouse()
    return tables.summary(before)
