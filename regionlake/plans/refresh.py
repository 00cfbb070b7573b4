"""The daily fact as a stored table that follows the news files day by day.

Most of what a new news file says is about its own day, some of it about days
long past.  Only the days that it says something about are written again; all
others stay as they are.  The store holds, under one folder:

* ``events``, by file day: sums per country, day and event, so that an event
  reported twice counts once and a file that is delivered again replaces its
  earlier delivery;
* ``fact``, by date: the daily fact.

A refresh first writes everything that it will change beside the store, as a
numbered version, and then puts it in place.  One that stopped before that
never happened; one that stopped later is finished by the next, since putting a
version in place twice gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.functions.numbers import composite_key
from regionlake.operators.news_metrics import EVENT_PARTIAL_COLUMNS, event_partials, measures_from_partials, merge_event_partials
from regionlake.plans import staging
from regionlake.plans.warehouse import (
    CALENDAR_START,
    FACT_DAILY_COLUMNS,
    FACT_MEASURES,
    Warehouse,
    fact_daily_frame,
    last_calendar_day,
    region_day_spine,
)
from regionlake.schemas import CASE_NEW, MOBILITY_MEASURES, NEWS_MEASURES, POLICY_ORDINALS
from regionlake.session import new_work_dir
from regionlake.sources.sinks import (
    current_version,
    read_parts,
    read_table,
    replace_parts,
    write_partitions,
    write_table,
)

KEYS = ("country_code", "date")
REPORT_DDL = "regionId string, date date, new_rows bigint, events_before bigint, events_after bigint, covid_before bigint, covid_after bigint"


def event_sums(news: DataFrame) -> DataFrame:
    """Sums per file day, country, day and event of staged news with its ``DATEADDED``; rows without country or day have no place in the fact."""
    placed = news.where(F.col("country_code").isNotNull() & F.col("date").isNotNull())
    return event_partials(placed, ("DATEADDED", *KEYS))


class DailyStore:
    """A stored daily fact and what it takes to bring it up to date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def fact(self) -> DataFrame:
        kinds = {name: "double" for name in FACT_MEASURES}
        kinds |= dict.fromkeys([*CASE_NEW, *MOBILITY_MEASURES, *POLICY_ORDINALS], "int")
        kinds |= {name: "bigint" for name in NEWS_MEASURES if not name.endswith("_perc") and "avgtone" not in name and "gtscale" not in name}
        kinds |= {"id": "string", "regionId": "string", "date": "date", "country_code": "string"}
        schema = ", ".join(f"{name} {kinds[name]}" for name in FACT_DAILY_COLUMNS)
        return self.spark.read.schema(schema).parquet(f"{self.root}/fact").select(*FACT_DAILY_COLUMNS)

    def events(self) -> DataFrame:
        kinds = {name: "double" if "avgtone_sum" in name or "gtscale_sum" in name else "bigint" for name in EVENT_PARTIAL_COLUMNS}
        sums = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
        return read_parts(self.spark, f"{self.root}/events", f"country_code string, date date, GLOBALEVENTID bigint, {sums}, DATEADDED string")

    def build(self, warehouse: Warehouse, news: DataFrame, end: dt.date) -> None:
        """Store the fact of all feeds with the news given, which has its ``DATEADDED``."""
        days = [row["DATEADDED"] for row in news.select("DATEADDED").distinct().collect()]
        replace_parts(event_sums(news), f"{self.root}/events", "DATEADDED", days)
        measures = measures_from_partials(merge_event_partials(self.events())).withColumnRenamed("country_code", "regionId")
        feeds = (warehouse.feed_cases, warehouse.feed_mobility, warehouse.feed_policy, measures)
        fact = fact_daily_frame(warehouse.dim_region, *feeds, warehouse.start, end)
        write_table(fact, f"{self.root}/fact", "date", count_rows=False)

    def finish(self) -> None:
        """Put the newest prepared version in place, if that was not finished."""
        version = current_version(self.spark, f"{self.root}/new_fact")
        if version <= current_version(self.spark, f"{self.root}/reports"):
            return
        report = read_table(self.spark, f"{self.root}/new_reports/version={version}")
        arrived = read_parts(self.spark, f"{self.root}/new_events/version={version}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.events().schema))
        days = [row["DATEADDED"] for row in self.spark.read.schema("DATEADDED string").parquet(f"{self.root}/new_events/version={version}").distinct().collect()]
        replace_parts(arrived, f"{self.root}/events", "DATEADDED", days)
        changed = self.spark.read.schema(self.fact().schema).parquet(f"{self.root}/new_fact/version={version}")
        if not changed.isEmpty():
            write_partitions(changed, f"{self.root}/fact", ["date"])
        write_table(report, f"{self.root}/reports/version={version}", count_rows=False)

    def refresh(self, news: DataFrame, file_day: str) -> DataFrame:
        """Take in the staged news of one file day (with ``DATEADDED``) and report the region-days that it is about.

        Taking in the same rows again changes nothing; other rows for the same
        day replace the earlier ones.
        """
        self.finish()
        version = current_version(self.spark, f"{self.root}/reports") + 1
        fact, events = self.fact(), self.events()
        replace_parts(event_sums(news), f"{self.root}/new_events/version={version}", "DATEADDED", [file_day])
        arrived = read_parts(self.spark, f"{self.root}/new_events/version={version}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in events.schema))

        last = fact.agg(F.max("date")).first()[0]
        end = last_calendar_day([fact.where(F.col("date") == last), arrived], CALENDAR_START)
        replaced = events.where(F.col("DATEADDED") == file_day)
        # never more than the calendar has days
        touched = [row["date"] for row in arrived.select("date").union(replaced.select("date")).distinct().where(F.col("date").between(F.lit(CALENDAR_START), F.lit(end))).collect()]

        before = fact.where(F.col("date").isin(touched))
        rows = before
        if end > last:
            regions = fact.where(F.col("date") == last).select(F.col("regionId").alias("id"), "country_code")
            new_days = region_day_spine(regions, last + dt.timedelta(days=1), end).withColumn("id", composite_key("date", "regionId"))
            rows = rows.unionByName(new_days, allowMissingColumns=True)
        others = events.where((F.col("DATEADDED") != file_day) & F.col("date").isin(touched))
        sums = merge_event_partials(others.unionByName(arrived.where(F.col("date").isin(touched))))
        measures = measures_from_partials(sums).withColumnRenamed("country_code", "regionId")
        changed = rows.drop(*NEWS_MEASURES).join(measures, ["regionId", "date"], "left").select(*FACT_DAILY_COLUMNS)

        counted = news.groupBy(F.col("country_code").alias("regionId"), "date").agg(F.count(F.lit(1)).alias("new_rows"))
        prepared = f"{self.root}/new_fact/version={version}"
        report = counted.join(changed.select("regionId", "date", F.col("gd_events_general").alias("events_after"), F.col("gd_events_covid").alias("covid_after")), ["regionId", "date"])
        earlier = before.select("regionId", "date", F.col("gd_events_general").alias("events_before"), F.col("gd_events_covid").alias("covid_before"))
        report = report.join(earlier, ["regionId", "date"], "left").select(*[part.split()[0] for part in REPORT_DDL.split(", ")])
        write_table(report, f"{self.root}/new_reports/version={version}", count_rows=False)
        # once this table is complete, the refresh will be finished whatever happens
        write_table(changed.hint("rebalance"), prepared, count_rows=False)
        self.finish()
        return read_table(self.spark, f"{self.root}/reports/version={version}", schema=REPORT_DDL)


def fact_daily_refresh(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily fact without the newest news file, take that in, and report the region-days that it changed."""
    warehouse = Warehouse(spark, raw_dir)
    raw = warehouse.raw.news_events
    newest = raw.agg(F.max("DATEADDED")).first()[0]
    if newest is None:
        return spark.createDataFrame([], REPORT_DDL)
    news = staging.news_frame(raw, warehouse.crosswalk, keep=("DATEADDED",))
    earlier, arriving = news.where(F.col("DATEADDED") != newest), news.where(F.col("DATEADDED") == newest)
    store = DailyStore(spark, f"{out_dir or new_work_dir(spark, 'refresh')}/fact_daily")
    national = warehouse.feed_policy.select("date")
    end = last_calendar_day([warehouse.cases.select("date"), warehouse.mobility.select("date"), national, earlier.select("date")], warehouse.start)
    store.build(warehouse, earlier, end)
    return store.refresh(arriving, newest)
