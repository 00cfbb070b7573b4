"""Warehouse: three dimensions and two facts built from the staged tables.

* ``dim_region`` - one row per index region with an integer level;
* ``dim_time`` - one row per calendar day with its parts;
* ``dim_symptom`` - searched symptoms numbered in name order, with a group;
* ``fact_searches`` - staged search rows with symptom id and row id;
* ``fact_daily`` - the dense region-by-day fact: every region paired with
  every calendar day, with cases, mobility, national policy and news
  measures attached; missing stays NULL.

Feeds can hold several rows for one region and day (repeated deliveries or
conflicting versions).  The daily fact keeps its grain by taking one version
per (region, day), chosen deterministically, so a rerun gives identical rows
and the row-count check cannot be broken by a repeated delivery.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlake.functions.dates import parse_date, with_calendar_parts
from regionlake.functions.numbers import composite_key
from regionlake.functions.text import symptom_group
from regionlake.operators.joins import lookup_join, maybe_broadcast
from regionlake.operators.news_metrics import news_measures
from regionlake.operators.quality import enforce, no_fanout, not_null_rows, report
from regionlake.operators.reshape import one_row_per_key
from regionlake.plans import staging
from regionlake.schemas import (
    CASE_NEW,
    MOBILITY_MEASURES,
    NEWS_MEASURES,
    POLICY_MEASURES,
    SEARCH_PREFIX,
)
from regionlake.session import new_work_dir
from regionlake.sources.sinks import read_table, write_table
from regionlake.sources.tables import RawTables

# First day of the daily fact; its last day follows from the feeds unless a
# build names one.
CALENDAR_START = dt.date(2019, 10, 1)

DIM_REGION_COLUMNS = [
    "id", "country_code", "country_name", "subregion1_code", "subregion1_name",
    "subregion2_code", "subregion2_name", "aggregation_level",
]
FACT_SEARCH_COLUMNS = ["id", "date", "regionId", "symptomId", "symptom", "search_trend", "country_code"]
FACT_MEASURES = [*CASE_NEW, *MOBILITY_MEASURES, *POLICY_MEASURES, *NEWS_MEASURES]
FACT_DAILY_COLUMNS = ["id", "regionId", "date", "country_code", *FACT_MEASURES]
FEEDS = ("cases", "mobility", "policy", "news")


# --------------------------------------------------------------------------- dimensions


def dim_region_frame(index: DataFrame) -> DataFrame:
    """Index rows with ``key`` as ``id`` and the level read as a whole number."""
    return index.select(
        F.col("key").alias("id"),
        "country_code", "country_name", "subregion1_code", "subregion1_name",
        "subregion2_code", "subregion2_name",
        F.col("aggregation_level").try_cast("int").alias("aggregation_level"),
    )


def calendar_days(start: dt.date, end: dt.date) -> int:
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    return (end - start).days + 1


def last_calendar_day(feeds: list[DataFrame], start: dt.date = CALENDAR_START) -> dt.date:
    """The end of the month that holds the latest ``date`` of the feeds.

    Days before ``start`` and days still to come (typing errors) don't count;
    without any other day the calendar is the month of ``start``.
    """
    known = F.col("date").between(F.lit(start), F.current_date())
    days = [feed.where(known).agg(F.max("date").alias("date")) for feed in feeds]
    latest = reduce(DataFrame.unionByName, days).agg(F.max("date")).first()[0] or start
    return (latest.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)


def dim_time_frame(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar parts."""
    days = spark.range(calendar_days(start, end)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    return with_calendar_parts(days)


def symptom_names_frame(spark: SparkSession, wide: DataFrame, prefix: str = SEARCH_PREFIX) -> DataFrame:
    """Symptom names of a wide search table, from its column names."""
    names = [c[len(prefix):] for c in wide.columns if c.startswith(prefix)]
    return spark.createDataFrame([(n,) for n in names], "symptom string")


def dim_symptom_frame(symptoms: DataFrame) -> DataFrame:
    """Distinct non-NULL symptoms numbered 1..N by name (code-point order), with a group.

    The numbering window runs after ``distinct`` over a set bounded by the
    number of symptom columns, so its single partition stays small.
    """
    names = symptoms.select("symptom").where(F.col("symptom").isNotNull()).distinct()
    return names.select(
        F.row_number().over(Window.orderBy("symptom")).cast("int").alias("id"),
        "symptom",
        symptom_group("symptom").alias("symptom_group"),
    )


# --------------------------------------------------------------------------- facts and feeds


def fact_searches_frame(searches: DataFrame, dim_symptom: DataFrame) -> DataFrame:
    """Staged search rows with the symptom id and ``date-regionId-symptomId`` as id."""
    ids = dim_symptom.select(F.col("symptom"), F.col("id").alias("symptomId"))
    joined = lookup_join(searches, ids, "symptom", "inner")
    return joined.select(
        composite_key("date", "key", "symptomId").alias("id"),
        "date",
        F.col("key").alias("regionId"),
        "symptomId",
        "symptom",
        "search_trend",
        "country_code",
    )


def feed_cases_frame(cases: DataFrame) -> DataFrame:
    return cases.select(F.col("key").alias("regionId"), "date", *CASE_NEW)


def feed_mobility_frame(mobility: DataFrame) -> DataFrame:
    return mobility.select(F.col("key").alias("regionId"), "date", *MOBILITY_MEASURES)


def feed_policy_frame(policy: DataFrame) -> DataFrame:
    """National policy rows keyed by alpha-2 code; state rows would multiply the fact."""
    return policy.where(F.col("Jurisdiction") == "NAT_TOTAL").select(
        F.col("country_code").alias("regionId"), "date", *POLICY_MEASURES
    )


def feed_news_frame(news: DataFrame) -> DataFrame:
    """Sixteen news measures per (country, event day)."""
    measures = news_measures(news, ("country_code", "date"))
    return measures.withColumnRenamed("country_code", "regionId").select("regionId", "date", *NEWS_MEASURES)


def _one_version(feed: DataFrame, measures: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Feed rows inside the calendar, one version per (region, day)."""
    inside = feed.where(
        F.col("regionId").isNotNull() & F.col("date").between(F.lit(start), F.lit(end))
    )
    return one_row_per_key(inside, ["regionId", "date"], measures)


def region_day_spine(regions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every region paired with every calendar day.

    Generated per region row (``explode`` of the day sequence), not by a
    join, so no task ever holds more than its regions' days.
    """
    calendar_days(start, end)
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return regions.select(
        F.col("id").alias("regionId"), "country_code", F.explode(days).alias("date")
    )


def fact_daily_frame(
    regions: DataFrame,
    cases: DataFrame | None,
    mobility: DataFrame | None,
    policy: DataFrame | None,
    news: DataFrame | None,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """The dense daily fact from region dimension rows and the four feeds.

    All four feeds and the spine are keyed on (regionId, date), so every
    join reuses the same hash partitioning: each side is shuffled once, by
    the aggregation that makes it unique.  Policy and news attach only to
    country rows, because their key is a country code.  A feed passed as
    ``None`` is left out together with its columns, for queries that need
    only some measures.
    """
    fact = region_day_spine(regions, start, end)
    present = []
    for feed, measures in (
        (cases, CASE_NEW),
        (mobility, MOBILITY_MEASURES),
        (policy, POLICY_MEASURES),
    ):
        if feed is not None:
            fact = fact.join(_one_version(feed, measures, start, end), ["regionId", "date"], "left")
            present += measures
    if news is not None:
        inside = news.where(F.col("regionId").isNotNull() & F.col("date").between(F.lit(start), F.lit(end)))
        fact = fact.join(inside, ["regionId", "date"], "left")
        present += NEWS_MEASURES
    return fact.select(
        composite_key("date", "regionId").alias("id"), "regionId", "date", "country_code",
        *[c for c in FACT_MEASURES if c in present],
    )


ROW_OUTCOMES = ("null_date", "outside_calendar", "unknown_region", "repeated_day", "kept")


def row_outcomes_frame(feeds: dict[str, DataFrame], regions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per feed and outcome: how many rows reach the daily fact, or why they don't, and their first and last day.

    Rows are counted per region and day first, so what follows handles one
    row for each, however often a feed repeats it.
    """
    days = [
        feed.groupBy("regionId", "date").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("feed"), "regionId", "date", "n")
        for name, feed in feeds.items()
    ]
    known = regions.select(F.col("id").alias("regionId"), F.lit(True).alias("known")).distinct()
    lost = (
        F.when(F.col("date").isNull(), "null_date")
        .when(~F.col("date").between(F.lit(start), F.lit(end)), "outside_calendar")
        .when(F.col("known").isNull(), "unknown_region")
    )
    marked = reduce(DataFrame.unionByName, days).join(known, "regionId", "left").withColumn("lost", lost)
    one = F.when(F.col("lost").isNull(), F.lit(1)).otherwise(F.col("n")).cast("bigint")
    counted = F.array(
        F.struct(F.coalesce("lost", F.lit("kept")).alias("outcome"), one.alias("rows")),
        F.struct(F.lit("repeated_day").alias("outcome"), (F.col("n") - one).alias("rows")),
    )
    found = marked.select("feed", "date", F.explode(counted).alias("c")).select("feed", "c.outcome", "c.rows", "date").where("rows > 0")
    pairs = [(name, outcome, 0, None) for name in feeds for outcome in ROW_OUTCOMES]
    every = regions.sparkSession.createDataFrame(pairs, "feed string, outcome string, rows bigint, date date")
    return found.unionByName(every).groupBy("feed", "outcome").agg(
        F.sum("rows").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


# --------------------------------------------------------------------------- lazy builds from raw inputs


class Warehouse:
    """Lazily composed staged tables, dimensions and facts of one raw folder.

    Nothing is written: each property is a DataFrame whose plan starts at
    the raw Parquet files, so a query over the fact lets Catalyst prune
    columns and push filters through the whole chain.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, start: dt.date = CALENDAR_START, end: dt.date | None = None):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.start = start
        self.given_end = end

    @cached_property
    def end(self) -> dt.date:
        """The calendar's last day: the given one, or the one that the feeds call for.

        Only dates are read, and the keys that say whether a row is staged.
        """
        if self.given_end:
            return self.given_end
        known = self.raw.region_index.select("key")
        national = self.raw.policy_responses.where(F.col("Jurisdiction") == "NAT_TOTAL")
        dated = [table.join(known, "key", "left_semi").select("date") for table in (self.raw.case_reports, self.raw.mobility_reports)]
        # as text, a table has few distinct dates to parse
        written = (national.select("date"), self.raw.news_events.select(F.col("SQLDATE").alias("date")))
        dated += [texts.distinct().select(parse_date("date").alias("date")) for texts in written]
        return last_calendar_day(dated, self.start)

    @cached_property
    def region_keys(self) -> DataFrame:
        return maybe_broadcast(staging.region_keys_frame(self.raw.region_index))

    @cached_property
    def crosswalk(self) -> DataFrame:
        return staging.crosswalk_frame(self.raw.fips_crosswalk)

    @cached_property
    def cases(self) -> DataFrame:
        return staging.cases_frame(self.raw.case_reports, self.region_keys)

    @cached_property
    def mobility(self) -> DataFrame:
        return staging.mobility_frame(self.raw.mobility_reports, self.region_keys)

    @cached_property
    def searches_wide(self) -> DataFrame:
        return staging.search_wide_frame(self.raw.search_trends, self.region_keys)

    @cached_property
    def searches(self) -> DataFrame:
        return staging.searches_frame(self.searches_wide, staging.search_symptom_names(self.raw.search_trends))

    @cached_property
    def news(self) -> DataFrame:
        return staging.news_frame(self.raw.news_events, self.crosswalk)

    @cached_property
    def policy(self) -> DataFrame:
        return staging.policy_frame(self.raw.policy_responses, self.raw.region_index)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dim_region_frame(self.raw.region_index)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time_frame(self.spark, self.start, self.end)

    @cached_property
    def dim_symptom(self) -> DataFrame:
        return dim_symptom_frame(symptom_names_frame(self.spark, self.raw.search_trends))

    @cached_property
    def fact_searches(self) -> DataFrame:
        return fact_searches_frame(self.searches, self.dim_symptom)

    def searches_of(self, regions: DataFrame, group: str | None = None) -> DataFrame:
        """The search fact of some regions of ``dim_region``, or of one symptom group in them.

        Rows and symptom columns are chosen before the wide table is
        expanded, so nothing else is read or multiplied.
        """
        wide = self.raw.search_trends
        if group is not None:
            names = [r["symptom"] for r in self.dim_symptom.where(F.col("symptom_group") == group).collect()]
            wide = wide.select("date", "key", *[F.col(f"`{SEARCH_PREFIX}{name}`") for name in names])
        if not staging.search_symptom_names(wide):
            return self.fact_searches.limit(0)
        keys = regions.select(F.col("id").alias("key"), "country_code")
        packed = staging.search_wide_frame(wide, keys)
        return fact_searches_frame(staging.searches_frame(packed, staging.search_symptom_names(wide)), self.dim_symptom)

    @cached_property
    def feed_cases(self) -> DataFrame:
        return feed_cases_frame(self.cases)

    @cached_property
    def feed_mobility(self) -> DataFrame:
        return feed_mobility_frame(self.mobility)

    @cached_property
    def feed_policy(self) -> DataFrame:
        return feed_policy_frame(self.policy)

    @cached_property
    def feed_news(self) -> DataFrame:
        return feed_news_frame(self.news)

    def fact_daily(self, level: int | None = None, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
        """The daily fact, optionally only for regions of one level and only some feeds."""
        unknown = set(feeds) - set(FEEDS)
        if unknown:
            raise ValueError(f"unknown feeds {sorted(unknown)}; expected some of {FEEDS}")
        regions = self.dim_region
        if level is not None:
            regions = regions.where(F.col("aggregation_level") == level)
        return fact_daily_frame(
            regions,
            self.feed_cases if "cases" in feeds else None,
            self.feed_mobility if "mobility" in feeds else None,
            self.feed_policy if "policy" in feeds else None,
            self.feed_news if "news" in feeds else None,
            self.start,
            self.end,
        )


# --------------------------------------------------------------------------- pipeline over written tables


WAREHOUSE_TABLES = ("dim_region", "dim_time", "dim_symptom", "fact_searches", "fact_daily")
NOT_NULL_CHECKS = [
    ("dim_region", "id"),
    ("dim_region", "aggregation_level"),
    ("dim_time", "date"),
    ("dim_symptom", "id"),
    ("dim_symptom", "symptom"),
    ("fact_searches", "symptomId"),
    ("fact_daily", "regionId"),
    ("fact_daily", "date"),
]


def validate_warehouse_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Eight NOT NULL checks, one scan per table."""
    rows = []
    for table in WAREHOUSE_TABLES:
        cols = [c for t, c in NOT_NULL_CHECKS if t == table]
        rows += not_null_rows(table, read_table(spark, f"{out_dir}/{table}"), cols)
    order = {pair: i for i, pair in enumerate(NOT_NULL_CHECKS)}
    rows.sort(key=lambda r: order[(r["table"], r["column"])])
    return report(spark, rows)


def run_warehouse_pipeline(
    spark: SparkSession,
    raw_dir: str,
    staged_dir: str,
    out_dir: str,
    end: dt.date | None = None,
    start: dt.date = CALENDAR_START,
    enforce_checks: bool = True,
) -> DataFrame:
    """Build the five warehouse tables from staged tables and return the NOT NULL report.

    Dimensions are unpartitioned; facts are partitioned by country.  Each
    table replaces its earlier version, so a rerun or a restart after a stop
    leaves the same tables.
    """
    cases = staging.read_staged(spark, staged_dir, "cases")
    mobility = staging.read_staged(spark, staged_dir, "mobility")
    searches = staging.read_staged(spark, staged_dir, "searches")
    news = staging.read_staged(spark, staged_dir, "news")
    policy = staging.read_staged(spark, staged_dir, "policy")
    raw = RawTables(spark, raw_dir)
    national = policy.where(F.col("Jurisdiction") == "NAT_TOTAL")
    end = end or last_calendar_day([cases, mobility, national, news], start)

    write_table(dim_region_frame(raw.region_index), f"{out_dir}/dim_region", count_rows=False)
    write_table(dim_time_frame(spark, start, end), f"{out_dir}/dim_time", count_rows=False)
    write_table(dim_symptom_frame(symptom_names_frame(spark, raw.search_trends)), f"{out_dir}/dim_symptom", count_rows=False)
    dim_symptom = read_table(spark, f"{out_dir}/dim_symptom")
    # staged searches lie in files of one country and of bounded length: each task writes what it reads
    write_table(fact_searches_frame(searches, dim_symptom), f"{out_dir}/fact_searches", "country_code", count_rows=False, rebalance=False)

    regions = read_table(spark, f"{out_dir}/dim_region")
    fact = fact_daily_frame(
        regions,
        feed_cases_frame(cases),
        feed_mobility_frame(mobility),
        feed_policy_frame(policy),
        feed_news_frame(news),
        start,
        end,
    )
    written = write_table(fact, f"{out_dir}/fact_daily", "country_code")
    no_fanout(regions.count() * calendar_days(start, end), written, "attaching feeds to the region-day spine")

    result = validate_warehouse_tables(spark, out_dir)
    write_table(result.coalesce(1), f"{out_dir}/_reports/warehouse", count_rows=False)
    if enforce_checks:
        enforce(result)
    return result


# --------------------------------------------------------------------------- jobs


def dim_region(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the region dimension."""
    path = f"{out_dir or new_work_dir(spark, 'warehouse')}/dim_region"
    write_table(dim_region_frame(RawTables(spark, raw_dir).region_index), path, count_rows=False)
    return read_table(spark, path, columns=DIM_REGION_COLUMNS)


def dim_time(spark: SparkSession, raw_dir: str, out_dir: str | None = None, end: dt.date | None = None) -> DataFrame:
    """Write and return the calendar, reaching far enough for every reported day."""
    wh = Warehouse(spark, raw_dir, end=end)
    path = f"{out_dir or new_work_dir(spark, 'warehouse')}/dim_time"
    write_table(wh.dim_time.coalesce(1), path, count_rows=False)
    return read_table(spark, path, columns=["date", "month", "year", "dayofmonth", "dayofyear", "weekofyear"])


def dim_symptom(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the symptom dimension, from the search table's symptom columns."""
    path = f"{out_dir or new_work_dir(spark, 'warehouse')}/dim_symptom"
    wide = RawTables(spark, raw_dir).search_trends
    write_table(dim_symptom_frame(symptom_names_frame(spark, wide)), path, count_rows=False)
    return read_table(spark, path, columns=["id", "symptom", "symptom_group"])


def fact_searches(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the search fact, partitioned by country."""
    wh = Warehouse(spark, raw_dir)
    path = f"{out_dir or new_work_dir(spark, 'warehouse')}/fact_searches"
    wide = staging.search_wide_frame(wh.raw.search_trends, wh.region_keys, for_files=True)
    searches = staging.searches_frame(wide, staging.search_symptom_names(wh.raw.search_trends))
    write_table(fact_searches_frame(searches, wh.dim_symptom), path, "country_code", count_rows=False, rebalance=False)
    return read_table(
        spark, path, columns=FACT_SEARCH_COLUMNS,
        schema="id string, date date, regionId string, symptomId int, symptom string, "
        "search_trend double, country_code string",
    )


def feed_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).feed_cases


def feed_mobility(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).feed_mobility


def feed_policy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).feed_policy


def feed_news(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).feed_news


def feed_row_outcomes(spark: SparkSession, raw_dir: str, end: dt.date | None = None) -> DataFrame:
    """How many rows of each feed reach the daily fact, and why the others don't."""
    wh = Warehouse(spark, raw_dir, end=end)
    feeds = {"cases": wh.feed_cases, "mobility": wh.feed_mobility, "policy": wh.feed_policy, "news": wh.feed_news}
    return row_outcomes_frame(feeds, wh.dim_region, wh.start, wh.end)


def fact_daily(spark: SparkSession, raw_dir: str, end: dt.date | None = None) -> DataFrame:
    """The dense daily fact of every region, composed from the raw tables."""
    return Warehouse(spark, raw_dir, end=end).fact_daily()


def run_warehouse(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    end: dt.date | None = None,
    enforce_checks: bool = False,
) -> DataFrame:
    """Stage the raw inputs, build the warehouse and return its validation report."""
    root = out_dir or new_work_dir(spark, "warehouse")
    staging.run_staging_pipeline(spark, raw_dir, f"{root}/staged", enforce_checks=False)
    return run_warehouse_pipeline(
        spark, raw_dir, f"{root}/staged", f"{root}/warehouse", end=end, enforce_checks=enforce_checks
    )


def validate_warehouse(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse, then report the eight NOT NULL checks over its tables."""
    return run_warehouse(spark, raw_dir, out_dir)


# --------------------------------------------------------------------------- the same results in SQL
# Over the raw tables; the calendar runs from CALENDAR_START to the end of 2020, as for feeds that end in that December.
SQL_CALENDAR_END = dt.date(2020, 12, 31)

DIM_REGION_SQL = """
SELECT key AS id, country_code, country_name, subregion1_code, subregion1_name, subregion2_code,
       subregion2_name, TRY_CAST(aggregation_level AS INTEGER) AS aggregation_level
FROM region_index
"""

DIM_SYMPTOM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY symptom) AS INTEGER) AS id, symptom,
       CASE WHEN symptom IN ('fever', 'chills', 'cough', 'shortness_of_breath', 'shallow_breathing',
                             'fatigue', 'headache', 'sore_throat', 'throat_irritation', 'nasal_congestion',
                             'nausea', 'vomiting', 'diarrhea') THEN 'covid'
            WHEN symptom IN ('sleep_deprivation', 'sleep_disorder', 'anxiety', 'generalized_anxiety_disorder',
                             'panic_attack', 'depression', 'major_depressive_disorder') THEN 'lockdown'
            ELSE 'other' END AS symptom_group
FROM (SELECT DISTINCT substr(column_name, 15) AS symptom FROM (DESCRIBE search_trends)
      WHERE starts_with(column_name, 'search_trends_'))
"""

FEED_CASES_SQL = (
    "SELECT key AS regionId, date, new_confirmed, new_deceased, new_recovered, new_tested FROM ("
    + staging.STAGE_CASES_SQL
    + ")"
)

FEED_MOBILITY_SQL = (
    "SELECT key AS regionId, date, " + ", ".join(MOBILITY_MEASURES) + " FROM (" + staging.STAGE_MOBILITY_SQL + ")"
)

FEED_POLICY_SQL = (
    "SELECT country_code AS regionId, date, " + ", ".join(POLICY_MEASURES)
    + " FROM (" + staging.STAGE_POLICY_SQL + ") WHERE Jurisdiction = 'NAT_TOTAL'"
)

_NEWS_GROUP = """
SELECT country_code, date, count(DISTINCT GLOBALEVENTID) AS ev, sum(NumMentions) AS mentions,
       sum(NumSources) AS sources, sum(NumArticles) AS articles, avg(AvgTone) AS tone, avg(GoldsteinScale) AS gold
FROM staged_news {where} GROUP BY country_code, date
"""

# The news measures per country_code and date of any rows shaped like staged news.
NEWS_MEASURES_SQL = (
    "WITH staged_news AS ({staged}), g AS (" + _NEWS_GROUP.format(where="")
    + "), t AS (" + _NEWS_GROUP.format(where="WHERE covid") + """)
SELECT g.country_code AS regionId, g.date,
       CAST(g.ev AS BIGINT) AS gd_events_general, CAST(g.mentions AS BIGINT) AS gd_nummentions_general,
       CAST(g.sources AS BIGINT) AS gd_numsources_general, CAST(g.articles AS BIGINT) AS gd_numarticles_general,
       g.tone AS gd_avgtone_general, g.gold AS gd_gtscale_general,
       CAST(t.ev AS BIGINT) AS gd_events_covid, CAST(t.mentions AS BIGINT) AS gd_nummentions_covid,
       CAST(t.sources AS BIGINT) AS gd_numsources_covid, CAST(t.articles AS BIGINT) AS gd_numarticles_covid,
       t.tone AS gd_avgtone_covid, t.gold AS gd_gtscale_covid,
       CAST(t.ev AS DOUBLE) / NULLIF(g.ev, 0) AS gd_events_covid_perc,
       CAST(t.mentions AS DOUBLE) / NULLIF(g.mentions, 0) AS gd_nummentions_covid_perc,
       CAST(t.sources AS DOUBLE) / NULLIF(g.sources, 0) AS gd_numsources_covid_perc,
       CAST(t.articles AS DOUBLE) / NULLIF(g.articles, 0) AS gd_numarticles_covid_perc
FROM g LEFT JOIN t ON g.country_code IS NOT DISTINCT FROM t.country_code AND g.date IS NOT DISTINCT FROM t.date
"""
)
FEED_NEWS_SQL = NEWS_MEASURES_SQL.replace("{staged}", staging.STAGE_NEWS_SQL)


FEED_ROW_OUTCOMES_SQL = (
    "WITH rows AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS feed, regionId, date FROM ({sql})"
        for name, sql in (
            ("cases", FEED_CASES_SQL), ("mobility", FEED_MOBILITY_SQL), ("policy", FEED_POLICY_SQL), ("news", FEED_NEWS_SQL)
        )
    )
    + f"""), sound AS (
  SELECT *, CASE WHEN date IS NULL THEN 'null_date'
                 WHEN date NOT BETWEEN DATE '{CALENDAR_START}' AND DATE '{SQL_CALENDAR_END}' THEN 'outside_calendar'
                 WHEN regionId IS NULL OR regionId NOT IN (SELECT key FROM region_index) THEN 'unknown_region' END AS lost
  FROM rows),
marked AS (
  SELECT feed, date, coalesce(lost, CASE WHEN row_number() OVER (PARTITION BY feed, regionId, date, lost) > 1
                                         THEN 'repeated_day' ELSE 'kept' END) AS outcome FROM sound),
pairs AS (
  SELECT * FROM (SELECT unnest({list(FEEDS)}) AS feed), (SELECT unnest({list(ROW_OUTCOMES)}) AS outcome))
SELECT p.feed, p.outcome, count(m.feed) AS rows, min(m.date) AS first_date, max(m.date) AS last_date
FROM pairs p LEFT JOIN marked m ON p.feed = m.feed AND p.outcome = m.outcome GROUP BY p.feed, p.outcome
"""
)

DIM_TIME_SQL = f"""
SELECT CAST(d AS DATE) AS date, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(day(d) AS INTEGER) AS dayofmonth, CAST(dayofyear(d) AS INTEGER) AS dayofyear,
       CAST(weekofyear(d) AS INTEGER) AS weekofyear
FROM generate_series(DATE '{CALENDAR_START}', DATE '{SQL_CALENDAR_END}', INTERVAL 1 DAY) AS s(d)
"""


def _one_version_sql(feed_sql: str, measures: list[str]) -> str:
    order = ", ".join(f"{m} DESC NULLS LAST" for m in measures)
    return (
        f"SELECT regionId, date, {', '.join(measures)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY regionId, date ORDER BY {order}) AS rn FROM ({feed_sql}) "
        f"WHERE regionId IS NOT NULL AND date BETWEEN DATE '{CALENDAR_START}' AND DATE '{SQL_CALENDAR_END}') "
        "WHERE rn = 1"
    )


FACT_DAILY_SQL = (
    f"""
WITH regions AS (SELECT key AS regionId, country_code FROM region_index),
days AS (SELECT CAST(d AS DATE) AS date
         FROM generate_series(DATE '{CALENDAR_START}', DATE '{SQL_CALENDAR_END}', INTERVAL 1 DAY) AS s(d)),
spine AS (SELECT regionId, country_code, date FROM regions CROSS JOIN days),
cases AS ("""
    + _one_version_sql(FEED_CASES_SQL, CASE_NEW)
    + "), mobility AS ("
    + _one_version_sql(FEED_MOBILITY_SQL, MOBILITY_MEASURES)
    + "), policy AS ("
    + _one_version_sql(FEED_POLICY_SQL, POLICY_MEASURES)
    + "), news AS ("
    + FEED_NEWS_SQL
    + ")\nSELECT strftime(s.date, '%Y-%m-%d') || '-' || s.regionId AS id, s.regionId, s.date, s.country_code, "
    + ", ".join(f"c.{m}" for m in CASE_NEW) + ", "
    + ", ".join(f"m.{x}" for x in MOBILITY_MEASURES) + ", "
    + ", ".join(f"p.{x}" for x in POLICY_MEASURES) + ", "
    + ", ".join(f"n.{x}" for x in NEWS_MEASURES)
    + """
FROM spine s
LEFT JOIN cases c ON s.regionId = c.regionId AND s.date = c.date
LEFT JOIN mobility m ON s.regionId = m.regionId AND s.date = m.date
LEFT JOIN policy p ON s.regionId = p.regionId AND s.date = p.date
LEFT JOIN news n ON s.regionId = n.regionId AND s.date = n.date
"""
)
