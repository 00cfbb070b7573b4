"""Staging: raw inputs to five typed, conformed tables partitioned by country.

Each ``*_frame`` function is a pure ``DataFrame -> DataFrame`` builder.  The
job functions taking ``(spark, raw_dir)`` load the raw tables, write the
staged table (replacing it), check its row count against the raw table and
return the table as written.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.functions.dates import parse_date, with_year_month
from regionlake.functions.text import is_letters, topic_flag, trim_code
from regionlake.operators.joins import enrich_by_key, lookup_join, remember_rows, translate_codes
from regionlake.operators.quality import check_row, enforce, report, unpivot_cardinality
from regionlake.operators.reshape import narrow_columns, spread
from regionlake.schemas import (
    CASE_MEASURES,
    MOBILITY_MEASURES,
    NEWS_STAGED_COLUMNS,
    POLICY_INDICES,
    POLICY_MONEY,
    POLICY_ORDINALS,
    SEARCH_PREFIX,
)
from regionlake.session import new_work_dir
from regionlake.sources.publisher import PublisherFiles
from regionlake.sources.sinks import read_table, write_table
from regionlake.sources.tables import RawTables

log = logging.getLogger(__name__)

CASES_COLUMNS = ["date", "key", *CASE_MEASURES, "month", "year", "country_code"]
MOBILITY_COLUMNS = ["date", "key", *MOBILITY_MEASURES, "month", "year", "country_code"]
SEARCH_COLUMNS = ["key", "date", "symptom", "search_trend", "country_code"]
POLICY_COLUMNS = [
    "country_code", "date", "month", "year", "RegionName", "RegionCode", "Jurisdiction",
    *POLICY_ORDINALS, *POLICY_MONEY, *POLICY_INDICES,
]
NEWS_LOAD_COLUMNS = [*NEWS_STAGED_COLUMNS, "load_day"]

# Search rows of one country that one task writes to one file.
SEARCH_ROWS_PER_FILE = 1_000_000

# Staged table folder names under a staging root.
STAGED_TABLES = ("cases", "mobility", "searches", "news", "policy")


# --------------------------------------------------------------------------- builders


def region_keys_frame(index: DataFrame) -> DataFrame:
    """The region key with its country code, unchanged; the lookup of every staging join."""
    return index.select("key", "country_code")


def crosswalk_frame(crosswalk: DataFrame, check_unique: bool = True) -> DataFrame:
    """Clean the FIPS-to-ISO lookup.

    Codes lose surrounding white space of any kind; placeholder rows whose
    FIPS value is not made of letters are dropped.  ``NA`` is a code.  A FIPS
    code kept twice would make news rows ambiguous, so it fails the build.
    """
    clean = crosswalk.select(
        trim_code("fips_10_4").alias("ActionGeo_CountryCode"),
        trim_code("iso_3166_1").alias("country_code"),
    ).where(is_letters("ActionGeo_CountryCode"))
    if check_unique:
        stats = clean.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ActionGeo_CountryCode").alias("codes"),
        ).first()
        if stats["rows"] != stats["codes"]:
            repeated = clean.groupBy("ActionGeo_CountryCode").count().where("count > 1").limit(5).collect()
            codes = ", ".join(r["ActionGeo_CountryCode"] for r in repeated)
            raise ValueError(f"crosswalk maps these FIPS codes more than once: {codes}")
        remember_rows(clean, stats["rows"])
    return clean


def cases_frame(cases: DataFrame, region_keys: DataFrame) -> DataFrame:
    """Typed daily cases with month, year and the country of an exactly matching key."""
    return with_year_month(enrich_by_key(cases, region_keys)).select(*CASES_COLUMNS)


def mobility_frame(mobility: DataFrame, region_keys: DataFrame) -> DataFrame:
    return with_year_month(enrich_by_key(mobility, region_keys)).select(*MOBILITY_COLUMNS)


def search_symptom_columns(wide: DataFrame, prefix: str = SEARCH_PREFIX) -> list[str]:
    return [c for c in wide.columns if c.startswith(prefix)]


def search_symptom_names(wide: DataFrame, prefix: str = SEARCH_PREFIX) -> list[str]:
    """Symptom names of a wide search table: its value columns without the prefix."""
    return [c[len(prefix):] for c in search_symptom_columns(wide, prefix)]


def dealt_by_country(rows: DataFrame, width: int) -> DataFrame:
    """Rows of search regions dealt out so that each task writes the expanded rows of one country.

    A country with more than ``SEARCH_ROWS_PER_FILE`` expanded rows, ``width``
    for each given one, gets several tasks.  So there are as many tasks, and
    files, as the data call for, whatever the cluster's settings.
    """
    country = F.coalesce("country_code", F.lit(""))
    counts = {row["c"]: row["count"] for row in rows.groupBy(country.alias("c")).count().collect()}
    place, first = [], 0
    for name, count in counts.items():
        tasks = math.ceil(count * width / SEARCH_ROWS_PER_FILE)
        place += [F.lit(name), F.struct(F.lit(first).alias("first"), F.lit(tasks).alias("tasks"))]
        first += tasks
    if not place:
        return rows
    mine = F.create_map(*place)[country]
    return rows.repartitionById(first, (mine["first"] + F.pmod(F.xxhash64("key", "date"), mine["tasks"])).cast("int"))


def search_wide_frame(
    wide: DataFrame, region_keys: DataFrame, prefix: str = SEARCH_PREFIX, for_files: bool = False
) -> DataFrame:
    """Wide search rows with an exactly matching key: key, parsed date, country and a ``cells`` array.

    The symptom cells are packed, as delivered, into one array in column
    order (names from :func:`search_symptom_names`).  Joining and parsing
    the date happen once per wide row; the rows are spread over the
    cluster before they are expanded, so a region with a large share of the
    rows never expands inside one task: by key and date, or ``for_files``
    by country.
    """
    symptoms = search_symptom_columns(wide, prefix)
    if not symptoms:
        raise ValueError(f"no column starts with {prefix!r}")
    matched = enrich_by_key(wide, region_keys)
    matched = dealt_by_country(matched, len(symptoms)) if for_files else spread(matched, ["key", "date"])
    return matched.select(
        "key",
        parse_date("date", "yyyy-MM-dd").alias("date"),
        "country_code",
        F.array(*[F.col(f"`{c}`") for c in symptoms]).alias("cells"),
    )


def searches_frame(packed: DataFrame, names: list[str]) -> DataFrame:
    """One row per (wide row, symptom), NULL values kept; cells are read as numbers after expansion.

    ``posexplode`` walks the array with one small generated loop, and the
    single cast runs on the expanded column, so the generated code does not
    grow with the number of symptoms.
    """
    lookup = F.array(*[F.lit(n) for n in names])
    long = packed.select("key", "date", "country_code", F.posexplode("cells").alias("pos", "cell"))
    return long.select(
        "key",
        "date",
        F.element_at(lookup, F.col("pos") + 1).alias("symptom"),
        F.col("cell").try_cast("double").alias("search_trend"),
        "country_code",
    )


def news_frame(
    news: DataFrame, crosswalk_clean: DataFrame, lenient: bool = True, load_day: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Staged news: event day, 24 kept columns, topic flag and ISO country, then the raw columns of ``keep``.

    The event is placed by its action location through the FIPS lookup; a
    code the lookup lacks gives a NULL country, never the FIPS code itself.
    The lookup has a fixed, small size and is broadcast after a bounded count.
    """
    parsed = news.withColumns({
        "date": parse_date("SQLDATE", "yyyyMMdd", lenient=lenient),
        "year": F.col("Year"),
        "GoldsteinScale": F.col("GoldsteinScale").try_cast("double"),
        "covid": topic_flag("SOURCEURL"),
    }).withColumn("month", F.month("date"))
    if load_day:
        parsed = parsed.withColumn("load_day", parse_date("DATEADDED", "yyyyMMdd"))
    placed = lookup_join(parsed, crosswalk_clean, "ActionGeo_CountryCode", "left")
    return placed.select(*(NEWS_LOAD_COLUMNS if load_day else NEWS_STAGED_COLUMNS), *keep)


def policy_frame(policy: DataFrame, index: DataFrame, lenient: bool = True) -> DataFrame:
    """Staged policy: dates parsed, ordinals narrowed, alpha-3 mapped to alpha-2."""
    typed = with_year_month(policy.withColumn("date", parse_date("date", "yyyyMMdd", lenient=lenient)))
    typed = narrow_columns(typed, POLICY_ORDINALS)
    coded = translate_codes(
        typed, index, "CountryCode", "iso_3166_1_alpha_3", "iso_3166_1_alpha_2", "country_code"
    )
    return coded.select(*POLICY_COLUMNS)


# --------------------------------------------------------------------------- writers


@dataclass
class StagedTable:
    name: str
    path: str
    raw_rows: int
    staged_rows: int
    check: dict


def _count_check(name: str, path: str, raw: DataFrame, written: int, grew: bool = False) -> StagedTable:
    raw_rows = raw.count()
    row = check_row("count_grew" if grew else "count_equal", name, None, raw_rows, written)
    if not row["passed"]:
        log.warning("staged %s has %d rows, raw has %d", name, written, raw_rows)
    return StagedTable(name, path, raw_rows, written, row)


def write_cases(raw: RawTables, out_dir: str) -> StagedTable:
    path = f"{out_dir}/cases"
    n = write_table(cases_frame(raw.case_reports, region_keys_frame(raw.region_index)), path, "country_code")
    return _count_check("cases", path, raw.case_reports, n)


def write_mobility(raw: RawTables, out_dir: str) -> StagedTable:
    path = f"{out_dir}/mobility"
    frame = mobility_frame(raw.mobility_reports, region_keys_frame(raw.region_index))
    n = write_table(frame, path, "country_code")
    return _count_check("mobility", path, raw.mobility_reports, n)


def write_searches(raw: RawTables, out_dir: str) -> StagedTable:
    """Unpivot and write searches; checks long rows = matched wide rows x symptoms.

    The wide rows are dealt out by country before the expansion, so the
    400-fold larger long rows are written where they are produced, without
    a shuffle of their own, to few files.
    """
    path = f"{out_dir}/searches"
    names = search_symptom_names(raw.search_trends)
    wide = search_wide_frame(raw.search_trends, region_keys_frame(raw.region_index), for_files=True)
    n_symptoms = len(names)
    n_long = write_table(searches_frame(wide, names), path, "country_code", rebalance=False)
    unpivot_cardinality(wide.count(), n_long, n_symptoms)
    return _count_check("searches", path, raw.search_trends, n_long, grew=True)


def write_news(raw: RawTables, out_dir: str, lenient: bool = True) -> StagedTable:
    path = f"{out_dir}/news"
    frame = news_frame(raw.news_events, crosswalk_frame(raw.fips_crosswalk), lenient=lenient)
    n = write_table(frame, path, "country_code")
    return _count_check("news", path, raw.news_events, n)


def write_policy(raw: RawTables, out_dir: str, lenient: bool = True) -> StagedTable:
    path = f"{out_dir}/policy"
    n = write_table(policy_frame(raw.policy_responses, raw.region_index, lenient), path, "country_code")
    return _count_check("policy", path, raw.policy_responses, n)


_WRITERS = {
    "cases": write_cases,
    "mobility": write_mobility,
    "searches": write_searches,
    "news": write_news,
    "policy": write_policy,
}
_COLUMNS = {
    "cases": CASES_COLUMNS,
    "mobility": MOBILITY_COLUMNS,
    "searches": SEARCH_COLUMNS,
    "news": NEWS_STAGED_COLUMNS,
    "policy": POLICY_COLUMNS,
}


def read_staged(spark: SparkSession, staged_dir: str, name: str) -> DataFrame:
    """A staged table in its documented column order, partition values kept as text."""
    return read_table(spark, f"{staged_dir}/{name}", columns=_COLUMNS[name], schema=STAGED_SCHEMAS[name])


STAGED_SCHEMAS = {
    "cases": "date date, key string, "
    + ", ".join(f"{c} int" for c in CASE_MEASURES)
    + ", month int, year int, country_code string",
    "mobility": "date date, key string, "
    + ", ".join(f"{c} int" for c in MOBILITY_MEASURES)
    + ", month int, year int, country_code string",
    "searches": "key string, date date, symptom string, search_trend double, country_code string",
    "news": "GLOBALEVENTID bigint, date date, month int, year int, Actor1Code string, Actor1Name string, "
    "Actor1CountryCode string, Actor2Code string, Actor2Name string, Actor2CountryCode string, "
    "IsRootEvent string, EventCode string, EventBaseCode string, EventRootCode string, QuadClass string, "
    "GoldsteinScale double, NumMentions int, NumSources int, NumArticles int, AvgTone double, "
    "ActionGeo_Type string, ActionGeo_CountryCode string, ActionGeo_ADM1Code string, SOURCEURL string, "
    "covid boolean, country_code string",
    "policy": "country_code string, date date, month int, year int, RegionName string, RegionCode string, "
    "Jurisdiction string, "
    + ", ".join(f"{c} int" for c in POLICY_ORDINALS)
    + ", "
    + ", ".join(f"{c} double" for c in POLICY_MONEY + POLICY_INDICES),
}


def validate_staged(spark: SparkSession, raw: RawTables, staged_dir: str) -> DataFrame:
    """Five row-count checks of raw inputs against their staged tables."""
    raw_of = {
        "cases": raw.case_reports,
        "mobility": raw.mobility_reports,
        "searches": raw.search_trends,
        "news": raw.news_events,
        "policy": raw.policy_responses,
    }
    rows = []
    for name in STAGED_TABLES:
        staged = read_table(spark, f"{staged_dir}/{name}").count()
        check = "count_grew" if name == "searches" else "count_equal"
        rows.append(check_row(check, name, None, raw_of[name].count(), staged))
    return report(spark, rows)


def run_staging_pipeline(
    spark: SparkSession, raw_dir: str, out_dir: str, enforce_checks: bool = True
) -> DataFrame:
    """Stage every raw input into ``out_dir`` and return the validation report.

    Each table replaces its earlier version and is complete only once its
    ``_SUCCESS`` marker exists, so a stopped run is finished by running it
    again.  With ``enforce_checks`` the run fails after the report is built
    when any check failed.
    """
    raw = RawTables(spark, raw_dir)
    staged = [_WRITERS[name](raw, out_dir) for name in STAGED_TABLES]
    result = report(spark, [s.check for s in staged])
    write_table(result.coalesce(1), f"{out_dir}/_reports/staging", count_rows=False)
    if enforce_checks:
        enforce(result)
    return result


# --------------------------------------------------------------------------- jobs


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, "staging")


def stage_region_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Region key and country code of every index row."""
    return region_keys_frame(RawTables(spark, raw_dir).region_index)


def stage_crosswalk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned FIPS-to-ISO lookup."""
    return crosswalk_frame(RawTables(spark, raw_dir).fips_crosswalk)


def _stage_one(spark: SparkSession, raw_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Write one staged table, write its row-count check beside it and return the table."""
    out = _out(spark, out_dir)
    staged = _WRITERS[name](RawTables(spark, raw_dir), out)
    write_table(report(spark, [staged.check]).coalesce(1), f"{out}/_reports/{name}", count_rows=False)
    return read_staged(spark, out, name)


def stage_cases(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staged cases partitioned by country and return them."""
    return _stage_one(spark, raw_dir, "cases", out_dir)


def stage_mobility(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stage_one(spark, raw_dir, "mobility", out_dir)


def stage_searches(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stage_one(spark, raw_dir, "searches", out_dir)


def stage_news(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stage_one(spark, raw_dir, "news", out_dir)


def stage_policy(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _stage_one(spark, raw_dir, "policy", out_dir)


def run_staging(spark: SparkSession, raw_dir: str, out_dir: str | None = None, enforce_checks: bool = False) -> DataFrame:
    """Stage all inputs and return the five-row validation report.

    Scheduled runs pass ``enforce_checks=True`` (the command line does) so a
    failed check fails the run after the report has been written.
    """
    return run_staging_pipeline(spark, raw_dir, _out(spark, out_dir), enforce_checks)


def validate_staging(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage all inputs and report the five raw-versus-staged row-count checks.

    Staged rows are counted while each table is written, so the report needs
    no second pass over the staged tables; :func:`validate_staged` checks an
    existing staging folder instead.
    """
    return run_staging_pipeline(spark, raw_dir, _out(spark, out_dir), enforce_checks=False)


def staged_summary(spark: SparkSession, staged_dir: str) -> DataFrame:
    """Per staged table and country: rows, values that aren't NULL, and the first and last date."""
    parts = []
    for name in STAGED_TABLES:
        filled = reduce(add, [F.col(c).isNotNull().cast("bigint") for c in _COLUMNS[name]])
        per_country = read_staged(spark, staged_dir, name).groupBy("country_code").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(filled).alias("filled_cells"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        parts.append(per_country.select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionByName, parts)


def stage_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    news_days: list[str] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Stage all inputs from the publishers' files and report what was loaded per table and country.

    ``news_days`` chooses daily news files, all by default.  With
    ``strict_dates`` an invalid news or policy date stops the run; otherwise it
    becomes NULL.
    """
    out = _out(spark, out_dir)
    raw = PublisherFiles(spark, folder, news_days)
    for name in STAGED_TABLES:
        dates = {"lenient": not strict_dates} if name in ("news", "policy") else {}
        _WRITERS[name](raw, out, **dates)
    return staged_summary(spark, out)


def stage_news_days(
    spark: SparkSession, raw_dir: str, days: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Stage several daily news files in one load; each row keeps its file day.

    ``days`` lists ``DATEADDED`` values (``yyyyMMdd``); ``None`` loads every
    file day present.  One write holds all listed days, so a later day never
    erases an earlier one.
    """
    raw = RawTables(spark, raw_dir)
    news = raw.news_events
    if days is not None:
        news = news.where(F.col("DATEADDED").isin(list(days)))
    frame = news_frame(news, crosswalk_frame(raw.fips_crosswalk), load_day=True)
    path = f"{_out(spark, out_dir)}/news_days"
    write_table(frame, path, "country_code")
    return read_table(spark, path, columns=NEWS_LOAD_COLUMNS, schema=STAGED_SCHEMAS["news"] + ", load_day date")


# --------------------------------------------------------------------------- the same results in SQL

STAGE_REGION_INDEX_SQL = "SELECT key, country_code FROM region_index"

STAGE_CROSSWALK_SQL = r"""
SELECT fips AS ActionGeo_CountryCode, iso AS country_code FROM (
  SELECT regexp_replace(fips_10_4, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS fips,
         regexp_replace(iso_3166_1, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS iso
  FROM fips_crosswalk)
WHERE regexp_full_match(fips, '\p{L}+')
"""

STAGE_CASES_SQL = """
SELECT c.date, c.key, c.new_confirmed, c.new_deceased, c.new_recovered, c.new_tested,
       c.total_confirmed, c.total_deceased, c.total_recovered, c.total_tested,
       month(c.date) AS month, year(c.date) AS year, r.country_code
FROM case_reports c JOIN region_index r ON c.key = r.key
"""

STAGE_MOBILITY_SQL = """
SELECT m.date, m.key, m.mobility_retail_and_recreation, m.mobility_grocery_and_pharmacy, m.mobility_parks,
       m.mobility_transit_stations, m.mobility_workplaces, m.mobility_residential,
       month(m.date) AS month, year(m.date) AS year, r.country_code
FROM mobility_reports m JOIN region_index r ON m.key = r.key
"""

STAGE_NEWS_SQL = (
    "WITH clean AS (" + STAGE_CROSSWALK_SQL + """),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(SQLDATE, '[0-9]{8}')
                 THEN CAST(try_strptime(SQLDATE, '%Y%m%d') AS DATE) END AS event_day
  FROM news_events)
SELECT n.GLOBALEVENTID, n.event_day AS date, month(n.event_day) AS month, n.Year AS year,
       n.Actor1Code, n.Actor1Name, n.Actor1CountryCode, n.Actor2Code, n.Actor2Name, n.Actor2CountryCode,
       n.IsRootEvent, n.EventCode, n.EventBaseCode, n.EventRootCode, n.QuadClass,
       TRY_CAST(n.GoldsteinScale AS DOUBLE) AS GoldsteinScale, n.NumMentions, n.NumSources, n.NumArticles,
       n.AvgTone, n.ActionGeo_Type, n.ActionGeo_CountryCode, n.ActionGeo_ADM1Code, n.SOURCEURL,
       coalesce(lower(n.SOURCEURL) LIKE '%covid%' OR lower(n.SOURCEURL) LIKE '%corona%'
                OR lower(n.SOURCEURL) LIKE '%virus%', false) AS covid,
       c.country_code
FROM parsed n LEFT JOIN clean c ON n.ActionGeo_CountryCode = c.ActionGeo_CountryCode
"""
)

STAGE_POLICY_SQL = (
    """
WITH pairs AS (SELECT DISTINCT iso_3166_1_alpha_3 AS a3, iso_3166_1_alpha_2 AS a2 FROM region_index),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day
  FROM policy_responses)
SELECT pairs.a2 AS country_code, p.day AS date, month(p.day) AS month, year(p.day) AS year,
       p.RegionName, p.RegionCode, p.Jurisdiction, """
    + ", ".join(f"TRY_CAST(trunc(p.{c}) AS INTEGER) AS {c}" for c in POLICY_ORDINALS)
    + ", "
    + ", ".join(f"p.{c}" for c in POLICY_MONEY + POLICY_INDICES)
    + """
FROM parsed p LEFT JOIN pairs ON p.CountryCode = pairs.a3
"""
)

STAGE_SEARCHES_SQL = r"""
WITH long AS (
  SELECT * FROM search_trends UNPIVOT INCLUDE NULLS (cell FOR col IN (COLUMNS('^search_trends_'))))
SELECT l.key,
       CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(l.date, '%Y-%m-%d') AS DATE) END AS date,
       substr(l.col, 15) AS symptom, TRY_CAST(l.cell AS DOUBLE) AS search_trend, r.country_code
FROM long l JOIN region_index r ON l.key = r.key
"""
