"""Analyses over the daily fact and the search fact.

Every ``*_frame`` function takes warehouse DataFrames; the job functions
taking ``(spark, raw_dir)`` compose the warehouse lazily from the raw tables
and ask only for the feeds and region levels the analysis needs, so
Catalyst reads only those inputs.

Country-level analyses use level-0 regions only: hierarchy levels overlap,
and adding states to their country would count cases twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlake.functions.dates import week_start
from regionlake.functions.numbers import guarded_corr
from regionlake.functions.text import symptom_group
from regionlake.operators.joins import maybe_broadcast
from regionlake.operators.reshape import unpivot_wide
from regionlake.plans.staging import STAGE_POLICY_SQL, STAGE_SEARCHES_SQL
from regionlake.plans.warehouse import (
    DIM_SYMPTOM_SQL,
    FACT_DAILY_SQL,
    FACT_MEASURES,
    FEED_CASES_SQL,
    FEED_POLICY_SQL,
    Warehouse,
)
from regionlake.schemas import POLICY_MEASURES, POLICY_ORDINALS

# --------------------------------------------------------------------------- rollups


def monthly_rollup_frame(fact_level0: DataFrame) -> DataFrame:
    """Per country, year and month: summed cases, tests and events; mean daily tones."""
    return fact_level0.groupBy(
        "country_code", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("new_tested").cast("bigint").alias("new_tested"),
        F.sum("gd_events_general").cast("bigint").alias("gd_events_general"),
        F.sum("gd_events_covid").cast("bigint").alias("gd_events_covid"),
        F.avg("gd_avgtone_general").alias("gd_avgtone_general"),
        F.avg("gd_avgtone_covid").alias("gd_avgtone_covid"),
    )


def weekly_summary_frame(fact_level0: DataFrame) -> DataFrame:
    """Per country and Monday-started week: summed cases and events, mean mobility and stringency."""
    return fact_level0.groupBy("country_code", week_start("date").alias("week_start")).agg(
        F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("gd_events_general").cast("bigint").alias("gd_events_general"),
        F.avg("mobility_workplaces").alias("mobility_workplaces"),
        F.avg("StringencyIndex").alias("StringencyIndex"),
    )


def rolling_mean_frame(fact: DataFrame, value: str = "new_confirmed", days: int = 7) -> DataFrame:
    """Trailing mean of a daily value over the region's last ``days`` calendar days.

    The window is partitioned by region, so one task holds at most one
    region's calendar, whatever the data volume.
    """
    w = Window.partitionBy("regionId").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return fact.select(
        "regionId",
        "date",
        F.avg(value).over(w).alias(f"{value}_{days}d"),
        F.count(value).over(w).cast("int").alias("days_reported"),
    )


def correlation_frame(fact_level0: DataFrame, x: str, y: str) -> DataFrame:
    """Per level-0 region: days with both values and their guarded Pearson correlation."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return fact_level0.groupBy("regionId", "country_code").agg(
        F.count_if(both).cast("bigint").alias("days"),
        guarded_corr(x, y).alias("correlation"),
    ).select("country_code", "days", "correlation")


def response_lag_frame(fact_level0: DataFrame, measure: str = "C1_School_closing", threshold: float = 2) -> DataFrame:
    """Days from the first reported case to the first day a measure reaches a level."""
    agg = fact_level0.groupBy("regionId", "country_code").agg(
        F.min(F.when(F.col("new_confirmed") > 0, F.col("date"))).alias("first_case_day"),
        F.min(F.when(F.col(measure) >= threshold, F.col("date"))).alias("first_measure_day"),
    )
    return agg.select(
        "country_code",
        "first_case_day",
        "first_measure_day",
        F.datediff("first_measure_day", "first_case_day").cast("int").alias("lag_days"),
    )


def hierarchy_frame(country_fact: DataFrame, state_fact: DataFrame) -> DataFrame:
    """Each country's daily new cases against the sum over its states."""
    countries = country_fact.where(F.col("new_confirmed").isNotNull()).select(
        "country_code", "date", F.col("new_confirmed").alias("country_value")
    )
    states = state_fact.groupBy("country_code", "date").agg(
        F.sum("new_confirmed").cast("bigint").alias("states_sum"),
        F.count("new_confirmed").cast("bigint").alias("states_reporting"),
    )
    joined = countries.join(states, ["country_code", "date"], "left")
    return joined.select(
        "country_code",
        "date",
        "country_value",
        "states_sum",
        F.coalesce("states_reporting", F.lit(0)).cast("bigint").alias("states_reporting"),
        (F.col("country_value").cast("bigint") - F.col("states_sum")).alias("difference"),
    )


def empty_days_frame(fact: DataFrame, measures: list[str] = FACT_MEASURES) -> DataFrame:
    """Per region: calendar days, and days on which every measure is NULL."""
    all_null = F.coalesce(*[F.col(c).cast("double") for c in measures]).isNull()
    return fact.groupBy("regionId").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.count_if(all_null).cast("bigint").alias("empty_days"),
    )


def regression_frame(
    fact_level0: DataFrame,
    y: str = "new_confirmed",
    x1: str = "mobility_workplaces",
    x2: str = "StringencyIndex",
    collinearity_tolerance: float = 1e-10,
) -> DataFrame:
    """Per level-0 region: least squares of ``y`` on an intercept, ``x1`` and ``x2``.

    Solved in closed form from per-group means and (co)variances, which
    Spark aggregates in one pass with map-side combining; no group is ever
    collected.  Results are NULL below three rows, for collinear regressors
    or a constant ``y``.
    """
    ok = F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull()
    yy, a, b = (F.when(ok, F.col(c).cast("double")) for c in (y, x1, x2))
    g = fact_level0.groupBy("regionId", "country_code").agg(
        F.count_if(ok).cast("bigint").alias("n"),
        F.avg(yy).alias("my"), F.avg(a).alias("ma"), F.avg(b).alias("mb"),
        F.var_pop(yy).alias("vy"), F.var_pop(a).alias("va"), F.var_pop(b).alias("vb"),
        F.covar_pop(a, b).alias("cab"), F.covar_pop(a, yy).alias("cay"), F.covar_pop(b, yy).alias("cby"),
    )
    det = F.col("va") * F.col("vb") - F.col("cab") * F.col("cab")
    solvable = (
        (F.col("n") >= 3)
        & (F.col("vy") > 0)
        & (det > F.lit(collinearity_tolerance) * F.col("va") * F.col("vb"))
    )
    beta1 = (F.col("vb") * F.col("cay") - F.col("cab") * F.col("cby")) / det
    beta2 = (F.col("va") * F.col("cby") - F.col("cab") * F.col("cay")) / det
    intercept = F.col("my") - beta1 * F.col("ma") - beta2 * F.col("mb")
    r2 = (beta1 * F.col("cay") + beta2 * F.col("cby")) / F.col("vy")
    return g.select(
        "country_code",
        "n",
        F.when(solvable, intercept).alias("intercept"),
        F.when(solvable, beta1).alias("coef_workplaces"),
        F.when(solvable, beta2).alias("coef_stringency"),
        F.when(solvable, r2).alias("r2"),
    )


# --------------------------------------------------------------------------- searches


def _symptom_groups(dim_symptom: DataFrame) -> DataFrame:
    return maybe_broadcast(dim_symptom.select(F.col("id").alias("symptomId"), "symptom_group"))


def search_group_frame(fact_searches: DataFrame, dim_symptom: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Mean search interest and symptoms reported per (region, day, symptom group).

    The distinct count of reporting symptoms is kept as 64-bit masks of
    symptom ids, OR-ed together: the first aggregation combines a wide
    row's symptoms map-side into a handful of rows, so the shuffle moves
    about twenty rows per region-day instead of one per symptom.
    """
    rows = fact_searches.where(F.col("date").isNotNull()).join(_symptom_groups(dim_symptom), "symptomId")
    if groups is not None:
        rows = rows.where(F.col("symptom_group").isin(*groups))
    reported = F.when(F.col("search_trend").isNotNull(), F.expr("shiftleft(1L, symptomId % 64)"))
    level1 = rows.groupBy(
        "regionId", "date", "symptom_group", (F.col("symptomId") / 64).cast("int").alias("bucket")
    ).agg(
        F.sum("search_trend").alias("s"),
        F.count("search_trend").alias("n"),
        F.bit_or(reported).alias("mask"),
    )
    return level1.groupBy("regionId", "date", "symptom_group").agg(
        F.try_divide(F.sum("s"), F.sum("n")).alias("mean_trend"),
        F.coalesce(F.sum(F.bit_count("mask")), F.lit(0)).cast("bigint").alias("symptoms_reported"),
    )


def top_symptoms_frame(
    fact_searches: DataFrame,
    regions_level0: DataFrame,
    first_day: str = "2020-11-01",
    last_day: str = "2020-11-30",
    k: int = 10,
) -> DataFrame:
    """Per level-0 region, the ``k`` symptoms with the highest mean interest in a period."""
    regions = maybe_broadcast(regions_level0.select(F.col("id").alias("regionId"), F.col("country_code").alias("region_country")))
    rows = fact_searches.where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    means = rows.join(regions, "regionId").groupBy("regionId", "region_country", "symptom").agg(
        F.avg("search_trend").alias("mean_trend")
    ).where(F.col("mean_trend").isNotNull())
    w = Window.partitionBy("regionId").orderBy(F.desc("mean_trend"), F.asc("symptom"))
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("region_country").alias("country_code"), F.col("rank").cast("int"), "symptom", "mean_trend"
    )


def peak_weeks_frame(fact_searches: DataFrame) -> DataFrame:
    """Per region and symptom: the week with the highest mean interest (the earliest on a tie) against the mean of all rows.

    Weeks start on Monday, and a week's mean is rounded to six decimals.
    Days are added up per week before anything is compared, so a pair
    brings one row per week to the second aggregate.
    """
    rows = fact_searches.where(F.col("date").isNotNull() & F.col("search_trend").isNotNull())
    weeks = rows.groupBy("regionId", "symptom", week_start("date").alias("week")).agg(
        F.sum("search_trend").alias("s"), F.count("search_trend").alias("n")
    )
    level = F.round(F.col("s") / F.col("n"), 6)
    best = weeks.groupBy("regionId", "symptom").agg(
        F.max(F.struct(level.alias("level"), (-F.unix_date("week")).alias("day"))).alias("peak"),
        (F.sum("s") / F.sum("n")).alias("usual_level"),
    )
    return best.select(
        "regionId",
        "symptom",
        symptom_group("symptom").alias("symptom_group"),
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_week"),
        F.col("peak.level").alias("peak_level"),
        "usual_level",
        F.try_divide("peak.level", "usual_level").alias("lift"),
    )


def lead_lag_frame(trend: DataFrame, cases: DataFrame, regions_level0: DataFrame, max_lag: int = 14, min_pairs: int = 3) -> DataFrame:
    """Per region, the lag (0..max_lag days) at which searches best correlate with later cases.

    Each daily trend value is paired with the case count ``k`` days later by
    an equi-join on (region, shifted day), one row per lag; the pairs are
    then reduced per (region, lag) with map-side combining.
    """
    lagged = trend.where(F.col("mean_trend").isNotNull()).select(
        "regionId", "mean_trend", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"), "date"
    ).withColumn("target", F.date_add("date", F.col("lag")))
    later = cases.where(F.col("new_confirmed").isNotNull()).select(
        "regionId", F.col("date").alias("target"), "new_confirmed"
    )
    pairs = lagged.join(later, ["regionId", "target"])
    per_lag = pairs.groupBy("regionId", "lag").agg(guarded_corr("mean_trend", "new_confirmed", min_pairs).alias("c"))
    best = per_lag.where(F.col("c").isNotNull()).groupBy("regionId").agg(
        F.max(F.struct(F.col("c"), (-F.col("lag")).alias("neg_lag"))).alias("best")
    )
    regions = regions_level0.select(F.col("id").alias("regionId"), "country_code")
    return regions.join(best, "regionId", "left").select(
        "country_code",
        (-F.col("best.neg_lag")).cast("int").alias("best_lag"),
        F.col("best.c").alias("best_correlation"),
    )


# --------------------------------------------------------------------------- staged cases and policy


def latest_totals_frame(cases: DataFrame) -> DataFrame:
    """Each key's latest date with a running total, and the largest total on that date."""
    known = cases.where(F.col("date").isNotNull() & F.col("total_confirmed").isNotNull())
    best = known.groupBy("key").agg(F.max(F.struct("date", "total_confirmed")).alias("m"))
    return best.select("key", F.col("m.date").alias("as_of"), F.col("m.total_confirmed").alias("total_confirmed"))


def policy_changes_frame(feed_policy: DataFrame, measures: list[str] = POLICY_ORDINALS) -> DataFrame:
    """Days on which a country's level of an ordinal measure changes, with old and new level.

    Days where one measure has several different values are ambiguous and
    skipped for that measure.  The window is per (country, measure), so a
    task holds at most one calendar per group.
    """
    rows = feed_policy.where(F.col("regionId").isNotNull() & F.col("date").isNotNull())
    long = unpivot_wide(rows.select("regionId", "date", *measures), ["regionId", "date"], measures, "measure", "value")
    days = long.where(F.col("value").isNotNull()).groupBy("regionId", "measure", "date").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    ).where(F.col("lo") == F.col("hi"))
    w = Window.partitionBy("regionId", "measure").orderBy("date")
    with_prev = days.select(
        "regionId", "measure", "date", F.col("lo").alias("value"), F.lag("lo").over(w).alias("previous_value")
    )
    changed = with_prev.where(F.col("previous_value").isNotNull() & (F.col("previous_value") != F.col("value")))
    return changed.select(
        "regionId", "measure", "date", F.col("previous_value").cast("int"), F.col("value").cast("int")
    )


def policy_effect_frame(changes: DataFrame, feed_cases: DataFrame) -> DataFrame:
    """Per measure: how daily cases in the four weeks after a tightening compare with the two weeks before it.

    The mean of days 14 to 27 after the change is held against that of the
    14 days before.  Every tightening asks for its 28 days by an equi-join,
    so the work grows with the number of changes, not with pairs of days.
    """
    tightened = changes.where((F.col("value") > F.col("previous_value")) & ~F.col("measure").endswith("_Flag"))
    offsets = F.concat(F.sequence(F.lit(-14), F.lit(-1)), F.sequence(F.lit(14), F.lit(27)))
    asked = tightened.select("regionId", "measure", F.col("date").alias("changed"), F.explode(offsets).alias("offset"))
    asked = asked.withColumn("date", F.date_add("changed", F.col("offset")))
    reported = feed_cases.where(F.col("date").isNotNull() & F.col("new_confirmed").isNotNull())
    daily = reported.groupBy("regionId", "date").agg(F.max("new_confirmed").alias("cases"))
    means = asked.join(daily, ["regionId", "date"], "left").groupBy("regionId", "measure", "changed").agg(
        F.avg(F.when(F.col("offset") < 0, F.col("cases"))).alias("before"),
        F.avg(F.when(F.col("offset") > 0, F.col("cases"))).alias("after"),
    )
    measured = (F.col("before") > 0) & F.col("after").isNotNull()
    return means.groupBy("measure").agg(
        F.count(F.lit(1)).alias("tightenings"),
        F.count_if(measured).alias("measured"),
        F.median(F.when(measured, F.col("after") / F.col("before"))).alias("median_ratio"),
        F.avg(F.when(measured, (F.col("after") < F.col("before")).cast("int"))).alias("falling_share"),
    )


def outbreak_frame(feed_cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's first case, in days from the first anywhere and from the first in its country."""
    found = feed_cases.where(F.col("date").isNotNull() & (F.col("new_confirmed") > 0))
    first = found.groupBy("regionId").agg(F.min("date").alias("first_case_day"))
    rows = regions.select(F.col("id").alias("regionId"), "country_code", "aggregation_level").join(first, "regionId", "left")
    countries = rows.groupBy(F.col("country_code").alias("of")).agg(F.min("first_case_day").alias("country_day"))
    anywhere = first.agg(F.min("first_case_day")).scalar()
    return rows.join(countries, F.col("country_code").eqNullSafe(F.col("of")), "left").select(
        "regionId",
        "country_code",
        "aggregation_level",
        "first_case_day",
        F.datediff("first_case_day", anywhere).alias("days_after_first"),
        F.datediff("first_case_day", "country_day").alias("days_after_country"),
    )


def subnational_policy_frame(policy: DataFrame, index: DataFrame) -> DataFrame:
    """State-level policy rows whose region code is an index key, keyed by that region."""
    keys = maybe_broadcast(index.select(F.col("key").alias("RegionCode")))
    states = policy.where(F.col("Jurisdiction") == "STATE_TOTAL").join(keys, "RegionCode", "left_semi")
    return states.select(F.col("RegionCode").alias("regionId"), "date", *POLICY_MEASURES)


# --------------------------------------------------------------------------- jobs


def covid_search_daily(wh: Warehouse, regions: DataFrame) -> DataFrame:
    """Daily mean interest in covid-group symptoms for the given regions."""
    return search_group_frame(wh.searches_of(regions, "covid"), wh.dim_symptom, groups=["covid"])


def _level0(wh: Warehouse) -> DataFrame:
    return wh.dim_region.where(F.col("aggregation_level") == 0)


def monthly_country_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How cases and media coverage move together, per country and month."""
    wh = Warehouse(spark, raw_dir)
    return monthly_rollup_frame(wh.fact_daily(level=0, feeds=("cases", "news")))


def country_weekly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return weekly_summary_frame(wh.fact_daily(level=0, feeds=("cases", "mobility", "policy", "news")))


def cases_rolling_7day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rolling_mean_frame(Warehouse(spark, raw_dir).fact_daily(feeds=("cases",)))


def cases_news_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = Warehouse(spark, raw_dir).fact_daily(level=0, feeds=("cases", "news"))
    return correlation_frame(fact, "new_confirmed", "gd_events_covid")


def policy_mobility_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = Warehouse(spark, raw_dir).fact_daily(level=0, feeds=("mobility", "policy"))
    return correlation_frame(fact, "StringencyIndex", "mobility_workplaces")


def policy_response_lag(spark: SparkSession, raw_dir: str, measure: str = "C1_School_closing", threshold: float = 2) -> DataFrame:
    fact = Warehouse(spark, raw_dir).fact_daily(level=0, feeds=("cases", "policy"))
    return response_lag_frame(fact, measure, threshold)


def hierarchy_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return hierarchy_frame(wh.fact_daily(level=0, feeds=("cases",)), wh.fact_daily(level=1, feeds=("cases",)))


def region_days_without_data(spark: SparkSession, raw_dir: str) -> DataFrame:
    return empty_days_frame(Warehouse(spark, raw_dir).fact_daily())


def cases_mobility_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = Warehouse(spark, raw_dir).fact_daily(level=0, feeds=("cases", "mobility", "policy"))
    return regression_frame(fact)


def search_group_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return search_group_frame(wh.fact_searches, wh.dim_symptom)


def search_top_symptoms(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    level0 = _level0(wh)
    return top_symptoms_frame(wh.searches_of(level0), level0)


def search_peak_weeks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """When search interest in each symptom peaked per country, and how far above its usual level."""
    wh = Warehouse(spark, raw_dir)
    return peak_weeks_frame(wh.searches_of(_level0(wh)))


def search_cases_lead_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    level0 = _level0(wh)
    covid = covid_search_daily(wh, level0)
    cases = wh.fact_daily(level=0, feeds=("cases",))
    return lead_lag_frame(covid, cases, level0)


def latest_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_totals_frame(Warehouse(spark, raw_dir).cases)


def policy_change_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return policy_changes_frame(Warehouse(spark, raw_dir).feed_policy)


def policy_effect_on_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which policy measures were followed by falling case numbers."""
    wh = Warehouse(spark, raw_dir)
    return policy_effect_frame(policy_changes_frame(wh.feed_policy), wh.feed_cases)


def outbreak_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where the outbreak started and how it spread over the regions."""
    wh = Warehouse(spark, raw_dir)
    return outbreak_frame(wh.feed_cases, wh.dim_region)


def policy_subnational_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse(spark, raw_dir)
    return subnational_policy_frame(wh.policy, wh.raw.region_index)


# --------------------------------------------------------------------------- the same results in SQL
# Over the raw tables, through the SQL statement of the daily fact.

_FACT_WITH_LEVEL = (
    "WITH fact AS (" + FACT_DAILY_SQL + "), "
    "lvl AS (SELECT key, TRY_CAST(aggregation_level AS INTEGER) AS level FROM region_index), "
    "f AS (SELECT fact.*, lvl.level FROM fact JOIN lvl ON fact.regionId = lvl.key)"
)

MONTHLY_COUNTRY_ROLLUP_SQL = _FACT_WITH_LEVEL + """
SELECT country_code, year(date) AS year, month(date) AS month,
       CAST(sum(new_confirmed) AS BIGINT), CAST(sum(new_tested) AS BIGINT),
       CAST(sum(gd_events_general) AS BIGINT), CAST(sum(gd_events_covid) AS BIGINT),
       avg(gd_avgtone_general), avg(gd_avgtone_covid)
FROM f WHERE level = 0 GROUP BY country_code, year(date), month(date)
"""

COUNTRY_WEEKLY_SUMMARY_SQL = _FACT_WITH_LEVEL + """
SELECT country_code, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_confirmed) AS BIGINT), CAST(sum(gd_events_general) AS BIGINT),
       avg(mobility_workplaces), avg(StringencyIndex)
FROM f WHERE level = 0 GROUP BY 1, 2
"""

CASES_ROLLING_7DAY_SQL = _FACT_WITH_LEVEL + """
SELECT regionId, date,
       avg(new_confirmed) OVER w AS new_confirmed_7d, CAST(count(new_confirmed) OVER w AS INTEGER) AS days_reported
FROM f WINDOW w AS (PARTITION BY regionId ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def _correlation_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return _FACT_WITH_LEVEL + f"""
SELECT country_code, count(*) FILTER (WHERE {both}) AS days,
       CASE WHEN count(*) FILTER (WHERE {both}) >= 2
             AND var_pop({x}) FILTER (WHERE {both}) > 0 AND var_pop({y}) FILTER (WHERE {both}) > 0
            THEN corr({x}, {y}) FILTER (WHERE {both}) END AS correlation
FROM f WHERE level = 0 GROUP BY regionId, country_code
"""


CASES_NEWS_CORRELATION_SQL = _correlation_sql("new_confirmed", "gd_events_covid")
POLICY_MOBILITY_CORRELATION_SQL = _correlation_sql("StringencyIndex", "mobility_workplaces")

POLICY_RESPONSE_LAG_SQL = _FACT_WITH_LEVEL + """
SELECT country_code, a, b, CAST(date_diff('day', a, b) AS INTEGER) FROM (
  SELECT regionId, country_code, min(date) FILTER (WHERE new_confirmed > 0) AS a,
         min(date) FILTER (WHERE C1_School_closing >= 2) AS b
  FROM f WHERE level = 0 GROUP BY regionId, country_code)
"""

HIERARCHY_CONSISTENCY_SQL = _FACT_WITH_LEVEL + """,
c AS (SELECT country_code, date, new_confirmed AS v FROM f WHERE level = 0 AND new_confirmed IS NOT NULL),
s AS (SELECT country_code, date, sum(new_confirmed) AS total, count(new_confirmed) AS n
      FROM f WHERE level = 1 GROUP BY country_code, date)
SELECT c.country_code, c.date, c.v, CAST(s.total AS BIGINT), CAST(coalesce(s.n, 0) AS BIGINT),
       CAST(c.v - s.total AS BIGINT)
FROM c LEFT JOIN s ON c.country_code = s.country_code AND c.date = s.date
"""

REGION_DAYS_WITHOUT_DATA_SQL = _FACT_WITH_LEVEL + (
    "\nSELECT regionId, count(*) AS days, count(*) FILTER (WHERE coalesce("
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in FACT_MEASURES)
    + ") IS NULL) AS empty_days FROM f GROUP BY regionId"
)

LATEST_TOTALS_SQL = """
WITH s AS (SELECT c.key, c.date, c.total_confirmed FROM case_reports c JOIN region_index r ON c.key = r.key
           WHERE c.date IS NOT NULL AND c.total_confirmed IS NOT NULL),
d AS (SELECT key, max(date) AS as_of FROM s GROUP BY key)
SELECT d.key, d.as_of, max(s.total_confirmed) FROM d JOIN s ON d.key = s.key AND d.as_of = s.date GROUP BY d.key, d.as_of
"""

POLICY_CHANGE_EVENTS_SQL = (
    "WITH feed AS (" + FEED_POLICY_SQL + "), long AS (SELECT regionId, date, measure, value FROM "
    "(SELECT DISTINCT regionId, date, " + ", ".join(POLICY_ORDINALS)
    + " FROM feed WHERE regionId IS NOT NULL AND date IS NOT NULL) UNPIVOT (value FOR measure IN ("
    + ", ".join(POLICY_ORDINALS) + """))),
days AS (SELECT regionId, measure, date, min(value) AS lo, max(value) AS hi
         FROM long WHERE value IS NOT NULL GROUP BY regionId, measure, date HAVING min(value) = max(value)),
seq AS (SELECT regionId, measure, date, lo AS value,
               lag(lo) OVER (PARTITION BY regionId, measure ORDER BY date) AS previous_value FROM days)
SELECT regionId, measure, date, CAST(previous_value AS INTEGER), CAST(value AS INTEGER)
FROM seq WHERE previous_value IS NOT NULL AND previous_value <> value
"""
)

POLICY_EFFECT_ON_CASES_SQL = (
    "WITH e AS (SELECT * FROM (" + POLICY_CHANGE_EVENTS_SQL + """) AS x(regionId, measure, day, previous_value, value)
      WHERE value > previous_value AND NOT ends_with(measure, '_Flag')),
c AS (SELECT regionId, date, max(new_confirmed) AS n FROM (""" + FEED_CASES_SQL + """)
      WHERE new_confirmed IS NOT NULL GROUP BY regionId, date),
m AS (SELECT e.regionId, e.measure, e.day, avg(c.n) FILTER (WHERE c.date BETWEEN e.day - 14 AND e.day - 1) AS a,
             avg(c.n) FILTER (WHERE c.date BETWEEN e.day + 14 AND e.day + 27) AS b
      FROM e LEFT JOIN c ON c.regionId = e.regionId GROUP BY e.regionId, e.measure, e.day)
SELECT measure, count(*) AS tightenings, count(*) FILTER (WHERE a > 0 AND b IS NOT NULL) AS measured,
       median(b / a) FILTER (WHERE a > 0 AND b IS NOT NULL) AS median_ratio,
       avg(CASE WHEN b < a THEN 1.0 ELSE 0.0 END) FILTER (WHERE a > 0 AND b IS NOT NULL) AS falling_share
FROM m GROUP BY measure
"""
)

OUTBREAK_TIMELINE_SQL = (
    "WITH f AS (SELECT regionId, min(date) AS day FROM (" + FEED_CASES_SQL + """)
      WHERE new_confirmed > 0 GROUP BY regionId),
r AS (SELECT i.key AS regionId, i.country_code, TRY_CAST(i.aggregation_level AS INTEGER) AS aggregation_level, f.day
      FROM region_index i LEFT JOIN f ON i.key = f.regionId)
SELECT regionId, country_code, aggregation_level, day AS first_case_day,
       CAST(date_diff('day', min(day) OVER (), day) AS INTEGER) AS days_after_first,
       CAST(date_diff('day', min(day) OVER (PARTITION BY country_code), day) AS INTEGER) AS days_after_country
FROM r
"""
)

POLICY_SUBNATIONAL_FEED_SQL = (
    "SELECT RegionCode AS regionId, date, " + ", ".join(POLICY_MEASURES)
    + " FROM (" + STAGE_POLICY_SQL + ") p WHERE Jurisdiction = 'STATE_TOTAL' "
    "AND RegionCode IN (SELECT key FROM region_index)"
)

SEARCH_GROUP_DAILY_SQL = (
    "WITH s AS (" + STAGE_SEARCHES_SQL + "), d AS (" + DIM_SYMPTOM_SQL + """)
SELECT s.key AS regionId, s.date, d.symptom_group, avg(s.search_trend) AS mean_trend,
       count(DISTINCT s.symptom) FILTER (WHERE s.search_trend IS NOT NULL) AS symptoms_reported
FROM s JOIN d ON s.symptom = d.symptom WHERE s.date IS NOT NULL GROUP BY 1, 2, 3
"""
)

SEARCH_TOP_SYMPTOMS_SQL = (
    "WITH s AS (" + STAGE_SEARCHES_SQL + """),
m AS (SELECT r.key, r.country_code, s.symptom, avg(s.search_trend) AS mean_trend
      FROM s JOIN region_index r ON s.key = r.key
      WHERE TRY_CAST(r.aggregation_level AS INTEGER) = 0 AND s.date BETWEEN DATE '2020-11-01' AND DATE '2020-11-30'
      GROUP BY r.key, r.country_code, s.symptom HAVING avg(s.search_trend) IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY mean_trend DESC, symptom) AS rank FROM m)
SELECT country_code, CAST(rank AS INTEGER), symptom, mean_trend FROM ranked WHERE rank <= 10
"""
)

SEARCH_PEAK_WEEKS_SQL = (
    "WITH s AS (" + STAGE_SEARCHES_SQL + "), sym AS (" + DIM_SYMPTOM_SQL + """),
r AS (
  SELECT s.key, s.symptom, s.search_trend, CAST(date_trunc('week', s.date) AS DATE) AS week
  FROM s JOIN region_index i ON s.key = i.key
  WHERE i.aggregation_level = '0' AND s.date IS NOT NULL AND s.search_trend IS NOT NULL),
weeks AS (SELECT key, symptom, week, round(avg(search_trend), 6) AS level FROM r GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY key, symptom ORDER BY level DESC, week) AS place FROM weeks),
usual AS (SELECT key, symptom, avg(search_trend) AS level FROM r GROUP BY ALL)
SELECT best.key AS regionId, best.symptom, sym.symptom_group, best.week AS peak_week, best.level AS peak_level,
       usual.level AS usual_level, best.level / NULLIF(usual.level, 0) AS lift
FROM best JOIN usual ON best.key = usual.key AND best.symptom = usual.symptom JOIN sym ON best.symptom = sym.symptom
WHERE place = 1
"""
)
