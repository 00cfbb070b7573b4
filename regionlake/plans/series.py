"""What happened to each region over time: periods of one policy, turning points of movement, holes in the case series.

Each region's series has at most one row per calendar day, so windows over a
region stay small however many regions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlake.functions.dates import week_start
from regionlake.operators.reshape import unpivot_wide
from regionlake.plans.staging import STAGE_CASES_SQL
from regionlake.plans.warehouse import CALENDAR_START, FACT_DAILY_SQL, FEED_MOBILITY_SQL, SQL_CALENDAR_END, Warehouse
from regionlake.schemas import MOBILITY_MEASURES, POLICY_ORDINALS


def policy_periods_frame(fact: DataFrame) -> DataFrame:
    """Runs of days with one value of a policy measure, with the mean workplace mobility on the days that they span.

    Days without a value don't end a run.  Sums of mobility up to each day are
    carried along, so the mean over a period follows from its two ends and no
    day is looked up again.
    """
    until = Window.partitionBy("regionId").orderBy("date")
    moved = {"moved": F.sum("mobility_workplaces").over(until), "moved_days": F.count("mobility_workplaces").over(until)}
    days = fact.withColumns(moved).withColumns({
        "moved_before": F.coalesce("moved", F.lit(0)) - F.coalesce("mobility_workplaces", F.lit(0)),
        "days_before": F.col("moved_days") - F.col("mobility_workplaces").isNotNull().cast("int"),
    })
    sums = ["moved", "moved_days", "moved_before", "days_before"]
    values = unpivot_wide(days, ["regionId", "date", *sums], POLICY_ORDINALS, "measure", "value").where("value IS NOT NULL")

    series = Window.partitionBy("regionId", "measure").orderBy("date")
    starts = F.coalesce((F.lag("value").over(series) != F.col("value")).cast("int"), F.lit(1))
    runs = values.withColumn("starts", starts).withColumn("run", F.sum("starts").over(series))
    periods = runs.groupBy("regionId", "measure", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.first("value").alias("value"),
        (F.max_by("moved", "date") - F.min_by("moved_before", "date")).alias("moved"),
        (F.max_by("moved_days", "date") - F.min_by("days_before", "date")).alias("moved_days"),
    )
    return periods.select(
        "regionId", "measure", "first_day", "last_day",
        (F.date_diff("last_day", "first_day") + 1).cast("bigint").alias("days"),
        F.col("value").cast("int").alias("value"),
        F.when(F.col("moved_days") > 0, F.col("moved") / F.col("moved_days")).alias("mean_workplaces"),
    )


def mobility_recovery_frame(mobility: DataFrame) -> DataFrame:
    """Per region and kind of place, the week farthest from usual and the first later one back at it."""
    days = unpivot_wide(mobility.where("date IS NOT NULL"), ["regionId", "date"], MOBILITY_MEASURES, "measure", "value")
    weeks = days.groupBy("regionId", "measure", week_start("date").alias("week")).agg(F.round(F.avg("value"), 6).alias("level")).where("level IS NOT NULL")
    earliest = -F.unix_date("week")
    series = Window.partitionBy("regionId", "measure")
    marked = weeks.withColumn("extreme", F.max(F.struct(F.abs("level").alias("size"), earliest.alias("earliest"), "week", "level")).over(series))
    back = (F.col("week") > F.col("extreme.week")) & (F.col("extreme.level") != 0) & (F.col("level") * F.signum("extreme.level") <= 0)
    found = marked.groupBy("regionId", "measure").agg(F.first("extreme").alias("extreme"), F.min(F.when(back, F.col("week"))).alias("back_week"))
    return found.select(
        "regionId", "measure", F.col("extreme.week").alias("extreme_week"), F.col("extreme.level").alias("extreme_level"),
        "back_week", (F.date_diff("back_week", "extreme.week") / 7).cast("int").alias("weeks_away"),
    )


def filled_cases_frame(cases: DataFrame, first_day, last_day) -> DataFrame:
    """Every day's new cases between the first and last known total of each region.

    Days without a report share what the running total grew by beyond the
    reported cases, up to the next known total.
    """
    inside = cases.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    daily = inside.groupBy("key", "date").agg(F.max("new_confirmed").alias("new"), F.max("total_confirmed").alias("total"))
    known = daily.where("total IS NOT NULL").groupBy("key").agg(F.min("date").alias("low"), F.max("date").alias("high"))
    every = known.select("key", "low", F.explode(F.sequence("low", "high")).alias("date")).join(daily, ["key", "date"], "left")

    series = Window.partitionBy("key").orderBy("date")
    onward = series.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    known_day = F.when(F.col("total").isNotNull(), F.col("date"))
    spans = every.withColumns({
        "until": F.first(known_day, ignorenulls=True).over(onward),
        "after": F.first("total", ignorenulls=True).over(onward),
        "before": F.last("total", ignorenulls=True).over(before),
    }).where(F.col("date") > F.col("low"))
    span = Window.partitionBy("key", "until")
    missing = F.count_if(F.col("new").isNull()).over(span)
    left = F.col("after") - F.col("before") - F.coalesce(F.sum("new").over(span), F.lit(0))
    filled = F.col("new").isNull() & (left >= 0)
    return spans.select("key", "date", F.when(filled, left / missing).otherwise(F.col("new")).cast("double").alias("new_confirmed"), filled.alias("filled"))


# --------------------------------------------------------------------------- jobs


def policy_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each country kept each policy level in force, and how far people stayed away from work meanwhile."""
    return policy_periods_frame(Warehouse(spark, raw_dir).fact_daily(feeds=("mobility", "policy")))


def mobility_recovery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """When movement in each region was farthest from usual, and when it was back."""
    return mobility_recovery_frame(Warehouse(spark, raw_dir).feed_mobility)


def cases_gap_fill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily new cases without holes, filled from the running totals."""
    warehouse = Warehouse(spark, raw_dir)
    return filled_cases_frame(warehouse.cases, warehouse.start, warehouse.end)


# --------------------------------------------------------------------------- the same results in SQL

POLICY_PERIODS_SQL = (
    "WITH fact AS MATERIALIZED (" + FACT_DAILY_SQL + f"""),
levels AS (UNPIVOT (SELECT regionId, date, {", ".join(POLICY_ORDINALS)} FROM fact) ON {", ".join(POLICY_ORDINALS)} INTO NAME measure VALUE value),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY regionId, measure ORDER BY date)
            - row_number() OVER (PARTITION BY regionId, measure, value ORDER BY date) AS run FROM levels),
periods AS (
  SELECT regionId, measure, min(date) AS first_day, max(date) AS last_day, value FROM runs GROUP BY regionId, measure, value, run)
SELECT p.regionId, p.measure, p.first_day, p.last_day, date_diff('day', p.first_day, p.last_day) + 1 AS days, p.value,
       avg(f.mobility_workplaces) AS mean_workplaces
FROM periods p JOIN fact f ON f.regionId = p.regionId AND f.date BETWEEN p.first_day AND p.last_day
GROUP BY ALL
"""
)

MOBILITY_RECOVERY_SQL = (
    "WITH days AS (UNPIVOT (SELECT * FROM (" + FEED_MOBILITY_SQL + f""") WHERE date IS NOT NULL) ON {", ".join(MOBILITY_MEASURES)} INTO NAME measure VALUE value),
weeks AS (SELECT regionId, measure, CAST(date_trunc('week', date) AS DATE) AS week, round(avg(value), 6) AS level FROM days GROUP BY ALL),
extremes AS (SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY regionId, measure ORDER BY abs(level) DESC, week) = 1)
SELECT e.regionId, e.measure, e.week AS extreme_week, e.level AS extreme_level, min(b.week) AS back_week,
       date_diff('day', e.week, min(b.week)) // 7 AS weeks_away
FROM extremes e LEFT JOIN weeks b
  ON b.regionId = e.regionId AND b.measure = e.measure AND b.week > e.week AND e.level != 0 AND b.level * e.level <= 0
GROUP BY e.regionId, e.measure, e.week, e.level
"""
)

CASES_GAP_FILL_SQL = (
    "WITH daily AS (SELECT key, date, max(new_confirmed) AS new, max(total_confirmed) AS total FROM (" + STAGE_CASES_SQL
    + f""") WHERE date BETWEEN DATE '{CALENDAR_START}' AND DATE '{SQL_CALENDAR_END}' GROUP BY ALL),
known AS (
  SELECT key, date AS until, total, lag(date) OVER w AS since, lag(total) OVER w AS before FROM daily WHERE total IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY date)),
days AS (
  SELECT key, until, total - before AS growth, CAST(unnest(generate_series(since + INTERVAL 1 DAY, until, INTERVAL 1 DAY)) AS DATE) AS date
  FROM known WHERE since IS NOT NULL),
reported AS (SELECT d.*, r.new FROM days d LEFT JOIN daily r ON r.key = d.key AND r.date = d.date),
spans AS (SELECT key, until, coalesce(sum(new), 0) AS reported, count(*) - count(new) AS missing FROM reported GROUP BY ALL)
SELECT key, date, CAST(CASE WHEN new IS NULL AND growth >= reported THEN (growth - reported) / missing ELSE new END AS DOUBLE) AS new_confirmed,
       new IS NULL AND growth >= reported AS filled
FROM reported JOIN spans USING (key, until)
"""
)
