"""Statistical jobs on made-up series whose answers are known."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from regionlake.plans.analysis import lead_lag_frame, regression_frame, rolling_mean_frame
from regionlake.plans.models import cluster_frame, forecast_frame, forecast_features, mobility_profiles

START = dt.date(2020, 3, 1)


def day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def test_regression_recovers_coefficients(spark):
    # Made-up country series: cases = 100 - 2 * workplaces + 0.5 * stringency exactly.
    rows = [("AA", "AA", day(i), 100 - 2 * (i % 7) + 0.5 * (i * 3 % 11), i % 7, float(i * 3 % 11)) for i in range(60)]
    rows += [("BB", "BB", day(i), 5.0, i, float(i)) for i in range(10)]  # collinear regressors
    fact = spark.createDataFrame(rows, "regionId string, country_code string, date date, new_confirmed double, "
                                       "mobility_workplaces int, StringencyIndex double")
    got = {r.country_code: r for r in regression_frame(fact).collect()}
    aa = got["AA"]
    assert aa.n == 60
    assert aa.intercept == pytest.approx(100) and aa.coef_workplaces == pytest.approx(-2)
    assert aa.coef_stringency == pytest.approx(0.5) and aa.r2 == pytest.approx(1.0)
    assert got["BB"].intercept is None and got["BB"].r2 is None


def test_lead_lag_finds_the_known_lag(spark):
    # Searches lead cases by exactly 4 days in this made-up series.
    signal = [math.sin(i / 3.0) + (i % 5) * 0.1 for i in range(80)]
    trend = spark.createDataFrame([("AA", day(i), signal[i]) for i in range(80)], "regionId string, date date, mean_trend double")
    cases = spark.createDataFrame([("AA", day(i + 4), int(1000 * signal[i])) for i in range(80)],
                                  "regionId string, date date, new_confirmed int")
    regions = spark.createDataFrame([("AA", "AA"), ("ZZ", "ZZ")], "id string, country_code string")
    got = {r.country_code: r for r in lead_lag_frame(trend, cases, regions).collect()}
    assert got["AA"].best_lag == 4 and got["AA"].best_correlation > 0.99
    assert got["ZZ"].best_lag is None


def test_rolling_mean_uses_calendar_days(spark):
    fact = spark.createDataFrame([("AA", day(i), None if i == 3 else i) for i in range(10)],
                                 "regionId string, date date, new_confirmed int")
    got = {r.date: r for r in rolling_mean_frame(fact).collect()}
    assert got[day(0)].new_confirmed_7d == 0 and got[day(0)].days_reported == 1
    assert got[day(6)].days_reported == 6 and got[day(6)].new_confirmed_7d == pytest.approx((0 + 1 + 2 + 4 + 5 + 6) / 6)


def test_forecast_follows_a_steady_trend(spark):
    # Made-up cases growing by 2 a day; held-out check on the last 14 days.
    n = 120
    rows = [("AA", "AA", day(i), 100 + 2 * i, -10, 50.0) for i in range(n)]
    fact = spark.createDataFrame(rows, "regionId string, country_code string, date date, new_confirmed int, "
                                       "mobility_workplaces int, StringencyIndex double")
    train = fact.where(F.col("date") < F.lit(day(n - 14)))
    search = spark.createDataFrame([], "regionId string, date date, mean_trend double")
    got = sorted(forecast_frame(forecast_features(train, search)).collect(), key=lambda r: r.horizon)
    assert [r.horizon for r in got] == list(range(1, 15))
    for r in got:
        actual = 100 + 2 * (n - 15 + r.horizon)
        assert r.forecast_date == day(n - 15 + r.horizon)
        assert abs(r.forecast_new_confirmed - actual) < 0.05 * actual


def test_mobility_clusters_separate_shapes(spark):
    # Made-up regions: three with a spring dip, three with an autumn dip.
    rows = []
    for r in range(6):
        for i in range(0, 280):
            d = dt.date(2020, 2, 17) + dt.timedelta(days=i)
            dip = (60 < i < 120) if r < 3 else (200 < i < 260)
            value = -40 if dip else 0
            rows.append((f"R{r}", d, value + r, value, -value))
    mobility = spark.createDataFrame(rows, "key string, date date, mobility_retail_and_recreation int, "
                                           "mobility_workplaces int, mobility_residential int")
    weeks = [dt.date(2020, 2, 17) + dt.timedelta(days=7 * w) for w in range(41)]
    profiles, cols = mobility_profiles(mobility, weeks)
    got = {r.regionId: r.cluster for r in cluster_frame(profiles, cols, k=2).collect()}
    assert got["R0"] == got["R1"] == got["R2"]
    assert got["R3"] == got["R4"] == got["R5"]
    assert got["R0"] != got["R3"]
