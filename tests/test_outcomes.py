"""What becomes of feed rows, first cases and tightened policies, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from regionlake.plans.analysis import outbreak_frame, policy_effect_frame
from regionlake.plans.warehouse import ROW_OUTCOMES, row_outcomes_frame

DAY = dt.date(2020, 3, 1)


def test_every_feed_row_has_one_outcome(spark):
    regions = spark.createDataFrame([("AA",), ("BB",)], "id string")
    rows = [("AA", DAY)] * 3 + [("BB", DAY), ("aa", DAY), (None, DAY), ("AA", None), (None, None), ("aa", dt.date(2031, 1, 1))]
    feeds = {"cases": spark.createDataFrame(rows, "regionId string, date date")}
    feeds["news"] = feeds["cases"].limit(0)
    found = row_outcomes_frame(feeds, regions, DAY, DAY).collect()
    assert len(found) == 2 * len(ROW_OUTCOMES)
    counts = {r["outcome"]: r["rows"] for r in found if r["feed"] == "cases"}
    assert counts == {"null_date": 2, "outside_calendar": 1, "unknown_region": 2, "repeated_day": 2, "kept": 2}
    assert all(r["rows"] == 0 and r["first_date"] is None for r in found if r["feed"] == "news")


def test_outbreak_counts_from_the_first_case(spark):
    regions = spark.createDataFrame([("AA", "AA", 0), ("AA_X", "AA", 1), ("BB", "BB", 0), ("CC", "CC", 0)], "id string, country_code string, aggregation_level int")
    cases = [("AA", DAY, -1), ("AA", dt.date(2020, 3, 5), 2), ("AA_X", dt.date(2020, 3, 3), 1), ("BB", dt.date(2020, 3, 2), 1), ("BB", None, 9), ("CC", DAY, 0)]
    found = outbreak_frame(spark.createDataFrame(cases, "regionId string, date date, new_confirmed int"), regions)
    days = {r["regionId"]: (r["days_after_first"], r["days_after_country"]) for r in found.collect()}
    assert days == {"AA": (3, 2), "AA_X": (1, 0), "BB": (0, 0), "CC": (None, None)}


def test_policy_effect_compares_two_weeks(spark):
    changes = [("AA", "C1", DAY, 0, 2), ("BB", "C1", DAY, 1, 2), ("AA", "C1_Flag", DAY, 0, 1), ("AA", "C2", DAY, 2, 1)]
    changes = spark.createDataFrame(changes, "regionId string, measure string, date date, previous_value int, value int")
    cases = [("AA", DAY + dt.timedelta(k), n) for k, n in ((-15, 900), (-14, 10), (-1, 30), (0, 900), (13, 900), (14, 4), (27, 6), (28, 900))]
    found = policy_effect_frame(changes, spark.createDataFrame(cases, "regionId string, date date, new_confirmed int"))
    assert [tuple(r) for r in found.collect()] == [("C1", 2, 1, 0.25, 1.0)]
