"""Periods, turning points, filled series and suggested codes against SQL, and on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from regionlake.plans import news, series
from tests.oracle import assert_same, duck

CASES = [
    (series.policy_periods, series.POLICY_PERIODS_SQL),
    (series.mobility_recovery, series.MOBILITY_RECOVERY_SQL),
    (series.cases_gap_fill, series.CASES_GAP_FILL_SQL),
    (news.place_code_suggestions, news.PLACE_CODE_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, raw_dir, job, sql):
    found = job(spark, raw_dir)
    assert not found.isEmpty()
    assert_same(found, duck(raw_dir), sql)


def day(number: int) -> dt.date:
    return dt.date(2020, 3, number)


def test_holes_are_filled_up_to_the_next_total(spark):
    rows = [("a", day(1), 5, 10), ("a", day(2), 4, None), ("a", day(5), None, 20), ("a", day(7), 9, 22), ("a", None, 1, 1), ("b", day(1), 1, None)]
    cases = spark.createDataFrame(rows, "key string, date date, new_confirmed int, total_confirmed int")
    found = sorted(tuple(row) for row in series.filled_cases_frame(cases, day(1), day(31)).collect())
    # the total grew by 10 with 4 reported on one of four days; then by 2, but 9 were reported
    assert found == [("a", day(2), 4.0, False), *[("a", day(k), 2.0, True) for k in (3, 4, 5)], ("a", day(6), None, False), ("a", day(7), 9.0, False)]


def test_places_get_the_country_that_they_name(spark, raw_dir):
    found = {row.fips_code: row for row in news.place_code_suggestions(spark, raw_dir).collect()}
    assert found and all(0 <= row.score <= 1 for row in found.values() if row.place_name)
    assert any(row.score == 1 for row in found.values())
