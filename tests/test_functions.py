"""Column expressions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regionlake.functions import (
    composite_key,
    contains_any,
    narrow_to_int,
    parse_date,
    share,
    symptom_group,
    topic_flag,
    trim_code,
    url_host,
    with_calendar_parts,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_compact_dates_lenient(spark):
    df = one_col(spark, ["20200229", "20201315", "20201131", "2020111", "", None], "s string")
    got = [r[0] for r in df.select(parse_date("s", "yyyyMMdd")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None]


def test_parse_dates_strict_fails_on_bad_text(spark):
    df = one_col(spark, ["20200229", "20201315"], "s string")
    with pytest.raises(PySparkException):
        df.select(parse_date("s", "yyyyMMdd", lenient=False)).collect()


def test_parse_dates_strict_keeps_null(spark):
    df = one_col(spark, ["20200229", None], "s string")
    assert [r[0] for r in df.select(parse_date("s", "yyyyMMdd", lenient=False)).collect()] == [dt.date(2020, 2, 29), None]


def test_iso_dates_reject_other_forms(spark):
    df = one_col(spark, ["2020-10-03", "2020/10/03"], "s string")
    assert [r[0] for r in df.select(parse_date("s", "yyyy-MM-dd")).collect()] == [dt.date(2020, 10, 3), None]


def test_trim_codes_removes_any_white_space(spark):
    # Codes padded with spaces, tabs and a no-break space, as lookups deliver them.
    df = one_col(spark, ["GM ", "\tGM\t", " GM", "G M", None], "s string")
    assert [r[0] for r in df.select(trim_code("s")).collect()] == ["GM", "GM", "GM", "G M", None]


def test_topic_flag_any_case_null_is_false(spark):
    df = one_col(spark, ["/COVID-19", "/antivirus", "/sport", "/Coronation", None], "s string")
    assert [r[0] for r in df.select(topic_flag("s")).collect()] == [True, True, False, True, False]


def test_case_sensitive_keywords(spark):
    df = one_col(spark, ["/COVID-19", "/antivirus", "/sport", None], "s string")
    kept = df.where(contains_any("s", ["covid", "corona", "virus"], ignore_case=False)).collect()
    assert [r[0] for r in kept] == ["/antivirus"]


def test_symptom_groups_exact(spark):
    df = one_col(spark, ["fever", "anxiety", "Fever", "acne", None], "s string")
    assert [r[0] for r in df.select(symptom_group("s")).collect()] == ["covid", "lockdown", "other", "other", "other"]


def test_narrowing_truncates_toward_zero(spark):
    df = one_col(spark, [2.0, 2.7, -2.7, None, float("nan"), 1e12], "x double")
    assert [r[0] for r in df.select(narrow_to_int("x")).collect()] == [2, 2, -2, None, None, None]


def test_composite_key_null_if_any_part_null(spark):
    df = spark.createDataFrame([(dt.date(2020, 10, 12), "US", 514), (None, "US", 1)], "d date, r string, s int")
    assert [r[0] for r in df.select(composite_key("d", "r", "s")).collect()] == ["2020-10-12-US-514", None]


def test_share_guards(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 4)], "a bigint, b bigint")
    assert [r[0] for r in df.select(share("a", "b")).collect()] == [0.25, None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2020, 10, 3),), (dt.date(2021, 1, 1),)], "date date")
    rows = with_calendar_parts(df).collect()
    assert (rows[0]["dayofyear"], rows[0]["weekofyear"]) == (277, 40)
    assert (rows[1]["year"], rows[1]["weekofyear"]) == (2021, 53)


def test_url_host(spark):
    df = one_col(
        spark,
        ["https://WWW.Example.org/a/b", "http://host.example?x=1", "ftp://h#frag", "no-scheme/path", None],
        "s string",
    )
    assert [r[0] for r in df.select(url_host("s")).collect()] == [
        "www.example.org", "host.example", "h", None, None,
    ]


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["x"], "s string")
    plan = df.select(topic_flag("s"), trim_code("s"), url_host("s"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
