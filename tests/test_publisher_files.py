"""Fields of delimited files come back unchanged; chosen days and strict dates are respected."""

from __future__ import annotations

import csv

import pytest

from regionlake.plans.staging import news_frame, policy_frame
from regionlake.schemas import NEWS_COLUMNS, POLICY_FILE_COLUMNS
from regionlake.sources.publisher import PublisherFiles


def write_rows(path: str, rows: list[list[str]], sep: str = ",") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=sep, lineterminator="\n").writerows(rows)


def news_row(**values: str) -> list[str]:
    return [values.get(name, "") for name, _ in NEWS_COLUMNS]


def test_fields_come_back_unchanged(spark, scratch):
    odd = ["NA", " 007 ", 'say "a", b', "two\nlines", "Å\t", "\\"]
    write_rows(f"{scratch}/region_index.csv", [[f"c{k}" for k in range(7)], [*odd, ""]])
    assert [tuple(r) for r in PublisherFiles(spark, scratch).region_index.collect()] == [(*odd, None)]


def test_chosen_news_days_and_strict_dates(spark, scratch):
    # made-up news rows; the second day has an impossible date
    write_rows(f"{scratch}/20201130.export.CSV", [news_row(GLOBALEVENTID="1", SQLDATE="20201130")], "\t")
    write_rows(f"{scratch}/20201201.export.CSV", [news_row(GLOBALEVENTID="2", SQLDATE="20201131")], "\t")
    write_rows(f"{scratch}/policy_responses.csv", [[n for n, _ in POLICY_FILE_COLUMNS], ["A", "AAA", "", "", "NAT_TOTAL", "2020-01-01", *[""] * 43]])
    codes = spark.createDataFrame([("A", "AA")], "ActionGeo_CountryCode string, country_code string")
    index = spark.createDataFrame([("AAA", "AA")], "iso_3166_1_alpha_3 string, iso_3166_1_alpha_2 string")
    every, first = PublisherFiles(spark, scratch), PublisherFiles(spark, scratch, ["20201130"])
    assert every.news_events.count() == 2
    assert [r["GLOBALEVENTID"] for r in news_frame(first.news_events, codes, lenient=False).collect()] == [1]
    assert policy_frame(every.policy_responses, index).first()["date"] is None
    for strict in (news_frame(every.news_events, codes, lenient=False), policy_frame(every.policy_responses, index, lenient=False)):
        with pytest.raises(Exception, match="invalid yyyyMMdd date"):
            strict.collect()
