"""Raw tables that are folders of part files, with case dates that go beyond the year's end."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from regionlake.plans import staging
from regionlake.plans.warehouse import Warehouse
from regionlake.schemas import ALL_TABLES
from regionlake.streaming import cases as cases_stream
from regionlake.streaming import news as news_stream


@pytest.fixture(scope="module")
def folder(spark, small_raw_dir):
    """The raw tables as folders; case dates are moved 60 days on for the test."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ALL_TABLES:
        frame = spark.read.parquet(f"{small_raw_dir}/{name}.parquet")
        if name == "case_reports":
            frame = frame.withColumn("date", F.date_add("date", 60))
        frame.repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_cases_of_the_next_year_stay_in_the_daily_fact(spark, folder, small_raw_dir):
    def total(raw, first):
        fact = Warehouse(spark, raw).fact_daily(level=0, feeds=("cases",))
        return fact.where(F.col("date") >= F.lit(first)).agg(F.sum("new_confirmed"), F.max("date")).first()

    before, moved = total(small_raw_dir, dt.date(2020, 1, 1)), total(folder, dt.date(2020, 3, 1))
    assert moved[0] == before[0] > 0
    assert moved[1] > dt.date(2020, 12, 31)


def test_streams_read_every_part_file(spark, folder, small_raw_dir):
    streamed = news_stream.news_stream_staging(spark, folder)
    assert streamed.count() == staging.stage_news(spark, small_raw_dir).count() > 0


def test_waiting_files_make_one_batch_of_news_measures(spark, folder, scratch):
    found = news_stream.news_stream_metrics(spark, folder, out_dir=scratch)
    assert [r[0] for r in spark.read.parquet(f"{scratch}/partials").select("batch_id").distinct().collect()] == [0]
    counts = [name for name, kind in found.dtypes if kind != "double"]
    expected = Warehouse(spark, folder).feed_news.select(*counts)
    assert found.count() == expected.count() > 0
    assert found.select(*counts).exceptAll(expected).count() == 0


def test_waiting_files_make_one_batch_of_cases(spark, folder, scratch):
    found = cases_stream.cases_stream_upsert(spark, folder, out_dir=scratch)
    batches = spark.read.parquet(f"{scratch}/_work/batches")
    assert [r[0] for r in batches.select("batch_id").distinct().collect()] == [0]
    assert found.count() == Warehouse(spark, folder).cases.where("date IS NOT NULL").select("key", "date").distinct().count() > 0
