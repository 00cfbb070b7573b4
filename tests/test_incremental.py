"""Incremental loads, upserts and streams agree with the batch jobs, also after reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regionlake.plans import increments, staging, warehouse
from regionlake.plans.staging import NEWS_LOAD_COLUMNS
from regionlake.streaming import cases as cases_stream
from regionlake.streaming import news as news_stream
from tests.oracle import assert_same, duck


def rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=str)


def test_daily_loads_replace_only_their_day(spark, small_raw_dir, scratch):
    news = spark.read.parquet(f"{small_raw_dir}/news_events.parquet")
    days = sorted(r[0] for r in news.select("DATEADDED").distinct().collect())
    first, second = days[0], days[1]
    table = f"{scratch}/news_days"
    increments.load_news_days(spark, small_raw_dir, table, [first])
    increments.load_news_days(spark, small_raw_dir, table, [second])
    before = rows(increments.read_news_days(spark, table))
    increments.load_news_days(spark, small_raw_dir, table, [first])
    after = rows(increments.read_news_days(spark, table))
    assert before == after
    expected = news.where(F.col("DATEADDED").isin(first, second)).count()
    assert len(after) == expected


def test_multi_day_load_equals_staging_with_load_day(spark, small_raw_dir, scratch):
    loaded = staging.stage_news_days(spark, small_raw_dir, out_dir=scratch)
    batch = staging.stage_news(spark, small_raw_dir)
    cols = [c for c in NEWS_LOAD_COLUMNS if c != "load_day"]
    assert rows(loaded, cols) == rows(batch, cols)


def test_event_upsert_is_order_independent(spark, small_raw_dir, scratch, monkeypatch):
    monkeypatch.setattr(increments, "IDS_PER_BLOCK", 150)
    raw = spark.read.parquet(f"{small_raw_dir}/news_events.parquet")
    days = sorted(r[0] for r in raw.select("DATEADDED").distinct().collect())
    xw = staging.crosswalk_frame(spark.read.parquet(f"{small_raw_dir}/fips_crosswalk.parquet"))

    def staged(selected):
        return staging.news_frame(raw.where(F.col("DATEADDED").isin(selected)), xw, load_day=True)

    forward, backward = f"{scratch}/fwd", f"{scratch}/bwd"
    for d in days:
        increments.merge_news_events(spark, forward, staged([d]))
    increments.merge_news_events(spark, backward, staged(days[len(days) // 2:]))
    increments.merge_news_events(spark, backward, staged(days[: len(days) // 2]))
    a, b = (increments.read_news_events(spark, root) for root in (forward, backward))
    assert a.count() == raw.select("GLOBALEVENTID").distinct().count()
    latest = {r.GLOBALEVENTID: r.load_day for r in a.collect()}
    brute = raw.groupBy("GLOBALEVENTID").agg(F.max("DATEADDED").alias("d")).collect()
    assert all(latest[r.GLOBALEVENTID].strftime("%Y%m%d") == r.d for r in brute)
    assert rows(a.select("GLOBALEVENTID", "load_day", "NumMentions")) == rows(b.select("GLOBALEVENTID", "load_day", "NumMentions"))


def test_event_upsert_writes_only_touched_blocks_and_may_stop(spark, scratch, monkeypatch):
    monkeypatch.setattr(increments, "IDS_PER_BLOCK", 10)

    def events(*versions):
        named = spark.createDataFrame(versions, "GLOBALEVENTID bigint, NumMentions int, load_day date")
        others = [f for f in spark.createDataFrame([], increments.NEWS_LOAD_DDL).schema if f.name not in named.columns]
        return named.withColumns({f.name: F.lit(None).cast(f.dataType) for f in others})

    def stored():
        return rows(increments.read_news_events(spark, scratch), ["GLOBALEVENTID", "NumMentions"])

    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    increments.merge_news_events(spark, scratch, events())
    assert stored() == []
    increments.merge_news_events(spark, scratch, events((1, 5, first), (11, 5, first), (12, 5, first)))
    update = events((12, 7, second), (21, 1, second), (11, 9, dt.date(2019, 1, 1)))
    with monkeypatch.context() as patched:
        patched.setattr(increments, "write_next_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            increments.merge_news_events(spark, scratch, update)
    assert stored() == [(1, 5), (11, 5), (12, 5)]
    increments.merge_news_events(spark, scratch, update)
    assert stored() == [(1, 5), (11, 5), (12, 7), (21, 1)]
    written = {row["part"] for row in spark.read.parquet(f"{scratch}/rows").select("part").distinct().collect()}
    assert written == {"0-2", "1-2", "1-3", "2-3"}


def test_news_stream_equals_batch_and_restarts_without_duplicates(spark, small_raw_dir, scratch):
    first = news_stream.news_stream_staging(spark, small_raw_dir, out_dir=scratch)
    again = news_stream.news_stream_staging(spark, small_raw_dir, out_dir=scratch)
    batch = staging.stage_news(spark, small_raw_dir)
    cols = [c for c in NEWS_LOAD_COLUMNS if c != "load_day"]
    assert rows(first, cols) == rows(batch, cols)
    assert again.count() == first.count()


def test_news_metrics_stream_equals_feed(spark, small_raw_dir, scratch):
    streamed = news_stream.news_stream_metrics(spark, small_raw_dir, out_dir=scratch)
    rerun = news_stream.news_stream_metrics(spark, small_raw_dir, out_dir=scratch)
    assert_same(streamed, duck(small_raw_dir), warehouse.FEED_NEWS_SQL)
    assert rerun.count() == streamed.count()


def test_cases_stream_upsert_keeps_one_row_per_region_day(spark, small_raw_dir, scratch):
    table = cases_stream.cases_stream_upsert(spark, small_raw_dir, out_dir=scratch)
    con = duck(small_raw_dir)
    expected = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT c.key, c.date FROM case_reports c JOIN region_index r ON c.key = r.key "
        "WHERE c.date IS NOT NULL)"
    ).fetchall()[0][0]
    assert table.count() == expected
    assert table.groupBy("key", "date").count().where("count > 1").count() == 0
    again = cases_stream.cases_stream_upsert(spark, small_raw_dir, out_dir=scratch)
    assert again.count() == expected
