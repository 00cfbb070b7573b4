"""The stored daily fact after refreshes equals one built at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regionlake.plans import refresh, staging
from regionlake.plans.refresh import DailyStore
from regionlake.plans.warehouse import Warehouse, last_calendar_day


def rounded(df) -> list[str]:
    """Rows in order; means are rounded, since they depend on the order of their sums."""
    doubles = {f.name: F.round(f.name, 9) for f in df.schema if f.dataType.simpleString() == "double"}
    return sorted(str(tuple(row)) for row in df.withColumns(doubles).collect())


@pytest.fixture(scope="module")
def warehouse(spark, small_raw_dir):
    return Warehouse(spark, small_raw_dir)


@pytest.fixture(scope="module")
def news(warehouse):
    return staging.news_frame(warehouse.raw.news_events, warehouse.crosswalk, keep=("DATEADDED",))


def test_refreshed_fact_equals_a_whole_build(spark, small_raw_dir, scratch, warehouse, news):
    report = refresh.fact_daily_refresh(spark, small_raw_dir, scratch)
    store = DailyStore(spark, f"{scratch}/fact_daily")
    whole = rounded(warehouse.fact_daily())
    assert rounded(store.fact()) == whole

    newest = news.agg(F.max("DATEADDED")).first()[0]
    day = news.where(F.col("DATEADDED") == newest)
    inside = day.join(warehouse.fact_daily().select("regionId", F.col("date").alias("d")), (F.col("country_code") == F.col("regionId")) & (F.col("date") == F.col("d")))
    assert report.agg(F.sum("new_rows")).first()[0] == inside.count()
    assert report.where("events_after < coalesce(events_before, 0)").isEmpty()

    again = store.refresh(day, newest)
    assert again.where("NOT (events_before <=> events_after) OR NOT (covid_before <=> covid_after)").isEmpty()
    assert rounded(store.fact()) == whole


def test_a_stopped_refresh_is_finished(spark, scratch, warehouse, news, monkeypatch):
    newest = news.agg(F.max("DATEADDED")).first()[0]
    store = DailyStore(spark, scratch)
    store.build(warehouse, news.where(F.col("DATEADDED") != newest), warehouse.end)
    untouched = rounded(store.fact())
    day = news.where(F.col("DATEADDED") == newest)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "write_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            store.refresh(day, newest)
    assert rounded(store.fact()) == untouched
    store.finish()
    assert rounded(store.fact()) == rounded(warehouse.fact_daily())


def test_a_day_delivered_again_without_rows_loses_them(spark, scratch, warehouse, news):
    newest = news.agg(F.max("DATEADDED")).first()[0]
    earlier = news.where(F.col("DATEADDED") != newest)
    store = DailyStore(spark, scratch)
    store.build(warehouse, earlier, warehouse.end)
    before = rounded(store.fact())
    store.refresh(news.where(F.col("DATEADDED") == newest), newest)
    assert store.refresh(news.limit(0), newest).isEmpty()
    assert rounded(store.fact()) == before


def test_news_of_a_new_month_extends_the_calendar(spark, scratch, warehouse, news):
    newest = news.agg(F.max("DATEADDED")).first()[0]
    earlier = news.where((F.col("DATEADDED") != newest) & (F.col("date") < "2020-03-01"))
    end = last_calendar_day([earlier])
    no_feeds = Warehouse(spark, warehouse.raw.raw_dir, end=end)
    no_feeds.__dict__ |= {name: getattr(warehouse, name).limit(0) for name in ("feed_cases", "feed_mobility", "feed_policy")}
    store = DailyStore(spark, scratch)
    store.build(no_feeds, earlier, end)
    day = news.where(F.col("DATEADDED") == newest)
    store.refresh(day, newest)
    other = DailyStore(spark, f"{scratch}/other")
    both = earlier.unionByName(day)
    other.build(no_feeds, both, last_calendar_day([both]))
    assert rounded(store.fact()) == rounded(other.fact())
