"""Tables kept up to date by daily runs equal those built from all files at once."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from regionlake.plans import daily
from regionlake.plans.daily import RAW_NAMES, DailyTables, report_day
from regionlake.plans.warehouse import FACT_DAILY_COLUMNS, Warehouse
from regionlake.sources.tables import RawTables
from tests.test_refresh import rounded


@pytest.fixture(scope="module")
def raw(spark, small_raw_dir):
    raw = RawTables(spark, small_raw_dir)
    wide = raw.search_trends
    raw._frames["search_trends"] = wide.select("date", "key", *wide.columns[-4:])
    return raw


def deliver(raw, landing: str, newest: bool) -> dict[str, int]:
    """Add each table's rows of its newest day to the landing folder, or all others; returns the numbers of rows."""
    counts = {}
    for name, table in RAW_NAMES.items():
        rows, day = getattr(raw, table), report_day(name)
        last = day.eqNullSafe(F.lit(rows.agg(F.max(day)).first()[0]))
        rows = rows.where(last if newest else ~last)
        rows.write.mode("append").parquet(f"{landing}/{table}.parquet")
        counts[name] = rows.count()
    return counts


def stop_at(monkeypatch, part: str):
    """Let the run fail when it is about to write a folder whose path has ``part``."""
    write = daily.write_table

    def stopping(df, path, *args, **kwargs):
        if part in path:
            raise RuntimeError("stopped")
        return write(df, path, *args, **kwargs)

    monkeypatch.setattr(daily, "write_table", stopping)


def assert_whole(spark, landing: str, tables: DailyTables) -> None:
    whole = Warehouse(spark, landing)
    for name in RAW_NAMES:
        assert rounded(tables.staged(name)) == rounded(getattr(whole, name)), name
    assert rounded(tables.fact_daily().select(*FACT_DAILY_COLUMNS)) == rounded(whole.fact_daily())
    assert rounded(tables.search_store.fact()) == rounded(whole.fact_searches)
    assert rounded(tables.search_store.symptoms().drop("load")) == rounded(whole.dim_symptom)
    for name in ("dim_region", "dim_time"):
        assert rounded(spark.read.parquet(f"{tables.root}/warehouse/{name}")) == rounded(getattr(whole, name)), name


def test_stopped_runs_lose_and_double_nothing(spark, scratch, raw, monkeypatch):
    landing, root = f"{scratch}/landing", f"{scratch}/tables"
    for name in ("region_index", "fips_crosswalk"):
        getattr(raw, name).write.parquet(f"{landing}/{name}.parquet")
    first = deliver(raw, landing, newest=False)
    report = daily.update(spark, landing, root)
    assert {row["table"]: row["new_rows"] for row in report.collect()} == first

    arrived = deliver(raw, landing, newest=True)
    with monkeypatch.context() as patched:
        stop_at(patched, "/loads/table=news")
        with pytest.raises(StreamingQueryException):
            daily.update(spark, landing, root)
    with monkeypatch.context() as patched:
        stop_at(patched, "/merges/")
        with pytest.raises(RuntimeError, match="stopped"):
            daily.update(spark, landing, root)

    report = {row["table"]: row for row in daily.update(spark, landing, root).collect()}
    tables = DailyTables(spark, landing, root)
    for name, table in RAW_NAMES.items():
        rows = getattr(raw, table)
        assert report[name]["new_rows"] == arrived[name]
        assert report[name]["newest_day"] == rows.agg(F.max(report_day(name))).first()[0]
        assert report[name]["total_rows"] == tables.staged(name).count()
    assert_whole(spark, landing, tables)

    again = daily.update(spark, landing, root).collect()
    assert {(row["newest_day"], row["new_rows"], row["staged_rows"]) for row in again} == {(None, 0, 0)}
    assert tables.merged()[0] == dict.fromkeys(RAW_NAMES, 2)
