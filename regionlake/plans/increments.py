"""Incremental loads of the news feed: daily replacement and per-event upserts.

* :func:`load_news_days` replaces the staged rows of the given file days
  only (dynamic partition overwrite by file day), so reruns and backfills
  of a day are safe and other days are untouched.
* :func:`merge_news_events` keeps one current row per event id, preferring
  the latest file day and then the most mentions.  The table is stored in
  blocks of neighbouring ids.  Ids grow with time, so a news file is about few
  blocks, and a merge writes only those anew.  They count from when the list
  of current blocks names them, so a stopped merge never happened.  Replaced
  blocks stay on disk until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.plans.staging import NEWS_LOAD_COLUMNS, STAGED_SCHEMAS, crosswalk_frame, news_frame
from regionlake.session import new_work_dir
from regionlake.sources.sinks import (
    current_version,
    current_version_path,
    read_parts,
    read_table,
    replace_parts,
    write_next_version,
    write_partitions,
)
from regionlake.sources.tables import RawTables

NEWS_LOAD_DDL = STAGED_SCHEMAS["news"] + ", load_day date"
BLOCK_DDL = "block bigint, part string"
# Event ids that one block of the per-event table spans: some days of news.
IDS_PER_BLOCK = 1_000_000


def _staged_with_load_day(raw: RawTables, days: list[str] | None) -> DataFrame:
    news = raw.news_events
    if days is not None:
        news = news.where(F.col("DATEADDED").isin(list(days)))
    return news_frame(news, crosswalk_frame(raw.fips_crosswalk), load_day=True)


def load_news_days(spark: SparkSession, raw_dir: str, table_path: str, days: list[str] | None = None) -> None:
    """Stage the news rows of the given file days and replace exactly those days in the table.

    ``days`` are ``DATEADDED`` values as text; ``None`` loads every day
    present.  A given day that has no rows any more loses those it had.
    """
    raw = RawTables(spark, raw_dir)
    if days is None:
        days = [row["DATEADDED"] for row in raw.news_events.select("DATEADDED").distinct().collect()]
    news = raw.news_events.where(F.col("DATEADDED").isin(list(days)))
    rows = news_frame(news, crosswalk_frame(raw.fips_crosswalk), load_day=True, keep=("DATEADDED",))
    replace_parts(rows, table_path, "DATEADDED", days)


def read_news_days(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parts(spark, table_path, f"{NEWS_LOAD_DDL}, DATEADDED string").select(*NEWS_LOAD_COLUMNS)


def news_daily_increment(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every file day, then load the latest day again; return the staged table.

    The second load shows the property scheduled runs rely on: loading a
    day again replaces its rows and changes nothing else.
    """
    path = f"{out_dir or new_work_dir(spark, 'increments')}/news_days"
    load_news_days(spark, raw_dir, path)
    latest = RawTables(spark, raw_dir).news_events.agg(F.max("DATEADDED")).first()[0]
    if latest is not None:
        load_news_days(spark, raw_dir, path, [latest])
    return read_news_days(spark, path)


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per event id: latest load day first, then most mentions (NULL lowest).

    A remaining tie between different rows is broken by the whole row, so
    the result does not depend on the order in which files were merged.
    """
    rest = [c for c in NEWS_LOAD_COLUMNS if c not in ("GLOBALEVENTID", "load_day", "NumMentions")]
    best = F.max(F.struct("load_day", "NumMentions", *rest)).alias("best")
    return rows.groupBy("GLOBALEVENTID").agg(best).select(
        "GLOBALEVENTID", *[F.col(f"best.{c}").alias(c) for c in ("load_day", "NumMentions", *rest)]
    ).select(*NEWS_LOAD_COLUMNS)


def _current_blocks(spark: SparkSession, table_root: str) -> dict[int, str]:
    """For each block of the per-event table, the folder that holds its rows now."""
    path = current_version_path(spark, f"{table_root}/blocks")
    if path is None:
        return {}
    return {row["block"]: row["part"] for row in read_table(spark, path, schema=BLOCK_DDL).collect()}


def _read_blocks(spark: SparkSession, table_root: str, parts: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], NEWS_LOAD_DDL).select(*NEWS_LOAD_COLUMNS)
    rows = spark.read.schema(f"{NEWS_LOAD_DDL}, part string").parquet(f"{table_root}/rows")
    return rows.where(F.col("part").isin(parts)).select(*NEWS_LOAD_COLUMNS)


def read_news_events(spark: SparkSession, table_root: str) -> DataFrame:
    """The per-event table: one current row per event id."""
    return _read_blocks(spark, table_root, list(_current_blocks(spark, table_root).values()))


def merge_news_events(spark: SparkSession, table_root: str, new_rows: DataFrame) -> None:
    """Merge staged news rows into the per-event table: update newer versions, insert new ids."""
    block = F.coalesce(F.floor(F.col("GLOBALEVENTID") / IDS_PER_BLOCK), F.lit(-1)).cast("bigint")
    current = _current_blocks(spark, table_root)
    merge = current_version(spark, f"{table_root}/blocks") + 1
    touched = {row["block"]: f"{row['block']}-{merge}" for row in new_rows.select(block.alias("block")).distinct().collect()}
    stored = _read_blocks(spark, table_root, [part for number, part in current.items() if number in touched])
    merged = latest_versions(stored.unionByName(new_rows.select(*NEWS_LOAD_COLUMNS)))
    write_partitions(merged.withColumn("part", F.concat_ws("-", block, F.lit(merge))), f"{table_root}/rows", ["part"])
    blocks = spark.createDataFrame(list((current | touched).items()), BLOCK_DDL)
    write_next_version(blocks.coalesce(1), f"{table_root}/blocks")


def news_event_upsert(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all news files into the per-event table, then merge them again; return the table.

    The second merge leaves the table unchanged, as merging is idempotent
    and independent of file order.
    """
    root = f"{out_dir or new_work_dir(spark, 'increments')}/news_events"
    rows = _staged_with_load_day(RawTables(spark, raw_dir), None)
    merge_news_events(spark, root, rows)
    merge_news_events(spark, root, rows)
    return read_news_events(spark, root)
