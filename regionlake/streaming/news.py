"""Structured Streaming jobs over news export files as they arrive.

Both jobs read a folder (or file pattern) of daily export files as a file
stream, all waiting files in one micro-batch by default, and run until the
files present have been processed (``availableNow``).  Progress is kept in a
checkpoint folder: a stopped job restarts from the last committed batch.

* :func:`stage_news_stream` appends staged rows to a table partitioned by
  country; the file sink's commit log makes each batch land exactly once.
* :func:`news_metrics_stream` keeps the per-country daily measures current.
  Each batch is reduced to additive per-event partials, stored by event day
  and batch id (a replayed batch overwrites its own folders), and the measures
  of the event days the batch touched are recomputed from the partials of
  those days alone and replaced by day.  Late events therefore update their own
  event day, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.operators.news_metrics import (
    event_partials,
    measures_from_partials,
    merge_event_partials,
)
from regionlake.plans.staging import NEWS_LOAD_COLUMNS, STAGED_SCHEMAS, crosswalk_frame, news_frame
from regionlake.schemas import NEWS_DDL, NEWS_MEASURES
from regionlake.session import new_work_dir
from regionlake.sources.sinks import exists, write_partitions
from regionlake.sources.tables import RawTables
from regionlake.streaming.files import file_stream, table_files

# Name of the news table inside a raw folder.
RAW_NEWS_FILE = "news_events.parquet"

NEWS_LOAD_DDL = STAGED_SCHEMAS["news"] + ", load_day date"


def news_file_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_trigger: int | None = None) -> DataFrame:
    """Raw news rows from Parquet export files arriving in ``folder`` whose names match ``pattern``."""
    return file_stream(spark, NEWS_DDL, folder, pattern, files_per_trigger)


def stage_news_stream(
    spark: SparkSession,
    folder: str,
    crosswalk_clean: DataFrame,
    table_path: str,
    checkpoint: str,
    pattern: str = "*",
    files_per_trigger: int | None = None,
) -> None:
    """Stage arriving news rows with their load day and append them, partitioned by country."""
    stream = news_file_stream(spark, folder, pattern, files_per_trigger)
    staged = news_frame(stream, crosswalk_clean, load_day=True)
    query = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("country_code")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows committed by a streaming file sink (its commit log hides partial batches)."""
    return spark.read.schema(NEWS_LOAD_DDL).parquet(table_path).select(*NEWS_LOAD_COLUMNS)


def news_stream_staging(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the news export files of a raw folder into the staged table and return it."""
    root = out_dir or new_work_dir(spark, "news-stream")
    raw = RawTables(spark, raw_dir)
    folder, pattern = table_files(spark, raw_dir, RAW_NEWS_FILE)
    stage_news_stream(
        spark, folder, crosswalk_frame(raw.fips_crosswalk),
        f"{root}/staged", f"{root}/_checkpoints/staged", pattern=pattern,
    )
    return read_stream_table(spark, f"{root}/staged")


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the batch's sums by event day, then count the days that it touches anew."""
    sums = event_partials(batch).withColumn("batch_id", F.lit(batch_id))
    write_partitions(sums, f"{root}/partials", ["date", "batch_id"])
    stored = spark.read.schema(sums.schema).parquet(f"{root}/partials")
    touched = [r["date"] for r in stored.where(F.col("batch_id") == batch_id).select("date").distinct().collect()]
    known = [d for d in touched if d is not None]
    in_touched = F.col("date").isin(known) if known else F.lit(False)
    if None in touched:
        in_touched = in_touched | F.col("date").isNull()
    # only the folders of these days are read
    measures = measures_from_partials(merge_event_partials(stored.where(in_touched)))
    write_partitions(measures, f"{root}/metrics", ["date"])


def news_metrics_stream(
    spark: SparkSession,
    folder: str,
    crosswalk_clean: DataFrame,
    root: str,
    pattern: str = "*",
    files_per_trigger: int | None = None,
) -> None:
    """Keep per-country daily news measures current as export files arrive."""
    staged = news_frame(news_file_stream(spark, folder, pattern, files_per_trigger), crosswalk_clean)
    query = (
        staged.writeStream.foreachBatch(lambda df, batch_id: _apply_batch(spark, df, batch_id, root))
        .option("checkpointLocation", f"{root}/_checkpoints/metrics")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_metrics(spark: SparkSession, root: str) -> DataFrame:
    metrics = spark.read.parquet(f"{root}/metrics")
    return metrics.select(F.col("country_code").alias("regionId"), F.col("date").cast("date"), *NEWS_MEASURES)


def news_stream_metrics(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the news export files of a raw folder into the daily measures and return them."""
    root = out_dir or new_work_dir(spark, "news-metrics")
    raw = RawTables(spark, raw_dir)
    folder, pattern = table_files(spark, raw_dir, RAW_NEWS_FILE)
    news_metrics_stream(spark, folder, crosswalk_frame(raw.fips_crosswalk), root, pattern=pattern)
    if not exists(spark, f"{root}/metrics"):
        return spark.createDataFrame([], "regionId string, date date, " + ", ".join(
            f"{c} {'double' if ('perc' in c or 'avgtone' in c or 'gtscale' in c) else 'bigint'}" for c in NEWS_MEASURES
        ))
    return read_metrics(spark, root)
