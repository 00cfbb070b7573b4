"""Structured Streaming upsert of daily case reports into a staged table.

Arriving rows are staged like the batch job (exact key match, month, year,
country), reduced to one version per (key, date) inside the micro-batch,
and merged into a table partitioned by (country_code, year, month): only
the partitions the batch touches are rewritten, by dynamic partition
overwrite from an intermediate copy.  Replaying a batch after a restart
rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.operators.joins import maybe_broadcast
from regionlake.operators.reshape import one_row_per_key
from regionlake.plans.staging import CASES_COLUMNS, STAGED_SCHEMAS, cases_frame, region_keys_frame
from regionlake.schemas import CASES_DDL
from regionlake.session import new_work_dir
from regionlake.sources.sinks import exists, is_complete, read_table, write_partitions, write_table
from regionlake.sources.tables import RawTables
from regionlake.streaming.files import file_stream, table_files

PARTITIONS = ["country_code", "year", "month"]
KEYS = ["key", "date"]


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    scratch_path: str,
    keys: list[str] = KEYS,
    partition_by: list[str] = PARTITIONS,
) -> None:
    """Upsert ``updates`` (unique on ``keys``) into a partitioned table.

    Stored rows of the touched partitions whose key is not updated are kept;
    the merged partitions are written to ``scratch_path`` first, because a
    table cannot be overwritten while it is being read.  If an earlier run
    stopped after that, its copy is published again: the table may be half
    replaced and no longer holds what the merge started from.
    """
    merged = updates
    finished = is_complete(spark, scratch_path)
    if not finished and exists(spark, table_path):
        touched = maybe_broadcast(updates.select(*partition_by).distinct())
        stored = read_table(spark, table_path, schema=STAGED_SCHEMAS["cases"], columns=CASES_COLUMNS, require_complete=False)
        stored = stored.join(touched, partition_by, "left_semi")
        kept = stored.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*CASES_COLUMNS))
    if not finished:
        write_table(merged.select(*CASES_COLUMNS), scratch_path, count_rows=False)
    copy = read_table(spark, scratch_path, schema=STAGED_SCHEMAS["cases"], columns=CASES_COLUMNS)
    write_partitions(copy, table_path, partition_by)


def upsert_cases_stream(
    spark: SparkSession,
    folder: str,
    region_keys: DataFrame,
    table_path: str,
    work_path: str,
    pattern: str = "*",
    files_per_trigger: int | None = None,
) -> None:
    """Stream case files arriving in ``folder`` and upsert them by (key, date) into ``table_path``."""
    stream = file_stream(spark, CASES_DDL, folder, pattern, files_per_trigger)
    staged = cases_frame(stream, region_keys).where(F.col("date").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in CASES_COLUMNS if c not in KEYS]
        latest = one_row_per_key(batch, KEYS, rest).select(*CASES_COLUMNS)
        merge_by_key(spark, latest, table_path, f"{work_path}/batches/batch_id={batch_id}")

    query = (
        staged.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work_path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def cases_stream_upsert(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the case reports of a raw folder into the upserted table and return it."""
    root = out_dir or new_work_dir(spark, "cases-stream")
    keys = region_keys_frame(RawTables(spark, raw_dir).region_index)
    folder, pattern = table_files(spark, raw_dir, "case_reports.parquet")
    upsert_cases_stream(spark, folder, keys, f"{root}/cases", f"{root}/_work", pattern=pattern)
    return read_table(spark, f"{root}/cases", schema=STAGED_SCHEMAS["cases"], columns=CASES_COLUMNS, require_complete=False)
