"""Tables of a raw folder as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlake.sources.sinks import exists


def table_files(spark: SparkSession, raw_dir: str, table: str) -> tuple[str, str]:
    """Where the files of a table lie, and their name pattern: one file in ``raw_dir``, or a folder of part files."""
    if exists(spark, f"{raw_dir}/{table}/*"):
        return f"{raw_dir}/{table}", "*"
    return raw_dir, table


def file_stream(spark: SparkSession, schema: str, folder: str, pattern: str = "*", files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder`` whose names match ``pattern``.

    All waiting files make one batch, unless ``files_per_trigger`` limits it:
    a batch may touch every stored day, so many small ones would take a
    backlog's cost times their number.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
