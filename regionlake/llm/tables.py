"""Written intermediate tables: they cut lineage and outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regionlake.session import new_work_dir


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` as a Parquet table in the cluster's shared folder, computed once and read again."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until ``frame`` has no such column."""
    taken, free = {column.lower() for column in frame.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
