"""Writers and readers of the staged and warehouse tables.

Every table is replaced as a whole (or, for incremental loads, partition by
partition).  Spark's commit protocol writes ``_SUCCESS`` only after all tasks
have committed, so :func:`read_table` refuses a folder without it: a job that
stopped half way never looks like a complete table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, using only the public reader API."""
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    mode: str = "overwrite",
    count_rows: bool = True,
    rebalance: bool = True,
) -> int | None:
    """Write Parquet, replacing the table, and return the number of rows written.

    The rows are counted in the written table, whose file footers hold the
    numbers: a count taken while writing would include repeated tasks.
    A partitioned table is rebalanced on its partition columns first: each
    task then writes few folders, and adaptive execution splits a folder that
    holds a large share of the rows over several tasks.  Pass
    ``rebalance=False`` when the caller already clustered the rows upstream
    (for example before a row-expanding step).
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df.hint("rebalance", *cols) if cols and rebalance else df
    writer = out.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count() if count_rows else None


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_parts(df: DataFrame, path: str, column: str, values: list[str]) -> None:
    """Replace the parts of a table that ``column`` (text) deals out: those of ``values``, also if ``df`` has no row for them.

    Each part has a row that only says that it was written; :func:`read_parts` leaves it out.
    """
    marks = df.sparkSession.createDataFrame([(value, False) for value in values], f"`{column}` string, is_row boolean")
    rows = df.where(F.col(column).isin(values)).withColumn("is_row", F.lit(True))
    write_partitions(rows.unionByName(marks, allowMissingColumns=True), path, [column])


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table written by :func:`replace_parts`."""
    return spark.read.schema(f"{schema}, is_row boolean").parquet(path).where("is_row").drop("is_row")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    columns: list[str] | None = None,
    require_complete: bool = True,
) -> DataFrame:
    """Read a table written by :func:`write_table`.

    Passing a schema keeps partition values as text (``NA`` stays a code and
    ``01`` keeps its zero) and avoids schema inference on large folders.
    """
    if require_complete and not is_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or was not completely written")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def sql_file_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a Parquet folder as a temporary SQL view and return it."""
    quoted = path.replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING parquet OPTIONS (path '{quoted}')")
    return spark.table(name)


def sql_temp_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Run ad hoc SQL over a DataFrame registered under ``name``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def current_version(spark: SparkSession, root: str) -> int:
    """The newest complete version of a copy-on-write table stored as ``<root>/version=<n>``; 0 if there is none.

    Versions count up from 1 and only the last can be incomplete, so success
    markers are looked up by doubling and halving, without listing any folder.
    """
    high = 1
    while is_complete(spark, f"{root}/version={high}"):
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        if is_complete(spark, f"{root}/version={middle}"):
            low = middle
        else:
            high = middle
    return low


def current_version_path(spark: SparkSession, root: str) -> str | None:
    version = current_version(spark, root)
    return f"{root}/version={version}" if version else None


def write_next_version(df: DataFrame, root: str, partition_by: str | list[str] | None = None) -> str:
    """Write ``df`` as the next version of a copy-on-write table and return its path.

    Readers always take the newest complete version, so a merge that stops
    half way leaves the previous version current and can simply run again.
    """
    path = f"{root}/version={current_version(df.sparkSession, root) + 1}"
    write_table(df, path, partition_by, count_rows=False)
    return path
