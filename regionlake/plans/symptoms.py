"""The search fact as a stored table whose symptom ids last.

Numbering symptoms by name again would shift the ids of known ones whenever
the publisher offers another, and saved ids would mean something else.  Here
the symptom dimension only grows, and the fact grows with it by *loads*, each
in a folder of its own:

* ``rows/load=<n>``: the fact's rows that came with the load;
* ``symptoms/version=<n>``: the dimension after it.

The dimension is written last, and rows of a load count only from then on.  So
a load that stopped half way never happened, and earlier loads are never
touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.plans import staging
from regionlake.plans.warehouse import FACT_SEARCH_COLUMNS, dim_symptom_frame, fact_searches_frame
from regionlake.schemas import SEARCH_PREFIX
from regionlake.sources.sinks import current_version, is_complete, read_table, write_table

SYMPTOM_DDL = "id int, symptom string, symptom_group string, load int"
FACT_DDL = "id string, date date, regionId string, symptomId int, symptom string, search_trend double, country_code string, load int"


class SearchStore:
    """The stored symptom dimension and search fact under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def loads(self) -> int:
        return current_version(self.spark, f"{self.root}/symptoms")

    def symptoms(self) -> DataFrame:
        """Every symptom with its id, its group and the load that brought it."""
        loads = self.loads()
        if not loads:
            return self.spark.createDataFrame([], SYMPTOM_DDL)
        return read_table(self.spark, f"{self.root}/symptoms/version={loads}", schema=SYMPTOM_DDL)

    def fact(self) -> DataFrame:
        loads = self.loads()
        if not loads:
            return self.spark.createDataFrame([], FACT_DDL).select(*FACT_SEARCH_COLUMNS)
        rows = self.spark.read.schema(FACT_DDL).parquet(f"{self.root}/rows")
        return rows.where(F.col("load") <= loads).select(*FACT_SEARCH_COLUMNS)

    def add(self, searches: DataFrame, names: list[str], load: int | None = None) -> None:
        """Add staged search rows; symptoms among ``names`` that are not known yet get the next ids, in name order.

        The rows come as they were staged, dealt out by country, and each task
        writes what it reads.  A caller that may repeat itself after a stop numbers its loads from 1;
        one that was taken in already is not taken in again.
        """
        load = load or self.loads() + 1
        if is_complete(self.spark, f"{self.root}/symptoms/version={load}"):
            return
        known = self.symptoms()
        greatest = known.agg(F.max("id")).first()[0] or 0
        offered = self.spark.createDataFrame([(name,) for name in names], "symptom string")
        new = dim_symptom_frame(offered.join(known, "symptom", "left_anti"))
        new = new.withColumns({"id": F.col("id") + greatest, "load": F.lit(load)})
        # few rows: at most one for each column that the publisher ever had
        symptoms = known.unionByName(new).coalesce(1)
        rows = fact_searches_frame(searches, symptoms)
        write_table(rows, f"{self.root}/rows/load={load}", "country_code", count_rows=False, rebalance=False)
        write_table(symptoms, f"{self.root}/symptoms/version={load}", count_rows=False)

    def take_in_symptoms(self, wide: DataFrame, region_keys: DataFrame) -> None:
        """Add the symptoms of a wide search table that are not known yet, with all their rows.

        Only the columns of new symptoms are read.  Without any, nothing changes.
        """
        known = {row["symptom"] for row in self.symptoms().select("symptom").collect()}
        names = [name for name in staging.search_symptom_names(wide) if name not in known]
        if names:
            columns = wide.select("key", "date", *[F.col(f"`{SEARCH_PREFIX}{name}`") for name in names])
            packed = staging.search_wide_frame(columns, region_keys, for_files=True)
            self.add(staging.searches_frame(packed, names), names)

    def summary(self, known_loads: int) -> DataFrame:
        """Rows per symptom; those that came after the first ``known_loads`` loads are new."""
        counts = self.fact().groupBy(F.col("symptomId").alias("id")).agg(
            F.count(F.lit(1)).alias("fact_rows"), F.count("search_trend").alias("filled_rows")
        )
        return self.symptoms().join(counts, "id", "left").select(
            "id",
            "symptom",
            "symptom_group",
            (F.col("load") > known_loads).alias("is_new"),
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce("filled_rows", F.lit(0)).cast("bigint").alias("filled_rows"),
        )


def refresh_searches(store: SearchStore, wide: DataFrame, region_keys: DataFrame) -> DataFrame:
    """Bring the stored search fact up to the symptoms of ``wide`` and report every symptom's rows."""
    before = store.loads()
    store.take_in_symptoms(wide, region_keys)
    return store.summary(before)
