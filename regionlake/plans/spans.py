"""Typical daily cases and mobility for any span of months, from one small stored summary for each month.

A summary is a quantile sketch, and sketches of months merge into that of
their span.  So the daily fact is read once, whatever spans are asked for later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlake.plans.warehouse import Warehouse
from regionlake.schemas import CASE_NEW, MOBILITY_MEASURES
from regionlake.session import new_work_dir
from regionlake.sources.sinks import read_table, write_table

MEASURES = [*CASE_NEW, *MOBILITY_MEASURES]
# Items on a sketch's top level: 99 of 100 ranks are then within 0.3% of the number of values.
SKETCH_SIZE = 1000
QUARTILES = (0.25, 0.5, 0.75)


def month_summaries(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """One sketch per region level, calendar month and measure of the daily fact; an empty one where there are no values."""
    levels = regions.select(F.col("id").alias("regionId"), "aggregation_level")
    sketches = [F.kll_sketch_agg_bigint(F.col(name).cast("bigint"), F.lit(SKETCH_SIZE)).alias(name) for name in MEASURES]
    months = fact.join(levels, "regionId").groupBy("aggregation_level", F.trunc("date", "month").alias("month")).agg(*sketches)
    return months.unpivot(["aggregation_level", "month"], MEASURES, "measure", "sketch")


def quartiles_by_span(summaries: DataFrame) -> DataFrame:
    """Number of values and their quartiles per level, measure and span, from each month to itself and every later one.

    The months of one level and measure, few however long the fact is, meet
    in one row; only the results leave it.
    """
    months = F.array_sort(F.collect_list(F.struct("month", "sketch"))).alias("months")
    rows = summaries.groupBy("aggregation_level", "measure").agg(months)

    def from_month(first, i):
        later = F.slice("months", i + 1, F.size("months"))
        return F.transform(later, lambda last, n: F.struct(
            first["month"].alias("first_month"),
            last["month"].alias("last_month"),
            F.aggregate(F.slice(later, 2, n), first["sketch"], lambda all_, m: F.kll_sketch_merge_bigint(all_, m["sketch"])).alias("sketch"),
        ))

    def answer(span):
        values = F.kll_sketch_get_n_bigint(span["sketch"])
        quartiles = F.when(values > 0, F.kll_sketch_get_quantile_bigint(span["sketch"], F.array(*map(F.lit, QUARTILES))))
        return F.struct(span["first_month"].alias("first_month"), span["last_month"].alias("last_month"), values.alias("values"), quartiles.alias("q"))

    spans = F.transform("months", lambda first, i: F.transform(from_month(first, i), answer))
    return rows.select("aggregation_level", "measure", F.explode(F.flatten(spans)).alias("s")).select(
        "aggregation_level", "measure", "s.first_month", "s.last_month", "s.values",
        *[F.col("s.q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
    )


def span_quartiles(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the monthly summaries of the daily fact and return the quartiles of every span of months."""
    warehouse = Warehouse(spark, raw_dir)
    path = f"{out_dir or new_work_dir(spark, 'spans')}/month_summaries"
    write_table(month_summaries(warehouse.fact_daily(feeds=("cases", "mobility")), warehouse.dim_region), path, count_rows=False)
    return quartiles_by_span(read_table(spark, path))
