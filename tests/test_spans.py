"""Quartiles of spans of months against the sorted values themselves."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from regionlake.plans import spans
from regionlake.plans.warehouse import Warehouse


def check(found: pd.DataFrame, fact: pd.DataFrame) -> None:
    fact = fact.assign(month=pd.to_datetime(fact["date"]).dt.to_period("M"), level=fact["aggregation_level"].fillna(-1))
    for row in found.itertuples():
        level = -1 if pd.isna(row.aggregation_level) else row.aggregation_level
        first, last = pd.Period(row.first_month, "M"), pd.Period(row.last_month, "M")
        values = fact.loc[(fact["level"] == level) & fact["month"].between(first, last), row.measure].dropna().to_numpy()
        assert row.values == len(values)
        for q, share in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            if not len(values):
                assert np.isnan(q)
                continue
            assert q in values
            assert (values < q).sum() <= (share + 0.01) * len(values) + 1
            assert (values <= q).sum() >= (share - 0.01) * len(values) - 1


def test_quartiles_of_every_span(spark, raw_dir, scratch):
    found = spans.span_quartiles(spark, raw_dir, scratch).toPandas()
    built = Warehouse(spark, raw_dir)
    levels = built.dim_region.select(F.col("id").alias("regionId"), "aggregation_level")
    fact = built.fact_daily(feeds=("cases", "mobility")).join(levels, "regionId").toPandas()
    months = fact["date"].map(lambda day: (day.year, day.month)).nunique()
    assert len(found) == fact["aggregation_level"].nunique(dropna=False) * len(spans.MEASURES) * months * (months + 1) // 2
    assert not found.duplicated(["aggregation_level", "measure", "first_month", "last_month"]).any()
    chosen = found["measure"].isin(["new_confirmed", "new_tested", "mobility_parks"])
    check(found[chosen], fact)


def test_levels_and_months_without_values(spark):
    regions = spark.createDataFrame([("A", None), ("B", 1)], "id string, aggregation_level int")
    rows = [("A", dt.date(2020, 1, 1), None), ("A", dt.date(2020, 2, 1), 7), ("B", dt.date(2020, 1, 5), None), ("B", dt.date(2020, 2, 5), None)]
    fact = spark.createDataFrame(rows, "regionId string, date date, new_confirmed int")
    fact = fact.withColumns({name: F.lit(None).cast("int") for name in spans.MEASURES[1:]})
    found = spans.quartiles_by_span(spans.month_summaries(fact, regions)).where("measure = 'new_confirmed'")
    got = {(r["aggregation_level"], r["first_month"].month, r["last_month"].month): (r["values"], r["q50"]) for r in found.collect()}
    assert got == {(None, 1, 1): (0, None), (None, 1, 2): (1, 7.0), (None, 2, 2): (1, 7.0),
                   (1, 1, 1): (0, None), (1, 1, 2): (0, None), (1, 2, 2): (0, None)}
    assert spans.quartiles_by_span(spans.month_summaries(fact.limit(0), regions)).isEmpty()
