"""Models over the warehouse: case forecasts and mobility-shape clusters.

Features are built with Spark windows per region (each bounded by the
calendar).  The forecast fits one small least-squares model per country with
``applyInPandas``: a country's training rows are bounded by its calendar days
times the horizons, never by the data volume.  Clustering uses Spark ML's
distributed k-means.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlake.functions.dates import week_start
from regionlake.plans.analysis import covid_search_daily
from regionlake.plans.warehouse import Warehouse

FORECAST_FEATURES = ["cases_7d", "cases_7d_prev", "workplaces_7d", "stringency", "covid_search_7d"]
FORECAST_SCHEMA = (
    "country_code string, origin_date date, horizon int, forecast_date date, "
    "forecast_new_confirmed double, training_rows bigint"
)


def forecast_features(fact_level0: DataFrame, covid_search: DataFrame) -> DataFrame:
    """Per level-0 region and day: trailing signals and the targets 1..14 days ahead."""
    daily = fact_level0.join(covid_search, ["regionId", "date"], "left")
    by_day = Window.partitionBy("regionId").orderBy(F.unix_date("date"))
    week = by_day.rangeBetween(-6, 0)
    feats = daily.select(
        "regionId", "country_code", "date", "new_confirmed",
        F.avg("new_confirmed").over(week).alias("cases_7d"),
        F.avg("mobility_workplaces").over(week).alias("workplaces_7d"),
        F.last("StringencyIndex", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("stringency"),
        F.avg("mean_trend").over(week).alias("covid_search_7d"),
    )
    feats = feats.withColumn("cases_7d_prev", F.lag("cases_7d", 7).over(by_day))
    targets = [F.lead("new_confirmed", h).over(by_day).alias(f"y{h}") for h in range(1, 15)]
    return feats.select("*", *targets)


def _fit_country(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ridge-regularised least squares per horizon; forecast from the last day with a reported count."""
    pdf = pdf.sort_values("date")
    x_all = pdf[FORECAST_FEATURES].astype("float64")
    x_all = x_all.fillna(x_all.mean()).fillna(0.0)
    usable = pdf["cases_7d"].notna().to_numpy()
    rows = []
    reported = pdf["new_confirmed"].notna().to_numpy()
    if reported.any():
        last = np.flatnonzero(reported)[-1]
        origin = pdf["date"].iloc[last]
        x_last = np.concatenate([[1.0], x_all.iloc[last].to_numpy()])
        for h in range(1, 15):
            y = pdf[f"y{h}"].astype("float64").to_numpy()
            ok = usable & ~np.isnan(y)
            n = int(ok.sum())
            if n >= 3:
                x = np.column_stack([np.ones(n), x_all.to_numpy()[ok]])
                scale = x.std(axis=0)
                scale[scale == 0] = 1.0
                xs = x / scale
                beta = np.linalg.solve(xs.T @ xs + 1e-3 * np.eye(xs.shape[1]), xs.T @ y[ok]) / scale
                value = float(max(x_last @ beta, 0.0))
            else:
                value = float(max(pdf["cases_7d"].iloc[last], 0.0))
            rows.append((pdf["country_code"].iloc[0], origin, h, origin + pd.Timedelta(days=h), value, n))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])


def forecast_frame(features: DataFrame) -> DataFrame:
    """Fourteen daily forecasts per country, one least-squares model per horizon."""
    cols = ["regionId", "country_code", "date", "new_confirmed", "cases_7d", *FORECAST_FEATURES[1:], *[f"y{h}" for h in range(1, 15)]]
    return features.select(*cols).groupBy("regionId").applyInPandas(_fit_country, FORECAST_SCHEMA)


def cases_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast each country's daily new cases for the next two weeks from cases, mobility, policy and searches."""
    wh = Warehouse(spark, raw_dir)
    level0 = wh.dim_region.where(F.col("aggregation_level") == 0)
    covid = covid_search_daily(wh, level0).select("regionId", "date", "mean_trend")
    fact = wh.fact_daily(level=0, feeds=("cases", "mobility", "policy"))
    return forecast_frame(forecast_features(fact, covid))


MOBILITY_SHAPE_MEASURES = ["mobility_retail_and_recreation", "mobility_workplaces", "mobility_residential"]


def mobility_profiles(
    mobility: DataFrame, weeks: list[dt.date], measures: list[str] = MOBILITY_SHAPE_MEASURES
) -> tuple[DataFrame, list[str]]:
    """Per region: weekly means of each measure, centred and scaled per region (shape, not level)."""
    weekly = mobility.where(F.col("date").isNotNull()).groupBy(
        F.col("key").alias("regionId"), week_start("date").alias("week")
    ).agg(*[F.avg(m).alias(m) for m in measures])
    stats = weekly.groupBy("regionId").agg(
        F.count(F.lit(1)).alias("weeks_observed"),
        *[F.avg(m).alias(f"{m}__mean") for m in measures],
        *[F.stddev_pop(m).alias(f"{m}__sd") for m in measures],
    )
    scaled = weekly.join(stats, "regionId").select(
        "regionId", "week", "weeks_observed",
        *[
            F.coalesce(
                F.try_divide(F.col(m) - F.col(f"{m}__mean"), F.col(f"{m}__sd")), F.lit(0.0)
            ).alias(m)
            for m in measures
        ],
    )
    wide = scaled.groupBy("regionId", "weeks_observed").pivot("week", weeks).agg(
        *[F.first(m).alias(m) for m in measures]
    )
    feature_cols = [c for c in wide.columns if c not in ("regionId", "weeks_observed")]
    return wide.fillna(0.0, subset=feature_cols), feature_cols


def cluster_frame(profiles: DataFrame, feature_cols: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of region profiles (Spark ML, k-means|| initialisation)."""
    n = profiles.count()
    k = max(1, min(k, n))
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(profiles)
    if n == 0:
        return vectors.select("regionId", F.lit(None).cast("int").alias("cluster"), "weeks_observed")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vectors)
    return model.transform(vectors).select("regionId", F.col("cluster").cast("int"), F.col("weeks_observed").cast("bigint"))


def region_mobility_clusters(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Cluster regions by the shape of their mobility curves over the year."""
    wh = Warehouse(spark, raw_dir)
    first_monday = wh.start - dt.timedelta(days=wh.start.weekday())
    weeks = [first_monday + dt.timedelta(days=d) for d in range(0, (wh.end - first_monday).days + 1, 7)]
    profiles, cols = mobility_profiles(wh.mobility, weeks)
    clusters = cluster_frame(profiles, cols, k)
    regions = wh.dim_region.select(F.col("id").alias("regionId"), "country_code", "aggregation_level")
    return clusters.join(regions, "regionId").select("regionId", "country_code", "aggregation_level", "cluster", "weeks_observed")
