"""Per-country daily news measures, computed in one scan of the staged news.

Overall and topic measures come from one two-level aggregation instead of two
aggregates joined together:

1. per (country, day, event id): sums and counts of the measures, over all
   rows and over topic rows;
2. per (country, day): distinct events are the level-1 rows, sums add up and
   means divide summed totals by summed counts.

Two distinct counts in one aggregate would make Spark expand every row once
per distinct column; grouping by the event id first avoids that, and both
shuffles are keyed so that a country holding a large share of events is
spread by event id in the first one and pre-aggregated before the second.
The level-1 rows are additive, which is what the streaming job stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlake.functions.numbers import share

_SUMMED = {"nummentions": "NumMentions", "numsources": "NumSources", "numarticles": "NumArticles"}
_AVERAGED = {"avgtone": "AvgTone", "gtscale": "GoldsteinScale"}

EVENT_PARTIAL_COLUMNS = (
    [f"{m}_sum" for m in _SUMMED]
    + [f"{m}_{s}" for m in _AVERAGED for s in ("sum", "n")]
    + ["topic_rows"]
    + [f"topic_{m}_sum" for m in _SUMMED]
    + [f"topic_{m}_{s}" for m in _AVERAGED for s in ("sum", "n")]
)


def event_partials(news: DataFrame, keys: tuple[str, ...] = ("country_code", "date")) -> DataFrame:
    """Level 1: additive sums and counts per (keys, event id)."""
    topic = F.col("covid")
    aggs = []
    for m, c in _SUMMED.items():
        aggs.append(F.sum(c).alias(f"{m}_sum"))
    for m, c in _AVERAGED.items():
        aggs += [F.sum(c).alias(f"{m}_sum"), F.count(c).alias(f"{m}_n")]
    aggs.append(F.count_if(topic).alias("topic_rows"))
    for m, c in _SUMMED.items():
        aggs.append(F.sum(F.when(topic, F.col(c))).alias(f"topic_{m}_sum"))
    for m, c in _AVERAGED.items():
        aggs += [
            F.sum(F.when(topic, F.col(c))).alias(f"topic_{m}_sum"),
            F.count(F.when(topic, F.col(c))).alias(f"topic_{m}_n"),
        ]
    return news.groupBy(*keys, "GLOBALEVENTID").agg(*aggs)


def merge_event_partials(partials: DataFrame, keys: tuple[str, ...] = ("country_code", "date")) -> DataFrame:
    """Add up level-1 rows that describe the same event (e.g. from several loads)."""
    aggs = [F.sum(c).alias(c) for c in EVENT_PARTIAL_COLUMNS]
    return partials.groupBy(*keys, "GLOBALEVENTID").agg(*aggs)


def measures_from_partials(partials: DataFrame, keys: tuple[str, ...] = ("country_code", "date")) -> DataFrame:
    """Level 2: the sixteen measures per keys from level-1 rows.

    Topic measures are NULL, not zero, for a group without any topic row.
    """
    has_topic = F.sum("topic_rows") > 0
    out = [F.count("GLOBALEVENTID").cast("bigint").alias("gd_events_general")]
    out += [F.sum(f"{m}_sum").cast("bigint").alias(f"gd_{m}_general") for m in _SUMMED]
    out += [F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(f"gd_{m}_general") for m in _AVERAGED]
    out.append(
        F.when(has_topic, F.count(F.when(F.col("topic_rows") > 0, F.col("GLOBALEVENTID"))))
        .cast("bigint")
        .alias("gd_events_covid")
    )
    out += [F.when(has_topic, F.sum(f"topic_{m}_sum")).cast("bigint").alias(f"gd_{m}_covid") for m in _SUMMED]
    out += [
        F.when(has_topic, F.try_divide(F.sum(f"topic_{m}_sum"), F.sum(f"topic_{m}_n"))).alias(f"gd_{m}_covid")
        for m in _AVERAGED
    ]
    agg = partials.groupBy(*keys).agg(*out)
    ratios = {
        f"gd_{m}_covid_perc": share(f"gd_{m}_covid", f"gd_{m}_general")
        for m in ("events", "nummentions", "numsources", "numarticles")
    }
    return agg.withColumns(ratios)


def news_measures(news: DataFrame, keys: tuple[str, ...] = ("country_code", "date")) -> DataFrame:
    """Sixteen measures per keys over staged news rows (repeats add to sums)."""
    return measures_from_partials(event_partials(news, keys), keys)
