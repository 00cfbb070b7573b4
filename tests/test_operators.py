"""Table operators on small hand-built inputs, checked against brute force where no SQL states them."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionlake.operators.graph import connected_components, pagerank
from regionlake.operators.news_metrics import news_measures
from regionlake.operators.quality import (
    QualityCheckFailed,
    check_row,
    enforce,
    no_fanout,
    report,
    unpivot_cardinality,
)
from regionlake.operators.reshape import one_row_per_key, unpivot_wide
from regionlake.operators.sketches import approx_distinct, heavy_hitters
from regionlake.plans.checks import duplicate_keys_frame
from regionlake.plans.staging import cases_frame, crosswalk_frame, news_frame
from regionlake.plans.warehouse import dim_symptom_frame, fact_daily_frame, feed_news_frame, feed_policy_frame
from regionlake.schemas import NEWS_DDL, POLICY_MEASURES
from regionlake.sources.sinks import read_table, write_table

NEWS_COLUMNS = [c.split()[0] for c in NEWS_DDL.split(", ")]


def news_rows(spark, rows):
    """News export rows from (id, place, event day, mentions, tone, url) tuples; other fields NULL."""
    full = []
    for gid, place, day, mentions, tone, url in rows:
        values = dict.fromkeys(NEWS_COLUMNS)
        values.update(GLOBALEVENTID=gid, ActionGeo_CountryCode=place, SQLDATE=day, NumMentions=mentions,
                      NumSources=1, NumArticles=1, AvgTone=tone, SOURCEURL=url, Year=2020, DATEADDED=day)
        full.append(tuple(values[c] for c in NEWS_COLUMNS))
    return spark.createDataFrame(full, NEWS_DDL)


def crosswalk(spark, pairs):
    return spark.createDataFrame(pairs, "country_name string, fips_10_4 string, iso_3166_1 string")


def test_symptom_ids_follow_name_order(spark):
    names = spark.createDataFrame([("fever",), ("acne",), ("anxiety",), (None,)], "symptom string")
    rows = dim_symptom_frame(names).orderBy("id").collect()
    assert [(r.id, r.symptom, r.symptom_group) for r in rows] == [
        (1, "acne", "other"), (2, "anxiety", "lockdown"), (3, "fever", "covid"),
    ]


def test_crosswalk_translation_never_falls_back(spark):
    # Made-up lookup rows: padded codes, a placeholder and an ISO code in the FIPS column.
    xw = crosswalk_frame(crosswalk(spark, [
        ("Germany", "GM ", "DE"), ("Austria", "AU\t", "AT"), ("Namibia", "WA", "NA"), ("Nowhere", "–", "–"),
    ]))
    news = news_rows(spark, [(1, "GM", "20201116", 1, 0.0, None), (2, "AU", "20201116", 1, 0.0, None),
                             (3, "WA", "20201116", 1, 0.0, None), (4, "KV", "20201116", 1, 0.0, None)])
    got = {r.GLOBALEVENTID: r.country_code for r in news_frame(news, xw).collect()}
    assert got == {1: "DE", 2: "AT", 3: "NA", 4: None}
    assert xw.count() == 3


def test_crosswalk_rejects_repeated_codes(spark):
    with pytest.raises(ValueError):
        crosswalk_frame(crosswalk(spark, [("A", "XX", "AA"), ("B", "XX ", "BB")]))


def test_news_measures_count_events_once_and_sum_repeats(spark):
    # Made-up events and URLs: one topic event delivered twice, one other event, one country without topic news.
    xw = crosswalk_frame(crosswalk(spark, [("Land", "LL", "LA"), ("Other", "OO", "OT")]))
    news = news_rows(spark, [
        (1, "LL", "20201116", 2, -4.0, "https://x.example/covid"),
        (1, "LL", "20201116", 2, -4.0, "https://x.example/covid"),
        (2, "LL", "20201116", 4, 2.0, "https://x.example/sport"),
        (3, "OO", "20201116", 5, 1.0, "https://x.example/sport"),
    ])
    rows = {r.regionId: r for r in feed_news_frame(news_frame(news, xw)).collect()}
    la = rows["LA"]
    assert (la.gd_events_general, la.gd_events_covid) == (2, 1)
    assert (la.gd_nummentions_general, la.gd_nummentions_covid) == (8, 4)
    assert la.gd_avgtone_general == pytest.approx(-2.0) and la.gd_avgtone_covid == pytest.approx(-4.0)
    assert la.gd_events_covid_perc == 0.5 and la.gd_nummentions_covid_perc == 0.5
    ot = rows["OT"]
    topic = [c for c in ot.asDict() if "covid" in c]
    assert len(topic) == 10 and all(ot[c] is None for c in topic)


def test_news_measures_plan_has_no_row_expansion(spark):
    xw = crosswalk_frame(crosswalk(spark, [("Land", "LL", "LA")]))
    measures = news_measures(news_frame(news_rows(spark, [(1, "LL", "20201116", 1, 0.0, None)]), xw))
    assert "Expand" not in measures._jdf.queryExecution().executedPlan().toString()


def test_dense_fact_attaches_news_to_country_rows_only(spark):
    # Made-up regions and one made-up news event.
    regions = spark.createDataFrame([("US", "US"), ("US_CA", "US")], "id string, country_code string")
    empty_cases = spark.createDataFrame([], "regionId string, date date, new_confirmed int, new_deceased int, "
                                            "new_recovered int, new_tested int")
    xw = crosswalk_frame(crosswalk(spark, [("United States", "US", "US")]))
    news = feed_news_frame(news_frame(news_rows(spark, [(1, "US", "20201101", 3, 1.0, None)]), xw))
    fact = fact_daily_frame(regions, empty_cases, None, None, news, dt.date(2020, 11, 1), dt.date(2020, 11, 3))
    rows = fact.collect()
    assert len(rows) == 6
    with_news = [(r.regionId, r.date) for r in rows if r.gd_events_general is not None]
    assert with_news == [("US", dt.date(2020, 11, 1))]


def test_dense_fact_keeps_grain_with_repeated_feed_rows(spark):
    regions = spark.createDataFrame([("US", "US")], "id string, country_code string")
    day = dt.date(2020, 11, 1)
    cases = spark.createDataFrame(
        [("US", day, 5, 0, None, None), ("US", day, 5, 0, None, None), ("US", day, 7, 0, None, None)],
        "regionId string, date date, new_confirmed int, new_deceased int, new_recovered int, new_tested int",
    )
    fact = fact_daily_frame(regions, cases, None, None, None, day, day)
    assert [r.new_confirmed for r in fact.collect()] == [7]


def test_national_policy_rows_only(spark):
    cols = ", ".join(f"{c} {'int' if i < 26 else 'double'}" for i, c in enumerate(POLICY_MEASURES))
    policy = spark.createDataFrame(
        [("US", dt.date(2020, 1, 1), "NAT_TOTAL", *([1] * 26), *([1.0] * 8)),
         ("US", dt.date(2020, 1, 1), "STATE_TOTAL", *([2] * 26), *([2.0] * 8))],
        f"country_code string, date date, Jurisdiction string, {cols}",
    )
    rows = feed_policy_frame(policy).collect()
    assert len(rows) == 1 and rows[0].C1_School_closing == 1


def test_unpivot_keeps_nulls(spark):
    wide = spark.createDataFrame([("A", 1.0, None, 3.0), ("B", 4.0, 5.0, 6.0)], "key string, s1 double, s2 double, s3 double")
    long = unpivot_wide(wide, ["key"], ["s1", "s2", "s3"], "symptom", "v")
    assert long.count() == 6 and long.where(F.col("v").isNull()).count() == 1


def test_one_row_per_key_is_deterministic(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 1, 2), ("k", None, 9)], "key string, a int, b int")
    assert [tuple(r) for r in one_row_per_key(df, ["key"], ["a", "b"]).collect()] == [("k", 1, 2)]


def test_unknown_keys_are_dropped_and_fail_the_count_check(spark):
    # Made-up case rows whose keys differ from the index only by case or a trailing blank.
    index = spark.createDataFrame([("US", "US")], "key string, country_code string")
    cases = spark.createDataFrame(
        [(dt.date(2020, 1, 1), k, 1, 0, 0, 0, 1, 0, 0, 0) for k in ("US", "us", "US ")],
        "date date, key string, new_confirmed int, new_deceased int, new_recovered int, new_tested int, "
        "total_confirmed int, total_deceased int, total_recovered int, total_tested int",
    )
    staged = cases_frame(cases, index)
    assert staged.count() == 1
    row = check_row("count_equal", "cases", None, cases.count(), staged.count())
    assert not row["passed"]
    with pytest.raises(QualityCheckFailed):
        enforce(report(spark, [row]))


def test_growth_check_fails_on_empty_tables():
    assert not check_row("count_grew", "searches", None, 0, 0)["passed"]


def test_unknown_comparison_is_rejected():
    with pytest.raises(ValueError):
        check_row("about_equal", "t", None, 1, 1)


def test_fanout_and_cardinality_assertions():
    with pytest.raises(AssertionError):
        no_fanout(6, 7)
    with pytest.raises(AssertionError):
        unpivot_cardinality(2, 5, 3)
    no_fanout(6, 6)
    unpivot_cardinality(2, 6, 3)


def test_partition_values_survive_a_round_trip(spark, scratch):
    df = spark.createDataFrame([("NA", "01", 1), (None, "02", 2), ("NA", "10", 3)], "country_code string, code string, v int")
    write_table(df, f"{scratch}/t", ["country_code", "code"])
    back = read_table(spark, f"{scratch}/t", schema="v int, country_code string, code string")
    got = sorted((tuple(r) for r in back.select("country_code", "code", "v").collect()), key=str)
    assert got == sorted((tuple(r) for r in df.collect()), key=str)


def test_incomplete_table_is_not_read(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/missing")


def test_heavy_hitters_match_brute_force(spark):
    rng = random.Random(5)
    # Made-up hosts: one holds a third of the rows, a few hold one to five per cent.
    items = ["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(100 + 50 * i)]
    items += [f"cold{rng.randrange(5000)}" for _ in range(5000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "host string").repartition(7)
    got = {r.host: r.approx_events for r in heavy_hitters(df, "host", 0.01, k=200).collect()}
    n = len(items)
    exact = {h: items.count(h) for h in set(items)}
    for host, count in exact.items():
        if count >= 0.01 * n:
            assert host in got
    for host, est in got.items():
        assert exact[host] >= (0.01 - 1 / 201) * n
        assert exact[host] - n / 201 <= est <= exact[host]


def test_versions_that_differ_in_which_column_is_null_conflict(spark):
    rows = [(1, "a", None), (1, None, "a"), (2, "a", None), (2, "a", None), (None, "x", "y"), (None, "x", "z"), (3, None, None)]
    df = spark.createDataFrame(rows, "k int, b string, c string")
    assert tuple(duplicate_keys_frame(df, "t", ["k"]).first()) == ("t", "k", 3, 3, 2)


def test_approx_distinct_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([(i % 17,) for i in range(200)], "id bigint")
    assert small.agg(approx_distinct("id")).first()[0] == 17
    big = spark.range(0, 50000).select((F.col("id") * 7919 % 1000003).alias("id"))
    est = big.agg(approx_distinct("id")).first()[0]
    assert abs(est - 50000) <= 0.05 * 50000


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:02d}" for i in range(30)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(18)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    assert {r.node: (r.component, r.size) for r in got} == expected


def test_pagerank_matches_dense_solution(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    out = np.zeros(n)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
        out[idx[s]] += x
    g = np.zeros((n, n))
    for s in range(n):
        g[:, s] = w[s] / out[s] if out[s] > 0 else 1.0 / n
    m = 0.85 * g + 0.15 / n
    vals, vecs = np.linalg.eig(m)
    r = np.real(vecs[:, np.argmax(np.real(vals))])
    r = r / r.sum()
    got = pagerank(
        spark.createDataFrame([(v,) for v in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string, weight double"),
    ).collect()
    for row in got:
        assert row["rank"] == pytest.approx(r[idx[row.node]], abs=1e-12)
    assert sum(row["rank"] for row in got) == pytest.approx(1.0)


def test_sql_views_and_reshaping_helpers(spark, scratch):
    from regionlake.operators.reshape import (
        cast_strings,
        filter_equals,
        filter_flag,
        filter_null,
        project_columns,
        rename_columns,
    )
    from regionlake.sources.sinks import sql_file_view, sql_temp_view

    df = spark.createDataFrame([("a", "1.5", True, None), ("b", "x", False, 1)], "`3166-1 alpha 2` string, v string, f boolean, n int")
    assert project_columns(df, ["3166-1 alpha 2"]).columns == ["3166-1 alpha 2"]
    renamed = rename_columns(df, {"3166-1 alpha 2": "code"})
    assert [r.v for r in cast_strings(renamed, {"v": "double"}).collect()] == [1.5, None]
    assert filter_equals(renamed, "code", "b").count() == 1
    assert filter_flag(renamed, "f").count() == 1 and filter_null(renamed, "n").count() == 1
    write_table(renamed, f"{scratch}/t", count_rows=False)
    assert sql_file_view(spark, "t_view", f"{scratch}/t").count() == 2
    assert sql_temp_view(renamed, "t_tmp", "SELECT count(*) AS c FROM t_tmp WHERE f").first().c == 1
