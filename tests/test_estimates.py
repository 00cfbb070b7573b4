"""Queries with approximate or iterative answers, checked against brute force on the raw tables."""

from __future__ import annotations

import numpy as np
import pytest

from regionlake.plans import news, warehouse
from tests.oracle import duck


def test_approx_distinct_events_within_bound(spark, raw_dir):
    con = duck(raw_dir)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT regionId, date, gd_events_general FROM (" + warehouse.FEED_NEWS_SQL + ")").fetchall()}
    got = {(r.regionId, r.date): r.approx_events for r in news.news_approx_distinct_events(spark, raw_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 20:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= round(0.05 * n)


def test_approx_top_domains_within_bound(spark, raw_dir):
    con = duck(raw_dir)
    counts = dict(con.execute(
        "SELECT lower(regexp_extract(SOURCEURL, '://([^/?#]*)', 1)), count(*) FROM news_events "
        "WHERE SOURCEURL IS NOT NULL AND strpos(SOURCEURL, '://') > 0 GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.host: r.approx_events for r in news.news_approx_top_domains(spark, raw_dir).collect()}
    for host, c in counts.items():
        if c >= 0.01 * n:
            assert host in got
    for host, est in got.items():
        assert counts[host] >= 0.009 * n
        assert abs(est - counts[host]) <= 0.001 * n


def _rank_ok(values: list[float], estimate: float, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n + 1


def test_approx_median_rank_within_one_percent(spark, small_raw_dir):
    con = duck(small_raw_dir)
    from regionlake.plans.staging import STAGE_SEARCHES_SQL

    values = {}
    for symptom, v in con.execute(f"SELECT symptom, search_trend FROM ({STAGE_SEARCHES_SQL}) WHERE search_trend IS NOT NULL").fetchall():
        values.setdefault(symptom, []).append(v)
    got = news.search_trend_approx_median(spark, small_raw_dir).collect()
    assert len(got) == 428
    for r in got:
        vals = values.get(r.symptom, [])
        assert r["values"] == len(vals)
        if vals:
            assert _rank_ok(vals, r.approx_median, 0.5, 0.01)
        else:
            assert r.approx_median is None


def test_actor_rank_matches_dense_solution(spark, raw_dir):
    con = duck(raw_dir)
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT n FROM (SELECT Actor1CountryCode n FROM news_events UNION ALL "
        "SELECT Actor2CountryCode FROM news_events) WHERE n IS NOT NULL ORDER BY n").fetchall()]
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in con.execute(
        "SELECT Actor1CountryCode, Actor2CountryCode, count(*) FROM news_events WHERE Actor1CountryCode IS NOT NULL "
        "AND Actor2CountryCode IS NOT NULL AND Actor1CountryCode <> Actor2CountryCode GROUP BY 1, 2").fetchall():
        w[idx[a], idx[b]] = c
    out = w.sum(axis=1)
    g = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n).T
    r = np.linalg.solve(np.eye(n) - 0.85 * g, np.full(n, 0.15 / n))
    r = r / r.sum()
    got = {row.country: row["rank"] for row in news.actor_country_rank(spark, raw_dir).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], abs=1e-12)
