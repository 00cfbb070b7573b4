"""Physical plans: lookups broadcast, filters pushed to the scan, no Python rows, no pair products."""

from __future__ import annotations

from regionlake.plans import analysis, news, warehouse
from regionlake.plans.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_joins_broadcast_their_lookups(spark, raw_dir):
    wh = Warehouse(spark, raw_dir)
    for df in (wh.cases, wh.news, wh.policy):
        plan = plan_of(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_national_filter_reaches_the_scan(spark, raw_dir):
    plan = plan_of(warehouse.feed_policy(spark, raw_dir))
    assert "PushedFilters: [IsNotNull(Jurisdiction), EqualTo(Jurisdiction,NAT_TOTAL)]" in plan


def test_scans_read_only_needed_columns(spark, raw_dir):
    plan = plan_of(news.news_top_domains(spark, raw_dir))
    assert "ReadSchema: struct<SOURCEURL:string>" in plan


def test_dense_fact_has_no_pair_product(spark, raw_dir):
    plan = plan_of(warehouse.fact_daily(spark, raw_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Generate explode" in plan


def test_feed_news_reads_news_once_without_expand(spark, raw_dir):
    plan = plan_of(warehouse.feed_news(spark, raw_dir))
    assert plan.count("FileScan parquet") == 2  # news and the crosswalk
    assert "Expand" not in plan


def test_search_expansion_is_spread_and_generated(spark, raw_dir):
    plan = plan_of(Warehouse(spark, raw_dir).searches)
    assert "posexplode" in plan and "Exchange hashpartitioning(key" in plan


def test_search_analyses_read_only_their_symptoms(spark, raw_dir):
    plan = plan_of(analysis.search_cases_lead_lag(spark, raw_dir))
    assert "search_trends_fever" in plan and "search_trends_anxiety" not in plan


def test_country_analyses_build_only_the_feeds_they_use(spark, raw_dir):
    plan = plan_of(analysis.monthly_country_rollup(spark, raw_dir))
    assert "CartesianProduct" not in plan
    assert "mobility_reports.parquet" not in plan and "policy_responses.parquet" not in plan
    assert "case_reports.parquet" in plan and "news_events.parquet" in plan
