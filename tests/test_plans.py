"""Plan checks: the lake analytics stay JVM-side and read only what they need."""

import pytest

from blockscope.operators.index import after_changes, index_changes
from blockscope.plans import reports
from blockscope.sources import tables

LAKE_REPORTS = [
    "classify_failures", "failure_breakdown", "failure_breakdown_yearly", "failure_mix_shift",
    "blocking_summary_country_app", "blocking_summary_by_network", "blocking_summary_by_resolver",
    "blocking_summary_by_platform", "blocking_summary_by_app", "accessibility_trend_daily",
    "accessibility_trend_monthly", "accessibility_trend_yearly", "accessibility_shift",
    "blocking_heatmap_country_app", "blocking_heatmap_country_year", "blocking_method_trend",
    "blocking_method_peak", "dns_vs_tcp_by_country", "search_measurements", "rolling_blocking_rate_7d",
    "accessibility_drop_alerts", "first_blocking_onset", "top_blocking_networks", "blocking_episodes", "current_status_by_country_app",
    "coverage_gaps", "measurement_volume_daily", "network_coverage_monthly", "platform_mix_by_country",
    "network_name_variants", "lake_partition_inventory", "export_search_documents", "index_stats",
    "lake_index_reconcile", "stratified_sample_measurements", "approx_distinct_networks", "approx_top_failures",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAKE_REPORTS)
def test_no_python_in_lake_analytics(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_reads_only_the_columns_it_uses(spark, sf001):
    df = reports.blocking_summary_country_app(spark, sf001)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in scan and "telecommunication_company" not in scan
    # Counts are combined map-side before the shuffle, so a hot key costs one row per task.
    assert "partial_count" in scan and "partial_sum" in scan


def test_search_pushes_filters_into_the_scan(spark, sf001):
    plan = _plan(reports.search_measurements(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(application)" in plan or "EqualTo(country,IR)" in plan
    assert "TakeOrderedAndProject" in plan


def test_index_sync_never_broadcasts_documents(spark, sf001, tmp_dir):
    lake, docs = tables.lake(spark, sf001), tables.index_docs(spark, sf001)
    changes = index_changes(lake, docs)
    stored = [f"{tmp_dir}/{k}" for k in range(len(changes))]
    for change, path in zip(changes, stored):
        change.limit(5).write.parquet(path)
    for df in (*changes, after_changes(docs, *map(spark.read.parquet, stored))):
        assert "SortMergeJoin" in _plan(df) and "Broadcast" not in _plan(df)
