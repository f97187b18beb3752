"""Plan checks: filters reach the Parquet scan, columns are pruned, batch jobs stay in the JVM."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from dealflow.operators import pageviews
from dealflow.plans import jobs
from dealflow.sources.tables import read_table

# Batch jobs that only read (the publishing jobs write as a side effect and are covered elsewhere).
READ_ONLY = ["link_policy_check", "link_safety_audit", "link_constraint_check", "catalog_health_report",
             "click_stats", "daily_clicks_by_network", "redirect_outcomes", "link_resolve", "activity_summary",
             "page_view_snapshots", "sessionize", "utm_attribution", "click_cooldown", "landing_funnel",
             "page_view_upsert", "affiliate_page_audit", "tracked_link_catalog", "approx_daily_visitors"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_window_filter_is_pushed_down(spark, data_dir):
    plan = _plan(jobs.click_stats(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan
    # Only the two columns the report needs are read from the click log.
    assert "ReadSchema: struct<slug:string,created_at:timestamp>" in plan


@pytest.mark.parametrize("name", READ_ONLY)
def test_batch_plans_have_no_python(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_snapshot_event_rows_are_shuffled_by_bucket(spark, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.001", "page_events")
    plan = _plan(pageviews.page_view_snapshots(events))
    # Event rows meet their page view's carried state on (page view, bucket), never on the page
    # view alone, so a huge page view is spread over many tasks.
    assert "Exchange hashpartitioning(page_view_id#" in plan
    assert "Exchange hashpartitioning(event_id#" in plan
    assert plan.count("Window [") >= 2


def test_snapshots_sum_up_each_bucket_where_it_is_stored(spark, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.01", "page_events")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # small parts would be merged into one
    try:
        stored = pageviews._stored_by_bucket(events, 3)
    finally:
        spark.conf.set(merging, before)
    buckets = stored.select("page_view_id", "_b", F.spark_partition_id().alias("part")).distinct()
    assert buckets.select("part").distinct().count() > 1
    assert buckets.count() == stored.select("page_view_id", "_b").distinct().count()
