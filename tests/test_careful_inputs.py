"""Inputs that are rare but possible: huge tags, odd payloads, reloads, stray escapes, unreadable tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from dealflow.operators import pageviews, payloads
from dealflow.plans import jobs
from dealflow.sources.schemas import TABLES
from dealflow.sources.tables import if_written


def test_payloads_that_are_not_one_clean_object(spark):
    # Made-up payloads.
    bodies = ['{"page_view_id":"a"} trailing', '{"page_view_id":"a"}{"page_view_id":"b"}', '{"page_view_id":"a"},{"page_view_id":"b"}',
              '{"page_view_id":"a","click_counts":{"x":null}}', '{"page_view_id":"a","screen_w":3000000000}',
              '{"page_view_id":"good","screen_w":1200,"click_counts":{"x":2}}']
    raw = spark.createDataFrame([(i, datetime(2024, 1, 1), b) for i, b in enumerate(bodies)], TABLES["beacons_raw"])
    accepted = payloads.beacon_ingest(raw).collect()
    assert [(r.page_view_id, r.screen_w, r.click_counts) for r in accepted] == [("good", 1200, {"x": 2})]
    assert payloads.beacon_rejects(raw).count() == 5


@pytest.mark.parametrize("rows, visible", [
    ([("visibility", "hidden"), ("load", None), ("flush", None)], 5000),
    ([("load", "visible"), ("load", "hidden"), ("flush", None)], 10000),
    ([("load", "hidden"), ("visibility", "visible"), ("flush", None)], 5000),
])
def test_the_first_load_sets_the_visibility(spark, rows, visible):
    names = TABLES["page_events"].fieldNames()
    start = datetime(2024, 1, 1)
    values = [{"event_id": i, "page_view_id": "p", "seq": i, "ts": start + timedelta(seconds=5 * i), "kind": kind, "visibility": state}
              for i, (kind, state) in enumerate(rows)]
    events = spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], TABLES["page_events"])
    assert pageviews.dwell_time(events).first().visible_ms == visible


def test_only_a_missing_path_counts_as_not_written(spark, scratch):
    assert if_written(lambda: spark.read.schema("a int").parquet(scratch + "/none")) is None
    with pytest.raises(AnalysisException):
        if_written(lambda: spark.table("no_such_table"))


def test_appending_clicks_again_adds_nothing(spark, data_dir, scratch):
    clicks = spark.read.parquet(f"{data_dir}/sf0.001/short_link_clicks.parquet").where("created_at is not null")
    assert jobs.append_clicks(spark, clicks, scratch + "/log") == clicks.count()
    assert jobs.append_clicks(spark, clicks, scratch + "/log") == 0


def test_page_event_jobs_read_only_their_columns(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.001/page_events.parquet")
    plan = pageviews.utm_attribution(events)._jdf.queryExecution().executedPlan().toString()
    assert "page_url" in plan and "inner_text" not in plan and "user_agent" not in plan
