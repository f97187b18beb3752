"""Final page-session rows against the operators that compute their parts one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealflow.operators import pageviews
from dealflow.sources.schemas import TABLES
from dealflow.sources.tables import read_table
from tests.compare import canonical_rows


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_final_rows_equal_last_snapshots_with_context_and_session(spark, data_dir, size):
    events = read_table(spark, f"{data_dir}/{size}", "page_events")
    snapshots = pageviews.page_view_snapshots(events)
    last = snapshots.groupBy("page_view_id").agg(F.max_by(F.struct("event_id", *pageviews.ENGAGEMENT_COLUMNS), "seq").alias("s"))
    want = (last.select("page_view_id", "s.*").join(pageviews.page_context(events), "page_view_id")
            .join(pageviews.utm_attribution(events), "page_view_id")
            .join(pageviews.sessionize(events).select("event_id", "visitor_id", "session_id"), "event_id"))
    found = pageviews.page_session_rows(events).select(*want.columns)
    assert canonical_rows([tuple(row) for row in found.collect()]) == canonical_rows([tuple(row) for row in want.collect()])


def test_snapshots_leave_out_rows_without_a_place_and_count_copies_once(spark):
    # Made-up events: (event_id, page view, seq, seconds, kind, track); some lack a page view or a place in it, some come twice.
    rows = [(1, "p", 1, 0, "load", None), (2, "p", 2, 1, "click", "buy"), (2, "p", 2, 1, "click", "buy"), (3, "p", 3, 2, "scroll", None),
            (4, "p", 4, 3, "scroll", None), (5, "p", 5, 4, "click", "buy"), (6, "p", 6, 5, "click", "join"), (7, "p", 9, 7, "flush", None),
            (7, "p", 9, 7, "flush", None), (8, None, 1, 0, "load", None), (9, "p", None, 3, "flush", None), (10, "p", None, 3, "click", "buy"),
            (11, "q", 1, 0, "flush", None), (12, "r", None, 0, "load", None), (13, "r", 2, 5, "flush", None)]
    table = spark.createDataFrame(rows, "event_id long, page_view_id string, seq long, s long, kind string, track string")
    known = {"event_id", "page_view_id", "seq", "kind", "track"}
    events = table.withColumn("ts", F.timestamp_seconds("s")).select(*[
        F.col(f.name) if f.name in known | {"ts"} else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["page_events"].fields])
    for size in (1, 2, 4096):
        found = {r.event_id: r for r in pageviews.page_view_snapshots(events, rows_per_bucket=size).collect()}
        assert sorted(found) == [1, 7]
        assert found[1].click_counts == {} and found[7].click_counts == {"buy": 2, "join": 1}
        assert found[7].duration_ms == found[7].visible_ms == 7000 and found[7].flush_reason == "scheduled"
    assert pageviews.page_view_snapshots(events.limit(0)).count() == 0
