"""Reports that combine several page-view or redirect results, against plain counts of those results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from dealflow.plans import jobs

LOCAL = timedelta(hours=-3)  # São Paulo all year round since 2019


@pytest.fixture(scope="module")
def base(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def test_daily_outcomes_count_each_request_once(spark, base):
    days = {r["request_id"]: (r["ts"] + LOCAL).date() for r in jobs.request_identity(spark, base).collect()}
    want = Counter((days[r["request_id"]], r["outcome"]) for r in jobs.redirect_outcomes(spark, base).collect())
    found = jobs.redirect_outcomes_daily(spark, base).collect()
    assert {(r["request_date"], r["outcome"]): r["requests"] for r in found} == want


def test_landing_funnel_counts_page_views_by_their_events(spark, base):
    types = {r["page_view_id"]: r["page_type"] for r in jobs.page_once_events(spark, base).where("event_name = 'PageView'").collect()}
    events = defaultdict(set)
    for job in (jobs.scroll_milestones, jobs.conversion_fanout):
        for row in job(spark, base).select("page_view_id", "event_name").collect():
            events[row["page_view_id"]].add(row["event_name"])
    want = {t: tuple(sum(kind == t and (name is None or name in events[view]) for view, kind in types.items())
                     for name in (None, "Scroll50", "Scroll90", "Lead", "OfferClick")) for t in set(types.values())}
    assert {r["page_type"]: tuple(r)[1:] for r in jobs.landing_funnel(spark, base).collect()} == want


def test_segment_engagement_covers_every_page_view(spark, base):
    segments = {r["page_view_id"]: (r["in_app"], r["is_android"]) for r in jobs.traffic_segments(spark, base).collect()}
    redirected = Counter(segments[r["page_view_id"]] for r in jobs.outbound_click_counts(spark, base).collect()
                         if r["redirected_to_whatsapp"] and r["page_view_id"] in segments)
    found = {(r["in_app"], r["is_android"]): r for r in jobs.traffic_segment_engagement(spark, base).collect()}
    assert {key: r["page_views"] for key, r in found.items()} == Counter(segments.values())
    assert {key: r["whatsapp_redirects"] for key, r in found.items()} == {key: redirected[key] for key in found}


def test_rollup_keeps_the_last_snapshot_of_each_page_view(spark, base, scratch):
    last = {}
    for row in sorted(jobs.page_view_snapshots(spark, base).collect(), key=lambda r: r["seq"]):
        last[row["page_view_id"]] = row
    sessions = {r["event_id"]: (r["visitor_id"], r["session_id"]) for r in jobs.sessionize(spark, base).collect()}
    found = jobs.page_sessions_rollup(spark, base, scratch).collect()
    assert {r["page_view_id"]: (r["visitor_id"], r["session_id"], r["duration_ms"], r["visible_ms"], r["closed"]) for r in found} == {
        view: (*sessions[r["event_id"]], r["duration_ms"], r["visible_ms"], r["closed"]) for view, r in last.items()}
    assert len(found) == len(last)


def test_refresh_reports_what_it_stored(spark, base, scratch):
    stored = {r[0] for r in jobs.table_scan(spark, base, "page_sessions", ["page_view_id"], []).collect()}
    accepted = [r["page_view_id"] for r in jobs.beacon_ingest(spark, base, scratch).collect()]
    arrivals = jobs.table_scan(spark, base, "beacons_raw", ["arrival_seq"], []).distinct().count()
    report = jobs.page_sessions_refresh(spark, base, scratch).first().asDict()
    assert report == {"arrivals": arrivals, "accepted": len(accepted), "rejected": arrivals - len(accepted),
                      "inserted": len(set(accepted) - stored), "updated": len(set(accepted) & stored),
                      "table_rows": len(set(accepted) | stored)}
