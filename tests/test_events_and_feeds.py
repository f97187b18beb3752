"""Hand-derived cases for redirects, page-view engagement, conversions, promotions and payloads."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from dealflow.operators import conversions, pageviews, payloads, promotions, redirects
from dealflow.sources.schemas import (
    AUDIENCE_STATS,
    BEACONS_RAW,
    LINK_REQUESTS,
    PAGE_EVENTS,
    PAGE_SESSIONS,
    POSTED_PROMOTIONS,
    SHORT_LINKS,
)

T0 = datetime(2024, 1, 10, 12, 0, 0, tzinfo=timezone.utc)
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def events(spark, rows: list[dict]):
    names = [f.name for f in PAGE_EVENTS.fields]
    data = []
    for i, r in enumerate(rows):
        base = {"event_id": i + 1, "seq": i + 1, "page_view_id": "pv1", "kind": "load",
                "ts": T0 + timedelta(milliseconds=r.pop("ms", 0))}
        base.update(r)
        data.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(data, PAGE_EVENTS)


def test_request_identity(spark):
    urls = ["https://deals.example/B000000001/AMZN/?s=meli-zz", "https://deals.example/r/?s=&slug=Meli-AB",
            "https://deals.example/r/?s=%20&slug=meli-ab", "https://deals.example/r/", None,
            "https://deals.example/r/?slug=shopee-abc&x=1"]
    reqs = spark.createDataFrame([(i, T0, u, None, None) for i, u in enumerate(urls)], LINK_REQUESTS)
    got = {r["request_id"]: (r["slug"], r["route_network"], r["route_product_id"])
           for r in redirects.request_identity(reqs).collect()}
    assert got[0] == ("amzn-b000000001", "amzn", "b000000001")
    assert got[1] == ("meli-ab", "meli", "")
    assert got[2] == (None, None, None)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
    assert got[5] == ("shopee-abc", "shopee", "")


def test_redirect_outcomes_and_clicks(spark):
    created = datetime(2023, 12, 1, tzinfo=timezone.utc)
    expiry = T0 + timedelta(hours=1)
    lk = spark.createDataFrame([
        ("amzn-b000000001", "https://www.amazon.com.br/dp/B000000001?tag=demo-20", "", True, None, created, created,
         "amzn", "b000000001"),
        ("meli-ab", "https://www.mercadolivre.com.br/ab", "Oferta", True, expiry, created, created, "meli", "ab"),
        ("kabum-1", "https://www.awin1.com/cread.php?awinmid=11&awinaffid=1000&ued="
         "https%3A%2F%2Fevil.example?.kabum.com.br", "K", True, None, created, created, "kabum", "k1")],
        SHORT_LINKS)
    reqs = spark.createDataFrame([
        (1, T0, "https://deals.example/B000000001/amzn", "r" * 3000, "ua"),
        (2, T0, "https://deals.example/r/?s=meli-ab", "", None),
        (3, expiry, "https://deals.example/r/?s=meli-ab", None, None),
        (4, T0, "https://deals.example/r/?s=kabum-1", None, None),
        (5, T0, "https://deals.example/r/", None, None),
        (2, T0, "https://deals.example/r/?s=meli-ab", "", None)], LINK_REQUESTS)
    got = {r["request_id"]: (r["outcome"], r["title"]) for r in redirects.redirect_outcomes(reqs, lk).collect()}
    assert got == {1: ("confirm", "Abrindo oferta"), 2: ("redirect", "Oferta"), 3: ("not_found", None),
                   4: ("unsafe_target", "K"), 5: ("bad_request", None)}
    clicks = redirects.click_log_append(reqs, lk).collect()
    assert sorted(c["slug"] for c in clicks) == ["amzn-b000000001", "kabum-1", "meli-ab"]
    first = [c for c in clicks if c["slug"] == "amzn-b000000001"][0]
    assert len(first["referrer"]) == 2048 and first["user_agent"] == "ua"
    assert [c["referrer"] for c in clicks if c["slug"] == "meli-ab"] == [None]


def test_utm_rules(spark):
    cases = {
        "a": ("?utm_source=a&utm_source=b", "utm_source", "b"),
        "b": ("?utm_source=a&utm_source=", "utm_source", None),
        "c": ("?utm_term=a+b%2Bc", "utm_term", "a b+c"),
        "d": ("?utm_term=a=b", "utm_term", "a"),
        "e": ("?UTM_TERM=a", "utm_term", None),
        "f": ("?utm_source=a&x=%zz&utm_medium=b", "utm_medium", None),
        "g": ("?utm_source=a&x=%ff&utm_medium=b", "utm_source", "a"),
        "h": ("#x?utm_source=a", "utm_source", None),
    }
    rows = [{"page_view_id": k, "page_url": "https://deals.example/" + q} for k, (q, _, _) in cases.items()]
    got = {r["page_view_id"]: r for r in pageviews.utm_attribution(events(spark, rows)).collect()}
    for k, (_, col, expected) in cases.items():
        assert got[k][col] == expected, k


def test_dwell_scroll_and_outbound(spark):
    rows = [{"kind": "load", "visibility": "visible", "scroll_top": 0.0, "scroll_height": 800, "viewport_h": 800},
            {"kind": "visibility", "visibility": "hidden", "ms": 4000},
            {"kind": "resize", "scroll_top": 0.0, "scroll_height": 800, "viewport_h": 800, "ms": 5000},
            {"kind": "visibility", "visibility": "visible", "ms": 9000},
            {"kind": "click", "track": "t", "href": "https://about.me/x", "ms": 9500},
            {"kind": "flush", "flush_reason": "t_10s", "ms": 10000},
            {"kind": "click", "track": "late", "ms": 12000}]
    ev = events(spark, rows)
    assert tuple(pageviews.dwell_time(ev).first()) == ("pv1", 10000, 5000)
    assert pageviews.scroll_depth_max(ev).first()["max_scroll_pct"] == 0
    assert sorted(r["event_name"] for r in conversions.scroll_milestones(ev).collect()) == ["Scroll50", "Scroll90"]
    out = pageviews.outbound_click_counts(ev).first()
    assert (out["external_redirects"], out["instagram_clicks"]) == (1, 0)
    snaps = pageviews.page_view_snapshots(ev).orderBy("seq").collect()
    assert [s["flush_reason"] for s in snaps] == ["page_view", "t_10s"]
    assert snaps[-1]["click_counts"] == {"t": 1} and snaps[0]["click_counts"] == {}
    counts = pageviews.click_count_map(ev).first()
    assert counts["click_counts"] == {"t": 1, "late": 1} and counts["click_any"]


def test_visitor_identity_and_sessions(spark):
    rows = [{"page_view_id": "p1", "device_id": "d1", "stored_visitor_id": "12345678"},
            {"page_view_id": "p2", "device_id": "d1", "stored_visitor_id": "123456789", "ms": 1000},
            {"page_view_id": "p3", "device_id": "d1", "stored_visitor_id": None, "ms": 1_801_000},
            {"page_view_id": "p4", "device_id": "d1", "stored_visitor_id": None, "ms": 3_600_999},
            {"page_view_id": "p5", "device_id": None, "ms": 10}]
    ev = events(spark, rows)
    ids = {r["page_view_id"]: (r["visitor_id"], r["derived"]) for r in pageviews.visitor_identity(ev).collect()}
    assert ids["p1"][1] and not ids["p2"][1] and ids["p3"] == ("123456789", False)
    # p4 loads in the next hour: the stored id is carried across the hour boundary.
    assert ids["p4"] == ("123456789", False)
    assert ids["p5"][1] and ids["p5"][0] != ids["p1"][0]
    sess = {r["page_view_id"]: r["session_index"] for r in pageviews.sessionize(ev).collect()}
    # p2 -> p3 is exactly 30 minutes: a new session; p3 -> p4 is 1,799,999 ms: the same session.
    assert sess["p2"] == 1 and sess["p3"] == 2 and sess["p4"] == 2


def test_gap_sessions_across_buckets(spark):
    ts = [0, 10, 1_799_999 + 10, 3_600_000 * 5, 3_600_000 * 5 + 1_800_000]
    df = spark.createDataFrame([("k", i, T0 + timedelta(milliseconds=t)) for i, t in enumerate(ts)],
                               "key string, id long, ts timestamp")
    out = {r["id"]: r["session_index"] for r in pageviews.gap_sessions(df, "key", "ts", "id").collect()}
    assert out == {0: 1, 1: 1, 2: 1, 3: 2, 4: 3}


def test_click_cooldown_and_fanout(spark):
    base = {"kind": "click", "meta_event": "whatsapp", "aria_label": "  Join  now ", "container_tag": "DIV",
            "container_class": "a b"}
    rows = [dict(base, ms=m) for m in (0, 700, 1400, 2600)]
    rows.append({"kind": "click", "meta_event": "guides", "container_tag": "NAV", "container_class": " x",
                 "ms": 5000})
    ev = events(spark, rows)
    kept = conversions.click_cooldown(ev).orderBy("ts").collect()
    assert [k["event_id"] for k in kept] == [1, 3, 4, 5]
    assert kept[0]["button_text"] == "Join now" and kept[0]["source_section"] == "a"
    assert kept[-1]["source_section"] == "unknown"
    fan = conversions.conversion_fanout(ev).where("event_id = 1").collect()
    assert sorted(f["event_name"] for f in fan) == ["Lead", "WhatsAppClick"]
    log = conversions.conversion_event_log(ev).where("event_name = 'Lead'").first()
    assert json.loads(log["params"]) == {"destination": "whatsapp", "content_name": "WhatsApp Group Join",
                                         "content_category": "Deals"}


def test_recency_labels(spark):
    ages = {1: -5, 2: 59, 3: 60, 4: 3600, 5: 23 * 3600, 6: 24 * 3600, 7: 46 * 3600, 8: 48 * 3600}
    rows = [(i, AS_OF - timedelta(seconds=a), None, "t", None, None, None, None, None) for i, a in ages.items()]
    rows.append((9, None, None, "t", None, None, None, None, None))
    df = spark.createDataFrame(rows, POSTED_PROMOTIONS)
    got = {r["id"]: r["recency_label"] for r in promotions.promo_age_buckets(df, AS_OF).collect()}
    assert got == {1: "agora mesmo", 2: "agora mesmo", 3: "há 1 min", 4: "há 1 hora", 5: "há 23 horas",
                   6: "ontem", 7: "há 1 dias", 8: "há 2 dias", 9: "recente"}


def test_audience_fallback(spark):
    t = AS_OF - timedelta(hours=1)
    df = spark.createDataFrame([("community", 1234, None, 5, "ok", t), ("other", 0, 1, 1, "ok", t),
                                ("community", 99, 1, 1, "ok", AS_OF + timedelta(hours=1))], AUDIENCE_STATS)
    row = promotions.audience_snapshot(df, "community", AS_OF).first()
    assert (row["total_members"], row["members_text"], row["is_fallback"], row["whatsapp_members"]) == \
        (1234, "1.234", False, 0)
    assert tuple(promotions.audience_snapshot(df, "other", AS_OF).first())[1:4] == (620, True, "620")
    assert promotions.audience_snapshot(df, "missing", AS_OF).first()["total_members"] == 620


def test_beacon_ingest_and_upsert(spark):
    good = {"page_view_id": "pv1", "duration_ms": 10, "closed": True, "click_counts": {"a": 1}}
    stale = {"page_view_id": "pv1", "duration_ms": 3, "closed": False}
    bodies = [json.dumps(good), json.dumps(stale), None, "", "null", "[]", "<html>", '{"page_view_id":"x"',
              '{"page_view_id":"pv2","duration_ms":"123ms"}', '{"duration_ms":1}', '{"page_view_id":"pv3"}']
    raw = spark.createDataFrame([(i + 1, T0 + timedelta(seconds=i), b) for i, b in enumerate(bodies)], BEACONS_RAW)
    accepted = payloads.beacon_ingest(raw)
    assert sorted(r["arrival_seq"] for r in accepted.collect()) == [1, 2, 11]
    assert payloads.beacon_rejects(raw).count() == 8
    stored = spark.createDataFrame([], PAGE_SESSIONS)
    table = {r["page_view_id"]: r for r in payloads.page_view_upsert(stored, accepted).collect()}
    assert table["pv1"]["closed"] is False and table["pv1"]["duration_ms"] == 3
    assert table["pv1"]["created_at"].replace(tzinfo=timezone.utc) == T0
    by_duration = {r["page_view_id"]: r for r in payloads.page_view_upsert(stored, accepted, "duration_ms").collect()}
    assert by_duration["pv1"]["duration_ms"] == 10 and by_duration["pv1"]["click_counts"] == {"a": 1}


def test_snapshots_do_not_depend_on_bucket_size(spark, data_dir):
    from dealflow.sources.tables import read_table
    from tests.compare import canonical_rows

    for scale in ("sf0.001", "odd"):
        ev = read_table(spark, f"{data_dir}/{scale}", "page_events")
        results = [canonical_rows([tuple(r) for r in pageviews.page_view_snapshots(ev, rows_per_bucket=n).collect()])
                   for n in (1, 3, 4096)]
        assert results[0] == results[1] == results[2], scale


def test_visitor_identity_does_not_depend_on_bucket_size(spark, data_dir):
    from dealflow.sources.tables import read_table

    ev = read_table(spark, f"{data_dir}/sf0.01", "page_events")
    hourly = sorted(tuple(r) for r in pageviews.visitor_identity(ev).collect())
    whole = sorted(tuple(r) for r in pageviews.visitor_identity(ev, bucket_ms=10 ** 12).collect())
    assert hourly == whole
