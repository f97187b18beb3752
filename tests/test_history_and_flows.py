"""Link history, page flow and overwrite reports against plain loops over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dealflow.functions import sql_functions
from dealflow.functions.policy import target_allowed, target_allowed_any
from dealflow.operators import links, payloads
from dealflow.operators.ordered import carry_last
from dealflow.operators.promotions import price_value
from dealflow.plans import jobs
from dealflow.sources.schemas import LINK_COLUMNS, SHORT_LINKS
from dealflow.sources.snapshots import SnapshotStore
from dealflow.sources.tables import read_table
from tests.compare import canonical_rows

LOCAL = timedelta(hours=-3)  # São Paulo all year round since 2019


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def history(spark, base, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("history"))
    jobs.link_history(spark, base, out)
    return SnapshotStore(spark, out).read("link_history").cache()


def test_values_are_carried_over_buckets(spark):
    rows = [("a", i, None if i % 5 else f"v{i}") for i in range(40)] + [("b", 3, None)]
    df = spark.createDataFrame(rows, "k string, i int, v string")
    for size in (1, 7, 100):
        for own in (True, False):
            found = carry_last(df, "k", ["i"], F.floor(F.col("i") / size), {"last": F.col("v")}, include_own=own).collect()
            want = {("a", i): f"v{(i if own else i - 1) // 5 * 5}" if own or i else None for i in range(40)} | {("b", 3): None}
            assert {(r["k"], r["i"]): r["last"] for r in found} == want


def test_current_versions_are_the_replayed_catalog(spark, base, history, scratch):
    current = history.where("valid_to is null").select(*LINK_COLUMNS)
    merged = jobs.link_changes_merge(spark, base, scratch)
    assert canonical_rows(current.collect()) == canonical_rows(merged.collect())


def test_versions_follow_each_other(history):
    versions = defaultdict(list)
    for row in history.collect():
        versions[row["slug"]].append(row)
    assert any(len(v) > 2 for v in versions.values())
    for rows in versions.values():
        rows.sort(key=lambda r: r["version"])
        assert [r["version"] for r in rows] == list(range(1, len(rows) + 1))
        for one, following in zip(rows, rows[1:]):
            assert one["valid_to"] <= following["valid_from"]


def test_redirect_history_audit_equals_a_lookup_for_each_request(spark, base, history):
    allowed = {(r["target_url"], r["network"]) for r in _allowed(history).collect()}
    versions = defaultdict(list)
    for row in history.collect():
        versions[row["slug"]].append(row)

    def target(rows, ts):
        return next((r["target_url"] for r in rows if r["active"] and (r["target_url"], r["network"]) in allowed
                     and (r["expires_at"] is None or r["expires_at"] > ts)), None)

    want = []
    for request in jobs.request_identity(spark, base).where("slug is not null").collect():
        rows, ts = versions[request["slug"]], request["ts"]
        then = target([r for r in rows if (r["valid_from"] is None or r["valid_from"] <= ts)
                       and (r["valid_to"] is None or ts < r["valid_to"])], ts)
        now = target([r for r in rows if r["valid_to"] is None], ts)
        if then != now:
            want.append((request["request_id"], ts, request["slug"], then, now))
    assert want
    assert canonical_rows(jobs.redirect_history_audit(spark, base).collect()) == canonical_rows(want)


def _allowed(history):
    return history.where(target_allowed(F.col("target_url"), F.col("network"))).select("target_url", "network").distinct()


def test_page_flow_equals_a_walk_through_each_session(spark, base):
    paths = {r["page_view_id"]: r["page_path"] or "" for r in jobs.page_context(spark, base).collect()}
    sessions = defaultdict(list)
    for row in jobs.sessionize(spark, base).collect():
        sessions[row["session_id"]].append((row["ts"], row["event_id"], row["page_view_id"]))
    want = Counter()
    for rows in sessions.values():
        visits = list(dict.fromkeys(view for _, _, view in sorted(rows)))
        stops = [None, *[paths[v] for v in visits], None]
        want.update(zip(stops, stops[1:]))
    assert {(r["from_path"], r["to_path"]): r["moves"] for r in jobs.page_flow(spark, base).collect()} == want


def test_stale_overwrites_equal_a_replay_of_the_payloads(spark, base):
    held = {r["page_view_id"]: (r["duration_ms"], r["closed"]) for r in read_table(spark, base, "page_sessions").collect()}
    overwritten, reopened = defaultdict(set), defaultdict(set)
    for row in sorted(payloads.beacon_ingest(read_table(spark, base, "beacons_raw")).collect(), key=lambda r: r["arrival_seq"]):
        view, new = row["page_view_id"], (row["duration_ms"], row["closed"])
        before, held[view] = held.get(view), new
        if before and None not in (before[0], new[0]) and new[0] < before[0]:
            day = (row["received_at"] + LOCAL).date()
            overwritten[day].add(view)
            if before[1] is True and new[1] is False:
                reopened[day].add(view)
    found = {r["day"]: (r["overwritten_page_views"], r["reopened_page_views"]) for r in jobs.stale_snapshot_overwrites(spark, base).collect()}
    assert found == {day: (len(views), len(reopened[day])) for day, views in overwritten.items()}


def test_click_through_rate_counts_every_request_and_click(spark, base):
    networks = {r["slug"]: r["network"] for r in read_table(spark, base, "short_links").collect()}
    requests = Counter(((r["ts"] + LOCAL).date(), r["network"]) for r in jobs.link_resolve(spark, base).collect())
    clicks = Counter(((r["created_at"] + LOCAL).date(), networks[r["slug"]])
                     for r in read_table(spark, base, "redirect_clicks").collect() if r["slug"] in networks)
    want = [(*key, requests[key], clicks[key], clicks[key] / requests[key] if requests[key] else None) for key in requests | clicks]
    assert canonical_rows(jobs.link_click_through_rate(spark, base).collect()) == canonical_rows(want)


def test_maintenance_jobs_follow_each_other(spark, base, scratch):
    report = jobs.catalog_maintenance_run(spark, base, out_dir=scratch).collect()
    assert [(r["step"], r["job"]) for r in report] == [(1, "repair"), (2, "tag_rotation"), (3, "rule_migration")]
    assert report[0]["published"] and report[1]["published"]
    current = SnapshotStore(spark, scratch).read("short_links", SHORT_LINKS)
    alone = jobs.link_catalog_repair(spark, base, out_dir=scratch + "/alone")
    assert canonical_rows(current.collect()) == canonical_rows(links.link_tag_rotate(alone).collect())


def test_sql_users_can_call_policy_and_statistics(spark, base):
    report = {r["network"]: r for r in jobs.sql_link_functions(spark, base).collect()}
    assert len(report) == 8
    for hours, column in ((None, "clicks_24h"), (720, "clicks_720h")):
        by_network = jobs.click_stats(spark, base, hours).first()["by_network"]
        called = spark.sql(f"select * from short_link_click_stats({hours or ''})").first()
        assert called["by_network"] == by_network
        assert {n: r[column] for n, r in report.items()} == {n: by_network.get(n, 0) for n in report}
    differing = jobs.link_policy_check(spark, base).where("not (short_link_target_allowed(target_url, network) <=> allowed)")
    assert differing.count() == 0
    targets = read_table(spark, base, "short_links").select("target_url")
    differing = targets.where(~F.expr("short_link_target_allowed(target_url)").eqNullSafe(target_allowed_any(F.col("target_url"))))
    assert differing.count() == 0


def test_links_are_looked_up_in_sql(spark):
    at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    shop, columns = "https://shopee.com.br/x", "slug string, target_url string, title string, network string, product_id string, active boolean, expires_at timestamp"
    links = spark.createDataFrame([
        ("served", shop, "A", "shopee", "p", True, None), ("expired", shop, "B", "shopee", "p", True, at), ("idle", shop, "C", "shopee", "p", False, None),
        ("later", shop, "D", "shopee", "p", True, at + timedelta(days=1)), ("wrong", "https://example.com", "E", "shopee", "p", True, None), ("BAD", shop, "F", "shopee", "p", True, None)], columns)
    sql_functions.register_link_functions(spark, spark.createDataFrame([], "slug string, created_at timestamp"), links, at)
    found = {slug: [tuple(r) for r in spark.sql(f"select * from resolve_short_link('{slug}')").collect()]
             for slug in ("served", "expired", "idle", "later", "wrong", "BAD", "unknown")}
    assert found.pop("served") == [("served", shop, "A", "shopee", "p")]
    assert found.pop("later") == [("later", shop, "D", "shopee", "p")]
    assert not any(found.values())


def test_odd_prices(spark):
    texts = {"R$ 1.299,90": "1299.90", "R$5,00": "5.00", " R$ 12,34 ": "12.34", "R$ 1299,90": "1299.90", "R$ 12.99,90": None,
             "Consulte": None, "": None, None: None, "R$ 999.999.999.999,99": "999999999999.99", "R$ 1.000.000.000.000,00": None,
             "R$ 5": None, "r$ 5,00": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", price_value(F.col("t")).cast("string").alias("p"))
    assert {r["t"]: r["p"] for r in rows.collect()} == texts
