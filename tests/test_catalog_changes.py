"""The change-log jobs against a brute-force replay, one change at a time in Python."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from dealflow.operators import catalog_changes, links, stored_sessions
from dealflow.sources.tables import read_table

VALUES = ["target_url", "title", "active", "expires_at", "network", "product_id"]


def _valid_changes(spark, changes):
    """Change id -> whether the row the change would produce passes every constraint."""
    stamp = F.col("changed_at")
    checked = changes.select("change_id", "op", F.size(catalog_changes.change_failures(stamp)).alias("n"))
    return {r["change_id"]: (r["op"] == "delete" or r["n"] == 0) for r in checked.collect()}


def _brute_force(catalog_rows, change_rows, valid):
    state = {r["slug"]: dict(r.asDict()) for r in catalog_rows}
    for c in sorted(change_rows, key=lambda r: (r["changed_at"], r["change_id"])):
        if c["op"] not in ("insert", "update", "delete") or not valid[c["change_id"]]:
            continue
        held = c["slug"] in state
        if c["op"] == "insert" and not held:
            row = {k: c[k] for k in VALUES}
            row["active"] = True if row["active"] is None else row["active"]
            state[c["slug"]] = dict(slug=c["slug"], created_at=c["changed_at"], updated_at=c["changed_at"], **row)
        elif c["op"] == "update" and held:
            state[c["slug"]].update({k: c[k] for k in VALUES}, updated_at=c["changed_at"])
        elif c["op"] == "delete" and held:
            del state[c["slug"]]
    return state


def test_replay_matches_brute_force(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        base = f"{data_dir}/{scale}"
        catalog, changes = read_table(spark, base, "short_links"), read_table(spark, base, "link_changes")
        expected = _brute_force(catalog.collect(), changes.collect(), _valid_changes(spark, changes))
        for bucket_ms in (3_600_000, 86_400_000, 10 ** 12):
            merged, skipped, _ = catalog_changes.replay_changes(catalog, changes, bucket_ms=bucket_ms)
            got = {r["slug"]: r.asDict() for r in merged.collect()}
            assert got.keys() == expected.keys()
            for slug, row in got.items():
                assert row == {k: expected[slug][k] for k in row}, (slug, bucket_ms)
        applied = changes.count() - skipped.count()
        assert applied >= 0


def test_insert_and_update(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    as_of = datetime(2024, 1, 31, tzinfo=timezone.utc)
    catalog, changes = read_table(spark, base, "short_links"), read_table(spark, base, "link_changes")
    valid = _valid_changes(spark, changes)
    existing = {r["slug"] for r in catalog.select("slug").collect()}
    inserts = sorted((r for r in changes.collect() if r["op"] == "insert"), key=lambda r: (r["changed_at"], r["change_id"]))
    first = {}
    for r in inserts:
        first.setdefault(r["slug"], r)
    accepted = {s for s, r in first.items() if s not in existing and valid[r["change_id"]]}
    new_catalog, rejects = catalog_changes.link_insert(catalog, changes, as_of)
    assert {r["slug"] for r in new_catalog.collect()} == existing | accepted
    assert rejects.count() == len(inserts) - len(accepted)

    updates = sorted((r for r in changes.collect() if r["op"] == "update"), key=lambda r: (r["changed_at"], r["change_id"]))
    last = {}
    for r in updates:
        last[r["slug"]] = r
    applied = {s: r for s, r in last.items() if s in existing and valid[r["change_id"]]}
    updated, _ = catalog_changes.link_update(catalog, changes, as_of)
    rows = {r["slug"]: r for r in updated.collect()}
    assert len(rows) == len(existing)
    for slug, change in applied.items():
        assert all(rows[slug][k] == change[k] for k in VALUES), slug
        assert rows[slug]["updated_at"].replace(tzinfo=timezone.utc) == as_of
    assert links.link_constraint_check(updated).count() <= links.link_constraint_check(catalog).count() + len(applied)


def test_delete_cascade(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    catalog, clicks = read_table(spark, base, "short_links"), read_table(spark, base, "short_link_clicks")
    changes = read_table(spark, base, "link_changes")
    report, new_catalog, new_clicks = catalog_changes.link_delete_cascade(catalog, clicks, changes)
    deleted = {r["slug"]: r["clicks_removed"] for r in report.collect()}
    slugs = {r["slug"] for r in catalog.select("slug").collect()}
    wanted = {r["slug"] for r in changes.where("op = 'delete'").collect()} & slugs
    assert set(deleted) == wanted
    assert new_catalog.count() == catalog.count() - len(wanted)
    assert new_clicks.count() == clicks.count() - sum(deleted.values())


def test_approx_visitors_close_to_exact(spark, data_dir):
    sessions = read_table(spark, f"{data_dir}/sf0.1", "page_sessions")
    exact = {r["visit_date"]: r["visitors"] for r in stored_sessions.daily_unique_visitors(sessions).collect()}
    approx = {r["visit_date"]: r["approx_visitors"] for r in stored_sessions.approx_daily_visitors(sessions).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        tolerance = 2 if n <= 100 else 0.05 * n
        assert abs(approx[day] - n) <= tolerance, day
