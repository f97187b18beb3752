"""Jobs that publish tables, over small tables built here with known answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from dealflow.plans import jobs
from dealflow.sources.schemas import TABLES
from dealflow.sources.snapshots import SnapshotStore


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def link(slug: str, url: str = "https://example.com/a", active: bool = False) -> dict:
    return {"slug": slug, "target_url": url, "active": active, "created_at": at(1), "updated_at": at(1)}


def change(change_id: int, day: int, op: str, slug: str, url: str | None = "https://example.com/b") -> dict:
    return {"change_id": change_id, "changed_at": at(day), "op": op, "slug": slug, "target_url": url, "active": False}


def click(click_id: str, slug: str, day: int) -> dict:
    return {"id": click_id, "slug": slug, "created_at": at(day, 12)}


@pytest.fixture()
def write_tables(spark, scratch):
    def write(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            schema = TABLES[name]
            values = [tuple(row.get(field.name) for field in schema) for row in rows]
            spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_replay_keeps_clicks_made_after_the_last_delete(spark, write_tables):
    base = write_tables(
        short_links=[link("back"), link("gone"), link("same")],
        link_changes=[change(1, 5, "delete", "back"), change(2, 7, "insert", "back"), change(3, 5, "delete", "gone"),
                      change(4, 6, "insert", "same"), change(5, 6, "update", "same", "http://example.com")],
        short_link_clicks=[click("a", "back", 3), click("b", "back", 8), click("c", "gone", 3), click("d", "gone", 9),
                           click("e", "same", 3)])
    out = base + "/published"
    merged = jobs.link_changes_merge(spark, base, out)
    assert {row["slug"]: row["target_url"] for row in merged.collect()} == {
        "back": "https://example.com/b", "same": "https://example.com/a"}
    store = SnapshotStore(spark, out)
    assert {row["id"] for row in store.read("short_link_clicks").collect()} == {"b", "e"}
    assert {row["change_id"]: row["reason"] for row in store.read("link_changes_skipped").collect()} == {
        4: "slug_exists", 5: "constraint:target_https"}


def test_rule_migration_publishes_all_or_nothing(spark, write_tables):
    base = write_tables(short_links=[link("good"), link("bad", "http://example.com")])
    out = base + "/published"
    refused = jobs.link_rule_migrate(spark, base, out_dir=out).first()
    assert (refused["published"], refused["violations"]) == (False, 1)
    assert SnapshotStore(spark, out).read("short_links") is None

    def drop_bad(catalog):
        return catalog.where("target_url like 'https://%'")

    accepted = jobs.link_rule_migrate(spark, base, rewrite=drop_bad, out_dir=out).first()
    assert (accepted["published"], accepted["violations"]) == (True, 0)
    assert [row["slug"] for row in SnapshotStore(spark, out).read("short_links").collect()] == ["good"]


def test_tag_migration_refuses_a_catalog_with_unsafe_active_links(spark, write_tables):
    unsafe = link("unsafe", "https://example.com/x", active=True) | {"network": "amazon", "product_id": "p1"}
    base = write_tables(short_links=[link("idle"), unsafe])
    out = base + "/published"
    report = jobs.amazon_tag_migration(spark, base, out_dir=out).first()
    assert (report["published"], report["violations"]) == (False, 1)
    assert SnapshotStore(spark, out).current_path("short_links") is None


def test_appending_clicks_again_adds_nothing(spark, scratch):
    rows = [click("a", "x", 3), click("b", "x", 4)]
    schema = TABLES["short_link_clicks"]
    clicks = spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)
    log = scratch + "/log"
    assert jobs.append_clicks(spark, clicks.where("id = 'a'"), log) == 1
    assert jobs.append_clicks(spark, clicks, log) == 1
    assert jobs.append_clicks(spark, clicks, log) == 0
    assert {row["id"] for row in spark.read.parquet(log).collect()} == {"a", "b"}
