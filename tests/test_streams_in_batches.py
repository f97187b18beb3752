"""Streams over several files, one per micro-batch and with a stop in between, equal their batch versions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealflow.operators import conversions, pageviews, payloads, redirects
from dealflow.plans.jobs import CLICK_ID_PARTS, append_clicks, click_part, held_click_ids
from dealflow.sources.schemas import TABLES
from dealflow.sources.snapshots import PartitionedTable, SnapshotStore
from dealflow.sources.tables import read_table
from dealflow.streaming import jobs
from dealflow.streaming.sources import stream_path
from tests.compare import canonical_rows

FILES = 5


def _rows(df, columns):
    return canonical_rows([tuple(row) for row in df.select(*columns).collect()])


def _write_files(spark, table, folder, order, numbers):
    """The rows of a table, in order, as files of which ``numbers`` are written now; file streams go by modification time."""
    sliced = table.withColumn("_file", F.ntile(FILES).over(Window.orderBy(order)))
    for number in numbers:
        sliced.where(F.col("_file") == number).drop("_file").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def beacons(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "beacons_raw")


def test_payload_upsert_over_five_batches_with_a_stop(spark, data_dir, scratch, beacons):
    stored = read_table(spark, f"{data_dir}/sf0.001", "page_sessions")
    for numbers in ([1, 2, 3], [4, 5]):
        _write_files(spark, beacons, scratch + "/beacons_raw.parquet", "arrival_seq", numbers)
        jobs.stream_page_view_upsert(stream_path(spark, scratch, "beacons_raw", 1), stored, scratch + "/out", scratch + "/checkpoint",
                                     parts=4).awaitTermination()
    want = payloads.page_view_upsert(stored, payloads.beacon_ingest(beacons))
    found = jobs.read_page_sessions(spark, scratch + "/out", parts=4)
    assert _rows(found, want.columns) == _rows(want, want.columns)


def test_a_batch_of_one_page_view_rewrites_one_part(spark, data_dir, scratch, beacons):
    stored = read_table(spark, f"{data_dir}/sf0.001", "page_sessions")
    one = payloads.beacon_ingest(beacons).select("page_view_id", "arrival_seq").orderBy("arrival_seq").first()
    beacons.where(F.col("arrival_seq") == one.arrival_seq).coalesce(1).write.parquet(scratch + "/beacons_raw.parquet")
    jobs.stream_page_view_upsert(stream_path(spark, scratch, "beacons_raw"), stored, scratch + "/out", scratch + "/checkpoint",
                                 parts=16).awaitTermination()
    table = PartitionedTable(SnapshotStore(spark, scratch + "/out"), "page_sessions_state", ["page_view_id"], 16)
    changed = [part for part, path in table.paths().items() if "/batch-" in path]
    assert len(table.paths()) == 16 and len(changed) == 1
    part = spark.createDataFrame([(one.page_view_id,)], "page_view_id string").select(table.part()).first()[0]
    assert changed == [part]


def test_partitioned_table_starts_empty(spark, scratch):
    table = PartitionedTable(SnapshotStore(spark, scratch), "t", ["page_view_id"], 4)
    schema = TABLES["page_sessions"]
    assert table.read(schema).count() == 0 and not table.holds("v1")
    assert table.replace(spark.createDataFrame([], schema), "v1") == []
    assert table.holds("v1") and table.read(schema).count() == 0


def _events(spark, rows):
    """Made-up events from (event_id, page view, hours, kind), all in one file."""
    table = spark.createDataFrame(rows, "event_id long, page_view_id string, hours double, kind string")
    values = {"event_id": F.col("event_id"), "page_view_id": F.col("page_view_id"), "seq": F.col("event_id"), "kind": F.col("kind"),
              "ts": F.timestamp_seconds(F.col("hours") * 3600 + 1_700_000_000)}
    return table.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["page_events"].fields]).coalesce(1)


def test_page_view_flushes_after_eight_hours_and_old_ones_leave_the_state(spark, scratch):
    batches = [[(1, "open", 0.0, "load"), *[(100 + i, f"short-{i}", 0.1, "load") for i in range(200)]],
               [(2, "other", 5.0, "load")], [(3, "open", 8.0, "flush")], [(4, "late", 100.0, "load")], [(5, "last", 200.0, "load")]]
    held = []
    for batch in batches:  # every batch is a run of its own, resumed from the checkpoint
        _events(spark, batch).write.mode("append").parquet(scratch + "/page_events.parquet")
        query = jobs.stream_page_view_state(stream_path(spark, scratch, "page_events", 1), scratch + "/out", scratch + "/checkpoint",
                                            retention="24 hours")
        query.awaitTermination()
        held.append(sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]))
    found = {row.event_id: row for row in spark.read.parquet(scratch + "/out").collect()}
    assert found[3].duration_ms == 8 * 3_600_000 and found[3].page_view_id == "open"
    assert len(found) == 204  # all but the newest row, which still waits for the watermark
    assert held[1] >= 200 and held[-1] < 10


def test_click_counts_over_five_batches_keep_one_current_file_per_part(spark, data_dir, scratch):
    links, clicks = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("short_links", "short_link_clicks"))
    for numbers in ([1, 2], [3, 4, 5]):
        _write_files(spark, clicks, scratch + "/short_link_clicks.parquet", "created_at", numbers)
        jobs.stream_click_stats(stream_path(spark, scratch, "short_link_clicks", 1), links, scratch + "/out", scratch + "/checkpoint",
                                "24 hours", "24 hours").awaitTermination()
    found = jobs.read_click_windows(spark, scratch + "/out")
    want = clicks.join(links.select("slug", "network"), "slug").groupBy(F.window("created_at", "24 hours").alias("w"), "network").count()
    want = want.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "network", F.col("count").alias("clicks"))
    assert _rows(found, want.columns) == _rows(want, want.columns)
    assert len(found.inputFiles()) <= jobs.LATEST_PARTS


def test_latest_audience_over_five_batches(spark, data_dir, scratch):
    reports = read_table(spark, f"{data_dir}/sf0.001", "audience_stats")
    for numbers in ([1, 2, 3, 4], [5]):
        _write_files(spark, reports, scratch + "/audience_stats.parquet", "updated_at", numbers)
        jobs.stream_audience_latest(stream_path(spark, scratch, "audience_stats", 1), scratch + "/out", scratch + "/checkpoint").awaitTermination()
    found = jobs.read_audience(spark, scratch + "/out")
    newest = reports.groupBy("id").agg(F.max("updated_at").alias("updated_at"))
    assert _rows(found, ["id", "updated_at"]) == _rows(newest, ["id", "updated_at"])
    assert found.exceptAll(reports.select(found.columns)).count() == 0


def test_click_log_over_five_batches_with_a_stop(spark, data_dir, scratch):
    requests, links = (read_table(spark, f"{data_dir}/sf0.001", name) for name in ("link_requests", "short_links"))
    for numbers in ([1, 2, 3], [4, 5]):
        _write_files(spark, requests, scratch + "/link_requests.parquet", "ts", numbers)
        jobs.stream_click_log(stream_path(spark, scratch, "link_requests", 1), links, scratch + "/out", scratch + "/checkpoint").awaitTermination()
    found, want = spark.read.parquet(scratch + "/out"), redirects.click_log_append(requests, links)
    assert _rows(found, want.columns) == _rows(want, want.columns)


def test_an_append_reads_only_the_parts_of_its_ids(spark, scratch, capsys):
    schema = "id string, slug string, created_at timestamp, referrer string, page_url string, user_agent string"
    clicks = spark.range(2000).selectExpr("cast(id as string) id", "'s' slug", "timestamp_seconds(1700000000 + id % 2 * 86400) created_at",
                                          "null referrer", "null page_url", "null user_agent").to(spark.createDataFrame([], schema).schema)
    log = scratch + "/log"
    assert append_clicks(spark, clicks, log) == 2000
    one = clicks.where("id = '7'").select(F.to_date("created_at"), click_part()).first()
    held = held_click_ids(spark, log, [tuple(one)])
    assert len(spark.read.parquet(log).inputFiles()) == 2 * CLICK_ID_PARTS
    assert held.where("id = '7'").count() == 1 and held.select("click_date", "id_part").distinct().count() == 1
    held.explain()
    pruned = capsys.readouterr().out.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "click_date" in pruned and "id_part" in pruned
    assert append_clicks(spark, clicks.where("id in ('7', '8')"), log) == 0


def test_once_events_over_five_batches_with_a_stop(spark, data_dir, scratch):
    events = read_table(spark, f"{data_dir}/sf0.001", "page_events").orderBy("ts")
    for numbers in ([1, 2], [3, 4, 5]):
        _write_files(spark, events, scratch + "/page_events.parquet", "ts", numbers)
        jobs.stream_once_events(stream_path(spark, scratch, "page_events", 1), scratch + "/out", scratch + "/checkpoint").awaitTermination()
    found = spark.read.parquet(scratch + "/out")
    want = conversions.page_once_events(events).select("page_view_id", "event_name").unionByName(
        conversions.scroll_milestones(events).select("page_view_id", "event_name"))
    assert _rows(found, ["page_view_id", "event_name"]) == _rows(want, want.columns)


def test_a_busy_device_meets_in_partial_sessions(spark, scratch, capsys):
    # Made-up events: one device acts every second for an hour and, after two hours, for another one; then the stream goes on elsewhere.
    hour = spark.range(3600).selectExpr("id", "id / 3600 as hours")
    busy = hour.unionByName(hour.selectExpr("id + 3600 as id", "hours + 3 as hours")).withColumn("device", F.lit("busy"))
    rows = busy.unionByName(spark.createDataFrame([(9000, 100.0, "last")], "id long, hours double, device string"))
    values = {"event_id": F.col("id"), "page_view_id": F.lit("p"), "seq": F.col("id"), "kind": F.lit("flush"), "device_id": F.col("device"),
              "ts": F.timestamp_micros((F.round(F.col("hours") * 3600) * 1_000_000).cast("long") + 1_700_000_000_000_000)}
    events = rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["page_events"].fields])
    _write_files(spark, events, scratch + "/page_events.parquet", "ts", range(1, FILES + 1))
    query = jobs.stream_sessions(stream_path(spark, scratch, "page_events", 1), scratch + "/out", scratch + "/checkpoint")
    query.awaitTermination()
    found = spark.read.parquet(scratch + "/out").collect()
    assert sorted((r.device_id, r.activity_rows, (r.session_end - r.session_start).seconds) for r in found) == [("busy", 3600, 3599)] * 2
    # Sessions are merged within the tasks that hold a device's rows before they are shuffled by device.
    query.explain()
    plan = capsys.readouterr().out
    assert "MergingSessions" in plan[plan.index("Exchange hashpartitioning(device_id"):]


def test_click_cooldown_over_five_batches_with_a_stop(spark, scratch, capsys):
    # Made-up clicks: bursts of a few keys that go on from file to file, some exactly one cooldown apart; then the stream goes on elsewhere.
    step = "cast(1700000000000000 + id * 400000 + if(id % 7 = 0, 1, 0) + id div 50 * 1200000 as long)"
    clicks = spark.range(1000).selectExpr("id", f"{step} as us", "concat('p', id % 3) as page", "if(id % 2 = 0, null, 'h') as href")
    rows = clicks.unionByName(spark.createDataFrame([(9000, 1_800_000_000_000_000, "last", None)], "id long, us long, page string, href string"))
    values = {"event_id": F.col("id"), "page_view_id": F.col("page"), "seq": F.col("id"), "kind": F.lit("click"), "meta_event": F.lit("Lead"),
              "href": F.col("href"), "inner_text": F.lit("go"), "ts": F.timestamp_micros("us")}
    events = rows.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["page_events"].fields])
    for ms in (1200, 0):
        folder = f"{scratch}/{ms}"
        for numbers in ([1, 2, 3], [4, 5]):
            _write_files(spark, events, folder + "/page_events.parquet", "ts", numbers)
            query = jobs.stream_click_cooldown(stream_path(spark, folder, "page_events", 1), folder + "/out", folder + "/checkpoint", ms)
            query.awaitTermination()
        found = spark.read.parquet(folder + "/out")
        want = conversions.click_cooldown(events, ms).where("page_view_id <> 'last'")
        assert _rows(found, want.columns) == _rows(want, want.columns)
    # The state is kept by Spark's own operators, without a call to Python for every key.
    query.explain()
    plan = capsys.readouterr().out
    assert "SessionWindowStateStoreSave" in plan and "Python" not in plan


def test_page_views_share_the_state_of_their_group(spark, scratch):
    # Made-up page views that load, are clicked and flush in different batches; then the stream goes on elsewhere.
    kinds = ("load", "click", "flush")
    batches = [[(1000 * n + i, f"view-{i}", n + i / 1000, kind) for i in range(300)] for n, kind in enumerate(kinds)] + [[(9000, "last", 50.0, "load")]]
    for batch in batches:  # every batch is a run of its own, resumed from the checkpoint
        _events(spark, batch).write.mode("append").parquet(scratch + "/page_events.parquet")
        query = jobs.stream_page_view_state(stream_path(spark, scratch, "page_events", 1), scratch + "/out", scratch + "/checkpoint", groups=4)
        query.awaitTermination()
    found = spark.read.parquet(scratch + "/out")
    want = pageviews.page_view_snapshots(read_table(spark, scratch, "page_events")).where("page_view_id <> 'last'")
    columns = [c for c in want.columns if c != "click_counts"]
    assert found.count() == 600 and _rows(found, columns) == _rows(want, columns)
    # 300 page views are held, but the state has only a few entries for each group.
    assert sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]) < 50


def test_copies_of_an_event_count_once_in_a_page_view_after_one_shuffle(spark, scratch, capsys):
    # Made-up events: copies in the same file, in a later file while the first one waits, and after it has been counted.
    load, click, flush = (1, "v", 0.0, "load"), (2, "v", 0.1, "click"), (3, "v", 0.2, "flush")
    for batch in ([load, load, click], [click, load, flush, flush], [(4, "other", 5.0, "load")], [load, click, flush], [(5, "last", 50.0, "load")]):
        events = _events(spark, batch).withColumn("track", F.when(F.col("kind") == "click", "buy"))
        events.withColumn("href", F.when(F.col("kind") == "click", "https://t.me/deals")).write.mode("append").parquet(scratch + "/page_events.parquet")
        query = jobs.stream_page_view_state(stream_path(spark, scratch, "page_events", 1), scratch + "/out", scratch + "/checkpoint")
        query.awaitTermination()
        if batch[0] == load and len(batch) == 3:
            query.explain()
            assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    found = {row.event_id: row for row in spark.read.parquet(scratch + "/out").collect()}
    assert sorted(found) == [1, 3, 4] and spark.read.parquet(scratch + "/out").count() == 3
    assert found[1].click_counts == {} and found[3].click_counts == {"buy": 1} and found[3].external_redirects == 1
    assert found[3].duration_ms == found[3].visible_ms == 720_000


def test_copies_of_a_click_count_once_after_one_shuffle(spark, scratch, capsys):
    # Made-up clicks: copies in the same file, in a later file while the first one waits, and after it has been written.
    first, soon, later = (1, "v", 0.0, "click"), (2, "v", 0.0002, "click"), (3, "v", 0.1, "click")
    batches = [[first, first, soon], [soon, first, later, later], [(4, "other", 5.0, "click")], [first, soon, later], [(5, "last", 50.0, "click")]]
    for ms, want in ((1200, [1, 3, 4]), (0, [1, 2, 3, 4])):
        folder = f"{scratch}/{ms}"
        for batch in batches:
            _events(spark, batch).withColumn("meta_event", F.lit("Lead")).write.mode("append").parquet(folder + "/page_events.parquet")
            query = jobs.stream_click_cooldown(stream_path(spark, folder, "page_events", 1), folder + "/out", folder + "/checkpoint", ms)
            query.awaitTermination()
        assert sorted(row.event_id for row in spark.read.parquet(folder + "/out").collect()) == want
    query.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
