"""Streams equal their batch counterparts after the whole table has streamed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from dealflow.operators import payloads, promotions, redirects
from dealflow.plans import streams
from dealflow.sources.tables import read_table
from tests.compare import canonical_rows

FAR = datetime(2100, 1, 1, tzinfo=timezone.utc)


def _rows(df, cols):
    return canonical_rows([tuple(r) for r in df.select(*cols).collect()])


def test_click_log_stream_equals_batch(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    streamed = streams.stream_click_log(spark, base, out_dir=scratch)
    batch = redirects.click_log_append(read_table(spark, base, "link_requests"), read_table(spark, base, "short_links"))
    cols = ["id", "slug", "created_at", "referrer", "page_url", "user_agent"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    # A second run over the same input resumes from its checkpoint and appends nothing.
    again = streams.stream_click_log(spark, base, out_dir=scratch)
    assert again.count() == batch.count()


def test_audience_stream_keeps_latest(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    streamed = streams.stream_audience_latest(spark, base, out_dir=scratch)
    batch = promotions.audience_latest(read_table(spark, base, "audience_stats"), FAR)
    cols = ["id", "total_members", "whatsapp_members", "telegram_members", "status", "updated_at"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_page_view_upsert_stream_equals_batch(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    streamed = streams.stream_page_view_upsert(spark, base, out_dir=scratch)
    batch = payloads.page_view_upsert(read_table(spark, base, "page_sessions"),
                                      payloads.beacon_ingest(read_table(spark, base, "beacons_raw")))
    assert _rows(streamed, streamed.columns) == _rows(batch, streamed.columns)


def test_click_stats_stream_windows(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.01"
    streamed = streams.stream_click_stats(spark, base, length="24 hours", slide="24 hours", out_dir=scratch)
    clicks = read_table(spark, base, "short_link_clicks").join(
        read_table(spark, base, "short_links").select("slug", "network"), "slug")
    batch = clicks.groupBy(F.window("created_at", "24 hours").alias("w"), "network").count().select(
        F.col("w.start").alias("window_start"), "network", F.col("count").alias("clicks"))
    assert _rows(streamed, ["window_start", "network", "clicks"]) == _rows(batch, ["window_start", "network", "clicks"])
