"""Streaming jobs over the tables of one base folder, run to completion.

Each job streams a table in file order with ``availableNow`` (so it also works as a catch-up
run after a stop), waits for the query, and returns what the sink holds. Sinks and checkpoints
go to a fresh folder of the session's workspace unless ``out_dir`` is given; running again with
the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealflow.sources.schemas import SHORT_LINK_CLICKS
from dealflow.sources.snapshots import workspace_dir
from dealflow.sources.tables import if_written, read_table
from dealflow.streaming import jobs as sj
from dealflow.streaming.sources import stream_path


def _dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or workspace_dir(spark, "streams", f"{name}-{uuid.uuid4().hex[:12]}")
    return root + "/out", root + "/checkpoint"


def stream_click_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks appended by streaming the request log against the catalog."""
    out, ck = _dirs(spark, "click_log", out_dir)
    sj.stream_click_log(stream_path(spark, base_dir, "link_requests"), read_table(spark, base_dir, "short_links"),
                        out, ck).awaitTermination()
    written = if_written(lambda: spark.read.schema(SHORT_LINK_CLICKS).parquet(out))
    clicks = spark.createDataFrame([], SHORT_LINK_CLICKS) if written is None else written
    return clicks.select("id", "slug", "created_at", "referrer", "page_url", "user_agent")


def stream_click_stats(spark: SparkSession, base_dir: str, length: str = "24 hours", slide: str = "1 hour",
                       lateness: str = "1 hour", out_dir: str | None = None) -> DataFrame:
    """Clicks per network over sliding windows, as held after the whole click log streamed."""
    out, ck = _dirs(spark, "click_stats", out_dir)
    sj.stream_click_stats(stream_path(spark, base_dir, "short_link_clicks"), read_table(spark, base_dir, "short_links"),
                          out, ck, length, slide, lateness).awaitTermination()
    return sj.read_click_windows(spark, out)


def stream_page_view_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The page-session table after streaming the whole payload log into it."""
    out, ck = _dirs(spark, "page_view_upsert", out_dir)
    sj.stream_page_view_upsert(stream_path(spark, base_dir, "beacons_raw"),
                               read_table(spark, base_dir, "page_sessions"), out, ck).awaitTermination()
    table = sj.read_page_sessions(spark, out)
    return table if table is not None else read_table(spark, base_dir, "page_sessions")


def stream_once_events(spark: SparkSession, base_dir: str, lateness: str = "1 hour",
                       out_dir: str | None = None) -> DataFrame:
    """Page and scroll-milestone events emitted once each from the event stream."""
    out, ck = _dirs(spark, "once_events", out_dir)
    sj.stream_once_events(stream_path(spark, base_dir, "page_events"), out, ck, lateness).awaitTermination()
    return spark.read.parquet(out).select("page_view_id", "event_name", "event_id", "ts")


def stream_audience_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest member-count report per audience id after the whole report log streamed."""
    out, ck = _dirs(spark, "audience_latest", out_dir)
    sj.stream_audience_latest(stream_path(spark, base_dir, "audience_stats"), out, ck).awaitTermination()
    return sj.read_audience(spark, out)
