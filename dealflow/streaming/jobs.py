"""Streaming queries. Every function starts one query and returns it; ``trigger`` is passed to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` or
``{"processingTime": "5 minutes"}``)."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dealflow.config import CLICK_COOLDOWN_MS, SESSION_GAP_MS
from dealflow.operators import conversions, payloads, redirects
from dealflow.operators.pageviews import (
    ENGAGEMENT_COLUMNS,
    outbound_flags,
    scroll_sample_pct,
    tracked_click,
)
from dealflow.sources.schemas import AUDIENCE_STATS, PAGE_SESSIONS, PAYLOAD_COLUMNS, SESSION_COLUMNS
from dealflow.sources.snapshots import PartitionedTable, SnapshotStore, cut_lineage
from dealflow.streaming import state_folds

# The fold functions run on Python workers, which need not have this package installed: ship
# them by value with each job.
cloudpickle.register_pickle_by_value(state_folds)


def _above_watermark(condition, ts: str = "ts"):
    """A filter that stays above the watermark node.

    Lateness is judged over every event, so the watermark must see rows a later filter drops.
    Catalyst pushes filters that do not reference the event-time column below the watermark;
    tying the condition to ``ts`` in one predicate keeps it where it is written.
    """
    return F.when(F.col(ts).isNotNull(), condition).otherwise(F.lit(False))


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


_STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
_MERGE_BEFORE_SHUFFLE = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def _start_with(settings: dict[str, str], spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start a query under session settings of its own; a query keeps those it was started with."""
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return _start(writer, trigger)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


# ---------------------------------------------------------------------------------------------
# Clicks
# ---------------------------------------------------------------------------------------------

def stream_click_log(requests: DataFrame, links: DataFrame, log_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Resolve incoming requests and append their clicks to the click log.

    Each micro-batch is resolved against the static catalog and appended through an anti-join
    with the parts of the log that its ids fall into; the click id is derived from the request id,
    so a repeated request in a later batch, or a replayed batch after a failure, adds nothing.
    """
    from dealflow.plans.jobs import append_clicks

    def write(batch: DataFrame, batch_id: int) -> None:
        append_clicks(batch.sparkSession, redirects.click_log_append(batch, links), log_path)

    return _start(requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def stream_click_stats(clicks: DataFrame, links: DataFrame, out_dir: str, checkpoint: str, length: str = "24 hours",
                       slide: str = "1 hour", lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Clicks per stored network over sliding windows of ``created_at``.

    Window counts are kept in state until the watermark closes the window; every changed count
    replaces the stored one (see :func:`read_click_windows`).
    """
    joined = clicks.withWatermark("created_at", lateness).join(links.select("slug", "network"), "slug", "inner")
    counts = joined.groupBy(F.window("created_at", length, slide), "network").agg(F.count(F.lit(1)).alias("clicks"))
    rows = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "network", "clicks")

    writer = rows.writeStream.outputMode("update").foreachBatch(_store_latest(out_dir, "click_windows", CLICK_WINDOW_KEY)).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


CLICK_WINDOW_KEY = ["window_start", "network"]
CLICK_WINDOWS = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
                            StructField("network", StringType()), StructField("clicks", LongType())])
LATEST_PARTS = 8


def _latest_table(spark: SparkSession, out_dir: str, name: str, key: list[str]) -> PartitionedTable:
    return PartitionedTable(SnapshotStore(spark, out_dir), name, key, LATEST_PARTS)


def _store_latest(out_dir: str, name: str, key: list[str]):
    """A micro-batch writer that keeps the latest row of every key.

    Changed rows replace the stored ones in the parts they belong to, so reading the current values
    takes the same few files after any number of batches. A replayed batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:08d}"
        table = _latest_table(batch.sparkSession, out_dir, name, key)
        if table.holds(version):
            return
        changed = cut_lineage(batch)
        touched = [row["part"] for row in changed.select(table.part().alias("part")).distinct().collect()]
        both = table.read(changed.schema, touched).withColumn("_new", F.lit(0)).unionByName(changed.withColumn("_new", F.lit(1)))
        latest = both.groupBy(*key).agg(F.max_by(F.struct(*[c for c in changed.columns if c not in key]), "_new").alias("v"))
        table.replace(latest.select(*key, "v.*").select(*changed.columns), version)

    return write


def read_click_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The window counts kept by :func:`stream_click_stats`."""
    return _latest_table(spark, out_dir, "click_windows", CLICK_WINDOW_KEY).read(CLICK_WINDOWS)


# ---------------------------------------------------------------------------------------------
# Sessions and engagement
# ---------------------------------------------------------------------------------------------

def stream_sessions(events: DataFrame, out_path: str, checkpoint: str, lateness: str = "1 hour",
                    gap_ms: int = SESSION_GAP_MS, trigger: dict | None = None) -> StreamingQuery:
    """Closed activity sessions per device, emitted once the watermark passes their end.

    ``session_window`` merges rows exactly ``gap`` apart, while a session here continues only
    while the gap is strictly shorter; a gap one microsecond shorter gives that rule.

    Rows are spread by event id when repeats are dropped. Each task then merges its own rows into
    partial sessions, and only those meet by device, so a busy device is not the work of one task.
    """
    acts = (events.withWatermark("ts", lateness)
            .where(_above_watermark(F.col("kind").isin("load", "flush") & F.col("device_id").isNotNull()))
            .dropDuplicatesWithinWatermark(["event_id"]))
    gap = f"{gap_ms * 1000 - 1} microseconds"
    sessions = acts.groupBy("device_id", F.session_window("ts", gap)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("activity_rows"))
    out = sessions.select("device_id", "session_start", "session_end", "activity_rows")
    writer = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", out_path)
    return _start_with(_MERGE_BEFORE_SHUFFLE, events.sparkSession, writer, trigger)


SNAPSHOT_OUT = StructType([
    StructField("event_id", LongType()), StructField("page_view_id", StringType()), StructField("seq", LongType()),
    StructField("ts_us", LongType()), StructField("flush_reason", StringType()),
    StructField("duration_ms", LongType()), StructField("visible_ms", LongType()),
    StructField("max_scroll_pct", LongType()), StructField("click_any", BooleanType()),
    StructField("click_counts", StringType()), StructField("whatsapp_clicks", LongType()),
    StructField("instagram_clicks", LongType()), StructField("external_redirects", LongType()),
    StructField("redirected_to_whatsapp", BooleanType()), StructField("redirected_to_instagram", BooleanType()),
    StructField("closed", BooleanType())])


def stream_page_view_state(events: DataFrame, out_path: str, checkpoint: str, lateness: str = "1 hour",
                           trigger: dict | None = None, retention: str = "30 days", groups: int = 4096) -> StreamingQuery:
    """Running engagement per page view; one cumulative snapshot per load or flush row.

    Rows are buffered in the page view's state until the watermark passes them and are then
    folded in ``seq`` order, so arrival order does not matter. A closing flush does not end the
    page view: its small summary is kept for ``retention`` after its newest row, so a flush after
    hours of silence still gives a snapshot and old page views leave the state.

    The state is kept by groups of page views, as each access to it costs much more than a row. A
    group's rows are held in memory at once, so ``groups`` should grow with the site; it cannot be
    changed between runs that share a checkpoint.

    Events are shuffled once, to their group, with only the values that engagement is made of.
    Copies of an event meet in the group's state and count once.
    """
    outbound = outbound_flags()
    rows = events.withWatermark("ts", lateness).withColumns({
        "view_group": F.pmod(F.xxhash64("page_view_id"), F.lit(groups)), "ts_us": F.unix_micros("ts"),
        "scroll_pct": scroll_sample_pct(), "track": F.when(tracked_click(), F.col("track")),
        "whatsapp": outbound["wa"], "instagram": outbound["ig"], "telegram": outbound["tg"],
    }).select("view_group", "ts", *state_folds.EVENT_COLUMNS)
    snaps = rows.groupBy("view_group").transformWithState(
        state_folds.PageViewEngagement(_seconds(retention) * 1000), SNAPSHOT_OUT, "append", "EventTime")
    out = snaps.select(
        "event_id", "page_view_id", "seq", F.timestamp_micros("ts_us").alias("ts"), "flush_reason",
        "duration_ms", "visible_ms", F.col("max_scroll_pct").cast("int").alias("max_scroll_pct"), "click_any",
        F.from_json("click_counts", "map<string,bigint>").alias("click_counts"),
        *ENGAGEMENT_COLUMNS[6:])
    writer = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", out_path)
    return _start_with(_STATE_ON_DISK, events.sparkSession, writer, trigger)


def _cooled_down(clicks: Column, ms: int) -> Column:
    """The clicks, of an array in order, that come at least ``ms`` after the last accepted one."""
    def add(accepted: Column, click: Column) -> Column:
        since = F.unix_micros(click["ts"]) - F.unix_micros(F.element_at(accepted, -1)["ts"])
        return F.when(since < ms * 1000, accepted).otherwise(F.concat(accepted, F.array(click)))

    return F.aggregate(F.slice(clicks, 2, F.size(clicks)), F.slice(clicks, 1, 1), add)


def stream_click_cooldown(events: DataFrame, out_path: str, checkpoint: str, ms: int = CLICK_COOLDOWN_MS,
                          lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """The click cooldown across micro-batches; accepted clicks are appended with the attribution columns.

    A click at least ``ms`` after the one before it with the same key is accepted whatever came
    earlier. So clicks are gathered in bursts, which are session windows with a gap of ``ms``, and
    each burst is gone through in ``(ts, seq)`` order once the watermark has passed it. Copies of a
    click fall into the same burst, which holds each click once. A click comes too late once a burst
    that ends with it would have been gone through.
    """
    clicks = events.withWatermark("ts", lateness).where(
        _above_watermark((F.col("kind") == "click") & F.col("meta_event").isNotNull()))
    attributed = clicks.select(
        "event_id", "page_view_id", "seq", "ts", F.col("meta_event").alias("event_type"),
        conversions.collapse_ws(F.coalesce(conversions.first_non_empty(
            F.col("aria_label"), F.col("inner_text"), F.col("text_content")), F.lit(""))).alias("button_text"),
        conversions.source_section().alias("source_section"), "href", "page_url")
    bursts = attributed.groupBy("page_view_id", "event_type", "source_section", "button_text", F.coalesce("href", F.lit("")).alias("_href"),
                                F.session_window("ts", f"{max(ms, 1)} milliseconds")) \
        .agg(F.collect_set(F.struct("ts", "seq", "event_id", "href", "page_url")).alias("clicks"))
    accepted = bursts.withColumn("click", F.explode(_cooled_down(F.array_sort("clicks"), ms))) \
        .select("page_view_id", "event_type", "source_section", "button_text", "click.*").select(*conversions.CLICK_COLUMNS)
    writer = accepted.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", out_path)
    return _start_with(_STATE_ON_DISK, events.sparkSession, writer, trigger)


def stream_once_events(events: DataFrame, out_path: str, checkpoint: str, lateness: str = "1 hour",
                       horizon: str = "24 hours", trigger: dict | None = None) -> StreamingQuery:
    """PageView, ViewContent and scroll milestones, each emitted once per page view.

    De-duplication state lives for the watermark delay, ``lateness`` plus ``horizon`` (longer
    than a page view lasts), so a repeated or later qualifying row never emits a second event.
    """
    delay = f"{_seconds(lateness) + _seconds(horizon)} seconds"
    ev = events.withWatermark("ts", delay)
    pct = conversions.milestone_pct()
    names = (F.when(F.col("kind") == "load",
                    F.when(F.col("page_type") == "landing", F.array(F.lit("PageView"), F.lit("ViewContent")))
                    .otherwise(F.array(F.lit("PageView"))))
             .when(F.col("kind").isin("scroll", "resize"),
                   F.when(pct >= 90, F.array(F.lit("Scroll50"), F.lit("Scroll90")))
                   .when(pct >= 50, F.array(F.lit("Scroll50")))))
    candidates = ev.where(names.isNotNull()).select("page_view_id", F.explode(names).alias("event_name"),
                                                    "event_id", "ts")
    once = candidates.dropDuplicatesWithinWatermark(["page_view_id", "event_name"])
    writer = once.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", out_path)
    return _start(writer, trigger)


def _seconds(duration: str) -> int:
    n, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
    return int(n) * scale[unit.rstrip("s")]


# ---------------------------------------------------------------------------------------------
# Payloads and audience
# ---------------------------------------------------------------------------------------------

def _page_session_table(spark: SparkSession, store_root: str, parts: int) -> PartitionedTable:
    return PartitionedTable(SnapshotStore(spark, store_root), "page_sessions_state", ["page_view_id"], parts)


def stream_page_view_upsert(beacons: DataFrame, start: DataFrame, store_root: str, checkpoint: str,
                            trigger: dict | None = None, parts: int = 64) -> StreamingQuery:
    """Keep the page-session table current from the payload stream.

    Each micro-batch is ingested (rejects quarantined) and upserted into the parts of the table
    that hold its page views; the new parts are then published as the version of that batch id. The
    table keeps the arrival sequence of the payload it holds, so a payload that arrives in a later
    batch but was sent earlier does not overwrite a newer one. A replayed batch finds its version
    already published and leaves it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"batch-{batch_id:08d}"
        table = _page_session_table(spark, store_root, parts)
        if table.holds(version):
            return
        if not table.paths():
            table.replace(start.select(*SESSION_COLUMNS, *[F.lit(None).cast("long").alias(c) for c in _ARRIVALS]), "start")
        parsed = cut_lineage(payloads.parse_beacons(batch))
        rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
            "arrival_seq", "received_at", "body", "reject_reason")
        table.store.publish(rejects, "beacon_rejects", version)
        accepted = parsed.where(F.col("reject_reason").isNull()).drop("body", "reject_reason")
        touched = [row["part"] for row in accepted.select(table.part().alias("part")).distinct().collect()]
        table.replace(_upsert_arrivals(table.read(PAGE_SESSIONS_STATE, touched), accepted), version)

    writer = beacons.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# Sequence numbers of the payload a stored row holds and of its page view's earliest payload.
_ARRIVALS = ["_arrival_seq", "_first_seq"]
PAGE_SESSIONS_STATE = StructType([*PAGE_SESSIONS.fields, *[StructField(c, LongType()) for c in _ARRIVALS]])


def _upsert_arrivals(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored rows with the newest payload of each page view, whatever order the payloads came in."""
    values = [c for c in PAYLOAD_COLUMNS if c != "page_view_id"]
    latest = accepted.groupBy("page_view_id").agg(
        F.max_by(F.struct(*values, "arrival_seq"), F.col("arrival_seq")).alias("b"),
        F.min_by(F.struct("arrival_seq", "received_at"), F.col("arrival_seq")).alias("first"))
    joined = current.alias("s").join(latest.alias("n"), "page_view_id", "full")
    stored = F.col("s.created_at").isNotNull()
    original = stored & F.col("s._first_seq").isNull()
    newer = F.col("n.b").isNotNull() & (F.col("s._arrival_seq").isNull()
                                        | (F.col("n.b.arrival_seq") > F.col("s._arrival_seq")))
    earlier = F.col("n.first").isNotNull() & (F.col("n.first.arrival_seq") < F.col("s._first_seq"))
    created = (F.when(original, F.col("s.created_at"))
               .when(~stored | earlier, F.col("n.first.received_at"))
               .otherwise(F.col("s.created_at")))
    first_seq = F.when(original, F.lit(None).cast("long")).otherwise(
        F.least(F.col("s._first_seq"), F.col("n.first.arrival_seq")))
    return joined.select(
        "page_view_id", *[F.when(newer, F.col(f"n.b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in values],
        created.alias("created_at"), F.when(newer, F.col("n.b.arrival_seq")).otherwise(F.col("s._arrival_seq")).alias("_arrival_seq"),
        first_seq.alias("_first_seq"))


def read_page_sessions(spark: SparkSession, store_root: str, parts: int = 64) -> DataFrame | None:
    """The page-session table kept by :func:`stream_page_view_upsert`; None before its first batch."""
    table = _page_session_table(spark, store_root, parts)
    return table.read(PAGE_SESSIONS_STATE).select(*SESSION_COLUMNS) if table.paths() else None


AUDIENCE_VALUES = ["total_members", "whatsapp_members", "telegram_members", "status", "updated_at"]


def stream_audience_latest(audience: DataFrame, out_dir: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Latest report per audience id, emitted for the ids that changed at each trigger.

    The running ``max_by`` on ``updated_at`` is the state, so a report that arrives late never
    replaces a newer one. Production runs use ``trigger={"processingTime": "5 minutes"}``.
    """
    latest = audience.groupBy("id").agg(F.max_by(F.struct(*AUDIENCE_VALUES), F.col("updated_at")).alias("r")) \
        .select("id", *[F.col(f"r.{c}").alias(c) for c in AUDIENCE_VALUES])

    writer = latest.writeStream.outputMode("update").foreachBatch(_store_latest(out_dir, "audience", ["id"])) \
        .option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_audience(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest report of every audience, as kept by :func:`stream_audience_latest`."""
    return _latest_table(spark, out_dir, "audience", ["id"]).read(AUDIENCE_STATS).select("id", *AUDIENCE_VALUES)
