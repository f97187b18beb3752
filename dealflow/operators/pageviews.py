"""Page-view engagement from raw browser events.

Events arrive with repeats (same ``event_id``). Order-free per-page-view results (first load,
scroll depth, click counts) de-duplicate by ``event_id`` and aggregate partially before their
shuffle (:func:`unique_events`), so a page view with a huge share of events is pre-reduced on
every partition. Ordered results (visibility time, cumulative snapshots) need each page view's
rows in ``seq`` order: :func:`distinct_events` shuffles the log once by ``page_view_id`` and the
running windows that follow reuse that partitioning.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import SESSION_GAP_MS
from dealflow.functions.text import empty_to_null
from dealflow.operators.ordered import HOUR_US, carry_last
from dealflow.sources.snapshots import cut_lineage

CONTEXT_COLUMNS = ["page_path", "page_url", "referrer", "user_agent", "language", "timezone",
                   "screen_w", "screen_h", "viewport_w", "viewport_h"]
UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]
OUTBOUND_COLUMNS = ["whatsapp_clicks", "instagram_clicks", "external_redirects",
                    "redirected_to_whatsapp", "redirected_to_instagram"]
ENGAGEMENT_COLUMNS = ["flush_reason", "duration_ms", "visible_ms", "max_scroll_pct", "click_any", "click_counts",
                      *OUTBOUND_COLUMNS, "closed"]
CLOSING_REASONS = ("pagehide", "beforeunload")


def empty_counts() -> Column:
    """An empty ``map<string, bigint>``."""
    return F.create_map().cast("map<string,bigint>")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events without repeats, hash-partitioned by page view, for the ordered (window) steps
    that follow and reuse that partitioning."""
    return events.repartition("page_view_id").dropDuplicates(["page_view_id", "event_id"])


LOAD_CONTEXT = ("page_url", "referrer", "user_agent", "language", "timezone", "screen_w", "screen_h",
                "viewport_w", "viewport_h")
SCROLL_COLUMNS = ("scroll_top", "scroll_height", "viewport_h")
CLICK_COLUMNS = ("track", "href", "is_whatsapp_link")


def unique_events(events: DataFrame, *columns: str) -> DataFrame:
    """Events without repeats, spread by ``event_id``, for order-free per-page-view aggregates.

    Only ``event_id``, ``page_view_id``, ``kind`` and the named columns are read and shuffled.

    Rows sharing an ``event_id`` are whole copies, so a plain ``distinct`` removes them; it is a
    hash aggregate on the row (``dropDuplicates`` would keep every other column with ``first``
    and fall back to a sort-based aggregate). Grouping the result by page view aggregates
    partially on every partition before the shuffle, so a page view holding a large share of
    all events never lands whole in one task.
    """
    return events.select("event_id", "page_view_id", "kind", *columns).distinct()


def first_loads(events: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each page view's load row with the lowest ``seq`` (page views without one are absent).

    Copies of an event do no harm here, so they are not removed first.
    """
    loads = events.where(F.col("kind") == "load")
    return loads.groupBy("page_view_id").agg(F.min_by(F.struct(*columns), F.struct("seq", "event_id")).alias("l")) \
        .select("page_view_id", "l.*")


def url_path(url: Column) -> Column:
    """Part of a URL after the host up to ``?`` or ``#`` (empty when there is none)."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)


def page_context(events: DataFrame) -> DataFrame:
    """Context columns of each page view, from its first load row."""
    loads = first_loads(events, *LOAD_CONTEXT)
    return loads.select("page_view_id", *context_columns())


def context_columns() -> list[Column]:
    """The context columns of a first-load row."""
    def size(c: str) -> Column:
        return F.when(F.col(c) == 0, F.lit(None)).otherwise(F.col(c)).alias(c)

    return [
        url_path(F.col("page_url")).alias("page_path"), F.col("page_url"),
        *[empty_to_null(F.col(c)).alias(c) for c in ("referrer", "user_agent", "language", "timezone")],
        *[size(c) for c in ("screen_w", "screen_h", "viewport_w", "viewport_h")]]


# ---------------------------------------------------------------------------------------------
# UTM parameters
# ---------------------------------------------------------------------------------------------

def _strict_decode(raw: Column, plus_is_space: bool) -> Column:
    """Percent-decode as UTF-8; null on a malformed escape or invalid UTF-8."""
    src = raw if plus_is_space else F.regexp_replace(raw, r"\+", "%2B")
    dec = F.try_url_decode(src)
    bad_utf8 = dec.contains("\ufffd") & ~raw.contains("\ufffd")
    return F.when(bad_utf8, F.lit(None)).otherwise(dec)


def utm_values(url: Column) -> Column:
    """Struct of the five UTM values of a URL's query string.

    Pieces split on ``&`` and then ``=`` (only the second part is the value) apply left to right;
    the last occurrence wins, an empty value resets to null, and a piece that cannot be decoded
    stops parsing.
    """
    q = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    has_q = F.coalesce(url.rlike(r"^[^?#]*\?"), F.lit(False))
    init = F.struct(F.lit(False).alias("stop"),
                    *[F.lit(None).cast("string").alias(k) for k in UTM_KEYS])

    def step(acc: Column, piece: Column) -> Column:
        parts = F.split(piece, "=")
        key = _strict_decode(F.try_element_at(parts, F.lit(1)), plus_is_space=False)
        val = _strict_decode(F.coalesce(F.get(parts, 1), F.lit("")), plus_is_space=True)
        bad = key.isNull() | val.isNull()
        new_val = F.when(val == "", F.lit(None)).otherwise(val)
        updated = F.struct(F.lit(False).alias("stop"),
                           *[F.when(key == k, new_val).otherwise(acc[k]).alias(k) for k in UTM_KEYS])
        stopped = F.struct(F.lit(True).alias("stop"), *[acc[k].alias(k) for k in UTM_KEYS])
        return F.when(acc["stop"], acc).when(bad, stopped).otherwise(updated)

    folded = F.aggregate(F.split(q, "&"), init, step)
    return F.when(has_q, folded).otherwise(init)


def utm_attribution(events: DataFrame) -> DataFrame:
    """The five UTM parameters of each page view's landing URL."""
    loads = first_loads(events, "page_url")
    return loads.select("page_view_id", utm_values(F.col("page_url")).alias("u")) \
        .select("page_view_id", *[F.col("u")[k].alias(k) for k in UTM_KEYS])


# ---------------------------------------------------------------------------------------------
# Traffic segments
# ---------------------------------------------------------------------------------------------

def traffic_segments(events: DataFrame, invite_url: str = "https://chat.whatsapp.example/INVITE") -> DataFrame:
    """In-app browser and Android flags of each page view and the group-join retry link."""
    loads = first_loads(events, "user_agent")
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    in_app = ua.contains("Instagram") | ua.contains("FBAN") | ua.contains("FBAV") | ua.contains("FB_IAB")
    android = ua.contains("Android")
    bare = re.sub(r"^https?://", "", invite_url)
    intent = f"intent://{bare}#Intent;scheme=https;package=com.whatsapp;end"
    return loads.select("page_view_id", in_app.alias("in_app"), android.alias("is_android"),
                        F.when(android, F.lit(intent)).otherwise(F.lit(invite_url)).alias("retry_url"))


# ---------------------------------------------------------------------------------------------
# Visitors and sessions
# ---------------------------------------------------------------------------------------------

def visitor_identity(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """A visitor id per page view: a stored id longer than 8 characters, else the latest earlier
    one of the same device, else an id derived from the device (unique per page view without a
    device). Derived ids carry a ``d:``/``p:`` prefix, so they never equal a stored id.

    "Latest earlier stored id" is carried in two levels, as one device may hold a large share
    of all page views: within ``(device, hour of the load)`` by a window, and across hours by a
    small per-bucket summary of the last stored id.
    """
    return identify_visitors(cut_lineage(first_loads(events, *VISITOR_COLUMNS)), bucket_ms)


VISITOR_COLUMNS = ("device_id", "stored_visitor_id", "ts")


def identify_visitors(loads: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """The visitor of each first-load row; see :func:`visitor_identity`. The rows are read twice."""
    valid = F.when(F.length("stored_visitor_id") > 8, F.col("stored_visitor_id"))
    # Page views without a device get a key of their own instead of sharing a null key.
    part = F.coalesce(F.concat(F.lit("d:"), F.col("device_id")), F.concat(F.lit("p:"), F.col("page_view_id")))
    df = loads.withColumns({"_part": part, "_valid": valid,
                            "_b": F.floor(F.unix_micros("ts") / F.lit(bucket_ms * 1000))})
    w_in = Window.partitionBy("_part", "_b").orderBy("ts", "page_view_id").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_earlier_in", F.last("_valid", ignorenulls=True).over(w_in))
    summary = df.groupBy("_part", "_b").agg(
        F.max_by(F.col("_valid"), F.when(F.col("_valid").isNotNull(), F.struct("ts", "page_view_id")))
        .alias("_last_b"))
    w_b = Window.partitionBy("_part").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("_part", "_b", F.last("_last_b", ignorenulls=True).over(w_b).alias("_before"))
    df = df.join(carried, ["_part", "_b"])
    derived_id = F.when(F.col("device_id").isNull(),
                        F.concat(F.lit("p:"), F.sha2(F.col("page_view_id"), 256).substr(1, 32))) \
        .otherwise(F.concat(F.lit("d:"), F.sha2(F.col("device_id"), 256).substr(1, 32)))
    visitor = F.coalesce(F.col("_valid"), F.col("_earlier_in"), F.col("_before"))
    return df.select("page_view_id", "device_id",
                     F.coalesce(visitor, derived_id).alias("visitor_id"),
                     visitor.isNull().alias("derived"))


def gap_sessions(rows: DataFrame, key: str, ts: str, tiebreak: str, gap_ms: int = SESSION_GAP_MS,
                 bucket_ms: int = 3_600_000) -> DataFrame:
    """Number each key's rows into sessions split at gaps of ``gap_ms`` or more.

    Adds ``session_index`` (from 1, in ``(ts, tiebreak)`` order). A single key may hold a large
    share of all rows, so the scan is done in two levels: rows are windowed per ``(key, time
    bucket)``, a small per-bucket summary carries the last time and the session count of the
    previous buckets of the key, and a join on ``(key, bucket)`` combines both. No task ever needs
    all rows of one key.
    """
    bucket_us = bucket_ms * 1000
    gap_us = gap_ms * 1000
    t = F.unix_micros(F.col(ts))
    df = rows.withColumn("_b", F.floor(t / F.lit(bucket_us)))
    w_in = Window.partitionBy(key, "_b").orderBy(ts, tiebreak)
    prev = F.lag(t).over(w_in)
    df = df.withColumn("_inner_start", F.when(prev.isNotNull() & (t - prev >= gap_us), 1).otherwise(0))
    df = df.withColumn("_cum", F.sum("_inner_start").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    summary = df.groupBy(key, "_b").agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum("_inner_start").alias("_inner"))
    w_b = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(w_b)
    summary = summary.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last >= gap_us), 1).otherwise(0))
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_inner") + F.col("_first_start"))
                              .over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = df.join(summary.select(key, "_b", "_first_start", "_offset"), [key, "_b"])
    return out.withColumn("session_index", (F.col("_offset") + F.col("_first_start") + F.col("_cum")).cast("int")) \
        .drop("_b", "_inner_start", "_cum", "_first_start", "_offset")


def session_id(key: Column, index: Column) -> Column:
    return F.concat(F.lit("s:"), F.sha2(F.concat_ws("\u0001", key, index.cast("string")), 256).substr(1, 32))


def activity_rows(events: DataFrame) -> DataFrame:
    """Distinct load and flush rows of page views that have a load row."""
    ev = unique_events(events, "ts")
    return ev.where(F.col("kind").isin("load", "flush")).select("event_id", "page_view_id", "ts")


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each visitor's activity, split at gaps of 30 minutes or more."""
    return _number_sessions(activity_rows(events), visitor_identity(events), gap_ms)


def _number_sessions(activity: DataFrame, visitors: DataFrame, gap_ms: int) -> DataFrame:
    acts = cut_lineage(activity.join(visitors.select("page_view_id", "visitor_id"), "page_view_id"))
    numbered = gap_sessions(acts, "visitor_id", "ts", "event_id", gap_ms)
    return numbered.select("event_id", "page_view_id", "visitor_id", "ts", "session_index",
                           session_id(F.col("visitor_id"), F.col("session_index")).alias("session_id"))


def page_flow(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Moves from page to page within sessions, with entries (null ``from_path``) and exits (null ``to_path``).

    Each page view of a session is one visit, placed at its first activity there.
    """
    place = F.struct("ts", "event_id")
    paths = first_loads(events, "page_url").select(
        "page_view_id", F.coalesce(url_path(F.col("page_url")), F.lit("")).alias("path"))
    visits = sessionize(events, gap_ms).groupBy("session_id", "page_view_id").agg(F.min(place).alias("at")) \
        .join(paths, "page_view_id").select("session_id", "at.ts", "at.event_id", "path")
    moves = carry_last(visits, "session_id", ["ts", "event_id"], F.floor(F.unix_micros("ts") / HOUR_US),
                       {"from_path": F.col("path")}, include_own=False).select("from_path", F.col("path").alias("to_path"))
    exits = visits.groupBy("session_id").agg(F.max_by("path", place).alias("from_path")) \
        .select("from_path", F.lit(None).cast("string").alias("to_path"))
    return moves.unionByName(exits).groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("moves"))


# ---------------------------------------------------------------------------------------------
# Engagement per page view
# ---------------------------------------------------------------------------------------------

def tracked_click() -> Column:
    return (F.col("kind") == "click") & F.coalesce(F.col("track") != "", F.lit(False))


def scroll_sample_pct() -> Column:
    """Scroll depth of a load, scroll or flush row, as the session tracker samples it."""
    d = F.greatest(F.lit(1), F.coalesce(F.col("scroll_height"), F.lit(0)) - F.coalesce(F.col("viewport_h"), F.lit(0)))
    pct = F.round(F.col("scroll_top") / d * 100)
    sample = F.col("kind").isin("load", "scroll", "flush") & F.col("scroll_top").isNotNull()
    return F.when(sample, F.least(F.lit(100), F.greatest(F.lit(0), pct)).cast("int"))


def outbound_flags() -> dict[str, Column]:
    """Whether a row is a tracked click to WhatsApp, Instagram or Telegram."""
    tracked = tracked_click()
    href = F.col("href")
    wa = tracked & F.coalesce(F.col("is_whatsapp_link"), F.lit(False))
    ig = tracked & F.coalesce(href.contains("instagram.com/"), F.lit(False))
    tg = tracked & F.coalesce(href.contains("t.me/") | href.contains("telegram.me/"), F.lit(False))
    return {"wa": wa, "ig": ig, "tg": tg}


def scroll_depth_max(events: DataFrame) -> DataFrame:
    """Deepest sampled scroll percentage of every page view (0 without samples)."""
    return events.groupBy("page_view_id").agg(F.coalesce(F.max(scroll_sample_pct()), F.lit(0)).alias("max_scroll_pct"))


def click_count_map(events: DataFrame) -> DataFrame:
    """Tracked clicks per track name of every page view, and whether any happened."""
    ev = unique_events(events, "track")
    per_track = (ev.where(tracked_click()).groupBy("page_view_id", "track").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("page_view_id").agg(F.map_from_entries(F.collect_list(F.struct("track", "n"))).alias("m")))
    views = ev.select("page_view_id").distinct()
    return views.join(per_track, "page_view_id", "left").select(
        "page_view_id", F.coalesce(F.col("m"), empty_counts()).alias("click_counts"),
        F.col("m").isNotNull().alias("click_any"))


def outbound_click_counts(events: DataFrame) -> DataFrame:
    """WhatsApp, Instagram and external-redirect click counts of every page view."""
    ev = unique_events(events, *CLICK_COLUMNS)
    f = outbound_flags()
    agg = ev.groupBy("page_view_id").agg(
        F.count_if(f["wa"]).alias("whatsapp_clicks"),
        F.count_if(f["ig"]).alias("instagram_clicks"),
        (F.count_if(f["wa"]) + F.count_if(f["ig"]) + F.count_if(f["tg"])).alias("external_redirects"))
    return agg.select("page_view_id", *OUTBOUND_COLUMNS[:3],
                      (F.col("whatsapp_clicks") > 0).alias("redirected_to_whatsapp"),
                      (F.col("instagram_clicks") > 0).alias("redirected_to_instagram"))


def _prefix(col: str, w) -> Column:
    """Sum of ``col`` over the earlier buckets of the window (0 when none)."""
    return F.coalesce(F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


SNAPSHOT_COLUMNS = ("seq", "ts", "visibility", "flush_reason", *SCROLL_COLUMNS, *CLICK_COLUMNS)


def _bucket(rows_per_bucket: int) -> Column:
    return F.floor(F.col("seq") / F.lit(rows_per_bucket))


def _snapshot_rows(unique: DataFrame, rows_per_bucket: int, with_click_counts: bool) -> DataFrame:
    """Load and flush rows with the cumulative engagement of their page view up to that row.

    The running values are computed as a two-level scan so that no task needs all rows of one
    page view: rows are cut into buckets of ``rows_per_bucket`` consecutive ``seq`` values; a
    window per ``(page view, bucket)`` gives the running values inside a bucket; small
    per-bucket summaries, scanned per page view, give what the earlier buckets carry in (the
    load row, the visibility state, the last row before the bucket, running totals and maxima).
    ``unique`` holds events without repeats; it is read several times.
    """
    t = F.unix_micros(F.col("ts"))
    is_load = F.col("kind") == "load"
    tracked = tracked_click()
    f = outbound_flags()
    # The first load row sets the state (null means visible); afterwards only visibility rows change it.
    vis_value = F.when((F.col("kind") == "visibility") & F.col("visibility").isNotNull(), F.struct("seq", "visibility"))
    ev = unique.withColumns({
        "_b": _bucket(rows_per_bucket), "_t": t, "_vis_value": vis_value,
        "_pct": scroll_sample_pct(), "_c": F.when(tracked, 1).otherwise(0),
        "_wa": F.when(f["wa"], 1).otherwise(0), "_ig": F.when(f["ig"], 1).otherwise(0),
        "_tg": F.when(f["tg"], 1).otherwise(0)})
    order = F.struct("seq", "event_id")

    # Level 1: what each bucket holds, reduced map-side.
    buckets = ev.groupBy("page_view_id", "_b").agg(
        F.min(F.when(is_load, F.col("seq"))).alias("_load_seq_b"),
        F.min_by(F.when(is_load, F.col("_t")), F.when(is_load, F.col("seq"))).alias("_load_t_b"),
        F.min_by(F.when(is_load, F.coalesce("visibility", F.lit("visible"))), F.when(is_load, F.col("seq"))).alias("_load_vis_b"),
        F.max_by(F.col("_vis_value"), F.when(F.col("_vis_value").isNotNull(), order)).alias("_last_vis_b"),
        F.max_by(F.col("_t"), order).alias("_last_t_b"),
        F.max("seq").alias("_last_seq_b"))
    pv = Window.partitionBy("page_view_id")
    wb = Window.partitionBy("page_view_id").orderBy("_b")
    carried = buckets.select(
        "page_view_id", "_b",
        F.min("_load_seq_b").over(pv).alias("_load_seq"),
        F.min_by("_load_t_b", "_load_seq_b").over(pv).alias("_load_t"),
        F.min_by("_load_vis_b", "_load_seq_b").over(pv).alias("_load_vis"),
        F.last("_last_vis_b", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_vis_before"),
        F.lag("_last_t_b").over(wb).alias("_prev_t"),
        F.lag("_last_seq_b").over(wb).alias("_prev_seq"))

    # Level 2: running values inside each bucket.
    rows = ev.join(carried, ["page_view_id", "_b"])
    w = Window.partitionBy("page_view_id", "_b").orderBy("seq", "event_id")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def state(latest: Column) -> Column:
        return F.when(latest["seq"] > F.col("_load_seq"), latest["visibility"]).otherwise(F.coalesce("_load_vis", F.lit("visible")))

    latest = F.coalesce(F.last("_vis_value", ignorenulls=True).over(run), F.col("_vis_before"))
    rows = rows.withColumn("_latest_vis", latest).withColumn("_state", state(F.col("_latest_vis")))
    prev_t = F.coalesce(F.lag("_t").over(w), F.col("_prev_t"))
    prev_seq = F.coalesce(F.lag("seq").over(w), F.col("_prev_seq"))
    prev_state = F.coalesce(F.lag("_state").over(w), state(F.col("_vis_before")))
    counted = (prev_seq >= F.col("_load_seq")) & (prev_state != "hidden") & (F.col("_t") >= prev_t)
    rows = rows.withColumn("_vis_us", F.when(counted, F.col("_t") - prev_t).otherwise(F.lit(0)))
    sums = ["_vis_us", "_c", "_wa", "_ig", "_tg"]
    rows = rows.withColumns({**{f"{c}_in": F.sum(c).over(run) for c in sums},
                             "_pct_in": F.max("_pct").over(run)})

    # Totals of the earlier buckets, from a second small summary.
    totals = rows.groupBy("page_view_id", "_b").agg(*[F.sum(c).alias(f"{c}_b") for c in sums],
                                                    F.max("_pct").alias("_pct_b"))
    before = totals.select("page_view_id", "_b", *[_prefix(f"{c}_b", wb).alias(f"{c}_before") for c in sums],
                           F.max("_pct_b").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_pct_before"))
    is_snap = F.col("kind").isin("load", "flush") & F.col("_load_seq").isNotNull()
    keep = rows.where(is_snap | (tracked if with_click_counts else F.lit(False))) \
        .join(before, ["page_view_id", "_b"])
    total = {c: (F.col(f"{c}_in") + F.col(f"{c}_before")) for c in sums}
    out = keep.withColumns({
        "_is_snap": is_snap,
        "duration_ms": F.floor((F.col("_t") - F.col("_load_t")) / F.lit(1000)).cast("long"),
        "visible_ms": F.floor(total["_vis_us"] / F.lit(1000)).cast("long"),
        "max_scroll_pct": F.coalesce(F.greatest(F.col("_pct_in"), F.col("_pct_before")), F.lit(0)).cast("int"),
        "click_any": total["_c"] > 0,
        "whatsapp_clicks": total["_wa"].cast("long"),
        "instagram_clicks": total["_ig"].cast("long"),
        "external_redirects": (total["_wa"] + total["_ig"] + total["_tg"]).cast("long"),
        "redirected_to_whatsapp": total["_wa"] > 0,
        "redirected_to_instagram": total["_ig"] > 0,
        "closed": (F.col("kind") == "flush") & F.coalesce(F.col("flush_reason").isin(*CLOSING_REASONS), F.lit(False)),
    }).withColumn("flush_reason", F.when(F.col("kind") == "load", F.lit("page_view"))
                  .otherwise(F.coalesce(F.col("flush_reason"), F.lit("scheduled"))))
    return out


def _click_counts(rows: DataFrame) -> DataFrame:
    """``click_counts`` of every snapshot row of :func:`_snapshot_rows` (which also holds the
    tracked click rows): per track, the tracked clicks with ``seq`` up to the snapshot's.

    Snapshots are expanded into one marker per distinct track of their page view; a running
    count per ``(page view, bucket, track)`` plus the counts of the track in earlier buckets
    gives each marker its value.
    """
    clicks = rows.where(~F.col("_is_snap")).select("page_view_id", "_b", F.col("track").alias("_track"), "seq",
                                                   "event_id", F.lit(1).alias("_is_click"))
    tracks = clicks.groupBy("page_view_id").agg(F.collect_set("_track").alias("_tracks"))
    snaps = rows.where(F.col("_is_snap")).select("page_view_id", "_b", "seq", "event_id")
    # The track list reaches the snapshots through the small (page view, bucket) table, so the
    # snapshots themselves are joined on (page view, bucket), never on the page view alone.
    bucket_tracks = snaps.select("page_view_id", "_b").distinct().join(tracks, "page_view_id")
    markers = snaps.join(bucket_tracks, ["page_view_id", "_b"]).select(
        "page_view_id", "_b", F.explode("_tracks").alias("_track"), "seq", "event_id", F.lit(0).alias("_is_click"))
    both = clicks.unionByName(markers)
    w = (Window.partitionBy("page_view_id", "_b", "_track").orderBy("seq", F.col("_is_click").desc(), "event_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = both.withColumn("_n_in", F.sum("_is_click").over(w)).where(F.col("_is_click") == 0)
    per_bucket = both.groupBy("page_view_id", "_track", "_b").agg(F.sum("_is_click").alias("_n_b"))
    wt = Window.partitionBy("page_view_id", "_track").orderBy("_b")
    prefix = per_bucket.select("page_view_id", "_track", "_b", _prefix("_n_b", wt).alias("_n_before"))
    counted = inner.join(prefix, ["page_view_id", "_track", "_b"]).withColumn(
        "_n", (F.col("_n_in") + F.col("_n_before")).cast("long"))
    return counted.where(F.col("_n") > 0).groupBy("event_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_track", "_n"))).cast("map<string,bigint>").alias("click_counts"))


def page_view_snapshots(events: DataFrame, rows_per_bucket: int = 4096) -> DataFrame:
    """One cumulative engagement snapshot per load or flush row of page views with a load."""
    rows = cut_lineage(_snapshot_rows(_stored_by_bucket(events, rows_per_bucket), rows_per_bucket, with_click_counts=True).select(
        "event_id", "page_view_id", "_b", "seq", "ts", "track", "_is_snap", *ENGAGEMENT_COLUMNS[:5],
        *ENGAGEMENT_COLUMNS[6:]))
    counts = _click_counts(rows)
    snaps = rows.where(F.col("_is_snap")).join(counts, "event_id", "left").withColumn(
        "click_counts", F.coalesce(F.col("click_counts"), empty_counts()))
    return snaps.select("event_id", "page_view_id", "seq", "ts", *ENGAGEMENT_COLUMNS)


def _stored_events(events: DataFrame, *more_columns: str) -> DataFrame:
    """Events without repeats, stored once for the ordered steps that read them several times."""
    return cut_lineage(unique_events(events, *SNAPSHOT_COLUMNS, *more_columns))


def _stored_by_bucket(events: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Stored events of which each bucket lies in one part, so it is summed up there and only its summary is shuffled.

    Repeats of an event share its bucket, so removing them takes no other shuffle.
    """
    return _stored_events(events.withColumn("_b", _bucket(rows_per_bucket)).repartition("page_view_id", "_b"), "_b")


def dwell_time(events: DataFrame) -> DataFrame:
    """Time on page and in the foreground per page view, up to its last load or flush."""
    return _last_snapshots(_stored_events(events), "duration_ms", "visible_ms")


def _last_snapshots(unique: DataFrame, *columns: str) -> DataFrame:
    """The named values of each page view's last load or flush row, click maps left out."""
    rows = _snapshot_rows(unique, 4096, with_click_counts=False)
    last = rows.groupBy("page_view_id").agg(F.max_by(F.struct(*columns), F.struct("seq", "event_id")).alias("s"))
    return last.select("page_view_id", "s.*")


def page_session_rows(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The final row of every page view with a load: context, campaign, visitor, session and engagement.

    The event log is read twice: once for the first loads and once for the events without repeats.
    Both are stored, and everything else comes from them.
    """
    unique = _stored_events(events)
    loads = cut_lineage(first_loads(events, *LOAD_CONTEXT, *VISITOR_COLUMNS))
    last = cut_lineage(_last_snapshots(unique, "event_id", "seq", *[c for c in ENGAGEMENT_COLUMNS if c != "click_counts"]))
    clicks = unique.where(tracked_click()).select("page_view_id", "track", F.col("seq").alias("click_seq"))
    counts = (clicks.join(last.select("page_view_id", "seq"), "page_view_id").where("click_seq <= seq")
              .groupBy("page_view_id", "track").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("page_view_id").agg(F.map_from_entries(F.collect_list(F.struct("track", "n"))).alias("click_counts")))
    activity = unique.where(F.col("kind").isin("load", "flush")).select("event_id", "page_view_id", "ts")
    sessions = _number_sessions(activity, identify_visitors(loads), gap_ms).select("event_id", "visitor_id", "session_id")
    described = loads.withColumn("utm", utm_values(F.col("page_url"))).select("page_view_id", *context_columns(), "utm.*").drop("stop")
    return (last.join(described, "page_view_id").join(counts, "page_view_id", "left").join(sessions, "event_id", "left")
            .withColumn("click_counts", F.coalesce("click_counts", empty_counts())))


# Reference SQL (DuckDB) over the distinct events.
_DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM page_events ORDER BY event_id)"

SCROLL_DEPTH_MAX_SQL = f"""
SELECT page_view_id, coalesce(max(CASE WHEN kind IN ('load', 'scroll', 'flush') AND scroll_top IS NOT NULL THEN
    least(100, greatest(0, round(scroll_top / greatest(1, coalesce(scroll_height, 0) - coalesce(viewport_h, 0)) * 100)))
    END), 0)::INTEGER AS max_scroll_pct
FROM {_DISTINCT_EVENTS} GROUP BY page_view_id
"""

OUTBOUND_CLICK_COUNTS_SQL = f"""
WITH flags AS (
  SELECT page_view_id,
         (kind = 'click' AND coalesce(track, '') <> '') AS tracked,
         coalesce(is_whatsapp_link, false) AS wa,
         coalesce(contains(href, 'instagram.com/'), false) AS ig,
         coalesce(contains(href, 't.me/') OR contains(href, 'telegram.me/'), false) AS tg
  FROM {_DISTINCT_EVENTS})
SELECT page_view_id,
       count(*) FILTER (WHERE tracked AND wa)::BIGINT AS whatsapp_clicks,
       count(*) FILTER (WHERE tracked AND ig)::BIGINT AS instagram_clicks,
       (count(*) FILTER (WHERE tracked AND wa) + count(*) FILTER (WHERE tracked AND ig)
        + count(*) FILTER (WHERE tracked AND tg))::BIGINT AS external_redirects,
       count(*) FILTER (WHERE tracked AND wa) > 0 AS redirected_to_whatsapp,
       count(*) FILTER (WHERE tracked AND ig) > 0 AS redirected_to_instagram
FROM flags GROUP BY page_view_id
"""

DWELL_TIME_SQL = f"""
WITH ev AS {_DISTINCT_EVENTS},
loads AS (SELECT page_view_id, min(seq) AS load_seq, arg_min(ts, seq) AS load_ts,
                 arg_min(coalesce(visibility, 'visible'), seq) AS load_vis
          FROM ev WHERE kind = 'load' GROUP BY 1),
x AS (
  SELECT e.page_view_id, e.seq, e.event_id, e.kind, e.ts, l.load_seq, l.load_ts,
         coalesce(last_value(CASE WHEN e.kind = 'visibility' AND e.seq > l.load_seq THEN e.visibility END IGNORE NULLS)
                  OVER (PARTITION BY e.page_view_id ORDER BY e.seq, e.event_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), l.load_vis) AS vis
  FROM ev e JOIN loads l USING (page_view_id)),
y AS (
  SELECT *, lag(vis) OVER w AS pvis, lag(ts) OVER w AS pts, lag(seq) OVER w AS pseq
  FROM x WINDOW w AS (PARTITION BY page_view_id ORDER BY seq, event_id)),
z AS (
  SELECT *, sum(CASE WHEN pseq >= load_seq AND pvis <> 'hidden' AND ts >= pts THEN epoch_us(ts) - epoch_us(pts)
                     ELSE 0 END)
            OVER (PARTITION BY page_view_id ORDER BY seq, event_id ROWS UNBOUNDED PRECEDING) AS vis_us
  FROM y)
SELECT DISTINCT ON (page_view_id) page_view_id,
       floor((epoch_us(ts) - epoch_us(load_ts)) / 1000)::BIGINT AS duration_ms,
       floor(vis_us / 1000)::BIGINT AS visible_ms
FROM z WHERE kind IN ('load', 'flush') ORDER BY page_view_id, seq DESC, event_id DESC
"""

_FIRST_LOADS = f"""(SELECT DISTINCT ON (page_view_id) * FROM {_DISTINCT_EVENTS} WHERE kind = 'load'
                 ORDER BY page_view_id, seq)"""

PAGE_CONTEXT_SQL = f"""
SELECT page_view_id, regexp_extract(page_url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)?([^?#]*)', 1) AS page_path,
       page_url, nullif(referrer, '') AS referrer, nullif(user_agent, '') AS user_agent,
       nullif(language, '') AS language, nullif(timezone, '') AS timezone,
       nullif(screen_w, 0) AS screen_w, nullif(screen_h, 0) AS screen_h,
       nullif(viewport_w, 0) AS viewport_w, nullif(viewport_h, 0) AS viewport_h
FROM {_FIRST_LOADS}
"""

TRAFFIC_SEGMENTS_SQL = f"""
WITH l AS (SELECT page_view_id, coalesce(user_agent, '') AS ua FROM {_FIRST_LOADS})
SELECT page_view_id,
       contains(ua, 'Instagram') OR contains(ua, 'FBAN') OR contains(ua, 'FBAV') OR contains(ua, 'FB_IAB') AS in_app,
       contains(ua, 'Android') AS is_android,
       CASE WHEN contains(ua, 'Android')
            THEN 'intent://chat.whatsapp.example/INVITE#Intent;scheme=https;package=com.whatsapp;end'
            ELSE 'https://chat.whatsapp.example/INVITE' END AS retry_url
FROM l
"""
