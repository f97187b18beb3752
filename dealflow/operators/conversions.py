"""Ad-pixel conversion events derived from browser events: attributed clicks, the click
cooldown, page-once events, scroll milestones, the click fan-out and the export table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import CLICK_COOLDOWN_MS, LOCAL_ZONE
from dealflow.functions.text import collapse_ws, first_non_empty
from dealflow.functions.timeparts import local_date
from dealflow.operators.pageviews import SCROLL_COLUMNS, unique_events

CLICK_COLUMNS = ["event_id", "page_view_id", "seq", "ts", "event_type", "button_text", "source_section",
                 "href", "page_url"]
_WS_CLASS = r"\p{IsWhite_Space}\uFEFF"


def source_section() -> Column:
    """Section of a clicked element: data-section, else the container's id, first class or tag."""
    cls = F.col("container_class")
    first_class = F.regexp_extract(cls, rf"^([^{_WS_CLASS}]+)", 1)
    return (F.when(F.coalesce(F.col("data_section"), F.lit("")) != "", F.col("data_section"))
            .when(F.col("container_tag").isNull(), F.lit("unknown"))
            .when(F.coalesce(F.col("container_id"), F.lit("")) != "", F.col("container_id"))
            .when(F.coalesce(cls, F.lit("")) != "",
                  F.when(cls.rlike(rf"^[{_WS_CLASS}]"), F.lit("unknown")).otherwise(first_class))
            .otherwise(F.lower(F.col("container_tag"))))


def click_attribution(events: DataFrame) -> DataFrame:
    """Conversion-tracked clicks with normalised button text and source section."""
    clicks = (events.where((F.col("kind") == "click") & F.col("meta_event").isNotNull())
              .dropDuplicates(["event_id"]))
    text = F.coalesce(first_non_empty(F.col("aria_label"), F.col("inner_text"), F.col("text_content")), F.lit(""))
    return clicks.select("event_id", "page_view_id", "seq", "ts", F.col("meta_event").alias("event_type"),
                         collapse_ws(text).alias("button_text"), source_section().alias("source_section"),
                         "href", "page_url")


def apply_cooldown(clicks: DataFrame, ms: int = CLICK_COOLDOWN_MS, bucket_ms: int = 600_000) -> DataFrame:
    """Keep a click when it is its key's first or comes ``ms`` or more after the key's last
    *accepted* click. Dropped clicks do not extend the cooldown, so comparing with the previous
    click alone is wrong.

    A key's clicks are cut into buckets of ``bucket_ms``, so a key that is clicked without pause is
    spread over tasks. What happens in a bucket depends only on the click it accepts first, and
    that is one of its first few. Each bucket therefore lists its jumps: from each click it may
    start with to the last one it then accepts. Following one jump per bucket tells when every
    bucket's predecessor accepted its last click. The result does not depend on ``bucket_ms``.
    """
    if ms <= 0:
        return clicks
    us = ms * 1000
    key = F.struct("page_view_id", "event_type", "source_section", "button_text",
                   F.coalesce(F.col("href"), F.lit("")).alias("href"))
    t = F.unix_micros(F.col("ts"))
    click = F.struct(t.alias("t"), "seq", "event_id", F.struct(*clicks.columns).alias("click"))
    buckets = clicks.groupBy(key.alias("key"), F.floor(t / (bucket_ms * 1000)).alias("bucket")).agg(
        F.array_sort(F.collect_list(click)).alias("clicks"))
    buckets = buckets.withColumn("times", F.array_distinct(F.col("clicks.t")))
    carried = _accepted_before(buckets.select("key", "bucket", "times"), us)
    before = F.coalesce(F.col("before"), F.col("times")[0] - us)
    accepted = F.aggregate("times", F.struct(before.alias("last"), F.array().cast("array<bigint>").alias("kept")), lambda acc, t: (
        F.when(t - acc["last"] >= us, F.struct(t.alias("last"), F.array_append(acc["kept"], t).alias("kept"))).otherwise(acc)))
    # Of clicks at the same time only the first can be accepted.
    kept = F.filter("clicks", lambda click, i: F.array_contains("kept", click["t"])
                    & ((i == 0) | (F.get("clicks", i - 1)["t"] != click["t"])))
    return (buckets.join(carried, ["key", "bucket"], "left").withColumn("kept", accepted["kept"])
            .select(F.explode(kept).alias("c")).select("c.click.*"))


def _accepted_before(buckets: DataFrame, us: int) -> DataFrame:
    """(key, bucket, before): when the key last accepted a click before the bucket.

    Only buckets that begin less than ``us`` after the click before them are listed; the others
    accept their first click in any case. ``times`` are a bucket's click times in order.
    """
    times = F.col("times")
    starts = F.filter(times, lambda t, i: (i == 0) | (F.get(times, i - 1) < times[0] + us - 1))
    jumps = F.transform(starts, lambda start: F.struct(
        start.alias("start"), F.aggregate(times, start - us, lambda last, t: F.when(t - last >= us, t).otherwise(last)).alias("last")))
    order = Window.partitionBy("key").orderBy("bucket")
    rows = buckets.select("key", "bucket", times[0].alias("first"), F.element_at(times, -1).alias("final"), jumps.alias("jumps"))
    apart = F.coalesce(F.col("first") - F.lag("final").over(order) >= us, F.lit(True))
    runs = (rows.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
            .groupBy("key", "run").agg(F.array_sort(F.collect_list(F.struct("bucket", "first", "jumps"))).alias("steps"))
            .where(F.size("steps") > 1))
    start = F.struct((F.col("steps")[0]["first"] - us).alias("last"), F.array().cast("array<bigint>").alias("befores"))

    def follow(acc: Column, step: Column) -> Column:
        jump = F.get(F.filter(step["jumps"], lambda jump: jump["start"] - acc["last"] >= us), F.lit(0))
        return F.struct(F.coalesce(jump["last"], acc["last"]).alias("last"), F.array_append(acc["befores"], acc["last"]).alias("befores"))

    befores = F.aggregate("steps", start, follow)["befores"]
    return runs.select("key", F.explode(F.arrays_zip(F.col("steps.bucket").alias("bucket"), befores.alias("before"))).alias("b")).select(
        "key", "b.bucket", "b.before")


def click_cooldown(events: DataFrame, ms: int = CLICK_COOLDOWN_MS) -> DataFrame:
    """Attributed clicks that survive the cooldown."""
    return apply_cooldown(click_attribution(events), ms).select(*CLICK_COLUMNS)


def milestone_pct() -> Column:
    """Scroll depth as the conversion script samples it (100 on a page that cannot scroll)."""
    d = F.col("scroll_height") - F.coalesce(F.col("viewport_h"), F.lit(0))
    pct = F.round(F.coalesce(F.col("scroll_top"), F.lit(0.0)) / d * 100)
    return F.when(d <= 0, F.lit(100)).otherwise(F.least(F.lit(100), F.greatest(F.lit(0), pct)).cast("int"))


def scroll_milestones(events: DataFrame, marks: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Scroll50/Scroll90 at the first scroll or resize sample reaching the mark."""
    samples = unique_events(events, "seq", "ts", "page_url", *SCROLL_COLUMNS).where(F.col("kind").isin("scroll", "resize")) \
        .withColumn("_pct", milestone_pct())
    payload = F.struct("event_id", "ts", "page_url")
    aggs = [F.min_by(F.when(F.col("_pct") >= m, payload), F.when(F.col("_pct") >= m, F.col("seq"))).alias(f"m{m}")
            for m in marks]
    firsts = samples.groupBy("page_view_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f"Scroll{m}").alias("event_name"), F.col(f"m{m}").alias("hit"),
                              F.lit(m).alias("pct")) for m in marks])
    return (firsts.select("page_view_id", F.explode(rows).alias("r")).where(F.col("r.hit").isNotNull())
            .select("page_view_id", "r.event_name", "r.hit.event_id", "r.hit.ts", "r.hit.page_url",
                    F.col("r.pct").cast("int").alias("scroll_percent")))


def page_once_events(events: DataFrame) -> DataFrame:
    """One PageView per page view with a load row, plus ViewContent on landing pages."""
    loads = unique_events(events, "seq", "ts", "page_url", "page_type").where(F.col("kind") == "load")
    first = loads.groupBy("page_view_id").agg(
        F.min_by(F.struct("event_id", "ts", "page_url", "page_type"), F.col("seq")).alias("l"))
    names = F.when(F.col("l.page_type") == "landing", F.array(F.lit("PageView"), F.lit("ViewContent"))) \
        .otherwise(F.array(F.lit("PageView")))
    return first.select("page_view_id", F.explode(names).alias("event_name"), "l.event_id", "l.ts",
                        "l.page_url", "l.page_type")


def conversion_fanout(events: DataFrame, lead_content_name: str = "WhatsApp Group Join",
                      lead_content_category: str = "Deals", ms: int = CLICK_COOLDOWN_MS) -> DataFrame:
    """Named ad-pixel events of each accepted click (zero, one or two per click)."""
    clicks = click_cooldown(events, ms)
    null = F.lit(None).cast("string")

    def ev(method: str, name: str, base: bool, destination: str, affiliate: str | None = None,
           content: bool = False) -> Column:
        return F.struct(
            F.lit(method).alias("method"), F.lit(name).alias("event_name"),
            (F.col("button_text") if base else null).alias("button_text"),
            (F.col("source_section") if base else null).alias("source_section"),
            (F.col("page_url") if base else null).alias("page_url"),
            (F.unix_millis(F.col("ts")) if base else F.lit(None).cast("long")).alias("epoch_ms"),
            F.lit(destination).alias("destination"),
            (F.lit(affiliate) if affiliate else null).alias("affiliate"),
            (F.lit(lead_content_name) if content else null).alias("content_name"),
            (F.lit(lead_content_category) if content else null).alias("content_category"))

    etype = F.col("event_type")
    fan = (F.when(etype == "whatsapp", F.array(ev("trackCustom", "WhatsAppClick", True, "whatsapp_group"),
                                               ev("track", "Lead", False, "whatsapp", content=True)))
           .when(etype == "telegram", F.array(ev("trackCustom", "TelegramClick", True, "telegram_channel")))
           .when(etype == "offers", F.array(ev("trackCustom", "OfferClick", True, "offers", "amazon"))))
    return clicks.where(fan.isNotNull()).select("event_id", "page_view_id", "ts", F.explode(fan).alias("e")) \
        .select("event_id", "page_view_id", "ts", "e.method", "e.event_name", "e.button_text", "e.source_section",
                "e.page_url", "e.epoch_ms", "e.destination", "e.affiliate", "e.content_name", "e.content_category")


def conversion_event_log(events: DataFrame, view_content_name: str = "Landing",
                         view_content_category: str = "Promocoes Tech", **fanout_args) -> DataFrame:
    """All conversion events as one table ``(page_view_id, ts, method, event_name, params)``."""
    once = page_once_events(events)
    once_params = F.when(
        F.col("event_name") == "ViewContent",
        F.to_json(F.struct(F.lit(view_content_name).alias("content_name"),
                           F.lit(view_content_category).alias("content_category"),
                           F.lit("landing").alias("page_type")))).otherwise(F.lit("{}"))
    part1 = once.select("page_view_id", "ts", F.lit("track").alias("method"), "event_name", once_params.alias("params"))
    ms = scroll_milestones(events)
    part2 = ms.select("page_view_id", "ts", F.lit("trackCustom").alias("method"), "event_name",
                      F.to_json(F.struct("page_url", "scroll_percent",
                                         F.unix_millis(F.col("ts")).alias("timestamp"))).alias("params"))
    fan = conversion_fanout(events, **fanout_args)
    part3 = fan.select("page_view_id", "ts", "method", "event_name",
                       F.to_json(F.struct("button_text", "source_section", "page_url",
                                          F.col("epoch_ms").alias("timestamp"), "destination", "affiliate",
                                          "content_name", "content_category")).alias("params"))
    return part1.unionByName(part2).unionByName(part3)


def with_event_date(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    return log.withColumn("event_date", local_date(F.col("ts"), zone))


def landing_funnel(events: DataFrame) -> DataFrame:
    """Per page type: page views, scroll milestones reached, leads and offer clicks."""
    views = page_once_events(events).where(F.col("event_name") == "PageView").select("page_view_id", "page_type")
    ms = scroll_milestones(events).groupBy("page_view_id").agg(
        F.count_if(F.col("event_name") == "Scroll50").alias("s50"),
        F.count_if(F.col("event_name") == "Scroll90").alias("s90"))
    fan = conversion_fanout(events).groupBy("page_view_id").agg(
        F.count_if(F.col("event_name") == "Lead").alias("leads"),
        F.count_if(F.col("event_name") == "OfferClick").alias("offers"))
    joined = views.join(ms, "page_view_id", "left").join(fan, "page_view_id", "left")
    return joined.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_if(F.col("s50") > 0).alias("scrolled_50"),
        F.count_if(F.col("s90") > 0).alias("scrolled_90"),
        F.count_if(F.col("leads") > 0).alias("leads"),
        F.count_if(F.col("offers") > 0).alias("offer_clicks"))


# Reference SQL (DuckDB) over the distinct events.
_DISTINCT_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM page_events ORDER BY event_id)"

PAGE_ONCE_EVENTS_SQL = f"""
WITH first_load AS (
  SELECT DISTINCT ON (page_view_id) page_view_id, event_id, ts, page_url, page_type
  FROM {_DISTINCT_EVENTS} WHERE kind = 'load' ORDER BY page_view_id, seq)
SELECT page_view_id, 'PageView' AS event_name, event_id, ts, page_url, page_type FROM first_load
UNION ALL
SELECT page_view_id, 'ViewContent', event_id, ts, page_url, page_type FROM first_load WHERE page_type = 'landing'
"""

SCROLL_MILESTONES_SQL = f"""
WITH samples AS (
  SELECT page_view_id, event_id, ts, page_url, seq,
         CASE WHEN scroll_height - coalesce(viewport_h, 0) <= 0 THEN 100
              ELSE least(100, greatest(0, round(coalesce(scroll_top, 0) /
                   (scroll_height - coalesce(viewport_h, 0)) * 100))) END AS pct
  FROM {_DISTINCT_EVENTS} WHERE kind IN ('scroll', 'resize')),
marks AS (SELECT * FROM (VALUES (50), (90)) t(mark))
SELECT DISTINCT ON (page_view_id, mark) page_view_id, 'Scroll' || mark AS event_name, event_id, ts, page_url,
       mark::INTEGER AS scroll_percent
FROM samples JOIN marks ON pct >= mark
ORDER BY page_view_id, mark, seq
"""

# White space as in the Spark expressions: ASCII space class, vertical tab, next line, BOM and
# the Unicode separators.
_SQL_WS = r"[\s\x{0B}\x{85}\x{FEFF}\pZ]"

CLICK_ATTRIBUTION_SQL = f"""
SELECT event_id, page_view_id, seq, ts, meta_event AS event_type,
       regexp_replace(regexp_replace(coalesce(nullif(aria_label, ''), nullif(inner_text, ''), nullif(text_content, ''), ''),
                                     '{_SQL_WS}+', ' ', 'g'), '^ | $', '', 'g') AS button_text,
       CASE WHEN coalesce(data_section, '') <> '' THEN data_section
            WHEN container_tag IS NULL THEN 'unknown'
            WHEN coalesce(container_id, '') <> '' THEN container_id
            WHEN coalesce(container_class, '') <> '' THEN
                 CASE WHEN regexp_matches(container_class, '^{_SQL_WS}') THEN 'unknown'
                      ELSE regexp_extract(container_class, '^([^{_SQL_WS[1:-1]}]+)', 1) END
            ELSE lower(container_tag) END AS source_section,
       href, page_url
FROM {_DISTINCT_EVENTS} WHERE kind = 'click' AND meta_event IS NOT NULL
"""

# The cooldown as a walk: from each key's first click, jump to the first click of the key at
# least 1,200 ms later; the clicks visited are the accepted ones.
CLICK_COOLDOWN_SQL = f"""
WITH RECURSIVE c AS (
  SELECT *, coalesce(href, '') AS hk,
         row_number() OVER (PARTITION BY page_view_id, event_type, source_section, button_text, coalesce(href, '')
                            ORDER BY ts, seq, event_id) AS rn
  FROM ({CLICK_ATTRIBUTION_SQL})),
nxt AS (
  SELECT a.event_id, min(b.rn) AS next_rn
  FROM c a JOIN c b ON a.page_view_id = b.page_view_id AND a.event_type = b.event_type
       AND a.source_section = b.source_section AND a.button_text = b.button_text AND a.hk = b.hk
       AND epoch_us(b.ts) - epoch_us(a.ts) >= 1200000 AND b.rn > a.rn
  GROUP BY a.event_id),
walk AS (
  SELECT c.*, n.next_rn FROM c LEFT JOIN nxt n USING (event_id) WHERE c.rn = 1
  UNION ALL
  SELECT c.*, n.next_rn
  FROM walk w JOIN c ON c.page_view_id = w.page_view_id AND c.event_type = w.event_type
       AND c.source_section = w.source_section AND c.button_text = w.button_text AND c.hk = w.hk
       AND c.rn = w.next_rn
  LEFT JOIN nxt n ON n.event_id = c.event_id)
SELECT event_id, page_view_id, seq, ts, event_type, button_text, source_section, href, page_url FROM walk
"""
