"""Reports over the stored page-session table (one row per page view)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import LOCAL_ZONE
from dealflow.functions.timeparts import local_date
from dealflow.operators.ordered import DAY_US, carry_last

CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]


def utm_campaign_performance(sessions: DataFrame) -> DataFrame:
    """Page views, visitors, WhatsApp redirects and mean foreground time per UTM campaign."""
    return sessions.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if(F.coalesce(F.col("redirected_to_whatsapp"), F.lit(False))).alias("whatsapp_redirects"),
        F.avg("visible_ms").alias("avg_visible_ms"))


def session_summary(sessions: DataFrame) -> DataFrame:
    """Per visitor session: page views, first and last creation, total time, scroll, conversion."""
    return sessions.groupBy("visitor_id", "session_id").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("total_duration_ms"),
        F.max("max_scroll_pct").alias("max_scroll_pct"),
        F.coalesce(F.bool_or(F.col("redirected_to_whatsapp")), F.lit(False)).alias("converted"))


def daily_unique_visitors(sessions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Exact distinct visitors and page views per local day."""
    return sessions.groupBy(local_date(F.col("created_at"), zone).alias("visit_date")).agg(
        F.count_distinct("visitor_id").alias("visitors"), F.count(F.lit(1)).alias("page_views"))


def approx_daily_visitors(sessions: DataFrame, zone: str = LOCAL_ZONE, rsd: float = 0.01) -> DataFrame:
    """Distinct visitors per local day estimated with HyperLogLog++ (fixed-size state per day,
    merged map-side, so cost does not grow with the number of visitors)."""
    return sessions.groupBy(local_date(F.col("created_at"), zone).alias("visit_date")).agg(
        F.approx_count_distinct("visitor_id", rsd).alias("approx_visitors"))


def page_session_funnel_by_campaign(sessions: DataFrame, pixel_events: DataFrame) -> DataFrame:
    """Per UTM campaign, the stored page views that reached each scroll milestone and a WhatsApp lead.

    Events are first reduced to one row per page view, so repeated events change nothing.
    """
    reached = pixel_events.where(F.col("event_name").isin("Scroll50", "Scroll90", "Lead")).groupBy("page_view_id").agg(
        *[F.bool_or(F.col("event_name") == name).alias(name) for name in ("Scroll50", "Scroll90", "Lead")])
    return sessions.select("page_view_id", "utm_campaign").join(reached, "page_view_id", "left").groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("page_views"), F.count_if("Scroll50").alias("scrolled_50"),
        F.count_if("Scroll90").alias("scrolled_90"), F.count_if("Lead").alias("leads"))


def lead_touch_attribution(sessions: DataFrame) -> DataFrame:
    """WhatsApp redirects credited to the first and to the last campaign touch of their visitors.

    A touch is a page view with a UTM source, medium or campaign; only touches up to the redirect's
    own page view count. Redirects without a touch are credited to the row of three nulls.
    """
    visitor = F.coalesce(F.concat(F.lit("v:"), "visitor_id"), F.concat(F.lit("p:"), "page_view_id"))
    touch = F.when(F.coalesce(*CAMPAIGN).isNotNull(), F.struct(*CAMPAIGN))
    views = sessions.select(visitor.alias("_visitor"), "created_at", "page_view_id", touch.alias("_touch"),
                            F.coalesce("redirected_to_whatsapp", F.lit(False)).alias("_converted"))
    first = views.groupBy("_visitor").agg(
        F.min_by("_touch", F.when(F.col("_touch").isNotNull(), F.struct("created_at", "page_view_id"))).alias("_first"))
    touched = carry_last(views, "_visitor", ["created_at", "page_view_id"], F.floor(F.unix_micros("created_at") / DAY_US),
                         {"_latest": F.col("_touch")})
    # With a touch so far, the visitor's very first touch is among them.
    credits = touched.where("_converted").join(first, "_visitor").select(F.explode(F.array(
        F.struct(F.when(F.col("_latest").isNotNull(), F.col("_first")).alias("touch"), F.lit(1).alias("f"), F.lit(0).alias("l")),
        F.struct(F.col("_latest").alias("touch"), F.lit(0).alias("f"), F.lit(1).alias("l")))).alias("credit"))
    return credits.groupBy(*[F.col(f"credit.touch.{c}").alias(c) for c in CAMPAIGN]).agg(
        F.sum("credit.f").alias("first_touch"), F.sum("credit.l").alias("last_touch"))


def visitor_retention(sessions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Visitors of each weekly cohort who come back in later weeks; weeks start on Monday.

    A visitor is reduced to the set of their weeks, which the calendar bounds.
    """
    day = local_date(F.col("created_at"), zone)
    weeks = sessions.where("visitor_id is not null").select("visitor_id", F.date_sub(day, F.weekday(day)).alias("week")) \
        .groupBy("visitor_id").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")) \
        .agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


# Reference SQL (DuckDB).
PAGE_SESSION_FUNNEL_BY_CAMPAIGN_SQL = """
SELECT utm_campaign, count(*)::BIGINT AS page_views,
       count(*) FILTER (WHERE page_view_id IN (SELECT page_view_id FROM pixel_events WHERE event_name = 'Scroll50'))::BIGINT AS scrolled_50,
       count(*) FILTER (WHERE page_view_id IN (SELECT page_view_id FROM pixel_events WHERE event_name = 'Scroll90'))::BIGINT AS scrolled_90,
       count(*) FILTER (WHERE page_view_id IN (SELECT page_view_id FROM pixel_events WHERE event_name = 'Lead'))::BIGINT AS leads
FROM page_sessions GROUP BY 1
"""

LEAD_TOUCH_ATTRIBUTION_SQL = """
WITH s AS (SELECT *, coalesce('v' || visitor_id, 'p' || page_view_id) AS who FROM page_sessions),
touches AS (SELECT * FROM s WHERE coalesce(utm_source, utm_medium, utm_campaign) IS NOT NULL),
pairs AS (
  SELECT c.page_view_id, t.page_view_id AS touch,
         row_number() OVER (PARTITION BY c.page_view_id ORDER BY t.created_at, t.page_view_id) AS a,
         row_number() OVER (PARTITION BY c.page_view_id ORDER BY t.created_at DESC, t.page_view_id DESC) AS z
  FROM s c LEFT JOIN touches t ON t.who = c.who AND (t.created_at, t.page_view_id) <= (c.created_at, c.page_view_id)
  WHERE c.redirected_to_whatsapp)
SELECT t.utm_source, t.utm_medium, t.utm_campaign, count(*) FILTER (WHERE a = 1)::BIGINT AS first_touch,
       count(*) FILTER (WHERE z = 1)::BIGINT AS last_touch
FROM pairs LEFT JOIN touches t ON t.page_view_id = pairs.touch WHERE a = 1 OR z = 1 GROUP BY 1, 2, 3
"""

VISITOR_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT visitor_id, date_trunc('week', created_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS week
               FROM page_sessions WHERE visitor_id IS NOT NULL),
cohorts AS (SELECT visitor_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*)::BIGINT AS visitors,
       any_value(cohort_size)::BIGINT AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM weeks JOIN cohorts USING (visitor_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

UTM_CAMPAIGN_PERFORMANCE_SQL = """
SELECT utm_source, utm_medium, utm_campaign, count(*)::BIGINT AS page_views,
       count(DISTINCT visitor_id)::BIGINT AS visitors,
       count(*) FILTER (WHERE redirected_to_whatsapp)::BIGINT AS whatsapp_redirects,
       avg(visible_ms)::DOUBLE AS avg_visible_ms
FROM page_sessions GROUP BY 1, 2, 3
"""

SESSION_SUMMARY_SQL = """
SELECT visitor_id, session_id, count(*)::BIGINT AS page_views, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       max(max_scroll_pct) AS max_scroll_pct, coalesce(bool_or(redirected_to_whatsapp), false) AS converted
FROM page_sessions GROUP BY 1, 2
"""

DAILY_UNIQUE_VISITORS_SQL = """
SELECT (created_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS visit_date,
       count(DISTINCT visitor_id)::BIGINT AS visitors, count(*)::BIGINT AS page_views
FROM page_sessions GROUP BY 1
"""
