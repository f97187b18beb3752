"""Click log reports: trailing-window counts per network, daily counts and foreign-key checks.

The click log is far larger than the catalog and one popular link can hold a large share of its
rows. Counts are therefore reduced to one row per slug (or slug and day) *before* the join with
the catalog; Catalyst does not push an aggregate below a join by itself. After that the join
input is bounded by the number of links, whatever the skew of the clicks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import LOCAL_ZONE
from dealflow.functions.timeparts import as_utc, local_date, ts_lit


def clamp_hours(hours: int | None) -> int:
    """Null means 24; the value is then clamped to 1..720."""
    return max(1, min(24 if hours is None else int(hours), 720))


def window_cutoff(hours: int | None, as_of: datetime | None) -> Column:
    """Inclusive lower bound of the trailing window (there is no upper bound)."""
    return ts_lit(as_utc(as_of) - timedelta(hours=clamp_hours(hours)))


def click_link_join(clicks: DataFrame, links: DataFrame, hours: int | None = 24,
                    as_of: datetime | None = None) -> DataFrame:
    """Each click of the trailing window with its link's stored network."""
    recent = clicks.where(F.col("created_at") >= window_cutoff(hours, as_of)).select("id", "slug", "created_at")
    return recent.join(links.select("slug", "network"), "slug", "inner").select("id", "slug", "created_at", "network")


def clicks_by_network(clicks: DataFrame, links: DataFrame, hours: int | None = 24,
                      as_of: datetime | None = None) -> DataFrame:
    """Clicks per stored network in the trailing window, null network as its own group."""
    per_slug = (clicks.where(F.col("created_at") >= window_cutoff(hours, as_of))
                .groupBy("slug").agg(F.count(F.lit(1)).alias("clicks")))
    joined = per_slug.join(links.select("slug", "network"), "slug", "inner")
    return joined.groupBy("network").agg(F.sum("clicks").cast("long").alias("clicks"))


def click_stats(clicks: DataFrame, links: DataFrame, hours: int | None = 24,
                as_of: datetime | None = None) -> DataFrame:
    """Always one row: total clicks, a map of clicks per non-null network, the window used."""
    grouped = clicks_by_network(clicks, links, hours, as_of)
    entry = F.when(F.col("network").isNotNull(), F.struct(F.col("network"), F.col("clicks")))
    return grouped.agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("total_clicks"),
        F.map_from_entries(F.coalesce(F.array_sort(F.collect_list(entry)),
                                      F.array().cast("array<struct<network:string,clicks:bigint>>")))
        .alias("by_network"),
    ).withColumn("period_hours", F.lit(clamp_hours(hours)).cast("int"))


def daily_clicks_by_network(clicks: DataFrame, links: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Clicks per local calendar day and stored network over the whole log."""
    per_slug_day = (clicks.select("slug", local_date(F.col("created_at"), zone).alias("click_date"))
                    .groupBy("slug", "click_date").agg(F.count(F.lit(1)).alias("clicks")))
    joined = per_slug_day.join(links.select("slug", "network"), "slug", "inner")
    return joined.groupBy("click_date", "network").agg(F.sum("clicks").cast("long").alias("clicks"))


def click_orphan_check(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """Clicks whose slug has no link in the catalog."""
    return clicks.join(links.select("slug"), "slug", "left_anti").select(
        "id", "slug", "created_at", "referrer", "page_url", "user_agent")


# Reference SQL (DuckDB) of the default parameters: 24 hours before 2024-01-31 00:00 UTC.
CLICK_LINK_JOIN_SQL = """
SELECT c.id, c.slug, c.created_at, l.network
FROM short_link_clicks c JOIN short_links l ON l.slug = c.slug
WHERE c.created_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
"""

CLICKS_BY_NETWORK_SQL = """
SELECT l.network, count(*)::BIGINT AS clicks
FROM short_link_clicks c JOIN short_links l ON l.slug = c.slug
WHERE c.created_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY l.network
"""

DAILY_CLICKS_BY_NETWORK_SQL = """
SELECT (c.created_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS click_date, l.network, count(*)::BIGINT AS clicks
FROM short_link_clicks c JOIN short_links l ON l.slug = c.slug
GROUP BY 1, 2
"""

CLICK_ORPHANS_SQL = """
SELECT c.id, c.slug, c.created_at, c.referrer, c.page_url, c.user_agent
FROM short_link_clicks c
WHERE NOT EXISTS (SELECT 1 FROM short_links l WHERE l.slug = c.slug)
"""
