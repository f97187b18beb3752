"""Reference SQL (DuckDB dialect) stating the expected results of queries, for tests.

Each statement reads the tables as views under their own names, with the default parameters of
the matching job: ``as_of`` 2024-01-31 00:00 UTC, a 24-hour window, the local zone
America/Sao_Paulo. The statements live beside the code they check; this module only names them.
"""

from __future__ import annotations

from dealflow.operators import clicks, conversions, links, pageviews, promotions, stored_sessions

ORACLE_SQL: dict[str, str] = {
    **links.REFERENCE_SQL,
    "click_link_join": clicks.CLICK_LINK_JOIN_SQL,
    "clicks_by_network": clicks.CLICKS_BY_NETWORK_SQL,
    "daily_clicks_by_network": clicks.DAILY_CLICKS_BY_NETWORK_SQL,
    "click_orphan_check": clicks.CLICK_ORPHANS_SQL,
    "promo_live_filter": promotions.LIVE_PROMOTIONS_SQL,
    "promo_feed_enrich": promotions.PROMO_FEED_ENRICH_SQL,
    "promo_recent_count": promotions.RECENT_PROMOTIONS_SQL,
    "promo_latest": promotions.LATEST_PROMOTIONS_SQL,
    "audience_latest": promotions.AUDIENCE_LATEST_SQL,
    "promo_age_buckets": promotions.PROMO_AGE_BUCKETS_SQL,
    "audience_snapshot": promotions.AUDIENCE_SNAPSHOT_SQL,
    "utm_campaign_performance": stored_sessions.UTM_CAMPAIGN_PERFORMANCE_SQL,
    "page_session_funnel_by_campaign": stored_sessions.PAGE_SESSION_FUNNEL_BY_CAMPAIGN_SQL,
    "lead_touch_attribution": stored_sessions.LEAD_TOUCH_ATTRIBUTION_SQL,
    "visitor_retention": stored_sessions.VISITOR_RETENTION_SQL,
    "promo_price_check": promotions.PROMO_PRICE_CHECK_SQL,
    "session_summary": stored_sessions.SESSION_SUMMARY_SQL,
    "daily_unique_visitors": stored_sessions.DAILY_UNIQUE_VISITORS_SQL,
    "scroll_depth_max": pageviews.SCROLL_DEPTH_MAX_SQL,
    "outbound_click_counts": pageviews.OUTBOUND_CLICK_COUNTS_SQL,
    "page_once_events": conversions.PAGE_ONCE_EVENTS_SQL,
    "scroll_milestones": conversions.SCROLL_MILESTONES_SQL,
    "click_attribution": conversions.CLICK_ATTRIBUTION_SQL,
    "click_cooldown": conversions.CLICK_COOLDOWN_SQL,
    "dwell_time": pageviews.DWELL_TIME_SQL,
    "page_context": pageviews.PAGE_CONTEXT_SQL,
    "traffic_segments": pageviews.TRAFFIC_SEGMENTS_SQL,
}
