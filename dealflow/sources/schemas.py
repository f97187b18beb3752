"""Declared schemas of every table the jobs read. Reads never infer types."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "COUNTS": MapType(StringType(), LongType()),  # map<string, bigint> of counts per name
}


def _struct(columns: str) -> StructType:
    """A StructType from ``"name TYPE, name TYPE, ..."`` with the types of ``_TYPES``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name]))
    return StructType(fields)

SHORT_LINKS = _struct(
    "slug STRING, target_url STRING, title STRING, active BOOLEAN, expires_at TIMESTAMP, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, network STRING, product_id STRING")

LINK_CHANGES = _struct(
    "change_id BIGINT, changed_at TIMESTAMP, op STRING, slug STRING, target_url STRING, "
    "title STRING, active BOOLEAN, expires_at TIMESTAMP, network STRING, product_id STRING")

SHORT_LINK_CLICKS = _struct(
    "id STRING, slug STRING, created_at TIMESTAMP, referrer STRING, page_url STRING, user_agent STRING")

LINK_REQUESTS = _struct(
    "request_id BIGINT, ts TIMESTAMP, page_url STRING, referrer STRING, user_agent STRING")

POSTED_PROMOTIONS = _struct(
    "id BIGINT, published_at TIMESTAMP, expires_at TIMESTAMP, product_title STRING, price_text STRING, "
    "old_price_text STRING, store STRING, image_public_url STRING, image_url STRING")

AUDIENCE_STATS = _struct(
    "id STRING, total_members BIGINT, whatsapp_members BIGINT, telegram_members BIGINT, status STRING, "
    "updated_at TIMESTAMP")

PAGE_EVENTS = _struct(
    "event_id BIGINT, page_view_id STRING, seq BIGINT, ts TIMESTAMP, kind STRING, device_id STRING, "
    "stored_visitor_id STRING, page_type STRING, page_url STRING, referrer STRING, user_agent STRING, "
    "language STRING, timezone STRING, screen_w INT, screen_h INT, viewport_w INT, viewport_h INT, "
    "scroll_top DOUBLE, scroll_height INT, visibility STRING, flush_reason STRING, track STRING, "
    "meta_event STRING, href STRING, is_whatsapp_link BOOLEAN, aria_label STRING, inner_text STRING, "
    "text_content STRING, data_section STRING, container_id STRING, container_class STRING, "
    "container_tag STRING")

BEACONS_RAW = _struct("arrival_seq BIGINT, received_at TIMESTAMP, body STRING")

# The 30 fields of a page-view payload, in payload order.
PAGE_VIEW_PAYLOAD = _struct(
    "page_view_id STRING, visitor_id STRING, session_id STRING, page_path STRING, page_url STRING, "
    "referrer STRING, user_agent STRING, language STRING, timezone STRING, screen_w INT, screen_h INT, "
    "viewport_w INT, viewport_h INT, utm_source STRING, utm_medium STRING, utm_campaign STRING, "
    "utm_content STRING, utm_term STRING, flush_reason STRING, duration_ms BIGINT, visible_ms BIGINT, "
    "max_scroll_pct INT, click_any BOOLEAN, click_counts COUNTS, whatsapp_clicks BIGINT, "
    "instagram_clicks BIGINT, external_redirects BIGINT, redirected_to_whatsapp BOOLEAN, "
    "redirected_to_instagram BOOLEAN, closed BOOLEAN")

PAGE_SESSIONS = StructType(PAGE_VIEW_PAYLOAD.fields + _struct("created_at TIMESTAMP").fields)

SITE_PAGES = _struct("page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING")

PIXEL_EVENTS = _struct(
    "event_id BIGINT, page_view_id STRING, ts TIMESTAMP, method STRING, event_name STRING, params STRING")

REDIRECT_CLICKS = _struct("click_id BIGINT, slug STRING, created_at TIMESTAMP")

TABLES: dict[str, StructType] = {
    "short_links": SHORT_LINKS,
    "link_changes": LINK_CHANGES,
    "short_link_clicks": SHORT_LINK_CLICKS,
    "link_requests": LINK_REQUESTS,
    "posted_promotions": POSTED_PROMOTIONS,
    "audience_stats": AUDIENCE_STATS,
    "page_events": PAGE_EVENTS,
    "beacons_raw": BEACONS_RAW,
    "page_sessions": PAGE_SESSIONS,
    "site_pages": SITE_PAGES,
    "pixel_events": PIXEL_EVENTS,
    "redirect_clicks": REDIRECT_CLICKS,
}

LINK_COLUMNS = [f.name for f in SHORT_LINKS.fields]
PAYLOAD_COLUMNS = [f.name for f in PAGE_VIEW_PAYLOAD.fields]
SESSION_COLUMNS = [f.name for f in PAGE_SESSIONS.fields]
