"""The redirect service over a whole request log: identify, resolve, log clicks, decide.

The link side is prepared once (policy evaluated per link, not per request) and joined on the
slug. Expiry is the only check judged at request time, as a residual condition of that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import (
    CLICK_PAGE_URL_LIMIT,
    CLICK_REFERRER_LIMIT,
    CLICK_USER_AGENT_LIMIT,
    DEFAULT_SETTINGS,
    LOCAL_ZONE,
    NETWORKS,
    REDIRECT_DEFAULT_TITLE,
    AffiliateSettings,
)
from dealflow.functions import urls
from dealflow.functions.policy import DEFAULT_POLICY, PatternPolicy, target_allowed
from dealflow.functions.safety import normalize_network, target_safe
from dealflow.functions.text import js_trim
from dealflow.functions.timeparts import local_date

_NETS = "|".join(NETWORKS)
_ROUTE_PATH = rf"(?i)^/([a-z0-9][a-z0-9-]{{1,79}})/({_NETS})/?\z"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (rows sharing a request id are copies)."""
    return requests.dropDuplicates(["request_id"])


def request_identity(requests: DataFrame) -> DataFrame:
    """Adds ``slug``, ``route_network`` and ``route_product_id`` to each distinct request.

    A path ``/<product>/<network>`` wins; otherwise the first ``s`` parameter, or ``slug`` when
    ``s`` is absent or empty, decoded, trimmed and lower-cased, if it has the slug format.
    """
    page_url = F.col("page_url")
    url_path = F.regexp_extract(page_url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    product = F.lower(F.regexp_extract(url_path, _ROUTE_PATH, 1))
    network = F.lower(F.regexp_extract(url_path, _ROUTE_PATH, 2))
    path_hit = url_path.rlike(_ROUTE_PATH)
    q = urls.query(page_url)
    s_val = urls.first_param(q, "s")
    query_slug = F.lower(js_trim(F.when(F.coalesce(s_val, F.lit("")) != "", s_val)
                                 .otherwise(urls.first_param(q, "slug"))))
    query_ok = F.coalesce(query_slug.rlike(r"^[a-z0-9][a-z0-9-]{1,100}\z"), F.lit(False))
    query_net = F.regexp_extract(query_slug, rf"^({_NETS})-", 1)
    return distinct_requests(requests).select(
        "request_id", "ts", "page_url", "referrer", "user_agent",
        F.when(path_hit, F.concat_ws("-", network, product)).when(query_ok, query_slug).alias("slug"),
        F.when(path_hit, network).when(query_ok, query_net).alias("route_network"),
        F.when(path_hit, product).when(query_ok, F.lit("")).alias("route_product_id"),
    )


def servable_links(links: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Active links allowed by the pattern policy; expiry is left to request time."""
    allowed = F.coalesce(target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))
    return links.where(F.coalesce(F.col("active"), F.lit(False)) & allowed).select(
        "slug", "target_url", "title", "network", "product_id", "expires_at")


def _resolved(identified: DataFrame, links: DataFrame, policy: PatternPolicy) -> DataFrame:
    live = servable_links(links, policy).withColumnRenamed("slug", "link_slug")
    cond = ((F.col("slug") == F.col("link_slug"))
            & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("ts"))))
    return identified.where(F.col("slug").isNotNull()).join(live, cond, "inner")


def link_resolve(requests: DataFrame, links: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each request with the link that was live for its slug at the request's time."""
    return _resolved(request_identity(requests), links, policy).select(
        "request_id", "ts", F.col("link_slug").alias("slug"), "target_url", "title", "network", "product_id")


def click_id(request_id: Column) -> Column:
    """A stable, unique click id derived from the request id, formatted like a UUID."""
    h = F.sha2(F.concat(F.lit("click:"), request_id.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def cut_text(c: Column, n: int) -> Column:
    """First ``n`` characters; null or empty becomes null."""
    v = F.substring(F.coalesce(c, F.lit("")), 1, n)
    return F.when(v == "", F.lit(None)).otherwise(v)


def clicks_from_resolved(resolved: DataFrame) -> DataFrame:
    """Click-log rows for resolved requests, with the field length limits."""
    return resolved.select(
        click_id(F.col("request_id")).alias("id"),
        F.col("link_slug").alias("slug"),
        F.col("ts").alias("created_at"),
        cut_text(F.col("referrer"), CLICK_REFERRER_LIMIT).alias("referrer"),
        cut_text(F.col("page_url"), CLICK_PAGE_URL_LIMIT).alias("page_url"),
        cut_text(F.col("user_agent"), CLICK_USER_AGENT_LIMIT).alias("user_agent"),
    )


def click_log_append(requests: DataFrame, links: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """One click per resolved request (unsafe and confirmation outcomes included)."""
    return clicks_from_resolved(_resolved(request_identity(requests), links, policy))


def outcome_details(requests: DataFrame, links: DataFrame, settings: AffiliateSettings = DEFAULT_SETTINGS,
                    policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every distinct request with its outcome, its resolved link (if any) and its click row
    fields. The shared plan of :func:`redirect_outcomes` and the click-logging job.

    A servable link always has one of the eight networks (the pattern policy allows nothing
    else), so the network the redirect page judges is the link's own, and the structural check
    is evaluated once per link before the join instead of once per request.
    """
    identified = request_identity(requests)
    judged = normalize_network(F.col("network"))
    live = servable_links(links, policy).select(
        F.col("slug").alias("link_slug"), "target_url", "title", "network", "expires_at",
        judged.alias("judged"),
        ((judged != "") & target_safe(F.col("target_url"), judged, settings)).alias("safe"))
    cond = ((F.col("slug") == F.col("link_slug"))
            & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("ts"))))
    joined = identified.join(live, cond, "left")
    outcome = (F.when(F.col("slug").isNull(), F.lit("bad_request"))
               .when(F.col("link_slug").isNull(), F.lit("not_found"))
               .when(~F.col("safe"), F.lit("unsafe_target"))
               .when(F.col("judged") == "amzn", F.lit("confirm"))
               .otherwise(F.lit("redirect")))
    title = F.when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit(REDIRECT_DEFAULT_TITLE)).otherwise(F.col("title"))
    resolved = F.col("link_slug").isNotNull()
    return joined.select(
        "request_id", "ts", "slug", outcome.alias("outcome"),
        F.when(resolved, F.col("network")).alias("network"),
        F.when(resolved, F.col("target_url")).alias("target_url"),
        F.when(resolved, title).alias("title"),
        "link_slug", "referrer", "page_url", "user_agent")


def redirect_outcomes(requests: DataFrame, links: DataFrame, settings: AffiliateSettings = DEFAULT_SETTINGS,
                      policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """What the redirect page does with each request: ``bad_request``, ``not_found``,
    ``unsafe_target``, ``confirm`` or ``redirect``."""
    return outcome_details(requests, links, settings, policy).select(
        "request_id", "slug", "outcome", "network", "target_url", "title")


def redirect_outcomes_daily(requests: DataFrame, links: DataFrame, zone: str = LOCAL_ZONE,
                            settings: AffiliateSettings = DEFAULT_SETTINGS,
                            policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Distinct requests per local day of the request and outcome."""
    details = outcome_details(requests, links, settings, policy)
    return (details.select(local_date(F.col("ts"), zone).alias("request_date"), "outcome")
            .groupBy("request_date", "outcome").agg(F.count(F.lit(1)).alias("requests")))


def link_click_through_rate(requests: DataFrame, links: DataFrame, redirect_clicks: DataFrame, zone: str = LOCAL_ZONE,
                            policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Clicks logged per resolved request, by local day and stored network of the link.

    A low rate points to redirects that fail after their link was found. Both sides are counted
    before they meet; clicks of unknown slugs are left out.
    """
    resolved = link_resolve(requests, links, policy).groupBy(local_date(F.col("ts"), zone).alias("day"), "network") \
        .agg(F.count(F.lit(1)).alias("resolved_requests"))
    clicks = redirect_clicks.groupBy(local_date(F.col("created_at"), zone).alias("day"), "slug") \
        .agg(F.count(F.lit(1)).alias("clicks")).join(links.select("slug", "network"), "slug").drop("slug")
    counts = resolved.unionByName(clicks, allowMissingColumns=True).groupBy("day", "network").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("resolved_requests", "clicks")])
    return counts.withColumn("clicks_per_request", F.try_divide("clicks", "resolved_requests"))
