"""The link target policy, the link lookup and the click statistics as functions that SQL users can call.

After :func:`register_link_functions` a session knows

* ``short_link_target_allowed(target_url, network)``: whether the pattern policy of the network
  allows the URL; without a network, whether that of any network does;
* ``resolve_short_link(slug)``: a table function with the link that is served for a slug (``slug``,
  ``target_url``, ``title``, ``network``, ``product_id``), or no row. Looking a link up logs no
  click; that is the work of the click log's jobs;
* ``short_link_click_stats()`` or ``short_link_click_stats(hours)``: a table function with one row
  for the trailing window (``total_clicks``, ``by_network``, ``period_hours``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import NETWORKS
from dealflow.functions.policy import DEFAULT_POLICY, PatternPolicy
from dealflow.operators.redirects import servable_links
from dealflow.functions.timeparts import as_utc

_CLICKS, _LINKS, _SERVED = "_click_stats_clicks", "_click_stats_links", "_served_links"
_ANY = "*"  # stands for a network that was left out; no network has this name


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _policy_case(policy: PatternPolicy) -> str:
    checks = {network: " AND ".join(f"target_url RLIKE {_text(p)}" for p in patterns) for network, patterns in policy.items()}
    any_network = " OR ".join(f"({check})" for check in checks.values())
    rules = " ".join(f"WHEN {_text(network)} THEN {check}" for network, check in checks.items())
    return f"CASE lower(network) {rules} WHEN {_text(_ANY)} THEN {any_network} ELSE false END"


def register_link_functions(spark: SparkSession, clicks: DataFrame, links: DataFrame, as_of: datetime | None = None,
                            policy: PatternPolicy = DEFAULT_POLICY) -> None:
    """Make the functions known to the session. Expiry and the trailing windows are judged at ``as_of``."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION "
              f"short_link_target_allowed(target_url STRING, network STRING DEFAULT {_text(_ANY)}) "
              f"RETURNS BOOLEAN RETURN {_policy_case(policy)}")
    clicks.select("slug", "created_at").createOrReplaceTempView(_CLICKS)
    links.select("slug", "network").createOrReplaceTempView(_LINKS)
    end = int(as_utc(as_of).timestamp())
    servable_links(links, policy).createOrReplaceTempView(_SERVED)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION resolve_short_link(wanted STRING)
        RETURNS TABLE (slug STRING, target_url STRING, title STRING, network STRING, product_id STRING)
        RETURN
        SELECT slug, target_url, title, network, product_id FROM {_SERVED}
        WHERE slug = wanted AND wanted RLIKE '^[a-z0-9][a-z0-9-]{{1,100}}\\\\z'
          AND (expires_at IS NULL OR expires_at > timestamp_seconds({end}))""")
    period = "greatest(1, least(coalesce(hours, 24), 720))"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION short_link_click_stats(hours INT DEFAULT 24)
        RETURNS TABLE (total_clicks BIGINT, by_network MAP<STRING, BIGINT>, period_hours INT)
        RETURN
        SELECT coalesce(sum(n), 0), map_from_entries(coalesce(
                   array_sort(collect_list(CASE WHEN network IS NOT NULL THEN struct(network, n) END)), array())), {period}
        FROM (SELECT network, sum(n) AS n
              FROM (SELECT slug, count(*) AS n FROM {_CLICKS}
                    WHERE created_at >= timestamp_seconds({end} - 3600 * {period}) GROUP BY slug)
              JOIN {_LINKS} USING (slug) GROUP BY network)""")


def network_link_report(spark: SparkSession, links: DataFrame, networks: tuple[str, ...] = NETWORKS) -> DataFrame:
    """Per network, the links whose target its policy allows and the clicks of a day and of 30 days.

    One SQL statement that calls both functions of :func:`register_link_functions`.
    """
    names = ", ".join(_text(name) for name in networks)
    return spark.sql(f"""
        SELECT network, coalesce(fitting_links, 0) AS fitting_links,
               coalesce((SELECT by_network FROM short_link_click_stats())[network], 0) AS clicks_24h,
               coalesce((SELECT by_network FROM short_link_click_stats(720))[network], 0) AS clicks_720h
        FROM (SELECT explode(array({names})) AS network)
        LEFT JOIN (SELECT network, count_if(short_link_target_allowed(target_url, network)) AS fitting_links
                   FROM (SELECT target_url, explode(array({names})) AS network FROM {{links}}) GROUP BY network)
        USING (network)""", links=links.select("target_url"))
