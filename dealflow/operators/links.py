"""Link catalog: policy checks, constraints, repair, tag rotation and catalog reports.

All functions take the catalog as a DataFrame with the ``short_links`` columns and return
DataFrames. Row-level checks are plain Column expressions, so they run inside whole-stage code
generation and never shuffle; only the key check and the per-network report aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_SETTINGS, NETWORKS, AffiliateSettings
from dealflow.functions import urls
from dealflow.functions.policy import (
    DEFAULT_POLICY,
    PatternPolicy,
    allowed_from_flags,
    infer_from_flags,
    infer_network,
    match_flags,
    target_allowed,
    target_allowed_any,
)
from dealflow.functions.safety import normalize_network, target_safe
from dealflow.functions.text import js_trim
from dealflow.functions.timeparts import as_utc, ts_lit
from dealflow.sources.schemas import LINK_COLUMNS

SLUG_FORMAT = r"^[a-z0-9][a-z0-9-]{1,100}\z"
PRODUCT_ID_FORMAT = r"^[a-z0-9][a-z0-9-]{1,79}\z"


# ---------------------------------------------------------------------------------------------
# Policies
# ---------------------------------------------------------------------------------------------

def link_policy_check(links: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per link, whether its target meets the pattern policy of its declared network."""
    return links.select("slug", "network", "target_url",
                        target_allowed(F.col("target_url"), F.col("network"), policy).alias("allowed"))


def link_policy_any(links: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per link, whether its target meets the pattern policy of at least one network."""
    return links.select("slug", target_allowed_any(F.col("target_url"), policy).alias("allowed_any"))


def link_safety_audit(links: DataFrame, settings: AffiliateSettings = DEFAULT_SETTINGS,
                      policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Structural policy of the redirect page next to the pattern policy, with disagreements."""
    safe = target_safe(F.col("target_url"), normalize_network(F.col("network")), settings)
    allowed = F.coalesce(target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))
    return (links.select("slug", safe.alias("safe"), allowed.alias("allowed"))
            .withColumn("disagree", F.col("safe") != F.col("allowed")))


def link_destination_audit(links: DataFrame, settings: AffiliateSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Nested merchant URL of wrapped links (Awin and Netshoes) and its host and id checks."""
    net = F.lower(js_trim(F.col("network")))
    awin_networks = [a.network for a in settings.awin_advertisers]
    q = urls.query(urls.strip_url(F.col("target_url")))
    nested_raw = F.when(net == "netshoes", urls.first_param(q, "murl")).otherwise(urls.first_param(q, "ued"))
    # The first parameter is looked up undecoded and decoded strictly: undecodable gives null.
    pieces = F.filter(F.split(q, "&"), lambda p: p.startswith(
        F.when(net == "netshoes", F.lit("murl=")).otherwise(F.lit("ued="))))
    first_piece = F.try_element_at(pieces, F.lit(1))
    nested = F.try_url_decode(F.regexp_replace(first_piece, r"^[^=]*=", ""))
    nested = F.when(nested_raw.isNull(), F.lit(None)).otherwise(nested)
    n_auth = F.regexp_extract(nested, r"^[A-Za-z][A-Za-z0-9+.\-]*:[/\\]+([^/\\?#]*)", 1)
    n_host = F.when(n_auth == "", F.lit(None)).otherwise(urls.host(n_auth))
    n_host = F.when(n_host == "", F.lit(None)).otherwise(n_host)
    domain = F.lit(None).cast("string")
    adv_ok = F.lit(False)
    for adv in settings.awin_advertisers:
        domain = F.when(net == adv.network, F.lit(adv.domain)).otherwise(domain)
        adv_ok = F.when(net == adv.network, F.coalesce(urls.first_param(q, "awinmid") == adv.advertiser_id,
                                                       F.lit(False))).otherwise(adv_ok)
    domain = F.when(net == "netshoes", F.lit(settings.netshoes_domain)).otherwise(domain)
    adv_ok = F.when(net == "netshoes", F.coalesce(urls.first_param(q, "mid").rlike(r"^[0-9]{1,15}\z"),
                                                  F.lit(False))).otherwise(adv_ok)
    pub_ok = F.when(net == "netshoes",
                    F.coalesce(urls.first_param(q, "id").rlike(r"^[A-Za-z0-9_\-]{6,100}\z"), F.lit(False))) \
        .otherwise(F.coalesce(urls.first_param(q, "awinaffid") == settings.awin_publisher_id, F.lit(False)))
    host_ok = F.coalesce(
        ((n_host == domain) | n_host.endswith(F.concat(F.lit("."), domain)))
        & F.lower(nested).startswith("https://") & ~urls.has_credentials(n_auth),
        F.lit(False))
    return (links.where(net.isin(*awin_networks, "netshoes"))
            .select("slug", "network", nested.alias("nested_url"), n_host.alias("nested_host"),
                    host_ok.alias("host_ok"), adv_ok.alias("advertiser_ok"), pub_ok.alias("publisher_ok")))


# ---------------------------------------------------------------------------------------------
# Constraints and keys
# ---------------------------------------------------------------------------------------------

def constraint_failures(slug: Column, target_url: Column, active: Column, created_at: Column,
                        updated_at: Column, network: Column, product_id: Column,
                        policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """Array of the names of the constraints a catalog row breaks (empty when none).

    Every row: ``not_null_*`` for the five required columns, ``slug_format`` and
    ``target_https``. Active rows only: ``network_allowed``, ``product_id_format`` and
    ``target_allowed`` (the pattern policy; null fails).
    """
    is_active = F.coalesce(active, F.lit(False))
    checks = [
        (slug.isNull(), "not_null_slug"),
        (target_url.isNull(), "not_null_target_url"),
        (active.isNull(), "not_null_active"),
        (created_at.isNull(), "not_null_created_at"),
        (updated_at.isNull(), "not_null_updated_at"),
        (F.coalesce(~slug.rlike(SLUG_FORMAT), F.lit(False)), "slug_format"),
        (F.coalesce(~target_url.startswith("https://"), F.lit(False)), "target_https"),
        (is_active & (network.isNull() | ~network.isin(*NETWORKS)), "network_allowed"),
        (is_active & (product_id.isNull() | ~F.coalesce(product_id.rlike(PRODUCT_ID_FORMAT), F.lit(False))),
         "product_id_format"),
        (is_active & ~F.coalesce(target_allowed(target_url, network, policy), F.lit(False)), "target_allowed"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def row_failures(df: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """:func:`constraint_failures` over the catalog columns of ``df``."""
    return constraint_failures(F.col("slug"), F.col("target_url"), F.col("active"), F.col("created_at"),
                               F.col("updated_at"), F.col("network"), F.col("product_id"), policy)


def link_constraint_check(links: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """One ``(slug, constraint)`` row per broken NOT NULL or CHECK constraint."""
    return links.select("slug", F.explode(row_failures(links, policy)).alias("constraint"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Null or repeated key values with their number of rows (map-side partial counts)."""
    counted = df.groupBy(F.col(key).alias("key_value")).count()
    return (counted.where(F.col("key_value").isNull() | (F.col("count") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value",
                    F.col("count").alias("occurrences")))


def primary_key_check(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Null or repeated primary keys of the catalog (slug) and of the click log (id)."""
    return duplicate_keys(links, "slug", "short_links").unionByName(
        duplicate_keys(clicks, "id", "short_link_clicks"))


def live_condition(as_of: datetime, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """Active, allowed by the pattern policy and unexpired at ``as_of``."""
    return (F.coalesce(F.col("active"), F.lit(False))
            & F.coalesce(target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))
            & (F.col("expires_at").isNull() | (F.col("expires_at") > ts_lit(as_of))))


def link_live_filter(links: DataFrame, as_of: datetime | None = None,
                     policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Links that can be served at ``as_of``."""
    return links.where(live_condition(as_utc(as_of), policy))


# ---------------------------------------------------------------------------------------------
# Repair, in three steps
# ---------------------------------------------------------------------------------------------

def _network_unknown(network: Column) -> Column:
    return network.isNull() | ~network.isin(*NETWORKS)


def _product_bad(product_id: Column) -> Column:
    return product_id.isNull() | ~F.coalesce(product_id.rlike(PRODUCT_ID_FORMAT), F.lit(False))


def _stamp(df: DataFrame, matched: Column, as_of: datetime, **changes: Column) -> DataFrame:
    cols = {name: F.when(matched, value).otherwise(F.col(name)) for name, value in changes.items()}
    cols["updated_at"] = F.when(matched, ts_lit(as_utc(as_of))).otherwise(F.col("updated_at"))
    return df.withColumns(cols).select(*LINK_COLUMNS)


def link_network_backfill(links: DataFrame, as_of: datetime | None = None,
                          policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Infer a missing or unknown network from the target (first matching network wins)."""
    matched = _network_unknown(F.col("network"))
    return _stamp(links, matched, as_of, network=infer_network(F.col("target_url"), F.col("network"), policy))


def product_from_slug(slug: Column) -> Column:
    """Slug without one leading ``<network>-``, other characters as ``-``, cut to 80."""
    stripped = F.regexp_replace(slug, "^(?:" + "|".join(NETWORKS) + ")-", "")
    return F.substring(F.regexp_replace(stripped, "[^a-z0-9-]+", "-"), 1, 80)


def link_product_backfill(links: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Derive a missing or malformed ``product_id`` from the slug."""
    matched = _product_bad(F.col("product_id"))
    return _stamp(links, matched, as_of, product_id=product_from_slug(F.col("slug")))


def deactivate_condition(policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    return (F.coalesce(F.col("active"), F.lit(False))
            & (_network_unknown(F.col("network")) | _product_bad(F.col("product_id"))
               | ~F.coalesce(target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))))


def link_deactivate_invalid(links: DataFrame, as_of: datetime | None = None,
                            policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Switch off active links that break the active-row rules; nothing is switched on."""
    return _stamp(links, deactivate_condition(policy), as_of, active=F.lit(False))


def link_catalog_repair(links: DataFrame, as_of: datetime | None = None,
                        policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Network backfill, then product backfill, then deactivation, in one map-only pass.

    Repair never changes a target, so each network's patterns are evaluated once per link (as
    flag columns) and shared by the inference of step 1 and the policy check of step 3.
    """
    stamp = ts_lit(as_utc(as_of))
    df = links.withColumns(match_flags(F.col("target_url"), policy))
    m1 = _network_unknown(F.col("network"))
    df = df.withColumns({"network": F.when(m1, infer_from_flags(F.col("network"), policy)).otherwise(F.col("network")),
                         "_touched": m1})
    m2 = _product_bad(F.col("product_id"))
    df = df.withColumns({"product_id": F.when(m2, product_from_slug(F.col("slug"))).otherwise(F.col("product_id")),
                         "_touched": F.col("_touched") | m2})
    m3 = (F.coalesce(F.col("active"), F.lit(False))
          & (_network_unknown(F.col("network")) | _product_bad(F.col("product_id"))
             | ~F.coalesce(allowed_from_flags(F.col("network"), policy), F.lit(False))))
    df = df.withColumns({"active": F.when(m3, F.lit(False)).otherwise(F.col("active")),
                         "_touched": F.col("_touched") | m3})
    return df.withColumn("updated_at", F.when(F.col("_touched"), stamp).otherwise(F.col("updated_at"))) \
        .select(*LINK_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Amazon tags
# ---------------------------------------------------------------------------------------------

_AMAZON_HOST = r"(?i)^https://(?:www\.)?amazon\.com(?:\.br)?/"


def tag_rotation_condition() -> Column:
    return ((F.lower(F.col("network")) == "amzn")
            & F.col("target_url").rlike(_AMAZON_HOST)
            & F.col("target_url").rlike(r"(?i)[?&]tag=[^&#]"))


def link_tag_rotate(links: DataFrame, new_tag: str = DEFAULT_SETTINGS.amazon_tag,
                    as_of: datetime | None = None) -> DataFrame:
    """Replace the first non-empty Amazon tag value (up to ``&``, ``#`` or the end)."""
    replacement = "$1" + new_tag.replace("\\", "\\\\").replace("$", "\\$")
    rotated = F.regexp_replace(F.col("target_url"), r"(?is)^(.*?[?&]tag=)[^&#]+", replacement)
    return _stamp(links, tag_rotation_condition(), as_of, target_url=rotated)


def _has_tag(url: Column, tags: tuple[str, ...]) -> Column:
    alts = "|".join(t.replace("-", r"\-").replace(".", r"\.") for t in tags)
    return url.rlike(rf"(?i)[?&]tag=(?:{alts})(?:&|\z)")


def link_tag_audit(links: DataFrame, settings: AffiliateSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Active Amazon links: all, with the current tag, with a retired tag (one row, always)."""
    amazon = (F.lower(F.col("network")) == "amzn") & F.coalesce(F.col("active"), F.lit(False))
    url = F.col("target_url")
    return links.agg(
        F.count_if(amazon).alias("active_amazon_links"),
        F.count_if(amazon & F.coalesce(_has_tag(url, (settings.amazon_tag,)), F.lit(False))).alias("with_current_tag"),
        F.count_if(amazon & F.coalesce(_has_tag(url, settings.retired_amazon_tags), F.lit(False)))
        .alias("with_retired_tag"),
    )


# ---------------------------------------------------------------------------------------------
# Reports and schema evolution
# ---------------------------------------------------------------------------------------------

def catalog_health_report(links: DataFrame, as_of: datetime | None = None,
                          policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per stored network: links, active, live, allowed and failing a constraint."""
    allowed = F.coalesce(target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))
    return links.groupBy("network").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_links"),
        F.count_if(live_condition(as_utc(as_of), policy)).alias("live_links"),
        F.count_if(allowed).alias("allowed_links"),
        F.count_if(F.size(row_failures(links, policy)) > 0).alias("failing_links"),
    )


def changed_links(before: DataFrame, after: DataFrame) -> DataFrame:
    """Slugs whose row differs between two catalogs in anything but ``updated_at``."""
    values = F.struct(*[c for c in LINK_COLUMNS if c not in ("slug", "updated_at")])
    both = before.select("slug", values.alias("_before")).join(after.select("slug", values.alias("_after")), "slug", "full")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select("slug")


def link_schema_evolve(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bring an older snapshot without ``network``/``product_id`` to the current schema."""
    return new.select(*LINK_COLUMNS).unionByName(old, allowMissingColumns=True).select(*LINK_COLUMNS)


# Reference SQL (DuckDB) of the catalog checks, with the default policy and as_of 2024-01-31.
def _reference_sql() -> dict[str, str]:
    from dealflow.functions.policy_sql import target_allowed_any_sql, target_allowed_sql

    allowed = target_allowed_sql("target_url", "network")
    nets = ", ".join(f"'{n}'" for n in NETWORKS)
    prod_bad = "(product_id IS NULL OR NOT regexp_matches(product_id, '^[a-z0-9][a-z0-9-]{1,79}\\z'))"
    net_bad = f"(network IS NULL OR network NOT IN ({nets}))"
    failures = f"""list_filter([
        CASE WHEN slug IS NULL THEN 'not_null_slug' END,
        CASE WHEN target_url IS NULL THEN 'not_null_target_url' END,
        CASE WHEN active IS NULL THEN 'not_null_active' END,
        CASE WHEN created_at IS NULL THEN 'not_null_created_at' END,
        CASE WHEN updated_at IS NULL THEN 'not_null_updated_at' END,
        CASE WHEN NOT regexp_matches(slug, '^[a-z0-9][a-z0-9-]{{1,100}}\\z') THEN 'slug_format' END,
        CASE WHEN NOT starts_with(target_url, 'https://') THEN 'target_https' END,
        CASE WHEN active AND {net_bad} THEN 'network_allowed' END,
        CASE WHEN active AND {prod_bad} THEN 'product_id_format' END,
        CASE WHEN active AND NOT coalesce({allowed}, false) THEN 'target_allowed' END], lambda x: x IS NOT NULL)"""
    live = (f"coalesce(active, false) AND coalesce({allowed}, false) "
            f"AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-01-31 00:00:00+00')")
    amazon = "lower(network) = 'amzn' AND coalesce(active, false)"
    return {
        "link_policy_check": f"SELECT slug, network, target_url, {allowed} AS allowed FROM short_links",
        "link_policy_any": f"SELECT slug, {target_allowed_any_sql('target_url')} AS allowed_any FROM short_links",
        "link_constraint_check": f"SELECT slug, unnest({failures}) AS \"constraint\" FROM short_links",
        "link_live_filter": f"SELECT * FROM short_links WHERE {live}",
        "link_tag_audit": f"""SELECT count(*) FILTER (WHERE {amazon})::BIGINT AS active_amazon_links,
            count(*) FILTER (WHERE {amazon} AND regexp_matches(target_url, '(?i)[?&]tag=demo\\-20(?:&|\\z)'))::BIGINT
                AS with_current_tag,
            count(*) FILTER (WHERE {amazon} AND regexp_matches(target_url, '(?i)[?&]tag=(?:old1\\-20|old2\\-20)(?:&|\\z)'))::BIGINT
                AS with_retired_tag
            FROM short_links""",
        "catalog_health_report": f"""SELECT network, count(*)::BIGINT AS links,
            count(*) FILTER (WHERE active)::BIGINT AS active_links,
            count(*) FILTER (WHERE {live})::BIGINT AS live_links,
            count(*) FILTER (WHERE coalesce({allowed}, false))::BIGINT AS allowed_links,
            count(*) FILTER (WHERE len({failures}) > 0)::BIGINT AS failing_links
            FROM short_links GROUP BY network""",
        "link_deactivate_invalid": f"""SELECT slug, target_url, title,
            CASE WHEN m THEN false ELSE active END AS active, expires_at, created_at,
            CASE WHEN m THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE updated_at END AS updated_at, network, product_id
            FROM (SELECT *, coalesce(active, false) AND ({net_bad} OR {prod_bad}
                  OR NOT coalesce({allowed}, false)) AS m FROM short_links)""",
        "primary_key_check": """SELECT 'short_links' AS table_name, slug AS key_value, count(*)::BIGINT AS occurrences
            FROM short_links GROUP BY slug HAVING slug IS NULL OR count(*) > 1
            UNION ALL
            SELECT 'short_link_clicks', id, count(*)::BIGINT FROM short_link_clicks GROUP BY id
            HAVING id IS NULL OR count(*) > 1""",
        "link_schema_evolve": """SELECT slug, target_url, title, active, expires_at, created_at, updated_at,
            CASE WHEN created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN NULL ELSE network END AS network,
            CASE WHEN created_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN NULL ELSE product_id END AS product_id
            FROM short_links""",
        "link_product_backfill": f"""SELECT slug, target_url, title, active, expires_at, created_at,
            CASE WHEN m THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE updated_at END AS updated_at, network,
            CASE WHEN m THEN left(regexp_replace(regexp_replace(slug, '^({'|'.join(NETWORKS)})-', ''),
                                                 '[^a-z0-9-]+', '-', 'g'), 80) ELSE product_id END AS product_id
            FROM (SELECT *, {prod_bad} AS m FROM short_links)""",
    }


REFERENCE_SQL: dict[str, str] = _reference_sql()
