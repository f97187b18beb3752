"""The structural policy the redirect page applies before leaving the site.

Unlike the pattern policy it works on URL parts: the scheme must be https with no credentials,
wrapper hosts and paths must match exactly, merchant hosts may be any subdomain of the merchant's
domain, and the first occurrence of each required parameter, decoded and case-sensitive, must
carry the configured value. Wrapped links are checked again on their nested merchant URL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_SETTINGS, NETWORKS, AffiliateSettings
from dealflow.functions import urls
from dealflow.functions.text import js_trim


def normalize_network(network: Column) -> Column:
    """Trimmed, lower-cased network when it is one of the eight, else the empty string."""
    n = F.lower(js_trim(network))
    return F.when(n.isin(*NETWORKS), n).otherwise(F.lit(""))


def _outer_ok(url: Column) -> Column:
    auth = urls.authority(url)
    return ((urls.scheme(url) == "https") & ~urls.has_credentials(auth) & urls.host_is_plain(auth)
            & ~urls.has_dot_segment(urls.path(url)))


def nested_url_ok(nested: Column, domains: tuple[str, ...]) -> Column:
    """A decoded nested URL is https, has no credentials and is on one of the domains."""
    u = urls.strip_url(nested)
    auth = urls.authority(u)
    return (u.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:[/\\]*[^/\\?#]") & (urls.scheme(u) == "https")
            & ~urls.has_credentials(auth) & urls.host_is_plain(auth)
            & urls.host_matches(urls.host(auth), domains))


def target_safe(url: Column, network: Column, settings: AffiliateSettings = DEFAULT_SETTINGS) -> Column:
    """Structural policy for ``url`` under an already normalised ``network`` (see
    :func:`normalize_network`). Null URLs and unknown networks are unsafe."""
    u = urls.strip_url(url)
    auth = urls.authority(u)
    h = urls.host(auth)
    h_nowww = F.regexp_replace(h, r"^www\.", "")
    p = urls.path(u)
    q = urls.query(u)

    def param(name: str) -> Column:
        return urls.first_param(q, name)

    def awin(network_name: str) -> Column:
        adv = settings.advertiser(network_name)
        return ((h == "www.awin1.com") & (p == "/cread.php")
                & F.coalesce(param("awinmid") == adv.advertiser_id, F.lit(False))
                & F.coalesce(param("awinaffid") == settings.awin_publisher_id, F.lit(False))
                & F.coalesce(nested_url_ok(param("ued"), (adv.domain,)), F.lit(False)))

    amzn = (urls.host_matches(h_nowww, settings.amazon_domains)
            & p.rlike(r"(?i)^/(?:dp|gp/product)/[a-z0-9]{10}(?:[/?#]|\z)")
            & F.coalesce(param("tag") == settings.amazon_tag, F.lit(False)))
    terabyte = (urls.host_matches(h_nowww, settings.terabyte_domains)
                & p.rlike(r"(?i)^/produto/[0-9]+(?:/|\z)")
                & F.coalesce(param("p").rlike(r"^[0-9]{2,20}\z"), F.lit(False)))
    netshoes = ((h == "click.linksynergy.com") & p.isin("/deeplink", "/fs-bin/click")
                & F.coalesce(param("id").rlike(r"^[A-Za-z0-9_\-]{6,100}\z"), F.lit(False))
                & F.coalesce(param("mid").rlike(r"^[0-9]{1,15}\z"), F.lit(False))
                & F.coalesce(nested_url_ok(param("murl"), (settings.netshoes_domain,)), F.lit(False)))

    by_network = (F.when(network.isin("kabum", "ali", "adidas"),
                         F.when(network == "kabum", awin("kabum"))
                         .when(network == "ali", awin("ali")).otherwise(awin("adidas")))
                  .when(network == "amzn", amzn)
                  .when(network == "meli", urls.host_matches(h_nowww, settings.meli_domains))
                  .when(network == "shopee", urls.host_matches(h_nowww, settings.shopee_domains))
                  .when(network == "terabyte", terabyte)
                  .when(network == "netshoes", netshoes)
                  .otherwise(F.lit(False)))
    return F.coalesce(url.isNotNull() & _outer_ok(u) & by_network, F.lit(False))
