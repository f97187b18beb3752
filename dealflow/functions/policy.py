"""The pattern policy of the link catalog: which target URLs a network may point to.

A policy maps each network name to a tuple of Java regular expressions. A target URL is allowed
for a network when it matches every expression of that network. Matching is case-insensitive on
the raw, undecoded URL, and ``\\z`` is the true end of the string (``$`` in Java would also match
before a final newline).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_SETTINGS, NETWORKS, AffiliateSettings

PatternPolicy = Mapping[str, tuple[str, ...]]


def _q(value: str) -> str:
    """Quote a literal for use inside a Java regex."""
    return re.sub(r"([\\.^$|?*+()\[\]{}\-])", r"\\\1", value)


def _param(name: str, value_regex: str) -> str:
    # A parameter may follow any ? or &; its value ends at & or at the true end of the string.
    return rf"(?i)[?&]{name}=(?:{value_regex})(?:&|\z)"


def _wraps(param: str, domain: str) -> str:
    # The value is an encoded https URL on the domain or one of its subdomains.
    return rf"(?i)[?&]{param}=https%3a%2f%2f(?:[^%&/]+\.)?{_q(domain)}(?:%2f|/|&|\z)"


def pattern_policy(settings: AffiliateSettings = DEFAULT_SETTINGS,
                   networks: tuple[str, ...] = NETWORKS) -> dict[str, tuple[str, ...]]:
    """Build the pattern policy for the given networks (default: all eight)."""
    rules: dict[str, tuple[str, ...]] = {}
    awin_prefix = r"(?i)^https://www\.awin1\.com/cread\.php\?"
    for adv in settings.awin_advertisers:
        rules[adv.network] = (
            awin_prefix,
            _param("awinaffid", _q(settings.awin_publisher_id)),
            _param("awinmid", _q(adv.advertiser_id)),
            _wraps("ued", adv.domain),
        )
    rules["amzn"] = (
        r"(?i)^https://(?:www\.)?amazon\.com(?:\.br)?/(?:dp|gp/product)/[a-z0-9]{10}(?:[/?#]|\z)",
        _param("tag", _q(settings.amazon_tag)),
    )
    rules["meli"] = (
        r"(?i)^https://(?:(?:www\.)?(?:mercadolivre\.com\.br|mercadolivre\.com|mercadolibre\.com)/|meli\.la/)",
    )
    rules["shopee"] = (r"(?i)^https://(?:(?:s\.)?shopee\.com\.br/|shope\.ee/)",)
    rules["terabyte"] = (
        r"(?i)^https://(?:www\.)?terabyteshop\.com\.br/produto/[0-9]+(?:/|\?|\z)",
        _param("p", "[0-9]{2,20}"),
    )
    rules["netshoes"] = (
        r"(?i)^https://click\.linksynergy\.com/(?:deeplink|fs-bin/click)\?",
        _param("id", "[a-z0-9_-]{6,100}"),
        _param("mid", "[0-9]{1,15}"),
        _wraps("murl", settings.netshoes_domain),
    )
    return {name: rules[name] for name in networks}


DEFAULT_POLICY: dict[str, tuple[str, ...]] = pattern_policy()


def network_matches(url: Column, network: str, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """True when ``url`` meets every pattern of ``network``; null for a null URL."""
    return reduce(lambda a, b: a & b, [url.rlike(p) for p in policy[network]])


def target_allowed(url: Column, network: Column, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """Pattern policy of the link's declared network.

    The network is lower-cased but not trimmed; an unknown or null network gives false and a null
    URL with a known network gives null.
    """
    net = F.lower(network)
    expr = None
    for name in policy:
        cond = network_matches(url, name, policy)
        expr = F.when(net == name, cond) if expr is None else expr.when(net == name, cond)
    return expr.otherwise(F.lit(False)) if expr is not None else F.lit(False)


def target_allowed_any(url: Column, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """True when ``url`` meets the patterns of at least one network; null only for a null URL."""
    return reduce(lambda a, b: a | b, [network_matches(url, n, policy) for n in policy])


def infer_network(url: Column, fallback: Column, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """The first network, in policy order, whose patterns ``url`` meets; else ``fallback``."""
    expr = None
    for name in policy:
        cond = network_matches(url, name, policy)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(fallback)


def match_flags(url: Column, policy: PatternPolicy = DEFAULT_POLICY, prefix: str = "_pm_") -> dict[str, Column]:
    """One boolean column per network: ``url`` meets that network's patterns. Adding them once
    lets several checks of one row share a single evaluation of each regex."""
    return {f"{prefix}{name}": network_matches(url, name, policy) for name in policy}


def allowed_from_flags(network: Column, policy: PatternPolicy = DEFAULT_POLICY, prefix: str = "_pm_") -> Column:
    """:func:`target_allowed` from columns added with :func:`match_flags`."""
    net = F.lower(network)
    expr = None
    for name in policy:
        flag = F.col(f"{prefix}{name}")
        expr = F.when(net == name, flag) if expr is None else expr.when(net == name, flag)
    return expr.otherwise(F.lit(False))


def infer_from_flags(fallback: Column, policy: PatternPolicy = DEFAULT_POLICY, prefix: str = "_pm_") -> Column:
    """:func:`infer_network` from columns added with :func:`match_flags`."""
    expr = None
    for name in policy:
        flag = F.col(f"{prefix}{name}")
        expr = F.when(flag, F.lit(name)) if expr is None else expr.when(flag, F.lit(name))
    return expr.otherwise(fallback)
