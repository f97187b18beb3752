"""The pattern policy as DuckDB SQL text, for reference queries in tests.

DuckDB's regular expressions (RE2) read the same patterns as Java for this policy: ``(?i)``,
non-capturing groups and ``\\z`` mean the same in both.
"""

from __future__ import annotations

from dealflow.functions.policy import DEFAULT_POLICY, PatternPolicy


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


def network_matches_sql(url: str, network: str, policy: PatternPolicy = DEFAULT_POLICY) -> str:
    return "(" + " AND ".join(f"regexp_matches({url}, {_lit(p)})" for p in policy[network]) + ")"


def target_allowed_sql(url: str, network: str, policy: PatternPolicy = DEFAULT_POLICY) -> str:
    """CASE over lower(network); unknown or null networks give false."""
    whens = " ".join(f"WHEN '{n}' THEN {network_matches_sql(url, n, policy)}" for n in policy)
    return f"(CASE lower(coalesce({network}, '')) {whens} ELSE false END)"


def target_allowed_any_sql(url: str, policy: PatternPolicy = DEFAULT_POLICY) -> str:
    return "(" + " OR ".join(network_matches_sql(url, n, policy) for n in policy) + ")"
