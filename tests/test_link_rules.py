"""Hand-derived cases for the link policies, constraints, repair and tag rotation."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dealflow.functions.policy import pattern_policy
from dealflow.operators import links
from dealflow.sources.schemas import SHORT_LINKS

A = "https://www.amazon.com.br/dp/B000000001"
W = "https://www.awin1.com/cread.php?awinmid=11&awinaffid=1000&ued="
T0 = datetime(2023, 12, 1, tzinfo=timezone.utc)

# (network, target, allowed by the pattern policy, safe by the structural policy)
POLICY_CASES = [
    ("amzn", A + "?tag=demo-20", True, True),
    ("amzn", A + "?tag=demo-20#x", False, True),
    ("amzn", A + "?TAG=DEMO-20", True, False),
    ("amzn", A + "?tag=other-20&tag=demo-20", True, False),
    ("amzn", A + "#?tag=demo-20", True, False),
    ("amzn", "https://www.amazon.com.br/deals?tag=demo-20", False, False),
    ("meli", "https://produto.mercadolivre.com.br/x", False, True),
    ("meli", "https://meli.la", False, True),
    ("meli", "https://meli.la.evil.example/x", False, False),
    ("meli", "https://user@meli.la/x", False, False),
    ("kabum", W + "https%3A%2F%2Fwww.kabum.com.br%2Fx", True, True),
    ("ali", W + "https%3A%2F%2Fwww.kabum.com.br%2Fx", False, False),
    ("kabum", W + "https://www.kabum.com.br/x", False, True),
    ("kabum", W + "https%3A%2F%2Fevil.example?.kabum.com.br", True, False),
    ("terabyte", "https://terabyteshop.com.br/produto/1?p=7", False, False),
    (None, A + "?tag=demo-20", False, False),
    ("AMZN", A + "?tag=demo-20", True, True),
    (" amzn", A + "?tag=demo-20", False, True),
    # A trailing newline breaks the pattern policy's true end of string, while a browser strips it.
    ("amzn", A + "?tag=demo-20\n", False, True),
]


def _links(spark, rows):
    data = [(slug, target, "t", active, None, T0, T0, net, prod) for slug, target, active, net, prod in rows]
    return spark.createDataFrame(data, SHORT_LINKS)


def test_pattern_and_structural_policies(spark):
    rows = [(f"s{i:02d}", target, True, net, "p1") for i, (net, target, _, _) in enumerate(POLICY_CASES)]
    df = _links(spark, rows)
    got = {r["slug"]: (r["allowed"], r["safe"]) for r in links.link_safety_audit(df).collect()}
    for i, (net, target, allowed, safe) in enumerate(POLICY_CASES):
        assert got[f"s{i:02d}"] == (allowed, safe), (net, target)


def test_policy_nulls_and_any(spark):
    df = _links(spark, [("aa", None, True, "amzn", "p"), ("bb", None, True, None, "p"),
                        ("cc", A + "?tag=demo-20", True, "meli", "p")])
    allowed = {r["slug"]: r["allowed"] for r in links.link_policy_check(df).collect()}
    assert allowed == {"aa": None, "bb": False, "cc": False}
    anyp = {r["slug"]: r["allowed_any"] for r in links.link_policy_any(df).collect()}
    assert anyp == {"aa": None, "bb": None, "cc": True}


def test_constraints(spark):
    rows = [("a", "https://x", False, None, None), ("ab", "https://x", False, None, None),
            ("a" * 101, "https://x", False, None, None), ("a" * 102, "https://x", False, None, None),
            ("ab\n", "https://x", False, None, None), ("inactive-http", "http://x", False, None, None),
            ("active-bad", A + "?tag=demo-20", True, "Amzn", "B1")]
    got = sorted((r["slug"], r["constraint"]) for r in links.link_constraint_check(_links(spark, rows)).collect())
    assert got == sorted([("a", "slug_format"), ("a" * 102, "slug_format"), ("ab\n", "slug_format"),
                          ("inactive-http", "target_https"), ("active-bad", "network_allowed"),
                          ("active-bad", "product_id_format")])


def test_repair_steps(spark):
    as_of = datetime(2024, 1, 31, tzinfo=timezone.utc)
    rows = [("amzn-b000000001", A + "?tag=demo-20", True, "AMZN", "b000000001"),
            ("meli-b000000001", A + "?tag=demo-20", True, "meli", "b000000001"),
            ("amzn-x", A + "?tag=demo-20", True, "amzn", None),
            ("untouched", "https://meli.la/x", True, "meli", "ok-product")]
    out = {r["slug"]: r for r in links.link_catalog_repair(_links(spark, rows), as_of).collect()}
    assert (out["amzn-b000000001"]["network"], out["amzn-b000000001"]["active"]) == ("amzn", True)
    assert (out["meli-b000000001"]["network"], out["meli-b000000001"]["active"]) == ("meli", False)
    assert (out["amzn-x"]["product_id"], out["amzn-x"]["active"]) == ("x", False)
    assert out["untouched"]["updated_at"].replace(tzinfo=timezone.utc) == T0
    assert out["amzn-x"]["updated_at"].replace(tzinfo=timezone.utc) == as_of
    # Every active row now passes all constraints.
    repaired = links.link_catalog_repair(_links(spark, rows), as_of)
    assert links.link_constraint_check(repaired.where("active")).count() == 0


def test_tag_rotation_and_audit(spark):
    rows = [("r1", A + "?tag=old1-20&tag=old2-20", True, "amzn", "p1"),
            ("r2", A + "?x=1", True, "amzn", "p2"),
            ("r3", A + "?TAG=old1-20#frag", False, "AMZN", "p3")]
    rotated = {r["slug"]: r["target_url"] for r in links.link_tag_rotate(_links(spark, rows), "demo-20").collect()}
    assert rotated == {"r1": A + "?tag=demo-20&tag=old2-20", "r2": A + "?x=1", "r3": A + "?TAG=demo-20#frag"}
    audit = links.link_tag_audit(links.link_tag_rotate(_links(spark, rows), "demo-20")).first()
    assert tuple(audit) == (2, 1, 1)


def test_seven_network_policy_rejects_netshoes(spark):
    seven = pattern_policy(networks=("kabum", "ali", "adidas", "amzn", "meli", "shopee", "terabyte"))
    target = ("https://click.linksynergy.com/deeplink?id=demo01&mid=14&murl="
              "https%3A%2F%2Fwww.netshoes.com.br%2Fx")
    df = _links(spark, [("netshoes-xx", target, True, "netshoes", "xx")])
    assert links.link_constraint_check(df).count() == 0
    assert [r["constraint"] for r in links.link_constraint_check(df, seven).collect()] == ["target_allowed"]


@pytest.mark.parametrize("hours,expected", [(None, 24), (0, 1), (9999, 720), (5, 5)])
def test_hours_clamp(hours, expected):
    from dealflow.operators.clicks import clamp_hours

    assert clamp_hours(hours) == expected


def test_click_stats_edges(spark):
    from dealflow.operators.clicks import click_stats
    from dealflow.sources.schemas import SHORT_LINK_CLICKS

    as_of = datetime(2024, 1, 31, tzinfo=timezone.utc)
    lk = _links(spark, [("n1", "https://x", True, None, "p"), ("a1", "https://x", False, "amzn", "p")])
    empty = spark.createDataFrame([], SHORT_LINK_CLICKS)
    assert tuple(click_stats(empty, lk, None, as_of).first()) == (0, {}, 24)
    cutoff = datetime(2024, 1, 30, tzinfo=timezone.utc)
    later = datetime(2024, 2, 5, tzinfo=timezone.utc)
    clicks = spark.createDataFrame([("c1", "n1", cutoff, None, None, None), ("c2", "a1", later, None, None, None),
                                    ("c3", "gone", later, None, None, None)], SHORT_LINK_CLICKS)
    row = click_stats(clicks, lk, 24, as_of).first()
    assert (row["total_clicks"], row["by_network"], row["period_hours"]) == (2, {"amzn": 1}, 24)


def test_repair_equals_its_three_steps(spark, data_dir):
    from dealflow.sources.tables import read_table

    as_of = datetime(2024, 1, 31, tzinfo=timezone.utc)
    catalog = read_table(spark, f"{data_dir}/sf0.01", "short_links")
    stepwise = links.link_deactivate_invalid(
        links.link_product_backfill(links.link_network_backfill(catalog, as_of), as_of), as_of)
    assert links.link_catalog_repair(catalog, as_of).exceptAll(stepwise).count() == 0
    assert stepwise.exceptAll(links.link_catalog_repair(catalog, as_of)).count() == 0
    # Idempotent apart from updated_at, and every active row passes every constraint.
    again = links.link_catalog_repair(links.link_catalog_repair(catalog, as_of), as_of)
    cols = [c for c in catalog.columns if c != "updated_at"]
    assert again.select(cols).exceptAll(links.link_catalog_repair(catalog, as_of).select(cols)).count() == 0
    assert links.link_constraint_check(links.link_catalog_repair(catalog, as_of).where("active")).count() == 0
