"""Deals feed and activity bar: live promotions, recency labels, counts and audience size."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import (
    AUDIENCE_FALLBACK_MEMBERS,
    LOCAL_ZONE,
    PROMO_PLACEHOLDER_IMAGE,
    PROMO_PLACEHOLDER_TITLE,
)
from dealflow.functions.numbers import grouped_int
from dealflow.functions.timeparts import as_utc, local_date, ts_lit
from dealflow.functions.text import collapse_ws, empty_to_null
from dealflow.operators.ordered import DAY_US

PROMO_COLUMNS = ["id", "published_at", "expires_at", "product_title", "price_text", "old_price_text",
                 "store", "image_public_url", "image_url"]


def promo_live_filter(promos: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Promotions not expired at ``as_of`` (no expiry, or expiry strictly later)."""
    return promos.where(F.col("expires_at").isNull() | (F.col("expires_at") > ts_lit(as_utc(as_of))))


def promo_feed_enrich(promos: DataFrame) -> DataFrame:
    """Display image and title, and whether a store and a price exist (only "" is empty)."""
    return promos.select(
        "id",
        F.coalesce(empty_to_null(F.col("image_public_url")), empty_to_null(F.col("image_url")),
                   F.lit(PROMO_PLACEHOLDER_IMAGE)).alias("image"),
        F.coalesce(empty_to_null(F.col("product_title")), F.lit(PROMO_PLACEHOLDER_TITLE)).alias("title"),
        F.coalesce(F.col("store") != "", F.lit(False)).alias("has_store"),
        F.coalesce(F.col("price_text") != "", F.lit(False)).alias("has_price"),
    )


def recency_label(published_at: Column, as_of: datetime, zone: str = LOCAL_ZONE) -> Column:
    """Portuguese "how long ago" label of a publication time relative to ``as_of``."""
    now = ts_lit(as_of)
    age_ms = (F.unix_micros(now) - F.unix_micros(published_at)) / F.lit(1000)
    minutes = F.floor(age_ms / 60_000)
    hours = F.floor(age_ms / 3_600_000)
    pub_date = local_date(published_at, zone)
    today = local_date(now, zone)
    yesterday = local_date(ts_lit(as_of - timedelta(hours=24)), zone)
    days = F.greatest(F.lit(1), F.floor(hours / 24))
    return (F.when(published_at.isNull(), F.lit("recente"))
            .when(age_ms < 60_000, F.lit("agora mesmo"))
            .when(age_ms < 3_600_000, F.format_string("há %d min", minutes))
            .when(age_ms < 86_400_000, F.when(hours == 1, F.lit("há 1 hora"))
                  .otherwise(F.format_string("há %d horas", hours)))
            .when(pub_date == today, F.lit("hoje"))
            .when(pub_date == yesterday, F.lit("ontem"))
            .otherwise(F.format_string("há %d dias", days)))


def promo_age_buckets(promos: DataFrame, as_of: datetime | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Local publication date and recency label of each promotion."""
    as_of = as_utc(as_of)
    return promos.select("id", local_date(F.col("published_at"), zone).alias("local_date"),
                         recency_label(F.col("published_at"), as_of, zone).alias("recency_label"))


def promo_recent_count(promos: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Exactly one row: promotions published at or after ``as_of - 24h`` (expired included)."""
    cutoff = ts_lit(as_utc(as_of) - timedelta(hours=24))
    return promos.agg(F.count_if(F.col("published_at") >= cutoff).alias("recent_promotions"))


def promo_latest(promos: DataFrame, as_of: datetime | None = None, k: int = 5) -> DataFrame:
    """The k newest live promotions: null publication first, then newest, then highest id.

    ``limit`` over a global sort plans as a top-k (TakeOrderedAndProject): each partition keeps
    k rows and only those reach the final task.
    """
    order = [F.col("published_at").desc_nulls_first(), F.col("id").desc()]
    top = promo_live_filter(promos, as_of).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *PROMO_COLUMNS)


def promo_feed_cards(promos: DataFrame, as_of: datetime | None = None, k: int = 5,
                     zone: str = LOCAL_ZONE) -> DataFrame:
    """The feed as displayed: ranked live promotions with display fields and recency."""
    as_of = as_utc(as_of)
    latest = promo_latest(promos, as_of, k)
    enriched = promo_feed_enrich(latest)
    return (latest.join(enriched, "id")
            .select("rank", "id", "title", "image", "has_store", "store", "price_text", "old_price_text",
                    recency_label(F.col("published_at"), as_of, zone).alias("recency_label"),
                    local_date(F.col("published_at"), zone).alias("local_date")))


# ---------------------------------------------------------------------------------------------
# Audience reports
# ---------------------------------------------------------------------------------------------

AUDIENCE_COLUMNS = ["id", "total_members", "whatsapp_members", "telegram_members", "status", "updated_at"]


def audience_latest(audience: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per audience id, its report with the latest ``updated_at`` not after ``as_of``.

    ``max_by`` aggregates partially on each partition, so a frequently reporting id costs one
    partial row per partition rather than a sort of all its reports.
    """
    reports = audience.where(F.col("updated_at") <= ts_lit(as_utc(as_of)))
    latest = reports.groupBy("id").agg(
        F.max_by(F.struct(*AUDIENCE_COLUMNS[1:]), F.col("updated_at")).alias("r"))
    return latest.select("id", *[F.col("r")[c].alias(c) for c in AUDIENCE_COLUMNS[1:]])


def audience_snapshot(audience: DataFrame, audience_id: str = "community",
                      as_of: datetime | None = None) -> DataFrame:
    """Exactly one row: the current member count of one id, with the fixed fallback."""
    reports = audience.where((F.col("id") == audience_id) & (F.col("updated_at") <= ts_lit(as_utc(as_of))))
    latest = reports.agg(F.max_by(F.struct(*AUDIENCE_COLUMNS[1:]), F.col("updated_at")).alias("r"))
    total = F.col("r.total_members")
    positive = F.coalesce(total > 0, F.lit(False))
    members = F.when(positive, total).otherwise(F.lit(AUDIENCE_FALLBACK_MEMBERS).cast("long"))
    return latest.select(
        F.lit(audience_id).alias("audience_id"),
        members.alias("total_members"),
        (~positive).alias("is_fallback"),
        grouped_int(members).alias("members_text"),
        F.coalesce(F.col("r.whatsapp_members"), F.lit(0).cast("long")).alias("whatsapp_members"),
        F.coalesce(F.col("r.telegram_members"), F.lit(0).cast("long")).alias("telegram_members"),
        F.col("r.updated_at").alias("updated_at"),
    )


def activity_summary(spark: SparkSession, promos: DataFrame, clicks: DataFrame, links: DataFrame,
                     audience: DataFrame, as_of: datetime | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """One activity-bar row built from one-row aggregates as scalar subqueries."""
    from dealflow.operators.clicks import click_stats

    as_of = as_utc(as_of)
    latest = promo_latest(promos, as_of, 1)
    live_count = latest.agg(F.count(F.lit(1))).scalar()
    latest_label = latest.select(recency_label(F.col("published_at"), as_of, zone)).scalar()
    recent = promo_recent_count(promos, as_of).scalar()
    stats = click_stats(clicks, links, 24, as_of)
    total_clicks = stats.select("total_clicks").scalar()
    breakdown = stats.select(F.array_join(F.transform(
        F.array_sort(F.map_entries("by_network")),
        lambda e: F.concat(e["key"], F.lit(": "), grouped_int(e["value"]))), " | ")).scalar()
    audience_row = audience_snapshot(audience, "community", as_of)
    return spark.range(1).select(
        (live_count > 0).alias("has_live_promotions"),
        recent.alias("promotions_24h"),
        latest_label.alias("latest_label"),
        total_clicks.alias("total_clicks"),
        breakdown.alias("clicks_breakdown"),
        audience_row.select("total_members").scalar().alias("total_members"),
        audience_row.select("members_text").scalar().alias("members_text"),
        audience_row.select("is_fallback").scalar().alias("is_fallback"),
    )


def price_value(text: Column) -> Column:
    """A price such as ``R$ 1.299,90`` as a number; null for any other text."""
    space = r"[\p{IsWhite_Space}\uFEFF]*"
    form = rf"^{space}R\$" + rf"{space}([0-9]{{1,12}}|[0-9]{{1,3}}(?:\.[0-9]{{3}}){{1,3}}),([0-9]{{2}}){space}\z"
    digits = F.concat(F.replace(F.regexp_extract(text, form, 1), F.lit("."), F.lit("")), F.lit("."), F.regexp_extract(text, form, 2))
    return F.when(text.rlike(form), digits.try_cast("decimal(14,2)"))


def promo_price_check(promos: DataFrame, days: int = 30) -> DataFrame:
    """Each promotion's price against the lowest one posted for its product in the ``days`` before.

    Products are told apart by their titles, without regard to case and white space.

    The trailing window of a promotion touches two blocks of ``days``: its own up to its time, and
    the one before from the window's start on. Running minima from both ends of each block answer
    both parts, so a product with very many promotions costs no more per row than a rare one.
    """
    width = days * DAY_US
    title = F.lower(collapse_ws(F.col("product_title")))
    price, old = price_value(F.col("price_text")), price_value(F.col("old_price_text"))
    priced = promos.select("id", price.alias("price"), old.alias("old"), F.when(title != "", title).alias("product"),
                           F.unix_micros("published_at").alias("t"))
    points = priced.where("product is not null and t is not null").select(
        "id", "product", F.explode(F.array(F.struct(F.col("t").alias("at"), F.col("price").alias("price"), F.lit(False).alias("start")),
                                           F.struct((F.col("t") - width).alias("at"), F.lit(None).cast("decimal(14,2)").alias("price"),
                                                    F.lit(True).alias("start")))).alias("p")).select("id", "product", "p.*")
    block = Window.partitionBy("product", F.col("at") - F.pmod("at", F.lit(width)))
    to_here = F.min("price").over(block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    from_here = F.min("price").over(block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    lowest = points.select("id", F.when(F.col("start"), from_here).otherwise(to_here).alias("low")) \
        .groupBy("id").agg(F.min("low").alias("lowest_recent_price"))
    discount = (F.col("old") - F.col("price")).cast("double") / F.when(F.col("old") != 0, F.col("old")).cast("double")
    return priced.join(lowest, "id", "left").select(
        "id", "price", discount.alias("advertised_discount"), "lowest_recent_price",
        (F.col("price") < F.col("lowest_recent_price")).alias("is_lowest"))


# Reference SQL (DuckDB): every pair of promotions of one product is compared.
_PRICE_FORM = r"^\s*R\$\s*([0-9]{1,12}|[0-9]{1,3}(?:\.[0-9]{3}){1,3}),([0-9]{2})\s*$"


def _price_sql(column: str) -> str:
    return (f"CASE WHEN regexp_matches({column}, '{_PRICE_FORM}') THEN (replace(regexp_extract({column}, '{_PRICE_FORM}', 1), '.', '') "
            f"|| '.' || regexp_extract({column}, '{_PRICE_FORM}', 2))::DECIMAL(14, 2) END")


PROMO_PRICE_CHECK_SQL = f"""
WITH p AS (SELECT id, published_at, {_price_sql("price_text")} AS price, {_price_sql("old_price_text")} AS old,
                  nullif(trim(regexp_replace(lower(product_title), '\\s+', ' ', 'g')), '') AS product FROM posted_promotions),
low AS (SELECT a.id, min(b.price) AS lowest FROM p a JOIN p b ON a.product = b.product AND b.published_at < a.published_at
        AND b.published_at >= a.published_at - INTERVAL 720 HOURS GROUP BY a.id)
SELECT id, price, (old - price)::DOUBLE / nullif(old, 0)::DOUBLE AS advertised_discount, lowest AS lowest_recent_price,
       price < lowest AS is_lowest FROM p LEFT JOIN low USING (id)
"""

# Reference SQL (DuckDB) of the default parameters: as_of 2024-01-31 00:00 UTC, k = 5.
LIVE_PROMOTIONS_SQL = """
SELECT * FROM posted_promotions
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-01-31 00:00:00+00'
"""

PROMO_FEED_ENRICH_SQL = """
SELECT id,
       coalesce(nullif(image_public_url, ''), nullif(image_url, ''), 'assets/logo_sem_fundo.png') AS image,
       coalesce(nullif(product_title, ''), 'Promoção publicada no grupo') AS title,
       coalesce(store <> '', false) AS has_store,
       coalesce(price_text <> '', false) AS has_price
FROM posted_promotions
"""

RECENT_PROMOTIONS_SQL = """
SELECT count(*) FILTER (WHERE published_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00')::BIGINT AS recent_promotions
FROM posted_promotions
"""

LATEST_PROMOTIONS_SQL = """
SELECT (row_number() OVER (ORDER BY published_at DESC NULLS FIRST, id DESC))::INTEGER AS rank, *
FROM posted_promotions
WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2024-01-31 00:00:00+00'
ORDER BY published_at DESC NULLS FIRST, id DESC
LIMIT 5
"""

AUDIENCE_LATEST_SQL = """
SELECT DISTINCT ON (id) id, total_members, whatsapp_members, telegram_members, status, updated_at
FROM audience_stats
WHERE updated_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
ORDER BY id, updated_at DESC
"""

PROMO_AGE_BUCKETS_SQL = """
WITH a AS (
  SELECT id, published_at,
         (published_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS local_date,
         (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(published_at)) / 1000.0 AS age_ms
  FROM posted_promotions)
SELECT id, local_date,
       CASE WHEN published_at IS NULL THEN 'recente'
            WHEN age_ms < 60000 THEN 'agora mesmo'
            WHEN age_ms < 3600000 THEN 'há ' || floor(age_ms / 60000)::BIGINT || ' min'
            WHEN age_ms < 86400000 THEN CASE WHEN floor(age_ms / 3600000) = 1 THEN 'há 1 hora'
                                             ELSE 'há ' || floor(age_ms / 3600000)::BIGINT || ' horas' END
            WHEN local_date = (TIMESTAMPTZ '2024-01-31 00:00:00+00' AT TIME ZONE 'America/Sao_Paulo')::DATE THEN 'hoje'
            WHEN local_date = (TIMESTAMPTZ '2024-01-30 00:00:00+00' AT TIME ZONE 'America/Sao_Paulo')::DATE THEN 'ontem'
            ELSE 'há ' || greatest(1, floor(floor(age_ms / 3600000) / 24))::BIGINT || ' dias' END AS recency_label
FROM a
"""

AUDIENCE_SNAPSHOT_SQL = """
WITH r AS (
  SELECT * FROM audience_stats
  WHERE id = 'community' AND updated_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  ORDER BY updated_at DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT 'community' AS audience_id,
       CASE WHEN r.total_members > 0 THEN r.total_members ELSE 620 END::BIGINT AS total_members,
       NOT coalesce(r.total_members > 0, false) AS is_fallback,
       replace(format('{:,}', CASE WHEN r.total_members > 0 THEN r.total_members ELSE 620 END), ',', '.')
           AS members_text,
       coalesce(r.whatsapp_members, 0)::BIGINT AS whatsapp_members,
       coalesce(r.telegram_members, 0)::BIGINT AS telegram_members,
       r.updated_at
FROM one LEFT JOIN r ON true
"""
