"""Jobs over the tables of one base folder.

Every function takes ``(spark, base_dir, **params)`` and returns a DataFrame. ``base_dir`` holds
one Parquet dataset per table (``<base_dir>/<table>.parquet``). Jobs that publish tables write
them under the workspace of the session (see :func:`dealflow.sources.snapshots.workspace_dir`)
or under ``out_dir`` when it is given; they never write into ``base_dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from dealflow.config import DEFAULT_SETTINGS, LOCAL_ZONE
from dealflow.functions import sql_functions
from dealflow.functions.policy import DEFAULT_POLICY, PatternPolicy
from dealflow.functions.timeparts import as_utc, ts_lit, utc_date
from dealflow.operators import catalog_changes, clicks, conversions, links, pages, pageviews, payloads
from dealflow.operators import link_history as link_versions
from dealflow.operators import promotions, redirects, stored_sessions
from dealflow.sources.schemas import LINK_COLUMNS, SESSION_COLUMNS, SHORT_LINK_CLICKS, SHORT_LINKS
from dealflow.sources.snapshots import SnapshotStore, workspace_dir
from dealflow.sources.tables import Filter, if_written, read_table, table_scan as scan


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the session's checkpoint folder,
    so retries after a lost executor re-read it instead of recomputing the whole plan."""
    workspace_dir(df.sparkSession)
    return df.checkpoint()


def _store(spark: SparkSession, out_dir: str | None) -> SnapshotStore:
    return SnapshotStore(spark, out_dir or workspace_dir(spark, "tables"))


def _catalog(spark: SparkSession, base_dir: str, out_dir: str | None, published: bool) -> DataFrame:
    """The link catalog last published under ``out_dir``, if wanted and there is one, else the base table."""
    current = _store(spark, out_dir).read("short_links", SHORT_LINKS) if published else None
    return _t(spark, base_dir, "short_links") if current is None else current


# ---------------------------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------------------------

def table_scan(spark: SparkSession, base_dir: str, name: str = "posted_promotions",
               columns: list[str] | None = None, where: list[Filter] | None = None,
               as_of: datetime | None = None) -> DataFrame:
    """A dashboard read. Default: the live promotions feed columns (expiry null or later)."""
    if columns is None and where is None and name == "posted_promotions":
        columns = ["id", "published_at", "expires_at", "product_title", "price_text", "old_price_text", "store",
                   "image_public_url", "image_url"]
        where = [("or", [("is", "expires_at", None), ("gt", "expires_at", as_utc(as_of))])]
    return scan(spark, base_dir, name, columns, where or [])


# ---------------------------------------------------------------------------------------------
# Link catalog
# ---------------------------------------------------------------------------------------------

def link_policy_check(spark: SparkSession, base_dir: str, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    return links.link_policy_check(_t(spark, base_dir, "short_links"), policy)


def link_policy_any(spark: SparkSession, base_dir: str, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    return links.link_policy_any(_t(spark, base_dir, "short_links"), policy)


def link_safety_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.link_safety_audit(_t(spark, base_dir, "short_links"))


def link_destination_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.link_destination_audit(_t(spark, base_dir, "short_links"))


def link_constraint_check(spark: SparkSession, base_dir: str, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    return links.link_constraint_check(_t(spark, base_dir, "short_links"), policy)


def primary_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.primary_key_check(_t(spark, base_dir, "short_links"), _t(spark, base_dir, "short_link_clicks"))


def link_live_filter(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return links.link_live_filter(_t(spark, base_dir, "short_links"), as_of)


def link_network_backfill(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return links.link_network_backfill(_t(spark, base_dir, "short_links"), as_of)


def link_product_backfill(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return links.link_product_backfill(_t(spark, base_dir, "short_links"), as_of)


def link_deactivate_invalid(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return links.link_deactivate_invalid(_t(spark, base_dir, "short_links"), as_of)


def link_catalog_repair(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                        out_dir: str | None = None, from_published: bool = False) -> DataFrame:
    """Repair the catalog and publish it as a new snapshot; returns the published snapshot.

    With ``from_published``, this and the migrations below work on the catalog last published."""
    store = _store(spark, out_dir)
    repaired = links.link_catalog_repair(_catalog(spark, base_dir, out_dir, from_published), as_of)
    path = store.publish(repaired, "short_links", "repaired", sort_within=["active", "network", "product_id"])
    return spark.read.parquet(path).select(*LINK_COLUMNS)


def link_tag_rotate(spark: SparkSession, base_dir: str, new_tag: str = DEFAULT_SETTINGS.amazon_tag,
                    as_of: datetime | None = None) -> DataFrame:
    return links.link_tag_rotate(_t(spark, base_dir, "short_links"), new_tag, as_of)


def link_tag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.link_tag_audit(_t(spark, base_dir, "short_links"))


def _violations(catalog: DataFrame, policy: PatternPolicy) -> DataFrame:
    return links.link_constraint_check(catalog, policy)


def amazon_tag_migration(spark: SparkSession, base_dir: str, new_tag: str = DEFAULT_SETTINGS.amazon_tag,
                         policy: PatternPolicy = DEFAULT_POLICY, as_of: datetime | None = None,
                         out_dir: str | None = None, from_published: bool = False) -> DataFrame:
    """Rotate tags, revalidate active links, publish only when nothing fails, report the audit."""
    spark_links = _catalog(spark, base_dir, out_dir, from_published)
    rotated = _materialize(links.link_tag_rotate(spark_links, new_tag, as_of))
    active_bad = F.coalesce(F.col("active"), F.lit(False)) & ~F.coalesce(
        links.target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))
    violations = rotated.where(active_bad).count()
    published = violations == 0
    if published:
        path = _store(spark, out_dir).publish(rotated, "short_links", "tag-rotated")
        current = spark.read.parquet(path)
    else:
        current = spark_links
    audit = links.link_tag_audit(current)
    return audit.select(F.lit(published).alias("published"), F.lit(violations).cast("long").alias("violations"),
                        "active_amazon_links", "with_current_tag", "with_retired_tag")


def link_rule_migrate(spark: SparkSession, base_dir: str, new_rules: PatternPolicy = DEFAULT_POLICY,
                      rewrite=None, out_dir: str | None = None, from_published: bool = False) -> DataFrame:
    """Change the policy, optionally rewrite rows, revalidate everything, publish all or nothing."""
    catalog = _catalog(spark, base_dir, out_dir, from_published)
    rewritten = _materialize(catalog.transform(rewrite) if rewrite else catalog)
    stats = rewritten.agg(
        F.sum(F.size(links.row_failures(rewritten, new_rules))).alias("violations"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_links")).first()
    violations = int(stats["violations"] or 0)
    published = violations == 0
    if published:
        _store(spark, out_dir).publish(rewritten, "short_links", "rules-migrated")
    return spark.range(1).select(F.lit(published).alias("published"),
                                 F.lit(violations).cast("long").alias("violations"),
                                 F.lit(int(stats["active_links"] or 0)).cast("long").alias("active_links"))


def link_schema_evolve(spark: SparkSession, base_dir: str,
                       cutoff: datetime = datetime(2024, 1, 1)) -> DataFrame:
    """Old snapshot (rows created before ``cutoff``, without network and product id) combined
    with the current one (the other rows), in the current schema."""
    catalog = _t(spark, base_dir, "short_links")
    old = catalog.where(F.col("created_at") < ts_lit(as_utc(cutoff))).drop("network", "product_id")
    new = catalog.where(~(F.col("created_at") < ts_lit(as_utc(cutoff))))
    return links.link_schema_evolve(old, new)


def catalog_health_report(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return links.catalog_health_report(_t(spark, base_dir, "short_links"), as_of)


def catalog_maintenance_run(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Repair the catalog, rotate Amazon tags and revalidate the rules, each on what the one before published.

    One report row per job. A job that finds violations publishes nothing and the run goes on with
    the catalog as it was. ``out_dir`` must not hold a catalog yet; by default each run has its own.
    """
    out_dir = out_dir or workspace_dir(spark, "maintenance", _run_id())
    store = _store(spark, out_dir)
    steps = [
        ("repair", lambda: link_catalog_repair(spark, base_dir, as_of, out_dir)),
        ("tag_rotation", lambda: amazon_tag_migration(spark, base_dir, as_of=as_of, out_dir=out_dir, from_published=True)),
        ("rule_migration", lambda: link_rule_migrate(spark, base_dir, out_dir=out_dir, from_published=True)),
    ]
    report, before, path = [], _t(spark, base_dir, "short_links"), None
    for number, (job, run) in enumerate(steps, 1):
        result = run()
        violations = 0 if job == "repair" else result.first()["violations"]
        published = store.current_path("short_links") != path
        path = store.current_path("short_links")
        after = store.read("short_links", SHORT_LINKS)
        changed = links.changed_links(before, after).count() if published else 0
        report.append((number, job, published, violations, changed, after.where("active").count()))
        before = after
    return spark.createDataFrame(report, "step int, job string, published boolean, violations bigint, changed_links bigint, "
                                         "active_links bigint")


def sql_link_functions(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Offer the link policy and the click statistics to SQL users, and report with both per network."""
    catalog = _t(spark, base_dir, "short_links")
    sql_functions.register_link_functions(spark, _t(spark, base_dir, "short_link_clicks"), catalog, as_of)
    return sql_functions.network_link_report(spark, catalog)


# ---------------------------------------------------------------------------------------------
# Change log
# ---------------------------------------------------------------------------------------------

def link_insert(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Insert new links; rejects go to a quarantine table; returns the published catalog."""
    store = _store(spark, out_dir)
    catalog, rejects = catalog_changes.link_insert(_t(spark, base_dir, "short_links"),
                                                   _t(spark, base_dir, "link_changes"), as_of)
    store.publish(rejects, "link_insert_rejects", "inserts")
    return spark.read.parquet(store.publish(catalog, "short_links", "inserted")).select(*LINK_COLUMNS)


def link_update(spark: SparkSession, base_dir: str, as_of: datetime | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Apply updates; skipped updates go to a quarantine table; returns the published catalog."""
    store = _store(spark, out_dir)
    catalog, rejects = catalog_changes.link_update(_t(spark, base_dir, "short_links"),
                                                   _t(spark, base_dir, "link_changes"), as_of)
    store.publish(rejects, "link_update_rejects", "updates")
    return spark.read.parquet(store.publish(catalog, "short_links", "updated")).select(*LINK_COLUMNS)


def link_delete_cascade(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete links with their clicks; the click log is published before the catalog."""
    store = _store(spark, out_dir)
    report, catalog, click_log = catalog_changes.link_delete_cascade(
        _t(spark, base_dir, "short_links"), _t(spark, base_dir, "short_link_clicks"),
        _t(spark, base_dir, "link_changes"))
    report = _materialize(report)
    store.publish(click_log.withColumn("click_date", utc_date(F.col("created_at"))), "short_link_clicks",
                  "after-deletes", partition_by=["click_date"], sort_within=["slug", "created_at"])
    store.publish(catalog, "short_links", "after-deletes")
    return report


def link_changes_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the change log; quarantine skipped changes, drop deleted links' clicks, publish."""
    store = _store(spark, out_dir)
    stored = _t(spark, base_dir, "short_links")
    judged = _materialize(catalog_changes.judge_changes(stored, _t(spark, base_dir, "link_changes")))
    catalog, skipped, deleted = catalog_changes.apply_judged_changes(stored, judged)
    store.publish(skipped, "link_changes_skipped", "replay")
    click_log = catalog_changes.remove_deleted_clicks(_t(spark, base_dir, "short_link_clicks"), deleted)
    store.publish(click_log.withColumn("click_date", utc_date(F.col("created_at"))), "short_link_clicks",
                  "replayed", partition_by=["click_date"], sort_within=["slug", "created_at"])
    return spark.read.parquet(store.publish(catalog, "short_links", "replayed")).select(*LINK_COLUMNS)


def link_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every link's versions over time, published as a history table."""
    history = link_versions.link_history(_t(spark, base_dir, "short_links"), _t(spark, base_dir, "link_changes"))
    return spark.read.parquet(_store(spark, out_dir).publish(history, "link_history", "replayed", sort_within=["slug", "version"]))


# ---------------------------------------------------------------------------------------------
# Redirects and clicks
# ---------------------------------------------------------------------------------------------

def redirect_history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that the link of their time sent elsewhere than the current link would."""
    history = link_versions.link_history(_t(spark, base_dir, "short_links"), _t(spark, base_dir, "link_changes"))
    return link_versions.redirect_history_audit(_t(spark, base_dir, "link_requests"), _materialize(history))


def link_click_through_rate(spark: SparkSession, base_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    return redirects.link_click_through_rate(_t(spark, base_dir, "link_requests"), _t(spark, base_dir, "short_links"),
                                             _t(spark, base_dir, "redirect_clicks"), zone)


def request_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return redirects.request_identity(_t(spark, base_dir, "link_requests")).select(
        "request_id", "ts", "slug", "route_network", "route_product_id")


def link_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    return redirects.link_resolve(_t(spark, base_dir, "link_requests"), _t(spark, base_dir, "short_links"))


def redirect_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return redirects.redirect_outcomes(_t(spark, base_dir, "link_requests"), _t(spark, base_dir, "short_links"))


def redirect_outcomes_daily(spark: SparkSession, base_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    return redirects.redirect_outcomes_daily(_t(spark, base_dir, "link_requests"),
                                             _t(spark, base_dir, "short_links"), zone)


CLICK_ID_PARTS = 32


def click_part(id_column: str = "id") -> Column:
    """The part of a day of the click log that holds an id."""
    return F.pmod(F.xxhash64(id_column), F.lit(CLICK_ID_PARTS)).cast("int")


def held_click_ids(spark: SparkSession, log_path: str, places: list[tuple[date, int]]) -> DataFrame | None:
    """``(click_date, id_part, id)`` of the log's clicks in the given parts of days; None before the first click.

    Only the files of those parts are read, and of them only the ids.
    """
    schema = StructType(SHORT_LINK_CLICKS.fields + [StructField("click_date", DateType()), StructField("id_part", IntegerType())])
    log = if_written(lambda: spark.read.schema(schema).parquet(log_path))
    if log is None:
        return None
    days: dict[date, list[int]] = {}
    for day, part in places:
        days.setdefault(day, []).append(part)
    wanted = F.lit(False)
    for day, parts in days.items():
        wanted = wanted | ((F.col("click_date") == F.lit(day)) & F.col("id_part").isin(parts))
    return log.where(wanted).select("click_date", "id_part", "id")


def append_clicks(spark: SparkSession, new_clicks: DataFrame, log_path: str) -> int:
    """Append clicks to the click log at ``log_path``, skipping ids it already holds.

    The log is split by day and, within a day, by a hash of the id. An append compares its ids with
    the parts they fall into, so a small batch reads a small part of a busy day. Returns the number
    of rows appended.
    """
    batch = _materialize(new_clicks.withColumn("click_date", utc_date(F.col("created_at"))).withColumn("id_part", click_part()))
    places = [tuple(row) for row in batch.select("click_date", "id_part").distinct().collect()]
    held = held_click_ids(spark, log_path, places)
    fresh = batch if held is None else _materialize(batch.join(held, ["click_date", "id_part", "id"], "left_anti"))
    n = fresh.count()
    if n:
        (fresh.repartition("click_date", "id_part").sortWithinPartitions("click_date", "id_part", "slug", "created_at")
         .write.mode("append").partitionBy("click_date", "id_part").parquet(log_path))
    return n


def click_log_append(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks of resolved requests, appended idempotently to the click log."""
    new = redirects.click_log_append(_t(spark, base_dir, "link_requests"), _t(spark, base_dir, "short_links"))
    log_path = (out_dir or workspace_dir(spark, "tables")) + "/click_log"
    append_clicks(spark, new, log_path)
    return new


def redirect_click_logging(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The redirect service over the whole request log: outcomes table, click log, counts."""
    root = out_dir or workspace_dir(spark, "tables")
    details = _materialize(redirects.outcome_details(_t(spark, base_dir, "link_requests"),
                                                     _t(spark, base_dir, "short_links")))
    resolved = details.where(F.col("link_slug").isNotNull())
    new_clicks = resolved.select(
        redirects.click_id(F.col("request_id")).alias("id"), F.col("link_slug").alias("slug"),
        F.col("ts").alias("created_at"),
        *[redirects.cut_text(F.col(c), n).alias(c) for c, n in
          (("referrer", 2048), ("page_url", 2048), ("user_agent", 512))])
    append_clicks(spark, new_clicks, root + "/click_log")
    SnapshotStore(spark, root).publish(details.select("request_id", "ts", "slug", "outcome", "network",
                                                      "target_url", "title"), "redirect_outcomes", "all")
    return details.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("link_slug").isNotNull()).alias("clicks_logged"))


def click_link_join(spark: SparkSession, base_dir: str, hours: int | None = 24,
                    as_of: datetime | None = None) -> DataFrame:
    return clicks.click_link_join(_t(spark, base_dir, "short_link_clicks"), _t(spark, base_dir, "short_links"),
                                  hours, as_of)


def clicks_by_network(spark: SparkSession, base_dir: str, hours: int | None = 24,
                      as_of: datetime | None = None) -> DataFrame:
    return clicks.clicks_by_network(_t(spark, base_dir, "short_link_clicks"), _t(spark, base_dir, "short_links"),
                                    hours, as_of)


def click_stats(spark: SparkSession, base_dir: str, hours: int | None = 24,
                as_of: datetime | None = None) -> DataFrame:
    return clicks.click_stats(_t(spark, base_dir, "short_link_clicks"), _t(spark, base_dir, "short_links"),
                              hours, as_of)


def daily_clicks_by_network(spark: SparkSession, base_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    return clicks.daily_clicks_by_network(_t(spark, base_dir, "short_link_clicks"),
                                          _t(spark, base_dir, "short_links"), zone)


def click_orphan_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks.click_orphan_check(_t(spark, base_dir, "short_link_clicks"), _t(spark, base_dir, "short_links"))


# ---------------------------------------------------------------------------------------------
# Promotions and audience
# ---------------------------------------------------------------------------------------------

def promo_live_filter(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return promotions.promo_live_filter(_t(spark, base_dir, "posted_promotions"), as_of)


def promo_feed_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return promotions.promo_feed_enrich(_t(spark, base_dir, "posted_promotions"))


def promo_age_buckets(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return promotions.promo_age_buckets(_t(spark, base_dir, "posted_promotions"), as_of)


def promo_recent_count(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return promotions.promo_recent_count(_t(spark, base_dir, "posted_promotions"), as_of)


def promo_latest(spark: SparkSession, base_dir: str, as_of: datetime | None = None, k: int = 5) -> DataFrame:
    return promotions.promo_latest(_t(spark, base_dir, "posted_promotions"), as_of, k)


def promo_feed_cards(spark: SparkSession, base_dir: str, as_of: datetime | None = None, k: int = 5) -> DataFrame:
    return promotions.promo_feed_cards(_t(spark, base_dir, "posted_promotions"), as_of, k)


def promo_price_check(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    return promotions.promo_price_check(_t(spark, base_dir, "posted_promotions"), days)


def audience_snapshot(spark: SparkSession, base_dir: str, audience_id: str = "community",
                      as_of: datetime | None = None) -> DataFrame:
    return promotions.audience_snapshot(_t(spark, base_dir, "audience_stats"), audience_id, as_of)


def audience_latest(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return promotions.audience_latest(_t(spark, base_dir, "audience_stats"), as_of)


def activity_summary(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    return promotions.activity_summary(spark, _t(spark, base_dir, "posted_promotions"),
                                       _t(spark, base_dir, "short_link_clicks"), _t(spark, base_dir, "short_links"),
                                       _t(spark, base_dir, "audience_stats"), as_of)


# ---------------------------------------------------------------------------------------------
# Page views and conversions
# ---------------------------------------------------------------------------------------------

def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "page_events")


def page_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.page_context(_events(spark, base_dir))


def utm_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.utm_attribution(_events(spark, base_dir))


def traffic_segments(spark: SparkSession, base_dir: str,
                     invite_url: str = "https://chat.whatsapp.example/INVITE") -> DataFrame:
    return pageviews.traffic_segments(_events(spark, base_dir), invite_url)


def visitor_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.visitor_identity(_events(spark, base_dir))


def sessionize(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.sessionize(_events(spark, base_dir))


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.page_flow(_events(spark, base_dir))


def dwell_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.dwell_time(_events(spark, base_dir))


def scroll_depth_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.scroll_depth_max(_events(spark, base_dir))


def click_count_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.click_count_map(_events(spark, base_dir))


def outbound_click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.outbound_click_counts(_events(spark, base_dir))


def page_view_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return pageviews.page_view_snapshots(_events(spark, base_dir))


def page_sessions_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final page-session row of every page view straight from raw events, published as a table."""
    out = pageviews.page_session_rows(_events(spark, base_dir)).select(*[c for c in SESSION_COLUMNS if c != "created_at"])
    path = _store(spark, out_dir).publish(out, "page_sessions_rollup", "events", sort_within=["page_view_id"])
    return spark.read.parquet(path)


def traffic_segment_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    seg = pageviews.traffic_segments(events)
    dwell = pageviews.dwell_time(events)
    out = pageviews.outbound_click_counts(events).select("page_view_id", "redirected_to_whatsapp")
    joined = seg.join(dwell, "page_view_id", "left").join(out, "page_view_id", "left")
    return joined.groupBy("in_app", "is_android").agg(
        F.count(F.lit(1)).alias("page_views"), F.avg("duration_ms").alias("avg_duration_ms"),
        F.count_if(F.coalesce(F.col("redirected_to_whatsapp"), F.lit(False))).alias("whatsapp_redirects"))


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversions.click_attribution(_events(spark, base_dir))


def click_cooldown(spark: SparkSession, base_dir: str, ms: int = 1200) -> DataFrame:
    return conversions.click_cooldown(_events(spark, base_dir), ms)


def scroll_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversions.scroll_milestones(_events(spark, base_dir))


def page_once_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversions.page_once_events(_events(spark, base_dir))


def conversion_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversions.conversion_fanout(_events(spark, base_dir))


def conversion_event_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All conversion events, also written as JSON lines partitioned by local event date."""
    log = _materialize(conversions.conversion_event_log(_events(spark, base_dir)))
    root = out_dir or workspace_dir(spark, "tables")
    conversions.with_event_date(log).write.mode("errorifexists").partitionBy("event_date").json(
        f"{root}/conversion_events/{_run_id()}")
    return log


def landing_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversions.landing_funnel(_events(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Payloads and stored sessions
# ---------------------------------------------------------------------------------------------

def beacon_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted payloads; unreadable ones are written with a reason to a quarantine table."""
    raw = _t(spark, base_dir, "beacons_raw")
    parsed = _materialize(payloads.parse_beacons(raw))
    _store(spark, out_dir).publish(
        parsed.where(F.col("reject_reason").isNotNull()).select("arrival_seq", "received_at", "body", "reject_reason"),
        "beacon_rejects", "all")
    return parsed.where(F.col("reject_reason").isNull()).drop("body", "reject_reason")


def page_view_upsert(spark: SparkSession, base_dir: str, order_by: str = "arrival") -> DataFrame:
    accepted = payloads.beacon_ingest(_t(spark, base_dir, "beacons_raw"))
    return payloads.page_view_upsert(_t(spark, base_dir, "page_sessions"), accepted, order_by)


def page_sessions_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest, quarantine, upsert and publish a new page-session table; report the counts."""
    store = _store(spark, out_dir)
    stored = _t(spark, base_dir, "page_sessions")
    parsed = _materialize(payloads.parse_beacons(_t(spark, base_dir, "beacons_raw")))
    store.publish(parsed.where(F.col("reject_reason").isNotNull())
                  .select("arrival_seq", "received_at", "body", "reject_reason"), "beacon_rejects", "refresh")
    accepted = parsed.where(F.col("reject_reason").isNull()).drop("body", "reject_reason")
    table = payloads.page_view_upsert(stored, accepted)
    path = store.publish(table, "page_sessions", "refreshed", sort_within=["page_view_id"])
    new_table = spark.read.parquet(path)
    beacon_views = accepted.select("page_view_id").distinct()
    stored_ids = stored.select("page_view_id", F.lit(True).alias("_stored"))
    touched = beacon_views.join(stored_ids, "page_view_id", "left")
    arrivals = parsed.agg(F.count(F.lit(1)).alias("arrivals"),
                          F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
                          F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    upserts = touched.agg(F.count_if(F.col("_stored").isNull()).alias("inserted"),
                          F.count_if(F.col("_stored").isNotNull()).alias("updated"))
    return spark.range(1).select(
        arrivals.select("arrivals").scalar().alias("arrivals"),
        arrivals.select("accepted").scalar().alias("accepted"),
        arrivals.select("rejected").scalar().alias("rejected"),
        upserts.select("inserted").scalar().alias("inserted"),
        upserts.select("updated").scalar().alias("updated"),
        new_table.agg(F.count(F.lit(1))).scalar().alias("table_rows"))


def stale_snapshot_overwrites(spark: SparkSession, base_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    accepted = payloads.beacon_ingest(_t(spark, base_dir, "beacons_raw"))
    return payloads.stale_snapshot_overwrites(_t(spark, base_dir, "page_sessions"), accepted, zone)


def page_session_funnel_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_sessions.page_session_funnel_by_campaign(_t(spark, base_dir, "page_sessions"), _t(spark, base_dir, "pixel_events"))


def lead_touch_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_sessions.lead_touch_attribution(_t(spark, base_dir, "page_sessions"))


def visitor_retention(spark: SparkSession, base_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    return stored_sessions.visitor_retention(_t(spark, base_dir, "page_sessions"), zone)


def utm_campaign_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_sessions.utm_campaign_performance(_t(spark, base_dir, "page_sessions"))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_sessions.session_summary(_t(spark, base_dir, "page_sessions"))


def daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_sessions.daily_unique_visitors(_t(spark, base_dir, "page_sessions"))


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_sessions.approx_daily_visitors(_t(spark, base_dir, "page_sessions"))


# ---------------------------------------------------------------------------------------------
# Crawled pages
# ---------------------------------------------------------------------------------------------

def tracked_link_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.tracked_link_catalog(_t(spark, base_dir, "site_pages"))


def affiliate_page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.affiliate_page_audit(_t(spark, base_dir, "site_pages"))


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex[:12]
