"""Applying the admin change log to the link catalog: inserts, updates, deletes and a full
ordered replay.

Every change carries complete new values, so whether the row it would produce breaks a
constraint does not depend on earlier changes. What does depend on order is only whether the
slug exists, and that is decided by the last *applied* insert or delete before a change. The
replay is therefore a running ``last(...)`` over each slug's changes plus partial ``max_by``
aggregates, never a per-slug loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.policy import DEFAULT_POLICY, PatternPolicy
from dealflow.functions.timeparts import as_utc, ts_lit
from dealflow.operators.links import constraint_failures
from dealflow.sources.schemas import LINK_COLUMNS

VALUE_COLUMNS = ["target_url", "title", "active", "expires_at", "network", "product_id"]


def _new_active(op: Column) -> Column:
    return F.when(op == "insert", F.coalesce(F.col("active"), F.lit(True))).otherwise(F.col("active"))


def change_failures(stamp: Column, policy: PatternPolicy = DEFAULT_POLICY) -> Column:
    """Constraints broken by the row an insert or update would produce (``stamp`` stands in for
    its timestamps, which are never null)."""
    return constraint_failures(F.col("slug"), F.col("target_url"), _new_active(F.col("op")), stamp, stamp,
                               F.col("network"), F.col("product_id"), policy)


def _reason_from_failures(failures: Column) -> Column:
    return F.when(F.size(failures) > 0, F.concat(F.lit("constraint:"), F.array_join(failures, ",")))


def link_insert(links: DataFrame, changes: DataFrame, as_of: datetime | None = None,
                policy: PatternPolicy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Insert new links. Returns ``(catalog, rejects)``; rejects carry ``change_id`` and a reason."""
    stamp = ts_lit(as_utc(as_of))
    ins = changes.where(F.col("op") == "insert")
    w = Window.partitionBy("slug").orderBy("changed_at", "change_id")
    ins = ins.withColumn("_rn", F.row_number().over(w)).withColumn("_fail", change_failures(stamp, policy))
    ins = ins.join(links.select("slug", F.lit(True).alias("_exists")), "slug", "left")
    reason = (F.when(F.col("_exists").isNotNull(), F.lit("slug_exists"))
              .when(F.col("_rn") > 1, F.lit("not_earliest_insert"))
              .otherwise(_reason_from_failures(F.col("_fail"))))
    ins = ins.withColumn("reason", reason)
    accepted = ins.where(F.col("reason").isNull()).select(
        "slug", "target_url", "title", _new_active(F.col("op")).alias("active"), "expires_at",
        stamp.alias("created_at"), stamp.alias("updated_at"), "network", "product_id")
    rejects = ins.where(F.col("reason").isNotNull()).select("change_id", "slug", "op", "reason")
    return links.select(*LINK_COLUMNS).unionByName(accepted), rejects


def link_update(links: DataFrame, changes: DataFrame, as_of: datetime | None = None,
                policy: PatternPolicy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Apply the last update per slug. Returns ``(catalog, rejects)``."""
    stamp = ts_lit(as_utc(as_of))
    upd = changes.where(F.col("op") == "update")
    w = Window.partitionBy("slug").orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    upd = upd.withColumn("_rn", F.row_number().over(w)).withColumn("_fail", change_failures(stamp, policy))
    upd = upd.join(links.select("slug", F.lit(True).alias("_exists")), "slug", "left")
    reason = (F.when(F.col("_rn") > 1, F.lit("not_latest_update"))
              .when(F.col("_exists").isNull(), F.lit("slug_missing"))
              .otherwise(_reason_from_failures(F.col("_fail"))))
    upd = upd.withColumn("reason", reason)
    applied = upd.where(F.col("reason").isNull()).select(
        "slug", F.struct(*VALUE_COLUMNS).alias("_new"))
    merged = links.join(applied, "slug", "left")
    hit = F.col("_new").isNotNull()
    catalog = merged.select(
        "slug", *[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS[:4]],
        "created_at", F.when(hit, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
        *[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS[4:]]
    ).select(*LINK_COLUMNS)
    rejects = upd.where(F.col("reason").isNotNull()).select("change_id", "slug", "op", "reason")
    return catalog, rejects


def link_delete_cascade(links: DataFrame, clicks: DataFrame, changes: DataFrame
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete links named by delete changes with their clicks.

    Returns ``(report, catalog, click_log)``: one report row per deleted existing slug with the
    number of clicks removed. Clicks are counted per slug before the join, so a popular link is
    one row, not a skewed join key.
    """
    deleted = changes.where(F.col("op") == "delete").select("slug").distinct() \
        .join(links.select("slug"), "slug", "left_semi")
    per_slug = clicks.groupBy("slug").agg(F.count(F.lit(1)).alias("clicks_removed"))
    report = deleted.join(per_slug, "slug", "left").select(
        "slug", F.coalesce(F.col("clicks_removed"), F.lit(0)).cast("long").alias("clicks_removed"))
    catalog = links.join(deleted, "slug", "left_anti")
    click_log = clicks.join(deleted, "slug", "left_anti")
    return report, catalog, click_log


def replay_changes(links: DataFrame, changes: DataFrame, policy: PatternPolicy = DEFAULT_POLICY,
                   bucket_ms: int = 86_400_000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay the whole change log in ``(changed_at, change_id)`` order per slug.

    Returns ``(catalog, skipped, deleted)`` as :func:`apply_judged_changes` does.
    """
    return apply_judged_changes(links, judge_changes(links, changes, policy, bucket_ms))


def judge_changes(links: DataFrame, changes: DataFrame, policy: PatternPolicy = DEFAULT_POLICY,
                  bucket_ms: int = 86_400_000) -> DataFrame:
    """The change log with ``_applied`` and, for a change that is skipped, its ``reason``.

    A change whose resulting row breaks a constraint, or that does not fit the slug's existence
    (an insert of an existing slug, an update or delete of an absent one), is skipped.
    """
    order = F.struct("changed_at", "change_id")
    known_op = F.col("op").isin("insert", "update", "delete")
    fail = change_failures(F.col("changed_at"), policy)
    ch = changes.withColumn("_fail", F.when(F.col("op") == "delete", F.array().cast("array<string>"))
                            .otherwise(fail))
    ch = ch.withColumn("_valid", known_op & (F.size("_fail") == 0))
    ch = ch.join(links.select("slug", F.lit(True).alias("_stored")), "slug", "left")
    # The last valid insert or delete before each change, carried in two levels (per slug and
    # time bucket by a window, across buckets by a small summary) so that a slug with a very
    # long history is not one task.
    exist_op = F.when(F.col("_valid") & F.col("op").isin("insert", "delete"), F.col("op"))
    ch = ch.withColumns({"_exist_op": exist_op,
                         "_b": F.floor(F.unix_micros("changed_at") / F.lit(bucket_ms * 1000))})
    w = Window.partitionBy("slug", "_b").orderBy("changed_at", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    ch = ch.withColumn("_prev_in", F.last("_exist_op", ignorenulls=True).over(w))
    summary = ch.groupBy("slug", "_b").agg(
        F.max_by(F.col("_exist_op"), F.when(F.col("_exist_op").isNotNull(), order)).alias("_last_b"))
    wb = Window.partitionBy("slug").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("slug", "_b", F.last("_last_b", ignorenulls=True).over(wb).alias("_prev_b"))
    ch = ch.join(carried, ["slug", "_b"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
    ch = ch.withColumn("_exists_before", F.when(prev.isNull(), F.coalesce(F.col("_stored"), F.lit(False)))
                       .otherwise(prev == "insert"))
    applied = F.col("_valid") & F.when(F.col("op") == "insert", ~F.col("_exists_before")) \
        .otherwise(F.col("_exists_before"))
    ch = ch.withColumn("_applied", applied)
    reason = (F.when(~known_op, F.lit("unknown_op"))
              .when(F.size("_fail") > 0, _reason_from_failures(F.col("_fail")))
              .when(F.col("op") == "insert", F.lit("slug_exists"))
              .otherwise(F.lit("slug_missing")))
    return ch.select(*changes.columns, "_applied", F.when(~F.col("_applied"), reason).alias("reason"))


def apply_judged_changes(links: DataFrame, judged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the result of :func:`judge_changes`; returns ``(catalog, skipped, deleted)``.

    An insert creates a slug (null active means true; both timestamps become ``changed_at``); an
    update replaces the six value columns and stamps ``updated_at``; a delete removes the slug.
    ``deleted`` has each slug that a delete removed and, where a later insert brought it back,
    the time of its last delete as ``clicks_before``.
    """
    skipped = judged.where(~F.col("_applied")).select("change_id", "slug", "op", "reason")
    order = F.struct("changed_at", "change_id")
    a = F.col("_applied")
    values = F.struct(*[(_new_active(F.col("op")) if c == "active" else F.col(c)).alias(c) for c in VALUE_COLUMNS])
    per_slug = judged.groupBy("slug").agg(
        F.max_by(F.when(a & F.col("op").isin("insert", "delete"), F.col("op")),
                 F.when(a & F.col("op").isin("insert", "delete"), order)).alias("_last_exist_op"),
        F.max_by(F.when(a & F.col("op").isin("insert", "update"), values),
                 F.when(a & F.col("op").isin("insert", "update"), order)).alias("_values"),
        F.max_by(F.when(a & (F.col("op") == "insert"), F.col("changed_at")),
                 F.when(a & (F.col("op") == "insert"), order)).alias("_created"),
        F.max_by(F.when(a, F.col("changed_at")), F.when(a, order)).alias("_touched"),
        F.max(F.when(a & (F.col("op") == "delete"), F.col("changed_at"))).alias("_deleted_at"))
    merged = links.withColumn("_in_catalog", F.lit(True)).join(per_slug, "slug", "full")
    exists = F.when(F.col("_last_exist_op").isNotNull(), F.col("_last_exist_op") == "insert") \
        .otherwise(F.coalesce(F.col("_in_catalog"), F.lit(False)))
    has_values = F.col("_values").isNotNull()
    catalog = merged.where(exists).select(
        "slug",
        *[F.when(has_values, F.col(f"_values.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS[:4]],
        F.coalesce(F.col("_created"), F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("_touched"), F.col("updated_at")).alias("updated_at"),
        *[F.when(has_values, F.col(f"_values.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS[4:]],
    ).select(*LINK_COLUMNS)
    deleted = per_slug.where(F.col("_deleted_at").isNotNull()).select(
        "slug", F.when(F.col("_last_exist_op") == "insert", F.col("_deleted_at")).alias("clicks_before"))
    return catalog, skipped, deleted


def remove_deleted_clicks(clicks: DataFrame, deleted: DataFrame) -> DataFrame:
    """Clicks without those of deleted links. A slug that was inserted again keeps the clicks made
    since its last delete."""
    removed = deleted.select(F.col("slug").alias("_slug"), "clicks_before")
    older = F.col("clicks_before").isNull() | (F.col("created_at") < F.col("clicks_before"))
    return clicks.join(removed, (F.col("slug") == F.col("_slug")) & older, "left_anti")
