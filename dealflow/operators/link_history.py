"""Versions of every link over time, rebuilt from the change log, and the redirects they explain.

The catalog keeps only each link's current row. The change log tells what it was before, so an
old request can be compared with the link of its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.policy import DEFAULT_POLICY, PatternPolicy, target_allowed
from dealflow.operators.catalog_changes import VALUE_COLUMNS, judge_changes
from dealflow.operators.ordered import DAY_US, carry_last
from dealflow.operators.redirects import request_identity

HISTORY_COLUMNS = ["slug", "version", "valid_from", "valid_to", "target_url", "title", "active", "expires_at",
                   "created_at", "updated_at", "network", "product_id"]
_BEFORE_ALL = -(2**62)  # stands for the time of a stored row, which precedes every change


def link_history(links: DataFrame, changes: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per version of a slug, valid from ``valid_from`` until just before ``valid_to``.

    The stored row is the first version (null ``valid_from``); every applied insert or update
    starts another; a delete ends the last one. Null ``valid_to`` marks the current version.

    Numbers and bounds are found per slug and day first and then carried over days by a small
    summary, so the changes of one busy link are never a single task.
    """
    applied = judge_changes(links, changes, policy).where("_applied")
    new_active = F.when(F.col("op") == "insert", F.coalesce("active", F.lit(True))).otherwise(F.col("active"))
    stored = links.select("slug", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(_BEFORE_ALL).alias("_at"),
                          F.lit(0).cast("long").alias("_id"), F.lit(1).alias("_starts"), "created_at", "updated_at",
                          *VALUE_COLUMNS)
    changed = applied.select(
        "slug", F.col("changed_at").alias("valid_from"), F.unix_micros("changed_at").alias("_at"),
        F.col("change_id").alias("_id"), (F.col("op") != "delete").cast("int").alias("_starts"),
        F.when(F.col("op") == "insert", F.col("changed_at")).alias("created_at"), F.col("changed_at").alias("updated_at"),
        *[new_active.alias(c) if c == "active" else c for c in VALUE_COLUMNS])
    rows = stored.unionByName(changed).withColumn("_day", F.floor(F.col("_at") / DAY_US))

    order, born = F.struct("_at", "_id"), F.col("created_at").isNotNull()
    inside = Window.partitionBy("slug", "_day").orderBy("_at", "_id")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"_number": F.sum("_starts").over(so_far), "_next": F.lead("valid_from").over(inside),
                             "_born": F.last("created_at", ignorenulls=True).over(so_far)})
    days = rows.groupBy("slug", "_day").agg(
        F.sum("_starts").alias("_started"), F.min("valid_from").alias("_first"),
        F.max_by("created_at", F.when(born, order)).alias("_last_born"))
    by_day = Window.partitionBy("slug").orderBy("_day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("slug", "_day", F.coalesce(F.sum("_started").over(before), F.lit(0)).alias("_offset"),
                       F.lead("_first").over(by_day).alias("_next_day"),
                       F.last("_last_born", ignorenulls=True).over(before).alias("_born_before"))
    return rows.where("_starts = 1").join(days, ["slug", "_day"]).withColumns({
        "version": (F.col("_number") + F.col("_offset")).cast("int"), "valid_to": F.coalesce("_next", "_next_day"),
        "created_at": F.coalesce("_born", "_born_before")}).select(*HISTORY_COLUMNS)


def _served(version: str, at: Column) -> Column:
    """The target of a ``version`` struct if it can be served at ``at``."""
    unexpired = F.col(f"{version}.expires_at").isNull() | (F.col(f"{version}.expires_at") > at)
    return F.when(unexpired, F.col(f"{version}.target"))


def redirect_history_audit(requests: DataFrame, history: DataFrame, policy: PatternPolicy = DEFAULT_POLICY) -> DataFrame:
    """Requests that the link of their time sent elsewhere than the current link would.

    ``history`` is a result of :func:`link_history`. A target is null where there was no link or
    where it could not be served at the request's time.
    """
    allowed = F.coalesce("active", F.lit(False)) & F.coalesce(target_allowed(F.col("target_url"), F.col("network"), policy), F.lit(False))
    versions = history.select("slug", "version", "valid_from", "valid_to", F.struct(
        F.when(allowed, F.col("target_url")).alias("target"), "expires_at", "valid_to").alias("link"))
    changed = versions.where("valid_from is not null or valid_to is not null")
    asked = request_identity(requests).select("request_id", "ts", "slug").join(changed.select("slug").distinct(), "slug", "left_semi")

    # Versions and requests of a slug in order of time; a version counts from its own instant on.
    starts = changed.select(
        "slug", F.coalesce(F.unix_micros("valid_from"), F.lit(_BEFORE_ALL)).alias("_at"), F.lit(0).alias("_asked"),
        F.col("version").cast("long").alias("_id"), F.lit(None).cast("timestamp").alias("ts"), "link")
    points = asked.select("slug", F.unix_micros("ts").alias("_at"), F.lit(1).alias("_asked"), F.col("request_id").alias("_id"), "ts") \
        .unionByName(starts, allowMissingColumns=True)
    held = carry_last(points, "slug", ["_at", "_asked", "_id"], F.floor(F.col("_at") / DAY_US), {"then": F.col("link")}) \
        .where("_asked = 1").select("slug", F.col("_id").alias("request_id"), "ts", "then")
    current = changed.where("valid_to is null").select("slug", F.col("link").alias("now"))
    in_force = F.col("then.valid_to").isNull() | (F.col("ts") < F.col("then.valid_to"))
    return (held.join(current, "slug", "left")
            .select("request_id", "ts", "slug", F.when(in_force, _served("then", F.col("ts"))).alias("target_then"),
                    _served("now", F.col("ts")).alias("target_now"))
            .where(~F.col("target_then").eqNullSafe(F.col("target_now"))))
