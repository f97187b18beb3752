"""Page-view payloads: strict ingestion of the raw beacon log and the upsert into the stored
page-session table.

Bodies are parsed once into Spark's VARIANT type. The JSON type of every known field is checked
with ``schema_of_variant`` (so ``"123ms"``, quoted numbers or fractions in integer fields are
rejects, not silent nulls) before the typed values are read with ``variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, MapType, StringType

from dealflow.config import LOCAL_ZONE
from dealflow.functions.timeparts import local_date
from dealflow.operators.ordered import carry_last
from dealflow.sources.schemas import PAGE_VIEW_PAYLOAD, PAYLOAD_COLUMNS

ARRIVALS_PER_BUCKET = 1 << 20
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _type_ok(t: Column, values_ok: Column | None, data_type) -> Column:
    """True when a field's JSON type ``t`` (from ``schema_of_variant``) fits ``data_type``; a
    missing field or a JSON null always fits."""
    missing = t.isNull() | (t == "VOID") | (t == "NULL")
    if isinstance(data_type, StringType):
        ok = t == "STRING"
    elif isinstance(data_type, (IntegerType, LongType)):
        ok = t.isin(*_INT_TYPES)
    elif isinstance(data_type, BooleanType):
        ok = t == "BOOLEAN"
    elif isinstance(data_type, MapType):
        ok = t.startswith("OBJECT") & F.coalesce(values_ok, F.lit(False))
    else:
        raise TypeError(data_type)
    return missing | ok


def _too_large(v: Column, field) -> Column:
    """True for a whole number that its column's type cannot hold."""
    if not isinstance(field.dataType, IntegerType):
        return F.lit(False)
    path = f"$.{field.name}"
    return F.try_variant_get(v, path, "int").isNull() & F.try_variant_get(v, path, "decimal(38,0)").isNotNull()


def parse_beacons(raw: DataFrame) -> DataFrame:
    """Each distinct arrival with ``reject_reason`` (null when accepted) and the typed fields.

    Rows repeating an arrival are one arrival. The body is parsed once into a VARIANT column;
    the JSON type of every field is then read from it in one projection and the typed values in
    the next.
    """
    # Parsing inside the de-duplicating aggregate makes the parsed value an aggregate output:
    # filters on it cannot be pushed below it, so no later check re-parses the body.
    parsed = raw.groupBy("arrival_seq").agg(
        F.first("received_at").alias("received_at"), F.first("body").alias("body"),
        F.first(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))).alias("_all"))
    # Read as the only element of an array, a body with anything after its object is no valid JSON.
    alone = F.try_variant_get(F.col("_all"), "$[1]", "variant").isNull()
    parsed = parsed.withColumn("_v", F.when(alone, F.try_variant_get(F.col("_all"), "$[0]", "variant")))
    v = F.col("_v")
    fields = PAGE_VIEW_PAYLOAD.fields
    typed = parsed.select(
        "arrival_seq", "received_at", "body", "_v",
        F.schema_of_variant(v).alias("_top"),
        *[F.schema_of_variant(F.try_variant_get(v, f"$.{f.name}", "variant")).alias(f"_t_{f.name}") for f in fields],
        F.forall(F.map_values(F.try_variant_get(v, "$.click_counts", "map<string,variant>")),
                 lambda x: F.schema_of_variant(x).isin(*_INT_TYPES)).alias("_counts_ok"),
    )
    bad_field = F.coalesce(*[
        F.when(~_type_ok(F.col(f"_t_{f.name}"), F.col("_counts_ok"), f.dataType) | _too_large(v, f), F.lit(f"bad_type:{f.name}"))
        for f in fields])
    pv = F.try_variant_get(v, "$.page_view_id", "string")
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(F.trim(F.col("body")) == "", F.lit("empty_body"))
              .when(v.isNull(), F.lit("invalid_json"))
              .when(~F.coalesce(F.col("_top").startswith("OBJECT"), F.lit(False)), F.lit("not_an_object"))
              .when(F.coalesce(F.col("_t_page_view_id") != "STRING", F.lit(True)) | (F.coalesce(pv, F.lit("")) == ""),
                    F.lit("missing_page_view_id"))
              .otherwise(bad_field))
    values = [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in fields]
    # Fields that come out of a generator are computed once; a filter on them is not moved below it.
    fields_once = F.inline(F.array(F.struct(reason.alias("reject_reason"), *values)))
    return typed.select("arrival_seq", "received_at", "body", fields_once)


def beacon_ingest(raw: DataFrame) -> DataFrame:
    """Accepted arrivals as typed page-session rows with their arrival order and time."""
    parsed = parse_beacons(raw)
    return parsed.where(F.col("reject_reason").isNull()).select("arrival_seq", "received_at", *PAYLOAD_COLUMNS)


def beacon_rejects(raw: DataFrame) -> DataFrame:
    """Arrivals that cannot be read, with the reason, for the quarantine table."""
    parsed = parse_beacons(raw)
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "arrival_seq", "received_at", "body", "reject_reason")


def page_view_upsert(stored: DataFrame, accepted: DataFrame, order_by: str = "arrival") -> DataFrame:
    """Upsert accepted payloads into the stored page sessions.

    Per page view the payload of the last arrival wins (or, with ``order_by='duration_ms'``, the
    one with the largest duration, ties to the later arrival); ``created_at`` stays the stored
    one, else the receive time of the first arrival. Beacons are first reduced to one row per
    page view with partial ``max_by``/``min_by`` aggregation, so repeated beacons of one page
    view never reach a single task in full.
    """
    if order_by == "arrival":
        rank = F.col("arrival_seq")
    elif order_by == "duration_ms":
        rank = F.struct(F.col("duration_ms"), F.col("arrival_seq"))
    else:
        raise ValueError("order_by must be 'arrival' or 'duration_ms'")
    latest = accepted.groupBy("page_view_id").agg(
        F.max_by(F.struct(*[c for c in PAYLOAD_COLUMNS if c != "page_view_id"]), rank).alias("b"),
        F.min_by(F.col("received_at"), F.col("arrival_seq")).alias("first_received"))
    joined = stored.alias("s").join(latest.alias("n"), "page_view_id", "full")
    has_beacon = F.col("n.b").isNotNull()
    cols = [F.when(has_beacon, F.col(f"n.b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
            for c in PAYLOAD_COLUMNS if c != "page_view_id"]
    return joined.select("page_view_id", *cols,
                         F.coalesce(F.col("s.created_at"), F.col("n.first_received")).alias("created_at"))


def stale_snapshot_overwrites(stored: DataFrame, accepted: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local day, page views whose row an older payload overwrote, and those that it reopened.

    Payloads apply in order of arrival, whatever their age; one whose duration is below that of
    the row it replaces is stale.
    """
    row = F.struct("duration_ms", "closed").alias("row")
    held = stored.select("page_view_id", F.lit(-(2**62)).alias("arrival_seq"), F.lit(None).cast("timestamp").alias("received_at"), row)
    rows = held.unionByName(accepted.select("page_view_id", "arrival_seq", "received_at", row))
    replaced = carry_last(rows, "page_view_id", ["arrival_seq"], F.floor(F.col("arrival_seq") / ARRIVALS_PER_BUCKET),
                          {"before": F.col("row")}, include_own=False)
    stale = replaced.where("row.duration_ms < before.duration_ms")
    reopened = F.coalesce(F.col("before.closed") & ~F.col("row.closed"), F.lit(False))
    views = stale.groupBy(local_date(F.col("received_at"), zone).alias("day"), "page_view_id").agg(F.bool_or(reopened).alias("reopened"))
    return views.groupBy("day").agg(F.count(F.lit(1)).alias("overwritten_page_views"), F.count_if("reopened").alias("reopened_page_views"))
