"""The click cooldown against a plain loop, busy keys included."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealflow.operators.conversions import apply_cooldown



def _clicks(spark, rows):
    """Clicks from (event_id, page view, milliseconds, seq, href)."""
    table = spark.createDataFrame(rows, "event_id long, page_view_id string, ms long, seq long, href string")
    return table.select("event_id", "page_view_id", "seq", F.timestamp_millis("ms").alias("ts"), F.lit("offers").alias("event_type"),
                        F.lit("Go").alias("button_text"), F.lit("hero").alias("source_section"), "href", F.lit(None).cast("string").alias("page_url"))


def _loop(rows, ms):
    keys = defaultdict(list)
    for event_id, view, at, seq, href in rows:
        keys[view, href or ""].append((at, seq, event_id))
    kept = set()
    for clicks in keys.values():
        last = None
        for at, _, event_id in sorted(clicks):
            if last is None or at - last >= ms:
                last = at
                kept.add(event_id)
    return kept


@pytest.mark.parametrize("bucket_ms", [500, 7_000, 600_000])
def test_cooldown_matches_a_loop_for_any_bucket(spark, bucket_ms):
    draw = random.Random(bucket_ms)
    rows = [(i, draw.choice(["a", "b", None]), draw.choice([40_000, 400_000]) + int(draw.expovariate(1 / 9_000)), draw.randrange(5),
             draw.choice(["x", "", None])) for i in range(3_000)]
    found = apply_cooldown(_clicks(spark, rows), 1200, bucket_ms)
    assert found.dtypes == _clicks(spark, rows[:1]).dtypes
    assert sorted(row.event_id for row in found.collect()) == sorted(_loop(rows, 1200))


def test_one_key_clicked_every_second_is_spread_and_matches_a_loop(spark):
    rows = [(i, "busy", i * 1000 + i % 7, i, "x") for i in range(100_000)]
    found = apply_cooldown(_clicks(spark, rows).repartition(4), 1200)
    assert {row.event_id for row in found.select("event_id").collect()} == _loop(rows, 1200)
    tasks = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 1 and max(row["count"] for row in tasks) < 40_000


def test_no_cooldown_keeps_every_click(spark):
    rows = [(i, "a", 5, i, "x") for i in range(4)]
    assert apply_cooldown(_clicks(spark, rows), 0).count() == 4
    assert apply_cooldown(_clicks(spark, []), 1200).count() == 0
