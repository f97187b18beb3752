"""Stable shards for training files by jump consistent hashing.

A row's shard depends on its key and the number of shards alone. There is no table of ranges or
ring positions: the key jumps through growing shard counts, each jump drawn from a pseudorandom
sequence that the key seeds, and the last jump below the number of shards is its shard. Adding a
shard moves only the rows that the new shard receives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 64
_DRAWS = 2**31


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to shards - 1) of a key.

    From shard b the next jump goes to floor((b + 1) / u) for a uniform u in (0, 1] drawn from
    the key and b; the sequence stops before it reaches the number of shards. Each step goes up
    by one at least, so ``shards`` steps are always enough.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(shard: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 33) + 1
        target = F.floor((shard + 1) * F.lit(float(_DRAWS)) / draw)
        return F.when(target < shards, target).otherwise(shard)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), step).cast("int")


def assign_shards(docs: DataFrame, shards: int, slot_buckets: int = SLOT_BUCKETS) -> DataFrame:
    """Shard and place of every document.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32,
    law ('key'), shard, slot (0, 1, ... without gaps in each shard) and grown_shard (the shard
    if there were one more). Null texts count as empty; a null doc_id is a key like any other.
    Repeated rows get the same shard and slots of their own.

    Slots are numbered without putting a shard into one task: equal rows are counted first, each
    shard is cut into ``slot_buckets`` parts by hash, and a part starts where the ones before it
    end. A row that is repeated very often is one counted row until its slots are written out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                           (F.octet_length(text) + 8).cast("long").alias("size"),
                           F.crc32(text.cast("binary")).alias("text_crc32"))
               .groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
               .withColumns({"shard": jump_shard(F.col("doc_id"), shards),
                             "bucket": F.pmod(F.xxhash64("text_crc32", "doc_id"), F.lit(slot_buckets))}))
    totals = counted.groupBy("shard", "bucket").agg(F.sum("copies").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = (Window.partitionBy("shard", "bucket").orderBy("doc_id", "size", "text_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (counted.withColumn("ahead", F.coalesce(F.sum("copies").over(within), F.lit(0)))
              .join(starts, ["shard", "bucket"])
              .withColumn("first", F.col("start") + F.col("ahead")))
    return (placed.withColumn("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")))
