"""Weighted rendezvous sharding of records by a stable key.

Every shard draws a pseudo-random number from (key, shard); the shard with the
highest ``-weight / ln(draw)`` takes the record. The choice depends on the key
and the shards alone, so adding a shard moves records only into that shard,
and dropping one spreads only its own records over the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Records that share one numbering slice; a slice is sorted in one task.
SLICE_ROWS = 200_000


def _draw(key: Column, shard: int) -> Column:
    """A uniform number in (0, 1) that only the key and the shard decide."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2**53))


def rendezvous_shard(key: Column, weights: dict[int, float]) -> Column:
    """The shard of ``key`` among ``weights`` (shard number -> positive weight).

    A null key is a key like any other: all its records meet in one shard.
    Equal scores go to the larger shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("shards need positive weights")
    key = F.coalesce(key.cast("string"), F.lit("\0null"))
    scored = [
        F.struct((-F.lit(float(weight)) / F.log(_draw(key, shard))).alias("score"), F.lit(shard).alias("shard"))
        for shard, weight in sorted(weights.items())
    ]
    best = scored[0] if len(scored) == 1 else F.greatest(*scored)
    return best["shard"]


def assign_shards(rows: DataFrame, key: str, weights: dict[int, float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with their shard and a gapless slot number within it.

    Slots are numbered in slices of a shard, so no shard is sorted in one
    task: the slices are counted first, and each starts where the ones before
    it end. Repeated keys keep a slot each; an empty table stays empty.
    The columns ``shard`` and ``slot`` must be new.
    """
    if clash := {shard, slot} & set(rows.columns):
        raise ValueError(f"columns already there: {sorted(clash)}")
    slices = max(1, -(-rows.count() // (SLICE_ROWS * len(weights))))
    part = "__slice"
    placed = rows.withColumn(shard, rendezvous_shard(F.col(key), weights)).withColumn(
        part, F.pmod(F.hash(F.col(key)), F.lit(slices))
    )
    # One row per shard and slice: a few per hundred thousand records.
    before = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(F.col(shard).alias("__shard"), F.col(part).alias("__part"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(shard, part).orderBy(F.col(key))
    numbered = placed.withColumn(slot, F.row_number().over(within).cast("long") - 1)
    joined = numbered.join(starts, (F.col(shard) == F.col("__shard")) & (F.col(part) == F.col("__part")))
    return joined.select(*rows.columns, shard, (F.col(slot) + F.col("__start")).alias(slot))
