"""Dealing rows to shards by jump consistent hashing.

A key walks through the shard counts 1, 2, 3, ... and jumps into shard ``j`` when
the count reaches ``j + 1`` with probability ``1 / (j + 1)``.  Its shard is the last
one it jumped into below the wanted count.  No table of ranges is kept, and one
more shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.llm.common import as_row, written

# A key makes about ln(shards) jumps.  Stopping after this many leaves the shard of a key the same
# for every larger count, so the consistency holds; no real key comes near it.
MAX_JUMPS = 64
# Rows that one task numbers at a time.
ROWS_PER_RUN = 250_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a stable key.

    ``key`` may be of any type that Spark hashes; null is a key like any other.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, step: Column) -> Column:
        # 53 random bits of the key and the shard it stands in, as a fraction in (0, 1]
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(2.0**53)
        to = F.least(F.floor((state["next"] + 1) / draw), F.lit(2**62))
        moved = F.struct(state["next"].alias("at"), to.cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: s["at"]).cast("int")


def assign_shards(
    rows: DataFrame, key: str, shards: int, order: list[str] | None = None
) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers a shard's rows from 0 without gaps; ``grown_shard`` is the
    shard that the row would have with one shard more.  Input columns with those
    names are replaced.  Equal keys share a shard; ``order`` (the key by default)
    settles their slots, and rows that are equal in it take them in any order.

    A shard holds a fixed share of all rows however large the table is, so its
    rows are numbered in runs of bounded size, each starting where the runs
    before it end.
    """
    placed = rows.select(
        as_row(rows, "shard", "slot", "grown_shard"),
        F.struct(*(order or [key])).alias("_order"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    runs = rows.select(key).count() // (shards * ROWS_PER_RUN) + 1
    # A hot key is spread over the runs by the other columns that order it.
    placed = written(
        placed.withColumn("_run", F.pmod(F.xxhash64("_order"), F.lit(runs))), "shards"
    )
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "_run")
        .count()
        .select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_run").orderBy("_order")
    numbered = placed.withColumn("_nth", F.row_number().over(within) - 1)
    slot = (F.col("_start") + F.col("_nth")).cast("long").alias("slot")
    return numbered.join(starts, ["shard", "_run"]).select("_row.*", "shard", "grown_shard", slot)


def write_shards(rows: DataFrame, path: str, key: str, shards: int) -> None:
    """Store the rows as Parquet, one folder ``shard=N`` for each shard that has rows."""
    placed = rows.drop("shard").withColumn("shard", jump_shard(F.col(key), shards))
    placed.write.partitionBy("shard").parquet(path)
