"""Ordered-sequence helpers that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_mart.functions.dates import SECONDS_PER_DAY

def with_next(df: DataFrame, group: str, order: Sequence[str], block: Column, carry: Sequence[str],
              prefix: str = "next_") -> DataFrame:
    """Add, for every row, the ``carry`` columns of the following row of its ``group`` by ``order``.

    ``block`` must be monotone in ``order`` within a group (for example a position divided by a
    block size), so every row of block j precedes every row of block j + 1. The following row is
    found with a window over each (group, block) only; the last row of a block takes the first row of
    the group's next non-empty block from a table with one row per block. A group of any size is
    therefore processed in pieces of one block, never sorted whole in one task. Rows with no
    following row get NULLs.
    """
    rows = df.withColumn("__block", block)
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])
    in_block = Window.partitionBy(group, "__block").orderBy(*order)
    local = rows.withColumn("__next", F.lead(key).over(in_block))
    firsts = rows.groupBy(group, "__block").agg(F.min(key).alias("__first"))
    over_blocks = Window.partitionBy(group).orderBy("__block")
    following = firsts.select(group, "__block", F.lead("__first").over(over_blocks).alias("__after"))
    joined = local.join(following, [group, "__block"], "left")
    nxt = F.coalesce(F.col("__next"), F.col("__after"))
    return joined.select(*df.columns, *[nxt[c].alias(f"{prefix}{c}") for c in carry],
                         nxt.isNotNull().alias(f"{prefix}exists"))


def with_latest_before(df: DataFrame, other: DataFrame, key: str, at: str, other_at: str, tie: str, carry: Sequence[str],
                       block_seconds: int = 30 * SECONDS_PER_DAY) -> DataFrame:
    """An as-of join: add, for every row, the ``carry`` columns of the latest row of ``other`` with its ``key`` at or before it.

    ``at`` and ``other_at`` are the timestamps; of several latest rows the one with the greatest ``tie`` counts. Rows that find
    none, have no key or no time get NULLs. Both sides are sorted together in blocks of time, never a whole
    key at once: within a block the last row seen so far is the answer, and a row before the block's first one takes the latest of the
    blocks before, from a table with one row per key and block. So a key that holds a large share of all rows is split among tasks.
    """
    def block(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / F.lit(block_seconds))

    found = F.struct(F.col(other_at).alias("at"), F.col(tie).alias("tie"), *[F.col(c).alias(c) for c in carry])
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    events = other.where(F.col(key).isNotNull() & F.col(other_at).isNotNull()).select(
        F.col(key).alias("key"), block(other_at).alias("block"), found.alias("found"))
    rows = df.where(usable).select(F.col(key).alias("key"), block(at).alias("block"), F.col(at).alias("at"), F.struct(*df.columns).alias("row"))
    both = events.withColumn("at", F.col("found.at")).unionByName(rows, allowMissingColumns=True)
    # At one instant the other side comes first, so that a row finds what happened at its own time.
    so_far = Window.partitionBy("key", "block").orderBy("at", F.col("row").isNotNull(), "found.tie").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull())

    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.unionByName(rows.select("key", "block"), allowMissingColumns=True).groupBy("key", "block").agg(F.max("found").alias("latest"))
    earlier = blocks.select("key", "block", F.last("latest", ignorenulls=True).over(before).alias("earlier")).where(F.col("earlier").isNotNull())
    joined = within.join(earlier, ["key", "block"], "left").withColumn("found", F.coalesce("found", "earlier"))
    matched = joined.select("row.*", *[F.col("found")[c].alias(c) for c in carry])
    return matched.unionByName(df.where(~usable), allowMissingColumns=True)


def with_running_sum(df: DataFrame, group: str, order: str, block: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of a ``group`` up to and including this one, by ``order`` (without ties).

    ``block`` must be monotone in ``order`` within a group. Sums run within a (group, block); what earlier blocks add up to
    comes from a table with one row per block, so no group is sorted whole in one task.
    """
    rows = df.withColumn("__block", block)
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "__block").agg(F.sum(value).alias("__total")).select(
        group, "__block", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(group, "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("__within", F.sum(value).over(within)).join(totals, [group, "__block"])
            .select(*df.columns, (F.col("__before") + F.col("__within")).alias(name)))
