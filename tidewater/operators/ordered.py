"""Running aggregates over ordered groups that may be very large.

A window ``partitionBy(group).orderBy(order)`` puts a whole group in one task; a Kafka partition or a hot
person ID can hold a third of all rows. These operators split each group into blocks of the order key
(offset ranges or time buckets), run the window inside each block, and add what earlier blocks carry in
from a small per-block summary (one row per block), so no task ever sees more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def offset_block(offset: Column, size: int = 1 << 20) -> Column:
    """Blocks of ``size`` consecutive offsets."""
    return F.floor(offset / F.lit(size)).cast("long")


def time_block(ts: Column, seconds: int = 3600) -> Column:
    """Blocks of ``seconds`` of event time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def running_max_before(df: DataFrame, group: list[str], order: list[str], value: str, block: Column,
                       out: str, summary_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group that come strictly earlier in
    ``order`` (NULL for the first row). ``block`` must not decrease along ``order`` within a group.

    ``summary_from`` may give the rows the per-block maxima are taken from when that is cheaper than
    ``df`` itself: e.g. the table before exact copies were collapsed, whose maxima are the same but which
    aggregates map-side without another shuffle of the rows.
    """
    staged = df.withColumn(BLOCK, block)
    inner = Window.partitionBy(*group, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in_block", F.max(value).over(inner))
    source = staged if summary_from is None else summary_from.withColumn(BLOCK, block)
    per_block = source.groupBy(*group, BLOCK).agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, BLOCK, F.max("_block_max").over(earlier).alias("_carry"))
    joined = staged.join(carry, on=[*group, BLOCK], how="left")
    return joined.withColumn(out, F.greatest("_in_block", "_carry")).drop("_in_block", "_carry", BLOCK)


def previous_value(df: DataFrame, group: list[str], order: list[str], value: Column, block: Column,
                   out: str, summary_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within the group (NULL for the first).

    ``value`` is wrapped in a struct, so NULL values are carried as values; the order must be strict.
    ``summary_from`` works as in :func:`running_max_before`.
    """
    staged = df.withColumn(BLOCK, block).withColumn("_v", F.struct(value.alias("v")))
    order_key = F.struct(*[F.col(c) for c in order])
    inner = Window.partitionBy(*group, BLOCK).orderBy(*order)
    staged = staged.withColumn("_in_block", F.lag("_v").over(inner))
    source = staged if summary_from is None else (
        summary_from.withColumn(BLOCK, block).withColumn("_v", F.struct(value.alias("v"))))
    per_block = source.groupBy(*group, BLOCK).agg(F.max_by("_v", order_key).alias("_block_last"))
    earlier = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*group, BLOCK, F.last("_block_last", ignorenulls=True).over(earlier)
                             .alias("_carry"))
    joined = staged.join(carry, on=[*group, BLOCK], how="left")
    prev = F.coalesce(F.col("_in_block"), F.col("_carry"))
    return joined.withColumn(out, prev["v"]).withColumn(f"{out}_exists", prev.isNotNull()) \
        .drop("_in_block", "_carry", "_v", BLOCK)
