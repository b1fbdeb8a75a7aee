"""Which messages were seen: one bit for each offset, in bitmaps of a block of offsets each.

A bitmap takes 4 KB for 32,768 messages, and next to nothing in a file once the block has no gaps. Each message meets one bitmap, so looking up
is a plain join, and no topic partition is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import MESSAGE_ID

BLOCK_OFFSETS = 8 * 4096
_BLOCK = ["topic", "partition", "block"]


def _block() -> Column:
    return F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block")


def offset_bitmaps(rows: DataFrame) -> DataFrame:
    """The bitmaps (topic, partition, block, bitmap) of the messages that ``rows`` come from; rows without a full message id are left out."""
    known = rows.select(*MESSAGE_ID).dropna()
    return (known.groupBy("topic", "partition", _block())
            .agg(F.bitmap_construct_agg(F.pmod("offset", F.lit(BLOCK_OFFSETS))).alias("bitmap")))


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """One bitmap for each block."""
    return bitmaps.groupBy(*_BLOCK).agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def with_seen(rows: DataFrame, bitmaps: DataFrame, name: str = "seen") -> DataFrame:
    """``rows`` with the column ``name``: whether ``bitmaps`` (one for each block) hold their message; null without a full message id."""
    place = F.pmod("offset", F.lit(BLOCK_OFFSETS)).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    has_id = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    joined = rows.withColumn("block", _block()).join(bitmaps, _BLOCK, "left")
    seen = F.when(has_id, F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False)))
    return joined.withColumn(name, seen).select(*rows.columns, name)
