"""Backfill: ingest a topic in bounded batches until caught up.

With Kafka, ``maxOffsetsPerTrigger`` bounds each micro-batch and ``availableNow`` stops when the topic is
caught up; the checkpoint commits after every batch. :func:`bounded_batch_numbers` gives the same bounded,
offset-ordered batching for a topic held as files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import BLOCK, offset_block
from tidewater.plans.ingest import drop_message_copies, ingest_frame
from tidewater.session import run_dir
from tidewater.sources.tables import read_table


def rank_in_partition(messages: DataFrame) -> DataFrame:
    """Add ``_rank``: the 0-based position of each message by offset within its topic partition,
    computed block by block so a large partition is never held in one task."""
    staged = messages.withColumn(BLOCK, offset_block(F.col("offset")))
    group = ["topic", "partition"]
    within = F.row_number().over(Window.partitionBy(*group, BLOCK).orderBy("offset")) - 1
    staged = staged.withColumn("_within", within)
    sizes = staged.groupBy(*group, BLOCK).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(*group, BLOCK, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_carry"))
    ranked = staged.join(carry, [*group, BLOCK])
    return ranked.withColumn("_rank", F.col("_carry") + F.col("_within")).drop(BLOCK, "_within", "_carry")


def bounded_batch_numbers(messages: DataFrame, max_messages: int) -> DataFrame:
    """Number distinct messages into batches of at most ``max_messages``, in offset order within each
    partition (batch numbers never fall as offsets rise).

    Each partition advances by the same fraction of its own length per batch, the way a rate limit is
    spread over partitions by their backlog: with B batches, message r of a partition of n messages goes
    to batch floor((r + 1/2) / n * B). A partition then gives a batch at most n/B + 1 messages, so
    B = ceil(total / (max_messages - partitions)) keeps every batch within the bound. With fewer messages
    per batch than partitions, partitions take turns instead.
    """
    group = ["topic", "partition"]
    sizes = messages.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    stats = sizes.agg(F.count(F.lit(1)).alias("parts"), F.sum("_n").alias("total")).first()
    parts, total = int(stats["parts"]), int(stats["total"] or 0)
    ranked = rank_in_partition(messages)
    if max_messages > parts:
        batches = max(1, math.ceil(total / (max_messages - parts)))
        # One row per topic partition: bounded by the partition count, so it is broadcast.
        ranked = ranked.join(F.broadcast(sizes), group)
        batch = F.floor((F.col("_rank") + F.lit(0.5)) / F.col("_n") * F.lit(batches))
        return ranked.withColumn("batch", batch.cast("long")).drop("_rank", "_n")
    order = sizes.select(*group, (F.row_number().over(Window.orderBy(*group)) - 1).alias("_p"))
    ranked = ranked.join(F.broadcast(order), group)
    position = F.col("_rank") * F.lit(parts) + F.col("_p")
    return ranked.withColumn("batch", F.floor(position / F.lit(max_messages)).cast("long")).drop("_rank", "_p")


def start_backfill(messages: DataFrame, raw_path: str, checkpoint: str, batch_col: str | None = None, drop_copies: bool = True):
    """Stream bounded batches of messages into RAW (partitioned by ingest_date), each row with its batch number: the message's
    ``batch_col`` when given, else the micro-batch id. A replayed micro-batch overwrites what it wrote whole, also after
    midnight. ``drop_copies`` drops repeated deliveries; a source that cannot repeat a message (Kafka) can skip that. Returns
    the unstarted writer.

    The transform belongs to the stream and no number stands in it, so it is built and compiled once and not for each batch."""
    messages = drop_message_copies(messages) if drop_copies else messages
    numbers = [batch_col] if batch_col else []
    folder = "micro_batch" if batch_col else "batch"

    def write(rows: DataFrame, epoch: int) -> None:
        rows.write.mode("overwrite").partitionBy(*numbers, "ingest_date").parquet(f"{raw_path}/{folder}={epoch}")

    return ingest_frame(messages, extra=tuple(numbers)).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def in_key_order(messages: DataFrame, partitions: int = 12) -> DataFrame:
    """The topic's messages with each key in one partition, ordered by time, and without redeliveries: rows equal in key, value and timestamp are
    one message, known by the smallest ``source_partition`` and ``source_offset`` among them. Offsets run from 0 without gaps.

    A partition is numbered hour by hour, each from the count of those before, so one with a hot key is never in one task."""
    hour = F.date_trunc("hour", "timestamp")
    # The join below needs a topic and a time. Asking for them here makes the plans of the messages and of the counts equal up to the first shuffle, so
    # that Spark reads and shuffles the topic once for both.
    known = messages.where(F.col("topic").isNotNull() & hour.isNotNull())
    once = (known.groupBy("topic", "key", "timestamp", "value").agg(F.min(F.struct("partition", "offset")).alias("s"))
            .select("topic", F.col("s.partition").alias("source_partition"), F.col("s.offset").alias("source_offset"), "key", "value", "timestamp"))
    # Messages without a key may go anywhere, so they are spread by their source.
    place = F.when(F.col("key").isNull(), F.xxhash64("source_partition", "source_offset")).otherwise(F.xxhash64("key"))
    placed = once.withColumns({"partition": F.pmod(place, F.lit(partitions)).cast("int"), "hour": hour})
    group = ["topic", "partition", "hour"]
    sizes = placed.groupBy(*group).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("topic", "partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*group, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("timestamp", "source_partition", "source_offset")) - 1
    return placed.withColumn("within", within).join(before, group).select(*once.columns, "partition", (F.col("before") + F.col("within")).alias("offset"))


def republish_topic_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic in key order to a new place, whole or not at all, and return it; the topic itself stays as it is."""
    path = f"{run_dir(spark, 'republish')}/topic"
    in_key_order(read_table(spark, data_dir, "topic_messages")).write.parquet(path)
    return spark.read.parquet(path)
