"""Message topics: Kafka in production, or a file-backed copy with the same seven columns.

The Kafka paths need the ``spark-sql-kafka-0-10`` connector on the classpath and a reachable broker; the
file-backed paths read and write Parquet with the Kafka source's columns, so every transform downstream
is the same for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.schemas import TOPIC, TOPIC_SCHEMA
from tidewater.sources.tables import stream_table


def kafka_read_options(servers: str, topic: str = TOPIC, starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka subscription; ``startingOffsets`` only applies to a new checkpoint."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_write_options(servers: str, topic: str = TOPIC) -> dict[str, str]:
    """Producer options: idempotent delivery, acknowledged by all in-sync replicas."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }


def read_topic(spark: SparkSession, servers: str, topic: str = TOPIC, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of the seven Kafka columns and the message headers."""
    return (spark.readStream.format("kafka")
            .options(**kafka_read_options(servers, topic, starting_offsets, max_offsets_per_trigger))
            .load())


def read_file_topic(spark: SparkSession, data_dir: str, table: str = "topic_messages",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a file-backed copy of a topic (Parquet with the Kafka columns)."""
    return stream_table(spark, data_dir, table, TOPIC_SCHEMA, max_files_per_trigger)


def topic_record_columns(df: DataFrame) -> DataFrame:
    """Select the columns a topic writer accepts, with ``event_time`` also carried as a header so a Kafka
    consumer can recover it even where the broker stamps its own time."""
    headers = F.array(F.struct(F.lit("event_time").alias("key"),
                               F.encode(F.unix_micros("timestamp").cast("string"), "UTF-8").alias("value")))
    return df.select("key", "value", "topic", "timestamp", headers.alias("headers"))


def with_event_time(messages: DataFrame) -> DataFrame:
    """Messages whose ``timestamp`` is the time in their ``event_time`` header (microseconds since the UTC epoch), where
    there is a readable one; the last counts if it is repeated. The headers go; messages without any pass as they are."""
    if "headers" not in messages.columns:
        return messages
    own = F.filter("headers", lambda h: h["key"] == "event_time")
    text = F.try_element_at(own, F.lit(-1))["value"].cast("string")
    stamped = F.when(text.rlike(r"\A[0-9]{1,16}\z"), F.timestamp_micros(text.try_cast("bigint")))
    return messages.withColumn("timestamp", F.coalesce(stamped, "timestamp")).drop("headers")


def write_topic(df: DataFrame, checkpoint: str, servers: str | None = None, path: str | None = None,
                topic: str = TOPIC) -> DataStreamWriter:
    """A stream writer appending ``key``/``value`` messages to Kafka (when ``servers`` is given) or to a
    file-backed topic at ``path``, always under a checkpoint."""
    if servers:
        return (topic_record_columns(df).drop("timestamp").writeStream.format("kafka")
                .options(**kafka_write_options(servers, topic))
                .option("checkpointLocation", checkpoint))
    if not path:
        raise ValueError("give Kafka servers or a path for the file-backed topic")
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


#: Row numbers take the lower 33 bits of what monotonically_increasing_id() gives, the task's number the bits above.
BATCH_TASKS = 128
BATCH_OFFSETS = BATCH_TASKS << 33


def file_topic_writer(path: str, partitions: int = 12):
    """``foreachBatch`` body appending a micro-batch of ``key, value, topic, timestamp`` messages to a
    file-backed topic, the way a broker would: a partition from the key's hash and offsets that rise with
    each batch. Each batch goes to its own folder and a replayed batch overwrites it.

    It stands in for a broker in tests and trials; for real topics, :func:`write_topic` uses Spark's Kafka sink. A batch is
    numbered in at most ``BATCH_TASKS`` tasks, so that its offsets end before those of the next."""

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = batch.coalesce(BATCH_TASKS).select(
            "key", "value", "topic",
            F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
            (F.lit(batch_id).cast("long") * F.lit(BATCH_OFFSETS) + F.monotonically_increasing_id()).alias("offset"),
            "timestamp", F.lit(0).alias("timestampType"))
        messages.write.mode("overwrite").parquet(f"{path}/batch-{batch_id:08d}")

    return write


def read_file_topic_dir(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a file-backed topic written by :func:`file_topic_writer`."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path}/*")
