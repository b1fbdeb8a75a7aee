"""Publish: flat person rows -> XML document -> JSON envelope -> topic, and the round trip back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.payloads import (encode_envelope, encode_person_xml, payload_text, to_bytes,
                                          with_envelope)
from tidewater.functions.records import explode_records, int_or_flag, parse_document, record_id
from tidewater.schemas import PERSON_FEED_SCHEMA, TOPIC
from tidewater.session import run_dir
from tidewater.sources.tables import read_table, spread, stream_table
from tidewater.sources.topics import file_topic_writer, kafka_write_options, topic_record_columns, write_topic
from tidewater.sources.zones import Zone, create_zone
from tidewater.streaming.runner import run_available

#: A character outside those that XML 1.0 allows.
NOT_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
PUBLISHED_COLUMNS = ["key", "value", "topic", "timestamp"]


def publish_frame(feed: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One message per person row: key = source bytes, value = the enveloped XML record, timestamp = the
    row's event_time. Works on batches and streams."""
    xml = encode_person_xml(F.col("ID"), F.col("Name"), F.col("Age"), F.col("City"), F.col("State"))
    return feed.select(to_bytes(F.col("source")).alias("key"), to_bytes(encode_envelope(xml)).alias("value"),
                       F.lit(topic).alias("topic"), F.col("event_time").alias("timestamp"))


def with_bad_fields(feed: DataFrame) -> DataFrame:
    """``feed`` with ``bad_fields``: which of its texts hold a character that XML 1.0 has no way to write."""
    bad = [F.when(F.col(c).rlike(NOT_XML), F.lit(c)) for c in ("Name", "City", "State")]
    return feed.withColumn("bad_fields", F.array_compact(F.array(*bad)))


def create_errors(spark: SparkSession, path: str) -> Zone:
    """A zone for rows that can't be published, split by the day of their event."""
    fields = [*PERSON_FEED_SCHEMA.fields, T.StructField("bad_fields", T.ArrayType(T.StringType())), T.StructField("event_date", T.DateType())]
    return create_zone(spark, path, T.StructType(fields), "event_date")


def start_publish(feed: DataFrame, checkpoint: str, servers: str | None = None, topic_path: str | None = None, topic: str = TOPIC,
                  errors: Zone | None = None, name: str = "publish"):
    """Stream person rows to Kafka (idempotent producer, all-replica acks) or to a file-backed topic;
    returns the unstarted writer.

    A row with a character that XML can't carry fails the stream, unless there is a zone for ``errors``: then it goes there, with its
    fields named, and the others are published. A micro-batch that is run again adds nothing to the errors and
    replaces its messages in a file-backed topic; Kafka may get them twice then. ``name`` belongs to the checkpoint."""
    if errors is None and servers:
        return write_topic(publish_frame(feed, topic), checkpoint, servers=servers, topic=topic)

    def write(batch: DataFrame, number: int) -> None:
        if errors is not None:
            batch = with_bad_fields(batch)
            errors.append(batch.where(F.size("bad_fields") > 0).withColumn("event_date", F.to_date("event_time")), name, number)
            batch = batch.where(F.size("bad_fields") == 0)
        messages = publish_frame(batch, topic)
        if servers:
            topic_record_columns(messages).drop("timestamp").write.format("kafka").options(**kafka_write_options(servers, topic)).save()
        else:
            file_topic_writer(topic_path)(messages, number)

    return feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def published_rows(messages: DataFrame) -> DataFrame:
    """The person rows behind published ``messages``, with the message's ``value``."""
    kept = messages.select("value", F.col("timestamp").alias("event_time"), F.decode("key", "UTF-8").alias("source"))
    return decode_person_messages(kept, ["event_time", "source", "value"])


def publish_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the person feed as a stream onto a new file-backed topic and return the messages."""
    base = run_dir(spark, "publish")
    feed = stream_table(spark, data_dir, "person_feed", PERSON_FEED_SCHEMA)
    writer = start_publish(feed, f"{base}/_checkpoint", topic_path=f"{base}/topic")
    run_available(writer, "publish", spark=spark)
    return spark.read.parquet(f"{base}/topic/*").select(*PUBLISHED_COLUMNS)


def decode_person_messages(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decode enveloped person XML back to flat values, keeping white space (no trimming)."""
    staged = with_envelope(messages.select(*keep, payload_text(F.col("value")).alias("payload")))
    staged = staged.select(*keep, parse_document(F.col("xml_data")).alias("doc"), "_msg_error")
    rows = explode_records(staged)
    id_value, _ = int_or_flag(record_id(F.col("rec")))
    age_value, _ = int_or_flag(F.col("rec.Details.Age"))
    return rows.select(id_value.alias("ID"), F.col("rec.Name").alias("Name"), age_value.alias("Age"),
                       F.col("rec.Details.Address.City").alias("City"),
                       F.col("rec.Details.Address.State").alias("State"), *keep)


def round_trip_person_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each person row as a message and decode it again; the result equals the feed."""
    feed = spread(read_table(spark, data_dir, "person_feed"))
    messages = publish_frame(feed).select(
        "value", F.col("timestamp").alias("event_time"), F.decode("key", "UTF-8").alias("source"))
    return decode_person_messages(messages, ["event_time", "source"]).select(
        "ID", "Name", "Age", "City", "State", "event_time", "source")


# Expected-result SQL (DuckDB dialect, tables as views under their names): the round trip gives the feed.
ROUND_TRIP_PERSON_FEED_SQL = "SELECT ID, Name, Age, City, State, event_time, source FROM person_feed"
