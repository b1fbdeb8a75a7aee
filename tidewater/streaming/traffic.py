"""Generated traffic: ticks of a rate source become person messages, to drive the ingest path without producers.

Publishing and ingest are two streams with a checkpoint each, so either can be stopped and started again. A message's partition and offset
follow from its tick alone: when a micro-batch is run again, its messages keep their ids and count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.payloads import encode_envelope, encode_person_xml, to_bytes
from tidewater.plans.zone_jobs import create_raw, ingest_to_zone
from tidewater.schemas import RATE_SCHEMA, TOPIC, TOPIC_SCHEMA
from tidewater.session import run_dir
from tidewater.sources.tables import stream_table
from tidewater.sources.topics import write_topic
from tidewater.streaming.jobs import fan_out
from tidewater.streaming.runner import run_available

#: Messages of one tick at most, plus one.
FAN_OUT = 10
PARTITIONS = 12
# The person in every message, made up: ID, name, age, city and state.
PERSON = (3, "Alice Johnson", 28, "Los Angeles", "CA")


def traffic_messages(ticks: DataFrame, topic: str = TOPIC) -> DataFrame:
    """``value mod 10`` messages for each tick, none if that isn't positive, with the columns of a topic."""
    person = encode_envelope(encode_person_xml(*map(F.lit, PERSON)))
    copies = fan_out(ticks, FAN_OUT).select(
        to_bytes(F.lit("traffic")).alias("key"), to_bytes(person).alias("value"), F.lit(topic).alias("topic"),
        F.pmod("value", F.lit(PARTITIONS)).cast("int").alias("partition"), (F.col("value") * FAN_OUT + F.col("copy")).alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"))
    return copies.select(*TOPIC_SCHEMA.names)


def publish_traffic(ticks: DataFrame, checkpoint: str, servers: str | None = None, path: str | None = None, topic: str = TOPIC) -> DataStreamWriter:
    """Stream the ticks' messages to Kafka, or to a topic kept as Parquet files at ``path``, whose readers see whole micro-batches only."""
    messages = traffic_messages(ticks, topic)
    return write_topic(messages, checkpoint, servers=servers, path=path, topic=topic)


def ingest_rate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the traffic of the tick table to a new topic, ingest that into a new RAW zone and return the zone."""
    base = run_dir(spark, "traffic")
    run_available(publish_traffic(stream_table(spark, data_dir, "rate_ticks", RATE_SCHEMA), f"{base}/_checkpoints/publish", path=f"{base}/topic"),
                  "traffic", spark)
    raw = create_raw(spark, f"{base}/raw")
    topic = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{base}/topic")
    run_available(ingest_to_zone(topic, raw, f"{base}/_checkpoints/ingest"), "traffic-ingest", spark)
    return raw.read()
