"""The whole flow as three checkpointed stages: publish person rows to a topic, ingest the topic into
RAW, promote RAW to Processed. Each stage is a stream over the previous stage's output, so any stage can be
restarted on its checkpoint without losing or repeating rows, and failures raise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.ingest import start_ingest
from tidewater.plans.maintenance import read_raw_zone
from tidewater.plans.promote import start_promotion
from tidewater.plans.publish import start_publish
from tidewater.schemas import PERSON_FEED_SCHEMA, PROCESSED_SCHEMA, PROMOTED_COLUMNS
from tidewater.session import run_dir
from tidewater.sources.tables import stream_table
from tidewater.sources.topics import read_file_topic_dir
from tidewater.streaming.runner import run_available


def run_pipeline(spark: SparkSession, feed: DataFrame, base: str) -> str:
    """Run publish -> ingest -> promote once over everything available; returns the Processed zone."""
    topic, raw, processed = f"{base}/topic", f"{base}/raw", f"{base}/processed"
    run_available(start_publish(feed, f"{base}/_checkpoints/publish", topic_path=topic), "publish", spark=spark)
    run_available(start_ingest(read_file_topic_dir(spark, topic), raw, f"{base}/_checkpoints/ingest"),
                  "ingest", spark=spark)
    raw_stream = read_raw_zone(spark, raw, stream=True)
    writer, _ = start_promotion(spark, raw_stream, processed, f"{base}/_checkpoints/promote")
    run_available(writer, "promote", spark=spark)
    return processed


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish person_feed into an empty topic, ingest and promote it; return the Processed rows."""
    feed = stream_table(spark, data_dir, "person_feed", PERSON_FEED_SCHEMA)
    zone = run_pipeline(spark, feed, run_dir(spark, "pipeline"))
    return spark.read.schema(PROCESSED_SCHEMA).parquet(zone).select(*PROMOTED_COLUMNS)
