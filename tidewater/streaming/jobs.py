"""Streaming jobs over the topic, the RAW zone and the rate source.

Each job is a streaming plan plus a checkpointed sink. The registered functions run the plan with
``availableNow`` over a file-backed copy of the input and return the sink's final contents; aggregations
run in append mode, so state is dropped as soon as the watermark passes a window or session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import MESSAGE_ID, RATE_SCHEMA, RAW_SCHEMA, TOPIC_SCHEMA
from tidewater.session import run_dir
from tidewater.sources.tables import stream_table
from tidewater.sources.topics import read_file_topic
from tidewater.streaming.runner import END_OF_INPUT, run_append_to_end, run_available

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
# Key of the end-of-input marker message; its own window never closes, so it is never in the output.
END_KEY = b"\x00end-of-input"


def read_rate(spark: SparkSession, rows_per_second: int = 1, micro_batch: bool = False) -> DataFrame:
    """A counter stream ``(timestamp, value)``; ``rate-micro-batch`` gives repeatable batches for tests."""
    if micro_batch:
        return (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", rows_per_second).load())
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def fan_out(ticks: DataFrame, modulus: int = 10, payload: str = "1") -> DataFrame:
    """``value mod modulus`` copies (sign of value kept) of a constant payload per tick, numbered from 0;
    ticks whose remainder is 0 or negative emit nothing."""
    n = (F.col("value") % F.lit(modulus)).cast("int")
    copies = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    return ticks.select("value", "timestamp", F.explode(copies).alias("copy"), F.lit(payload).alias("payload"))


def distinct_stream_messages(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Collapse copies of one message (same topic, partition, offset) in an event-time stream; copies share
    their timestamp, so the watermark bounds the state."""
    return messages.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(MESSAGE_ID)


def tumbling_key_counts(messages: DataFrame, size: str = "10 minutes", delay: str = "1 hour") -> DataFrame:
    """Messages and NULL values per tumbling event-time window and key (NULL key its own group).

    Counting per (window, key) keeps every aggregation group small however many keys a window holds;
    :func:`window_totals` rolls the rows up to one per window."""
    m = distinct_stream_messages(messages, delay)
    return m.groupBy(F.window("timestamp", size).alias("w"), "key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key",
             "messages", "null_values")


def window_totals(per_key: DataFrame) -> DataFrame:
    """Per window: messages, distinct non-NULL keys and NULL values, from per-(window, key) rows."""
    return per_key.groupBy("window_start", "window_end").agg(
        F.sum("messages").alias("messages"), F.count("key").alias("keys"),
        F.sum("null_values").alias("null_values"))


def sliding_key_counts_stream(messages: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                              delay: str = "1 hour") -> DataFrame:
    """Messages per key in sliding event-time windows (a message falls in size/slide windows)."""
    m = distinct_stream_messages(messages, delay)
    return m.groupBy(F.window("timestamp", size, slide).alias("w"), "key").agg(
        F.count(F.lit(1)).alias("messages")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "messages")


def key_sessions(messages: DataFrame, gap: timedelta = timedelta(minutes=30), delay: str = "1 hour") -> DataFrame:
    """Per key, sessions of messages separated by at least ``gap`` of silence; a session ends ``gap``
    after its last message."""
    m = distinct_stream_messages(messages.where(F.col("key").isNotNull()), delay)
    # session_window() still joins messages exactly its gap apart, so it gets the next shorter one.
    shorter = (gap - timedelta(microseconds=1)) // timedelta(microseconds=1)
    return m.groupBy("key", F.session_window("timestamp", f"{shorter} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("messages")
    ).select("key", F.col("s.start").alias("session_start"),
             (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "messages")


def hourly_error_counts(raw: DataFrame, delay: str = "1 day") -> DataFrame:
    """RAW rows per UTC hour of event time and error kind (copies included)."""
    return raw.withWatermark("event_time", delay).groupBy(
        F.window("event_time", "1 hour").alias("w"), "_error").agg(F.count(F.lit(1)).alias("rows")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "_error", "rows")


def drop_redeliveries(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Drop messages whose key, value and timestamp repeat an earlier one, keeping de-duplication state
    for ``delay`` of event time. The value is keyed by its SHA-256 digest to keep state small."""
    keyed = messages.withColumn("_digest", F.sha2("value", 256))
    return (keyed.withWatermark("timestamp", delay)
            .dropDuplicatesWithinWatermark(["key", "_digest", "timestamp"]).drop("_digest"))


def _run_append(spark: SparkSession, plan: DataFrame, purpose: str) -> DataFrame:
    base = run_dir(spark, purpose)
    writer = (plan.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
              .option("checkpointLocation", f"{base}/_checkpoint"))
    run_available(writer, purpose, spark=spark)
    return spark.read.schema(plan.schema).parquet(f"{base}/out")


def _topic_to_end(spark: SparkSession, data_dir: str, build, purpose: str) -> DataFrame:
    """Run ``build`` over the topic stream in append mode until every window is final."""
    marker = {"key": END_KEY, "value": None, "topic": None, "partition": None, "offset": None,
              "timestamp": END_OF_INPUT, "timestampType": None}
    return run_append_to_end(spark, read_file_topic(spark, data_dir), TOPIC_SCHEMA, marker, build,
                             run_dir(spark, purpose), purpose)


def read_rate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate-source tick table, read as a counter stream into a checkpointed sink."""
    return _run_append(spark, stream_table(spark, data_dir, "rate_ticks", RATE_SCHEMA), "rate-ticks")


def fan_out_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan each tick out into ``value mod 10`` copies of the payload ``'1'``."""
    return _run_append(spark, fan_out(stream_table(spark, data_dir, "rate_ticks", RATE_SCHEMA)), "fan-out")


def tumbling_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute message counts over the topic stream with a one-hour watermark, in append mode."""
    return window_totals(_topic_to_end(spark, data_dir, tumbling_key_counts, "tumbling"))


def sliding_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key message counts in one-hour windows sliding every fifteen minutes, in append mode."""
    return _topic_to_end(spark, data_dir, sliding_key_counts_stream, "sliding")


def source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per producer key, split by thirty minutes of silence, in append mode: each
    session is written once it closes and its state is dropped."""
    return _topic_to_end(spark, data_dir, key_sessions, "sessions")


def streaming_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly RAW row counts per error kind, reading the RAW zone as a file stream, in append mode."""
    raw = stream_table(spark, data_dir, "raw_records", RAW_SCHEMA)
    marker = {f.name: None for f in RAW_SCHEMA.fields} | {"event_time": END_OF_INPUT}
    return run_append_to_end(spark, raw, RAW_SCHEMA, marker, hourly_error_counts,
                             run_dir(spark, "raw-errors"), "raw-errors")


def stream_dedupe_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic stream without redelivered messages (same key, value and timestamp)."""
    return _run_append(spark, drop_redeliveries(read_file_topic(spark, data_dir)).select(*TOPIC_COLUMNS),
                       "dedupe")


# Expected-result SQL (DuckDB dialect, tables as views under their names): the final result of each stream.

READ_RATE_TICKS_SQL = 'SELECT "timestamp", value FROM rate_ticks'

FAN_OUT_TICKS_SQL = """
SELECT value, "timestamp", CAST(copy AS INTEGER) AS copy, '1' AS payload
FROM rate_ticks, unnest(range(CAST(CASE WHEN value % 10 > 0 THEN value % 10 ELSE 0 END AS BIGINT))) AS t(copy)
"""

TUMBLING_MESSAGE_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
b AS (SELECT to_timestamp(floor(epoch("timestamp") / 600) * 600) AS window_start, key, value FROM m)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
       count(DISTINCT key) AS keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM b GROUP BY window_start
"""

SLIDING_KEY_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
b AS (SELECT to_timestamp(floor(epoch("timestamp") / 900) * 900 - 900 * k) AS window_start, key
      FROM m, unnest(range(4)) AS t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, key, count(*) AS messages
FROM b GROUP BY window_start, key
"""

SOURCE_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE key IS NOT NULL),
g AS (SELECT key, "timestamp",
             CASE WHEN lag("timestamp") OVER w IS NULL
                       OR "timestamp" >= lag("timestamp") OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY key ORDER BY "timestamp")),
s AS (SELECT *, sum(new) OVER (PARTITION BY key ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages
FROM s GROUP BY key, sid
"""

STREAMING_ERROR_COUNTS_SQL = """
WITH b AS (SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, _error FROM raw_records)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, _error, count(*) AS rows
FROM b GROUP BY window_start, _error
"""
