"""Ingest: topic messages -> RAW zone rows.

Per message: bytes to text, JSON envelope, XML document, one row per Record; cast ID and Age, trim Name,
City and State, lift the nested leaves; messages that cannot be parsed keep one error row with their text.
The same transform serves the streaming job, the bounded backfill and the batch reports, so they agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payloads import ENVELOPE_FIELD, payload_text, with_envelope
from tidewater.functions.records import (document_error, explode_records, parse_document, record_error, record_id, trim_spaces,
                                         typed_record_columns, xml_parse_schema)
from tidewater.operators.validation import assert_schema
from tidewater.schemas import MESSAGE_ID, RAW_COLUMNS, RAW_SCHEMA, RECORD_SCHEMA, STAMPED_TOPIC_SCHEMA
from tidewater.session import run_dir
from tidewater.sources.tables import read_table, spread, stream_table
from tidewater.sources.topics import read_file_topic, with_event_time
from tidewater.streaming.runner import run_available

MESSAGE_COLUMNS = ["key", "topic", "partition", "offset", "timestamp"]


def parse_documents(messages: DataFrame, extra: tuple[str, ...] = (), fields: Sequence[str] = (),
                    envelope: str = ENVELOPE_FIELD) -> DataFrame:
    """Messages -> one row per message with ``payload`` (decoded text), ``_msg_error`` and ``doc`` (the
    parsed document; ``_msg_error`` also covers broken documents and documents without records). ``fields``
    are optional record elements beyond the fixed ones, ``envelope`` the JSON field that holds the document."""
    payload = payload_text(F.col("value"))
    staged = with_envelope(messages.select(*MESSAGE_COLUMNS, *extra, payload.alias("payload")), field=envelope)
    staged = staged.withColumn("doc", parse_document(F.col("xml_data"), xml_parse_schema(fields))).drop("xml_data")
    return staged.withColumn("_msg_error", F.coalesce(F.col("_msg_error"), document_error(F.col("doc"))))


def parse_messages(messages: DataFrame, extra: tuple[str, ...] = (), fields: Sequence[str] = (),
                   envelope: str = ENVELOPE_FIELD) -> DataFrame:
    """Messages -> one row per record (or per failed message) with the record's raw text leaves.

    Output columns: the message columns, ``payload`` (decoded text), ``_msg_error``, ``record_pos`` and
    ``rec`` (the record with string leaves).
    """
    return explode_records(parse_documents(messages, extra, fields, envelope)).drop("doc")


def raw_rows(parsed: DataFrame, ingest_date: Column | None = None, extra: tuple[str, ...] = (), fields: Sequence[str] = ()) -> DataFrame:
    """Parsed records -> RAW zone columns, in RAW's order; then ``fields``, trimmed like Name."""
    typed = typed_record_columns(F.col("rec"))
    is_msg_error = F.col("_msg_error").isNotNull()
    out = parsed.select(
        typed["ID"].alias("ID"),
        typed["Name"].alias("Name"),
        typed["Details"].alias("Details"),
        typed["Age"].alias("Age"),
        typed["City"].alias("City"),
        typed["State"].alias("State"),
        "topic", "partition", "offset", "record_pos",
        F.col("timestamp").alias("event_time"),
        record_error(F.col("_msg_error"), typed["_bad"]).alias("_error"),
        F.when(is_msg_error, F.col("payload")).alias("_payload"),
        (ingest_date if ingest_date is not None else F.current_date()).alias("ingest_date"),
        *extra,
        *[trim_spaces(F.col("rec")[f]).alias(f) for f in fields],
    )
    return out.select(*RAW_COLUMNS, *fields, *extra)


def ingest_frame(messages: DataFrame, ingest_date: Column | None = None, extra: tuple[str, ...] = (),
                 fields: Sequence[str] = (), envelope: str = ENVELOPE_FIELD) -> DataFrame:
    """The whole per-message transform, on a batch or a stream of topic messages; ``extra`` message
    columns are carried through to the end, ``fields`` and ``envelope`` as for :func:`parse_documents`."""
    return raw_rows(parse_messages(messages, extra, fields, envelope), ingest_date, extra, fields)


def drop_message_copies(messages: DataFrame, window: str = "7 days") -> DataFrame:
    """Drop repeated deliveries of one message (same topic, partition, offset).

    On a stream the de-duplication state is kept for ``window`` of processing time, so it stays bounded
    and no message is ever dropped as late; on a batch, where copies are exact, a hash ``distinct``.
    """
    if messages.isStreaming:
        return (messages.withColumn("_seen_at", F.current_timestamp())
                .withWatermark("_seen_at", window)
                .dropDuplicatesWithinWatermark(MESSAGE_ID)
                .drop("_seen_at"))
    return messages.distinct()


def start_ingest(messages: DataFrame, raw_path: str, checkpoint: str, drop_copies: bool = True):
    """Stream messages into the RAW zone: Parquet, appended, partitioned by ingest_date, exactly once
    through the file sink's log and the checkpoint. Returns the unstarted writer."""
    messages = with_event_time(messages)
    if drop_copies:
        messages = drop_message_copies(messages)
    rows = ingest_frame(messages)
    assert_schema(rows.select("ID", "Name", "Details"), RECORD_SCHEMA)
    assert_schema(rows, RAW_SCHEMA)
    return (rows.writeStream.format("parquet").outputMode("append")
            .partitionBy("ingest_date")
            .option("path", raw_path)
            .option("checkpointLocation", checkpoint))


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The rows of a RAW zone, without days that were archived (:func:`tidewater.plans.maintenance.read_raw_zone`)."""
    from tidewater.plans.maintenance import read_raw_zone

    return read_raw_zone(spark, raw_path)


def ingest_topic_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the file-backed topic from its earliest message into a new RAW zone and return the zone."""
    base = run_dir(spark, "ingest")
    writer = start_ingest(read_file_topic(spark, data_dir), f"{base}/raw", f"{base}/_checkpoints/ingest")
    run_available(writer, "raw-ingest", spark=spark)
    return read_raw(spark, f"{base}/raw")


def ingest_stamped_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`ingest_topic_to_raw`, over a topic whose messages carry their event time in a header."""
    base = run_dir(spark, "ingest-stamped")
    messages = stream_table(spark, data_dir, "stamped_messages", STAMPED_TOPIC_SCHEMA)
    run_available(start_ingest(messages, f"{base}/raw", f"{base}/_checkpoint"), "stamped-ingest", spark=spark)
    return read_raw(spark, f"{base}/raw")


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table with exact copies of a message collapsed (rows with one message id are copies, so
    a hash ``distinct`` is enough)."""
    return read_table(spark, data_dir, "topic_messages").distinct()


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct message: its text, the XML string from the envelope, and why there is none."""
    m = distinct_messages(spark, data_dir)
    payload = payload_text(F.col("value"))
    staged = m.select("topic", "partition", "offset", payload.alias("payload"))
    return with_envelope(staged, error="_error")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Record of every distinct message as received: its position and the raw text of each field
    (ID from the attribute when present), before casting and trimming, with the message-level error for
    messages without records. Shows exactly what producers sent when a cast or trim looks wrong."""
    parsed = parse_messages(all_messages(spark, data_dir))
    out = parsed.select(
        "topic", "partition", "offset", "record_pos",
        record_id(F.col("rec")).alias("ID"), F.col("rec.Name").alias("Name"),
        F.col("rec.Details.Age").alias("Age"), F.col("rec.Details.Address.City").alias("City"),
        F.col("rec.Details.Address.State").alias("State"), F.col("_msg_error").alias("_error"))
    return out.distinct()


def quarantine_frame(documents: DataFrame) -> DataFrame:
    """Messages that cannot be fully ingested: a message-level error, or at least one bad_type record.
    Bad records are counted on each message's record array, so no shuffle is needed."""
    def is_bad(rec: Column) -> Column:
        return typed_record_columns(rec)["_bad"]

    bad_records = F.when(F.col("_msg_error").isNull(),
                         F.size(F.filter(F.col("doc.Record"), is_bad))).otherwise(F.lit(0)).cast("int")
    flagged = documents.select("topic", "partition", "offset", "key", "timestamp", "payload", "_msg_error",
                               bad_records.alias("bad_records"))
    row = F.struct("topic", "partition", "offset", "key", "timestamp",
                   F.coalesce("_msg_error", F.lit("bad_type")).alias("_error"), "bad_records", "payload")
    # Keep the flagged messages through a generator rather than a filter: a filter would be pushed below
    # the projections and evaluate the document parse a second time.
    keep = F.col("_msg_error").isNotNull() | (F.col("bad_records") > 0)
    return flagged.select(F.inline(F.when(keep, F.array(row)))).select(
        "topic", "partition", "offset", "key", "timestamp", "_error", "bad_records", "payload")


def all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic table as stored, copies included. Reports parse every row and collapse copies on their
    small result columns afterwards, so no message payload goes through a shuffle."""
    return spread(read_table(spark, data_dir, "topic_messages"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table (messages with their payload and reason) and return it. Good records of
    the same messages still go to RAW through the ingest job. Copies of a message give equal rows, and
    only the (few) quarantined rows are shuffled to collapse them."""
    documents = parse_documents(all_messages(spark, data_dir))
    out = f"{run_dir(spark, 'quarantine')}/quarantine"
    quarantine_frame(documents).distinct().write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def error_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest outcomes per UTC hour of message time and error kind, each message's rows counted once."""
    rows = ingest_frame(all_messages(spark, data_dir)).select(
        F.date_trunc("hour", "event_time").alias("hour"), "_error", "topic", "partition", "offset",
        "record_pos").distinct()
    return (rows.groupBy("hour", "_error")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("topic", "partition", "offset").alias("messages")))


def bad_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ID and Age texts that fail the integer cast, with how many records, messages and keys hold them."""
    from tidewater.functions.records import int_or_flag, strip_xml_space

    parsed = parse_messages(all_messages(spark, data_dir)).where(F.col("rec").isNotNull())
    fields = []
    for name, text in (("ID", record_id(F.col("rec"))), ("Age", F.col("rec.Details.Age"))):
        _, bad = int_or_flag(text)
        fields.append(F.when(bad, F.struct(F.lit(name).alias("field"), strip_xml_space(text).alias("text"))))
    bad_texts = parsed.select("topic", "partition", "offset", "record_pos", "key",
                              F.explode(F.filter(F.array(*fields), lambda x: x.isNotNull())).alias("b"))
    bad_texts = bad_texts.distinct()
    return (bad_texts.groupBy(F.col("b.field").alias("field"), F.col("b.text").alias("text"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("topic", "partition", "offset").alias("messages"),
                 F.count_distinct("key").alias("keys")))
