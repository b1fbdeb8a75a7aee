"""Declared schemas of the person record, the message topic and the zones."""

from __future__ import annotations

from pyspark.sql import types as T

# The person record as producers send it; every field nullable.
RECORD_SCHEMA = T.StructType([
    T.StructField("ID", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Details", T.StructType([
        T.StructField("Age", T.IntegerType()),
        T.StructField("Address", T.StructType([
            T.StructField("City", T.StringType()),
            T.StructField("State", T.StringType()),
        ])),
    ])),
])

# Columns a topic reader returns (the Kafka source's columns).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STAMPED_TOPIC_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))])

MESSAGE_ID = ["topic", "partition", "offset"]
ROW_ID = ["topic", "partition", "offset", "record_pos"]

# RAW zone: the record, its top-level copies of nested leaves (trimmed), and where it came from.
RAW_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [
    T.StructField("Age", T.IntegerType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_pos", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("_error", T.StringType()),
    T.StructField("_payload", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

PROCESSED_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [
    T.StructField("ProcessingDate", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
PROCESSED_COLUMNS = [f.name for f in PROCESSED_SCHEMA.fields]
PROMOTED_COLUMNS = RAW_COLUMNS + ["ProcessingDate"]

# Messages that could not be fully ingested, and when a later attempt gave their records.
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("_error", T.StringType()),
    T.StructField("bad_records", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("recovered_at", T.TimestampType()),
    T.StructField("message_date", T.DateType()),
])

PERSON_FEED_SCHEMA = T.StructType([
    T.StructField("ID", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

XML_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

OFFSET_COMMITS_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

RATE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

# Error kinds carried in RAW's _error column.
BAD_TYPE = "bad_type"
BAD_JSON = "bad_json"
NO_PAYLOAD = "no_payload"
BAD_XML = "bad_xml"
NO_RECORDS = "no_records"
MESSAGE_ERRORS = (BAD_JSON, NO_PAYLOAD, BAD_XML, NO_RECORDS)

TOPIC = "people-xml"
