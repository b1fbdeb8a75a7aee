"""Connector options, columnar formats with their codecs, and schema inference on documents without records."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewater.sources.topics import kafka_read_options, kafka_write_options, topic_record_columns


def test_kafka_options():
    assert kafka_read_options("a:1,b:2", "people") == {
        "kafka.bootstrap.servers": "a:1,b:2", "subscribe": "people", "startingOffsets": "earliest", "failOnDataLoss": "true", "includeHeaders": "true"}
    limited = kafka_read_options("a:1", starting_offsets='{"people-xml":{"0":5}}', max_offsets_per_trigger=100)
    assert (limited["startingOffsets"], limited["maxOffsetsPerTrigger"]) == ('{"people-xml":{"0":5}}', "100")
    assert kafka_write_options("a:1", "people") == {
        "kafka.bootstrap.servers": "a:1", "topic": "people", "kafka.enable.idempotence": "true", "kafka.acks": "all"}


def test_messages_carry_their_time_as_a_header(spark):
    at = dt.datetime(2026, 4, 1, 0, 0, 0, 7, tzinfo=dt.timezone.utc)
    row = topic_record_columns(spark.createDataFrame([(b"k", b"v", "t", at)], "key binary, value binary, topic string, timestamp timestamp")).first()
    assert [(h.key, bytes(h.value)) for h in row.headers] == [("event_time", str(int(at.timestamp()) * 10 ** 6 + 7).encode())]
