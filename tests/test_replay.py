"""The topic rewritten in key order, against plain grouping and sorting, and bounded batches."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from tidewater.plans.replay import in_key_order, republish_topic_in_order, start_backfill
from tidewater.schemas import TOPIC_SCHEMA
from tidewater.streaming.runner import run_all_available


def test_each_key_in_one_partition_in_time_order(spark, odd_dir):
    source = spark.read.parquet(f"{odd_dir}/topic_messages.parquet")
    first: dict[tuple, tuple] = {}
    for r in source.collect():
        message = (r.topic, r.key and bytes(r.key), r.value and bytes(r.value), r.timestamp)
        first[message] = min(first.get(message, (r.partition, r.offset)), (r.partition, r.offset))
    result = republish_topic_in_order(spark, odd_dir)
    got = sorted(result.collect(), key=lambda r: (r.topic, r.partition, r.offset))
    assert {(r.topic, r.key and bytes(r.key), r.value and bytes(r.value), r.timestamp): (r.source_partition, r.source_offset) for r in got} == first
    assert len(got) == len(first) and len({r.partition for r in got}) == 12
    last: dict[tuple, tuple] = {}
    for _, rows in groupby(got, lambda r: (r.topic, r.partition)):
        for offset, r in enumerate(rows):
            assert r.offset == offset
            if r.key is not None:
                place, at = last.get((r.topic, bytes(r.key)), (r.partition, None))
                now = (r.timestamp, r.source_partition, r.source_offset)
                assert place == r.partition and (at is None or at < now)
                last[r.topic, bytes(r.key)] = (r.partition, now)
    assert in_key_order(result).count() == len(got)


def test_topic_is_read_and_shuffled_once_for_its_new_order(spark, odd_dir):
    result = in_key_order(spark.read.parquet(f"{odd_dir}/topic_messages.parquet"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_order_of_messages_with_nulls_and_copies(spark):
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2026, 4, 1, hour, tzinfo=dt.timezone.utc)

    # Made-up messages: a copy, a redelivery, a null and an empty value, a null key, and two without a time or topic, which have no place in the order.
    rows = [(b"k", b"b", "t", 1, 5, at(2), 0), (b"k", b"b", "t", 1, 5, at(2), 0), (b"k", b"b", "t", 0, 9, at(2), 0), (b"k", None, "t", 1, 6, at(1), 0),
            (b"k", None, "t", 1, 7, at(1), 0), (b"k", b"", "t", 1, 8, at(1), 0), (None, b"b", "t", 2, 1, at(1), 0), (b"k", b"c", "t", 2, 2, None, 0),
            (b"k", b"d", None, 2, 3, at(1), 0)]
    found = in_key_order(spark.createDataFrame(rows, TOPIC_SCHEMA), partitions=1).collect()
    assert [(r.source_partition, r.source_offset, r.value and bytes(r.value)) for r in sorted(found, key=lambda r: r.offset)] == [
        (1, 6, None), (1, 8, b""), (2, 1, b"b"), (0, 9, b"b")]
    assert sorted(r.offset for r in found) == [0, 1, 2, 3]


def test_backfills_side_by_side_go_on_where_they_stopped(spark, tmp_path):
    def add(reader: int, batch: int) -> None:
        value = b'{"xml_data": "<Root><Record><ID>%d</ID></Record></Root>"}' % batch
        row = (b"k", value, "t", reader, batch, dt.datetime(2026, 4, 1), 0, batch)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic/{reader}")

    def run() -> list[tuple]:
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic/{r}") for r in range(2)]
        done = run_all_available([start_backfill(s, f"{tmp_path}/raw/reader={r}", f"{tmp_path}/checkpoints/{r}", "batch", drop_copies=False)
                                  for r, s in enumerate(streams)], "test-backfill", spark)
        assert all(p["numInputRows"] <= 1 for query in done for p in query.recentProgress)
        return sorted((r.partition, r.batch, r.ID) for r in spark.read.parquet(f"{tmp_path}/raw").collect())

    schema = TOPIC_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", batch long"
    for batch in range(4):
        add(batch % 2, batch)
    assert run() == [(0, 0, 0), (0, 2, 2), (1, 1, 1), (1, 3, 3)]
    add(0, 4)
    assert run() == [(0, 0, 0), (0, 2, 2), (0, 4, 4), (1, 1, 1), (1, 3, 3)]
