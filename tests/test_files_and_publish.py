"""Landed files, the XML walkers, the publisher and its round trip."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tests.brute_ingest import parse_xml, record_row
from tidewater.plans import publish
from tidewater.plans.end_to_end import run_end_to_end
from tidewater.schemas import PERSON_FEED_SCHEMA
from tidewater.sources.topics import file_topic_writer


def _brute_file_rows(content: bytes):
    text = content.decode("utf-8", "replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    err, recs = parse_xml(text)
    if err:
        return [(None, None, None, None, None, None, err)]
    out = []
    for pos, rec in enumerate(recs):
        r = record_row(rec)
        out.append((pos, r["ID"], r["Name"], r["Age"], r["City"], r["State"], "bad_type" if r["_bad"] else None))
    return out


def test_round_trip_equals_the_feed(spark, odd_dir):
    feed = spark.read.parquet(os.path.join(odd_dir, "person_feed.parquet"))
    back = publish.round_trip_person_feed(spark, odd_dir)
    assert back.count() == feed.count()
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_publish_then_end_to_end(spark, odd_dir):
    feed = spark.read.parquet(os.path.join(odd_dir, "person_feed.parquet"))
    published = publish.publish_person_feed(spark, odd_dir)
    assert published.count() == feed.count()
    assert published.where(F.col("topic") != "people-xml").count() == 0
    out = run_end_to_end(spark, odd_dir)
    expected = feed.select(
        "ID", F.btrim("Name", F.lit(" ")).alias("Name"), "Age", F.btrim("City", F.lit(" ")).alias("City"),
        F.btrim("State", F.lit(" ")).alias("State"), "event_time", F.to_date("event_time").alias("ProcessingDate"))
    got = out.select("ID", "Name", "Age", "City", "State", "event_time", "ProcessingDate")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert out.where(F.col("_error").isNotNull() | (F.col("record_pos") != 0)).count() == 0
    details = out.join(feed.select("ID", F.col("City").alias("c"), F.col("State").alias("s"),
                                   F.col("event_time")), ["ID", "event_time"])
    assert details.where(F.col("Details.Address.City").isNotNull()
                         & (F.col("Details.Address.City") != F.col("c"))).count() == 0


def test_file_topic_offsets_are_unique_across_large_batches(spark, tmp_path):
    rows = spark.range(0, 150, numPartitions=150).select(
        F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.lit("t").alias("topic"), F.current_timestamp().alias("timestamp"))
    write = file_topic_writer(str(tmp_path / "topic"))
    for batch_id in range(2):
        write(rows, batch_id)
    offsets = [[r[0] for r in spark.read.parquet(str(tmp_path / "topic" / f"batch-{b:08d}")).select("offset").collect()] for b in range(2)]
    assert [len(set(o)) for o in offsets] == [150, 150] and max(offsets[0]) < min(offsets[1])


def _feed_of_several_files(spark, folder) -> str:
    rows = [(i, f"Name {i}", 30, "City", "State", dt.datetime(2026, 4, 1), "source") for i in range(5)]
    spark.createDataFrame(rows, PERSON_FEED_SCHEMA).repartition(3).write.parquet(f"{folder}/person_feed.parquet")
    return str(folder)


def test_publish_feed_of_several_files(spark, tmp_path):
    published = publish.publish_person_feed(spark, _feed_of_several_files(spark, tmp_path))
    assert sorted(r.ID for r in publish.published_rows(published).collect()) == list(range(5))


def test_end_to_end_with_feed_of_several_files(spark, tmp_path):
    assert sorted(r.ID for r in run_end_to_end(spark, _feed_of_several_files(spark, tmp_path)).collect()) == list(range(5))
