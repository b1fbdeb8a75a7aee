"""Generated traffic through two streams that are stopped and started again."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tidewater.plans.zone_jobs import create_raw, ingest_to_zone
from tidewater.schemas import MESSAGE_ID, RATE_SCHEMA, TOPIC_SCHEMA
from tidewater.session import run_dir
from tidewater.streaming.jobs import read_rate
from tidewater.streaming.runner import run_available, start_stream
from tidewater.streaming.traffic import PERSON, ingest_rate_traffic, publish_traffic, traffic_messages


def test_every_tick_sends_its_messages(spark, sf0001):
    rows = ingest_rate_traffic(spark, sf0001)
    ticks = spark.read.schema(RATE_SCHEMA).parquet(f"{sf0001}/rate_ticks.parquet")
    want = ticks.select("timestamp", (F.col("value") % 10).alias("n")).where("n > 0").groupBy("timestamp").agg(F.sum("n").alias("n"))
    got = rows.groupBy(F.col("event_time").alias("timestamp")).agg(F.count("*").alias("n"))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()
    assert rows.select(*MESSAGE_ID).distinct().count() == rows.count()
    columns = ["ID", "Name", "Age", "City", "State", "Details.Age", "Details.Address.City", "Details.Address.State", "record_pos", "_error", "_payload"]
    assert [tuple(r) for r in rows.select(*columns).distinct().collect()] == [(*PERSON, *PERSON[2:], 0, None, None)]


def test_stages_stop_and_start_again(spark):
    base = run_dir(spark, "test-traffic")
    raw = create_raw(spark, f"{base}/raw")
    for runs in (2, 4):
        # The live source goes on where the checkpoint says; each run is stopped at some batch.
        query = start_stream(publish_traffic(read_rate(spark, 7, micro_batch=True), f"{base}/ck-publish", path=f"{base}/topic"), spark, 2)
        deadline = time.time() + 60
        while (not query.lastProgress or query.lastProgress["batchId"] < runs) and time.time() < deadline:
            time.sleep(0.2)
        query.stop()
        topic = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{base}/topic")
        run_available(ingest_to_zone(topic, raw, f"{base}/ck-ingest"), spark=spark, partitions=2)
    published = spark.read.parquet(f"{base}/topic")
    top = published.agg(F.max("offset")).first()[0] // 10
    ticks = spark.range(top + 1).select(F.current_timestamp().alias("timestamp"), F.col("id").alias("value"))
    want = sorted(r.offset for r in traffic_messages(ticks).collect())
    assert sorted(r.offset for r in raw.read().collect()) == want and len(want) > 50
