"""Stream state across runs, sketches within their error bounds, sampling, schema checks, block scans."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ordered import offset_block, previous_value, running_max_before, time_block
from tidewater.operators.validation import SchemaMismatch, assert_schema, schema_mismatches
from tidewater.plans import topic_reports as t
from tidewater.plans import zone_reports as z
from tidewater.schemas import RAW_SCHEMA, RECORD_SCHEMA
from tidewater.streaming.runner import run_available


def _at(hh, mm=0):
    return dt.datetime(2024, 1, 1, hh, mm, tzinfo=dt.timezone.utc)


def test_dedupe_within_watermark_across_runs(spark):
    """Three availableNow runs on one checkpoint with a one-hour watermark: duplicates within a batch,
    duplicates across batches, late rows (on the watermark counts as late) and expired state."""
    work = tempfile.mkdtemp(prefix="tidewater-dedupe-")
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("ts", T.TimestampType())])
    runs = [
        [(1, _at(10)), (2, _at(12)), (2, _at(12))],
        [(2, _at(12)), (3, _at(11, 30)), (4, _at(10, 30)), (5, _at(11)), (6, _at(15))],
        [(1, _at(15, 10)), (7, _at(13))],
    ]
    emitted = []
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(work, "in", f"run{i}"))
        stream = spark.readStream.schema(schema).parquet(os.path.join(work, "in", "*"))
        out = stream.withWatermark("ts", "1 hour").dropDuplicatesWithinWatermark(["k"])
        run_available(out.writeStream.format("parquet").option("path", os.path.join(work, "out"))
                      .option("checkpointLocation", os.path.join(work, "ck")))
        now = sorted(r["k"] for r in spark.read.schema(schema).parquet(os.path.join(work, "out")).collect())
        emitted.append(now)
    assert emitted == [[1, 2], [1, 2, 3, 6], [1, 1, 2, 3, 6]]


def test_stream_dedupe_drops_only_redeliveries(spark, odd_dir):
    from tidewater.streaming.jobs import stream_dedupe_within_watermark

    out = stream_dedupe_within_watermark(spark, odd_dir)
    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    groups = tm.drop_duplicates(["topic", "partition", "offset"]).groupby(
        [tm.key.map(lambda b: b if b is None else bytes(b)), tm.value.map(lambda b: b if b is None else bytes(b)),
         "timestamp"], dropna=False).ngroups
    assert out.count() == groups


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["ProcessingDate"]: (r["people_estimate"], r["rows"])
           for r in z.approx_distinct_people_daily(spark, sf001).collect()}
    pdf = pd.read_parquet(os.path.join(sf001, "processed_records.parquet"))
    for day, g in pdf.groupby("ProcessingDate"):
        exact = g.ID.dropna().nunique()
        est, rows = got[day]
        assert rows == len(g)
        assert (est == 0) if exact == 0 else abs(est - exact) <= 0.05 * exact


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_age_quantiles_within_rank_error(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "processed_records.parquet"))
    pdf = pdf.dropna(subset=["State", "Age"]).drop_duplicates(["topic", "partition", "offset", "record_pos"])
    for r in z.approx_age_quantiles_by_state(spark, odd_dir).collect():
        ages = list(pdf[pdf.State == r["State"]].Age)
        n = len(ages)
        assert r["rows"] == n and r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in ages and _rank_ok(ages, v, q, n)


def test_payload_quantiles_within_rank_error(spark, odd_dir):
    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    tm = tm.drop_duplicates(["topic", "partition", "offset"]).dropna(subset=["value"])
    for r in t.approx_payload_size_quantiles(spark, odd_dir).collect():
        sizes = [len(v) for v in tm[tm.partition == r["partition"]].value]
        n = len(sizes)
        assert r["messages"] == n and r["max_bytes"] == max(sizes)
        for q, v in ((0.5, r["p50"]), (0.99, r["p99"])):
            assert v in sizes and _rank_ok(sizes, v, q, n)


def test_sample_is_within_bounds_and_repeatable(spark, sf001):
    a = t.sample_messages(spark, sf001)
    b = t.sample_messages(spark, sf001)
    assert sorted(a.select("partition", "offset").collect()) == sorted(b.select("partition", "offset").collect())
    assert a.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    tm = pd.read_parquet(os.path.join(sf001, "topic_messages.parquet")).drop_duplicates(
        ["topic", "partition", "offset"])
    got = {r["partition"]: r["count"] for r in a.groupBy("partition").count().collect()}
    for p, n in tm.groupby("partition").size().items():
        f = 0.01
        assert abs(got.get(p, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_heavy_keys_thresholds(spark, odd_dir):
    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet")).drop_duplicates(
        ["topic", "partition", "offset"])
    n = len(tm)
    counts = tm.dropna(subset=["key"]).key.map(bytes).value_counts()
    got = {bytes(r["key"]): r["messages_estimate"] for r in t.approx_heavy_keys(spark, odd_dir).collect()}
    for key, c in counts.items():
        if c >= 0.05 * n:
            assert abs(got[key] - c) <= 0.01 * n
        if c < 0.04 * n:
            assert key not in got


def test_schema_mismatches_list_every_path(spark):
    expected = RAW_SCHEMA
    broken = T.StructType([
        T.StructField("ID", T.StringType()),
        T.StructField("Details", T.StructType([T.StructField("Age", T.IntegerType())])),
        T.StructField("Extra", T.StringType()),
    ])
    paths = {p: f for p, _, f in schema_mismatches(broken, RECORD_SCHEMA)}
    assert paths == {"ID": "string", "Name": None, "Details.Address": None, "Details.Address.City": None,
                     "Details.Address.State": None}
    with pytest.raises(SchemaMismatch) as err:
        assert_schema(spark.createDataFrame([], broken), expected)
    assert "Details.Address.City" in str(err.value)
    assert schema_mismatches(RAW_SCHEMA, RAW_SCHEMA) == []


def test_block_scans_match_plain_windows(spark):
    """Running max and previous value computed in blocks equal the single-window answers, including
    across block edges and with NULL values."""
    rows = [(g, i, None if i % 7 == 0 else (i * 37) % 101) for g in ("a", "b") for i in range(0, 300, 3)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    blocked = running_max_before(df, ["g"], ["o"], "v", offset_block(F.col("o"), 16), "m").collect()
    prev = previous_value(df, ["g"], ["o"], F.col("v"), offset_block(F.col("o"), 16), "p").collect()
    for g in ("a", "b"):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        best, last = None, None
        want_max, want_prev = {}, {}
        for i, (o, v) in enumerate(seq):
            want_max[o] = best
            want_prev[o] = (last, i > 0)
            if v is not None:
                best = v if best is None else max(best, v)
            last = v
        assert {r["o"]: r["m"] for r in blocked if r["g"] == g} == want_max
        assert {r["o"]: (r["p"], r["p_exists"]) for r in prev if r["g"] == g} == want_prev
    assert time_block(F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)), 3600) is not None


def test_streams_start_with_core_sized_state_and_restore_the_session(spark, tmp_path):
    import json as _json

    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("ts", T.TimestampType())])
    spark.createDataFrame([(1, _at(10)), (1, _at(10))], schema).write.parquet(str(tmp_path / "in" / "a"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in" / "*"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = stream.withWatermark("ts", "1 hour").dropDuplicatesWithinWatermark(["k"])
    run_available(out.writeStream.format("parquet").option("path", str(tmp_path / "out"))
                  .option("checkpointLocation", str(tmp_path / "ck")), spark=spark, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    lines = (tmp_path / "ck" / "offsets" / "0").read_text().splitlines()
    conf = _json.loads(lines[1])["conf"]
    assert conf["spark.sql.shuffle.partitions"] == "3"
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_starting_offsets_follow_the_latest_commits(spark, odd_dir):
    import json as _json

    commits = spark.read.parquet(os.path.join(odd_dir, "offset_commits.parquet"))
    got = _json.loads(t.starting_offsets_json(commits))
    pdf = pd.read_parquet(os.path.join(odd_dir, "offset_commits.parquet"))
    pdf = pdf[pdf.query_name == "raw-ingest"].sort_values(["committed_at", "commit_id"])
    want = {}
    for r in pdf.itertuples():
        want.setdefault(r.topic, {})[str(r.partition)] = int(r.next_offset)
    assert got == want


def test_sessions_split_at_exactly_the_gap(spark, tmp_path):
    """Made-up messages of one key: 30 minutes of silence start a new session, a microsecond less does not."""
    import datetime as dt

    from tidewater.schemas import TOPIC_SCHEMA
    from tidewater.streaming.jobs import source_sessions

    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    gap = dt.timedelta(minutes=30)
    times = [start, start + gap, start + 2 * gap - dt.timedelta(microseconds=1)]
    rows = [(b"k", b"v", "t", 0, i, at, 0) for i, at in enumerate(times)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "written"))
    os.rename(next((tmp_path / "written").glob("part-*.parquet")), tmp_path / "topic_messages.parquet")
    got = sorted((r.messages, r.session_end - r.session_start) for r in source_sessions(spark, str(tmp_path)).collect())
    assert got == [(1, gap), (2, 2 * gap - dt.timedelta(microseconds=1))]


def test_promotion_goes_by_row_id_alone(spark):
    """A made-up row is loaded once, whatever its dates and NULLs."""
    from tidewater.plans.promote import not_yet_loaded

    fields = "topic string, partition int, offset long, record_pos int, ingest_date string"
    rows = spark.createDataFrame([("t", 0, 1, 0, "a"), ("t", 0, 2, None, "a"), ("t", 0, 3, 0, "a")], fields)
    loaded = spark.createDataFrame([("t", 0, 1, 0, "b"), ("t", 0, 2, None, "b")], fields)
    assert [r.offset for r in not_yet_loaded(rows, loaded).collect()] == [3]
