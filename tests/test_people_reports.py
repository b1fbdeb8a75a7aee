"""Reports on people against expected SQL, and against plain merging on small made-up sources."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import people_reports as reports
from tidewater.plans.ingest import ingest_frame
from tidewater.schemas import RAW_SCHEMA, TOPIC_SCHEMA, XML_FILES_SCHEMA

CASES = [(reports.population_by_state, reports.POPULATION_BY_STATE_SQL), (reports.match_records_without_id, reports.MATCH_RECORDS_WITHOUT_ID_SQL)]


@pytest.mark.parametrize("report,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_reports_match_sql(spark, sf001, odd_dir, report, sql):
    assert_same(report(spark, sf001), sql, sf001)
    assert_same(report(spark, odd_dir), sql, odd_dir)


def test_master_records(spark, odd_dir):
    merged = {r.ID: r for r in reports.merge_people_sources(spark, odd_dir).collect()}
    raw = spark.read.parquet(f"{odd_dir}/raw_records.parquet").where("ID is not null and _error is null")
    newest = {}
    for r in raw.collect():
        newest[r.ID] = max(newest.get(r.ID, r.event_time), r.event_time)
    assert newest.keys() <= merged.keys()
    for id_, at in newest.items():
        assert merged[id_].last_seen >= at and "raw" in merged[id_].channels
        if merged[id_].channels == ["raw"]:
            rows = [r for r in raw.where(F.col("ID") == id_).collect()] if id_ % 50 == 0 else []
            names = [(r.event_time, r.Name) for r in rows if r.Name]
            assert not rows or merged[id_].Name == (max(names)[1] if names else None)


def test_people_are_found_everywhere(spark):
    at = dt.datetime(2026, 4, 1)
    record = "<Record><ID> 5 </ID></Record>"
    # Made-up messages: two records of a person, a broken document that names them, and one that doesn't in plain decimal.
    values = [json.dumps({"xml_data": f"<Root>{record}{record}</Root>"}), f"{{ {record} <ID>6</ID>", "<ID>05</ID> <ID>55</ID>"]
    messages = spark.createDataFrame([(b"k", v.encode(), "t", 0, i, at, 0) for i, v in [*enumerate(values), (0, values[0])]], TOPIC_SCHEMA)
    raw = spark.createDataFrame([(*[None] * 6, "t", 0, 9, None, at, "bad_json", "<ID>5</ID><ID>5</ID>", at.date())] * 2, RAW_SCHEMA)
    files = [(p, at, len(x), x) for p, x in [("a", f"<Root>{record}</Root>".encode()), ("b", b"<Root><ID>6</ID>"), ("c", b"<Root/>")]]
    people = spark.createDataFrame([(5,), (6,), (5,), (None,)], "ID long")
    feed = spark.createDataFrame([(5,), (5,), (7,)], "ID int")
    got = reports.trace_people(people, [ingest_frame(messages)], raw, spark.createDataFrame(files, XML_FILES_SCHEMA), feed).collect()
    assert {tuple(r) for r in got} == {
        (5, "message", "t", 0, 0, None, 2), (5, "message", "t", 0, 1, None, 1), (6, "message", "t", 0, 1, None, 1), (5, "raw", "t", 0, 9, None, 2),
        (5, "file", None, None, None, "a", 1), (6, "file", None, None, None, "b", 1), (5, "feed", None, None, None, None, 2)}
    assert len(got) == 7
