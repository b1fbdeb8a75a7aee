"""Ingest: topic messages -> RAW rows, checked against literal cases, a brute-force Python reading of the
rules, restarts on one checkpoint, and the shape of the plan."""

from __future__ import annotations

import collections
import contextlib
import datetime as dt
import io
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_ingest import decode_envelope, ingest_message
from tidewater.plans import ingest
from tidewater.schemas import RAW_COLUMNS, RAW_SCHEMA, TOPIC_SCHEMA

T0 = dt.datetime(2026, 4, 24, 12, 0, tzinfo=dt.timezone.utc)


def envelope(xml: str) -> bytes:
    return json.dumps({"xml_data": xml}).encode("utf-8")


# Made-up messages covering each parsing rule: padding, entities and CDATA, a bad value beside a good
# record, fractions, overflow, negative ages, empty elements, attributes, unknown elements, documents
# without records, truncation, a wrong envelope key and broken JSON.
LITERAL_CASES = [
    (envelope("<Root><Record><ID> 7 </ID><Name>  Kim  </Name></Record></Root>"), [[7, "Kim", None, None]]),
    (envelope("<Root><Record><ID>8</ID><Name>Zoë &amp; <![CDATA[<co>]]></Name></Record></Root>"),
     [[8, "Zoë & <co>", None, None]]),
    (envelope("<Root><Record><ID>x</ID></Record><Record><ID>9</ID></Record></Root>"),
     [[None, None, None, "bad_type"], [9, None, None, None]]),
    (envelope("<Root><Record><ID>10</ID><Details><Age>28.9</Age></Details></Record></Root>"),
     [[10, None, None, "bad_type"]]),
    (envelope("<Root><Record><ID>2147483648</ID></Record></Root>"), [[None, None, None, "bad_type"]]),
    (envelope("<Root><Record><ID>11</ID><Details><Age>-4</Age></Details></Record></Root>"),
     [[11, None, -4, None]]),
    (envelope("<Root><Record><ID/><Name/></Record></Root>"), [[None, "", None, None]]),
    (envelope('<Root><Record ID="12"><Name>Lee</Name></Record></Root>'), [[12, "Lee", None, None]]),
    (envelope("<Root><Record><ID>13</ID><Zip>1</Zip></Record></Root>"), [[13, None, None, None]]),
    (envelope("<Root/>"), [[None, None, None, "no_records"]]),
    (envelope("<Root><Record><ID>14</ID>"), [[None, None, None, "bad_xml"]]),
    (b'{"value": "<Root/>"}', [[None, None, None, "no_payload"]]),
    (b"{oops", [[None, None, None, "bad_json"]]),
    (None, [[None, None, None, "no_payload"]]),
    (b'{"xml_data": 5}', [[None, None, None, "no_payload"]]),
    (b'["<Root/>"]', [[None, None, None, "bad_json"]]),
    (b'\xff{"xml_data": "<Root/>"}', [[None, None, None, "bad_json"]]),
]


def _messages(spark, values):
    rows = [(b"k", v, "people-xml", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_literal_cases(spark):
    df = ingest.ingest_frame(_messages(spark, [v for v, _ in LITERAL_CASES]))
    got = collections.defaultdict(list)
    for r in df.orderBy("offset", "record_pos").collect():
        got[r["offset"]].append([r["ID"], r["Name"], r["Age"], r["_error"]])
    for i, (_, expected) in enumerate(LITERAL_CASES):
        assert got[i] == expected, (i, got[i], expected)


def test_error_rows_keep_payload_and_lift_fields(spark):
    value = envelope("<Root><Record><ID>1</ID><Name> A\t</Name><Details><Age>30</Age><Address>"
                     "<City> New York </City><State>NY </State></Address></Details></Record></Root>")
    df = ingest.ingest_frame(_messages(spark, [value, b"{oops"])).orderBy("offset").collect()
    good, bad = df
    assert (good["Name"], good["City"], good["State"], good["Age"]) == ("A\t", "New York", "NY", 30)
    assert good["Details"]["Address"]["City"] == " New York " and good["Details"]["Age"] == 30
    assert good["record_pos"] == 0 and good["_payload"] is None
    assert bad["_payload"] == "{oops" and bad["record_pos"] is None and bad["_error"] == "bad_json"


def _expected_rows(data_dir):
    tm = pd.read_parquet(os.path.join(data_dir, "topic_messages.parquet"))
    tm = tm.drop_duplicates(["topic", "partition", "offset"])
    out = {}
    for r in tm.itertuples():
        for row in ingest_message(r.value):
            out[(r.topic, r.partition, r.offset, row["record_pos"])] = row
    return out


def _actual_rows(df):
    out = {}
    for r in df.collect():
        d = r["Details"]
        details = None if d is None else (
            d["Age"], None if d["Address"] is None else (d["Address"]["City"], d["Address"]["State"]))
        key = (r["topic"], r["partition"], r["offset"], r["record_pos"])
        assert key not in out, f"row id {key} twice"
        out[key] = {"ID": r["ID"], "Name": r["Name"], "Details": details, "Age": r["Age"], "City": r["City"],
                    "State": r["State"], "record_pos": r["record_pos"], "_error": r["_error"],
                    "_payload": r["_payload"]}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_stream_matches_brute_force(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    df = ingest.ingest_topic_to_raw(spark, data_dir)
    assert df.schema == RAW_SCHEMA
    assert _actual_rows(df) == _expected_rows(data_dir)


def test_decode_envelopes_matches_brute_force(spark, odd_dir):
    got = {(r["topic"], r["partition"], r["offset"]): (r["payload"], r["xml_data"], r["_error"])
           for r in ingest.decode_envelopes(spark, odd_dir).collect()}
    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    tm = tm.drop_duplicates(["topic", "partition", "offset"])
    want = {(r.topic, r.partition, r.offset): decode_envelope(r.value) for r in tm.itertuples()}
    assert got == want


def test_quarantine_and_error_counts_match_brute_force(spark, odd_dir):
    rows = _expected_rows(odd_dir)
    per_message = collections.defaultdict(list)
    for (topic, part, off, _), row in rows.items():
        per_message[(topic, part, off)].append(row)
    want = {}
    for mid, rs in per_message.items():
        msg_error = rs[0]["_error"] if rs[0]["record_pos"] is None else None
        bad = sum(1 for r in rs if r["_error"] == "bad_type")
        if msg_error or bad:
            want[mid] = (msg_error or "bad_type", 0 if msg_error else bad)
    got = {(r["topic"], r["partition"], r["offset"]): (r["_error"], r["bad_records"])
           for r in ingest.quarantine_bad_messages(spark, odd_dir).collect()}
    assert got == want

    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    hours = {(r.topic, r.partition, r.offset): pd.Timestamp(r.timestamp).floor("h").tz_convert(None)
             for r in tm.itertuples()}
    counts = collections.Counter()
    messages = collections.defaultdict(set)
    for (topic, part, off, _), row in rows.items():
        k = (hours[(topic, part, off)], row["_error"])
        counts[k] += 1
        messages[k].add((topic, part, off))
    got = {(pd.Timestamp(r["hour"]), r["_error"]): (r["rows"], r["messages"])
           for r in ingest.error_counts_by_hour(spark, odd_dir).collect()}
    assert got == {k: (counts[k], len(messages[k])) for k in counts}


def test_bad_value_counts_match_brute_force(spark, odd_dir):
    from tests.brute_ingest import cast_int, parse_xml

    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    tm = tm.drop_duplicates(["topic", "partition", "offset"])
    records = collections.Counter()
    messages = collections.defaultdict(set)
    keys = collections.defaultdict(set)
    for r in tm.itertuples():
        _, xml, err = decode_envelope(r.value)
        if err:
            continue
        err, recs = parse_xml(xml)
        for rec in recs:
            id_text = rec["_attr_id"] if rec.get("_attr_id") is not None else rec.get("ID")
            for field, text in (("ID", id_text), ("Age", rec.get("Details/Age"))):
                if cast_int(text)[1]:
                    k = (field, text.strip(" \t\r\n"))
                    records[k] += 1
                    messages[k].add((r.partition, r.offset))
                    if r.key is not None:
                        keys[k].add(r.key)
    want = {k: (records[k], len(messages[k]), len(keys[k])) for k in records}
    got = {(r["field"], r["text"]): (r["records"], r["messages"], r["keys"])
           for r in ingest.bad_value_counts(spark, odd_dir).collect()}
    assert got == want


def test_restart_reads_each_message_once(spark, sf0001):
    """Half the topic, then the rest, then nothing new, all on one checkpoint."""
    from tidewater.streaming.runner import run_available

    topic = spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet"))
    work = tempfile.mkdtemp(prefix="tidewater-restart-")
    src = os.path.join(work, "topic")
    first, second = topic.where(F.col("partition") % 2 == 0), topic.where(F.col("partition") % 2 == 1)
    first.write.parquet(os.path.join(src, "a"))
    expected = ingest.ingest_frame(topic.dropDuplicates(["topic", "partition", "offset"])).count()

    def run():
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(os.path.join(src, "*"))
        run_available(ingest.start_ingest(stream, os.path.join(work, "raw"), os.path.join(work, "ck")))
        return ingest.read_raw(spark, os.path.join(work, "raw"))

    run()
    second.write.parquet(os.path.join(src, "b"))
    after_second = run()
    assert after_second.count() == expected
    assert after_second.dropDuplicates(["topic", "partition", "offset", "record_pos"]).count() == expected
    assert run().count() == expected


def test_parse_runs_once_in_the_plan_and_stays_in_the_jvm(spark, sf0001):
    df = ingest.ingest_frame(spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(True)
    optimized = buf.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("from_xml(") == 1
    physical = buf.getvalue().split("== Physical Plan ==")[1]
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    assert df.columns == RAW_COLUMNS


def test_flatten_records_keeps_raw_text(spark, odd_dir):
    from tests.brute_ingest import parse_xml

    tm = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    tm = tm.drop_duplicates(["topic", "partition", "offset"])
    want = []
    for r in tm.itertuples():
        _, xml, err = decode_envelope(r.value)
        recs = []
        if err is None:
            err, recs = parse_xml(xml)
        if err is not None:
            want.append((r.topic, r.partition, r.offset, None, None, None, None, None, None, err))
        for pos, rec in enumerate(recs):
            id_text = rec["_attr_id"] if rec.get("_attr_id") is not None else rec.get("ID")
            want.append((r.topic, r.partition, r.offset, pos, id_text, rec.get("Name"), rec.get("Details/Age"),
                         rec.get("Details/Address/City"), rec.get("Details/Address/State"), None))
    got = [tuple(r) for r in ingest.flatten_records(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_strict_documents_and_envelopes(spark):
    """Made-up messages: only whole JSON objects and single whole documents count, and only ID may be an attribute."""
    import datetime as dt
    import json

    record = "<Record><ID>1</ID></Record>"
    documents = {f"<Root>{record}</Root> <!-- end -->": None, f"<Root>{record}</Root>more": "bad_xml",
                 f"<Root>{record}</Root><x/>": "bad_xml", f"<Root>{record}</Root><Root>{record}</Root>": "bad_xml",
                 f"<Other>{record}</Other>": "no_records", '<Root Record="x"/>': "no_records",
                 '<Root><Record ID="1" Name="x"/></Root>': None,
                 f"<Root>{record}<x><![CDATA[</Root>]]></x></Root>": None, f"<Root>{record}<!-- </Root> --></Root>": None,
                 f"<Root>{record}<Root>{record}</Root></Root>": None, f"<!DOCTYPE Root [<!ELEMENT Root ANY> <!-- ]> -->]>\n<Root>{record}</Root>": None,
                 f"<Root>{record}</Root></_doc><_doc>": "bad_xml", f"x<Root>{record}</Root>": "bad_xml", f"<Other>{record}</Other><x/>": "bad_xml",
                 f"<root>{record}</root>": "no_records", "<Root>": "bad_xml", "": "bad_xml"}
    payloads = [(json.dumps({"xml_data": x}), error) for x, error in documents.items()]
    good = json.dumps({"a": 1, "xml_data": f"<Root>{record}</Root>"})
    payloads += [(good + " more", "bad_json"), (good + good, "bad_json"), (good + "],{}", "bad_json"), (good + "]}", "bad_json"),
                 (good + ",{}", "bad_json"), (f" {good}\n", None), (good.replace('"a": 1', '"a": 1, "a": 2'), None)]
    at = dt.datetime(2026, 1, 1)
    messages = spark.createDataFrame([(b"k", p.encode(), "t", 0, i, at) for i, (p, _) in enumerate(payloads)],
                                     "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: (r._error, r.ID, r.Name) for r in ingest.ingest_frame(messages).collect()}
    assert got == {i: (error, None if error else 1, None) for i, (_, error) in enumerate(payloads)}


def test_event_time_comes_from_the_header(spark, sf001):
    """The zone's rows carry the header's time where it is readable, else the broker's."""
    stamped = pd.read_parquet(os.path.join(sf001, "stamped_messages.parquet"))
    want = {}
    for m in stamped.itertuples():
        own = [h["value"] for h in (m.headers if m.headers is not None else []) if h["key"] == "event_time"]
        text = own[-1].decode("utf-8", "replace") if own and own[-1] is not None else ""
        good = text.isascii() and text.isdigit() and len(text) <= 16
        want[m.partition, m.offset] = int(text) if good else m.timestamp.value // 1000
    rows = ingest.ingest_stamped_topic(spark, sf001).select("partition", "offset", F.unix_micros("event_time").alias("at")).distinct()
    assert {(r.partition, r.offset): r["at"] for r in rows.collect()} == want
