"""Property test: generated person documents give the same RAW rows through Spark as through the
brute-force reading of the rules. The documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from xml.sax.saxutils import escape

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.brute_ingest import ingest_message
from tidewater.plans import ingest
from tidewater.schemas import TOPIC_SCHEMA

# Characters XML 1.0 allows in text, without surrogates; a few awkward ones are drawn more often.
XML_CHAR = st.one_of(
    st.characters(min_codepoint=0x20, max_codepoint=0xD7FF),
    st.sampled_from(["\t", "\n", "\r", " ", "&", "<", ">", '"', "'", "]", "é", "中"]),
)
TEXT = st.text(XML_CHAR, max_size=12)
INT_TEXT = st.one_of(st.integers(-(2 ** 31), 2 ** 31 - 1).map(str), st.integers().map(str), TEXT,
                     st.sampled_from(["", " 7 ", "+5", "-0", "28.9", "2147483648", "x"]))


@st.composite
def element(draw, name, text_strategy):
    if draw(st.booleans()):
        return ""
    text = draw(text_strategy)
    pad = draw(st.sampled_from(["", " ", "\n  ", "\t"]))
    if "]]>" not in text and draw(st.integers(0, 4)) == 0:
        body = f"<![CDATA[{text}]]>"
    else:
        body = escape(text)
    return f"{pad}<{name}>{body}</{name}>" if text or draw(st.booleans()) else f"<{name}/>"


@st.composite
def record(draw):
    attr = ""
    if draw(st.integers(0, 5)) == 0:
        attr = f' ID="{escape(draw(INT_TEXT), {chr(34): "&quot;"})}"'
    address = ""
    if draw(st.booleans()):
        address = f"<Address>{draw(element('City', TEXT))}{draw(element('State', TEXT))}</Address>"
    details = ""
    if draw(st.booleans()):
        details = f"<Details>{draw(element('Age', INT_TEXT))}{address}</Details>"
    extra = draw(st.sampled_from(["", "<Zip>1</Zip>", "<Tags><Tag>a</Tag></Tags>"]))
    return f"<Record{attr}>{draw(element('ID', INT_TEXT))}{draw(element('Name', TEXT))}{extra}{details}</Record>"


@st.composite
def document(draw):
    records = "".join(draw(st.lists(record(), max_size=3)))
    head = draw(st.sampled_from(["", '<?xml version="1.0" encoding="UTF-8"?>', "<!-- batch -->"]))
    return f"{head}<Root>{records}</Root>"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(docs=st.lists(document(), min_size=1, max_size=40))
def test_generated_documents_match_brute_force(spark, docs):
    t0 = dt.datetime(2026, 4, 24, tzinfo=dt.timezone.utc)
    values = [json.dumps({"xml_data": d}).encode("utf-8") for d in docs]
    messages = spark.createDataFrame([(b"k", v, "people-xml", 0, i, t0, 0) for i, v in enumerate(values)],
                                     TOPIC_SCHEMA)
    got = {}
    for r in ingest.ingest_frame(messages).collect():
        d = r["Details"]
        details = None if d is None else (
            d["Age"], None if d["Address"] is None else (d["Address"]["City"], d["Address"]["State"]))
        got[(r["offset"], r["record_pos"])] = (r["ID"], r["Name"], details, r["Age"], r["City"], r["State"],
                                              r["_error"], r["_payload"])
    want = {}
    for i, v in enumerate(values):
        for row in ingest_message(v):
            want[(i, row["record_pos"])] = (row["ID"], row["Name"], row["Details"], row["Age"], row["City"],
                                           row["State"], row["_error"], row["_payload"])
    assert got == want


PERSON = st.tuples(st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)), st.one_of(st.none(), TEXT),
                   st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1)), st.one_of(st.none(), TEXT),
                   st.one_of(st.none(), TEXT))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.too_slow])
@given(people=st.lists(PERSON, min_size=1, max_size=40))
def test_generated_people_round_trip(spark, people):
    from tidewater.plans.publish import decode_person_messages, publish_frame
    from tidewater.schemas import PERSON_FEED_SCHEMA

    t0 = dt.datetime(2026, 4, 24, tzinfo=dt.timezone.utc)
    # Carriage returns are normalised to line feeds by any XML parser unless escaped; the encoder escapes
    # them, so they are kept in the generated values.
    feed = spark.createDataFrame([(*p, t0, f"src-{i}") for i, p in enumerate(people)], PERSON_FEED_SCHEMA)
    messages = publish_frame(feed).selectExpr("value", "timestamp AS event_time",
                                              "CAST(key AS STRING) AS source")
    back = decode_person_messages(messages, ["event_time", "source"]).select(*feed.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, feed.collect()), key=repr)
