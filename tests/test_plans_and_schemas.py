"""Plan shapes that matter at scale, and the record operators on a second, unrelated document schema."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

from pyspark.sql import functions as F

from tidewater.functions.records import explode_records, parse_document
from tidewater.plans import topic_reports as t
from tidewater.plans import zone_reports as z
from tidewater.schemas import TOPIC_SCHEMA
from tidewater.session import setting


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _exchange_inputs(plan: str) -> list[str]:
    """The ``Input [...]`` line of every Exchange node in a formatted plan."""
    sections = re.split(r"\n\(\d+\) ", plan)
    return [sec.split("Input", 1)[1].splitlines()[0] for sec in sections
            if sec.startswith("Exchange") and "Input" in sec]


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(t.key_partition_spread(spark, sf001))
    assert "ReadSchema: struct<key:binary,topic:string,partition:int,offset:bigint>" in plan
    # The payload is read to measure it, but only its length goes through the shuffles.
    plan = _plan(t.messages_per_key_daily(spark, sf001))
    inputs = _exchange_inputs(plan)
    assert inputs and all("value#" not in line for line in inputs)


def test_dropping_late_messages_shuffles_payloads_once(spark, sf001):
    # As with tables that are too large to broadcast.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        inputs = _exchange_inputs(_plan(t.drop_late_messages(spark, sf001)))
    assert sum("value#" in line for line in inputs) == 1


def test_late_messages_with_nulls_and_copies(spark, tmp_path):
    def row(offset: int, minute: int, key: bytes | None = b"k", value: bytes | None = b"v") -> tuple:
        return key, value, "t", 0, offset, dt.datetime(2026, 4, 1, 5, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute), 0

    # Made-up messages: the one at offset 3 is an hour behind, the one at 4 a minute less.
    rows = [row(1, 0, None), row(1, 0, None), row(2, 90, b"k", None), row(2, 90, b"k", None), row(3, 30), row(3, 30), row(4, 31, None, None)]
    path = f"{tmp_path}/topic_messages.parquet"
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(path)
    found = t.drop_late_messages(spark, str(tmp_path))
    assert found.columns == TOPIC_SCHEMA.names
    assert sorted((r.offset, r.key and bytes(r.key), r.value and bytes(r.value)) for r in found.collect()) == [
        (1, None, b"v"), (2, b"k", None), (4, None, None)]
    spark.createDataFrame([], TOPIC_SCHEMA).write.mode("overwrite").parquet(path)
    assert t.drop_late_messages(spark, str(tmp_path)).count() == 0


def test_time_filters_reach_the_scan(spark, sf001):
    plan = _plan(z.person_state_as_of(spark, sf001))
    assert "PushedFilters" in plan and "LessThanOrEqual(event_time" in plan


def test_parse_and_flatten_on_a_second_schema(spark, sf001):
    """Orders with their line items, rendered as XML and parsed back with the same operators."""
    lines = spark.read.parquet(os.path.join(sf001, "lineitem.parquet")).select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_returnflag")
    docs = lines.groupBy("l_orderkey").agg(F.collect_list(F.struct(
        F.col("l_linenumber").alias("Number"), F.col("l_quantity").alias("Quantity"),
        F.col("l_returnflag").alias("Flag"))).alias("Line"))
    xml = docs.select("l_orderkey", F.to_xml(F.struct("Line"), {"rowTag": "Order"}).alias("xml"))
    schema = "Line ARRAY<STRUCT<Number: STRING, Quantity: STRING, Flag: STRING>>, _corrupt_record STRING"
    parsed = xml.select("l_orderkey", parse_document(F.col("xml"), schema, root="Order").alias("doc"),
                        F.lit(None).cast("string").alias("_msg_error"))
    flat = explode_records(parsed, records="Line").select(
        "l_orderkey", F.col("rec.Number").cast("int").alias("l_linenumber"),
        F.col("rec.Quantity").cast("double").alias("l_quantity"), F.col("rec.Flag").alias("l_returnflag"))
    assert flat.exceptAll(lines).count() == 0 and lines.exceptAll(flat).count() == 0
