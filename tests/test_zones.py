"""Zones with a versioned folder list, and the jobs that change them, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.offsets import merge_bitmaps, offset_bitmaps, with_seen
from tidewater.plans import zone_cycle as cycle
from tidewater.plans import zone_jobs as jobs
from tidewater.plans.topic_reports import resume_points
from tidewater.plans.zone_reports import person_versions
from tidewater.schemas import OFFSET_COMMITS_SCHEMA, RAW_COLUMNS, ROW_ID, TOPIC_SCHEMA
from tidewater.session import run_dir
from tidewater.sources.zones import ZoneConflict, create_zone
from tidewater.streaming.runner import run_available

DAY = dt.date(2026, 3, 1)


def raw_row(offset: int, id_: int | None, day: int = 0, error: str | None = None) -> tuple:
    when = dt.datetime(2026, 3, 1 + day, 5, tzinfo=dt.timezone.utc)
    return (id_, f"n{id_}", (30, ("a", "b")), 30, "a", "b", "t", 0, offset, None if error == "bad_xml" else 0, when, error, None, DAY + dt.timedelta(day))


@pytest.fixture
def zones(spark):
    """RAW, its archive and Processed: people 1 to 3 over four days, promoted once."""
    base = run_dir(spark, "test-zones")
    raw, archive = jobs.create_raw(spark, f"{base}/raw"), jobs.create_raw(spark, f"{base}/archive")
    processed = jobs.create_processed(spark, f"{base}/processed")
    schema = raw.current().schema
    archive.append(spark.createDataFrame([raw_row(1, 1, 0), raw_row(2, 2, 0)], schema))
    raw.append(spark.createDataFrame([raw_row(3, 1, 1), raw_row(4, 2, 1), raw_row(5, 2, 2), raw_row(6, None, 2), raw_row(7, None, 3, "bad_xml")], schema))
    raw.append(spark.createDataFrame([raw_row(8, 3, 3, "bad_type"), raw_row(9, 2, 3)], schema))
    processed.append(jobs.promotable_rows(archive.read()).withColumn("batch_id", F.lit(0)))
    jobs.promote_zone(raw, processed)
    return raw, archive, processed


def ids(rows, column="offset") -> list:
    return sorted(r[column] for r in rows.collect())


def files(spark, zone) -> dict[str, list[int]]:
    """The IDs in every data file that lies in the zone, live or not."""
    rows = spark.read.schema("ID int").parquet(f"{zone.path}/data/*/*").select("ID", F.input_file_name().alias("f"))
    return {r.f: r.ids for r in rows.groupBy("f").agg(F.collect_list("ID").alias("ids")).collect()}


def test_writers_in_turn(spark):
    zone = create_zone(spark, f"{run_dir(spark, 'test-zone')}/z", T.StructType([T.StructField("a", T.IntegerType()), T.StructField("day", T.DateType())]), "day")
    with pytest.raises(FileExistsError):
        create_zone(spark, zone.path, zone.current().schema, "day")
    rows = spark.createDataFrame([(1, DAY), (2, None)], zone.current().schema)
    assert zone.read().count() == 0
    zone.append(rows, "stream", 0)
    first = zone.append(rows, "stream", 0)
    assert first.number == 1 and zone.read().count() == 2

    # Another job appends between the write and the change of this one, and both count.
    def edit(version):
        if version.number == first.number:
            zone.append(rows, "other", 0)
        return jobs.Version(version.number, version.day_column, version.schema, version.folders, version.progress | {"mine": 1})

    assert zone.change(edit).progress == {"stream": 0, "other": 0, "mine": 1}
    # Readers of an earlier version still see it after folders were replaced; replacing them twice is refused.
    old = list(first.folders)
    zone.replace_folders(old, rows.limit(0))
    assert (zone.read(first).count(), zone.read().count()) == (2, 2)
    with pytest.raises(ZoneConflict):
        zone.replace_folders(old, rows)
    assert zone.vacate() == 2 and zone.vacate() == 0 and zone.read().count() == 2


def test_promotion_reads_only_what_is_new(spark, zones):
    raw, _, processed = zones
    assert ids(processed.read()) == [1, 2, 3, 4, 5, 6, 8, 9]
    assert jobs.promote_zone(raw, processed).number == processed.current().number == 2
    raw.append(raw.read().where("offset = 3").union(spark.createDataFrame([raw_row(10, 3, 1)], raw.current().schema)))
    jobs.promote_zone(raw, processed)
    assert ids(processed.read().where("batch_id = 2")) == [10]


def test_promotion_of_new_messages_leaves_processed_unread(spark, zones, monkeypatch):
    raw, _, processed = zones
    raw.append(spark.createDataFrame([raw_row(10 ** 6, 3, 1), raw_row(11, 3, 1)], raw.current().schema))
    with monkeypatch.context() as patch:
        patch.setattr(processed, "read", lambda *_: pytest.fail("Processed was read"))
        jobs.promote_zone(raw, processed)
    assert ids(processed.read().where("batch_id = 2")) == [11, 10 ** 6]
    processed.merge_seen()
    assert len(processed.current().seen) == 1
    raw.append(spark.createDataFrame([raw_row(11, 3, 1), raw_row(12, 3, 1)], raw.current().schema))
    jobs.promote_zone(raw, processed)
    assert ids(processed.read().where("batch_id = 3")) == [12]


def test_seen_messages(spark):
    rng = random.Random(2)
    seen = {(rng.choice("ab"), rng.randint(0, 2), rng.choice([rng.randint(0, 99), rng.randint(32_760, 32_780), 2 ** 40 + rng.randint(0, 9)])) for _ in range(150)}
    messages = seen | {(t, p, o) for t in "ab" for p in range(4) for o in (*range(50), 32_767, 32_768, 2 ** 40)}
    schema = "topic string, partition int, offset long"
    bitmaps = merge_bitmaps(offset_bitmaps(spark.createDataFrame(sorted(seen)[::2], schema)).union(offset_bitmaps(spark.createDataFrame(sorted(seen), schema))))
    got = with_seen(spark.createDataFrame([*sorted(messages), ("a", 1, None)], schema), bitmaps).collect()
    assert {tuple(r)[:3]: r.seen for r in got} == {m: m in seen for m in messages} | {("a", 1, None): None}


def test_copies_are_dropped_after_any_delay(spark, zones):
    raw, base = zones[0], run_dir(spark, "test-copies")
    for name, messages in enumerate([[message(1, {"xml_data": record(5)})] * 2, [message(1, {"xml_data": record(5)}), message(2, {"xml_data": record(6)})]]):
        # A stream of its own each time, so nothing is remembered but what RAW has seen.
        run_available(jobs.ingest_to_zone(topic(spark, f"{base}/{name}", messages), raw, f"{base}/ck-{name}", f"stream-{name}"), spark=spark)
    assert ids(raw.read().where("topic = 'people-xml'")) == [1, 2]


def test_erasure_leaves_no_trace_and_other_files_alone(spark, zones):
    raw, archive, processed = zones
    log = f"{run_dir(spark, 'test-erasures')}/log"
    requests = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 99)], "request_id long, ID long").withColumn("requested_at", F.current_timestamp())
    before = files(spark, raw)
    jobs.erase_people({"raw": raw, "archive": archive, "processed": processed}, requests, log)
    assert ids(raw.read()) == [4, 5, 6, 7, 8, 9] and ids(archive.read()) == [2] and ids(processed.read()) == [2, 4, 5, 6, 8, 9]
    for zone in zones:
        assert all(1 not in found for found in files(spark, zone).values())
    assert {f for f, found in before.items() if 1 not in found} <= files(spark, raw).keys()
    logged = {(r.request_id, r.zone): r.rows for r in spark.read.parquet(log).collect()}
    assert logged == {(i, z): n if i == 1 else 0 for i in (1, 2, 4) for z, n in [("raw", 1), ("archive", 1), ("processed", 2)]}
    # A second run removes nothing, promotion brings nothing back, and RAW can still be appended to.
    numbers = [z.current().number for z in zones]
    jobs.erase_people({"raw": raw, "archive": archive, "processed": processed}, requests, log)
    assert [z.current().number for z in zones] == numbers
    raw.append(spark.createDataFrame([raw_row(11, 3, 1)], raw.current().schema))
    jobs.promote_zone(raw, processed)
    assert ids(processed.read()) == [2, 4, 5, 6, 8, 9, 11]


def test_rebuilt_days_come_once_and_whole(spark, zones):
    raw, archive, processed = zones
    damaged = spark.createDataFrame([raw_row(77, 7, 1)], raw.current().schema).withColumns({"ProcessingDate": F.lit(DAY + dt.timedelta(1)), "batch_id": F.lit(9)})
    processed.append(damaged.union(damaged))
    old, untouched = processed.current(), [f for f in processed.current().folders if f.endswith("03-04")]
    for _ in range(2):
        version = jobs.rebuild_days(processed, [raw, archive], DAY, DAY + dt.timedelta(2))
        assert ids(processed.read()) == [1, 2, 3, 4, 5, 6, 8, 9]
        assert set(untouched) <= version.folders.keys()
    assert ids(processed.read(old)) == [1, 2, 3, 4, 5, 6, 8, 9, 77, 77]
    jobs.promote_zone(raw, processed)
    assert processed.read().count() == processed.read().select(*ROW_ID).distinct().count() == 8
    jobs.rebuild_days(processed, [archive], DAY + dt.timedelta(1), DAY + dt.timedelta(2))
    assert ids(processed.read()) == [1, 2, 8, 9]


def test_rolled_back_runs_are_loaded_again(spark, zones):
    raw, archive, processed = zones
    # Run 5 loaded a row twice that run 1 had loaded, a row that RAW lacks, and one with a wrong name.
    bad = spark.createDataFrame([raw_row(3, 1, 1), raw_row(50, 5, 1), raw_row(10, 3, 2)], raw.current().schema)
    raw.append(spark.createDataFrame([raw_row(10, 3, 2), raw_row(12, 3, 2)], raw.current().schema))
    processed.append(jobs.promotable_rows(bad.withColumn("Name", F.lit("wrong"))).withColumn("batch_id", F.lit(5)), batch_id=5)
    untouched = [f for f in processed.current().folders if f.endswith("03-01")]
    batch = jobs.roll_back_runs(processed, [raw, archive], 5, 5)
    assert {r.offset: r.batch_id for r in processed.read().collect()} == {1: 0, 2: 0, **dict.fromkeys([3, 4, 5, 6, 8, 9], 1), 10: batch}
    assert processed.read().where("Name = 'wrong'").count() == 0 and set(untouched) <= processed.current().folders.keys()
    assert jobs.roll_back_runs(processed, [raw, archive], 5, 5) is None
    jobs.promote_zone(raw, processed)
    assert ids(processed.read()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 12]


def test_ledger_accounts_for_every_row(spark, zones):
    raw, archive, processed = zones
    ledger = cycle.create_ledger(spark, f"{run_dir(spark, 'test-ledger')}/ledger")
    late = (*raw_row(20, 4, 1)[:-1], DAY + dt.timedelta(3))
    raw.append(spark.createDataFrame([late, raw_row(21, 2, 3), raw_row(22, 4, 3), raw_row(23, 4, 3), raw_row(23, 4, 3)], raw.current().schema))
    want = {**dict.fromkeys([3, 4, 5, 6, 8, 9], "loaded"), 7: "error", 20: "late", 21: "repeated", 22: "promoted", 23: "repeated"}
    for _ in range(2):
        cycle.promote_with_ledger(raw, processed, ledger)
        assert {r.offset: r.outcome for r in ledger.read().collect()} == want and ledger.read().count() == len(want)
        want[22] = "loaded"
    assert ids(processed.read().where("offset >= 20")) == [22]
    # Days with rows that wait are refused; those left out on purpose aren't in the way.
    with pytest.raises(RuntimeError):
        cycle.archive_days(raw, archive, processed, DAY + dt.timedelta(9))
    total = raw.read().count() + archive.read().count()
    cycle.archive_days(raw, archive, processed, DAY + dt.timedelta(9), ledger)
    assert (raw.read().count(), archive.read().count()) == (0, total)
    assert not any(files(spark, raw).values())


def test_outcomes_take_nulls_as_equal(spark, zones):
    raw, _, processed = zones
    schema, no_place, no_id = processed.current().schema, list(raw_row(31, 5, 1)), list(raw_row(32, None, 3))
    no_place[7] = no_place[9] = None
    loaded = spark.createDataFrame([tuple(no_place) + (DAY, 0), tuple(no_place) + (DAY, 1)], schema)
    rows = spark.createDataFrame([tuple(r) for r in (no_place, no_place, no_id, no_id, raw_row(33, None, 3), raw_row(34, 6, 3))], raw.current().schema)
    found = cycle.with_outcomes(rows, loaded)
    assert sorted((r.offset, r.outcome) for r in found.collect()) == [(31, "loaded"), (32, "promoted"), (33, "repeated"), (34, "promoted")]
    assert found.columns == [*rows.columns, "outcome"]
    assert cycle.with_outcomes(rows.limit(0), loaded).count() == 0


def test_outcomes_shuffle_rows_once_a_step(spark, zones):
    raw, processed = zones[0].read(), zones[2].read()
    still_open = raw.withColumn("outcome", F.lit(None).cast("string"))
    # In the second step, the other shuffle is for what Processed holds.
    for step, key, shuffles in ((cycle.outcomes_by_row_id(raw, processed), "topic", 1), (cycle.outcomes_by_copy(still_open, processed), "ID", 2)):
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.count(f"Exchange hashpartitioning({key}#") == shuffles and "SortMergeJoin" not in plan


def test_ledger_rewrites_only_days_that_changed(spark, zones):
    raw, _, processed = zones
    ledger = cycle.create_ledger(spark, f"{run_dir(spark, 'test-ledger')}/ledger")
    cycle.promote_with_ledger(raw, processed, ledger)
    first = ledger.current()
    cycle.promote_with_ledger(raw, processed, ledger)
    assert ledger.current().number == first.number
    # One day gets a row, another is new, and a third leaves RAW.
    raw.append(spark.createDataFrame([raw_row(40, 7, 2), raw_row(41, 7, 5)], raw.current().schema))
    gone = [f for f in raw.current().folders if f.endswith("03-02")]
    raw.replace_folders(gone, raw.read(folders=[]))
    cycle.promote_with_ledger(raw, processed, ledger)
    second = ledger.current()
    assert sorted(f[-5:] for f in first.folders.keys() & second.folders.keys()) == ["03-04"]
    assert sorted(f[-5:] for f in second.folders) == ["03-03", "03-04", "03-06"] and ids(ledger.read()) == [5, 6, 7, 8, 9, 40, 41]


def test_archiving_goes_on_where_it_stopped(spark, zones, monkeypatch):
    raw, archive, processed = zones
    with monkeypatch.context() as patch:
        patch.setattr(raw, "replace_folders", lambda *_: (_ for _ in ()).throw(OSError("made up")))
        with pytest.raises(OSError):
            cycle.archive_days(raw, archive, processed, DAY + dt.timedelta(2))
    raw.append(spark.createDataFrame([raw_row(30, 3, 3)], raw.current().schema))
    cycle.archive_days(raw, archive, processed, DAY + dt.timedelta(2))
    assert ids(archive.read()) == [1, 2, 3, 4] and ids(raw.read()) == [5, 6, 7, 8, 9, 30]


def test_compaction_keeps_rows_and_single_folders(spark, zones):
    raw = zones[0]
    rows, before = sorted(raw.read().collect(), key=str), raw.current().folders
    after = cycle.compact_days(raw).folders
    assert sorted(raw.read().collect(), key=str) == rows and len(after) == 3
    assert len(before.keys() & after.keys()) == 2 and raw.vacate() == 2


def message(offset: int, envelope: dict | str) -> tuple:
    value = envelope if isinstance(envelope, str) else json.dumps(envelope)
    return (b"k", value.encode(), "people-xml", 0, offset, dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), 0)


def record(id_: int, more: str = "") -> str:
    return f"<Root><Record><ID>{id_}</ID><Name>n</Name>{more}</Record></Root>"


def topic(spark, path: str, messages: list[tuple], mode: str = "append"):
    spark.createDataFrame(messages, TOPIC_SCHEMA).coalesce(1).write.mode(mode).parquet(path)
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(path)


def test_wider_layout_under_the_same_checkpoint(spark, zones):
    raw, _, processed = zones
    base = run_dir(spark, "test-layout")
    # Made-up contact details, with padding, an entity, an attribute and elements of other names.
    more = "<Zip> 0815 </Zip><Email>a&amp;b@example.org</Email><email>no</email><Phone/>"
    stream = topic(spark, f"{base}/topic", [message(1, {"xml_data": record(5, more)})])
    run_available(jobs.ingest_to_zone(stream, raw, f"{base}/ck"), spark=spark)
    files_before = set(raw.current().folders)
    raw.extend([T.StructField(f, T.StringType()) for f in ("Zip", "Email", "Phone", "Note")])
    stream = topic(spark, f"{base}/topic", [message(2, {"xml_data": record(6, more)}), message(3, "{")])
    for _ in range(2):
        run_available(jobs.ingest_to_zone(stream, raw, f"{base}/ck"), spark=spark)
    got = {r.offset: (r.ID, r.Zip, r.Email, r.Phone, r.Note) for r in raw.read().where("topic = 'people-xml'").collect()}
    assert got == {1: (5, None, None, None, None), 2: (6, "0815", "a&b@example.org", "", None), 3: (None,) * 5}
    assert files_before <= set(raw.current().folders)
    jobs.promote_zone(raw, processed)
    assert {r.offset: r.Zip for r in processed.read().where("topic = 'people-xml'").collect()} == {1: None, 2: "0815"}
    with pytest.raises(ValueError):
        raw.extend([T.StructField("Zip", T.IntegerType())])


def test_quarantined_messages_come_back_once(spark, zones):
    raw, base = zones[0], run_dir(spark, "test-retry")
    quarantine = jobs.create_quarantine(spark, f"{base}/quarantine")
    messages = [message(1, {"value": record(5)}), message(2, {"value": "<Root>"}), message(3, {"Value": record(6)}), message(4, {"xml_data": record(7)}),
                message(5, "nothing"), message(6, {"value": "<Root/>"}), message(7, {"value": record(8).replace("8", "x")}), message(1, {"value": record(5)})]
    stream = topic(spark, f"{base}/topic", messages)
    run_available(jobs.ingest_to_zone(stream, raw, f"{base}/ck"), spark=spark)
    run_available(jobs.quarantine_to_zone(stream, quarantine, f"{base}/ck-q"), spark=spark)
    got = jobs.retry_quarantined(quarantine, raw)
    assert got.columns == RAW_COLUMNS
    assert sorted((r.offset, r.ID, r._error, r._payload) for r in got.collect()) == [(1, 5, None, None), (7, None, "bad_type", None)]
    assert ids(quarantine.read().where("recovered_at is not null")) == [1, 7]
    assert ids(quarantine.read()) == [1, 2, 3, 5, 6, 7]
    assert jobs.retry_quarantined(quarantine, raw).count() == 0
    assert ids(raw.read().where("record_pos is not null and topic = 'people-xml'")) == [1, 4, 7]


def test_cycle_resumes_where_commits_end(spark, zones):
    raw, archive, processed = zones
    log, today = f"{run_dir(spark, 'test-cycle')}/log", DAY + dt.timedelta(32)
    messages = spark.createDataFrame([message(i, {"xml_data": record(i)} if i != 4 else "{") for i in (1, 2, 3, 4, 4)], TOPIC_SCHEMA)
    commits = spark.createDataFrame([(7, "raw-ingest", "people-xml", 0, 2, dt.datetime(2026, 4, 1))], OFFSET_COMMITS_SCHEMA)
    for _ in range(2):
        cycle.run_cycle(messages, commits, log, raw, processed, archive, today)
        new = raw.read().where("topic = 'people-xml'")
        assert sorted((r.offset, r._error, r.ingest_date) for r in new.collect()) == [(2, None, today), (3, None, today), (4, "bad_json", today)]
        assert ids(archive.read()) == [1, 2, 3, 4] and ids(processed.read()) == [1, 2, 2, 3, 3, 4, 5, 6, 8, 9]
        commits = commits.union(spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(f"{log}/*"))
    assert resume_points(messages, commits).first().resume_at == 5
