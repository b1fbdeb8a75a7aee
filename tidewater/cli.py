"""Command line for the jobs a data team schedules: ``python -m tidewater <job> [options]`` (or the same
module through ``spark-submit``). Every location is an argument; streams run until caught up and stop, so
an external scheduler can run them hourly.

``create`` makes zones with a versioned folder list. The jobs recognise them, and those that delete or replace rows need
them."""

from __future__ import annotations

import argparse
import datetime as dt

from tidewater.session import build_session
from tidewater.sources.zones import Zone, open_zone
from tidewater.streaming.runner import run_available, start_stream


def _publish(spark, a):
    from tidewater.plans.publish import create_errors, start_publish
    from tidewater.schemas import PERSON_FEED_SCHEMA

    feed = spark.readStream.schema(PERSON_FEED_SCHEMA).parquet(a.feed)
    errors = a.errors and (open_zone(spark, a.errors) or create_errors(spark, a.errors))
    run_available(start_publish(feed, a.checkpoint, servers=a.servers, topic_path=a.topic_path, topic=a.topic, errors=errors or None),
                  "publish", spark)


def _ingest(spark, a):
    from tidewater.plans.ingest import start_ingest
    from tidewater.plans.zone_jobs import ingest_to_zone
    from tidewater.sources.topics import read_file_topic_dir, read_topic

    if a.servers:
        messages = read_topic(spark, a.servers, a.topic, a.starting_offsets, a.max_messages)
    else:
        messages = read_file_topic_dir(spark, a.topic_path)
    if zone := open_zone(spark, a.raw):
        writer = ingest_to_zone(messages, zone, a.checkpoint, a.name, drop_copies=not a.servers, commit_log=a.commit_log)
    else:
        writer = start_ingest(messages, a.raw, a.checkpoint, drop_copies=not a.servers)
    if a.every:
        start_stream(writer.queryName("raw-ingest").trigger(processingTime=a.every), spark).awaitTermination()
    else:
        run_available(writer, "raw-ingest", spark)


def _promote(spark, a):
    from tidewater.plans.maintenance import read_raw_zone
    from tidewater.plans.promote import start_promotion
    from tidewater.plans.zone_jobs import promote_zone

    if zone := open_zone(spark, a.raw):
        promote_zone(zone, Zone(spark, a.processed), a.strict)
        return
    if not a.checkpoint:
        raise SystemExit("promote needs --checkpoint for folders without versions")
    writer, _ = start_promotion(spark, read_raw_zone(spark, a.raw, stream=True), a.processed, a.checkpoint,
                                strict=a.strict, adopt_existing=a.adopt_existing)
    run_available(writer, "promote", spark)


def _archive(spark, a):
    from tidewater.plans.maintenance import archive_expired
    from tidewater.plans.promote import read_processed
    from tidewater.plans.zone_cycle import archive_days

    now = dt.date.fromisoformat(a.now) if a.now else dt.datetime.now(dt.timezone.utc).date()
    if zone := open_zone(spark, a.raw):
        archive_days(zone, Zone(spark, a.archive), Zone(spark, a.processed), now - dt.timedelta(a.retention_days),
                     open_zone(spark, a.ledger) if a.ledger else None)
        return
    archive_expired(spark, a.raw, a.archive, now, a.retention_days, read_processed(spark, a.processed),
                    strict=a.strict)


def _compact(spark, a):
    from tidewater.plans.maintenance import compact, read_raw_zone
    from tidewater.plans.zone_cycle import compact_days

    if zone := open_zone(spark, a.source):
        compact_days(zone)
        return
    compact(spark, read_raw_zone(spark, a.source), a.dest, ["ingest_date"], a.max_rows)


def _repair(spark, a):
    from tidewater.plans.maintenance import repair_replays
    from tidewater.plans.zone_cycle import drop_replays

    if zone := open_zone(spark, a.processed):
        drop_replays(zone)
        return
    repair_replays(spark, a.processed, a.dest)


def _create(spark, a):
    from tidewater.plans.zone_jobs import create_processed, create_quarantine, create_raw

    for path, create in ((a.raw, create_raw), (a.archive, create_raw), (a.processed, create_processed), (a.quarantine, create_quarantine)):
        if path:
            create(spark, path)


def _erase(spark, a):
    from tidewater.plans.zone_jobs import erase_people

    erase_people({path.rstrip("/").rsplit("/", 1)[-1]: Zone(spark, path) for path in a.zones}, spark.read.parquet(a.requests), a.log)


def _rebuild(spark, a):
    from tidewater.plans.zone_jobs import rebuild_days

    rebuild_days(Zone(spark, a.processed), [Zone(spark, path) for path in a.sources], dt.date.fromisoformat(a.first), dt.date.fromisoformat(a.last))


def _roll_back(spark, a):
    from tidewater.plans.zone_jobs import roll_back_runs

    roll_back_runs(Zone(spark, a.processed), [Zone(spark, path) for path in a.sources], a.first, a.last)


def _retry(spark, a):
    from tidewater.plans.zone_jobs import retry_quarantined

    retry_quarantined(Zone(spark, a.quarantine), Zone(spark, a.raw), a.field)


def _traffic(spark, a):
    from tidewater.streaming.jobs import read_rate
    from tidewater.streaming.traffic import publish_traffic

    writer = publish_traffic(read_rate(spark, a.ticks_per_second), a.checkpoint, servers=a.servers, path=a.topic_path, topic=a.topic)
    start_stream(writer.queryName("traffic"), spark).awaitTermination(a.seconds)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidewater", description=__doc__)
    jobs = p.add_subparsers(dest="job", required=True)

    s = jobs.add_parser("publish", help="publish person rows (Parquet folder) to the topic")
    s.add_argument("--feed", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--servers")
    s.add_argument("--topic", default="people-xml")
    s.add_argument("--topic-path", help="file-backed topic folder, when no Kafka servers are given")
    s.add_argument("--errors", help="zone for rows that XML can't carry; without it, one such row stops the job")
    s.set_defaults(run=_publish)

    s = jobs.add_parser("ingest", help="stream the topic into the RAW zone")
    s.add_argument("--raw", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--servers")
    s.add_argument("--topic", default="people-xml")
    s.add_argument("--topic-path")
    s.add_argument("--every", help="keep running and start a micro-batch this often, such as '1 minute'")
    s.add_argument("--max-messages", type=int, help="messages per micro-batch (Kafka)")
    s.add_argument("--starting-offsets", default="earliest",
                   help="earliest, latest or per-partition JSON (see topic_reports.starting_offsets_json); "
                        "used only when the checkpoint is new")
    s.add_argument("--name", default="ingest", help="what RAW calls this stream; a new checkpoint needs a new name (zones with versions)")
    s.add_argument("--commit-log", help="folder for the offsets that each micro-batch reached (zones with versions)")
    s.set_defaults(run=_ingest)

    s = jobs.add_parser("promote", help="load new RAW rows into the Processed zone")
    s.add_argument("--raw", required=True)
    s.add_argument("--processed", required=True)
    s.add_argument("--checkpoint", help="needed for folders without versions")
    s.add_argument("--strict", action="store_true")
    s.add_argument("--adopt-existing", action="store_true")
    s.set_defaults(run=_promote)

    s = jobs.add_parser("archive", help="move RAW days past retention to the archive")
    s.add_argument("--raw", required=True)
    s.add_argument("--archive", required=True)
    s.add_argument("--retention-days", type=int, default=30)
    s.add_argument("--now", help="YYYY-MM-DD, default today (UTC)")
    s.add_argument("--processed", required=True, help="the Processed zone, which must hold what expires")
    s.add_argument("--strict", action="store_true", help="the Processed zone is filled by promote --strict")
    s.add_argument("--ledger", help="zone of rows that promotion left out on purpose (zones with versions)")
    s.set_defaults(run=_archive)

    s = jobs.add_parser("compact", help="rewrite a RAW zone as few large files, at a new location unless it has versions")
    s.add_argument("--source", required=True)
    s.add_argument("--dest")
    s.add_argument("--max-rows", type=int, default=1_000_000)
    s.set_defaults(run=_compact)

    s = jobs.add_parser("repair", help="remove replayed copies from the Processed zone; into a new location unless it has versions")
    s.add_argument("--processed", required=True)
    s.add_argument("--dest")
    s.set_defaults(run=_repair)

    s = jobs.add_parser("create", help="new zones with a versioned folder list")
    for zone in ("raw", "archive", "processed", "quarantine"):
        s.add_argument(f"--{zone}")
    s.set_defaults(run=_create)

    s = jobs.add_parser("erase", help="delete all rows of people from zones and from storage")
    s.add_argument("--requests", required=True, help="Parquet folder with request_id, ID and requested_at")
    s.add_argument("--zones", required=True, nargs="+")
    s.add_argument("--log", required=True, help="folder for the rows removed per request and zone")
    s.set_defaults(run=_erase)

    for name, run, kind, text in (("rebuild", _rebuild, str, "replace processing dates, YYYY-MM-DD, by what RAW gives for them"),
                                  ("roll-back", _roll_back, int, "take promotion runs, by batch id, out again and load their rows anew")):
        s = jobs.add_parser(name, help=text)
        s.add_argument("--processed", required=True)
        s.add_argument("--sources", required=True, nargs="+", help="RAW and its archive")
        s.add_argument("--first", required=True, type=kind)
        s.add_argument("--last", required=True, type=kind)
        s.set_defaults(run=run)

    s = jobs.add_parser("retry", help="ingest quarantined messages again, with the document under another field")
    s.add_argument("--quarantine", required=True)
    s.add_argument("--raw", required=True)
    s.add_argument("--field", default="value")
    s.set_defaults(run=_retry)

    s = jobs.add_parser("traffic", help="publish generated messages")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--servers")
    s.add_argument("--topic", default="people-xml")
    s.add_argument("--topic-path")
    s.add_argument("--ticks-per-second", type=int, default=1)
    s.add_argument("--seconds", type=int, help="stop after this long")
    s.set_defaults(run=_traffic)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"tidewater-{args.job}")
    args.run(spark, args)
