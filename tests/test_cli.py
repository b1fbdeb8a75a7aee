"""The command line runs the scheduled jobs end to end on folders."""

from __future__ import annotations

import os

from tidewater.cli import main
from tidewater.schemas import PROCESSED_SCHEMA
from tidewater.sources.zones import open_zone


def test_publish_ingest_promote_from_the_command_line(spark, odd_dir, tmp_path):
    feed = tmp_path / "feed"
    spark.read.parquet(os.path.join(odd_dir, "person_feed.parquet")).write.parquet(str(feed))
    topic, raw, processed = str(tmp_path / "topic"), str(tmp_path / "raw"), str(tmp_path / "processed")
    main(["publish", "--feed", str(feed), "--topic-path", topic, "--checkpoint", str(tmp_path / "ck-pub")])
    main(["ingest", "--topic-path", topic, "--raw", raw, "--checkpoint", str(tmp_path / "ck-ing")])
    main(["promote", "--raw", raw, "--processed", processed, "--checkpoint", str(tmp_path / "ck-pro")])
    n = spark.read.parquet(str(feed)).count()
    assert spark.read.schema(PROCESSED_SCHEMA).parquet(processed).count() == n
    # Scheduled again with nothing new: no job adds rows.
    main(["ingest", "--topic-path", topic, "--raw", raw, "--checkpoint", str(tmp_path / "ck-ing")])
    main(["promote", "--raw", raw, "--processed", processed, "--checkpoint", str(tmp_path / "ck-pro")])
    assert spark.read.schema(PROCESSED_SCHEMA).parquet(processed).count() == n
    main(["repair", "--processed", processed, "--dest", f"{processed}-repaired"])
    assert spark.read.schema(PROCESSED_SCHEMA).parquet(processed).count() == n


def test_zones_with_versions_from_the_command_line(spark, odd_dir, tmp_path):
    zone = {name: str(tmp_path / name) for name in ("raw", "archive", "processed", "quarantine", "log", "topic", "requests")}
    feed = spark.read.parquet(os.path.join(odd_dir, "person_feed.parquet"))
    feed.write.parquet(str(tmp_path / "feed"))
    person = feed.where("ID is not null").first().ID
    spark.createDataFrame([(1, person)], "request_id long, ID long").selectExpr("*", "now() as requested_at").write.parquet(zone["requests"])
    both = ["--sources", zone["raw"], zone["archive"]]
    main(["create", *(x for name in ("raw", "archive", "processed", "quarantine") for x in (f"--{name}", zone[name]))])
    main(["publish", "--feed", str(tmp_path / "feed"), "--topic-path", zone["topic"], "--checkpoint", str(tmp_path / "ck-pub"), "--errors", str(tmp_path / "errors")])
    for _ in range(2):
        main(["ingest", "--topic-path", zone["topic"], "--raw", zone["raw"], "--checkpoint", str(tmp_path / "ck-ing"), "--commit-log", str(tmp_path / "commits")])
        main(["promote", "--raw", zone["raw"], "--processed", zone["processed"]])
    assert open_zone(spark, zone["processed"]).read().count() == feed.count()
    main(["erase", "--requests", zone["requests"], "--zones", zone["raw"], zone["processed"], "--log", zone["log"]])
    main(["rebuild", "--processed", zone["processed"], *both, "--first", "2026-04-20", "--last", "2026-05-10"])
    main(["roll-back", "--processed", zone["processed"], *both, "--first", "0", "--last", "5"])
    main(["repair", "--processed", zone["processed"]])
    main(["compact", "--source", zone["raw"]])
    main(["retry", "--quarantine", zone["quarantine"], "--raw", zone["raw"]])
    main(["archive", "--raw", zone["raw"], "--archive", zone["archive"], "--processed", zone["processed"], "--now", "2100-01-01"])
    left = feed.where(f"ID is null or ID != {person}").count()
    assert [open_zone(spark, zone[z]).read().count() for z in ("raw", "archive", "processed")] == [0, left, left]
    assert spark.read.parquet(str(tmp_path / "commits" / "*")).count() > 0
