"""The scheduled upkeep of zones with a versioned folder list: a ledger of what promotion left out, archiving, compaction, and the whole cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.offsets import with_seen
from tidewater.plans.ingest import ingest_frame
from tidewater.plans.promote import late_watermarks, not_yet_loaded, promotable_rows
from tidewater.plans.topic_reports import INGEST_QUERY, resume_points
from tidewater.plans.zone_jobs import EXACT_NAMES, extra_fields, log_offsets, next_batch, promote_zone
from tidewater.schemas import BAD_TYPE, MESSAGE_ID, RAW_SCHEMA, ROW_ID
from tidewater.session import run_dir, setting
from tidewater.sources.zones import Version, Zone, create_zone, folder_day

LEDGER_SCHEMA = T.StructType([*(RAW_SCHEMA[c] for c in [*ROW_ID, "ingest_date", "event_time"]), T.StructField("outcome", T.StringType())])


# --- What became of every row -------------------------------------------------------------------------

def with_outcomes(raw: DataFrame, processed: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Each row id of ``raw`` once, with the ``outcome`` of promoting it on time, the first that applies: ``error`` (not promotable), ``loaded``
    (in ``processed``), ``late`` (at or before its day's watermark), ``repeated`` (a copy of its ID, record position and event time is loaded or
    comes first), else ``promoted``.

    Both steps are written to a run folder: only the rows that the first leaves open go through the second, and reading the result repeats neither."""
    spark, path = raw.sparkSession, run_dir(raw.sparkSession, "outcomes")
    outcomes_by_row_id(raw, processed, lateness).write.parquet(f"{path}/by_row_id")
    rows = spark.read.parquet(f"{path}/by_row_id")
    outcomes_by_copy(rows.where("outcome is null"), processed).write.parquet(f"{path}/by_copy")
    return rows.where("outcome is not null").unionByName(spark.read.parquet(f"{path}/by_copy"))


def outcomes_by_row_id(raw: DataFrame, processed: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Each row id of ``raw`` once, with the outcome ``error``, ``loaded`` or ``late``, or null if it is still open."""
    rows = raw.select(*ROW_ID, F.struct(*[c for c in raw.columns if c not in ROW_ID]).alias("_row"))
    loaded = processed.select(*ROW_ID, F.lit(True).alias("_loaded"))
    # One grouping removes the copies and finds the loaded rows, so the rows are shuffled once. It takes nulls as equal.
    found = (rows.unionByName(loaded, allowMissingColumns=True).groupBy(*ROW_ID)
             .agg(F.first("_row", ignorenulls=True).alias("_row"), F.bool_or("_loaded").alias("_loaded")).where("_row is not null"))
    # One row for each ingest day.
    rows = found.select(*ROW_ID, "_row.*", "_loaded").join(F.broadcast(late_watermarks(raw, lateness)), "ingest_date")
    outcome = (F.when(F.col("_error").isNotNull() & (F.col("_error") != BAD_TYPE), "error").when(F.col("_loaded"), "loaded")
               .when(F.col("event_time") <= F.col("_watermark"), "late"))
    return rows.select(*raw.columns, outcome.alias("outcome"))


def outcomes_by_copy(rows: DataFrame, processed: DataFrame) -> DataFrame:
    """``rows`` with the outcome ``promoted`` for the first of those equal in ID, record position and event time if ``processed`` has none, else
    ``repeated``."""
    triple = ["ID", "record_pos", "event_time"]
    held = processed.select(*triple).distinct().withColumn("_held", F.lit(True))
    # What Processed holds comes first.
    order = [F.col("_held").desc_nulls_last(), "ingest_date", "partition", "offset", "topic"]
    first = F.row_number().over(Window.partitionBy(*triple).orderBy(*order)) == 1
    both = rows.unionByName(held, allowMissingColumns=True).withColumn("outcome", F.when(first, "promoted").otherwise("repeated"))
    return both.where("_held is null").select(*rows.columns)


def create_ledger(spark, path: str) -> Zone:
    return create_zone(spark, path, LEDGER_SCHEMA, "ingest_date")


def promote_with_ledger(raw: Zone, processed: Zone, ledger: Zone, lateness: str = "1 hour") -> None:
    """Load what :func:`with_outcomes` promotes into Processed, and bring ``ledger`` up to date: one row for each row id of RAW. Days whose outcomes
    are the same as before keep their files. Processed is loaded first, so a run that stops before the ledger is written is made good by
    the next one, which finds those rows loaded."""
    source, target = raw.current(), processed.current()
    rows = with_outcomes(raw.read(source), processed.read(target), lateness)
    batch = next_batch(processed, target)
    promoted = promotable_rows(rows.where("outcome = 'promoted'")).withColumn("batch_id", F.lit(batch).cast("long"))
    processed.append(promoted, "ledger", source.number, batch_id=batch)

    version, now, day = ledger.current(), rows.select(*LEDGER_SCHEMA.names), F.col("ingest_date").cast("string")
    # One row for each ingest day.
    found, known = {r.day for r in now.select(day.alias("day")).distinct().collect()}, {folder_day(f) for f in version.folders}
    days = found ^ known
    if both := found & known:
        before = ledger.read(version).select(*LEDGER_SCHEMA.names)
        counted = now.withColumn("times", F.lit(1)).unionByName(before.withColumn("times", F.lit(-1))).where(day.isin(*both))
        changed = counted.groupBy(*LEDGER_SCHEMA.names).agg(F.sum("times").alias("times")).where("times != 0")
        days |= {r.day for r in changed.select(day.alias("day")).distinct().collect()}
    if days:
        ledger.replace_folders([f for f in version.folders if folder_day(f) in days], now.where(day.isin(*days)))


# --- Archiving and compaction -------------------------------------------------------------------------

def archive_days(raw: Zone, archive: Zone, processed: Zone, before: dt.date, ledger: Zone | None = None) -> list[str]:
    """Move the ingest days before ``before`` from RAW to ``archive`` and free their storage; return the folders moved.

    Refused while any of their rows waits for promotion: each promotable one must be in Processed, or in ``ledger`` as late or
    repeated. The archive notes which folders it has, so a run that stopped halfway goes on without second copies."""
    version = raw.current()
    old = [f for f in version.folders if folder_day(f) < before.isoformat()]
    if not old:
        return []
    waiting = not_yet_loaded(promotable_rows(raw.read(version, old)), processed.read())
    if ledger is not None:
        waiting = not_yet_loaded(waiting, ledger.read().where("outcome in ('late', 'repeated')"))
    if row := waiting.select("ingest_date").first():
        raise RuntimeError(f"rows of {row[0]} wait for promotion; cannot archive days before {before}")
    known = archive.current().progress
    new = [f for f in old if f"archived {f}" not in known]
    if fields := [version.schema[f] for f in extra_fields(version)]:
        archive.extend(fields)
    if new:
        archive.append(raw.read(version, new), **{f"archived {f}": version.number for f in new})
    raw.replace_folders(old, raw.read(version, []))
    raw.vacate()
    return old


def compact_days(zone: Zone, folders: int = 2) -> Version:
    """Write each day that lies in ``folders`` or more folders anew as one, and merge what the zone remembers of seen messages. Other days
    keep their files; the old ones stay until :meth:`~tidewater.sources.zones.Zone.vacate`."""
    version, days = zone.current(), {}
    for f in version.folders:
        days.setdefault(folder_day(f), []).append(f)
    old = [f for found in days.values() if len(found) >= folders for f in found]
    if old:
        zone.replace_folders(old, zone.read(version, old))
    zone.merge_seen()
    return zone.current()


def drop_replays(processed: Zone) -> Version:
    """Remove the second copies that replayed promotion runs left: of each row id (nulls equal), only the rows of its first batch stay. Only days
    that hold such copies are written anew."""
    version = processed.current()
    rows = processed.read(version, with_folder=True).select(*ROW_ID, "batch_id", "folder")
    first = F.min("batch_id").over(Window.partitionBy(*ROW_ID))
    surplus = rows.withColumn("first", first).where("batch_id > first").select(*[F.col(c).alias(f"_{c}") for c in [*ROW_ID, "batch_id"]], "folder")
    # One row for each live folder at most.
    old = [r.folder for r in surplus.select("folder").distinct().collect()]
    if not old:
        return version
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*ROW_ID, "batch_id"]]
    return processed.replace_folders(old, processed.read(version, old).join(surplus.drop("folder").distinct(), same, "left_anti"))


# --- The cycle ----------------------------------------------------------------------------------------

def run_cycle(messages: DataFrame, commits: DataFrame, commit_log: str, raw: Zone, processed: Zone, archive: Zone, today: dt.date,
              retention_days: int = 30) -> None:
    """One scheduled cycle: ingest the messages from where ``commits`` left each partition, promote, and archive expired days.

    Messages that RAW has seen are left out, so it doesn't matter where a cycle stopped before; a stage that fails ends the cycle
    with its error. The offsets reached are appended to ``commit_log``, in the form of ``commits``."""
    version = raw.current()
    points = resume_points(messages.select(*MESSAGE_ID), commits).select("topic", "partition", "resume_at")
    # One row for each topic partition.
    pending = messages.join(F.broadcast(points), ["topic", "partition"]).where("offset >= resume_at").drop("resume_at")
    new = with_seen(pending.dropDuplicates(MESSAGE_ID), raw.seen(version)).where("seen is not true").drop("seen")
    with setting(raw.spark, *EXACT_NAMES):
        rows = ingest_frame(new, F.lit(today), fields=extra_fields(version))
        if not pending.isEmpty():
            raw.append(rows)
            first = (commits.agg(F.max("commit_id")).first()[0] or 0) + 1
            log_offsets(pending, f"{commit_log}/{version.number:09d}", first, INGEST_QUERY)
    promote_zone(raw, processed)
    archive_days(raw, archive, processed, today - dt.timedelta(retention_days))
