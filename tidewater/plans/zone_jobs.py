"""Jobs on zones with a versioned folder list (:mod:`tidewater.sources.zones`): ingest, promotion, erasure, rebuilding, recovery.

RAW is split by ``ingest_date`` and Processed by ``ProcessingDate``. A wider RAW schema is enough for new record fields: ingest fills
every column of RAW that isn't one of the fixed ones from the record element of that name, and promotion carries it on.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.functions.offsets import with_seen
from tidewater.plans.ingest import drop_message_copies, ingest_frame, parse_documents, quarantine_frame
from tidewater.plans.promote import not_yet_loaded, promotable_rows
from tidewater.schemas import MESSAGE_ID, NO_PAYLOAD, PROCESSED_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, ROW_ID
from tidewater.session import run_dir, setting
from tidewater.sources.topics import read_file_topic, with_event_time
from tidewater.sources.zones import Version, Zone, create_zone, folder_day
from tidewater.streaming.runner import run_available


#: Record elements fill the columns of exactly their name.
EXACT_NAMES = ("spark.sql.caseSensitive", "true")


def create_raw(spark: SparkSession, path: str) -> Zone:
    return create_zone(spark, path, RAW_SCHEMA, "ingest_date")


def create_processed(spark: SparkSession, path: str) -> Zone:
    return create_zone(spark, path, PROCESSED_SCHEMA, "ProcessingDate")


def extra_fields(version: Version) -> list[str]:
    """Record fields that a RAW or Processed zone has beyond the fixed columns."""
    return [c for c in version.schema.names if c not in PROCESSED_SCHEMA.names]


# --- Ingest and promotion -----------------------------------------------------------------------------

def ingest_to_zone(messages: DataFrame, raw: Zone, checkpoint: str, name: str = "ingest", drop_copies: bool = True,
                   commit_log: str | None = None) -> DataStreamWriter:
    """Stream topic messages into RAW under the layout that the zone has at each micro-batch. A micro-batch is one version of the zone, and one
    that is run again adds nothing. ``name`` belongs to the checkpoint: a new checkpoint needs a new one.

    With ``drop_copies``, a message that RAW has seen before doesn't come in again, however long ago that was and even if its rows
    were erased since. The offsets that each micro-batch reached go to the folder ``commit_log``."""
    def write(batch: DataFrame, number: int) -> None:
        version, new = raw.current(), batch
        if drop_copies:
            new = with_seen(batch.dropDuplicates(MESSAGE_ID), raw.seen(version)).where("seen is not true").drop("seen")
        with setting(batch.sparkSession, *EXACT_NAMES):
            raw.append(ingest_frame(new, fields=extra_fields(version)), name, number)
        if commit_log:
            log_offsets(batch, f"{commit_log}/{name}-{number:09d}", number << 20, name)

    return with_event_time(messages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def log_offsets(messages: DataFrame, path: str, first_id: int, query: str) -> None:
    """Write the offsets after the last of ``messages``, one row for each topic partition, as commits numbered from ``first_id``."""
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    number = F.row_number().over(Window.orderBy("topic", "partition")) - 1
    rows = ends.select((F.lit(first_id) + number).cast("long").alias("commit_id"), F.lit(query).alias("query_name"), "topic", "partition",
                       "next_offset", F.current_timestamp().alias("committed_at"))
    rows.coalesce(1).write.mode("overwrite").parquet(path)


def promote_zone(raw: Zone, processed: Zone, strict: bool = False) -> Version:
    """Load what came into RAW since the last promotion into Processed, as one batch and one version.

    Only folders with rows newer than the last promoted version are read. Rows whose id Processed holds are left out, so
    folders that another job has rewritten bring no second copies. Processed itself is only read if it has seen one of their messages."""
    source, target = raw.current(), processed.current()
    since = target.progress.get("promote", -1)
    if source.number <= since:
        return target
    new = [f for f, number in source.folders.items() if number > since]
    if fields := [source.schema[f] for f in extra_fields(source) if f not in target.schema.names]:
        processed.extend(fields)
    rows = with_seen(promotable_rows(raw.read(source, new), strict), processed.seen(target))
    met = rows.where("seen is not false")
    fresh = rows.where("seen is false")
    if not met.isEmpty():
        fresh = fresh.unionByName(not_yet_loaded(met, processed.read(target)))
    batch = next_batch(processed, target)
    return processed.append(fresh.withColumn("batch_id", F.lit(batch).cast("long")), "promote", source.number, batch_id=batch)


def next_batch(processed: Zone, version: Version) -> int:
    """The batch id after the last one; Processed is only searched for it before the first promotion."""
    last = version.progress.get("batch_id")
    if last is None:
        last = processed.read(version).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


# --- Erasure ------------------------------------------------------------------------------------------

def erase_people(zones: dict[str, Zone], requests: DataFrame, log: str) -> None:
    """Delete all rows of the people in ``requests`` (request_id, ID, requested_at) from ``zones`` and from storage.

    Only folders that hold a row to erase are written anew, without it; the others keep their files. Unknown people and repeated
    requests do no harm. Rows without an ID stay, and so do other people's rows of the same message.

    The table ``log`` gets one row per request and zone (by its name in ``zones``) with the rows removed; a person's rows count for the
    first request. It is written before the rows go, so a run that stops in between and is started again logs them twice."""
    spark, work = requests.sparkSession, run_dir(requests.sparkSession, "erase")
    named = requests.where("ID is not null").select("request_id", F.col("ID").cast("long").alias("ID"), "requested_at")
    people = named.groupBy("ID").agg(F.min_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    for name, zone in zones.items():
        version = zone.current()
        (zone.read(version, with_folder=True).join(people, "ID").groupBy("request_id", "folder").agg(F.count("*").alias("rows"))
         .write.parquet(f"{work}/{name}"))
        found = spark.read.parquet(f"{work}/{name}")
        removed = found.groupBy("request_id").agg(F.sum("rows").alias("rows"))
        (named.join(removed, "request_id", "left")
         .select("request_id", "ID", F.lit(name).alias("zone"), F.coalesce("rows", F.lit(0)).alias("rows"), F.current_timestamp().alias("erased_at"))
         .write.mode("append").parquet(log))
        # One row for each live folder at most.
        folders = [r.folder for r in found.select("folder").distinct().collect()]
        if folders:
            zone.replace_folders(folders, zone.read(version, folders).join(people, "ID", "left_anti"))
        zone.vacate()


# --- Rebuilding ---------------------------------------------------------------------------------------

def rebuild_days(processed: Zone, sources: list[Zone], first: dt.date, last: dt.date, strict: bool = False) -> Version:
    """Replace what Processed holds for the processing dates ``first`` to ``last`` by what promotion would load from ``sources`` (RAW and
    its archive) for them: each row id once. Readers see all old days or all new ones; other days keep their files.

    The rows form one batch. Later promotions find their ids and don't load them again. Files of the old days stay
    until :meth:`~tidewater.sources.zones.Zone.vacate`, for readers that are still at them."""
    version, wanted = processed.current(), F.col("ProcessingDate").between(F.lit(first), F.lit(last))
    rows = [promotable_rows(zone.read(), strict).where(wanted) for zone in sources]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).dropDuplicates(ROW_ID)
    old = [f for f in version.folders if first.isoformat() <= folder_day(f) <= last.isoformat()]
    batch = next_batch(processed, version)
    return processed.replace_folders(old, both.withColumn("batch_id", F.lit(batch).cast("long")), batch_id=batch)


def roll_back_runs(processed: Zone, sources: list[Zone], first: int, last: int) -> int | None:
    """Take the promotion runs with batch ids ``first`` to ``last`` out of Processed. Row ids that thereby lose all their rows are loaded again from
    ``sources`` (RAW and its archive), as one batch, whose id is returned; None if there were no rows of these runs.

    All happens in one step. Days without rows of these runs keep their files, and the zone's progress notes what was rolled back."""
    version, in_runs = processed.current(), F.col("batch_id").between(first, last)
    # One row for each live folder at most.
    old = [r.folder for r in processed.read(version, with_folder=True).where(in_runs).select("folder").distinct().collect()]
    if not old:
        return None
    removed = processed.read(version, old).where(in_runs).select(*ROW_ID).distinct()
    lost = not_yet_loaded(removed, processed.read(version).where(~in_runs)).select(*[F.col(c).alias(f"_{c}") for c in ROW_ID])
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [promotable_rows(zone.read()) for zone in sources])
    again = rows.join(lost, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW_ID], "left_semi")
    batch = next_batch(processed, version)
    kept = processed.read(version, old).where(~in_runs)
    processed.replace_folders(old, kept.unionByName(again.withColumn("batch_id", F.lit(batch).cast("long")), allowMissingColumns=True),
                              **{"batch_id": batch, f"rolled back {first} to {last}": batch})
    return batch


# --- Quarantine ---------------------------------------------------------------------------------------

def create_quarantine(spark: SparkSession, path: str) -> Zone:
    return create_zone(spark, path, QUARANTINE_SCHEMA, "message_date")


def quarantine_to_zone(messages: DataFrame, quarantine: Zone, checkpoint: str, name: str = "quarantine") -> DataStreamWriter:
    """Stream the messages that can't be fully ingested into ``quarantine``, with their text and the reason."""
    rows = quarantine_frame(parse_documents(drop_message_copies(with_event_time(messages)))).withColumn("message_date", F.to_date("timestamp"))
    return (rows.writeStream.foreachBatch(lambda batch, number: quarantine.append(batch, name, number) and None)
            .option("checkpointLocation", checkpoint))


def retry_quarantined(quarantine: Zone, raw: Zone, envelope: str = "value") -> DataFrame:
    """Ingest quarantined messages without a document once more, taking it from the envelope's field ``envelope``; return the rows that
    this adds to RAW. Their messages are marked as recovered. Those that fail again stay as they are.

    RAW is asked which messages it holds records of, so a run that stopped before the marking, or a second one, adds nothing."""
    version, before = quarantine.current(), raw.current()
    waiting = (F.col("_error") == NO_PAYLOAD) & F.col("recovered_at").isNull()
    messages = quarantine.read(version).where(waiting & F.col("payload").isNotNull()).dropDuplicates(MESSAGE_ID)
    rows = ingest_frame(messages.withColumn("value", F.encode("payload", "UTF-8")), fields=extra_fields(before), envelope=envelope)
    with setting(raw.spark, *EXACT_NAMES):
        added = raw.append(rows.where("record_pos is not null").join(_messages_with_records(raw, before), MESSAGE_ID, "left_anti"))

    in_raw = _messages_with_records(raw, added).withColumn("now", F.current_timestamp())
    found = quarantine.read(version, with_folder=True).where(waiting).join(in_raw, MESSAGE_ID, "left_semi")
    folders = [r.folder for r in found.select("folder").distinct().collect()]
    if folders:
        marked = quarantine.read(version, folders).join(in_raw, MESSAGE_ID, "left")
        quarantine.replace_folders(folders, marked.withColumn("recovered_at", F.when(waiting, F.col("now")).otherwise(F.col("recovered_at"))))
    return raw.read(added, added.added())


def _messages_with_records(raw: Zone, version: Version) -> DataFrame:
    return raw.read(version).where("record_pos is not null").select(*MESSAGE_ID).distinct()


def retry_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new RAW zone and a new quarantine, then recover what came under the envelope's other field name; return the
    rows that this adds."""
    base = run_dir(spark, "retry")
    raw, quarantine = create_raw(spark, f"{base}/raw"), create_quarantine(spark, f"{base}/quarantine")
    run_available(ingest_to_zone(read_file_topic(spark, data_dir), raw, f"{base}/_checkpoints/ingest"), "ingest", spark)
    run_available(quarantine_to_zone(read_file_topic(spark, data_dir), quarantine, f"{base}/_checkpoints/quarantine"), "quarantine", spark)
    return retry_quarantined(quarantine, raw)
