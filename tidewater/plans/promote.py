"""Promotion: RAW zone -> Processed zone, loading only rows no earlier run loaded.

The Processed zone is Parquet partitioned by ``ProcessingDate`` (the UTC date of ``event_time``) with the
loading run in a ``batch_id`` column. A run appends the promotable RAW rows whose row id is not yet in the
zone. Because the check is against the zone itself, a replayed run writes only what is still missing and
never a second copy.

The streaming form reads RAW as a file stream, so each run sees only RAW files it has not seen; run it
with ``availableNow`` on a schedule (hourly) and the checkpoint records progress.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.validation import assert_schema
from tidewater.schemas import BAD_TYPE, PROCESSED_SCHEMA, PROMOTED_COLUMNS, RAW_SCHEMA, ROW_ID
from tidewater.session import run_dir
from tidewater.sources import fs

BATCH_BASE_FILE = "_batch_base"


def promotable_rows(raw: DataFrame, strict: bool = False) -> DataFrame:
    """RAW rows promotion loads: without error, or (unless ``strict``) with only a failed cast; with
    their ProcessingDate."""
    ok = F.col("_error").isNull()
    if not strict:
        ok = ok | (F.col("_error") == F.lit(BAD_TYPE))
    return raw.where(ok).withColumn("ProcessingDate", F.to_date("event_time"))


def not_yet_loaded(rows: DataFrame, processed: DataFrame | None) -> DataFrame:
    """Rows whose row id is nowhere in ``processed``, whatever their dates; NULLs in an id are equal. Only the id's columns
    of the Processed zone are read."""
    if processed is None:
        return rows
    seen = processed.select(*ROW_ID)
    return rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in ROW_ID], "left_anti")


def new_raw_rows(raw: DataFrame, processed: DataFrame | None, strict: bool = False) -> DataFrame:
    """The rows a promotion run loads, in Processed column order (without batch_id)."""
    return not_yet_loaded(promotable_rows(raw, strict), processed).select(*PROMOTED_COLUMNS)


def read_processed(spark: SparkSession, zone: str) -> DataFrame | None:
    """The Processed zone, or None before its first write."""
    if not fs.exists(spark, zone):
        return None
    return spark.read.schema(PROCESSED_SCHEMA).parquet(zone)


def next_batch(processed: DataFrame | None) -> int:
    """The batch id after the zone's largest."""
    top = None if processed is None else processed.agg(F.max("batch_id")).first()[0]
    return 0 if top is None else int(top) + 1


def append_batch(rows: DataFrame, zone: str, batch_id: int) -> None:
    """Append promoted rows to the zone as batch ``batch_id``."""
    out = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    assert_schema(out, PROCESSED_SCHEMA)
    out.write.mode("append").partitionBy("ProcessingDate").parquet(zone)


def promote_once(spark: SparkSession, raw: DataFrame, zone: str, batch_id: int, strict: bool = False) -> None:
    """One promotion run over a batch of RAW rows."""
    append_batch(new_raw_rows(raw, read_processed(spark, zone), strict), zone, batch_id)


def batch_base(spark: SparkSession, zone: str, checkpoint: str, adopt_existing: bool) -> int:
    """First batch id of a progress record. A new record over a zone that already holds rows is refused
    unless ``adopt_existing``; then its ids continue after the zone's largest batch_id."""
    marker = f"{checkpoint}/{BATCH_BASE_FILE}"
    known = fs.read_text(spark, marker)
    if known is not None:
        return int(known)
    processed = read_processed(spark, zone)
    base = 0
    if processed is not None:
        top = processed.agg(F.max("batch_id")).first()[0]
        if top is not None:
            if not adopt_existing:
                raise RuntimeError(f"refusing a new progress record over the non-empty zone {zone}")
            base = int(top) + 1
    fs.write_text(spark, marker, str(base))
    return base


def start_promotion(spark: SparkSession, raw_stream: DataFrame, zone: str, checkpoint: str,
                    strict: bool = False, adopt_existing: bool = False):
    """Stream RAW into the Processed zone, one batch id per micro-batch. Returns (writer, first batch id)."""
    assert_schema(raw_stream, RAW_SCHEMA)
    base = batch_base(spark, zone, checkpoint, adopt_existing)

    def run(batch: DataFrame, epoch: int) -> None:
        promote_once(spark, batch, zone, base + epoch, strict)

    return raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), base


def late_watermarks(raw: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per ingest_date: the watermark its daily run applies, the largest event_time of all earlier days
    minus ``lateness`` (NULL on the first day). One row per day, so the window runs on a tiny table."""
    per_day = raw.groupBy("ingest_date").agg(F.max("event_time").alias("_day_max"))
    earlier = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("ingest_date",
                          (F.max("_day_max").over(earlier) - F.expr(f"INTERVAL {lateness}")).alias("_watermark"))


def dedup_late_rows(raw: DataFrame, processed: DataFrame | None, lateness: str = "1 hour",
                    since: date | None = None) -> DataFrame:
    """New rows as daily runs with a lateness rule and redelivery de-duplication would load them; with ``since``, only
    those of later ingest days.

    Late: event_time at or before the run's watermark. Redeliveries: rows equal in (ID, record_pos,
    event_time), NULLs equal; the copy with the smallest (ingest_date, partition, offset) stays, and
    none stays when Processed already holds the triple. No row at or below the earliest watermark is loaded, so
    only Processed days from there on are compared.
    """
    marks = late_watermarks(raw, lateness)
    if since is not None:
        raw, marks = (df.where(F.col("ingest_date") > F.lit(since)) for df in (raw, marks))
    rows = new_raw_rows(raw, processed)
    on_time = (rows.join(F.broadcast(marks), "ingest_date")
               .where(F.col("_watermark").isNull() | (F.col("event_time") > F.col("_watermark")))
               .drop("_watermark"))
    triple = ["ID", "record_pos", "event_time"]
    first = Window.partitionBy(*triple).orderBy("ingest_date", "partition", "offset")
    kept = on_time.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    if processed is not None:
        lowest, unbounded = marks.agg(F.min("_watermark"), F.count_if(F.col("_watermark").isNull())).first()
        if lowest is not None and not unbounded:
            processed = processed.where((F.col("ProcessingDate") >= F.to_date(F.lit(lowest))) & (F.col("event_time") > F.lit(lowest)))
        seen = processed.select(*triple).distinct()
        kept = kept.join(seen, [kept[c].eqNullSafe(seen[c]) for c in triple], "left_anti")
    return kept.select(*PROMOTED_COLUMNS)


def promote_on_time(spark: SparkSession, raw: DataFrame, zone: str, lateness: str = "1 hour",
                    since: date | None = None) -> int:
    """Append the rows of :func:`dedup_late_rows` to the zone as one batch and return its id."""
    processed = read_processed(spark, zone)
    batch_id = next_batch(processed)
    append_batch(dedup_late_rows(raw, processed, lateness, since), zone, batch_id)
    return batch_id


def daily_runs(raw: DataFrame, processed: DataFrame | None, first_batch: int) -> DataFrame:
    """What successive daily runs load, in one pass: run D loads the new rows of ingest day D, tagged
    with ``run_date`` and its own batch id (days numbered in order from ``first_batch``)."""
    rows = new_raw_rows(raw, processed)
    days = raw.select("ingest_date").distinct()
    numbered = days.select("ingest_date", (F.lit(first_batch) - 1 + F.row_number().over(
        Window.orderBy("ingest_date"))).cast("long").alias("batch_id"))
    return rows.join(F.broadcast(numbered), "ingest_date").select(
        *PROMOTED_COLUMNS, F.col("ingest_date").alias("run_date"), "batch_id")


def promote_daily(spark: SparkSession, raw: DataFrame, zone: str, progress: str) -> int:
    """Promote the ingest days from the last one in the log ``progress`` on, oldest first; return the first batch id.

    The last logged day is read again, since it may have been filling still when it was promoted; the days before it had ended.
    New rows are found in one pass and kept in a run folder by day. Each day is then appended to the zone as a batch of its
    own and logged, so a run that stops goes on with the day it stopped at; rows of that day that are in the zone
    already are not loaded again."""
    done = last_run_date(spark, progress)
    if done is not None:
        raw = raw.where(F.col("ingest_date") >= F.lit(done))
    processed = read_processed(spark, zone)
    first_batch = next_batch(processed)
    found = f"{run_dir(spark, 'daily-runs')}/rows"
    new = daily_runs(raw, processed, first_batch)
    new.write.partitionBy("run_date").parquet(found)
    rows = spark.read.schema(new.schema).parquet(found)
    # One row for each day.
    for run in rows.groupBy("run_date", "batch_id").agg(F.count("*").alias("rows")).orderBy("run_date").collect():
        append_batch(rows.where(F.col("run_date") == F.lit(run["run_date"])).select(*PROMOTED_COLUMNS), zone, run["batch_id"])
        spark.createDataFrame([run], "run_date date, batch_id long, rows long").coalesce(1).write.mode("append").parquet(progress)
    return first_batch


def last_run_date(spark: SparkSession, progress: str) -> date | None:
    """The last day in the log of :func:`promote_daily`."""
    if not fs.exists(spark, progress):
        return None
    return spark.read.parquet(progress).agg(F.max("run_date")).first()[0]
