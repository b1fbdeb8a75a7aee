"""Reports over the RAW and Processed zones: daily health, field profiles, people and their history.

A row id is (topic, partition, offset, record_pos). Zone rows equal in it are copies of one record, so
reports that count records collapse them first: in RAW copies are exact and a hash ``distinct`` of the
needed columns does it; in Processed the row of the earliest batch (the first load) is kept.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import previous_value, time_block
from tidewater.schemas import BAD_TYPE, ROW_ID
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

UNICODE_BLANK = r"(?U)^\s*$"
PADDED = r"^[ \t\n\r]|[ \t\n\r]$"
HISTORY_ORDER = ["event_time", "ingest_date", "partition", "offset", "record_pos"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_records")


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_records")


def first_load(processed: DataFrame, columns: list[str]) -> DataFrame:
    """One Processed row per row id: the one of the earliest batch_id (its first load). Rows of one
    batch with one row id are copies; a later batch may hold a replayed copy."""
    rest = [c for c in columns if c not in ROW_ID]
    once = processed.groupBy(*ROW_ID).agg(F.min_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return once.select(*ROW_ID, "_r.*")


def promotable(error: str = "_error") -> Column:
    """Rows that promotion loads: no error, or only a failed cast."""
    return F.col(error).isNull() | (F.col(error) == F.lit(BAD_TYPE))


def raw_zone_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RAW ingest day: rows, error rows, message-level errors, late rows and event-time range."""
    r = _raw(spark, data_dir)
    day_start = F.to_timestamp(F.col("ingest_date"))
    return r.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_error").isNotNull()).alias("error_rows"),
        F.count_if(F.col("_error").isNotNull() & (F.col("_error") != F.lit(BAD_TYPE))).alias("message_errors"),
        F.count_if(F.col("event_time") < day_start - F.expr("INTERVAL 1 HOUR")).alias("late_rows"),
        F.min("event_time").alias("min_event"),
        F.max("event_time").alias("max_event"),
    )


def null_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record field: rows, NULLs, blank and padded strings and the longest value, in one scan."""
    r = _raw(spark, data_dir)
    fields = [("ID", F.col("ID"), False), ("Name", F.col("Name"), True), ("Age", F.col("Age"), False),
              ("City", F.col("City"), True), ("State", F.col("State"), True),
              ("Details.Address.City", F.col("Details.Address.City"), True),
              ("Details.Address.State", F.col("Details.Address.State"), True)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (_, c, is_text) in enumerate(fields):
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if is_text:
            aggs += [F.count_if(c.rlike(UNICODE_BLANK)).alias(f"b{i}"),
                     F.count_if(c.rlike(PADDED)).alias(f"p{i}"),
                     F.max(F.char_length(c)).alias(f"m{i}")]
    one = r.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("field"), F.col("rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
                     (F.col(f"b{i}") if t else F.lit(0).cast("long")).alias("blanks"),
                     (F.col(f"p{i}") if t else F.lit(0).cast("long")).alias("padded"),
                     (F.col(f"m{i}") if t else F.lit(None)).cast("int").alias("max_chars"))
            for i, (name, _, t) in enumerate(fields)]
    return one.select(F.inline(F.array(*rows)))


def first_seen_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person in RAW: first and last seen, first UTC day, records and distinct days."""
    r = (_raw(spark, data_dir).where(F.col("ID").isNotNull() & promotable())
         .select("ID", "event_time", *ROW_ID).distinct())
    return r.groupBy("ID").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.to_date(F.min("event_time")).alias("first_day"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.to_date("event_time")).alias("days"),
    )


def top_people_by_records(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` people with most RAW records (ties by ID) and their share of all counted records."""
    r = _raw(spark, data_dir).where(F.col("ID").isNotNull()).select("ID", *ROW_ID).distinct()
    total = r.agg(F.count(F.lit(1))).scalar()
    counts = r.groupBy("ID").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("ID").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ID", "records",
                      (F.col("records") / total).alias("share"))


def daily_arrivals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct people and bad rows per processing date and State, replayed copies once."""
    p = first_load(_processed(spark, data_dir), ["ProcessingDate", "State", "ID", "_error"])
    return p.groupBy("ProcessingDate", "State").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("ID").alias("people"),
        F.count_if(F.col("_error") == F.lit(BAD_TYPE)).alias("bad_rows"),
    )


def top_cities_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Within each State, the ``k`` cities with most distinct people (ties by City)."""
    p = _processed(spark, data_dir).where(
        F.col("ID").isNotNull() & F.col("City").isNotNull() & F.col("State").isNotNull())
    people = p.groupBy("State", "City").agg(F.count_distinct("ID").alias("people"))
    w = Window.partitionBy("State").orderBy(F.col("people").desc(), F.col("City").asc())
    ranked = people.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("State", "rank", "City", "people")


def approx_distinct_people_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct people per processing date from a HyperLogLog++ sketch (relative error ``rsd``), with
    the exact row count."""
    p = _processed(spark, data_dir)
    return p.groupBy("ProcessingDate").agg(
        F.approx_count_distinct("ID", rsd).cast("double").alias("people_estimate"),
        F.count(F.lit(1)).alias("rows"))


def approx_age_quantiles_by_state(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Age quartiles per State from a quantile sketch with rank error about 1/``accuracy``."""
    p = first_load(_processed(spark, data_dir).where(F.col("State").isNotNull() & F.col("Age").isNotNull()),
                   ["State", "Age"])
    q = p.groupBy("State").agg(F.count(F.lit(1)).alias("rows"),
                               F.percentile_approx("Age", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("State", "rows", *[F.col("_q")[i].cast("int").alias(n)
                                       for i, n in enumerate(["p25", "p50", "p75"])])


def _current_rows(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("ID").isNotNull() & F.col("_error").isNull())


def latest_per_person(rows: DataFrame, with_records: bool = True) -> DataFrame:
    """Each ID's latest row by event_time, ties by larger ingest_date, partition, offset, record_pos.
    ``max_by`` is a partial aggregate, so a hot ID is combined map-side instead of sorted in one task."""
    order = F.struct(*[F.col(c) for c in HISTORY_ORDER])
    state = F.struct("Name", "Age", "City", "State", "event_time")
    aggs = [F.max_by(state, order).alias("s")]
    if with_records:
        aggs.append(F.count_distinct(*ROW_ID).alias("records"))
    out = rows.groupBy("ID").agg(*aggs)
    return out.select("ID", "s.*", *(["records"] if with_records else []))


def latest_person_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's most recent Processed record and how many records they have."""
    return latest_per_person(_current_rows(_processed(spark, data_dir)))


def person_state_as_of(spark: SparkSession, data_dir: str,
                       as_of: datetime = datetime(2026, 3, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Every person's record as it stood at ``as_of``."""
    rows = _current_rows(_processed(spark, data_dir)).where(F.col("event_time") <= F.lit(as_of))
    return latest_per_person(rows, with_records=False)


def person_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a person's (City, State) differs from their previous Processed record."""
    history = first_load(_current_rows(_processed(spark, data_dir)), ["ID", "City", "State", *HISTORY_ORDER])
    # The block scan reads its input twice (rows and per-block summary): the de-duplicated history is
    # written once to the run folder and both read it, which also cuts the lineage.
    path = f"{run_dir(spark, 'address-history')}/rows"
    history.write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct("City", "State")
    prev = previous_value(rows, ["ID"], HISTORY_ORDER, place, time_block(F.col("event_time"), 86400), "prev")
    changed = prev.where(F.col("prev_exists") & ~F.col("prev").eqNullSafe(place))
    return changed.select("ID", "topic", "partition", "offset", "record_pos", "event_time",
                          F.col("prev.City").alias("old_city"), F.col("prev.State").alias("old_state"),
                          F.col("City").alias("new_city"), F.col("State").alias("new_state"))


VERSION_FIELDS = ["Name", "Age", "City", "State"]


def person_versions(processed: DataFrame) -> DataFrame:
    """Every version of each person's record with the time span ``valid_from`` (included) to ``valid_to`` (excluded, NULL
    while it holds). Of rows with one event_time the last counts; equal neighbours are one version.

    Rows are compared with their neighbours in blocks of a day, so a person with very many rows is spread over tasks."""
    spark, folder = processed.sparkSession, run_dir(processed.sparkSession, "person-versions")
    order = F.struct(*HISTORY_ORDER[1:], "topic", "batch_id")
    (_current_rows(processed).groupBy("ID", "event_time").agg(F.max_by(F.struct(*VERSION_FIELDS), order).alias("state"))
     .write.parquet(f"{folder}/states"))
    before = previous_value(spark.read.parquet(f"{folder}/states"), ["ID"], ["event_time"], F.col("state"),
                            time_block(F.col("event_time"), 86400), "before")
    (before.where(~F.col("before_exists") | ~F.col("before").eqNullSafe(F.col("state")))
     .select("ID", "state", "event_time", (-F.unix_micros("event_time")).alias("back")).write.parquet(f"{folder}/versions"))
    # Seen backwards in time, a version's successor is the one before it.
    after = previous_value(spark.read.parquet(f"{folder}/versions"), ["ID"], ["back"], F.col("event_time"),
                           F.floor(F.col("back") / F.lit(86_400_000_000)), "valid_to")
    return after.select("ID", "state.*", F.col("event_time").alias("valid_from"), "valid_to")


def extend_history(history: DataFrame, processed: DataFrame, promoted: DataFrame) -> DataFrame:
    """The history table after ``promoted`` rows were added to ``processed``: people among them get their versions anew, because
    a late record can split a past version; all others keep theirs."""
    people = promoted.where("ID is not null").select("ID").distinct()
    return (history.join(people, "ID", "left_anti")
            .unionByName(person_versions(processed.join(people, "ID", "left_semi"))))


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table of all people in Processed and return it."""
    path = f"{run_dir(spark, 'person-history')}/people"
    person_versions(_processed(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def promotion_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per processing date, the hours from a record's event time to the end of the run that first loaded it: mean, 95th
    percentile and maximum, with the number of records and of those whose load was never logged.

    The percentile is exact. Counts per minute of latency tell which minute holds it, and only that minute's records are
    ordered."""
    loads = (read_table(spark, data_dir, "promotion_loads").groupBy("batch_id", "topic", "partition")
             .agg(F.min("loaded_at").alias("loaded_at")))
    first = first_load(_processed(spark, data_dir), [*ROW_ID, "ProcessingDate", "event_time", "batch_id"])
    latency = F.unix_micros("loaded_at") - F.unix_micros("event_time")
    path = f"{run_dir(spark, 'promotion-latency')}/latencies"
    (first.join(loads, ["batch_id", "topic", "partition"], "left").groupBy("ProcessingDate", latency.alias("latency"))
     .agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    counts = spark.read.parquet(path).withColumn("minute", F.floor(F.col("latency") / F.lit(60_000_000)))
    hours = lambda micros: micros / F.lit(3.6e9)
    totals = counts.groupBy("ProcessingDate").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(F.col("latency").isNull(), F.col("n"))), F.lit(0)).alias("unlogged"),
        F.sum(F.col("latency").cast("double") * F.col("n")).alias("sum"), F.max("latency").alias("max"))
    known = counts.where("latency is not null")
    by_day, so_far = Window.partitionBy("ProcessingDate"), [Window.unboundedPreceding, Window.currentRow]
    minutes = (known.groupBy("ProcessingDate", "minute").agg(F.sum("n").alias("n"))
               .withColumn("upto", F.sum("n").over(by_day.orderBy("minute").rowsBetween(*so_far)))
               .withColumn("rank", F.ceil(F.sum("n").over(by_day) * 95 / 100))
               .where("upto >= rank and upto - n < rank")
               .select(F.col("ProcessingDate").alias("day"), F.col("minute").alias("in_minute"),
                       (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")))
    p95 = (known.join(minutes, F.expr("ProcessingDate <=> day and minute = in_minute"))
           .withColumn("upto", F.sum("n").over(by_day.orderBy("latency").rowsBetween(*so_far)))
           .where("upto >= rank").groupBy("day").agg(F.min("latency").alias("p95")))
    joined = totals.join(p95, F.expr("ProcessingDate <=> day"), "left")
    return joined.select("ProcessingDate", "records", "unlogged",
                         hours(F.col("sum") / F.nullif(F.col("records") - F.col("unlogged"), F.lit(0))).alias("avg_hours"),
                         hours(F.col("p95")).alias("p95_hours"), hours(F.col("max")).alias("max_hours"))


def processed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids stored more than once in Processed, with the promotion runs that wrote them."""
    p = _processed(spark, data_dir)
    g = p.groupBy(*ROW_ID).agg(F.count(F.lit(1)).cast("int").alias("copies"),
                               F.array_sort(F.collect_set("batch_id")).alias("batch_ids"))
    return g.where(F.col("copies") > 1)


def reconcile_raw_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RAW ingest day: promotable row ids, how many reached Processed, how many are missing, and how
    many extra copies other runs wrote."""
    r = _raw(spark, data_dir)
    raw_rows = r.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    ids = r.where(promotable()).select("ingest_date", *ROW_ID).distinct()
    runs = _processed(spark, data_dir).groupBy(*ROW_ID).agg(F.count_distinct("batch_id").alias("_runs"))
    cond = [ids[c].eqNullSafe(runs[c]) for c in ROW_ID]
    joined = ids.join(runs, cond, "left").select("ingest_date", "_runs")
    per_day = joined.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("promotable_ids"),
        F.count("_runs").alias("loaded_ids"),
        F.coalesce(F.sum(F.col("_runs") - 1), F.lit(0)).cast("long").alias("extra"))
    out = raw_rows.join(per_day, "ingest_date", "left").fillna(0, ["promotable_ids", "loaded_ids", "extra"])
    return out.select("ingest_date", "raw_rows", "promotable_ids", "loaded_ids",
                      (F.col("promotable_ids") - F.col("loaded_ids")).alias("missing"), "extra")


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what each report returns.

_ROW_ID_SQL = 'topic, "partition", "offset", record_pos'

RAW_ZONE_PARTITION_STATS_SQL = """
SELECT ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE _error IS NOT NULL) AS error_rows,
       count(*) FILTER (WHERE _error IS NOT NULL AND _error <> 'bad_type') AS message_errors,
       count(*) FILTER (WHERE event_time < CAST(ingest_date AS TIMESTAMPTZ) - INTERVAL 1 HOUR) AS late_rows,
       min(event_time) AS min_event, max(event_time) AS max_event
FROM raw_records GROUP BY ingest_date
"""

FIRST_SEEN_PEOPLE_SQL = f"""
WITH r AS (SELECT DISTINCT ON ({_ROW_ID_SQL}) * FROM raw_records
           WHERE ID IS NOT NULL AND (_error IS NULL OR _error = 'bad_type'))
SELECT ID, min(event_time) AS first_seen, max(event_time) AS last_seen,
       CAST(min(event_time) AS DATE) AS first_day, count(*) AS records,
       count(DISTINCT CAST(event_time AS DATE)) AS days
FROM r GROUP BY ID
"""

TOP_PEOPLE_BY_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON ({_ROW_ID_SQL}) * FROM raw_records WHERE ID IS NOT NULL),
c AS (SELECT ID, count(*) AS records FROM r GROUP BY ID),
k AS (SELECT *, row_number() OVER (ORDER BY records DESC, ID ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, ID, records, records / (SELECT count(*) FROM r) AS share
FROM k WHERE rank <= 20
"""

DAILY_ARRIVALS_BY_STATE_SQL = f"""
WITH p AS (SELECT DISTINCT ON ({_ROW_ID_SQL}) * FROM processed_records ORDER BY {_ROW_ID_SQL}, batch_id)
SELECT ProcessingDate, State, count(*) AS records, count(DISTINCT ID) AS people,
       count(*) FILTER (WHERE _error = 'bad_type') AS bad_rows
FROM p GROUP BY ProcessingDate, State
"""

TOP_CITIES_PER_STATE_SQL = """
WITH c AS (SELECT State, City, count(DISTINCT ID) AS people FROM processed_records
           WHERE ID IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL GROUP BY State, City),
k AS (SELECT *, row_number() OVER (PARTITION BY State ORDER BY people DESC, City ASC) AS rank FROM c)
SELECT State, CAST(rank AS INTEGER) AS rank, City, people FROM k WHERE rank <= 3
"""

_LATEST_SQL = """
SELECT ID, arg_max((Name, Age, City, State, event_time),
                   (event_time, ingest_date, "partition", "offset", record_pos)) AS s
       {extra}
FROM processed_records WHERE ID IS NOT NULL AND _error IS NULL {where} GROUP BY ID
"""

LATEST_PERSON_STATE_SQL = f"""
WITH l AS ({_LATEST_SQL.format(extra=f', count(DISTINCT ({_ROW_ID_SQL})) AS records', where='')})
SELECT ID, s[1] AS Name, s[2] AS Age, s[3] AS City, s[4] AS State, s[5] AS event_time, records FROM l
"""

PERSON_STATE_AS_OF_SQL = f"""
WITH l AS ({_LATEST_SQL.format(extra='', where="AND event_time <= TIMESTAMPTZ '2026-03-15 00:00:00+00'")})
SELECT ID, s[1] AS Name, s[2] AS Age, s[3] AS City, s[4] AS State, s[5] AS event_time FROM l
"""

PERSON_ADDRESS_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT ON ({_ROW_ID_SQL}) * FROM processed_records WHERE ID IS NOT NULL AND _error IS NULL
           ORDER BY {_ROW_ID_SQL}, batch_id),
w AS (SELECT *, lag(City) OVER o AS old_city, lag(State) OVER o AS old_state,
             row_number() OVER o AS n
      FROM p WINDOW o AS (PARTITION BY ID ORDER BY event_time, ingest_date, "partition", "offset", record_pos))
SELECT ID, topic, "partition", "offset", record_pos, event_time, old_city, old_state,
       City AS new_city, State AS new_state
FROM w WHERE n > 1 AND (old_city IS DISTINCT FROM City OR old_state IS DISTINCT FROM State)
"""

PROCESSED_DUPLICATE_REPORT_SQL = f"""
SELECT {_ROW_ID_SQL}, CAST(count(*) AS INTEGER) AS copies, list_sort(list(DISTINCT batch_id)) AS batch_ids
FROM processed_records GROUP BY ALL HAVING count(*) > 1
"""

RECONCILE_RAW_PROCESSED_SQL = f"""
WITH ids AS (SELECT DISTINCT ingest_date, {_ROW_ID_SQL} FROM raw_records
             WHERE _error IS NULL OR _error = 'bad_type'),
runs AS (SELECT {_ROW_ID_SQL}, count(DISTINCT batch_id) AS n FROM processed_records GROUP BY ALL),
j AS (SELECT ids.ingest_date, runs.n FROM ids LEFT JOIN runs
      ON ids.topic IS NOT DISTINCT FROM runs.topic AND ids."partition" IS NOT DISTINCT FROM runs."partition"
     AND ids."offset" IS NOT DISTINCT FROM runs."offset" AND ids.record_pos IS NOT DISTINCT FROM runs.record_pos),
d AS (SELECT ingest_date, count(*) AS promotable_ids, count(n) AS loaded_ids,
             CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra FROM j GROUP BY ingest_date),
r AS (SELECT ingest_date, count(*) AS raw_rows FROM raw_records GROUP BY ingest_date)
SELECT r.ingest_date, r.raw_rows, coalesce(d.promotable_ids, 0) AS promotable_ids,
       coalesce(d.loaded_ids, 0) AS loaded_ids,
       coalesce(d.promotable_ids, 0) - coalesce(d.loaded_ids, 0) AS missing, coalesce(d.extra, 0) AS extra
FROM r LEFT JOIN d USING (ingest_date)
"""

# Unicode white space (the characters with the White_Space property), as a regular-expression class.
_UNICODE_SPACE = "[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

NULL_FIELD_PROFILE_SQL = f"""
WITH f AS (
    SELECT 'ID' AS field, NULL::VARCHAR AS s, ID IS NULL AS is_null, FALSE AS is_text FROM raw_records
    UNION ALL SELECT 'Name', Name, Name IS NULL, TRUE FROM raw_records
    UNION ALL SELECT 'Age', NULL, Age IS NULL, FALSE FROM raw_records
    UNION ALL SELECT 'City', City, City IS NULL, TRUE FROM raw_records
    UNION ALL SELECT 'State', State, State IS NULL, TRUE FROM raw_records
    UNION ALL SELECT 'Details.Address.City', Details.Address.City, Details.Address.City IS NULL, TRUE
              FROM raw_records
    UNION ALL SELECT 'Details.Address.State', Details.Address.State, Details.Address.State IS NULL, TRUE
              FROM raw_records)
SELECT field, count(*) AS rows, count(*) FILTER (WHERE is_null) AS nulls,
       count(*) FILTER (WHERE is_text AND regexp_full_match(s, '{_UNICODE_SPACE}*')) AS blanks,
       count(*) FILTER (WHERE is_text AND regexp_matches(s, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')) AS padded,
       CAST(max(length(s)) AS INTEGER) AS max_chars
FROM f GROUP BY field
"""

PERSON_HISTORY_SQL = """
WITH r AS (
    SELECT DISTINCT ON (ID, event_time) ID, event_time, {'Name': Name, 'Age': Age, 'City': City, 'State': State} AS s
    FROM processed_records WHERE ID IS NOT NULL AND _error IS NULL
    ORDER BY ID, event_time, ingest_date DESC NULLS LAST, "partition" DESC NULLS LAST, "offset" DESC NULLS LAST,
             record_pos DESC NULLS LAST, topic DESC NULLS LAST, batch_id DESC NULLS LAST),
c AS (SELECT *, row_number() OVER w AS n, lag(s) OVER w AS before FROM r WINDOW w AS (PARTITION BY ID ORDER BY event_time)),
v AS (SELECT * FROM c WHERE n = 1 OR before.Name IS DISTINCT FROM s.Name OR before.Age IS DISTINCT FROM s.Age
                            OR before.City IS DISTINCT FROM s.City OR before.State IS DISTINCT FROM s.State)
SELECT ID, s.Name, s.Age, s.City, s.State, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY ID ORDER BY event_time) AS valid_to
FROM v
"""

PROMOTION_LATENCY_REPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset", record_pos) * FROM processed_records
           ORDER BY topic, "partition", "offset", record_pos, batch_id),
l AS (SELECT batch_id, topic, "partition", min(loaded_at) AS loaded_at FROM promotion_loads GROUP BY ALL),
h AS (SELECT ProcessingDate, (epoch_us(loaded_at) - epoch_us(event_time)) / 3.6e9 AS hours
      FROM p LEFT JOIN l USING (batch_id, topic, "partition"))
SELECT ProcessingDate, count(*) AS records, count(*) - count(hours) AS unlogged, avg(hours) AS avg_hours,
       quantile_disc(hours, 0.95) AS p95_hours, max(hours) AS max_hours
FROM h GROUP BY ProcessingDate
"""
