"""Reports that follow people across the zones, the topics and the landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.files import file_records, file_text
from tidewater.plans.ingest import ingest_frame
from tidewater.plans.zone_reports import HISTORY_ORDER, first_load
from tidewater.schemas import MESSAGE_ID, ROW_ID
from tidewater.sources.tables import read_table, spread
from tidewater.sources.topics import with_event_time

# --- Where people live --------------------------------------------------------------------------------

def population_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and State in which something changed: the people who live there at the end of the day, those seen for the first time, and those
    who came from or went to another State. A person lives where their last record says."""
    rows = read_table(spark, data_dir, "processed_records").where("ID is not null and _error is null")
    order = F.struct(*HISTORY_ORDER, "topic", "batch_id")
    # A row for each person and day, however many records there are.
    days = rows.groupBy("ID", F.to_date("event_time").alias("day")).agg(F.max_by(F.struct("State"), order).alias("home"))
    before = F.lag("home").over(Window.partitionBy("ID").orderBy("day"))
    moves = days.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("home")))

    def change(home: str, new: Column, arrived: Column, left: Column) -> Column:
        return F.struct(F.col(f"{home}.State").alias("State"), new.cast("long").alias("new_people"), arrived.cast("long").alias("arrivals"),
                        left.cast("long").alias("departures"))

    is_new, no = F.col("before").isNull(), F.lit(0)
    changes = F.array(change("home", is_new, ~is_new, no), change("before", no, no, F.lit(1)))
    counted = (moves.select("day", F.inline(F.slice(changes, F.lit(1), F.when(is_new, 1).otherwise(2)))).groupBy("day", "State")
               .agg(*[F.sum(c).alias(c) for c in ("new_people", "arrivals", "departures")]))
    # A row for each day and State at most.
    people = F.sum(F.col("new_people") + F.col("arrivals") - F.col("departures")).over(Window.partitionBy("State").orderBy("day"))
    return counted.select("day", "State", people.alias("people"), "new_people", "arrivals", "departures")


def match_records_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each Processed record without an ID, how many known people have its Name, City and State, and who it is if there is just one. Outer white
    space doesn't count; replayed copies count once."""
    fields = ["Name", "City", "State"]
    rows = first_load(read_table(spark, data_dir, "processed_records"), [*ROW_ID, "ID", *fields, "batch_id"])
    rows = rows.select(*ROW_ID, "ID", *fields, *[F.nullif(F.btrim(c, F.lit(" \t\r\n")), F.lit("")).alias(f"_{c}") for c in fields])
    same = [f"_{c}" for c in fields]
    # One row for each name and place, so that a common one meets each record once.
    known = rows.where("ID is not null").dropna(subset=same).groupBy(*same).agg(F.count_distinct("ID").alias("found"), F.min("ID").alias("person"))
    return (rows.where("ID is null").join(known, same, "left")
            .select(*ROW_ID, *fields, F.coalesce("found", F.lit(0)).alias("candidates"), F.when(F.col("found") == 1, F.col("person")).alias("matched_ID")))


# --- Everything received about people -----------------------------------------------------------------

def _topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows that ingest gives for both topics, copies included."""
    stamped = with_event_time(read_table(spark, data_dir, "stamped_messages"))
    return {"topic": ingest_frame(spread(read_table(spark, data_dir, "topic_messages"))), "stamped": ingest_frame(spread(stamped))}


def merge_people_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per person from RAW, both topics and the landed files: each field from its newest record that has it, City and State
    together. Ties go to the largest value, so neither copies nor the order of reading matter."""
    files = read_table(spark, data_dir, "xml_files")
    landed = file_records(spread(files)).join(files.select("path", F.col("modificationTime").alias("event_time")), "path")
    channels = {"raw": read_table(spark, data_dir, "raw_records"), **_topics(spark, data_dir), "file": landed}
    columns = ["ID", "Name", "Age", "City", "State", F.col("event_time").alias("time")]
    rows = reduce(DataFrame.union, (df.where("ID is not null and _error is null").select(*columns, F.lit(name).alias("channel"))
                                    for name, df in channels.items()))

    def newest(*values: str) -> Column:
        there = reduce(Column.__and__, (F.col(v).isNotNull() & (F.col(v).cast("string") != "") for v in values))
        return F.max(F.when(there, F.struct("time", *values)))

    merged = rows.groupBy("ID").agg(newest("Name").alias("n"), newest("Age").alias("a"), newest("City", "State").alias("p"),
                                    F.max("time").alias("last_seen"), F.array_sort(F.collect_set("channel")).alias("channels"))
    return merged.select("ID", "n.Name", "a.Age", "p.City", "p.State", "last_seen", "channels")


def trace_people(people: DataFrame, messages: list[DataFrame], raw: DataFrame, files: DataFrame, feed: DataFrame) -> DataFrame:
    """Where the people in ``people`` (ID) occur outside the records of the zones: one row per person and message, stored bad payload, landed file
    or the feed, with how often. What can't be parsed is searched for ``<ID>n</ID>``."""
    people = people.where("ID is not null").select(F.col("ID").cast("long").alias("ID")).distinct()
    places = [*MESSAGE_ID, "path"]

    def in_text(rows: DataFrame, text: Column) -> DataFrame:
        """One row for each ID element in ``text``; the ID must be written as plain decimal."""
        numbers = F.regexp_extract_all(text, F.lit("<ID> *(-?[0-9]+) *</ID>"), F.lit(1))
        found = rows.select(*[c for c in places if c in rows.columns], F.posexplode(numbers).alias("at", "n"))
        return found.withColumn("ID", F.expr("try_cast(n as bigint)")).where("cast(ID as string) = n").drop("n")

    def found(store: str, rows: DataFrame) -> DataFrame:
        """Copies of a message give equal rows, which count once."""
        held = [c for c in places if c in rows.columns]
        counted = rows.withColumn("ID", F.col("ID").cast("long")).join(people, "ID", "left_semi")
        counted = counted.select("ID", *held, "at").distinct() if held else counted
        return counted.groupBy("ID", *held).agg(F.count("*").alias("records")).withColumn("store", F.lit(store))

    parts = []
    for rows in messages:
        records = rows.where("record_pos is not null").select("ID", *MESSAGE_ID, F.col("record_pos").alias("at"))
        parts.append(found("message", records.unionByName(in_text(rows.where("record_pos is null"), F.col("_payload")))))
    parts.append(found("raw", in_text(raw.where("_payload is not null"), F.col("_payload"))))
    landed = file_records(spread(files))
    unread = files.join(landed.where("record_pos is null").select("path"), "path", "left_semi")
    records = landed.where("record_pos is not null").select("ID", "path", F.col("record_pos").alias("at"))
    parts.append(found("file", records.unionByName(in_text(unread, file_text(F.col("content"))))))
    parts.append(found("feed", feed.select("ID")))
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return everything.select("ID", "store", *places, "records")


def trace_erased_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where people who asked for erasure still occur outside the records of the zones."""
    tables = [read_table(spark, data_dir, t) for t in ("erasure_requests", "raw_records", "xml_files", "person_feed")]
    return trace_people(tables[0], [*_topics(spark, data_dir).values()], *tables[1:])


# Expected results (DuckDB dialect, tables as views under their names).

POPULATION_BY_STATE_SQL = """
WITH r AS (SELECT *, CAST(event_time AS DATE) AS day FROM processed_records WHERE ID IS NOT NULL AND _error IS NULL),
e AS (SELECT DISTINCT ON (ID, day) ID, day, State FROM r
      ORDER BY ID, day, event_time DESC, ingest_date DESC, "partition" DESC, "offset" DESC, record_pos DESC NULLS LAST, topic DESC, batch_id DESC),
m AS (SELECT *, lag(State) OVER w AS was, row_number() OVER w = 1 AS is_new FROM e WINDOW w AS (PARTITION BY ID ORDER BY day)),
c AS (SELECT day, State, CAST(is_new AS INT) AS n, CAST(NOT is_new AS INT) AS a, 0 AS d FROM m WHERE is_new OR State IS DISTINCT FROM was
      UNION ALL SELECT day, was, 0, 0, 1 FROM m WHERE NOT is_new AND State IS DISTINCT FROM was),
s AS (SELECT day, State, CAST(sum(n) AS BIGINT) AS n, CAST(sum(a) AS BIGINT) AS a, CAST(sum(d) AS BIGINT) AS d FROM c GROUP BY day, State)
SELECT day, State, CAST(sum(n + a - d) OVER (PARTITION BY State ORDER BY day) AS BIGINT) AS people, n AS new_people, a AS arrivals, d AS departures FROM s
"""

MATCH_RECORDS_WITHOUT_ID_SQL = r"""
WITH f AS (SELECT DISTINCT ON (topic, "partition", "offset", record_pos) *,
             nullif(trim(Name, E' \t\r\n'), '') AS n, nullif(trim(City, E' \t\r\n'), '') AS c, nullif(trim(State, E' \t\r\n'), '') AS s
           FROM processed_records ORDER BY topic, "partition", "offset", record_pos, batch_id)
SELECT topic, "partition", "offset", record_pos, Name, City, State,
       (SELECT count(DISTINCT k.ID) FROM f k WHERE k.ID IS NOT NULL AND k.n = r.n AND k.c = r.c AND k.s = r.s) AS candidates,
       (SELECT CASE WHEN count(DISTINCT k.ID) = 1 THEN min(k.ID) END FROM f k WHERE k.ID IS NOT NULL AND k.n = r.n AND k.c = r.c AND k.s = r.s) AS matched_ID
FROM f r WHERE ID IS NULL
"""
