"""Reports over the message topic and the ingest query's offset commits.

All of them work on distinct messages: rows equal in (topic, partition, offset) are copies of one message.
Keys are compared as exact bytes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import offset_block, previous_value, running_max_before, time_block
from tidewater.schemas import MESSAGE_ID, TOPIC_SCHEMA
from tidewater.sources.tables import read_table

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
INGEST_QUERY = "raw-ingest"


def _messages(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    """Distinct messages with only ``columns`` (plus the message id). Derived columns such as payload
    sizes are computed before copies are collapsed, so the large ``value`` bytes are shuffled only by
    reports that return them. Rows with one message id are exact copies, so ``distinct`` collapses them
    with a hash aggregation (no sort). Whole messages are numbered by their id instead and the first kept:
    each task still drops its copies before the shuffle, and the rest stay partitioned and sorted by id,
    ready for a join."""
    m = read_table(spark, data_dir, "topic_messages")
    if columns:
        return m.select(*MESSAGE_ID, *columns).distinct()
    number = F.row_number().over(Window.partitionBy(*MESSAGE_ID).orderBy("timestamp"))
    return m.withColumn("_copy", number).where("_copy = 1").drop("_copy")


def value_bytes(value: Column) -> Column:
    """Payload size in bytes, NULL counting 0."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")


def with_prior_max_time(messages: DataFrame, out: str = "prior_max",
                        summary_from: DataFrame | None = None) -> DataFrame:
    """Add the largest timestamp among lower offsets of the same partition (per-block maxima may come
    from ``summary_from``, the table before copies were collapsed)."""
    return running_max_before(messages, ["topic", "partition"], ["offset"], "timestamp",
                              offset_block(F.col("offset")), out, summary_from)


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset and time range, NULL keys and values, bytes, and messages
    that arrived behind a newer timestamp at a lower offset."""
    m = with_prior_max_time(_messages(spark, data_dir, "key", "timestamp",
                                      value_bytes(F.col("value")).alias("_bytes"),
                                      F.col("value").isNull().alias("_null_value")),
                            summary_from=read_table(spark, data_dir, "topic_messages"))
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("_null_value")).alias("null_values"),
        F.sum("_bytes").alias("bytes"),
        F.count_if(F.col("timestamp") < F.col("prior_max")).alias("late"),
    )


def drop_late_messages(spark: SparkSession, data_dir: str, lateness: str = "1 hour") -> DataFrame:
    """Messages that are not late: a message is late when its timestamp is at or before the newest
    timestamp among lower offsets of its partition minus ``lateness``."""
    times = with_prior_max_time(_messages(spark, data_dir, "timestamp"),
                                summary_from=read_table(spark, data_dir, "topic_messages"))
    late = F.col("timestamp") <= F.col("prior_max") - F.expr(f"INTERVAL {lateness}")
    kept = times.where(F.col("prior_max").isNull() | ~late).select(*MESSAGE_ID)
    # Lateness is worked out on the small columns; the full messages are shuffled once, by message id,
    # and the join reuses that partitioning.
    return _messages(spark, data_dir).join(kept, MESSAGE_ID, "left_semi").select(*TOPIC_COLUMNS)


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets missing between consecutive retained offsets of each partition."""
    table = read_table(spark, data_dir, "topic_messages")
    offsets = table.select("topic", "partition", "offset").distinct()
    m = running_max_before(offsets, ["topic", "partition"], ["offset"], "offset",
                           offset_block(F.col("offset")), "prev", summary_from=table)
    gaps = m.where(F.col("offset") > F.col("prev") + 1)
    return gaps.select("topic", "partition", (F.col("prev") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev") - 1).alias("missing"))


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found in more than one (topic, partition), which breaks per-key ordering."""
    m = _messages(spark, data_dir, "key").where(F.col("key").isNotNull())
    per_key = m.groupBy("key").agg(F.count_distinct("topic", "partition").cast("int").alias("partitions"),
                                   F.count(F.lit(1)).alias("messages"))
    return per_key.where(F.col("partitions") >= 2)


def top_message_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most messages (ties by key bytes), with their share of all messages."""
    m = _messages(spark, data_dir, "key")
    total = m.agg(F.count(F.lit(1))).scalar()
    counts = m.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("messages").desc(), F.col("key").asc())).cast("int"))
    return ranked.select("rank", "key", "messages", (F.col("messages") / total).alias("share"))


def messages_per_key_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per key (NULL its own group) and UTC day of message time."""
    m = _messages(spark, data_dir, "key", "timestamp", value_bytes(F.col("value")).alias("_bytes"))
    return m.groupBy(F.to_date("timestamp").alias("day"), "key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_bytes").alias("bytes"))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once: equal key, value and timestamp at different offsets. Values are
    compared by length and SHA-256 digest, so only fixed-size columns are shuffled."""
    m = _messages(spark, data_dir, "key", "timestamp", F.octet_length("value").alias("_len"),
                  F.sha2("value", 256).alias("_digest"))
    groups = m.groupBy("key", "_len", "_digest", "timestamp").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        "key", "timestamp", "copies")


def latest_commits(commits: DataFrame, query_name: str = INGEST_QUERY) -> DataFrame:
    """Per topic partition, next_offset of the query's latest commit (by committed_at, then commit_id).
    A manual reset to a lower offset counts as it stands."""
    c = commits.where(F.col("query_name") == query_name)
    return c.groupBy("topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("committed"))


def resume_points(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition of the topic: the offset a restarted ingest resumes from (its earliest without a
    commit), plus the log's end and the committed position."""
    ends = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("end_offset"))
    joined = ends.join(latest_commits(commits), ["topic", "partition"], "left")
    return joined.withColumn("resume_at", F.coalesce("committed", "_first"))


def starting_offsets_json(commits: DataFrame, query_name: str = INGEST_QUERY,
                          partitions: dict[str, int] | None = None) -> str:
    """Kafka ``startingOffsets`` JSON that resumes a query where its latest commits left each partition,
    e.g. ``{"people-xml": {"0": 4769441, "1": -2}}``. The source wants every one of the topic's ``partitions`` (by
    topic) in it; those without a commit get -2, the earliest offset. One entry per topic partition, so the commits are
    collected to the driver."""
    import json

    points: dict[str, dict[str, int]] = {topic: {str(p): -2 for p in range(n)} for topic, n in (partitions or {}).items()}
    for r in latest_commits(commits, query_name).collect():
        points.setdefault(r["topic"], {})[str(r["partition"])] = int(r["committed"])
    return json.dumps(points, sort_keys=True)


def resume_ingest_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a restarted ingest must read: per partition, those at or after its resume point. A Kafka
    subscription resumes at the same points with ``startingOffsets=starting_offsets_json(commits)``."""
    m = read_table(spark, data_dir, "topic_messages")
    points = resume_points(m.select(*MESSAGE_ID), read_table(spark, data_dir, "offset_commits"))
    # One row per topic partition: bounded by the topic's partition count, so it is broadcast.
    return (m.join(F.broadcast(points.select("topic", "partition", "resume_at")), ["topic", "partition"])
            .where(F.col("offset") >= F.col("resume_at")).select(*TOPIC_COLUMNS).distinct())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: end of log, committed position, lag and messages still to read."""
    m = read_table(spark, data_dir, "topic_messages").select(*MESSAGE_ID).distinct()
    points = resume_points(m, read_table(spark, data_dir, "offset_commits"))
    pending = (m
               .join(F.broadcast(points.select("topic", "partition", "resume_at")), ["topic", "partition"])
               .groupBy("topic", "partition")
               .agg(F.count_if(F.col("offset") >= F.col("resume_at")).alias("pending")))
    return points.join(pending, ["topic", "partition"]).select(
        "topic", "partition", "end_offset", "committed",
        (F.col("end_offset") - F.col("resume_at")).alias("lag"), "pending")


def commit_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a partition's position backwards, replaying messages."""
    c = previous_value(read_table(spark, data_dir, "offset_commits"), ["query_name", "topic", "partition"],
                       ["committed_at", "commit_id"], F.col("next_offset"), time_block(F.col("committed_at"), 86400),
                       "previous_offset")
    resets = c.where(F.col("next_offset") < F.col("previous_offset"))
    return resets.select("commit_id", "query_name", "topic", "partition", "previous_offset", "next_offset",
                         "committed_at", (F.col("previous_offset") - F.col("next_offset")).alias("replayed"))


def replay_from_time(spark: SparkSession, data_dir: str,
                     since: datetime = datetime(2026, 4, 28, tzinfo=timezone.utc)) -> DataFrame:
    """Every message from, per partition, the first offset whose timestamp reaches ``since``."""
    m = read_table(spark, data_dir, "topic_messages")
    starts = (m.where(F.col("timestamp") >= F.lit(since))
              .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    return (m.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
            .select(*TOPIC_COLUMNS).distinct())


def sample_messages(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct message independently with probability ``fraction``.

    The choice is a hash of the message id and the seed, so it does not depend on partitioning, copies of
    a message are chosen together, and reruns with a seed give the same sample. Copies are collapsed
    after sampling, so only the sample is shuffled.
    """
    m = read_table(spark, data_dir, "topic_messages")
    u = (F.pmod(F.xxhash64(F.lit(seed), "topic", "partition", "offset"), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    return m.where(u < F.lit(fraction)).distinct()


def approx_heavy_keys(spark: SparkSession, data_dir: str, support: float = 0.05) -> DataFrame:
    """Keys carrying at least ``support`` of all messages, with their counts.

    Counting per key is a map-side-combined aggregation (one partial row per key per task), so memory per
    task is bounded by the number of keys it sees; the counts returned are exact, well inside the
    tolerance an estimate would need.
    """
    m = _messages(spark, data_dir, "key")
    total = m.agg(F.count(F.lit(1))).scalar()
    counts = m.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).cast("double").alias("messages_estimate"))
    return counts.where(F.col("messages_estimate") >= total * F.lit(support))


def approx_payload_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median and 99th percentile of payload bytes per partition from a mergeable quantile sketch with
    rank error about 1/``accuracy``; message count and largest size are exact."""
    m = _messages(spark, data_dir, F.octet_length("value").cast("long").alias("_size")).where(
        F.col("_size").isNotNull())
    size = F.col("_size")
    q = m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(size, [0.5, 0.99], accuracy).alias("_q"),
        F.max(size).alias("max_bytes"))
    return q.select("topic", "partition", "messages", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
                    "max_bytes")


def key_share_by_hour(spark: SparkSession, data_dir: str, hot_share: float = 0.05) -> DataFrame:
    """Per UTC hour of message time and producer key: messages and their share of the hour's messages
    (NULL keys count in the total), with ``hot`` set at ``hot_share`` or more: the keys that need salting
    in stages partitioned by key. The per-hour totals have one row per hour and are broadcast."""
    m = _messages(spark, data_dir, "key", F.date_trunc("hour", "timestamp").alias("hour"))
    totals = m.groupBy("hour").agg(F.count(F.lit(1)).alias("_total"))
    per_key = m.where(F.col("key").isNotNull()).groupBy("hour", "key").agg(F.count(F.lit(1)).alias("messages"))
    share = F.col("messages") / F.col("_total")
    return per_key.join(F.broadcast(totals), "hour").select(
        "hour", "key", "messages", share.alias("share"), (share >= F.lit(hot_share)).alias("hot"))


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what each report returns.

DISTINCT_MESSAGES_SQL = """
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
"""

TOPIC_PARTITION_STATS_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL}),
w AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM m)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS min_time, max("timestamp") AS max_time,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE "timestamp" < prior_max) AS late
FROM w GROUP BY topic, "partition"
"""

DROP_LATE_MESSAGES_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL}),
w AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM m)
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM w
WHERE prior_max IS NULL OR "timestamp" > prior_max - INTERVAL 1 HOUR
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
w AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM w WHERE "offset" > prev + 1
"""

KEY_PARTITION_SPREAD_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL})
SELECT key, CAST(count(DISTINCT (topic, "partition")) AS INTEGER) AS partitions, count(*) AS messages
FROM m WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT (topic, "partition")) >= 2
"""

TOP_MESSAGE_KEYS_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL}),
c AS (SELECT key, count(*) AS messages FROM m WHERE key IS NOT NULL GROUP BY key),
r AS (SELECT *, row_number() OVER (ORDER BY messages DESC, key ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, key, messages, messages / (SELECT count(*) FROM m) AS share
FROM r WHERE rank <= 10
"""

MESSAGES_PER_KEY_DAILY_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL})
SELECT CAST("timestamp" AS DATE) AS day, key, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
FROM m GROUP BY 1, 2
"""

REDELIVERED_MESSAGES_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL})
SELECT min({{'p': "partition", 'o': "offset"}})['p'] AS first_partition,
       min({{'p': "partition", 'o': "offset"}})['o'] AS first_offset,
       key, "timestamp", CAST(count(*) AS INTEGER) AS copies
FROM m GROUP BY key, value, "timestamp" HAVING count(*) >= 2
"""

_RESUME_POINTS_SQL = f"""
m AS ({DISTINCT_MESSAGES_SQL}),
c AS (SELECT topic, "partition", arg_max(next_offset, (committed_at, commit_id)) AS committed
      FROM offset_commits WHERE query_name = 'raw-ingest' GROUP BY topic, "partition"),
e AS (SELECT topic, "partition", min("offset") AS first, max("offset") + 1 AS end_offset FROM m GROUP BY 1, 2),
p AS (SELECT e.*, c.committed, coalesce(c.committed, e.first) AS resume_at
      FROM e LEFT JOIN c USING (topic, "partition"))
"""

RESUME_INGEST_FROM_COMMITS_SQL = f"""
WITH {_RESUME_POINTS_SQL}
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM m JOIN p USING (topic, "partition") WHERE m."offset" >= p.resume_at
"""

CONSUMER_LAG_SQL = f"""
WITH {_RESUME_POINTS_SQL}
SELECT p.topic, p."partition", p.end_offset, p.committed, p.end_offset - p.resume_at AS lag,
       (SELECT count(*) FROM m WHERE m.topic = p.topic AND m."partition" = p."partition"
                                 AND m."offset" >= p.resume_at) AS pending
FROM p
"""

COMMIT_RESETS_SQL = """
WITH w AS (SELECT *, lag(next_offset) OVER (PARTITION BY query_name, topic, "partition"
                                            ORDER BY committed_at, commit_id) AS previous_offset
           FROM offset_commits)
SELECT commit_id, query_name, topic, "partition", previous_offset, next_offset, committed_at,
       previous_offset - next_offset AS replayed
FROM w WHERE next_offset < previous_offset
"""

REPLAY_FROM_TIME_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL}),
s AS (SELECT topic, "partition", min("offset") AS start FROM m
      WHERE "timestamp" >= TIMESTAMPTZ '2026-04-28 00:00:00+00' GROUP BY 1, 2)
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM m JOIN s USING (topic, "partition") WHERE m."offset" >= s.start
"""

APPROX_HEAVY_KEYS_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL})
SELECT key, CAST(count(*) AS DOUBLE) AS messages_estimate FROM m WHERE key IS NOT NULL GROUP BY key
HAVING count(*) >= 0.05 * (SELECT count(*) FROM m)
"""

KEY_SHARE_BY_HOUR_SQL = f"""
WITH m AS ({DISTINCT_MESSAGES_SQL}),
h AS (SELECT date_trunc('hour', "timestamp") AS hour, key FROM m),
t AS (SELECT hour, count(*) AS total FROM h GROUP BY hour),
k AS (SELECT hour, key, count(*) AS messages FROM h WHERE key IS NOT NULL GROUP BY hour, key)
SELECT k.hour, k.key, k.messages, k.messages / t.total AS share, k.messages / t.total >= 0.05 AS hot
FROM k JOIN t USING (hour)
"""
