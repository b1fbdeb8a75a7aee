"""Run a streaming query as a bounded job: process everything available, then stop.

``availableNow`` keeps the source's own batching limits (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``)
and commits each micro-batch to the checkpoint, so a rerun on the same checkpoint resumes where the last
one stopped. Failures raise instead of ending quietly.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a new stream's shuffles and state: one per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def start_stream(writer: DataStreamWriter, spark: SparkSession | None = None,
                 partitions: int | None = None) -> StreamingQuery:
    """Start ``writer``. A stream fixes its shuffle and state partitioning when its checkpoint is created,
    from the session it starts in; with ``spark`` given, it starts with ``partitions`` (default: the
    cluster's cores) and the session's own setting is restored afterwards. A checkpoint that already
    exists keeps the partitioning it was created with."""
    if spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or state_partitions(spark)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_available(writer: DataStreamWriter, name: str | None = None, spark: SparkSession | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an availableNow trigger and block until it has caught up."""
    if name:
        writer = writer.queryName(name)
    query = start_stream(writer.trigger(availableNow=True), spark, partitions)
    query.awaitTermination()
    return query


def run_all_available(writers: list[DataStreamWriter], name: str, spark: SparkSession) -> list[StreamingQuery]:
    """Like :func:`run_available` for streams that run side by side, each on its own checkpoint. If one fails, the others stop
    too and go on from their checkpoints in the next run."""
    queries: list[StreamingQuery] = []
    try:
        for number, writer in enumerate(writers):
            queries.append(start_stream(writer.queryName(f"{name}-{number}").trigger(availableNow=True), spark))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return queries


def progress_offsets(query: StreamingQuery) -> list[dict]:
    """End offsets each source reached in the query's recent micro-batches, oldest first."""
    return [{"batchId": p["batchId"], "sources": [s.get("endOffset") for s in p["sources"]]}
            for p in query.recentProgress]


# Far-future event time of the end-of-input marker: past every real event, inside Spark's timestamp range.
END_OF_INPUT = datetime(9000, 1, 1, tzinfo=timezone.utc)


def run_append_to_end(spark: SparkSession, source: DataFrame, schema: StructType, marker: dict,
                      build: Callable[[DataFrame], DataFrame], base: str, name: str | None = None) -> DataFrame:
    """Run an event-time aggregation over a bounded stream in append mode and return every final row.

    Append mode emits a window or session once the watermark passes it and then drops its state, so
    state stays bounded; but the last windows of a bounded input would wait for later data forever. After
    the input is consumed, one marker row (``marker``, with a far-future event time) is fed through a
    second file source on the same checkpoint: the watermark moves past every real window, which are all
    emitted, while the marker's own window stays open and never appears in the output.

    This ends the stream: ``base`` is a new folder with a checkpoint of its own, which takes no later data. A stream that is
    to go on is started with :func:`run_available` or :func:`start_stream` and leaves its open windows to the next run.
    """
    marker_dir = f"{base}/_end_marker"
    spark.createDataFrame([], schema).write.parquet(f"{marker_dir}/empty")
    stream = source.unionByName(spark.readStream.schema(schema).parquet(f"{marker_dir}/*"))
    plan = build(stream)

    def writer() -> DataStreamWriter:
        return (plan.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
                .option("checkpointLocation", f"{base}/_checkpoint"))

    run_available(writer(), name, spark)
    spark.createDataFrame([marker], schema).write.parquet(f"{marker_dir}/end")
    run_available(writer(), name, spark)
    return spark.read.schema(plan.schema).parquet(f"{base}/out")
