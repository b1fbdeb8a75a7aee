"""Tables stored as ``<data_dir>/<name>.parquet``, read as batches or as file streams.

Every date, hour and window in this library is UTC, so the readers pin the session's time zone: a job
handed a session with another default still cuts days at UTC midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import pin_settings


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of one table; an explicit schema skips footer inference."""
    pin_settings(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table, a single file or a folder of files, as a file stream."""
    pin_settings(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams a single file only if the path is a pattern; this one matches nothing but the table.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.[p]arquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch over the cluster's cores before CPU-heavy per-row work (XML parsing) when it was
    read into fewer partitions than that, e.g. a small file with a single row group. Large inputs are
    already split by the scan and are left alone."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
