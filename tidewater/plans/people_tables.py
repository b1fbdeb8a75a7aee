"""Tables of people kept beside Processed: everyone's current record, and every version of it.

Both are zones with a versioned folder list, split into buckets by the hash of the ID. After a promotion, :func:`refresh_people` reads only what
came into Processed since the last refresh, and writes the buckets of those people anew. A person's rows can be erased from these tables like from
any zone (:func:`~tidewater.plans.zone_jobs.erase_people`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.maintenance import merge_current
from tidewater.plans.zone_reports import HISTORY_ORDER, VERSION_FIELDS, extend_history
from tidewater.schemas import PROCESSED_SCHEMA
from tidewater.sources.zones import Zone, create_zone, folder_day

BUCKETS = 64
_BUCKET = T.StructField("bucket", T.IntegerType())
_CURRENT = ["ID", "Name", "Age", "City", "State", *HISTORY_ORDER]


def _bucket() -> Column:
    return F.pmod(F.xxhash64("ID"), F.lit(BUCKETS)).cast("int")


def create_people(spark: SparkSession, path: str) -> tuple[Zone, Zone]:
    """New tables of current records and of versions, in folders of ``path``."""
    current = T.StructType([*(PROCESSED_SCHEMA[c] for c in _CURRENT), _BUCKET])
    times = [T.StructField(c, T.TimestampType()) for c in ("valid_from", "valid_to")]
    history = T.StructType([*(PROCESSED_SCHEMA[c] for c in ["ID", *VERSION_FIELDS]), *times, _BUCKET])
    return create_zone(spark, f"{path}/current", current, "bucket"), create_zone(spark, f"{path}/history", history, "bucket")


def refresh_people(processed: Zone, current: Zone, history: Zone) -> None:
    """Bring both tables up to date with Processed. Without new rows there, nothing changes."""
    source = processed.current()
    for table, merge in ((current, _merge_current), (history, extend_history)):
        version = table.current()
        since = version.progress.get("refresh", -1)
        new = [f for f, number in source.folders.items() if number > since]
        if source.number <= since or not new:
            continue
        promoted = processed.read(source, new).where("ID is not null and _error is null")
        # BUCKETS numbers at most.
        touched = {str(r.bucket) for r in promoted.select(_bucket().alias("bucket")).distinct().collect()}
        old = [f for f in version.folders if folder_day(f) in touched]
        merged = merge(table.read(version, old).drop("bucket"), processed.read(source), promoted)
        table.replace_folders(old, merged.withColumn("bucket", _bucket()), refresh=source.number)


def _merge_current(current: DataFrame, _: DataFrame, promoted: DataFrame) -> DataFrame:
    return merge_current(current, promoted).drop("action")
