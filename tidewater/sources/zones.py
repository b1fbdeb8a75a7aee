"""Zones with a versioned list of their live folders, for zones that several jobs write.

A folder of Parquet files has one writer at most if readers are to trust it. Here each write goes to a folder of its own, and counts
from the moment a new version of the list names it::

    <zone>/data/commit=<name>/<day column>=<day>/part-….parquet
    <zone>/seen/<name>/part-….parquet   which messages the rows of that write come from
    <zone>/versions/<number>.json       live folders, schema, and how far each stream has come

A version is written under another name and renamed, which fails if another job was first; then the job tries again on top of that
one. So readers see the zone before or after a change and never a mix, a day can be replaced while a stream appends to it, and a
micro-batch that is run again after a failure is added once. Versions list folders, not files: their number is that of the
days times the writes since the last compaction.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.offsets import merge_bitmaps, offset_bitmaps
from tidewater.schemas import MESSAGE_ID
from tidewater.session import pin_settings
from tidewater.sources import fs

COMMIT = "commit"


class ZoneConflict(RuntimeError):
    """Another job has replaced folders that this one wanted to replace."""


@dataclass(frozen=True)
class Version:
    """One state of a zone."""

    number: int
    day_column: str
    schema: T.StructType
    #: Live folders, ``commit=<name>/<day column>=<day>``, with the version in which their newest rows came into the zone.
    folders: dict[str, int] = field(default_factory=dict)
    #: For each stream or job, the last batch that the zone holds, and other numbers that jobs keep.
    progress: dict[str, int] = field(default_factory=dict)
    #: Folders that were replaced and whose files still exist.
    retired: tuple[str, ...] = ()
    #: Writes whose messages the zone has seen, whether their rows are still there or not.
    seen: tuple[str, ...] = ()

    def added(self) -> list[str]:
        """The folders whose rows are new in this version."""
        return [f for f, number in self.folders.items() if number == self.number]

    def to_json(self) -> str:
        return json.dumps({"day_column": self.day_column, "schema": self.schema.jsonValue(), "folders": self.folders,
                           "progress": self.progress, "retired": self.retired, "seen": self.seen})

    @classmethod
    def from_json(cls, number: int, text: str) -> Version:
        d = json.loads(text)
        return cls(number, d["day_column"], T.StructType.fromJson(d["schema"]), d["folders"], d["progress"], tuple(d["retired"]),
                   tuple(d["seen"]))


def folder_day(folder: str) -> str:
    """The day of a live folder, as written in its name."""
    return folder.rsplit("=", 1)[1]


class Zone:
    """A zone at ``path``; :func:`create_zone` makes a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        pin_settings(spark)

    def current(self) -> Version:
        """The newest version."""
        names = fs.list_names(self.spark, f"{self.path}/versions")
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]
        if not numbers:
            raise FileNotFoundError(f"no zone at {self.path}")
        return self.version(max(numbers))

    def version(self, number: int) -> Version:
        return Version.from_json(number, fs.read_text(self.spark, f"{self.path}/versions/{number:09d}.json"))

    # --- Reading ------------------------------------------------------------------------------------------

    def read(self, version: Version | None = None, folders: Iterable[str] | None = None, with_folder: bool = False) -> DataFrame:
        """The rows of a version (the newest), or of some of its ``folders``; ``with_folder`` adds the ``folder`` each row lies in.
        Columns that older files lack are null."""
        version = version or self.current()
        folders = sorted(version.folders if folders is None else folders)
        stored = T.StructType([*version.schema.fields, T.StructField(COMMIT, T.StringType())])
        if folders:
            rows = (self.spark.read.schema(stored).option("basePath", f"{self.path}/data")
                    .parquet(*[f"{self.path}/data/{f}" for f in folders]))
        else:
            rows = self.spark.createDataFrame([], stored)
        day = F.coalesce(F.col(version.day_column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        folder = F.concat(F.lit(f"{COMMIT}="), F.col(COMMIT), F.lit(f"/{version.day_column}="), day)
        return rows.select(*version.schema.names, *([folder.alias("folder")] if with_folder else []))

    def seen(self, version: Version) -> DataFrame:
        """Bitmaps of all messages that came into the zone up to ``version`` (see :mod:`tidewater.functions.offsets`)."""
        if not version.seen:
            return offset_bitmaps(self.read(version, []))
        return merge_bitmaps(self.spark.read.parquet(*[f"{self.path}/seen/{n}" for n in version.seen]))

    # --- Writing ------------------------------------------------------------------------------------------

    def write(self, rows: DataFrame, name: str | None = None) -> tuple[str, list[str]]:
        """Write ``rows`` to new folders, which no reader sees before :meth:`change` makes them live; return the write's name and the
        folders. A given ``name`` is used again only by the same batch after a failure, and then its folders are written anew."""
        version, name = self.current(), name or uuid.uuid4().hex[:16]
        day, path = version.day_column, f"{self.path}/data/{COMMIT}={name}"
        missing = [c for c in version.schema.names if c not in rows.columns]
        rows = rows.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in missing else F.col(f.name).cast(f.dataType)
                             for f in version.schema.fields])
        # Few files for each day, and a day of any size is split.
        rows.hint("rebalance", day).write.mode("overwrite").partitionBy(day).parquet(path)
        if set(MESSAGE_ID) <= set(version.schema.names):
            written = self.spark.read.schema(version.schema).parquet(path)
            offset_bitmaps(written).write.mode("overwrite").parquet(f"{self.path}/seen/{name}")
        return name, [f"{COMMIT}={name}/{n}" for n in fs.list_names(self.spark, path) if n.startswith(f"{day}=")]

    def merge_seen(self) -> None:
        """Merge the bitmaps of all writes into one file set, so that looking messages up stays fast. Changes no rows."""
        version, name = self.current(), f"merged-{uuid.uuid4().hex[:16]}"
        if len(version.seen) > 1:
            self.seen(version).write.parquet(f"{self.path}/seen/{name}")
            self.change(lambda v: replace(v, seen=(name, *(n for n in v.seen if n not in version.seen))))

    def change(self, edit: Callable[[Version], Version | None]) -> Version:
        """Make ``edit(newest version)`` the next version; None leaves the zone as it is. If another job is first, ``edit`` is called again."""
        while True:
            version = self.current()
            edited = edit(version)
            if edited is None:
                return version
            edited = replace(edited, number=version.number + 1)
            if fs.write_new_text(self.spark, f"{self.path}/versions/{edited.number:09d}.json", edited.to_json()):
                return edited

    def append(self, rows: DataFrame, source: str | None = None, batch: int | None = None, **numbers: int) -> Version:
        """Add ``rows``; with ``source`` and ``batch``, only if the zone doesn't hold that batch yet. ``numbers`` go to its progress."""
        def done(version: Version) -> bool:
            return source is not None and version.progress.get(source, -1) >= batch

        if done(version := self.current()):
            return version
        name, added = self.write(rows, None if source is None else f"{source}-{batch:09d}")

        def edit(version: Version) -> Version | None:
            if done(version):
                return None
            return replace(version, folders=version.folders | dict.fromkeys(added, version.number + 1),
                           progress=version.progress | numbers | ({} if source is None else {source: batch}), seen=self._with(version, name))

        return self.change(edit)

    def replace_folders(self, old: Iterable[str], rows: DataFrame, **numbers: int) -> Version:
        """Put ``rows`` in the place of the live folders ``old`` in one step; the files of the old ones stay until :meth:`vacate`.
        ``numbers`` go to the zone's progress."""
        old, (name, added) = set(old), self.write(rows)

        def edit(version: Version) -> Version:
            if gone := old - version.folders.keys():
                raise ZoneConflict(f"replaced by another job meanwhile: {sorted(gone)[:3]}")
            since = max((version.folders[f] for f in old), default=version.number + 1)
            kept = {f: n for f, n in version.folders.items() if f not in old}
            return replace(version, folders=kept | dict.fromkeys(added, since), retired=(*version.retired, *sorted(old)),
                           progress=version.progress | numbers, seen=self._with(version, name))

        return self.change(edit)

    @staticmethod
    def _with(version: Version, name: str) -> tuple[str, ...]:
        return (*version.seen, name) if set(MESSAGE_ID) <= set(version.schema.names) else ()

    def extend(self, fields: Iterable[T.StructField]) -> Version:
        """Add columns to the zone. Files stay as they are; their rows have null there."""
        def edit(version: Version) -> Version | None:
            known = {f.name.lower(): f for f in version.schema.fields}
            for f in fields:
                if f.name.lower() in known and known[f.name.lower()] != f:
                    raise ValueError(f"the zone has another column {f.name}")
            new = [f for f in fields if f.name.lower() not in known]
            return replace(version, schema=T.StructType([*version.schema.fields, *new])) if new else None

        return self.change(edit)

    def vacate(self) -> int:
        """Free the storage of retired folders: Spark overwrites them all with one row of nulls each, in one job. Returns how many.
        Readers that still follow an earlier version fail and have to start again."""
        version = self.current()
        if not version.retired:
            return 0
        parts = [(f.split("/")[0].split("=", 1)[1], folder_day(f)) for f in version.retired]
        blank = self.spark.createDataFrame(parts, f"{COMMIT} string, `{version.day_column}` string")
        blank = blank.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in version.schema.fields if f.name != version.day_column],
                             COMMIT, version.day_column)
        (blank.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(COMMIT, version.day_column).parquet(f"{self.path}/data"))
        self.change(lambda v: replace(v, retired=tuple(f for f in v.retired if f not in version.retired)))
        return len(parts)


def create_zone(spark: SparkSession, path: str, schema: T.StructType, day_column: str) -> Zone:
    """A new, empty zone, whose folders are split by ``day_column``."""
    zone = Zone(spark, path)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    if not fs.write_new_text(spark, f"{zone.path}/versions/{0:09d}.json", Version(0, day_column, nullable).to_json()):
        raise FileExistsError(f"there is a zone at {path}")
    return zone


def open_zone(spark: SparkSession, path: str) -> Zone | None:
    """The zone at ``path``, or None if the folder is not one with versions."""
    zone = Zone(spark, path)
    return zone if fs.exists(spark, f"{zone.path}/versions") else None
