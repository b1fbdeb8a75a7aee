"""Exact duplicates of whole texts, found in compressed (Patricia) tries of their bytes.

Each input task first puts its own texts into a trie, so that of many copies one row per task is shuffled.
Rows then meet by length and content hash, where a second trie over the full bytes names the owner of every text:
the row that stays. Equal hashes never make different texts equal. A trie above its memory limit is
spilled by subtree.

Null texts count as empty. Null ids rank below all others. When equal rows (same id, same text) compete, one of them
is the owner. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SPILL_BYTES = 64 << 20


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, value=None):
        self.label, self.children, self.value = label, {}, value


class RadixTrie:
    """Values by byte string; strings with a common beginning share its nodes."""

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def __bool__(self) -> bool:
        return self.root.value is not None or bool(self.root.children)

    def insert(self, key: bytes, value, merge) -> None:
        """Store ``value`` at ``key``, or ``merge(old, value)`` if the key is there already."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], value)
                self.size += len(key) - at + 200
                return
            if not key.startswith(child.label, at):
                same = self._shared(child.label, key, at)
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
                self.size += 200
            at += len(child.label)
            node = child
        node.value = value if node.value is None else merge(node.value, value)

    @staticmethod
    def _shared(label: bytes, key: bytes, at: int) -> int:
        """How many first bytes of ``label`` stand in ``key`` from ``at``."""
        low, high = 1, min(len(label), len(key) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if key.startswith(label[:middle], at):
                low = middle
            else:
                high = middle - 1
        return low

    def pop_subtree(self) -> Iterator[tuple[bytes, object]]:
        """Take one branch below the longest common beginning out of the trie and give its strings."""
        above, node = b"", self.root
        while node.value is None and len(node.children) == 1:
            node = next(iter(node.children.values()))
            above += node.label
        if node.value is not None:
            value, node.value = node.value, None
            yield above, value
        if node.children:
            yield from self._take(node.children.popitem()[1], above)
        else:
            self.root, self.size = _Node(b""), 0

    def pop_all(self) -> Iterator[tuple[bytes, object]]:
        yield from self._take(self.root, b"")
        self.root, self.size = _Node(b""), 0

    def _take(self, top: _Node, above: bytes) -> Iterator[tuple[bytes, object]]:
        stack = [(top, above)]
        while stack:
            node, prefix = stack.pop()
            self.size -= len(node.label) + 200
            key = prefix + node.label
            if node.value is not None:
                yield key, node.value
            stack += [(child, key) for child in node.children.values()]


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                spill_bytes: int = SPILL_BYTES) -> DataFrame:
    """One whole row of ``docs`` for every different text: the one with the ``keep`` ("largest" or "smallest") id,
    as columns ``owner`` (a struct of all its columns) and ``group_size`` (rows with that text)."""
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep is 'largest' or 'smallest', not {keep!r}")
    columns = docs.columns
    id_at, text_at = columns.index(id_col), columns.index(text_col)

    def better(old: tuple, new: tuple) -> tuple:
        """The owner of both groups, with their joint size."""
        a, b = old[0][id_at], new[0][id_at]
        wins = b is not None and (a is None or (b > a if keep == "largest" else b < a))
        return (new if wins else old)[0], old[1] + new[1]

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes, tuple, tuple]]:
        columns = [c.to_pylist() for c in batch.columns]
        for *row, size, length, digest in zip(*columns):
            yield (row[text_at] or "").encode(), (row, size), (length, digest)

    def as_batch(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = [*zip(*(row for row, _ in found)), [size for _, size in found],
                   [len((row[text_at] or "").encode()) for row, _ in found], [0] * len(found)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def batched(found: Iterator[tuple[bytes, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for key, value in found:
            part.append(value)
            size += len(key)
            if size > spill_bytes // 8:
                yield as_batch(part, schema)
                part, size = [], 0
        if part:
            yield as_batch(part, schema)

    def own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's texts once each; a text spilled early may come again and is joined up later."""
        trie, schema = RadixTrie(), None
        for batch in batches:
            schema = batch.schema
            for text, value, _ in rows(batch):
                trie.insert(text, value, better)
                while trie.size > spill_bytes:
                    yield from batched(trie.pop_subtree(), schema)
        if schema is not None:
            yield from batched(trie.pop_all(), schema)

    def all_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by length and hash, so all texts of earlier hashes are complete."""
        trie, schema, last = RadixTrie(), None, None
        for batch in batches:
            schema = batch.schema
            for text, value, partition in rows(batch):
                if partition != last and trie.size > spill_bytes:
                    yield from batched(trie.pop_all(), schema)
                last = partition
                trie.insert(text, value, better)
        if schema is not None:
            yield from batched(trie.pop_all(), schema)

    # Positional names keep columns of any name apart from the three added ones.
    fields = [StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema)]
    schema = StructType([*fields, StructField("group_size", LongType()), StructField("length", LongType()),
                         StructField("hash", LongType())])
    plain = docs.toDF(*(f.name for f in fields))
    text = F.coalesce(F.col(f"c{text_at}"), F.lit(""))
    local = plain.select("*", F.lit(1).cast("long").alias("group_size"), F.lit(0).cast("long").alias("length"),
                         F.lit(0).cast("long").alias("hash")).mapInArrow(own_copies, schema)
    met = (local.withColumn("hash", F.xxhash64(text)).repartition("length", "hash")
           .sortWithinPartitions("length", "hash").mapInArrow(all_copies, schema))
    owner = F.struct(*(F.col(f"c{i}").alias(name) for i, name in enumerate(columns)))
    return met.select(owner.alias("owner"), "group_size")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "largest") -> DataFrame:
    """``docs`` with one row of every different text."""
    return text_owners(docs, id_col, text_col, keep).select("owner.*")


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays for its text, the number of rows with that text,
    whether it is the one that stays, and the text's SHA-256. Rows repeated with one id are all marked kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    owners = (text_owners(docs.select("doc_id", "text"), keep=keep)
              .select(F.sha2(F.coalesce("owner.text", F.lit("")), 256).alias("text_sha256"),
                      F.col("owner.doc_id").alias("keep_id"), "group_size"))
    return (docs.select("doc_id", digest.alias("text_sha256")).join(owners, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
