"""Near-duplicate documents by SimHash fingerprints, searched with the pigeonring principle.

Fingerprints within ``max_distance`` bits are linked. Cut a fingerprint's 64 bits into a ring of eight segments: if two
fingerprints differ in at most t bits, then from some segment on, the differences added up over the next
l segments never exceed l * t / 8. For three bits this makes four of five consecutive segments equal, so an equi-join
on 32 bits finds every candidate, and the rest of the chain is checked before the full distance.

Words are runs of characters other than ASCII white space; A-Z are lower-cased. Null and empty texts, and those without
words, have fingerprint zero, which links like any other. Repeated rows count as documents of
their own. Null ids never name a group unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.columns import unused_name
from tidewater.llm.components import connected_components
from tidewater.session import run_dir

SEGMENTS = 8
CHAIN = 5
HASH_SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """A text's fingerprint as an unsigned integer: each bit is the majority of that bit over the XXH64 of all
    shingles."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(set_bits.view(np.uint64)[0])


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int, text_col: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of its texts as a LONG column ``name`` (the same 64 bits, signed)."""
    text_at = docs.columns.index(text_col)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            prints = np.array([simhash(t or "", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)], names=[*batch.schema.names, name])

    return docs.mapInArrow(stream, StructType([*docs.schema, StructField(name, LongType())]))


def chain_budgets(max_distance: int) -> np.ndarray:
    """The most that the first 1, 2, ... segments of a chain may differ in all."""
    return np.arange(1, SEGMENTS + 1) * max_distance // SEGMENTS


def equal_segments(max_distance: int) -> list[tuple[int, list[int]]]:
    """(first segment, segments that are equal) such that any two linked fingerprints agree on one of them."""
    budgets = chain_budgets(max_distance)
    differing = int(budgets[CHAIN - 1])
    if differing >= CHAIN:
        raise ValueError(f"a distance of {max_distance} bits is too large for {SEGMENTS} segments")
    patterns = [odd for odd in combinations(range(CHAIN), differing)
                if all(sum(o <= at for o in odd) <= budgets[at] for at in range(CHAIN))]
    return [(start, [(start + i) % SEGMENTS for i in range(CHAIN) if i not in odd])
            for start in range(SEGMENTS) for odd in patterns]


_BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], np.int64)


def linked(a: np.ndarray, b: np.ndarray, start: np.ndarray | int, max_distance: int) -> np.ndarray:
    """Which pairs of fingerprints hold the chain's budgets from segment ``start`` on and are near enough."""
    differing = np.bitwise_xor(a, b)
    per_segment = _BIT_COUNT[np.ascontiguousarray(differing).view(np.uint8).reshape(-1, SEGMENTS)]
    order = (np.asarray(start).reshape(-1, 1) + np.arange(SEGMENTS)) % SEGMENTS
    chain = np.cumsum(np.take_along_axis(per_segment, np.broadcast_to(order, per_segment.shape), 1), axis=1)
    alive = np.flatnonzero((chain[:, :CHAIN] <= chain_budgets(max_distance)[:CHAIN]).all(axis=1))
    near = np.zeros(len(per_segment), bool)
    near[alive] = per_segment[alive].sum(axis=1) <= max_distance
    return near


def _dense_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is connected among many fingerprints of one bucket, one fewer than members: each
    step takes all neighbours of a fingerprint out of the rest, so copies of one text cost few steps."""
    rest = prints
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = np.bitwise_count(np.bitwise_xor(rest, one)) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                front.extend(found)
                yield np.full(len(found), one), found


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints (LONG column ``fingerprint``, distinct) that connect all those within
    ``max_distance`` bits, directly or through others."""
    keys = equal_segments(max_distance)
    masks = [sum(255 << 8 * s for s in segments) for _, segments in keys]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    starts = np.array([start for start, _ in keys])
    bits = np.array(signed, np.int64)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            key = np.concatenate([kept[0], batch.column(0).to_numpy()])
            value = np.concatenate([kept[1], batch.column(1).to_numpy()])
            # The last bucket may go on in the next batch.
            bucket = np.flatnonzero(_changes(key, value))
            cut = bucket[-1] if len(bucket) else 0
            kept = key[cut:], value[cut:]
            yield from links(key[:cut], value[:cut])
        yield from links(*kept)

    def _changes(key, value):
        part = value & bits[key]
        return np.concatenate([[True], (key[1:] != key[:-1]) | (part[1:] != part[:-1])])[:len(key)]

    def links(key, value):
        if len(key) < 2:
            return
        first = np.flatnonzero(_changes(key, value))
        size = np.diff(np.append(first, len(key)))
        found = []
        small = np.repeat(size <= 32, size)
        number = np.repeat(np.arange(len(first)), size)
        for apart in range(1, min(32, int(size.max()))):
            at = np.flatnonzero(small[:-apart] & (number[:-apart] == number[apart:]))
            if not len(at):
                break
            near = at[linked(value[at], value[at + apart], starts[key[at]], max_distance)]
            found.append((value[near], value[near + apart]))
        for start, n in zip(first[size > 32], size[size > 32]):
            found += _dense_links(value[start:start + n], max_distance)
        a, b = (np.concatenate(x) for x in zip(*found)) if found else ((), ())
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    keyed = (prints.select(F.explode(F.array(*(F.struct(F.lit(i).alias("key"), F.col("fingerprint").bitwiseAND(F.lit(m))
                                                        .alias("part")) for i, m in enumerate(signed)))).alias("k"),
                           "fingerprint"))
    return (keyed.select("k.key", "k.part", "fingerprint").repartition("key", "part")
            .sortWithinPartitions("key", "part").select("key", "fingerprint")
            .mapInArrow(stream, "a long, b long").distinct())


def fingerprint_groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, first, group_size)`` for ``prints`` (fingerprint, doc_id, text_hash), several documents to a fingerprint: the document
    with the smallest id among those reachable over links (a struct of ``doc_id`` and ``text_hash``), and their
    number."""
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = prints.groupBy("fingerprint").agg(F.min(first).alias("first"), F.count("*").alias("copies"))
    links = fingerprint_links(nodes.select("fingerprint"), max_distance)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = nodes.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = joined.groupBy("component").agg(F.min("first").alias("first"), F.sum("copies").alias("group_size"))
    return joined.select("fingerprint", "component").join(groups, "component").drop("component")


def _prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The documents' fingerprints, written to the shared folder because several steps read them."""
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    path = run_dir(docs.sparkSession, "fingerprints")
    with_fingerprint(texts, "fingerprint", shingle_words).drop("text").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its id, its fingerprint in hexadecimal, and the smallest id and size of its group
    of near duplicates."""
    prints = _prints(docs, shingle_words)
    groups = fingerprint_groups(prints, max_distance)
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"), "group_size"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id."""
    first = fingerprint_groups(_prints(docs, shingle_words), max_distance).select("first.*").distinct()
    key = unused_name(docs, "text_hash")
    kept = first.select(F.col("text_hash").alias(key), F.col("doc_id").alias(unused_name(docs, "first_id")))
    # A text is in one group only, so its hash finds the row; rows repeated with the same id are one document.
    return (docs.withColumn(key, F.xxhash64(F.coalesce("text", F.lit("")))).join(kept, key)
            .where(F.col("doc_id").eqNullSafe(F.col(kept.columns[1]))).dropDuplicates([key]).select(*docs.columns))
