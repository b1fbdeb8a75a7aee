"""Words that keep company: frequent phrases of a language, scored by how much of their parts' use they make up.

Frequent phrases are mined as Toivonen proposed. A sample of the texts proposes phrases at a lowered threshold. A pass over all texts
then counts the proposed phrases and their negative border, which is every other phrase whose parts (the phrase without its last
and without its first word) are all proposed. Most of these are rare, so this pass adds up by the phrases' hashes alone. The next one
counts, by phrase and exactly, those whose hash is frequent. Where the border turned out frequent, longer phrases may have been missed;
the same pass expands it by every phrase not counted yet whose parts are frequent or not counted yet either. As it goes on from
its own phrases, whatever their counts will be, nothing is left for another pass. The result is exact whatever the sample held.

What is proposed and what is frequent is told to the tasks by bitmaps of fixed size over the hashes. Phrases that share a bit or a
hash are counted in vain at worst, since a phrase is counted everywhere or nowhere. Counts are added up in blocks of text,
in tasks and then by phrase, so no frequent phrase or language gathers rows anywhere.

Texts are in lower case (A to Z only) and end phrases at ``. , ; : ! ?`` and line breaks; words are what stands between spaces and
tabs. Null texts have no words, null languages count as ``und``, repeated rows count each time, and an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import run_dir

#: Different hashes of phrases, a power of two.
HASHES = 1 << 40
#: Bits of a bitmap over the hashes, a power of two up to theirs: 16 MiB, sent to every task.
FILTER_BITS = 1 << 27
BITMAP_BITS = 8 * 4096
#: Text that a task counts at once.
BLOCK_BYTES = 4 << 20

_BREAK, _SPACE = 10, 32
_FOLD = bytes(_BREAK if c in b".,;:!?\n\v\f\r" else _SPACE if c in b" \t" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_HASH_COUNTS = pa.schema([("code", pa.int64()), ("count", pa.int64())])
_COUNTS = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("count", pa.int64())])


def _split(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of a folded text, and for each the number of phrase breaks before it."""
    chars = np.frombuffer(text, np.uint8)
    breaks = chars == _BREAK
    inside = np.zeros(len(chars) + 2, bool)
    inside[1:-1] = ~(breaks | (chars == _SPACE))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(chars[inside[1:-1]])])
    return words, np.searchsorted(np.flatnonzero(breaks), starts)


class PhraseCounter:
    """Finds the phrases of up to ``longest`` words to count in a block of text.

    The first pass takes those whose parts are all in the bitmap ``proposed`` (without it, all phrases). The second, with the bitmap
    ``frequent`` of what the first has found, takes the found ones, and all that the first has left out though their parts may be
    frequent: they were found, or left out too."""

    def __init__(self, longest: int, proposed: np.ndarray | None = None, frequent: np.ndarray | None = None):
        self.longest, self.proposed, self.frequent = longest, proposed, frequent

    def by_hash(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Counts for the first pass."""
        for _, at, codes, *_ in self._places(lang, text):
            # Short hashes in order, since many rows of them are shuffled.
            distinct, counts = np.unique(codes[at] & np.uint64(HASHES - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], schema=_HASH_COUNTS)

    def by_phrase(self, lang: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Counts for the second pass, and the number of all words as the phrase of no words."""
        for n, at, _, ids, known in self._places(lang, text):
            if n == 1:
                yield _counts(lang, 0, pa.array([""]), np.array([len(ids)]))
            example, counts = _distinct(ids, at, n, len(known))
            parts = [known.take(pa.array(ids[example + i])) for i in range(n)]
            yield _counts(lang, n, pc.binary_join_element_wise(*parts, " "), counts)

    def _places(self, lang: str, text: bytes) -> Iterator[tuple]:
        """For each length: where the phrases start, the hashes of all phrases of that length, the numbers of the words, and the words."""
        words, pieces = _split(text)
        if not len(words):
            return
        encoded = words.dictionary_encode()
        known, ids = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        seed = xxhash.xxh3_64_intdigest(lang)
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in known.to_pylist()], np.uint64)[ids]
        # By where a phrase starts: whether the first pass takes it, and whether it may be frequent.
        codes, first, possible = hashes, np.ones(len(ids), bool), None
        for n in range(1, self.longest + 1):
            left_out = np.zeros(len(first), bool)
            if n > 1:
                whole = pieces[:-n + 1] == pieces[n - 1:]
                proposed = _in_bitmap(self.proposed, codes, first)
                first = whole & proposed[:-1] & proposed[1:]
                left_out = whole & possible[:-1] & possible[1:] & ~first
                codes = _extend(codes[:-1], hashes[n - 1:])
            possible = left_out | _in_bitmap(self.frequent, codes, first)
            yield n, np.flatnonzero(first if self.frequent is None else possible), codes, ids, known


def _distinct(ids: np.ndarray, at: np.ndarray, n: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases of ``n`` words that start at ``at``: a place of each different one, and how often it occurs."""
    numbers, limit = ids[at], words
    for i in range(1, n):
        if limit * words >= 1 << 63:
            numbers, distinct = pd.factorize(numbers)
            limit = len(distinct)
        numbers, limit = numbers * words + ids[at + i], limit * words
    numbers, distinct = pd.factorize(numbers)
    example = np.empty(len(distinct), np.int64)
    example[numbers] = at
    return example, np.bincount(numbers)


def _extend(codes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    mixed = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    return mixed ^ (mixed >> np.uint64(32))


def _in_bitmap(bitmap: np.ndarray | None, codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the phrases ``among`` have their bit set."""
    if bitmap is None:
        return among
    out = among.copy()
    bit = codes[among] & np.uint64(8 * len(bitmap) - 1)
    out[among] = (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def _counts(lang: str, n: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(counts)), pa.array(np.full(len(counts), n, np.int32)), phrases, pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, schema=_COUNTS)


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[str, bytes]]:
    """The folded texts of each language in blocks; a text longer than a block is cut where a phrase ends."""
    pending, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            folded, start = (text or "").encode().translate(_FOLD), 0
            while start < len(folded):
                end = folded.find(b"\n", start + block_bytes)
                end = len(folded) if end < 0 else end
                pending[lang].append(folded[start:end])
                size, start = size + end - start, end
                if size >= block_bytes:
                    yield from ((k, b"\n".join(v)) for k, v in pending.items())
                    pending, size = defaultdict(list), 0
    yield from ((k, b"\n".join(v)) for k, v in pending.items())


def count_phrases(texts: DataFrame, longest: int, proposed: np.ndarray | None = None, frequent: np.ndarray | None = None,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Counts over ``texts`` (lang, text) of what :class:`PhraseCounter` takes: by hash (``code``) in the first pass, by phrase in the second."""
    bitmaps = texts.sparkSession.sparkContext.broadcast((proposed, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(longest, *bitmaps.value)
        for lang, text in _blocks(batches, block_bytes):
            yield from counter.by_hash(lang, text) if counter.frequent is None else counter.by_phrase(lang, text)

    keys = "code long" if frequent is None else "lang string, words int, phrase string"
    counted = texts.select("lang", "text").mapInArrow(count, f"{keys}, count long")
    return counted.groupBy(*counted.columns[:-1]).agg(F.sum("count").alias("count"))


def phrase_bitmap(phrases: DataFrame, bits: int) -> np.ndarray:
    """The bitmap of ``phrases`` by their ``code``: built in the tasks, and ``bits`` / 8 bytes on the driver whatever their number."""
    bit = F.col("code") % bits
    parts = (phrases.select((bit / BITMAP_BITS).cast("int").alias("part"), (bit % BITMAP_BITS).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.collect():
        out[row.part * BITMAP_BITS // 8:][:BITMAP_BITS // 8] = np.frombuffer(row.bitmap, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, sample_share: float = 0.0625, filter_bits: int = FILTER_BITS,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times or more in a language of ``docs`` (lang, text and any columns
    that tell rows apart): ``lang``, ``words``, ``phrase``, ``count``. The row with no words counts all of the language.

    The result is written to the shared folder, so that what follows doesn't count again."""
    spark, path = docs.sparkSession, f"{run_dir(docs.sparkSession, 'phrases')}/frequent"
    texts = docs.withColumn("lang", F.coalesce("lang", F.lit("und")))
    picked = texts.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 20)) < int(sample_share * (1 << 20)))
    likely = max(2, math.ceil(0.4 * sample_share * min_count))
    proposed = phrase_bitmap(count_phrases(picked, longest - 1, block_bytes=block_bytes).where(F.col("count") >= likely), filter_bits)
    frequent = phrase_bitmap(count_phrases(texts, longest, proposed, block_bytes=block_bytes).where(F.col("count") >= min_count), filter_bits)
    exact = count_phrases(texts, longest, proposed, frequent, block_bytes)
    exact.where((F.col("words") == 0) | (F.col("count") >= min_count)).write.parquet(path)
    return spark.read.parquet(path)


def _contained(phrase: str, words: str) -> Column:
    """All phrases of two words or more within ``phrase``, without itself."""
    return F.expr(f"""
        flatten(transform(sequence(2, {words} - 1), n -> transform(sequence(1, {words} - n + 1),
            i -> array_join(slice(split({phrase}, ' '), i, n), ' '))))""")


def score_phrases(frequent: DataFrame, redundant_share: int = 80) -> DataFrame:
    """The phrases of two words or more in ``frequent`` with their ``score``: the count, in millionths of the mean count of the phrase's
    two parts, at the cut where that is lowest (the first such). ``first_count`` and ``rest_count`` are those of the parts. Phrases within a
    longer one that makes up ``redundant_share`` percent of their count or more are left out."""
    phrases = frequent.where("words > 1")
    parts = frequent.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("first"), F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"))
    for side in ("first", "rest"):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "part_count": f"{side}_count"}), ["lang", side])
    # Decimals, since the products can pass 64 bits.
    score = F.expr("2000000 * cast(count as decimal(20)) div (cast(first_count as decimal(20)) + cast(rest_count as decimal(20)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "count")
              .agg(F.min(F.struct("score", "cut", "first_count", "rest_count")).alias("best")))
    inside = (phrases.where("words > 2").select("lang", F.explode(_contained("phrase", "words")).alias("phrase"), F.col("count").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    redundant = F.expr(f"100 * cast(longer as decimal(20)) >= {redundant_share} * cast(count as decimal(20))")
    return (scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(redundant, F.lit(False)))
            .select("lang", "phrase", "count", "best.score", "best.first_count", "best.rest_count"))


def top_collocations(docs: DataFrame, top: int = 2000, **mining) -> DataFrame:
    """The ``top`` best-scored phrases of every language with their ``rank`` and the language's ``total_words``; ties go to the more
    frequent phrase, then to the first in the order of their bytes. ``mining`` goes to :func:`frequent_phrases`."""
    frequent = frequent_phrases(docs, **mining)
    best = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    ranked = score_phrases(frequent).withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # Groups of phrases are ranked first, so that no task sorts all phrases of a large language.
    for keys in (["lang", "group"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    totals = frequent.where("words = 0").select("lang", F.col("count").alias("total_words"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "count", "first_count", "rest_count",
                                              "total_words", "score")
