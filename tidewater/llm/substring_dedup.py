"""Removal of passages that occur more than once anywhere in a corpus.

A window is ``window`` consecutive words of one document. Every word covered by a window whose words also stand
elsewhere (in the same document or another) is removed; windows are judged on the input.

Windows are found level by level. A repeated window can only hold repeated parts, so the search starts with windows of
about half the length, and of these only with the one of smallest hash in each full window, which is the same wherever
the full window stands. Only where such a part is repeated are the windows around it extended to twice the length and
counted; nothing is left to extend where no part is repeated. For lengths above 64 words there are more levels.

Words are runs of characters other than ASCII white space, unchanged. Equal texts are searched once and counted as often
as they occur. Null and empty texts have no words. Documents that share an id keep rows of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 16
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def window_lengths(window: int) -> list[int]:
    """The lengths searched, each about twice the one before, up to ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class WindowHasher:
    """64-bit hashes of all windows of a word sequence, from sums that are carried along the text."""

    def __init__(self, base: int):
        self._base, self._inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, words: np.ndarray, length: int) -> np.ndarray:
        n = len(words)
        if len(self._powers) < n:
            with np.errstate(over="ignore"):
                self._powers = np.cumprod(np.append(np.uint64(1), np.full(2 * n, self._base)))
                self._inverses = np.cumprod(np.append(np.uint64(1), np.full(2 * n, self._inverse)))
        sums = np.append(np.uint64(0), np.cumsum(words * self._powers[:n]))
        return _mixed((sums[length:] - sums[:-length]) * self._inverses[:n - length + 1])


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    width, least = 1, values
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


class _Windows:
    """Parts of one text's windows at every level."""

    def __init__(self, window: int):
        self.window, self.lengths = window, window_lengths(window)
        self.hashers = [WindowHasher(b) for b in _BASES]

    def smallest_parts(self, words: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all parts of this level, and of the smallest in each full window."""
        parts = self.hashers[0](words, self.lengths[level])
        return parts, sliding_min(parts, self.window - self.lengths[level] + 1)

    def candidates(self, text: bytes, level: int, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Both hash halves of each place where a part of this level is the smallest of some full window, of those
        windows whose part of the level ``before`` is repeated."""
        words = word_hashes(text.split())
        if len(words) < self.window:
            return np.empty(0, np.uint64), np.empty(0, np.uint64)
        parts, smallest = self.smallest_parts(words, level)
        if before is not None:
            smallest = np.where(np.isin(self.smallest_parts(words, level - 1)[1], before), smallest, np.uint64(0))
        span = self.window - self.lengths[level] + 1
        edge = np.zeros(span - 1, np.uint64)
        largest_around = ~sliding_min(~np.concatenate([edge, smallest, edge]), span)
        chosen = np.flatnonzero(largest_around == parts)
        return parts[chosen], self.hashers[1](_mixed(words), self.lengths[level])[chosen]


def _level(texts: DataFrame, survivors: DataFrame | None, level: int, window: int) -> DataFrame:
    """(a, b, hash, size, n): how often each candidate part of ``level`` stands in each text."""

    extends = survivors is not None

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(window)
        for batch in batches:
            before = batch.column(4).to_pylist() if extends else None
            found = []
            for row, text in enumerate(batch.column(2)):
                repeated = None if before is None else np.array(before[row], np.int64).view(np.uint64)
                a, b = windows.candidates(text.as_py().encode(), level, repeated)
                if len(a):
                    order = np.lexsort((b, a))
                    a, b = a[order], b[order]
                    first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
                    found.append((a[first], b[first], np.full(len(first), row), np.diff(np.append(first, len(a)))))
            if found:
                a, b, row, n = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), batch.column(0).take(pa.array(row)),
                     batch.column(1).take(pa.array(row)), pa.array(n.astype(np.int64))],
                    names=["a", "b", "hash", "size", "n"])

    # All levels read the same columns, so Spark shuffles the texts once for all of them.
    columns = ["hash", "size", "text", "copies"]
    source = (texts.join(survivors, ["hash", "size"]).select(*columns, "parts") if extends
              else texts.select(*columns))
    found = source.mapInArrow(stream, "a long, b long, hash long, size int, n long")
    return found if level == len(window_lengths(window)) - 1 else found.withColumn("b", F.lit(0).cast("long"))


def _repeated(found: DataFrame) -> DataFrame:
    """(hash, size, parts): the parts of each text that stand at least twice in the corpus."""
    often = found.groupBy("a", "b").agg(F.sum("n").alias("total")).where("total > 1").select("a", "b")
    return found.join(often, ["a", "b"]).groupBy("hash", "size").agg(F.collect_list("a").alias("parts"))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its id, number of words, number of words removed, and ``kept_text``, the rest
    joined by single spaces, with its ``kept_sha256``. Only the columns that are used are shuffled."""
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    identity = [F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")]
    # Equal texts are one from here on; first() keeps one copy per task before the shuffle.
    texts = (source.select(*identity, "text").groupBy("hash", "size")
             .agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    survivors = None
    for level in range(len(window_lengths(window))):
        survivors = _repeated(_level(texts, survivors, level, window))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(window)
        for batch in batches:
            rows = []
            for text, copies, repeated in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                words = text.encode().split()
                covered = np.zeros(len(words), bool)
                if len(words) >= window and (copies > 1 or repeated):
                    if copies > 1:
                        covered[:] = True
                    else:
                        full = windows.smallest_parts(word_hashes(words), len(windows.lengths) - 1)[0]
                        hit = np.isin(full, np.array(repeated, np.int64).view(np.uint64)).astype(np.int64)
                        # A word is covered if any of the windows that reach it is repeated.
                        edges = np.zeros(len(words) + 1, np.int64)
                        edges[:len(hit)] += hit
                        edges[window:] -= hit
                        covered = np.cumsum(edges[:-1]) > 0
                kept = b" ".join(w for w, c in zip(words, covered) if not c)
                rows.append((len(words), int(covered.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            counts = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts],
                                                 names=["hash", "size", "n_words", "n_removed", "kept_text",
                                                        "kept_sha256"])

    cleaned = (texts.join(survivors, ["hash", "size"], "left").select("hash", "size", "text", "copies", "parts")
               .mapInArrow(stream, "hash long, size int, n_words long, n_removed long, kept_text string, kept_sha256 string"))
    return (source.select("doc_id", *identity).join(cleaned, ["hash", "size"])
            .select("doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"))
