"""The languages of a text, span by span.

A model holds the frequencies of letter triples for each language, learned from a bounded sample of labelled texts, and the
scripts each language is written in. For a text, every word gets a score for each language whose script it is written in;
the best sequence of languages, with a penalty for each switch (Viterbi), splits the text into spans. The text's
language is the one with the most letters, and its score their share.

A null text, or one without letters, is ``und`` with score 0. Words in a script that no known language uses may be
any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sampling import sample_by_id

#: First and last code points of scripts; letters outside them are of script 0.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)], "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)], "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "han": [(0x3400, 0x9FFF)],
}
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
BLOCK_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """0 for code points that aren't letters, else 1 plus the number of their script."""
    table = np.array([chr(c).isalpha() for c in range(0x110000)], np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            table[first:last + 1] *= number + 1
    return table


@dataclass(frozen=True)
class Words:
    """Letter triples of the words of some joined texts."""

    triples: np.ndarray
    first: np.ndarray  # of each word, its first triple
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray


def words_of(text: str) -> Words:
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32) if text else np.empty(0, np.uint32)
    kinds = _letters()[codes]
    letter = np.concatenate([[False], kinds > 0, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edges[::2], edges[1::2]
    padded = np.concatenate([[0], np.where(kinds > 0, codes, 0), [0]]).astype(np.uint32)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA6B)) ^ (padded[2:] * np.uint32(0xC2B2AE35))
    triples = ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16))[kinds > 0]
    first = np.concatenate([[0], np.cumsum(end - start)[:-1]]).astype(np.int64) if len(start) else start
    return Words(triples, first, start, end, kinds[start])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log frequency by triple and language
    allowed: np.ndarray  # by script and language

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.weights[words.triples], words.first, axis=0)
        return np.where(self.allowed[words.script], scores, scores - np.float32(1e4))

    def path(self, scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
        """The language of each word on the best path."""
        best = int(scores.sum(axis=0).argmax())
        # No stretch where another language gains more than half of what a switch costs: one language is the best path, since
        # n stretches in other languages take at least n - 1 switches, and one alone over the whole text gains nothing.
        gains = np.cumsum(scores - scores[:, best:best + 1], axis=0)
        before = np.minimum.accumulate(np.vstack([np.zeros(gains.shape[1]), gains[:-1]]), axis=0)
        if (gains - before).max() <= penalty / 2:
            return np.full(len(scores), best)
        value, origin = [0.0] * len(self.languages), []
        for row in scores.tolist():
            top = max(value)
            leader, switched = value.index(top), top - penalty
            origin.append([i if v >= switched else leader for i, v in enumerate(value)])
            value = [max(v, switched) + s for v, s in zip(value, row)]
        state, path = value.index(max(value)), np.empty(len(scores), np.int64)
        for at in range(len(scores) - 1, -1, -1):
            path[at] = state
            state = origin[at][state]
        return path

    def spans(self, texts: list[str | None]) -> Iterator[list[tuple[int, int, int, int]]]:
        """For each text its spans as (start, end, language's number, letters)."""
        block, size = [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size > BLOCK_CHARS:
                yield from self._block(block)
                block, size = [], 0
        yield from self._block(block)

    def _block(self, texts: list[str]) -> Iterator[list[tuple[int, int, int, int]]]:
        # Lower-casing may lengthen a text, so places are counted in the lower-cased one only to tell words apart.
        lowered = [t.lower() if len(t.lower()) == len(t) else "".join(c.lower()[:1] for c in t) for t in texts]
        words = words_of("\n".join(lowered))
        scores = self.word_scores(words) if len(words.start) else np.empty((0, len(self.languages)))
        offset = 0
        for text in texts:
            low, high = np.searchsorted(words.start, [offset, offset + len(text)])
            if low == high:
                yield []
            else:
                path = self.path(scores[low:high])
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1])
                letters = np.add.reduceat(words.end[low:high] - words.start[low:high], cuts)
                ends = np.append(cuts[1:], len(path)) - 1
                yield [(int(words.start[low + a]) - offset, int(words.end[low + b]) - offset, int(path[a]), int(n))
                       for a, b, n in zip(cuts, ends, letters)]
            offset += len(text) + 1


def fit_languages(labelled: DataFrame, sample_rows: int = 1000) -> LanguageModel:
    """Fit on ``labelled`` (id, text, lang): on at most ``sample_rows`` whole texts of each language, which ones depends on the id's hash alone.
    Their triples are counted where the texts are read, so only counts come to the driver. Without labelled texts, every text will
    be ``und``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                counts = count_letters(own)
                places = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array(places), pa.array(counts[places])],
                                                 names=["lang", "place", "n"])

    sample = sample_by_id(labelled.where("text is not null").select("id", "lang", "text"), sample_rows, by="lang")
    counted = sample.select("lang", "text").mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    found: dict[str, np.ndarray] = {}
    # A row for each bucket and script of each language at most.
    for row in counted.collect():
        found.setdefault(row.lang, np.zeros(BUCKETS + len(SCRIPTS) + 2, np.int64))[row.place] = row.n
    return fit_on_counts(found)


def count_letters(texts: list[str]) -> np.ndarray:
    """How often each triple occurs in ``texts``, then how many letters are of each script."""
    words = words_of("\n".join(texts))
    scripts = np.bincount(words.script, words.end - words.start, minlength=len(SCRIPTS) + 2)
    return np.concatenate([np.bincount(words.triples, minlength=BUCKETS), scripts]).astype(np.int64)


def fit_on_texts(texts: dict[str, list[str]]) -> LanguageModel:
    return fit_on_counts({language: count_letters(own) for language, own in texts.items()})


def fit_on_counts(found: dict[str, np.ndarray]) -> LanguageModel:
    """The model of languages with these results of :func:`count_letters`."""
    languages = sorted(found) or ["und"]
    both = np.column_stack([found.get(k, np.zeros(BUCKETS + len(SCRIPTS) + 2)) for k in languages]).astype(float)
    counts, scripts = both[:BUCKETS], both[BUCKETS:]
    smooth = 0.2
    weights = np.log((counts + smooth) / (counts.sum(axis=0) + smooth * BUCKETS))
    allowed = scripts > 0.01 * scripts.sum(axis=0)
    allowed[~allowed.any(axis=1)] = True
    return LanguageModel(languages, weights.astype(np.float32), allowed)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its id, main language, that language's share of letters, and all spans as
    ``start:end:language`` (code points, end exclusive), comma-joined."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, spans = [], [], []
            for found in model.spans(batch.column(1).to_pylist()):
                letters = [0] * len(model.languages)
                for _, _, k, n in found:
                    letters[k] += n
                top = max(letters)
                languages.append(model.languages[letters.index(top)] if found else "und")
                scores.append(top / sum(letters) if found else 0.0)
                spans.append(",".join(f"{a}:{b}:{model.languages[k]}" for a, b, k, _ in found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64()), pa.array(spans, pa.string())],
                                             names=["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(stream, f"doc_id {id_type}, lang_pred string, score double, spans string")
