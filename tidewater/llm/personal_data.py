"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed rules find what is written in the usual way. A character tagger (:mod:`tidewater.llm.tagger`), trained on the rules' own spans in
a bounded sample of texts and on common other spellings of them (a phone number without its plus sign, spaces around
an @), adds what the rules miss. It reads overlapping windows; spans cut by a window's edge are left to the next window, and
of overlapping ones the likeliest stays. The rules' spans always stay.

Every kind of span holds a digit or an @, so windows without either can't hold one and aren't read. Null texts count
as empty. Places are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sampling import sample_by_id
from tidewater.llm.tagger import WINDOW, Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
STRIDE = WINDOW // 2
MIN_CHANCE = 0.9

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, so only its first digit is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from their @ on, which takes time in proportion to the text whatever it holds."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything the fixed rules find, by kind, then place."""
    if not _SIGNS.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdecimal() for c in m[0]) <= 15]
    return found


def _other_spelling(kind: int, span: str, rng: np.random.Generator) -> str:
    """The same datum as people also write it, outside the fixed rules."""
    if kind == 0:
        return span.replace("@", " @ ")
    if kind == 1:
        return span.replace(".", " . ")
    if kind == 2:
        digits = re.sub("[^0-9]", "", span)
        return ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return span.lstrip("+") if rng.random() < 0.5 else "00" + span.lstrip("+")


def training_windows(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows around every digit or @ of ``texts`` and their tags; each span comes as it is and twice in another spelling."""
    rng, windows, tags = np.random.default_rng(seed), [], []

    def add(before: str, kind: int | None, span: str, after: str) -> None:
        text = (before + span + after)[:WINDOW]
        ids, own = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, np.int64)
        ids[:len(text)] = character_classes(text)
        if kind is not None:
            own[len(before):len(before) + len(span)] = 2 * kind + 2
            own[len(before)] = 2 * kind + 1
        windows.append(ids)
        tags.append(own)

    for text in texts:
        spans = rule_spans(text)
        for kind, start, end in spans:
            others = [s for s in spans if s != (kind, start, end)]
            right = min([end + WINDOW, *(a for _, a, _ in others if a >= end)])
            for other in (False, True, True) if end - start <= STRIDE else ():
                left = max([start - int(rng.integers(1, 48)), 0, *(b for _, _, b in others if b <= start)])
                span = text[start:end]
                add(text[left:start], kind, _other_spelling(kind, span, rng) if other else span, text[end:right])
        free = 0
        for m in _SIGNS.finditer(text):
            start, end = max(m.start() - 40, 0), m.start() + 56
            if m.start() >= free and not any(a < end and b > start for _, a, b in spans):
                add("", None, text[start:end], "")
                free = end
    return np.array(windows).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def fit_tagger(docs: DataFrame, sample_rows: int = 1500) -> Tagger | None:
    """A tagger trained on the rules' spans in at most ``sample_rows`` whole texts of ``docs`` (doc_id, text) with a digit or an @. The windows
    are cut where the texts are read, and only they come to the driver. None if the texts hold no spans."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text in zip(*(c.to_pylist() for c in batch.columns)):
                windows, tags = (x.astype(np.int16) for x in training_windows([text], place & 0xFFFF))
                yield pa.RecordBatch.from_pydict({"place": [place], "windows": [windows.tobytes()], "tags": [tags.tobytes()]})

    signed = (docs.select(F.col("doc_id").alias("id"), "text").where(F.regexp_like("text", F.lit("[0-9@]"))).withColumn("one", F.lit(1)))
    sample = sample_by_id(signed, sample_rows, by="one").select(F.xxhash64("id", "text").alias("place"), "text")
    found = sample.mapInArrow(cut, "place long, windows binary, tags binary").orderBy("place").collect()
    windows, tags = (np.frombuffer(b"".join(r[c] for r in found), np.int16).astype(np.int64).reshape(-1, WINDOW) for c in ("windows", "tags"))
    if not tags.any():
        return None
    tagger = Tagger(len(KINDS))
    tagger.train(windows, tags)
    return tagger


def _plausible(kind: int, span: str) -> bool:
    digits = re.sub("[^0-9]", "", span)
    if kind == 0:
        return "@" in span and "." in span
    if kind == 1:
        return span.count(".") == 3 and len(digits) >= 4
    if kind == 2:
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return 8 <= len(digits) <= 15


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[float, Span]]]:
    """What the tagger finds in each text, with its chance; the same span may come from two windows. Pieces of one kind that windows have
    cut are joined where they meet."""
    found: list[list] = [[] for _ in texts]
    pieces: list[list] = [[] for _ in texts]
    windows, places = [], []

    def decode() -> None:
        for (row, offset), spans in zip(places, tagger.decode(np.array(windows)) if windows else []):
            text = texts[row]
            for kind, start, end, chance in spans:
                before, after = start == 0 and offset > 0, end == WINDOW and offset + end < len(text)
                piece = (kind, offset + start, min(offset + end, len(text)), chance, before, after)
                (pieces if before or after else found)[row].append(piece)
        windows.clear()
        places.clear()

    for row, text in enumerate(texts):
        at = 0
        while m := _SIGNS.search(text, at):
            # All windows that hold this character, and on from there.
            number = m.start() // STRIDE
            for offset in {max(number - 1, at // STRIDE) * STRIDE, number * STRIDE}:
                ids, piece = np.zeros(WINDOW, np.int64), text[offset:offset + WINDOW]
                ids[:len(piece)] = character_classes(piece)
                windows.append(ids)
                places.append((row, offset))
            at = (number + 1) * STRIDE
            if len(windows) >= 512:
                decode()
    decode()
    spans = [[*whole, *_joined(cut)] for whole, cut in zip(found, pieces)]
    return [[(chance, (kind, start, end)) for kind, start, end, chance, *_ in own if chance >= MIN_CHANCE and _plausible(kind, text[start:end])]
            for own, text in zip(spans, texts)]


def _joined(pieces: list[tuple]) -> list[tuple]:
    """Whole spans from pieces (kind, start, end, chance, cut before, cut after) that overlap or touch; the least chance counts."""
    whole, last = [], None
    for piece in sorted(pieces):
        if last and piece[4] and last[5] and piece[0] == last[0] and piece[1] <= last[2]:
            piece = (*last[:2], max(last[2], piece[2]), min(last[3], piece[3]), last[4], piece[5])
        if not (piece[4] or piece[5]):
            whole.append(piece)
        last = piece
    return whole


def all_spans(base: list[Span], added: list[tuple[float, Span]]) -> list[Span]:
    """The rules' spans and, likeliest first, those of the tagger that overlap none taken before."""
    taken, covered = list(base), bytearray(max((s[2] for s in [*base, *(s for _, s in added)]), default=0))
    for _, start, end in base:
        covered[start:end] = b"\1" * (end - start)
    for _, (kind, start, end) in sorted(added, key=lambda x: (-x[0], x[1])):
        if covered.find(1, start, end) < 0:
            taken.append((kind, start, end))
            covered[start:end] = b"\1" * (end - start)
    return sorted(taken)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its id, how many spans of each kind the rules find, the SHA-256 of these spans, and all
    ``spans`` as ``kind:start:end``, comma-joined."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [rule_spans(t) for t in texts]
            added = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in base], pa.int64()) for k in range(len(KINDS))]
            digests = [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base]
            spans = [written(all_spans(b, a)) for b, a in zip(base, added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests), pa.array(spans, pa.string())],
                                             names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(stream, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")
