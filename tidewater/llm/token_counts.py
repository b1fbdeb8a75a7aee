"""Token counts of a byte-level BPE tokenizer, by a finite-state transducer compiled from its file.

A text's BPE tokens are the only sequence of tokens whose neighbours all hold together: no merge across their border
comes before a merge that made one of them. So the last token of every prefix of a text follows from the last tokens of
shorter prefixes, and a state that remembers those within reach is enough to read on. Each transition on a byte carries
the change in the number of tokens. States and transitions are compiled when first needed and then reused.

A text is cut where the tokenizer always cuts, before white space that follows other characters. What a chunk of text
does to the count is (text before its first cut, tokens between its cuts, text after its last cut); such maps compose
in any grouping, so long texts are counted chunk by chunk.

Null texts count as empty. Special tokens inside a text count as one token, as the library does by default.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE tokenizers split text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = regex.compile(r"(?<=\S)(?=\s)")
_SPACE = "".join(c for c in map(chr, range(1 << 16)) if regex.match(r"\s", c))
#: Text between two cuts: white space, then other characters.
STRETCHES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
CHUNK_CHARS = 1 << 16
#: Counts and token pairs remembered, and states kept, in each Python worker.
KEPT_ENTRIES = 1 << 20
KEPT_STATES = 1 << 14


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself where it is printable
    Latin-1, else the next free one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _State:
    """What must be known of the bytes read so far: ``tail``, their longest end that begins a longer token; for each place
    before and in it, the ``last`` token of the text up to there, and its ``counts`` less those of the whole text."""

    __slots__ = ("tail", "last", "counts", "moves")

    def __init__(self, tail: bytes, last: tuple, counts: tuple):
        self.tail, self.last, self.counts = tail, last, counts
        self.moves: dict[int, tuple[_State, int]] = {}


class CountingTransducer:
    """Reads bytes and counts the BPE tokens of what it has read."""

    def __init__(self, merges: list[tuple[bytes, bytes]], tokens: set[bytes]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        # The merge that made each token, with its parts.
        self.made = {}
        for i, (a, b) in enumerate(merges):
            self.made.setdefault(a + b, (i, a, b))
        self.tokens = tokens
        self.beginnings = {t[:n] for t in tokens for n in range(1, len(t))}
        self.start = _State(b"", (b"",), (0,))
        self._known: dict[tuple, _State] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[tuple[bytes, bool], list] = {}

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """The parts that stood at the token's right or left end while it was merged, each with the merge that
        took it in; the whole token stays for ever."""
        edge = self._edges.get((token, right))
        if edge is None:
            edge, part, taken = [(token, math.inf)], token, math.inf
            while part in self.made:
                taken, a, b = self.made[part]
                part = b if right else a
                edge.append((part, taken))
            self._edges[token, right] = edge
        return edge

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when they follow each other."""
        known = self._fits.get((left, right))
        if known is None:
            known = True
            for a, a_taken in self._edge(left, True):
                for b, b_taken in self._edge(right, False):
                    rank = self.rank.get((a, b))
                    if rank is not None and rank < a_taken and rank <= b_taken:
                        known = False
            if len(self._fits) > KEPT_ENTRIES:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def _read(self, state: _State, more: bytes) -> tuple[bytes, int, list, list]:
        """Read ``more``: the text from the state's tail on, where its longest end stands that begins a longer token, and the
        last tokens and counts for all its places."""
        text, last, counts, low = state.tail + more, list(state.last), list(state.counts), 0
        tokens, beginnings, known = self.tokens, self.beginnings, self._fits
        for end in range(len(state.tail) + 1, len(text) + 1):
            for at in range(low, end):
                token = text[at:end]
                if token in tokens:
                    before = last[at]
                    if not before or known.get((before, token)) or self.fits(before, token):
                        break
            last.append(token)
            counts.append(counts[at] + 1)
            while low < end and text[low:end] not in beginnings:
                low += 1
        return text, low, last, counts

    def _compile(self, state: _State, byte: int) -> tuple[_State, int]:
        """The next state and the change in tokens."""
        text, low, last, counts = self._read(state, bytes((byte,)))
        key = (text[low:], tuple(last[low:]), tuple(c - counts[-1] for c in counts[low:]))
        following = self._known.get(key)
        if following is None:
            following = self._known[key] = _State(*key)
        state.moves[byte] = following, counts[-1]
        return following, counts[-1]

    def count(self, piece: bytes) -> int:
        state, total = self.start, 0
        for at, byte in enumerate(piece):
            move = state.moves.get(byte)
            if move is None:
                if len(self._known) >= KEPT_STATES:
                    return total + self._read(state, piece[at:])[3][-1]
                move = self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


class _StretchCounts(dict):
    """Tokens by stretch, counted when first asked for."""

    def __init__(self, transducer: CountingTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, stretch: str) -> int:
        if len(self) > KEPT_ENTRIES:
            self.clear()
        # Letters after one space are a single piece.
        pieces = [stretch] if stretch[:1] == " " and stretch[1:].isalpha() else PIECES.findall(stretch)
        tokens = self[stretch] = sum(self.transducer.count(p.encode()) for p in pieces)
        return tokens


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the count: text that belongs to what comes before, tokens, and text left over. ``head`` is
    None in a chunk without a cut, which is all ``tail``."""

    head: str | None
    tokens: int
    tail: str


class TokenCounter:
    """Counts a text's tokens with the tokenizer of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre, model = spec["pre_tokenizer"], spec["model"]
        if (spec["normalizer"], pre["type"], pre["add_prefix_space"], model["type"]) != (None, "ByteLevel", False, "BPE"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")
        to_byte = byte_characters()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        special = [t["content"] for t in spec["added_tokens"]]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.special = regex.compile("|".join(regex.escape(s) for s in special)) if special else None
        self.transducer = CountingTransducer([(as_bytes(a), as_bytes(b)) for a, b in merges],
                                             {as_bytes(t) for t in model["vocab"] if t not in special})
        self._stretches = _StretchCounts(self.transducer)

    def _count(self, text: str) -> int:
        """Tokens of text that begins and ends at cuts."""
        return sum(map(self._stretches.__getitem__, STRETCHES.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = CUT.search(chunk)
        if first is None:
            return ChunkMap(None, 0, chunk)
        last = max(chunk.rfind(c) for c in " \n") if chunk[-1:] not in " \n" else -1
        last = last if last > first.start() and not chunk[last - 1].isspace() else first.start()
        return ChunkMap(chunk[:first.start()], self._count(chunk[first.start():last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if b.head is None:
            return self._joined(a, b.tail, 0, None)
        return self._joined(a, b.head, b.tokens, b.tail)

    def _joined(self, a: ChunkMap, middle: str, tokens: int, tail: str | None) -> ChunkMap:
        """``a``'s left-over text goes on with ``middle``, which the border may have cut anew."""
        met = self.chunk_map(a.tail + middle)
        head = a.head
        if met.head is None:
            open_tail = met.tail
        elif head is None:
            head, tokens, open_tail = met.head, tokens + met.tokens, met.tail
        else:
            tokens, open_tail = tokens + self._count(met.head) + met.tokens, met.tail
        if tail is None:
            return ChunkMap(head, a.tokens + tokens, open_tail)
        if head is None:
            return ChunkMap(open_tail, a.tokens + tokens, tail)
        return ChunkMap(head, a.tokens + tokens + self._count(open_tail), tail)

    def __call__(self, text: str) -> int:
        parts, specials = [text], 0
        if self.special and (specials := len(self.special.findall(text))):
            parts = self.special.split(text)
        return specials + sum(self._plain(p) for p in parts if p)

    def _plain(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self._count(text)
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self._count(whole.head or "") + whole.tokens + self._count(whole.tail)


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    """One compiled tokenizer for all tasks of a Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its id, UTF-8 bytes, tokens by the tokenizer file at path ``tokenizer`` (the
    same on every machine), and whether they exceed ``limit``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer)
        for batch in batches:
            tokens = pa.array([count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(stream, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
