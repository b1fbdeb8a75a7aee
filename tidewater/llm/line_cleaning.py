"""Quality rules, line by line first: lines that aren't prose are removed, and a document that loses too much goes.

A line fails the first of these rules that applies to it:

- ``navigation``: a list of short items between bars, arrows or bullets, as menus and breadcrumbs are.
- ``boilerplate``: a short line with a phrase of licences, cookie notices and the like, or one that repeats an earlier line.
- ``punctuation``: no sentence ends anywhere in it, or marks make up too much of it.

Then the document is judged: it fails if it has too few words, if too many of its words stand in repeated three-word windows, or
if the removed lines held too many of its words. Documents are judged one by one, so there is no shuffle.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return. Null texts have no
words and fail; their cleaned text is null. Repeated rows are judged each for itself, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
RULES = ("navigation", "boilerplate", "punctuation")

_SEPARATOR = re.compile(r"[|»›>•·→](?!\S)")
_SENTENCE_END = re.compile(r"[.!?…。！？।؟][\"'”’»)\]]*(?:\s|$)")
_MARK = re.compile(r"[^\w\s]")
# Phrases of lines that sites and licences add to texts.
_BOILERPLATE = re.compile(
    r"all rights reserved|licen[sc]ed under|released under the|terms of (?:use|service)|privacy policy|cookie|©|\(c\) ?\d{4}|"
    r"enable javascript|subscribe to our|sign up for|click here|read more|share (?:this|on)|lorem ipsum|"
    r"alle rechte vorbehalten|datenschutzerklärung|tous droits réservés|todos los derechos reservados", re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of words unless said otherwise."""

    #: Average words between separators up to which a line is a menu.
    menu_item_words: float = 4.0
    #: Words up to which a line with a boilerplate phrase is nothing else.
    boilerplate_words: int = 20
    #: Marks (neither letters, digits nor white space) as a share of a line's characters without white space.
    mark_share: float = 0.25
    #: Words that a document needs.
    min_words: int = 50
    #: Words in repeated three-word windows, beyond which a document fails.
    max_repeated: float = 0.5
    #: Words in removed lines, beyond which a document fails.
    max_lost: float = 0.3

    def failed_rule(self, line: str, n_words: int, seen: set[str]) -> str | None:
        """The first rule that ``line``, of ``n_words`` words, fails."""
        separators = len(_SEPARATOR.findall(line))
        if separators >= 2 and n_words <= (self.menu_item_words + 1) * (separators + 1):
            return "navigation"
        if line in seen or n_words <= self.boilerplate_words and _BOILERPLATE.search(line):
            return "boilerplate"
        if not _SENTENCE_END.search(line):
            return "punctuation"
        if len(_MARK.findall(line)) > self.mark_share * sum(map(len, line.split())):
            return "punctuation"
        return None


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many of ``words`` stand in a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + size - max(start, covered)
            covered = start + size
    return total


def clean_text(text: str | None, rules: LineRules) -> dict:
    """The text without failing lines, what was counted in it, and whether the document passes."""
    text_, words = text or "", (text or "").encode().split()
    removed, kept_lines, seen, duplicates = dict.fromkeys(RULES, 0), [], set(), 0
    for line in text_.split("\n"):
        n_words = len(line.encode().split())
        rule = rules.failed_rule(line, n_words, seen) if n_words else None
        if n_words:
            duplicates += line in seen
            seen.add(line)
        if rule:
            removed[rule] += n_words
        else:
            kept_lines.append(line)
    n_words, repeats = len(words), repeated_words(words)
    base_failed = n_words < rules.min_words or repeats > rules.max_repeated * n_words
    return {
        "clean_text": None if text is None else "\n".join(kept_lines), "n_words": n_words,
        "word_chars": len(text_) - sum(map(text_.count, WHITE_SPACE)), "n_symbols": sum(map(text_.count, SYMBOLS)),
        "n_dup_lines": duplicates, "n_repeat_words": repeats, **{f"{r}_words": n for r, n in removed.items()},
        "base_failed": base_failed, "kept": not base_failed and sum(removed.values()) <= rules.max_lost * n_words}


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(f"{r}_words" for r in RULES))
_RESULT = pa.schema([("clean_text", pa.string()), *((c, pa.int64()) for c in _COUNTS), ("base_failed", pa.bool_()), ("kept", pa.bool_())])


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the text without failing lines, the document's counts, the words lost to each rule,
    whether the document's own rules fail, and whether it is kept."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([clean_text(t, rules) for t in batch.column(1).to_pylist()], schema=_RESULT)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], names=["id", *_RESULT.names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    cleaned = rows.mapInArrow(clean, f"id {rows.schema['id'].dataType.simpleString()}, clean_text string, {counts}, base_failed boolean, kept boolean")
    return cleaned.withColumnRenamed("id", id_col)
