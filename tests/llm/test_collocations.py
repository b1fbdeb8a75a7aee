"""Frequent phrases and their scores against plain counting on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm.collocations import score_phrases, top_collocations


def made_up_docs() -> list[tuple]:
    rng = random.Random(4)
    parts = ["the", "of", "mill", "old stone bridge", "river", "Été", "日本", "in spite of that", "a b", "x\x1cy", "run"]
    text = lambda n: "".join(rng.choice(parts) + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(n))
    rows = [(i, rng.choice(["en", "en", "en", "de", None, "und"]), text(rng.randint(0, 60))) for i in range(300)]
    return rows + [(900, "en", None), (901, "en", ""), (902, "fr", " \t.\n"), (None, "de", "of of of of of of of of"), rows[3], rows[3], (903, "en", text(4000))]


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts, totals = {}, Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


# A sample of nothing leaves every phrase to the further passes; a small bitmap makes phrases share bits.
@pytest.mark.parametrize("mining", [{}, {"sample_share": 0.0}, {"filter_bits": 1 << 15, "block_bytes": 500, "sample_share": 0.02}])
def test_equals_plain_counting(spark, mining):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {tuple(r) for r in top_collocations(docs, top=40, min_count=8, **mining).collect()}
    assert got == plain_collocations(rows, 8, 40) and len(got) > 60


def test_empty_table_and_huge_counts(spark):
    assert top_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    big = 6 * 10 ** 18
    rows = [("en", 1, "a", big), ("en", 1, "b", big), ("en", 2, "a b", big - 1)]
    (row,) = score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, count long")).collect()
    assert row.score == 2_000_000 * (big - 1) // (2 * big)
