"""Line rules and document rules against plain counts on small made-up texts."""

from __future__ import annotations

import random
import re

from tidewater.llm.line_cleaning import LineRules, clean_documents, clean_text, repeated_words

PROSE = """The old river runs below a stone bridge and turns the mill of Ash before noon.
Farmers bring barley there in autumn, when the roads are dry enough for heavy carts.
By winter nobody crosses it, since ice breaks every wooden post along both banks.
Children then walk to school through the forest, an hour longer than in summer.
Their teacher waits with hot soup, and lessons start once all have eaten."""


def test_counts_equal_plain_ones(spark):
    rng = random.Random(2)
    # Made-up texts of few different words and odd white space.
    texts = {i: "".join(rng.choice(["a", "bé", "c#", "<d>", ".", "日本"]) + rng.choice([" ", "  ", "\t", "\n", "\r\n", "\v", " ", "\x1c"])
                        for _ in range(rng.randint(0, 120))) for i in range(60)}
    texts |= {60: None, 61: "", 62: " \n\t\n ", 63: "a b c " * 5000, 64: texts[3]}
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()], "doc_id long, text string, n_words string")
    got = clean_documents(docs.union(docs)).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) < 1000 else []
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == (len(covered) if windows or len(words) < 3 else len(words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert not (row.kept and row.base_failed) and (row.clean_text is None) == (texts[row.doc_id] is None)
    assert clean_documents(docs.limit(0)).count() == 0


def test_lines_go_and_prose_stays():
    rules = LineRules(max_lost=0.5)
    assert clean_text(PROSE, rules)["clean_text"] == PROSE and clean_text(PROSE, rules)["kept"]
    # Made-up lines of a web page around the prose.
    page = f"Home | News | About us | Contact\n{PROSE}\nAll rights reserved.\nthe end of the\nGo!! now!! or!! no!!\n{PROSE.splitlines()[0]}"
    found = clean_text(page, rules)
    assert found["clean_text"] == PROSE and found["kept"]
    assert (found["navigation_words"], found["boilerplate_words"], found["punctuation_words"]) == (8, 3 + 16, 4 + 4)


def test_documents_losing_too_much_go():
    menu = "\n".join(f"Item{i} | Page{i} | More{i} | Next{i}" for i in range(12))
    found = clean_text(f"{PROSE}\n{menu}", LineRules())
    assert (found["base_failed"], found["kept"], found["clean_text"]) == (False, False, PROSE)
    assert clean_text(f"{PROSE}\n{menu}", LineRules(max_lost=0.9))["kept"]


def test_repeated_words():
    assert repeated_words([b"x"] * 5) == 5
    assert repeated_words("a b c d a b c e".encode().split()) == 6
    assert repeated_words([]) == repeated_words([b"a", b"b"]) == 0
