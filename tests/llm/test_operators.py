"""Operators on small made-up rows, odd ones included, against brute force, round trips or held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tidewater.llm import (chat, components, decontamination, exact_dedup, language, mixing, personal_data, quality,
                           simhash, substring_dedup, token_counts)

WORDS = "the of a river stone Mill runs over under green hills old bridge water flows past it, and. Then".split()


def made_up_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    shared = made_up_text(rng, 60)
    out = {i: made_up_text(rng, rng.randint(1, 120)) for i in range(40)}
    out |= {40: None, 41: "", 42: " \t\n", 43: out[1], 44: out[1], 45: f"{made_up_text(rng, 9)} {shared}",
            46: f"{shared} {made_up_text(rng, 30)}", 47: shared + " " + shared, 48: "ÉTÉ 日本", 49: made_up_text(rng, 9000)}
    out[50] = out[49] + " end"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string")


def test_chat_reads_back(spark):
    # Made-up turns; some hold the template's own control strings, escaped ones too.
    tricky = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", "", None, "<<SYS>><</SYS>>", "[ROLE]x[/ROLE]y[/TURN]"]
    rows = [(c, t, r, tricky[(c + t) % 6]) for c in range(6) for t, r in enumerate(["user", "assistant", "tool [/ROLE]", None])]
    segments = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for got in chat.conversation_digests(segments).collect():
        turns = [(r or "", x or "") for c, _, r, x in rows if c == got.conv_id]
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(turns[1][1].encode()).hexdigest()
        assert (got.n_turns, got.in_order) == (4, False)
    assert chat.conversation_digests(segments.limit(0)).count() == 0


def test_exact_duplicates(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = exact_dedup.drop_exact_copies(docs.union(docs), keep="smallest")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert kept.columns == docs.columns and exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_trie_spills_whole():
    rng, trie, want, got = random.Random(1), exact_dedup.RadixTrie(), {}, {}
    for _ in range(3000):
        key = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9)))
        want[key] = want.get(key, 0) + 1
        trie.insert(key, 1, int.__add__)
        if rng.random() < 0.01:
            for k, v in trie.pop_subtree():
                got[k] = got.get(k, 0) + v
    for k, v in trie.pop_all():
        got[k] = got.get(k, 0) + v
    assert got == want


def test_near_duplicates(docs, texts):
    prints = {i: simhash.simhash(t or "", 3) for i, t in texts.items()}
    parent = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], parent[i]) for i in texts}
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(parent.values())) and kept.columns == docs.columns


def test_fingerprint_links_lose_none(spark):
    rng = random.Random(2)
    prints = {0} | {rng.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:100]:
        for _ in range(6):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    found = {r.node: r.component for r in components.connected_components(simhash.fingerprint_links(frame, 3)).collect()}
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 3:
                assert found[signed[a]] == found[signed[b]]


@pytest.mark.parametrize("window", [35, 5, 70])
def test_repeated_passages(docs, texts, window):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen: dict[tuple, int] = {}
    for w in words.values():
        for a in range(len(w) - window + 1):
            seen[tuple(w[a:a + window])] = seen.get(tuple(w[a:a + window]), 0) + 1
    for row in substring_dedup.remove_repeated_passages(docs, window).collect():
        w = words[row.doc_id]
        covered = {a + j for a in range(len(w) - window + 1) if seen[tuple(w[a:a + window])] > 1 for j in range(window)}
        assert row.kept_text == b" ".join(x for i, x in enumerate(w) if i not in covered).decode()
        assert (row.n_words, row.n_removed) == (len(w), len(covered))


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = [" ", "  ", "\n", "a", "aaaa", "the", "ing", "'s", "23", "é", "日本", "<|endoftext|>", "=====", "x" * 30, "\r\n"]
    rng, library = random.Random(3), Tokenizer.from_file(path)
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(500)] + ["ab cd " * 30_000]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(made)] + [(-1, None)], "doc_id long, text string")
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(made)} | {-1: 0}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame, path).collect()} == want


def test_languages_and_spans():
    rng = random.Random(4)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(40))
    kinds = {"aa": ["ka", "mo", "ti"], "bb": ["ers", "und", "lich"], "ru": ["да", "не", "то"]}
    model = language.fit_on_texts({k: [make(p) for _ in range(20)] for k, p in kinds.items()})
    mixed = make(kinds["aa"]) + ". " + make(kinds["bb"])
    spans = list(model.spans([make(kinds["bb"]), None, "12 !", mixed, make(kinds["ru"])]))
    assert [[model.languages[s[2]] for s in found] for found in spans] == [["bb"], [], [], ["aa", "bb"], ["ru"]]
    assert spans[3][1][0] == mixed.index(".") + 2


def test_best_path_may_leave_out_the_language_with_the_highest_total():
    model = language.LanguageModel(["aa", "bb", "cc"], np.empty((0, 3)), np.empty((0, 3)))
    scores = np.array([[10.0, -30.0, 0.0], [-30.0, 10.0, 0.0]])
    assert model.path(scores, penalty=12.0).tolist() == [0, 1]
    assert model.path(scores, penalty=21.0).tolist() == [2, 2]


def test_quality_on_held_out_texts():
    rng = random.Random(6)
    good = [made_up_text(rng, 80) for _ in range(120)]
    bad = ["!! ".join(made_up_text(rng, 40).upper().split()) for _ in range(120)]
    model = quality.fit_on_texts(good[:80], bad[:80], 0.5)
    scores = model.scores(good[80:] + bad[80:] + [None, ""])
    assert ((scores[:80] > 0.5) == ([True] * 40 + [False] * 40)).all() and scores[80] == scores[81]
    assert quality.fit_on_texts([], [], 0.5).scores(["a"])[0] == 0.5


def test_quality_does_not_depend_on_length(spark):
    rng = random.Random(9)
    opening = made_up_text(rng, 500)[:2000]
    good = lambda n: made_up_text(rng, n)
    bad = lambda n: "!! ".join(made_up_text(rng, n).upper().split())
    # All texts open alike, so only what follows tells them apart.
    texts = [opening + (good if i % 2 else bad)(1500) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.fit_quality(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as label"))
    for n in (300, 3000, 100_000):
        high, low = model.scores([good(n), bad(n)])
        assert high > 0.9 and low < 0.1


def test_personal_data_rules_and_tagger():
    # Made-up addresses and numbers.
    text = "é a.b@c-d.org, 10.0.0.1 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (017) 555-7713 @x +12"
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.rule_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    rng = random.Random(7)
    sample = [f"{made_up_text(rng, 20)} +1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)} {made_up_text(rng, 9)} No. "
              f"{rng.randint(1, 99)}, see {made_up_text(rng, 20)}" for _ in range(200)]
    windows, tags = personal_data.training_windows(sample)
    tagger = personal_data.Tagger(len(personal_data.KINDS))
    tagger.train(windows, tags, steps=120)
    unseen = "water flows past 1 (412) 555-9917 under green hills"
    found = personal_data.tagged_spans([unseen, "no signs here", "hills, see 12 stones"], tagger)
    assert [unseen[a:b] for _, (_, a, b) in found[0]][:1] == ["1 (412) 555-9917"] and found[1:] == [[], []]


def test_tagger_gradient():
    rng = np.random.default_rng(0)
    tagger = personal_data.Tagger(1)
    windows, tags = rng.integers(1, 90, (3, 6)), np.array([[0, 1, 2, 2, 0, 0], [0, 0, 0, 1, 1, 2], [0] * 6])

    def likelihood() -> float:
        scores, _ = tagger._run(windows)
        move = tagger.weights["transitions"] + np.log(np.maximum(tagger.possible, 1e-300))
        total = 0.0
        for n in range(3):
            own = sum(scores[t, n, tags[n, t]] for t in range(6)) + sum(move[a, b] for a, b in zip(tags[n], tags[n, 1:]))
            forward = scores[0, n]
            for t in range(1, 6):
                forward = np.logaddexp.reduce(forward[:, None] + move, axis=0) + scores[t, n]
            total += own - np.logaddexp.reduce(forward)
        return total / 3

    gradient = tagger._gradient(windows, tags)
    for name, at in [("state", (0, 3, 5)), ("state", (1, 2, 40)), ("input", (1, windows[0, 2], 7)), ("output", (0, 1, 2)), ("transitions", (1, 2))]:
        values = []
        for change in (1e-5, -2e-5):
            tagger.weights[name][at] += change
            values.append(likelihood())
        tagger.weights[name][at] += 1e-5
        assert abs((values[0] - values[1]) / 2e-5 - gradient[name][at]) < 1e-5


def test_benchmark_passages(spark, docs, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = {1: " ".join(texts[46].split()[5:30]), 2: "ÉTÉ", 3: None, 4: "green, hills", 5: " ".join(texts[49].split()[-12:])}
    windows: dict[tuple, set] = {}
    for i, t in items.items():
        w = words(t)
        for a in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[a:a + min(10, len(w))]), set()).add(i)
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.find_passages(docs, frame).collect()
    assert len(got) == len(texts)
    for row in got:
        w, covered, hit = words(texts[row.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if found := windows.get(tuple(w[a:a + n])):
                    covered |= set(range(a, a + n))
                    hit |= found
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(w), len(covered), hit)
    assert decontamination.find_passages(docs.union(docs), frame.limit(0)).count() == 2 * len(texts)


def test_benchmark_items_without_an_id_count(spark):
    words = [f"word{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words[:20])), (2, " ".join(words[20:])), (3, "none of it")], "doc_id long, text string")
    frame = spark.createDataFrame([(None, " ".join(words[3:15])), (None, "word25 word26"), (7, " ".join(words[4:16]))],
                                  "item_id long, text string")
    got = {r.doc_id: (r.n_hit, set(r["items"])) for r in decontamination.find_passages(docs, frame).collect()}
    assert got == {1: (13, {None, 7}), 2: (2, {None}), 3: (0, set())}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, frame).collect()] == [3]


def test_benchmark_passages_that_match_everywhere(spark):
    rng = random.Random(3)
    copied = " ".join(f"w{rng.randint(0, 10 ** 6)}" for _ in range(100_000))
    docs = spark.createDataFrame([(1, "a " * 100_000), (2, copied + " end"), (3, "a a a b a a a a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a " * 300), (2, copied), (3, "a a a")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in decontamination.find_passages(docs, items).collect()}
    assert got == {1: (100_000, 100_000, {1, 3}), 2: (100_001, 100_000, {2}), 3: (8, 7, {3})}


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    make = lambda parts: " ".join(rng.choice(parts) for _ in range(30))
    kinds = {"x": ["ka", "mo", "ti"], "y": ["ers", "und", "lich"]}
    rows = [(i, "s", make(kinds["x" if i % 4 else "y"])) for i in range(200)] + [(7, "s", None), (7, "s", None), (None, None, "ka und")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    labelled = spark.createDataFrame([(i, make(kinds[k]), k) for i, k in enumerate("xy" * 30)], "id long, text string, domain string")
    got = mixing.mix_documents(docs, labelled, {"x": 0.2, "y": 0.8}).collect()
    share = sum(r.rate * r.tokens for r in got if r.domain == "y") / sum(r.rate * r.tokens for r in got)
    assert len(got) == len(rows) and abs(share - 0.8) < 0.01 and min(r.rate for r in got) >= 0
    with pytest.raises(ValueError):
        mixing.mix_documents(docs, labelled.limit(0), {"x": 1.0})
    with pytest.raises(ValueError):
        mixing.mix_documents(docs, labelled, {"x": 0.2, "y": 0.3, "z": 0.5})
    empty = mixing.mix_documents(docs.limit(0), labelled.limit(0), {"x": 1.0})
    assert empty.count() == 0 and empty.schema.names == mixing.mix_documents(docs, labelled, {"x": 1.0}).schema.names


def test_language_is_learned_from_whole_texts(spark):
    # Both languages begin alike; only what follows tells them apart.
    rows = [(i, "a b c d " * 400 + ("ka mo ti " if i % 2 else "ers und lich ") * 400, "x" if i % 2 else "y") for i in range(40)]
    labelled = spark.createDataFrame([*rows, (None, "ka", "x"), (99, None, "y"), (98, "mo", None)], "id long, text string, lang string")
    model = language.fit_languages(labelled)
    docs = spark.createDataFrame([(1, "ti mo ka mo"), (2, "und lich ers und"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()} == {1: "x", 2: "y", 3: "und"}
    nothing = language.fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_spans_cut_by_windows_are_joined():
    first, middle, last = (3, 10, 96, 0.9, False, True), (3, 48, 144, 0.7, True, True), (3, 96, 150, 0.8, True, False)
    assert personal_data._joined([last, middle, first]) == [(3, 10, 150, 0.7, False, False)]
    assert personal_data._joined([first, (0, *last[1:]), (3, 200, 210, 0.9, True, False)]) == []
    # Spans that overlap a likelier one, or one of the rules, are left out, however many there are.
    added = [(0.9, (0, 10 * i, 10 * i + 5)) for i in range(50_000)] + [(0.8, (1, 10 * i + 4, 10 * i + 8)) for i in range(50_000)]
    assert personal_data.all_spans([(2, 0, 12)], added) == [*(s for _, s in added[2:50_000]), (1, 14, 18), (2, 0, 12)]


def test_personal_data_equals_plain_expressions(spark):
    rng = random.Random(6)
    # Made-up strings of the characters that addresses and numbers are made of.
    texts = {i: "".join(rng.choice("a1 2+3.4@-5 (6)7 0é".replace(" ", " " * rng.randint(0, 2))) for _ in range(rng.randint(0, 400))) for i in range(80)}
    texts |= {80: None, 81: "", 82: "x@y.zz 1.2.3.4 4111 1111 1111 1111 +49 (30) 1234567", 83: "1.2.3.999"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits_of = lambda t: re.sub("[^0-9]", "", t)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits_of(t)) <= 19 and luhn(digits_of(t))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits_of(t)) <= 15)]
    for row in personal_data.find_personal_data(docs, personal_data.fit_tagger(docs)).collect():
        found = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, good in kinds for m in re.finditer(pattern, texts[row.doc_id] or "") if good(m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert set(found) <= set(row.spans.split(",") if row.spans else [])


def test_mixing_hashes_a_text_once(spark):
    docs = spark.createDataFrame([(1, "s", "one two")], "doc_id long, source string, text string")
    weights = spark.range(mixing.BUCKETS).selectExpr("cast(id as int) bucket", "0.0D w0")
    plan = mixing.domain_posteriors(docs, (["x"], [0.0], weights))._jdf.queryExecution().optimizedPlan().toString()
    above_words, below = plan.split("Generate posexplode")
    assert "xxhash64(coalesce(text" not in above_words and "xxhash64(coalesce(text" in below
