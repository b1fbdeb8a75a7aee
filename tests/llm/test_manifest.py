"""The manifest against a plain tree of hashes, built and folded one leaf at a time."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.manifest import build_manifest, check_leaves, row_hash
from tidewater.session import run_dir


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str], at: int, now: str) -> tuple[str, str, str]:
    """The last node above ``nodes``, the siblings on the way from ``at``, and what ``now`` in its place folds into."""
    proof = ""
    while len(nodes) > 1:
        start = at // 8 * 8
        run = nodes[start:start + 8]
        proof += "".join(run[:at - start] + run[at - start + 1:])
        now = digest(*run[:at - start], now, *run[at - start + 1:])
        nodes, at = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], proof, now


@pytest.mark.parametrize("sizes", [{"en": 600, None: 9, "": 1, "de": 8, "fr": 65}, {"en": 1}, {"en": 70}, {str(i): 1 + i % 3 for i in range(75)}])
def test_equals_a_plain_tree(spark, sizes):
    rng, rows = random.Random(1), []
    for group, n in sizes.items():
        rows += [(i * 7 % 1009 if i else None, group, digest(str(i), str(group)), digest("changed", str(i)) if rng.random() < 0.3 else None) for i in range(n)]
    rows += rows[-1:]
    rows = [(i, g, leaf, now or leaf) for i, g, leaf, now in rows]
    rng.shuffle(rows)
    folder = run_dir(spark, "test-manifest")
    build_manifest(spark.createDataFrame(rows, "id long, group string, leaf string, now string"), folder)
    got = [tuple(r) for r in check_leaves(spark, folder).collect()]

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    subroots = [climb([r[2] for r in trees[g]], 0, "")[0] for g in groups]
    want = []
    for place, group in enumerate(groups):
        for at, (id_, _, leaf, now) in enumerate(trees[group]):
            subroot, proof, folded = climb([r[2] for r in trees[group]], at, now)
            root, above, folded = climb(subroots, place, folded)
            want.append((id_, leaf, subroot, root, proof + above, folded, now == leaf))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_row_hash_and_empty_table(spark):
    row = spark.createDataFrame([(5, None, "é:")], "a long, b string, c string").select(row_hash(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("1:5-3:é:")
    folder = run_dir(spark, "test-manifest")
    build_manifest(spark.createDataFrame([], "id long, group string, leaf string, now string"), folder)
    assert check_leaves(spark, folder).count() == 0
