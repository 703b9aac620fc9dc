"""Near-duplicate groups against all pairs of small tables."""

from __future__ import annotations

import random

import pytest

from vectorlake.llm import near_duplicates
from vectorlake.llm.near_duplicates import Rule, group_near_duplicates


def plain_groups(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = words.copy()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_groups(spark, monkeypatch, small_blocks):
    if small_blocks:  # as if the groups were too large for one task
        monkeypatch.setattr(near_duplicates, "BUCKET_NODES", 4)
        monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (60, 200, 90)]
    texts = [None, "", "  ", "one two", "ONE two", "one two three", "É x y", "é x y"]
    texts += [edited(rng, rng.choice(base), rng.randrange(7)) for _ in range(90)]
    texts += texts[-5:]
    docs = dict(enumerate(texts))
    found = group_near_duplicates(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"), rule=Rule(width=3, percent=85))
    assert {r["id"]: tuple(r)[1:] for r in found.collect()} == plain_groups(docs, 3, 85)


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words are here now"), (None, "a b c d e f"), (None, "only without an id"), (2, "other words are here now")]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_pruning_keeps_pairs_at_the_threshold():
    rule = Rule(width=3, percent=85)
    for seen, least in near_duplicates.fewest_matches(rule):
        assert 0.5 * seen < least < 0.85 * seen or seen < 40
