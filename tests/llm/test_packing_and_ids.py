"""Packing, token ids and id matrices: exact round trips and bounds."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from vectorlake.llm import id_matrices, packing
from vectorlake.llm.tokens import Encoder, token_pieces

TEXTS = [None, "", "One two, three. It's", "a.b,c 3.5 ... x\ty\r\n .", "İ. Σ. ΑΣ, K. Á", "<|endoftext|> <|ENDOFTEXT|>", "long words " * 300]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying all placements."""
    best = len(lengths)

    def put(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {r for r in rooms if r >= lengths[i]}:
            at = rooms.index(r)
            put(i + 1, [*rooms[:at], r - lengths[i], *rooms[at + 1 :]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best


def test_plan_is_valid_and_close_to_the_best():
    rng = np.random.default_rng(5)
    extra = 0
    for _ in range(60):
        lengths = sorted(rng.integers(1, 21, 9).tolist(), reverse=True)
        counts = {n: lengths.count(n) for n in set(lengths)}
        slots, sequences = packing.plan_packing(counts, 20)
        places = defaultdict(list)
        for length, _, n, first, offset in slots.tolist():
            for s in range(first, first + n):
                places[s].append((offset, length))
        assert sorted((n for p in places.values() for _, n in p), reverse=True) == lengths and len(places) == sequences
        for p in places.values():
            ends = np.cumsum([0, *[n for _, n in sorted(p)]])
            assert [o for o, _ in sorted(p)] == ends[:-1].tolist() and ends[-1] <= 20
        extra += sequences - fewest(lengths, 20)
    assert extra <= 2


def test_fixed_sequences_are_never_worse():
    rng = np.random.default_rng(6)
    for _ in range(60):
        lengths = rng.integers(1, 21, 8).tolist()
        plan = packing._Plan({n: lengths.count(n) for n in set(lengths)}, 20)
        plan.reduce()
        rest = [n for n, c in plan.left.items() for _ in range(c)]
        assert plan.sequences + fewest(sorted(rest, reverse=True), 20) == fewest(sorted(lengths, reverse=True), 20)


def test_ids_equal_those_of_the_tokenizer(spark, tokenizer):
    encode = Encoder(tokenizer)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, length string")
    pieces = defaultdict(list)
    for r in token_pieces(docs, tokenizer, 100).orderBy("doc_id", "piece").collect():
        assert r["start"] == 100 * r["piece"] and r["length"] == len(r["ids"]) // 4
        pieces[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(TEXTS):
        assert pieces[i] == [*encode.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pack_places_repeated_rows(spark):
    rows = [(i % 7, 1 + i % 5) for i in range(900)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id int, length bigint"), 10).collect()
    assert sorted((r["doc_id"], r["length"]) for r in placed) == sorted(rows)
    taken = [(r["sequence_id"], r["offset"] + i) for r in placed for i in range(r["length"])]
    assert len(set(taken)) == len(taken) and len({s for s, _ in taken}) == -(-len(taken) // 10)
    assert packing.pack(spark.createDataFrame([], "doc_id int, length bigint"), 10).count() == 0


def test_id_matrices_hold_every_text(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = id_matrices.write_id_matrices(docs, tokenizer, 64).collect()
    encode, found = Encoder(tokenizer), {}
    for r in rows:
        file = np.load(r["path"].removeprefix("file:"))
        ends = file["lengths"][file["rows"][r["row"]] : file["rows"][r["row"] + 1]]
        places = id_matrices.positions(file["resets"], 64)[r["row"]]
        for s, a, b in zip(r["segments"], ends[:-1], ends[1:], strict=True):
            found[s["id"], s["piece"]] = file["ids"][r["row"], a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    for i, text in enumerate(TEXTS):
        ids = [*encode.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for p in range(-(-len(ids) // 64)) for x in found[i, p]] == ids


def test_tightest_room():
    tree = id_matrices.RoomTree(20)
    for room in (3, 7, 7, 12):
        tree.add(room, 1)
    assert [tree.tightest(n) for n in (1, 3, 4, 8, 13, 20)] == [3, 3, 7, 12, None, None]
