"""Language, quality and likeness scores: held-out accuracy and plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlake.llm import language_id, lm_scoring, quality_model, queries
from vectorlake.llm.arrays import hashed_words, shingle_sets

SYLLABLES = {"xx": "ba be bi bo bu".split(), "yy": "ka ké ki ko ku".split(), "zz": "ma me mi mo mü".split()}


def invented(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_language_of_held_out_text(spark):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang, 30), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    model = language_id.train(spark.createDataFrame([*rows, (1000, None, "xx"), (1001, "text", None)], "doc_id int, text string, lang string"))
    tests = [(i, invented(rng, lang, 12), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    odd = [(900, None, "xx"), (901, "12 ... 34 ½ ²", "xx"), (902, "", None)]
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame([*tests, *odd], "doc_id int, text string, score string"), model).collect()}
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in tests]) > 0.95
    assert all(found[i]["lang_pred"] == "und" and not found[i]["accepted"] for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_no_labels():
    with pytest.raises(ValueError):
        language_id.fit([])
    with pytest.raises(ValueError):
        quality_model.grow(np.zeros((0, 3), np.float32), np.zeros(0))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.predicted_languages(spark, str(tmp_path)).count() == 0
    assert queries.quality_scores(spark, str(tmp_path)).count() == 0


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (1, "some text", None), (2, None, None)], "doc_id bigint, text string, lang string").withColumn("quality", F.lit(None).cast("int"))
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(docs, language_id.train(docs)).collect()} == {("und", 0.0)}
    described = quality_model.with_features(docs)
    assert [r["score"] for r in quality_model.with_score(described, quality_model.train(described)).collect()] == [0.5] * 3


def test_trees_learn_a_rule():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 4)).astype(np.float32)
    y = ((x[:, 1] > 0.4) & (x[:, 3] < 0.7)).astype(float)
    trees = quality_model.grow(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) >= 0.5) == (y[2000:] == 1)).mean() > 0.97


def test_features_of_odd_texts():
    x = quality_model.describe([None, "", " ", "a a a\na a a", "é" * 10])
    assert np.isfinite(x).all() and (x[0] == x[1]).all()


def test_word_hashes():
    texts = [None, "", "A b a", "x" * (3 << 20) + " y", " lead\x0btail ", "É é"]
    seen = {}
    for first, end, hashes, offsets in hashed_words(texts):
        sets, begin = shingle_sets(hashes, offsets, 2)
        for i in range(first, end):
            words = (texts[i] or "").encode().lower().split()
            mine = hashes[offsets[i - first] : offsets[i - first + 1]].tolist()
            assert len(mine) == len(words)
            for word, h in zip(words, mine, strict=True):
                assert seen.setdefault(word, h) == h
            assert begin[i - first + 1] - begin[i - first] == len(set(zip(words, words[1:], strict=False)) or words[:1])
    assert len(set(seen.values())) == len(seen)


def check_scores(spark, docs: dict[int, tuple[bool | None, str | None]], **options) -> None:
    """Compare the scores of ``docs`` (id -> target flag, text) with those of models that count whole words."""
    rows = [(i, flag, text) for i, (flag, text) in docs.items()]
    found = {r["id"]: r for r in lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id bigint, is_target boolean, text string"), **options).collect()}
    words = {i: ["", *(text or "").split()] for i, (_, text) in docs.items()}
    distinct = len({w for mine in words.values() for w in mine[1:]})

    def model(ids: list[int]) -> tuple[Counter, Counter, Counter]:
        return (Counter(w for i in ids for w in words[i][1:]), Counter(w for i in ids for w in words[i][:-1]), Counter(p for i in ids for p in zip(words[i], words[i][1:], strict=False)))

    models = [model([i for i in docs if docs[i][0]]), model(list(docs))]
    for i, mine in words.items():
        if len(mine) == 1:
            assert found[i]["tokens"] == 0 and found[i]["score"] is None
            continue
        _, own_before, own_pairs = model([i])
        losses = []
        for (single, before, pairs), inside in zip(models, (bool(docs[i][0]), True), strict=True):
            share = lambda w: lm_scoring.PRIOR * (single[w] + 1) / (single.total() + distinct)
            losses.append(-sum(math.log((pairs[a, b] - inside * own_pairs[a, b] + share(b)) / (before[a] - inside * own_before[a] + lm_scoring.PRIOR)) for a, b in zip(mine, mine[1:], strict=False)) / (len(mine) - 1))
        assert found[i]["score"] == pytest.approx(losses[0] - losses[1], abs=1e-4)


@pytest.mark.parametrize("hot_pair", [10_000_000, 15])
def test_likeness_scores(spark, hot_pair):
    rng = random.Random(4)
    docs = {i: (i % 3 == 0, invented(rng, "xx" if i % 3 == 0 else "yy", rng.randint(1, 60))) for i in range(60)} | {60: (None, None), 61: (True, "")}
    check_scores(spark, docs, hot_pair=hot_pair)


def test_words_with_similar_hashes_keep_their_own_counts(spark):
    names = [f"w{i}" for i in range(20_000)]
    hashes = np.concatenate([h for _, _, h, _ in hashed_words(names)]) >> np.uint64(44)
    order = np.argsort(hashes)
    twins = [(names[a], names[b]) for a, b in zip(order, order[1:], strict=False) if hashes[a] == hashes[b]][:20]
    assert len(twins) == 20
    docs = {i: (i % 2 == 0, " ".join(pair[i % 2] for pair in twins[i % 5 :])) for i in range(20)}
    check_scores(spark, docs)
