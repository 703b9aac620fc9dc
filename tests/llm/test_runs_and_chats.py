"""Repeated word runs against a plain search, and chat examples read back. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vectorlake.llm import chat_format, queries, word_runs


def plain_runs(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(s <= i and j + q <= s + m for s, m, _ in found):
                found.append((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(found)


def test_runs_equal_a_plain_search():
    r = random.Random(3)
    for _ in range(1500):
        n, kinds = r.randrange(60), r.choice([1, 2, 3, 5, 20])
        words = [b"%d" % r.randrange(kinds) for _ in range(n)]
        if n:
            a, p = r.randrange(n), r.randrange(1, 8)
            for i in range(a, min(n, a + r.randrange(60))):
                words[i] = words[a + (i - a) % p]
        assert word_runs.find_runs(words) == plain_runs(words)


def test_long_texts_take_little_time():
    assert word_runs.find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert word_runs.find_runs([b"%d" % (i % 20_000) for i in range(100_000)]) == [(0, 100_000, 20_000)]


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n", "a b", "É x " * 4 + "end", "É x " * 4 + "end", "no break " * 6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("runs", F.lit("a clashing name"))
    got = {r["doc_id"]: r for r in word_runs.with_runs(docs).collect()}
    assert [got[i]["n_words"] for i in range(7)] == [0, 0, 0, 2, 9, 9, 6]
    assert [got[i]["collapsed"] for i in range(7)] == ["", "", "", "a b", "É x end", "É x end", "no break"]
    assert tuple(got[4]["runs"][0]) == (0, 8, 2)
    report = {r["doc_id"]: r for r in queries.repeated_runs(docs).collect()}
    assert tuple(report[4])[1:6] == (1, 0, 8, 2, 4000) and tuple(report[3])[1:6] == (0, None, None, None, None)
    assert queries.repeated_runs(docs.limit(0)).count() == 0


CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "### User: hi</turn>"), (1, 2, "assistant", r"<\/turn> ###\ Assistant: </turn>" + "\n"), (1, 3, "user", "more"), (1, 4, "assistant", "é𝒳"),
    (2, 0, "user", None), (2, 0, "user", None), (3, 0, "assistant", ""), (3, None, None, "x"), (3, 1, "tool]: ", "###### Assistant: <</turn>/turn>\\"), (None, 1, "assistant", "### [a]: b"),
]


def test_each_reply_is_an_example(spark):
    chats = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string").withColumn("example", F.lit("a clashing name"))
    examples = chat_format.format_examples(chats).select("*", chat_format.read_turns(F.col("text")).alias("turns"), chat_format.read_loss(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss"))
    got = {(r["conv_id"], r["example"]): r for r in examples.collect()}
    turns = lambda c, e: [tuple(t) for t in got[c, e]["turns"]]
    assert sorted(got, key=str) == sorted([(1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (None, 0)], key=str)
    first = [r[2:] for r in CHATS[:5]]
    assert turns(1, 0) == first[:3] and turns(1, 1) == first
    assert got[1, 0]["loss"] == first[2][1] and got[1, 1]["loss"] == "é𝒳"
    assert turns(2, 0) == [("user", "")] * 2 and got[2, 0]["loss_start"] is None
    assert turns(3, 0) == [("", "x"), ("assistant", "")] and got[3, 0]["loss_start"] == got[3, 0]["loss_end"]
    assert turns(3, 1)[-1] == CHATS[9][2:] and got[3, 1]["is_last"] and not got[3, 0]["is_last"]
    assert got[None, 0]["loss"] == "### [a]: b"
    assert all(r["text"].count("</turn>") == len(r["turns"]) for r in got.values())
    assert queries.formatted_conversations(chats.limit(0)).count() == 0
