"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from vectorlake.llm import phrases


def plain_ranking(rows, top, least, longest=3):
    count = defaultdict(Counter)
    total = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        ranked = []
        for p, a in found.items():
            if 100 * inside[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_ranking_equals_plain_counts(spark, data_dir, table, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 20_000)
    docs = spark.read.parquet(os.path.join(data_dir, table, "documents.parquet"))
    want = plain_ranking([tuple(r) for r in docs.select("text", "lang").collect()], 2000, phrases.MIN_COUNT)
    assert len(want) > 100
    assert sorted(tuple(r) for r in phrases.best_phrases(docs).collect()) == want


def test_odd_rows_and_longer_phrases(spark):
    # Made-up texts: repeated rows, breaks inside phrases, upper case, other white space.
    texts = [("New York City hall. New\tYORK city hall!", "en")] * 6 + [("new york, city hall", "en"), (None, "en"), ("", None), (" ,. ", "fr"), ("É a É a É a", None)] * 5 + [("a a a a a a", "xx")] * 3
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in texts], "text string, lang string, words int")
    frequent, totals = phrases.frequent_phrases(docs, longest=4)
    got = {(r["lang"], r["phrase"]): r["f"] for r in frequent.collect()}
    assert got["en", "new york city hall"] == 12 and got["en", "york city"] == 12 and got["en", "new york"] == 17
    assert got["xx", "a a a"] == 12 and got["und", "É a"] == 15 and got["und", "a É"] == 10
    assert {r["lang"]: r["n"] for r in totals.collect()} == {"en": 68, "und": 30, "xx": 18}
    assert sorted(r["phrase"] for r in phrases.whole_phrases(frequent).where("lang = 'en'").collect()) == ["new york city hall"]
    assert phrases.best_phrases(docs.limit(0)).count() == 0
