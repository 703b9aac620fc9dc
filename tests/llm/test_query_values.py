"""Every column of the document queries against plain Python, over whole small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from test_near_duplicate_groups import plain_groups

from vectorlake.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def sha(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def same(found, want, columns: int) -> None:
    assert sorted((str(tuple(r)[:columns]) for r in found.collect())) == sorted(map(str, want))


def test_near_duplicate_groups(spark, tables, docs):
    texts = dict(docs)
    texts = {i: t for i, t in texts.items() if sum(i == j for j, _ in docs) == 1}
    found = {r.doc_id: tuple(r)[1:4] for r in queries.near_duplicate_groups(spark, tables).collect()}
    if len(texts) == len(docs) <= 300:
        assert found == plain_groups(texts, 3, 85)
    assert set(found) == {i for i, _ in docs}


def test_benchmark_overlap(spark, tables, docs):
    pattern, lower = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    words = lambda t: pattern.findall((t or "").translate(lower))
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect():
        w = words(text)
        for a in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[a : a + 10])].add(str(item))
    sizes = {len(w) for w in windows}
    want = []
    for i, text in docs:
        mine, hit, items = words(text), set(), set()
        for n in sizes:
            for b in range(len(mine) - n + 1):
                if at := windows.get(tuple(mine[b : b + n])):
                    hit.update(range(b, b + n))
                    items |= at
        want.append((i, len(mine), len(hit), len(items), sha(sorted(items)), bool(hit)))
    same(queries.benchmark_overlap(spark, tables), want, 6)


def test_packed_documents(spark, tables, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, p, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for p, at in enumerate(range(0, len(ids), 4096))]
    rows = queries.packed_documents(spark, tables).collect()
    assert sorted(str((r.doc_id, r.piece, r.start, r.length, r.ids_crc32)) for r in rows) == sorted(map(str, want))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for p in places.values():
        ends = np.cumsum([0, *[n for _, n in sorted(p)]])
        assert [o for o, _ in sorted(p)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(places) <= -(-sum(r.length for r in rows) // 4096) + 1


def test_quality_verdicts(spark, tables, docs):
    want = []
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        at = defaultdict(list)
        for k in range(len(words) - 2):
            at[tuple(words[k : k + 3])].append(k)
        repeated = len({p + k for places in at.values() if len(places) > 1 for p in places for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), repeated, failed))
    found = queries.quality_verdicts(spark, tables)
    same(found, want, 7)
    assert found.where("kept and base_failed").count() == 0 and found.where("kept").count() > 0.5 * len(docs)


def test_archived_pages(spark, tables):
    pages = [(i, (html or "").encode()) for i, html in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()]
    first = {}
    for i, body in pages:
        if len(body) >= 1000 and i is not None:
            first[body] = max(i, first.get(body, i))
    want = []
    for i, body in pages:
        other = first.get(body, i)
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if other != i else "response", other if other != i else None))
    same(queries.archived_pages(spark, tables), want, 5)
