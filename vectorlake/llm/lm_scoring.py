"""Score documents by how much better a target model predicts them than a background model.

Both models are bigram models over one shared vocabulary, trained on the
target documents and on all documents.  A document's score is its loss per
token under the target model minus that under the background model: the
lower, the more it reads like the target.  A document's own words are taken
out of both models before it is scored.

Words and word pairs are known by 64-bit hashes, so every word keeps its own
counts however large the corpus is.  Both grow with the corpus and stay on
the executors: each pair is sent, packed in arrays, to the task that counts
its second word, which works out that word's part of every loss.  Only corpus
totals and the counts of words and pairs too frequent for one task are sent
to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .arrays import U64, hashed_words, mix

START = U64(0)
PRIOR = 2.0
PAIRS_PER_PART = 1_000_000
HOT_WORD = 100_000
HOT_PAIR = 10_000_000
BUFFERED_PAIRS = 750_000
BUFFERED_WORDS = 2_000_000

Batches = Iterator[pa.RecordBatch]


def _texts(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """(row ids, target flags, owner, previous word, word, whether it ends its text) of groups of texts."""
    for batch in batches:
        ids, target = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        for first, end, words, offsets in hashed_words(x.as_py() for x in batch.column(2)):
            full = np.diff(offsets) > 0
            before = np.concatenate([[START], words[:-1]])[: len(words)]
            before[offsets[:-1][full]] = START
            last = np.zeros(len(words), bool)
            last[offsets[1:][full] - 1] = True
            yield ids[first:end], target[first:end], np.repeat(np.arange(end - first), np.diff(offsets)), before, words, last


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before) + words)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the row before."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for x in columns:
        fresh[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(fresh)


_WORD_COUNTS = ("every", "target", "every_last", "target_last")


def _count_words(batches: Batches) -> Batches:
    """Occurrences of each word, in all and in target texts, and how many of them end a text."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        words, kind = (np.concatenate(x) for x in zip(*held, strict=True))
        words, at = np.unique(words, return_inverse=True)
        plain, target, last, both = np.bincount(4 * at + kind, minlength=4 * len(words)).reshape(-1, 4).T
        counts = (plain + target + last + both, target + both, last + both, both)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)], names=["key", *_WORD_COUNTS])

    size = 0
    for _, target, owner, _, words, last in _texts(batches):
        held.append((words, target[owner] + 2 * last))
        size += len(words)
        if size >= BUFFERED_WORDS:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _count_hot_pairs(frequent: np.ndarray) -> Callable[[Batches], Batches]:
    """Occurrences of the pairs of ``frequent`` words, which are sorted."""

    def run(batches: Batches) -> Batches:
        for _, target, owner, before, words, _ in _texts(batches):
            hot = _find(frequent, before)[1] & _find(frequent, words)[1]
            keys, at = np.unique(_pairs(before[hot], words[hot]), return_inverse=True)
            counts = (np.bincount(at, minlength=len(keys)), np.bincount(at[target[owner[hot]]], minlength=len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, counts)], names=["key", "every", "target"])

    return run


@dataclass
class _Corpus:
    """Totals, and the counts of hot words and pairs; column 0 is the background, 1 the target."""

    tokens: np.ndarray
    texts: np.ndarray
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def pair_excess(self, pairs: np.ndarray, words: np.ndarray, own: np.ndarray, target: np.ndarray) -> np.ndarray:
        """What pairs that a document has ``own`` times add to its target loss minus its background loss.

        Pair counts are smoothed by the share of the second word, after the document's own are taken out.
        """
        share = PRIOR * (words + 1) / (self.tokens + self.distinct)
        return _excess(_others(pairs, own, target) + share, own)


def _others(counts: np.ndarray, own: np.ndarray, target: np.ndarray) -> np.ndarray:
    return counts - np.stack([own, own * target], 1)


def _excess(counts: np.ndarray, uses: np.ndarray) -> np.ndarray:
    every, target = np.log(counts).T
    return uses * (every - target)


def _context_excess(counts: np.ndarray, uses: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word adds to a document that goes on after it ``uses`` times."""
    return -_excess(_others(counts, uses, target) + PRIOR, uses)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, all lowest bytes first: small values leave runs of zeros, which compress well."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)


def _send_pairs(corpus, parts: int, hot_word: int) -> Callable[[Batches], Batches]:
    """Pack each document's pairs by the part that counts their second word.

    Pairs of a hot word are dealt over several parts.  What hot pairs, and hot
    words as previous ones, add to a loss is known here and goes along in
    ``known``.
    """

    def run(batches: Batches) -> Batches:
        from pyspark import TaskContext

        c = corpus.value
        deals = (c.word_counts[:, 0] // hot_word + 1).astype(U64)
        block = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, ...]] = []
        known: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            doc, dealt, word, pair, own, kind = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.lexsort((doc, dealt))
            doc, dealt, word, pair, own, kind = (x[order] for x in (doc, dealt, word, pair, own, kind))
            runs = _begins(dealt)
            sizes = np.diff(runs, append=len(dealt))
            part = (((dealt[runs] >> U64(32)) * U64(parts)) >> U64(32)).astype(np.int64)
            first = _begins(part) if len(part) else np.zeros(1, np.int64)
            there = part[first] if len(part) else first
            of_runs = [slice(a, b) for a, b in zip(first, [*first[1:], len(runs)], strict=True)]
            edges = np.append(runs, len(dealt))
            of_pairs = [slice(edges[s.start], edges[s.stop]) for s in of_runs]
            packed = [
                [word[runs[s]].tobytes() for s in of_runs], [_pack(sizes[s]) for s in of_runs],
                [_pack(doc[s]) for s in of_pairs], [pair[s].tobytes() for s in of_pairs],
                [_pack(own[s]) for s in of_pairs], [kind[s].tobytes() for s in of_pairs],
                [np.concatenate(known).tobytes(), *[b""] * (len(there) - 1)],
            ]
            return pa.RecordBatch.from_arrays([pa.array(there), pa.array(np.full(len(there), block)), *[pa.array(x, pa.binary()) for x in packed]], names=_SENT_NAMES)

        size = docs = 0
        for ids, target, owner, before, words, last in _texts(batches):
            n = len(ids)
            out = np.zeros(n, _KNOWN)
            out["id"], out["tokens"] = ids, np.bincount(owner, minlength=n)
            some = np.flatnonzero(out["tokens"])
            out["excess"][some] = _context_excess(np.tile(c.texts, (len(some), 1)), np.ones(len(some)), target[some])
            at, hot = _find(c.words, words)
            on = hot & ~last
            key, uses = np.unique(owner[on] * max(1, len(c.words)) + at[on], return_counts=True)
            by, which = np.divmod(key, max(1, len(c.words)))
            out["excess"] += np.bincount(by, _context_excess(c.word_counts[which, :2] - c.word_counts[which, 2:], uses, target[by]), n)

            # One row for each pair of a document.
            pair = _pairs(before, words)
            key = pair + mix(owner.astype(U64))
            order = np.argsort(key)
            first = _begins(key[order])
            own = np.diff(first, append=len(key))
            ends = np.logical_or.reduceat(last[order], first) if len(first) else last
            one = order[first]
            owner, pair, word, at, hot = owner[one], pair[one], words[one], at[one], hot[one]
            place, found = _find(c.pairs, pair)
            out["excess"] += np.bincount(owner[found], c.pair_excess(c.pair_counts[place[found]], c.word_counts[at[found], :2], own[found], target[owner[found]]), n)
            deal = np.zeros(len(pair), U64)
            deal[hot] = pair[hot] % deals[at[hot]]
            kind = (target[owner] + 2 * ends).astype(np.uint8)
            held.append(tuple(x[~found] for x in (owner + docs, mix(word + deal), word, pair, own, kind)))
            known.append(out)
            docs += n
            size += len(held[-1][0])
            if size >= BUFFERED_PAIRS:
                yield flush()
                held, known, size, docs, block = [], [], 0, 0, block + 1
        if known:
            yield flush()

    return run


_SENT = "part bigint, block bigint, words binary, runs binary, docs binary, pairs binary, own binary, kinds binary, known binary"
_SENT_NAMES = [f.split()[0] for f in _SENT.split(", ")]
_KNOWN = np.dtype([("id", "<i8"), ("tokens", "<i8"), ("excess", "<f8")])


def _count_pairs(corpus) -> Callable[[pa.Table], pa.Table]:
    """Count the words and pairs of one part; return what they add to the documents of each block, packed again."""

    def run(table: pa.Table) -> pa.Table:
        def read(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)

        def unpack(column: str) -> list[np.ndarray]:
            return [_unpack(x) for x in table.column(column).to_pylist()]

        c = corpus.value
        docs = unpack("docs")
        doc, own, runs = np.concatenate(docs), np.concatenate(unpack("own")), np.concatenate(unpack("runs"))
        kind = read("kinds", np.uint8)
        target, last = (kind & 1).astype(np.int64), (kind >> 1).astype(np.int64)

        # A hot word's pairs are in other parts too, so its counts come from the corpus.
        words, at = np.unique(read("words", U64), return_inverse=True)
        at = np.repeat(at, runs)
        word_counts = np.stack([np.bincount(at, x, len(words)) for x in (own, own * target, last, last * target)], 1)
        place, hot = _find(c.words, words)
        word_counts[hot] = c.word_counts[place[hot]]

        pairs, which = np.unique(read("pairs", U64), return_inverse=True)
        pair_counts = np.stack([np.bincount(which, x, len(pairs)) for x in (own, own * target)], 1)
        excess = c.pair_excess(pair_counts[which], word_counts[at, :2], own, target)

        # Rows of one document and word are neighbours; hot words as previous ones are known already.
        first = _begins(np.repeat(np.arange(len(runs)), runs), doc)
        if len(first):
            uses = np.add.reduceat(own - last, first)
            cold = ~hot[at[first]]
            first, uses = first[cold], uses[cold]
            excess[first] += _context_excess(word_counts[at[first], :2] - word_counts[at[first], 2:], uses, target[first])

        row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        key, which = np.unique((row << 32) | doc, return_inverse=True)
        sums = np.bincount(which, excess, len(key)).astype(np.float32)
        cuts = np.searchsorted(key, np.arange(len(docs) + 1) << 32)
        spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        doc = key & 0xFFFFFFFF
        return pa.table({
            "block": table.column("block"),
            "docs": pa.array([_pack(np.diff(doc[s], prepend=0)) for s in spans], pa.binary()),
            "sums": pa.array([sums[s].tobytes() for s in spans], pa.binary()),
            "known": table.column("known"),
        })

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Excess losses of the documents of one block, from all parts."""
    known = np.frombuffer(b"".join(table.column("known").to_pylist()), _KNOWN)
    total = known["excess"].copy()
    for docs, sums in zip(table.column("docs").to_pylist(), table.column("sums").to_pylist(), strict=True):
        total[np.cumsum(_unpack(docs))] += np.frombuffer(sums, np.float32)
    return pa.table({"id": known["id"], "tokens": known["tokens"], "excess": total})


def score_documents(docs: DataFrame, target: str = "is_target", key: str = "doc_id", text: str = "text", hot_pair: int = HOT_PAIR) -> DataFrame:
    """One row per key: (id, tokens, score).

    ``target`` is a boolean column that marks the target documents; null
    means no.  Keys are whole numbers; rows that share one, or have none,
    are scored as one document.  Rows must come in the same order when a lost
    task is repeated, as they do from files and sorted joins.  Texts without words, null ones included,
    have a null score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    missing = -(2**63)
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(missing)).alias("id"), F.coalesce(F.col(target), F.lit(False)).alias("target"), F.col(text).alias("text"))

    def summed(counted: DataFrame, by: str | Column = "key") -> DataFrame:
        return counted.groupBy(by).agg(*[F.sum(c).alias(c) for c in counted.columns if c != "key"])

    def collected(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys and their counts."""
        found = counted.toArrow()
        keys = found["key"].to_numpy().astype(np.int64).view(U64)
        order = np.argsort(keys)
        return keys[order], np.stack([found[c].to_numpy() for c in found.column_names[1:]], 1).astype(np.int64)[order]

    # One row for each hot word, at most one for every ``hot_word`` words of the corpus, and one for all others.
    hot_word = min(HOT_WORD, hot_pair)
    counted = summed(rows.mapInArrow(_count_words, ", ".join(f"{c} bigint" for c in ("key", *_WORD_COUNTS)))).withColumn("distinct", F.lit(1))
    is_hot = F.col("every") >= hot_word
    words, counts = collected(summed(counted, F.when(is_hot, F.col("key")).otherwise(F.lit(0)).alias("key")))
    tokens, texts, distinct = counts[:, :2].sum(0), counts[:, 2:4].sum(0), int(counts[:, 4].sum())
    words, counts = words[words != START], counts[words != START, :4]

    # At most one pair for every ``hot_pair`` words of the corpus.
    pairs, pair_counts = np.zeros(0, U64), np.zeros((0, 2), np.int64)
    frequent = words[counts[:, 0] >= hot_pair]
    if len(frequent):
        frequent = np.concatenate([[START], frequent])
        pairs, pair_counts = collected(summed(rows.mapInArrow(_count_hot_pairs(frequent), "key bigint, every bigint, target bigint")).where(F.col("every") >= hot_pair))

    corpus = spark.sparkContext.broadcast(_Corpus(tokens, texts, distinct, words, counts, pairs, pair_counts))
    parts = max(1, int(tokens[0]) // PAIRS_PER_PART)
    sent = rows.mapInArrow(_send_pairs(corpus, parts, hot_word), _SENT)
    losses = (
        sent.groupBy("part").applyInArrow(_count_pairs(corpus), "block bigint, docs binary, sums binary, known binary")
        .groupBy("block").applyInArrow(_add_up, "id bigint, tokens bigint, excess double")
    )
    return losses.groupBy("id").agg(F.sum("tokens").alias("tokens"), F.try_divide(F.sum("excess"), F.sum("tokens")).alias("score")).select(
        F.when(F.col("id") != missing, F.col("id")).alias("id"), "tokens", "score")
