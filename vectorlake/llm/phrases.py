"""Mine the phrases whose words occur together far more often than apart, per language.

Set-oriented mining, one phrase length after the other:

1. The occurrences of all words are written once as a relation sorted by
   piece and position.  Phrases never cross a piece, the text between two
   punctuation marks or line breaks.
2. To reach length k, the occurrences of frequent groups of k - 1 words are
   merge-joined with themselves on the same piece and the next position.
3. The joined groups are counted, block by block and then over the corpus.
4. The groups that are frequent are semi-joined with the occurrences before
   the next length.

The semi-join goes through a bitmap of hashes whose size is fixed, so it fits
every task however many groups there are.  A group that passes it by chance
is counted like the others and dropped by its count, so results are exact.

A null text is an empty one, null languages count as ``und``, and repeated
rows count as often as they occur.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .arrays import U64, mix

MIN_COUNT = 10
LONGEST = 3
BLOCK_WORDS = 500_000
HELD_WORDS = 1_000_000
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
FILTER_BITS = 1 << 27
ROWS_OUT = 50_000
SHARES = 256

_ENDS = b".,;:!?\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_ENDS))
_BREAK = -1

Batches = Iterator[pa.RecordBatch]


class _Block:
    """Word occurrences of one language in order, as numbers into a vocabulary; pieces end with ``_BREAK``."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.codes = array("i")

    def add(self, words: list[bytes]) -> None:
        self.codes.extend(map(self.numbers.__getitem__, words))
        self.codes.append(_BREAK)


def _occurrences(batches: Batches) -> Batches:
    """Write down which word stands where, in blocks of one language each."""
    blocks: defaultdict[str, _Block] = defaultdict(_Block)
    held = 0

    def row(lang: str) -> pa.RecordBatch:
        block = blocks.pop(lang)
        codes = np.frombuffer(block.codes, np.int32)
        counts = np.bincount(codes[codes != _BREAK], minlength=len(block.numbers))
        words = pa.array(list(block.numbers), pa.binary()).cast(pa.string())
        one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        return pa.RecordBatch.from_arrays([pa.array([lang]), one(words), one(pa.array(counts, pa.int64())), pa.array([codes.tobytes()], pa.binary())], names=["lang", "words", "counts", "codes"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            for piece in (text.as_py() or b"").translate(_PLAIN).split(b"\n"):
                words = piece.split()
                if not words:
                    continue
                blocks[lang].add(words)
                held += len(words) + 1
                full = [lang] if len(blocks[lang].codes) >= BLOCK_WORDS else list(blocks) if held >= HELD_WORDS else []
                for each in full:
                    held -= len(blocks[each].codes)
                    yield row(each)
    for lang in list(blocks):
        yield row(lang)


def _hashes(words: pa.Array, lang: np.ndarray | str) -> np.ndarray:
    """A hash of each word in its language."""
    of = lambda values: pd.util.hash_array(np.asarray(values, object), categorize=False)
    return mix(of(words.to_numpy(zero_copy_only=False)) + of([lang] if isinstance(lang, str) else lang))


def _add(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of groups with one more word at their end."""
    return mix(groups * U64(3) + words)


def _mark(batches: Batches) -> Batches:
    """The bits that stand for frequent groups, as (slot, bits) of 64 bits each."""
    for batch in batches:
        if batch.num_rows:
            parts = pc.split_pattern(batch.column(1), " ")
            words, lang = parts.flatten(), np.asarray(batch.column(0).to_pylist(), object)
            size = len(words) // len(parts)
            columns = _hashes(words, np.repeat(lang, size)).reshape(-1, size).T
            bit = reduce(_add, columns) % U64(FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array((bit >> U64(6)).astype(np.int32)), pa.array((U64(1) << (bit & U64(63))).view(np.int64))], names=["slot", "bits"])


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with one set for every frequent group; all are of one length."""
    rows = frequent.select("lang", "phrase").mapInArrow(_mark, "slot int, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(U64)


def _numbered(codes: np.ndarray, at: np.ndarray, length: int, size: int) -> np.ndarray:
    """The same number for the same ``length`` words from ``at`` on."""
    number, bound = codes[at].astype(np.int64), size
    for k in range(1, length):
        if bound * size >= 2**63:
            distinct, number = np.unique(number, return_inverse=True)
            bound = len(distinct)
        number, bound = number * size + codes[at + k], bound * size
    return number


def _extend(length: int, shared) -> Callable[[Batches], Batches]:
    """Count groups of ``length`` words whose first and last ``length - 1`` words are frequent groups."""

    def run(batches: Batches) -> Batches:
        bits = shared.value
        for batch in batches:
            for lang, words, packed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                codes, vocabulary = np.frombuffer(packed.as_py(), np.int32), words.values
                hashes = _hashes(vocabulary, lang)[codes]
                n = max(0, len(codes) - length + 2)
                groups = reduce(_add, (hashes[k : k + n] for k in range(length - 1)))
                bit = groups % U64(FILTER_BITS)
                frequent = (bits[bit >> U64(6)] >> (bit & U64(63)) & U64(1)).astype(bool)
                for k in range(length - 1):
                    frequent &= codes[k : k + n] != _BREAK
                # The merge-join: a frequent group here, and one that starts at the next word of the piece.
                at = np.flatnonzero(frequent[:-1] & frequent[1:])
                _, first, counts = np.unique(_numbered(codes, at, length, len(vocabulary)), return_index=True, return_counts=True)
                for cut in range(0, len(first), ROWS_OUT):
                    here = at[first[cut : cut + ROWS_OUT]]
                    phrases = pc.binary_join_element_wise(*[vocabulary.take(pa.array(codes[here + k])) for k in range(length)], " ")
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(here), pa.string()), phrases, pa.array(counts[cut : cut + ROWS_OUT], pa.int64())], names=["lang", "phrase", "f"])

    return run


@contextmanager
def _small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand long rows to Python a few at a time, which takes much less memory than the usual 64 MB."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``min_count`` times or more, and the words of each language.

    Returns (lang, phrase, size, f), where ``size`` is the number of words,
    and (lang, n).
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    with _small_batches(spark):
        written = materialize(spark, rows.mapInArrow(_occurrences, "lang string, words array<string>, counts array<bigint>, codes binary"), "occurrences")
    totals = written.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))

    counted = written.select("lang", F.inline(F.arrays_zip(F.col("words").alias("phrase"), F.col("counts").alias("f"))))
    found = []
    for size in range(1, longest + 1):
        if found:
            shared = spark.sparkContext.broadcast(_bitmap(found[-1]))
            counted = written.select("lang", "words", "codes").mapInArrow(_extend(size, shared), "lang string, phrase string, f bigint")
        # Blocks hold each phrase once already, so they are dealt out first: counting again before the shuffle would need much memory and merge little.
        often = counted.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
        with _small_batches(spark):
            found.append(materialize(spark, often.withColumn("size", F.lit(size)), f"phrases-{size}"))
    return reduce(DataFrame.unionByName, found).select("lang", "phrase", "size", "f"), totals


def _words(start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def cohesion(frequent: DataFrame) -> DataFrame:
    """Score phrases of two words or more by how rarely their parts occur without each other.

    A phrase that occurs ``a`` times, cut into parts that occur ``l`` and
    ``r`` times, scores a million times a * a / (l * r), rounded down; its
    weakest cut counts.  Returns (lang, phrase, a, l, r, score).
    """
    phrases = frequent.where("size > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": _words(1, F.col("cut")), "right": _words(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    part = lambda side, count: frequent.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    both = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = lambda c: f"cast({c} as decimal(14, 0))"  # products stay within 38 digits
    score = F.expr(f"(1000000 * ({exact('a')} * {exact('a')})) div ({exact('l')} * {exact('r')})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w")
    return both.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "w.l", "w.r", "w.score")


def whole_phrases(frequent: DataFrame, percent: int = 50) -> DataFrame:
    """Phrases of two words or more, without those that mostly occur inside one longer phrase."""
    phrases = frequent.where("size > 1")
    sizes = phrases.withColumn("part", F.explode(F.when(F.col("size") > 2, F.sequence(F.lit(2), F.col("size") - 1))))
    parts = sizes.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
    inside = parts.select("lang", _words(F.col("start"), F.col("part")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    return phrases.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {percent} * f")).drop("longer")


def best_phrases(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score)."""
    frequent, totals = frequent_phrases(docs)
    scored = cohesion(frequent).join(whole_phrases(frequent).select("lang", "phrase"), ["lang", "phrase"], "left_semi")

    def best(rows: DataFrame, *by: Column | str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # The best of each share first, so that no task sorts all phrases of a language.
    ranked = best(best(scored, "lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "lang")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
