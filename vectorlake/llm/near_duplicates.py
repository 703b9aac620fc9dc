"""Near-duplicate groups by MinHash bands and sequential Bayesian verification.

1. Every text becomes its set of word shingles.  Equal sets are one node,
   so a group of exact copies costs as much as one document.
2. Nodes that agree on all rows of a MinHash band are candidates.  Within a
   band's bucket, signatures are compared batch by batch, and a pair is
   dropped as soon as the posterior probability that it reaches the
   threshold falls under ``miss``.
3. The pairs that survive join nodes into clusters.  In each cluster the
   full shingle sets are compared, and only links that hold there count.
4. Connected links give the groups.

Buckets and clusters are handed on as trees of links, never as all pairs.
A bucket too large for one task skips the comparison (which can only add
candidates), and a large cluster is cut into blocks that are compared two
by two, so that no link is lost and no task holds a whole group.

The number of bands follows from ``miss``, the accepted probability that a
pair at the threshold meets in no band.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .arrays import U64, hashed_words, mix, shingle_sets
from .components import connected_components

BUCKET_NODES = 2048
BLOCK_SHINGLES = 1_500_000
BLOCK_NODES = 2048
BATCHES = 4


@dataclass(frozen=True)
class Rule:
    """Texts are linked if ``100 * shared >= percent * united`` shingles of ``width`` words."""

    width: int = 5
    percent: int = 80
    rows: int = 5
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** self.rows)))


def _set_keys(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A hash of each whole set, whatever its order; 0 for empty ones."""
    full = np.flatnonzero(np.diff(begin))
    keys = np.zeros(len(begin) - 1, U64)
    if len(full):
        keys[full] = mix(np.add.reduceat(mix(sets), begin[full]))
    return keys.view(np.int64)


def _signatures(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    rng = np.random.default_rng(7)
    n = rule.bands * rule.rows
    flips = rng.integers(0, 2**32, n, dtype=np.uint32)
    factors = rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, offsets in hashed_words(x.as_py() for x in batch.column(1)):
                sets, begin = shingle_sets(hashes, offsets, rule.width)
                full = np.flatnonzero(np.diff(begin))
                short = (sets >> U64(32)).astype(np.uint32)
                least = np.zeros((end - first, n), np.uint32)
                if len(full):
                    for i in range(n):
                        least[full, i] = np.minimum.reduceat((short ^ flips[i]) * factors[i], begin[full])
                bands = np.full((end - first, rule.bands), 1, U64) * np.arange(rule.bands, dtype=U64)
                for r in range(rule.rows):
                    bands = mix(bands ^ (least[:, r :: rule.rows].astype(U64) << U64(16)))
                marks = np.ascontiguousarray(least & np.uint32(255), dtype=np.uint8)
                ends = np.arange(end - first + 1, dtype=np.int32) * rule.bands
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first),
                    pa.array(np.diff(begin)),
                    pa.array(_set_keys(sets, begin)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                ], names=["id", "n_shingles", "node", "bands", "marks"])

    return run


def fewest_matches(rule: Rule) -> list[tuple[int, int]]:
    """(signature values compared, matches needed to go on) for each batch.

    With a flat prior, the chance that two signature values agree has a beta
    posterior; its tail above the threshold is a binomial sum.  Values are
    kept as one byte each, so unequal ones agree once in 256 times.
    """
    t = rule.percent / 100
    p = t + (1 - t) / 256
    out = []
    total = rule.bands * rule.rows
    for seen in sorted({total * (i + 1) // BATCHES for i in range(BATCHES)}):
        tail, least = 0.0, 0
        for m in range(seen + 1):
            tail += math.comb(seen + 1, m) * p**m * (1 - p) ** (seen + 1 - m)
            if tail >= rule.miss:
                least = m
                break
        out.append((seen, least))
    return out


class _Forest:
    """Union of nodes 0 to n - 1, keeping the links that joined two trees."""

    def __init__(self, n: int) -> None:
        self.above = list(range(n))
        self.links: list[tuple[int, int]] = []

    def top(self, x: int) -> int:
        while self.above[x] != x:
            self.above[x] = self.above[self.above[x]]
            x = self.above[x]
        return x

    def join(self, pairs: np.ndarray) -> None:
        for x, y in pairs.tolist():
            a, b = self.top(x), self.top(y)
            if a != b:
                self.above[max(a, b)] = min(a, b)
                self.links.append((x, y))


def _survivors(marks: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Links that join all rows of ``marks`` whose similarity may reach the threshold."""
    forest = _Forest(len(marks))
    for i in range(len(marks) - 1):
        rest = np.arange(i + 1, len(marks))
        same = np.zeros(len(rest), int)
        at = 0
        for seen, least in steps:
            same += (marks[rest, at:seen] == marks[i, at:seen]).sum(1)
            going = same >= least
            rest, same, at = rest[going], same[going], seen
        forest.join(np.stack([np.full(len(rest), i), rest], 1))
    return np.array(forest.links, int).reshape(-1, 2)


def _bucket_links(steps: list[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                nodes = np.array([m["node"].as_py() for m in members.values])
                marks = np.stack([np.frombuffer(m["marks"].as_buffer(), np.uint8) for m in members.values])
                x, y = _survivors(marks, steps).T
                a.append(nodes[x])
                b.append(nodes[y])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the text in column 0 by its shingle hashes, as bytes.

    Column 1 names the set that is asked for: a repeated id can bring another text along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, offsets in hashed_words(x.as_py() for x in batch.column(0)):
                sets, begin = shingle_sets(hashes, offsets, width)
                rest = batch.slice(first, end - first)
                packed = [sets[begin[i] : begin[i + 1]].tobytes() for i in range(end - first)]
                asked = _set_keys(sets, begin) == rest.column(1).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), *rest.columns[1:]], names=["shingles", *rest.schema.names[1:]]).filter(pa.array(asked))

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index pairs of ``sets`` that meet the threshold, by exact intersection sizes.

    Shingles of a single set cannot be shared; the others form a 0/1 matrix
    whose product with itself counts what each two sets have in common.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    fresh = np.concatenate([[True], every[1:] != every[:-1]])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float64)
    step = 4096
    for low in range(0, int(column.max(initial=-1)) + 1, step):
        here = slice(*np.searchsorted(column, [low, low + step]))
        matrix = np.zeros((len(sets), step), np.float32)
        matrix[owner[here], column[here] - low] = 1
        common += matrix @ matrix.T
    united = size[:, None] + size - common
    x, y = np.nonzero(np.triu((100 * common >= percent * united) & (common > 0), 1))
    return np.stack([x, y], 1)


def _cluster_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        nodes, once = np.unique(table.column("node").to_numpy(), return_index=True)
        packed = table.column("shingles")
        sets = [np.frombuffer(packed[i].as_buffer(), U64) for i in once.tolist()]
        forest = _Forest(len(sets))
        if len(sets) > 1:
            forest.join(linked_pairs(sets, percent))
        x, y = np.array(forest.links, int).reshape(-1, 2).T
        return pa.table({"a": nodes[x], "b": nodes[y]})

    return run


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """One row per row of ``docs``: (id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id among the texts reachable over
    links, and ``kept`` marks the row that carries it.  Texts without words,
    null ones included, are linked with nothing and form their own groups.
    Rows that repeat an id and its text all say kept.  A text that only rows
    with a null id carry is linked with nothing else; those rows have a null
    component and are all kept.  Sets are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    schema = f"id {kind}, n_shingles bigint, node bigint, bands array<bigint>, marks binary"
    signed = materialize(spark, source.mapInArrow(_signatures(rule), schema), "signatures")

    # One row stands for each set: the smallest id that has it.
    sets = signed.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min("id").alias("id"))
    nodes = signed.join(sets.select("id", "node"), ["id", "node"]).select("node", "n_shingles", "bands", "marks")

    member = nodes.select("node", F.explode("bands").alias("bucket"))
    sized = member.groupBy("bucket").agg(F.count("*").alias("members"), F.min("node").alias("least")).where("members > 1")
    shared = materialize(spark, member.join(sized, "bucket"), "buckets")
    small = (
        shared.where(F.col("members") <= BUCKET_NODES).select("bucket", "node")
        .join(nodes.select("node", "marks"), "node")
        .groupBy("bucket").agg(F.collect_list(F.struct("node", "marks")).alias("members"))
        .select("members").mapInArrow(_bucket_links(fewest_matches(rule)), "a bigint, b bigint")
    )
    large = shared.where(F.col("members") > BUCKET_NODES).select(F.col("node").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(small.union(large))

    # Full sets of clustered nodes, from one text each.
    clusters = clusters.union(clusters.select("component", "component").distinct())
    sizes = sets.join(clusters, "node").select("id", "node", "n_shingles", "component")
    blocks = sizes.groupBy("component").agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_NODES)).cast("int").alias("blocks"))
    placed = sizes.join(blocks, "component").select("id", "node", "component", "blocks")
    texts = source.join(placed, "id")
    own = F.pmod("node", "blocks").cast("int")
    full = (
        texts.select("text", "node", "component", "blocks").mapInArrow(_sets(rule.width), "shingles binary, node bigint, component bigint, blocks int")
        .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
        .select("node", "shingles", "component", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"))
    )
    links = full.groupBy("component", "i", "j").applyInArrow(_cluster_links(rule.percent), "a bigint, b bigint")
    groups = connected_components(links)

    named = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    label = named.join(least, "component").select("node", "component_id")
    return signed.select("id", "n_shingles", "node").join(label, "node", "left").select(
        "id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()))
