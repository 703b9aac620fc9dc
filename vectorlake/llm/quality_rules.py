"""Quality rules whose cut-offs follow the data, per language and source.

Fixed limits ("at most 10 % symbols") fit one kind of text and damage
another.  Here every document is measured with plain column expressions,
each (language, source) group keeps one mergeable quantile sketch per
measure, and a document is rejected when a measure lies far outside its own
group's spread.  Groups too small to say what is normal use the merged
sketches of their whole language.

``measure`` adds the statistics, ``thresholds`` builds the limits and
``judge`` applies them.  A null text counts as an empty one; null languages
and sources form groups of their own.  Rows are judged one by one, so
repeated rows and repeated ids are fine and every input column is kept; a
column of the input named like an added one is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .columns import bind, indexes, split_words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5

# Ratio name -> (numerator, denominator, tolerance where a group has no spread).
# The tolerance only serves groups whose documents are all alike in a ratio,
# such as prose without symbols.  Repeated words have no range of their own:
# the base rule already says how many are too many, whatever the source.
RATIOS = {
    "word_length": ("word_chars", "n_words", 2.0),
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.4),
}
FENCE = 5.0
TAIL = 0.15
MIN_GROUP = 100
SKETCH_SIZE = 1024  # rank errors stay near 0.3 %

# A row of limits takes about 150 bytes, so this many stay near 15 MB.
BROADCAST_GROUPS = 100_000

_SPACE = r"[\x20\x09-\x0D]+"
_NON_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"


def _covered_by_repeats(grams: Column, width: int) -> Column:
    """Words inside any ``width``-word window whose hash occurs twice or more.

    Sorting (hash, position) puts equal windows side by side; the positions
    of those are sorted again and the union of their spans is summed, so the
    cost stays n log n for texts that repeat themselves throughout.
    """
    by_hash = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))

    def repeated(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda g, i: (F.get(ordered, i - 1)["h"] == g["h"]) | (F.get(ordered, i + 1)["h"] == g["h"]))
        return F.sort_array(F.transform(twins, lambda g: g["p"]))

    def union(at: Column) -> Column:
        spans = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    return bind(bind(by_hash, repeated), union)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of every whole text.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    non-blank lines equal to an earlier one and ``n_repeat_words`` the words
    in three-word windows that the text holds at least twice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = split_words(body, _SPACE)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(_NON_SPACE))

    def of_words(w: Column) -> Column:
        grams = F.transform(indexes(F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        repeats = bind(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), _covered_by_repeats(g, 3)).otherwise(F.lit(0)))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeats.cast("long").alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*MEASURES, "_w", "_l")]
    found = docs.select(*kept, bind(words, of_words).alias("_w"), bind(lines, of_lines).alias("_l"), F.regexp_count(body, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"))
    return found.select(*kept, "_w.n_words", "_w.word_chars", "n_symbols", "_l.n_dup_lines", "_w.n_repeat_words", "_l.n_lines")


def _ratio(name: str) -> Column:
    top, bottom, _ = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(bottom).cast("double")), F.lit(0.0))


def thresholds(measured: DataFrame, by: tuple[str, str] = ("lang", "source"), min_group: int = MIN_GROUP, fence: float = FENCE) -> DataFrame:
    """One row per group of ``by``: the range of each ratio that passes.

    On either side of the median, documents may be ``fence`` times as far
    away as the outermost ``TAIL`` of the group begins.  That share of junk
    does not move the limits, and documents that fail the fixed base rules
    take no part.  A side without spread uses that of the other side, and a
    group without any the fixed tolerance.
    """
    outer, inner = by
    sketched = (
        measured.where(~_base_failed())
        .groupBy(F.col(outer).alias("_outer"), F.col(inner).alias("_inner"))
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(_ratio(r), SKETCH_SIZE).alias(r) for r in RATIOS])
    )

    merged = sketched.groupBy("_outer").agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r, SKETCH_SIZE).alias(r) for r in RATIOS])

    def limits(groups: DataFrame, name: str) -> DataFrame:
        cut = []
        for r, (_, _, tolerance) in RATIOS.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(F.col(r), F.lit(q)) for q in (TAIL, 0.5, 1 - TAIL))
            below, above = middle - low, high - middle
            reach = lambda side, other: F.when(side > 0, fence * side).when(other > 0, fence * other).otherwise(F.lit(tolerance))
            cut.append(F.struct((middle - reach(below, above)).alias("low"), (middle + reach(above, below)).alias("high")).alias(r))
        return groups.select(*[c for c in groups.columns if c.startswith("_")], F.struct(*cut).alias(name))

    own, wider = limits(sketched.where(F.col("n") >= min_group), "own"), limits(merged, "wider")
    groups = measured.select(F.col(outer).alias("_o"), F.col(inner).alias("_i")).distinct()
    found = (
        groups.join(own, groups["_o"].eqNullSafe(own["_outer"]) & groups["_i"].eqNullSafe(own["_inner"]), "left")
        .drop("_outer", "_inner")
        .join(wider, F.col("_o").eqNullSafe(wider["_outer"]), "left")
        .select("_o", "_i", F.coalesce("own", "wider").alias("_limits"))
    )
    return materialize(measured.sparkSession, found, "quality-limits")


def _base_failed() -> Column:
    repeats = F.col("n_repeat_words") > F.lit(MAX_REPEAT_SHARE) * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeats


def judge(measured: DataFrame, limits: DataFrame, by: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to measured documents.

    ``base_failed`` marks texts of under 50 words or mostly repeated ones;
    ``failed_rules`` names the ratios outside the group's range.  Limits of
    up to ``BROADCAST_GROUPS`` groups are sent to the documents; only beyond
    that are documents shuffled by their group.
    """
    outer, inner = by
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    kept = [c for c in measured.columns if c not in ("base_failed", "failed_rules", "kept")]
    joined = measured.select(*[F.col(f"`{c}`") for c in kept]).join(limits, F.col(outer).eqNullSafe(F.col("_o")) & F.col(inner).eqNullSafe(F.col("_i")), "left")
    outside = [F.when(~_ratio(r).between(F.col("_limits")[r]["low"], F.col("_limits")[r]["high"]), F.lit(r)) for r in RATIOS]
    return joined.select(
        *[F.col(f"`{c}`") for c in kept],
        _base_failed().alias("base_failed"),
        F.array_compact(F.array(*outside)).alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
