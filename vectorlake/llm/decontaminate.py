"""Find benchmark passages in documents by winnowed fingerprints.

Every five-word gram is hashed and, of each six neighbouring grams, only
the smallest hash is kept.  Two texts that share ten words in a row share
all six grams of that stretch and so keep the same hash there: no shared
span of ten words can be missed, though under a third of the hashes take
part in the join.  A hit is then extended: the ten-word windows that chose
the hash are compared in full with those of the benchmark.

Items of fewer than ten words have no such window.  They count as one
window each, and only if there are any, documents are also compared at
their exact lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import ascii_lower, bind, covered_length, indexes, split_words

WINDOW = 10
GRAM = 5
NEIGHBOURS = WINDOW - GRAM + 1

# At about 40 bytes a fingerprint, this side of the join stays near 80 MB.
BROADCAST_FINGERPRINTS = 2_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and all other characters beyond ASCII."""
    return split_words(ascii_lower(F.coalesce(text, F.lit(""))), _SEPARATORS)


def _hash_words(w: Column, at: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(w, at + i) for i in range(n)])


def winnowed(words: Column) -> Column:
    """Array of struct<print, start, windows>: runs of windows that share their smallest gram hash.

    ``start`` is the first window's word position and ``windows`` the full
    hash of each window of the run.
    """

    def runs(grams: Column) -> Column:
        least = F.transform(indexes(F.size(grams) - NEIGHBOURS + 1), lambda j: F.array_min(F.slice(grams, j + 1, NEIGHBOURS)))

        def cut(prints: Column) -> Column:
            starts = F.filter(indexes(F.size(prints)), lambda j: (j == 0) | (F.get(prints, j) != F.get(prints, j - 1)))
            return bind(starts, lambda s: F.transform(s, lambda j, i: F.struct(
                F.get(prints, j).alias("print"), j.alias("start"),
                F.transform(F.sequence(j, F.coalesce(F.get(s, i + 1), F.size(prints)) - 1), lambda x: F.xxhash64(F.get(grams, x), F.get(grams, x + GRAM))).alias("windows"))))

        return bind(least, cut)

    return bind(F.transform(indexes(F.size(words) - GRAM + 1), lambda i: _hash_words(words, i, GRAM)), runs)


def _checked(side: DataFrame, rows: int) -> DataFrame:
    """``side`` marked for broadcast if its counted rows are few enough."""
    return F.broadcast(side) if rows <= BROADCAST_FINGERPRINTS else side


def find_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to every document.

    ``n_hit`` counts the document's words inside any occurrence of an item's
    window and ``items`` lists the ids of the items with such windows.  Null
    texts have no words.  Rows are told apart by key and text, so repeated
    keys and null keys are fine; items with a null id hit but are not listed.
    All columns of ``docs`` are kept, except ones named like those added.
    """
    id_type = items.schema[item_key].dataType
    sample = items.select(F.col(item_key).alias("item"), bind(words_of(F.col(item_text)), lambda w: F.when(F.size(w) > 0, w)).alias("w")).where(F.size("w") > 0)
    runs = sample.where(F.size("w") >= WINDOW).select("item", F.inline(winnowed(F.col("w"))))
    prints = runs.select("print").distinct()
    windows = runs.select("item", F.explode("windows").alias("window")).groupBy("window").agg(F.collect_set("item").alias("found"))
    n_prints, n_windows = prints.count(), windows.count()

    told_apart = [F.col(key).alias("_key"), F.xxhash64(text).alias("_text")]
    read = docs.select(*told_apart, words_of(F.col(text)).alias("w"))
    hits = (
        read.where(F.size("w") >= WINDOW)
        .select("_key", "_text", F.inline(winnowed(F.col("w"))))
        .join(_checked(prints, n_prints), "print")
        .select("_key", "_text", F.posexplode("windows").alias("i", "window"), "start")
        .join(_checked(windows, n_windows), "window")
        .select("_key", "_text", _span(F.col("start") + F.col("i"), WINDOW), "found")
    )

    short = sample.where(F.size("w") < WINDOW).select("item", F.size("w").alias("n"), F.xxhash64(F.array_join("w", " ")).alias("window"))
    lengths = [r["n"] for r in short.select("n").distinct().collect()]  # nine at most
    if lengths:
        short = short.groupBy("n", "window").agg(F.collect_set("item").alias("found"))
        exact = read.select("_key", "_text", F.inline(F.flatten(F.array(*[_grams(F.col("w"), n) for n in lengths])))).join(_checked(short, short.count()), ["n", "window"])
        hits = hits.unionByName(exact.select("_key", "_text", _span(F.col("start"), F.col("n")), "found"))

    per_doc = hits.groupBy("_key", "_text").agg(
        covered_length(F.collect_set("span")).alias("_hit"), F.array_distinct(F.flatten(F.collect_set("found"))).alias("_items"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    rows = docs.select(*kept, *[c.alias(f"{n}_doc") for c, n in zip(told_apart, ("_key", "_text"), strict=True)], F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    return rows.join(per_doc, F.col("_key_doc").eqNullSafe(F.col("_key")) & (F.col("_text_doc") == F.col("_text")), "left").select(
        *kept, "n_words", F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("_items", F.array().cast(f"array<{id_type.simpleString()}>")).alias("items"))


def _grams(words: Column, n: int) -> Column:
    """Every run of ``n`` words with its place and hash."""
    return F.transform(indexes(F.size(words) - n + 1), lambda i: F.struct(F.lit(n).alias("n"), i.alias("start"), F.xxhash64(F.array_join(F.slice(words, i + 1, n), " ")).alias("window")))


def _span(start: Column, length: int | Column) -> Column:
    return F.struct(start.cast("long").alias("start"), (start + length).cast("long").alias("end")).alias("span")
