"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame with the columns of ``documents``;
the last returns token pieces with their places.  ``run`` writes each
result before the next stage reads it, so a lost executor never repeats
more than one stage.

Ids are expected to be unique.  Of rows that repeat both id and text one
stays, a null text is an empty one (too short for the quality rules), null languages and sources
are groups of their own, and further columns are passed on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlake.llm import decontaminate, near_duplicates, packing, quality_rules, secret_scan
from vectorlake.llm.tokens import token_pieces
from vectorlake.session import materialize
from vectorlake.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def _nested(docs: DataFrame) -> DataFrame:
    """All columns within one, so that none of them clashes with what a stage adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    by = ("doc.lang", "doc.source")
    measured = materialize(spark, quality_rules.measure(_nested(docs), "doc.text"), "measured")
    return quality_rules.judge(measured, quality_rules.thresholds(measured, by), by).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, since an id can be missing or come
    with several texts.  Null ids come last.
    """
    row = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), F.xxhash64("doc.text").alias("text"))
    keyed = _nested(docs).withColumn("_row", row)
    groups = near_duplicates.group_near_duplicates(keyed, key="_row", text="doc.text").groupBy(F.col("id").alias("_row"))
    copies = materialize(spark, groups.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "copies")
    single = keyed.join(copies, "_row", "left_anti")
    repeated = copies.where("kept").select("_row")
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return single.select("doc.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item.

    Shorter items are left out: their few words also occur in clean text.
    """
    items = read_table(spark, tables_dir, "benchmark").where(F.size(decontaminate.words_of(F.col("text"))) >= decontaminate.WINDOW)
    found = decontaminate.find_overlap(docs, items)
    return found.where("n_hit = 0").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a mask and bring ``n_chars`` up to date."""
    masked = secret_scan.redact(secret_scan.scan(docs)).select(docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(spark, token_pieces(docs.select("doc_id", "text"), tokenizer, SEQUENCE_TOKENS), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS, by=("doc_id", "piece"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
