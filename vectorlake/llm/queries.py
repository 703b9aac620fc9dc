"""The operators applied to the shared tables, one function per job.

Each takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document, piece or page.  Long columns are reduced to digests, so that
two runs can be compared without moving text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, run_folder
from ..sources.tables import read_table
from . import chat_format, decontaminate, id_matrices, language_id, lm_scoring, near_duplicates, packing, phrases, quality_model, quality_rules, secret_scan, warc, word_runs
from .tokens import token_pieces

SEQUENCE_TOKENS = 4096

# Ids take 8 bytes each, so this many stay near 50 MB as a hash table.
BROADCAST_IDS = 1_000_000


def _digest(parts) -> F.Column:
    return F.sha2(F.array_join(parts, ","), 256)


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def secret_findings(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document: counts per base rule and the places of all findings.

    With the folder ``ledger``, texts that an earlier run has scanned are not scanned again.
    """
    found = secret_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ledger=ledger)
    place = lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    base = ("assign", "access", "hex")
    of_kind = lambda k: F.size(F.filter("findings", lambda f: f["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id", *map(of_kind, base),
        _digest(F.transform(F.filter("findings", lambda f: f["kind"].isin(*base)), place)).alias("base_sha256"),
        F.array_join(F.transform("findings", place), ",").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stem from benchmark items, and from which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    ids = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(ids).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = materialize(spark, quality_rules.measure(docs).drop("text"), "quality")
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by three-word shingles."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    groups = near_duplicates.group_near_duplicates(docs, rule=near_duplicates.Rule(width=3, percent=85))
    return groups.withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The training sequence and offset of every document's tokens.

    ``tokenizer`` defaults to the word-level BPE file in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or _default_tokenizer()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer, SEQUENCE_TOKENS)
    narrow = materialize(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(narrow, SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files and list the records read back from them; pages without an id have none here either."""
    folder = run_folder(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), folder)
    records = warc.read_warc(spark, folder, with_payload=False)
    return records.select(
        F.col("record_key").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("bigint").alias("refers_to"), "url",
    )


def token_id_matrices(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed id matrices and list what each sequence holds."""
    docs = read_table(spark, tables_dir, "documents")
    return id_matrices.write_id_matrices(docs, tokenizer or _default_tokenizer(), SEQUENCE_TOKENS)


def likeness_to_good_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the whole corpus."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id", F.lit(True).alias("is_target")).distinct()
    if good.count() <= BROADCAST_IDS:
        good = F.broadcast(good)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    return lm_scoring.score_documents(docs).withColumnRenamed("id", "doc_id")


def _held_out(parts: int, part: int) -> F.Column:
    """Documents kept from training, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out(5, 0).alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(3, 1).alias("held_out"))
    described = materialize(spark, quality_model.with_features(docs), "features")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality_model.train(described.where(~F.col("held_out")).join(labels, "doc_id"))
    return quality_model.with_score(described, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.best_phrases(read_table(spark, tables_dir, "documents"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Stretches of words that repeat at least four times in a row, per document.

    Shows the run with the most repetitions, and digests of all runs and of
    the text that is left when each keeps one period only.
    """
    found = word_runs.with_runs(docs.select("doc_id", "text"))
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(more(run, top), run).otherwise(top))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples and sum up what reads back from them."""
    examples = chat_format.format_examples(turns)
    said = F.transform(chat_format.read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    each = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), F.when(F.col("is_last"), said).alias("said"),
        chat_format.read_loss(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss"),
    ).select("conv_id", "example", "chars", "loss", F.when(F.col("said").isNotNull(), F.struct(F.size("said").cast("long").alias("n"), F.sha2(F.array_join("said", ""), 256).alias("hash"))).alias("whole"))
    replies = F.array_join(F.transform(F.sort_array("losses"), lambda x: x["loss"]), "")
    return (
        each.groupBy("conv_id").agg(F.max("whole").alias("whole"), F.collect_list(F.struct("example", "loss")).alias("losses"), F.count("*").alias("n_examples"), F.sum("chars").alias("chars"))
        .select("conv_id", "whole", "n_examples", "chars", replies.alias("loss"))
        .select("conv_id", F.col("whole.n").alias("n_turns"), F.col("whole.hash").alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"), "n_examples")
    )
