"""Structured Streaming ingest of GeoJSON text sequences.

Lines arrive as a stream (a folder of Parquet files landing over time).
Each micro-batch is parsed once and merged into a table that holds every
line once.  Re-sent copies of a line, identified by source, line number and
text, may come in any batch and order: the earliest copy wins, however late
it came.  Merging a batch again changes nothing, so replays after a restart
are harmless, and the stream keeps no state but its progress.

The table is cut into buckets by source and stretch of line numbers.  A
batch reads and rewrites only the buckets that its lines belong to, and one
commit then makes the new files count (see ``sources.versions``).

``stream_aoi_hits`` matches each micro-batch's features against a fixed,
prepared AOI table tile by tile (see ``operators.tiles``), with the exact
intersection predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import boxes_meet
from ..functions.udfs import parse_geojson, wkb_info
from ..operators import aois as A
from ..operators import tiles
from ..plans.geojson import FEATURE_COLUMNS, clean_line
from ..session import materialize, prepare, run_folder
from ..sources import versions
from ..sources.geoparquet import BOX_FIELDS
from ..sources.tables import read_table, read_table_stream, table_path

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

BUCKETS = 256
LINES_TOGETHER = 10_000


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines as a stream from a Parquet file or folder; ``files_per_batch`` paces it."""
    return read_table_stream(spark, path, LINE_SCHEMA, files_per_batch).select(
        "line_id", "source", "line_no", "received_at", "text")


def parse_lines(kept: DataFrame) -> DataFrame:
    """Lines with their feature columns, or a reason when the line is not one valid Feature."""
    keyed = kept.where(F.col("text").isNotNull()).withColumn("text_key", F.sha2(F.col("text"), 256))
    c = keyed.withColumn("clean", clean_line(F.col("text"))).where(F.length("clean") > 0)
    c = c.withColumn("doc", parse_geojson(F.col("clean")))
    ok = F.coalesce(F.col("doc.valid") & (F.col("doc.root_type") == "Feature"), F.lit(False))
    f = F.try_element_at("doc.features", F.lit(1))
    reason = F.when(~F.coalesce(F.col("doc.valid"), F.lit(False)), F.col("doc.error")).otherwise(
        F.concat(F.lit("not a Feature: "), F.coalesce(F.col("doc.root_type"), F.lit("no type"))))
    return c.select(
        "source", "line_no", "text_key", "line_id", "received_at",
        *[F.when(ok, f[c]).alias(c) for c in FEATURE_COLUMNS],
        ok.alias("valid"), F.when(~ok, reason).alias("reason"),
    )


def run_batches(stream: DataFrame, checkpoint: str, handle) -> None:
    """Run ``handle(batch_df, batch_id)`` over everything available, then stop.

    Progress lives under ``checkpoint``, so a rerun resumes where the last
    one stopped.
    """
    q = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    # A replayed batch appends the same rows again; readers keep one per key.
    df.write.mode("append").parquet(f"{folder}/batch={batch_id}")


KEY = ["source", "line_no", "text_key"]


def earliest_copies(lines: DataFrame) -> DataFrame:
    """One row per line key: the copy received first, ties to the lowest ``line_id``."""
    cols = [c for c in lines.columns if c not in (*KEY, "batch")]
    return lines.groupBy(*KEY).agg(F.min_by(F.struct(*cols), F.struct("received_at", "line_id")).alias("r")).select(*KEY, "r.*")


def _bucket(buckets: int) -> F.Column:
    """The bucket of a line; neighbouring lines of a source share one."""
    return F.pmod(F.xxhash64("source", F.floor(F.col("line_no") / LINES_TOGETHER)), F.lit(buckets)).cast("int")


def _read_buckets(spark: SparkSession, table: str, folders: dict[str, str]) -> DataFrame:
    paths = [f"{table}/{folder}/bucket={bucket}" for bucket, folder in folders.items()]
    rows = spark.read.option("basePath", f"{table}/_data").parquet(*paths).drop("run")
    return rows.withColumn("valid", F.col("valid").cast("boolean"))


def merge_lines(spark: SparkSession, table: str, lines: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Merge parsed lines into ``table`` and return the buckets that were rewritten.

    ``buckets`` counts for a new table only.
    """
    number, state = versions.latest(spark, table)
    buckets, folders = state.get("buckets", buckets), state.get("folders", {})
    new = materialize(spark, lines.withColumn("bucket", _bucket(buckets)), "new_lines")
    touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())
    if touched:
        known = {str(b): folders[str(b)] for b in touched if str(b) in folders}
        rows = new.unionByName(_read_buckets(spark, table, known)) if known else new
        folder = versions.new_data_folder(table, "run=")
        earliest_copies(rows).hint("rebalance", "bucket").write.partitionBy("bucket", "valid").parquet(f"{table}/{folder}")
        versions.commit(spark, table, number, {"buckets": buckets, "folders": folders | {str(b): folder for b in touched}})
    return touched


def read_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines of a table that ``merge_lines`` keeps, each once, with features or a ``reason``."""
    folders = versions.latest(spark, table)[1].get("folders")
    if folders:
        return _read_buckets(spark, table, folders).drop("bucket")
    return parse_lines(spark.createDataFrame([], LINE_SCHEMA))


def ingest_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None, keep=None) -> DataFrame:
    """Stream ``source`` into the table ``out`` and return all its lines.

    Valid features and quarantined lines lie in files of their own.  ``keep``
    may be a condition on what is stored, for runs that only need part of
    the lines.
    """
    prepare(spark)
    out = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        merge_lines(spark, out, parsed if keep is None else parsed.where(keep))

    run_batches(read_line_stream(spark, source, files_per_batch), f"{out}/_checkpoint/lines", handle)
    return read_lines(spark, out)


def features_of(lines: DataFrame) -> DataFrame:
    return lines.where("valid").select("line_id", "source", "line_no", "received_at", *FEATURE_COLUMNS)


def geojson_seq_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest text-sequence lines as a restartable stream into a feature table.

    Run it again with the same ``out_dir`` to take in what has arrived since.
    """
    out = out_dir or run_folder(spark, "geojson_seq_stream")
    return features_of(ingest_stream(spark, table_path(tables_dir, "geojson_lines"), out))


def box_filter_stream(spark: SparkSession, source: str, out: str, box: tuple,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the lines whose box meets ``box``; copies of a line share its box, so none is missed."""
    b = tuple(F.lit(float(v)) for v in box)
    meets = F.col("valid") & F.col("xmin").isNotNull() & boxes_meet(tuple(F.col(c) for c in BOX_FIELDS), b)
    return ingest_stream(spark, source, out, files_per_batch, keep=meets).select("line_id", "feature_id", *BOX_FIELDS)


def stream_bbox_filter(spark: SparkSession, tables_dir: str, box: tuple = (176.37, -38.135, 176.39, -38.115),
                       out_dir: str | None = None) -> DataFrame:
    """Stream of kept features whose box meets the query box."""
    out = out_dir or run_folder(spark, "stream_bbox_filter")
    return box_filter_stream(spark, table_path(tables_dir, "geojson_lines"), out, box)


def aoi_hits_stream(spark: SparkSession, source: str, aois: DataFrame, out: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream every kept feature that intersects a fixed AOI, once per pair.

    Each micro-batch's new lines are matched against the prepared AOIs
    with the grid range join, then the exact predicate.
    """
    prepare(spark)
    prepared = materialize(spark, A.prepared_aois(aois), "stream_aois")
    f_box = tuple(f"b_{c}" for c in BOX_FIELDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).withColumn("g", F.when(F.col("xmin").isNotNull(), wkb_info(F.col("geometry"), True)))
        parsed = materialize(spark, parsed.select(*KEY, "line_id", "received_at", "valid", "feature_id", F.col("g.parts").alias("parts"), *[F.col(c).alias(f"b_{c}") for c in BOX_FIELDS]), "stream_batch")
        _write_batch(parsed.select(*KEY, "line_id", "received_at", "valid"), f"{out}/lines", batch_id)
        features = parsed.where("valid and b_xmin is not null")
        shapes = features.select(F.col("line_id").cast("string").alias("building_id"), *f_box, F.lit(0.0).alias("b_area"), F.col("parts").alias("b_parts"))
        hits = tiles.pairs(prepared, shapes, overlap=False, only_hits=True).select("aoi_id", F.col("building_id").cast("bigint").alias("line_id"))
        hits = hits.join(features.select("line_id", "feature_id"), "line_id")
        _write_batch(hits.select("line_id", "aoi_id", "feature_id"), f"{out}/pairs", batch_id)

    run_batches(read_line_stream(spark, source, files_per_batch), f"{out}/_checkpoint/lines", handle)
    kept = earliest_copies(spark.read.parquet(f"{out}/lines")).where("valid").select("line_id")
    return spark.read.parquet(f"{out}/pairs").join(kept, "line_id", "left_semi").select("line_id", "aoi_id", "feature_id").dropDuplicates(["line_id", "aoi_id"])


def stream_aoi_hits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream of (feature, AOI) pairs whose geometries share a point."""
    prepare(spark)
    out = out_dir or run_folder(spark, "stream_aoi_hits")
    return aoi_hits_stream(spark, table_path(tables_dir, "geojson_lines"), read_table(spark, tables_dir, "aois"), out)
