"""GeoJSON jobs: validate, compact and explode uploaded documents, ingest
text sequences, and write footprints back out as GeoJSON.

Each uploaded document is one row; the strict parser (one Arrow-batched
call per document) validates it whole and returns its features, which
``posexplode`` turns into rows.  White-space compaction is a JVM regular
expression that matches strings whole, so it never touches their
contents.  Text sequences are de-duplicated with a partial aggregation
keyed by the line's identity before anything is parsed.
"""

from __future__ import annotations

import json
import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import json_number
from ..functions.udfs import geojson_text, parse_geojson
from ..operators import buildings as B
from ..session import materialize, prepare, run_folder
from ..sources import versions
from ..sources.geojson_files import RANGE_BYTES, read_large_files, utf8_text
from ..sources.geoparquet import BOX_FIELDS, with_bbox_struct, write_geoparquet
from ..sources.tables import read_table

# JSON strings matched whole (possessive, so long strings need no stack),
# or a run of JSON white space; only the white space is dropped.
_MINIFY_PATTERN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\n\r]++'
# JSON white space around a text-sequence record, and its leading record separator.
_EDGE_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
_RECORD_SEPARATOR = "^\u001e"

FEATURE_COLUMNS = ["feature_id", "properties", "geom_type", "geometry", *BOX_FIELDS]


# Fixed sizes, so that files and row groups grow in number with the data.
FEATURES_PER_FILE = 100_000
FEATURES_PER_GROUP = 5_000


def minify_json(col: F.Column) -> F.Column:
    """Remove white space outside strings; everything else stays as written."""
    return F.regexp_replace(col, _MINIFY_PATTERN, "$1")


def parsed_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc``: validity, reason, root type and the features of each document."""
    return docs.withColumn("doc", parse_geojson(F.col(body)))


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return parsed_documents(read_table(spark, tables_dir, "geojson_docs").select("doc_id", "path", "body"))


def validate_documents(parsed: DataFrame) -> DataFrame:
    d = F.col("doc")
    ok = F.coalesce(d["valid"], F.lit(False))
    return parsed.select(
        "doc_id",
        ok.alias("is_valid"),
        d["root_type"].alias("root_type"),
        F.when(ok, F.size(d["features"]).cast("bigint")).alias("feature_count"),
        F.when(~ok, F.coalesce(d["error"], F.lit("invalid document"))).alias("error"),
    )


def geojson_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag truncated, malformed, trailing-text and unknown-type documents."""
    return validate_documents(_docs(spark, tables_dir))


def geojson_minify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact every valid document and report byte lengths before and after."""
    d = _docs(spark, tables_dir).where("doc.valid")
    c = d.select("doc_id", "body", minify_json(F.col("body")).alias("compact"))
    return c.select("doc_id", "compact",
                    F.octet_length("body").cast("bigint").alias("bytes_before"),
                    F.octet_length("compact").cast("bigint").alias("bytes_after"))


def explode_features(parsed: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per feature of each valid document, with its zero-based position."""
    d = parsed.where("doc.valid").select(*keys, F.posexplode("doc.features").alias("feature_index", "f"))
    return d.select(*keys, F.col("feature_index").cast("int"), "f.*")


def geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every valid document: position, id, properties and geometry text."""
    f = explode_features(_docs(spark, tables_dir))
    return f.select("doc_id", "feature_index", "feature_id", "properties", "geometry_json")


def feature_table(parsed: DataFrame) -> DataFrame:
    f = explode_features(parsed)
    return f.select("doc_id", "feature_index", *FEATURE_COLUMNS)


def quarantine_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.coalesce(F.col("doc.valid"), F.lit(False))).select(
        "doc_id", F.coalesce(F.col("doc.error"), F.lit("invalid document")).alias("reason"))


def geojson_upload_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load uploaded documents into a feature table; quarantine invalid documents.

    Documents are read with an explicit schema (the table's), parsed
    once, and written; the written feature table is returned.
    """
    prepare(spark)
    schema = "doc_id bigint, path string, uploaded_at timestamp, body string"
    docs = spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/geojson_docs.parquet")
    parsed = materialize(spark, parsed_documents(docs.select("doc_id", "body")), "parsed_documents")
    out = out_dir or run_folder(spark, "geojson_upload_ingest")
    feature_table(parsed).write.mode("errorifexists").parquet(f"{out}/features")
    quarantine_documents(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/features")


def read_geojson_files(spark: SparkSession, paths: str | list[str], range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """(features, rejected files) of GeoJSON files or folders.

    Files follow the rules for uploaded documents: one failure anywhere
    rejects the whole file, with its path and a reason.  Collections of more
    than ``range_bytes`` are read by many tasks and never held whole.
    """
    prepare(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    whole = files.where(F.col("length") <= range_bytes).select("path", utf8_text(F.col("content")).alias("body"))
    parsed = materialize(spark, parsed_documents(whole).drop("body"), "parsed_files")
    features = explode_features(parsed, ("path",))
    rejected = parsed.where("not coalesce(doc.valid, false)").select("path", F.coalesce("doc.error", F.lit("invalid document")).alias("reason"))

    # Scans pass over files without a byte, which only the listing shows.
    listed = spark.createDataFrame([(unquote(f).replace("file:///", "file:/", 1),) for f in files.inputFiles()], "path string")
    rejected = rejected.union(listed.join(files.select("path"), "path", "left_anti").select("path", F.lit("empty file")))

    large = materialize(spark, files.where(F.col("length") > range_bytes).select("path", "length"), "large_files")
    if large.isEmpty():
        return features, rejected
    documents, texts = read_large_files(spark, large, range_bytes)
    rest = materialize(spark, parsed_documents(documents).drop("body"), "parsed_rests")
    each = materialize(spark, parsed_documents(texts, "text").drop("text"), "parsed_features")
    is_feature = F.coalesce(F.col("doc.valid") & (F.col("doc.root_type") == "Feature"), F.lit(False))
    bad = each.where(~is_feature).groupBy("path").agg(F.min_by(F.coalesce("doc.error", F.lit("not a Feature")), "feature_index").alias("bad"))
    # What a file holds beside its features is judged by the same rules as a whole file.
    verdict = rest.join(bad, "path", "left").select("path", "doc", F.when(~F.coalesce("doc.valid", F.lit(False)), F.coalesce("doc.error", F.lit("invalid document"))).otherwise(F.col("bad")).alias("reason"))
    good = verdict.where("reason is null")
    # Every task gets the few paths; dealt out by path, all features of a file would meet in one task.
    apart = each.join(F.broadcast(good.select("path")), "path", "left_semi").select("path", "feature_index", F.col("doc.features")[0].alias("f")).select("path", "feature_index", "f.*")
    inline = explode_features(good.join(each.select("path").distinct(), "path", "left_anti"), ("path",))
    return features.unionByName(apart).unionByName(inline), rejected.union(verdict.where("reason is not null").select("path", "reason"))


def geojson_folder_ingest(spark: SparkSession, paths: str | list[str], out_dir: str | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Load GeoJSON files or folders into a feature table; quarantine files that fail with name and reason."""
    features, rejected = read_geojson_files(spark, paths, range_bytes)
    out = out_dir or run_folder(spark, "geojson_folder_ingest")
    name = F.element_at(F.split("path", "/"), -1).alias("file")
    features.select(name, "feature_index", *FEATURE_COLUMNS).write.mode("errorifexists").parquet(f"{out}/features")
    rejected.select(name, "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/features")


def geojson_compaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid document: bytes as written and compacted, features, vertices."""
    d = _docs(spark, tables_dir).where("doc.valid")
    d = d.select(
        "doc_id",
        F.octet_length("body").cast("bigint").alias("bytes_written"),
        F.octet_length(minify_json(F.col("body"))).cast("bigint").alias("bytes_compact"),
        F.size("doc.features").cast("bigint").alias("features"),
        F.aggregate("doc.features", F.lit(0).cast("bigint"), lambda a, f: a + f["points"]).alias("vertices"),
    )
    return d.select("*", F.when(F.col("vertices") > 0, F.col("bytes_compact") / F.col("vertices"))
                    .alias("bytes_per_vertex"))


def geojson_to_geoparquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert valid uploads once into a GeoParquet feature dataset and read it back.

    A rerun with the same ``out_dir`` replaces the dataset whole.
    """
    prepare(spark)
    parsed = materialize(spark, _docs(spark, tables_dir).select("doc_id", "doc"), "parsed_documents")
    rows = with_bbox_struct(feature_table(parsed))

    def write(folder: str) -> None:
        quarantine_documents(parsed).write.mode("errorifexists").parquet(f"{folder}/_quarantine")
        write_geoparquet(rows, folder, max(1, math.ceil(rows.count() / FEATURES_PER_FILE)), FEATURES_PER_GROUP)

    if out_dir:
        out, _ = versions.replace(spark, out_dir, write)
    else:
        out = run_folder(spark, "geojson_to_geoparquet")
        write(out)
    back = spark.read.schema(rows.schema).parquet(out)
    return back.select("doc_id", "feature_index", "feature_id", "properties", "geom_type", "geometry",
                       *[F.col(f"bbox.{c}").alias(c) for c in BOX_FIELDS])


# --------------------------------------------------------------------------
# Text sequences


def clean_line(text: F.Column) -> F.Column:
    """Trim JSON white space and one leading record separator."""
    t = F.regexp_replace(text, _EDGE_SPACE, "")
    t = F.regexp_replace(t, _RECORD_SEPARATOR, "")
    return F.regexp_replace(t, _EDGE_SPACE, "")


def resolve_resends(lines: DataFrame) -> DataFrame:
    """Keep one row per (source, line_no, text): earliest arrival, then lowest line_id.

    A partial aggregation, so re-sent copies are reduced before the shuffle.
    """
    pick = F.min_by(F.struct("line_id", "received_at"), F.struct("received_at", "line_id"))
    return lines.groupBy("source", "line_no", "text").agg(pick.alias("k")).select(
        "k.line_id", "source", "line_no", "k.received_at", "text")


def seq_lines(lines: DataFrame) -> DataFrame:
    """Resolved, cleaned, non-empty lines with their parsed feature."""
    kept = resolve_resends(lines.where(F.col("text").isNotNull()))
    c = kept.withColumn("clean", clean_line(F.col("text"))).where(F.length("clean") > 0)
    return c.withColumn("doc", parse_geojson(F.col("clean")))


def seq_features(parsed: DataFrame) -> DataFrame:
    ok = F.col("doc.valid") & (F.col("doc.root_type") == "Feature")
    f = parsed.where(ok).select("line_id", "source", "line_no", "received_at",
                                F.try_element_at("doc.features", F.lit(1)).alias("f"))
    return f.select("line_id", "source", "line_no", "received_at", *[F.col(f"f.{c}") for c in FEATURE_COLUMNS])


def seq_quarantine(parsed: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("doc.valid") & (F.col("doc.root_type") == "Feature"), F.lit(False))
    reason = F.when(~F.coalesce(F.col("doc.valid"), F.lit(False)), F.col("doc.error")).otherwise(
        F.concat(F.lit("not a Feature: "), F.coalesce(F.col("doc.root_type"), F.lit("no type"))))
    return parsed.where(~ok).select("line_id", reason.alias("reason"))


def geojson_seq_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load text-sequence lines into a feature table, resolving re-sent copies."""
    prepare(spark)
    lines = read_table(spark, tables_dir, "geojson_lines").select("line_id", "source", "line_no", "received_at", "text")
    parsed = materialize(spark, seq_lines(lines), "parsed_lines")
    out = out_dir or run_folder(spark, "geojson_seq_ingest")
    seq_features(parsed).write.mode("errorifexists").parquet(f"{out}/features")
    seq_quarantine(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/features")


# --------------------------------------------------------------------------
# Writing footprints as GeoJSON


def _json_string(v) -> str:
    return "null" if v is None else json.dumps(v, ensure_ascii=False)


def _json_float(v) -> str:
    return "null" if v is None else json_number(v)


@F.udf(T.StringType(), useArrow=True)
def feature_text(fid, name, subtype, klass, height, floors, geometry):
    """One compact Feature with the footprint's attributes as properties.

    The geometry comes as WKB: writing it in a function of its own would keep
    another Python process busy for every task.
    """
    props = (
        '{"name":' + _json_string(name) + ',"subtype":' + _json_string(subtype)
        + ',"class":' + _json_string(klass) + ',"height":' + _json_float(height)
        + ',"num_floors":' + ("null" if floors is None else str(int(floors))) + "}"
    )
    return ('{"type":"Feature","id":' + _json_string(fid) + ',"properties":' + props
            + ',"geometry":' + (geojson_text(geometry) or "null") + "}")


def building_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current buildings as compact Feature lines, with their region."""
    prepare(spark)
    current, _ = B.current_buildings(read_table(spark, tables_dir, "buildings"))
    return current.select("id", "region", feature_text("id", "names_primary", "subtype", "class", "height",
                                                       "num_floors", "geometry").alias("line"))


def collections_by_region(lines: DataFrame) -> DataFrame:
    """One compact FeatureCollection per region, features by id.

    Feature text is first joined in buckets by the first three characters
    of the id (for hex ids, 4,096 per region, spread over many tasks), and
    only the ordered bucket chunks are joined per region.
    """
    bucket = F.substring("id", 1, 3)
    chunks = lines.groupBy("region", bucket.alias("b")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("id", "line"))), lambda x: x["line"]), ",")
        .alias("chunk"),
        F.count(F.lit(1)).alias("n"),
    )
    docs = chunks.groupBy("region").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("b", "chunk"))), lambda x: x["chunk"]), ",")
        .alias("body"),
        F.sum("n").cast("bigint").alias("feature_count"),
    )
    return docs.select("region", "feature_count",
                       F.concat(F.lit('{"type":"FeatureCollection","features":['), "body", F.lit("]}"))
                       .alias("document"))


def geojson_collection_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one FeatureCollection file per region and return the documents."""
    docs = materialize(spark, collections_by_region(building_lines(spark, tables_dir)), "collections")
    out = out_dir or run_folder(spark, "geojson_collection_write")
    docs.select("region", "document").repartition("region").write.partitionBy("region").text(out)
    return docs


def write_collection_parts(lines: DataFrame, out: str, features_per_part: int) -> None:
    """Write each region's FeatureCollection as numbered files under a folder of its own.

    Every task writes one stretch of ids, so a region of any size is written
    side by side and no text holds it whole.  Joined in the order of their
    names, a region's files are its document, with a line break after each
    feature.
    """
    ends = lines.groupBy(F.col("region").alias("of")).agg(F.min("id").alias("first"), F.max("id").alias("last"))
    before = F.when(F.col("id") == F.col("first"), F.lit('{"type":"FeatureCollection","features":[')).otherwise(F.lit(","))
    text = F.concat(before, "line", F.when(F.col("id") == F.col("last"), F.lit("]}")).otherwise(F.lit("")))
    parts = max(1, math.ceil(lines.count() / features_per_part))
    joined = lines.join(ends, F.col("region").eqNullSafe(F.col("of"))).select("region", "id", text.alias("value"))
    joined.repartitionByRange(parts, "region", "id").sortWithinPartitions("region", "id").select("region", "value").write.partitionBy("region").text(out)


def geojson_collection_parts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, features_per_part: int = 500_000) -> DataFrame:
    """Write current buildings as one FeatureCollection per region, in parts, and list the files.

    Use it where a region is too large for ``geojson_collection_write``,
    which makes one text of it.
    """
    lines = materialize(spark, building_lines(spark, tables_dir), "feature_lines")
    out = out_dir or run_folder(spark, "geojson_collection_parts")
    write_collection_parts(lines, out, features_per_part)
    written = spark.read.text(out).groupBy("region", F.input_file_name().alias("path")).agg(F.count("*").alias("feature_count"), F.sum(F.octet_length("value") + 1).alias("size_bytes"))
    return written.select("region", F.element_at(F.split("path", "/"), -1).alias("file_name"), "feature_count", "size_bytes")


def geojson_seq_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      lines_per_file: int = 500_000) -> DataFrame:
    """Write newline-delimited Feature files under a folder per region; return the lines.

    A region gets one writer for each ``lines_per_file`` lines, by a hash
    of the id, so a very large region is written in parallel.
    """
    lines = materialize(spark, building_lines(spark, tables_dir), "feature_lines")
    out = out_dir or run_folder(spark, "geojson_seq_write")
    writers = lines.groupBy("region").agg(F.ceil(F.count("*") / lines_per_file).alias("writers"))
    spread = F.pmod(F.xxhash64("id"), F.col("writers"))
    lines.join(writers, "region").repartition("region", spread).select("region", "line").write.partitionBy("region").text(out)
    return lines
