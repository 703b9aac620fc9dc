"""Parquet dataset metadata as tables: listings, footers, schemas, statistics.

Footers are read on executors (``mapInArrow`` over a table of paths, a
few files per task), once per file, into one nested *footer table*.
Every metadata table here (file catalog, geo metadata, schema catalog,
column-chunk statistics, row-group extents, totals) is a projection or
explode of that table, so callers that persist it read each footer once.
Only footers are read: no data page is touched.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import versions
from ..sources.files import resolve

LEAF = T.StructType([
    T.StructField("column_path", T.StringType()),
    T.StructField("leaf_index", T.IntegerType()),
    T.StructField("physical_type", T.StringType()),
    T.StructField("logical_type", T.StringType()),
    T.StructField("repetition", T.StringType()),
])
CHUNK = T.StructType([
    T.StructField("column_path", T.StringType()),
    T.StructField("num_values", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("compressed_size", T.LongType()),
    T.StructField("uncompressed_size", T.LongType()),
    T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
    T.StructField("min_double", T.DoubleType()),
    T.StructField("max_double", T.DoubleType()),
])
ROW_GROUP = T.StructType([
    T.StructField("row_group", T.IntegerType()),
    T.StructField("first_row", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("chunks", T.ArrayType(CHUNK)),
])
FOOTER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("row_group_count", T.IntegerType()),
    T.StructField("created_by", T.StringType()),
    T.StructField("kv", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("leaves", T.ArrayType(LEAF)),
    T.StructField("row_groups", T.ArrayType(ROW_GROUP)),
    T.StructField("error", T.StringType()),
])

# One leaf line of pyarrow's printed Parquet schema: repetition, type, name.
_LEAF_LINE = re.compile(r"^\s*(required|optional|repeated)\s+\S+.*;\s*$")


def list_files(spark: SparkSession, folder: str, with_time: bool = False) -> DataFrame:
    """Every data file below ``folder`` with its byte size (and last change); contents are not read.

    Spark's file index skips names starting with ``_`` or ``.``; partition
    folders (``key=value``) stay in the path as they are.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("length").alias("size_bytes"), *([F.col("modificationTime").alias("modified")] if with_time else []))
    )


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bytes):
        try:
            return v.decode("utf-8")
        except UnicodeDecodeError:
            return v.hex()
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (_dt.datetime, _dt.date, _dt.time)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    return str(v)


def _number(v) -> float | None:
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _logical(col) -> str | None:
    lt = col.logical_type.type if col.logical_type is not None else None
    if lt and lt.upper() != "NONE":
        return lt.upper()
    ct = col.converted_type
    if ct and ct.upper() != "NONE":
        return ct.upper()
    return None


def footer_record(path: str, size: int | None) -> dict:
    """Everything this package needs from one file's footer, as a plain record."""
    rec = {"path": path, "size_bytes": size}
    try:
        fs, p = resolve(path)
        with fs.open_input_file(p) as f:
            md = pq.ParquetFile(f).metadata
    except Exception as e:  # any unreadable file becomes an audit row
        rec["error"] = f"{type(e).__name__}: {e}"
        return rec
    schema = md.schema
    reps = [m.group(1).upper() for line in str(schema).splitlines() if (m := _LEAF_LINE.match(line))]
    leaves = []
    for i in range(md.num_columns):
        c = schema.column(i)
        leaves.append({
            "column_path": c.path, "leaf_index": i, "physical_type": c.physical_type,
            "logical_type": _logical(c), "repetition": reps[i] if i < len(reps) else None,
        })
    numeric = {i: leaves[i]["physical_type"] in ("INT32", "INT64", "FLOAT", "DOUBLE")
               and leaves[i]["logical_type"] in (None, "INT", "INTEGER", "INT_8", "INT_16", "INT_32", "INT_64",
                                                 "UINT_8", "UINT_16", "UINT_32", "UINT_64")
               for i in range(md.num_columns)}
    groups = []
    first = 0
    for g in range(md.num_row_groups):
        rg = md.row_group(g)
        chunks = []
        for i in range(rg.num_columns):
            cc = rg.column(i)
            st = cc.statistics
            has = st is not None and st.has_min_max
            mn = st.min if has else None
            mx = st.max if has else None
            chunks.append({
                "column_path": cc.path_in_schema,
                "num_values": cc.num_values,
                "null_count": st.null_count if st is not None and st.has_null_count else None,
                "compressed_size": cc.total_compressed_size,
                "uncompressed_size": cc.total_uncompressed_size,
                "min_value": _text(mn), "max_value": _text(mx),
                "min_double": _number(mn) if numeric[i] else None,
                "max_double": _number(mx) if numeric[i] else None,
            })
        groups.append({"row_group": g, "first_row": first, "row_count": rg.num_rows, "chunks": chunks})
        first += rg.num_rows
    kv = md.metadata or {}
    rec.update(
        row_count=md.num_rows,
        row_group_count=md.num_row_groups,
        created_by=md.created_by,
        kv=[{"key": k.decode("utf-8", "replace"), "value": v.decode("utf-8", "replace")} for k, v in kv.items()],
        leaves=leaves,
        row_groups=groups,
    )
    return rec


def _read_footers(batches):
    for batch in batches:
        recs = [footer_record(p, s) for p, s in zip(batch.column("path").to_pylist(),
                                                     batch.column("size_bytes").to_pylist())]
        if recs:
            yield pa.RecordBatch.from_pylist(recs, schema=_ARROW_FOOTER)


def read_footers(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """The footer table: one row per file of ``files`` (``path``, ``size_bytes``).

    The path table is spread over ``tasks`` partitions (default: the
    cluster's parallelism) so that footers are fetched concurrently.
    """
    spark = files.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    return files.select("path", "size_bytes").repartition(n).mapInArrow(_read_footers, FOOTER)


def known_footers(spark: SparkSession, folder: str, catalog: str) -> DataFrame:
    """The footer table of ``folder``, reading only files that ``catalog`` does not know yet.

    A file counts as known while its path, size and time of last change stay
    the same.  Several datasets may share one catalog.
    """
    key = ["path", "size_bytes", "modified"]
    files = list_files(spark, folder, with_time=True)
    read = lambda new: read_footers(new).join(new.select(key), ["path", "size_bytes"])
    return versions.compute_once(spark, catalog, files, key, read).select(FOOTER.names)


def file_catalog(footers: DataFrame) -> DataFrame:
    """One audit row per file from its footer alone."""
    keys = F.array_sort(F.array_distinct(F.transform("kv", lambda e: e["key"])))
    return footers.select(
        "path", "size_bytes", "row_count", "row_group_count", "created_by",
        F.when(F.col("error").isNull(), F.exists("kv", lambda e: e["key"] == "geo")).alias("has_geo"),
        F.when(F.col("error").isNull(), keys).alias("metadata_keys"),
        "error",
    )


GEO_SCHEMA = T.StructType([
    T.StructField("primary_column", T.StringType()),
    T.StructField("columns", T.MapType(T.StringType(), T.StructType([
        T.StructField("encoding", T.StringType()),
        T.StructField("geometry_types", T.ArrayType(T.StringType())),
        T.StructField("crs", T.StringType()),
        T.StructField("bbox", T.ArrayType(T.DoubleType())),
    ]))),
])


def geo_metadata(footers: DataFrame) -> DataFrame:
    """One row per file and geometry column of its ``geo`` footer value.

    A file without valid JSON there, or without any column in it, has one
    row with a null column name; ``geo_valid`` tells the two apart.

    A four-number box gives its values, a six-number box its first,
    second, fourth and fifth; anything else, or ``xmin > xmax``, gives an
    unknown (null) extent.
    """
    geo = F.try_element_at(F.filter("kv", lambda e: e["key"] == "geo"), F.lit(1))["value"]
    d = footers.where(F.col("error").isNull()).select("path", geo.alias("geo"))
    # JSON readers stop at the end of the first value; as part of an array, text after it changes the length or breaks it.
    length = lambda *after: F.json_array_length(F.concat(F.lit("["), "geo", *map(F.lit, after), F.lit("]")))
    valid = (length() == 1) & (length(",0") == 2)
    d = d.withColumn("g", F.from_json("geo", GEO_SCHEMA)).withColumn("geo_valid", F.coalesce(valid, F.lit(False)))
    columns = F.explode_outer(F.when(F.size("g.columns") > 0, F.col("g.columns")))
    good = d.where("geo_valid").select("path", "g.primary_column", columns.alias("column_name", "c"))
    named = F.col("column_name").isNotNull()
    bb = F.col("c.bbox")
    n = F.size(bb)
    pick = {
        "xmin": bb[0], "ymin": bb[1],
        "xmax": F.when(n == 6, bb[3]).otherwise(bb[2]),
        "ymax": F.when(n == 6, bb[4]).otherwise(bb[3]),
    }
    known = (n.isin(4, 6) & ~F.exists(bb, lambda v: v.isNull() | F.isnan(v)) & (pick["xmin"] <= pick["xmax"]))
    good = good.select(
        "path", "column_name",
        F.when(named, F.coalesce(F.col("column_name") == F.col("primary_column"), F.lit(False))).alias("is_primary"),
        F.col("c.encoding").alias("encoding"),
        F.when(named, F.array_join(F.array_sort(F.coalesce(F.col("c.geometry_types"), F.array().cast("array<string>"))), ",")).alias("geometry_types"),
        # Reading a string value drops its quotes; they belong to its JSON text.
        F.when(F.col("c.crs").rlike(r"^[\[{]"), F.col("c.crs")).when(F.col("c.crs").isNotNull(), F.regexp_extract(F.to_json(F.array("c.crs")), r"^\[(.*)\]$", 1)).alias("crs"),
        *[F.when(F.coalesce(known, F.lit(False)), v).alias(k) for k, v in pick.items()],
        F.lit(True).alias("geo_valid"),
    )
    bad = d.where(~F.col("geo_valid")).select(
        "path", F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("boolean").alias("is_primary"),
        F.lit(None).cast("string").alias("encoding"), F.lit(None).cast("string").alias("geometry_types"),
        F.lit(None).cast("string").alias("crs"),
        *[F.lit(None).cast("double").alias(k) for k in ("xmin", "ymin", "xmax", "ymax")],
        F.lit(False).alias("geo_valid"),
    )
    return good.unionByName(bad)


def schema_catalog(footers: DataFrame) -> DataFrame:
    """One row per file and leaf column: dotted path, types and repetition."""
    return footers.where(F.col("error").isNull()).select("path", F.explode("leaves").alias("l")).select(
        "path", "l.column_path", "l.leaf_index", "l.physical_type", "l.logical_type", "l.repetition")


def column_chunk_stats(footers: DataFrame) -> DataFrame:
    """One row per file, row group and leaf column with sizes and decoded statistics."""
    g = footers.where(F.col("error").isNull()).select("path", F.explode("row_groups").alias("g"))
    c = g.select("path", F.col("g.row_group").alias("row_group"), F.explode("g.chunks").alias("c"))
    return c.select("path", "row_group", "c.*")


def row_group_extents(footers: DataFrame, bbox: str = "bbox") -> DataFrame:
    """Each row group's box from the ``bbox`` leaf statistics, and its first row.

    Any missing statistic (or no ``bbox`` column) makes the extent unknown.
    """
    g = footers.where(F.col("error").isNull()).select("path", F.explode("row_groups").alias("g"))
    chunks = F.col("g.chunks")

    def stat(leaf: str, field: str):
        hit = F.filter(chunks, lambda c: c["column_path"] == f"{bbox}.{leaf}")
        return F.try_element_at(hit, F.lit(1))[field]

    vals = {
        "xmin": stat("xmin", "min_double"), "ymin": stat("ymin", "min_double"),
        "xmax": stat("xmax", "max_double"), "ymax": stat("ymax", "max_double"),
    }
    known = vals["xmin"].isNotNull() & vals["ymin"].isNotNull() & vals["xmax"].isNotNull() & vals["ymax"].isNotNull()
    return g.select(
        "path", F.col("g.row_group").alias("row_group"), F.col("g.first_row").alias("first_row"),
        F.col("g.row_count").alias("row_count"),
        *[F.when(known, v).alias(k) for k, v in vals.items()],
    )


def dataset_totals(catalog: DataFrame) -> DataFrame:
    """Files, bytes, rows and row groups of a dataset from its catalog alone."""
    ok = F.col("error").isNull()
    return catalog.agg(
        F.count(F.when(ok, 1)).alias("file_count"),
        F.coalesce(F.sum(F.when(ok, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(ok, F.col("row_count"))), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("row_group_count"))), F.lit(0)).cast("bigint").alias("total_row_groups"),
        F.count(F.when(~ok, 1)).alias("bad_files"),
    )


def layout_records(footers: DataFrame) -> DataFrame:
    """One JSON layout record per file: schema, row groups and column chunks."""
    leaves = F.transform("leaves", lambda l: F.struct(
        l["column_path"].alias("column_path"), l["physical_type"].alias("physical_type"),
        l["logical_type"].alias("logical_type"), l["repetition"].alias("repetition")))
    groups = F.transform("row_groups", lambda g: F.struct(
        g["row_group"].alias("ordinal"), g["row_count"].alias("num_rows"),
        F.transform(g["chunks"], lambda c: F.struct(
            c["column_path"].alias("column_path"), c["num_values"].alias("num_values"),
            c["null_count"].alias("null_count"), c["compressed_size"].alias("compressed_size"),
            c["uncompressed_size"].alias("uncompressed_size"), c["min_value"].alias("min"),
            c["max_value"].alias("max"))).alias("columns")))
    rec = F.struct(F.col("path"), F.col("row_count").alias("num_rows"), leaves.alias("schema"),
                   groups.alias("row_groups"))
    return footers.where(F.col("error").isNull()).select(
        "path", F.to_json(rec, {"ignoreNullFields": "false"}).alias("layout"))


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


_ARROW_FOOTER = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in FOOTER.fields])
