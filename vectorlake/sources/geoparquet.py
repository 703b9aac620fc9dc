"""GeoParquet datasets: a spatially clustered writer and a pruning reader.

Writing
    Spark's Parquet writer cannot put custom key-value metadata in a
    footer, and GeoParquet needs the ``geo`` key with each file's extent.
    So rows are range-partitioned on a Z-order key of their box centre
    (nearby footprints land in the same file), sorted within each
    partition (nearby footprints share row groups), and every partition is
    written by one task with pyarrow inside ``mapInArrow``.  The task
    writes to a staging name and moves the finished file to a name fixed
    by its partition number, so a retried or speculative task replaces
    its own output and never adds a second copy.

Reading
    ``read_geoparquet`` scans a list of files (normally the survivors of
    file pruning) and, given a query box, adds four plain comparisons on
    the ``bbox`` leaves, which Spark pushes into the Parquet reader to
    skip row groups by their statistics.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.geometry import boxes_meet
from ..functions.wkb import TYPE_NAMES
from .files import resolve

BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
GEO_VERSION = "1.1.0"
GROUPS_PER_TASK = 8

FILE_SUMMARY = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("row_group_count", T.IntegerType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])

# Spreads the low 32 bits of a long so that bit i moves to bit 2i.
_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _spread_bits(v: Column) -> Column:
    for shift, mask in _SPREAD:
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def zorder_key(bbox: Column, domain=(-180.0, -90.0, 180.0, 90.0), bits: int = 20) -> Column:
    """Morton code of a box centre on a 2**bits grid over ``domain`` (clamped)."""
    x0, y0, x1, y1 = domain
    top = (1 << bits) - 1

    def cell(c: Column, lo: float, hi: float) -> Column:
        q = F.floor((c - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(1 << bits)))
        return F.least(F.greatest(q, F.lit(0)), F.lit(top)).cast("long")

    cx = (bbox["xmin"] + bbox["xmax"]) / 2
    cy = (bbox["ymin"] + bbox["ymax"]) / 2
    qx, qy = cell(cx, x0, x1), cell(cy, y0, y1)
    key = _spread_bits(qx).bitwiseOR(F.shiftleft(_spread_bits(qy), 1))
    return F.coalesce(key, F.lit(-1).cast("long"))


def _geometry_types(col: pa.Array) -> list[str]:
    """GeoParquet type names present in a WKB column, from the blob headers."""
    heads = pc.unique(pc.binary_slice(col.drop_null(), 0, 5))
    names = set()
    for h in heads.to_pylist():
        if h is None or len(h) < 5 or h[0] not in (0, 1):
            continue
        code = int.from_bytes(h[1:5], "little" if h[0] == 1 else "big")
        flags = code & 0xE0000000
        base = code & 0x0FFFFFFF
        dim, kind = divmod(base, 1000)
        if kind not in TYPE_NAMES:
            continue
        z = dim in (1, 3) or bool(flags & 0x80000000)
        names.add(TYPE_NAMES[kind] + (" Z" if z else ""))
    return sorted(names)


def _extent(bbox: pa.ChunkedArray) -> list | None:
    vals = []
    for name, fn in zip(BOX_FIELDS, ("min", "min", "max", "max")):
        field = pc.struct_field(bbox, name)
        mm = pc.min_max(field)
        v = mm[fn].as_py()
        if v is None:
            return None
        vals.append(float(v))
    return vals


def geo_metadata_json(types: list[str], extent: list | None, geometry_col: str = "geometry") -> str:
    """The ``geo`` footer value for one file."""
    col = {"encoding": "WKB", "geometry_types": types}
    if extent is not None:
        col["bbox"] = extent
    return json.dumps({"version": GEO_VERSION, "primary_column": geometry_col, "columns": {geometry_col: col}},
                      separators=(",", ":"))


def _file_writer(root_uri: str, rows_per_group: int, geometry_col: str, bbox_col: str):
    """The per-partition write function handed to ``mapInArrow``."""

    def write(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        fs, root = resolve(root_uri)
        name = f"part-{part:05d}.parquet"
        staging = f"{root}/_staging/{name}.{uuid.uuid4().hex}"
        fs.create_dir(f"{root}/_staging", recursive=True)
        writer = sink = None
        pending: list[pa.RecordBatch] = []
        buffered = 0
        rows = groups = 0
        types: set[str] = set()
        lo = [float("inf")] * 2
        hi = [float("-inf")] * 2

        def flush(force: bool):
            nonlocal pending, buffered, groups, rows
            while pending and (buffered >= rows_per_group or force):
                table = pa.Table.from_batches(pending)
                take = min(rows_per_group, table.num_rows)
                writer.write_table(table.slice(0, take), row_group_size=take)
                groups += 1
                rows += take
                rest = table.slice(take)
                pending = rest.to_batches() if rest.num_rows else []
                buffered = rest.num_rows

        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            if writer is None:
                sink = fs.open_output_stream(staging)
                writer = pq.ParquetWriter(sink, table.schema, compression="zstd", write_statistics=True)
            types.update(_geometry_types(table.column(geometry_col).combine_chunks()))
            ext = _extent(table.column(bbox_col))
            if ext is not None:
                lo = [min(lo[0], ext[0]), min(lo[1], ext[1])]
                hi = [max(hi[0], ext[2]), max(hi[1], ext[3])]
            pending.extend(table.to_batches())
            buffered += table.num_rows
            flush(False)
        if writer is None:
            return
        flush(True)
        extent = [lo[0], lo[1], hi[0], hi[1]] if lo[0] != float("inf") else None
        writer.add_key_value_metadata({"geo": geo_metadata_json(sorted(types), extent, geometry_col)})
        writer.close()
        sink.close()
        fs.move(staging, f"{root}/{name}")
        ext = extent or [None] * 4
        yield pa.RecordBatch.from_pylist(
            [{"file_name": name, "path": f"{root_uri.rstrip('/')}/{name}", "row_count": rows,
              "row_group_count": groups, "xmin": ext[0], "ymin": ext[1], "xmax": ext[2], "ymax": ext[3]}],
            schema=_arrow_schema(FILE_SUMMARY),
        )

    return write


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    mapping = {T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64()}
    return pa.schema([pa.field(f.name, mapping[type(f.dataType)]) for f in schema.fields])


def with_bbox_struct(df: DataFrame, xmin: str = "xmin", ymin: str = "ymin", xmax: str = "xmax",
                     ymax: str = "ymax") -> DataFrame:
    """Replace four box columns with GeoParquet's ``bbox`` struct of doubles."""
    box = F.struct(*[F.col(c).cast("double").alias(n) for c, n in zip((xmin, ymin, xmax, ymax), BOX_FIELDS)])
    box = F.when(F.col(xmin).isNotNull(), box)
    return df.withColumn("bbox", box).drop(xmin, ymin, xmax, ymax)


def write_geoparquet(df: DataFrame, path: str, num_files: int, rows_per_group: int,
                     geometry_col: str = "geometry", bbox_col: str = "bbox") -> DataFrame:
    """Write ``df`` as a spatially clustered GeoParquet dataset under ``path``.

    ``df`` carries WKB in ``geometry_col`` and a ``bbox`` struct of
    doubles.  ``path`` should be a new folder.  Returns one row per file
    written (name, full path, rows, row groups and exact extent), read
    back from a small summary table kept under ``path/_files``.
    """
    spark = df.sparkSession
    ordered = (
        df.withColumn("_z", zorder_key(F.col(bbox_col)))
        .repartitionByRange(max(1, num_files), "_z")
        .sortWithinPartitions("_z")
        .drop("_z")
    )
    root = path.rstrip("/")
    summary = ordered.mapInArrow(_file_writer(root, max(1, rows_per_group), geometry_col, bbox_col), FILE_SUMMARY)
    summary.write.mode("errorifexists").parquet(f"{root}/_files")
    return spark.read.parquet(f"{root}/_files")


def read_geoparquet(spark: SparkSession, paths: list[str], base_path: str | None = None,
                    box: tuple | None = None, strict: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """Scan GeoParquet files; with ``box``, keep rows whose ``bbox`` meets it.

    The box test compares the bare ``bbox.*`` leaves with literals, so it
    is pushed into the Parquet scan and whole row groups are skipped.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    if not paths:
        empty_schema = schema or T.StructType([])
        return spark.createDataFrame([], empty_schema)
    df = reader.parquet(*paths)
    if box is not None:
        leaves = tuple(F.col(f"bbox.{c}") for c in BOX_FIELDS)
        df = df.where(boxes_meet(leaves, tuple(F.lit(float(v)) for v in box), strict))
    return df


def read_row_groups(groups: DataFrame, schema: str) -> DataFrame:
    """Read exactly the given row groups, each by one task and none twice.

    ``groups`` has (path, row_group, first_row, rows), where ``rows`` lists
    the wanted positions within the group, or is null for all of them.
    ``schema`` names the top-level columns to read, with their types.
    Returns path, row_group, row_index (within the file) and those columns.
    ``groups`` is counted first, so pass a written table.
    """
    spark = groups.sparkSession
    wanted = T.StructType.fromDDL(schema)
    result = T.StructType.fromDDL("path string, row_group int, row_index bigint, " + schema)
    target = to_arrow_schema(wanted)

    def run(batches):
        for batch in batches:
            for path, group, first, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fs, name = resolve(path)
                with fs.open_input_file(name) as source:
                    table = pq.ParquetFile(source).read_row_group(group, columns=target.names)
                at = pa.array(range(table.num_rows) if rows is None else rows, pa.int64())
                table = table.select(target.names).cast(target)
                if rows is not None:
                    table = table.take(at)
                columns = [pa.array([path] * len(at), pa.string()), pa.array([group] * len(at), pa.int32()), pc.add(at, first)]
                for i, column in enumerate(columns):
                    table = table.add_column(i, result.names[i], column)
                yield from table.to_batches()

    n = groups.count()
    tasks = max(1, min(n, spark.sparkContext.defaultParallelism), -(-n // GROUPS_PER_TASK))
    placed = groups.select("path", F.col("row_group").cast("int"), F.col("first_row").cast("bigint"), F.col("rows").cast("array<bigint>"))
    return placed.repartition(tasks, "path", "row_group").mapInArrow(run, result)
