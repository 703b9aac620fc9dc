"""GeoParquet jobs: publish footprints, audit the dataset, search it with pruning.

``publish`` writes current buildings as a clustered GeoParquet dataset, into
a fresh folder of the shared checkpoint area or into a fixed one, whose
content it then replaces in one step (see ``sources.versions``).  Every job
that takes ``dataset_dir`` finds the latest version there.  Audit jobs read each
footer once (``footers``) and derive every metadata table from that.
Search jobs prune files by footer extent, skip row groups through
pushed-down ``bbox`` predicates, locate rows by box and fetch geometry
only for those rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions import wkb as wk
from ..functions.geometry import boxes_meet
from ..functions.udfs import shape_literal, wkb_info
from ..operators import aois as A
from ..operators import buildings as B
from ..operators import catalog as C
from ..operators import search as S
from ..operators import overlay as O
from ..operators import tiles
from ..operators.spatial_join import bbox_join
from ..session import materialize, prepare, run_folder
from ..sources import versions
from ..sources.files import as_uri
from ..sources.geoparquet import BOX_FIELDS, read_geoparquet, read_row_groups, write_geoparquet
from ..sources.tables import read_table

# Query box of the box searches: (xmin, ymin, xmax, ymax).
DEFAULT_BOX = (176.37, -38.135, 176.39, -38.115)

# Fixed sizes, so that files and row groups grow in number with the data.
# Beside its geometry, a building takes about 100 bytes.
FILE_BYTES = 512 << 20
ATTRIBUTE_BYTES = 100
ROWS_PER_FILE = 100_000
ROWS_PER_GROUP = 5_000


def current_for_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current buildings in the published row shape: WKB, ``names`` and a double ``bbox``."""
    prepare(spark)
    current, _ = B.current_buildings(read_table(spark, tables_dir, "buildings"), with_parts=True)
    return published_rows(current)


def published_rows(current: DataFrame) -> DataFrame:
    """Current buildings with their parts in the shape that the dataset stores."""
    box = G.bbox_cols(F.col("parts"))
    return current.select(
        "id", "version", "update_time", "region", "geometry",
        F.struct(F.col("names_primary").alias("primary")).alias("names"),
        "subtype", "class", "height", "num_floors",
        F.struct(*box).alias("bbox"),
    )


def publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows_per_file: int | None = None,
            rows_per_group: int = ROWS_PER_GROUP) -> tuple[str, DataFrame]:
    """Write the footprint dataset; returns its folder URI and the per-file summary.

    With ``out_dir``, the new dataset takes the place of the one there, and
    readers of the old one are not disturbed.
    """
    write = lambda folder: write_dataset(spark, current_for_publish(spark, tables_dir), folder, rows_per_file, rows_per_group)
    if out_dir:
        return versions.replace(spark, as_uri(out_dir), write)
    folder = as_uri(run_folder(spark, "geoparquet"))
    return folder, write(folder)


def write_dataset(spark: SparkSession, rows: DataFrame, folder: str, rows_per_file: int | None = None, rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Write published rows into the new ``folder``; returns the per-file summary.

    Files hold about ``FILE_BYTES`` before compression, or ``rows_per_file`` rows.
    """
    rows = materialize(spark, rows, "publish_rows")
    n, size = rows.agg(F.count("*"), F.sum(F.octet_length("geometry") + ATTRIBUTE_BYTES)).first()
    return write_geoparquet(rows, folder, max(1, math.ceil(n / rows_per_file if rows_per_file else (size or 0) / FILE_BYTES)), rows_per_group)


def geoparquet_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish current footprints as GeoParquet; one row per written file.

    A rerun with the same ``out_dir`` replaces the dataset whole.
    """
    _, summary = publish(spark, tables_dir, out_dir)
    return summary.select("file_name", "row_count", "row_group_count", "xmin", "ymin", "xmax", "ymax")


def footers(spark: SparkSession, folder: str, catalog_dir: str | None = None) -> DataFrame:
    """The footer table of every file under ``folder``, read once and kept.

    With ``catalog_dir`` it is kept there between runs, and only new and
    changed files are read.
    """
    if catalog_dir:
        return C.known_footers(spark, folder, catalog_dir)
    return materialize(spark, C.read_footers(C.list_files(spark, folder)), "footers")


def _dataset(spark: SparkSession, tables_dir: str, dataset_dir: str | None) -> str:
    """The given dataset's folder, or that of the footprints published for this call."""
    prepare(spark)
    return versions.data_folder(spark, as_uri(dataset_dir)) if dataset_dir else publish(spark, tables_dir)[0]


def _dataset_footers(spark: SparkSession, tables_dir: str, dataset_dir: str | None, catalog_dir: str | None = None) -> tuple[str, DataFrame]:
    folder = _dataset(spark, tables_dir, dataset_dir)
    return folder, footers(spark, folder, catalog_dir)


def dataset_file_listing(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Data files of the published dataset with their sizes."""
    return C.list_files(spark, _dataset(spark, tables_dir, dataset_dir))


def file_catalog(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None, catalog_dir: str | None = None) -> DataFrame:
    """Footer audit row per file of the published dataset."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir, catalog_dir)
    return C.file_catalog(f)


def geo_metadata(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Decoded ``geo`` footer metadata, one row per file and geometry column."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return C.geo_metadata(f)


def schema_catalog(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Every leaf column of every file with its Parquet types."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return C.schema_catalog(f)


def column_chunk_stats(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Sizes and decoded min/max statistics per file, row group and leaf column."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return C.column_chunk_stats(f)


def row_group_extents(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Box and first row of each row group from ``bbox`` statistics."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return C.row_group_extents(f)


def layout_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, dataset_dir: str | None = None) -> DataFrame:
    """Write one JSON layout record per file and return them."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    out = out_dir or run_folder(spark, "layout_export")
    C.layout_records(f).write.mode("errorifexists").json(out)
    return spark.read.schema("path string, layout string").json(out)


def dataset_totals(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Files, bytes, rows and row groups of the dataset from footers alone."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return C.dataset_totals(C.file_catalog(f))


def audit(spark: SparkSession, folder: str, out_dir: str | None = None, catalog_dir: str | None = None) -> DataFrame:
    """Write the catalog tables of a dataset and return one verdict row per file."""
    f = footers(spark, folder, catalog_dir)
    out = out_dir or run_folder(spark, "geoparquet_audit")
    catalog = C.file_catalog(f)
    tables = {
        "file_catalog": catalog, "geo_metadata": C.geo_metadata(f), "schema_catalog": C.schema_catalog(f),
        "column_chunk_stats": C.column_chunk_stats(f), "row_group_extents": C.row_group_extents(f),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    cat = spark.read.parquet(f"{out}/file_catalog")
    geo = spark.read.parquet(f"{out}/geo_metadata").where("is_primary")
    ext = spark.read.parquet(f"{out}/row_group_extents")
    g = geo.select("path", *[F.col(c).alias("g_" + c) for c in BOX_FIELDS])
    per_file = ext.join(g, "path", "left").groupBy("path").agg(
        F.bool_and(F.col("xmin").isNotNull()).alias("stats_complete"),
        F.bool_and(
            F.when(F.col("xmin").isNull(), F.lit(True)).otherwise(
                (F.col("g_xmin") <= F.col("xmin")) & (F.col("g_ymin") <= F.col("ymin"))
                & (F.col("g_xmax") >= F.col("xmax")) & (F.col("g_ymax") >= F.col("ymax")))
        ).alias("contained"),
        F.first(F.col("g_xmin").isNotNull(), ignorenulls=True).alias("geo_known"),
    )
    out_df = cat.join(per_file, "path", "left").select(
        "path", "row_count", "row_group_count", "has_geo",
        F.coalesce(F.col("stats_complete"), F.col("error").isNull()).alias("stats_complete"),
        F.when(F.coalesce(F.col("geo_known"), F.lit(False)), F.col("contained")).alias("extent_ok"),
    )
    return out_df


def geoparquet_audit(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None, catalog_dir: str | None = None) -> DataFrame:
    """End-to-end footer audit of the published dataset: one verdict per file."""
    return audit(spark, _dataset(spark, tables_dir, dataset_dir), catalog_dir=catalog_dir)


# --------------------------------------------------------------------------
# Box search


def _kept_paths(catalog: DataFrame, geo: DataFrame, box: tuple, strict: bool = False) -> list[str]:
    """Surviving file paths; only paths (bounded by the file count) reach the driver."""
    return [r.path for r in S.prune_files(catalog, geo, box, strict).select("path").collect()]


def file_prune(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX, strict: bool = False, dataset_dir: str | None = None) -> DataFrame:
    """Dataset files whose geo box meets the query box, or whose extent is unknown."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return S.prune_files(C.file_catalog(f), C.geo_metadata(f), box, strict)


def row_group_prune(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX,
                    strict: bool = False, dataset_dir: str | None = None) -> DataFrame:
    """Row groups of kept files whose statistics meet the box, or are unknown."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    kept = S.prune_files(C.file_catalog(f), C.geo_metadata(f), box, strict)
    return S.prune_row_groups(C.row_group_extents(f), kept, box, strict)


def _locate(spark: SparkSession, f: DataFrame, box: tuple, strict: bool) -> tuple[list[str], DataFrame]:
    paths = _kept_paths(C.file_catalog(f), C.geo_metadata(f), box, strict)
    return paths, S.locate_rows(spark, paths, C.row_group_extents(f), box, strict)


def row_locate(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX, strict: bool = False, dataset_dir: str | None = None) -> DataFrame:
    """File, row group and position of every dataset row whose box meets the query box."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return _locate(spark, f, box, strict)[1]


def row_fetch(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX, strict: bool = False, dataset_dir: str | None = None) -> DataFrame:
    """Primary name and geometry of the rows found by ``row_locate``, fetched by address."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    paths, located = _locate(spark, f, box, strict)
    located = materialize(spark, located, "located_rows")
    got = S.fetch_rows(spark, located.select("path", "row_index", "row_group", "row_in_group"),
                       [F.col("names.primary").alias("names_primary"), "geometry"], paths, where=_box_test(box, strict))
    return got.select("path", "row_group", "row_in_group", "names_primary", "geometry")


def row_group_matches(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX,
                      strict: bool = False, dataset_dir: str | None = None) -> DataFrame:
    """Matching row positions per file and row group, in order."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return S.group_matches(_locate(spark, f, box, strict)[1])


def geoparquet_read_bbox(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX,
                         strict: bool = False, dataset_dir: str | None = None, catalog_dir: str | None = None) -> DataFrame:
    """Dataset rows whose box meets the query box, reading only files and row groups that can match."""
    _, f = _dataset_footers(spark, tables_dir, dataset_dir, catalog_dir)
    paths = _kept_paths(C.file_catalog(f), C.geo_metadata(f), box, strict)
    df = read_geoparquet(spark, paths, box=box, strict=strict)
    return df.select("id", "version", "region", "geometry", *[F.col(f"bbox.{c}").alias(c) for c in BOX_FIELDS])


# --------------------------------------------------------------------------
# Best-overlap search


def _dataset_shapes(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode dataset rows into the prepared building form used by the pair predicates."""
    d = rows.select("id", *keep, "geometry", *[F.col(f"bbox.{c}").alias("b_" + c) for c in BOX_FIELDS])
    d = d.withColumn("g", wkb_info(F.col("geometry"), True))
    return d.select(
        F.col("id").alias("building_id"), *keep, *[F.col("b_" + c) for c in BOX_FIELDS],
        G.area(F.col("g.parts")).alias("b_area"), G.shape(F.col("g.parts")).alias("b_shape"),
    )


def best_overlap_search(spark: SparkSession, tables_dir: str, aoi_id: int | None = None, dataset_dir: str | None = None, catalog_dir: str | None = None) -> DataFrame:
    """For one AOI, the dataset footprint with the largest positive overlap.

    Narrows files by footer extent, row groups by pushed-down ``bbox``
    statistics and rows by box, then fetches geometry and names only for
    the rows left and compares exact shapes.  ``aoi_id`` defaults to the
    lowest valid AOI.  Stage counts are written next to the result.
    """
    prepare(spark)
    raw = read_table(spark, tables_dir, "aois")
    if aoi_id is None:
        parsed = materialize(spark, A.parse_aois(raw), "parsed_aois")
        aoi_id = parsed.where("valid").agg(F.min("aoi_id")).first()[0]
    else:
        # Filter before parsing: the parser is opaque to the optimizer.
        parsed = A.parse_aois(raw.where(F.col("aoi_id") == F.lit(aoi_id)))
    row = parsed.where(F.col("aoi_id") == F.lit(aoi_id)).select("valid", "geometry", *BOX_FIELDS, "area").first()
    out_cols = "aoi_id bigint, building_id string, name string, overlap_area double, building_area double"
    if row is None or not row["valid"]:
        return spark.createDataFrame([], out_cols)
    box = tuple(row[c] for c in BOX_FIELDS)
    aoi_geom = wk.decode(bytes(row["geometry"])).geom
    aoi_shape = shape_literal(spark, aoi_geom)

    folder, f = _dataset_footers(spark, tables_dir, dataset_dir, catalog_dir)
    catalog, geo, extents = C.file_catalog(f), C.geo_metadata(f), C.row_group_extents(f)
    kept_files = S.prune_files(catalog, geo, box, strict=True)
    paths = [r.path for r in kept_files.select("path").collect()]
    kept_groups = S.prune_row_groups(extents, kept_files, box, strict=True)
    located = materialize(spark, S.locate_rows(spark, paths, extents, box, strict=True), "candidates")
    fetched = S.fetch_rows(spark, located.select("path", "row_index"),
                           ["id", F.col("names.primary").alias("name"), "geometry", "bbox"], paths,
                           where=_box_test(box, True))
    shapes = materialize(spark, _dataset_shapes(fetched, keep=("name",)), "candidate_shapes")
    raw = G.overlap_area(aoi_shape["slopes"], F.col("b_shape.slopes"))
    scored = shapes.select(
        "building_id", "name", "b_area",
        G.positive_overlap(raw, F.lit(float(row["area"])), F.col("b_area")).alias("overlap_area"),
    ).where(F.col("overlap_area") > 0)
    best = scored.agg(F.min_by(F.struct("building_id", "name", "overlap_area", "b_area"),
                               F.struct((-F.col("overlap_area")).alias("o"), F.col("building_id").alias("b")))
                      .alias("w")).where(F.col("w").isNotNull())
    result = best.select(F.lit(aoi_id).cast("bigint").alias("aoi_id"), "w.building_id", "w.name",
                         "w.overlap_area", F.col("w.b_area").alias("building_area"))
    report = spark.createDataFrame(
        [(aoi_id,)], "aoi_id bigint"
    ).select(
        "aoi_id",
        F.lit(catalog.where("error is null").count()).alias("files_total"),
        F.lit(len(paths)).alias("files_kept"),
        F.lit(extents.count()).alias("row_groups_total"),
        F.lit(kept_groups.count()).alias("row_groups_kept"),
        F.lit(located.count()).alias("bbox_rows"),
    )
    report.write.mode("errorifexists").parquet(run_folder(spark, "best_overlap_search_report"))
    return result


def _box_test(box: tuple, strict: bool):
    """The box test on the bare ``bbox`` leaves, in the form Parquet pushdown accepts."""
    leaves = tuple(F.col(f"bbox.{c}") for c in BOX_FIELDS)
    return boxes_meet(leaves, tuple(F.lit(float(v)) for v in box), strict)


A_BOX = ("a_xmin", "a_ymin", "a_xmax", "a_ymax")


def _file_boxes(f: DataFrame) -> DataFrame:
    """Readable files with their primary geometry extent (null when unknown)."""
    catalog, geo = C.file_catalog(f), C.geo_metadata(f)
    return catalog.where("error is null").select("path").join(
        geo.where("is_primary").select("path", *[F.col(c).alias("f_" + c) for c in BOX_FIELDS]), "path", "left")


def _file_hits(left: DataFrame, files: DataFrame, strict: bool) -> DataFrame:
    """(aoi_id, path) for every AOI and file whose known extent meets the AOI box."""
    known = files.where(F.col("f_xmin").isNotNull())
    return bbox_join(left, known, A_BOX, tuple("f_" + c for c in BOX_FIELDS), strict=strict).select("aoi_id", "path")


PARTS = "array<struct<kind:int,rings:array<struct<x:array<double>,y:array<double>>>>>"
CANDIDATE = "id string, geometry binary, bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>"


def matching_groups(left: DataFrame, f: DataFrame, strict: bool) -> DataFrame:
    """(path, row_group, first_row) of the row groups that may hold a row some AOI box meets.

    File extents are joined first and row-group extents then; unknown ones
    are kept.  The list stays distributed, however long it is.
    """
    files = _file_boxes(f)
    kept = _file_hits(left, files, strict).select("path").union(files.where(F.col("f_xmin").isNull()).select("path")).distinct()
    groups = C.row_group_extents(f).join(kept, "path", "left_semi")
    address = ["path", "row_group", "first_row"]
    known = groups.where(F.col("xmin").isNotNull()).select(*address, *[F.col(c).alias("g_" + c) for c in BOX_FIELDS])
    met = bbox_join(left, known, A_BOX, tuple("g_" + c for c in BOX_FIELDS), strict=strict).select(*address)
    return met.union(groups.where(F.col("xmin").isNull()).select(*address)).distinct()


def pruned_buildings(spark: SparkSession, areas: DataFrame, f: DataFrame, strict: bool = True) -> DataFrame:
    """The dataset's buildings whose box some area's box meets, with their parts.

    Only row groups that some area meets are read, and of them only ``bbox``.
    Geometry is fetched for the rows that are left; others are dropped by the
    task that reads their row group.
    """
    groups = materialize(spark, matching_groups(areas.select("aoi_id", *A_BOX), f, strict), "matching_groups")
    rows = read_row_groups(groups.withColumn("rows", F.lit(None)), CANDIDATE.split(", ", 2)[2]).select(
        "path", "row_group", "row_index", *[F.col(f"bbox.{c}").alias("b_" + c) for c in BOX_FIELDS], F.monotonically_increasing_id().cast("string").alias("building_id"))
    rows = materialize(spark, rows, "group_boxes")
    boxes = rows.withColumns({"b_area": F.lit(0.0), "b_parts": F.lit(None).cast(PARTS)})
    near = rows.join(tiles.building_sums(areas, boxes, strict, intersects=False), "building_id", "left_semi").join(groups, ["path", "row_group"])
    wanted = near.groupBy("path", "row_group", "first_row").agg(F.collect_set(F.col("row_index") - F.col("first_row")).alias("rows"))
    fetched = read_row_groups(materialize(spark, wanted, "wanted_rows"), CANDIDATE)
    shapes = fetched.select("id", *[F.col(f"bbox.{c}").alias("b_" + c) for c in BOX_FIELDS], wkb_info(F.col("geometry"), True)["parts"].alias("b_parts"))
    shapes = shapes.select(F.col("id").alias("building_id"), *["b_" + c for c in BOX_FIELDS], G.area(F.col("b_parts")).alias("b_area"), "b_parts")
    return materialize(spark, shapes, "candidate_shapes")


def aoi_pruned_batch_search(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Best-overlap search for every AOI against the dataset, with file and row-group pruning."""
    prepare(spark)
    aois = materialize(spark, A.prepared_aois(read_table(spark, tables_dir, "aois")), "prepared_aois")
    _, f = _dataset_footers(spark, tables_dir, dataset_dir)
    return O.best_matches(aois, pruned_buildings(spark, aois, f)).select("aoi_id", "building_id", "overlap_area")


def pruning_report(spark: SparkSession, tables_dir: str, dataset_dir: str | None = None) -> DataFrame:
    """Per valid AOI: files, row groups and rows surviving each stage of a pruned search."""
    prepare(spark)
    aois = materialize(spark, A.prepared_aois(read_table(spark, tables_dir, "aois")), "prepared_aois")
    folder, f = _dataset_footers(spark, tables_dir, dataset_dir)
    catalog, extents = C.file_catalog(f), C.row_group_extents(f)
    a_box = A_BOX
    a = aois.select("aoi_id", *a_box)
    files = _file_boxes(f)
    unknown_files = files.where(F.col("f_xmin").isNull()).select("path")
    file_hits = materialize(spark, _file_hits(a, files, strict=False), "file_hits")
    # Row groups with a known extent that meet the AOI, in a file kept for it.
    rg_known = extents.where(F.col("xmin").isNotNull()).select(
        "path", "row_group", *[F.col(c).alias("g_" + c) for c in BOX_FIELDS])
    rg_hits = bbox_join(a, rg_known, a_box, tuple("g_" + c for c in BOX_FIELDS)).select("aoi_id", "path")
    rg_in_known = rg_hits.join(file_hits, ["aoi_id", "path"], "left_semi")
    rg_in_unknown = rg_hits.join(unknown_files, "path", "left_semi")
    # Row groups with an unknown extent are kept whenever their file is.
    rg_unknown_per_file = extents.where(F.col("xmin").isNull()).groupBy("path").agg(F.count(F.lit(1)).alias("u"))
    unknown_rg_in_known = file_hits.join(rg_unknown_per_file, "path").groupBy("aoi_id").agg(F.sum("u").alias("n"))
    consts = catalog.where("error is null").agg(
        F.count(F.lit(1)).alias("files_total"),
        F.coalesce(F.sum("row_group_count"), F.lit(0)).cast("bigint").alias("row_groups_total"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_total"),
    ).first()
    n_unknown_files = unknown_files.count()
    unknown_files_rg = extents.join(unknown_files, "path", "left_semi").where(
        F.col("xmin").isNull()).count()

    # Row stages: box candidates through pruning, geometry fetched for them only.
    row_counts = O.area_sums(aois, pruned_buildings(spark, aois, f, strict=False)).select(
        "aoi_id", F.col("near").alias("bbox_rows"), F.col("intersecting").alias("exact_rows"), F.col("overlapping").alias("overlap_rows"))

    def per_aoi(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("aoi_id").agg(F.count(F.lit(1)).alias(name))

    out = (
        a.select("aoi_id")
        .join(per_aoi(file_hits, "fk"), "aoi_id", "left")
        .join(per_aoi(rg_in_known, "rk"), "aoi_id", "left")
        .join(per_aoi(rg_in_unknown, "ru"), "aoi_id", "left")
        .join(unknown_rg_in_known, "aoi_id", "left")
        .join(row_counts, "aoi_id", "left")
    )
    z = F.lit(0)
    return out.select(
        "aoi_id",
        F.lit(consts["files_total"]).cast("bigint").alias("files_total"),
        (F.coalesce(F.col("fk"), z) + F.lit(n_unknown_files)).cast("bigint").alias("files_kept"),
        F.lit(consts["row_groups_total"]).cast("bigint").alias("row_groups_total"),
        (F.coalesce(F.col("rk"), z) + F.coalesce(F.col("ru"), z) + F.coalesce(F.col("n"), z)
         + F.lit(unknown_files_rg)).cast("bigint").alias("row_groups_kept"),
        F.lit(consts["rows_total"]).cast("bigint").alias("rows_total"),
        F.coalesce(F.col("bbox_rows"), z).cast("bigint").alias("bbox_rows"),
        F.coalesce(F.col("exact_rows"), z).cast("bigint").alias("exact_rows"),
        F.coalesce(F.col("overlap_rows"), z).cast("bigint").alias("overlap_rows"),
    )
