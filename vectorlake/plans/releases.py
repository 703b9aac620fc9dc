"""Keep a published footprint dataset up to date with later deliveries.

A release is a GeoParquet folder with the current buildings.  Beside them,
``_withdrawn`` keeps the ids whose highest version has no usable geometry,
so that an update can tell an outdated version from a new one without the
raw rows of earlier deliveries, and ``_changes`` says what the update did.

An update writes a new folder.  New versions are spread over all regions, so
nearly every file holds one; the stored rows are copied without decoding
their geometry, and readers of the old folder are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import buildings as B
from ..session import materialize, prepare, run_folder
from ..sources.files import as_uri
from ..sources.tables import read_table
from .geoparquet import published_rows, write_dataset

WITHDRAWN = "id string, version int"


def _split(spark: SparkSession, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to publish, withdrawn ids) among the highest versions in ``raw``."""
    decoded = materialize(spark, B.decoded_latest(raw, with_parts=True), "decoded_delivery")
    current, unusable = B.split_decoded(decoded, with_parts=True)
    return published_rows(current), unusable.select("id", "version")


def start_release(spark: SparkSession, raw: DataFrame, out_dir: str | None = None) -> str:
    """Publish the current buildings of ``raw`` as the first release; returns its folder."""
    prepare(spark)
    folder = as_uri(out_dir or run_folder(spark, "release"))
    rows, withdrawn = _split(spark, raw)
    write_dataset(spark, rows, folder)
    withdrawn.write.parquet(f"{folder}/_withdrawn")
    return folder


def update_release(spark: SparkSession, release: str, delivery: DataFrame, out_dir: str | None = None) -> tuple[str, DataFrame]:
    """Write the release that follows from ``release`` and newly delivered building rows.

    Returns its folder and the change report: (id, change, old_version,
    new_version) of every building that was added, updated or removed.
    Delivered versions that are not above the known one change nothing, so a
    delivery may be applied again.
    """
    prepare(spark)
    folder = as_uri(out_dir or run_folder(spark, "release"))
    rows, unusable = _split(spark, delivery)
    stored = spark.read.schema(rows.schema).parquet(release)
    withdrawn = spark.read.schema(WITHDRAWN).parquet(f"{release}/_withdrawn")

    before = stored.select("id", F.col("version").alias("old_version"), F.lit(True).alias("was_current"))
    known = before.union(withdrawn.select("id", "version", F.lit(False)))
    offered = rows.select("id", "version", F.lit(True).alias("is_current")).union(unusable.select("id", "version", F.lit(False)))
    newer = F.col("old_version").isNull() | (F.col("version") > F.col("old_version"))
    accepted = materialize(spark, offered.join(known, "id", "left").where(newer), "accepted_versions")

    ids = accepted.select("id")
    write_dataset(spark, stored.join(ids, "id", "left_anti").select(rows.columns).union(rows.join(ids, "id", "left_semi")), folder)
    withdrawn.join(ids, "id", "left_anti").union(accepted.where("not is_current").select("id", "version")).write.parquet(f"{folder}/_withdrawn")

    was = F.coalesce("was_current", F.lit(False))
    change = F.when(was & F.col("is_current"), "updated").when(was, "removed").when(F.col("is_current"), "added")
    changes = accepted.select(
        "id", change.alias("change"), F.when(was, F.col("old_version")).alias("old_version"), F.when(F.col("is_current"), F.col("version")).alias("new_version"))
    changes.where("change is not null").write.parquet(f"{folder}/_changes")
    return folder, spark.read.schema(changes.schema).parquet(f"{folder}/_changes")


def release_incremental_update(spark: SparkSession, tables_dir: str, since: str = "2025-06-01 00:00:00+00:00") -> DataFrame:
    """Publish the buildings delivered before ``since``, apply the later rows and report what changed."""
    raw = read_table(spark, tables_dir, "buildings")
    early = F.col("update_time") < F.lit(since).cast("timestamp")
    _, changes = update_release(spark, start_release(spark, raw.where(early)), raw.where(~early))
    return changes
