"""Jobs over an object-store listing of dataset releases (``bucket/key`` rows).

All are string functions and one aggregation; nothing is fetched from
the store itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare
from ..sources.tables import read_table

# Release prefix of the parts listing.
DEFAULT_PREFIX = "tilebarn-ap-south-7/release/2025-09-24.0/theme=buildings/type=building/"
# bucket/release/RELEASE/theme=THEME/type=TYPE/NAME
_RELEASE_KEY = r"^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "dataset_objects")


def is_data_part(name: F.Column) -> F.Column:
    """A Parquet part: ends in ``.parquet`` and is not hidden (``_`` or ``.`` first)."""
    return name.endswith(".parquet") & ~name.startswith("_") & ~name.startswith(".")


def parts_under(objects: DataFrame, prefix: str) -> DataFrame:
    """Parquet parts directly under ``prefix`` (exact, case-sensitive)."""
    n = len(prefix)
    rest = F.substring(F.col("object_key"), n + 1, 1 << 30)
    d = objects.where(F.col("object_key").startswith(prefix)).withColumn("file_name", rest)
    d = d.where(~F.col("file_name").contains("/") & is_data_part(F.col("file_name")))
    return d.select("object_key", "file_name", "size_bytes", "last_modified")


def published_parts_listing(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Parquet parts of one release prefix with sizes and times."""
    return parts_under(_objects(spark, tables_dir), prefix)


def https_urls(objects: DataFrame, region: str | None = None) -> DataFrame:
    """Bucket, key, region and virtual-hosted HTTPS URL of every object."""
    bucket = F.substring_index(F.col("object_key"), "/", 1)
    d = objects.select("object_key", bucket.alias("bucket"))
    key = F.expr("substring(object_key, length(bucket) + 2)")
    derived = F.regexp_extract(F.col("bucket"), r"^[^-]*-(.*)$", 1)
    reg = F.lit(region) if region is not None else F.when(F.col("bucket").contains("-"), derived).otherwise(F.lit(""))
    d = d.select("object_key", "bucket", reg.alias("region"), key.alias("key"))
    url = F.concat(F.lit("https://"), "bucket", F.lit(".s3."), "region", F.lit(".amazonaws.com/"), "key")
    return d.select("object_key", "bucket", "region", url.alias("url"))


def object_https_urls(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """Rewrite ``bucket/key`` object paths as HTTPS URLs."""
    return https_urls(_objects(spark, tables_dir), region)


def inventory_totals(objects: DataFrame) -> DataFrame:
    """Parquet parts, their bytes and other objects per bucket, release, theme and type."""
    k = F.col("object_key")
    parts = [F.regexp_extract(k, _RELEASE_KEY, i) for i in range(1, 6)]
    d = objects.where(k.rlike(_RELEASE_KEY)).select(
        *[p.alias(n) for p, n in zip(parts, ("bucket", "release", "theme", "type", "name"))], "size_bytes")
    part = is_data_part(F.col("name"))
    return d.groupBy("bucket", "release", "theme", "type").agg(
        F.count(F.when(part, 1)).alias("parquet_files"),
        F.coalesce(F.sum(F.when(part, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("parquet_bytes"),
        F.count(F.when(~part, 1)).alias("other_objects"),
    )


def release_inventory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of Parquet parts per bucket, release, theme and type."""
    return inventory_totals(_objects(spark, tables_dir))


# Reference SQL (DuckDB dialect) over a view named dataset_objects, used
# by the tests to check the Spark jobs above with their default parameters.
PUBLISHED_PARTS_SQL = """
SELECT object_key,
       substr(object_key, length('tilebarn-ap-south-7/release/2025-09-24.0/theme=buildings/type=building/') + 1)
         AS file_name,
       size_bytes, last_modified
FROM dataset_objects
WHERE starts_with(object_key, 'tilebarn-ap-south-7/release/2025-09-24.0/theme=buildings/type=building/')
  AND strpos(substr(object_key,
        length('tilebarn-ap-south-7/release/2025-09-24.0/theme=buildings/type=building/') + 1), '/') = 0
  AND ends_with(object_key, '.parquet')
  AND NOT starts_with(substr(object_key,
        length('tilebarn-ap-south-7/release/2025-09-24.0/theme=buildings/type=building/') + 1), '_')
  AND NOT starts_with(substr(object_key,
        length('tilebarn-ap-south-7/release/2025-09-24.0/theme=buildings/type=building/') + 1), '.')
"""

HTTPS_URLS_SQL = """
SELECT object_key,
       split_part(object_key, '/', 1) AS bucket,
       CASE WHEN strpos(split_part(object_key, '/', 1), '-') > 0
            THEN regexp_extract(split_part(object_key, '/', 1), '^[^-]*-(.*)$', 1) ELSE '' END AS region,
       'https://' || split_part(object_key, '/', 1) || '.s3.' ||
       CASE WHEN strpos(split_part(object_key, '/', 1), '-') > 0
            THEN regexp_extract(split_part(object_key, '/', 1), '^[^-]*-(.*)$', 1) ELSE '' END
       || '.amazonaws.com/' || substr(object_key, length(split_part(object_key, '/', 1)) + 2) AS url
FROM dataset_objects
"""

INVENTORY_TOTALS_SQL = """
WITH k AS (
  SELECT regexp_extract(object_key, '^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$', 1) AS bucket,
         regexp_extract(object_key, '^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$', 2) AS release,
         regexp_extract(object_key, '^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$', 3) AS theme,
         regexp_extract(object_key, '^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$', 4) AS type,
         regexp_extract(object_key, '^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$', 5) AS name,
         size_bytes
  FROM dataset_objects
  WHERE regexp_matches(object_key, '^([^/]+)/release/([^/]+)/theme=([^/]+)/type=([^/]+)/([^/]+)$')
), p AS (
  SELECT *, ends_with(name, '.parquet') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.') AS part
  FROM k
)
SELECT bucket, release, theme, type,
       count(*) FILTER (WHERE part) AS parquet_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE part), 0) AS BIGINT) AS parquet_bytes,
       count(*) FILTER (WHERE NOT part) AS other_objects
FROM p GROUP BY bucket, release, theme, type
"""
