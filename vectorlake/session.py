"""Session setup: recommended settings, shipping the package, work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

MIN_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

# Settings this library relies on: adaptive execution (runtime join
# strategy, partition coalescing and skew splitting) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Geometry decoding costs far more per byte than scanning, so small
    # shuffle outputs should still be split across the cores.
    MIN_PARTITION: "128KB",
}

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str = "local[*]", app_name: str = "vectorlake", **conf) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` wins."""
    b = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors, and split small shuffles unless the session says how.

    All other settings stay as the caller has them.
    """
    if not spark.sparkContext.getConf().contains(MIN_PARTITION):
        spark.conf.set(MIN_PARTITION, RECOMMENDED_CONF[MIN_PARTITION])
    ship_package(spark)


def spread(df):
    """Round-robin ``df`` over at least the cluster's core count before CPU-heavy Python work.

    Small inputs (one file of text) otherwise decode in a single task;
    inputs already split wider are left as they are.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < n:
        return df.repartition(n)
    return df


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path, once."""
    sc = spark.sparkContext
    if getattr(sc, "_vectorlake_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="vectorlake-pkg-")
    path = os.path.join(folder, "vectorlake.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(path, "w") as zf:
        for dirpath, _, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    sc._vectorlake_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: jobs must not fall back to a local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/vectorlake/{name}/{uuid.uuid4().hex}"


_written: dict[str, list[str]] = {}


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once to a fresh folder in the shared checkpoint area and read it back.

    Cuts the lineage of an expensive intermediate (decoded geometry) that
    several later stages read, so a lost executor re-reads the table
    instead of decoding again, and later scans prune to the columns they use.
    """
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    _written.setdefault(spark.sparkContext.applicationId, []).append(path)
    return spark.read.parquet(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Remove the tables that ``materialize`` wrote in this application; returns their number.

    Call it once results are stored: DataFrames that jobs returned may still
    read these tables.  Nothing else in the checkpoint area is touched.
    """
    paths = _written.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return len(paths)
