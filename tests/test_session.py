"""Intermediate tables: removed on request, and nothing else with them."""

from __future__ import annotations

from vectorlake import session


def test_remove_intermediates(spark):
    other = session.run_folder(spark, "result")
    spark.range(3).write.parquet(other)
    mine = session.materialize(spark, spark.range(5), "numbers")
    assert mine.count() == 5 and session.remove_intermediates(spark) >= 1
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(other).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    exists = lambda p: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p))
    assert not any(exists(p) for p in mine.inputFiles()) and exists(other)
    assert session.remove_intermediates(spark) == 0


def test_settings_of_the_caller_stay(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        session.prepare(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
