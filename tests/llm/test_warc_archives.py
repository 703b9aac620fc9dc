"""WARC files: round trip, revisits and equal bytes on every run."""

from __future__ import annotations

from vectorlake.llm.queries import archived_pages
from vectorlake.llm.warc import read_warc, write_warc


def test_round_trip(spark, tmp_path):
    large = "<p>é</p>" * 200
    rows = [(1, "http://a/ b\r\nX: y", large), (2, None, None), (3, "http://c", ""), (9, "http://d", large), (5, "http://e", large), (6, "http://f", "small"), (7, "http://g", "small")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    sums = []
    for run in ("first", "second"):
        folder = f"file://{tmp_path}/{run}"
        sums.append(sorted(r["sha256"] for r in write_warc(pages, folder, file_bytes=400).collect()))
    assert sums[0] == sums[1] and len(sums[0]) > 1
    found = {int(r["record_key"]): r for r in read_warc(spark, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items() if r["record_type"] == "revisit"} == {1: ("revisit", "9"), 5: ("revisit", "9")}
    for i, _, html in rows:
        assert found[i]["payload_bytes"] == len((html or "").encode())
        assert found[i]["payload"] == (b"" if i in (1, 5) else (html or "").encode())
    assert found[1]["payload_digest"] == found[9]["payload_digest"]


def test_no_pages(spark, tmp_path):
    folder = f"file://{tmp_path}/empty"
    write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert read_warc(spark, folder).count() == 0


def test_files_are_read_side_by_side(spark, tmp_path):
    rows = [(i, f"http://{i}", f"page {i} " * 20) for i in range(40)] + [(None, None, "no id")]
    folder = f"file://{tmp_path}/many"
    files = write_warc(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder, file_bytes=400).count()
    found = read_warc(spark, folder)
    assert files > 5 and found.rdd.getNumPartitions() == files
    assert sorted(r["record_key"] for r in found.collect()) == sorted(str(i) if i is not None else "" for i, _, _ in rows)


def test_pages_without_an_id(spark, tmp_path):
    rows = [(None, "http://a", "x" * 2000), (None, "http://b", "x" * 2000), (3, "http://c", None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"]) for r in found) == [(0, 2000), (0, 2000), (3, 0)]
