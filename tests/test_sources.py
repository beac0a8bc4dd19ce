"""Sources and sinks: manifests, archive files, fetch, pages, shards, JDBC, catalog."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from pyspark.sql import functions as F
from forgelake.operators import envelope as E
from forgelake.sources.archives import archive_manifest, archive_scan, export_lines, fetch_archives, write_archives
from forgelake.sources.catalog import create_tables
from forgelake.sources.pages import page_elements
from tests.rows import lines, push

UTC = dt.timezone.utc


def test_manifest_hours_are_not_zero_padded_and_future_hours_are_skipped(spark):
    m = archive_manifest(spark, dt.datetime(2019, 2, 28, 22, tzinfo=UTC), dt.datetime(2019, 3, 1, 2, tzinfo=UTC),
                         base_url="https://archive.example.test", now=dt.datetime(2019, 3, 1, 1, tzinfo=UTC))
    names = [r["file_name"] for r in m.orderBy("hour").collect()]
    assert names == ["2019-02-28-22.json.gz", "2019-02-28-23.json.gz", "2019-03-01-0.json.gz", "2019-03-01-1.json.gz"]
    assert m.orderBy("hour").first()["url"] == "https://archive.example.test/2019-02-28-22.json.gz"


def test_archive_files_round_trip(spark, tmp_dir):
    rows = [("2019-01-01-0.json.gz", i, json.dumps(push(i))) for i in range(5)]
    rows += [("2019-01-01-1.json.gz", 0, "x" * 70_000), ("2019-01-01-1.json.gz", 1, json.dumps(push(9)))]
    src = lines(spark, rows)
    write_archives(src, f"{tmp_dir}/out")
    back = archive_scan(spark, f"{tmp_dir}/out/*/", file_glob="*.gz")
    assert sorted(r["value"] for r in back.collect()) == sorted(r[2] for r in rows)
    first = [r["value"] for r in back.filter(F.col("file_name").startswith("part")).orderBy("line_no").collect()]
    assert len(first) == 7


def test_fetch_skips_present_files_and_rejects_bad_downloads(spark, tmp_dir):
    remote, dest = f"{tmp_dir}/remote", f"{tmp_dir}/dest"
    os.makedirs(remote)
    os.makedirs(dest)
    with gzip.open(f"{remote}/2019-01-01-0.json.gz", "wt") as f:
        f.write(json.dumps(push(1)) + "\n")
    with gzip.open(f"{remote}/2019-01-01-1.json.gz", "wt") as f:
        f.write("<html>503 Service Unavailable</html>\n")   # an error page saved as an archive
    with gzip.open(f"{dest}/2019-01-01-2.json.gz", "wt") as f:
        f.write(json.dumps(push(2)) + "\n")
    manifest = archive_manifest(spark, dt.datetime(2019, 1, 1, 0, tzinfo=UTC), dt.datetime(2019, 1, 1, 3, tzinfo=UTC),
                                base_url=f"file://{remote}")
    out = {r["file_name"]: r["status"] for r in fetch_archives(manifest, dest, partitions=2).collect()}
    assert out == {"2019-01-01-0.json.gz": "fetched", "2019-01-01-1.json.gz": "invalid",
                   "2019-01-01-2.json.gz": "present", "2019-01-01-3.json.gz": "missing"}
    assert sorted(os.listdir(dest)) == ["2019-01-01-0.json.gz", "2019-01-01-2.json.gz"]


def test_page_of_bare_ids(spark):
    pages = spark.createDataFrame([(1, "p", dt.datetime(2019, 1, 1, tzinfo=UTC), "e", 200, '[{"id":"1"},{"id":"2"}]'),
                                   (2, "p", dt.datetime(2019, 1, 1, tzinfo=UTC), None, 304, ""),
                                   (3, "p", dt.datetime(2019, 1, 1, tzinfo=UTC), None, 200, '[{"id":"3"}')],
                                  "page_id bigint, file_name string, polled_at timestamp, etag string, status int, body string")
    el = page_elements(pages).select("page_id", "position", "value")
    decoded = E.decode_lines(el).filter(F.col("reason").isNull()).orderBy("position").collect()
    assert [(r["event_id"], r["type"], r["repo_id"], r["created_at"]) for r in decoded] == [(1, None, 0, None), (2, None, 0, None)]


def test_create_tables_is_idempotent(spark, tmp_dir):
    names = create_tables(spark, f"{tmp_dir}/db", database="forgelake_test_db")
    again = create_tables(spark, f"{tmp_dir}/db", database="forgelake_test_db")
    assert names == again
    assert spark.table(names["daily_commits"]).columns == ["repo_id", "repo_name", "day", "num_commits"]


def test_export_lines_writes_gzip(spark, tmp_dir):
    export_lines(spark.createDataFrame([('{"id":"1"}',)], "line string"), f"{tmp_dir}/x")
    files = [f for f in os.listdir(f"{tmp_dir}/x") if f.endswith(".gz")]
    assert "".join(gzip.open(f"{tmp_dir}/x/{f}", "rt").read() for f in files) == '{"id":"1"}\n'
