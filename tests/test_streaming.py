"""Incremental rounds and streams: restarts, retries and equality with batch results."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from forgelake.operators import commits as C
from forgelake.operators import envelope as E
from forgelake.streaming.daily import current_counts, start_daily_stream
from tests.rows import LINE_SCHEMA, lines, push


def daily_map(df):
    return {(r["repo_id"], str(r["day"])): r["num_commits"] for r in df.collect()}


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/src", exist_ok=True)
    os.replace(f"{folder}/_tmp_{name}/{part}", f"{folder}/src/{name}.parquet")


def as_rows(file_name, events):
    return [(file_name, i, json.dumps(e)) for i, e in enumerate(events)]


def test_daily_stream_equals_batch_counts(spark, tmp_dir, sf0001):
    from forgelake.plans import common
    commits = common.commits(spark, sf0001)
    commits.select(*C.COMMIT_COLUMNS).write.parquet(f"{tmp_dir}/commits")
    start_daily_stream(spark, f"{tmp_dir}/commits", f"{tmp_dir}/counts", f"{tmp_dir}/ckpt",
                       files_per_trigger=1).awaitTermination()
    streamed = {(r["repo_id"], str(r["window_start"].date())): r["num_commits"]
                for r in current_counts(spark, f"{tmp_dir}/counts").collect()}
    assert streamed == daily_map(C.daily_commits(commits))


def test_commit_lookups_reach_the_scan(spark, tmp_dir):
    from forgelake.functions.time import ts_literal
    from forgelake.sources.archives import write_commits_table
    store = E.event_store(lines(spark, [("2019-01-01-0.json.gz", i, push(i + 1, 2, repo=(i % 5, f"o/{i % 5}")))
                                        for i in range(50)]))
    write_commits_table(C.extract_commits(store), f"{tmp_dir}/commits", files=4)
    table = spark.read.parquet(f"{tmp_dir}/commits")
    hits = C.commit_lookup(table, repo_id=3, since=ts_literal("2019-01-01T00:00:00Z"), until=ts_literal("2019-01-02T00:00:00Z"))
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(repo_id), IsNotNull(created_at), EqualTo(repo_id,3)" in plan
    assert hits.count() == 20


def test_daily_stream_with_watermark_matches_when_nothing_is_late(spark, tmp_dir, sf0001):
    from forgelake.plans import common
    commits = common.commits(spark, sf0001)
    commits.select(*C.COMMIT_COLUMNS).coalesce(1).write.parquet(f"{tmp_dir}/commits")
    start_daily_stream(spark, f"{tmp_dir}/commits", f"{tmp_dir}/counts", f"{tmp_dir}/ckpt",
                       watermark="3650 days").awaitTermination()
    streamed = {(r["repo_id"], str(r["window_start"].date())): r["num_commits"]
                for r in current_counts(spark, f"{tmp_dir}/counts").collect()}
    assert streamed == daily_map(C.daily_commits(commits))


def gzip_file(folder, name, rows, cut=None):
    os.makedirs(folder, exist_ok=True)
    body = gzip.compress("\n".join(r if isinstance(r, str) else json.dumps(r) for r in rows).encode())
    with open(f"{folder}/{name}", "wb") as f:
        f.write(body[:cut])


def contents(store):
    return (sorted(r["event_id"] for r in store.read("events").collect()), store.read("commits").count(),
            daily_map(store.daily()), sorted(r["value"] for r in store.read("rejected").collect()), store.read("load_report").count())
