"""Commit extraction and the daily rollup: edge cases and batch laws."""

from __future__ import annotations

from forgelake.operators import commits as C
from forgelake.operators import envelope as E
from tests.rows import envelope, lines, push

F0 = "2019-01-01-0.json.gz"


def extract(spark, events):
    store = E.event_store(lines(spark, [(F0, i, e) for i, e in enumerate(events)]))
    return C.extract_commits(store)


def test_commit_count_cap_and_empty_pushes(spark):
    no_key = push(5, n=1)
    del no_key["payload"]["commits"]
    null_commits = push(6, n=1)
    null_commits["payload"]["commits"] = None
    rows = extract(spark, [push(1, 0), push(2, 1), push(3, 51), push(4, 52), no_key, null_commits, push(7, 60)])
    counts = {r["event_id"]: r["n"] for r in rows.groupBy("event_id").count().withColumnRenamed("count", "n").collect()}
    assert counts == {2: 1, 3: 51, 4: 51, 7: 51}
    assert rows.agg({"commit_index": "max"}).collect()[0][0] == 50


def test_branch_match_is_exact(spark):
    refs = ["refs/heads/master", "refs/heads/Master", "refs/heads/master ", "refs/heads/main", "refs/tags/v1"]
    events = [push(i + 1, 1, ref=r) for i, r in enumerate(refs)]
    rows = extract(spark, events)
    assert rows.count() == 5
    daily = C.daily_commits(rows).collect()
    assert [r["num_commits"] for r in daily] == [1]
    lenient = C.filter_branch(rows, "refs/heads/master", collation="UTF8_LCASE_RTRIM")
    assert lenient.count() == 3


def test_sha_pushed_twice_counts_twice_and_push_time_decides_day(spark):
    a = push(1, 1, sha_prefix="same", created="2019-01-01T23:30:00-07:00")
    b = push(2, 1, sha_prefix="same", created="2019-01-02T01:00:00Z")
    daily = C.daily_commits(extract(spark, [a, b])).collect()
    assert len(daily) == 1
    assert str(daily[0]["day"]) == "2019-01-02" and daily[0]["num_commits"] == 2


def test_rename_keeps_name_of_lowest_event_and_names_are_cut(spark):
    long_name = "o/" + "n" * 120
    events = [push(3, 1, repo=(9, "o/new")), push(2, 1, repo=(9, long_name))]
    rows = extract(spark, events)
    assert max(len(r["repo_name"]) for r in rows.collect()) == 100
    daily = C.daily_commits(rows).collect()[0]
    assert daily["repo_name"] == long_name[:100]


def test_null_message_and_missing_author_are_null(spark):
    e = push(1, 1)
    e["payload"]["commits"][0]["message"] = None
    del e["payload"]["commits"][0]["author"]
    row = extract(spark, [e]).collect()[0]
    assert row["message"] is None and row["author_name"] is None and row["commit"] is None


def test_padded_author_names_are_kept(spark):
    e = push(1, 1)
    e["payload"]["commits"][0]["author"]["name"] = "  Dana  "
    assert extract(spark, [e]).collect()[0]["author_name"] == "  Dana  "


def test_any_split_into_batches_gives_the_one_shot_counts(spark):
    events = [push(i, (i % 4) + 1, repo=(i % 3, f"o/r{i % 3}"), created=f"2019-01-0{1 + i % 3}T0{i % 9}:00:00Z")
              for i in range(1, 40)]
    store = E.event_store(lines(spark, [(F0, i, e) for i, e in enumerate(events)]))
    whole = {(r["repo_id"], r["day"]): r["num_commits"] for r in C.daily_commits(C.extract_commits(store)).collect()}
    first = store.filter("event_id % 2 = 0")
    second = store.filter("event_id % 2 = 1")
    merged = C.merge_daily(C.daily_commits(C.extract_commits(first)), C.daily_commits(C.extract_commits(second)))
    assert {(r["repo_id"], r["day"]): r["num_commits"] for r in merged.collect()} == whole


def test_merge_daily_adds_and_keeps_stored_name(spark):
    schema = "repo_id bigint, repo_name string, day date, num_commits bigint"
    import datetime as dt
    d = dt.date(2019, 1, 1)
    existing = spark.createDataFrame([(1, "old", d, 2)], schema)
    delta = spark.createDataFrame([(1, "new", d, 3), (2, "b", d, 1)], schema)
    out = {(r["repo_id"]): (r["repo_name"], r["num_commits"]) for r in C.merge_daily(existing, delta).collect()}
    assert out == {1: ("old", 5), 2: ("b", 1)}


def test_non_push_events_give_no_commits(spark):
    assert extract(spark, [envelope(1, "WatchEvent")]).count() == 0
