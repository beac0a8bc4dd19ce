"""Positions, pages, keyword search and text offsets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from forgelake.functions.text import occurrences
from forgelake.operators import listing as L
from forgelake.operators.envelope import event_store
from forgelake.operators.ordering import numbered, paginate
from tests.rows import envelope, lines


def test_numbered_matches_a_sort(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, score bigint").repartition(7)
    got = {r["id"]: r["position"] for r in numbered(df, [F.col("score").desc(), F.col("id").asc()]).collect()}
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_paginate_keeps_places_in_the_whole_listing(spark):
    df = spark.createDataFrame([(i,) for i in range(75)], "id bigint")
    page = paginate(df, [F.col("id").desc()], page=2, per_page=30).orderBy("position").collect()
    assert [r["position"] for r in page] == list(range(31, 61))
    assert page[0]["id"] == 44
    assert paginate(df, [F.col("id").desc()], page=4, per_page=30).count() == 0
    after = paginate(df, [F.col("id").asc()], since_id=70, id_col="id").collect()
    assert [r["id"] for r in after] == [71, 72, 73, 74]


def test_occurrences_ignore_case_without_overlap(spark):
    df = spark.createDataFrame([("Fix fix FIX",), ("aaaa",), ("ＦＩＸ fix",), (None,), ("İfix",)], "t string")
    out = [r[0] for r in df.select(occurrences(F.col("t"), "fix")).collect()]
    assert out == [3, 0, 1, 0, 1]
    aa = [r[0] for r in df.select(occurrences(F.col("t"), "aa")).collect()]
    assert aa[1] == 2


def test_search_scores_counts_and_order(spark):
    df = spark.createDataFrame([(1, "fix parser fix"), (2, "Parser FIX"), (3, "fix only"), (4, None)],
                               "id bigint, msg string")
    out = L.search(df, "msg", ["fix", "parser"], [F.col("score").desc(), F.col("id").asc()]).orderBy("position").collect()
    assert [(r["id"], r["score"], r["total_count"], r["position"]) for r in out] == [(1, 3, 2, 1), (2, 2, 2, 2)]


def test_text_matches_offsets(spark):
    df = spark.createDataFrame([(1, "Fix the fixture, then FIX"), (2, "nothing"), (3, "😀fix")], "id bigint, title string")
    out = L.text_matches(df, "id", "title", "fix").orderBy("id", "start").collect()
    assert [(r["id"], r["start"], r["stop"], r["fragment"]) for r in out] == [
        (1, 0, 3, "Fix"), (1, 8, 11, "fix"), (1, 22, 25, "FIX"), (3, 1, 4, "fix")]


def test_numbered_within_matches_a_window_even_for_a_hot_group(spark):
    from pyspark.sql import Window
    from forgelake.operators.ordering import numbered_within
    rng = random.Random(5)
    # One group holds most rows; a NULL key is a group of its own.
    rows = [(i, 0 if rng.random() < 0.7 else rng.choice([1, 2, 3, None]), rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, t bigint").repartition(5)
    got = {r["id"]: r["seq"] for r in numbered_within(df, ["g"], [F.col("t").asc(), F.col("id").asc()]).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    expected = {r["id"]: r["s"] for r in df.withColumn("s", F.row_number().over(w)).collect()}
    assert got == expected


def test_broadcast_only_below_the_bound(spark):
    from forgelake.operators.joins import broadcast_if_small
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    facts = spark.range(1000).select((F.col("id") % 50).alias("k"))
    plan_small = facts.join(broadcast_if_small(small, 20), "k")._jdf.queryExecution().executedPlan().toString()
    plan_big = facts.join(broadcast_if_small(big, 20), "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_small or "BroadcastExchange" in plan_small
    assert facts.join(broadcast_if_small(big, 20), "k").count() == 1000
    assert plan_big.count("BroadcastExchange") <= plan_small.count("BroadcastExchange")


def test_pull_requests_sort_both_ways_with_ties_by_id(spark):
    pulls = spark.createDataFrame(
        [(1, 7, "open", "main", "a", 10, 50, 3), (2, 7, "open", "main", "b", 10, 40, 9), (3, 7, "closed", "main", "c", 20, 60, 0),
         (4, 7, "open", "dev", "d", None, None, None), (5, 8, "open", "main", "a", 1, 1, 1)],
        "pr_id bigint, repo_id bigint, state string, base_ref string, head_ref string, created_at int, updated_at int, comments int")

    def listed(**options):
        return [r["pr_id"] for r in L.list_pulls(pulls, 7, **options).orderBy("position").collect()]

    assert listed() == [3, 2, 1, 4]
    assert listed(direction="asc") == [1, 2, 3, 4]
    assert listed(sort="updated", state="open") == [1, 2, 4]
    assert listed(sort="popularity", base="main") == [2, 1, 3]
    assert listed(sort="long-running", state="all", head="d") == [4]


def test_pull_requests_by_user_and_branch(spark):
    pulls = spark.createDataFrame([(1, 7, "fix", "ann:fix"), (2, 7, "fix", "bob:fix"), (3, 7, "ann", "bob:ann")],
                                  "pr_id bigint, repo_id bigint, head_ref string, head_label string").withColumn("created_at", F.col("pr_id"))
    assert [r.pr_id for r in L.list_pulls(pulls, 7, head="bob:fix").collect()] == [2]
    assert sorted(r.pr_id for r in L.list_pulls(pulls, 7, head="fix").collect()) == [1, 2]


def test_comments_sort_by_creation_or_update_with_ties_by_id(spark):
    comments = spark.createDataFrame([(1, 7, 1, 9), (2, 7, 1, 5), (3, 7, None, 5), (4, 8, 1, 1)],
                                     "comment_id bigint, repo_id bigint, created_at int, updated_at int")

    def listed(**options):
        return [r.comment_id for r in L.list_comments(comments, 7, **options).orderBy("position").collect()]

    assert (listed(), listed(sort="updated"), listed(sort="updated", direction="desc")) == ([3, 1, 2], [2, 3, 1], [1, 3, 2])


def test_commits_of_a_path(spark):
    commits = spark.createDataFrame([(i, 0, 7, sha, i) for i, sha in enumerate("abcda")],
                                    "event_id bigint, commit_index int, repo_id bigint, sha string, created_at int")
    files = spark.createDataFrame([(7, "a", "src/x.py"), (7, "a", "src/y.py"), (7, "b", "src"), (7, "c", "src2/x.py"), (8, "d", "src/x.py")],
                                  "repo_id bigint, sha string, path string")

    def listed(path):
        return [r.event_id for r in L.list_commits(commits, 7, path=path, files=files).orderBy("position").collect()]

    assert (listed("src"), listed("src/"), listed("src/x.py"), listed("x.py")) == ([4, 1, 0], [4, 0], [4, 0], [])


def test_search_within_each_repository(spark):
    labels = spark.createDataFrame([(1, 5, "Bug"), (1, 6, "bug bug"), (1, 7, "debug"), (1, 8, "ok"), (2, 9, "bugs"), (2, 3, None)],
                                   "repo_id bigint, label_id bigint, name string")
    found = L.search(labels, "name", ["bug"], [F.col("score").desc(), F.col("label_id").asc()], within="repo_id")
    assert sorted((r.repo_id, r.position, r.label_id, r.total_count) for r in found.collect()) == [(1, 1, 6, 3), (1, 2, 5, 3), (1, 3, 7, 3), (2, 1, 9, 1)]


def test_repositories_by_visibility_and_time(spark):
    fork = {"forkee": {"id": 9, "full_name": "o/fork"}}
    rows = [envelope(1, repo=(1, "o/old"), created="2019-01-01T00:00:00Z"),
            envelope(2, "WatchEvent", repo=(2, "O/new"), created="2019-01-02T00:00:00Z", public=False),
            envelope(3, "ForkEvent", repo=(1, "o/named"), created="2019-01-03T00:00:00Z", payload=fork),
            envelope(4, repo=(3, "other/x"), created="2019-01-04T00:00:00Z"),
            envelope(5, repo=(4, "o/tie"), created="2019-01-02T00:00:00Z")]
    repos = L.repositories(event_store(lines(spark, [("2019-01-01-0.json.gz", i, r) for i, r in enumerate(rows)])))

    def listed(**kw):
        return [r["repo_id"] for r in L.list_repos(repos, owner="o", **kw).orderBy("position").collect()]

    assert listed(sort="created") == [9, 2, 4, 1]
    assert listed(sort="created", direction="asc") == [1, 2, 4, 9]
    assert listed(sort="updated") == [1, 9, 2, 4]
    assert listed(visibility="private") == [2] and listed(visibility="public") == [9, 1, 4]
    assert listed(kind="forks") == [9] and listed(kind="sources", sort="pushed") == [4, 1, 2]


def test_dashboard_and_received_feed(spark):
    rows = [envelope(1, actor=(10, "a"), org=(7, "org")), envelope(2, "WatchEvent", actor=(11, "b"), repo=(5, "o/w")),
            envelope(3, actor=(10, "a"), repo=(5, "o/w")), envelope(4, actor=(10, "a"), public=False), envelope(5, actor=(12, "c"))]
    events = event_store(lines(spark, [("2019-01-01-0.json.gz", i, r) for i, r in enumerate([*rows, rows[0]])]))
    links = spark.createDataFrame([(1, "follow", 10, None, None), (1, "follow", 10, None, None), (1, "watch", None, 5, None),
                                   (2, "follow", 12, None, None), (1, "member", None, None, 7)],
                                  "user_id long, kind string, target_user_id long, target_repo_id long, target_org_id long")
    got = [(r["event_id"], r["via"]) for r in L.received_feed(events, links, 1).orderBy("position").collect()]
    assert got == [(3, "both"), (2, "watch"), (1, "follow")]
    assert [r["event_id"] for r in L.org_dashboard(events, links, 1, 7).collect()] == [1]
    assert L.org_dashboard(events, links, 2, 7).count() == 0
