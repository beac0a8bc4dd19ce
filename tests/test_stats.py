"""Repository statistics: week boundaries, signs, vectors and grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from forgelake.functions.time import utc_week_start, utc_weekday, week_start
from forgelake.operators import stats as ST
from forgelake.operators import traffic as TR
from forgelake.functions.time import ts_literal

UTC = dt.timezone.utc
CHANGES = ("repo_id bigint, sha string, author_login string, author_id bigint, committed_at timestamp, "
           "additions bigint, deletions bigint")


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGES)


def test_week_starts_on_sunday_in_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 13, 23, 59, tzinfo=UTC),),
                                (dt.datetime(2019, 1, 14, 0, 0, tzinfo=UTC),),
                                (dt.datetime(2019, 1, 12, 23, 0, tzinfo=UTC),)], "t timestamp")
    out = df.select(utc_week_start("t").alias("w"), utc_weekday("t").alias("d")).collect()
    assert [(str(r["w"]), r["d"]) for r in out] == [("2019-01-13", 0), ("2019-01-13", 1), ("2019-01-06", 6)]


def test_published_stats_vectors(spark):
    pages = spark.createDataFrame([
        (1, "code_frequency", dt.datetime(2019, 1, 1, tzinfo=UTC), "[[1302998400, 1124, -435]]"),
        (1, "punch_card", dt.datetime(2019, 1, 1, tzinfo=UTC), "[[0,0,5],[0,1,43],[0,2,21],[1,2],[1,2,3,4],[1,2.5,3]]"),
        (2, "punch_card", dt.datetime(2019, 1, 1, tzinfo=UTC), "{}"),
        (3, "punch_card", dt.datetime(2019, 1, 1, tzinfo=UTC), ""),
    ], "repo_id bigint, kind string, fetched_at timestamp, body string")
    rows = ST.unpack_stats(pages).orderBy("kind", "position").collect()
    assert [(r["kind"], r["position"], r["v0"], r["v1"], r["v2"]) for r in rows] == [
        ("code_frequency", 0, 1302998400, 1124, -435),
        ("punch_card", 0, 0, 0, 5), ("punch_card", 1, 0, 1, 43), ("punch_card", 2, 0, 2, 21)]
    week = ST.code_frequency_rows(ST.unpack_stats(pages)).collect()[0]
    assert str(week["week"]) == "2011-04-17"


def test_code_frequency_signs_and_repeated_rows(spark):
    t = dt.datetime(2019, 1, 8, 12, tzinfo=UTC)
    rows = [(1, "a", "u", 1, t, 10, 3), (1, "a", "u", 1, t, 10, 3), (1, "b", "u", 1, t, None, 2)]
    out = ST.code_frequency(changes(spark, rows)).collect()
    assert [(str(r["week"]), r["additions"], r["deletions"]) for r in out] == [("2019-01-06", 10, -5)]


def test_commit_activity_grid_and_total(spark):
    # Seven commits spread as 0,3,2,0,1,1,0 over one week (made-up rows).
    base = dt.datetime(2019, 1, 6, 9, tzinfo=UTC)
    offsets = [1, 1, 1, 2, 2, 4, 5]
    rows = [(1, f"s{i}", "u", 1, base + dt.timedelta(days=d), 1, 1) for i, d in enumerate(offsets)]
    rows.append((1, "old", "u", 1, dt.datetime(2017, 1, 1, tzinfo=UTC), 1, 1))
    rows.append((1, "future", "u", 1, dt.datetime(2019, 1, 15, 0, tzinfo=UTC), 1, 1))
    out = ST.commit_activity(changes(spark, rows), dt.date(2019, 1, 15), ts_literal("2019-01-15T00:00:00Z"))
    got = {str(r["week"]): (r["days"], r["total"]) for r in out.collect()}
    assert len(got) == 52
    assert got["2019-01-06"] == ([0, 3, 2, 0, 1, 1, 0], 7)
    assert got["2019-01-13"] == ([0] * 7, 0)
    assert min(got) == "2018-01-21"


def test_participation_owner_ignores_case(spark):
    t = dt.datetime(2019, 1, 7, tzinfo=UTC)
    rows = [(1, "a", "Owner", 1, t, 1, 1), (1, "b", "someone", 2, t, 1, 1), (2, "c", "x", 3, t, 1, 1)]
    owners = spark.createDataFrame([(1, "owner")], "repo_id bigint, owner string")
    out = {r["repo_id"]: r for r in ST.participation(changes(spark, rows), owners, dt.date(2019, 1, 15),
                                                      ts_literal("2019-01-15T00:00:00Z")).collect()}
    assert out[1]["all"][-2:] == [2, 0] and out[1]["owner"][-2:] == [1, 0]
    assert sum(out[2]["owner"]) == 0 and len(out[2]["all"]) == 52


def test_contributors_rank_ties_by_login_bytes(spark):
    t = dt.datetime(2019, 1, 7, tzinfo=UTC)
    rows = [(1, "a", "bob", 1, t, 1, 1), (1, "b", "Bob", 1, t, 1, 1), (1, "c", "amy", 1, t, 1, 1),
            (1, "d", "amy", 1, t, 1, 1), (1, "e", None, None, t, 1, 1)]
    out = ST.contributors(changes(spark, rows)).orderBy("rank").collect()
    assert [(r["author_login"], r["contributions"], r["rank"]) for r in out] == [("amy", 2, 1), ("Bob", 1, 2), ("bob", 1, 3)]


def test_traffic_levels_and_top_referrers(spark):
    t = dt.datetime(2019, 1, 2, tzinfo=UTC)
    rows = [(1, t, "v1", "view", "Example.COM", "/a"), (1, t, "v1", "view", "example.com", "/a"),
            (1, t + dt.timedelta(days=1), "v2", "view", None, "/b"), (1, t, "v3", "clone", None, "/"),
            (1, dt.datetime(2019, 1, 15, tzinfo=UTC), "v4", "view", "late.test", "/a")]
    hits = spark.createDataFrame(rows, "repo_id bigint, ts timestamp, visitor string, kind string, referrer string, path string")
    start, end = ts_literal("2019-01-01T00:00:00Z"), ts_literal("2019-01-15T00:00:00Z")
    counts = {(r["kind"], r["level"], str(r["bucket"])): (r["count"], r["uniques"])
              for r in TR.traffic_counts(hits, start, end).collect()}
    assert counts == {("view", "day", "2019-01-02"): (2, 1), ("view", "day", "2019-01-03"): (1, 1),
                      ("view", "total", "None"): (3, 2), ("clone", "day", "2019-01-02"): (1, 1),
                      ("clone", "total", "None"): (1, 1)}
    top = TR.top_traffic(hits, start, end).collect()
    assert [(r["referrer"], r["count"], r["rank"]) for r in top] == [("example.com", 2, 1)]


def test_decode_contents(spark):
    import base64
    text = "héllo wörld\n" * 3
    b64 = base64.b64encode(text.encode()).decode()
    wrapped = "\n".join(b64[i:i + 60] for i in range(0, len(b64), 60))
    files = spark.createDataFrame([
        (1, "a", "x", "base64", wrapped, len(text.encode()), "Python"),
        (1, "b", "x", "base64", "not*base64", 3, None),
        (1, "c", "x", "", "plain", 5, None),
        (1, "d", "x", None, "plain", 5, None),
        (1, "e", "x", "Base64", b64, 5, None),
        (1, "f", "x", "none", "", 0, None),
    ], "repo_id bigint, path string, sha string, encoding string, content string, size bigint, language string")
    out = {r["path"]: (r["status"], r["text"], r["n_bytes"]) for r in ST.decode_contents(files).collect()}
    assert out["a"] == ("ok", text, len(text.encode()))
    assert out["b"] == ("bad_base64", None, None)
    assert out["c"] == ("ok", "plain", 5) and out["d"] == ("ok", "plain", 5)
    assert out["e"][0] == out["f"][0] == "unsupported_encoding"


def test_contributor_retention_by_monthly_cohort(spark):
    rows = [(1, str(i), login, dt.datetime(y, m, 5, tzinfo=dt.timezone.utc)) for i, (login, y, m) in enumerate([
        ("ann", 2018, 11), ("ann", 2018, 11), ("ann", 2019, 1), ("bob", 2018, 11), ("Bob", 2019, 1), (None, 2018, 10)])]
    changes = spark.createDataFrame([*rows, rows[0]], "repo_id bigint, sha string, author_login string, committed_at timestamp")
    out = {(str(r["cohort"]), r["months_later"]): (r["authors"], r["cohort_size"], r["share"])
           for r in ST.contributor_retention(changes).collect()}
    assert out == {("2018-11-01", 0): (2, 2, 1.0), ("2018-11-01", 2): (1, 2, 0.5), ("2019-01-01", 0): (1, 1, 1.0)}
