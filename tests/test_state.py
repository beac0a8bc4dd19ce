"""Entity state from hand-made event sequences."""

from __future__ import annotations

from forgelake.operators import envelope as E
from forgelake.operators import state as S
from tests.rows import envelope, lines


def store(spark, events):
    return E.event_store(lines(spark, [("2019-01-01-0.json.gz", i, e) for i, e in enumerate(events)]))


def issue_event(eid, iid, action, created, etype="IssuesEvent", pr=None, **fields):
    issue = {"id": iid, "number": iid % 100, "state": fields.get("state", "open"), "title": fields.get("title", "t")}
    if pr is not None:
        issue["pull_request"] = pr
    return envelope(eid, etype, created=created, payload={"action": action, "issue": issue})


def test_issue_state_takes_latest_snapshot_and_drops_deleted(spark):
    events = [issue_event(1, 10, "opened", "2019-01-01T00:00:00Z"),
              issue_event(2, 10, "closed", "2019-01-02T00:00:00Z", state="closed"),
              issue_event(3, 11, "opened", "2019-01-01T00:00:00Z"),
              issue_event(4, 11, "deleted", "2019-01-03T00:00:00Z"),
              issue_event(5, 11, "created", "2019-01-04T00:00:00Z", etype="IssueCommentEvent"),
              issue_event(6, 12, "opened", "2019-01-01T00:00:00Z", pr={"url": "x"}),
              issue_event(7, 13, "opened", None),
              issue_event(8, 13, "edited", "2019-01-01T00:00:00Z", title="later")]
    out = {r["issue_id"]: r for r in S.issue_state(store(spark, events)).collect()}
    assert set(out) == {10, 13}
    assert out[10]["state"] == "closed" and out[13]["title"] == "later"
    split = {r["issue_id"]: r["is_pull_request"] for r in S.split_issues(store(spark, events)).collect()}
    assert split[12] is True and split[10] is False


def test_stars_latest_change_wins_and_removal_wins_ties(spark):
    watch = envelope(1, "WatchEvent", actor=(7, "u7"), payload={"action": "started"}, created="2019-01-02T00:00:00Z")
    again = envelope(2, "WatchEvent", actor=(8, "u8"), payload={"action": "started"}, created="2019-01-02T00:00:00Z")
    s = store(spark, [watch, again])
    import datetime as dt
    schema = "delivery_id string, event string, repo_id bigint, received_at timestamp, payload string"
    t = dt.datetime(2019, 1, 2, tzinfo=dt.timezone.utc)
    hooks = spark.createDataFrame([("d1", "star", 1, t, '{"action":"deleted","sender":{"id":8,"login":"u8"}}')], schema)
    out = {r["user_id"]: r["login"] for r in S.current_stargazers(s, hooks).collect()}
    assert out == {7: "u7"}


def test_review_state_keeps_latest_review_per_reviewer(spark):
    def review(eid, rid, state, created, user=5):
        return envelope(eid, "PullRequestReviewEvent", created=created, payload={
            "action": "submitted", "review": {"id": rid, "state": state, "user": {"id": user, "login": f"u{user}"}},
            "pull_request": {"id": 900}})
    out = S.review_state(store(spark, [review(1, 1, "commented", "2019-01-01T00:00:00Z"),
                                       review(2, 2, "approved", "2019-01-02T00:00:00Z"),
                                       review(3, 3, "changes_requested", "2019-01-01T00:00:00Z", user=6)])).collect()
    assert sorted((r["reviewer_id"], r["state"]) for r in out) == [(5, "approved"), (6, "changes_requested")]


def test_comment_kinds(spark):
    rc = envelope(1, "PullRequestReviewCommentEvent", payload={
        "action": "created", "pull_request": {"id": 4}, "comment": {"id": 50, "body": "nit"}})
    cc = envelope(2, "CommitCommentEvent", payload={"action": "created", "comment": {"id": 60, "commit_id": "abc"}})
    s = store(spark, [rc, cc])
    assert [(r["comment_id"], r["parent"]) for r in S.comments_of_kind(s, "review").collect()] == [(50, "4")]
    assert [(r["comment_id"], r["parent"]) for r in S.comments_of_kind(s, "commit").collect()] == [(60, "abc")]


def test_milestone_state_counts_current_issues(spark):
    def ev(eid, iid, state, mid, title, created):
        return envelope(eid, "IssuesEvent", created=created, payload={"action": "edited", "issue": {
            "id": iid, "number": iid, "state": state, "milestone": {"id": mid, "number": 1, "title": title}}})
    events = [ev(1, 10, "open", 7, "v1", "2019-01-01T00:00:00Z"), ev(2, 11, "closed", 7, "v1.0", "2019-01-02T00:00:00Z"),
              ev(3, 12, "open", 7, "v1.0", "2019-01-03T00:00:00Z"), ev(4, 10, "open", 8, "v2", "2019-01-04T00:00:00Z")]
    out = {r["milestone_id"]: (r["title"], r["open_issues"], r["closed_issues"])
           for r in S.milestone_state(store(spark, events)).collect()}
    assert out == {7: ("v1.0", 1, 1), 8: ("v2", 1, 0)}


def test_org_members_collapse_repeated_links(spark):
    import datetime as dt
    t = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    links = spark.createDataFrame([(1, "member", None, None, 9, t), (1, "member", None, None, 9, t + dt.timedelta(days=1)),
                                   (2, "follow", 1, None, None, t), (3, "member", None, None, 9, t)],
                                  "user_id bigint, kind string, target_user_id bigint, target_repo_id bigint, target_org_id bigint, created_at timestamp")
    out = sorted((r["org_id"], r["user_id"], r["links"]) for r in S.org_members(links).collect())
    assert out == [(9, 1, 2), (9, 3, 1)]
