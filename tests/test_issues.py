"""First responses, daily backlog, issues by user and comment listings, on made-up events."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from forgelake.functions.time import ts_literal
from forgelake.operators import envelope as E
from forgelake.operators import issues as I
from forgelake.operators import listing as L
from forgelake.operators import state as S
from tests.rows import envelope, lines


def store(spark, events):
    return E.event_store(lines(spark, [("2019-01-01-0.json.gz", i, e) for i, e in enumerate(events)]))


def about(eid, number, action, created, etype="IssuesEvent", actor=(1, "ann"), comment=None, repo=(1, "o/r"), **issue):
    payload = {"action": action, "issue": {"id": 100 + number, "number": number, "state": "open", **issue}}
    if comment is not None:
        payload["comment"] = {"id": eid, "body": comment}
    return envelope(eid, etype, created=created, actor=actor, payload=payload, repo=repo)


def test_first_response_is_by_another_user_and_after_the_opening(spark):
    def comment(eid, number, action, created, actor):
        return about(eid, number, action, created, "IssueCommentEvent", actor, "x")

    bob, cat = (2, "bob"), (3, "cat")
    events = [comment(1, 1, "created", "2019-01-01T09:00:00Z", bob),  # before the opening
              about(2, 1, "opened", "2019-01-01T10:00:00Z"),
              comment(3, 1, "created", "2019-01-01T11:00:00Z", (1, "ann")),
              comment(4, 1, "edited", "2019-01-01T11:30:00Z", bob),
              comment(6, 1, "created", "2019-01-01T12:00:00Z", cat),
              comment(5, 1, "created", "2019-01-01T12:00:00Z", bob),  # same time, lower id
              about(7, 2, "opened", "2019-01-01T10:00:00Z"),
              comment(8, 3, "created", "2019-01-01T12:00:00Z", bob)]  # never opened in the log
    out = {r["number"]: (r["kind"], r["author_login"], r["responder_login"], r["wait_hours"])
           for r in I.first_responses(store(spark, events)).collect()}
    assert out == {1: ("issue", "ann", "bob", 2.0), 2: ("issue", "ann", None, None)}


def test_backlog_equals_the_state_at_the_end_of_each_day(spark):
    rng = random.Random(3)
    start, events = datetime(2018, 12, 30, tzinfo=timezone.utc), []
    for eid in range(1, 150):
        at = start + timedelta(minutes=rng.randrange(8 * 1440))
        action = rng.choice(["opened", "closed", "reopened", "deleted", "edited"])
        etype = rng.choice(["IssuesEvent", "IssuesEvent", "IssueCommentEvent"])
        events.append(about(eid, rng.randrange(12), action, at.strftime("%Y-%m-%dT%H:%M:%SZ"), etype,
                            repo=(rng.choice([1, 1, 2]), "o/r"), state=rng.choice(["open", "closed"])))
    log = store(spark, events).cache()
    first, last = date(2019, 1, 1), date(2019, 1, 5)
    got = {(r["day"], r["repo_id"]): tuple(r)[2:] for r in I.issue_backlog(log, first, last).collect()}
    want = {}
    for k in range(5):
        day = first + timedelta(days=k)
        until = log.filter(F.col("created_at") < ts_literal(f"{day + timedelta(days=1)}T00:00:00Z"))
        still_open = Counter(r["repo_id"] for r in S.issue_state(until).filter("state = 'open'").collect())
        snaps = S.issue_snapshots(until).collect()
        done = Counter((r["repo_id"], r["action"]) for r in snaps if r["type"] == "IssuesEvent" and r["created_at"].date() == day)
        for repo in {r["repo_id"] for r in snaps}:
            want[day, repo] = (still_open[repo], *(done[repo, a] for a in ("opened", "closed", "reopened")))
    assert got == want


def test_user_issues_by_role(spark):
    events = [about(1, 1, "opened", "2019-01-01T10:00:00Z", user={"id": 1, "login": "Ann"},
                    assignee={"id": 2, "login": "bob"}, body="mail x@cat.test, ask @Dee-1."),
              about(2, 1, "created", "2019-01-01T09:00:00Z", "IssueCommentEvent", comment="@ann @ANN (@eve)"),
              about(3, 2, "opened", "2019-01-01T10:00:00Z")]
    log = store(spark, events)
    issues = S.issue_state(log, also=("user_login", "body"))
    out = {(r["user_login"], r["number"]): (r["created"], r["assigned"], r["mentioned"])
           for r in I.user_issues(issues, S.comment_state(log)).collect()}
    assert out == {("ann", 1): (True, False, True), ("bob", 1): (False, True, False),
                   ("dee-1", 1): (False, False, True), ("eve", 1): (False, False, True)}
    assert L.list_issues(issues, 1, creator="ANN").count() == 1
    assert L.list_issues(issues, 1, mentioned="dee-1").count() == 1 and L.list_issues(issues, 1, mentioned="cat").count() == 0


def test_review_comments_are_numbered_within_their_pull_request(spark):
    def comment(eid, cid, number, made, updated="2019-01-09T00:00:00Z", action="created"):
        return envelope(eid, "PullRequestReviewCommentEvent", payload={
            "action": action, "pull_request": {"id": 40 + number, "number": number},
            "comment": {"id": cid, "path": "a.py", "created_at": made, "updated_at": updated}})
    log = store(spark, [comment(1, 10, 1, "2019-01-03T00:00:00Z"), comment(2, 11, 1, "2019-01-02T00:00:00Z"),
                        comment(3, 12, 1, None), comment(4, 13, 2, "2019-01-02T00:00:00Z"),
                        comment(5, 14, 2, "2019-01-01T00:00:00Z", updated="2019-01-01T00:00:00Z"),
                        comment(6, 15, 2, "2019-01-01T00:00:00Z", action="deleted")])
    rows = L.comments_since(S.comments_of_kind(log, "review"), ts_literal("2019-01-05T00:00:00Z"), ["repo_id", "pull_number"])
    assert {r["comment_id"]: r["position"] for r in rows.collect()} == {11: 1, 10: 2, 12: 3, 13: 1}
