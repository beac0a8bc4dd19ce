"""Reports over issues and pull requests: first responses, daily backlog, and issues by user."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.text import ascii_lower, mentioned_logins
from forgelake.functions.time import utc_date
from forgelake.operators import state as S

#: Actions on comments and reviews that change or withdraw an earlier response.
NO_RESPONSE = ("edited", "deleted", "dismissed")


def first_responses(events: DataFrame) -> DataFrame:
    """How long the author of each issue and pull request waited for someone else.

    One row per number opened in the log.  A response is a comment or review
    by another user at or after the opening; without one, the responder, the
    time and ``wait_hours`` are null.
    """
    entries = S.timeline_entries(events).filter(
        (F.col("repo_id") != 0) & F.col("actor_id").isNotNull() & F.col("number").isNotNull() & F.col("created_at").isNotNull())
    opening = F.struct("kind", "actor_id", F.col("actor_login").alias("author_login"), F.col("created_at").alias("opened_at"))
    opened = (entries.filter(F.col("kind").isin("issue", "pull_request") & (F.col("action") == "opened"))
              .groupBy("repo_id", "number").agg(F.min_by(opening, S.event_order()).alias("o"))
              .select("repo_id", "number", "o.*"))
    answers = (entries.filter(F.col("kind").isin("comment", "review", "review_comment")
                              & ~F.coalesce(F.col("action").isin(*NO_RESPONSE), F.lit(False)))
               .select("repo_id", "number", F.col("actor_id").alias("by"), F.struct(
                   F.col("created_at").alias("at"), "event_id", F.col("actor_login").alias("login")).alias("answer")))
    first = (opened.join(answers, ["repo_id", "number"])
             .filter((F.col("by") != F.col("actor_id")) & (F.col("answer.at") >= F.col("opened_at")))
             .groupBy("repo_id", "number").agg(F.min("answer").alias("first")))
    wait = (F.unix_micros("first.at") - F.unix_micros("opened_at")) / F.lit(3_600_000_000.0)
    return opened.join(first, ["repo_id", "number"], "left").select(
        "repo_id", "number", "kind", "author_login", "opened_at", F.col("first.login").alias("responder_login"),
        F.col("first.at").alias("responded_at"), wait.alias("wait_hours"))


def issue_backlog(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Open issues of each repository at the end of each day, with that day's openings, closings and reopenings.

    A repository has a row for every day from its first issue event on.  An
    issue adds one to its repository on the day it becomes open and takes it
    back on the day that changes, so the backlog is a running sum of few rows.
    """
    snaps = (S.issue_snapshots(events).filter(F.col("created_at").isNotNull())
             .withColumn("on", utc_date("created_at")).filter(F.col("on") <= F.lit(last_day))
             .withColumn("day", F.greatest("on", F.lit(first_day))))
    order = S.event_order()
    own_action = F.when(F.col("type") == "IssuesEvent", order)
    daily = snaps.groupBy("issue_id", "day").agg(
        F.max_by(F.struct("repo_id", "state"), order).alias("s"),
        F.max_by(F.struct("action"), own_action).alias("a"))
    by_day = Window.partitionBy("issue_id").orderBy("day")
    deleted = F.coalesce(F.last("a", ignorenulls=True).over(by_day).getField("action") == "deleted", F.lit(False))
    spans = daily.select("s.repo_id", "day", F.lead("day").over(by_day).alias("until"),
                         ((F.col("s.state") == "open") & ~deleted).alias("is_open")).filter("is_open")
    steps = (spans.select("repo_id", F.explode(F.array(
        F.struct("day", F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))).alias("x"))
        .select("repo_id", "x.*").filter(F.col("day").isNotNull())
        .groupBy("repo_id", "day").agg(F.sum("step").alias("step")))

    happened = (F.col("type") == "IssuesEvent") & (F.col("on") == F.col("day"))
    counts = snaps.groupBy("repo_id", "day").agg(*[
        F.count_if(happened & (F.col("action") == a)).alias(a) for a in ("opened", "closed", "reopened")])
    days = (counts.groupBy("repo_id").agg(F.min("day").alias("since"))
            .select("repo_id", F.explode(F.sequence("since", F.lit(last_day), F.expr("interval 1 day"))).alias("day")))
    running = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("repo_id").orderBy("day"))
    return (days.join(steps, ["repo_id", "day"], "left").join(counts, ["repo_id", "day"], "left")
            .select("repo_id", "day", running.alias("open_issues"),
                    *[F.coalesce(a, F.lit(0)).cast("long").alias(a) for a in ("opened", "closed", "reopened")]))


def user_issues(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Issues that each user created, is assigned to or is mentioned in.

    ``issues`` needs ``user_login`` and ``body``.  Logins compare in any case
    of A-Z; a mention is ``@login`` in the issue or in one of its comments.
    """
    roles = ("created", "assigned", "mentioned")

    def links(rows: DataFrame, logins, role: str) -> DataFrame:
        return rows.select("issue_id", F.explode(logins).alias("user_login"), *[F.lit(r == role).alias(r) for r in roles])

    found = (links(issues, F.array(ascii_lower(F.col("user_login"))), "created")
             .union(links(issues, F.array(ascii_lower(F.col("assignee_login"))), "assigned"))
             .union(links(issues, mentioned_logins(F.col("body")), "mentioned"))
             .union(links(comments, mentioned_logins(F.col("body")), "mentioned"))
             .filter(F.col("user_login").isNotNull())
             .groupBy("user_login", "issue_id").agg(*[F.bool_or(r).alias(r) for r in roles]))
    return found.join(issues.select("issue_id", "repo_id", "number", "state", "updated_at"), "issue_id").select(
        "user_login", "issue_id", "repo_id", "number", "state", "updated_at", *roles)
