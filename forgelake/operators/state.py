"""Current entity state rebuilt from the event log.

An event payload carries a snapshot of the issue, pull request, comment or
release it is about.  The current state of an entity is its snapshot from
the *latest* event, meaning the highest ``(created_at, event_id)``; an event
without a time ranks below any timed one.

Snapshots are reduced with ``max_by`` over an ordering struct, a single
aggregation keyed on the entity id whose partial step runs before the
shuffle, so a hot entity sends at most one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.json import with_parsed
from forgelake.functions.time import rfc3339
from forgelake.operators import payloads as P
from forgelake.operators.ordering import numbered_within


def event_order() -> Column:
    """Ordering key of events: highest is latest."""
    return F.struct(F.col("created_at").alias("t"), F.col("event_id").alias("id"))


def latest_by_key(df: DataFrame, keys: list[str], order: Column, keep: list[str]) -> DataFrame:
    """One row per key: the values of ``keep`` on the row with the highest ``order``."""
    snap = F.struct(*[F.col(c).alias(c) for c in keep])
    return (df.groupBy(*keys).agg(F.max_by(snap, order).alias("_s"))
            .select(*keys, *[F.col("_s").getField(c).alias(c) for c in keep]))


# --------------------------------------------------------------------------- issues

def issue_snapshots(events: DataFrame, plain_only: bool = True) -> DataFrame:
    """Issue snapshots of IssuesEvent and IssueCommentEvent, one row per event."""
    schema = P.union_schema("IssuesEvent", "IssueCommentEvent")
    df = P.of_types(events, schema, "IssuesEvent", "IssueCommentEvent")
    i = F.col("p.issue")
    if plain_only:
        df = df.filter(i.getField("pull_request").isNull())
    return df.select(
        "event_id", "repo_id", "type", "created_at", F.col("p.action").alias("action"),
        i.getField("id").alias("issue_id"), i.getField("number").alias("number"),
        i.getField("state").alias("state"), i.getField("title").alias("title"),
        i.getField("user").getField("login").alias("user_login"), i.getField("body").alias("body"),
        i.getField("comments").alias("comments"),
        P.label_names(i.getField("labels")).alias("label_names"),
        i.getField("assignee").getField("login").alias("assignee_login"),
        i.getField("milestone").getField("id").alias("milestone_id"),
        rfc3339(i.getField("created_at")).alias("issue_created_at"),
        rfc3339(i.getField("updated_at")).alias("updated_at"),
        rfc3339(i.getField("closed_at")).alias("closed_at"),
        i.getField("pull_request").isNotNull().alias("is_pull_request"),
    ).filter(F.col("issue_id").isNotNull())


ISSUE_STATE_COLUMNS = ["issue_id", "repo_id", "number", "state", "title", "comments", "label_names",
                       "assignee_login", "milestone_id", "created_at", "updated_at", "closed_at"]


def issue_state(events: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Current state of every plain issue; issues whose latest IssuesEvent is
    a deletion drop out.  ``also`` adds snapshot columns: 'user_login', 'body'."""
    snaps = issue_snapshots(events, plain_only=True)
    keep = ["repo_id", "number", "state", "title", "comments", "label_names", "assignee_login",
            "milestone_id", "issue_created_at", "updated_at", "closed_at", *also]
    snap = F.struct(*[F.col(c).alias(c) for c in keep])
    order = event_order()
    issues_event_order = F.when(F.col("type") == "IssuesEvent", order)
    state = snaps.groupBy("issue_id").agg(
        F.max_by(snap, order).alias("_s"),
        F.max_by(F.col("action"), issues_event_order).alias("_last_issue_action"),
    )
    return (state.filter(~F.coalesce(F.col("_last_issue_action") == "deleted", F.lit(False)))
            .select("issue_id", *[F.col("_s").getField(c).alias(c) for c in keep])
            .withColumnRenamed("issue_created_at", "created_at")
            .select(*ISSUE_STATE_COLUMNS, *also))


def split_issues(events: DataFrame) -> DataFrame:
    """Tell pull requests from plain issues, by each issue's latest snapshot."""
    snaps = issue_snapshots(events, plain_only=False)
    return latest_by_key(snaps, ["issue_id"], event_order(), ["repo_id", "number", "is_pull_request"])


def milestone_progress(issues: DataFrame) -> DataFrame:
    """Open and closed issues per milestone and the closed share."""
    agg = (issues.filter(F.col("milestone_id").isNotNull())
           .groupBy("repo_id", "milestone_id")
           .agg(F.count_if(F.col("state") == "open").alias("open_issues"),
                F.count_if(F.col("state") == "closed").alias("closed_issues")))
    total = F.col("open_issues") + F.col("closed_issues")
    return agg.withColumn("completeness",
                          F.when(total > 0, F.col("closed_issues").cast("double") / total))


def milestone_state(events: DataFrame) -> DataFrame:
    """Current milestones: the latest snapshot each issue payload carries, with
    the open and closed plain issues currently assigned to it."""
    schema = P.union_schema("IssuesEvent", "IssueCommentEvent")
    df = P.of_types(events, schema, "IssuesEvent", "IssueCommentEvent")
    m = F.col("p.issue.milestone")
    snaps = (df.select("event_id", "created_at", "repo_id", m.getField("id").alias("milestone_id"),
                       m.getField("number").alias("number"), m.getField("title").alias("title"),
                       m.getField("state").alias("state"))
             .filter(F.col("milestone_id").isNotNull()))
    latest = latest_by_key(snaps, ["milestone_id"], event_order(), ["repo_id", "number", "title", "state"])
    counts = milestone_progress(issue_state(events)).drop("repo_id")
    return (latest.join(counts, "milestone_id", "left")
            .select("milestone_id", "repo_id", "number", "title", "state",
                    F.coalesce("open_issues", F.lit(0)).cast("long").alias("open_issues"),
                    F.coalesce("closed_issues", F.lit(0)).cast("long").alias("closed_issues")))


# --------------------------------------------------------------------------- comments

def comment_state(events: DataFrame) -> DataFrame:
    """Current version of every issue comment; deleted comments drop out."""
    df = P.of_types(events, P.PAYLOADS["IssueCommentEvent"], "IssueCommentEvent")
    c = F.col("p.comment")
    versions = df.select(
        "event_id", "created_at", "repo_id",
        F.col("p.action").alias("action"),
        c.getField("id").alias("comment_id"),
        F.col("p.issue").getField("id").alias("issue_id"),
        c.getField("user").getField("login").alias("user_login"),
        c.getField("body").alias("body"),
        rfc3339(c.getField("created_at")).alias("comment_created_at"),
        rfc3339(c.getField("updated_at")).alias("updated_at"),
    ).filter(F.col("comment_id").isNotNull())
    keep = ["action", "issue_id", "repo_id", "user_login", "body", "comment_created_at", "updated_at"]
    latest = latest_by_key(versions, ["comment_id"], event_order(), keep)
    return (latest.filter(~F.coalesce(F.col("action") == "deleted", F.lit(False)))
            .select("comment_id", "issue_id", "repo_id", "user_login", "body",
                    F.col("comment_created_at").alias("created_at"), "updated_at"))


def comment_versions(events: DataFrame, kind: str = "issue") -> DataFrame:
    """Comment snapshots of one kind: 'issue' (IssueCommentEvent), 'review'
    (PullRequestReviewCommentEvent) or 'commit' (CommitCommentEvent), with the
    parent (issue id, pull request id or commit SHA) as ``parent`` and the
    pull request's number as ``pull_number``."""
    etype = {"issue": "IssueCommentEvent", "review": "PullRequestReviewCommentEvent",
             "commit": "CommitCommentEvent"}[kind]
    schema = (f"struct<action:string,issue:struct<id:bigint>,pull_request:struct<id:bigint,number:bigint>,"
              f"comment:struct<id:bigint,body:string,user:{P.USER},created_at:string,updated_at:string,"
              f"commit_id:string,path:string>>")
    df = P.of_types(events, schema, etype)
    c = F.col("p.comment")
    parent = {"issue": F.col("p.issue.id").cast("string"), "review": F.col("p.pull_request.id").cast("string"),
              "commit": c.getField("commit_id")}[kind]
    return df.select(
        "event_id", "created_at", "repo_id", F.col("p.action").alias("action"),
        c.getField("id").alias("comment_id"), parent.alias("parent"),
        F.col("p.pull_request.number").alias("pull_number"), c.getField("path").alias("path"),
        c.getField("user").getField("login").alias("user_login"), c.getField("body").alias("body"),
        rfc3339(c.getField("created_at")).alias("comment_created_at"),
        rfc3339(c.getField("updated_at")).alias("updated_at"),
    ).filter(F.col("comment_id").isNotNull())


def comments_of_kind(events: DataFrame, kind: str) -> DataFrame:
    """Current version of every comment of a kind; deleted comments drop out, except that commit comments stay."""
    keep = ["action", "parent", "pull_number", "path", "repo_id", "user_login", "body", "comment_created_at", "updated_at"]
    latest = latest_by_key(comment_versions(events, kind), ["comment_id"], event_order(), keep)
    return (latest.filter((F.lit(kind) == "commit") | ~F.coalesce(F.col("action") == "deleted", F.lit(False)))
            .select("comment_id", "parent", "pull_number", "path", "repo_id", "user_login", "body",
                    F.col("comment_created_at").alias("created_at"), "updated_at"))


def review_state(events: DataFrame) -> DataFrame:
    """Latest review of each reviewer on each pull request, from review events."""
    df = P.of_types(events, P.PAYLOADS["PullRequestReviewEvent"], "PullRequestReviewEvent")
    r = F.col("p.review")
    reviews = df.select(
        "event_id", "created_at", "repo_id",
        F.col("p.pull_request.id").alias("pr_id"), r.getField("user").getField("id").alias("reviewer_id"),
        r.getField("user").getField("login").alias("reviewer_login"), r.getField("id").alias("review_id"),
        r.getField("state").alias("state"), rfc3339(r.getField("submitted_at")).alias("submitted_at"),
    ).filter(F.col("pr_id").isNotNull() & F.col("reviewer_id").isNotNull())
    keep = ["repo_id", "reviewer_login", "review_id", "state", "submitted_at"]
    return latest_by_key(reviews, ["pr_id", "reviewer_id"], event_order(), keep)


# --------------------------------------------------------------------------- pull requests

PR_TYPES = ("PullRequestEvent", "PullRequestReviewEvent", "PullRequestReviewCommentEvent")


def pull_request_snapshots(events: DataFrame) -> DataFrame:
    df = P.of_types(events, P.union_schema(*PR_TYPES), *PR_TYPES)
    pr = F.col("p.pull_request")
    return df.select(
        "event_id", "repo_id", "type", "created_at", "actor_login",
        F.col("p.action").alias("action"),
        pr.getField("id").alias("pr_id"), pr.getField("number").alias("number"),
        pr.getField("state").alias("state"), pr.getField("merged").alias("merged"),
        pr.getField("title").alias("title"),
        pr.getField("head").getField("ref").alias("head_ref"),
        pr.getField("head").getField("label").alias("head_label"),
        pr.getField("base").getField("ref").alias("base_ref"),
        pr.getField("comments").alias("comments"),
        pr.getField("review_comments").alias("review_comments"),
        rfc3339(pr.getField("created_at")).alias("pr_created_at"),
        rfc3339(pr.getField("updated_at")).alias("updated_at"),
        rfc3339(pr.getField("closed_at")).alias("closed_at"),
        rfc3339(pr.getField("merged_at")).alias("merged_at"),
    ).filter(F.col("pr_id").isNotNull())


PR_STATE_COLUMNS = ["pr_id", "repo_id", "number", "state", "merged", "title", "head_ref", "base_ref",
                    "comments", "review_comments", "created_at", "updated_at", "closed_at", "merged_at"]


def pull_request_state(events: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Current state of every pull request from its latest snapshot; ``also`` adds snapshot columns: 'head_label'."""
    keep = [c if c != "created_at" else "pr_created_at" for c in (*PR_STATE_COLUMNS[1:], *also)]
    latest = latest_by_key(pull_request_snapshots(events), ["pr_id"], event_order(), keep)
    return latest.withColumnRenamed("pr_created_at", "created_at").select(*PR_STATE_COLUMNS, *also)


def pull_outcomes(pulls: DataFrame) -> DataFrame:
    """Open, merged, or closed without merging, with the time it ended."""
    state, merged = F.col("state"), F.coalesce(F.col("merged"), F.lit(False))
    outcome = (F.when(state == "open", "open")
               .when((state == "closed") & merged, "merged")
               .when(state == "closed", "closed"))
    ended = (F.when(outcome == "merged", F.col("merged_at"))
             .when(outcome == "closed", F.col("closed_at")))
    return pulls.select("pr_id", "repo_id", "number", outcome.alias("outcome"), ended.alias("ended_at"))


def pull_request_lead_times(pulls: DataFrame) -> DataFrame:
    """Per repository: merged pull requests and mean and longest hours from opening to merge."""
    hours = (F.unix_micros("merged_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    return (pulls.filter(F.col("merged") & F.col("created_at").isNotNull() & F.col("merged_at").isNotNull())
            .groupBy("repo_id")
            .agg(F.count(F.lit(1)).alias("merged"), F.avg(hours).alias("mean_hours"),
                 F.max(hours).alias("max_hours")))


# --------------------------------------------------------------------------- releases and refs

def latest_release(events: DataFrame) -> DataFrame:
    """Latest published full release per repository (no drafts, no prereleases)."""
    df = P.of_types(events, P.PAYLOADS["ReleaseEvent"], "ReleaseEvent")
    r = F.col("p.release")
    rel = df.select(
        "repo_id", r.getField("id").alias("release_id"), r.getField("tag_name").alias("tag_name"),
        r.getField("name").alias("name"), rfc3339(r.getField("published_at")).alias("published_at"),
        r.getField("draft").alias("draft"), r.getField("prerelease").alias("prerelease"),
    ).filter((F.col("draft") == F.lit(False)) & (F.col("prerelease") == F.lit(False))
             & F.col("published_at").isNotNull())
    order = F.struct(F.col("published_at").alias("t"), F.col("release_id").alias("id"))
    return latest_by_key(rel, ["repo_id"], order, ["release_id", "tag_name", "name", "published_at"])


def ref_events(events: DataFrame) -> DataFrame:
    """Branch and tag changes: creations, deletions and pushes, by full ref name."""
    schema = P.union_schema("CreateEvent", "DeleteEvent", "PushEvent")
    df = P.of_types(events, schema, "CreateEvent", "DeleteEvent", "PushEvent")
    ref_type = F.col("p.ref_type")
    full = (F.when(F.col("type") == "PushEvent", F.col("p.ref"))
            .when(ref_type == "branch", F.concat(F.lit("refs/heads/"), F.col("p.ref")))
            .when(ref_type == "tag", F.concat(F.lit("refs/tags/"), F.col("p.ref"))))
    return (df.select("event_id", "repo_id", "type", "created_at", full.alias("ref"),
                      F.when(F.col("type") == "PushEvent", F.col("p.head")).alias("head"))
            .filter(F.col("ref").isNotNull()))


def current_refs(events: DataFrame) -> DataFrame:
    """Live branches and tags per repository with the head each was last pushed to."""
    refs = ref_events(events)
    order = event_order()
    state = refs.groupBy("repo_id", "ref").agg(
        F.max_by(F.col("type"), order).alias("_last_type"),
        F.max_by(F.col("created_at"), order).alias("updated_at"),
        F.max_by(F.col("head"), F.when(F.col("type") == "PushEvent", order)).alias("head_sha"),
    )
    return (state.filter(F.col("_last_type") != "DeleteEvent")
            .select("repo_id", "ref", "head_sha", "updated_at"))


def matching_refs(refs: DataFrame, ref: str) -> DataFrame:
    """Refs of each repository named ``ref``: an exact name wins, otherwise
    every ref that starts with it."""
    from pyspark.sql import Window as _W

    cand = refs.filter(F.col("ref").startswith(ref)).withColumn("_exact", F.col("ref") == F.lit(ref))
    w = _W.partitionBy("repo_id")
    return (cand.withColumn("_any_exact", F.max("_exact").over(w))
            .filter(F.col("_exact") | ~F.col("_any_exact")).drop("_exact", "_any_exact"))


def entity_state(events: DataFrame, types: list[str], path: str, deleted_action: str | None = "deleted") -> DataFrame:
    """Latest snapshot of any entity carried in payloads, generically.

    ``path`` names the payload field holding the entity (for instance
    'release', 'label', 'milestone', 'deployment', 'project_card').  One row
    per entity id: repo_id, the action of its latest event, its snapshot as
    JSON text and the event time.  Entities whose latest action is
    ``deleted_action`` drop out.
    """
    df = P.of_types(events, f"struct<action:string,{path}:string>", *types)
    snaps = (df.select("event_id", "repo_id", "created_at", F.col("p.action").alias("action"),
                       F.col(f"p.{path}").alias("snapshot"))
             .withColumn("entity_id", F.get_json_object("snapshot", "$.id").try_cast("long"))
             .filter(F.col("entity_id").isNotNull()))
    latest = latest_by_key(snaps, ["entity_id"], event_order(), ["repo_id", "action", "snapshot", "created_at"])
    if deleted_action is not None:
        latest = latest.filter(~F.coalesce(F.col("action") == deleted_action, F.lit(False)))
    return latest


# --------------------------------------------------------------------------- membership edges

def current_edges(changes: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Apply add/remove changes; keep pairs whose latest change is an add.

    ``changes`` has ``keys``, ``extra``, ``time``, ``is_add`` and ``tiebreak``.
    On equal times a removal wins.  The result has ``keys``, ``extra`` and
    ``since`` (the time of the deciding add).
    """
    order = F.struct(F.col("time").alias("t"), (~F.col("is_add")).alias("rm"), F.col("tiebreak").alias("k"))
    snap = F.struct(F.col("is_add").alias("is_add"), F.col("time").alias("since"),
                    *[F.col(c).alias(c) for c in extra])
    latest = changes.groupBy(*keys).agg(F.max_by(snap, order).alias("_s"))
    return (latest.filter(F.col("_s.is_add"))
            .select(*keys, *[F.col("_s").getField(c).alias(c) for c in extra],
                    F.col("_s.since").alias("since")))


def star_changes(events: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Star adds (WatchEvent 'started', webhook star 'created') and removes (star 'deleted')."""
    watches = (P.of_types(events, P.PAYLOADS["WatchEvent"], "WatchEvent")
               .filter(F.col("p.action") == "started")
               .select("repo_id", F.col("actor_id").alias("user_id"), F.col("actor_login").alias("login"),
                       F.col("created_at").alias("time"), F.lit(True).alias("is_add"),
                       F.format_string("e%020d", F.col("event_id")).alias("tiebreak")))
    if deliveries is None:
        return watches.filter(F.col("user_id").isNotNull())
    schema = "struct<action:string,sender:struct<id:bigint,login:string>>"
    hooks = (deliveries.filter(F.col("event") == "star")
             .transform(with_parsed("q", "payload", schema))
             .filter(F.col("q.action").isin("created", "deleted"))
             .select("repo_id", F.col("q.sender.id").alias("user_id"), F.col("q.sender.login").alias("login"),
                     F.col("received_at").alias("time"), (F.col("q.action") == "created").alias("is_add"),
                     F.concat(F.lit("w"), F.col("delivery_id")).alias("tiebreak")))
    return watches.unionByName(hooks).filter(F.col("user_id").isNotNull())


def current_stargazers(events: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Current stargazers of each repository with the time they starred it."""
    return (current_edges(star_changes(events, deliveries), ["repo_id", "user_id"], ["login"])
            .withColumnRenamed("since", "starred_at"))


def member_changes(events: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    """Collaborator adds and removes from MemberEvent and webhook 'member' payloads."""
    ev = (P.of_types(events, P.PAYLOADS["MemberEvent"], "MemberEvent")
          .select("repo_id", F.col("p.member.id").alias("user_id"), F.col("p.member.login").alias("login"),
                  F.col("created_at").alias("time"), F.col("p.action").alias("action"),
                  F.format_string("e%020d", F.col("event_id")).alias("tiebreak")))
    parts = [ev]
    if deliveries is not None:
        schema = f"struct<action:string,member:{P.USER}>"
        parts.append(deliveries.filter(F.col("event") == "member")
                     .transform(with_parsed("q", "payload", schema))
                     .select("repo_id", F.col("q.member.id").alias("user_id"),
                             F.col("q.member.login").alias("login"), F.col("received_at").alias("time"),
                             F.col("q.action").alias("action"),
                             F.concat(F.lit("w"), F.col("delivery_id")).alias("tiebreak")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.filter(F.col("action").isin("added", "removed") & F.col("user_id").isNotNull())
            .withColumn("is_add", F.col("action") == "added").drop("action"))


def current_collaborators(events: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Current collaborators of each repository."""
    return current_edges(member_changes(events, deliveries), ["repo_id", "user_id"], ["login"])


def current_team_members(deliveries: DataFrame) -> DataFrame:
    """Current members of each team from membership deliveries with scope 'team'."""
    schema = (f"struct<action:string,scope:string,member:{P.USER},team:struct<id:bigint,name:string>,"
              "organization:struct<id:bigint,login:string>>")
    changes = (deliveries.filter(F.col("event") == "membership")
               .transform(with_parsed("q", "payload", schema))
               .filter((F.col("q.scope") == "team") & F.col("q.action").isin("added", "removed"))
               .select(F.col("q.team.id").alias("team_id"), F.col("q.organization.id").alias("org_id"),
                       F.col("q.member.id").alias("user_id"), F.col("q.member.login").alias("login"),
                       F.col("received_at").alias("time"), (F.col("q.action") == "added").alias("is_add"),
                       F.col("delivery_id").alias("tiebreak"))
               .filter(F.col("team_id").isNotNull() & F.col("user_id").isNotNull()))
    return (current_edges(changes, ["team_id", "user_id"], ["org_id", "login"])
            .select("team_id", "org_id", "user_id", "login", "since"))


def org_members(links: DataFrame) -> DataFrame:
    """Members of each organisation from 'member' links (repeats collapse),
    with the time of the first link and the number of link rows."""
    return (links.filter((F.col("kind") == "member") & F.col("target_org_id").isNotNull())
            .groupBy(F.col("target_org_id").alias("org_id"), "user_id")
            .agg(F.min("created_at").alias("since"), F.count(F.lit(1)).alias("links")))


# --------------------------------------------------------------------------- names and timelines

def repo_names(events: DataFrame) -> DataFrame:
    """Every name each repository carried, first and last seen, and which is current."""
    named = events.filter((F.col("repo_id") != 0) & F.col("repo_name").isNotNull()
                          & F.col("created_at").isNotNull())
    per_name = named.groupBy("repo_id", F.col("repo_name").alias("name")).agg(
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("events"), F.max(event_order()).alias("_top"))
    w = Window.partitionBy("repo_id")
    return (per_name.withColumn("latest", F.col("_top") == F.max("_top").over(w))
            .select("repo_id", "name", "first_seen", "last_seen", "events", "latest"))


TIMELINE_KINDS = {
    "IssuesEvent": "issue",
    "IssueCommentEvent": "comment",
    "PullRequestEvent": "pull_request",
    "PullRequestReviewEvent": "review",
    "PullRequestReviewCommentEvent": "review_comment",
}


def timeline_entries(events: DataFrame) -> DataFrame:
    """Issue, comment, pull request and review events with the number they are about."""
    types = list(TIMELINE_KINDS)
    df = P.of_types(events, P.union_schema(*types), *types)
    kind = F.create_map(*[F.lit(x) for kv in TIMELINE_KINDS.items() for x in kv])[F.col("type")]
    number = (F.when(F.col("type").isin("IssuesEvent", "IssueCommentEvent"), F.col("p.issue.number"))
              .when(F.col("type") == "PullRequestEvent", F.col("p.number"))
              .otherwise(F.col("p.pull_request.number")))
    return df.select("event_id", "repo_id", number.alias("number"), kind.alias("kind"),
                     F.col("p.action").alias("action"), "actor_id", "actor_login", "created_at")


def issue_timeline(events: DataFrame) -> DataFrame:
    """One ordered history per issue or pull request number."""
    return numbered_within(timeline_entries(events).drop("actor_id"), ["repo_id", "number"],
                           [F.col("created_at").asc_nulls_first(), F.col("event_id").asc()], "seq")
