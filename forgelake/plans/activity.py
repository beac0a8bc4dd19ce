"""Jobs over the event log: entity state, feeds, listings, search and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.functions.time import ts_literal
from forgelake.operators import commits as C
from forgelake.operators import graph as G
from forgelake.operators import issues as I
from forgelake.operators import listing as L
from forgelake.operators import payloads as P
from forgelake.operators import state as S
from forgelake.operators import stats as ST
from forgelake.operators import webhooks as W
from forgelake.operators.joins import broadcast_if_small
from forgelake.operators.ordering import paginate as paginate_rows
from forgelake.plans import common
from forgelake.plans.params import FIRST_DAY, LAST_DAY, ORG_ID, REPO_ID, USER_ID, WEBHOOK_SECRET
from forgelake.sources.tables import read_table


def _webhook_store(spark: SparkSession, base: str) -> DataFrame:
    return W.webhook_store(read_table(spark, base, "webhook_deliveries"), WEBHOOK_SECRET)


# --------------------------------------------------------------------------- state

def issue_state(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every plain issue."""
    return S.issue_state(common.events(spark, base))


def pull_request_state(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every pull request."""
    return S.pull_request_state(common.events(spark, base))


def comment_state(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every issue comment."""
    return S.comment_state(common.events(spark, base))


def split_issues(spark: SparkSession, base: str) -> DataFrame:
    """Pull requests told from plain issues."""
    return S.split_issues(common.events(spark, base)).select("issue_id", "repo_id", "number", "is_pull_request")


def pull_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Open, merged or closed for every pull request."""
    return S.pull_outcomes(S.pull_request_state(common.events(spark, base)))


def pull_request_lead_times(spark: SparkSession, base: str) -> DataFrame:
    """Merged pull requests per repository and their opening-to-merge hours."""
    return S.pull_request_lead_times(S.pull_request_state(common.events(spark, base)))


def milestone_progress(spark: SparkSession, base: str) -> DataFrame:
    """Open and closed issues per milestone."""
    return S.milestone_progress(S.issue_state(common.events(spark, base)))


def latest_release(spark: SparkSession, base: str) -> DataFrame:
    """Latest full release per repository."""
    return S.latest_release(common.events(spark, base))


def current_refs(spark: SparkSession, base: str) -> DataFrame:
    """Live branches and tags per repository."""
    return S.current_refs(common.events(spark, base))


def current_stargazers(spark: SparkSession, base: str) -> DataFrame:
    """Current stargazers from watch events and star deliveries."""
    return S.current_stargazers(common.events(spark, base), _webhook_store(spark, base)).select(
        "repo_id", "user_id", "login", "starred_at")


def current_collaborators(spark: SparkSession, base: str) -> DataFrame:
    """Current collaborators from member events and deliveries."""
    return S.current_collaborators(common.events(spark, base), _webhook_store(spark, base)).select(
        "repo_id", "user_id", "login", "since")


def repo_names(spark: SparkSession, base: str) -> DataFrame:
    """Every name each repository carried."""
    return S.repo_names(common.events(spark, base))


def issue_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Ordered history per issue or pull request number."""
    return S.issue_timeline(common.events(spark, base))


def issue_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of issue events."""
    return P.issue_payloads(common.events(spark, base))


def pull_request_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of pull request events."""
    return P.pull_request_payloads(common.events(spark, base))


# --------------------------------------------------------------------------- feeds and listings

def event_feed(spark: SparkSession, base: str) -> DataFrame:
    """Public feed of one organisation, newest first."""
    return L.event_feed(common.events(spark, base), org_id=ORG_ID, public_only=True).select(
        "event_id", "type", "actor_login", "repo_name", "created_at", "position")


def org_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """A member's view of one organisation's events."""
    links = read_table(spark, base, "user_links")
    return L.org_dashboard(common.events(spark, base), links, USER_ID, ORG_ID).select(
        "event_id", "type", "actor_login", "repo_id", "created_at", "position")


def received_feed(spark: SparkSession, base: str) -> DataFrame:
    """Events a user receives from followed users and watched repositories."""
    links = read_table(spark, base, "user_links")
    return L.received_feed(common.events(spark, base), links, USER_ID).select(
        "event_id", "type", "actor_login", "repo_id", "created_at", "via", "position")


def fork_network(spark: SparkSession, base: str) -> DataFrame:
    """Fork edges resolved to the root of each network."""
    return G.fork_network(common.events(spark, base))


def network_feed(spark: SparkSession, base: str) -> DataFrame:
    """Public events across one repository's fork network."""
    events = common.events(spark, base)
    members = broadcast_if_small(G.network_members(G.fork_network(events), REPO_ID))
    public = events.filter(F.col("public") == F.lit(True)).join(members, "repo_id", "left_semi")
    return L.numbered(public.drop("data"), L.newest_first()).select("event_id", "repo_id", "type", "created_at", "position")


def paginate(spark: SparkSession, base: str) -> DataFrame:
    """Page 2 (30 per page) of a repository's issues, newest first."""
    issues = S.issue_state(common.events(spark, base)).filter(F.col("repo_id") == REPO_ID)
    order = [F.col("created_at").desc_nulls_last(), F.col("issue_id").desc()]
    return paginate_rows(issues, order, page=2, per_page=30).select("issue_id", "number", "created_at", "position")


def list_issues(spark: SparkSession, base: str) -> DataFrame:
    """Open issues with a milestone updated since a date, most commented first."""
    issues = S.issue_state(common.events(spark, base))
    return L.list_issues(issues, REPO_ID, state="open", milestone="*", since=ts_literal("2019-01-05T00:00:00Z"),
                         sort="comments").select("issue_id", "number", "title", "comments", "updated_at", "position")


def list_pulls(spark: SparkSession, base: str) -> DataFrame:
    """Pull requests against master, newest first."""
    pulls = S.pull_request_state(common.events(spark, base))
    return L.list_pulls(pulls, REPO_ID, base="master").select(
        "pr_id", "number", "state", "head_ref", "created_at", "position")


def list_repos(spark: SparkSession, base: str) -> DataFrame:
    """An owner's source repositories by full name."""
    repos = L.repositories(common.events(spark, base))
    return L.list_repos(repos, owner="quillmark", kind="sources").select("repo_id", "full_name", "pushed_at", "position")


def list_commits(spark: SparkSession, base: str) -> DataFrame:
    """Commits to master of a repository in one day, newest first."""
    return L.list_commits(common.commits(spark, base), REPO_ID, branch=C.DEFAULT_BRANCH,
                          since=ts_literal("2019-01-07T00:00:00Z"), until=ts_literal("2019-01-08T00:00:00Z")).select(
        "event_id", "commit_index", "sha", "author_name", "message", "created_at", "position")


def list_comments(spark: SparkSession, base: str) -> DataFrame:
    """A repository's issue comments updated since a time, oldest first."""
    comments = S.comment_state(common.events(spark, base))
    return L.list_comments(comments, REPO_ID, issue_id=0, since=ts_literal("2019-01-10T00:00:00Z")).select(
        "comment_id", "issue_id", "user_login", "created_at", "updated_at", "position")


def list_review_comments(spark: SparkSession, base: str) -> DataFrame:
    """Every pull request's review comments updated since a date, oldest first."""
    comments = S.comments_of_kind(common.events(spark, base), "review")
    return L.comments_since(comments, ts_literal("2019-01-05T00:00:00Z"), ["repo_id", "pull_number"]).select(
        "comment_id", "repo_id", "pull_number", "user_login", "path", "body", "created_at", "updated_at", "position")


def list_commit_comments(spark: SparkSession, base: str) -> DataFrame:
    """Every repository's commit comments updated since a date, oldest first."""
    comments = S.comments_of_kind(common.events(spark, base), "commit").withColumnRenamed("parent", "commit_sha")
    return L.comments_since(comments, ts_literal("2019-01-05T00:00:00Z"), ["repo_id"]).select(
        "comment_id", "repo_id", "commit_sha", "user_login", "path", "body", "created_at", "updated_at", "position")


def first_responses(spark: SparkSession, base: str) -> DataFrame:
    """Waiting time until someone else responds to an issue or pull request."""
    return I.first_responses(common.events(spark, base))


def issue_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Open issues per repository at the end of each day of the log."""
    return I.issue_backlog(common.events(spark, base), FIRST_DAY, LAST_DAY)


def user_issues(spark: SparkSession, base: str) -> DataFrame:
    """Issues that each user created, is assigned to or is mentioned in."""
    events = common.stored_events(spark, base)
    return I.user_issues(S.issue_state(events, also=("user_login", "body")), S.comment_state(events))


def repo_state(spark: SparkSession, base: str) -> DataFrame:
    """Current record of every repository."""
    events = common.stored_events(spark, base)
    return L.repository_records(
        L.repositories(events), G.fork_network(events), S.current_stargazers(events, _webhook_store(spark, base)),
        S.issue_state(events), S.pull_request_state(events), ST.language_bytes(read_table(spark, base, "repo_files")))


def commit_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Commit rows of a repository pushed in a time range."""
    rows = C.commit_lookup(common.commits(spark, base), repo_id=REPO_ID,
                           since=ts_literal("2019-01-03T00:00:00Z"), until=ts_literal("2019-01-05T00:00:00Z"))
    return rows.select(*[c for c in C.COMMIT_COLUMNS if c != "commit"])


# --------------------------------------------------------------------------- search

def search_issues(spark: SparkSession, base: str) -> DataFrame:
    """Closed, commented issues whose title mentions 'fix'."""
    issues = S.issue_state(common.events(spark, base))
    qualifier = (F.col("state") == "closed") & (F.col("comments") >= 1)
    return L.search(issues, "title", ["fix"], [F.col("score").desc(), F.col("issue_id").asc()], qualifier).select(
        "issue_id", "repo_id", "title", "score", "total_count", "position")


def search_commits(spark: SparkSession, base: str) -> DataFrame:
    """Commit messages mentioning 'fix' and 'parser' pushed in a date range."""
    qualifier = ((F.col("created_at") >= ts_literal("2019-01-02T00:00:00Z"))
                 & (F.col("created_at") < ts_literal("2019-01-04T00:00:00Z")))
    order = [F.col("score").desc(), F.col("event_id").asc(), F.col("commit_index").asc()]
    return L.search(common.commits(spark, base), "message", ["fix", "parser"], order, qualifier).select(
        "event_id", "commit_index", "repo_id", "sha", "score", "total_count", "position")


def search_repos(spark: SparkSession, base: str) -> DataFrame:
    """Starred repositories whose name mentions 'atlas', most starred first."""
    events = common.events(spark, base)
    repos = L.repositories(events)
    stars = (S.current_stargazers(events, _webhook_store(spark, base))
             .groupBy("repo_id").agg(F.count(F.lit(1)).alias("stars")))
    rated = repos.join(stars, "repo_id", "left").withColumn("stars", F.coalesce("stars", F.lit(0)).cast("long"))
    order = [F.col("stars").desc(), F.col("repo_id").asc()]
    return L.search(rated, "full_name", ["atlas"], order, F.col("stars") >= 1).select(
        "repo_id", "full_name", "stars", "score", "total_count", "position")


def search_labels(spark: SparkSession, base: str) -> DataFrame:
    """Current labels whose name mentions 'bug', most mentions first in each repository."""
    labels = W.current_labels(_webhook_store(spark, base), common.events(spark, base))
    return L.search(labels, "name", ["bug"], [F.col("score").desc(), F.col("label_id").asc()], within="repo_id").select(
        "repo_id", "label_id", "name", "color", "score", "total_count", "position")


def search_users(spark: SparkSession, base: str) -> DataFrame:
    """Acting users whose login contains 'mor'."""
    users = L.users(common.events(spark, base))
    order = [F.col("score").desc(), F.col("events").desc(), F.col("user_id").asc()]
    return L.search(users, "login", ["mor"], order).select(
        "user_id", "login", "events", "score", "total_count", "position")


def search_code(spark: SparkSession, base: str) -> DataFrame:
    """Decoded Python files mentioning 'retry' and 'cache'."""
    files = read_table(spark, base, "repo_files")
    decoded = ST.decode_contents(files).filter(F.col("status") == "ok")
    with_lang = decoded.join(files.select("repo_id", "path", "language"), ["repo_id", "path"])
    order = [F.col("score").desc(), F.col("repo_id").asc(), F.col("path").asc()]
    return L.search(with_lang, "text", ["retry", "cache"], order, F.col("language") == "Python").select(
        "repo_id", "path", "score", "total_count", "position")


def text_matches(spark: SparkSession, base: str) -> DataFrame:
    """Offsets of 'fix' in a repository's issue titles."""
    issues = S.issue_state(common.events(spark, base)).filter(F.col("repo_id") == REPO_ID)
    return L.text_matches(issues, "issue_id", "title", "fix")


def site_totals(spark: SparkSession, base: str) -> DataFrame:
    """Site-wide totals visible in the event log, as one row."""
    events = common.stored_events(spark, base)
    issues = S.issue_state(events)
    pulls = S.pull_request_state(events)
    comments = S.comment_state(events)
    commit_rows = C.extract_commits(events)
    parts = [
        events.agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct(F.when(F.col("repo_id") != 0, F.col("repo_id"))).alias("repos"),
                   F.count_distinct("actor_id").alias("actors"),
                   F.count_distinct("org_id").alias("orgs"),
                   F.count_if(F.col("type") == "PushEvent").alias("pushes")),
        commit_rows.agg(F.count(F.lit(1)).alias("commits")),
        issues.agg(F.count(F.lit(1)).alias("issues"), F.count_if(F.col("state") == "open").alias("open_issues"),
                   F.count_if(F.col("state") == "closed").alias("closed_issues")),
        pulls.agg(F.count(F.lit(1)).alias("pulls"), F.count_if(F.col("state") == "open").alias("open_pulls"),
                  F.count_if(F.coalesce(F.col("merged"), F.lit(False))).alias("merged_pulls")),
        comments.agg(F.count(F.lit(1)).alias("comments")),
    ]
    return ST.one_row(parts, SITE_TOTAL_COLUMNS)


SITE_TOTAL_COLUMNS = ["events", "repos", "actors", "orgs", "pushes", "commits", "issues", "open_issues",
                      "closed_issues", "pulls", "open_pulls", "merged_pulls", "comments"]


def compare_commits(spark: SparkSession, base: str) -> DataFrame:
    """Ahead/behind counts and status of requested commit pairs."""
    return G.compare_commits(read_table(spark, base, "compare_requests"), read_table(spark, base, "commit_parents"),
                             read_table(spark, base, "commit_changes"))


def merge_bases(spark: SparkSession, base: str) -> DataFrame:
    """Where the histories of requested commit pairs part."""
    return G.merge_bases(read_table(spark, base, "compare_requests"), read_table(spark, base, "commit_parents"),
                         read_table(spark, base, "commit_changes"))


def release_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest snapshot of every release seen in release events."""
    return S.entity_state(common.events(spark, base), ["ReleaseEvent"], "release").select(
        F.col("entity_id").alias("release_id"), "repo_id", "action",
        F.get_json_object("snapshot", "$.tag_name").alias("tag_name"),
        F.get_json_object("snapshot", "$.draft").cast("boolean").alias("draft"),
        F.get_json_object("snapshot", "$.prerelease").cast("boolean").alias("prerelease"),
        F.col("created_at").alias("seen_at"))


def review_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest review per pull request and reviewer."""
    return S.review_state(common.events(spark, base)).select(
        "pr_id", "reviewer_id", "repo_id", "reviewer_login", "review_id", "state", "submitted_at")


def milestone_state(spark: SparkSession, base: str) -> DataFrame:
    """Current milestones with their open and closed issues."""
    return S.milestone_state(common.events(spark, base))


def org_members(spark: SparkSession, base: str) -> DataFrame:
    """Members of each organisation from membership links."""
    return S.org_members(read_table(spark, base, "user_links"))
