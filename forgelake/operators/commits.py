"""Pushes flattened into commit rows, and the per-repository daily commit rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.json import bind
from forgelake.functions.time import utc_date

# Pushes keep at most this many commits (positions 0..50), as the original
# loader did.
MAX_COMMITS = 51
DEFAULT_BRANCH = "refs/heads/master"
# Width of the name and SHA columns of the commits table.
NAME_WIDTH = 100

PUSH_PAYLOAD = ("struct<payload:struct<ref:string,head:string,before:string,push_id:bigint,size:bigint,"
                "distinct_size:bigint,commits:array<struct<sha:string,message:string,"
                "author:struct<name:string,email:string>,distinct:boolean>>>>")

COMMIT_COLUMNS = ["event_id", "commit_index", "repo_id", "repo_name", "pusher_login", "branch",
                  "created_at", "author_name", "sha", "message", "commit"]


def filter_type(events: DataFrame, *types: str) -> DataFrame:
    """Keep events whose type is exactly one of ``types``."""
    return events.filter(F.col("type").isin(*types))


def filter_id_range(df: DataFrame, lo, hi, col: str = "event_id") -> DataFrame:
    """Ids between ``lo`` and ``hi``, inclusive at both ends (NULL bounds are open)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.filter(cond)


def push_headers(events: DataFrame) -> DataFrame:
    """Push events with their parsed payload as ``p``."""
    return bind(filter_type(events, "PushEvent"), p=F.from_json("data", PUSH_PAYLOAD).getField("payload"))


def extract_commits(events: DataFrame, max_commits: int | None = MAX_COMMITS) -> DataFrame:
    """The commits table: one row per pushed commit of every push event.

    Positions at or above ``max_commits`` are dropped (``None`` keeps all).
    A commit's time is the push time; a SHA pushed twice gives two rows; the
    ``commit`` column is never filled.  ``posexplode`` is a generator in the
    same stage as the scan, so extraction needs no shuffle.
    """
    pushes = push_headers(events)
    commits = F.col("p.commits")
    if max_commits is not None:
        commits = F.slice(commits, 1, max_commits)
    exploded = pushes.select(
        "event_id", "repo_id", "repo_name", "actor_login", "created_at",
        F.col("p.ref").alias("branch"),
        F.posexplode(commits).alias("commit_index", "c"),
    )
    return exploded.select(
        "event_id",
        F.col("commit_index").cast("int").alias("commit_index"),
        "repo_id",
        F.substring("repo_name", 1, NAME_WIDTH).alias("repo_name"),
        F.col("actor_login").alias("pusher_login"),
        "branch",
        "created_at",
        F.col("c.author.name").alias("author_name"),
        F.substring(F.col("c.sha"), 1, NAME_WIDTH).alias("sha"),
        F.col("c.message").alias("message"),
        F.lit(None).cast("string").alias("commit"),
    )


def filter_branch(commits: DataFrame, branch: str = DEFAULT_BRANCH, collation: str | None = None) -> DataFrame:
    """Keep one branch.  Exact match by default; pass a collation such as
    ``UTF8_LCASE_RTRIM`` to ignore case and trailing spaces."""
    col = F.col("branch")
    if collation:
        col = F.collate(col, collation)
    return commits.filter(col == F.lit(branch))


def branch_days(commits: DataFrame, branch: str | None = DEFAULT_BRANCH) -> DataFrame:
    """The commit rows that the daily rollup counts, with their ``day``."""
    rows = commits if branch is None else filter_branch(commits, branch)
    return rows.filter(F.col("created_at").isNotNull()).withColumn("day", utc_date("created_at"))


def daily_commits(commits: DataFrame, branch: str | None = DEFAULT_BRANCH) -> DataFrame:
    """Commits per repository and UTC day of the push.

    ``repo_name`` is the name on the row with the lowest event id.  The
    aggregation runs in two levels so that the wide input is reduced by a
    hash aggregate keyed on ``(repo_id, day, repo_name)`` (names change
    rarely, so this is almost the final grouping) and only the small
    per-name totals reach the ``min_by`` step.
    """
    per_name = branch_days(commits, branch).groupBy("repo_id", "day", "repo_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_id").alias("first_event"))
    return per_name.groupBy("repo_id", "day").agg(
        F.min_by("repo_name", "first_event").alias("repo_name"),
        F.sum("n").alias("num_commits"),
    ).select("repo_id", "repo_name", "day", "num_commits")


def merge_daily(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Additive upsert of a batch's daily counts into a stored rollup.

    New keys insert, existing keys add; the stored name wins where the key
    exists.
    """
    both = (existing.select("repo_id", "repo_name", "day", "num_commits", F.lit(0).alias("_src"))
            .unionByName(delta.select("repo_id", "repo_name", "day", "num_commits", F.lit(1).alias("_src"))))
    return both.groupBy("repo_id", "day").agg(
        F.min_by("repo_name", "_src").alias("repo_name"),
        F.sum("num_commits").alias("num_commits"),
    ).select("repo_id", "repo_name", "day", "num_commits")


def commit_lookup(commits: DataFrame, event_id=None, repo_id=None, repo_name=None, sha=None,
                  since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Point and range lookups on the indexed columns of the commits table.

    ``since`` is inclusive and ``until`` exclusive on ``created_at``; rows
    with no time never match a time range.
    """
    cond = F.lit(True)
    for name, value in (("event_id", event_id), ("repo_id", repo_id), ("repo_name", repo_name), ("sha", sha)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    if since is not None:
        cond = cond & (F.col("created_at") >= since)
    if until is not None:
        cond = cond & (F.col("created_at") < until)
    return commits.filter(cond)
