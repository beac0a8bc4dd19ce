"""Repository statistics: contributors, weekly and hourly commit activity,
code frequency, languages, reactions, file contents and activity rollups.

Weeks start on Sunday 00:00 UTC.  Commit statistics read a commit listing
(``repo_id, sha, author_login, committed_at, additions, deletions``) in
which a repeated row counts once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions import json as J
from forgelake.functions.text import utf8_text
from forgelake.functions.time import utc_date, utc_hour, utc_week_start, utc_weekday, week_start
from forgelake.operators.ordering import top_per_group
from forgelake.operators.state import event_order

WEEKS_PER_YEAR = 52


def distinct_commits(changes: DataFrame) -> DataFrame:
    """One row per (repo_id, sha); copies of a commit are identical rows."""
    return changes.dropDuplicates(["repo_id", "sha"])


def contributors(changes: DataFrame) -> DataFrame:
    """Commits per repository and author login, ranked most to fewest (ties by login)."""
    counts = (distinct_commits(changes).filter(F.col("author_login").isNotNull())
              .groupBy("repo_id", "author_login").agg(F.count(F.lit(1)).alias("contributions")))
    w = Window.partitionBy("repo_id").orderBy(F.col("contributions").desc(), F.col("author_login").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def contributor_stats(changes: DataFrame) -> DataFrame:
    """Per repository author: total commits and weekly additions, deletions, commits."""
    weekly = (distinct_commits(changes).filter(F.col("author_login").isNotNull())
              .withColumn("w", utc_week_start("committed_at"))
              .groupBy("repo_id", "author_login", "w")
              .agg(F.sum(F.coalesce("additions", F.lit(0))).alias("a"),
                   F.sum(F.coalesce("deletions", F.lit(0))).alias("d"),
                   F.count(F.lit(1)).alias("c")))
    week = F.struct(F.col("w"), F.col("a").cast("long").alias("a"), F.col("d").cast("long").alias("d"),
                    F.col("c").alias("c"))
    return (weekly.groupBy("repo_id", "author_login")
            .agg(F.sum("c").alias("total"), F.array_sort(F.collect_list(week)).alias("weeks"))
            .select("repo_id", "author_login", F.col("total").cast("long").alias("total"), "weeks"))


def weekly_totals(changes: DataFrame) -> DataFrame:
    """Weekly commits, additions and deletions per repository over all authors."""
    return (distinct_commits(changes).withColumn("week", utc_week_start("committed_at"))
            .groupBy("repo_id", "week")
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum(F.coalesce("additions", F.lit(0))).cast("long").alias("additions"),
                 F.sum(F.coalesce("deletions", F.lit(0))).cast("long").alias("deletions"),
                 F.count_distinct("author_login").alias("authors")))


def contributor_retention(changes: DataFrame) -> DataFrame:
    """Authors of each monthly cohort who commit again in later months.

    An author's cohort in a repository is the month of their first commit
    there.  ``share`` is the part of the cohort active ``months_later``;
    months without any author of the cohort have no row.
    """
    month = F.trunc(utc_date("committed_at"), "month")
    active = (changes.filter(F.col("author_login").isNotNull())
              .select("repo_id", "author_login", month.alias("month")).distinct())
    joined = active.withColumn("cohort", F.min("month").over(Window.partitionBy("repo_id", "author_login")))
    later = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).cast("int")
    counts = (joined.groupBy("repo_id", "cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("authors")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("authors"))).over(Window.partitionBy("repo_id", "cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("authors") / F.col("cohort_size"))


def code_frequency(changes: DataFrame) -> DataFrame:
    """Weekly additions and (negative) deletions per repository, whole history."""
    return (distinct_commits(changes).withColumn("week", utc_week_start("committed_at"))
            .groupBy("repo_id", "week")
            .agg(F.sum(F.coalesce("additions", F.lit(0))).cast("long").alias("additions"),
                 (-F.sum(F.coalesce("deletions", F.lit(0)))).cast("long").alias("deletions")))


def punch_card(changes: DataFrame) -> DataFrame:
    """Commits per repository by UTC weekday (0 = Sunday) and hour."""
    return (distinct_commits(changes)
            .groupBy("repo_id", utc_weekday("committed_at").alias("weekday"), utc_hour("committed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("commits")))


def year_weeks(as_of: date) -> tuple[date, list[date]]:
    """The 52 Sunday-start weeks ending with the week holding the day before ``as_of``."""
    last_day = as_of - timedelta(days=1)
    last_week = last_day - timedelta(days=(last_day.weekday() + 1) % 7)
    first = last_week - timedelta(weeks=WEEKS_PER_YEAR - 1)
    return first, [first + timedelta(weeks=i) for i in range(WEEKS_PER_YEAR)]


def _week_index(ts: Column, first_week: date) -> Column:
    return F.floor(F.datediff(utc_week_start(ts), F.lit(first_week)) / 7).cast("int")


def commit_activity(changes: DataFrame, as_of: date, as_of_ts: Column) -> DataFrame:
    """Last 52 weeks per repository: seven daily counts (Sunday first) and the total.

    Every repository with any commit gets all 52 weeks; the grid is built by
    exploding the fixed week list per repository, so its size is exactly
    the output size.
    """
    commits = distinct_commits(changes)
    first, weeks = year_weeks(as_of)
    recent = commits.filter((F.col("committed_at") < as_of_ts)
                            & (utc_date("committed_at") >= F.lit(first)))
    per_week = (recent.withColumn("week", utc_week_start("committed_at"))
                .withColumn("wd", utc_weekday("committed_at"))
                .groupBy("repo_id", "week")
                .agg(*[F.count_if(F.col("wd") == i).alias(f"d{i}") for i in range(7)]))
    grid = (commits.select("repo_id").distinct()
            .select("repo_id", F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week")))
    days = F.array(*[F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("long") for i in range(7)])
    return (grid.join(per_week, ["repo_id", "week"], "left")
            .select("repo_id", "week", days.alias("days"))
            .withColumn("total", F.aggregate("days", F.lit(0).cast("long"), lambda a, x: a + x)))


def participation(changes: DataFrame, owners: DataFrame, as_of: date, as_of_ts: Column) -> DataFrame:
    """52 weekly commit counts per repository, for everyone and for the owner.

    ``owners`` maps repo_id to an owner login (compared ignoring case).
    """
    from forgelake.functions.text import simple_lower
    commits = distinct_commits(changes)
    first, _ = year_weeks(as_of)
    recent = commits.filter((F.col("committed_at") < as_of_ts) & (utc_date("committed_at") >= F.lit(first)))
    weekly = (recent.withColumn("i", _week_index(F.col("committed_at"), first))
              .groupBy("repo_id", "i", simple_lower(F.col("author_login")).alias("author"))
              .agg(F.count(F.lit(1)).alias("n")))
    with_owner = weekly.join(owners.select("repo_id", simple_lower(F.col("owner")).alias("owner")), "repo_id", "left")
    per_week = (with_owner.groupBy("repo_id", "i")
                .agg(F.sum("n").alias("all_n"),
                     F.sum(F.when(F.col("author") == F.col("owner"), F.col("n")).otherwise(0)).alias("owner_n")))
    packed = per_week.groupBy("repo_id").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "all_n"))).alias("_all"),
        F.map_from_entries(F.collect_list(F.struct("i", "owner_n"))).alias("_own"))
    repos = commits.select("repo_id").distinct()
    idx = F.sequence(F.lit(0), F.lit(WEEKS_PER_YEAR - 1))

    def fill(m):
        return F.transform(idx, lambda i: F.coalesce(F.element_at(F.col(m), i), F.lit(0)).cast("long"))

    return (repos.join(packed, "repo_id", "left")
            .select("repo_id", fill("_all").alias("all"), fill("_own").alias("owner")))


def repo_owners(events: DataFrame) -> DataFrame:
    """Owner login of each repository: the text before the first '/' of its latest name."""
    return (events.filter(F.col("repo_id") != 0).groupBy("repo_id")
            .agg(F.max_by("repo_name", event_order()).alias("name"))
            .select("repo_id", F.substring_index("name", "/", 1).alias("owner")))


# --------------------------------------------------------------------------- landed statistics

INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def unpack_stats(pages: DataFrame) -> DataFrame:
    """Rows of landed statistics bodies: each element that is an array of
    exactly three integers, with its zero-based position."""
    bodies = J.bind(pages.filter(J.looks_like_array(F.col("body"))), _v=J.parse_variant(F.col("body")))
    elements = bodies.select("repo_id", "kind", "fetched_at",
                             F.posexplode(F.try_variant_get("_v", "$", "array<variant>")).alias("position", "e"))
    items = F.try_variant_get("e", "$", "array<variant>")
    all_int = F.forall(items, lambda x: F.coalesce(F.schema_of_variant(x).rlike(INTEGER_KIND), F.lit(False)))
    ok = elements.filter((F.size(items) == 3) & all_int)
    return ok.select("repo_id", "kind", "fetched_at", F.col("position").cast("int").alias("position"),
                     *[F.try_variant_get(F.get(items, i), "$", "bigint").alias(f"v{i}") for i in range(3)])


def code_frequency_rows(unpacked: DataFrame) -> DataFrame:
    """Landed code_frequency entries as (repo_id, week, additions, deletions)."""
    return (unpacked.filter(F.col("kind") == "code_frequency")
            .select("repo_id", week_start(utc_date(F.timestamp_seconds("v0"))).alias("week"),
                    F.col("v1").alias("additions"), F.col("v2").alias("deletions")))


# --------------------------------------------------------------------------- files, languages, reactions

def decode_contents(files: DataFrame) -> DataFrame:
    """Decode fetched file bodies: base64, plain text, or an unsupported encoding."""
    enc = F.col("encoding")
    cleaned = F.regexp_replace(F.col("content"), "[\\r\\n]", "")
    valid_b64 = cleaned.rlike("^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    decoded = F.when(valid_b64, F.try_to_binary(cleaned, F.lit("base64")))
    text = (F.when(enc == "base64", utf8_text(decoded))
            .when(enc.isNull() | (enc == ""), F.col("content")))
    status = (F.when(enc == "base64", F.when(decoded.isNotNull(), "ok").otherwise("bad_base64"))
              .when(enc.isNull() | (enc == ""), "ok")
              .otherwise("unsupported_encoding"))
    return files.select("repo_id", "path", status.alias("status"), text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))


def language_bytes(files: DataFrame) -> DataFrame:
    """Bytes and files per repository and language."""
    return (files.filter(F.col("language").isNotNull()).groupBy("repo_id", "language")
            .agg(F.sum("size").cast("long").alias("bytes"), F.count(F.lit(1)).alias("files")))


# The six classic reaction kinds and their output columns.
REACTION_KINDS = {"+1": "plus_one", "-1": "minus_one", "laugh": "laugh", "confused": "confused",
                  "heart": "heart", "hooray": "hooray"}


def reaction_summary(reactions: DataFrame) -> DataFrame:
    """Reaction counts per subject: total and each classic kind (exact content match)."""
    unique = reactions.dropDuplicates(["reaction_id"])
    return (unique.groupBy("subject_type", "subject_id")
            .agg(F.count(F.lit(1)).alias("total"),
                 *[F.count_if(F.col("content") == k).alias(v) for k, v in REACTION_KINDS.items()]))


# --------------------------------------------------------------------------- activity rollups

def _activity_payload(events: DataFrame) -> DataFrame:
    schema = ("struct<payload:struct<action:string,commits:array<struct<sha:string>>,"
              "pull_request:struct<merged:boolean>>>")
    parsed = F.when(F.col("type").isin("PushEvent", "PullRequestEvent", "IssuesEvent"),
                    F.from_json("data", schema).getField("payload"))
    return J.bind(events, p=parsed)


def repo_daily_activity(events: DataFrame, max_commits: int = 51) -> DataFrame:
    """Per repository and UTC day: events, pushes, commits, stars, forks,
    opened issues and pulls, merges and distinct actors."""
    df = _activity_payload(events.filter(F.col("created_at").isNotNull())).withColumn("day", utc_date("created_at"))
    t, action = F.col("type"), F.col("p.action")
    commits = F.when(t == "PushEvent", F.least(F.coalesce(F.size("p.commits"), F.lit(0)), F.lit(max_commits)))
    commits = F.when(commits < 0, 0).otherwise(commits)
    return df.groupBy("repo_id", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "PushEvent").alias("pushes"),
        F.coalesce(F.sum(commits), F.lit(0)).cast("long").alias("commits"),
        F.count_if(t == "WatchEvent").alias("stars"),
        F.count_if(t == "ForkEvent").alias("forks"),
        F.count_if((t == "IssuesEvent") & (action == "opened")).alias("issues_opened"),
        F.count_if((t == "PullRequestEvent") & (action == "opened")).alias("pulls_opened"),
        F.count_if((t == "PullRequestEvent") & (action == "closed")
                   & F.coalesce(F.col("p.pull_request.merged"), F.lit(False))).alias("pulls_merged"),
        F.count_distinct("actor_id").alias("actors"),
    )


def approx_daily_actors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct actors per repository and UTC day (HyperLogLog++).

    With ``rsd`` = 1 % the estimate stays well within 5 % of the exact count,
    and small counts are exact.  Each task keeps one sketch per group, so a
    hot repository costs no more than any other.
    """
    return (events.filter(F.col("created_at").isNotNull())
            .groupBy("repo_id", utc_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("actor_id", rsd).cast("long").alias("actors")))


def top_starred_repos(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most starred repositories of each UTC day."""
    stars = (events.filter((F.col("type") == "WatchEvent") & F.col("created_at").isNotNull())
             .groupBy(utc_date("created_at").alias("day"), "repo_id")
             .agg(F.count(F.lit(1)).alias("stars"), F.max_by("repo_name", "event_id").alias("repo_name")))
    ranked = top_per_group(stars, ["day"], [F.col("stars").desc(), F.col("repo_id").asc()], k)
    return ranked.select("day", "repo_id", "repo_name", "stars", F.col("rank").cast("int").alias("rank"))


def one_row(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine single-row aggregates into one row.

    Each part is turned into (metric, value) rows and the union is pivoted
    on the known metric names, so the combination is a tiny aggregation
    rather than a join.
    """
    long = None
    for part in parts:
        stacked = part.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("long").alias("value")) for c in part.columns
        ])).alias("m")).select("m.*")
        long = stacked if long is None else long.unionByName(stacked)
    wide = long.groupBy().pivot("metric", columns).agg(F.first("value"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])
