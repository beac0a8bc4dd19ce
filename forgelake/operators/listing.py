"""Activity feeds, filtered listings and keyword search over the event log.

Every listing ends its sort with a unique id so that positions are a total
order, and positions are computed with :func:`forgelake.operators.ordering.numbered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.text import ascii_lower, match_offsets, mentioned_logins, occurrences, simple_lower
from forgelake.operators import payloads as P
from forgelake.operators.joins import broadcast_if_small
from forgelake.operators.ordering import numbered, numbered_within
from forgelake.operators.state import event_order


def newest_first() -> list[Column]:
    """Feed order: latest time first, then the higher event id."""
    return [F.col("created_at").desc_nulls_last(), F.col("event_id").desc()]


# --------------------------------------------------------------------------- feeds

def event_feed(events: DataFrame, repo_id: int | None = None, org_id: int | None = None,
               actor_id: int | None = None, public_only: bool = True) -> DataFrame:
    """Global, repository, organisation or user feed, newest first, without the stored lines."""
    cond = F.lit(True)
    if repo_id is not None:
        cond = cond & (F.col("repo_id") == repo_id)
    if org_id is not None:
        cond = cond & (F.col("org_id") == org_id)
    if actor_id is not None:
        cond = cond & (F.col("actor_id") == actor_id)
    if public_only:
        cond = cond & (F.col("public") == F.lit(True))
    return numbered(events.filter(cond).drop("data"), newest_first())


def org_dashboard(events: DataFrame, links: DataFrame, user_id: int, org_id: int) -> DataFrame:
    """A member's view of one organisation's events (public or not).

    The membership check is a semi join with the user's 'member' links to the
    organisation, so a non-member gets no rows.
    """
    member = (links.filter((F.col("kind") == "member") & (F.col("user_id") == user_id)
                           & (F.col("target_org_id") == org_id))
              .select(F.col("target_org_id").alias("org_id")).distinct())
    org_events = events.filter(F.col("org_id") == org_id).join(broadcast_if_small(member), "org_id", "left_semi")
    return numbered(org_events.drop("data"), newest_first())


def received_feed(events: DataFrame, links: DataFrame, user_id: int) -> DataFrame:
    """Public events a user receives from followed users and watched repositories.

    ``via`` says which link brought the event ('follow', 'watch' or 'both').
    """
    mine = links.filter(F.col("user_id") == user_id)
    followed = (mine.filter(F.col("kind") == "follow").select(F.col("target_user_id").alias("actor_id"))
                .filter(F.col("actor_id").isNotNull()).distinct().withColumn("_f", F.lit(True)))
    watched = (mine.filter(F.col("kind") == "watch").select(F.col("target_repo_id").alias("repo_id"))
               .filter(F.col("repo_id").isNotNull()).distinct().withColumn("_w", F.lit(True)))
    public = events.drop("data").filter(F.col("public") == F.lit(True))
    tagged = (public.join(broadcast_if_small(followed), "actor_id", "left")
              .join(broadcast_if_small(watched), "repo_id", "left"))
    via = (F.when(F.col("_f") & F.col("_w"), "both").when(F.col("_f"), "follow").when(F.col("_w"), "watch"))
    received = tagged.withColumn("via", via).filter(F.col("via").isNotNull())
    return numbered(received, newest_first())


# --------------------------------------------------------------------------- repositories

def repositories(events: DataFrame) -> DataFrame:
    """Every repository known from the log: repo_id, full_name, is_fork, pushed_at, is_public, created_at, updated_at.

    Repositories with events are named by their latest event, which also
    tells whether they are public; forks seen only as a ForkEvent's new
    repository are named by that payload.  A repository is created with its
    first event, or when it was forked, and updated with its latest.
    """
    with_events = (events.filter(F.col("repo_id") != 0)
                   .groupBy("repo_id")
                   .agg(F.max_by("repo_name", event_order()).alias("full_name"),
                        F.max_by("public", event_order()).alias("is_public"),
                        F.min("created_at").alias("first_event"), F.max("created_at").alias("last_event"),
                        F.max(F.when(F.col("type") == "PushEvent", F.col("created_at"))).alias("pushed_at")))
    forks = (P.of_types(events, P.PAYLOADS["ForkEvent"], "ForkEvent")
             .select(F.col("p.forkee.id").alias("repo_id"), F.col("p.forkee.full_name").alias("fork_name"),
                     event_order().alias("_o"), F.col("public").alias("fork_public"), F.col("created_at").alias("forked_at"))
             .filter(F.col("repo_id").isNotNull())
             .groupBy("repo_id").agg(F.min_by("fork_name", "_o").alias("fork_name"), F.min_by("fork_public", "_o").alias("fork_public"),
                                     F.min("forked_at").alias("forked_at")))
    return (with_events.join(forks, "repo_id", "full_outer")
            .select("repo_id", F.coalesce("full_name", "fork_name").alias("full_name"),
                    F.col("fork_name").isNotNull().alias("is_fork"), "pushed_at",
                    F.coalesce("is_public", "fork_public").alias("is_public"),
                    F.least("first_event", "forked_at").alias("created_at"), F.coalesce("last_event", "forked_at").alias("updated_at")))


def repository_records(repos: DataFrame, forks: DataFrame, stars: DataFrame, issues: DataFrame, pulls: DataFrame,
                       languages: DataFrame) -> DataFrame:
    """One current record per repository, put together from the state tables.

    Pull requests count as open issues too.  The language is the one with the
    most bytes, on equal bytes the first by name.
    """
    def per_repo(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("repo_id").agg(F.count(F.lit(1)).alias(name))

    is_open = F.col("state") == "open"
    open_items = issues.filter(is_open).select("repo_id").union(pulls.filter(is_open).select("repo_id"))
    counts = {"stargazers_count": stars, "forks_count": forks.select(F.col("parent_id").alias("repo_id")),
              "open_issues_count": open_items}
    main = languages.filter(F.col("language").isNotNull()).groupBy("repo_id").agg(
        F.min_by("language", F.struct(-F.col("bytes"), "language")).alias("language"))
    parents = forks.select("repo_id", F.lit(True).alias("fork"), "parent_id", F.col("root_id").alias("source_id"))
    out = repos.join(parents, "repo_id", "left").join(main, "repo_id", "left")
    for name, rows in counts.items():
        out = out.join(per_repo(rows, name), "repo_id", "left")
    return out.select("repo_id", "full_name", F.coalesce("fork", F.lit(False)).alias("fork"), "parent_id", "source_id",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "language", "pushed_at")


def owner_of(full_name: Column) -> Column:
    return F.substring_index(full_name, "/", 1)


def list_repos(repos: DataFrame, owner: str | None = None, kind: str = "all", sort: str = "full_name",
               visibility: str = "all", direction: str | None = None) -> DataFrame:
    """An owner's repositories ('all', 'sources' or 'forks'; 'all', 'public' or 'private').

    Sorts: 'full_name' (ascending), 'created', 'updated' and 'pushed' (latest
    first); ``direction`` ('asc' or 'desc') overrides a sort's own.  A
    repository that no event tells to be public counts as private.
    """
    df = repos
    if owner is not None:
        df = df.filter(simple_lower(owner_of(F.col("full_name"))) == owner.lower())
    if kind == "sources":
        df = df.filter(~F.col("is_fork"))
    elif kind == "forks":
        df = df.filter(F.col("is_fork"))
    if visibility != "all":
        df = df.filter(F.coalesce(F.col("is_public"), F.lit(False)) == (visibility == "public"))
    key = F.col({"full_name": "full_name", "created": "created_at", "updated": "updated_at", "pushed": "pushed_at"}[sort])
    rising = (direction or ("asc" if sort == "full_name" else "desc")) == "asc"
    return numbered(df, [key.asc_nulls_last() if rising else key.desc_nulls_last(), F.col("repo_id").asc()])


# --------------------------------------------------------------------------- issues, pulls, comments

def list_issues(issues: DataFrame, repo_id: int, state: str | None = "open", milestone: str | int | None = None,
                assignee: str | None = None, since: Column | None = None, sort: str = "created",
                direction: str = "desc", labels: list[str] | None = None, creator: str | None = None,
                mentioned: str | None = None) -> DataFrame:
    """A repository's issues with filters.

    ``milestone`` and ``assignee`` take a value, 'none' (unset) or '*' (any
    set value); ``state`` is 'open', 'closed' or None for all; ``since``
    keeps issues updated at or after it; every name in ``labels`` must be
    on the issue.  Sorts: created, updated, comments.  ``creator`` and
    ``mentioned`` (in the issue's text) take a login in any case and need
    the columns ``user_login`` and ``body``.
    """
    df = issues.filter(F.col("repo_id") == repo_id)
    if creator is not None:
        df = df.filter(ascii_lower(F.col("user_login")) == creator.lower())
    if mentioned is not None:
        df = df.filter(F.array_contains(mentioned_logins(F.col("body")), mentioned.lower()))
    if labels:
        wanted = F.array(*[F.lit(x) for x in labels])
        df = df.filter(F.size(F.array_except(wanted, F.col("label_names"))) == 0)
    if state is not None and state != "all":
        df = df.filter(F.col("state") == state)
    for col, value in (("milestone_id", milestone), ("assignee_login", assignee)):
        if value == "*":
            df = df.filter(F.col(col).isNotNull())
        elif value == "none":
            df = df.filter(F.col(col).isNull())
        elif value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    if since is not None:
        df = df.filter(F.col("updated_at") >= since)
    key = {"created": "created_at", "updated": "updated_at", "comments": "comments"}[sort]
    if direction == "desc":
        order = [F.col(key).desc_nulls_last(), F.col("number").desc(), F.col("issue_id").desc()]
    else:
        order = [F.col(key).asc_nulls_first(), F.col("number").asc(), F.col("issue_id").asc()]
    return numbered(df, order)


def list_pulls(pulls: DataFrame, repo_id: int, state: str | None = None, base: str | None = None,
               head: str | None = None, sort: str = "created", direction: str | None = None) -> DataFrame:
    """A repository's pull requests by state and branches.

    Sorts: 'created' (newest first), 'updated' (latest first), 'popularity'
    (most comments first) and 'long-running' (oldest open first);
    ``direction`` ('asc' or 'desc') overrides a sort's own.  ``head`` is a
    branch, or ``user:branch`` to tell forks apart, which needs the column
    ``head_label``.
    """
    df = pulls.filter(F.col("repo_id") == repo_id)
    if state is not None and state != "all":
        df = df.filter(F.col("state") == state)
    if base is not None:
        df = df.filter(F.col("base_ref") == base)
    if head is not None:
        df = df.filter(F.col("head_label" if ":" in head else "head_ref") == head)
    key = {"created": "created_at", "updated": "updated_at", "popularity": "comments", "long-running": "created_at"}[sort]
    if (direction or ("asc" if sort == "long-running" else "desc")) == "asc":
        return numbered(df, [F.col(key).asc_nulls_last(), F.col("pr_id").asc()])
    return numbered(df, [F.col(key).desc_nulls_last(), F.col("pr_id").desc()])


def list_comments(comments: DataFrame, repo_id: int, issue_id: int = 0, since: Column | None = None,
                  sort: str = "created", direction: str = "asc") -> DataFrame:
    """A repository's issue comments updated since a time (issue 0 = all), by creation or last update ('updated')."""
    df = comments.filter(F.col("repo_id") == repo_id)
    if issue_id:
        df = df.filter(F.col("issue_id") == issue_id)
    if since is not None:
        df = df.filter(F.col("updated_at") >= since)
    key = F.col({"created": "created_at", "updated": "updated_at"}[sort])
    if direction == "desc":
        return numbered(df, [key.desc_nulls_last(), F.col("comment_id").desc()])
    return numbered(df, [key.asc_nulls_first(), F.col("comment_id").asc()])


def comments_since(comments: DataFrame, since: Column, within: list[str]) -> DataFrame:
    """All comments updated since a time, numbered oldest first within each ``within`` group."""
    return numbered_within(comments.filter(F.col("updated_at") >= since), within,
                           [F.col("created_at").asc_nulls_last(), F.col("comment_id").asc()], "position")


def list_commits(commits: DataFrame, repo_id: int, branch: str | None = None, author: str | None = None,
                 since: Column | None = None, until: Column | None = None, path: str | None = None,
                 files: DataFrame | None = None) -> DataFrame:
    """Commits pushed to a repository, newest first; ``until`` is exclusive.

    ``path`` keeps the commits that changed this file or a file below this
    folder, by ``files`` (``repo_id``, ``sha``, ``path``).
    """
    df = commits.filter(F.col("repo_id") == repo_id)
    if path is not None:
        inside = (F.col("path") == path) | F.col("path").startswith(path.rstrip("/") + "/")
        df = df.join(files.filter((F.col("repo_id") == repo_id) & inside).select("sha"), "sha", "left_semi").select(df.columns)
    if branch is not None:
        df = df.filter(F.col("branch") == branch)
    if author is not None:
        df = df.filter(F.col("author_name") == author)
    if since is not None:
        df = df.filter(F.col("created_at") >= since)
    if until is not None:
        df = df.filter(F.col("created_at") < until)
    order = [F.col("created_at").desc_nulls_last(), F.col("event_id").desc(), F.col("commit_index").desc()]
    return numbered(df, order)


# --------------------------------------------------------------------------- search

def search(df: DataFrame, text_col: str, terms: list[str], order: list[Column],
           qualifier: Column | None = None, within: str | None = None) -> DataFrame:
    """Keyword search: every term must occur (case-insensitive substring).

    Adds ``score`` (total occurrences of all terms), ``total_count`` (the
    number of matching rows, the same on every row) and ``position``.  With
    ``within``, both are counted for each value of that column.
    """
    text = F.col(text_col)
    counts = [occurrences(text, t) for t in terms]
    score = counts[0]
    for c in counts[1:]:
        score = score + c
    cond = F.lit(True)
    for c in counts:
        cond = cond & (c > 0)
    if qualifier is not None:
        cond = cond & qualifier
    hits = df.filter(text.isNotNull() & cond).withColumn("score", score)
    if within:
        totals = hits.groupBy(within).agg(F.count(F.lit(1)).alias("total_count"))
        return numbered_within(hits, [within], order, "position").join(totals, within)
    return numbered(hits, order, total_name="total_count")


def text_matches(df: DataFrame, id_col: str, text_col: str, term: str) -> DataFrame:
    """One row per occurrence of ``term`` in ``text_col``: start, stop and fragment."""
    spans = df.select(id_col, text_col, F.explode(match_offsets(F.col(text_col), term)).alias("m"))
    return spans.select(
        id_col, F.col("m.start").alias("start"), F.col("m.stop").alias("stop"),
        F.substring(F.col(text_col), F.col("m.start") + 1, len(term)).alias("fragment"))


def users(events: DataFrame) -> DataFrame:
    """Every acting user: user_id, login of their latest event, and event count."""
    return (events.filter(F.col("actor_id").isNotNull())
            .groupBy(F.col("actor_id").alias("user_id"))
            .agg(F.max_by("actor_login", event_order()).alias("login"), F.count(F.lit(1)).alias("events")))
