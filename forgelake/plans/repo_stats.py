"""Jobs computing repository statistics, traffic and activity rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.functions.time import ts_literal
from forgelake.operators import stats as ST
from forgelake.operators import traffic as TR
from forgelake.plans import common
from forgelake.plans.params import AS_OF, FIRST_DAY, LAST_DAY, WINDOW_END, WINDOW_START
from forgelake.session import scratch_path
from forgelake.sources.tables import read_table


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "commit_changes")


def contributors(spark: SparkSession, base: str) -> DataFrame:
    """Commits per repository and author, ranked."""
    return ST.contributors(_changes(spark, base)).select("repo_id", "author_login", "contributions", "rank")


def contributor_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per author totals and weekly additions, deletions and commits."""
    return ST.contributor_stats(_changes(spark, base))


def commit_activity(spark: SparkSession, base: str) -> DataFrame:
    """Last year of weekly commit activity with daily counts."""
    return ST.commit_activity(_changes(spark, base), AS_OF, ts_literal(WINDOW_END))


def weekly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Weekly commits, additions, deletions and distinct authors per repository."""
    return ST.weekly_totals(_changes(spark, base))


def contributor_retention(spark: SparkSession, base: str) -> DataFrame:
    """Authors of each monthly cohort who commit again in later months."""
    return ST.contributor_retention(_changes(spark, base))


def code_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Weekly additions and deletions per repository."""
    return ST.code_frequency(_changes(spark, base)).select("repo_id", "week", "additions", "deletions")


def participation(spark: SparkSession, base: str) -> DataFrame:
    """52 weekly commit counts for everyone and for the owner."""
    owners = ST.repo_owners(common.events(spark, base))
    return ST.participation(_changes(spark, base), owners, AS_OF, ts_literal(WINDOW_END))


def punch_card(spark: SparkSession, base: str) -> DataFrame:
    """Commits by weekday and hour."""
    return ST.punch_card(_changes(spark, base)).select("repo_id", "weekday", "hour", "commits")


def unpack_stats(spark: SparkSession, base: str) -> DataFrame:
    """Landed statistics bodies as rows."""
    return ST.unpack_stats(read_table(spark, base, "stats_pages"))


def decode_contents(spark: SparkSession, base: str) -> DataFrame:
    """Decoded file bodies."""
    return ST.decode_contents(read_table(spark, base, "repo_files"))


def language_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of code per repository and language."""
    return ST.language_bytes(read_table(spark, base, "repo_files"))


def reaction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Reaction counts per subject."""
    return ST.reaction_summary(read_table(spark, base, "reactions"))


def repo_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Daily activity counters per repository."""
    return ST.repo_daily_activity(common.events(spark, base))


def approx_daily_actors(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct actors per repository and day."""
    return ST.approx_daily_actors(common.events(spark, base))


def top_starred_repos(spark: SparkSession, base: str) -> DataFrame:
    """The ten most starred repositories of each day."""
    return ST.top_starred_repos(common.events(spark, base))


def traffic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Views and clones per day and overall over the 14-day window."""
    return TR.traffic_counts(read_table(spark, base, "traffic_hits"), ts_literal(WINDOW_START), ts_literal(WINDOW_END))


def approx_traffic_uniques(spark: SparkSession, base: str) -> DataFrame:
    """Hits and approximate unique visitors per repository, kind and day."""
    return TR.approx_traffic_uniques(read_table(spark, base, "traffic_hits"),
                                     ts_literal(WINDOW_START), ts_literal(WINDOW_END))


def rolling_traffic_uniques(spark: SparkSession, base: str) -> DataFrame:
    """Hits and approximate unique visitors over 7 and 14 days up to each day, from stored daily summaries."""
    path = scratch_path(spark, "daily-visitors")
    TR.daily_visitors(read_table(spark, base, "traffic_hits")).write.parquet(path)
    return TR.rolling_uniques(spark.read.parquet(path), FIRST_DAY, LAST_DAY)


def top_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Top ten referrers per repository."""
    return TR.top_traffic(read_table(spark, base, "traffic_hits"), ts_literal(WINDOW_START), ts_literal(WINDOW_END),
                          by="referrer")


def top_paths(spark: SparkSession, base: str) -> DataFrame:
    """Top ten viewed paths per repository."""
    return TR.top_traffic(read_table(spark, base, "traffic_hits"), ts_literal(WINDOW_START), ts_literal(WINDOW_END),
                          by="path")
