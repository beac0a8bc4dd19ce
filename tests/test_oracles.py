"""Jobs against independent DuckDB statements over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from forgelake.plans import activity, ingest, oracles, repo_stats
from tests.helpers import assert_frames_equal, oracle

def repo_stats_or_activity(name):
    return getattr(activity, name, None) or getattr(repo_stats, name)


# Job, and the key that identifies its rows.
JOBS = {
    "daily_commit_rollup": (ingest.daily_commit_rollup, ["repo_id", "day"]),
    "repo_daily_activity": (repo_stats.repo_daily_activity, ["repo_id", "day"]),
    "event_feed": (activity.event_feed, ["event_id"]),
    "contributors": (repo_stats.contributors, ["repo_id", "author_login"]),
    "code_frequency": (repo_stats.code_frequency, ["repo_id", "week"]),
    "punch_card": (repo_stats.punch_card, ["repo_id", "weekday", "hour"]),
    "language_bytes": (repo_stats.language_bytes, ["repo_id", "language"]),
    "reaction_summary": (repo_stats.reaction_summary, ["subject_type", "subject_id"]),
    "top_starred_repos": (repo_stats.top_starred_repos, ["day", "repo_id"]),
    "ingest_stats": (ingest.ingest_stats, ["day"]),
    "commit_lookup": (activity.commit_lookup, ["event_id", "commit_index"]),
    "list_commits": (activity.list_commits, ["event_id", "commit_index"]),
    "traffic_counts": (repo_stats.traffic_counts, ["repo_id", "kind", "level", "bucket"]),
    "rejected_events": (ingest.rejected_events, ["file_name", "line_no", "value"]),
    "late_events": (ingest.late_events, ["event_id"]),
    "ingest_reconciliation": (ingest.ingest_reconciliation, ["file_name"]),
    "archive_gaps": (ingest.archive_gaps, ["hour"]),
    "current_refs": (activity.current_refs, ["repo_id", "ref"]),
    "issue_state": (activity.issue_state, ["issue_id"]),
    "search_users": (repo_stats_or_activity("search_users"), ["user_id"]),
    "pull_request_state": (activity.pull_request_state, ["pr_id"]),
    "comment_state": (activity.comment_state, ["comment_id"]),
    "weekly_totals": (repo_stats.weekly_totals, ["repo_id", "week"]),
}


def test_every_statement_has_a_job():
    assert set(oracles.available()) - set(oracles.SHARED_STEPS) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, sf01, name):
    job, key = JOBS[name]
    expected = oracle(sf01, name)
    actual = job(spark, sf01).toPandas()
    assert_frames_equal(actual[list(expected.columns)], expected, key)
