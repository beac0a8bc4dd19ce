"""Event store, rejected lines, commit extraction and the daily rollup."""

from __future__ import annotations

from forgelake.plans import ingest
from tests.helpers import assert_matches_oracle, oracle


def test_event_store_matches_oracle(spark, sf01):
    df = ingest.archive_ingest(spark, sf01).select("event_id", "repo_id", "type", "created_at", "data")
    expected = oracle(sf01, "stored_events")[["event_id", "repo_id", "type", "created_at", "data"]]
    from tests.helpers import assert_frames_equal
    assert_frames_equal(df.toPandas(), expected, ["event_id"])


def test_commit_rows_match_oracle(spark, sf01):
    assert_matches_oracle(ingest.commit_extraction(spark, sf01), sf01, "commit_rows", ["event_id", "commit_index"])


def test_daily_rollup_matches_oracle(spark, sf01):
    assert_matches_oracle(ingest.daily_commit_rollup(spark, sf01), sf01, "daily_commit_rollup", ["repo_id", "day"])


def test_rejected_plus_valid_is_input(spark, sf01):
    from forgelake.operators import envelope as E
    from forgelake.plans.common import archive_lines
    lines = archive_lines(spark, sf01)
    decoded = E.decode_lines(lines)
    assert decoded.count() == lines.count()
    reasons = {r["reason"] for r in decoded.select("reason").distinct().collect()}
    assert reasons <= set(E.REASONS) | {None}
