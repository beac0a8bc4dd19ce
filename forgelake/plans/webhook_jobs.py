"""Jobs over stored webhook deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.operators import state as S
from forgelake.operators import webhooks as W
from forgelake.plans.params import WEBHOOK_SECRET
from forgelake.session import scratch_path
from forgelake.sources.tables import read_table


def _deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "webhook_deliveries")


def webhook_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Payload extraction by content type."""
    return W.webhook_payloads(_deliveries(spark, base)).select("delivery_id", "received_at", "status", "payload")


def webhook_verify(spark: SparkSession, base: str) -> DataFrame:
    """Signature check of every delivery."""
    return W.webhook_verify(_deliveries(spark, base), WEBHOOK_SECRET).select(
        "delivery_id", "received_at", "algorithm", "status")


def webhook_events(spark: SparkSession, base: str) -> DataFrame:
    """Event type and acceptance of every extracted delivery."""
    return W.webhook_events(W.webhook_payloads(_deliveries(spark, base))).select(
        "delivery_id", "received_at", "event", "event_type", "accepted")


def webhook_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store one typed event per accepted delivery and quarantine the rest.

    The deliveries are stored twice; the second pass finds every id present
    and adds nothing.  Returns the stored accepted events.
    """
    dest = scratch_path(spark, "webhooks")
    for _ in range(2):
        W.store_deliveries(_deliveries(spark, base), WEBHOOK_SECRET, dest)
    return spark.read.parquet(f"{dest}/accepted")


def webhook_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined deliveries with the reason."""
    return W.rejected_deliveries(_deliveries(spark, base), WEBHOOK_SECRET)


def flex_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Repository and hook times read as epoch seconds or RFC 3339."""
    return W.flex_timestamps(W.webhook_payloads(_deliveries(spark, base)))


def combined_status(spark: SparkSession, base: str) -> DataFrame:
    """Combined commit status per repository and SHA."""
    return W.combined_status(W.webhook_store(_deliveries(spark, base), WEBHOOK_SECRET))


def latest_check_runs(spark: SparkSession, base: str) -> DataFrame:
    """Most recent check run per commit and check name."""
    return W.latest_check_runs(W.webhook_store(_deliveries(spark, base), WEBHOOK_SECRET))


def deployment_state(spark: SparkSession, base: str) -> DataFrame:
    """Latest status of every deployment."""
    return W.deployment_state(W.webhook_store(_deliveries(spark, base), WEBHOOK_SECRET))


def current_team_members(spark: SparkSession, base: str) -> DataFrame:
    """Current members of each team."""
    return S.current_team_members(W.webhook_store(_deliveries(spark, base), WEBHOOK_SECRET))


def label_state(spark: SparkSession, base: str) -> DataFrame:
    """Current labels per repository."""
    return W.label_state(W.webhook_store(_deliveries(spark, base), WEBHOOK_SECRET))


def file_history(spark: SparkSession, base: str) -> DataFrame:
    """Pushed commits that touched each file path, newest first."""
    return W.file_history(W.webhook_store(read_table(spark, base, "webhook_deliveries"), WEBHOOK_SECRET))
