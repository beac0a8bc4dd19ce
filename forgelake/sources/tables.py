"""Reading the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of an activity log as they land.
INPUT_TABLES = (
    "archive_lines", "api_pages", "webhook_deliveries", "repo_files", "commit_changes",
    "commit_parents", "compare_requests", "traffic_hits", "reactions", "user_links", "stats_pages",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table below ``base``."""
    return spark.read.parquet(table_path(base, name))
