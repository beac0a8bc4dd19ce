"""Catalog tables of the pipeline: event store, commits, daily rollup, cursor."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forgelake.streaming.store import COMMITS_SCHEMA, DAILY_SCHEMA

TABLE_DDL = {
    "event_store": "event_id bigint, repo_id bigint, type string, created_at timestamp, data string",
    "commits": COMMITS_SCHEMA,
    "daily_commits": DAILY_SCHEMA,
    "commits_cursor": "last_aggregated_id bigint",
}


def create_tables(spark: SparkSession, location: str, database: str | None = None,
                  drop: bool = False) -> dict[str, str]:
    """Create the pipeline's Parquet tables below ``location`` if absent.

    The tables belong to the catalog, so with ``drop`` existing ones go with
    their rows before new, empty ones are made.  Returns the qualified
    name of each table.
    """
    import uuid

    db = database or f"forgelake_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    names = {}
    for name, ddl in TABLE_DDL.items():
        qualified = f"{db}.{name}"
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl}) USING parquet")
        names[name] = qualified
    return names
