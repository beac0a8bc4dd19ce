"""Shared building blocks of the named jobs: read a table folder, decode events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.operators import commits as C
from forgelake.operators import envelope as E
from forgelake.session import scratch_path
from forgelake.sources.tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than that.

    Decoding JSON is CPU-bound.  A large log arrives as many files and
    already gives one task per split; a small one may be a single file with
    a single row group, which would decode on one core.  Only then are the
    rows redistributed round-robin, so the extra exchange never applies to a
    wide input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def archive_lines(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "archive_lines"))


def events(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated event store decoded from the archive lines under ``base``."""
    return E.event_store(archive_lines(spark, base))


def stored_events(spark: SparkSession, base: str) -> DataFrame:
    """The event store written out once, for jobs that read it several times."""
    path = scratch_path(spark, "events")
    events(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def commits(spark: SparkSession, base: str) -> DataFrame:
    """The commits table extracted from the event store under ``base``."""
    return C.extract_commits(events(spark, base))
