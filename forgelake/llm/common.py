"""Shared helpers of the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.session import scratch_path
from forgelake.sources.tables import read_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later stages reread the files when executors are lost,
    and the planner knows the table's true size.  Nothing reads the shuffle
    files of the write again, so they go as soon as it ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` with a number for each row; returns it and the column's name, which no other column has."""
    key = "row_key"
    while key in map(str.lower, df.columns):
        key += "_"
    return written(df.withColumn(key, F.monotonically_increasing_id()), name), key


def part_of(column: Column, parts: int) -> Column:
    """CRC-32 of a value as text, modulo ``parts``: a stable fold number (null for null)."""
    return F.crc32(column.cast("string").cast("binary")) % parts


def bounded_broadcast(df: DataFrame, bytes_column: Column, limit: int = 64 << 20) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when the sum of ``bytes_column`` is within ``limit``.

    Returns the frame and whether it is broadcast; beyond the limit the
    caller's join stays a shuffle join.
    """
    size = df.agg(F.sum(bytes_column)).first()[0] or 0
    return (F.broadcast(df), True) if size <= limit else (df, False)
