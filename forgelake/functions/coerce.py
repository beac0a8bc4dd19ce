"""Casts applied when rows are written into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.time import rfc3339


def coerce_columns(df: DataFrame, ids: tuple[str, ...] = (), times: tuple[str, ...] = (),
                   widths: dict[str, int] | None = None) -> DataFrame:
    """Text ids to longs and RFC 3339 text to timestamps (bad values become
    NULL instead of failing the job), and text columns cut to a width."""
    out = df
    for c in ids:
        out = out.withColumn(c, F.col(c).try_cast("long"))
    for c in times:
        out = out.withColumn(c, rfc3339(F.col(c)))
    for c, width in (widths or {}).items():
        out = out.withColumn(c, F.substring(F.col(c), 1, width))
    return out
