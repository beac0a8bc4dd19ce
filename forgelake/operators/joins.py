"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large side; beyond the bound the join falls back to a shuffle join
    (with adaptive skew splitting).  Use it for lookup sides whose size
    depends on the data, such as one user's follow list.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """Join ``df`` by a shuffle even where the planner takes it for small.

    A broadcast table passes through the driver as a whole: each time anew when
    the join is repeated, and larger than expected when its rows come from
    ``explode`` or compressed files, which the planner judges by file size.
    """
    return df.hint("merge")
