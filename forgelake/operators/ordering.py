"""Global order positions, pages and per-group top-k.

A 1-based position in a total order is computed without moving the data to
one task: the rows are range-partitioned and sorted, each row is tagged with
its partition and its index within the partition, the tagged rows are
checkpointed (so both uses below read the same partitioning), and the
position is the row's index plus the sizes of all earlier partitions.  The
offset table has one row per partition, a size bounded by the partition
count, which is what makes it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def numbered(df: DataFrame, order: list[Column], name: str = "position",
             total_name: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order``.

    ``order`` must be a total order (end it with a unique key).  With
    ``total_name`` the number of rows is added as well, read from the same
    per-partition sizes.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
               .withColumn("_total", F.sum("_n").over(Window.partitionBy())))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    out = (tagged.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.col("_off") + local + 1).cast("long")))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("long"))
    return out.drop("_pid", "_mid", "_off", "_n", "_total")


def paginate(listing: DataFrame, order: list[Column], page: int | None = None, per_page: int = 30,
             since_id: int | None = None, id_col: str | None = None, name: str = "position") -> DataFrame:
    """One page of a sorted listing, by page number or after a last-seen id.

    Page numbers start at 1; rows keep their place in the whole listing.
    With ``since_id`` the page holds the first ``per_page`` rows whose id is
    greater than it.
    """
    if since_id is not None:
        if id_col is None:
            raise ValueError("since_id needs id_col")
        listing = listing.filter(F.col(id_col) > F.lit(since_id))
    first = 1 if page is None else (page - 1) * per_page + 1
    # Only the rows up to the end of the page are sorted out of the listing.
    placed = numbered(listing.orderBy(*order).limit(first + per_page - 1), order, name)
    return placed.filter((F.col(name) >= first) & (F.col(name) < first + per_page))


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the order itself).

    ``row_number() <= k`` lets Spark keep only k rows per group on the map
    side before the shuffle, so a hot group costs k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def numbered_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based place of each row within its ``keys`` group by ``order``.

    Unlike a window partitioned by the keys, a group of any size is spread
    over many tasks: the rows are range-sorted by (keys, order), which splits
    a hot group across partitions; each row's index within its run in a
    partition comes from the per-(partition, group) first row, and the run's
    offset is the number of rows of the same group in earlier partitions.
    The join back is keyed on (partition, group), which a hot group spreads
    over as many keys as it spans partitions.  ``order`` must be total
    within a group.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    runs = tagged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # Keys may be NULL (an event without a number is its own group), so match null-safely.
    joined = (tagged.alias("t")
              .join(runs.alias("r"), [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ["_pid", *keys]])
              .select("t.*", "r._first", "r._off"))
    return (joined.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_n", "_first", "_off"))
