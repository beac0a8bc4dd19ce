"""Repository traffic: views and clones, referrers and paths over a window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.text import simple_lower
from forgelake.functions.time import utc_date, utc_week_start
from forgelake.operators.ordering import top_per_group

KINDS = ("view", "clone")
# Visitor sketches have 2**14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def in_window(hits: DataFrame, start: Column, end: Column) -> DataFrame:
    """Hits with ``start <= ts < end``."""
    return hits.filter((F.col("ts") >= start) & (F.col("ts") < end))


def traffic_counts(hits: DataFrame, start: Column, end: Column, per: str = "day") -> DataFrame:
    """Per (repo_id, kind): one row per UTC day (or Sunday-start week with
    ``per='week'``) with hits and one overall row.

    Both levels come from one ``GROUPING SETS`` aggregation; uniques are
    exact distinct visitors and do not add up across buckets.
    """
    bucket = utc_date("ts") if per == "day" else utc_week_start("ts")
    df = (in_window(hits, start, end).filter(F.col("kind").isin(*KINDS))
          .withColumn("day", bucket))
    agg = (df.groupingSets([["repo_id", "kind", "day"], ["repo_id", "kind"]], "repo_id", "kind", "day")
           .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("visitor").alias("uniques"),
                F.grouping("day").alias("_total")))
    return agg.select("repo_id", "kind",
                      F.when(F.col("_total") == 1, "total").otherwise(per).alias("level"),
                      F.col("day").alias("bucket"), "count", "uniques")


def approx_traffic_uniques(hits: DataFrame, start: Column, end: Column, rsd: float = 0.01) -> DataFrame:
    """Per (repo_id, kind, UTC day): exact hits and approximate unique visitors."""
    return (in_window(hits, start, end)
            .groupBy("repo_id", "kind", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.approx_count_distinct("visitor", rsd).cast("long").alias("uniques")))


def daily_visitors(hits: DataFrame) -> DataFrame:
    """One summary per (repo_id, kind, UTC day): ``count`` and ``visitors``, a sketch of the distinct visitors.

    Summaries of several batches can stand side by side: windows add and
    merge them.
    """
    return (hits.filter(F.col("kind").isin(*KINDS)).groupBy("repo_id", "kind", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("count"), F.hll_sketch_agg("visitor", SKETCH_BITS).alias("visitors")))


def rolling_uniques(summaries: DataFrame, first: date, last: date, windows: tuple[int, ...] = (7, 14)) -> DataFrame:
    """Hits and approximate unique visitors of the ``window_days`` up to each day from ``first`` to ``last``.

    Reads daily summaries only.  Each moves once, to its repository and kind,
    where every window merges those it covers; a day without hits has a row
    too if its window has some.
    """
    recent = summaries.filter(F.col("day").between(F.date_sub(F.lit(first), max(windows) - 1), F.lit(last)))
    asked = recent.select("repo_id", "kind").distinct().select(
        "*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), F.lit(0).cast("long").alias("count"),
        F.lit(None).cast("binary").alias("visitors"), F.lit(True).alias("asked"))
    rows = recent.select("repo_id", "kind", "day", "count", "visitors", F.lit(False).alias("asked")).unionByName(asked)
    by_day = Window.partitionBy("repo_id", "kind").orderBy(F.unix_date("day"))
    for n in windows:
        frame = by_day.rangeBetween(1 - n, 0)
        rows = rows.withColumns({f"count_{n}": F.sum("count").over(frame), f"visitors_{n}": F.hll_union_agg("visitors").over(frame)})
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("window_days"), F.col(f"count_{n}").alias("count"),
                                        F.hll_sketch_estimate(f"visitors_{n}").alias("uniques")) for n in windows)))
    return (rows.filter("asked").select("repo_id", "kind", "day", each.alias("w"))
            .select("repo_id", "kind", "day", "w.*").filter(F.col("count") > 0))


def top_traffic(hits: DataFrame, start: Column, end: Column, by: str = "referrer", k: int = 10) -> DataFrame:
    """Top k referring sites (case-insensitive) or paths (exact) per repository, for views."""
    key = simple_lower(F.col("referrer")) if by == "referrer" else F.col("path")
    df = (in_window(hits, start, end).filter((F.col("kind") == "view") & F.col(by).isNotNull())
          .withColumn(by, key)
          .groupBy("repo_id", by)
          .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("visitor").alias("uniques")))
    ranked = top_per_group(df, ["repo_id"], [F.col("count").desc(), F.col("uniques").desc(), F.col(by).asc()], k)
    return ranked.select("repo_id", by, "count", "uniques", F.col("rank").cast("int").alias("rank"))
