"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.common import written
from forgelake.operators.joins import shuffled


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One contraction of links ``(a, b)`` with a > b: larger neighbours, then smaller ones, move to the smallest."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    large = both.join(shuffled(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("root"))
    small = large.join(shuffled(least), "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return small.union(least).distinct()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Map every linked node to the smallest node it can reach: ``node``, ``root``; roots themselves are left out.

    Links join any two sortable, non-null values; direction, repeats and
    links of a node to itself do not matter.  No node's links are gathered in
    one place: each step only takes minima and joins them back.
    """
    links = written(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if new == state or not new[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
        links = written(_towards_smallest(links), "links")
