"""Landed pages of the public events feed: a JSON array of envelopes per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions import json as J


def page_elements(pages: DataFrame) -> DataFrame:
    """Flatten counted pages into one row per array element.

    A page counts when ``status`` is 200 and its body parses as a JSON
    array; other pages (304 with an empty body, errors, truncated bodies)
    give nothing.  Columns: the page columns plus ``position`` (zero-based)
    and ``value`` (the element as JSON text).
    """
    J.allow_repeated_keys(pages.sparkSession)
    counted = pages.filter((F.col("status") == 200) & J.looks_like_array(F.col("body")))
    bound = J.bind(counted, _v=J.parse_variant(F.col("body")))
    arr = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    return (bound.select(*[F.col(c) for c in pages.columns], F.posexplode(arr).alias("position", "_e"))
            .withColumn("value", F.to_json(F.col("_e"))).drop("_e"))
