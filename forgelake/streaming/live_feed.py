"""Landed poll pages of the public feed as a stream of events without repeats.

Consecutive polls overlap, so the same event arrives on several pages.  Each
micro-batch flattens its pages, keeps the first copy of each id within the
batch (earliest poll, then page id, then position) and appends only ids the
store does not hold from earlier batches.  The id check against the store
is the guarantee; a watermark would bound state but drop late pages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators import envelope as E
from forgelake.sources.pages import page_elements
from forgelake.streaming.ingest import new_events
from forgelake.streaming.store import BatchStore

PAGE_SCHEMA = "page_id bigint, file_name string, polled_at timestamp, etag string, status int, body string"


def page_events(pages: DataFrame) -> DataFrame:
    """Valid envelopes of counted pages, one per id: the earliest page's copy."""
    elements = page_elements(pages)
    decoded = (E.decode_lines(elements.select("page_id", "polled_at", "position", "value"))
               .filter(F.col("reason").isNull()))
    w = Window.partitionBy("event_id").orderBy("polled_at", "page_id", "position")
    return (decoded.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
            .select(*[c for c in E.EVENT_COLUMNS if c not in ("data", "file_name", "line_no", "file_hour")],
                    F.col("value").alias("data"), F.col("page_id"), F.col("polled_at"), F.col("position")))


def feed_rows(events: DataFrame) -> DataFrame:
    """Events of pages as rows of the event store."""
    return (events.withColumn("file_name", F.concat(F.lit("page-"), F.col("page_id").cast("string")))
            .withColumn("line_no", F.col("position").cast("long")).withColumn("file_hour", F.lit(None).cast("long")))


def load_pages(store: BatchStore, pages: DataFrame, batch_id: int) -> None:
    events = page_events(pages)
    store.write("events", feed_rows(new_events(events, store.near_ids("ids", events, batch_id))), batch_id)
    store.write("ids", store.read("events").filter(F.col("batch_id") == batch_id), batch_id)


def start_page_stream(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                      files_per_trigger: int | None = None, available_now: bool = True,
                      file_glob: str | None = None,
                      load: Callable[[BatchStore, DataFrame, int], None] = load_pages) -> StreamingQuery:
    """Stream landed page files (Parquet with the page columns) from the folder
    ``source`` into a store; ``file_glob`` restricts which files are read, and ``load`` stores a batch."""
    store = BatchStore(spark, store_root)
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, bid: load(store, df, bid))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
