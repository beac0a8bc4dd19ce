"""Archives and the polled feed in one event store, in any order of arrival.

An event can come from both sources; the archive's copy counts.  Each source
has its own tables.  A page's event is stored only if neither source holds
it yet.  When an archive brings an event that a page brought before, the
commits counted for the page's copy are taken back: the archive's batch
stores them as negative counts beside its own.  So the rollup is a sum over
small tables, and no stored event is read again.

A batch counts once it is complete, and a complete batch is not loaded again;
both sources load one batch at a time.  So every batch compares itself with
whole batches only, and stops and restarts lose and repeat nothing.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators import commits as C
from forgelake.streaming.ingest import load_batch, new_events, start_archive_stream
from forgelake.streaming.live_feed import feed_rows, page_events, start_page_stream
from forgelake.streaming.store import BatchStore


class AllSources:
    """One store for archive files and feed pages; its streams run in one session and keep their checkpoints in it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.archive, self.feed = BatchStore(spark, f"{self.root}/archive"), BatchStore(spark, f"{self.root}/feed")
        self._one_batch = Lock()

    def start_archives(self, source_dir: str, **options) -> StreamingQuery:
        """Load arriving archives; ``options`` as for ``start_archive_stream``."""
        return start_archive_stream(self.spark, source_dir, self.archive.root, f"{self.root}/archive-checkpoint",
                                    load=lambda _, lines, batch_id: self.load_lines(lines, batch_id), **options)

    def start_feed(self, source: str, **options) -> StreamingQuery:
        """Load landed pages; ``options`` as for ``start_page_stream``."""
        return start_page_stream(self.spark, source, self.feed.root, f"{self.root}/feed-checkpoint",
                                 load=lambda _, pages, batch_id: self.load_pages(pages, batch_id), **options)

    def load_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Load a batch of archive lines; counts of feed events that it replaces are taken back."""
        with self._one_batch:
            if batch_id > self.archive.last_load():
                load_batch(self.archive, lines, batch_id, then=self._take_back)

    def _take_back(self, added: DataFrame, batch_id: int) -> None:
        stored = self.feed.near_ids("contributions", added, self.feed.last_load() + 1)
        replaced = stored.join(added.select("event_id"), "event_id", "left_semi")
        self.archive.write("contributions", replaced.withColumn("num_commits", -F.col("num_commits")), batch_id)

    def load_pages(self, pages: DataFrame, batch_id: int) -> None:
        """Load a batch of feed pages: events that no complete batch of either source holds."""
        with self._one_batch:
            if batch_id <= self.feed.last_load():
                return
            found = page_events(pages)
            fresh = new_events(found, self.feed.near_ids("ids", found, batch_id))
            fresh = new_events(fresh, self.archive.near_ids("ids", found, self.archive.last_load() + 1))
            self.feed.write("events", feed_rows(fresh), batch_id)
            added = self.feed.read("events").filter(F.col("batch_id") == batch_id)
            self.feed.write("ids", added, batch_id)
            self.feed.write("commits", C.extract_commits(added), batch_id)
            commits = C.branch_days(self.feed.read("commits").filter(F.col("batch_id") == batch_id))
            counted = commits.groupBy("event_id", "repo_id", "repo_name", "day").agg(F.count("*").alias("num_commits"))
            # Other events have a row too, so that a replaced one is known by its id.
            rest = added.join(counted.select("event_id"), "event_id", "left_anti").select(
                "event_id", "repo_id", "repo_name", F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("num_commits"))
            self.feed.write("contributions", counted.unionByName(rest), batch_id)
            self.feed.write("loads", self.spark.range(1).select(F.current_timestamp().alias("loaded_at")), batch_id)

    def _complete(self, store: BatchStore, table: str) -> DataFrame:
        return store.read(table, before_batch=store.last_load() + 1)

    def _feed_only(self, table: str) -> DataFrame:
        """Rows of feed events that no archive replaced."""
        return self._complete(self.feed, table).join(
            self._complete(self.archive, "contributions").select("event_id"), "event_id", "left_anti")

    def events(self) -> DataFrame:
        """One row per event of both sources, with its ``source``."""
        return (self._complete(self.archive, "events").withColumn("source", F.lit("archive"))
                .unionByName(self._feed_only("events").withColumn("source", F.lit("page"))).drop("batch_id"))

    def commits(self) -> DataFrame:
        """Commit rows of these events."""
        return self._complete(self.archive, "commits").unionByName(self._feed_only("commits")).drop("batch_id")

    def daily(self) -> DataFrame:
        """Commits to the default branch per repository and UTC day, and how many come from feed events alone."""
        feed = self._complete(self.feed, "contributions").unionByName(self._complete(self.archive, "contributions"))
        columns = ["repo_id", "repo_name", "day", "num_commits"]
        counts = (self._complete(self.archive, "daily").select(*columns, F.lit(0).cast("long").alias("from_feed"))
                  .unionByName(feed.filter(F.col("day").isNotNull()).select(*columns, F.col("num_commits").alias("from_feed"))))
        # By name first: a name that only replaced copies carried has nothing left.
        return (counts.groupBy("repo_id", "day", "repo_name").agg(F.sum("num_commits").alias("num_commits"), F.sum("from_feed").alias("from_feed"))
                .filter(F.col("num_commits") > 0).groupBy("repo_id", "day")
                .agg(F.max("repo_name").alias("repo_name"), F.sum("num_commits").alias("num_commits"), F.sum("from_feed").alias("from_feed"))
                .select("repo_id", "repo_name", "day", "num_commits", "from_feed"))
