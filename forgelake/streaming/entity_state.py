"""Current issues, pull requests and issue comments, kept as archive files arrive.

Every loaded batch reduces its new events to one row per entity: the latest
snapshot, and the latest action that can delete the entity.  Such rows merge
in any order, since the later one wins, so the current state is the merge of
all batches' rows, and old events are never read again.  From time to time
the rows of all batches are merged into one set, from which later reads go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators import state as S
from forgelake.streaming.ingest import load_batch, start_archive_stream
from forgelake.streaming.store import BatchStore

#: Batches after which their rows are merged.
COMPACT_EVERY = 24


def entity_changes(events: DataFrame) -> DataFrame:
    """One row per entity that the events change: ``kind``, ``entity_id``, ``snapshot`` and ``deletion``.

    Both are structs that begin with the event's time and id, so the larger
    one is later.  ``deletion`` is the latest action that decides whether the
    entity is gone: of issue events for issues, of any version for comments.
    """
    issues = _changes(S.issue_snapshots(events), "issue", "issue_id", "title", "issue_created_at", F.col("type") == "IssuesEvent")
    pulls = _changes(S.pull_request_snapshots(events), "pull_request", "pr_id", "title", "pr_created_at", F.lit(False))
    comments = S.comment_versions(events).withColumns({"number": F.lit(None), "state": F.lit(None)})
    return merged(issues.unionByName(pulls).unionByName(_changes(comments, "comment", "comment_id", "body", "comment_created_at", F.lit(True))))


def _changes(snapshots: DataFrame, kind: str, entity_id: str, text: str, created_at: str, decides: Column) -> DataFrame:
    when = (F.col("created_at").alias("event_time"), F.col("event_id").alias("event_id"))
    return snapshots.select(
        F.lit(kind).alias("kind"), F.col(entity_id).alias("entity_id"),
        F.struct(*when, F.col("repo_id").alias("repo_id"), F.col("number").cast("long").alias("number"), F.col("state").cast("string").alias("state"),
                 F.col(text).alias("text"), F.col(created_at).alias("created_at"), F.col("updated_at").alias("updated_at")).alias("snapshot"),
        F.when(decides, F.struct(*when, F.coalesce(F.col("action") == "deleted", F.lit(False)).alias("deleted"))).alias("deletion"))


def merged(changes: DataFrame) -> DataFrame:
    """One row per entity from the rows of several batches."""
    return changes.groupBy("kind", "entity_id").agg(F.max("snapshot").alias("snapshot"), F.max("deletion").alias("deletion"))


def store_changes(store: BatchStore, added: DataFrame, batch_id: int, compact_every: int = COMPACT_EVERY) -> None:
    """Keep the entity rows of a batch's new events; every so many batches, merge all rows so far."""
    store.write("entity_changes", entity_changes(added), batch_id)
    if (batch_id + 1) % compact_every == 0:
        store.write("entities", merged(_all_changes(store, batch_id, batch_id)), batch_id)
        store.write("merges", store.spark.range(1).select(F.current_timestamp().alias("loaded_at")), batch_id)


def _all_changes(store: BatchStore, last_batch: int, merges_before: int) -> DataFrame:
    """The last complete merge, and the rows of the batches from there to ``last_batch``."""
    base = store.read("merges", merges_before).agg(F.max("batch_id")).first()[0]
    base = -1 if base is None else base
    later = store.read("entity_changes", before_batch=last_batch + 1).filter(F.col("batch_id") > base)
    return store.read("entities").filter(F.col("batch_id") == base).unionByName(later)


def current_entities(store: BatchStore) -> DataFrame:
    """Issues, pull requests and issue comments as of the last complete batch; deleted ones are left out."""
    last = store.last_load()
    rows = merged(_all_changes(store, last, last + 1)).filter(~F.coalesce("deletion.deleted", F.lit(False)))
    return rows.select("kind", "entity_id", *(F.col(f"snapshot.{c}") for c in ("repo_id", "number", "state", "text", "created_at", "updated_at")))


def start_entity_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                        compact_every: int = COMPACT_EVERY, **options) -> StreamingQuery:
    """Load arriving archives, as ``start_archive_stream`` does, and keep the entity rows current with each batch."""

    def load(store: BatchStore, lines: DataFrame, batch_id: int) -> None:
        load_batch(store, lines, batch_id, then=lambda added, bid: store_changes(store, added, bid, compact_every))

    return start_archive_stream(spark, source_dir, store_root, checkpoint, load=load, **options)
