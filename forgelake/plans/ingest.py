"""Jobs that load archives into the event store and flatten pushes into commits.

Each job takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from forgelake.operators import commits as C
from forgelake.operators import envelope as E
from forgelake.operators import loading as L
from forgelake.operators import payloads as P
from forgelake.operators import webhooks as W
from forgelake.plans import common
from forgelake.plans.params import MANIFEST_END, MANIFEST_START, MERGE_SPLIT_DAY, SHARDS, WEBHOOK_SECRET
from forgelake.session import scratch_path
from forgelake.sources import jdbc
from forgelake.sources.archives import archive_manifest, export_lines, write_commits_table
from forgelake.sources.catalog import create_tables
from forgelake.sources.tables import read_table, table_path
from forgelake.streaming.ingest import incremental_round as incremental_round_op
from forgelake.streaming.live_feed import page_events, start_page_stream
from forgelake.streaming.store import BatchStore


def archive_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The event store: one row per distinct event id, first-arrived copy kept."""
    return E.store_rows(common.events(spark, base))


def rejected_events(spark: SparkSession, base: str) -> DataFrame:
    """Archive lines that do not decode as envelopes, with the reason."""
    return E.rejected_events(common.archive_lines(spark, base))


def commit_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Write the commits table (one row per pushed commit, at most 51 per push)
    laid out for its lookups, and return it."""
    dest = scratch_path(spark, "commits")
    write_commits_table(common.commits(spark, base).select(*C.COMMIT_COLUMNS), dest)
    return spark.read.parquet(dest)


def daily_commit_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily_commits table (commits pushed to refs/heads/master per
    repository and UTC day) and return it."""
    dest = scratch_path(spark, "daily_commits")
    C.daily_commits(common.commits(spark, base), C.DEFAULT_BRANCH).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


# --------------------------------------------------------------------------- load reports

def ingest_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per archive file: accepted, duplicate and rejected lines."""
    return L.ingest_reconciliation(common.archive_lines(spark, base)).select(
        "file_name", "lines", "accepted", "duplicates", "rejected")


def ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    """Lines, bytes and rejects per archive day."""
    return L.ingest_stats(common.archive_lines(spark, base))


def archive_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Manifest hours with a missing archive or no decodable event."""
    manifest = archive_manifest(spark, MANIFEST_START, MANIFEST_END)
    return L.archive_gaps(common.archive_lines(spark, base), manifest)


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """Events an id cursor would skip because a higher id was loaded first."""
    return L.late_events(common.archive_lines(spark, base))


def dedupe_events(spark: SparkSession, base: str) -> DataFrame:
    """Archive and page events as one row per event id."""
    pages = page_events(read_table(spark, base, "api_pages"))
    return L.dedupe_events(common.events(spark, base), pages)


def merge_daily(spark: SparkSession, base: str) -> DataFrame:
    """A stored rollup (first week's arrivals) merged with the later arrivals."""
    return L.merge_split_daily(common.events(spark, base), MERGE_SPLIT_DAY)


def untyped_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Events of unknown types kept as generic JSON."""
    return L.untyped_payloads(common.events(spark, base), W.known_event_types())


def typed_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Payloads of archive events and accepted deliveries, written as a table per event type and read back.

    One row per event or delivery: source, key, event_type, and a struct
    column per type, of which the row's own is set.
    """
    archive = P.with_payload(common.events(spark, base), "string", name="payload").select(
        F.lit("archive").alias("source"), F.col("event_id").cast("string").alias("key"), F.col("type").alias("event_type"), "payload")
    hooks = W.webhook_store(read_table(spark, base, "webhook_deliveries"), WEBHOOK_SECRET).select(
        F.lit("webhook").alias("source"), F.col("delivery_id").alias("key"), "event_type", "payload")
    path = scratch_path(spark, "typed-payloads")
    P.write_typed_tables(archive.unionByName(hooks), path, "payload", webhook=True)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- writers

def sharded_write(spark: SparkSession, base: str) -> DataFrame:
    """Write events and commits over three shards by event id; report each event's shard."""
    events = common.events(spark, base)
    dest = scratch_path(spark, "sharded")
    L.sharded_write(E.store_rows(events), C.extract_commits(events), dest, SHARDS)
    return spark.read.parquet(f"{dest}/events").select("event_id", F.col("shard").cast("int").alias("shard"))


def event_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the event store as gzip JSON lines and read the files back."""
    dest = scratch_path(spark, "export")
    export_lines(L.normalised_lines(common.events(spark, base)), dest)
    back = spark.read.text(dest)
    return back.select(F.get_json_object("value", "$.id").cast("long").alias("event_id"),
                       F.col("value").alias("line"))


def jdbc_export(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """Load the event store into a SQL table twice; the second load adds nothing.

    Without ``url`` an in-memory embedded database private to this JVM is
    used, so no server or port is involved.
    """
    import uuid

    url = url or f"jdbc:derby:memory:forgelake_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = E.store_rows(common.events(spark, base)).select("event_id", "repo_id", "data")
    for _ in range(2):
        jdbc.jdbc_export(rows, url, "event_store", "event_id", props)
    table = jdbc.read_table(spark, url, "event_store", props)
    return table.select(F.col("event_id").cast("long"), F.col("repo_id").cast("long"),
                        F.col("data").cast("string"))


def init_tables(spark: SparkSession, base: str, drop: bool = False) -> DataFrame:
    """Create the event store, commits, daily rollup and cursor tables (if absent)
    in a database below the shared folder, load them from the archives, and
    report each table's row count."""
    location = scratch_path(spark, "tables")
    tables = create_tables(spark, location, drop=drop)
    events = common.events(spark, base)
    commits = C.extract_commits(events)
    E.store_rows(events).write.mode("append").insertInto(tables["event_store"])
    commits.select(*C.COMMIT_COLUMNS).write.mode("append").insertInto(tables["commits"])
    C.daily_commits(commits).write.mode("append").insertInto(tables["daily_commits"])
    (events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("last_aggregated_id"))
     .write.mode("append").insertInto(tables["commits_cursor"]))
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).alias("table"), "rows")
              for k, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def incremental_round(spark: SparkSession, base: str) -> DataFrame:
    """Load the archives into a fresh store and run one transform round from cursor 0."""
    store = BatchStore(spark, scratch_path(spark, "rounds"))
    store.write("events", common.events(spark, base), 0)
    return incremental_round_op(store).select("start_id", "end_id", "num_commits", "new_cursor")


def live_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed feed pages into an event store without repeats."""
    root = scratch_path(spark, "live")
    # As a pattern, the path may name a folder of part files or a single file.
    pages = table_path(base, "api_page[s]")
    query = start_page_stream(spark, pages, f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    store = BatchStore(spark, f"{root}/store")
    return store.read("events").select("event_id", "repo_id", "type", "created_at", "data")


def round_counts(spark: SparkSession, base: str) -> DataFrame:
    """Commit rows of the whole id range per shard, and the total (shard NULL)."""
    return L.round_counts(common.commits(spark, base), None, None, SHARDS)
