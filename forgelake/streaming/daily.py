"""Running one-day tumbling counts of master commits over a commit stream.

The daily rollup accepts commits however old, so the aggregation has
no watermark: its state holds one counter per (repository, day) ever seen,
which grows with the number of active repository-days, not with commits.
Updated counters are written per micro-batch; the current count of a key is
its row from the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.operators.commits import DEFAULT_BRANCH
from forgelake.streaming.store import COMMITS_SCHEMA


def daily_counts(commit_stream: DataFrame, branch: str = DEFAULT_BRANCH, watermark: str | None = None) -> DataFrame:
    """Tumbling one-day windows (UTC midnight aligned) of master commits per repository.

    Without ``watermark`` every commit counts however old it is, and state
    is kept for every window.  With a delay such as ``"2 days"``, windows
    older than the delay are finalised and their state dropped; commits
    arriving later than that are then not counted.
    """
    rows = commit_stream.filter((F.col("branch") == branch) & F.col("created_at").isNotNull())
    if watermark:
        rows = rows.withWatermark("created_at", watermark)
    return (rows.groupBy(F.window("created_at", "1 day").alias("w"), "repo_id")
            .agg(F.count(F.lit(1)).alias("num_commits"))
            .select("repo_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "num_commits"))


def start_daily_stream(spark: SparkSession, commits_dir: str, dest: str, checkpoint: str,
                       files_per_trigger: int = 1, available_now: bool = True,
                       watermark: str | None = None) -> StreamingQuery:
    """Stream commit-row files from ``commits_dir``; write updated counts per batch to ``dest``."""
    stream = (spark.readStream.schema(COMMITS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(commits_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(dest))

    writer = (daily_counts(stream, watermark=watermark).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, dest: str) -> DataFrame:
    """The current count of every key: its row from the latest batch."""
    updates = spark.read.parquet(dest)
    w = Window.partitionBy("repo_id", "window_start").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
            .select("repo_id", "window_start", "window_end", "num_commits"))
