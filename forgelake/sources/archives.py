"""Hourly archive files: manifest, fetch, scan and export.

An archive is one gzip file of JSON lines per UTC hour, named
``YYYY-MM-DD-H.json.gz`` with the hour not zero-padded.  Gzip files cannot
be split, so a scan runs one task per file; the file count, not the byte
count, sets the parallelism of the read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".json.gz"


def archive_name(hour_ts: Column) -> Column:
    """File name of the archive of an hour (UTC): ``2019-01-01-0.json.gz``."""
    days = F.floor(F.unix_seconds(hour_ts) / 86400).cast("int")
    hour = F.floor(F.pmod(F.unix_seconds(hour_ts), F.lit(86400)) / 3600).cast("int")
    return F.concat(F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"), F.lit("-"),
                    hour.cast("string"), F.lit(ARCHIVE_SUFFIX))


def archive_manifest(spark: SparkSession, start: datetime, end: datetime, base_url: str | None = None,
                     now: datetime | None = None) -> DataFrame:
    """One row per whole UTC hour from ``start`` to ``end`` inclusive.

    Columns: ``hour`` (timestamp), ``file_name`` and, with ``base_url``,
    ``url``.  Hours after ``now`` (when given) are left out.  The hour list
    is generated by a ``sequence`` over the range, so its size is the number
    of hours requested.
    """
    def micros(d: datetime) -> int:
        d = d if d.tzinfo else d.replace(tzinfo=timezone.utc)
        return int(d.timestamp()) * 1_000_000

    lo, hi = micros(start), micros(end)
    if now is not None:
        hi = min(hi, micros(now))
    hours = spark.range(1).select(F.explode(F.sequence(
        F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    out = hours.withColumn("file_name", archive_name(F.col("hour")))
    if base_url is not None:
        out = out.withColumn("url", F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("file_name")))
    return out


def archive_scan(spark: SparkSession, paths: str | list[str], file_glob: str = "*" + ARCHIVE_SUFFIX) -> DataFrame:
    """Read gzip JSON-line archives into ``file_name, line_no, value``.

    Of files that cannot be decompressed to their end, the readable part is
    returned (``ignoreCorruptFiles``); ``unread_archives`` lists them.  Lines of
    any length load.  ``line_no`` orders lines within a file: a gzip file is
    not splittable, so one task reads it from start to end.
    """
    reader = (spark.read.option("ignoreCorruptFiles", "true").option("lineSep", "\n")
              .option("pathGlobFilter", file_glob))
    df = reader.text(paths if isinstance(paths, list) else [paths])
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value"),
    )


def readable_to_end(stream) -> tuple[bool, bool]:
    """Whether a gzip stream is whole, and whether one of its lines is a JSON object."""
    import gzip
    import json
    import zlib

    found = False
    try:
        with gzip.open(stream, "rb") as lines:
            for line in lines:
                if not found and line.lstrip()[:1] == b"{":
                    try:
                        found = isinstance(json.loads(line), dict)
                    except ValueError:
                        pass
    except (OSError, EOFError, zlib.error):
        return False, found
    return True, found


def unread_archives(spark: SparkSession, paths: str | list[str], file_glob: str = "*" + ARCHIVE_SUFFIX) -> DataFrame:
    """Names of archive files that are no gzip files or end early (``file_name``), one task per file."""

    def check(batches):
        import io

        import pyarrow as pa

        for batch in batches:
            cut = [p.as_py().rsplit("/", 1)[-1] for p, content in zip(batch.column("path"), batch.column("content"), strict=True)
                   if not readable_to_end(io.BytesIO(content.as_py()))[0]]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string())], ["file_name"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(paths)
    return files.select("path", "content").mapInArrow(check, "file_name string")


def write_archives(lines: DataFrame, dest: str) -> None:
    """Write ``file_name, line_no, value`` rows back out as one gzip file per
    archive name: ``dest/file_name=<name>/part-*.txt.gz``.  Each archive is
    written by the tasks holding its rows, ordered by line number."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.mode("overwrite").partitionBy("file_name")
     .option("compression", "gzip").text(dest))


def fetch_archives(manifest: DataFrame, dest: str, partitions: int | None = None) -> DataFrame:
    """Download the files of a manifest (``file_name, url``) that ``dest`` lacks.

    Runs on executors: each task fetches its share of files with the
    standard library, validates that a download is a whole gzip stream
    with a JSON object on some line, writes it under a temporary name and
    renames it into place only when valid.  Returns one row per file with
    ``status``: present, fetched, missing (download failed) or invalid.
    """
    schema = "file_name string, url string, status string, bytes long"

    def fetch(batches):
        import os
        import shutil
        import urllib.request
        import uuid

        import pandas as pd

        for pdf in batches:
            rows = []
            for name, url in zip(pdf["file_name"], pdf["url"]):
                target = os.path.join(dest, name)
                if os.path.exists(target):
                    rows.append((name, url, "present", os.path.getsize(target)))
                    continue
                os.makedirs(dest, exist_ok=True)
                tmp = f"{target}.{uuid.uuid4().hex}.part"
                try:
                    with urllib.request.urlopen(url, timeout=60) as src, open(tmp, "wb") as out:
                        shutil.copyfileobj(src, out)
                except Exception:
                    if os.path.exists(tmp):
                        os.remove(tmp)
                    rows.append((name, url, "missing", None))
                    continue
                if all(readable_to_end(tmp)):
                    os.replace(tmp, target)
                    rows.append((name, url, "fetched", os.path.getsize(target)))
                else:
                    os.remove(tmp)
                    rows.append((name, url, "invalid", None))
            yield pd.DataFrame(rows, columns=["file_name", "url", "status", "bytes"])

    m = manifest.select("file_name", "url")
    if partitions:
        m = m.repartition(partitions)
    return m.mapInPandas(fetch, schema)


def export_lines(lines: DataFrame, dest: str, column: str = "line") -> None:
    """Write one text column as gzip-compressed JSON-line files."""
    lines.select(column).write.mode("overwrite").option("compression", "gzip").text(dest)


def write_commits_table(commits: DataFrame, dest: str, files: int | None = None) -> None:
    """Write the commits table laid out for its lookups.

    Rows are range-partitioned and sorted by (repo_id, created_at), so the
    Parquet min/max statistics of each row group let repository and time
    filters skip most of the table, and a bloom filter on ``sha`` lets point
    lookups by SHA skip row groups that cannot hold it.
    """
    keys = ("repo_id", "created_at")
    df = commits.repartitionByRange(files, *keys) if files else commits.repartitionByRange(*keys)
    (df.sortWithinPartitions("repo_id", "created_at", "event_id", "commit_index")
     .write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#sha", "true")
     .option("parquet.bloom.filter.expected.ndv#sha", "1000000")
     .parquet(dest))
