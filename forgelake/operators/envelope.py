"""Event envelopes: decode archive lines, quarantine bad ones, keep one copy per id.

An archive line is a *valid envelope* when it is a JSON object whose ``id``
is a JSON string of 1 to 18 ASCII digits, whose ``type`` (when not null) is
a string, ``public`` (when not null) a boolean, ``created_at`` (when not null)
an RFC 3339 time, and whose ``repo``, ``actor`` and ``org`` (when not null)
are objects with a numeric ``id``.  Everything else is rejected with the
first failing check as its reason.

The payload is not decoded here; operators parse the fields they need from
the stored line with a narrow schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions import json as J
from forgelake.functions.time import rfc3339

# Rejection reasons, in the order the checks are applied.
REASONS = ("not_json", "not_object", "bad_id", "bad_field")

ID_PATTERN = r"^[0-9]{1,18}\z"
FILE_NAME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz\z"

# Columns of the decoded event table (the event store plus arrival metadata).
EVENT_COLUMNS = [
    "event_id", "repo_id", "repo_name", "actor_id", "actor_login", "org_id", "org_login",
    "type", "public", "created_at", "data", "file_name", "line_no", "file_hour",
]


def file_hour(file_name) -> Column:
    """Hours since the epoch of an archive file ``YYYY-MM-DD-H.json.gz`` (NULL if misnamed)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    day = F.regexp_extract(c, FILE_NAME_PATTERN, 1)
    hour = F.regexp_extract(c, FILE_NAME_PATTERN, 2)
    return F.when(c.rlike(FILE_NAME_PATTERN),
                  F.unix_date(F.try_to_date(day, "yyyy-MM-dd")).cast("long") * 24 + hour.cast("long"))


def file_day(file_name) -> Column:
    """Calendar date named by an archive file."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, FILE_NAME_PATTERN, 1), "yyyy-MM-dd")


# The envelope fields, read once from the parsed line as variants.
ENVELOPE_FIELDS = "struct<id:variant,type:variant,public:variant,created_at:variant,repo:variant,actor:variant,org:variant>"


def _absent_or_null(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _optional_object_with_numeric_id(x: Column) -> Column:
    # Only an object has fields, so a numeric ``id`` under it proves both.
    return _absent_or_null(x) | J.is_numeric_kind(J.kind(x, "$.id"))


def decode_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Validate each line and extract the envelope.

    Adds ``reason`` (NULL for a valid envelope) and the envelope columns
    ``event_id, repo_id, repo_name, actor_id, actor_login, org_id, org_login,
    type, public, created_at``.  Envelope columns are only meaningful where
    ``reason`` is NULL.  The input columns are kept.

    Each line is parsed once; the envelope fields are then read in one step
    as small variants, and each check looks only at the type of one field.
    """
    J.allow_repeated_keys(lines.sparkSession)
    parsed = J.bind(lines, _v=J.parse_variant(F.col(value_col)))
    bound = J.bind(parsed, _e=F.try_variant_get(F.col("_v"), "$", ENVELOPE_FIELDS))
    v, e = F.col("_v"), F.col("_e")
    text = F.col(value_col)
    id_text = J.vget(e.getField("id"), "$", "string")
    id_ok = F.coalesce((_kind(e.getField("id")) == "STRING") & id_text.rlike(ID_PATTERN), F.lit(False))
    created_text = J.vget(e.getField("created_at"), "$", "string")
    created = rfc3339(created_text)
    fields_ok = F.coalesce(
        (_absent_or_null(e.getField("type")) | (_kind(e.getField("type")) == "STRING"))
        & (_absent_or_null(e.getField("public")) | (_kind(e.getField("public")) == "BOOLEAN"))
        & (_absent_or_null(e.getField("created_at"))
           | ((_kind(e.getField("created_at")) == "STRING") & created.isNotNull()))
        & _optional_object_with_numeric_id(e.getField("repo"))
        & _optional_object_with_numeric_id(e.getField("actor"))
        & _optional_object_with_numeric_id(e.getField("org")),
        F.lit(False))
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~J.looks_like_object(text), F.lit("not_object"))
              .when(~id_ok, F.lit("bad_id"))
              .when(~fields_ok, F.lit("bad_field")))
    repo, actor, org = e.getField("repo"), e.getField("actor"), e.getField("org")
    return bound.select(
        *[F.col(c) for c in lines.columns],
        reason.alias("reason"),
        F.when(id_ok, id_text.try_cast("long")).alias("event_id"),
        F.coalesce(J.vget(repo, "$.id", "bigint"), F.lit(0).cast("long")).alias("repo_id"),
        J.vget(repo, "$.name").alias("repo_name"),
        J.vget(actor, "$.id", "bigint").alias("actor_id"),
        J.vget(actor, "$.login").alias("actor_login"),
        J.vget(org, "$.id", "bigint").alias("org_id"),
        J.vget(org, "$.login").alias("org_login"),
        J.vget(e.getField("type"), "$").alias("type"),
        J.vget(e.getField("public"), "$", "boolean").alias("public"),
        created.alias("created_at"),
    )


def rejected_events(lines: DataFrame) -> DataFrame:
    """Archive lines that are not valid envelopes: file_name, line_no, value, reason."""
    return (decode_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "value", "reason"))


def valid_envelopes(lines: DataFrame) -> DataFrame:
    """Every valid archive line (copies included) with its envelope and arrival hour."""
    return valid_from_decoded(decode_lines(lines))


def valid_from_decoded(decoded: DataFrame) -> DataFrame:
    """The valid rows of :func:`decode_lines` output, shaped as event rows."""
    return (decoded.filter(F.col("reason").isNull())
            .withColumn("file_hour", file_hour("file_name"))
            .withColumnRenamed("value", "data")
            .select(*EVENT_COLUMNS))


def arrival_order() -> list[Column]:
    """Copy preference: earliest file hour, then lowest line number.

    The line itself takes no part, so that jobs which do not need it never shuffle it.
    """
    return [F.col("file_hour").asc_nulls_last(), F.col("line_no").asc(), F.col("file_name").asc()]


def keep_first_copy(envelopes: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One row per event id: the copy that arrived first.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated copies are dropped map-side.
    """
    w = Window.partitionBy("event_id").orderBy(*(order or arrival_order()))
    return (envelopes.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def event_store(lines: DataFrame) -> DataFrame:
    """Deduplicated events decoded from archive lines (the event store).

    One row per event id with ``EVENT_COLUMNS``; ``data`` is the kept line
    unchanged and ``created_at`` is in UTC.
    """
    return keep_first_copy(valid_envelopes(lines))


def store_rows(events: DataFrame) -> DataFrame:
    """The stored event table: event_id, repo_id, type, created_at, data."""
    return events.select("event_id", "repo_id", "type", "created_at", "data")
