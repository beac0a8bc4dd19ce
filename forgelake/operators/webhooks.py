"""Stored webhook deliveries: extract, verify, type and keep one per delivery.

A delivery row holds the raw body bytes plus its headers.  The payload is
the body itself for ``application/json`` or the ``payload`` field of an
``application/x-www-form-urlencoded`` body.  The signature header is an HMAC
of the *raw* body.  Everything here is column expressions, so a delivery
table of any size is processed in a single pass per operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions import json as J
from forgelake.functions.hmac import BLOCK_SIZE, hmac_hex
from forgelake.functions.text import utf8_text
from forgelake.functions.time import rfc3339
from forgelake.operators.ordering import numbered_within
from forgelake.operators.payloads import of_types

JSON_TYPE = "application/json"
FORM_TYPE = "application/x-www-form-urlencoded"

# Webhook event header names and the event types they carry (name in
# CamelCase plus "Event").
KNOWN_EVENTS = (
    "check_run", "check_suite", "commit_comment", "create", "delete", "deploy_key", "deployment",
    "deployment_status", "fork", "gollum", "installation", "installation_repositories",
    "issue_comment", "issues", "label", "marketplace_purchase", "member", "membership", "meta",
    "milestone", "organization", "org_block", "page_build", "ping", "project", "project_card",
    "project_column", "public", "pull_request", "pull_request_review", "pull_request_review_comment",
    "push", "repository", "repository_vulnerability_alert", "release", "star", "status", "team",
    "team_add", "watch",
)

# An event type with no webhook name.
APP_AUTHORIZATION_EVENT = "GitHubAppAuthorizationEvent"

HEX_PATTERN = r"^([0-9a-fA-F]{2})*\z"


def camel_event_type(name: Column) -> Column:
    """'pull_request_review' -> 'PullRequestReviewEvent'."""
    return F.concat(F.regexp_replace(F.initcap(F.regexp_replace(name, "_", " ")), " ", ""), F.lit("Event"))


def known_event_types() -> list[str]:
    """Every event type name: the webhook names in CamelCase plus the app authorization type."""
    return ["".join(p.capitalize() for p in n.split("_")) + "Event" for n in KNOWN_EVENTS] + [APP_AUTHORIZATION_EVENT]


def event_type_of(event: Column) -> Column:
    """The event type for a known header name, else NULL (exact match)."""
    return F.when(event.isin(*KNOWN_EVENTS), camel_event_type(event))


def _form_payload(text: Column) -> tuple[Column, Column]:
    """(parses, payload) of a URL-encoded form body."""
    pairs = F.filter(F.split(text, "&"), lambda x: x != "")
    decoded = F.transform(pairs, lambda x: F.struct(
        F.try_url_decode(F.substring_index(x, "=", 1)).alias("k"),
        F.try_url_decode(F.when(F.instr(x, "=") > 0, F.substring(x, F.instr(x, "=") + 1, F.length(x)))
                         .otherwise(F.lit(""))).alias("v")))
    parses = ~F.exists(decoded, lambda d: d.getField("k").isNull() | d.getField("v").isNull())
    first = F.get(F.filter(decoded, lambda d: d.getField("k") == "payload"), 0)
    return parses, F.coalesce(first.getField("v"), F.lit(""))


def webhook_payloads(deliveries: DataFrame) -> DataFrame:
    """Payload extraction by exact content type: ok, bad_form or unsupported_content_type."""
    ct = F.col("content_type")
    text = utf8_text(F.col("body"))
    form_ok, form_payload = _form_payload(text)
    status = (F.when(ct == JSON_TYPE, F.lit("ok"))
              .when((ct == FORM_TYPE) & form_ok, F.lit("ok"))
              .when(ct == FORM_TYPE, F.lit("bad_form"))
              .otherwise(F.lit("unsupported_content_type")))
    payload = (F.when(ct == JSON_TYPE, text)
               .when((ct == FORM_TYPE) & form_ok, form_payload))
    return J.bind(deliveries, status=status, payload=payload)


def signature_status(signature: Column, body: Column, secret: str) -> tuple[Column, Column]:
    """(status, algorithm) of a signature header against the raw body."""
    algorithm = F.substring_index(signature, "=", 1)
    hex_part = F.substring(signature, F.instr(signature, "=") + 1, F.length(signature))
    expected = (F.when(algorithm == "sha1", hmac_hex(body, secret, "sha1"))
                .when(algorithm == "sha256", hmac_hex(body, secret, "sha256"))
                .when(algorithm == "sha512", hmac_hex(body, secret, "sha512")))
    if not secret:
        return F.lit("ok"), F.lit(None).cast("string")
    status = (F.when(signature.isNull() | (signature == ""), F.lit("missing"))
              .when(F.instr(signature, "=") == 0, F.lit("malformed"))
              .when(~algorithm.isin(*BLOCK_SIZE), F.lit("unknown_algorithm"))
              .when(~hex_part.rlike(HEX_PATTERN), F.lit("bad_hex"))
              .when(F.lower(hex_part) != expected, F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    algo = F.when(status.isin("bad_hex", "mismatch", "ok"), algorithm)
    return status, algo


def webhook_verify(deliveries: DataFrame, secret: str) -> DataFrame:
    """Check each delivery's HMAC signature header: missing, malformed,
    unknown_algorithm, bad_hex, mismatch or ok."""
    status, algo = signature_status(F.col("signature"), F.col("body"), secret)
    return deliveries.select("*", algo.alias("algorithm"), status.alias("status"))


def webhook_events(payloads: DataFrame) -> DataFrame:
    """Map each extracted delivery's event header to its event type.

    ``payloads`` is the output of :func:`webhook_payloads`; rows whose
    extraction failed are left out.  A row is accepted when the name is
    known and its payload is a JSON object.
    """
    ok = payloads.filter(F.col("status") == "ok")
    et = event_type_of(F.col("event"))
    is_object = J.looks_like_object(F.col("payload")) & J.parse_variant(F.col("payload")).isNotNull()
    return ok.select("*", et.alias("event_type"),
                     (et.isNotNull() & F.coalesce(is_object, F.lit(False))).alias("accepted"))


def classify_deliveries(deliveries: DataFrame, secret: str) -> DataFrame:
    """Every delivery with payload, event type and a rejection reason (NULL when accepted).

    Reasons, first failing check wins: the extraction status, the signature
    status, ``unknown_event`` and ``payload_not_object``.
    """
    extracted = webhook_payloads(deliveries)
    status, _ = signature_status(F.col("signature"), F.col("body"), secret)
    et = event_type_of(F.col("event"))
    is_object = F.coalesce(J.looks_like_object(F.col("payload"))
                           & J.parse_variant(F.col("payload")).isNotNull(), F.lit(False))
    reason = (F.when(F.col("status") != "ok", F.col("status"))
              .when(status != "ok", status)
              .when(et.isNull(), F.lit("unknown_event"))
              .when(~is_object, F.lit("payload_not_object")))
    return extracted.select("delivery_id", "event", "received_at", "payload", et.alias("event_type"),
                            reason.alias("reason"))


def rejected_deliveries(deliveries: DataFrame, secret: str) -> DataFrame:
    """Quarantine: deliveries that are not accepted, with the reason."""
    return (classify_deliveries(deliveries, secret).filter(F.col("reason").isNotNull())
            .select("delivery_id", "event", "received_at", "reason"))


def webhook_store(deliveries: DataFrame, secret: str, classified: DataFrame | None = None) -> DataFrame:
    """Accepted deliveries, one per delivery id (the earliest received copy).

    Redeliveries and rows landed twice share a delivery id and collapse here.
    ``classified`` may pass in the output of :func:`classify_deliveries`.
    """
    if classified is None:
        classified = classify_deliveries(deliveries, secret)
    accepted = classified.filter(F.col("reason").isNull())
    envelope = F.from_json("payload", "struct<repository:struct<id:bigint>,sender:struct<login:string>>")
    w = Window.partitionBy("delivery_id").orderBy(F.col("received_at").asc(), F.col("payload").asc())
    first = (accepted.withColumn("_rank", F.row_number().over(w))
             .filter(F.col("_rank") == 1).drop("_rank"))
    return J.bind(first, q=envelope).select(
        "delivery_id", "event", "event_type", "received_at",
        F.coalesce(F.col("q.repository.id"), F.lit(0).cast("long")).alias("repo_id"),
        F.col("q.sender.login").alias("sender_login"),
        "payload",
    )


def store_deliveries(deliveries: DataFrame, secret: str, dest: str) -> None:
    """Append accepted deliveries not yet stored to ``dest/accepted`` and the
    rejected ones with their reason to ``dest/rejected``.

    Delivery ids already stored are skipped, so a redelivery or a second
    load of the same rows adds nothing.
    """
    spark = deliveries.sparkSession
    # Signatures and payloads are checked once; both outputs read the result.
    classified = classify_deliveries(deliveries, secret).persist()
    accepted = webhook_store(deliveries, secret, classified)
    rejected = (classified.filter(F.col("reason").isNotNull())
                .select("delivery_id", "event", "received_at", "reason"))
    try:
        stored = spark.read.parquet(f"{dest}/accepted").select("delivery_id")
        accepted = accepted.join(stored, "delivery_id", "left_anti")
        # A rejected delivery may lack its id or time.
        known = spark.read.parquet(f"{dest}/rejected").select(F.col("delivery_id").alias("_id"), F.col("received_at").alias("_at"))
        same = F.col("delivery_id").eqNullSafe(F.col("_id")) & F.col("received_at").eqNullSafe(F.col("_at"))
        rejected = rejected.join(known, same, "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    accepted.write.mode("append").parquet(f"{dest}/accepted")
    rejected.write.mode("append").parquet(f"{dest}/rejected")
    classified.unpersist()


# --------------------------------------------------------------------------- timestamps

INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


# Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def flex_timestamp(v: Column, path: str) -> Column:
    """A JSON integer is epoch seconds, a JSON string RFC 3339; anything else NULL, and so are times outside the years 1 to 9999."""
    k, seconds = J.kind(v, path), J.vget(v, path, "bigint")
    return (F.when(k.rlike(INTEGER_KIND), F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)))
            .when(k == "STRING", rfc3339(J.vget(v, path, "string"))))


def flex_timestamps(payloads: DataFrame) -> DataFrame:
    """Repository and hook times of each extracted JSON-object payload."""
    ok = payloads.filter((F.col("status") == "ok") & J.looks_like_object(F.col("payload")))
    bound = J.bind(ok, _v=J.parse_variant(F.col("payload"))).filter(F.col("_v").isNotNull())
    v = F.col("_v")
    return bound.select(
        "delivery_id", "received_at",
        flex_timestamp(v, "$.repository.pushed_at").alias("repo_pushed_at"),
        flex_timestamp(v, "$.repository.created_at").alias("repo_created_at"),
        flex_timestamp(v, "$.hook.created_at").alias("hook_created_at"),
    )


# --------------------------------------------------------------------------- pushes

def file_history(store: DataFrame) -> DataFrame:
    """Pushed commits that added, removed or modified each path, newest first.

    A commit pushed more than once counts once, from the delivery received
    first.  ``position`` is the commit's place in the history of its path.
    """
    files = ["added", "removed", "modified"]
    commit = f"struct<id:string,timestamp:variant,author:struct<name:string>,{','.join(f'{f}:array<string>' for f in files)}>"
    pushed = (store.filter(F.col("event") == "push")
              .transform(J.with_parsed("q", "payload", f"struct<commits:array<{commit}>>"))
              .select("repo_id", "received_at", "delivery_id", F.posexplode("q.commits").alias("place", "c"))
              .filter(F.col("c.id").isNotNull()))

    def changed(kind: str) -> Column:
        listed = F.coalesce(F.col(f"c.{kind}"), F.array().cast("array<string>"))
        return F.transform(listed, lambda path: F.struct(F.lit(kind).alias("change"), path.alias("path")))

    paths = F.flatten(F.array(*map(changed, files)))
    kept = F.struct(F.col("c.author.name").alias("author_name"), flex_timestamp(F.col("c.timestamp"), "$").alias("committed_at"),
                    F.array_distinct(paths).alias("paths"))
    commits = (pushed.select("repo_id", F.col("c.id").alias("sha"), kept.alias("kept"),
                             F.struct("received_at", "delivery_id", "place").alias("seen"))
               .groupBy("repo_id", "sha").agg(F.min_by("kept", "seen").alias("kept")))
    changes = (commits.select("repo_id", "sha", "kept.author_name", "kept.committed_at", F.explode("kept.paths").alias("f"))
               .select("repo_id", "f.path", "sha", "f.change", "author_name", "committed_at")
               .filter(F.col("path").isNotNull()))
    return numbered_within(changes, ["repo_id", "path"], [
        F.col("committed_at").desc_nulls_last(), F.col("sha").asc(), F.col("change").asc()], "position")


# --------------------------------------------------------------------------- statuses and checks

def combined_status(store: DataFrame) -> DataFrame:
    """One combined state per (repo_id, sha) from the latest status of each context."""
    schema = "struct<id:bigint,sha:string,context:string,state:string,created_at:string>"
    st = (store.filter(F.col("event") == "status")
          .transform(J.with_parsed("q", "payload", schema))
          .select("repo_id", F.col("q.sha").alias("sha"), F.col("q.context").alias("context"),
                  F.col("q.state").alias("state"), rfc3339(F.col("q.created_at")).alias("created_at"),
                  F.col("q.id").alias("id")))
    order = F.struct(F.col("created_at").alias("t"), F.col("id").alias("id"))
    per_context = st.groupBy("repo_id", "sha", "context").agg(F.max_by("state", order).alias("state"))
    agg = per_context.groupBy("repo_id", "sha").agg(
        F.bool_or(F.col("state").isin("error", "failure")).alias("_failed"),
        F.bool_or(F.col("state") == "pending").alias("_pending"),
        F.count(F.lit(1)).alias("total_count"))
    state = (F.when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("failure"))
             .when(F.coalesce(F.col("_pending"), F.lit(False)), F.lit("pending"))
             .otherwise(F.lit("success")))
    return agg.select("repo_id", "sha", state.alias("state"), "total_count")


def latest_check_runs(store: DataFrame, name: str | None = None, status: str | None = None) -> DataFrame:
    """Most recent check run per (repo_id, head_sha, name) by completion time.

    ``name`` keeps the runs of one check, ``status`` those whose latest run is
    'queued', 'in_progress' or 'completed'.
    """
    schema = ("struct<check_run:struct<id:bigint,head_sha:string,name:string,status:string,"
              "conclusion:string,completed_at:string>>")
    runs = (store.filter(F.col("event") == "check_run")
            .transform(J.with_parsed("q", "payload", schema))
            .select("repo_id", F.col("q.check_run.head_sha").alias("head_sha"),
                    F.col("q.check_run.name").alias("name"), F.col("q.check_run.id").alias("check_run_id"),
                    F.col("q.check_run.status").alias("status"),
                    F.col("q.check_run.conclusion").alias("conclusion"),
                    rfc3339(F.col("q.check_run.completed_at")).alias("completed_at"), "received_at"))
    order = F.struct(F.col("completed_at").alias("t"), F.col("check_run_id").alias("id"),
                     F.col("received_at").alias("r"))
    keep = ["check_run_id", "status", "conclusion", "completed_at"]
    snap = F.struct(*[F.col(c).alias(c) for c in keep])
    if name is not None:
        runs = runs.filter(F.col("name") == name)
    latest = (runs.groupBy("repo_id", "head_sha", "name").agg(F.max_by(snap, order).alias("_s"))
              .select("repo_id", "head_sha", "name", *[F.col("_s").getField(c).alias(c) for c in keep]))
    return latest if status is None else latest.filter(F.col("status") == status)


def label_sightings(store: DataFrame, events: DataFrame) -> DataFrame:
    """Labels as deliveries and issue events show them, with the order in which sightings replace each other.

    The later one counts; at the same time a delivery counts before an event,
    then the higher delivery or event id, then the earlier place in the
    issue's list.  Sightings without a time, label or repository are left out.
    """
    label = "struct<id:bigint,name:string,color:string>"
    delivered = (store.filter(F.col("event") == "label").transform(J.with_parsed("q", "payload", f"struct<action:string,label:{label}>"))
                 .select("repo_id", F.col("q.label").alias("label"), F.coalesce(F.col("q.action") == "deleted", F.lit(False)).alias("deleted"),
                         F.struct(F.col("received_at").alias("t"), F.lit(1).alias("delivered"), F.col("delivery_id").alias("delivery"),
                                  F.lit(0).cast("long").alias("event"), F.lit(0).alias("place")).alias("seen")))
    listed = (of_types(events, f"struct<issue:struct<labels:array<{label}>>>", "IssuesEvent", "IssueCommentEvent")
              .select("repo_id", "created_at", "event_id", F.posexplode("p.issue.labels").alias("place", "label"))
              .select("repo_id", "label", F.lit(False).alias("deleted"),
                      F.struct(F.col("created_at").alias("t"), F.lit(0).alias("delivered"), F.lit("").alias("delivery"),
                               F.col("event_id").alias("event"), (-F.col("place")).alias("place")).alias("seen")))
    return delivered.unionByName(listed).filter((F.col("repo_id") != 0) & F.col("label.id").isNotNull() & F.col("seen.t").isNotNull())


def current_labels(store: DataFrame, events: DataFrame) -> DataFrame:
    """The labels of every repository as last seen: repo_id, label_id, name, color; deleted ones drop out."""
    last = label_sightings(store, events).groupBy("repo_id", F.col("label.id").alias("label_id")).agg(
        F.max_by(F.struct("label", "deleted"), "seen").alias("last"))
    return last.filter(~F.col("last.deleted")).select("repo_id", "label_id", "last.label.name", "last.label.color")


def deployment_state(store: DataFrame) -> DataFrame:
    """Latest status of every deployment and the number of status deliveries."""
    schema = ("struct<deployment:struct<id:bigint,sha:string,environment:string>,"
              "deployment_status:struct<id:bigint,state:string,created_at:string>>")
    ds = (store.filter(F.col("event") == "deployment_status")
          .transform(J.with_parsed("q", "payload", schema))
          .select(F.col("q.deployment.id").alias("deployment_id"), "repo_id",
                  F.col("q.deployment.environment").alias("environment"), F.col("q.deployment.sha").alias("sha"),
                  F.col("q.deployment_status.state").alias("state"),
                  rfc3339(F.col("q.deployment_status.created_at")).alias("updated_at"),
                  F.col("q.deployment_status.id").alias("status_id"))
          .filter(F.col("deployment_id").isNotNull()))
    order = F.struct(F.col("updated_at").alias("t"), F.col("status_id").alias("id"))
    keep = ["repo_id", "environment", "sha", "state", "updated_at"]
    snap = F.struct(*[F.col(c).alias(c) for c in keep])
    return (ds.groupBy("deployment_id").agg(F.max_by(snap, order).alias("_s"),
                                            F.count(F.lit(1)).alias("statuses"))
            .select("deployment_id", *[F.col("_s").getField(c).alias(c) for c in keep], "statuses"))


def label_state(store: DataFrame) -> DataFrame:
    """Current labels per repository from 'label' deliveries.

    The latest delivery per label id (by received_at, then delivery id)
    decides; a label whose latest action is 'deleted' drops out.
    """
    schema = "struct<action:string,label:struct<id:bigint,name:string,color:string>>"
    labels = (store.filter(F.col("event") == "label")
              .transform(J.with_parsed("q", "payload", schema))
              .select("repo_id", "received_at", "delivery_id", F.col("q.action").alias("action"),
                      F.col("q.label.id").alias("label_id"), F.col("q.label.name").alias("name"),
                      F.col("q.label.color").alias("color"))
              .filter(F.col("label_id").isNotNull()))
    order = F.struct(F.col("received_at").alias("t"), F.col("delivery_id").alias("d"))
    keep = ["repo_id", "action", "name", "color", "received_at"]
    snap = F.struct(*[F.col(c).alias(c) for c in keep])
    latest = (labels.groupBy("label_id").agg(F.max_by(snap, order).alias("_s"))
              .select("label_id", *[F.col("_s").getField(c).alias(c) for c in keep]))
    return (latest.filter(F.col("action") != "deleted")
            .select("repo_id", "label_id", "name", "color", F.col("received_at").alias("updated_at")))
