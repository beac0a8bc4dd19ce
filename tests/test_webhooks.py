"""Webhook payload extraction, signature checks, typing and timestamps."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

import pytest

from forgelake.operators import webhooks as W
from forgelake.operators.envelope import event_store
from tests.rows import envelope, lines

SCHEMA = "delivery_id string, event string, content_type string, signature string, body binary, received_at timestamp"
T0 = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
# A test key and body, with the signatures published for them.
KEY = "0123456789abcdef"
BODY = b'{"yo":true}'
FORM = b"payload=%7B%22yo%22%3Atrue%7D"


def deliveries(spark, rows):
    full = [(r[0], r[1], r[2], r[3], bytearray(r[4]), T0 + dt.timedelta(seconds=r[5] if len(r) > 5 else 0))
            for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def statuses(spark, rows, secret=KEY):
    out = W.webhook_verify(deliveries(spark, rows), secret).orderBy("delivery_id").collect()
    return [(r["status"], r["algorithm"]) for r in out]


def test_published_signature_vectors(spark):
    sha512 = hmac.new(KEY.encode(), BODY, hashlib.sha512).hexdigest()
    rows = [
        ("a", "ping", "application/json", "sha1=126f2c800419c60137ce748d7672e77b65cf16d6", BODY),
        ("b", "ping", "application/json",
         "sha256=b1f8020f5b4cd42042f807dd939015c4a418bc1ff7f604dd55b0a19b5d953d9b", BODY),
        ("c", "ping", "application/json", "sha512=" + sha512, BODY),
        ("d", "ping", "application/x-www-form-urlencoded", "sha1=3374ef144403e8035423b23b02e2c9d7a4c50368", FORM),
        ("e", "ping", "application/json", "SHA1=126F2C800419C60137CE748D7672E77B65CF16D6", BODY),
        ("f", "ping", "application/json", "sha1=126F2C800419C60137CE748D7672E77B65CF16D6", BODY),
    ]
    assert statuses(spark, rows) == [("ok", "sha1"), ("ok", "sha256"), ("ok", "sha512"), ("ok", "sha1"),
                                     ("unknown_algorithm", None), ("ok", "sha1")]


def test_signature_failures(spark):
    rows = [
        ("a", "ping", "application/json", None, BODY),
        ("b", "ping", "application/json", "", BODY),
        ("c", "ping", "application/json", "yo", BODY),
        ("d", "ping", "application/json", "sha1=yo", BODY),
        ("e", "ping", "application/json", "sha1=012345", BODY),
        ("f", "ping", "application/json", "md5=00", BODY),
        ("g", "ping", "application/json", "sha1=126f2c800419c60137ce748d7672e77b65cf16d6", b'{"yo":false}'),
        ("h", "ping", "application/json", "sha1=abc", BODY),
    ]
    assert statuses(spark, rows) == [("missing", None), ("missing", None), ("malformed", None),
                                     ("bad_hex", "sha1"), ("mismatch", "sha1"), ("unknown_algorithm", None),
                                     ("mismatch", "sha1"), ("bad_hex", "sha1")]


def test_empty_secret_accepts_everything(spark):
    rows = [("a", "ping", "application/json", None, BODY), ("b", "ping", "application/json", "yo", BODY)]
    assert [s for s, _ in statuses(spark, rows, secret="")] == ["ok", "ok"]


def test_payload_by_exact_content_type(spark):
    rows = [
        ("a", "ping", "application/json", None, BODY),
        ("b", "ping", "application/x-www-form-urlencoded", None, FORM),
        ("c", "ping", "application/x-www-form-urlencoded", None, b"other=1&payload=a+b%21&payload=second"),
        ("d", "ping", "application/x-www-form-urlencoded", None, b"other=1"),
        ("e", "ping", "application/x-www-form-urlencoded", None, b"payload=%zz"),
        ("f", "ping", "APPLICATION/JSON", None, BODY),
        ("g", "ping", "application/json; charset=utf-8", None, BODY),
        ("h", "ping", None, None, BODY),
    ]
    out = W.webhook_payloads(deliveries(spark, rows)).orderBy("delivery_id").collect()
    assert [(r["status"], r["payload"]) for r in out] == [
        ("ok", '{"yo":true}'), ("ok", '{"yo":true}'), ("ok", "a b!"), ("ok", ""), ("bad_form", None),
        ("unsupported_content_type", None), ("unsupported_content_type", None), ("unsupported_content_type", None)]


def test_event_names_map_exactly(spark):
    rows = [("a", "pull_request_review", "application/json", None, BODY),
            ("b", "Push", "application/json", None, BODY),
            ("c", "check_run", "application/json", None, b"[1]"),
            ("d", None, "application/json", None, BODY)]
    out = W.webhook_events(W.webhook_payloads(deliveries(spark, rows))).orderBy("delivery_id").collect()
    assert [(r["event_type"], r["accepted"]) for r in out] == [
        ("PullRequestReviewEvent", True), (None, False), ("CheckRunEvent", False), (None, False)]
    assert len(W.KNOWN_EVENTS) == 40 and len(W.known_event_types()) == 41


def sign(body: bytes, secret: str = "s3cret") -> str:
    return "sha256=" + hmac.new(secret.encode(), body, hashlib.sha256).hexdigest()


def test_store_keeps_earliest_copy_and_quarantines_the_rest(spark):
    good = b'{"action":"created","repository":{"id":7},"sender":{"login":"u"}}'
    rows = [("a", "star", "application/json", sign(good), good, 10),
            ("a", "star", "application/json", sign(good), good, 5),
            ("b", "star", "application/json", sign(good), good + b" ", 1),
            ("c", "unknown_thing", "application/json", sign(good), good, 1),
            ("d", "star", "text/plain", sign(good), good, 1)]
    store = W.webhook_store(deliveries(spark, rows), "s3cret").collect()
    assert [(r["delivery_id"], r["repo_id"], r["sender_login"]) for r in store] == [("a", 7, "u")]
    assert store[0]["received_at"] == dt.datetime(2019, 1, 1, 0, 0, 5)
    rejected = {r["delivery_id"]: r["reason"] for r in W.rejected_deliveries(deliveries(spark, rows), "s3cret").collect()}
    assert rejected == {"b": "mismatch", "c": "unknown_event", "d": "unsupported_content_type"}


def test_a_second_load_stores_nothing_again(spark, tmp_dir):
    good = b'{"action":"created","repository":{"id":7},"sender":{"login":"u"}}'
    rows = deliveries(spark, [("a", "star", "application/json", sign(good), good), ("b", "star", "text/plain", sign(good), good),
                              (None, "star", "text/plain", sign(good), good)])
    rows = rows.union(rows.selectExpr("'c'", "event", "'text/plain'", "signature", "body", "null").limit(1))
    for _ in range(2):
        W.store_deliveries(rows, "s3cret", f"{tmp_dir}/hooks")
    stored = [sorted(str(r[0]) for r in spark.read.parquet(f"{tmp_dir}/hooks/{part}").collect()) for part in ("accepted", "rejected")]
    assert stored == [["a"], ["None", "b", "c"]]


@pytest.mark.parametrize("value, expected", [
    ('"2006-01-02T15:04:05Z"', dt.datetime(2006, 1, 2, 15, 4, 5)),
    ('"2006-01-02T15:04:05.000Z"', dt.datetime(2006, 1, 2, 15, 4, 5)),
    ("1136214245", dt.datetime(2006, 1, 2, 15, 4, 5)),
    ("0", dt.datetime(1970, 1, 1)),
    ('"0001-01-01T00:00:00Z"', dt.datetime(1, 1, 1)),
    ('"asdf"', None), ('"1136214245"', None), ("null", None), ("true", None),
    ("253402300800", None), ("1546300800000000000", None), ("-9223372036854775808", None), ("99999999999999999999999", None), ("1e400", None),
])
def test_flex_timestamps(spark, value, expected):
    body = ('{"repository": {"pushed_at": %s}}' % value).encode()
    out = W.flex_timestamps(W.webhook_payloads(deliveries(spark, [("a", "push", "application/json", None, body)])))
    from pyspark.sql import functions as F
    got = out.select(F.unix_seconds("repo_pushed_at").alias("s")).collect()[0]["s"]
    if expected is None:
        assert got is None
    else:
        assert got == int((expected.replace(tzinfo=dt.timezone.utc)
                           - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds())


def test_label_state_latest_delivery_decides(spark):
    schema = "delivery_id string, event string, event_type string, received_at timestamp, repo_id bigint, sender_login string, payload string"
    t = lambda s: T0 + dt.timedelta(seconds=s)
    store = spark.createDataFrame([
        ("a", "label", "LabelEvent", t(1), 1, "u", '{"action":"created","label":{"id":1,"name":"bug","color":"red"}}'),
        ("b", "label", "LabelEvent", t(2), 1, "u", '{"action":"edited","label":{"id":1,"name":"defect","color":"red"}}'),
        ("c", "label", "LabelEvent", t(1), 1, "u", '{"action":"created","label":{"id":2,"name":"x","color":"blue"}}'),
        ("d", "label", "LabelEvent", t(3), 1, "u", '{"action":"deleted","label":{"id":2,"name":"x","color":"blue"}}'),
    ], schema)
    assert [(r["label_id"], r["name"]) for r in W.label_state(store).collect()] == [(1, "defect")]


def test_file_history_counts_a_commit_once_and_reads_both_time_forms(spark):
    def push(day, delivery, *commits):
        return (delivery, "push", 1, dt.datetime(2019, 1, day, tzinfo=dt.timezone.utc), json.dumps({"commits": commits}))

    store = spark.createDataFrame([
        push(2, "d2", {"id": "s1", "timestamp": 1546300800, "added": ["late"]}),
        push(1, "d1", {"id": "s1", "timestamp": 1546300800, "added": ["a", "a"], "modified": None, "author": {"name": " Ann "}},
             {"id": "s2", "timestamp": "2019-01-01T02:00:00+01:00", "modified": ["a"], "removed": ["b"]},
             {"id": "s3", "timestamp": "1546300800", "modified": ["a", None]}, {"id": None, "added": ["a"]}),
        push(3, "d3")], "delivery_id string, event string, repo_id bigint, received_at timestamp, payload string")
    out = sorted((r["path"], r["position"], r["sha"], r["change"], r["author_name"], r["committed_at"] is None)
                 for r in W.file_history(store).collect())
    assert out == [("a", 1, "s2", "modified", None, False), ("a", 2, "s1", "added", " Ann ", False),
                   ("a", 3, "s3", "modified", None, True), ("b", 1, "s2", "removed", None, False)]


def test_latest_check_run_by_completion_then_id(spark):
    def run(i, name, status, done):  # made up for the test
        body = {"check_run": {"id": i, "head_sha": "s", "name": name, "status": status, "conclusion": None, "completed_at": done}}
        return ("check_run", 7, json.dumps(body), i)

    store = spark.createDataFrame(
        [run(1, "build", "completed", "2024-01-02T00:00:00Z"), run(2, "build", "completed", "2024-01-02T00:00:00Z"),
         run(3, "build", "queued", None), run(4, "lint", "in_progress", None), ("push", 7, "{}", 5)],
        "event string, repo_id bigint, payload string, received_at bigint")

    def latest(**options):
        return {r["name"]: r["check_run_id"] for r in W.latest_check_runs(store, **options).collect()}

    assert latest() == {"build": 2, "lint": 4}
    assert latest(name="build") == {"build": 2}
    assert latest(status="in_progress") == {"lint": 4}


def test_labels_are_as_last_seen(spark):
    """Made-up sightings: a later one wins, at the same time a delivery, then the higher id, then the earlier place."""
    def delivery(key, second, action, n, name, repo=1):
        body = json.dumps({"action": action, "label": {"id": n, "name": name, "color": "red"}, "repository": {"id": repo}})
        return key, "label", "LabelEvent", T0 + dt.timedelta(seconds=second), repo, body

    store = spark.createDataFrame([
        delivery("a", 0, "created", 1, "old"), delivery("b", 9, "deleted", 2, "gone"), delivery("c", 5, "edited", 3, "tie"),
        delivery("d", 0, "deleted", 4, "back"), delivery("e", 0, "created", 5, "nowhere", repo=0)],
        "delivery_id string, event string, event_type string, received_at timestamp, repo_id long, payload string")

    def event(eid, second, *labels):
        return envelope(eid, "IssuesEvent", created=f"2019-01-01T00:00:0{second}Z", payload={
            "issue": {"labels": [{"id": n, "name": name, "color": "blue"} for n, name in labels]}})

    events = event_store(lines(spark, [("2019-01-01-0.json.gz", i, e) for i, e in enumerate([
        event(1, 1, (1, "new"), (1, "second")), event(2, 1, (2, "alive")), event(3, 5, (3, "event")), event(4, 2, (4, "again")),
        event(6, 3, (6, "higher")), event(5, 3, (6, "lower"), (None, "no id"))])]))
    assert sorted(tuple(r) for r in W.current_labels(store, events).collect()) == [
        (1, 1, "new", "blue"), (1, 3, "tie", "red"), (1, 4, "again", "blue"), (1, 6, "higher", "blue")]
