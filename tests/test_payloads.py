"""Typed and untyped payloads, including the published decoding vectors."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelake.operators import envelope as E
from forgelake.operators import payloads as P
from forgelake.operators import webhooks as W
from tests.rows import envelope, lines


def store_of(spark, events):
    return E.event_store(lines(spark, [("2019-01-01-0.json.gz", i, e) for i, e in enumerate(events)]))


def test_every_event_type_has_a_schema_that_parses(spark):
    assert set(P.EVENT_PAYLOADS) == set(W.known_event_types())
    df = spark.createDataFrame([("{}",)], "t string")
    for t in P.EVENT_PAYLOADS:
        assert df.select(F.from_json("t", P.typed_schema(t, webhook=True))).collect()[0][0] is not None


def test_issue_payload_rows(spark):
    issue = {"id": 7, "number": 3, "state": "open", "title": "Fix it", "labels": [{"name": "b"}, {"name": "a"}],
             "created_at": "2019-01-01T00:00:00Z", "pull_request": {"url": "x"}}
    store = store_of(spark, [envelope(1, "IssuesEvent", payload={"action": "opened", "issue": issue}),
                             envelope(2, "IssuesEvent", payload={"action": "closed", "issue": {"id": 8, "labels": None}})])
    rows = {r["event_id"]: r for r in P.issue_payloads(store).collect()}
    assert rows[1]["label_names"] == ["b", "a"] and rows[1]["is_pull_request"] is True
    assert rows[2]["label_names"] == [] and rows[2]["is_pull_request"] is False and rows[2]["title"] is None


def test_each_type_has_its_own_table(spark, tmp_dir):
    """Made-up payloads with every field of every type, written in one pass, read back from each type's table."""
    def sample(kind):
        if hasattr(kind, "fields"):
            return {f.name: sample(f.dataType) for f in kind.fields}
        if hasattr(kind, "elementType"):
            return [sample(kind.elementType)]
        return {"bigint": 7, "boolean": True, "string": "text"}[kind.simpleString()]

    bodies = {t: sample(StructType.fromDDL(f"p {P.typed_schema(t)}")["p"].dataType) for t in P.EVENT_PAYLOADS}
    rows = [(i, t, json.dumps({**body, "unknown": 1})) for i, (t, body) in enumerate(bodies.items())]
    rows += [(90, "NewEvent", '{"a": 1}'), (91, None, None), (92, "PushEvent", None), (93, "PushEvent", "[]")]
    df = spark.createDataFrame(rows, "event_id long, event_type string, payload string")
    P.write_typed_tables(df, f"{tmp_dir}/typed", "payload")
    for i, (t, body) in enumerate(bodies.items()):
        table = P.typed_table(spark, f"{tmp_dir}/typed", t, "event_id long")
        assert table.columns == ["event_id", *body]
        assert table.where(f"event_id = {i}").first().asDict(recursive=True) == {"event_id": i, **body}
    everything = spark.read.parquet(f"{tmp_dir}/typed")
    assert everything.count() == len(rows)
    assert [r.event_id for r in everything.where("untyped IS NOT NULL").collect()] == [90]
