"""Column functions: JSON access, coercion, refs matching, shard counts, entity state."""

from __future__ import annotations

from pyspark.sql import functions as F

from forgelake.functions.coerce import coerce_columns
from forgelake.functions.json import json_element, json_field, json_length
from forgelake.operators import envelope as E
from forgelake.operators import state as S
from tests.rows import envelope, lines


def test_json_field_element_and_length(spark):
    df = spark.createDataFrame([('{"a": {"b": "x"}, "c": [{"s": 1}, {"s": 2}], "n": null, "o": {"k": 1}}', 1)],
                               "j string, i int")
    row = df.select(json_field("j", "$.a.b").alias("f"), json_field("j", "$.n").alias("n"),
                    json_element("j", "$.c", F.col("i")).alias("e"), json_length("j", "$.c").alias("l"),
                    json_length("j", "$.o").alias("lo")).collect()[0]
    assert (row["f"], row["n"], row["e"], row["l"], row["lo"]) == ("x", None, '{"s":2}', 2, None)


def test_coerce_columns(spark):
    df = spark.createDataFrame([("12", "2019-01-01T00:00:00Z", "a" * 120), ("x", "2019", "b")], "id string, t string, name string")
    out = coerce_columns(df, ids=("id",), times=("t",), widths={"name": 100}).collect()
    assert out[0]["id"] == 12 and out[0]["t"] is not None and len(out[0]["name"]) == 100
    assert out[1]["id"] is None and out[1]["t"] is None


def test_matching_refs_prefers_exact_names(spark):
    refs = spark.createDataFrame([(1, "refs/heads/fix"), (1, "refs/heads/fix-2"), (2, "refs/heads/fix-a"),
                                  (2, "refs/heads/fix-b"), (3, "refs/tags/v1")], "repo_id bigint, ref string")
    out = sorted((r["repo_id"], r["ref"]) for r in S.matching_refs(refs, "refs/heads/fix").collect())
    assert out == [(1, "refs/heads/fix"), (2, "refs/heads/fix-a"), (2, "refs/heads/fix-b")]


def test_entity_state_drops_deleted_entities(spark):
    rel = lambda eid, rid, action, created: envelope(eid, "ReleaseEvent", created=created, payload={
        "action": action, "release": {"id": rid, "tag_name": f"v{rid}"}})
    events = [rel(1, 10, "published", "2019-01-01T00:00:00Z"), rel(2, 10, "deleted", "2019-01-02T00:00:00Z"),
              rel(3, 11, "published", "2019-01-01T00:00:00Z"), rel(4, 11, "edited", "2019-01-03T00:00:00Z")]
    store = E.event_store(lines(spark, [("2019-01-01-0.json.gz", i, e) for i, e in enumerate(events)]))
    out = S.entity_state(store, ["ReleaseEvent"], "release").collect()
    assert [(r["entity_id"], r["action"]) for r in out] == [(11, "edited")]
