"""Envelope validation, rejection reasons and first-copy deduplication."""

from __future__ import annotations

import json

from forgelake.operators import envelope as E
from tests.rows import envelope, lines, push

F0 = "2019-01-01-0.json.gz"
F1 = "2019-01-01-1.json.gz"


def reasons(spark, values):
    df = lines(spark, [(F0, i, v) for i, v in enumerate(values)])
    out = E.decode_lines(df).orderBy("line_no").select("reason").collect()
    return [r["reason"] for r in out]


def test_rejection_reasons_in_check_order(spark):
    values = [
        "",                                   # empty line
        '{"id": "1", "type": "PushEvent"',    # truncated
        "<!DOCTYPE html>",                    # an error page
        "null", "[]", '"text"',
        '{"type": "PushEvent"}',              # no id
        '{"id": 12}', '{"id": "abc"}', '{"id": "12e3"}', '{"id": "1234567890123456789"}',
        '{"id": "7", "public": "true"}',
        '{"id": "8", "type": ["PushEvent"]}',
        '{"id": "9", "created_at": ""}',
        '{"id": "10", "created_at": "yesterday"}',
        '{"id": "11", "repo": {"name": "x"}}',
        '{"id": "12", "actor": "bob"}',
        '{"id": "13", "repo": null, "org": null, "created_at": null, "type": null, "public": null}',
        '{"id": "14", "created_at": "2019-01-01T23:30:00-07:00"}',
    ]
    assert reasons(spark, values) == [
        "not_json", "not_json", "not_json", "not_object", "not_object", "not_object",
        "bad_id", "bad_id", "bad_id", "bad_id", "bad_id",
        "bad_field", "bad_field", "bad_field", "bad_field", "bad_field", "bad_field",
        None, None,
    ]


def test_missing_repo_is_repo_zero_and_offsets_convert_to_utc(spark):
    e = envelope(5, created="2019-01-01T23:30:00-07:00")
    del e["repo"]
    row = E.event_store(lines(spark, [(F0, 0, e)])).collect()[0]
    assert row["repo_id"] == 0
    assert row["created_at"].strftime("%Y-%m-%d %H:%M") in ("2019-01-02 06:30",)


def test_long_line_loads_next_to_a_normal_one(spark):
    big = push(1, n=1)
    big["payload"]["commits"][0]["message"] = "x" * 70_000
    store = E.event_store(lines(spark, [(F0, 0, big), (F0, 1, push(2))]))
    assert sorted(r["event_id"] for r in store.collect()) == [1, 2]


def test_first_copy_wins_by_file_hour_then_line(spark):
    early = envelope(3, etype="WatchEvent")
    late = envelope(3, etype="ForkEvent")
    df = lines(spark, [(F1, 0, late), ("2019-01-01-10.json.gz", 0, late), (F0, 5, early), (F0, 9, late)])
    row = E.event_store(df).collect()
    assert len(row) == 1 and row[0]["type"] == "WatchEvent"
    assert json.loads(row[0]["data"]) == early


def test_hour_is_not_zero_padded_in_order(spark):
    # hour 10 sorts after hour 9 although '10' < '9' as text
    a, b = envelope(4, etype="A"), envelope(4, etype="B")
    df = lines(spark, [("2019-01-01-10.json.gz", 0, a), ("2019-01-01-9.json.gz", 0, b)])
    assert E.event_store(df).collect()[0]["type"] == "B"


def test_whole_file_twice_keeps_one_row(spark):
    rows = [(F0, i, push(i)) for i in range(3)]
    store = E.event_store(lines(spark, rows + rows))
    assert store.count() == 3


def test_rejected_plus_valid_equals_input(spark):
    values = ["", "null", json.dumps(push(1)), json.dumps(push(1)), '{"id": "x"}']
    df = lines(spark, [(F0, i, v) for i, v in enumerate(values)])
    decoded = E.decode_lines(df)
    assert decoded.count() == len(values)
    assert E.rejected_events(df).count() + E.valid_envelopes(df).count() == len(values)


def test_only_one_whole_json_value_is_accepted(spark):
    # Made-up lines: text after the value, a repeated key, an id ending in a line break.
    cases = {'{"id":"1"}{"id":"2"}': "not_json", "503 Service Unavailable": "not_json", '{"id":"1"}],[{}': "not_json",
             '{"id":"1","payload":{"a":1,"a":2}}': None, '{"id":"1\\n"}': "bad_id", ' {"id":"7"} ': None, "[1]": "not_object"}
    df = spark.createDataFrame([("2019-01-01-0.json.gz", i, v) for i, v in enumerate(cases)], "file_name string, line_no long, value string")
    assert {r["value"]: r["reason"] for r in E.decode_lines(df).collect()} == cases


def test_jobs_without_payload_do_not_shuffle_lines(spark):
    df = spark.createDataFrame([("2019-01-01-0.json.gz", 1, '{"id":"1"}')], "file_name string, line_no long, value string")
    plan = E.event_store(df).select("event_id", "repo_id")._jdf.queryExecution().optimizedPlan().toString()
    assert "data#" not in plan.split("Generate")[0]
