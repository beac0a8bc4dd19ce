"""Builders of small hand-made inputs for tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, line_no bigint, value string"


def envelope(eid, etype="PushEvent", repo=(1, "o/r"), actor=(10, "alice"), created="2019-01-01T10:00:00Z",
             payload=None, org=None, public=True, **extra) -> dict:
    """An event envelope as the archive stores it (values made up for tests)."""
    e = {"id": str(eid), "type": etype, "actor": {"id": actor[0], "login": actor[1]},
         "repo": {"id": repo[0], "name": repo[1], "url": "https://example.test/r"},
         "payload": payload if payload is not None else {}, "public": public, "created_at": created}
    if org is not None:
        e["org"] = {"id": org[0], "login": org[1]}
    e.update(extra)
    return e


def push(eid, n=1, ref="refs/heads/master", sha_prefix=None, **kw) -> dict:
    commits = [{"sha": f"{sha_prefix or eid}-{i}", "author": {"name": f"dev{i}", "email": "d@example.test"},
                "message": f"change {i}", "distinct": True} for i in range(n)]
    return envelope(eid, "PushEvent", payload={"push_id": eid, "size": n, "ref": ref, "head": f"h{eid}",
                                               "commits": commits}, **kw)


def lines(spark: SparkSession, rows: list) -> DataFrame:
    """Archive lines from (file_name, line_no, value) where value may be a dict."""
    data = [(f, n, v if isinstance(v, str) else json.dumps(v)) for f, n, v in rows]
    return spark.createDataFrame(data, LINE_SCHEMA)
