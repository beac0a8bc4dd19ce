"""Archives and feed pages in one store, and entity state kept by batch: every order and split gives the same."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from forgelake.operators import state as S
from forgelake.streaming.all_sources import AllSources
from forgelake.streaming.live_feed import PAGE_SCHEMA
from tests.rows import envelope, lines, push

START = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)

# Made-up events; 3 comes from both sources with other commits, 4 and 5 from the feed only.
ARCHIVES = [[push(1, 2), push(2, 1, ref="refs/heads/dev"), "not json"], [push(3, 3), push(1, 2), push(7, 1, created=None)]]
PAGES = [[push(3, 1, repo=(1, "o/old")), push(1, 2)], [push(4, 2, created="2019-01-02T00:00:00Z"), envelope(5, "WatchEvent"), push(3, 1, repo=(1, "o/old"))]]
WANT = {(1, "o/r", "2019-01-01", 5, 0), (1, "o/r", "2019-01-02", 2, 2)}


def archive(spark, i):
    return lines(spark, [(f"2019-01-01-{i}.json.gz", n, e) for n, e in enumerate(ARCHIVES[i])])


def page(spark, i):
    return spark.createDataFrame([(i, f"p{i}", START + dt.timedelta(minutes=i), None, 200, json.dumps(PAGES[i]))], PAGE_SCHEMA)


def contents(store):
    assert store.commits().count() == 9
    return {(r.repo_id, r.repo_name, str(r.day), r.num_commits, r.from_feed) for r in store.daily().collect()}, sorted(
        (r.event_id, r.source) for r in store.events().collect())


@pytest.mark.parametrize("order", ["aapp", "ppaa", "apap", "papa"])
def test_any_order_of_arrival_gives_the_archive_copy_once(spark, tmp_dir, order):
    store, seen = AllSources(spark, tmp_dir), {"a": 0, "p": 0}
    for source in order:
        i = seen[source]
        load, rows = (store.load_lines, archive) if source == "a" else (store.load_pages, page)
        load(rows(spark, i), i)
        load(rows(spark, i), i)  # a batch redone after a restart
        seen[source] += 1
    assert contents(store) == (WANT, [(1, "archive"), (2, "archive"), (3, "archive"), (4, "page"), (5, "page"), (7, "archive")])


@pytest.mark.parametrize("table", ["ids", "contributions"])
def test_batches_cut_short_are_redone(spark, tmp_dir, table):
    store = AllSources(spark, tmp_dir)

    def cut_short(source, load, rows, batch_id):
        original = source.write

        def failing(name, df, number):
            original(name, df, number)
            if name == table:
                raise RuntimeError("executor lost")  # made-up failure for the test

        source.write = failing
        with pytest.raises(RuntimeError):
            load(rows, batch_id)
        source.write = original

    # While a batch of one source is incomplete, the other source goes on.
    cut_short(store.feed, store.load_pages, page(spark, 0), 0)
    store.load_lines(archive(spark, 0), 0)
    cut_short(store.archive, store.load_lines, archive(spark, 1), 1)
    for i in range(2):
        store.load_pages(page(spark, i), i)
    store.load_lines(archive(spark, 1), 1)
    assert contents(store)[0] == WANT


def test_streams_go_on_after_restarts(spark, tmp_dir):
    store = AllSources(spark, f"{tmp_dir}/store")
    for i in range(2):
        page(spark, i).write.parquet(f"{tmp_dir}/pages/{i}")
        store.start_feed(f"{tmp_dir}/pages/*").awaitTermination()
        archive(spark, i).write.parquet(f"{tmp_dir}/archives/{i}")
        store.start_archives(f"{tmp_dir}/archives/*", files_per_trigger=100).awaitTermination()
        store = AllSources(spark, f"{tmp_dir}/store")
    assert contents(store)[0] == WANT


def entity_events():
    """Made-up issue, pull request and comment events, with late ones and deletions."""
    def issue(n, title, **more):
        return {"id": n, "number": n, "state": "open", "title": title, "labels": [], "created_at": "2019-01-01T00:00:00Z", **more}

    def at(minute):
        return f"2019-01-01T10:{minute:02}:00Z"

    events = []
    for n in range(1, 7):
        for step in range(4):
            eid = n * 10 + step
            events.append(envelope(eid, "IssuesEvent", created=at(eid % 7), payload={"action": ["opened", "edited", "deleted"][eid % 3], "issue": issue(n, f"t{eid}")}))
            events.append(envelope(eid + 100, "IssueCommentEvent", created=at(eid % 5), payload={
                "action": ["created", "deleted"][eid % 2], "issue": issue(n, f"c{eid}"), "comment": {"id": n % 4, "body": f"b{eid}"}}))
            events.append(envelope(eid + 200, "PullRequestEvent", created=at(eid % 3), payload={"action": "edited", "pull_request": issue(n + 50, f"p{eid}")}))
    return events
