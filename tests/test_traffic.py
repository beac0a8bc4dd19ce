"""Rolling unique visitors from daily summaries, against exact counts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from forgelake.operators import traffic as T


def test_windows_from_summaries_match_exact_counts(spark, tmp_dir):
    rng = random.Random(4)
    start = datetime(2018, 12, 10, tzinfo=timezone.utc)
    hits = [(rng.choice([1, 1, 1, 2]), rng.choice(["view", "clone"]), start + timedelta(hours=rng.randint(0, 900)), f"v{rng.randint(0, 2500)}")
            for _ in range(12_000)] + [(3, "view", datetime(2018, 12, 31, tzinfo=timezone.utc), "v1"), (1, "View", start, "v1")]
    schema = "repo_id long, kind string, ts timestamp, visitor string"
    # Summaries of two batches stand side by side.
    for part in (hits[::2], hits[1::2]):
        T.daily_visitors(spark.createDataFrame(part, schema)).write.mode("append").parquet(f"{tmp_dir}/days")
    first, last = date(2019, 1, 1), date(2019, 1, 14)
    got = {(r.repo_id, r.kind, r.day, r.window_days): (r["count"], r.uniques)
           for r in T.rolling_uniques(spark.read.parquet(f"{tmp_dir}/days"), first, last).collect()}
    want = {}
    for repo, kind, ts, visitor in hits[:-1]:
        for n in (7, 14):
            for i in range(n):
                day = ts.date() + timedelta(days=i)
                if first <= day <= last:
                    want.setdefault((repo, kind, day, n), []).append(visitor)
    assert got.keys() == want.keys() and (3, "view", date(2019, 1, 6), 7) in got and (3, "view", date(2019, 1, 7), 7) not in got
    for key, visitors in want.items():
        exact = len(set(visitors))
        assert got[key][0] == len(visitors) and abs(got[key][1] - exact) <= max(2, 0.05 * exact)
