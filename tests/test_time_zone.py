"""Results do not depend on the session time zone: days, hours and weeks are UTC."""

from __future__ import annotations

from forgelake.operators import commits as C
from forgelake.operators import stats as ST
from forgelake.plans import common
from forgelake.sources.tables import read_table


def snapshot(df):
    cols = [f"cast({c} as string) as {c}" if t == "date" else (f"unix_micros({c}) as {c}" if t == "timestamp" else c)
            for c, t in df.dtypes]
    return sorted(map(str, df.selectExpr(*cols).collect()))


def test_same_results_in_another_session_zone(spark, sf01):
    def run():
        changes = read_table(spark, sf01, "commit_changes")
        return [snapshot(C.daily_commits(common.commits(spark, sf01))), snapshot(ST.punch_card(changes)),
                snapshot(ST.code_frequency(changes))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
