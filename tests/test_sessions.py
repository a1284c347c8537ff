"""Sittings that cross midnight, last for days, or end exactly at the gap."""

from __future__ import annotations

import datetime as dt

from editscope.operators.edits import edit_sessions

START = dt.datetime(2020, 2, 28, 22)


def sessions(times: list[dt.datetime], gap: dt.timedelta) -> list[tuple]:
    found: list[list] = []
    for t in sorted(times):
        if found and t - found[-1][1] <= gap:
            found[-1][1:] = [t, found[-1][2] + 1]
        else:
            found.append([t, t, 1])
    return [tuple(f) for f in found]


def test_sessions_cross_days(spark):
    minutes = [*range(0, 60 * 24 * 3, 50), 5000, 5060, 5121, 5121, 9000, 9030, 20_000, *range(30_000, 30_500, 60), 30_541]
    times = [START + dt.timedelta(minutes=m) for m in minutes]
    rows = [("N", "a", t, "T", 1) for t in times] + [("N", None, START, "T", 1), ("", "a", START, "T", 1), ("N", "a", None, "T", 1), ("M", "a", START, None, None)]
    edits = spark.createDataFrame(rows, "school string, user string, timestamp timestamp_ntz, title string, sizediff long").repartition(4)
    for gap in (1, 49, 60, 61, 24 * 60):
        found = edit_sessions(edits, f"{gap} minutes").orderBy("school", "started_at").collect()
        assert tuple(found[0]) == ("M", "a", START, START, 1, 0, None)
        assert [(r.started_at, r.ended_at, r.edits) for r in found[1:]] == sessions(times, dt.timedelta(minutes=gap))
        assert all(r.titles == 1 and r.net_change == r.edits for r in found[1:])
