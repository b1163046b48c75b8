"""Chunked sequence operators against plain Python on generated (made-up) rows.

The rows have one dominant key, exact copies of entries and times spread
over many hour chunks, which is where chunk stitching can go wrong.
"""

from __future__ import annotations

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaselens.operators import sequences

T0 = dt.datetime(2025, 1, 1)

row = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b"]),   # key; "hot" dominates
    st.integers(min_value=0, max_value=6 * 3600),        # seconds after T0
    st.sampled_from([1, 2, 3]),                          # value
)


def frame(spark, rows):
    data = [(i + 1, k, T0 + dt.timedelta(seconds=s), v) for i, (k, s, v) in enumerate(rows)]
    copies = data[: len(data) // 3]                       # exact copies of some entries
    return spark.createDataFrame(data + copies, "seq long, mac string, polled_at timestamp_ntz, v long")


def py_runs(rows):
    out = []
    by_key = itertools.groupby(sorted((k, T0 + dt.timedelta(seconds=s), i + 1, v)
                                      for i, (k, s, v) in enumerate(rows)), key=lambda r: r[0])
    for k, grp in by_key:
        run, prev = 0, None
        for _, t, _, v in grp:
            if prev is None or v != prev[0]:
                run += 1
                out.append([k, run, v, t, t, 0])
            out[-1][4] = t
            out[-1][5] += 1
            prev = (v,)
    return sorted(tuple(r) for r in out)


def py_sessions(rows, gap):
    out = []
    by_key = itertools.groupby(sorted((k, T0 + dt.timedelta(seconds=s), i + 1)
                                      for i, (k, s, _) in enumerate(rows)), key=lambda r: r[0])
    for k, grp in by_key:
        last = None
        for _, t, _ in grp:
            if last is None or (t - last).total_seconds() > gap:
                out.append([k, t, t, 0])
            out[-1][2] = t
            out[-1][3] += 1
            last = t
    return sorted(tuple(r) for r in out)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_runs_match_python(spark, rows):
    got = sequences.runs(frame(spark, rows), "mac", "v").select(
        "mac", "run", "v", "first_seen", "last_seen", "entries").collect()
    assert sorted(tuple(r) for r in got) == py_runs(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60), st.sampled_from([600, 1800, 7200]))
def test_sessions_match_python(spark, rows, gap):
    got = sequences.sessions(frame(spark, rows), "mac", gap).select(
        "mac", "session_start", "session_end", "observations").collect()
    assert sorted(tuple(r) for r in got) == py_sessions(rows, gap)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60), st.sampled_from([1, 3, 7, 1000]))
def test_earlier_maximum_matches_python(spark, rows, chunk):
    got = sequences.earlier_maximum(frame(spark, rows), "mac", "polled_at", chunk_size=chunk)
    got = sorted((r.seq, r._earlier_max) for r in got.collect())
    want = []
    for i, (k, s, _) in enumerate(rows):
        earlier = [T0 + dt.timedelta(seconds=s2) for j, (k2, s2, _) in enumerate(rows) if k2 == k and j < i]
        want.append((i + 1, max(earlier) if earlier else None))
    assert got == sorted(want)
