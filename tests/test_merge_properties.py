"""Properties of the lease merge on generated (made-up) lease batches."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaselens.operators import ingest
from leaselens.sources.tables import DEVICES, SCHEMAS

MACS = ["aa:00:00:00:00:01", "AA:00:00:00:00:01 ", "aa:00:00:00:00:02", None, "aa:00:00:00:00:03"]
TIMES = [None, "Mon Mar  4 09:00:00 2024\n", "Tue Mar  5 09:00:00 2024", "Tue Mar  5 09:00:00 2024", "junk"]
IPS = ["10.0.0.1", "10.0.0.2", " 10.0.0.3 ", "10.0.0.300"]

entry = st.tuples(st.sampled_from(IPS), st.sampled_from(MACS),
                  st.sampled_from(["a", "b", None, ""]), st.sampled_from(TIMES))


def leases_df(spark, entries):
    rows = [(i + 1, 1, 1, dt.datetime(2024, 3, 6), "eth", ip, mac, host, lt)
            for i, (ip, mac, host, lt) in enumerate(entries)]
    return spark.createDataFrame(rows, SCHEMAS["lease_log"])


BASE_DEVICES = [
    (1, "aa:00:00:00:00:01", None, 167772161, "old", None, dt.datetime(2024, 3, 4, 9), "FW"),
    (2, "aa:00:00:00:00:02", "Unknown", 167772162, "blank", "Named", dt.datetime(1970, 1, 1, 0, 0, 1), "FW"),
]


def run_merge(spark, entries, devices_rows):
    devices = spark.createDataFrame(devices_rows, DEVICES)
    leases, _ = ingest.normalize_leases(leases_df(spark, entries))
    return ingest.merge_leases(devices, ingest.newest_lease_per_mac(leases))


def key(rows):
    return sorted((r.mac, r.ip_num, r.hostname, r.lease_time, r.display_name, r.vendor)
                  for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(entry, min_size=1, max_size=8), st.integers(min_value=0, max_value=8))
def test_split_merge_equals_whole_merge(spark, entries, cut):
    whole = run_merge(spark, entries, BASE_DEVICES).collect()
    first = run_merge(spark, entries[:cut], BASE_DEVICES).collect()
    rows = [tuple(r) for r in first]
    # merge the rest into the result of the first part; seq keeps counting
    devices = spark.createDataFrame(rows, DEVICES)
    rest = [(i + 1, 1, 1, dt.datetime(2024, 3, 6), "eth", ip, mac, host, lt)
            for i, (ip, mac, host, lt) in enumerate(entries) if i >= cut]
    leases, _ = ingest.normalize_leases(spark.createDataFrame(rest, SCHEMAS["lease_log"]))
    second = ingest.merge_leases(devices, ingest.newest_lease_per_mac(leases)).collect()
    assert key(second) == key(whole)
    macs = [r.mac.rstrip(" ").lower() for r in second]
    assert len(macs) == len(set(macs))
    assert len({r.uid for r in second}) == len(second)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(entry, min_size=1, max_size=8))
def test_merge_is_idempotent(spark, entries):
    once = run_merge(spark, entries, BASE_DEVICES).collect()
    twice = run_merge(spark, entries, [tuple(r) for r in once]).collect()
    assert sorted(tuple(r) for r in once) == sorted(tuple(r) for r in twice)
