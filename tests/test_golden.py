"""Hand-worked cases: small device tables built here, expected rows by hand.

as_of is 2024-03-31 12:00:00: fresh means after 03-24 12:00:00 and the
one-month cut-off is 02-29 12:00:00 (a leap year clamps the day).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leaselens.operators import changes, groups, ingest, mappings, retention
from leaselens.sources.tables import DEVICES, SCHEMAS

AS_OF = "2024-03-31 12:00:00"
SENT = dt.datetime(1970, 1, 1, 0, 0, 1)


def ip(text):
    a, b, c, d = (int(x) for x in text.split("."))
    return a * 16777216 + b * 65536 + c * 256 + d


def t(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# uid, ip, hostname, display_name, lease_time, source
ROWS = [
    (1, "10.0.0.2", "laptop", None, t("2024-03-30 09:00:00"), "FW"),
    (2, "10.0.0.10", "old-phone", None, t("2024-03-28 09:00:00"), "FW"),
    (3, "10.0.0.10", "phone", "Kitchen", t("2024-03-31 08:00:00"), "FW"),
    (4, "10.0.0.10", "tablet", None, t("2024-03-30 09:00:00"), "FW"),
    (5, "10.0.0.20", "blank", None, t("2024-03-31 07:00:00"), "FW"),
    (6, "10.0.0.20", "tv", None, t("2024-03-29 07:00:00"), "FW"),
    (7, "10.0.0.30", "printer", None, SENT, "FW"),
    (8, "10.0.0.31", "blank", None, SENT, "FW"),
    (9, "10.0.0.40", None, "nas", t("2024-03-01 00:00:00"), "form"),
    (10, "10.0.0.50", "edge", None, t("2024-03-24 12:00:00"), "FW"),
    (11, "10.0.0.60", "gone", None, t("2024-02-29 11:59:59"), "FW"),
    (12, "10.0.0.61", "kept", None, t("2024-02-29 12:00:00"), "FW"),
    (13, "192.168.1.5", "cam", "Porch", t("2023-09-01 00:00:00"), "FW"),
]


def mac(uid):
    return "stnas" if uid == 9 else f"02:00:00:00:00:{uid:02x}"


@pytest.fixture(scope="module")
def devices(spark):
    rows = [(u, mac(u), None, ip(a), h, d, lt, s) for u, a, h, d, lt, s in ROWS]
    return spark.createDataFrame(rows, DEVICES)


@pytest.fixture(scope="module")
def groups_df(spark):
    return spark.createDataFrame([(1, "family", None), (2, "infra", None), (3, "empty", None)],
                                 SCHEMAS["device_groups"])


@pytest.fixture(scope="module")
def members(spark):
    rows = [(1, 1, 1), (2, 3, 1), (3, 3, 1), (4, 5, 1), (5, 7, 2), (6, 11, 2), (7, 13, 2), (8, 99, 2)]
    return spark.createDataFrame(rows, SCHEMAS["group_members"])


def uids(df):
    return sorted(r.uid for r in df.select("uid").collect())


def test_login_mappings_historic_latest_test(devices):
    assert uids(mappings.login_mappings(devices, AS_OF)) == [1, 3, 4, 7]


def test_login_mappings_per_ip(devices):
    assert uids(mappings.login_mappings(devices, AS_OF, per_ip=True)) == [1, 3, 7]


def test_preview_mappings(devices):
    assert uids(mappings.preview_mappings(devices, AS_OF)) == [1, 3, 4, 7, 8, 9]


def test_latest_mappings(devices):
    assert uids(mappings.latest_mappings(devices)) == [1, 3, 4, 7, 9, 10, 11, 12, 13]


def test_mapping_names_and_numeric_ip_order(devices):
    rows = mappings.login_mappings(devices, AS_OF).collect()
    got = {r.uid: (r.name, r.ip) for r in rows}
    assert got[3] == ("Kitchen", "10.0.0.10")
    assert got[1] == ("laptop", "10.0.0.2")


def test_superseded_leak_is_device_4(devices):
    assert uids(mappings.superseded_leaks(devices, AS_OF)) == [4]


def test_member_lists(devices, members):
    g1 = groups.group_member_list(members, devices, 1).collect()
    g2 = groups.group_member_list(members, devices, 2).collect()
    assert [r.membership_uid for r in g1] == [1, 2, 3, 4]
    assert [r.membership_uid for r in g2] == [5, 6, 7]


def test_member_candidates(devices, members):
    got = groups.member_candidates(devices, members, [1]).collect()
    assert sorted(r.uid for r in got) == [2, 4, 6, 7, 9, 10, 11, 12, 13]
    ips = [r.ip for r in got]
    assert ips[0] == "10.0.0.10" and ips[-1] == "192.168.1.5"


def test_rosters(devices, members, groups_df):
    got = {r.group_name: r.members for r in
           groups.group_rosters(groups_df, members, devices).collect()}
    assert got == {"family": ["Kitchen", "blank", "laptop"],
                   "infra": ["Porch", "gone", "printer"], "empty": []}


def test_retention(devices, members):
    removed, _, _ = retention.retention_run(devices, members, AS_OF)
    got = sorted((r.kind, r.uid) for r in removed.collect())
    assert got == [("device", 11), ("membership", 6), ("membership", 7)]


def test_retention_purge_named(devices, members):
    removed, _, _ = retention.retention_run(devices, members, AS_OF, purge_named=True)
    got = sorted((r.kind, r.uid) for r in removed.collect())
    assert got == [("device", 11), ("device", 13), ("membership", 6), ("membership", 7)]


# ------------------------------------------------------------ ingest cases

def raw(spark, rows):
    """Raw lease rows (seq, ip, mac, hostname, leasetime), made up for the test."""
    full = [(s, 1, 1, dt.datetime(2024, 3, 31), "ethernet1/2", i, m, h, lt)
            for s, i, m, h, lt in rows]
    return spark.createDataFrame(full, SCHEMAS["lease_log"])


def merged(spark, devices, rows):
    leases, rejects = ingest.normalize_leases(raw(spark, rows))
    out = ingest.merge_leases(devices, ingest.newest_lease_per_mac(leases))
    return {r.mac: r for r in out.collect()}, rejects


def test_newer_lease_updates_and_keeps_name(spark, devices):
    got, _ = merged(spark, devices, [(1, "10.0.0.99", mac(3), None, "Sun Mar 31 11:00:00 2024\n")])
    r = got[mac(3)]
    assert (r.ip_num, r.hostname, r.display_name, r.uid) == (ip("10.0.0.99"), "blank", "Kitchen", 3)
    assert r.lease_time == t("2024-03-31 11:00:00")


def test_same_or_older_time_changes_nothing(spark, devices):
    got, _ = merged(spark, devices, [(1, "10.0.0.98", mac(1), "x", "Sat Mar 30 09:00:00 2024\n")])
    assert got[mac(1)].ip_num == ip("10.0.0.2")


def test_reservation_never_overwrites(spark, devices):
    got, _ = merged(spark, devices, [(1, "10.0.0.97", mac(7), "printer", None)])
    assert got[mac(7)].ip_num == ip("10.0.0.30")


def test_dated_lease_overwrites_reservation(spark, devices):
    got, _ = merged(spark, devices, [(1, "10.0.0.96", mac(7), "printer", "Mon Jan  1 00:00:00 2024")])
    assert got[mac(7)].ip_num == ip("10.0.0.96")


def test_upper_case_mac_matches(spark, devices):
    got, _ = merged(spark, devices, [(1, "10.0.0.95", mac(10).upper() + " ", "edge",
                                      "Sun Mar 31 10:00:00 2024\n")])
    assert got[mac(10)].ip_num == ip("10.0.0.95")
    assert len(got) == 13


def test_new_mac_twice_keeps_lower_seq(spark, devices):
    rows = [(5, "10.0.0.71", "aa:bb:cc:00:00:01", "second", "Sun Mar 31 10:00:00 2024"),
            (4, "10.0.0.70", "AA:BB:CC:00:00:01", "first", "Sun Mar 31 10:00:00 2024")]
    got, _ = merged(spark, devices, rows)
    r = got["aa:bb:cc:00:00:01"]
    assert (r.hostname, r.source, r.vendor) == ("first", "FW", None)
    assert r.uid > 13


def test_two_entries_without_mac_make_one_blank_row(spark, devices):
    rows = [(1, "10.0.0.80", None, "a", "Sun Mar 31 10:00:00 2024"),
            (2, "10.0.0.81", "", "b", "Sun Mar 31 10:00:01 2024")]
    got, _ = merged(spark, devices, rows)
    assert got["blank"].ip_num == ip("10.0.0.81")


def test_bad_rows_are_rejected_with_reason(spark, devices):
    rows = [(1, None, "aa:00:00:00:00:01", "a", "Sun Mar 31 10:00:00 2024"),
            (2, "10.0.0.256", "aa:00:00:00:00:02", "a", "Sun Mar 31 10:00:00 2024"),
            (3, "10.0.0.5", "aa:00:00:00:00:03", "a", "soon"),
            (4, "10.0.0.5", "aa:00:00:00:00:04", "a", ""),
            (5, " 10.0.0.5 ", "aa:00:00:00:00:05", "a", "Thu Feb 30 10:00:00 2024")]
    _, rejects = merged(spark, devices, rows)
    got = sorted((r.seq, r.reason) for r in rejects.collect())
    assert got == [(1, "bad_ip"), (2, "bad_ip"), (3, "bad_time"), (4, "bad_time"), (5, "bad_time")]


def test_merge_is_idempotent(spark, devices):
    rows = [(1, "10.0.0.99", mac(3), None, "Sun Mar 31 11:00:00 2024\n"),
            (2, "10.0.0.70", "aa:bb:cc:00:00:01", "new", "Sun Mar 31 10:00:00 2024")]
    leases, _ = ingest.normalize_leases(raw(spark, rows))
    newest = ingest.newest_lease_per_mac(leases)
    once = ingest.merge_leases(devices, newest)
    once = spark.createDataFrame(once.collect(), DEVICES)
    twice = ingest.merge_leases(once, newest)
    assert sorted(once.collect()) == sorted(twice.collect())


# ------------------------------------------------------------ change cases

def test_rename_to_empty_counts_as_named(spark, devices):
    # a rename submission made up for the test
    ch = spark.createDataFrame([(1, "rename", 5, "", None, None, dt.datetime(2024, 3, 31))],
                               SCHEMAS["device_changes"])
    out = changes.rename_devices(devices, ch)
    assert uids(mappings.login_mappings(out, AS_OF).where(F.col("name") == "")) == [5]


def test_validate_device_changes(spark):
    # form submissions made up for the test
    rows = [(1, "add_static", None, "x" * 51, "10.0.0.1", None),   # name too long
            (2, "add_static", None, "ok", "10.0.0.300", None),     # bad address
            (3, "edit_static", None, "", "bad", None),             # uid checked first
            (4, "rename", 3, "", None, None),                      # any text passes
            (5, "add_static", None, "ok", " 10.0.0.1 ", None)]     # trimmed address
    ch = spark.createDataFrame([r + (dt.datetime(2024, 3, 31),) for r in rows],
                               SCHEMAS["device_changes"])
    got = sorted(tuple(r) for r in changes.validate_device_changes(ch).collect())
    assert got == [(1, "add_static", False, "bad_name"), (2, "add_static", False, "bad_ip"),
                   (3, "edit_static", False, "no_uid"), (4, "rename", True, None),
                   (5, "add_static", True, None)]


def test_candidates_ignore_memberships_without_device(spark, devices, members):
    # a membership without a device, made up for the test
    extra = spark.createDataFrame([(50, None, 1)], SCHEMAS["group_members"])
    got = groups.member_candidates(devices, members.unionByName(extra), [1]).collect()
    assert sorted(r.uid for r in got) == [2, 4, 6, 7, 9, 10, 11, 12, 13]


def test_guarded_delete_cascades_even_when_guard_misses(spark, devices, members):
    # delete requests made up for the test: uid 3 with a wrong host name,
    # uid 1 with the right one (case and trailing blanks ignored)
    rows = [(1, "delete_dhcp", 3, None, None, "not-phone", dt.datetime(2024, 3, 31)),
            (2, "delete_dhcp", 1, None, None, "LAPTOP  ", dt.datetime(2024, 3, 31))]
    ch = spark.createDataFrame(rows, SCHEMAS["device_changes"])
    removed, devs, mems = changes.delete_dhcp_devices(devices, members, ch)
    got = sorted((r.kind, r.uid) for r in removed.collect())
    assert got == [("device", 1), ("membership", 1), ("membership", 2), ("membership", 3)]
    assert devs.count() == 12 and mems.count() == 5


def test_static_delete_needs_name_and_address(spark, devices, members):
    # delete requests made up for the test
    rows = [(1, "delete_static", 9, "NAS", " 10.0.0.40 ", None, dt.datetime(2024, 3, 31)),
            (2, "delete_static", 13, "Porch", "10.0.0.1", None, dt.datetime(2024, 3, 31))]
    ch = spark.createDataFrame(rows, SCHEMAS["device_changes"])
    removed, _, _ = changes.delete_static_devices(devices, members, ch)
    got = sorted((r.kind, r.uid) for r in removed.collect())
    assert got == [("device", 9), ("membership", 7)]
