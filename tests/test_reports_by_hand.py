"""Reports, lookups, vendors and edits: small made-up tables, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import gzip

import pytest

from leaselens.operators import changes, contacts, past_exports, reports, timeline, vendors
from leaselens.sources.tables import DEVICES, SCHEMAS, STATUS_FIELDS

T1, T2 = dt.datetime(2025, 12, 30, 9), dt.datetime(2025, 12, 31, 9)
NET = 10 * 2 ** 24  # 10.0.0.0
OTHER = 192 * 2 ** 24 + 168 * 2 ** 16  # 192.168.0.0, above 2**31


@pytest.fixture(scope="module")
def devices(spark):
    return spark.createDataFrame([
        (1, "AA:BB:CC:10:00:01 ", None, NET + 10, "tv", None, T1, "FW"),
        (2, "aa:bb:cc:d0:00:02", None, NET + 2, "blank", "Desk", T1, "fw "),
        (3, "00:11:22:00:00:03", "Unknown", OTHER + 1, "pc", "", T1, "FW"),
        (4, "ff:ff:ff:00:00:04", None, None, "pc", None, T1, "FW"),
        (5, "stdoor", None, OTHER + 9, None, "door", T1, "form"),
        (6, "stlamp", None, NET + 9, None, "lamp", T1, "FORM"),
        (7, "no source", None, NET + 1, "x", None, T1, None),
    ], DEVICES)


def test_device_lists_are_in_numeric_address_order(devices):
    assert [tuple(r) for r in reports.static_devices(devices).collect()] == [
        (6, "stlamp", "10.0.0.9", None, "lamp", T1, "FORM"), (5, "stdoor", "192.168.0.9", None, "door", T1, "form")]
    assert [(r.uid, r.ip) for r in reports.dhcp_devices(devices).collect()] == [
        (2, "10.0.0.2"), (1, "10.0.0.10"), (3, "192.168.0.1"), (4, None)]


def test_groups_without_the_placeholder(spark):
    rows = [(10, "b", "second"), (0, "none", None), (2, "a", None)]
    assert [tuple(r) for r in reports.list_groups(spark.createDataFrame(rows, SCHEMAS["device_groups"])).collect()] == [
        (2, "a", None), (10, "b", "second")]


def test_status_as_stored(spark):
    rows = [(1, 5, *[f"{f} 1" for f in STATUS_FIELDS]), (2, None, "temp", *[None] * 12)]
    got = reports.status_report(spark.createDataFrame(rows, SCHEMAS["firewall_status"]))
    assert sorted(map(tuple, got.collect())) == rows


def test_vendors_come_from_the_longest_prefix(spark, devices):
    registry = spark.createDataFrame([
        ("AABBCC", "Registration Authority"), ("aabbccd", "Block\uff0c Ltd"), ("AABBCCD00", "Small & Co"),
        ("001122", "Never asked"), ("XYZ", "not a prefix")], SCHEMAS["oui_registry"])
    assert {r.uid for r in vendors.pending_vendors(devices).collect()} == {1, 2, 4}
    assert {r.uid: r.vendor for r in vendors.enrich_vendors(devices, registry).collect()} == {
        1: "Registration Authority", 2: "Small & Co", 3: "Unknown", 4: "Unknown", 5: None, 6: None, 7: None}
    shorter = registry.where("prefix <> 'AABBCCD00'")
    assert {r.uid: r.vendor for r in vendors.enrich_vendors(devices, shorter).collect()}[2] == "Block Ltd"


def test_lookups_return_what_submissions_target(spark, devices):
    forms = spark.createDataFrame([(1, "rename", 2, "x", None, None, T2), (2, "rename", 2, "y", None, None, T2),
                                   (3, "rename", 99, "z", None, None, T2), (4, "add_static", None, "n", "1.1.1.1", None, T2),
                                   (5, "rename", 3, "z", None, None, T2)], SCHEMAS["device_changes"])
    assert {(r.uid, r.name, r.ip) for r in reports.lookup_devices(devices, forms).collect()} == {
        (2, "Desk", "10.0.0.2"), (3, "", "192.168.0.1")}
    groups = spark.createDataFrame([(1, "a", None), (2, "b", "second")], SCHEMAS["device_groups"])
    forms = spark.createDataFrame([(1, "edit", 2, None, "d", T2), (2, "delete", 2, "b", None, T2),
                                   (3, "add", None, "c", None, T2)], SCHEMAS["group_changes"])
    assert [tuple(r) for r in reports.lookup_groups(groups, forms).collect()] == [(2, "b", "second")]
    members = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 99, 1)], SCHEMAS["group_members"])
    forms = spark.createDataFrame([(1, "remove", 2, None, None, T2), (2, "remove", 3, None, None, T2),
                                   (3, "add", None, 1, 1, T2)], SCHEMAS["member_changes"])
    got = reports.lookup_memberships(members, devices, forms).collect()
    assert [(r.uid, r.name, r.ip) for r in got] == [(2, "Desk", "10.0.0.2")]


def test_the_last_valid_edit_counts(spark, devices):
    edits = spark.createDataFrame([
        (1, "edit_static", 5, "gate", "10.0.0.7", None, T1), (2, "edit_static", 5, "porch", "10.0.0.8", None, T2),
        (3, "edit_static", 5, "", "10.0.0.9", None, T2), (4, "edit_static", 6, "lamp", "10.0.0.999", None, T2),
        (5, "rename", 6, "not an edit", None, None, T2), (6, "edit_static", 99, "gone", "10.0.0.1", None, T2),
    ], SCHEMAS["device_changes"])
    got = {r.uid: r for r in changes.edit_static_devices(devices, edits).collect()}
    assert len(got) == 7 and (got[6].display_name, got[6].ip_num, got[6].lease_time) == ("lamp", NET + 9, T1)
    assert tuple(got[5]) == (5, "stdoor", None, NET + 8, None, "porch", T2, "form")


LEASES = "seq long, polled_at timestamp_ntz, firewall_id long, interface string, mac string, ip_num long, hostname string, " \
         "lease_time timestamp_ntz"


def test_a_late_entry_corrects_a_past_export(spark, devices):
    """The second entry was polled before the third but arrived after it, and after the export of 13 January."""
    def day(d):
        return dt.datetime(2025, 1, d, 9)

    rows = [(1, day(7), 1, "e", "m1", NET + 1, "pc", day(7)), (3, day(12), 1, "e", "m1", NET + 2, "pc", day(12)),
            (2, day(14), 1, "e", "m2", NET + 3, "tv", day(14))]
    log = spark.createDataFrame(rows, LEASES)
    got = [tuple(r) for r in past_exports.export_corrections(log, log, devices, weeks=3).collect()]
    assert got == [(dt.datetime(2025, 1, 13), "m1", "pc", "10.0.0.1", "pc", "10.0.0.2")]
    assert past_exports.export_corrections(log.where("seq < 3"), log.where("seq < 3"), devices).count() == 0


def test_contacts_over_midnight_and_at_one_instant(spark, devices):
    def at(hour, minute=0):
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour, minutes=minute)

    seen = [("new", 1, [22, 23.5, 25]), ("stdoor", 1, [23, 24.5, 26]), ("stlamp", 1, [25]), ("stdoor", 2, [22, 23]),
            ("new", 2, [40]), ("00:11:22:00:00:03", 1, [21.9])]
    rows = [(i, at(h), f, "e", mac, 1, "h", at(h)) for i, (mac, f, h) in
            enumerate((m, f, h) for m, f, hours in seen for h in hours)]
    got = contacts.stranger_contacts(spark.createDataFrame(rows, LEASES), devices).collect()
    assert {tuple(r) for r in got} == {("new", "stdoor", at(23), at(25), 7200.0), ("new", "stlamp", at(25), at(25), 0.0)}


def test_mappings_are_renewed_replaced_and_forgotten(spark, devices):
    def at(minute):
        return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minute)

    seen = [(0, "m1", "pc"), (45, "m1", "pc"), (60, "m2", "blank"), (75, "m2", "tv"), (120, "m1", "pc"), (166, "m1", "pc")]
    rows = [(i, at(t), 1, "e", mac, NET + 1, host, at(0)) for i, (t, mac, host) in enumerate(seen)]
    rows.append((9, at(0), 1, "e", "m3", NET + 1, "older", at(-5)))  # the same poll, an older lease
    reports_ = timeline.address_reports(spark.createDataFrame(rows, LEASES))
    got = {tuple(r)[1:] for r in timeline.identity_timeline(reports_, devices).collect()}
    assert got == {("10.0.0.1", "pc", at(0), at(75), False), ("10.0.0.1", "tv", at(75), at(120), False),
                   ("10.0.0.1", "pc", at(120), at(165), True), ("10.0.0.1", "pc", at(166), at(211), True)}
