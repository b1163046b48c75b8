"""apply_*_changes against a plain, one-submission-at-a-time Python model."""

from __future__ import annotations

import re

import duckdb
import pytest

from leaselens.operators import changes
from leaselens.sources.tables import read_table

from conftest import tables_dir

OCTET = r"([01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
IPV4 = re.compile(r"^" + r"\.".join([OCTET] * 4) + r"$")


def fold(s):
    return None if s is None else s.rstrip(" ").lower()


def ipnum(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\x0b\x0c")
    if not IPV4.match(t):
        return None
    a, b, c, d = (int(x) for x in t.split("."))
    return a * 16777216 + b * 65536 + c * 256 + d


def name_ok(n):
    return n is not None and 1 <= len(n) <= 50


def model_devices(devs, members, chs):
    devs = {d["uid"]: dict(d) for d in devs}
    macs = {}
    for d in devs.values():
        macs[fold(d["mac"])] = d["uid"]
    added = []
    gone_members = set()
    for c in sorted(chs, key=lambda c: c["seq"]):
        a, uid = c["action"], c["uid"]
        if a in ("edit_static", "rename", "delete_dhcp", "delete_static") and uid is None:
            continue
        if a in ("add_static", "edit_static") and not (name_ok(c["display_name"]) and ipnum(c["ip"]) is not None):
            continue
        if a == "add_static":
            k = fold("st" + c["display_name"])
            if k in macs:
                continue
            macs[k] = ("new", c["seq"])
            added.append(("st" + c["display_name"], ipnum(c["ip"]), c["display_name"], c["submitted_at"]))
        elif a in ("edit_static", "rename"):
            d = devs.get(uid)
            if d is None:
                continue
            d["display_name"] = c["display_name"]
            if a == "edit_static":
                d["ip_num"] = ipnum(c["ip"])
                d["lease_time"] = c["submitted_at"]
        else:
            for m in members:
                if m["device_uid"] == uid and m["group_uid"] not in (None, 0):
                    gone_members.add(m["uid"])
            d = devs.get(uid)
            if d is None:
                continue
            if a == "delete_dhcp":
                hit = d["hostname"] is not None and c["hostname"] is not None and fold(d["hostname"]) == fold(c["hostname"])
            else:
                hit = (d["display_name"] is not None and c["display_name"] is not None
                       and fold(d["display_name"]) == fold(c["display_name"])
                       and ipnum(c["ip"]) is not None and ipnum(c["ip"]) == d["ip_num"])
            if hit:
                del devs[uid]
                macs.pop(fold(d["mac"]), None)
    kept = sorted((d["mac"], d["ip_num"], d["hostname"], d["display_name"], d["lease_time"], d["source"])
                  for d in devs.values())
    new = sorted((m, ip, None, n, t, "form") for m, ip, n, t in added)
    return sorted(kept + new, key=repr), gone_members


def fetch(path, table):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM '{path}/{table}.parquet'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_device_changes(spark, folder):
    path = tables_dir(folder)
    want, gone = model_devices(fetch(path, "devices"), fetch(path, "group_members"),
                               fetch(path, "device_changes"))
    devs, mems, _ = changes.apply_device_changes(
        read_table(spark, path, "devices"), read_table(spark, path, "group_members"),
        read_table(spark, path, "device_changes"))
    got = sorted((tuple(r) for r in devs.select(
        "mac", "ip_num", "hostname", "display_name", "lease_time", "source").collect()), key=repr)
    assert got == want
    assert len({r.uid for r in devs.collect()}) == devs.count()
    all_m = {m["uid"] for m in fetch(path, "group_members")}
    assert {r.uid for r in mems.collect()} == all_m - gone


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_group_changes(spark, folder):
    path = tables_dir(folder)
    grps = {g["uid"]: dict(g) for g in fetch(path, "device_groups")}
    members = fetch(path, "group_members")
    added, gone = [], set()
    for c in sorted(fetch(path, "group_changes"), key=lambda c: c["seq"]):
        a = c["action"]
        if a == "add":
            if name_ok(c["group_name"]):
                added.append((c["group_name"], c["description"], c["seq"]))
        elif c["uid"] is None:
            continue
        elif a == "edit":
            if c["uid"] in grps:
                grps[c["uid"]]["description"] = c["description"]
        elif a == "delete":
            gone |= {m["uid"] for m in members
                     if m["group_uid"] == c["uid"] and m["device_uid"] not in (None, 0)}
            g = grps.get(c["uid"])
            if g and g["group_name"] is not None and c["group_name"] is not None \
                    and fold(g["group_name"]) == fold(c["group_name"]):
                del grps[c["uid"]]
    want = sorted([(g["group_name"], g["description"], None) for g in grps.values()]
                  + added, key=repr)
    out, mems, _ = changes.apply_group_changes(
        read_table(spark, path, "device_groups"), read_table(spark, path, "group_members"),
        read_table(spark, path, "group_changes"))
    got = sorted((tuple(r) for r in out.select("group_name", "description", "added_seq").collect()), key=repr)
    assert got == want
    assert {r.uid for r in mems.collect()} == {m["uid"] for m in members} - gone


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_member_changes(spark, folder):
    path = tables_dir(folder)
    dev_uids = {d["uid"] for d in fetch(path, "devices")}
    state = {m["uid"]: (m["device_uid"], m["group_uid"], None) for m in fetch(path, "group_members")}
    for c in sorted(fetch(path, "member_changes"), key=lambda c: c["seq"]):
        if c["action"] == "add":
            if c["group_uid"] is not None and c["device_uid"] in dev_uids:
                state[("new", c["seq"])] = (c["device_uid"], c["group_uid"], c["seq"])
        elif c["action"] == "remove" and c["uid"] in state:
            d = state[c["uid"]][0]
            if d not in (None, 0) and d in dev_uids:
                del state[c["uid"]]
    want = sorted(state.values(), key=repr)
    out, _ = changes.apply_member_changes(
        read_table(spark, path, "group_members"), read_table(spark, path, "devices"),
        read_table(spark, path, "member_changes"))
    got = sorted((tuple(r) for r in out.select("device_uid", "group_uid", "added_seq").collect()), key=repr)
    assert got == want
    assert out.select("uid").distinct().count() == out.count()
