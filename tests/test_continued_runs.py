"""Jobs that keep a work folder continue from what their last run left."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from leaselens.plans import jobs, monthly, sync
from leaselens.operators import ingest
from leaselens.sources.responses import response_files, response_leases
from leaselens.sources.tables import DEVICES, SCHEMAS, read_table, read_tables
from leaselens.streaming import jobs as streams

from conftest import rows_of, tables_dir


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def body(*entries):
    """A made-up poll response: (address, MAC, host name, lease time) of each lease."""
    rows = "".join(f"<entry><ip>{ip}</ip><mac>{mac}</mac><hostname>{host}</hostname><leasetime>{t}</leasetime></entry>"
                   for ip, mac, host, t in entries)
    return f'<response status="success"><result><interface name="e1">{rows}</interface></result></response>'


def small_tables(spark):
    """Three made-up months: a device appears, is named, goes stale and comes back."""
    a, b = "0a:00:00:00:00:01", "0a:00:00:00:00:02"
    saved = [
        (1, 1, dt.datetime(2025, 1, 5), "all", body(("10.0.0.1", a, "pc-a", "Sun Jan  5 09:00:00 2025"),
                                                    ("10.0.0.2", b, "pc-b", "Sun Jan  5 09:00:00 2025"))),
        (2, 1, dt.datetime(2025, 3, 5), "all", body(("10.0.0.3", a, "pc-a", "Wed Mar  5 09:00:00 2025"))),
        (3, 1, dt.datetime(2025, 4, 5), "all", body(("10.0.0.4", b, "pc-b", "Sat Apr  5 09:00:00 2025"))),
        (4, 1, dt.datetime(2025, 4, 6), "all", "<response"),
    ]
    stored = [(7, "0A:00:00:00:00:02 ", None, 1, "old-b", "Printer", dt.datetime(2024, 12, 1), "FW")]
    submitted = [(1, "delete_dhcp", 7, None, None, "pc-b", dt.datetime(2025, 3, 9)),
                 (2, "rename", 7, "Ghost", None, None, dt.datetime(2025, 4, 20)),
                 (3, "add_static", None, "door", "10.0.0.9", None, dt.datetime(2025, 4, 21))]
    return {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in {
        "lease_responses": saved, "devices": stored, "group_members": [(1, 7, 1)], "device_changes": submitted,
        "oui_registry": [("0A0000", "Acme")], "device_groups": [(1, "all", None)]}.items()}


def test_months_by_hand(spark):
    work, tables = scratch(), small_tables(spark)
    march = monthly.run_months(spark, tables, work, last=dt.datetime(2025, 3, 1)).collect()
    assert [(r["mac"], r["ip_num"], r["vendor"]) for r in march] == [("0a:00:00:00:00:01", 10 * 2 ** 24 + 3, "Acme")]
    got = {r["mac"]: r for r in monthly.run_months(spark, tables, work).collect()}
    assert set(got) == {"0a:00:00:00:00:02", "stdoor"}  # the other one is stale by the end of April
    again = got["0a:00:00:00:00:02"]  # deleted in March, so it is a new device in April
    assert again["uid"] > 7 and again["display_name"] is None and again["ip_num"] == 10 * 2 ** 24 + 4


def test_months_continue_after_a_stop(spark):
    tables = small_tables(spark)
    once, work = monthly.run_months(spark, tables, scratch()), scratch()
    monthly.run_months(spark, tables, work, last=dt.datetime(2025, 1, 1))
    resumed = monthly.run_months(spark, tables, work)
    assert rows_of(resumed.drop("uid")) == rows_of(once.drop("uid"))
    assert once.columns == DEVICES.names


def test_cycles_build_on_each_other(spark):
    tables = read_tables(spark, tables_dir("sf0.001"))
    lo, hi = tables["lease_log"].agg(F.min("seq"), F.max("seq")).first()
    early, late = (tables | {"lease_log": tables["lease_log"].where(test)} for test in
                   (F.col("seq") <= (lo + hi) // 2, F.col("seq") > (lo + hi) // 2))
    work = scratch()
    first = sync.next_cycle(spark, early, work).devices
    second = sync.next_cycle(spark, late, work).devices
    assert first.join(second, ["uid", "mac"]).count() == first.count()
    whole = sync.sync_cycle(spark, tables, scratch()).devices
    assert rows_of(second.drop("uid")) == rows_of(whole.drop("uid"))


@pytest.mark.parametrize("job,table,order", [
    (jobs.stream_merge_leases, "lease_log", "seq"), (jobs.stream_login_mappings, "lease_log", "seq"),
    (jobs.stream_active_devices_hourly, "lease_log", "seq"), (jobs.stream_presence_sessions, "lease_log", "seq"),
    (jobs.firewall_identity_timeline, "lease_log", "seq"),
    (jobs.sync_stream_responses, "lease_responses", "response_id"),
    (jobs.stream_firewall_status, "system_responses", "report_id")])
def test_streams_take_up_new_files(spark, job, table, order):
    given, folder, work = tables_dir("sf0.001"), scratch(), scratch()
    for name in ("devices", "group_members", "device_groups", "oui_registry", "firewall_status"):
        read_table(spark, given, name).write.parquet(f"{folder}/{name}.parquet")
    rows = read_table(spark, given, table)
    lo, hi = rows.agg(F.min(order), F.max(order)).first()
    for part in (F.col(order) <= (lo + hi) // 2, F.col(order) > (lo + hi) // 2):
        rows.where(part).write.mode("append").parquet(f"{folder}/{table}.parquet")
        result = job(spark, folder, work=work)
    made_up = ["uid"] if "uid" in result.columns and job is not jobs.stream_firewall_status else []
    assert rows_of(result.drop(*made_up)) == rows_of(job(spark, given).drop(*made_up))


def test_uids_stay_unique_when_the_stored_table_grows(spark):
    """Between two runs, another job stores a device under a uid that the stream had given away."""
    root, when = scratch(), "Sun Jan  5 09:00:00 2025\n"

    def arrives(seq, mac):
        row = (seq, 1, 1, dt.datetime(2025, 1, 5), "e1", f"10.0.0.{seq}", mac, f"pc{seq}", when)
        names = ["seq", "poll_id", "firewall_id", "polled_at", "interface", "ip", "mac", "hostname", "leasetime"]
        spark.createDataFrame([tuple(dict(zip(names, row, strict=True))[f.name] for f in SCHEMAS["lease_log"])],
                              SCHEMAS["lease_log"]).write.mode("append").parquet(f"{root}/log")

    def run(stored):
        devices = spark.createDataFrame(stored, DEVICES)
        members = spark.createDataFrame([], SCHEMAS["group_members"])
        out = streams.merge_leases_stream(spark, f"{root}/log", devices, members, f"{root}/work", f"{root}/cp")
        return {r["mac"]: r["uid"] for r in out.collect()}

    stored = [(7, "0a:00:00:00:00:07", None, 1, "old", None, dt.datetime(2024, 12, 1), "FW")]
    arrives(1, "0a:00:00:00:00:01")
    arrives(2, "0a:00:00:00:00:02")
    first = run(stored)
    taken = first["0a:00:00:00:00:01"]
    arrives(3, "0a:00:00:00:00:03")
    second = run([*stored, (taken, "stdoor", None, 2, None, "door", dt.datetime(2025, 1, 6), "form")])
    assert len(second) == 5 and len(set(second.values())) == 5
    assert second["stdoor"] == taken and second["0a:00:00:00:00:02"] == first["0a:00:00:00:00:02"]


def test_saved_files_merge_in_order_of_arrival(spark, tmp_path):
    import os

    mac, same = "0a:00:00:00:00:01", "Sun Jan  5 09:00:00 2025"
    for name, ip, saved in (("b.xml", "10.0.0.1", 1_000), ("a.xml", "10.0.0.2", 2_000)):
        (tmp_path / name).write_text(body((ip, mac, "pc", same)))
        os.utime(tmp_path / name, (saved, saved))
    leases, _ = ingest.normalize_leases(response_leases(response_files(spark, str(tmp_path))))
    assert ingest.newest_lease_per_mac(leases).first()["ip_num"] == 10 * 2 ** 24 + 1  # a tie goes to the first
