"""Address blocks of groups, and distinct devices over spans of days."""

from __future__ import annotations

import datetime
import ipaddress
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from conftest import tables_dir
from leaselens.operators import address_blocks, spans_of_days
from leaselens.operators.history import not_blank
from leaselens.operators.ingest import typed_leases
from leaselens.plans import jobs
from leaselens.sources.tables import read_table, table_path

DEVICES = "uid long, ip_num long, hostname string, display_name string"
MEMBERS = "uid long, device_uid long, group_uid long"


def blocks_of(spark, held):
    """(group, block) of groups that hold the given addresses."""
    numbers = sorted({n for ns in held.values() for n in ns if n is not None}) + [None]
    devices = spark.createDataFrame([(i, n, "h", None) for i, n in enumerate(numbers)], DEVICES)
    members = spark.createDataFrame(
        [(0, numbers.index(n), g) for g, ns in held.items() for n in ns] + [(0, 10 ** 9, 1), (0, None, 1)], MEMBERS)
    found = address_blocks.group_address_blocks(members, devices).collect()
    for r in found:
        assert r["addresses"] == ipaddress.ip_network(r["block"]).num_addresses
    return sorted((str(r["group_uid"]), r["block"]) for r in found)


def test_blocks_are_the_fewest(spark):
    rng = np.random.default_rng(0)
    held = {g: [int(n) for n in 2 ** 24 * 10 + rng.integers(0, 400, 50 * (g + 1))] for g in range(9)}
    held[9] = [0, 2 ** 32 - 1, 2 ** 32 - 2, None]
    held[None] = [5, 6, 7, 7]
    want = []
    for group, numbers in held.items():
        hosts = [ipaddress.ip_network(n) for n in numbers if n is not None]
        want += [(str(group), str(b)) for b in ipaddress.collapse_addresses(hosts)]
    assert blocks_of(spark, held) == sorted(want)


def test_blocks_larger_than_a_cell(spark):
    first = 10 * 2 ** 24
    devices = spark.range(first - 1, first + 3 * 2 ** 16 + 2).select(
        F.col("id").alias("uid"), F.col("id").alias("ip_num"), F.lit("h").alias("hostname"),
        F.lit(None).cast("string").alias("display_name"))
    members = devices.select("uid", F.col("uid").alias("device_uid"), F.lit(1).alias("group_uid"))
    got = address_blocks.group_address_blocks(members, devices).select("block").collect()
    assert {r["block"] for r in got} == {"9.255.255.255/32", "10.0.0.0/15", "10.2.0.0/16", "10.3.0.0/31"}


def test_spans_count_a_device_once(spark):
    day = datetime.datetime(2025, 3, 1)
    rows = [(1, day + datetime.timedelta(days=d, hours=1), f"m{m}") for d in (0, 1, 6, 40) for m in range(d + 1)]
    rows += [(None, day, "m0"), (1, day, "blank")]
    leases = spark.createDataFrame(rows, "firewall_id long, polled_at timestamp_ntz, mac string")
    none = spark.createDataFrame([], spans_of_days.SKETCHES)
    once = spans_of_days.daily_sketches(leases, none)
    for sketches in (once, spans_of_days.daily_sketches(leases.limit(9), once)):  # repeated entries change nothing
        got = {(r[0], (r[1] - day.date()).days, r[2]): round(r[3])
               for r in spans_of_days.distinct_devices(sketches, (1, 6, 7, 41)).collect()}
        assert got == {(None, 0, n): 1 for n in (1, 6, 7, 41)} | {
            (1, d, n): d + 1 for d in (0, 1, 6, 40) for n in (1, 6, 7, 41)}
    assert spans_of_days.distinct_devices(none).count() == 0


def test_spans_continue_from_stored_sketches(spark, tmp_path):
    log = read_table(spark, tables_dir("sf0.001"), "lease_log")
    for part in (0, 1):
        log.where(F.col("seq") % 2 == part).write.parquet(table_path(f"{tmp_path}/{part}", "lease_log"))
        got = jobs.distinct_devices_any_span(spark, f"{tmp_path}/{part}", work=f"{tmp_path}/kept")
    seen = defaultdict(set)
    for r in typed_leases(log, "polled_at", "firewall_id", "mac").where(not_blank()).collect():
        seen[r["firewall_id"], r["polled_at"].date()].add(r["mac"])
    rows = got.collect()
    assert len(rows) == 3 * len(seen)
    for firewall, last, days, estimate in rows:
        exact = len(set().union(*(seen.get((firewall, last - datetime.timedelta(days=d)), ()) for d in range(days))))
        assert abs(estimate - exact) <= max(1, 0.08 * exact)
