"""Streaming jobs equal their batch results for any split and after a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from leaselens.operators import history, ingest, status
from leaselens.sources.responses import read_system_responses
from leaselens.sources.tables import SCHEMAS, read_table
from leaselens.streaming import jobs as streams
from leaselens.streaming import replay
from leaselens.streaming.replay import stage_as_stream

from conftest import canon, rows_of, tables_dir

FOLDER = "sf0.001"


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def batch_merge(spark, path):
    leases, _ = ingest.normalize_leases(read_table(spark, path, "lease_log"))
    return ingest.merge_leases(read_table(spark, path, "devices"),
                               ingest.newest_lease_per_mac(leases),
                               read_table(spark, path, "group_members"))


def apart_from_new_uids(devices, stored):
    """Rows of ``devices``; a uid that ``stored`` lacks was made up on the way and counts as null."""
    known = {r["uid"] for r in stored.select("uid").collect()}
    rows = devices.collect()
    assert len({r["uid"] for r in rows}) == len(rows)
    return canon((r["uid"] if r["uid"] in known else None, *r[1:]) for r in rows)


@pytest.mark.parametrize("parts,files_per_batch", [(1, 1), (5, 1), (5, 2)])
def test_merge_stream_any_split(spark, parts, files_per_batch):
    path = tables_dir(FOLDER)
    root = scratch()
    src = stage_as_stream(read_table(spark, path, "lease_log"), "seq", f"{root}/src", parts)
    out = streams.merge_leases_stream(
        spark, src, read_table(spark, path, "devices"), read_table(spark, path, "group_members"),
        f"{root}/work", f"{root}/cp", files_per_batch)
    stored = read_table(spark, path, "devices")
    assert apart_from_new_uids(out, stored) == apart_from_new_uids(batch_merge(spark, path), stored)
    snapshots = spark.read.parquet(f"{root}/work/devices/*/*")
    assert snapshots.groupBy("mac").agg(F.count_distinct("uid").alias("n")).where("n > 1").count() == 0


def test_merge_stream_restart_from_checkpoint(spark):
    path = tables_dir(FOLDER)
    log = read_table(spark, path, "lease_log")
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    root = scratch()
    devices, members = read_table(spark, path, "devices"), read_table(spark, path, "group_members")
    stage_as_stream(log.where(F.col("seq") <= mid), "seq", f"{root}/src", 2)
    streams.merge_leases_stream(spark, f"{root}/src", devices, members, f"{root}/work", f"{root}/cp")
    # the stream stops; more of the log arrives; the same query resumes
    stage_as_stream(log.where(F.col("seq") > mid), "seq", f"{root}/src", 2)
    out = streams.merge_leases_stream(spark, f"{root}/src", devices, members,
                                      f"{root}/work", f"{root}/cp")
    assert apart_from_new_uids(out, devices) == apart_from_new_uids(batch_merge(spark, path), devices)


def test_hourly_and_sessions_streams(spark):
    path = tables_dir(FOLDER)
    log = read_table(spark, path, "lease_log")
    root = scratch()
    src = stage_as_stream(log, "seq", f"{root}/src", 3)
    typed = ingest.typed_leases(log)
    hourly = streams.active_devices_hourly_stream(spark, src, f"{root}/w1", f"{root}/c1")
    assert rows_of(hourly) == rows_of(history.active_devices_hourly(typed))
    sess = streams.presence_sessions_stream(spark, src, f"{root}/w2", f"{root}/c2")
    assert rows_of(sess) == rows_of(history.device_presence_sessions(typed))


def test_status_stream(spark):
    path = tables_dir("sf0.01")
    reports = read_table(spark, path, "system_responses")
    root = scratch()
    src = stage_as_stream(reports, "report_id", f"{root}/src", 3)
    got = streams.firewall_status_stream(spark, src, read_table(spark, path, "firewall_status"),
                                         f"{root}/w", f"{root}/c")
    want = status.refresh_firewall_status(read_table(spark, path, "firewall_status"),
                                          read_system_responses(reports))
    assert rows_of(got) == rows_of(want)


def test_response_stream_split_invariant(spark):
    path = tables_dir("sf0.01")
    resp = read_table(spark, path, "lease_responses")
    args = [read_table(spark, path, n) for n in ("devices", "group_members", "oui_registry")]
    results = []
    for parts in (1, 4):
        root = scratch()
        src = stage_as_stream(resp, "response_id", f"{root}/src", parts)
        results.append(rows_of(streams.sync_responses_stream(
            spark, src, *args, f"{root}/w", f"{root}/c").drop("uid")))
    assert results[0] == results[1]
    macs = [r[0] for r in results[0]]
    assert len(macs) == len({m.rstrip(" ").lower() for m in macs})


def test_hourly_counts_are_read_without_a_join(spark, tmp_path):
    """Of a count that several batches changed, the last one holds."""
    one = spark.createDataFrame([(i, 1, 1, dt.datetime(2025, 1, 1, 9, i), "e", "10.0.0.1", f"m{i % 2}", "pc", None)
                                 for i in range(6)], SCHEMAS["lease_log"])
    for part in ("seq < 3", "seq >= 2"):  # seq 2 arrives twice
        one.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = streams.active_devices_hourly_stream(spark, f"{tmp_path}/in", f"{tmp_path}/state", f"{tmp_path}/cp")
    assert [tuple(r) for r in got.collect()] == [(dt.datetime(2025, 1, 1, 9), "e", 2, 6)]
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_a_replayed_range_is_dealt_over_files(spark, tmp_path, monkeypatch):
    """A range that lies in one file of the table is written as several, so several tasks read it."""
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    replay.replay_ranges(spark.range(100).coalesce(1), "id", f"{tmp_path}/out", lambda: None, parts=2)
    files = spark.read.parquet(f"{tmp_path}/out").groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in files] == [10] * 10


def test_a_batch_keeps_its_rejects_and_one_lease_per_mac(spark):
    when = "Wed Jan  1 09:0{}:00 2025"
    made_up = [(1, "10.0.0.1", "m1", 1), (2, "10.0.0.2", "m1", 2), (3, "10.0.0.3", "m1", 2), (4, "10.0.0.4", "m2", 0),
               (5, "none", "m1", 3), (5, "none", "m1", 3), (6, None, None, 3)]
    log = spark.createDataFrame([(seq, 1, 1, dt.datetime(2025, 1, 1), "e", ip, mac, "pc", when.format(minute))
                                 for seq, ip, mac, minute in made_up], SCHEMAS["lease_log"])
    leases, rejects = ingest.split_classified(ingest.newest_and_rejected(ingest.classified_rows(log)))
    assert sorted(r["seq"] for r in leases.collect()) == [2, 4]
    assert sorted(r["seq"] for r in rejects.collect()) == [5, 5, 6]
