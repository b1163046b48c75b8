"""Odd input, empty logs and many-file streams give defined results."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from leaselens.functions import ip_from_text
from leaselens.operators import history, ingest
from leaselens.plans import sync
from leaselens.sources import responses
from leaselens.sources.responses import lease_response_faults
from leaselens.sources.tables import SCHEMAS, read_table, read_tables
from leaselens.streaming import jobs as streams
from leaselens.streaming.replay import replay_ranges

from conftest import rows_of, tables_dir

FOLDER = "sf0.001"


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_address_ending_in_a_unicode_line_break_is_no_address(spark):
    # made-up addresses with characters that a pattern's $ would pass over
    df = spark.createDataFrame([("10.0.0.1\u0085",), ("10.0.0.1 ",), ("10.0.0.1\n",)], "ip string")
    assert [r[0] for r in df.select(ip_from_text("ip")).collect()] == [None, None, 167772161]


def test_text_or_a_second_root_after_the_response_is_malformed(spark):
    good = '<response status="success"><result></result></response>'
    bodies = [good, good + "\n<!-- end --> ", good + "tail", good + good]  # deliberately damaged
    df = spark.createDataFrame([(i, 1, None, "all", b) for i, b in enumerate(bodies)], SCHEMAS["lease_responses"])
    assert {r["response_id"] for r in lease_response_faults(df).collect()} == {2, 3}


def test_cycle_without_leases(spark):
    tables = read_tables(spark, tables_dir(FOLDER))
    tables["lease_log"] = spark.createDataFrame([], SCHEMAS["lease_log"])
    assert sync.sync_cycle(spark, tables, scratch()).devices.count() == tables["devices"].count()


def test_merge_reads_the_log_once(spark):
    t = read_tables(spark, tables_dir(FOLDER), ["lease_log", "devices", "group_members"])
    newest = ingest.newest_lease_per_mac(ingest.typed_leases(t["lease_log"]))
    plan = ingest.merge_leases(t["devices"], newest, t["group_members"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("lease_log.parquet") == 1


def test_response_ids_beyond_32_bits_keep_their_order(spark):
    body = ('<response status="success"><result><interface name="e1"><entry><ip>10.0.0.1</ip>'
            "<mac>0a:00:00:00:00:01</mac></entry></interface></result></response>")
    df = spark.createDataFrame([(i, 1, None, "all", body) for i in (2 ** 62, 3)], SCHEMAS["lease_responses"])
    seqs = {r["seq"] for r in responses.response_leases(df).collect()}
    assert seqs == {2 ** 94 + 1, 3 * 2 ** 32 + 1}


@pytest.mark.parametrize("name", ["hours", "sessions"])
def test_streams_lose_no_rows_of_a_log_in_many_shuffled_files(spark, name):
    log = read_table(spark, tables_dir(FOLDER), "lease_log").repartition(6, F.rand(1))
    typed, root = ingest.typed_leases(log), scratch()
    run = {"hours": streams.active_devices_hourly_stream, "sessions": streams.presence_sessions_stream}[name]
    want = {"hours": history.active_devices_hourly, "sessions": history.device_presence_sessions}[name](typed)
    got = replay_ranges(log, "seq", f"{root}/source", lambda: run(spark, f"{root}/source", f"{root}/work", f"{root}/cp"))
    assert rows_of(got.select(want.columns)) == rows_of(want)
