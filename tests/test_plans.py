"""Plan checks: no Python UDFs, pruned scans, pushed filters, partial aggregation."""

from __future__ import annotations

import pytest

from leaselens.plans import jobs

from conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = ["login_mappings", "merge_outcomes", "group_rosters", "mac_ip_history", "late_entries",
        "enrich_vendors", "retention_run", "apply_device_changes", "resolve_response_ips",
        "active_devices_hourly", "device_presence_sessions"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plans(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    text = plan_of(df)
    assert not any(n in text for n in PYTHON_NODES), text


def test_login_mappings_reads_only_needed_columns(spark):
    text = plan_of(jobs.login_mappings(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<uid:bigint,ip_num:bigint,hostname:string,display_name:string,lease_time:timestamp_ntz>" in text \
        or "vendor" not in text.split("ReadSchema")[1].split("\n")[0]


def test_newest_lease_limits_before_shuffle(spark):
    text = plan_of(jobs.newest_lease_per_mac(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_late_entries_reads_only_needed_columns(spark):
    text = plan_of(jobs.late_entries(spark, tables_dir("sf0.001")))
    schemas = {line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line}
    assert schemas == {
        "struct<seq:bigint,polled_at:timestamp_ntz,ip:string,mac:string,leasetime:string>"}


def test_static_report_pushes_filter(spark):
    from leaselens.operators import reports
    from leaselens.sources.tables import read_table

    df = read_table(spark, tables_dir("sf0.001"), "device_groups")
    text = plan_of(reports.list_groups(df))
    assert "PushedFilters: [IsNotNull(uid), GreaterThanOrEqual(uid,1)]" in text


BATCH_JOBS = [
    "login_mappings", "login_mappings_per_ip", "preview_mappings", "latest_mappings",
    "superseded_leaks", "ip_conflicts", "duplicate_names", "newest_lease_per_mac",
    "merge_outcomes", "enrich_vendors", "vendor_mix", "lookup_devices", "lookup_memberships",
    "group_member_list", "member_candidates", "group_rosters", "rosters_by_name",
    "roster_sizes", "dangling_memberships", "edit_static_devices", "rename_devices",
    "edit_groups", "remove_members", "expire_preview", "mac_ip_history", "ip_holder_intervals",
    "resolve_response_ips", "mac_multi_interface", "hostname_changes", "late_entries",
    "device_presence_sessions", "active_devices_hourly", "new_devices_daily", "random_mac_share",
    "reservation_report", "lease_renewal_gaps", "interface_pool_usage",
    "approx_distinct_macs_daily", "approx_renewal_gap_quantiles", "approx_top_hostnames",
    "static_export_gaps", "unnamed_active_devices",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_products(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_of(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, text


def test_registry_join_is_broadcast(spark):
    df = jobs.enrich_vendors(spark, tables_dir("sf0.001"))
    assert plan_of(df).count("BroadcastHashJoin") >= 3
