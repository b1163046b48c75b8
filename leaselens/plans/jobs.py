"""One function per named job: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` with explicit schemas
and returns its result lazily.  Jobs that must also persist results (new
snapshots, documents, quarantines) write them under a fresh folder in the
cluster-shared folder named by ``spark.checkpoint.dir``.

Jobs that run again and again also take ``work``, a folder that they keep:
the next run with the same folder continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_AS_OF, new_output_dir
from leaselens.functions import ip_from_text, valid_ip_text
from leaselens.operators import (
    address_blocks, approx, asof, changes, components, contacts, export, groups, history, identities, ingest, mappings,
    past_exports, reports, retention, sites, spans_of_days, status, usage, vendors,
)
from leaselens.plans import monthly, sync
from leaselens.streaming import jobs as streams
from leaselens.streaming import replay
from leaselens.streaming.state import SnapshotState
from leaselens.sources import responses
from leaselens.sources.tables import read_table, read_tables, spread, table_path, write_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _snapshot(spark: SparkSession, job: str, tables: dict) -> dict:
    """Write each table as a new snapshot and return DataFrames that read them.

    Reading the written snapshot back cuts the lineage: later steps and the
    caller see exactly what was persisted, even if executors are lost.
    """
    out = new_output_dir(spark, job)
    result = {}
    for name, df in tables.items():
        path = write_table(df, table_path(out, name))
        result[name] = spark.read.schema(df.schema).parquet(path)
    return result


# ---------------------------------------------------------------- mappings

def newest_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest lease time per IP address over all device rows."""
    return mappings.newest_per_ip(_t(spark, tables_dir, "devices"))


def login_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-to-IP mappings exported to the firewall (historic latest test)."""
    return mappings.login_mappings(_t(spark, tables_dir, "devices"), DEFAULT_AS_OF)


def login_mappings_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export mappings with the latest test taken within each address."""
    return mappings.login_mappings(_t(spark, tables_dir, "devices"), DEFAULT_AS_OF, per_ip=True)


def preview_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admin preview: export candidates plus every static and reserved device."""
    return mappings.preview_mappings(_t(spark, tables_dir, "devices"), DEFAULT_AS_OF)


def latest_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forced-update list: named devices holding a latest time, at any age."""
    return mappings.latest_mappings(_t(spark, tables_dir, "devices"))


def superseded_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported mappings whose device no longer holds its address's newest lease."""
    return mappings.superseded_leaks(_t(spark, tables_dir, "devices"), DEFAULT_AS_OF)


def ip_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose newest lease time is held by several devices."""
    return mappings.ip_conflicts(_t(spark, tables_dir, "devices"))


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that several named devices would export."""
    return mappings.duplicate_names(_t(spark, tables_dir, "devices"))


# ---------------------------------------------------------------- ingest

def _log(spark, tables_dir):
    return spread(_t(spark, tables_dir, "lease_log"), "seq")


def _leases(spark, tables_dir):
    return ingest.normalize_leases(_log(spark, tables_dir))


def normalize_leases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed leases from the raw lease log; rejects are written to a quarantine.

    The log is parsed once: every entry is written, and the leases and the
    quarantine are both read back from that one snapshot.
    """
    raw = _log(spark, tables_dir)
    path = sync.write_classified(raw, new_output_dir(spark, "normalize_leases"))
    leases, _ = sync.read_classified(spark, path, raw)
    return leases.drop("polled_at")


def lease_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lease entries that cannot be typed, with the reason."""
    return _leases(spark, tables_dir)[1]


def newest_lease_per_mac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lease per MAC: the newest, the first seen on a tie."""
    return ingest.newest_lease_per_mac(_leases(spark, tables_dir)[0])


def merge_leases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices after the newest lease per MAC is merged in, as a new snapshot."""
    newest = ingest.newest_lease_per_mac(_leases(spark, tables_dir)[0])
    merged = ingest.merge_leases(
        _t(spark, tables_dir, "devices"), newest, _t(spark, tables_dir, "group_members")
    )
    return _snapshot(spark, "merge_leases", {"devices": merged})["devices"]


def merge_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the merge does to each MAC: inserted, updated or unchanged."""
    newest = ingest.newest_lease_per_mac(_leases(spark, tables_dir)[0])
    return ingest.merge_outcomes(_t(spark, tables_dir, "devices"), newest)


# ---------------------------------------------------------------- vendors

def pending_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected devices whose vendor was never looked up."""
    return vendors.pending_vendors(_t(spark, tables_dir, "devices"))


def enrich_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with missing vendors filled by longest MAC prefix."""
    return vendors.enrich_vendors(_t(spark, tables_dir, "devices"),
                                  _t(spark, tables_dir, "oui_registry"))


def vendor_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected devices per vendor after enrichment, with the fresh ones."""
    return vendors.vendor_mix(enrich_vendors(spark, tables_dir), DEFAULT_AS_OF)


# ---------------------------------------------------------------- reports

def static_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-entered devices with dotted addresses."""
    return reports.static_devices(_t(spark, tables_dir, "devices"))


def dhcp_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected devices with dotted addresses."""
    return reports.dhcp_devices(_t(spark, tables_dir, "devices"))


def list_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device groups without placeholders."""
    return reports.list_groups(_t(spark, tables_dir, "device_groups"))


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored firewall status rows."""
    return reports.status_report(_t(spark, tables_dir, "firewall_status"))


def lookup_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices targeted by device form submissions."""
    return reports.lookup_devices(_t(spark, tables_dir, "devices"),
                                  _t(spark, tables_dir, "device_changes"))


def lookup_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups targeted by group form submissions."""
    return reports.lookup_groups(_t(spark, tables_dir, "device_groups"),
                                 _t(spark, tables_dir, "group_changes"))


def lookup_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships targeted by remove submissions."""
    return reports.lookup_memberships(_t(spark, tables_dir, "group_members"),
                                      _t(spark, tables_dir, "devices"),
                                      _t(spark, tables_dir, "member_changes"))


# ---------------------------------------------------------------- groups

def _gmd(spark, tables_dir):
    return (_t(spark, tables_dir, "device_groups"), _t(spark, tables_dir, "group_members"),
            _t(spark, tables_dir, "devices"))


def group_member_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every group with name and IP."""
    return groups.group_member_list(_t(spark, tables_dir, "group_members"),
                                    _t(spark, tables_dir, "devices"))


def group_address_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest address blocks that cover each group's devices and nothing else."""
    return address_blocks.group_address_blocks(_t(spark, tables_dir, "group_members"), _t(spark, tables_dir, "devices"))


def member_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named devices that could be added to group 1."""
    return groups.member_candidates(_t(spark, tables_dir, "devices"),
                                    _t(spark, tables_dir, "group_members"), [1])


def group_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group with its distinct member names."""
    return groups.group_rosters(*_gmd(spark, tables_dir))


def rosters_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rosters merged across groups that share a name."""
    return groups.rosters_by_name(*_gmd(spark, tables_dir))


def roster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships, live and dangling links and distinct names per group."""
    return groups.roster_sizes(*_gmd(spark, tables_dir))


def dangling_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships with a missing device or group, or repeating a pair."""
    g, m, d = _gmd(spark, tables_dir)
    return groups.dangling_memberships(m, d, g)


# ---------------------------------------------------------------- responses, status

def read_lease_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lease entries of the saved poll responses, in document order.

    Bodies that are malformed or not successful are written, with the
    cause, to a quarantine.
    """
    saved = _t(spark, tables_dir, "lease_responses")
    _snapshot(spark, "read_lease_responses",
              {"response_faults": responses.lease_response_faults(saved)})
    return responses.read_lease_responses(saved)


def read_system_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 status fields of each usable saved system-info response."""
    return responses.read_system_responses(_t(spark, tables_dir, "system_responses"))


def refresh_firewall_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored status after each firewall takes its latest report."""
    reports_ = responses.read_system_responses(_t(spark, tables_dir, "system_responses"))
    return status.refresh_firewall_status(_t(spark, tables_dir, "firewall_status"), reports_)


# ---------------------------------------------------------------- change tables

def validate_device_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and first failing rule of each device form submission."""
    return changes.validate_device_changes(_t(spark, tables_dir, "device_changes"))


def validate_group_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and failing rule of each group form submission."""
    return changes.validate_group_changes(_t(spark, tables_dir, "group_changes"))


def add_static_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices plus accepted static adds; refused adds are quarantined."""
    out, quarantine = changes.add_static_devices(
        _t(spark, tables_dir, "devices"), _t(spark, tables_dir, "device_changes"),
        _t(spark, tables_dir, "group_members"))
    return _snapshot(spark, "add_static_devices",
                     {"devices": out, "quarantine": quarantine})["devices"]


def edit_static_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices after the latest valid static edit per uid."""
    return changes.edit_static_devices(_t(spark, tables_dir, "devices"),
                                       _t(spark, tables_dir, "device_changes"))


def rename_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices after the latest rename per uid."""
    return changes.rename_devices(_t(spark, tables_dir, "devices"),
                                  _t(spark, tables_dir, "device_changes"))


def _removal(spark, job, removed, tables: dict):
    written = _snapshot(spark, job, {"removed": removed, **tables})
    return written["removed"]


def delete_dhcp_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by guarded deletes of collected devices (devices and memberships)."""
    removed, devs, mems = changes.delete_dhcp_devices(
        _t(spark, tables_dir, "devices"), _t(spark, tables_dir, "group_members"),
        _t(spark, tables_dir, "device_changes"))
    return _removal(spark, "delete_dhcp_devices", removed,
                    {"devices": devs, "group_members": mems})


def delete_static_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by guarded deletes of hand-entered devices."""
    removed, devs, mems = changes.delete_static_devices(
        _t(spark, tables_dir, "devices"), _t(spark, tables_dir, "group_members"),
        _t(spark, tables_dir, "device_changes"))
    return _removal(spark, "delete_static_devices", removed,
                    {"devices": devs, "group_members": mems})


def add_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups plus one new group per valid add."""
    return changes.add_groups(_t(spark, tables_dir, "device_groups"),
                              _t(spark, tables_dir, "group_changes"),
                              _t(spark, tables_dir, "group_members"))


def edit_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups after the latest description edit per uid."""
    return changes.edit_groups(_t(spark, tables_dir, "device_groups"),
                               _t(spark, tables_dir, "group_changes"))


def delete_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by name-guarded group deletes (groups and memberships)."""
    removed, grps, mems = changes.delete_groups(
        _t(spark, tables_dir, "device_groups"), _t(spark, tables_dir, "group_members"),
        _t(spark, tables_dir, "group_changes"))
    return _removal(spark, "delete_groups", removed,
                    {"device_groups": grps, "group_members": mems})


def add_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships plus accepted adds; refused adds are quarantined."""
    out, quarantine = changes.add_members(
        _t(spark, tables_dir, "group_members"), _t(spark, tables_dir, "devices"),
        _t(spark, tables_dir, "member_changes"))
    return _snapshot(spark, "add_members",
                     {"group_members": out, "quarantine": quarantine})["group_members"]


def remove_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships left after removes whose device exists."""
    return changes.remove_members(_t(spark, tables_dir, "group_members"),
                                  _t(spark, tables_dir, "devices"),
                                  _t(spark, tables_dir, "member_changes"))


def apply_device_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices after every device submission is applied in order."""
    devs, mems, quarantine = changes.apply_device_changes(
        _t(spark, tables_dir, "devices"), _t(spark, tables_dir, "group_members"),
        _t(spark, tables_dir, "device_changes"))
    return _snapshot(spark, "apply_device_changes", {
        "devices": devs, "group_members": mems, "quarantine": quarantine})["devices"]


def apply_group_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups after every group submission is applied in order."""
    grps, mems, quarantine = changes.apply_group_changes(
        _t(spark, tables_dir, "device_groups"), _t(spark, tables_dir, "group_members"),
        _t(spark, tables_dir, "group_changes"))
    return _snapshot(spark, "apply_group_changes", {
        "device_groups": grps, "group_members": mems, "quarantine": quarantine})["device_groups"]


def apply_member_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships after every membership submission is applied in order."""
    mems, quarantine = changes.apply_member_changes(
        _t(spark, tables_dir, "group_members"), _t(spark, tables_dir, "devices"),
        _t(spark, tables_dir, "member_changes"))
    return _snapshot(spark, "apply_member_changes",
                     {"group_members": mems, "quarantine": quarantine})["group_members"]


# ---------------------------------------------------------------- retention

def _retention(spark, tables_dir, purge_named, job):
    removed, devs, mems = retention.retention_run(
        _t(spark, tables_dir, "devices"), _t(spark, tables_dir, "group_members"),
        DEFAULT_AS_OF, purge_named=purge_named)
    return _removal(spark, job, removed, {"devices": devs, "group_members": mems})


def retention_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by monthly retention (as the service has always run it)."""
    return _retention(spark, tables_dir, False, "retention_run")


def retention_run_purge_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by retention that also deletes long-stale named devices."""
    return _retention(spark, tables_dir, True, "retention_run_purge_named")


def expire_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier of each device retention would touch, and memberships it would lose."""
    return retention.expire_preview(_t(spark, tables_dir, "devices"),
                                    _t(spark, tables_dir, "group_members"), DEFAULT_AS_OF)


# ---------------------------------------------------------------- lease-log analytics

def _typed(spark, tables_dir, columns):
    """Accepted leases with the columns named in ``columns``; the scan reads no others."""
    return ingest.typed_leases(_log(spark, tables_dir), *columns.split())


def mac_ip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive observations of each MAC on one address."""
    return history.mac_ip_history(_typed(spark, tables_dir, "seq polled_at mac ip_num"))


def ip_holder_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which MAC held each address when."""
    return history.ip_holder_intervals(_typed(spark, tables_dir, "seq polled_at mac ip_num"))


def mac_multi_interface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs leasing on several interfaces."""
    return history.mac_multi_interface(_typed(spark, tables_dir, "seq mac interface firewall_id"))


def hostname_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs that reported several host names, first and last."""
    return history.hostname_changes(_typed(spark, tables_dir, "seq polled_at mac hostname"))


def replayed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries delivered more than once."""
    return history.replayed_entries(_t(spark, tables_dir, "lease_log"))


def late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that arrived after a newer observation of their MAC."""
    return history.late_entries(_typed(spark, tables_dir, "seq polled_at mac"))


def device_presence_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence sessions per MAC with a two-hour gap."""
    return history.device_presence_sessions(_typed(spark, tables_dir, "seq polled_at mac interface"))


def active_devices_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active devices per interface per hour."""
    return history.active_devices_hourly(_typed(spark, tables_dir, "seq polled_at mac interface"))


def new_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs first seen per day, and how many the device table lacks."""
    return history.new_devices_daily(_typed(spark, tables_dir, "polled_at mac"), _t(spark, tables_dir, "devices"))


def random_mac_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of randomized MACs per interface and month."""
    return history.random_mac_share(_typed(spark, tables_dir, "polled_at mac interface"))


def reservation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs holding firewall-side reservations."""
    return history.reservation_report(_typed(spark, tables_dir, "seq mac ip_num lease_time"))


def lease_renewal_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewal gaps per MAC."""
    return history.lease_renewal_gaps(_typed(spark, tables_dir, "seq mac lease_time interface"))


def interface_pool_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily address-pool usage per firewall interface."""
    return history.interface_pool_usage(_typed(spark, tables_dir, "seq polled_at firewall_id interface mac ip_num lease_time"))


# ---------------------------------------------------------------- as-of, components, approx

def resolve_response_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each saved response entry, the MAC the lease log last saw on its address."""
    entries = responses.read_lease_responses(_t(spark, tables_dir, "lease_responses"),
                                             with_received_at=True)
    e = entries.where(valid_ip_text("ip")).select(
        "response_id", "pos", "received_at", ip_from_text("ip").alias("ip_num"),
        ingest.normal_mac("mac").alias("entry_mac"))
    log = _typed(spark, tables_dir, "seq polled_at mac ip_num")
    r = asof.latest_before(e, log, "ip_num", "received_at", "polled_at", F.col("seq"), F.col("mac"))
    r = r.withColumnRenamed("latest", "log_mac")
    return r.select("response_id", "pos", "received_at", "ip_num", "entry_mac", "log_mac",
                    F.coalesce(F.col("log_mac") == F.col("entry_mac"), F.lit(False)).alias("agrees"))


def link_random_macs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACs linked into components by shared host names."""
    return components.link_random_macs(_typed(spark, tables_dir, "mac hostname"))


def approx_distinct_macs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct MACs per firewall and day."""
    return approx.approx_distinct_macs_daily(_typed(spark, tables_dir, "polled_at firewall_id mac"))


def distinct_devices_any_span(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Approximate distinct MACs per firewall over the 7, 30 and 90 days up to each day.

    The daily sketches are stored.  With ``work``, a folder of earlier runs, the
    log given is added to the newest ones there, so it need hold new entries only.
    """
    leases = _typed(spark, tables_dir, "polled_at firewall_id mac")
    kept = SnapshotState(spark, f"{work or new_output_dir(spark, 'distinct_devices')}/daily_sketches",
                         spans_of_days.SKETCHES)
    sketches = kept.write_next(spans_of_days.daily_sketches(leases, kept.read_latest()))
    return spans_of_days.distinct_devices(sketches)


def approx_renewal_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate renewal-gap quantiles per interface."""
    return approx.approx_renewal_gap_quantiles(_typed(spark, tables_dir, "seq mac lease_time interface"))


def approx_top_hostnames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most reported host names."""
    return approx.approx_top_hostnames(_typed(spark, tables_dir, "seq hostname"))


# ---------------------------------------------------------------- export and cycle

def _export(spark, tables_dir, shards):
    return sync.export_documents(
        _t(spark, tables_dir, "devices"), _t(spark, tables_dir, "device_groups"),
        _t(spark, tables_dir, "group_members"), DEFAULT_AS_OF, shards)


def _write_text(spark, job, df, column):
    path = new_output_dir(spark, job)
    df.select(column).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", column)


def export_update_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity update document, written as a text file."""
    docs = _export(spark, tables_dir, 1).select("document")
    return _write_text(spark, "export_update_documents", docs, "document")


def export_update_documents_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update document split into 16 shards, never splitting a roster."""
    docs = _export(spark, tables_dir, 16)
    return _snapshot(spark, "export_update_documents_sharded", {"documents": docs})["documents"]


def update_request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form-encoded request bodies of the update documents."""
    bodies = export.request_bodies(_export(spark, tables_dir, 1))
    return _write_text(spark, "update_request_bodies", bodies, "body")


def sync_cycle(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Devices at the end of one full collection cycle (all outputs written).

    With ``work`` the cycle starts from the devices and the firewall status that
    the last cycle in that folder left.
    """
    tables = {n: _t(spark, tables_dir, n) for n in (
        "devices", "group_members", "oui_registry", "system_responses",
        "firewall_status", "device_groups")}
    tables["lease_log"] = _log(spark, tables_dir)
    return sync.next_cycle(spark, tables, work or new_output_dir(spark, "sync_cycle"), DEFAULT_AS_OF).devices


def monthly_operation(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Devices after running the service month by month from saved poll responses.

    With ``work`` only the months after the last finished one are run.
    """
    return monthly.run_months(spark, read_tables(spark, tables_dir, monthly.TABLES),
                              work or new_output_dir(spark, "monthly_operation"))


# ---------------------------------------------------------------- streaming

def _streamed(spark, tables_dir, table, order_col, work, run):
    """Run a stream over a table: ``run(source folder, work folder, checkpoint)``.

    With ``work`` the stream takes the files that were added to the table since
    its last run.  Without it the whole table is replayed in arrival order.
    """
    if work:
        return run(table_path(tables_dir, table), f"{work}/state", f"{work}/checkpoint")
    root = new_output_dir(spark, f"stream_{table}")
    return replay.replay_ranges(_t(spark, tables_dir, table), order_col, f"{root}/source",
                                lambda: run(f"{root}/source", f"{root}/state", f"{root}/checkpoint"))


def stream_merge_leases(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The lease log merged into devices as a stream, batch by batch."""
    _, members, devices = _gmd(spark, tables_dir)
    return _streamed(spark, tables_dir, "lease_log", "seq", work, lambda source, state, checkpoint:
                     streams.merge_leases_stream(spark, source, devices, members, state, checkpoint, None))


def stream_login_mappings(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Login mappings kept current while the lease log streams in."""
    groups_, members, devices = _gmd(spark, tables_dir)
    return _streamed(spark, tables_dir, "lease_log", "seq", work, lambda source, state, checkpoint:
                     streams.login_mappings_stream(spark, source, devices, members, groups_, state, checkpoint, None))


def sync_stream_responses(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Devices kept merged from a stream of saved poll responses."""
    groups_, members, devices = _gmd(spark, tables_dir)
    registry = _t(spark, tables_dir, "oui_registry")
    return _streamed(spark, tables_dir, "lease_responses", "response_id", work, lambda source, state, checkpoint:
                     streams.sync_responses_stream(spark, source, devices, members, registry, state, checkpoint,
                                                   groups_, None))


def stream_active_devices_hourly(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Hourly distinct devices per interface, counted as the lease log streams in."""
    return _streamed(spark, tables_dir, "lease_log", "seq", work, lambda source, state, checkpoint:
                     streams.active_devices_hourly_stream(spark, source, state, checkpoint))


def stream_presence_sessions(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Presence sessions per MAC, kept as the lease log streams in."""
    return _streamed(spark, tables_dir, "lease_log", "seq", work, lambda source, state, checkpoint:
                     streams.presence_sessions_stream(spark, source, state, checkpoint))


def firewall_identity_timeline(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Which name each firewall held for an address and when it forgot it, as the lease log streams in."""
    devices = _t(spark, tables_dir, "devices")
    return _streamed(spark, tables_dir, "lease_log", "seq", work, lambda source, state, checkpoint:
                     streams.identity_timeline_stream(spark, source, devices, state, checkpoint, None))


def stream_firewall_status(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Firewall status kept current from a stream of system reports."""
    stored = _t(spark, tables_dir, "firewall_status")
    return _streamed(spark, tables_dir, "system_responses", "report_id", work, lambda source, state, checkpoint:
                     streams.firewall_status_stream(spark, source, stored, state, checkpoint, None))


# ---------------------------------------------------------------- export health

def static_export_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-entered devices missing from the export, with the reason."""
    return mappings.static_export_gaps(_t(spark, tables_dir, "devices"), DEFAULT_AS_OF)


def unnamed_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current devices the export skips because they have no name."""
    return mappings.unnamed_active_devices(_t(spark, tables_dir, "devices"), DEFAULT_AS_OF)


def mapping_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login mappings the next push adds, removes or changes after merging the lease log."""
    devices = _t(spark, tables_dir, "devices")
    leases, _ = _leases(spark, tables_dir)
    merged = ingest.merge_leases(devices, ingest.newest_lease_per_mac(leases),
                                 _t(spark, tables_dir, "group_members"))
    after = _snapshot(spark, "mapping_changes", {"devices": merged})["devices"]
    return mappings.mapping_changes(devices, after, DEFAULT_AS_OF)


# ---------------------------------------------------------------- use over time, identities

def firewall_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every combination of software and content versions each firewall reported, and when."""
    return status.version_history(
        responses.read_system_responses(_t(spark, tables_dir, "system_responses")))


def address_pool_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses in use per interface and hour against the size of its pool."""
    return usage.address_pool_pressure(
        _typed(spark, tables_dir, "polled_at firewall_id interface ip_num"),
        _t(spark, tables_dir, "interface_pools"))


def group_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which days, and in how many hours, each group's devices were on the network."""
    g, m, d = _gmd(spark, tables_dir)
    return usage.group_activity_daily(_typed(spark, tables_dir, "polled_at mac"), d, m, g)


def _merged_devices(spark, tables_dir, job):
    newest = ingest.newest_lease_per_mac(_leases(spark, tables_dir)[0])
    merged = ingest.merge_leases(_t(spark, tables_dir, "devices"), newest,
                                 _t(spark, tables_dir, "group_members"))
    return _snapshot(spark, job, {"devices": merged})["devices"]


def vendor_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, devices waiting for a vendor and how many the registry cannot resolve."""
    return usage.vendor_backlog_daily(
        _typed(spark, tables_dir, "polled_at mac"),
        _merged_devices(spark, tables_dir, "vendor_backlog_daily"),
        _t(spark, tables_dir, "oui_registry"))


def mapping_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name held which address at each weekly instant of the past year."""
    return past_exports.mapping_history(
        _typed(spark, tables_dir, "seq polled_at mac ip_num hostname lease_time"),
        _t(spark, tables_dir, "devices"))


def export_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and addresses of past exports that late lease entries have since corrected."""
    return past_exports.export_corrections(
        _t(spark, tables_dir, "lease_log"), _typed(spark, tables_dir, "seq polled_at mac ip_num hostname lease_time"),
        _t(spark, tables_dir, "devices"))


def site_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mappings that hold at each firewall's site.

    Also writes one update document per site, with these mappings and every roster.
    """
    leases = _typed(spark, tables_dir, "seq firewall_id interface mac ip_num hostname lease_time")
    # the newest of these few leases are these leases, so the log is parsed once
    leases = _snapshot(spark, "site_leases", {
        "leases": ingest.newest_lease_per_mac(leases, ("firewall_id",))})["leases"]
    devices = _t(spark, tables_dir, "devices")
    firewalls = [r[0] for r in leases.select("firewall_id").where("firewall_id IS NOT NULL").distinct().collect()]
    held = _snapshot(spark, "site_mappings", {
        "mappings": sites.site_mappings(leases, devices, firewalls)})["mappings"]
    rosters = groups.rosters_by_name(
        _t(spark, tables_dir, "device_groups"), _t(spark, tables_dir, "group_members"), devices)
    sites.write_site_documents(held, rosters, firewalls, new_output_dir(spark, "site_documents"))
    return held


def stranger_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which known devices each unknown one met, since when and for how long."""
    return contacts.stranger_contacts(
        _typed(spark, tables_dir, "seq polled_at firewall_id interface mac"), _t(spark, tables_dir, "devices"))


def carry_over_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and groups that devices under a new random MAC inherit.

    Also writes the devices and memberships with what was inherited.
    """
    devices = _merged_devices(spark, tables_dir, "carry_over_identities_merged")
    members = _t(spark, tables_dir, "group_members")
    heirs = _snapshot(spark, "carry_over_identities_heirs", {
        "heirs": identities.inherited_identities(devices, members)})["heirs"]
    named, joined = identities.apply_identities(devices, members, heirs)
    _snapshot(spark, "carry_over_identities", {"devices": named, "group_members": joined})
    return heirs.drop("uid")
