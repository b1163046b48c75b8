"""One full collection cycle, composed from the operators.

type leases -> quarantine rejects -> newest per MAC -> merge into devices ->
fill vendors -> write the devices snapshot -> refresh firewall status ->
export mappings and rosters -> write the document and request bodies.

Retention is a separate, monthly job.  Every output goes to a new folder;
later steps read the written devices snapshot, so the export sees exactly
what was persisted and a lost executor only repeats the step it was in.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from leaselens.config import DEFAULT_AS_OF
from leaselens.operators import export, groups, ingest, mappings, status, vendors
from leaselens.sources.responses import read_system_responses, system_response_faults
from leaselens.sources.tables import read_table, table_path, write_table
from leaselens.streaming.state import SnapshotState


@dataclass
class CycleOutputs:
    devices: DataFrame
    firewall_status: DataFrame
    paths: dict  # of all outputs; documents and request bodies are written in pieces


def export_documents(devices: DataFrame, device_groups: DataFrame, members: DataFrame,
                     as_of=DEFAULT_AS_OF, shards: int = 1) -> DataFrame:
    """The update document(s) for a devices table: login mappings, then rosters."""
    logins = mappings.login_mappings(devices, as_of)
    rosters = groups.rosters_by_name(device_groups, members, devices)
    return export.uid_messages(logins, rosters, shards)


def write_classified(raw: DataFrame, out_dir: str) -> str:
    """Parse the raw entries once, write them all and the rejects, with the reason, to a quarantine.

    Entries are written as they come: a folder for each value of ``rejected``
    would make every task sort its entries first, which takes memory for all of them.
    """
    path = f"{out_dir}/classified_leases"
    ingest.classified_rows(raw).write.parquet(path)
    _, rejects = read_classified(raw.sparkSession, path, raw)
    rejects.write.parquet(f"{out_dir}/quarantine")
    return path


def read_classified(spark: SparkSession, path: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed leases, rejects) of the entries ``raw``, read back from ``write_classified`` output."""
    return ingest.split_classified(spark.read.schema(ingest.classified_rows(raw).schema).parquet(path))


def sync_cycle(spark: SparkSession, tables: dict, out_dir: str, as_of=DEFAULT_AS_OF,
               shards: int = 1) -> CycleOutputs:
    """Run one cycle over ``tables`` (name -> DataFrame) and write under ``out_dir``."""
    paths = {}
    paths["classified_leases"] = write_classified(tables["lease_log"], out_dir)
    leases, _ = read_classified(spark, paths["classified_leases"], tables["lease_log"])

    newest = ingest.newest_lease_per_mac(leases)
    merged = ingest.merge_leases(tables["devices"], newest, tables["group_members"])
    enriched = vendors.enrich_vendors(merged, tables["oui_registry"])
    paths["devices"] = write_table(enriched, table_path(out_dir, "devices"))
    devices = spark.read.schema(enriched.schema).parquet(paths["devices"])

    reports = read_system_responses(tables["system_responses"])
    paths["system_faults"] = write_table(system_response_faults(tables["system_responses"]),
                                         table_path(out_dir, "system_faults"))
    refreshed = status.refresh_firewall_status(tables["firewall_status"], reports)
    paths["firewall_status"] = write_table(refreshed, table_path(out_dir, "firewall_status"))

    rosters = groups.rosters_by_name(tables["device_groups"], tables["group_members"], devices)
    logins, rosters = export.dealt(mappings.login_mappings(devices, as_of), rosters, shards)
    pieces = export.pieces(logins, rosters, list(range(shards))).persist(StorageLevel.DISK_ONLY)
    paths["documents"] = export.write_in_pieces(pieces, f"{out_dir}/documents")
    paths["request_bodies"] = export.write_in_pieces(pieces, f"{out_dir}/request_bodies", encode=True)
    pieces.unpersist()
    return CycleOutputs(
        devices=devices,
        firewall_status=spark.read.schema(refreshed.schema).parquet(paths["firewall_status"]),
        paths=paths,
    )


def next_cycle(spark: SparkSession, tables: dict, work_dir: str, as_of=DEFAULT_AS_OF,
               shards: int = 1) -> CycleOutputs:
    """``sync_cycle`` from the devices and status that the last cycle in ``work_dir`` wrote, if any."""
    ledger = SnapshotState(spark, f"{work_dir}/ledger", spark.createDataFrame([], "cycle long, tables string").schema)
    last = ledger.read_latest().first()
    if last:
        tables = tables | {n: read_table(spark, f"{work_dir}/{last['tables']}", n)
                           for n in ("devices", "firewall_status")}
    cycle = last["cycle"] + 1 if last else 0
    name = f"cycle={cycle}/{uuid.uuid4().hex}"
    out = sync_cycle(spark, tables, f"{work_dir}/{name}", as_of, shards)
    ledger.write(spark.createDataFrame([(cycle, name)], "cycle long, tables string"), cycle)
    return out


# The cycle's devices: the lease merge, then vendor enrichment of the merged table.
SYNC_CYCLE_SQL = (
    f"WITH {ingest.TYPED_LEASES_CTE}, {ingest.MERGED_DEVICES_CTE}, "
    f"{vendors.enrich_cte('merged_devices')} SELECT * FROM enriched"
)

# Mappings the next push changes: login mappings before and after the merge.
MAPPING_CHANGES_SQL = (
    f"WITH {ingest.TYPED_LEASES_CTE}, {ingest.MERGED_DEVICES_CTE}, "
    f"old AS ({mappings.login_mappings_sql('devices')}), "
    f"new AS ({mappings.login_mappings_sql('merged_devices')}) "
    "SELECT coalesce(o.uid, n.uid) AS uid, "
    "CASE WHEN o.uid IS NULL THEN 'added' WHEN n.uid IS NULL THEN 'removed' ELSE 'changed' END AS change, "
    "o.name AS old_name, o.ip AS old_ip, n.name AS new_name, n.ip AS new_ip "
    "FROM old o FULL OUTER JOIN new n ON o.uid = n.uid "
    "WHERE o.uid IS NULL OR n.uid IS NULL "
    "OR o.name IS DISTINCT FROM n.name OR o.ip IS DISTINCT FROM n.ip"
)
