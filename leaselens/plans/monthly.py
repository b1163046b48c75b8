"""Months of operation, each continuing from the tables that the last one left.

A month's run merges its saved poll responses into the devices, fills in
vendors, applies the month's form submissions and removes what has gone stale by
the end of the month.  Its devices, memberships, quarantines and update document
are written to a folder of their own; a ledger then records the month as
finished.  A run that was interrupted leaves no ledger entry and is repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.functions import ts_literal
from leaselens.operators import changes, ingest, retention, vendors
from leaselens.operators.keys import assign_new_keys, max_key
from leaselens.plans.sync import export_documents
from leaselens.sources.responses import lease_response_faults, response_leases
from leaselens.sources.tables import DEVICES, read_table, table_path, write_table
from leaselens.streaming.state import SnapshotState

TABLES = ["lease_responses", "devices", "group_members", "device_changes", "oui_registry", "device_groups"]
#: ``tables`` is the run's folder below the work folder; ``highest_uid`` was ever given to a device.
LEDGER = "month timestamp_ntz, tables string, highest_uid long"


def _month(column: str) -> F.Column:
    return F.make_timestamp_ntz(F.year(column), F.month(column), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def months_with_rows(responses: DataFrame, submissions: DataFrame) -> list:
    """First instants of the months in which anything was collected or submitted."""
    seen = (responses.select(_month("received_at").alias("m"))
            .union(submissions.select(_month("submitted_at").alias("m"))).where("m is not null").distinct())
    return sorted(r["m"] for r in seen.collect())


def run_month(tables: dict[str, DataFrame], month, highest_uid: int, folder: str) -> int:
    """One month over ``tables``, written under ``folder``; the highest uid ever given.

    ``tables`` holds the devices and group_members that the last run left.
    """
    spark = tables["devices"].sparkSession
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)

    def stored(**outputs: DataFrame) -> list[DataFrame]:
        """Write tables that do not depend on each other at the same time and read them back."""
        with ThreadPoolExecutor(len(outputs)) as pool:
            paths = pool.map(lambda name: write_table(outputs[name], table_path(folder, name)), outputs)
            return [spark.read.schema(df.schema).parquet(p) for df, p in zip(outputs.values(), paths, strict=True)]

    def within(name: str, column: str) -> DataFrame:
        return tables[name].where((F.col(column) >= ts_literal(month)) & (F.col(column) < ts_literal(end)))

    responses = within("lease_responses", "received_at")
    entries, _ = stored(entries=ingest.classified_rows(response_leases(responses)),  # rejected ones with a reason
                        refused_responses=lease_response_faults(responses))
    newest = ingest.newest_lease_per_mac(ingest.split_classified(entries)[0])
    newest = assign_new_keys(newest, highest_uid, ["seq", "mac"])
    merged, = stored(merged_devices=vendors.enrich_vendors(
        ingest.merge_leases(tables["devices"], newest), tables["oui_registry"]))

    highest_uid = max(highest_uid, max_key((merged, "uid")))
    devices, members, refused = changes.apply_device_changes(
        merged, tables["group_members"], within("device_changes", "submitted_at"), base=highest_uid)
    devices, members, _ = stored(changed_devices=devices, changed_members=members, refused_submissions=refused)
    highest_uid = max(highest_uid, max_key((devices, "uid")))

    _, devices, members = retention.retention_run(devices, members, end)
    devices, members = stored(devices=devices, group_members=members)
    export_documents(devices, tables["device_groups"], members, end).select("document").write.text(
        f"{folder}/documents")
    return highest_uid


def run_months(spark: SparkSession, tables: dict[str, DataFrame], work_dir: str, last=None) -> DataFrame:
    """Devices after every month with rows, up to and including ``last`` if given.

    Months that the ledger in ``work_dir`` lists as finished are not run again;
    the next one starts from their tables.  New devices get uids above every uid
    that a table, a submission or an earlier run has used.
    """
    ledger = SnapshotState(spark, f"{work_dir}/ledger", spark.createDataFrame([], LEDGER).schema)
    done = ledger.read_latest().first()
    highest = max_key((tables["devices"], "uid"), (tables["group_members"], "device_uid"),
                      (tables["device_changes"], "uid"))

    def left_by(run) -> dict[str, DataFrame]:
        return {n: read_table(spark, f"{work_dir}/{run['tables']}", n) for n in ("devices", "group_members")}

    for month in months_with_rows(tables["lease_responses"], tables["device_changes"]):
        if (done and month <= done["month"]) or (last is not None and month > last):
            continue
        name = f"month={month:%Y-%m}/{uuid.uuid4().hex}"
        start = tables | (left_by(done) if done else {})
        used = run_month(start, month, max(highest, done["highest_uid"] if done else 0), f"{work_dir}/{name}")
        done = ledger.write(spark.createDataFrame([(month, name, used)], LEDGER), month.year * 12 + month.month).first()
    return left_by(done)["devices"] if done else tables["devices"].select(*DEVICES.names)
