"""Stored firewall status, refreshed from the latest system report.

For each firewall, the status row with the highest uid takes the fields of
that firewall's latest parsed report (greatest received_at, then greatest
report_id).  Both top-1 selections are window group limits, so only one row
per firewall and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.sources.tables import STATUS_FIELDS


def latest_report(reports: DataFrame) -> DataFrame:
    """The latest parsed report per firewall."""
    w = Window.partitionBy("firewall_id").orderBy(F.col("received_at").desc(),
                                                 F.col("report_id").desc())
    return reports.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def refresh_firewall_status(status: DataFrame, reports: DataFrame) -> DataFrame:
    """Status rows after the highest uid per firewall takes its latest report."""
    latest = latest_report(reports).select(
        F.col("firewall_id").alias("_fw"), F.col("report_id").alias("_report"),
        *[F.col(f).alias(f"_{f}") for f in STATUS_FIELDS])
    top = status.groupBy("firewall_id").agg(F.max("uid").alias("_top"))
    j = (
        status.join(top, "firewall_id", "left")
        .join(latest, F.col("firewall_id") == F.col("_fw"), "left")
    )
    take = (F.col("uid") == F.col("_top")) & F.col("_report").isNotNull()
    return j.select(
        "uid", "firewall_id",
        *[F.when(take, F.col(f"_{f}")).otherwise(F.col(f)).alias(f) for f in STATUS_FIELDS],
    )


VERSIONS = ["swversion", "appversion", "avversion", "wildfireversion"]


def version_history(reports: DataFrame) -> DataFrame:
    """First and last report, and the number of reports, of each firewall's version combinations."""
    return reports.groupBy("firewall_id", *VERSIONS).agg(
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
        F.count("*").alias("reports"))
