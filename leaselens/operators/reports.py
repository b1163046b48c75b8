"""Read-only reports of the stored tables, and bulk detail lookups.

The reports are the pages an administrator reads: hand-entered and collected
devices with dotted addresses in numeric address order, the group list and
the firewall status.  The lookups fetch the rows that a batch of form
submissions targets, with one semi-join per batch instead of a point read
per submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_text, name_of
from leaselens.operators import sqlparts as q
from leaselens.sources.tables import STATUS_FIELDS

REPORT_COLUMNS = ["uid", "mac", "ip", "hostname", "display_name", "lease_time", "source"]


def _devices_of_source(devices: DataFrame, source: str) -> DataFrame:
    return (
        devices.where(F.coalesce(fold("source") == F.lit(source), F.lit(False)))
        .orderBy(F.col("ip_num").asc_nulls_last(), "uid")
        .select("uid", "mac", ip_text("ip_num").alias("ip"), "hostname", "display_name",
                "lease_time", "source")
    )


def static_devices(devices: DataFrame) -> DataFrame:
    """Hand-entered devices, by numeric address then uid."""
    return _devices_of_source(devices, "form")


def dhcp_devices(devices: DataFrame) -> DataFrame:
    """Collected devices of any age, named or not, by numeric address then uid."""
    return _devices_of_source(devices, "fw")


def list_groups(groups: DataFrame) -> DataFrame:
    """Groups without the placeholders (uid below 1), by uid."""
    return groups.where(F.col("uid") >= 1).orderBy("uid").select("uid", "group_name", "description")


def status_report(status: DataFrame) -> DataFrame:
    """Every stored firewall status row, as stored."""
    return status.select("uid", "firewall_id", *STATUS_FIELDS)


def _keys(changes: DataFrame, where=None) -> DataFrame:
    c = changes if where is None else changes.where(where)
    return c.where(F.col("uid").isNotNull()).select("uid").distinct()


def lookup_devices(devices: DataFrame, device_changes: DataFrame) -> DataFrame:
    """Devices targeted by device form submissions."""
    hit = devices.join(_keys(device_changes), "uid", "left_semi")
    return hit.select("uid", "mac", "vendor", "hostname", "display_name",
                      name_of().alias("name"), ip_text("ip_num").alias("ip"),
                      "lease_time", "source")


def lookup_groups(groups: DataFrame, group_changes: DataFrame) -> DataFrame:
    """Groups targeted by group form submissions."""
    return groups.join(_keys(group_changes), "uid", "left_semi").select(
        "uid", "group_name", "description")


def lookup_memberships(members: DataFrame, devices: DataFrame,
                       member_changes: DataFrame) -> DataFrame:
    """Memberships targeted by remove submissions, with their device's name and IP."""
    keys = _keys(member_changes, F.col("action") == F.lit("remove"))
    m = members.join(keys, "uid", "left_semi")
    d = devices.select(F.col("uid").alias("_duid"), name_of().alias("name"),
                       ip_text("ip_num").alias("ip"))
    return m.join(d, m["device_uid"] == d["_duid"], "inner").select(
        "uid", "group_uid", "device_uid", "name", "ip")


_REPORT = f"""SELECT uid, mac, {q.IP_TEXT.format(c='ip_num')} AS ip, hostname, display_name,
  lease_time, source FROM devices WHERE coalesce(lower(rtrim(source)) = '{{src}}', false)"""

STATIC_DEVICES_SQL = _REPORT.format(src="form")
DHCP_DEVICES_SQL = _REPORT.format(src="fw")
LIST_GROUPS_SQL = "SELECT uid, group_name, description FROM device_groups WHERE uid >= 1"
STATUS_REPORT_SQL = "SELECT * FROM firewall_status"

LOOKUP_DEVICES_SQL = f"""
SELECT uid, mac, vendor, hostname, display_name, coalesce(display_name, hostname) AS name,
  {q.IP_TEXT.format(c='ip_num')} AS ip, lease_time, source
FROM devices WHERE uid IN (SELECT uid FROM device_changes WHERE uid IS NOT NULL)
"""

LOOKUP_GROUPS_SQL = """
SELECT uid, group_name, description FROM device_groups
WHERE uid IN (SELECT uid FROM group_changes WHERE uid IS NOT NULL)
"""

LOOKUP_MEMBERSHIPS_SQL = f"""
SELECT m.uid, m.group_uid, m.device_uid, coalesce(d.display_name, d.hostname) AS name,
  {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM group_members m JOIN devices d ON m.device_uid = d.uid
WHERE m.uid IN (SELECT uid FROM member_changes WHERE action = 'remove' AND uid IS NOT NULL)
"""
