"""Names and groups for devices that come back under a new random MAC.

A phone that randomizes its MAC shows up as a new, unnamed device with the
host name it had before.  It inherits the display name and the groups of the
named device that last used that host name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions import fold
from leaselens.operators.asof import latest_before
from leaselens.operators.history import HEX_MAC, is_random_mac
from leaselens.operators.ingest import MERGED_DEVICES_CTE, TYPED_LEASES_CTE
from leaselens.operators.keys import assign_new_keys, max_key


def inherited_identities(devices: DataFrame, members: DataFrame) -> DataFrame:
    """uid, mac, donor_uid, display_name and group_uids of every possible heir.

    An heir is a collected, unnamed device with a random MAC.  Its donor has
    the same host name, a display name and the latest strictly older lease
    time.  ``group_uids`` are the donor's groups that the heir is not in.
    """
    host = F.lower(F.trim("hostname"))
    known = devices.withColumn("host", F.when(~host.isin("", "blank"), host))
    heirs = (
        known.where(F.col("display_name").isNull() & (fold("source") == F.lit("fw")))
        .select("uid", fold("mac").alias("mac"), "host", "lease_time")
        .where(F.col("mac").rlike(HEX_MAC) & is_random_mac())
    )
    donors = known.where(F.col("display_name") != F.lit(""))
    found = latest_before(heirs, donors, "host", "lease_time", "lease_time", -F.col("uid"),
                          F.struct("uid", "display_name"), inclusive=False)
    groups = members.groupBy("device_uid").agg(F.collect_set("group_uid").alias("groups"))
    own = groups.select(F.col("device_uid").alias("uid"), F.col("groups").alias("own"))
    theirs = groups.select(F.col("device_uid").alias("donor_uid"), F.col("groups").alias("theirs"))
    nothing = F.array().cast("array<bigint>")
    return (
        found.select("uid", "mac", F.col("latest.uid").alias("donor_uid"), "latest.display_name")
        .join(own, "uid", "left").join(theirs, "donor_uid", "left")
        .select("uid", "mac", "donor_uid", "display_name",
                F.sort_array(F.array_except(F.coalesce("theirs", nothing), F.coalesce("own", nothing)))
                .alias("group_uids"))
    )


def apply_identities(devices: DataFrame, members: DataFrame, inherited: DataFrame):
    """(devices, memberships) with the inherited names set and memberships added."""
    names = inherited.where(F.col("donor_uid").isNotNull()).groupBy("uid").agg(
        F.first("display_name").alias("_name"))
    named = devices.join(names, "uid", "left").select(
        *[F.coalesce("display_name", "_name").alias(c) if c == "display_name" else F.col(c)
          for c in devices.columns])
    new = inherited.select(F.col("uid").alias("device_uid"), F.explode("group_uids").alias("group_uid")).distinct()
    new = assign_new_keys(new, max_key((members, "uid")), ["device_uid", "group_uid"])
    return named, members.unionByName(new.select(*members.columns))


CARRY_OVER_IDENTITIES_SQL = f"""
WITH {TYPED_LEASES_CTE}, {MERGED_DEVICES_CTE},
d AS (SELECT *, lower(rtrim(mac)) AS m, nullif(nullif(lower(trim(hostname)), ''), 'blank') AS host
      FROM merged_devices),
heirs AS (
  SELECT * FROM d WHERE lower(rtrim(source)) = 'fw' AND display_name IS NULL
    AND regexp_matches(m, '^[0-9a-f][2367abef](:[0-9a-f]{{2}}){{5}}$')
),
ranked AS (
  SELECT h.uid, h.m, o.uid AS donor_uid, o.display_name,
    row_number() OVER (PARTITION BY h.uid ORDER BY o.lease_time DESC NULLS LAST, o.uid) AS rn
  FROM heirs h LEFT JOIN d o ON o.host = h.host AND o.display_name <> '' AND o.lease_time < h.lease_time
)
SELECT m AS mac, donor_uid, display_name, coalesce((
    SELECT list_sort(list(DISTINCT g.group_uid)) FROM group_members g
    WHERE g.device_uid = donor_uid AND g.group_uid IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM group_members x WHERE x.device_uid = ranked.uid AND x.group_uid = g.group_uid)), []) AS group_uids
FROM ranked WHERE rn = 1
"""
