"""Monthly retention of stale devices and their memberships.

Tiers, with ``as_of`` as the clock and strict cut-offs:

* short: no display name and a lease time older than one calendar month -
  the device and its memberships are removed;
* long: a display name ('' counts) and a lease time older than six months -
  the memberships are removed and, with ``purge_named=True``, the device too.

Reservations (the sentinel time) and NULL times are in no tier.  Devices are
classified once; both tables' removals derive from that classification with
semi/anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_AS_OF, LONG_TIER_MONTHS, SHORT_TIER_MONTHS
from leaselens.functions import is_reserved, ts_literal
from leaselens.operators import sqlparts as q


def months_before(as_of, months: int):
    """``as_of`` minus whole calendar months (time of day kept)."""
    return ts_literal(as_of) - F.expr(f"INTERVAL {int(months)} MONTHS")


def retention_tier(as_of=DEFAULT_AS_OF, short_months=SHORT_TIER_MONTHS,
                   long_months=LONG_TIER_MONTHS):
    """'short', 'long' or NULL for a device row."""
    dated = F.col("lease_time").isNotNull() & ~is_reserved()
    return (
        F.when(dated & F.col("display_name").isNull()
               & (F.col("lease_time") < months_before(as_of, short_months)), F.lit("short"))
        .when(dated & F.col("display_name").isNotNull()
              & (F.col("lease_time") < months_before(as_of, long_months)), F.lit("long"))
    )


def tiered_devices(devices: DataFrame, as_of=DEFAULT_AS_OF, short_months=SHORT_TIER_MONTHS,
                   long_months=LONG_TIER_MONTHS) -> DataFrame:
    """uid, tier and lease_time of every device in a tier."""
    return devices.select(
        "uid", retention_tier(as_of, short_months, long_months).alias("tier"), "lease_time"
    ).where(F.col("tier").isNotNull())


def retention_run(devices: DataFrame, members: DataFrame, as_of=DEFAULT_AS_OF,
                  purge_named: bool = False, short_months=SHORT_TIER_MONTHS,
                  long_months=LONG_TIER_MONTHS):
    """(removed rows as kind/uid, devices, memberships) after retention."""
    tiers = tiered_devices(devices, as_of, short_months, long_months)
    drop_dev = tiers if purge_named else tiers.where(F.col("tier") == F.lit("short"))
    drop_dev = drop_dev.select("uid")
    gone_members = members.join(tiers.select(F.col("uid").alias("device_uid")),
                                "device_uid", "left_semi")
    removed = (
        drop_dev.select(F.lit("device").alias("kind"), "uid")
        .unionByName(gone_members.select(F.lit("membership").alias("kind"), "uid"))
    )
    return (removed, devices.join(drop_dev, "uid", "left_anti"),
            members.join(gone_members.select("uid"), "uid", "left_anti"))


def expire_preview(devices: DataFrame, members: DataFrame, as_of=DEFAULT_AS_OF,
                   short_months=SHORT_TIER_MONTHS, long_months=LONG_TIER_MONTHS) -> DataFrame:
    """Each tiered device with the number of memberships it would lose."""
    tiers = tiered_devices(devices, as_of, short_months, long_months)
    counts = members.where(F.col("device_uid").isNotNull()).groupBy(
        F.col("device_uid").alias("uid")).agg(F.count("*").alias("memberships"))
    return tiers.join(counts, "uid", "left").select(
        "uid", "tier", "lease_time",
        F.coalesce("memberships", F.lit(0).cast("long")).alias("memberships"))


_TIERS = f"""
tiers AS (
  SELECT uid, lease_time, CASE
    WHEN lease_time <> {q.SENTINEL} AND display_name IS NULL
         AND lease_time < {q.AS_OF} - INTERVAL 1 MONTH THEN 'short'
    WHEN lease_time <> {q.SENTINEL} AND display_name IS NOT NULL
         AND lease_time < {q.AS_OF} - INTERVAL 6 MONTH THEN 'long' END AS tier
  FROM devices
)
"""

RETENTION_RUN_SQL = f"""
WITH {_TIERS}
SELECT 'device' AS kind, uid FROM tiers WHERE tier = 'short'
UNION ALL
SELECT 'membership', m.uid FROM group_members m
WHERE m.device_uid IN (SELECT uid FROM tiers WHERE tier IS NOT NULL)
"""

RETENTION_RUN_PURGE_NAMED_SQL = f"""
WITH {_TIERS}
SELECT 'device' AS kind, uid FROM tiers WHERE tier IS NOT NULL
UNION ALL
SELECT 'membership', m.uid FROM group_members m
WHERE m.device_uid IN (SELECT uid FROM tiers WHERE tier IS NOT NULL)
"""

EXPIRE_PREVIEW_SQL = f"""
WITH {_TIERS}
SELECT t.uid, t.tier, t.lease_time,
  (SELECT count(*) FROM group_members m WHERE m.device_uid = t.uid) AS memberships
FROM tiers t WHERE t.tier IS NOT NULL
"""
