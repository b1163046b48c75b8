"""Which name holds each IP address: the mappings exported to the firewall.

The export pairs a device's name with its IP address when the device is
*named*, holds a *latest* lease time, and is either *reserved* or *fresh*.

"Latest" is, by default, the service's historic test: the lease time equals
the newest lease time of *any* address.  When two addresses' newest times
collide, a superseded holder of one of them can leak into the export.
``per_ip=True`` takes the test within the device's own address instead.
The maxima are always taken over every device row, named or not, before any
other filter: an anonymous newest holder hides older named ones.

Plans: the per-address maxima are a partial (map-side) aggregation, so the
shuffle carries one row per address per task; the candidate devices are
filtered before the semi-join, and adaptive execution picks broadcast or
sort-merge for it from the runtime size of the maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_AS_OF, FRESH_DAYS
from leaselens.functions import fold, ip_text, is_named, is_reserved, name_of, ts_literal
from leaselens.operators import sqlparts as q


def newest_per_ip(devices: DataFrame) -> DataFrame:
    """Greatest lease time per IP number over all rows (NULL ip_num is a group)."""
    return devices.groupBy("ip_num").agg(F.max("lease_time").alias("max_lease_time"))


def is_fresh(as_of=DEFAULT_AS_OF, lease_time="lease_time"):
    """Lease time strictly later than ``as_of`` minus the freshness window."""
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {FRESH_DAYS} DAYS")
    return F.coalesce(F.col(lease_time) > cutoff, F.lit(False))


def _mapping(df: DataFrame) -> DataFrame:
    return df.select("uid", name_of().alias("name"), ip_text("ip_num").alias("ip"))


def _latest_of_any(devices: DataFrame, candidates: DataFrame) -> DataFrame:
    maxima = (
        newest_per_ip(devices)
        .where(F.col("max_lease_time").isNotNull())
        .select(F.col("max_lease_time").alias("lease_time"))
        .distinct()
    )
    return candidates.join(maxima, "lease_time", "left_semi")


def _latest_of_own(devices: DataFrame, candidates: DataFrame) -> DataFrame:
    maxima = newest_per_ip(devices)
    cond = candidates["ip_num"].eqNullSafe(maxima["ip_num"]) & (
        candidates["lease_time"] == maxima["max_lease_time"]
    )
    return candidates.join(maxima, cond, "left_semi")


def latest_devices(devices: DataFrame, candidates: DataFrame, per_ip: bool = False) -> DataFrame:
    """Rows of ``candidates`` whose lease time is a latest time of ``devices``."""
    return (_latest_of_own if per_ip else _latest_of_any)(devices, candidates)


def login_mappings(devices: DataFrame, as_of=DEFAULT_AS_OF, per_ip: bool = False) -> DataFrame:
    """(uid, name, ip) of named, latest devices that are reserved or fresh."""
    candidates = devices.where(is_named() & (is_reserved() | is_fresh(as_of)))
    return _mapping(latest_devices(devices, candidates, per_ip))


def preview_mappings(devices: DataFrame, as_of=DEFAULT_AS_OF, per_ip: bool = False) -> DataFrame:
    """The admin preview list.

    (named, latest, fresh and collected) or hand-entered or reserved.  Rows of
    the last two kinds appear even when unnamed and at any age.
    """
    if per_ip:
        maxima = newest_per_ip(devices).withColumnRenamed("ip_num", "_ip")
        cond = devices["ip_num"].eqNullSafe(maxima["_ip"]) & (
            devices["lease_time"] == maxima["max_lease_time"]
        )
    else:
        maxima = (
            newest_per_ip(devices)
            .where(F.col("max_lease_time").isNotNull())
            .select("max_lease_time")
            .distinct()
        )
        cond = devices["lease_time"] == maxima["max_lease_time"]
    # A left semi-join cannot sit under OR, so the latest test becomes a flag.
    flagged = devices.join(
        maxima.select(*maxima.columns, F.lit(True).alias("_latest")), cond, "left"
    )
    if per_ip:
        flagged = flagged.drop("_ip", "max_lease_time")
    else:
        flagged = flagged.drop("max_lease_time")
    keep = (
        (is_named() & F.coalesce(F.col("_latest"), F.lit(False)) & is_fresh(as_of)
         & F.coalesce(fold("source") == F.lit("fw"), F.lit(False)))
        | F.coalesce(fold("source") == F.lit("form"), F.lit(False))
        | is_reserved()
    )
    return _mapping(flagged.where(keep))


def latest_mappings(devices: DataFrame, per_ip: bool = False) -> DataFrame:
    """(uid, name, ip) of named devices holding a latest time, at any age."""
    return _mapping(latest_devices(devices, devices.where(is_named()), per_ip))


def superseded_leaks(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exported mappings whose device no longer holds its own address's newest lease."""
    candidates = devices.where(is_named() & (is_reserved() | is_fresh(as_of)))
    exported = latest_devices(devices, candidates, per_ip=False)
    own = newest_per_ip(devices).withColumnRenamed("ip_num", "_ip")
    joined = exported.join(own, exported["ip_num"].eqNullSafe(own["_ip"]), "inner")
    return joined.where(F.col("lease_time") < F.col("max_lease_time")).select(
        "uid",
        name_of().alias("name"),
        ip_text("ip_num").alias("ip"),
        "lease_time",
        F.col("max_lease_time").alias("own_max_lease_time"),
    )


def ip_conflicts(devices: DataFrame) -> DataFrame:
    """Addresses whose newest lease time is held by two or more devices."""
    rows = devices.where(F.col("ip_num").isNotNull())
    maxima = newest_per_ip(rows).where(F.col("max_lease_time").isNotNull())
    holders = rows.join(
        maxima,
        (rows["ip_num"] == maxima["ip_num"]) & (rows["lease_time"] == maxima["max_lease_time"]),
        "left_semi",
    )
    return (
        holders.groupBy("ip_num")
        .agg(F.count("*").cast("int").alias("holders"),
             F.sort_array(F.collect_list("uid")).alias("uids"))
        .where(F.col("holders") >= 2)
        .select("ip_num", ip_text("ip_num").alias("ip"), "holders", "uids")
    )


def duplicate_names(devices: DataFrame) -> DataFrame:
    """Export names shared by two or more named devices (case, trailing blanks ignored)."""
    named = devices.where(is_named()).select("uid", name_of().alias("name"))
    return (
        named.groupBy(fold("name").alias("_k"))
        .agg(F.min("name").alias("name"), F.count("*").alias("devices"),
             F.sort_array(F.collect_list("uid")).alias("uids"))
        .where(F.col("devices") >= 2)
        .select("name", "devices", "uids")
    )


NEWEST_PER_IP_SQL = """
SELECT ip_num, max(lease_time) AS max_lease_time FROM devices GROUP BY ip_num
"""



def login_mappings_sql(table: str = "devices") -> str:
    """DuckDB SQL of the login mappings over ``table``."""
    return f"""
SELECT d.uid, coalesce(d.display_name, d.hostname) AS name, {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM {table} d
WHERE {q.NAMED}
  AND d.lease_time IN (SELECT max(lease_time) FROM {table} GROUP BY ip_num)
  AND (d.lease_time = {q.SENTINEL} OR {q.FRESH})
"""


LOGIN_MAPPINGS_SQL = login_mappings_sql("devices")

LOGIN_MAPPINGS_PER_IP_SQL = f"""
SELECT d.uid, coalesce(d.display_name, d.hostname) AS name, {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM devices d
JOIN (SELECT ip_num, max(lease_time) AS m FROM devices GROUP BY ip_num) x
  ON d.ip_num IS NOT DISTINCT FROM x.ip_num AND d.lease_time = x.m
WHERE {q.NAMED} AND (d.lease_time = {q.SENTINEL} OR {q.FRESH})
"""

PREVIEW_MAPPINGS_SQL = f"""
SELECT d.uid, coalesce(d.display_name, d.hostname) AS name, {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM devices d
WHERE ({q.NAMED}
       AND d.lease_time IN (SELECT max(lease_time) FROM devices GROUP BY ip_num)
       AND {q.FRESH} AND lower(rtrim(d.source)) = 'fw')
   OR lower(rtrim(d.source)) = 'form'
   OR d.lease_time = {q.SENTINEL}
"""

LATEST_MAPPINGS_SQL = f"""
SELECT d.uid, coalesce(d.display_name, d.hostname) AS name, {q.IP_TEXT.format(c='d.ip_num')} AS ip
FROM devices d
WHERE {q.NAMED} AND d.lease_time IN (SELECT max(lease_time) FROM devices GROUP BY ip_num)
"""

SUPERSEDED_LEAKS_SQL = f"""
WITH own AS (SELECT ip_num, max(lease_time) AS m FROM devices GROUP BY ip_num)
SELECT d.uid, coalesce(d.display_name, d.hostname) AS name, {q.IP_TEXT.format(c='d.ip_num')} AS ip,
       d.lease_time, own.m AS own_max_lease_time
FROM devices d JOIN own ON d.ip_num IS NOT DISTINCT FROM own.ip_num
WHERE {q.NAMED}
  AND d.lease_time IN (SELECT max(lease_time) FROM devices GROUP BY ip_num)
  AND (d.lease_time = {q.SENTINEL} OR {q.FRESH})
  AND d.lease_time < own.m
"""

IP_CONFLICTS_SQL = f"""
WITH m AS (SELECT ip_num, max(lease_time) AS m FROM devices WHERE ip_num IS NOT NULL GROUP BY ip_num)
SELECT d.ip_num, {q.IP_TEXT.format(c='d.ip_num')} AS ip, CAST(count(*) AS INTEGER) AS holders,
       list_sort(list(d.uid)) AS uids
FROM devices d JOIN m ON d.ip_num = m.ip_num AND d.lease_time = m.m
GROUP BY d.ip_num HAVING count(*) >= 2
"""

DUPLICATE_NAMES_SQL = f"""
SELECT min(coalesce(d.display_name, d.hostname)) AS name, count(*) AS devices,
       list_sort(list(d.uid)) AS uids
FROM devices d WHERE {q.NAMED}
GROUP BY lower(rtrim(coalesce(d.display_name, d.hostname)))
HAVING count(*) >= 2
"""


def static_export_gaps(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hand-entered devices missing from the export, and why.

    Static devices get no exemption from the freshness window, so they leave
    the export a week after their last edit; they can also lose the latest
    test to another holder of their address.  reason is 'unnamed', then
    'not_latest', then 'stale' (the first that applies).
    """
    static = devices.where(F.coalesce(fold("source") == F.lit("form"), F.lit(False)))
    exported = login_mappings(devices, as_of).select("uid").withColumn("_out", F.lit(True))
    latest = latest_devices(devices, static).select("uid").withColumn("_latest", F.lit(True))
    j = static.join(exported, "uid", "left").join(latest, "uid", "left")
    reason = (
        F.when(~is_named(), F.lit("unnamed"))
        .when(F.col("_latest").isNull(), F.lit("not_latest"))
        .otherwise(F.lit("stale"))
    )
    return j.where(F.col("_out").isNull()).select(
        "uid", name_of().alias("name"), ip_text("ip_num").alias("ip"), "lease_time",
        reason.alias("reason"))


def unnamed_active_devices(devices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Devices the export would carry if they had a name: latest and fresh or reserved."""
    candidates = devices.where(~is_named() & (is_reserved() | is_fresh(as_of)))
    return latest_devices(devices, candidates).select(
        "uid", "mac", ip_text("ip_num").alias("ip"), "vendor", "lease_time")


STATIC_EXPORT_GAPS_SQL = f"""
WITH exported AS ({login_mappings_sql('devices')})
SELECT d.uid, coalesce(d.display_name, d.hostname) AS name, {q.IP_TEXT.format(c='d.ip_num')} AS ip,
  d.lease_time,
  CASE WHEN NOT {q.NAMED} THEN 'unnamed'
       WHEN d.lease_time IS NULL OR d.lease_time NOT IN (SELECT max(lease_time) FROM devices WHERE lease_time IS NOT NULL GROUP BY ip_num) THEN 'not_latest'
       ELSE 'stale' END AS reason
FROM devices d
WHERE coalesce(lower(rtrim(d.source)) = 'form', false) AND d.uid NOT IN (SELECT uid FROM exported)
"""

UNNAMED_ACTIVE_DEVICES_SQL = f"""
SELECT d.uid, d.mac, {q.IP_TEXT.format(c='d.ip_num')} AS ip, d.vendor, d.lease_time
FROM devices d
WHERE NOT {q.NAMED}
  AND d.lease_time IN (SELECT max(lease_time) FROM devices GROUP BY ip_num)
  AND (d.lease_time = {q.SENTINEL} OR {q.FRESH})
"""


def mapping_changes(before: DataFrame, after: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What a push changes: login mappings of ``after`` against those of ``before``.

    One row per device whose mapping appears ('added'), disappears
    ('removed') or changes name or address ('changed'), with the old and new
    name and IP.  Unchanged mappings give no row.
    """
    old = login_mappings(before, as_of).select(
        "uid", F.col("name").alias("old_name"), F.col("ip").alias("old_ip"),
        F.lit(True).alias("_old"))
    new = login_mappings(after, as_of).select(
        "uid", F.col("name").alias("new_name"), F.col("ip").alias("new_ip"),
        F.lit(True).alias("_new"))
    j = old.join(new, "uid", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name"))
              | ~F.col("old_ip").eqNullSafe(F.col("new_ip")), F.lit("changed"))
    )
    return j.select("uid", change.alias("change"), "old_name", "old_ip", "new_name", "new_ip") \
        .where(F.col("change").isNotNull())
