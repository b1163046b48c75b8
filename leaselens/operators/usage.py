"""Network use over time: address pools, groups and the vendor backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_from_text, wall_hour
from leaselens.operators.ingest import MERGED_DEVICES_CTE, TYPED_LEASES_CTE
from leaselens.operators.vendors import enrich_cte, enrich_vendors, is_pending


def address_pools(pools: DataFrame) -> DataFrame:
    """firewall_id, interface, ranges and pool_size: each interface's separate address ranges.

    Overlapping and repeated ranges are merged; ranges with an unreadable end
    or in the wrong order are ignored.
    """
    ends = pools.select("firewall_id", "interface", ip_from_text("first_ip").alias("a"),
                        ip_from_text("last_ip").alias("b")).where("a <= b").distinct()
    w = Window.partitionBy("firewall_id", "interface").orderBy("a", "b")
    earlier = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("a") <= earlier, 0).otherwise(1)
    return (
        ends.withColumn("_apart", apart).withColumn("_range", F.sum("_apart").over(w.rowsBetween(
            Window.unboundedPreceding, 0)))
        .groupBy("firewall_id", "interface", "_range").agg(F.min("a").alias("a"), F.max("b").alias("b"))
        .groupBy("firewall_id", "interface")
        .agg(F.collect_list(F.struct("a", "b")).alias("ranges"),
             F.sum(F.col("b") - F.col("a") + 1).alias("pool_size"))
    )


def address_pool_pressure(leases: DataFrame, pools: DataFrame) -> DataFrame:
    """Distinct addresses in use per interface and hour against the size of its pool."""
    seen = leases.select("firewall_id", "interface", wall_hour("polled_at").alias("window_start"),
                         "ip_num").distinct()
    inside = F.coalesce(F.exists("ranges", lambda r: F.col("ip_num").between(r["a"], r["b"])), F.lit(False))
    return (
        seen.join(address_pools(pools), ["firewall_id", "interface"], "left")
        .groupBy("firewall_id", "interface", "window_start")
        .agg(F.count(F.when(inside, 1)).alias("used"), F.count(F.when(~inside, 1)).alias("outside"),
             F.coalesce(F.max("pool_size"), F.lit(0)).alias("pool_size"))
        .withColumn("pressure", F.when(F.col("pool_size") > 0, F.col("used") / F.col("pool_size")))
    )


def group_activity_daily(leases: DataFrame, devices: DataFrame, members: DataFrame,
                         groups: DataFrame) -> DataFrame:
    """Distinct devices and clock hours with a sighting, per group and day.

    The hours of a day are the bits of a number, so each MAC is one row per day
    before any join.
    """
    bit = F.expr("shiftleft(1, hour(polled_at))")
    days = leases.groupBy("mac", F.to_date("polled_at").alias("day")).agg(F.bit_or(bit).alias("hours"))
    links = (
        members.select(F.col("device_uid").alias("uid"), "group_uid").distinct()
        .join(groups.select(F.col("uid").alias("group_uid")), "group_uid", "left_semi")
        .join(devices.select("uid", fold("mac").alias("mac")).distinct(), "uid")
    )
    per_device = days.join(links, "mac").groupBy("group_uid", "day", "uid").agg(F.bit_or("hours").alias("hours"))
    return per_device.groupBy("group_uid", "day").agg(
        F.count("*").alias("active_devices"), F.bit_count(F.bit_or("hours")).cast("int").alias("active_hours"))


def vendor_backlog_daily(leases: DataFrame, devices: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices waiting for a vendor at the end of each day, and those the registry lacks.

    A device waits from the day its MAC was first reported; one that the log
    never reports waits from the start.
    """
    seen = leases.groupBy("mac", F.to_date("polled_at").alias("day")).agg(F.lit(1).alias("_one"))
    first = seen.groupBy("mac").agg(F.min("day").alias("day"))
    waiting = enrich_vendors(devices.where(is_pending()), registry).select(
        fold("mac").alias("mac"), (F.col("vendor") == F.lit("Unknown")).cast("int").alias("unresolved"))
    starts = waiting.join(first, "mac", "left").groupBy("day").agg(
        F.count("*").alias("waiting"), F.sum("unresolved").alias("unresolved"))
    days = seen.where("day is not null").select("day").distinct().select(
        "day", F.lit(0).alias("waiting"), F.lit(0).alias("unresolved"))
    # one row per calendar day from here on; starts without a day sort first
    so_far = Window.orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        starts.unionByName(days).groupBy("day")
        .agg(F.sum("waiting").alias("_w"), F.sum("unresolved").alias("_u"))
        .select("day", F.sum("_w").over(so_far).alias("waiting"), F.sum("_u").over(so_far).alias("unresolved"))
        .where("day is not null")
    )


_OCTETS = r"list_transform(string_split(trim({c}), '.'), lambda x: TRY_CAST(x AS BIGINT))"
_IP = (r"CASE WHEN regexp_matches(trim({c}), '^([0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}$') AND list_max(" + _OCTETS
       + ") <= 255 THEN list_reduce(" + _OCTETS + ", lambda p, x: p * 256 + x) END")

ADDRESS_POOL_PRESSURE_SQL = f"""
WITH {TYPED_LEASES_CTE},
ends AS (SELECT firewall_id, interface, {_IP.format(c='first_ip')} AS a, {_IP.format(c='last_ip')} AS b
         FROM interface_pools),
pool AS (SELECT DISTINCT firewall_id, interface, unnest(generate_series(a, b)) AS ip_num FROM ends WHERE a <= b),
sizes AS (SELECT firewall_id, interface, count(*) AS n FROM pool GROUP BY ALL),
seen AS (SELECT DISTINCT firewall_id, interface, date_trunc('hour', polled_at) AS window_start, ip_num FROM leases)
SELECT s.firewall_id, s.interface, s.window_start, count(p.ip_num) AS used,
  count(*) - count(p.ip_num) AS outside, coalesce(any_value(z.n), 0) AS pool_size,
  count(p.ip_num) / any_value(z.n) AS pressure
FROM seen s
LEFT JOIN pool p ON p.firewall_id = s.firewall_id AND p.interface = s.interface AND p.ip_num = s.ip_num
LEFT JOIN sizes z ON z.firewall_id = s.firewall_id AND z.interface = s.interface
GROUP BY ALL
"""

GROUP_ACTIVITY_DAILY_SQL = f"""
WITH {TYPED_LEASES_CTE}
SELECT m.group_uid, CAST(l.polled_at AS DATE) AS day, count(DISTINCT d.uid) AS active_devices,
  CAST(count(DISTINCT hour(l.polled_at)) AS INTEGER) AS active_hours
FROM leases l JOIN devices d ON lower(rtrim(d.mac)) = l.mac JOIN group_members m ON m.device_uid = d.uid
WHERE m.group_uid IN (SELECT uid FROM device_groups)
GROUP BY ALL
"""

VENDOR_BACKLOG_DAILY_SQL = f"""
WITH {TYPED_LEASES_CTE}, {MERGED_DEVICES_CTE}, {enrich_cte("merged_devices")},
filled AS (SELECT DISTINCT uid, vendor FROM enriched),
pend AS (SELECT lower(rtrim(d.mac)) AS mac, f.vendor FROM dev d JOIN filled f USING (uid) WHERE d.pending),
firsts AS (SELECT mac, CAST(min(polled_at) AS DATE) AS day FROM leases GROUP BY mac),
days AS (SELECT DISTINCT CAST(polled_at AS DATE) AS day FROM leases WHERE polled_at IS NOT NULL),
starts AS (SELECT p.vendor, f.day FROM pend p LEFT JOIN firsts f USING (mac))
SELECT days.day, count(s.vendor) AS waiting, count(*) FILTER (WHERE s.vendor = 'Unknown') AS unresolved
FROM days LEFT JOIN starts s ON s.day IS NULL OR s.day <= days.day
GROUP BY days.day
"""
