"""Which name a firewall held for an address, and when it forgot it.

A firewall keeps a mapping for a limited time after the last update that names
it.  An address that no poll reports in that time loses its name, although its
device may still be there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_text, name_of
from leaselens.operators.ingest import TYPED_LEASES_CTE
from leaselens.operators.sqlparts import IP_TEXT

MAPPING_MINUTES = 45


def address_reports(leases: DataFrame) -> DataFrame:
    """firewall_id, ip_num, polled_at and lease: the newest lease of an address in each poll.

    Reports of parts of a log can be reduced again to those of the whole.
    """
    lease = F.struct("lease_time", (-F.col("seq")).alias("order"), "mac", "hostname")
    return leases.groupBy("firewall_id", "ip_num", "polled_at").agg(F.max(lease).alias("lease"))


def identity_timeline(reports: DataFrame, devices: DataFrame, minutes: int = MAPPING_MINUTES) -> DataFrame:
    """One row per mapping of an address to a name, from its first update until it is replaced or forgotten.

    ``reports`` has one row per firewall, address and poll, so an address has
    no more rows than its firewall was polled.
    """
    names = devices.groupBy(fold("mac").alias("mac")).agg(
        F.min(F.struct("uid", "display_name"))["display_name"].alias("display_name"))
    reported = F.when(fold("hostname") != F.lit("blank"), F.col("hostname"))
    named = (reports.select("firewall_id", "ip_num", "polled_at", "lease.mac", "lease.hostname").join(names, "mac", "left")
             .select("firewall_id", "ip_num", "polled_at", name_of(hostname=reported).alias("name"))
             .where(F.col("name").isNotNull()))
    address = Window.partitionBy("firewall_id", "ip_num").orderBy("polled_at")
    lifetime = F.make_dt_interval(mins=F.lit(int(minutes)))
    last, last_name = F.lag("polled_at").over(address), F.lag("name").over(address)
    goes_on = F.coalesce((F.col("polled_at") <= last + lifetime) & (F.col("name") == last_name), F.lit(False))
    following = F.lead("polled_at").over(address)
    numbered = named.select("*", F.when(goes_on, 0).otherwise(1).alias("first"), following.alias("following"))
    mappings = (
        numbered.withColumn("mapping", F.sum("first").over(address.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("firewall_id", "ip_num", "mapping", "name")
        .agg(F.min("polled_at").alias("mapped_from"), F.max(F.struct("polled_at", "following")).alias("end")))
    forgotten = F.col("end.polled_at") + lifetime
    lapsed = F.coalesce(F.col("end.following") > forgotten, F.lit(True))
    return mappings.select(
        "firewall_id", ip_text("ip_num").alias("ip"), "name", "mapped_from",
        F.when(lapsed, forgotten).otherwise(F.col("end.following")).alias("mapped_until"), lapsed.alias("lapsed"))


IDENTITY_TIMELINE_SQL = f"""
WITH {TYPED_LEASES_CTE},
d AS (SELECT DISTINCT ON (lower(rtrim(mac))) lower(rtrim(mac)) AS k, display_name FROM devices ORDER BY lower(rtrim(mac)), uid),
o AS (
  SELECT DISTINCT ON (firewall_id, ip_num, polled_at) *
  FROM leases_once ORDER BY firewall_id, ip_num, polled_at, lease_time DESC, seq
),
n AS (
  SELECT firewall_id, ip_num, polled_at AS t,
    coalesce(display_name, CASE WHEN lower(rtrim(hostname)) <> 'blank' THEN hostname END) AS name
  FROM o LEFT JOIN d ON d.k = o.mac WHERE name IS NOT NULL
),
s AS (
  SELECT *, lead(t) OVER w AS later,
    coalesce(t > lag(t) OVER w + INTERVAL 45 MINUTE OR name <> lag(name) OVER w, true)::INTEGER AS first
  FROM n WINDOW w AS (PARTITION BY firewall_id, ip_num ORDER BY t)
),
m AS (SELECT *, sum(first) OVER (PARTITION BY firewall_id, ip_num ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT firewall_id, {IP_TEXT.format(c='ip_num')} AS ip, any_value(name) AS name, min(t) AS mapped_from,
  least(max(t) + INTERVAL 45 MINUTE, coalesce(max_by(coalesce(later, TIMESTAMP '9999-01-01'), t))) AS mapped_until,
  max_by(coalesce(later, TIMESTAMP '9999-01-01'), t) > max(t) + INTERVAL 45 MINUTE AS lapsed
FROM m GROUP BY firewall_id, ip_num, k
"""
