"""Analytics over the lease log: address history, presence, arrival quality.

Inputs are typed leases (``ingest.typed_leases``), which keep ``polled_at``.
Where a job counts rows, exact copies of an entry (same ``seq``) count once.
Aggregations are written so that Spark combines map-side before shuffling
(counts, sets and minima per key); order-dependent jobs use the chunked
operators of ``sequences`` so that the hot appliance MAC, and the address it
holds, do not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_text, is_reserved, wall_hour
from leaselens.operators import sequences
from leaselens.operators.ingest import TYPED_LEASES_CTE

SESSION_GAP_SECONDS = 2 * 3600
HEX_MAC = r"^[0-9a-f]{2}(:[0-9a-f]{2}){5}$"


def once_per_seq(leases: DataFrame) -> DataFrame:
    """One row per seq (copies of a re-delivered entry are identical).

    The shuffle is by seq, which is balanced; counts per MAC taken after it
    combine map-side, so the hot MAC is never moved whole.
    """
    return leases.dropDuplicates(["seq"])


def not_blank(col="mac"):
    return F.col(col) != F.lit("blank")


def mac_ip_history(leases: DataFrame) -> DataFrame:
    """Runs of consecutive observations of each MAC on one address."""
    r = sequences.runs(leases, "mac", "ip_num")
    return r.select("mac", "run", "ip_num", ip_text("ip_num").alias("ip"), "first_seen",
                    "last_seen", "entries")


def ip_holder_intervals(leases: DataFrame) -> DataFrame:
    """Runs of consecutive observations of one MAC on each address."""
    return sequences.runs(leases, "ip_num", "mac").select(
        "ip_num", "run", "mac", "first_seen", "last_seen", "entries")


def mac_multi_interface(leases: DataFrame) -> DataFrame:
    """MACs seen on two or more interfaces, with rows and firewalls."""
    per = (
        once_per_seq(leases.where(not_blank()))
        .groupBy("mac", "interface", "firewall_id")
        .agg(F.count("*").alias("_n"))
    )
    return (
        per.groupBy("mac")
        .agg(F.sort_array(F.collect_set("interface")).alias("interfaces"),
             F.sum("_n").alias("entries"),
             F.size(F.collect_set("firewall_id")).alias("firewalls"))
        .where(F.size("interfaces") >= 2)
    )


def hostname_changes(leases: DataFrame) -> DataFrame:
    """MACs that reported two or more host names, with the first and last one."""
    per = (
        leases.where(not_blank() & not_blank("hostname"))
        .groupBy("mac", "hostname")
        .agg(F.min(F.struct("polled_at", "seq")).alias("_first"),
             F.max(F.struct("polled_at", "seq")).alias("_last"))
    )
    return (
        per.groupBy("mac")
        .agg(F.sort_array(F.collect_list("hostname")).alias("hostnames"),
             F.min_by("hostname", "_first").alias("first_hostname"),
             F.max_by("hostname", "_last").alias("last_hostname"))
        .where(F.size("hostnames") >= 2)
    )


def replayed_entries(raw: DataFrame) -> DataFrame:
    """Seq values the collector delivered more than once, with the copy count."""
    return raw.groupBy("seq").agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def late_entries(leases: DataFrame) -> DataFrame:
    """Rows that arrived after a newer observation of the same MAC, and how late."""
    m = sequences.earlier_maximum(leases, "mac", "polled_at")
    return m.where(F.col("_earlier_max") > F.col("polled_at")).select(
        "seq", "mac", "polled_at",
        F.timestamp_diff("SECOND", F.col("polled_at"), F.col("_earlier_max")).alias("lag_seconds"))


def device_presence_sessions(leases: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per MAC: observations at most ``gap_seconds`` apart."""
    s = sequences.sessions(leases.where(not_blank()), "mac", gap_seconds, collect="interface")
    return s.select("mac", "session_start", "session_end", "observations",
                    F.size("distinct_interface").alias("interfaces"))


def hour_window(ts="polled_at"):
    """Start of the wall-clock hour (independent of the session time zone)."""
    return wall_hour(ts)


def active_devices_hourly(leases: DataFrame) -> DataFrame:
    """Distinct non-blank MACs and rows per interface and hour."""
    per_mac = leases.groupBy(hour_window().alias("window_start"), "interface", "mac").agg(
        F.count_distinct("seq").alias("_n"))
    return per_mac.groupBy("window_start", "interface").agg(
        F.count(F.when(not_blank(), 1)).alias("macs"), F.sum("_n").alias("entries"))


def new_devices_daily(leases: DataFrame, devices: DataFrame) -> DataFrame:
    """Per day, MACs first seen that day and how many are not in the device table."""
    first = leases.where(not_blank()).groupBy("mac").agg(
        F.to_date(F.min("polled_at")).alias("day"))
    known = devices.select(fold("mac").alias("mac")).distinct().withColumn("_known", F.lit(True))
    j = first.join(known, "mac", "left")
    return j.groupBy("day").agg(F.count("*").alias("new_macs"),
                                F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_macs"))


def is_random_mac(mac="mac"):
    """Locally administered bit (value 2 of the first byte) set."""
    first = F.conv(F.substring(F.col(mac), 1, 2), 16, 10).cast("int")
    return F.coalesce(first.bitwiseAND(2) != 0, F.lit(False))


def random_mac_share(leases: DataFrame) -> DataFrame:
    """Share of randomized MACs among distinct MACs per interface and month."""
    per = (
        leases.where(F.col("mac").rlike(HEX_MAC))
        .select("interface", F.trunc(F.col("polled_at").cast("date"), "month").alias("month"),
                "mac")
        .distinct()
    )
    agg = per.groupBy("interface", "month").agg(
        F.count("*").alias("macs"), F.count(F.when(is_random_mac(), 1)).alias("random_macs"))
    return agg.withColumn("share", F.col("random_macs") / F.col("macs"))


def reservation_report(leases: DataFrame) -> DataFrame:
    """MACs with reserved entries, their dated entries and reserved addresses."""
    per = once_per_seq(leases).groupBy("mac", "ip_num", "lease_time").agg(F.count("*").alias("_n"))
    r = is_reserved()
    out = per.groupBy("mac").agg(
        F.sum(F.when(r, F.col("_n")).otherwise(0)).alias("reserved_entries"),
        F.sum(F.when(~r, F.col("_n")).otherwise(0)).alias("dated_entries"),
        F.sort_array(F.collect_set(F.when(r, F.col("ip_num")))).alias("reserved_ips"),
    )
    return out.where(F.col("reserved_entries") > 0)


def renewal_gaps(leases: DataFrame) -> DataFrame:
    """Per MAC, the gaps in seconds between neighbouring distinct lease times.

    Each gap carries the interface of the lowest-seq row with the later time.
    The window runs over distinct (MAC, lease time) pairs, which a partial
    aggregation builds map-side, so a MAC costs one row per renewal.
    """
    times = (
        leases.where(not_blank() & ~is_reserved())
        .groupBy("mac", "lease_time")
        .agg(F.min_by("interface", "seq").alias("interface"))
    )
    w = Window.partitionBy("mac").orderBy("lease_time")
    prev = F.lag("lease_time").over(w)
    return times.withColumn("gap", F.timestamp_diff("SECOND", prev, F.col("lease_time"))).where(
        F.col("gap").isNotNull())


def lease_renewal_gaps(leases: DataFrame) -> DataFrame:
    """Renewals and min, max and mean gap per MAC with two or more lease times."""
    g = renewal_gaps(leases)
    return g.groupBy("mac").agg(
        F.count("*").alias("renewals"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.avg("gap").alias("mean_gap"))


def interface_pool_usage(leases: DataFrame) -> DataFrame:
    """Distinct addresses and MACs, rows and reserved rows per firewall, interface, day."""
    rows = once_per_seq(leases).withColumn("day", F.to_date("polled_at"))
    return rows.groupBy("firewall_id", "interface", "day").agg(
        F.size(F.collect_set("ip_num")).cast("long").alias("addresses"),
        F.size(F.collect_set(F.when(not_blank(), F.col("mac")))).cast("long").alias("macs"),
        F.count("*").alias("entries"),
        F.count(F.when(is_reserved(), 1)).alias("reserved"),
    )


# ------------------------------------------------------------ check SQL (DuckDB)

_L = f"WITH {TYPED_LEASES_CTE}"

MAC_IP_HISTORY_SQL = _L + """,
o AS (SELECT *, CASE WHEN lag(ip_num) OVER w IS NULL OR lag(ip_num) OVER w <> ip_num THEN 1 ELSE 0 END AS s
      FROM leases_once WINDOW w AS (PARTITION BY mac ORDER BY polled_at, seq)),
r AS (SELECT *, sum(s) OVER (PARTITION BY mac ORDER BY polled_at, seq ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT mac, CAST(run AS INTEGER) AS run, min(ip_num) AS ip_num,
  CAST((min(ip_num) >> 24) & 255 AS VARCHAR) || '.' || CAST((min(ip_num) >> 16) & 255 AS VARCHAR) || '.' ||
  CAST((min(ip_num) >> 8) & 255 AS VARCHAR) || '.' || CAST(min(ip_num) & 255 AS VARCHAR) AS ip,
  min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS entries
FROM r GROUP BY mac, run
"""

IP_HOLDER_INTERVALS_SQL = _L + """,
o AS (SELECT *, CASE WHEN lag(mac) OVER w IS NULL OR lag(mac) OVER w <> mac THEN 1 ELSE 0 END AS s
      FROM leases_once WINDOW w AS (PARTITION BY ip_num ORDER BY polled_at, seq)),
r AS (SELECT *, sum(s) OVER (PARTITION BY ip_num ORDER BY polled_at, seq ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT ip_num, CAST(run AS INTEGER) AS run, min(mac) AS mac, min(polled_at) AS first_seen,
  max(polled_at) AS last_seen, count(*) AS entries
FROM r GROUP BY ip_num, run
"""

MAC_MULTI_INTERFACE_SQL = _L + """
SELECT mac, list_sort(list(DISTINCT interface)) AS interfaces, count(*) AS entries,
  CAST(count(DISTINCT firewall_id) AS INTEGER) AS firewalls
FROM leases_once WHERE mac <> 'blank'
GROUP BY mac HAVING count(DISTINCT interface) >= 2
"""

HOSTNAME_CHANGES_SQL = _L + """
SELECT mac, list_sort(list(DISTINCT hostname)) AS hostnames,
  arg_min(hostname, (polled_at, seq)) AS first_hostname,
  arg_max(hostname, (polled_at, seq)) AS last_hostname
FROM leases_once WHERE mac <> 'blank' AND hostname <> 'blank'
GROUP BY mac HAVING count(DISTINCT hostname) >= 2
"""

REPLAYED_ENTRIES_SQL = """
SELECT seq, count(*) AS copies FROM lease_log GROUP BY seq HAVING count(*) > 1
"""

LATE_ENTRIES_SQL = _L + """,
m AS (SELECT *, max(polled_at) OVER (PARTITION BY mac ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em
      FROM leases_once)
SELECT seq, mac, polled_at, CAST(date_diff('second', polled_at, em) AS BIGINT) AS lag_seconds
FROM m WHERE em > polled_at
"""

DEVICE_PRESENCE_SESSIONS_SQL = _L + """,
o AS (SELECT *, CASE WHEN lag(polled_at) OVER w IS NULL
                      OR polled_at > lag(polled_at) OVER w + INTERVAL 2 HOUR THEN 1 ELSE 0 END AS s
      FROM leases_once WHERE mac <> 'blank' WINDOW w AS (PARTITION BY mac ORDER BY polled_at, seq)),
r AS (SELECT *, sum(s) OVER (PARTITION BY mac ORDER BY polled_at, seq ROWS UNBOUNDED PRECEDING) AS sess FROM o)
SELECT mac, min(polled_at) AS session_start, max(polled_at) AS session_end, count(*) AS observations,
  CAST(count(DISTINCT interface) AS INTEGER) AS interfaces
FROM r GROUP BY mac, sess
"""

ACTIVE_DEVICES_HOURLY_SQL = _L + """
SELECT date_trunc('hour', polled_at) AS window_start, interface,
  count(DISTINCT CASE WHEN mac <> 'blank' THEN mac END) AS macs, count(*) AS entries
FROM leases_once GROUP BY 1, 2
"""

NEW_DEVICES_DAILY_SQL = _L + """,
f AS (SELECT mac, CAST(min(polled_at) AS DATE) AS day FROM leases_once WHERE mac <> 'blank' GROUP BY mac)
SELECT day, count(*) AS new_macs,
  count(*) FILTER (WHERE mac NOT IN (SELECT lower(rtrim(mac)) FROM devices)) AS unknown_macs
FROM f GROUP BY day
"""

RANDOM_MAC_SHARE_SQL = _L + """,
m AS (SELECT DISTINCT interface, CAST(date_trunc('month', polled_at) AS DATE) AS month, mac
      FROM leases_once WHERE regexp_matches(mac, '^[0-9a-f]{2}(:[0-9a-f]{2}){5}$'))
SELECT interface, month, count(*) AS macs,
  count(*) FILTER (WHERE (CAST(('0x' || substr(mac, 1, 2)) AS INTEGER) & 2) <> 0) AS random_macs,
  (count(*) FILTER (WHERE (CAST(('0x' || substr(mac, 1, 2)) AS INTEGER) & 2) <> 0)) / count(*) AS share
FROM m GROUP BY interface, month
"""

RESERVATION_REPORT_SQL = _L + """
SELECT mac,
  count(*) FILTER (WHERE lease_time = TIMESTAMP '1970-01-01 00:00:01') AS reserved_entries,
  count(*) FILTER (WHERE lease_time <> TIMESTAMP '1970-01-01 00:00:01') AS dated_entries,
  list_sort(list(DISTINCT ip_num) FILTER (WHERE lease_time = TIMESTAMP '1970-01-01 00:00:01')) AS reserved_ips
FROM leases_once GROUP BY mac
HAVING count(*) FILTER (WHERE lease_time = TIMESTAMP '1970-01-01 00:00:01') > 0
"""

LEASE_RENEWAL_GAPS_SQL = _L + """,
t AS (SELECT DISTINCT mac, lease_time FROM leases
      WHERE mac <> 'blank' AND lease_time <> TIMESTAMP '1970-01-01 00:00:01'),
g AS (SELECT mac, date_diff('second', lag(lease_time) OVER (PARTITION BY mac ORDER BY lease_time), lease_time) AS gap FROM t)
SELECT mac, count(*) AS renewals, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap
FROM g WHERE gap IS NOT NULL GROUP BY mac
"""

INTERFACE_POOL_USAGE_SQL = _L + """
SELECT firewall_id, interface, CAST(polled_at AS DATE) AS day,
  count(DISTINCT ip_num) AS addresses,
  count(DISTINCT CASE WHEN mac <> 'blank' THEN mac END) AS macs,
  count(*) AS entries,
  count(*) FILTER (WHERE lease_time = TIMESTAMP '1970-01-01 00:00:01') AS reserved
FROM leases_once GROUP BY 1, 2, 3
"""
