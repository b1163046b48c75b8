"""The login mappings of past dates, rebuilt from the lease log.

Old firewall logs name only addresses.  For each of a series of weekly instants
this works out which name held which address then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import fold, ip_text, is_reserved, name_of, ts_literal
from leaselens.operators.ingest import TYPED_LEASES_CTE
from leaselens.operators.sqlparts import IP_TEXT

FIRST_INSTANT = "2025-01-06 00:00:00"
WEEKS = 53


def polled_week(first: str, weeks: int) -> Column:
    """The number of the first weekly instant that a row was polled before, ``weeks`` if there is none."""
    days = F.datediff(F.to_date("polled_at"), F.to_date(ts_literal(first)))
    # midnight instants: an entry polled on day 0 to 6 first counts at instant 1
    return F.least(F.greatest(F.floor(days / F.lit(7)) + 1, F.lit(0)), F.lit(weeks)).cast("int")


def mapping_history(leases: DataFrame, devices: DataFrame, first: str = FIRST_INSTANT,
                    weeks: int = WEEKS, week: Column | None = None) -> DataFrame:
    """as_of, mac, name and ip of every mapping at ``weeks`` weekly instants from ``first``.

    Only entries polled before an instant count for it, or those whose number
    ``week`` of the first instant that they count for is not above its own.  The log is reduced
    map-side to the newest lease per MAC and week, so later steps see at most
    one row per MAC and instant.
    """
    week = polled_week(first, weeks) if week is None else week
    lease = F.struct("lease_time", (-F.col("seq")).alias("order"), "ip_num", "hostname")
    weekly = leases.groupBy("mac", week.alias("week")).agg(F.max(lease).alias("lease")).where(
        F.col("week") < weeks)
    by_week = Window.partitionBy("mac").orderBy("week")  # at most one row per week
    until = F.coalesce(F.lead("week").over(by_week), F.lit(weeks)) - 1
    held = (
        weekly.withColumn("lease", F.max("lease").over(by_week)).withColumn("until", until)
        .select("mac", F.explode(F.sequence("week", "until")).alias("week"), "lease.*")
    )
    newest = held.groupBy("week", "ip_num").agg(F.max("lease_time").alias("lease_time"))
    names = devices.groupBy(fold("mac").alias("mac")).agg(
        F.min(F.struct("uid", "display_name"))["display_name"].alias("display_name"))
    as_of = ts_literal(first) + F.make_dt_interval(F.col("week") * 7)
    reported = F.when(fold("hostname") != F.lit("blank"), F.col("hostname"))
    return (
        held.withColumn("as_of", as_of)
        .where(is_reserved() | (F.col("lease_time") > F.col("as_of") - F.expr("INTERVAL 7 DAYS")))
        .join(newest, ["week", "ip_num", "lease_time"], "left_semi")
        .join(names, "mac", "left")
        .select("as_of", "mac", name_of(hostname=reported).alias("name"), ip_text("ip_num").alias("ip"))
        .where(F.col("name").isNotNull())
    )


def arrival_week(log: DataFrame, first: str = FIRST_INSTANT, weeks: int = WEEKS) -> Column:
    """The number of the first weekly instant by which a row of ``log`` had arrived.

    Rows arrive in the order of ``seq``.  A row had arrived by an instant if
    neither it nor a row before it was polled then or later.  One number for
    each instant tells that: the lowest seq polled from then on.
    """
    lowest = dict(log.groupBy(polled_week(first, weeks).alias("week")).agg(F.min("seq")).collect())
    after = [min((seq for at, seq in lowest.items() if at is not None and at > i), default=2 ** 63 - 1)
             for i in range(weeks)]
    starts, polled = F.array(*map(F.lit, after)), polled_week(first, weeks)
    in_time = (polled == weeks) | (F.col("seq") < F.get(starts, polled))
    return F.when(in_time, polled).otherwise(F.size(F.filter(starts, lambda s: s <= F.col("seq"))))


def export_corrections(log: DataFrame, leases: DataFrame, devices: DataFrame, first: str = FIRST_INSTANT,
                       weeks: int = WEEKS) -> DataFrame:
    """Mappings of past exports that rows arriving later have changed, added or removed.

    The export as known then is made of the rows that had arrived by its
    instant, the one as known now of all rows polled before it.
    """
    then = mapping_history(leases, devices, first, weeks, arrival_week(log, first, weeks))
    now = mapping_history(leases, devices, first, weeks)
    both = (then.withColumnsRenamed({"name": "name_then", "ip": "ip_then"})
            .join(now.withColumnsRenamed({"name": "name_now", "ip": "ip_now"}), ["as_of", "mac"], "full_outer"))
    same = F.col("name_then").eqNullSafe(F.col("name_now")) & F.col("ip_then").eqNullSafe(F.col("ip_now"))
    return both.where(~same).select("as_of", "mac", "name_then", "ip_then", "name_now", "ip_now")


def _exports_sql(counts: str) -> str:
    """The mappings at each instant, of the rows for which ``counts`` holds."""
    return f"""
t AS (SELECT TIMESTAMP '{FIRST_INSTANT}' + CAST(k * 7 AS INTEGER) * INTERVAL 1 DAY AS as_of FROM range({WEEKS}) r(k)),
held AS (
  SELECT * FROM (
    SELECT t.as_of, l.*, row_number() OVER (PARTITION BY t.as_of, l.mac ORDER BY l.lease_time DESC, l.seq) AS rn
    FROM t JOIN leases_once l ON {counts}
  ) WHERE rn = 1
),
top AS (SELECT as_of, ip_num, max(lease_time) AS lease_time FROM held GROUP BY as_of, ip_num),
names AS (
  SELECT lower(rtrim(mac)) AS mac, display_name,
    row_number() OVER (PARTITION BY lower(rtrim(mac)) ORDER BY uid) AS rn FROM devices
),
named AS (
  SELECT h.*, coalesce(n.display_name, CASE WHEN lower(rtrim(h.hostname)) <> 'blank' THEN h.hostname END) AS name
  FROM held h JOIN top USING (as_of, ip_num, lease_time) LEFT JOIN names n ON n.mac = h.mac AND n.rn = 1
)
SELECT as_of, mac, name, {IP_TEXT.format(c='ip_num')} AS ip FROM named
WHERE name IS NOT NULL
  AND (lease_time = TIMESTAMP '1970-01-01 00:00:01' OR lease_time > as_of - INTERVAL 7 DAY)
"""


MAPPING_HISTORY_SQL = f"WITH {TYPED_LEASES_CTE}, {_exports_sql('l.polled_at < t.as_of')}"

EXPORT_CORRECTIONS_SQL = f"""
WITH {TYPED_LEASES_CTE},
late AS (SELECT seq, max(polled_at) OVER (ORDER BY seq RANGE UNBOUNDED PRECEDING) AS latest FROM lease_log),
past AS (WITH {_exports_sql('l.seq IN (SELECT seq FROM late WHERE latest < t.as_of)')}),
present AS (WITH {_exports_sql('l.polled_at < t.as_of')})
SELECT as_of, mac, p.name AS name_then, p.ip AS ip_then, n.name AS name_now, n.ip AS ip_now
FROM past p FULL JOIN present n USING (as_of, mac)
WHERE p.name IS DISTINCT FROM n.name OR p.ip IS DISTINCT FROM n.ip
"""
