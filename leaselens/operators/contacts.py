"""Which known devices an unknown one met on the network.

Two devices are in contact while both have a session on the same interface of
the same firewall.  Sessions are filed under the days that they cover and meet
only within a day, so long histories are never compared whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.functions import fold
from leaselens.operators import sequences
from leaselens.operators.history import SESSION_GAP_SECONDS, not_blank
from leaselens.operators.ingest import TYPED_LEASES_CTE

PLACE = ["firewall_id", "interface"]


def stranger_contacts(leases: DataFrame, devices: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """stranger, mac, first_contact, last_contact and seconds of every pair that was in contact.

    A stranger is a MAC without a stored device.  Contacts at several places
    add up, even at the same time; a shared instant is a contact of 0 seconds.
    """
    rows = leases.where(not_blank()).select("seq", "polled_at", F.struct(*PLACE, "mac").alias("who"))
    found = sequences.sessions(rows, "who", gap_seconds).select("who.*", "session_start", "session_end")
    known = devices.select(fold("mac").alias("mac")).distinct().withColumn("known", F.lit(True))
    days = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("day")
    daily = found.join(known, "mac", "left").select("*", days)
    strangers = daily.where(F.col("known").isNull()).select(
        *PLACE, "day", F.col("mac").alias("stranger"), F.col("session_start").alias("s_start"),
        F.col("session_end").alias("s_end"))
    start, end = F.greatest("s_start", "session_start"), F.least("s_end", "session_end")
    return (strangers.join(daily.where("known"), [*PLACE, "day"])
            # each contact counts on the day it begins
            .where((start <= end) & (F.to_date(start) == F.col("day")))
            .groupBy("stranger", "mac")
            .agg(F.min(start).alias("first_contact"), F.max(end).alias("last_contact"),
                 (F.sum(F.timestamp_diff("MICROSECOND", start, end)) / F.lit(1e6)).alias("seconds")))


STRANGER_CONTACTS_SQL = f"""
WITH {TYPED_LEASES_CTE},
o AS (
  SELECT *, coalesce(polled_at > lag(polled_at) OVER w + INTERVAL 2 HOUR, true)::INTEGER AS s FROM leases_once
  WHERE mac <> 'blank' WINDOW w AS (PARTITION BY mac, firewall_id, interface ORDER BY polled_at, seq)
),
r AS (
  SELECT *, sum(s) OVER (PARTITION BY mac, firewall_id, interface ORDER BY polled_at, seq ROWS UNBOUNDED PRECEDING) AS n
  FROM o
),
x AS (
  SELECT mac, firewall_id, interface, min(polled_at) AS a, max(polled_at) AS b,
    mac IN (SELECT lower(rtrim(mac)) FROM devices) AS known FROM r GROUP BY mac, firewall_id, interface, n
)
SELECT u.mac AS stranger, k.mac, min(greatest(u.a, k.a)) AS first_contact, max(least(u.b, k.b)) AS last_contact,
  sum(epoch_us(least(u.b, k.b)) - epoch_us(greatest(u.a, k.a)))::DOUBLE / 1e6 AS seconds
FROM x u JOIN x k ON u.firewall_id IS NOT DISTINCT FROM k.firewall_id AND u.interface IS NOT DISTINCT FROM k.interface
  AND u.a <= k.b AND k.a <= u.b
WHERE NOT u.known AND k.known GROUP BY u.mac, k.mac
"""
