"""Lease ingest: type raw entries, keep the newest per MAC, merge into devices.

The firewall reports every lease on every poll, so the same lease repeats,
arrives late, or is replayed.  The merge is an upsert keyed by MAC that only
moves a device forward when a lease is *strictly* newer than the stored one,
which makes replays and late entries harmless and the merge idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import (
    fold,
    ip_from_parts,
    ip_parts,
    lease_time_from_parts,
    lease_time_parts,
    sentinel,
    strip_ws,
)
from leaselens.operators.keys import max_key
from leaselens.sources.tables import DEVICE_COLUMNS

LEASE_COLUMNS = [
    "seq", "poll_id", "firewall_id", "interface", "mac", "ip_num", "hostname",
    "lease_time", "source",
]
REJECT_COLUMNS = ["seq", "reason", "ip", "mac", "hostname", "leasetime"]


def normal_mac(c):
    """Trimmed, lower-case MAC; 'blank' when missing or empty."""
    m = F.lower(strip_ws(c))
    return F.when(m.isNull() | (m == F.lit("")), F.lit("blank")).otherwise(m)


def classify_leases(raw: DataFrame) -> DataFrame:
    """All raw columns plus the typed columns and a reject ``reason``.

    ``reason`` is 'bad_ip' when the address is missing or not IPv4 (checked
    first), 'bad_time' when a lease time is present but unreadable, else NULL.
    A missing lease time is a reservation and gets the sentinel time.

    Each text is split in a step of its own and read in the next, because an
    expression that uses the parts several times would split anew for each use.
    """
    split = raw.select("*", ip_parts("ip").alias("_octets"), lease_time_parts("leasetime").alias("_time_parts"))
    read = split.select(*raw.columns, ip_from_parts("_octets").alias("ip_num"),
                        lease_time_from_parts("_time_parts").alias("_parsed"))
    parsed = F.col("_parsed")
    return read.select(
        *raw.columns,
        F.when(F.col("ip_num").isNull(), F.lit("bad_ip"))
        .when(F.col("leasetime").isNotNull() & parsed.isNull(), F.lit("bad_time"))
        .alias("reason"),
        normal_mac("mac").alias("_mac"),
        "ip_num",
        F.when((F.col("hostname").isNull()) | (F.col("hostname") == F.lit("")), F.lit("blank"))
        .otherwise(F.col("hostname")).alias("_hostname"),
        F.when(F.col("leasetime").isNull(), sentinel()).otherwise(parsed).alias("lease_time"),
    )


def _accepted(classified: DataFrame, columns=LEASE_COLUMNS) -> DataFrame:
    """The accepted rows of ``classify_leases``, with the given lease columns.

    The rows are kept with ``inline`` of a one-element array when the row is
    valid (no array otherwise) rather than with a filter: Catalyst pushes a
    filter, and with it the whole parse, below any repartition and then
    evaluates the parse a second time in the projection.  A generator stays
    where it is, so the parse runs once, on the partitioning the caller chose.
    The scan reads what the named columns need.
    """
    typed = {"mac": F.col("_mac"), "hostname": F.col("_hostname"), "source": F.lit("FW")}
    row = F.array(F.struct(*[typed.get(c, F.col(c)).alias(c) for c in columns]))
    return classified.select(F.inline(F.when(F.col("reason").isNull(), row)))


def typed_leases(raw: DataFrame, *columns: str) -> DataFrame:
    """Accepted leases with the named columns, or with all of them, polled_at included."""
    extra = [x for x in ("polled_at",) if x in raw.columns]
    return _accepted(classify_leases(raw), columns or [*LEASE_COLUMNS, *extra])


def normalize_leases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw entries into typed leases and rejects (with a reason)."""
    c = classify_leases(raw)
    rejects = c.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return _accepted(c), rejects


def classified_rows(raw: DataFrame) -> DataFrame:
    """Typed columns of every entry, with ``rejected``, ``reason`` and, for rejects, the raw columns.

    Written once, it yields both the typed leases and the quarantine from a
    single parse; see ``split_classified``.
    """
    c = classify_leases(raw)
    extra = [x for x in ("polled_at",) if x in raw.columns]
    as_given = [F.when(F.col("reason").isNotNull(), F.col(x)).alias(f"raw_{x}") for x in ("ip", "mac", "hostname", "leasetime")]
    return c.select(
        "seq", "poll_id", "firewall_id", "interface", *extra,
        F.col("_mac").alias("mac"), "ip_num", F.col("_hostname").alias("hostname"),
        "lease_time", F.lit("FW").alias("source"),
        *as_given, "reason", F.col("reason").isNotNull().alias("rejected"),
    )


def split_classified(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed leases, rejects) from ``classified_rows`` output (e.g. read back)."""
    extra = [x for x in ("polled_at",) if x in rows.columns]
    leases = rows.where(~F.col("rejected")).select(*LEASE_COLUMNS, *extra)
    rejects = rows.where("rejected").select(
        "seq", "reason", F.col("raw_ip").alias("ip"), F.col("raw_mac").alias("mac"),
        F.col("raw_hostname").alias("hostname"), F.col("raw_leasetime").alias("leasetime"))
    return leases, rejects


def newest_and_rejected(rows: DataFrame) -> DataFrame:
    """Of ``classified_rows``, every reject and the newest lease per MAC.

    Much less to keep than all entries when both are used: the window drops the
    others in the task that read them.  Each reject gets a number, and so a
    window partition, of its own.
    """
    w = Window.partitionBy("mac", "_reject").orderBy(F.col("lease_time").desc(), F.col("seq").asc())
    return (
        rows.withColumn("_reject", F.when(F.col("rejected"), F.monotonically_increasing_id()))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_reject", "_rn")
    )


def newest_lease_per_mac(leases: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One lease per MAC (and value of the columns ``within``): greatest lease time, then lowest seq.

    ``row_number() == 1`` plans as a window group limit, which keeps only the
    local top row per MAC *before* the shuffle, so the hot multi-VLAN MAC
    sends one row per task instead of all its rows.
    """
    w = Window.partitionBy("mac", *within).orderBy(F.col("lease_time").desc(), F.col("seq").asc())
    return (
        leases.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("mac", "seq", "ip_num", "hostname", "lease_time", "interface", "firewall_id")
    )


def _matched(devices: DataFrame, newest: DataFrame) -> DataFrame:
    d = devices.withColumn("_key", fold("mac"))
    n = newest.select(
        F.col("mac").alias("_key"), F.col("seq").alias("_seq"),
        F.col("ip_num").alias("_ip_num"), F.col("hostname").alias("_hostname"),
        F.col("lease_time").alias("_lease_time"), *[F.col("uid").alias("_uid")] * ("uid" in newest.columns),
    )
    return d.join(n, "_key", "full_outer")


def merge_leases(devices: DataFrame, newest: DataFrame,
                 members: DataFrame | None = None, base: int | None = None) -> DataFrame:
    """Upsert the newest lease per MAC into devices.

    A matched device takes the lease's address, host name and time only when
    the lease time is strictly greater than the stored one (a NULL stored time
    never updates).  Each unmatched lease becomes a new collected device with
    the ``uid`` that ``newest`` gives it, or else a new one above every device uid
    and every membership's device uid (``base``, computed from both when not given).
    """
    j = _matched(devices, newest)
    if "uid" not in newest.columns and base is None:
        refs = [(devices, "uid")]
        if members is not None:
            refs.append((members, "device_uid"))
        base = max_key(*refs)
    # devices.uid is never NULL, so a NULL uid marks a lease with no device.
    new = F.col("uid").isNull()
    take = new | F.coalesce(F.col("_lease_time") > F.col("lease_time"), F.lit(False))

    def newest_of(name: str):
        return F.when(take, F.col(f"_{name}")).otherwise(F.col(name)).alias(name)

    # The chosen lease's seq is unique per MAC, so base + seq is a new,
    # deterministic key that needs no extra shuffle to number the rows.
    new_uid = F.col("_uid") if "uid" in newest.columns else F.lit(base) + F.col("_seq")
    return j.select(
        F.coalesce("uid", new_uid).alias("uid"),
        F.when(new, F.col("_key")).otherwise(F.col("mac")).alias("mac"), "vendor",
        newest_of("ip_num"), newest_of("hostname"), "display_name", newest_of("lease_time"),
        F.when(new, F.lit("FW")).otherwise(F.col("source")).alias("source"),
    )


def merge_outcomes(devices: DataFrame, newest: DataFrame) -> DataFrame:
    """Per newest lease: 'inserted', 'updated' or 'unchanged', with old and new times."""
    d = devices.select(fold("mac").alias("mac"), F.col("lease_time").alias("old_lease_time"),
                       F.lit(True).alias("_hit"))
    n = newest.select("mac", F.col("lease_time").alias("new_lease_time"))
    j = n.join(d, "mac", "left")
    outcome = (
        F.when(F.col("_hit").isNull(), F.lit("inserted"))
        .when(F.coalesce(F.col("new_lease_time") > F.col("old_lease_time"), F.lit(False)),
              F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("mac", outcome.alias("outcome"), "old_lease_time", "new_lease_time")


# ------------------------------------------------------------ check SQL (DuckDB)

# typed lease_log rows (all rows, replays included) with a reject reason
TYPED_LEASES_CTE = r"""
typed AS (
  SELECT l.*,
    regexp_replace(l.ip, '^\s+|\s+$', '', 'g') AS _ip,
    regexp_replace(regexp_replace(l.leasetime, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS _lt
  FROM lease_log l
),
parts AS (
  SELECT t.*,
    regexp_matches(coalesce(_ip, ''), '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$') AS _ipm,
    regexp_extract(_lt, '^\S+ ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9]) ([0-9]{4})$',
                   ['mo', 'd', 'h', 'mi', 's', 'y']) AS _ltp
  FROM typed t
),
conv AS (
  SELECT p.*,
    CASE WHEN _ipm THEN
      list_transform(string_split(_ip, '.'), lambda x: CAST(x AS BIGINT)) END AS _oct,
    try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
        TRY_CAST(_ltp.y AS INTEGER),
        list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(_ltp.mo)),
        TRY_CAST(_ltp.d AS INTEGER), TRY_CAST(_ltp.h AS INTEGER),
        TRY_CAST(_ltp.mi AS INTEGER), TRY_CAST(_ltp.s AS INTEGER)),
      '%Y-%m-%d %H:%M:%S') AS _parsed
  FROM parts p
),
leases_all AS (
  SELECT c.seq, c.poll_id, c.firewall_id, c.polled_at, c.interface, c.ip, c.mac AS raw_mac,
    c.hostname AS raw_hostname, c.leasetime,
    CASE WHEN coalesce(lower(regexp_replace(c.mac, '^\s+|\s+$', '', 'g')), '') = '' THEN 'blank'
         ELSE lower(regexp_replace(c.mac, '^\s+|\s+$', '', 'g')) END AS mac,
    CASE WHEN c._oct IS NOT NULL AND list_max(c._oct) <= 255
         THEN c._oct[1] * 16777216 + c._oct[2] * 65536 + c._oct[3] * 256 + c._oct[4] END AS ip_num,
    CASE WHEN c.hostname IS NULL OR c.hostname = '' THEN 'blank' ELSE c.hostname END AS hostname,
    CASE WHEN c.leasetime IS NULL THEN TIMESTAMP '1970-01-01 00:00:01'
         WHEN _ltp.mo = '' THEN NULL ELSE c._parsed END AS lease_time,
    CASE WHEN NOT (c._oct IS NOT NULL AND list_max(c._oct) <= 255) THEN 'bad_ip'
         WHEN c.leasetime IS NOT NULL AND (_ltp.mo = '' OR c._parsed IS NULL) THEN 'bad_time'
    END AS reason
  FROM conv c
),
leases AS (SELECT * FROM leases_all WHERE reason IS NULL),
leases_once AS (SELECT DISTINCT ON (seq) * FROM leases ORDER BY seq)
"""

NORMALIZE_LEASES_SQL = f"""
WITH {TYPED_LEASES_CTE}
SELECT seq, poll_id, firewall_id, interface, mac, ip_num, hostname, lease_time, 'FW' AS source
FROM leases
"""

LEASE_REJECTS_SQL = f"""
WITH {TYPED_LEASES_CTE}
SELECT seq, reason, ip, raw_mac AS mac, raw_hostname AS hostname, leasetime
FROM leases_all WHERE reason IS NOT NULL
"""

NEWEST_LEASE_PER_MAC_SQL = f"""
WITH {TYPED_LEASES_CTE}
SELECT mac, seq, ip_num, hostname, lease_time, interface, firewall_id FROM (
  SELECT *, row_number() OVER (PARTITION BY mac ORDER BY lease_time DESC, seq) AS rn FROM leases
) WHERE rn = 1
"""

# the merged devices table; inserted devices are keyed base + seq, base being
# the largest device reference
MERGED_DEVICES_CTE = """
base AS (
  SELECT greatest(coalesce((SELECT max(uid) FROM devices), 0),
                  coalesce((SELECT max(device_uid) FROM group_members), 0)) AS b
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mac ORDER BY lease_time DESC, seq) AS rn FROM leases
  ) WHERE rn = 1
),
merged_devices AS (
  SELECT d.uid, d.mac, d.vendor,
    CASE WHEN n.lease_time > d.lease_time THEN n.ip_num ELSE d.ip_num END AS ip_num,
    CASE WHEN n.lease_time > d.lease_time THEN n.hostname ELSE d.hostname END AS hostname,
    d.display_name,
    CASE WHEN n.lease_time > d.lease_time THEN n.lease_time ELSE d.lease_time END AS lease_time,
    d.source
  FROM devices d LEFT JOIN newest n ON lower(rtrim(d.mac)) = n.mac
  UNION ALL
  SELECT (SELECT b FROM base) + n.seq, n.mac, NULL, n.ip_num, n.hostname, NULL, n.lease_time, 'FW'
  FROM newest n WHERE n.mac NOT IN (SELECT lower(rtrim(mac)) FROM devices)
)
"""

MERGE_LEASES_SQL = f"WITH {TYPED_LEASES_CTE}, {MERGED_DEVICES_CTE} SELECT * FROM merged_devices"

MERGE_OUTCOMES_SQL = f"""
WITH {TYPED_LEASES_CTE},
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mac ORDER BY lease_time DESC, seq) AS rn FROM leases
  ) WHERE rn = 1
)
SELECT n.mac,
  CASE WHEN d.uid IS NULL THEN 'inserted' WHEN n.lease_time > d.lease_time THEN 'updated'
       ELSE 'unchanged' END AS outcome,
  d.lease_time AS old_lease_time, n.lease_time AS new_lease_time
FROM newest n LEFT JOIN devices d ON lower(rtrim(d.mac)) = n.mac
"""
