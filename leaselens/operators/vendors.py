"""Hardware vendors of collected devices, by longest matching MAC prefix.

Only devices whose vendor was never looked up (collected rows with a NULL
vendor) are filled; a looked-up value, 'Unknown' included, is kept.  The
registry holds 24-, 28- and 36-bit blocks (6, 7 or 9 hex digits) and longer
blocks sit inside registered 24-bit ones, so the longest match decides.
The registry is a small dimension table: its size is checked and it is
broadcast, so the device table is never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.config import DEFAULT_AS_OF
from leaselens.functions import fold, is_reserved, mac_hex, strip_ws
from leaselens.operators import sqlparts as q
from leaselens.operators.joins import sized_broadcast
from leaselens.operators.mappings import is_fresh
from leaselens.sources.tables import DEVICE_COLUMNS

PREFIX_LENGTHS = (9, 7, 6)
FULLWIDTH_COMMA = "，"


def is_pending(source="source", vendor="vendor"):
    """Collected device (source 'FW', any case) whose vendor is NULL."""
    return F.coalesce(fold(source) == F.lit("fw"), F.lit(False)) & F.col(vendor).isNull()


def pending_vendors(devices: DataFrame) -> DataFrame:
    """uid and MAC of collected devices whose vendor was never looked up."""
    return devices.where(is_pending()).select("uid", "mac")


def clean_registry(registry: DataFrame) -> DataFrame:
    """Upper-case hex prefixes of 6, 7 or 9 digits, one vendor per prefix."""
    p = F.upper(strip_ws("prefix"))
    return (
        registry.select(p.alias("prefix"), "vendor")
        .where(F.col("prefix").rlike(r"^[0-9A-F]+$")
               & F.length("prefix").isin(*PREFIX_LENGTHS))
        .groupBy("prefix").agg(F.min("vendor").alias("vendor"))
    )


def enrich_vendors(devices: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices with pending vendors filled from the registry, else 'Unknown'."""
    reg = sized_broadcast(clean_registry(registry))
    d = devices.withColumn("_hex", F.when(is_pending(), mac_hex("mac")))
    for n in PREFIX_LENGTHS:
        r = reg.select(F.col("prefix").alias(f"_p{n}"), F.col("vendor").alias(f"_v{n}"))
        d = d.join(r, F.substring(d["_hex"], 1, n) == r[f"_p{n}"], "left")
    found = F.coalesce(*[F.col(f"_v{n}") for n in PREFIX_LENGTHS])
    filled = F.when(found.isNotNull(), F.translate(found, FULLWIDTH_COMMA, "")).otherwise(
        F.lit("Unknown"))
    return d.select(
        *[F.when(is_pending(), filled).otherwise(F.col("vendor")).alias("vendor")
          if c == "vendor" else F.col(c) for c in DEVICE_COLUMNS]
    )


def vendor_mix(enriched: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Collected devices per vendor, and how many of them are fresh or reserved."""
    fw = enriched.where(F.coalesce(fold("source") == F.lit("fw"), F.lit(False)))
    fresh = is_fresh(as_of) | is_reserved()
    return fw.groupBy("vendor").agg(
        F.count("*").alias("devices"),
        F.count(F.when(fresh, 1)).alias("fresh_devices"),
    )




def enrich_cte(table: str = "devices") -> str:
    """DuckDB CTEs ending in ``enriched``: ``table`` with pending vendors filled."""
    return _ENRICH_CTE.replace("FROM devices d", f"FROM {table} d")


_ENRICH_CTE = r"""
reg AS (
  SELECT upper(trim(prefix)) AS prefix, min(vendor) AS vendor FROM oui_registry
  WHERE regexp_matches(upper(trim(prefix)), '^[0-9A-F]+$') AND length(trim(prefix)) IN (6, 7, 9)
  GROUP BY 1
),
dev AS (
  SELECT d.*,
    coalesce(lower(rtrim(d.source)) = 'fw', false) AND d.vendor IS NULL AS pending,
    CASE WHEN regexp_matches(upper(regexp_replace(regexp_replace(d.mac, '^\s+|\s+$', '', 'g'), '[:.\-]', '', 'g')), '^[0-9A-F]{12}$')
         THEN upper(regexp_replace(regexp_replace(d.mac, '^\s+|\s+$', '', 'g'), '[:.\-]', '', 'g')) END AS hex
  FROM devices d
),
enriched AS (
  SELECT uid, mac,
    CASE WHEN pending THEN coalesce(
      (SELECT replace(r.vendor, '，', '') FROM reg r WHERE starts_with(dev.hex, r.prefix)
       ORDER BY length(r.prefix) DESC LIMIT 1), 'Unknown') ELSE vendor END AS vendor,
    ip_num, hostname, display_name, lease_time, source
  FROM dev
)
"""

PENDING_VENDORS_SQL = """
SELECT uid, mac FROM devices
WHERE coalesce(lower(rtrim(source)) = 'fw', false) AND vendor IS NULL
"""

ENRICH_VENDORS_SQL = f"WITH {enrich_cte()} SELECT * FROM enriched"

VENDOR_MIX_SQL = f"""
WITH {_ENRICH_CTE}
SELECT vendor, count(*) AS devices,
  count(*) FILTER (WHERE d.lease_time > {q.AS_OF} - INTERVAL 7 DAY OR d.lease_time = {q.SENTINEL}) AS fresh_devices
FROM enriched d WHERE coalesce(lower(rtrim(source)) = 'fw', false)
GROUP BY vendor
"""
