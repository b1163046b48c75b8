"""Approximate dashboards over very large lease logs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation, well inside a 5% bound; quantiles use Spark's
Greenwald-Khanna sketch (``percentile_approx``) at accuracy 10,000, a rank
error of 0.01%.  Both are mergeable sketches built map-side.  The top host
names are counted exactly with a partially aggregated ``groupBy`` and a
per-task top-k (``orderBy().limit()`` plans as a take-ordered), which is both
cheaper than a sketch at this cardinality and error-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaselens.operators.history import not_blank, once_per_seq, renewal_gaps

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
TOP_HOSTNAMES = 20


def approx_distinct_macs_daily(leases: DataFrame) -> DataFrame:
    """Estimated distinct MACs and exact rows per firewall and day."""
    return (
        leases.where(not_blank())
        .groupBy("firewall_id", F.to_date("polled_at").alias("day"))
        .agg(F.approx_count_distinct("mac", DISTINCT_RSD).cast("double").alias("approx_macs"),
             F.count("*").alias("entries"))
    )


def approx_renewal_gap_quantiles(leases: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile renewal gap per interface."""
    g = renewal_gaps(leases)
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        g.groupBy("interface")
        .agg(F.count("*").alias("gaps"), q.alias("_q"))
        .select("interface", "gaps",
                *[F.col("_q")[i].cast("double").alias(n)
                  for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_hostnames(leases: DataFrame, k: int = TOP_HOSTNAMES) -> DataFrame:
    """The ``k`` most reported host names (trimmed, lower-cased) with their counts."""
    host = F.lower(F.trim(F.col("hostname")))
    counts = (
        once_per_seq(leases)
        .select(host.alias("hostname"))
        .where(F.col("hostname") != F.lit("blank"))
        .groupBy("hostname").agg(F.count("*").cast("double").alias("approx_count"))
    )
    return counts.orderBy(F.col("approx_count").desc(), "hostname").limit(k)
