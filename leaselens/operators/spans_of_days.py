"""Distinct devices over any span of days, from stored sketches instead of the log.

Each firewall and day has one HyperLogLog sketch of its MACs.  A union of
sketches counts a device once however often it is in them, which has two uses.
New entries, late and repeated ones included, are added by a union with what is
stored.  And any span of days is the union of two that may overlap, each a
power of two long, so a span of a year takes two sketches and not 365.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaselens.operators.history import not_blank

SKETCH_BITS = 12  # 4 KB a sketch, a standard error of 1.6%
SPANS = (7, 30, 90)
SKETCHES = T.StructType([T.StructField("firewall_id", T.LongType()), T.StructField("day", T.DateType()),
                         T.StructField("macs", T.BinaryType())])


def daily_sketches(leases: DataFrame, stored: DataFrame) -> DataFrame:
    """firewall_id, day and macs (a sketch) of the entries and of the ``stored`` sketches, which may be none."""
    new = leases.where(not_blank()).groupBy("firewall_id", F.to_date("polled_at").alias("day")).agg(
        F.hll_sketch_agg("mac", SKETCH_BITS).alias("macs"))
    return stored.select(*new.columns).union(new).groupBy("firewall_id", "day").agg(F.hll_union_agg("macs").alias("macs"))


def distinct_devices(sketches: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """firewall_id, last_day, days and approx_macs for spans that end on each day with entries.

    Spans may begin before the first entry; days without entries add nothing.
    """
    levels = {days: days.bit_length() - 1 for days in spans}
    level = sketches.select("firewall_id", F.col("day").alias("first"), F.col("day").alias("seen"), "macs")
    parts = []
    for k in range(max(levels.values()) + 1):
        for days in (d for d, at in levels.items() if at == k):
            ends = F.array_distinct(F.array(F.date_add("first", days - 1), F.date_add("first", (1 << k) - 1)))
            parts.append(level.select("firewall_id", F.explode(ends).alias("last_day"), F.lit(days).alias("days"),
                                      "seen", "macs"))
        begins = F.explode(F.array("first", F.date_sub("first", 1 << k))).alias("first")
        level = level.select("firewall_id", begins, "seen", "macs").groupBy("firewall_id", "first").agg(
            F.max("seen").alias("seen"), F.hll_union_agg("macs").alias("macs"))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return (every.groupBy("firewall_id", "last_day", "days")
            .agg(F.max("seen").alias("seen"), F.hll_sketch_estimate(F.hll_union_agg("macs")).cast("double").alias("approx_macs"))
            .where("seen = last_day").drop("seen"))
