"""As-of lookup: for each entry, the latest log row of its key at or before a time.

Spark has no as-of join.  Entries and log rows are put in one sequence and cut
into (key, day) chunks, so that a hot key is spread over tasks:

1. the log is reduced map-side to the best row per (key, time);
2. a running maximum inside each chunk gives the latest row of the same day;
3. a running maximum over one summary row per chunk gives what earlier days
   contribute.

The greater of 2 and 3 wins.  No pairs of entries and log rows are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import wall_day


def latest_before(entries: DataFrame, log: DataFrame, key: str, at: str, ts: str,
                  order: Column, value: Column, inclusive: bool = True) -> DataFrame:
    """``entries`` with ``latest``: ``value`` of the latest log row not after ``at``.

    Of log rows with the same time, the one with the greatest ``order`` counts.
    ``inclusive=False`` leaves out rows exactly at ``at``.  Entries without a
    key, a time or an earlier log row get NULL.
    """
    facts = (
        log.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(key).alias("_key"), F.col(ts).alias("_t"))
        .agg(F.max(F.struct(order.alias("o"), value.alias("v"))).alias("_b"))
        .select("_key", "_t", F.lit(0 if inclusive else 1).alias("_side"),
                F.struct(F.col("_t").alias("t"), F.col("_b.o").alias("o"),
                         F.col("_b.v").alias("v")).alias("_row"))
    )
    asked = entries.select(F.col(key).alias("_key"), F.col(at).alias("_t"),
                           F.lit(1 if inclusive else 0).alias("_side"),
                           F.struct(*entries.columns).alias("_entry"))
    rows = facts.unionByName(asked, allowMissingColumns=True).withColumn("_chunk", wall_day("_t"))
    so_far = Window.partitionBy("_key", "_chunk").orderBy("_t", "_side").rowsBetween(
        Window.unboundedPreceding, 0)
    same_day = rows.withColumn("_same", F.max("_row").over(so_far)).where(F.col("_entry").isNotNull())
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.where(F.col("_key").isNotNull()).groupBy("_key", "_chunk").agg(F.max("_row").alias("_last"))
        .select("_key", "_chunk", F.max("_last").over(before).alias("_earlier"))
    )
    return same_day.join(carry, ["_key", "_chunk"], "left").select(
        "_entry.*", F.greatest("_same", "_earlier")["v"].alias("latest"))
