"""Stable new keys for inserted rows, without a global window.

An auto-increment key has no cheap distributed equivalent.  New rows are
spread over ``buckets`` hash buckets of their ordering columns; inside a
bucket they are numbered in order, and the key interleaves buckets:
``base + (n - 1) * buckets + bucket + 1``.  Keys are unique, deterministic for
the same input and bucket count, and never collide with keys up to ``base``.
Only the inserted rows are shuffled, and no single task sees them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def max_key(*columns) -> int:
    """Largest value over several (DataFrame, column) pairs; 0 when all are empty.

    Each maximum is a partial aggregation returning one row to the driver.
    """
    best = 0
    for df, col in columns:
        v = df.agg(F.max(col)).first()[0]
        if v is not None and v > best:
            best = int(v)
    return best


def assign_new_keys(df: DataFrame, base: int, order_cols, key: str = "uid",
                    buckets: int | None = None) -> DataFrame:
    """Give every row of ``df`` a new unique key greater than ``base``."""
    b = buckets or default_buckets(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    bucket = F.pmod(F.xxhash64(*cols), F.lit(b))
    w = Window.partitionBy("_bucket").orderBy(*cols)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_n", F.row_number().over(w))
        .withColumn(key, F.lit(base) + (F.col("_n") - 1) * F.lit(b) + F.col("_bucket") + 1)
        .drop("_bucket", "_n")
    )
