"""Backfill: lay a stored table out as a file stream in arrival order.

The streaming jobs consume a folder of Parquet files.  To run history
through the same code (a backfill, or a reprocessing after a fix), the table
is appended to a stream folder in ``parts`` consecutive ranges of its
arrival column, one append per range, so the file stream sees the ranges in
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A range often lies in a few files of an ordered table.  Written as files of this
# size, it is read by all cores instead of one task per file.
ROWS_PER_FILE = 200_000


def replay_ranges(df: DataFrame, order_col: str, out_dir: str, run, parts: int = 4):
    """Append one arrival range at a time and let ``run()`` process it before the next.

    ``run`` starts a query that takes all new files in one micro-batch and
    resumes from its checkpoint, so ranges are seen whole and in order however
    many files they have.  Returns what the last run returned.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        lo = hi = 0
    width, out = (hi - lo) // parts + 1, None
    for start in range(lo, hi + 1, width):
        part = df.where((F.col(order_col) >= start) & (F.col(order_col) < start + width))
        part.write.option("maxRecordsPerFile", ROWS_PER_FILE).mode("append").parquet(out_dir)
        out = run()
    return out


def stage_as_stream(df: DataFrame, order_col: str, out_dir: str, parts: int = 4) -> str:
    """Append ``df`` to ``out_dir`` in ``parts`` ranges of ``order_col``."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        df.limit(0).write.mode("append").parquet(out_dir)
        return out_dir
    width = (hi - lo) // parts + 1
    for i in range(parts):
        start, stop = lo + i * width, lo + (i + 1) * width
        (df.where((F.col(order_col) >= start) & (F.col(order_col) < stop))
         .sortWithinPartitions(order_col)
         .write.mode("append").parquet(out_dir))
    return out_dir
