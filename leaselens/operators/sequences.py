"""Ordered-sequence operators that stay balanced when one key is hot.

Runs (gaps and islands), gap-based sessions and "greatest value seen
earlier" all need each key's rows in order.  A plain window partitioned by
the key sends every row of a hot key (one appliance MAC holds a tenth of the
lease log) to one task.  Here each key is cut into chunks (by time or by
arrival range); the rows are shuffled by (key, chunk), solved within a chunk,
and reduced to one row per chunk-local run or session.  Runs are then numbered
from one summary row per chunk, so a key that changes its value on every row
costs one task no more than its number of chunks.

Each function first removes exact copies (rows with the same ``seq``) with a
map-side combining aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaselens.functions import wall_day, wall_hour

DEFAULT_CHUNK = "hour"


def time_chunk(ts: str, unit: str = DEFAULT_CHUNK) -> Column:
    """Chunk id of a timestamp: the start of its wall-clock hour or day."""
    if unit == "hour":
        return wall_hour(ts)
    if unit == "day":
        return wall_day(ts)
    raise ValueError(f"chunk unit must be 'hour' or 'day', not {unit!r}")


def _distinct_in_chunks(df: DataFrame, key: str, chunk: Column, seq: str) -> DataFrame:
    """Rows with a ``_chunk`` column, one per seq.

    The de-duplication is a grouped aggregate, so copies of an entry are
    combined map-side before any shuffle: even a group of copies holding a
    large share of the log never reaches one task whole.  The windows that
    follow shuffle the de-duplicated rows by (key, chunk).
    """
    return df.withColumn("_chunk", chunk).dropDuplicates([key, "_chunk", seq])


def runs(df: DataFrame, key: str, value: str, ts: str = "polled_at", seq: str = "seq",
         chunk_unit: str = DEFAULT_CHUNK) -> DataFrame:
    """Maximal runs of equal ``value`` in each key's rows ordered by (ts, seq).

    Returns key, run (1-based within the key), value, first_seen, last_seen
    (first and last ``ts`` of the run) and entries (rows in the run).
    """
    rows = _distinct_in_chunks(df, key, time_chunk(ts, chunk_unit), seq)
    w1 = Window.partitionBy(key, "_chunk").orderBy(ts, seq)
    prev = F.lag(value).over(w1)
    starts = F.when(prev.isNull() | ~prev.eqNullSafe(F.col(value)), 1).otherwise(0)
    local = (
        rows.withColumn("_start", starts)
        .withColumn("_local", F.sum("_start").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_chunk", "_local")
        .agg(F.first(value).alias(value), F.min(ts).alias("first_seen"),
             F.max(ts).alias("last_seen"), F.count("*").alias("entries"))
    )
    per_chunk = local.groupBy(key, "_chunk").agg(
        F.max("_local").alias("_runs"), F.min_by(value, "_local").alias("_head"),
        F.max_by(value, "_local").alias("_tail"))
    w2 = Window.partitionBy(key).orderBy("_chunk")
    # 1 when the chunk's first run continues the last run of the chunk before
    goes_on = F.coalesce((F.lag("_tail").over(w2) == F.col("_head")).cast("int"), F.lit(0))
    before = F.sum(F.col("_runs") - F.col("_goes_on")).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_chunk.withColumn("_goes_on", goes_on).select(
        F.col(key).alias("_k"), F.col("_chunk").alias("_c"),
        (F.coalesce(before, F.lit(0)) - F.col("_goes_on")).alias("_offset"))
    numbered = local.join(offsets, local[key].eqNullSafe(offsets["_k"]) & local["_chunk"].eqNullSafe(offsets["_c"]))
    return numbered.groupBy(key, (F.col("_offset") + F.col("_local")).cast("int").alias("run")).agg(
        F.first(value).alias(value), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("entries").alias("entries"))


def sessions(df: DataFrame, key: str, gap_seconds: int, ts: str = "polled_at",
             seq: str = "seq", collect: str | None = None,
             chunk_unit: str = DEFAULT_CHUNK) -> DataFrame:
    """Sessions of each key: a gap longer than ``gap_seconds`` starts a new one.

    Returns key, session_start, session_end, observations and, when
    ``collect`` names a column, ``distinct_<collect>``: the distinct values of
    that column over the session (as a sorted array).
    """
    rows = _distinct_in_chunks(df, key, time_chunk(ts, chunk_unit), seq)
    w1 = Window.partitionBy(key, "_chunk").orderBy(ts, seq)
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    prev = F.lag(ts).over(w1)
    starts = F.when(prev.isNull() | (F.col(ts) > prev + gap), 1).otherwise(0)
    aggs = [F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count("*").alias("_n")]
    if collect:
        aggs.append(F.collect_set(collect).alias("_set"))
    local = (
        rows.withColumn("_start", starts)
        .withColumn("_local", F.sum("_start").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_chunk", "_local").agg(*aggs)
    )
    w2 = Window.partitionBy(key).orderBy("_chunk", "_local")
    prev_last = F.lag("_last").over(w2)
    start2 = F.when(
        prev_last.isNull()
        | (F.col("_first") > prev_last + gap), 1
    ).otherwise(0)
    stitched = local.withColumn("_start", start2).withColumn(
        "_sess", F.sum("_start").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = [F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
           F.sum("_n").alias("observations")]
    if collect:
        out.append(F.sort_array(F.array_distinct(F.flatten(F.collect_list("_set"))))
                   .alias(f"distinct_{collect}"))
    return stitched.groupBy(key, "_sess").agg(*out).drop("_sess")


def earlier_maximum(df: DataFrame, key: str, value: str, seq: str = "seq",
                    chunk_size: int = 100_000) -> DataFrame:
    """Each row with ``_earlier_max``: the greatest ``value`` among rows of the
    same key with a smaller ``seq`` (NULL when there is none).

    Chunks are ranges of ``chunk_size`` consecutive seq values.  Inside a
    chunk a running maximum gives the local part; a running maximum over
    per-chunk maxima (one row per key and chunk) gives what earlier chunks
    contribute.
    """
    rows = _distinct_in_chunks(df, key, F.floor(F.col(seq) / F.lit(chunk_size)), seq)
    w1 = Window.partitionBy(key, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local_max", F.max(value).over(w1))
    per_chunk = rows.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    w2 = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.withColumn("_carry", F.max("_chunk_max").over(w2)).drop("_chunk_max")
    return (
        rows.join(carry, [key, "_chunk"], "left")
        .withColumn("_earlier_max", F.greatest("_local_max", "_carry"))
        .drop("_chunk", "_local_max", "_carry")
    )
