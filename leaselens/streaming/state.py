"""Per-batch Parquet snapshots used as streaming state.

Layout: ``<root>/batch=<id>/<attempt>/`` with Spark's ``_SUCCESS`` marker when
the write completed.  Nothing is deleted or overwritten: a replayed batch
writes a new attempt, and readers take any complete attempt of the greatest
batch id they are allowed to see (attempts of one batch are equal).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    fs, p = _fs(spark, root)
    out: dict[int, str] = {}
    if not fs.exists(p):
        return out
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("batch=")):
            continue
        bid = int(name.split("=", 1)[1])
        for att in fs.listStatus(st.getPath()):
            if att.isDirectory() and fs.exists(
                    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(att.getPath(), "_SUCCESS")):
                out[bid] = att.getPath().toString()
                break
    return out


class SnapshotState:
    """Snapshots of one state table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def read_before(self, batch_id: int) -> DataFrame:
        """The newest complete snapshot of a batch before ``batch_id`` (empty if none)."""
        done = {b: p for b, p in _complete_batches(self.spark, self.root).items() if b < batch_id}
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(done[max(done)])

    def read_latest(self) -> DataFrame:
        """The newest complete snapshot (empty if none)."""
        return self.read_before(2 ** 62)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as this batch's snapshot and return it read back."""
        path = f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def write_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the snapshot that follows the newest one."""
        return self.write(df, max(_complete_batches(self.spark, self.root), default=-1) + 1)


class ChangeLog:
    """Append-only per-batch change sets under ``root``.

    Each batch writes every row of the keys that it changed; the current rows
    of a key are those of the greatest batch that wrote it.  Nothing is
    rewritten, so a batch writes what it changed, not the whole state.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(path)

    def rows(self, before: int = 2 ** 62) -> DataFrame:
        """Every row written by the complete batches below ``before``, with its ``_batch``, in one scan."""
        done = [p for b, p in _complete_batches(self.spark, self.root).items() if b < before]
        if not done:
            return self.spark.createDataFrame([], self.schema).withColumn("_batch", F.lit(0).cast("long"))
        below = F.substring_index("_metadata.file_path", "/batch=", -1)
        batch = F.substring_index(below, "/", 1).cast("long")
        return self.spark.read.schema(self.schema).parquet(*done).withColumn("_batch", batch)

    def current(self, before: int = 2 ** 62) -> DataFrame:
        """The latest rows of every key over the complete batches below ``before``."""
        rows = self.rows(before)
        latest = rows.groupBy(*self.key).agg(F.max("_batch").alias("_batch"))
        return rows.join(latest, [*self.key, "_batch"], "left_semi").drop("_batch")
