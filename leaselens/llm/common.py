"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.config import new_output_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, read by Spark (any store Spark can open)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    The plan is cut there, so later steps neither repeat the work nor depend
    on executors that may be lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(word: Column) -> Column:
    """``word`` with only A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(
        F.translate(word, upper, upper.lower()))


def keep_matching(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose doc_id is (or with ``keep=False`` is not) in ``ids``.

    Only the columns of ``docs`` come back, whatever they are called.  A null
    doc_id equals a null doc_id.
    """
    other = ids.select(F.col("doc_id").alias("_matched_id")).distinct()
    return docs.join(other, docs["doc_id"].eqNullSafe(other["_matched_id"]),
                     "left_semi" if keep else "left_anti")


def fold(doc_id: Column | str, folds: int) -> Column:
    """A fixed fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents.

    The sample is chosen by a hash of the id, so reruns agree.  ``labels``
    holds one bounded set of ids, which is why it may be broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))


def components(edges: DataFrame) -> DataFrame:
    """id and label (the smallest id connected to it) from undirected edges (a, b).

    Every round takes the smallest label among the neighbours and then the
    label of that label, so long chains halve.  Labels are stored each round;
    nothing but a count of changes reaches the driver.
    """
    edges = edges.where("a is not null and b is not null and a <> b")
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "id")
    while True:
        labels = stored(labels, "labels")
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near")))
        step = (labels.join(near, labels["id"] == near["a"])
                .select("id", F.col("label").alias("old"), F.least("label", "near").alias("to")))
        target = labels.select(F.col("id").alias("t_id"), F.col("label").alias("t_label"))
        step = stored(step.join(target, step["to"] == target["t_id"], "left")
                      .select("id", "old", F.least("to", "t_label").alias("label")), "labels")
        labels = step.select("id", "label")
        if not step.where("label <> old").take(1):
            return labels
