"""Exact duplicates through an extendible-hash index kept in shared files.

The index holds one entry per document: a 64-bit key of its normalised text,
the text's SHA-256 and its length, but not the text.  Keys that occur more than
once are chains, and only their texts are read again.

Buckets are prefixes of the key.  The directory starts with one bucket and
doubles while some bucket holds more text than one task should own; a bucket
that already fits keeps its shorter prefix.  Each bucket is owned by one task,
which gets the texts of its chains and compares them byte by byte: equal keys
of different texts fall apart there.  A chain that alone is too large for a
bucket is dealt out in parts, whose counts are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored

#: Text that one task should own.
BUCKET_BYTES = 16 << 20
#: Keys of chains that may be sent to every task: 32 bytes each.
SENT_KEYS = 1_000_000
KEY_BITS = 64
MAX_DEPTH = 24


def normalised(text: Column | str) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")),
                            r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def prefix(key: Column | str, depth: int) -> Column:
    """The first ``depth`` bits of a key as a number."""
    half = KEY_BITS // 2  # in two steps, since a shift by all 64 bits would change nothing
    return F.shiftrightunsigned(F.shiftrightunsigned(key, half), half - depth)


def directory(chains: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """(slot, bucket) rows and the global depth: which bucket each slot leads to.

    ``chains`` has distinct keys and their bytes.  The global depth grows until
    every bucket fits (or ``MAX_DEPTH`` is reached); then each slot leads to the
    shortest prefix that fits, so several slots share a bucket that never had
    to split.
    """
    depth = 0
    while depth < MAX_DEPTH:
        fullest = chains.groupBy(prefix("key", depth)).agg(F.sum("bytes").alias("n")).agg(F.max("n")).first()[0] or 0
        if fullest <= bucket_bytes:
            break
        depth = min(MAX_DEPTH, depth + max(1, (fullest // bucket_bytes).bit_length() - 1))
    slots = chains.groupBy(prefix("key", depth).alias("slot")).agg(F.sum("bytes").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth"))
    levels = levels.withColumn("at", F.expr(f"shiftright(slot, {depth} - depth)"))
    fits = (levels.groupBy("depth", "at").agg(F.sum("n").alias("n"))
            .where((F.col("n") <= bucket_bytes) | (F.col("depth") == depth)).drop("n"))
    return (levels.drop("n").join(fits, ["depth", "at"]).groupBy("slot")
            .agg(F.min(F.struct("depth", "at")).alias("bucket"))), depth


def build_index(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """The index entries (doc_id, key, text_sha256, bytes), read from shared files.

    ``key`` may replace the 64-bit hash of the column ``norm``.
    """
    text = docs.select("doc_id", normalised("text").alias("norm"))
    return stored(text.select(
        "doc_id", (F.xxhash64("norm") if key is None else key).alias("key"),
        F.sha2(F.encode("norm", "UTF-8"), 256).alias("text_sha256"),
        F.octet_length("norm").cast("long").alias("bytes")), "text_index")


def owned_chains(index: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """key, owner and parts of every key that occurs more than once.

    ``owner`` numbers the bucket.  A chain larger than a bucket has an owner
    of its own and is dealt out in ``parts``.
    """
    chains = stored(index.groupBy("key").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
                    .where("n > 1").drop("n"), "text_chains")
    small, large = chains.where(F.col("bytes") <= bucket_bytes), chains.where(F.col("bytes") > bucket_bytes)
    slots, depth = directory(small, bucket_bytes)
    return stored(
        small.withColumn("slot", prefix("key", depth)).join(slots, "slot")
        .select("key", F.xxhash64("bucket").alias("owner"), F.lit(1).cast("long").alias("parts"))
        .union(large.select("key", F.xxhash64("key"), F.ceil(F.col("bytes") / bucket_bytes))), "text_owners")


def duplicate_groups(docs: DataFrame, chains: DataFrame, key: Column | None = None) -> DataFrame:
    """key, text_sha256, keep_id and group_size of every text that occurs more than once.

    While the keys of chains are few, every task gets them and passes over all
    other texts; beyond that bound Spark joins them by key.
    """
    text = docs.select("doc_id", normalised("text").alias("norm"))
    text = text.withColumn("key", F.xxhash64("norm") if key is None else key)
    text = text.join(F.broadcast(chains) if chains.count() <= SENT_KEYS else chains, "key")
    owner = ["owner", "part"]
    return (text.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
            .repartition(*owner).groupBy(*owner, "key", "norm")  # grouped where the owner is, without another shuffle
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
            .groupBy("key", F.sha2(F.encode("norm", "UTF-8"), 256).alias("text_sha256"))
            .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size")).where("group_size > 1"))


def find_duplicates(docs: DataFrame, key: Column | None = None,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and bytes, one row per document.

    The smallest doc_id of equal texts stays.  Null texts equal empty ones.  A
    null doc_id stays only if its text has no other id; rows that repeat a
    doc_id with its text count as copies and share its fate.
    """
    index = build_index(docs, key)
    groups = stored(duplicate_groups(docs, owned_chains(index, bucket_bytes), key), "text_groups")
    groups = groups.select(F.col("key").alias("g_key"), F.col("text_sha256").alias("g_sha"),
                           F.col("keep_id").alias("g_keep"), F.col("group_size").alias("g_size"))
    keep = F.when(F.col("g_sha").isNull(), F.col("doc_id")).otherwise(F.col("g_keep"))
    return (index.join(groups, (index["key"] == groups["g_key"])
                       & (index["text_sha256"] == groups["g_sha"]), "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("g_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256", "bytes"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text; columns unchanged.

    Rows of one doc_id with different texts are judged apart.
    """
    found = stored(find_duplicates(docs), "text_copies")
    lost = (found.where(~F.col("kept"))
            .select(F.col("doc_id").alias("_lost_id"), F.col("text_sha256").alias("_lost_text")).distinct())
    digest = F.sha2(F.encode(normalised(docs["text"]), "UTF-8"), 256)
    left = docs.join(lost, docs["doc_id"].eqNullSafe(lost["_lost_id"]) & (digest == lost["_lost_text"]), "left_anti")
    if not found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").take(1):
        return left
    rows = left.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"),
                       digest.alias("digest"))
    return rows.dropDuplicates(["id", "digest"]).select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which row of each text stays."""
    return find_duplicates(read(spark, tables_dir, "documents")).drop("bytes")


#: The same result stated plainly, for checking.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
), g AS (
  SELECT doc_id, min(doc_id) OVER (PARTITION BY norm) AS keep_id,
         count(*) OVER (PARTITION BY norm) AS group_size, sha256(norm) AS text_sha256
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256 FROM g
"""
