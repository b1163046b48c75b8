"""Join documents whose sets of word n-grams overlap: Jaccard similarity by MinHash bands.

Each text becomes its set of hashed five-word runs and a MinHash signature of
that set, cut into bands.  Texts that agree on a whole band are candidates;
the number of bands and rows is derived from the recall wanted at the
threshold.  Only signatures are shuffled to find candidates.  The full sets
are built again for candidates alone and compared exactly.

A group of near copies shares its bands, so pairs are never written out: a task
compares a whole bucket at once and returns, per text, how many documents it
is linked to and one representative of its group.  A bucket too large for one
task is cut into blocks, and every pair of blocks becomes a task.  A pair that
shares several bands is counted in the first one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import components, keep_matching, read, stored

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 128
BLOCK_TEXTS = 1_000
TASK_TEXTS = 2_000
MEMO_WORDS = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def plan_bands(threshold: float = THRESHOLD, recall: float = RECALL,
               max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows per band): the strictest bands that find ``recall`` of pairs at the threshold."""
    plans = [(math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)), rows) for rows in range(1, 17)]
    return max((p for p in plans if p[0] * p[1] <= max_hashes), key=lambda p: p[1])


class WordHashes(dict):
    """Memo of 64-bit word hashes; it starts over when it holds ``MEMO_WORDS`` words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def shingles(text: str | None, memo: WordHashes, words: int = WORDS) -> np.ndarray:
    """The sorted set of hashed runs of ``words`` words; a shorter text is one run."""
    tokens = (text or "").lower().split()
    ids = np.fromiter(map(memo.__getitem__, tokens), np.uint64, len(tokens))
    width = min(words, len(ids))
    if not width:
        return ids
    last = len(ids) - width + 1
    out = ids[:last].copy()
    for k in range(1, width):
        out = (out ^ (out >> _SHIFT)) * _MIX + ids[k:last + k]
    out = (out ^ (out >> _SHIFT)) * _MIX
    return np.unique(out ^ (out >> np.uint64(32)))


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the set's MinHash signature."""
    rng = np.random.default_rng(20)
    factor = rng.integers(1, 2 ** 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    offset = rng.integers(0, 2 ** 63, bands * rows, np.uint64)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 4096):
        hashed = grams[i:i + 4096, None] * factor + offset
        least = np.minimum(least, hashed.min(axis=0))
    out = np.zeros(bands, np.uint64)
    for column in least.reshape(bands, rows).T:
        out = (out ^ (out >> _SHIFT)) * _MIX + column
    return out.view(np.int64)


def signatures(docs: DataFrame, bands: int, rows: int, words: int = WORDS) -> DataFrame:
    """doc_id, set_key (a hash of the whole set), grams (its size) and bands."""
    def sign(batches):
        memo = WordHashes()
        for batch in batches:
            sets = [shingles(t, memo, words) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "grams": [len(s) for s in sets], "bands": [band_hashes(s, bands, rows) for s in sets]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        sign, f"doc_id {kind}, set_key binary, grams long, bands array<long>")


def comparisons(reps: DataFrame, block: int = BLOCK_TEXTS) -> DataFrame:
    """rep, band, hash, p, q and own: in which comparisons each text takes part.

    Buckets with the same texts in several bands are compared once.  A bucket
    of more than ``block`` texts is dealt into blocks, and its texts go to every
    pair (p, q) that their own block is part of.
    """
    placed = reps.select("rep", F.posexplode("bands").alias("band", "hash"))
    buckets = (placed.groupBy("band", "hash")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("rep")).alias("x"),
                    F.bit_xor(F.xxhash64("rep", F.lit(1))).alias("y"))
               .where("n > 1").groupBy("n", "x", "y").agg(F.min(F.struct("band", "hash")).alias("b"))
               .select("b.band", "b.hash", F.ceil(F.col("n") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("rep", F.lit(2)), F.col("blocks")).cast("int")
    return (placed.join(buckets, ["band", "hash"]).withColumn("own", own)
            .select("rep", "band", "hash", "own",
                    F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("other"))
            .select("rep", "band", "hash", "own", F.least("own", "other").alias("p"),
                    F.greatest("own", "other").alias("q")))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    n, owner = len(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, (start, start + width)))
        present = np.zeros((n, width), np.float32)
        present[owner[at], column[at] - start] = 1
        shared += present @ present.T
    return shared


def link_bucket(sets, bands: np.ndarray, own: np.ndarray, copies: np.ndarray, band: int, p: int,
                q: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(documents linked, index of the group's first text) for each text of one comparison."""
    sizes, shared = np.array([len(s) for s in sets], np.float64), overlaps(sets)
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if p != q:
        linked &= own[:, None] != own
    for earlier in bands[:, :band].T:
        linked &= earlier[:, None] != earlier
    root = np.arange(len(sets))
    while True:
        near = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        near = near[near]
        if (near == root).all():
            return linked @ copies, root
        root = near


def find_links(docs: DataFrame, reps: DataFrame, words: int, threshold: float) -> DataFrame:
    """rep, links and root: one row per text and comparison in which it has links."""
    parts = stored(comparisons(reps), "ngram_comparisons")
    tasks = 1 + parts.count() // TASK_TEXTS
    places = parts.groupBy("rep").agg(F.collect_list(F.struct("band", "hash", "p", "q", "own")).alias("places"))
    wanted = reps.join(places, "rep")
    texts = (docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("rep"))
             .select("rep", "copies", "bands", "places", "text"))

    def build(batches):
        memo = WordHashes()
        for batch in batches:
            batch["grams"] = [shingles(t, memo, words).tobytes() for t in batch.pop("text")]
            yield batch

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (band, _, p, q), rows in part.groupby(["band", "hash", "p", "q"], sort=False):
            rows = rows.drop_duplicates("rep")
            if len(rows) > 1:
                ids = rows["rep"].to_numpy()
                links, root = link_bucket([np.frombuffer(g, np.uint64) for g in rows["grams"]],
                                          np.stack(rows["bands"].to_numpy()), rows["own"].to_numpy(),
                                          rows["copies"].to_numpy(), int(band), p, q, threshold)
                found.append(pd.DataFrame({"rep": ids, "links": links, "root": ids[root]})[links > 0])
        return pd.concat(found) if found else pd.DataFrame({"rep": [], "links": [], "root": []})

    kind = reps.schema["rep"].dataType.simpleString()
    place = "struct<band:int,hash:long,p:int,q:int,own:int>"
    sets = texts.mapInPandas(
        build, f"rep {kind}, copies long, bands array<long>, places array<{place}>, grams binary")
    return (sets.select("rep", "copies", "bands", "grams", F.inline("places"))
            .groupBy(F.pmod(F.xxhash64("band", "hash", "p", "q"), F.lit(tasks)).alias("task"))
            .applyInPandas(compare, f"rep {kind}, links long, root {kind}"))


def jaccard_join(docs: DataFrame, *, words: int = WORDS, threshold: float = THRESHOLD,
                 recall: float = RECALL) -> DataFrame:
    """doc_id, class_id, n_links and text_id for every document.

    ``n_links`` counts the other documents at or above the threshold, copies
    included; ``class_id`` is the smallest doc_id that links lead to, directly
    or through others; ``text_id`` is the smallest doc_id with the same n-gram
    set.  Texts without words (null, empty) all have the same, empty set.  Texts
    of fewer than ``words`` words are one n-gram.  Rows without a doc_id only
    link to equal sets.
    """
    bands, rows = plan_bands(threshold, recall)
    signed = stored(signatures(docs, bands, rows, words), "ngram_signatures")
    classes = stored(signed.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")),
                     "ngram_classes")
    first = classes.select(F.col("set_key").alias("c_key"), "rep", "copies")
    reps = stored(signed.where("grams > 0").join(first, (F.col("set_key") == F.col("c_key"))
                                                 & (F.col("doc_id") == F.col("rep")))
                  .select("rep", "copies", "bands").dropDuplicates(["rep"]), "ngram_texts")
    links = stored(find_links(docs, reps, words, threshold), "ngram_links")
    groups = components(links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "rep", "left").join(groups, F.col("rep") == F.col("id"), "left")
             .select(F.col("set_key").alias("k_key"), F.col("rep").alias("text_id"),
                     F.coalesce("label", "rep").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.join(known, F.col("set_key") == F.col("k_key"))
            .select("doc_id", "class_id", "n_links", "text_id"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near copies; columns unchanged.

    A doc_id that repeats with different texts goes only if all of them are copies.
    """
    found = stored(jaccard_join(docs, **options), "ngram_groups")
    gone = found.groupBy("doc_id").agg(F.every(~F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("gone"))
    return keep_matching(docs, gone.where("gone"), keep=False)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents that share at least four fifths of their five-word runs."""
    return jaccard_join(read(spark, tables_dir, "documents"))
