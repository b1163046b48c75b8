"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often a mix should take it on average.  Of all
rates that give each source its target number of words, the mix takes those
closest to one copy of everything (least relative entropy, each document
weighted by its words).  The optimum is an exponential tilt,
``rate = exp(sum of the multipliers of the document's groups)``, and its
multipliers solve a smooth convex dual.  Newton steps find them; each step is
one aggregation in Spark that returns one gradient entry per group and one
curvature entry per pair of groups that meet in a document.

Rates are then rounded to whole copies so that the rounding errors cancel
within each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Rows that one task ranks when copies are handed out.
RANKED_ROWS = 100_000


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   cap: float = MAX_COPIES) -> DataFrame:
    """source, source_size and target from a table with one row per source.

    Sources in code-point order (null last) take the weights in turn and share
    the total size by them.  A target stops at ``cap`` times its source; what
    it leaves over is shared again among the others, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one short row per source
    rank = (F.row_number().over(order) - 1) % len(weights)
    table = sizes.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (rank + 1).cast("int")).alias("weight"))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    limit, level = cap * F.col("source_size"), 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        spent, open_weight = table.agg(F.sum(F.when(full, limit).otherwise(0.0)),
                                       F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        higher = (total - (spent or 0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return table.select("source", "source_size",
                        F.least(limit, F.col("weight") * F.lit(level)).cast("double").alias("target"))


def balance(cells: DataFrame, targets: dict[str, float], *, tolerance: float = 1e-9,
            steps: int = 100) -> dict[str, float]:
    """Multipliers of the tilt that meets the targets.

    ``cells`` has ``groups`` (array of the group names a document belongs to)
    and ``size`` (their words together).  Groups without words or with a target
    of zero get minus infinity: nothing of them is taken.  Targets that no
    rates can meet together leave the nearest point that Newton reached.
    """
    names = sorted(g for g, t in targets.items() if t > 0)
    at, goal = {g: i for i, g in enumerate(names)}, np.array([targets[g] for g in names], float)
    dual = np.zeros(len(names))

    def moments(multipliers: np.ndarray) -> np.ndarray:
        def partial(batches):
            out = np.zeros((len(names), len(names)))
            for batch in batches:
                for groups, size in zip(batch["groups"], batch["size"], strict=True):
                    if all(g in at for g in groups):
                        idx = [at[g] for g in groups]
                        out[np.ix_(idx, idx)] += size * np.exp(multipliers[idx].sum())
            i, j = np.nonzero(out)
            yield pd.DataFrame({"i": i, "j": j, "v": out[i, j]})

        rows = (cells.select("groups", "size").mapInPandas(partial, "i long, j long, v double")
                .groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
        full = np.zeros((len(names), len(names)))
        for r in rows:
            full[r["i"], r["j"]] = r["v"]
        return full

    for _ in range(steps if names else 0):
        curvature = moments(dual)
        gap = goal - curvature.diagonal()  # a group's gradient is its own total
        if np.all(np.abs(gap) <= tolerance * goal):
            break
        step = np.linalg.lstsq(curvature, gap, rcond=1e-12)[0]
        dual = dual + np.clip(step, -1, 1)  # a bounded step keeps the exponentials tame
    return dict(zip(names, dual.tolist(), strict=True)) | {g: -np.inf for g in targets if g not in at}


def whole_copies(rated: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """doc_id, source, size and copies from doc_id, source, size and rate.

    Each document gets the whole part of its rate.  The fractions are handed
    out per source from the longest size to the shortest, and what rounding
    leaves of one size is carried to the next, so a source misses its target by
    about half its shortest document.  Documents of equal size are ranked by a
    hash of their id, in buckets that bound what one task sorts; a bucket's
    ranks go on from those of the buckets before it.
    """
    buckets = 1 + rated.count() // RANKED_ROWS
    rated = (rated.withColumn("base", F.floor("rate").cast("int"))
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))))
    counts = (rated.where("size > 0").groupBy("source", "size", "bucket")
              .agg(F.count("*").alias("rows"), F.sum(F.col("rate") - F.col("base")).alias("due")))

    def hand_out(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        extra, carried = [], 0.0
        for size, rows, due in zip(group["size"], group["rows"], group["due"], strict=True):
            owed = due * size + carried
            give = int(min(max(round(owed / size), 0), rows))
            carried = owed - give * size
            extra.append(give)
        return group.assign(extra=extra)[["source", "size", "extra"]]

    sizes = counts.groupBy("source", "size").agg(F.sum("rows").alias("rows"), F.sum("due").alias("due"))
    given = (sizes.groupBy("source").applyInPandas(hand_out, "source string, size long, extra long")
             .select(F.col("source").alias("g_source"), F.col("size").alias("g_size"), "extra"))
    earlier = F.sum("rows").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col("rows")
    spread = counts.select(F.col("source").alias("q_source"), F.col("size").alias("q_size"),
                           F.col("bucket").alias("q_bucket"), earlier.alias("earlier"))
    quota = (spread.join(given, spread["q_source"].eqNullSafe(given["g_source"]) & (F.col("q_size") == F.col("g_size")))
             .select("q_source", "q_size", "q_bucket", (F.col("extra") - F.col("earlier")).alias("extra")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket")
                               .orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id"))
    ranked = rated.withColumn("rank", rank)
    joined = ranked.join(quota, ranked["source"].eqNullSafe(quota["q_source"])
                         & (ranked["size"] == quota["q_size"]) & (ranked["bucket"] == quota["q_bucket"]), "left")
    copies = F.col("base") + (F.col("rank") <= F.coalesce("extra", F.lit(0))).cast("int")
    return joined.select("doc_id", "source", "size",
                         F.least(copies, F.lit(cap)).cast("int").alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken for every document.

    Null and empty texts have size 0 and are taken once if their source is
    taken at all.  A null source is a source of its own.  Rows that repeat a
    doc_id are separate documents.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               word_count("text").alias("size")), "mix_sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, cap)
    # one row per source, as is each of the model's multipliers
    rows = targets.collect()
    name = F.concat(F.lit("source:"), F.coalesce(F.col("source"), F.lit("\0null")))
    goals = {"source:" + ("\0null" if r["source"] is None else r["source"]): r["target"] for r in rows}
    cells = sized.groupBy(F.array(name).alias("groups")).agg(F.sum("size").alias("size"))
    dual = balance(stored(cells, "mix_cells"), goals)
    table = sized.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], r["target"],
          float(min(cap, np.exp(dual["source:" + ("\0null" if r["source"] is None else r["source"])]))))
         for r in rows],
        "t_source string, source_size long, target double, rate double")
    rated = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["t_source"])).drop("t_source")
    chosen = whole_copies(rated.select("doc_id", "source", "size", "rate"), cap)
    return (chosen.join(F.broadcast(table), chosen["source"].eqNullSafe(table["t_source"]))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns unchanged."""
    copies = (mix(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .where("copies > 0").select(F.col("doc_id").alias("_mixed_id"),
                                          F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_mixed_id"]))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
