"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample; then every vector is sent to its leaf.
A query walks the tree best bin first: a priority queue always opens the
closest node not yet opened, and leaves are visited in the order they leave the
queue.  How many leaves to visit is not guessed: for a set of trial queries the
exact neighbours are found by comparing against everything, and visits are
widened until the wanted share of them lies in visited leaves.

Equal vectors are one vector with several ids, of which only the smallest can
ever be among the nearest, so a vector repeated any number of times costs no
more than one.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored

SAMPLE_VECTORS = 20_000
TRIAL_QUERIES = 200
BRANCHES = 8
LEAF_SAMPLE = 100  # sampled vectors at which a node is no longer divided
RECALL = 0.95
BLOCK_VECTORS = 20_000
QUERIES_PER_TASK = 200
NEAREST = 5


@dataclass
class Tree:
    """Children's centres (unit length) and numbers by node; a node without children is a leaf."""

    centres: dict[int, np.ndarray] = field(default_factory=dict)
    children: dict[int, list[int]] = field(default_factory=dict)
    nodes: int = 1

    def leaf_order(self, query: np.ndarray):
        """Leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node not in self.children:
                yield node
                continue
            for far, child in zip(-(self.centres[node] @ query), self.children[node], strict=True):
                heapq.heappush(queue, (float(far), child))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector falls into."""
        leaf, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node not in self.children:
                leaf[rows] = node
            elif len(rows):
                branch = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
                todo += [(child, rows[branch == b]) for b, child in enumerate(self.children[node])]
        return leaf


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE) -> Tree:
    """Divide the sample by spherical k-means until nodes are small."""
    tree, rng, todo = Tree(), np.random.default_rng(9), [(0, np.arange(len(sample)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= leaf_sample:
            continue
        vectors = sample[rows]
        centres = vectors[rng.choice(len(rows), branches, replace=False)]
        for _ in range(12):
            near = (vectors @ centres.T).argmax(axis=1)
            sums = np.stack([vectors[near == b].sum(axis=0) for b in range(branches)])
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
        near = (vectors @ centres.T).argmax(axis=1)
        groups = [rows[near == b] for b in range(branches)]
        if max(map(len, groups)) == len(rows):  # nothing tells these vectors apart
            continue
        tree.centres[node] = centres
        tree.children[node] = list(range(tree.nodes, tree.nodes + branches))
        tree.nodes += branches
        todo += zip(tree.children[node], groups, strict=True)
    return tree


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores of each row, ties to the smaller id."""
    if scores.shape[1] <= k:
        return np.stack([np.lexsort((ids, -row)) for row in scores])
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    out = np.empty((len(scores), k), np.int64)
    for i, row in enumerate(scores):
        at = np.flatnonzero(row >= least[i])
        out[i] = at[np.lexsort((ids[at], -row[at]))[:k]]
    return out


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """In double precision, on the vectors as they are but for a power of two."""
    def scaled(x):
        return x * np.exp2(-np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
    q, v = scaled(queries), scaled(vectors)
    return (q @ v.T) / (np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(v, axis=1))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (the embedding as it is) of the rows that can be compared.

    Left out are null ids and vectors that are null, empty, zero, hold a null or
    non-finite component, or have another length than most.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest(vectors: DataFrame, every: int, k: int = NEAREST, *, recall: float = RECALL,
            sample: int = SAMPLE_VECTORS, trials: int = TRIAL_QUERIES) -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest others of each vec_id divisible by ``every``.

    ``sample`` and ``trials`` bound what the driver sees; every vector is
    indexed.  A table without two usable vectors gives no rows.
    """
    spark, keep = vectors.sparkSession, k + 1  # one more, since a query may meet itself
    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = stored(usable(vectors).withColumn("key", F.xxhash64("vector")), "vectors")
    first = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id"))
    distinct = stored(rows.withColumn("n", first).where(F.col("n") <= keep).groupBy("key", "vector")
                      .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "distinct_vectors")
    asked = stored(rows.where(F.col("vec_id") % every == 0).select("vec_id", "key", "vector"), "queries")
    queries = asked.select("key", "vector").distinct()
    queries = queries.repartition(1 + asked.count() // QUERIES_PER_TASK, "key")

    picked = distinct.orderBy(F.xxhash64("key"), "key").limit(sample).select("vector").toPandas()
    if picked.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(unit(matrix(picked["vector"])))

    def place(batches):
        for batch in batches:
            if len(batch):
                batch["leaf"] = tree.leaf_of(unit(matrix(batch["vector"])))
                yield batch

    indexed = stored(distinct.mapInPandas(place, f"key long, vector {kind}, ids array<long>, leaf long"),
                     "vector_leaves")
    visits = calibrate(indexed, queries, tree, k, recall, trials)

    def visit(batches):
        for batch in batches:
            out = []
            for key, vector in zip(batch["key"], batch["vector"], strict=True):
                order = tree.leaf_order(unit(np.asarray(vector, np.float64)[None])[0])
                out += [(key, vector, leaf) for leaf, _ in zip(order, range(visits), strict=False)]
            yield pd.DataFrame(out, columns=["key", "vector", "leaf"])

    visited = stored(queries.mapInPandas(visit, f"key long, vector {kind}, leaf long"), "leaf_visits")
    found = stored(search(indexed, visited, keep), "leaf_neighbours")
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    merged = (found.select("key", "score", F.explode("ids").alias("vec_id"))
              .withColumn("n", best).where(F.col("n") <= keep).drop("n"))
    pairs = (asked.select(F.col("vec_id").alias("query_id"), F.col("key").alias("q_key"))
             .join(merged, F.col("q_key") == F.col("key")).where("query_id <> vec_id").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def calibrate(indexed: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float, trials: int) -> int:
    """How many leaves to visit so that trial queries find ``recall`` of their true neighbours."""
    chosen = queries.orderBy(F.xxhash64("key", F.lit(3)), "key").limit(trials).toPandas()
    if chosen.empty:
        return 1
    tried, own = matrix(chosen["vector"]), chosen["key"].to_numpy()

    def exact(batches):
        for batch in batches:
            if len(batch):
                ids = np.array([i[0] for i in batch["ids"]])
                scores = cosines(tried, matrix(batch["vector"]))
                scores[own[:, None] == batch["key"].to_numpy()] = -2  # a query is no neighbour of its own
                at = top(scores, ids, k)
                yield pd.DataFrame({"q": np.repeat(np.arange(len(tried)), at.shape[1]), "id": ids[at].ravel(),
                                    "score": np.take_along_axis(scores, at, 1).ravel(),
                                    "leaf": batch["leaf"].to_numpy()[at].ravel()})

    best = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
    truth = (indexed.mapInPandas(exact, "q long, id long, score double, leaf long")
             .where("score >= -1.5").withColumn("n", best).where(F.col("n") <= k).select("q", "leaf").toPandas())
    turn = [{leaf: i for i, leaf in enumerate(tree.leaf_order(v))} for v in unit(tried)]
    if truth.empty:
        return 1
    needed = np.sort([turn[q][leaf] + 1 for q, leaf in zip(truth["q"], truth["leaf"], strict=True)])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1])


def search(indexed: DataFrame, visited: DataFrame, keep: int, block: int = BLOCK_VECTORS) -> DataFrame:
    """key, ids and score: each query's best ``keep`` vectors of every leaf it visits.

    Leaves and their visitors are cut into blocks of bounded size, and every
    block of vectors meets every block of queries.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("leaf").alias(f"{name}_leaf")).agg(F.ceil(F.count("*") / block).alias(name))

    sizes = blocks(indexed, "v").join(blocks(visited, "q"), F.col("v_leaf") == F.col("q_leaf"))
    sizes = F.broadcast(sizes.select(F.col("v_leaf").alias("at"), "v", "q"))  # one row per leaf of the tree

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        df = df.join(sizes, F.col("leaf") == F.col("at")).withColumn(own + "_block", F.pmod(F.xxhash64("key"), own))
        return df.withColumn(other + "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    stored_vectors = dealt(indexed, "v", "q").select("leaf", "v_block", "q_block", "vector", "ids")
    asking = dealt(visited, "q", "v").select("leaf", "v_block", "q_block", "key", "vector")

    def compare(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"key": [], "ids": [], "score": []})
        against, first, out = matrix(vectors["vector"]), np.array([i[0] for i in vectors["ids"]]), []
        for at in range(0, len(queries), 500):
            part = queries.iloc[at:at + 500]
            scores = cosines(matrix(part["vector"]), against)
            chosen = top(scores, first, keep)
            out.append(pd.DataFrame({
                "key": np.repeat(part["key"].to_numpy(), chosen.shape[1]),
                "ids": vectors["ids"].to_numpy()[chosen.ravel()],
                "score": np.take_along_axis(scores, chosen, 1).ravel()}))
        return pd.concat(out)

    by = ["leaf", "v_block", "q_block"]
    return (stored_vectors.groupBy(by).cogroup(asking.groupBy(by))
            .applyInPandas(compare, "key long, ids array<long>, score double"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest(read(spark, tables_dir, "embeddings"), every=50)
