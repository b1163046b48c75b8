"""Toxicity scores from a sparse online logistic regression.

A text is described by which hashed words, word pairs and pairs with one word
skipped occur in it.  FTRL-proximal learns one weight for each, with a
learning rate per coordinate; its L1 term leaves almost all weights at exactly
zero, so the model that is shipped to the tasks is a short list.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import fold, read, training_sample

BITS = 21
TRAINING_ROWS = 20_000
EPOCHS = 6
MEMO_WORDS = 300_000

_WORD = re.compile(r"\w+")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)
_SKIP = np.uint64(0x165667B19E3779F9)


class WordHashes(dict):
    """Memo of word hashes; it starts over when it holds ``MEMO_WORDS`` words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) + 1
        return value


def features(text: str, memo: WordHashes, bits: int = BITS) -> np.ndarray:
    """Hashed indices of words, neighbouring pairs and skip pairs, repeats included."""
    words = _WORD.findall(text.lower())
    ids = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words)) * _SPREAD
    parts = [ids, ids[:-1] * _NEXT + ids[1:], ids[:-2] * _SKIP + ids[2:]]
    return ((np.concatenate(parts) * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, *, bits: int = BITS, epochs: int = EPOCHS,
         alpha: float = 1.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.0):
    """Learn (weights, bias) by FTRL-proximal, passing over the rows in the order given.

    A row is the array of its features and updates only those coordinates:
    ``z += g - (sqrt(n + g^2) - sqrt(n)) / alpha * w``, ``n += g^2``, and the
    weight is zero while ``|z| <= l1``.  The rarer class counts for more, so
    that both classes pull equally.
    """
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    rate = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    weight = (0.5 / (1 - rate), 0.5 / rate)
    bias, bias_n = 0.0, 0.0
    for _ in range(epochs):
        for idx, y in zip(rows, labels, strict=True):
            zi, ni = z[idx], n[idx]
            root = np.sqrt(ni)
            w = np.where(np.abs(zi) <= l1, 0.0,
                         (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2))
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - y
            g *= weight[int(y)]
            z[idx] = zi + g - (np.sqrt(ni + g * g) - root) / alpha * w
            n[idx] = ni + g * g
            bias_n += g * g
            bias -= g * alpha / (beta + np.sqrt(bias_n))
    w = np.where(np.abs(z) <= l1, 0.0,
                 (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    return w, bias


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights: small enough to travel with every task."""

    indices: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int = BITS

    def scores(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Probability of being toxic for each text; null counts as empty."""
        memo, dense = WordHashes(), np.zeros(1 << self.bits, np.float32)
        dense[self.indices] = self.weights
        for batch in batches:
            out = np.empty(len(batch))
            for i, text in enumerate(batch):
                idx = features(text or "", memo, self.bits)
                total = dense[np.unique(idx[dense[idx] != 0])].sum(dtype=float)
                out[i] = 1 / (1 + np.exp(-np.clip(total + self.bias, -35, 35)))
            yield pd.Series(out)

    def column(self, text: Column | str) -> Column:
        return F.pandas_udf(self.scores, "double")(text)


# pandas_udf reads the kind of function from these hints
ToxicityModel.scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}


def train(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS,
          epochs: int = EPOCHS, bits: int = BITS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, in one task that the bound keeps small.

    Texts become lists of features before that task gets them: however long a
    text is, it has at most ``2 ** bits`` different ones.
    Rows without an id or a label are left out; with no labelled rows at all
    every text scores one half.
    """
    def describe(texts: pd.Series) -> pd.Series:
        memo = WordHashes()
        return texts.map(lambda text: np.unique(features(text, memo, bits)).astype(np.int32))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", key=lambda s: s.map(lambda d: zlib.crc32(str(d).encode())))
        w, bias = ftrl(group["features"].tolist(), group["label"].to_numpy(float), bits=bits, epochs=epochs)
        idx = np.flatnonzero(w)
        return pd.DataFrame({"i": np.append(idx, -1), "w": np.append(w[idx], bias)})

    sample = training_sample(docs, labels, "toxic", rows).select(
        "doc_id", "label", F.pandas_udf(describe, "array<int>")("text").alias("features"))
    learnt = (sample.groupBy(F.lit(0).alias("all"))
              .applyInPandas(fit, "i long, w double").toPandas())
    bias = learnt.loc[learnt["i"] < 0, "w"]
    learnt = learnt[learnt["i"] >= 0]
    return ToxicityModel(learnt["i"].to_numpy(np.int64), learnt["w"].to_numpy(np.float32),
                         float(bias.iloc[0]) if len(bias) else 0.0, bits)


def score_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    One fold in five is held out: its labels are never learnt from.  Null and
    empty texts get the score of a text without words.
    """
    model = train(docs, labels.where(fold("doc_id", 5) != 0), **options)
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, **options) -> DataFrame:
    """``docs`` without the rows whose score reaches one half; columns unchanged.

    The labels may belong to the documents of another table, ``labelled``.
    """
    model = train(docs if labelled is None else labelled, labels.where(fold("doc_id", 5) != 0), **options)
    return docs.where(model.column("text") < 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labelled ones."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
