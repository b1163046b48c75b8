"""Text quality from compression: which labelled half of the corpus does a text resemble?

Two Zstandard dictionaries are built, one from text labelled good and one from
text labelled bad.  A text is compressed whole with each; the difference of
the two sizes, relative to the text's own size, says which kind it resembles.
A logistic fit on labelled rows that built neither dictionary turns that
difference into a probability.  The fit also sees how far the text compresses
at all, since endless repetition is small under any dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.common import fold, read, stored, training_sample

TRAINING_ROWS = 20_000
TRAINING_BYTES = 128 << 20
DICTIONARY_BYTES = 65_536
#: Long texts are compressed piece by piece, so that the dictionary counts throughout.
PIECE_BYTES = 4_096
LEVEL = 3


def pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + PIECE_BYTES] for i in range(0, max(len(data), 1), PIECE_BYTES)]


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of the strings that the texts share; empty if they are too few."""
    samples = [p for t in texts for p in pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: use it as it is
        return b"".join(samples)[:DICTIONARY_BYTES]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data is not None:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False)


def design(texts, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: 1, the normalised size difference, the compression ratio and its square."""
    as_good, as_bad = compressor(good), compressor(bad)
    rows = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        parts = pieces(text or "")
        size = max(sum(map(len, parts)), 1)
        near_good = sum(len(as_good.compress(p)) for p in parts) / size
        near_bad = sum(len(as_bad.compress(p)) for p in parts) / size
        ratio = 4 * min(near_good, 1.5) - 1
        rows[i] = 1, 10 * (near_bad - near_good), ratio, ratio * ratio
    return rows


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic coefficients by Newton steps, slightly shrunk so that they stay finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    coefficients: np.ndarray

    def column(self, text: Column | str) -> Column:
        """The probability that a text is good; null counts as empty."""
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                x = design(batch.tolist(), self.good, self.bad)
                yield pd.Series(logistic(x @ self.coefficients))

        scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(scores, "double")(text)


def training_thirds(sample: DataFrame, size: int) -> DataFrame:
    """doc_id and third (0 to 2) of the labelled documents to learn from.

    They are taken in the order of a hash until their texts reach ``size``
    bytes; one that alone has more than an eighth of that is passed over.
    ``sample`` has a bounded number of rows, so one task may order their ids.
    """
    sized = sample.groupBy("doc_id").agg(F.sum(F.octet_length("text").cast("long")).alias("bytes"))
    total = F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    taken = sized.where(F.col("bytes") <= size // 8).withColumn("total", total).where(F.col("total") <= size)
    return taken.select("doc_id", ((F.row_number().over(Window.orderBy("doc_id")) - 1) % 3).alias("third"))


def train(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS,
          size: int = TRAINING_BYTES) -> QualityModel:
    """Fit on at most ``rows`` labelled documents with at most ``size`` bytes of text.

    Two documents in three build the dictionaries, each in a task of its own.
    The others calibrate: they are compressed in parallel, and only four
    numbers of each are gathered.  With no labelled rows every text scores one
    half.
    """
    def build(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values(["doc_id", "text"])["text"].tolist()
        return pd.DataFrame({"label": group["label"].iloc[:1], "dictionary": [build_dictionary(texts)]})

    sample = stored(training_sample(docs, labels, "quality", rows), "quality_sample")
    sample = stored(sample.join(training_thirds(sample, size), "doc_id"), "quality_thirds")
    built = {r["label"]: bytes(r["dictionary"]) for r in sample.where("third < 2").groupBy("label")
             .applyInPandas(build, "label int, dictionary binary").collect()}
    good, bad = built.get(1, b""), built.get(0, b"")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": design(batch["text"].tolist(), good, bad).tolist(), "label": batch["label"]})

    rest = sample.where("third = 2").mapInPandas(describe, "x array<double>, label int").collect()
    if not rest:
        return QualityModel(good, bad, np.zeros(4))
    rest.sort()
    return QualityModel(good, bad, calibrate(np.array([r["x"] for r in rest]),
                                             np.array([r["label"] for r in rest], float)))


def score_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """doc_id, held_out, score and predicted (score of 0.7 or more) for every document.

    One fold in four is held out: its labels are never learnt from.  Null
    texts are scored as empty ones.
    """
    model = train(docs, labels.where(fold("doc_id", 4) != 2), **options)
    return (docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
                        model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, learning from the labelled ones."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
