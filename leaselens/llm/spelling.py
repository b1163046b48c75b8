"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  That one error lies in the first or the second half of a word, so the
other half matches exactly.  Each word is therefore searched twice: from its end
backwards with its second half exact, and, spelled backwards, with its first half
exact.  Past the exact half the search allows one error.

The searches run on an FM-index of the words with a mark after each: a set of
words that share an ending is an interval of their sorted suffixes, and one more
letter narrows the interval.  Only words with the same exact half have to meet,
so Spark brings those together and each task indexes a bounded block of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import ascii_lower, read, stored

RUN = r"[A-Za-z\xC0-\xFF]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: One in so many runs of letters is changed on purpose, see ``word_counts``.
CHANGED = 97
#: Words that one task indexes.
BLOCK_WORDS = 50_000
#: Search states that are widened at once.
STATES = 500_000
#: Intervals up to this length are read letter by letter.
SHORT = 12


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: how often each word of at least ``MIN_LETTERS`` letters occurs, from ``MIN_COUNT`` on.

    One run of letters in ``CHANGED``, chosen by a checksum of document and
    run, loses a letter.  This plants misspellings at a known rate.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(RUN), F.lit(0))).alias("run"))
    runs = runs.select("id", ascii_lower(F.col("run")).alias("run"))
    check = F.crc32(F.encode(F.concat("id", F.lit(":"), "run"), "UTF-8"))
    runs = runs.select("run", F.char_length("run").alias("letters"), check.alias("check"))
    at = (F.col("check") % F.col("letters")).cast("int")
    word = F.when(F.col("check") % CHANGED == 0, F.concat(
        F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.col("letters")))).otherwise(F.col("run"))
    return (runs.where(F.col("letters") >= MIN_LETTERS).select(word.alias("word"))
            .where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


class SuffixIndex:
    """FM-index of different words, each followed by a mark that sorts before every letter."""

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(points, return_inverse=True)
        size = len(text)
        rank = text + len(words)
        rank[ends] = np.arange(len(words))  # marks differ, so no two suffixes are equal
        step = 1
        while True:  # ranks by the first letter, then by the first 2, 4, 8 and so on
            after = np.zeros(size, np.int64)
            after[:size - step] = rank[step:] + 1
            key = rank * (size + len(self.letters) + 2) + after
            order = np.argsort(key, kind="stable")
            new = np.empty(size, np.int64)
            new[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            rank, step = new, step * 2
            if rank[order[-1]] == size - 1:
                break
        #: the letter before each suffix, the mark standing before a whole word
        self.before = text[order - 1]
        #: letter and place of each suffix, sorted: a search in it counts a letter up to a place
        self.places = np.sort(self.before * size + np.arange(size))
        self.words = np.searchsorted(ends, order[self.before == 0])
        self.size, self.count = size, len(words)

    def narrowed(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with ``letter`` followed by one of those from ``low`` to ``high``."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(
            self.places, letter * self.size + high)

    def widened(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(state, letter) for the letters that may stand before the suffixes of each state."""
        short = high - low <= SHORT
        rows, sizes = np.flatnonzero(short), (high - low)[short]
        row = np.repeat(rows, sizes)
        place = np.repeat(low[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(len(row))
        pairs = np.unique(row * len(self.letters) + self.before[place]) if len(row) else np.empty(0, np.int64)
        row, letter = np.divmod(pairs, len(self.letters))
        rest = np.flatnonzero(~short)
        row = np.concatenate([row, np.repeat(rest, len(self.letters))])
        letter = np.concatenate([letter, np.tile(np.arange(len(self.letters)), len(rest))])
        return row[letter > 0], letter[letter > 0]

    def near(self, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (number of a searched word, number of an indexed word) that are one error apart.

        The last ``exact`` letters of a searched word match as they are.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(lengths) - lengths
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        code = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(code, len(self.letters) - 1)] == points
        code = np.where(known, code, len(self.letters))  # beyond every letter: nothing matches

        def keep(*state: np.ndarray) -> list[np.ndarray]:
            alive = state[1] < state[2]
            return [part[alive] for part in state]

        def read_on(row: np.ndarray, low: np.ndarray, high: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
            low, high = self.narrowed(code[first[row] + left - 1], low, high)
            return keep(row, low, high, left - 1)

        everything = np.arange(len(words))
        for some in np.array_split(everything, 1 + len(everything) * 8 // STATES):
            right = [some, np.zeros(len(some), np.int64), np.full(len(some), self.count), lengths[some]]
            wrong = [np.empty(0, np.int64)] * 4
            # states are searched word, suffixes from low to high, letters left to read
            while len(right[0]) or len(wrong[0]):
                done = wrong[3] == 0
                if done.any():
                    row, low, high = (part[done] for part in wrong[:3])
                    low, high = self.narrowed(np.zeros(len(row), np.int64), low, high)
                    whole = low < high
                    yield row[whole], self.words[low[whole]]
                    wrong = [part[~done] for part in wrong]
                wrong = read_on(*wrong)
                open_ = right[3] <= (lengths - exact)[right[0]]
                row, low, high, left = (part[open_] for part in right)
                state, letter = self.widened(low, high)
                new_low, new_high = self.narrowed(letter, low[state], high[state])
                added = [row[state], new_low, new_high, left[state]]
                other = (left[state] > 0) & (letter != code[first[row[state]] + np.maximum(left[state], 1) - 1])
                replaced = [part[other] for part in (row[state], new_low, new_high, left[state] - 1)]
                some_left = left > 0
                skipped = [row[some_left], low[some_left], high[some_left], left[some_left] - 1]
                wrong = keep(*map(np.concatenate, zip(wrong, added, replaced, skipped, strict=True)))
                right = read_on(*(part[right[3] > 0] for part in right))


def search_block(block: pd.DataFrame) -> pd.DataFrame:
    """word, n_near, form_n and form for the searched words of one block that have near words in it.

    ``form`` is the most frequent of them.  Pairs that agree in both halves are
    left to the block of the first halves.
    """
    backwards = block["backwards"].iloc[0]
    turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
    indexed, searched = block[block["indexed"]], block[block["searched"]]
    words, queries = indexed["word"].tolist(), searched["word"].tolist()
    if not words or not queries:
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"])
    index, found = SuffixIndex(list(map(turn, words))), []
    for row, word in index.near(list(map(turn, queries)), searched["exact"].to_numpy()):
        found.append(np.unique(row * len(words) + word))
    row, word = np.divmod(np.unique(np.concatenate(found or [np.empty(0, np.int64)])), len(words))
    if not backwards:
        first = [queries[q][:len(queries[q]) // 2] for q in range(len(queries))]
        apart = np.fromiter((not words[w].startswith(first[q]) for q, w in zip(row, word, strict=True)), bool, len(row))
        row, word = row[apart], word[apart]
    n, by_word = indexed["n"].to_numpy(), np.empty(len(words), np.int64)
    by_word[np.argsort(np.array(words, object), kind="stable")] = np.arange(len(words))
    order = np.lexsort((by_word[word], -n[word], row))
    row, word = row[order], word[order]
    row, start, count = np.unique(row, return_index=True, return_counts=True)
    best = word[start]
    return pd.DataFrame({"word": pd.Series([queries[q] for q in row], dtype=object), "n_near": count,
                         "form_n": n[best], "form": pd.Series([words[w] for w in best], dtype=object)})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, n_near, form_n and form for every word of ``words`` (word, n) that has a near one.

    A word is indexed under each ending (and beginning) that can be the exact
    half of a word one letter shorter, as long or longer, and searched for under
    its own.  Halves that more than ``block_words`` words share are spread
    over several blocks, and their words are searched for in each.
    """
    letters = F.char_length("word")

    def halves(backwards: bool) -> DataFrame:
        own = F.floor(letters / 2) if backwards else letters - F.floor(letters / 2)
        sizes = F.array_distinct(F.transform(F.array(letters - 1, letters, letters + 1), lambda n: (
            F.floor(n / 2) if backwards else n - F.floor(n / 2)).cast("int")))
        key = F.substring("word", F.lit(1), F.col("size")) if backwards else F.substring(
            "word", letters - F.col("size") + 1, F.col("size"))
        return (words.select("word", "n", F.explode(sizes).alias("size"))
                .select("word", "n", F.lit(backwards).alias("backwards"), F.col("size").alias("exact"),
                        key.alias("half"), (F.col("size") == own).alias("searched")))

    rows = stored(halves(True).union(halves(False)), "word_halves")
    by = ["backwards", "exact"]
    blocks = rows.groupBy(by).agg(F.ceil(F.count("*") / block_words).alias("blocks"))
    full = rows.groupBy(*by, "half").agg(F.ceil(F.count("*") / block_words).alias("spread")).where("spread > 1")
    rows = (rows.join(blocks, by).join(full, [*by, "half"], "left").fillna(1, ["spread"])
            .withColumn("own", F.pmod(F.xxhash64("word"), "spread")))
    part = F.explode(F.when(F.col("searched"), F.sequence(F.lit(0).cast("long"), F.col("spread") - 1))
                     .otherwise(F.array("own")))
    rows = rows.withColumn("part", part).select(
        "word", "n", *by, "searched", (F.col("part") == F.col("own")).alias("indexed"),
        F.pmod(F.xxhash64("half"), "blocks").alias("block"), "part")
    found = rows.groupBy(*by, "block", "part").applyInPandas(
        search_block, "word string, n_near long, form_n long, form string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root (the last word reached by following forms) from words and their forms.

    Each round follows the form of the form, so the number of rounds grows with
    the logarithm of the longest chain.
    """
    to = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        ahead = to.select(F.col("word").alias("a_word"), F.col("root").alias("a_root"))
        step = stored(to.join(ahead, to["root"] == ahead["a_word"], "left")
                      .select("word", F.coalesce("a_root", "root").alias("root"),
                              F.col("a_root").isNotNull().alias("moved")), "word_roots")
        to = step.select("word", "root")
        if not step.where("moved").take(1):
            return to


def group_variants(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, form, root, n, n_near and form_n for a table of different words and their counts.

    A word's form is its most frequent near word, if that is at least twice as
    frequent; of equally frequent ones the first in code-point order.
    """
    near = near_words(words, block_words)
    wide = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("form_n") >= 2 * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]), "word_forms")
    root = roots(wide.where("form is not null")).withColumnRenamed("word", "r_word")
    return (wide.join(root, wide["word"] == root["r_word"], "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents, each with the more frequent spelling that it is a variant of.

    Null and empty texts have no words; repeated rows count again.
    """
    return group_variants(stored(word_counts(read(spark, tables_dir, "documents")), "word_counts"))
