"""Byte-level BPE encoding and decoding in linear time.

Merging the best pair again and again takes quadratic time on long words.  The
same tokens can be found from left to right: take the longest token that
matches, and step back to a shorter one whenever the last two tokens could not
stand side by side after merging.  Whether two tokens can is a property of the
pair alone, so it is worked out once and remembered.

Matches come from an Aho-Corasick automaton.  It works on strings, so bytes
travel as the characters U+0000 to U+00FF (Latin-1).
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import read

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 300_000
MEMO_PAIRS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank from a file with one ``base64 rank`` line for each token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def newer_characters() -> frozenset[str]:
    """Letters and numbers to ``regex`` that tiktoken's older Unicode tables do not know as such."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single = {bytes([i]): i for i in range(256)}
    known = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks=single, special_tokens={})
    return frozenset(regex.findall(r"[\p{L}\p{N}]", every)) - set(bytes(known.encode_ordinary(every)).decode())


class ByteCoder:
    """Encodes and decodes texts by the ranks of a byte-level vocabulary.

    It is built once and travels to the tasks, which need no vocabulary file.
    ``ranks`` must hold every single byte.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        if any(bytes([i]) not in ranks for i in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.ranks, self.split, self.newer = ranks, split, newer_characters()
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}  # the two tokens that merge into a token
        self.merged: dict[tuple[int, int], int] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}  # the longest token that begins a token
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            for cut in range(1, len(token)):
                pair = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if max(pair) < rank and self.compatible(*pair):
                    self.halves[rank], self.merged[pair] = pair, rank
                    break
        usable = {t: r for t, r in ranks.items() if len(t) == 1 or r in self.halves}
        for rank, token in self.tokens.items():
            starts = (token[:end] for end in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((usable[start] for start in starts if start in usable), -1)
        self.prepare()

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("ranks", "split", "newer", "tokens", "halves", "merged", "shorter")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def prepare(self) -> None:
        """What each process builds for itself: the automaton, the pattern and empty memos."""
        self.pairs, self.words = {}, {}
        self.pattern = regex.compile(self.split)
        self.automaton = ahocorasick.Automaton()
        for rank, token in self.tokens.items():
            if len(token) == 1 or rank in self.halves:
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging can leave ``left`` and ``right`` side by side.

        Merges are undone from the latest on, keeping track of the two tokens
        that touched at the border.  If those would have merged with each other
        before the merge that was undone, the pair cannot arise.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, sys.maxsize
        answer = None
        while answer is None:
            if self.merged.get((a, b), sys.maxsize) < before:
                answer = False
            elif a not in self.halves and b not in self.halves:
                answer = True
            elif b not in self.halves or (a in self.halves and a > b):
                before, a = a, self.halves[a][1]
            else:
                # of two equal merges the left one comes first
                before, b = b + 1, self.halves[b][0]
        if len(self.pairs) >= MEMO_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = answer
        return answer

    def word(self, data: bytes) -> list[int]:
        """The tokens of one piece of text between splits."""
        if data in self.ranks:
            return [self.ranks[data]]
        tokens, pairs, shorter, longest = self.tokens, self.pairs, self.shorter, self.automaton.iter_long
        text, at, found, last = data.decode("latin-1"), 0, [], -1
        dead = bytearray(len(data) + 1)  # places from which no rest of the text can be encoded
        token = next(longest(text))[1]
        while True:
            end = at + len(tokens[token])
            if not dead[end] and (last < 0 or (
                    pairs[last, token] if (last, token) in pairs else self.compatible(last, token))):
                found.append(token)
                if end == len(data):
                    return found
                at, last = end, token
                token = next(longest(text, at))[1]
                continue
            token = shorter[token]
            if token < 0:
                dead[at] = 1
                token = found.pop()
                at -= len(tokens[token])
                last = found[-1] if found else -1

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or self.newer.isdisjoint(text):
            return self.pattern.findall(text)
        # a plain symbol stands in for them where the text is split
        plain = "".join("¤" if c in self.newer else c for c in text)
        return [text[m.start():m.end()] for m in self.pattern.finditer(plain)]

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        words, out = self.words, []
        for piece in self.pieces(text):
            ids = words.get(piece)
            if ids is None:
                ids = np.array(self.word(piece.encode("utf-8")), np.int32).tobytes()
                if len(words) >= MEMO_WORDS:
                    words.clear()
                if len(piece) <= 64:
                    words[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of token ids; any sequence of ids has some."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = [self.encode(text.as_py() or "") for text in batch]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]))

    def decode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if ids.values is None else self.decode(ids.values.to_numpy()) for ids in batch],
                           pa.binary())

    def encoded(self, text: Column | str) -> Column:
        """Token ids of a text column; null has none, like an empty text."""
        return F.arrow_udf(self.encode_batches, "array<int>")(text)

    def decoded(self, ids: Column | str) -> Column:
        """The bytes of a column of token ids; null stays null."""
        return F.arrow_udf(self.decode_batches, "binary")(ids)


# arrow_udf reads the kind of function from these hints
for _function in (ByteCoder.encode_batches, ByteCoder.decode_batches):
    _function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}


def encode_documents(docs: DataFrame, vocabulary: str | None = None, split: str = SPLIT) -> DataFrame:
    """doc_id, ids and decoded (the bytes that the ids stand for) of every document.

    ``vocabulary`` is a file of ranks, by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.  Null and
    empty texts have no ids; repeated rows are each encoded.
    """
    coder = ByteCoder(read_ranks(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), split)
    return (docs.select("doc_id", coder.encoded("text").alias("ids"))
            .withColumn("decoded", coder.decoded("ids")))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of what they decode to."""
    return encode_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join("ids", " "), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
