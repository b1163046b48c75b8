"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised whole and only those longer than a sequence are cut.
Each partition packs its pieces by best-fit decreasing.  Dual-feasible
functions bound from below how many sequences the same pieces need, which
certifies most partitions at once.  Partitions above their bound hand on every
sequence that has room, certified ones only their emptiest; the pieces of these
are dealt out anew and packed again, until that saves nothing more.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored

SEQUENCE_TOKENS = 4_096
END_ID = 1
PARTITION_PIECES = 50_000
MEMO_WORDS = 400_000

COLUMNS = "piece int, start long, length long, ids_crc32 long"


class WordEncoder(dict):
    """Token ids (little-endian bytes) of words, remembered.

    The vocabulary drops white space and never joins words, so a text's ids
    are those of its words in order.  A word is cut by the tokenizer's own
    pattern and each part is looked up or encoded once.  Words with characters
    whose class depends on the Unicode version, or with a special token, go to
    the tokenizer as they are.  A vocabulary with other rules is refused.
    """

    plain = regex.compile(r"[\0-\u0557]+")
    sample = "It's 12 o'clock,\t\u00c9T\u00c9  in 2024!\n\nWE'LL see --  x_y"
    parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes shown as themselves
        hidden = [b for b in range(256) if b not in shown]
        self.shown = dict(zip(shown, shown, strict=True)) | {b: 256 + i for i, b in enumerate(hidden)}
        if self.encode(self.sample) != self.whole(self.sample):
            raise ValueError(f"{vocabulary} does not cut texts into lower-case words without white space")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def part(self, part: str) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            if len(self.known) >= MEMO_WORDS:
                self.known.clear()
            shown = part.encode().decode("latin-1").translate(self.shown)
            ids = self.known[part] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        if "<|" in word or not self.plain.fullmatch(word):
            ids = self.whole(word)
        else:
            # one letter at a time: lower case must not depend on neighbours
            lower = word.lower() if word.isascii() else "".join(
                map(str.lower, unicodedata.normalize("NFC", word)))
            ids = b"".join(map(self.part, self.parts.findall(lower)))
        if len(self) >= MEMO_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if regex.search("[\x1c-\x1f]", text):  # Python splits at these, the tokenizer does not
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


def tokenised_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32: each document's ids and an end mark, cut at ``size``."""
    def cut(batches):
        encoder, end = WordEncoder(vocabulary), array("I", [END_ID]).tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, {COLUMNS}")


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence of each piece, offset of each piece, tokens in each sequence)."""
    place, offset, filled = np.empty(len(lengths), int), np.empty(len(lengths), int), []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some sequence has room for exactly r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, into = size, len(filled)
            filled.append(0)
        place[i], offset[i] = into, filled[into]
        filled[into] += length
        if room > length:
            with_room[room - length].append(into)
            rooms |= 1 << (room - length)
    return place, offset, np.array(filled, int)


def fewest_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound from dual-feasible functions.

    For each threshold t, pieces above ``size - t`` count as full, those below
    ``t`` as nothing and the rest as they are; no packing can use fewer
    sequences than any of these sums needs.
    """
    count = np.bincount(lengths, minlength=size + 1)
    rows, tokens = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    t = np.arange(size // 2 + 1)
    below = np.where(t > 0, tokens[np.maximum(t - 1, 0)], 0)
    sums = (rows[-1] - rows[size - t]) * size + tokens[size - t] - below
    return int(-(-sums.max() // size)) if len(lengths) else 0


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence holds each piece, and where.

    Sequences are filled without gaps from offset 0 and never beyond ``size``.
    Equal pieces, repeated rows included, are each packed.
    """
    columns, done, turn, before = pieces.columns, [], 0, None
    while True:
        parts = 1 + pieces.count() // partition_pieces

        def fill(group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].to_numpy()
            place, offset, filled = best_fit_decreasing(lengths, size)
            gap = len(filled) > fewest_sequences(lengths, size)
            spare = filled < size if gap else np.arange(len(filled)) == filled.argmin()
            first = (turn << 56) + (int(group["part"].iloc[0]) << 28)
            return group.drop(columns="part").assign(sequence_id=first + place, offset=offset, spare=spare[place])

        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
        packed = stored(
            pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)))
            .groupBy("part").applyInPandas(fill, f"{fields}, sequence_id long, offset long, spare boolean"),
            "packed_pieces")
        used = packed.select("sequence_id").distinct().count()
        if parts == 1 or (before is not None and used >= before):
            done.append(packed)
            break
        done.append(packed.where("not spare"))
        spare = packed.where("spare")
        before = spare.select("sequence_id").distinct().count()
        pieces, turn = spare.select(columns), turn + 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.drop("spare")


def pack_documents(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` and pack every piece; a null or empty text is its end mark alone.

    ``vocabulary`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(tokenised_pieces(docs, path, size), "document_pieces"), size)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces of training sequences of at most 4096 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"))
