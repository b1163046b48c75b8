"""Spelling variants, byte-level tokens and source divergence against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import pickle
import re
import zlib

import duckdb
import pytest
import tiktoken

from leaselens.llm import byte_bpe, source_audit, spelling

DOCS = "doc_id long, text string, lang string, source string, word string, n long, ids string, value long"
ODD = [None, "", "  ", "a", "two words", "é😀 \x1f ünï Ünï ÜNÏ", "x" * 30_000, "word " * 9_000, "don't  stop\n\n 12345 it's",
       "՘࢏ new letters", "Straße STRASSE strasse"]


def docs_of(spark, texts):
    """Documents of two languages and three sources, with extra columns named like those of the results."""
    return spark.createDataFrame([(i, t, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, "w", 1, "i", 2)
                                  for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.ByteCoder(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def test_ids_are_those_of_repeated_merging(spark, coder):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    docs = docs_of(spark, ODD)
    got = {r["doc_id"]: r for r in byte_bpe.encode_documents(docs.union(docs.where("doc_id = 4"))).collect()}
    for i, text in enumerate(ODD):
        assert got[i]["ids"] == plain.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]) == (text or "").encode()
    assert byte_bpe.encode_documents(docs.limit(0)).count() == 0


def test_merges_that_backtrack(coder):
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    pieces = ["".join(p) for a in "aeinrst" for b in "hle" for p in ((a, b, a, a, b), (b, a, b, b, a, a, b), (a, b) * 9)]
    again = pickle.loads(pickle.dumps(coder))
    for piece in [*pieces, *map("".join, zip(pieces, pieces[::-1], strict=True))]:
        assert again.encode(piece).tolist() == plain.encode_ordinary(piece)


def test_a_vocabulary_without_single_bytes_is_refused():
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.ByteCoder({b"a": 0, b"b": 1, b"ab": 2})


def test_token_digests(spark, coder, tmp_path):
    docs_of(spark, ["some text", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in byte_bpe.token_digests(spark, str(tmp_path)).collect()}
    ids = " ".join(map(str, coder.encode("some text").tolist()))
    assert got == {i: (n, hashlib.sha256(a).hexdigest(), hashlib.sha256(b).hexdigest())
                   for i, n, a, b in ((0, 2, ids.encode(), b"some text"), (1, 0, b"", b""))}


def plain_variants(rows):
    """The same groups by comparing every two words."""
    counts = collections.Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{i}:{run}".encode())
            if check % 97 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])

    partners = {w: [v for v in n if abs(len(v) - len(w)) < 2 and near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in partners.items()}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(partners[w]), n[form[w]] if form[w] else None) for w in n}


WORDS = ("house houses mouse mousse hosue housed honse Straße strase strasse Élan élans élan abcde abcdef bcdef abxde "
         "aaaaa aaaaaa aaaaaaa banana bananas banan letter latter better bitter butter battery").split()


def test_variants_equal_those_of_all_pairs(spark):
    texts = ODD + [" ".join(w for k, w in enumerate(WORDS) if i % (k % 5 + 1) == 0) for i in range(120)]
    texts.append("orange " * 3 + "oranges " * 9 + "torangesq torangest " * 2 + "toranges " * 30)
    docs = docs_of(spark, texts)
    want = plain_variants(enumerate(texts))
    assert any(root not in (word, form) for word, form, root, *_ in want)  # a chain of forms
    words = spelling.word_counts(docs)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == want
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_halves_that_many_words_share_are_spread(spark):
    letters = "abcdefghij"
    words = spark.createDataFrame([(f"begin{a}{b}end", 3 + i) for a in letters for i, b in enumerate(letters)],
                                  "word string, n long")
    whole = {tuple(r) for r in spelling.near_words(words).collect()}
    assert {tuple(r) for r in spelling.near_words(words, block_words=7).collect()} == whole
    assert {r[1] for r in whole} == {18}


def test_divergence_equals_its_sql(spark, tmp_path):
    texts = ODD * 2 + [f"Common words {'alpha ' * (i % 4)}{'BETA ' * (i % 3)}ß{i % 2} é" for i in range(150)]
    docs = docs_of(spark, texts)
    docs.union(docs.where("doc_id = 30")).write.parquet(f"{tmp_path}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    want = con.execute(source_audit.SOURCE_DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in source_audit.source_divergence(spark, str(tmp_path)).collect()]
    assert {r[2] for r in want} == {"pair", "term"} and {r[0] for r in want} == {"", "en"}
    assert sorted(got) == sorted(want)
    assert source_audit.audit(docs.limit(0)).count() == 0
    few = source_audit.audit(docs.limit(5))  # too few documents for any term
    assert {(r["part"], r["value"]) for r in few.collect()} == {("pair", 0)}
