"""Corpus jobs against plain Python, on texts made up here."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaselens.llm import exact_dedup, mixing, packing, private_data, quality, secrets, warc
from leaselens.llm.spans import report

DOCS = "doc_id long, text string, source string, base string, spans int"


def docs_of(spark, texts, sources=("a",)):
    """Documents with two extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "b", 1) for i, t in enumerate(texts)], DOCS)


def mixtures(pieces, rows, seed, longest=12):
    """Random texts of the given pieces, most of them close together."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(pieces, rng.integers(0, longest))) for _ in range(rows)]


def digest(spans):
    """Of (start, place of the kind, kind, end), as the jobs state it."""
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)).encode()).hexdigest()


def found(text, kinds):
    """Spans of (kind, pattern, test) in ``text``."""
    return [(m.start(), at, kind, m.end()) for at, (kind, pattern, test) in enumerate(kinds)
            for m in re.finditer(pattern, text) if test(m)]


def compare(df, texts, kinds):
    got = {r["doc_id"]: r for r in df.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = found(text or "", kinds)
        count = Counter(k for _, _, k, _ in want)
        assert [got[i][f"n_{k}"] for k, _, _ in kinds] == [count[k] for k, _, _ in kinds], text
        assert got[i]["base_sha256"] == digest(want), text


def test_credentials_that_show_themselves(spark):
    # made-up credentials, whole and broken
    pieces = ["password", "Token", "api_key", "apikey", "=", ": ", "'", '"', " ", "\n", "abcdef0123456789", "AKIA", "ABCDEFGH12345678",
              "hunter2hunter2", "é😀", "user=bob ", "ftp://h/x "]
    texts = [None, "", *mixtures(pieces, 1500, 5)]
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 12),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16)]
    compare(secrets.find_secrets(docs_of(spark, texts)), texts, kinds)


def luhn(m):
    ds = [int(c) for c in m[0] if c.isdigit()][::-1]
    return 14 <= len(ds) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(ds)) % 10 == 0


def test_personal_data_of_each_form(spark):
    # made-up addresses and numbers, whole and broken
    pieces = ["ann", "@", ".", "example.org", "-", " ", "\n", "10.0.0.1", "256.1.1.1", "1", "4111 1111 1111 1111", "4111111111111111",
              "+1 555 010 0001", "+", "(020) ", "79927398713", "é😀", "%"]
    texts = [None, "", *mixtures(pieces, 1500, 6)]
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m[0]) <= 15)]
    compare(report(private_data.find_private_data(docs_of(spark, texts)), private_data.KINDS, private_data.ADDED), texts, kinds)


@pytest.mark.parametrize("job", ["secrets", "private data"])
def test_work_grows_with_the_matches_of_a_text(spark, job):
    # made-up credentials and addresses
    def seconds(n):
        if job == "secrets":
            df = secrets.find_secrets(docs_of(spark, [" ".join(f"user=u{i} password=p{i}" for i in range(n // 2))]))
        else:
            text = " ".join(f"u{i}@example.org" for i in range(n))
            df = report(private_data.find_private_data(docs_of(spark, [text, "x"])), private_data.KINDS, private_data.ADDED)
        started = time.monotonic()
        listed = df.agg(F.max(F.size(F.split("spans", ",")))).first()[0]
        assert listed == n
        return time.monotonic() - started

    seconds(100)
    assert seconds(60_000) < 10 * seconds(6_000) + 10


def test_copies_of_a_text(spark):
    texts = [None, "", *mixtures(["a", "b", " ", "\t", "\n ", " ", "é"], 600, 7, 6)]
    groups = defaultdict(list)
    norms = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, norm in enumerate(norms):
        groups[norm].append(i)
    want = {(i, groups[n][0], len(groups[n]), i == groups[n][0], hashlib.sha256(n.encode()).hexdigest())
            for i, n in enumerate(norms)}
    assert {tuple(r) for r in exact_dedup.find_duplicates(docs_of(spark, texts)).drop("bytes").collect()} == want


def test_targets_of_a_mix(spark):
    rng = np.random.default_rng(8)
    sources = [None, "Z", "a", "é", "b", "b", "b", "b", "b"]
    texts = [None, *["w " * int(n) for n in rng.integers(0, 60, 900)]]
    sizes = Counter()
    for i, text in enumerate(texts):
        sizes[sources[i % len(sources)]] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, targets, free = float(sum(sizes.values())), {}, set(names)
    while True:
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if shares[s] > 3 * sizes[s]}
        if not full:
            break
        for s in full:
            targets[s] = 3.0 * sizes[s]
        free -= full
        left = sum(sizes.values()) - sum(targets.values())
    targets |= shares
    got = mixing.mix(docs_of(spark, texts, sources)).groupBy("source").agg(
        F.max("target"), F.min("target"), F.max("source_size"), F.sum("taken")).collect()
    assert {r[0] for r in got} == set(names)
    for source, most, least, size, taken in got:
        assert most == least == pytest.approx(targets[source]) and size == sizes[source]
        assert abs(taken - most) <= 60


def test_digests_of_archived_pages(spark, tmp_path):
    htmls = [None, "", "<p>é</p>", "x" * 70_000, *mixtures(["<a>", "b", "\r\n", "😀"], 200, 9, 4)]
    pages = spark.createDataFrame([(i, "http://h/", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    first, want = {}, set()
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        kept = first.setdefault(payload, i)
        want.add((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "response" if kept == i else "revisit", None if kept == i else kept))
    assert {tuple(r)[:5] for r in warc.round_trip(pages, f"file://{tmp_path}/a").collect()} == want


def test_buckets_own_chains_and_large_chains_are_dealt_out(spark):
    texts = [f"text {i % 40}" + " and more" * (i % 7) for i in range(400)] + ["the same again"] * 300 + [None, ""]
    docs = docs_of(spark, texts)
    owners = exact_dedup.owned_chains(exact_dedup.build_index(docs), bucket_bytes=2_000).collect()
    sizes = Counter(t or "" for t in texts)
    assert len(owners) == sum(n > 1 for n in sizes.values())
    assert [r["parts"] for r in owners if r["parts"] > 1] == [3]  # 300 times 14 bytes
    assert 5 < len({r["owner"] for r in owners}) < len(owners)
    want = {tuple(r) for r in exact_dedup.find_duplicates(docs).collect()}
    assert {tuple(r) for r in exact_dedup.find_duplicates(docs, bucket_bytes=2_000).collect()} == want
    assert {(i, size) for i, _, size, *_ in want} == {(i, sizes[t or ""]) for i, t in enumerate(texts)}


def test_quality_scores_equal_a_plain_model(spark):
    # made-up texts: bad ones shout
    rng, words = np.random.default_rng(5), "the quick brown fox jumps over one lazy dog while it rains".split()
    texts = [" ".join(rng.choice(words, 60)) for _ in range(300)]
    texts = [t.upper() + "!!!" if i % 3 == 0 else t for i, t in enumerate(texts)]
    labels = [int(i % 3 != 0) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    model = quality.train(docs_of(spark, texts), table)
    build = [i for i in range(300) if i % 3 != 2]
    good, bad = (quality.build_dictionary([texts[i] for i in build if labels[i] == k]) for k in (1, 0))
    assert (model.good, model.bad) == (good, bad)
    rest = [i for i in range(300) if i % 3 == 2]
    w = quality.calibrate(quality.design([texts[i] for i in rest], good, bad), np.array([labels[i] for i in rest], float))
    got = [r[0] for r in docs_of(spark, texts).orderBy("doc_id").select(model.column("text")).collect()]
    assert np.allclose(got, quality.logistic(quality.design(texts, good, bad) @ w), atol=1e-6)


def test_training_text_is_bounded_by_bytes(spark):
    sample = docs_of(spark, ["x" * (5_000 if i == 7 else 100) for i in range(100)])
    taken = [r["doc_id"] for r in quality.training_thirds(sample, 4_000).collect()]
    assert len(taken) == 40 and 7 not in taken


def test_a_vocabulary_with_other_rules_is_refused():
    folder = os.environ["TOKENIZER_DIR"]
    packing.WordEncoder(os.path.join(folder, "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="does not cut"):
        packing.WordEncoder(os.path.join(folder, "byte_bpe_50k.json"))
