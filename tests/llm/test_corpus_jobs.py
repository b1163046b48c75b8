"""The corpus jobs against plain versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from leaselens.llm import (
    exact_dedup, mixing, nearest, ngram_join, packing, private_data, quality, secrets, toxicity, warc,
)
from leaselens.llm.spans import report

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rate double, key string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix jugs of liquid by night "


def docs_of(spark, texts, source="a"):
    """Documents with two extra columns whose names the jobs use themselves."""
    rows = [(i, t, None, source if i % 3 else None, None, 0.5, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", "  ", "a", PROSE * 4, PROSE * 4, PROSE.replace(" ", "\n") * 4, PROSE * 4 + "end",
             "x" * 30_000, "word " * 9_000, "é😀 \x1f ünï", "two words"]
    docs = docs_of(spark, texts)
    return docs.union(docs.where("doc_id = 4"))  # one row twice


LABELS = "doc_id long, quality int, toxic int"


def test_every_job_takes_odd_and_no_rows(spark, odd):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)] + [(None, 1, 1), (3, None, None)], LABELS)
    jobs = [mixing.mix, exact_dedup.find_duplicates, secrets.find_secrets, packing.pack_documents,
            private_data.find_private_data, ngram_join.jaccard_join,
            lambda d: toxicity.score_documents(d, labels), lambda d: quality.score_documents(d, labels)]
    for job in jobs:
        assert job(odd).select("doc_id").distinct().count() == 12
        assert job(odd.limit(0)).count() == 0


def test_filters_keep_the_columns(spark, odd):
    for keep in (exact_dedup.drop_copies, ngram_join.drop_near_copies, mixing.repeat_documents):
        assert keep(odd).columns == odd.columns
    assert {r["doc_id"] for r in exact_dedup.drop_copies(odd).collect()} == {0, 2, 3, 4, 7, 8, 9, 10, 11}
    assert exact_dedup.drop_copies(odd).where("doc_id = 4").count() == 1


def test_colliding_keys_are_told_apart_by_their_texts(spark, odd):
    plain = {tuple(r) for r in exact_dedup.find_duplicates(odd).collect()}
    weak = exact_dedup.find_duplicates(odd, key=F.xxhash64("norm") % 2, bucket_bytes=1)
    assert {tuple(r) for r in weak.collect()} == plain


def test_links_equal_those_of_all_pairs(spark):
    rng, texts = np.random.default_rng(0), []
    for group in range(6):
        words = [f"g{group}w{i}" for i in range(60)]
        for _ in range(8):
            copy = list(words)
            for at in rng.integers(0, 60, rng.integers(0, 3)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    want = [sum(i != j and 5 * len(a & b) >= 4 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = dict(ngram_join.jaccard_join(docs_of(spark, texts)).select("doc_id", "n_links").collect())
    assert [got[i] for i in range(len(texts))] == want


def test_blocks_find_the_same_links(spark):
    texts = [PROSE * 3 + f"end{i}" for i in range(30)]
    bands, rows = ngram_join.plan_bands()
    reps = (ngram_join.signatures(docs_of(spark, texts), bands, rows)
            .select(F.col("doc_id").alias("rep"), F.lit(1).cast("long").alias("copies"), "bands"))
    parts = ngram_join.comparisons(reps, block=7)
    assert parts.where("q > 0").count() > 0
    met = parts.alias("a").join(parts.alias("b"), ["band", "hash", "p", "q"]).where("a.rep < b.rep")
    assert met.select("a.rep", "b.rep").distinct().count() == 30 * 29 // 2


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(1, 80)), None, "abcd"[min(i % 7, 3)], None, 0.0, "") for i in range(700)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).toPandas()
    by = got.groupby("source").agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] - by["target"]) <= 80).all() and (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert (got["taken"] <= 3 * got["size"]).all() and abs(by["target"].sum() - by["size"].sum()) < 1


def test_copies_are_decided_by_size_however_many_buckets(spark, monkeypatch):
    handed, plain = [], GroupedData.applyInPandas

    def watched(self, func, schema):
        handed.append(self._df.count())
        return plain(self, func, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", watched)
    monkeypatch.setattr(mixing, "RANKED_ROWS", 10)
    rated = spark.createDataFrame([(i, "a" if i % 4 else None, 5 + i % 2, 1.5) for i in range(400)],
                                  "doc_id long, source string, size long, rate double")
    got = mixing.whole_copies(rated).groupBy("source", "size").agg(F.count("*"), F.sum("copies")).collect()
    assert handed == [3]  # one row per source and size
    assert {tuple(r) for r in got} == {("a", 5, 100, 150), ("a", 6, 200, 300), (None, 5, 100, 150)}


def test_balance_solves_overlapping_groups(spark):
    cells = spark.createDataFrame([(["s1", "en"], 10), (["s1", "fr"], 30), (["s2", "en"], 20), (["s2", "fr"], 40)],
                                  "groups array<string>, size long")
    dual = mixing.balance(cells, {"s1": 50.0, "s2": 50.0, "en": 60.0, "fr": 40.0})
    taken = {(s, g): n * np.exp(dual[s] + dual[g]) for (s, g), n in
             {("s1", "en"): 10, ("s1", "fr"): 30, ("s2", "en"): 20, ("s2", "fr"): 40}.items()}
    assert abs(taken["s1", "en"] + taken["s1", "fr"] - 50) < 1e-3 and abs(taken["s1", "en"] + taken["s2", "en"] - 60) < 1e-3


def test_packing_is_gapless_and_certified(spark, odd):
    from tokenizers import Tokenizer

    got = packing.pack(packing.tokenised_pieces(odd, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
                       partition_pieces=3).toPandas().sort_values(["sequence_id", "offset"])
    for _, seq in got.groupby("sequence_id"):
        assert seq["offset"].tolist() == [0, *seq["length"].cumsum()[:-1]] and seq["length"].sum() <= 4096
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in odd.collect():
        ids = np.array(full.encode(row["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        mine = got[(got["doc_id"] == row["doc_id"]) & (got["piece"] == 0)]
        assert set(mine["ids_crc32"]) == {zlib.crc32(ids[:4096].tobytes())}
    assert packing.fewest_sequences(np.array([2100] * 5 + [10]), 4096) == 5


def test_archives_round_trip_and_single_reads(spark, tmp_path):
    rows = [(1, "http://a b/\n", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.round_trip(pages, f"file://{tmp_path}/a").collect()}
    assert {k: (v[0], v[2], v[3]) for k, v in got.items()} == {
        1: (9, "response", None), 2: (0, "response", None), 3: (9, "revisit", 1), 4: (0, "revisit", 2)}
    manifest = warc.write_archives(pages.where("page_id = 1"), f"file://{tmp_path}/b").first()
    fields, payload = warc.read_record(f"file://{tmp_path}/b", manifest["archive"], manifest["archive_offset"])
    assert payload.decode() == "<p>é</p>" and fields["WARC-Type"] == "response"


def test_records_share_frames_and_long_ones_span_them(spark, tmp_path):
    htmls = {i: f"<p>{i}</p>" * (1 + 400 * (i % 9 == 0)) for i in range(60)}
    pages = spark.createDataFrame([(i, "u", h) for i, h in htmls.items()], "page_id long, url string, html string").coalesce(1)
    folder = f"file://{tmp_path}/a"
    manifest = warc.write_archives(pages, folder, frame_bytes=1_000).collect()
    assert len({(r["archive"], r["frame"]) for r in manifest}) < 60 and any(r["offset_in_frame"] for r in manifest)
    for r in manifest:
        _, payload = warc.read_record(folder, r["archive"], r["archive_offset"], r["offset_in_frame"])
        assert payload.decode() == htmls[r["page_id"]]
    got = warc.round_trip(pages, f"file://{tmp_path}/b", frame_bytes=1_000, archive_bytes=2_000).collect()
    assert {r["page_id"]: r["payload_bytes"] for r in got} == {i: len(h) for i, h in htmls.items()}


def test_nearest_equals_brute_force_with_repeats_and_unusable_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype("float32").tolist()
    vectors[50:120] = [vectors[0]] * 70  # one vector many times
    vectors += [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [1.0] * 3]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = nearest.nearest(df, 10, recall=1.0).toPandas()
    all_of = np.array(vectors[:300], float)
    for q in range(0, 300, 10):
        scores = nearest.cosines(all_of[q][None], all_of)[0]
        scores[q] = -9
        want = np.lexsort((np.arange(300), -scores.round(12)))[:5]
        assert got[got["query_id"] == q].sort_values("rank")["vec_id"].tolist() == want.tolist()


def test_parts_of_a_credential_are_reported_together_only(spark):
    # made-up credentials
    texts = ["password=hunter2", "user=bob password=hunter2", "user=bob" + " x" * 300 + " password=hunter2",
             "token: abcdefghijklmnop"]
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    assert got == {0: "", 1: "user:0:8,key:9:25", 2: "", 3: "assign:0:23"}


def test_long_parts_are_met_from_their_end(spark):
    # made-up credentials
    token, short = "token=" + "x" * 694, "token=" + "x" * 194
    texts = [token + " " * 10 + "user=bob", "user=bob" + " " * 10 + token, short + " " * 200 + "user=bob",
             short + " " * 201 + "user=bob", "http://" + "h" * 693 + " user=bob password=hunter2"]
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs_of(spark, texts)).collect()}
    assert got == {0: "assign:0:700,user:710:718", 1: "user:0:8,assign:18:718", 2: "assign:0:200,user:400:408",
                   3: "assign:0:200", 4: "endpoint:0:700,user:701:709,key:710:726"}


def test_words_that_disclose_an_address_go_with_it(spark):
    # made-up names and addresses
    texts = [f"ask Wanda at wz@example.org today {i}" for i in "abcd"] + [f"ask anyone at a shop today {i}" for i in range(20)]
    docs = docs_of(spark, texts)
    got = report(private_data.find_private_data(docs), private_data.KINDS, private_data.ADDED).where("doc_id = 0").first()
    assert got["n_email"] == 1 and got["base_sha256"] == hashlib.sha256(b"email:13:27").hexdigest()
    assert got["spans"] == "removed:4:9,email:13:27"
    assert private_data.sanitise(docs).where("doc_id = 0").first()["text"] == "ask  at [email] today a"


def linked_words(docs):
    """doc_id and the words to generalise or remove, with their kind."""
    found = private_data.find_private_data(docs).select("doc_id", F.explode("linked").alias("s"))
    return {(r["doc_id"], r["s"]["kind"], r["s"]["value"]) for r in found.collect()}


def test_only_words_that_recur_with_a_person_are_marked(spark):
    # made-up names and addresses; every text has words of its own, as prose does
    rng = np.random.default_rng(4)
    own = [" ".join("".join(rng.choice(list("aeioulmnrst"), 9)) for _ in range(30)) for _ in range(60)]
    texts = [f"{w} Wanda wrote from wz@example.org" for w in own[:3]]
    texts += [f"{w} someone wrote from s{i}@example.org" for i, w in enumerate(own[3:30])]
    texts += [f"{w} someone wrote" for w in own[30:]]
    assert linked_words(docs_of(spark, texts)) == {(i, "generalised", "Wanda") for i in range(3)}


def test_every_address_of_a_text_counts(spark):
    # made-up names and addresses: Wanda's texts also have an address that more texts have
    texts = [f"Wanda {w} wz@example.org or office@example.org" for w in ("red", "blue", "green", "grey")]
    texts += [f"write to office@example.org {i}" for i in range(30)] + [f"please call anyone at home {i}" for i in range(60)]
    assert {(i, w) for i, _, w in linked_words(docs_of(spark, texts))} >= {(i, "Wanda") for i in range(4)}
    telling = private_data.disclosure(docs_of(spark, texts), private_data.scan(docs_of(spark, texts)))
    assert "wz@example.org" in {r["value"] for r in telling.where("word = 'wanda'").collect()}


def test_addresses_of_one_person_count_together(spark):
    # made-up name, address and phone numbers
    texts = [f"Wanda {i} wz@example.org +1 555 010 000{i}" for i in range(2)] + ["Wanda called from +1 555 010 0001"]
    texts += [f"please call anyone at home {i}" for i in range(40)]
    assert {(i, w) for i, _, w in linked_words(docs_of(spark, texts))} >= {(0, "Wanda"), (1, "Wanda")}


def test_few_words_of_real_texts_are_marked(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = private_data.find_private_data(docs).where("text is not null")
    marked, every = found.agg(F.sum(F.size("linked")), F.sum(F.regexp_count("text", F.lit(private_data.WORD)))).first()
    assert every > 1000 and marked <= 0.01 * every


def test_many_addresses_in_one_text_take_no_longer(spark):
    # made-up names and addresses: each word would meet each address
    text = " ".join(f"name{''.join(chr(97 + int(c)) for c in str(i))} a{i}@example.org" for i in range(3000))
    started = time.monotonic()
    assert linked_words(docs_of(spark, [text, "nothing here"])) == set()
    assert time.monotonic() - started < 60


def test_copies_of_a_text_do_not_hide_a_disclosing_word(spark):
    # made-up name and address
    texts = [f"please ask Wanda at wz@example.org {i}" for i in (1, 2, 3, 4, 4, 4, 4, 4, 4, 4, 4, 4)]
    texts += [f"please ask anyone at home {i}" for i in range(40)]
    assert linked_words(docs_of(spark, texts)) == {(i, "removed", "Wanda") for i in range(12)}


def test_a_short_name_far_from_the_address_is_found(spark):
    # made-up names and addresses
    rest = " and so on" * 30
    texts = [f"hello {name},{rest} {i} {at}@example.org" for name, at in (("Bo", "b7"), ("王伟", "w8")) for i in range(4)]
    texts += [f"hello b and w,{rest} {i} example org" for i in range(40)]
    assert linked_words(docs_of(spark, texts)) == {(i, "removed", "Bo" if i < 4 else "王伟") for i in range(8)}


def test_classifiers_learn_what_marks_a_label(spark):
    # made-up texts: "scum" marks toxic ones, upper case with marks bad ones
    rng, words = np.random.default_rng(3), PROSE.split()
    rows, labels = [], []
    for i in range(900):
        text = " ".join(rng.choice(words, 40))
        toxic, bad = i % 5 == 0, i % 4 == 0
        text = text + " scum" if toxic else text
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, None, "a", None, 0.0, ""))
        labels.append((i, int(not bad), int(toxic)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)
    for job, column in ((toxicity, "toxic"), (quality, "quality")):
        held = job.score_documents(docs, labels).where("held_out").join(labels, "doc_id")
        assert held.where(F.col("predicted") != F.col(column)).count() <= 0.03 * held.count()


def test_a_repeated_id_keeps_the_text_that_no_one_else_has(spark):
    shared, own = "one two three four five six seven eight", "a b c d e f g h i j"
    docs = spark.createDataFrame([(1, shared, 0), (5, shared, 1), (5, own, 2), (5, own.replace(" ", "\n"), 3)],
                                 "doc_id long, text string, digest int")
    assert sorted((r["doc_id"], r["text"].split()[0]) for r in exact_dedup.drop_copies(docs).collect()) == [
        (1, "one"), (5, "a")]
    assert (5, own) in {(r["doc_id"], r["text"]) for r in ngram_join.drop_near_copies(docs).collect()}
