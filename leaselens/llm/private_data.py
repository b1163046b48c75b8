"""Find personal data, and the words that give it away.

Addresses, card and phone numbers are found by their form.  A name or another
word in the same text can reveal just as much: if a word is seen with one person's
address again and again and hardly anywhere else, the word identifies the
address even when that is blanked out.  How strongly is measured on the whole
corpus: the pointwise mutual information of word and person, as a share of
the person's own information content, less what few shared texts leave in
doubt.  Every address of a text counts, and those that always occur together are
one person; a word seen in one text only says no more about its person than any
other word there.  Words above one threshold are generalised, words above a higher one
removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored
from leaselens.llm.spans import apart_from, in_order, none, report, with_spans

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

ADDED = ["generalised", "removed"]
WORD = r"\p{L}+"
ACCIDENT = 0.52  # doubt that one shared text leaves; each further one leaves this part of it
GENERALISE, REMOVE = 0.5, 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check-digit rule of payment cards, from the last digit on."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, F.char_length(number) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, base (the spans found by form) and the text of those that have any."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    df = with_spans(df, "text", "email", EMAIL, "email", F.contains("text", F.lit("@")))
    df = with_spans(df, "text", "ip", IP, "ip")
    df = with_spans(df, "text", "card", CARD, "card")
    df = with_spans(df, "text", "phone", PHONE, "phone", F.contains("text", F.lit("+")))

    def number(s: Column, least: int, most: int) -> Column:
        return F.char_length(digits(s["value"])).between(least, most)

    base = F.concat(
        "email", F.filter("ip", lambda s: F.rlike(s["value"], F.lit(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"))),
        F.filter("card", lambda s: F.when(number(s, 14, 19), passes_luhn(digits(s["value"]))).otherwise(False)),
        F.filter("phone", lambda s: number(s, 10, 15)))
    df = df.select("doc_id", "text_key", "text", in_order(base, KINDS).alias("base"))
    return df.withColumn("text", F.when(F.size("base") > 0, F.col("text")))


def words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def share(both: Column, word_texts: Column, person_texts: Column, total: Column) -> Column:
    """How much of a person's information a word carries, by the texts that have both, either and any.

    ``log(N * both / (word * person)) / log(N / person)``, at most 1, times the trust
    that ``both`` shared texts earn: 0.48 for one, 0.73 for two, 0.93 for four.
    """
    shared = F.log(total * both / (word_texts * person_texts))
    own = F.log(total / F.least(person_texts, total - 1))
    return shared / own * (1 - F.pow(F.lit(ACCIDENT), both))


def persons(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(p_text, person, person_texts) and (value, v_person): whom each text is about, and their addresses.

    Addresses that occur in exactly the same texts are one person, since every
    word says as much about one as about the other.  Such sets of texts are
    told apart by their number and two sums of hashes.
    """
    held = found.select(F.col("text_key").alias("p_text"), F.explode("base").alias("s")).select(
        "p_text", F.lower("s.value").alias("value")).distinct()
    known = stored(held.groupBy("value").agg(
        F.count("*").alias("person_texts"), F.bit_xor(F.xxhash64("p_text")).alias("mixed"),
        F.sum(F.xxhash64("p_text", F.lit(1)).cast("decimal(20,0)")).alias("total"))
        .select("value", "person_texts", F.struct("person_texts", "mixed", "total").alias("person")), "persons")
    about = held.join(known, "value").select("p_text", "person", "person_texts").distinct()
    return about, known.select("value", F.col("person").alias("v_person"))


def disclosure(docs: DataFrame, scanned: DataFrame, least: float = GENERALISE) -> DataFrame:
    """value, word and disclosure: the ``share`` of every word in a text with an address, from ``least`` on.

    It counts the different texts that have the word, are about the person, and
    both; copies of a text count once.  A word and a person share at most as
    many texts as the rarer of them has.  Words, persons and pairs that would
    stay below ``least`` even then are left out before they are paired or counted,
    so the many words and addresses of one text only are never paired.
    """
    different = docs.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")).dropDuplicates(["text_key"])
    texts = different.select(F.explode(words(F.col("text"))).alias("w_word")).groupBy("w_word").agg(
        F.count("*").alias("word_texts"))
    total = F.lit(float(max(scanned.select("text_key").distinct().count(), 2)))
    found = scanned.where("text is not null")

    def may_tell(shared_texts: str) -> Column:
        return 1 - F.pow(F.lit(ACCIDENT), F.col(shared_texts)) >= least

    beside = found.dropDuplicates(["text_key"]).select("text_key", F.explode(words(F.col("text"))).alias("word"))
    beside = beside.join(texts.where(may_tell("word_texts")), F.col("word") == F.col("w_word")).drop("w_word")
    most = share(F.least("word_texts", "person_texts"), F.col("word_texts"), F.col("person_texts"), total)
    about, addresses = persons(found)
    both = (beside.join(about.where(may_tell("person_texts")), F.col("text_key") == F.col("p_text")).where(most >= least)
            .groupBy("person", "word", "person_texts", "word_texts").agg(F.count("*").alias("both")))
    scored = both.select("person", "word", share(
        F.col("both"), F.col("word_texts"), F.col("person_texts"), total).alias("disclosure"))
    scored = scored.where(F.col("disclosure") >= least).join(addresses, F.col("person") == F.col("v_person"))
    return stored(scored.select("value", "word", "disclosure"), "words_with_private_data")


def find_private_data(docs: DataFrame, generalise: float = GENERALISE, remove: float = REMOVE) -> DataFrame:
    """doc_id, text (where there is private data), base and linked for every document.

    ``linked`` has the words to generalise or remove, wherever they stand in a
    text with the address that they disclose.  Null and empty texts have
    nothing; rows that repeat a document repeat its result.
    """
    scanned = stored(scan(docs), "private_spans")
    telling = disclosure(docs, scanned, generalise)
    held = (scanned.where("text is not null")
            .select("doc_id", "text_key", F.explode("base").alias("s"))
            .select("doc_id", "text_key", F.lower("s.value").alias("h_value")).distinct())
    listed = (held.join(telling, F.col("h_value") == F.col("value"))
              .groupBy(F.col("doc_id").alias("l_doc"), F.col("text_key").alias("l_text"), "word")
              .agg(F.max("disclosure").alias("disclosure")).groupBy("l_doc", "l_text")
              .agg(*[F.array_join(F.array_sort(F.collect_set(F.when(test, F.col("word")))), "|").alias(name)
                     for name, test in (("generalised", F.col("disclosure") < remove),
                                        ("removed", F.col("disclosure") >= remove))]))
    df = scanned.join(listed, scanned["doc_id"].eqNullSafe(listed["l_doc"])
                      & (F.col("text_key") == F.col("l_text")), "left")
    for kind in ADDED:
        whole = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.coalesce(kind, F.lit("")), F.lit(r")(?!\p{L})"))
        df = df.withColumn(f"{kind}_words", whole)
        df = with_spans(df, "text", f"{kind}_spans", F.col(f"{kind}_words"), kind,
                        F.length(F.coalesce(kind, F.lit(""))) > 0)
    return df.select("doc_id", "text", "base", apart_from(
        F.concat("generalised_spans", "removed_spans"), F.col("base")).alias("linked"))


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """doc_id and text with private data as its kind in brackets and telling words as [word] or nothing.

    Overlapping spans are replaced as one, under the kind that begins first.
    Texts without private data come back as they are.
    """
    found = find_private_data(docs, **thresholds).where("text is not null").select(
        F.col("doc_id").alias("f_doc"), F.col("text").alias("f_text"),
        in_order(F.concat("base", F.coalesce("linked", none())), KINDS + ADDED).alias("spans")).distinct()
    state = "struct<at:int,text:string>"

    def replace(so_far: Column, s: Column) -> Column:
        between = F.substring("f_text", so_far["at"] + 1, s["start"] - so_far["at"])
        mark = (F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[word]")
                .otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))
        return F.when(s["start"] < so_far["at"], F.struct(
            F.greatest(so_far["at"], s["end"]).alias("at"), so_far["text"].alias("text")).cast(state)).otherwise(
            F.struct(s["end"].alias("at"), F.concat(so_far["text"], between, mark).alias("text")).cast(state))

    done = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")).cast(state), replace)
    clean = found.withColumn("done", done).select("f_doc", "f_text", F.concat(
        "done.text", F.substring("f_text", F.col("done.at") + 1, F.char_length("f_text"))).alias("clean"))
    return (docs.join(clean, docs["doc_id"].eqNullSafe(clean["f_doc"]) & (docs["text"] == clean["f_text"]), "left")
            .select(docs["doc_id"], F.coalesce("clean", docs["text"]).alias("text")))


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for personal data and the words that disclose it."""
    return report(find_private_data(read(spark, tables_dir, "documents")), KINDS, ADDED)
