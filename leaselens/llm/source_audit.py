"""How far the sources of a language differ in their words.

Every source of a language gives each common term a share of its text.  Two
sources differ by the sum of the differences of these shares, and what marks a
source are the terms that it uses more than the language as a whole.

A share depends only on how often the source has the term, so terms with equal
counts are handled together.  Terms are dealt into sets of at most 64; for each
source and count, one 64-bit number says which terms of a set it has that often.
``AND`` and a bit count of two such numbers tell how many terms have these two
counts in two sources.  Terms that a source lacks need no bits: their number is
what remains of all terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored

TERM = re.compile(rb"[a-z\x80-\xff]+")  # in lower-case UTF-8
COLUMNS = ["lang", "source", "term", "n", "documents"]
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (rows that have the term).

    Each batch of documents is counted before its terms are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = defaultdict(lambda: (Counter(), Counter()))
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = TERM.findall(text.encode().lower())  # bytes: only A to Z have a lower case
                occurrences, documents = found[lang, source]
                occurrences.update(terms)
                documents.update(set(terms))
            for (lang, source), (occurrences, documents) in found.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(occurrences), pa.string()), pa.array([source] * len(occurrences), pa.string()),
                    pa.array(list(occurrences), pa.binary()).cast(pa.string()),
                    pa.array(list(occurrences.values()), pa.int64()),
                    pa.array([documents[t] for t in occurrences], pa.int64())], COLUMNS)

    types = dict(zip(COLUMNS, ["string"] * 3 + ["long"] * 2, strict=True))
    return (docs.select(*groups_of(docs), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(count, ", ".join(f"{name} {kind}" for name, kind in types.items()))
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def groups_of(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def dealt_terms(kept: DataFrame) -> DataFrame:
    """lang, term, set and bit: a place of its own for every kept term.

    Terms of about the same frequency share a set, so that a source has few
    different counts in it.
    """
    order = ["lang", "total", "term"]
    numbered = kept.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "lang", "term", F.monotonically_increasing_id().alias("place"))
    return stored(numbered.select("lang", "term", F.floor(F.col("place") / 64).alias("set"),
                                  (F.col("place") % 64).cast("int").alias("bit")), "term_places")


def share(n: Column | int, total: str, terms: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in units of one over ``SCALE``."""
    n = n if isinstance(n, Column) else F.lit(n)
    whole = F.col(total) + SMOOTHING * F.col(terms)
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.floor((scaled - scaled % F.nullif(whole, F.lit(0)).cast("decimal(20,0)"))
                   / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")).cast("long") + 1


def pair_distances(groups: DataFrame, counts: DataFrame, places: DataFrame) -> DataFrame:
    """lang, source, item and value: the distance of every two sources of a language.

    ``groups`` has total and terms of each source, ``counts`` its kept terms.
    Distances start from two sources that lack every term; what the terms of
    one source change and what common terms change is added.
    """
    shares = groups.select("lang", "source", "terms", "total", share(0, "total", "terms").alias("none"))
    levels = (counts.join(places, ["lang", "term"]).groupBy("lang", "set", "source", "n")
              .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).join(shares, ["lang", "source"])
              .select("lang", "set", "source", "n", "bits", "none", share(F.col("n"), "total", "terms").alias("p")))
    levels = stored(levels, "term_levels")
    sizes = levels.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("size"))

    def apart(a: str, b: str) -> Column:
        return F.abs(F.col(a) - F.col(b))

    other = shares.select(F.col("lang").alias("o_lang"), F.col("source").alias("item"), F.col("none").alias("o_none"),
                          "terms")
    mine = shares.select("lang", "source", "none")
    pairs = mine.join(other, (F.col("lang") == F.col("o_lang")) & (F.col("source") != F.col("item")))
    neither = pairs.select("lang", "source", "item", (F.col("terms") * apart("none", "o_none")).alias("value"))
    alone = (sizes.join(pairs, ["lang", "source"])
             .select("lang", "source", "item", (F.col("size") * (apart("p", "o_none") - apart("none", "o_none"))).alias("value")))
    b = levels.select(F.col("lang").alias("b_lang"), F.col("set").alias("b_set"), F.col("source").alias("item"),
                      F.col("bits").alias("b_bits"), F.col("none").alias("b_none"), F.col("p").alias("b_p"))
    joint = F.bit_count(F.col("bits").bitwiseAND(F.col("b_bits")))
    change = apart("p", "b_p") - apart("p", "b_none") - apart("none", "b_p") + apart("none", "b_none")
    both = (levels.join(b, (F.col("lang") == F.col("b_lang")) & (F.col("set") == F.col("b_set"))
                        & (F.col("source") < F.col("item")))
            .groupBy("lang", "source", "item").agg(F.sum(joint * change).alias("value")))
    turned = ["lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"]
    return (neither.union(alone).union(alone.select(turned)).union(both).union(both.select(turned))
            .groupBy("lang", "source", "item").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value")))


def marking_terms(groups: DataFrame, counts: DataFrame, kept: DataFrame) -> DataFrame:
    """lang, source, item and value: how much more of its text a source gives a term than its language does."""
    whole = kept.groupBy("lang").agg(F.sum("total").alias("l_total"))
    usual = kept.join(whole, "lang").join(groups.select("lang", "terms").distinct(), "lang").select(
        "lang", "term", share(F.col("total"), "l_total", "terms").alias("q"))
    return (counts.join(groups, ["lang", "source"])
            .select("lang", "source", "term", share(F.col("n"), "total", "terms").alias("p"))
            .join(usual, ["lang", "term"]).where("p > q")
            .select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")))


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` ranks the other sources of the language by distance, part
    ``term`` the ``top`` terms that mark the source.  Only terms in at least
    ``min_documents`` documents of the language count; repeated rows count as
    documents.  Null texts, languages and sources count as empty; a source
    without terms is still compared.
    """
    found = stored(term_counts(docs), "term_counts")
    kept = stored(found.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= min_documents).select("lang", "term", "total"), "kept_terms")
    counts = stored(found.select("lang", "source", "term", "n")
                    .join(kept.select("lang", "term"), ["lang", "term"], "left_semi"), "kept_counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stored(docs.select(*groups_of(docs)).distinct().join(totals, ["lang", "source"], "left")
                    .join(terms, "lang", "left").fillna(0, ["total", "terms"]), "source_totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank")]
    pairs = pair_distances(groups, counts, dealt_terms(kept)).withColumn("part", F.lit("pair"))
    marking = marking_terms(groups, counts, kept).withColumn("part", F.lit("term"))
    return pairs.select(columns).union(marking.select(columns).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of a language differ most, and the terms that mark each source."""
    return audit(read(spark, tables_dir, "documents"))


#: The same result term by term, for checking.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), k AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM d) GROUP BY ALL HAVING count(*) >= 30
), g AS (SELECT DISTINCT lang, source FROM d
), c AS (
  SELECT lang, source, term, count(*) AS n FROM (SELECT lang, source, unnest(terms) AS term FROM d)
  SEMI JOIN k USING (lang, term) GROUP BY ALL
), every AS (
  SELECT g.lang, g.source, k.term, coalesce(n, 0)::HUGEINT AS n, sum(coalesce(n, 0)) OVER w AS total, count(*) OVER w AS terms
  FROM g JOIN k USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
  WINDOW w AS (PARTITION BY g.lang, g.source)
), p AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (total + 5 * terms) AS p FROM every
), q AS (
  SELECT lang, term, 1 + (1000000000 * (n + 5)) // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q
  FROM (SELECT lang, term, sum(n) AS n FROM every GROUP BY ALL)
), v AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM p AS a JOIN p AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
  UNION ALL
  SELECT a.lang, a.source, 'pair', b.source, 0 FROM g AS a JOIN g AS b ON a.lang = b.lang AND a.source <> b.source
  WHERE a.lang NOT IN (SELECT lang FROM k)
  UNION ALL
  SELECT p.lang, p.source, 'term', term, p - q FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM v
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM r WHERE part = 'pair' OR rank <= 50
"""
