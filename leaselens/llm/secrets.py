"""Find credentials in texts, alone or by their parts.

Some secrets show themselves: a value assigned to a telling name, an access key
id, a long hexadecimal string.  Others are weak candidates: a user name, a short
password, a bare key of forty characters, an address of a service.  One of
these means little alone and is reported only if the parts that complete it
stand in the same scope.  Parts meet through an interval join on scope-sized
cells of the text: a part is filed under every cell from its start to its end,
and each cell is reduced to its outermost parts first, so no two lists of parts
are ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselens.llm.common import read, stored
from leaselens.llm.spans import apart_from, in_order, report, with_spans

SCOPE = 200  # code points between parts that belong together

KINDS = ["assign", "access", "hex"]
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

WEAK = ["user", "key", "endpoint"]
USER = r"""(?i)\b(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
BARE_KEY = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"""(?i)\b[a-z][a-z0-9+]{1,11}://[^\s"'<>]+"""


def part_of(kind: Column) -> Column:
    """What a span contributes to a credential."""
    return (F.when(kind.isin("access", "user"), "identifier").when(kind == "endpoint", "endpoint")
            .otherwise("secret"))


def long_enough(assigned: Column) -> Column:
    return F.char_length(F.regexp_extract(assigned["value"], ASSIGN, 2)) >= 12


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, base (spans that count alone) and weak (those that need company)."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    df = with_spans(df, "text", "assigned", ASSIGN, "assign")
    df = with_spans(df, "text", "access", ACCESS, "access", F.contains("text", F.lit("AKIA")))
    df = with_spans(df, "text", "hex", HEX, "hex")
    df = with_spans(df, "text", "user", USER, "user")
    df = with_spans(df, "text", "bare", BARE_KEY, "key")
    df = with_spans(df, "text", "endpoint", ENDPOINT, "endpoint", F.contains("text", F.lit("://")))
    df = df.select("doc_id", "text_key", "assigned", "user", "bare", "endpoint", in_order(
        F.concat(F.filter("assigned", long_enough), "access", "hex"), KINDS).alias("base"))
    short = F.transform(F.filter("assigned", lambda s: ~long_enough(s)), lambda s: s.withField("kind", F.lit("key")))
    mixed = F.filter("bare", lambda s: F.rlike(s["value"], F.lit("[0-9]")) & F.rlike(s["value"], F.lit("[A-Z]")))
    return df.select("doc_id", "text_key", "base",
                     apart_from(F.concat("user", short, mixed, "endpoint"), F.col("base")).alias("weak"))


def link_parts(scanned: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id, text_key and linked: the weak spans that complementary parts confirm.

    A user name or a short or bare key needs its counterpart (for a key, an
    endpoint will do); an endpoint needs both an identifier and a secret.  The
    spans come without their values, which long parts would repeat in each cell.
    """
    def marked(spans: str, weak: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(weak).alias("is_weak")))

    by = ["doc_id", "text_key"]
    parts = (scanned.where(F.size("weak") > 0)
             .select(*by, F.explode(F.concat(marked("base", False), marked("weak", True))).alias("found"))
             .select(*by, F.col("found.span").withField("value", F.lit(None).cast("string")).alias("span"),
                     F.col("found.is_weak").alias("is_weak"), part_of(F.col("found.span.kind")).alias("part"),
                     F.floor(F.col("found.span.start") / scope).alias("from"), F.floor(F.col("found.span.end") / scope).alias("to"))
             .distinct())
    cells = (parts.withColumn("cell", F.explode(F.sequence("from", "to"))).groupBy(*by, "cell", "part")
             .agg(F.min("span.start").alias("first"), F.max("span.end").alias("last"))
             .select(F.col("doc_id").alias("c_doc"), F.col("text_key").alias("c_text"), F.col("cell").alias("c_cell"),
                     F.col("part").alias("c_part"), "first", "last"))
    weak = parts.where("is_weak").withColumn("near", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)))
    gap = (F.when(F.col("near") < F.col("from"), F.col("span.start") - F.col("last"))
           .when(F.col("near") > F.col("to"), F.col("first") - F.col("span.end")).otherwise(0))
    meets = weak.join(cells, weak["doc_id"].eqNullSafe(cells["c_doc"]) & (F.col("text_key") == F.col("c_text"))
                      & (F.col("near") == F.col("c_cell"))).where((F.col("part") != F.col("c_part")) & (gap <= scope))
    has = {p: F.max((F.col("c_part") == p).cast("int")) == 1 for p in ("identifier", "secret", "endpoint")}
    found = meets.groupBy(*by, "span", "part").agg(*[v.alias(k) for k, v in has.items()])
    complete = (F.when(F.col("part") == "endpoint", F.col("identifier") & F.col("secret"))
                .when(F.col("part") == "identifier", F.col("secret"))
                .otherwise(F.col("identifier") | F.col("endpoint")))
    return (found.where(complete).groupBy(*by).agg(F.collect_list("span").alias("linked"))
            .select(F.col("doc_id").alias("l_doc"), F.col("text_key").alias("l_text"), "linked"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document with the counts, digest and list of its secret spans.

    Null and empty texts have none.  Rows that repeat a document repeat its result.
    """
    scanned = stored(scan(docs), "secret_parts")
    linked = link_parts(scanned, scope)
    joined = scanned.join(linked, scanned["doc_id"].eqNullSafe(linked["l_doc"])
                          & (F.col("text_key") == F.col("l_text")), "left")
    return report(joined, KINDS, WEAK)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for credentials."""
    return find_secrets(read(spark, tables_dir, "documents"))
