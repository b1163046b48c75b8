"""Find where patterns match in a text with Spark's own string functions.

A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive)
and ``value``.  Patterns are Java regular expressions; matches are the
leftmost ones that do not overlap.

Long lists of spans are worked on in blocks, so that the work grows with the
number of matches: an array that gains its elements one by one is copied each
time, and comparing two lists would compare every span with every other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"
BLOCK = 64  # elements of a list that are worked on together


def none() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def span(kind: str, start: Column, end: Column, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.cast("int").alias("start"),
                    end.cast("int").alias("end"), value.alias("value")).cast(SPAN)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column) -> Column:
    """A list as a list of lists of up to ``BLOCK`` elements."""
    return named(items, lambda a: F.when(F.size(a) > 0, F.transform(
        F.sequence(F.lit(1), F.size(a), F.lit(BLOCK)), lambda at: F.slice(a, at, BLOCK))).otherwise(
        F.slice(F.array(a), 1, 0)))


def with_spans(df: DataFrame, text: str, name: str, pattern: str | Column, kind: str,
               only_if: Column | None = None) -> DataFrame:
    """``df`` with the column ``name``: every match of ``pattern`` in the column ``text``.

    The text is cut at its matches; the lengths of what lies between them give
    the positions.  Texts for which ``only_if`` is false are not searched.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    cut = F.split(F.col(text), regex, -1)
    between = f"{name}_between"
    df = df.withColumn(between, cut if only_if is None else F.when(only_if, cut))
    steps = F.arrays_zip(F.transform(between, F.char_length).alias("gap"),
                         F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"))
    state = f"struct<at:int,found:array<{SPAN}>>"

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, step: n + step["gap"] + F.coalesce(F.char_length(step["hit"]), F.lit(0)))

    def begins(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(F.lit(0)), lambda so_far, block: F.concat(
            so_far, F.array(F.element_at(so_far, -1) + length(block))))

    def advance(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + step["gap"]
        end = start + F.char_length(step["hit"])
        found = F.when(step["hit"].isNull(), so_far["found"]).otherwise(
            F.concat(so_far["found"], F.array(span(kind, start, end, step["hit"]))))
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found")).cast(state)

    def positions(blocks: Column) -> Column:
        placed = F.zip_with(blocks, begins(blocks), lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), none().alias("found")).cast(state), advance)["found"])
        return F.flatten(F.transform(placed, lambda found: F.coalesce(found, none())))  # no block begins at the end

    return df.withColumn(name, F.when(F.size(between) > 1, named(in_blocks(steps), positions)).otherwise(none())).drop(between)


def in_order(spans: Column, kinds: list[str]) -> Column:
    """The spans by start, then by the place of their kind in ``kinds``."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("place"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that do not overlap any of ``others``.

    Only blocks whose outer bounds overlap are compared span by span, which are
    few when both lists are in order of their starts.
    """
    def meets(s: Column, o: Column) -> Column:
        return (s["start"] < o["end"]) & (o["start"] < s["end"])

    def bounded(items: Column) -> Column:
        return F.transform(in_blocks(items), lambda b: F.struct(
            F.array_min(F.transform(b, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")))

    def free(block: Column, rest: Column) -> Column:
        return named(F.flatten(F.transform(F.filter(rest, lambda r: meets(block, r)), lambda r: r["spans"])),
                     lambda near: F.filter(block["spans"], lambda s: ~F.exists(near, lambda o: meets(s, o))))

    return named(bounded(others), lambda rest: F.flatten(F.transform(bounded(spans), lambda block: free(block, rest))))


def of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def report(df: DataFrame, base: list[str], added: list[str]) -> DataFrame:
    """doc_id, a count per base kind, base_sha256 and spans from the columns ``base`` and ``linked``."""
    linked = F.coalesce("linked", none())
    return df.select(
        "doc_id", *[of_kind(F.col("base"), k).alias(f"n_{k}") for k in base],
        F.sha2(F.encode(listing(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        listing(in_order(F.concat("base", linked), base + added)).alias("spans"))
