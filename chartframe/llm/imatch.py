"""Document fingerprints from terms of medium document frequency, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.common import ascii_lower, let, words_of

#: Random parts of the lexicon; each has a hash of its own in the fingerprint.
PARTS = 64
#: Random parts of all terms, which follow them; texts with few terms of the lexicon are told apart by these.
ALL_PARTS = 32


def term_hashes(text: Column) -> Column:
    """Hashes of a text's distinct lower-cased words."""
    return F.array_distinct(F.transform(words_of(ascii_lower(text)), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, text_column: str = "text", least: float = 0.05, most: float = 0.3) -> list[int]:
    """Hashes of the terms that between ``least`` and ``most`` of all texts have.

    The band bounds their number: at most the mean count of distinct terms in a
    text, divided by ``least``.
    """
    texts = docs.count()
    terms = docs.select(F.explode(term_hashes(F.col(f"`{text_column}`"))).alias("term"))
    found = terms.groupBy("term").count().where(F.col("count").between(least * texts, most * texts))
    return sorted(r.term for r in found.select("term").collect())


def fingerprint(text: Column, terms: list[int]) -> Column:
    """One hash for each part of the lexicon and of all terms: of the text's sorted terms there, 0 if it has none."""

    def hashed(own: Column, parts: int) -> Column:
        def part(i: Column) -> Column:
            inside = F.filter(own, lambda t: F.pmod(t, F.lit(parts)) == i)
            return let(inside, lambda some: F.when(F.size(some) > 0, F.xxhash64(some)).otherwise(F.lit(0).cast("long")))

        return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), part)

    def both(every: Column) -> Column:
        known = F.filter(every, lambda t: t.isin(terms)) if terms else F.slice(every, 1, 0)
        return F.concat(let(known, lambda some: hashed(some, PARTS)), hashed(every, ALL_PARTS))

    return let(F.sort_array(term_hashes(text)), both)


def likeness(a: Column, b: Column) -> Column:
    """Share of the parts that two fingerprints agree on, of those where either text has terms."""
    used = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) | (y != 0)), lambda used: used))
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) & (x == y)), lambda same: same))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each part."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8)))), "")


def with_next(
    docs: DataFrame,
    made: dict[str, Column],
    id_column: str = "doc_id",
    text_column: str = "text",
    per_range: int = 1000,
) -> DataFrame:
    """Add the columns in ``made``, the text's and theirs in the next row by descending id as ``next_<name>``.

    The last row is followed by the first. Null ids come last, and rows with
    the same id follow each other by a hash of their text. Rows are dealt into
    ranges of about ``per_range`` rows by boundaries drawn from the keys, so no
    task holds more than a few ranges, whatever the ids.
    """
    keys = {"_id": F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))), "_tie": F.xxhash64(text_column)}
    keyed, columns = docs.withColumns(keys), [text_column, *made]
    narrow = docs.select(id_column, text_column).withColumns(keys).select("_id", "_tie")
    ranges = min(2000, max(1, narrow.count() // per_range))
    drawn = sorted(narrow.orderBy(F.xxhash64("_id", "_tie")).limit(20 * ranges).collect())
    bounds = sorted(set(drawn[10::20]))
    ids, ties = (F.lit([b[i] for b in bounds]).cast("array<long>") for i in (0, 1))

    def place(i: Column, t: Column) -> Column:
        above = F.zip_with(ids, ties, lambda bi, bt: (i > bi) | ((i == bi) & (t >= bt)))
        return F.size(F.filter(above, lambda yes: yes))

    ranged = keyed.withColumns(made).withColumn("_range", place(F.col("_id"), F.col("_tie")) if bounds else F.lit(0))
    order = Window.partitionBy("_range").orderBy(F.desc("_id"), F.desc("_tie"))
    tops = narrow.withColumn("_range", place(F.col("_id"), F.col("_tie")) if bounds else F.lit(0))
    tops = tops.groupBy("_range").agg(F.max(F.struct("_id", "_tie")).alias("top"))
    across = Window.orderBy(F.desc("_range"))  # one row for each range
    first = F.first("top").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tops = tops.select("_range", F.coalesce(F.lead("top").over(across), first).alias("top"))
    tops = F.broadcast(tops.select(F.col("_range").alias("_before"), "top._id", "top._tie"))
    heads = keyed.join(tops, ["_id", "_tie"]).groupBy("_before").agg(F.first(text_column).alias(text_column))
    heads = heads.withColumns(made).select("_before", *[F.col(c).alias(f"_head_{c}") for c in columns])
    follows = ranged.withColumn("_last", F.lead(F.lit(False), 1, True).over(order)).withColumns(
        {f"_lead_{c}": F.lead(c).over(order) for c in columns}
    )
    joined = follows.join(heads, F.col("_range") == F.col("_before"), "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in [*docs.columns, *made]],
        *[F.when(F.col("_last"), F.col(f"_head_{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}") for c in columns],
    )
