"""Periodic runs in texts: passages that repeat a phrase at least three times in a row, and texts without the repeats.

Periods are searched by octave. Boundaries stand two octave bases apart, so a
run holds at least one of them together with the word a period further on; how
far the text agrees with itself around both is read from Z-functions. Texts
that are too long for one tile are cut into overlapping ones for each scale of
periods, and the pieces of a run are joined by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.common import let, slices, text_bytes, words_of

#: Shortest run in words; it also has three periods at least.
LEAST = 24
#: In a run, this many words before or after any boundary are the same one period on.
SURE = 8
#: Longer texts (in bytes) are cut into tiles; a tile's own part has this many octave bases, at the first scale's largest.
WHOLE, PARTS, FIRST = 1 << 16, 16, 512
RUN = "struct<start: long, length: long, period: long>"


class Tile(NamedTuple):
    """Words from place ``first`` of a text, and the boundaries (from, to) and octaves (lowest, highest base) to search."""

    words: list[bytes]
    first: int = 0
    own: tuple[int, int] = (0, 1 << 62)
    octaves: tuple[int, int] = (1, 1 << 62)


def agreement(words: list[int]) -> list[int]:
    """The Z-function: how many words from each place on equal the first words."""
    size = len(words)
    found, left, right = [size] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        n = min(found[i - left], right - i) if i < right else 0
        if i + n >= right:
            while i + n < size and words[n] == words[i + n]:
                n += 1
            left, right = i, i + n
        found[i] = n
    return found


@lru_cache(1 << 16)
def parts_of(period: int) -> tuple[int, ...]:
    """A period divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return (*found, period // rest) if rest > 1 else tuple(found)


def around(words: list[int], at: int, base: int, periods: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the periodic pieces around a boundary, as far as four bases before and six after it."""
    before, after = words[max(0, at - 4 * base) : at], words[at : at + 6 * base]
    ahead, reach = agreement(after), min(2 * base, len(after))
    back = agreement([*before[::-1], -1, *after[:reach][::-1], *before[::-1]])
    for period in periods:
        start, end = at - back[len(before) + 1 + reach - period], at + period + ahead[period] if period < len(after) else at + period
        if end - start >= 3 * period and not any(ahead[part] >= period - part for part in parts_of(period)):
            yield start, end, period


def pieces(tiles: list[Tile]) -> list[list[tuple[int, int, int]]]:
    """(start, end, period) of all periodic pieces of three periods or more in each tile, joined where they overlap."""
    numbers: dict[bytes, int] = {}
    coded = [[numbers.setdefault(w, len(numbers)) for w in t.words] for t in tiles]
    sizes = np.array([len(c) for c in coded])
    starts = np.cumsum(sizes + SURE) - sizes  # words that stand only here keep tiles apart
    grams = np.arange(len(numbers), len(numbers) + sizes.sum() + SURE * (len(tiles) + 1), dtype=np.uint64)
    for start, own in zip(starts, coded):
        grams[start : start + len(own)] = own
    for step in (1, 2, 4):  # hashes of SURE words; equal ones are only candidates
        grams[:-step] = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + step) + grams[step:]
    first, low, high = (np.array(x) for x in zip(*((t.first, *t.own) for t in tiles)))
    lowest, highest = (np.array(x) for x in zip(*(t.octaves for t in tiles)))
    high = np.minimum(high, first + sizes)
    found: list[dict[int, list[list[int]]]] = [{} for _ in tiles]
    base = 1
    while 3 * base <= sizes.max(initial=0):
        open_from = -(-low // (2 * base))
        each = np.where((lowest <= base) & (base <= highest) & (sizes >= 3 * base), np.maximum(0, -(-high // (2 * base)) - open_from), 0)
        owner = np.repeat(np.arange(len(tiles)), each)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
        at = starts[owner] + (open_from[owner] + nth) * 2 * base - first[owner]
        further = np.minimum(at[:, None] + np.arange(base, 2 * base), len(grams) - 1)
        same = (grams[further] == grams[at][:, None]) | (grams[further - SURE] == grams[at - SURE][:, None])
        same &= further < (starts + sizes)[owner][:, None]
        for i in np.flatnonzero(same.any(axis=1)).tolist():
            tile = owner[i]
            for start, end, period in around(coded[tile], int(at[i] - starts[tile]), base, (np.flatnonzero(same[i]) + base).tolist()):
                known = found[tile].setdefault(period, [])
                if known and start <= known[-1][1] - period:
                    known[-1][1] = max(known[-1][1], end)
                else:
                    known.append([start, end])
        base *= 2
    return [[(t.first + a, t.first + b, q) for q, own in f.items() for a, b in own] for t, f in zip(tiles, found)]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run (start, length, period) only the first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = list(compress(words, np.cumsum(change[:-1]) == 0))
    return b" ".join(words)


def _solve_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts, runs = [t.split() for t in text_bytes(part.column("text"))], []
            for own in pieces([Tile(t) for t in texts]):
                runs.append(sorted((a, b - a, q) for a, b, q in own if b - a >= LEAST))
            yield _result(part, texts, runs)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            runs = [[tuple(r.values()) for r in own or []] for own in part.column("runs").to_pylist()]
            yield _result(part, [t.split() for t in text_bytes(part.column("text"))], runs)


def _result(part: pa.RecordBatch, texts: list[list[bytes]], runs: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
    named = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
    collapsed = pa.array([without_repeats(t, r) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())
    sizes = pa.array([len(t) for t in texts], pa.int64())
    return pa.RecordBatch.from_pydict({"id": part.column("id"), "n": sizes, "runs": pa.array(named, kind), "collapsed": collapsed})


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            where = zip(*(part.column(k).to_pylist() for k in ("first", "from", "to", "lowest", "highest")))
            texts = [t.split() for t in text_bytes(part.column("text"))]
            found = pieces([Tile(t, first, (low, high), (a, b)) for t, (first, low, high, a, b) in zip(texts, where)])
            rows = np.repeat(np.arange(len(texts)), [len(f) for f in found])
            kept = {k: part.column(k).take(pa.array(rows)) for k in ("key", "more")}
            columns = np.array([p for f in found for p in f], np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_pydict(kept | {k: pa.array(c) for k, c in zip(("start", "end", "period"), columns)})


def tiles_of(text: Column) -> Column:
    """Overlapping tiles of a text for each scale of periods; all periods up to the first scale's share theirs."""

    def cut(words: Column) -> Column:
        n = F.size(words)

        def scale(i: Column) -> Column:
            base = FIRST * F.pow(F.lit(2), i).cast("int")

            def tile(start: Column) -> Column:
                first, end = F.greatest(start - 4 * base, F.lit(0)), start + (PARTS + 6) * base
                return F.struct(
                    F.array_join(F.slice(words, first + 1, F.least(end, n) - first), " ").alias("text"),
                    first.cast("long").alias("first"),
                    start.cast("long").alias("from"),
                    (start + PARTS * base).cast("long").alias("to"),
                    F.when(i == 0, 1).otherwise(base).cast("long").alias("lowest"),
                    base.cast("long").alias("highest"),
                )

            return F.transform(F.sequence(F.lit(0), n - 1, PARTS * base), tile)

        scales = F.greatest(F.lit(0), F.floor(F.log2(n / (3 * FIRST)))).cast("int")
        return F.when(n > 0, F.flatten(F.transform(F.sequence(F.lit(0), scales), scale)))

    return let(words_of(text), cut)


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All periodic runs of every text, and the text without their repeats.

    Words stand between ASCII white space. A run is a longest stretch of words
    that repeats with a smallest period, three times and for 24 words at least.
    Returns one row per input row: the id, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period`` in words, by start and period) and ``collapsed``:
    the words joined by single spaces, without those that stand in a run after
    its first period. A null text counts as empty and has no runs; repeated rows
    and null ids stay as they are.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n long, runs array<{RUN}>, collapsed string"
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= WHOLE
    keyed = rows.where(~short).withColumns({"key": F.xxhash64("text"), "more": F.xxhash64(F.lit(1), "text")})
    tiles = keyed.select("key", "more", F.explode(tiles_of(F.col("text"))).alias("tile")).select("key", "more", "tile.*")
    found = tiles.mapInArrow(_solve_tiles, "key long, more long, start long, end long, period long")
    order = Window.partitionBy("key", "more", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = (
        found.withColumn("new", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
        .withColumn("nth", F.sum("new").over(order))
        .groupBy("key", "more", "period", "nth")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
        .where(F.col("length") >= LEAST)
        .groupBy("key", "more")
        .agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    )
    long = keyed.join(joined, ["key", "more"], "left").select("id", "text", "runs").mapInArrow(_collapse, schema)
    made = rows.where(short).mapInArrow(_solve_whole, schema).unionByName(long)
    return made.select(F.col("id").alias(id_column), F.col("n").alias("n_words"), "runs", "collapsed")


def strongest(runs: Column) -> Column:
    """The run with most repeats, length by period; the first among equals, then that of the shorter period."""

    def later(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        sooner = F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"])
        return F.when(more > less, -1).when(more < less, 1).when(sooner, -1).otherwise(1)

    return F.get(F.array_sort(runs, later), F.lit(0))


def run_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """For each text of ``find_runs``: how many runs it has, the strongest one, and digests of all runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = found.withColumn("best", strongest(F.col("runs")))
    return best.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{k}").alias(k) for k in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
