"""URL rules and host lists held in a cascade of Bloom filters, in DataFrame expressions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import ascii_lower, durable, let

HASHES = 7
BITS_PER_KEY = 10
#: Most keys that a level may hold; ten bits each go to every task.
MOST_KEYS = 50_000_000


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words."""

    words: tuple[int, ...]

    def has(self, key: Column, level: int) -> Column:
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        bits = positions(key, level, 64 * len(self.words))
        return F.forall(bits, lambda b: F.getbit(F.get(table, F.floor(b / 64).cast("int")), b % 64) == 1)


def positions(key: Column, level: int, bits: int) -> Column:
    """The bits that stand for a key in a filter."""
    first, step = (F.pmod(h, F.lit(bits)) for h in (F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)))
    return F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)), lambda i: F.pmod(first + i * step, F.lit(bits)).cast("long"))


def build_cascade(universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` (key, listed) are listed.

    The first holds the listed keys, the second those other keys that the
    first takes for listed, the third the listed keys that the second has, and
    so on until no key is mistaken. Keys outside the universe may be.
    """
    levels: list[Level] = []
    inside, outside = universe.where("listed").select("key"), universe.where("not listed").select("key")
    while count := inside.count():
        if count > MOST_KEYS:
            raise ValueError(f"{count} keys in one level; split the list into lists of at most {MOST_KEYS}")
        size = -(-count * BITS_PER_KEY // 64)
        bits = inside.select(F.explode(positions(F.col("key"), len(levels), 64 * size)).alias("bit"))
        own = bits.groupBy(F.floor(F.col("bit") / 64).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word")
        )
        words = [0] * size
        for row in own.collect():
            words[row.at] = row.word
        levels.append(Level(tuple(words)))
        inside, outside = outside.where(levels[-1].has(F.col("key"), len(levels) - 1)), inside
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: the first level without it decides."""
    found = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        found = F.when(~levels[i].has(key, i), F.lit(i % 2 == 1)).otherwise(found)
    return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """What a list may name for a URL: its host's last 1 to ``labels`` labels, alone and with the path's beginnings."""
    names = F.split(host, r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), ".")
    )
    starts = [F.when(F.length(path) >= n, F.left(path, F.lit(n))) for n in lengths]
    return F.array_distinct(
        F.concat(F.array(host), F.flatten(F.transform(ends, lambda e: F.array(e, *[F.concat(e, s) for s in starts]))))
    )


def filter_urls(
    pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame, url_column: str = "url"
) -> DataFrame:
    """All rows and columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps a host with the beginning of a path, such as
    ``example.com/en/``, to ``allow`` or ``block``; it fits the host and its
    subdomains, and the longest fitting rule decides. Other URLs are blocked if
    their whole host is in ``blocked_hosts`` (host) and allowed if not. Rules
    and hosts are looked up in one filter cascade, which is exact for all URLs
    of ``pages``. A null URL, or one without ``://``, has an empty host and path
    and is allowed. Columns of ``pages`` with the new names are replaced.
    """
    host, path = split_url(F.col(f"`{url_column}`"))
    lengths = sorted({len(r) - r.index("/") for r in rules})
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    named = pages.select(host.alias("host"), path.alias("path"))
    found = named.select(F.explode(url_keys(F.col("host"), F.col("path"), labels, lengths)).alias("key"))
    found = found.where("key is not null").distinct()
    hosts = blocked_hosts.where("host != ''").select(F.col("host").alias("key")).distinct()
    listed = hosts.unionByName(pages.sparkSession.createDataFrame([(r,) for r in rules], "key string")).distinct()
    every = found.withColumn("listed", F.lit(False)).unionByName(listed.withColumn("listed", F.lit(True)))
    levels = build_cascade(durable(every.groupBy("key").agg(F.max("listed").alias("listed"))))

    def judged(keys: Column) -> Column:
        known = F.filter(keys, lambda k: k.isNotNull() & is_listed(k, levels))
        ruled = F.filter(known, lambda k: F.contains(k, F.lit("/")))
        return F.struct(
            F.array_max(F.transform(ruled, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))))["k"].alias("rule"),
            F.array_contains(known, F.col("host")).alias("blocked"),
        )

    made = pages.withColumns({"host": host, "path": path})
    made = made.withColumn("_found", let(url_keys(F.col("host"), F.col("path"), labels, lengths), judged))
    verdict = F.when(F.col("_found.blocked"), "block").otherwise("allow")
    for rule, own in rules.items():
        verdict = F.when(F.col("_found.rule") == rule, own).otherwise(verdict)
    return made.withColumns({"rule": F.col("_found.rule"), "verdict": verdict}).drop("_found")
