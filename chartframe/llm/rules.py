"""Quality rules from the words of a text, and its likeness to trusted texts, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from chartframe.llm.common import durable, let, words_of

#: Hash buckets of the n-gram counts.
BUCKETS = 1 << 18
#: Counts added to every bucket, so that words of a few texts say little.
PRIOR = 10
#: Trusted ids, of some 16 bytes each, that are sent to every task; for more, the texts' buckets are shuffled by id.
SENT_IDS = 2_000_000
SYMBOLS = "#*$%&|<>"


def neighbours(words: Column) -> Column:
    """A row for every word: the ``word`` and the one ``after`` it, null after the last."""
    return F.inline(F.arrays_zip(words, F.slice(words, 2, F.size(words)))).alias("word", "after")


def ngram_buckets() -> tuple[Column, Column]:
    """The buckets of a row of ``neighbours``: its word's, and the pair's where there is one."""

    def bucket(*gram: str) -> Column:
        return F.pmod(F.xxhash64(*gram), F.lit(BUCKETS)).cast("int")

    return bucket("word"), F.when(F.col("after").isNotNull(), bucket("word", "after"))


def likeness_weights(
    docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(bucket, weight): the log-ratio of a bucket's share in trusted texts to its share in all texts.

    All texts of ``docs`` are counted, and their counts scaled to the total of
    the trusted texts, those with an id in ``trusted``, before both are
    smoothed. Without trusted texts all weights are 0.
    """
    ids = durable(trusted.where(F.col(id_column).isNotNull()).select(id_column).distinct().withColumn("good", F.lit(1)))
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    words = docs.select(id_column, words_of(F.col(f"`{text_column}`")).alias("_words")).join(ids, id_column, "left")
    found = words.select("good", neighbours(F.col("_words"))).select("good", F.explode(F.array(*ngram_buckets())).alias("bucket"))
    found = found.where("bucket is not null")
    counts = durable(found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("good")))
    n, good = (x or 0 for x in counts.agg(F.sum("n"), F.sum("good")).first())
    scaled = F.col("n") * (good / max(n, 1))
    weight = F.log((F.col("good") + PRIOR) / (scaled + PRIOR)) if good else F.lit(0.0)
    return counts.select("bucket", F.round(weight, 4).alias("weight"))


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that the text has twice or more."""
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))),
        lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)),
    )

    def covered(found: Column) -> Column:
        ordered = F.sort_array(found)
        again = let(ordered, lambda s: F.filter(s, lambda x, i: F.get(s, i - 1) == x))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(F.array_except(found, again), lambda single: _walk(found, single))
        )

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, covered)).cast("long")


def _walk(windows: Column, single: Column) -> Column:
    """Words in windows that are not ``single``, which lists the windows found once in their order."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("met"), F.lit(0).alias("free"), F.lit(0).alias("n"))

    def step(so: Column, window: Column) -> Column:
        alone = F.coalesce(F.get(single, so["met"]) == window, F.lit(False))
        return F.struct(
            (so["at"] + 1).alias("at"),
            F.when(alone, so["met"] + 1).otherwise(so["met"]).alias("met"),
            F.when(alone, so["free"]).otherwise(so["at"] + 3).alias("free"),
            F.when(alone, so["n"]).otherwise(so["n"] + so["at"] + 3 - F.greatest(so["at"], so["free"])).alias("n"),
        )

    return F.aggregate(windows, start, step, lambda so: so["n"])


def with_likeness(
    docs: DataFrame,
    weights: DataFrame,
    text_column: str = "text",
    figures: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add ``likeness``, the mean weight of a text's n-grams; those without a weight count as 0, and so does an empty text.

    ``figures`` adds further columns before rows are shuffled, so that texts
    which the caller drops stay where they are.
    """
    own = [F.col(f"`{f.name}`") for f in docs.schema if f.name != "likeness" and isinstance(f.dataType, AtomicType)]
    keyed = docs.drop("likeness").withColumns({"_key": F.xxhash64(*own), "_more": F.xxhash64(F.lit(1), *own)})
    words = docs.select(
        F.xxhash64(*own).alias("_key"),
        F.xxhash64(F.lit(1), *own).alias("_more"),
        words_of(F.col(f"`{text_column}`")).alias("_words"),
    )  # the keys are hashed once per text
    grams = words.select("_key", "_more", neighbours(F.col("_words")))
    total = F.lit(0.0)
    for name, bucket in zip(("_one", "_two"), ngram_buckets()):
        held = F.broadcast(weights.select(F.col("bucket").alias(f"{name}_bucket"), F.col("weight").alias(name)))
        grams = grams.join(held, bucket == F.col(f"{name}_bucket"), "left")
        total += F.round(F.coalesce(name, F.lit(0.0)) * 10_000)  # whole numbers have one sum in any order
    mean = F.sum(total) / (F.count(F.lit(1)) + F.count("after"))
    means = grams.groupBy("_key", "_more").agg((mean / 10_000).alias("likeness"))
    made = figures(keyed).join(means, ["_key", "_more"], "left").drop("_key", "_more")
    return made.withColumn("likeness", F.coalesce("likeness", F.lit(0.0)))


def apply_rules(docs: DataFrame, weights: DataFrame, text_column: str = "text", least: float = -0.1) -> DataFrame:
    """All rows and columns of ``docs`` with the rules' figures and verdict.

    Words are runs without ASCII white space. New columns: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (under 50 words, or more than half of them repeated),
    ``likeness`` (mean weight of the text's n-grams, 0 without words) and
    ``kept``: not failed, and a likeness of at least ``least``. A null text has
    no words and fails. Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def judged(own: Column) -> Column:
        n = own["n_words"]
        failed = (n < 50) | (100 * own["n_repeat_words"] > 50 * n)
        return F.struct(
            *[own[k].alias(k) for k in ("n_words", "word_chars", "n_repeat_words")],
            failed.alias("base_failed"),
        )

    columns = {
        "n_words": F.col("_rules.n_words"),
        "word_chars": F.col("_rules.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": F.col("_rules.n_repeat_words"),
        "base_failed": F.col("_rules.base_failed"),
    }

    def with_figures(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_rules", let(let(words_of(text), figures), judged)).withColumns(columns).drop("_rules")

    made = with_likeness(docs, weights, text_column, with_figures)
    return made.withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= least))
