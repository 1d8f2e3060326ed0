"""Licence notices in texts, found by the places of their rarest words, in DataFrame expressions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import ascii_lower, let

#: What separates words: every ASCII character but digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How many of a template's rarest words are looked up.
ANCHORS = 5
#: Labels that a phrase alone decides.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its wording in lower case, and the phrase that must stand in it."""

    label: str
    wording: str
    phrase: str


#: Openings of common notices.
TEMPLATES = (
    Template("mit-licence", "released under the mit license", "the mit license"),
    Template("mit-licence", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
)


def licence_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; none for null."""
    inner = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), f"^{BREAK}", "")
    return let(F.split(inner, BREAK), lambda w: F.when(F.element_at(w, -1) == "", F.slice(w, 1, F.size(w) - 1)).otherwise(w))


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...], text_column: str = "text") -> dict[str, int]:
    """How many texts hold each word of the templates."""
    wanted = F.lit(sorted({w for t in templates for w in t.wording.split()}))
    found = docs.select(F.explode(F.array_intersect(licence_words(F.col(f"`{text_column}`")), wanted)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def find_licences(
    docs: DataFrame,
    text_column: str = "text",
    templates: tuple[Template, ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    share: float = 0.6,
) -> DataFrame:
    """All rows and columns of ``docs`` with the licences that each text names.

    A template's rarest words over all texts are its anchors. Where two of them
    (or its only one) stand in a text at the template's distance, the template
    is laid there; it counts if its mandatory phrase stands in its place and at
    least ``share`` of its words do. New columns: ``n_words``, ``n_base`` (places
    of ``phrases``), ``first_word`` and ``last_word`` (smallest and largest
    start of those, from 0; null if none), ``base_labels``, ``labels`` (with the
    templates'; both sorted and comma-joined) and ``score``, the best share of
    words in place, 1 for a bare phrase, 0 without a licence. Null texts have no
    words. Columns of ``docs`` with these names are replaced.
    """
    seen = word_frequencies(docs, templates, text_column)
    anchors = {t: _anchors(t.wording.split(), seen) for t in templates}
    looked_up = sorted({w for own in anchors.values() for w, _ in own} | {p.split()[0] for p in phrases})

    def scanned(words: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        hits = F.filter(placed, lambda x: x["w"].isin(looked_up))
        some = F.arrays_overlap(words, F.lit(looked_up))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(some, let(hits, lambda h: _found(words, h, anchors, phrases, share))).alias("found"),
        )

    made = docs.withColumn("_scan", let(licence_words(F.col(f"`{text_column}`")), scanned))
    base, laid = (F.coalesce(F.col(f"_scan.found.{k}"), F.array()) for k in ("base", "laid"))
    starts = F.transform(base, lambda x: x["i"].cast("long"))
    labels = F.transform(base, lambda x: x["label"])
    every = F.concat(labels, F.transform(laid, lambda x: x["label"]))
    return made.withColumns(
        {
            "n_words": F.col("_scan.n_words"),
            "n_base": F.size(base).cast("long"),
            "first_word": F.array_min(starts),
            "last_word": F.array_max(starts),
            "base_labels": _joined(labels),
            "labels": _joined(every),
            "score": F.coalesce(F.array_max(F.transform(laid, lambda x: x["share"])), F.when(F.size(base) > 0, 1.0), F.lit(0.0)),
        }
    ).drop("_scan")


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _anchors(words: list[str], seen: dict[str, int]) -> list[tuple[str, int]]:
    """The template's rarest words with their places."""
    rarest = sorted(enumerate(words), key=lambda x: (seen.get(x[1], 0), x[0]))
    return [(word, i) for i, word in rarest[:ANCHORS]]


def _stands(words: Column, start: Column, phrase: list[str]) -> Column:
    """Whether the phrase's words stand from ``start`` on."""
    here = F.lit(True)
    for k, word in enumerate(phrase):
        here = here & F.coalesce(F.get(words, start + k) == word, F.lit(False))
    return here


def _found(words: Column, hits: Column, anchors: dict, phrases: dict[str, str], share: float) -> Column:
    """Places of the phrases, and templates in place, from the places of words that are looked up."""
    base = [_phrase_places(words, hits, phrase.split(), label) for phrase, label in phrases.items()]
    laid = [_template_places(words, hits, template, own, share) for template, own in anchors.items()]
    return F.struct(F.concat(*base).alias("base"), F.concat(*laid).alias("laid"))


def _phrase_places(words: Column, hits: Column, phrase: list[str], label: str) -> Column:
    starts = F.filter(hits, lambda x: (x["w"] == phrase[0]) & _stands(words, x["i"], phrase))
    return F.transform(starts, lambda x: F.struct(F.lit(label).alias("label"), x["i"].alias("i")))


def _template_places(
    words: Column, hits: Column, template: Template, anchors: list[tuple[str, int]], share: float
) -> Column:
    wording, phrase = template.wording.split(), template.phrase.split()
    at = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)
    needed = min(2, len(anchors))

    def starts(word: str, place: int) -> Column:
        return F.transform(F.filter(hits, lambda x: x["w"] == word), lambda x: x["i"] - place)

    def agreed(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i + needed - 1) == x, F.lit(False))))

    def placed(start: Column) -> Column:
        right = [F.coalesce(F.get(words, start + k) == w, F.lit(False)).cast("int") for k, w in enumerate(wording)]
        return F.struct(F.lit(template.label).alias("label"), (sum(right, F.lit(0)) / len(wording)).alias("share"))

    good = let(F.sort_array(F.concat(*[starts(w, i) for w, i in anchors])), agreed)
    good = F.filter(good, lambda start: _stands(words, start + at, phrase))
    return F.filter(F.transform(good, placed), lambda x: x["share"] >= share)
