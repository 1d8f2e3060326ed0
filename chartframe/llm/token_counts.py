"""Exact token counts of every prefix of a text under a byte-level BPE vocabulary, in Arrow batches.

The encoding of a prefix ends in the one token that fits the token before it,
so counts grow from prefix to prefix: the count at the place where the last
token starts, and one. Limits and cuts are then read from the counts, without
encoding any text again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import slices, text_bytes

#: How the byte-level scheme splits a text before it merges bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same in the standard library's faster patterns, for texts without the characters that they class otherwise.
PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
OTHERWISE = regex.compile(r"[\x1C-\x1F\p{Nl}\p{No}]")
#: White space whose last character goes to the word after it, or stands alone.
RUNS = regex.compile(r"\s{2,}(?=\S)")
#: Characters of chunks whose counts a task remembers before it starts afresh.
REMEMBERED = 5_000_000
LAST = itemgetter(-1)


class Numbers:
    """A table of whole numbers by whole numbers, read and filled in bulk; -1 where it has none."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values, self.held = np.full(1 << 12, -1), np.full(1 << 12, -1), 0
        self.put(keys, values)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add new keys, each given once."""
        self.held += len(keys)
        if self.held * 3 > len(self.keys):
            old = self.keys >= 0
            keys, values = np.append(keys, self.keys[old]), np.append(values, self.values[old])
            self.keys, self.values = (np.full(1 << int(self.held * 6).bit_length(), -1) for _ in range(2))
        at = self.first(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            here = self.keys[at] == keys
            self.values[at[here]] = values[here]
            keys, values, at = keys[~here], values[~here], (at[~here] + 1) % len(self.keys)

    def first(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = self.first(keys)
        found, there = self.values[at], self.keys[at]
        rest = np.flatnonzero((there != keys) & (there >= 0))
        while len(rest):
            at[rest] = (at[rest] + 1) % len(self.keys)
            there[rest] = self.keys[at[rest]]
            found[rest] = self.values[at[rest]]
            rest = rest[(there[rest] != keys[rest]) & (there[rest] >= 0)]
        return found  # empty places hold -1


class PrefixCounts(dict):
    """Token counts of the chunks between two splits, worked out when first asked for."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        rules = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        made = {a + b: (a, b) for a, b in rules}
        if (
            (model["type"], split.get("type"), split.get("use_regex")) != ("BPE", "ByteLevel", True)
            or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
            or spec["normalizer"]
            or split["add_prefix_space"]
            or len(added) > 1
            or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
            or len(made) < len(rules)
        ):
            raise ValueError("only byte-level BPE files with unchanged text and at most one added token work")
        self.special = added[0]["content"] if added else None
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        tokens = ["", *signs, *made]
        number = {t: i for i, t in enumerate(tokens)}
        self.rules = {(number[a], number[b]): i for i, (a, b) in enumerate(rules)}
        # a token's last (first) symbol while it is being merged, and the rule that ends it
        self.lasts: list[list[tuple[int, int]]] = [[(i, len(rules))] for i in range(len(tokens))]
        self.firsts = [own.copy() for own in self.lasts]
        for i, (a, b) in enumerate(rules):
            own, left, right = (number[t] for t in (a + b, a, b))
            self.lasts[own] += [(right, i), *self.lasts[right][1:]]
            self.firsts[own] += [(left, i), *self.firsts[left][1:]]
        self.sizes = np.array([len(t) for t in tokens])
        nodes, ends = {(0, -1): 0}, {}
        for token in tokens[1:]:
            node = 0
            for sign in token:
                node = nodes.setdefault((node, signs[sign]), len(nodes))
            ends[node] = number[token]
        del nodes[0, -1]
        self.steps = Numbers(np.array([node * 256 + byte for node, byte in nodes]), np.array(list(nodes.values())))
        self.ended = np.array([ends.get(node, 0) for node in range(len(nodes) + 1)])
        suffixes = (next((number[t[i:]] for i in range(1, len(t)) if t[i:] in number), 0) for t in tokens)
        self.shorter = np.fromiter(suffixes, np.int64, len(tokens))
        self.room = 0
        self.pairs = Numbers(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart: no rule joins their neighbouring symbols before rules inside them do."""
        for last, ends in self.lasts[before]:
            for first, until in self.firsts[token]:
                rule = self.rules.get((last, first))
                if rule is not None and rule < ends and rule <= until:
                    return False
        return True

    def all_fit(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs, each worked out once."""
        keys = before * len(self.sizes) + tokens
        found = self.pairs.get(keys)
        if (found < 0).any():
            new = np.unique(keys[found < 0])
            self.pairs.put(new, np.array([self.fits(*divmod(k, len(self.sizes))) for k in new.tolist()], np.int64))
            found = self.pairs.get(keys)
        return found > 0

    def longest(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token that ends at each byte; ``ends`` says where the byte's chunk ends."""
        found, at, node, size = np.zeros(len(data), np.int64), np.arange(len(data)), np.zeros(len(data), np.int64), 0
        while len(at):
            node = self.steps.get(node * 256 + data[at + size])
            token = self.ended[node]
            whole = (node >= 0) & (token > 0)
            found[at[whole] + size] = token[whole]
            size += 1
            live = (node >= 0) & (at + size < ends[at])
            at, node = at[live], node[live]
        return found

    def learn(self, chunks: list[str]) -> None:
        """Work out and remember the token counts of all prefixes of new chunks."""
        self.room += sum(map(len, chunks))
        texts = [c.encode() for c in chunks]
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        longest = self.longest(data, np.repeat(starts + sizes, sizes))
        own = starts + np.arange(len(chunks))  # each chunk has a place before its first byte
        last, counts = np.zeros((2, len(data) + len(chunks)), np.int64)
        for end in range(1, sizes.max() + 1):
            live = np.flatnonzero(sizes >= end)
            token = longest[starts[live] + end - 1]
            while len(live):  # of the tokens that end here, just one fits
                since = own[live] + end - self.sizes[token]
                fits = self.all_fit(last[since], token)
                here = own[live[fits]] + end
                last[here], counts[here] = token[fits], counts[since[fits]] + 1
                live, token = live[~fits], self.shorter[token[~fits]]
        whole = np.append(data[1:] & 0xC0 != 0x80, True)  # bytes that end a character
        packed, at = counts[np.flatnonzero(whole) + np.repeat(np.arange(len(chunks)), sizes)[whole] + 1].astype("I").tobytes(), 0
        for chunk in chunks:
            self[chunk] = array("I", packed[at : (at := at + 4 * len(chunk))])
        for chunk in {"'re", "'ve", "'ll"}.intersection(chunks):  # cut after two characters, the quote is a chunk of its own
            self[chunk][1] = 2

    def split(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text, with the counts of all of them known."""
        if self.room > REMEMBERED:
            self.clear()
            self.room = 0
        made = [(SPLIT if OTHERWISE.search(t) else PLAIN).findall(t) for t in texts]
        if new := [c for c in set(chain.from_iterable(made)) if c not in self]:
            self.learn(new)
        return made

    def totals(self, texts: list[str]) -> list[int]:
        """The token counts of whole texts."""
        parts = [t.split(self.special) if self.special else [t] for t in texts]
        chunks = iter(self.split([p for own in parts for p in own]))
        return [len(own) - 1 + sum(sum(map(LAST, map(self.__getitem__, next(chunks)))) for _ in own) for own in parts]

    def of_plain(self, text: str) -> np.ndarray:
        """Token counts of all prefixes of a text without the added token, the empty one first."""
        runs = [r.span() for r in RUNS.finditer(text)]
        split, *whole = self.split([text, *(text[a:b] for a, b in runs)])
        chunks = [self[c] for c in split]
        totals = np.fromiter(map(LAST, chunks), np.int64, len(chunks))
        before = np.repeat(np.cumsum(totals) - totals, np.fromiter(map(len, chunks), np.int64, len(chunks)))
        made = np.concatenate([[0], np.frombuffer(b"".join(chunks), "I") + before])
        for (start, end), (run,) in zip(runs, whole):  # a prefix that ends with a run has all of it in one chunk
            made[end] = made[start] + self[run][-1]
        return made

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of all prefixes of a text, the empty one first."""
        *before, rest = text.split(self.special) if self.special else [text]
        made, done = [np.zeros(1, np.int64)], 0
        for part in before:
            own = done + self.of_plain(part + self.special[:-1])
            done = own[len(part)] + 1
            made += [own[1:], [done]]
        return np.concatenate([*made, done + self.of_plain(rest)[1:]])


@lru_cache(1)
def vocabulary(tokenizer: str) -> PrefixCounts:
    """A worker's vocabulary, kept from task to task."""
    return PrefixCounts(tokenizer)


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    limit: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_prefixes: bool = False,
) -> DataFrame:
    """Count the tokens of every text and find how much of it fits into ``limit`` tokens.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers
    library. No begin or end is added; the added token's string counts as that
    token. Returns one row per input row: the id, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` and ``fitting_chars``, the length of the longest
    prefix with at most ``limit`` tokens. ``with_prefixes`` adds
    ``prefix_tokens``: the counts of all prefixes, the empty one first, which
    ``tokens_before`` and ``longest_prefix`` read. A null text counts as empty;
    repeated rows and null ids stay as they are.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, bytes long, tokens long, fitting long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = vocabulary(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t.decode("utf-8", "replace") for t in text_bytes(part.column("text"))]
                totals, fitting, tables = counts.totals(texts), [], []
                for text, total in zip(texts, totals):
                    table = counts.prefixes(text) if with_prefixes or total > limit else None
                    fitting.append(len(text) if table is None else int(np.flatnonzero(table <= limit)[-1]))
                    tables.append(table)
                made = {"id": part.column("id"), "bytes": pc.binary_length(part.column("text")).cast(pa.int64()).fill_null(0)}
                made |= {"tokens": pa.array(totals, pa.int64()), "fitting": pa.array(fitting, pa.int64())}
                if with_prefixes:
                    made["prefixes"] = pa.array(tables, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(made)

    made = rows.mapInArrow(run, schema + (", prefixes array<int>" if with_prefixes else ""))
    return made.select(
        F.col("id").alias(id_column),
        F.col("bytes").alias("n_bytes"),
        F.col("tokens").alias("n_tokens"),
        (F.col("tokens") > limit).alias("over_limit"),
        F.col("fitting").alias("fitting_chars"),
        *([F.col("prefixes").alias("prefix_tokens")] if with_prefixes else []),
    )


def tokens_before(prefix_tokens: Column, chars: Column | int) -> Column:
    """How many tokens the first ``chars`` characters of a text have; null beyond its end."""
    return F.get(prefix_tokens, chars if isinstance(chars, Column) else F.lit(chars))


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """The length of the longest prefix with at most ``budget`` tokens; null below 0."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
