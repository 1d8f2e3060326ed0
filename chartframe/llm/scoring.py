"""Language-model scores of whole texts by attention over all their subwords, smoothed by word counts.

The attention model reads a text as its full sequence of subword ids and
predicts each from those before it, which gives a probability for every word
that may follow. That is mixed with the word's share of all counted words, so
that the words that may follow still add up to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartframe.llm import attention
from chartframe.llm.common import durable, slices, text_bytes

#: Most words whose counts every task holds (12 bytes each); the others' counts are joined.
HELD_WORDS = 1 << 19
#: Words that a task remembers or counts before it starts afresh.
REMEMBERED = 400_000
#: Words that are spelled as one text; the library takes three times as long for each word of a very long one.
LINE = 32
#: Share of a word's probability that comes from its count.
COUNTED = 0.2
#: The training texts are dealt into this many parts; the first teaches weights from which all others go on.
PARTS = 16
#: Pieces in which tasks hand over their weights.
CHUNKS = 256
END = b""


def score_texts(
    docs: DataFrame, model: bytes, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Train on the texts where ``held_out`` is false and score every text.

    ``model`` holds the bytes of a sentencepiece model and ids are integers.
    A-Z are lower-cased; tokens are the words between ASCII white space and one
    end. Returns one row per input row: the id, ``held_out`` (null counts as
    false), ``n_tokens``, ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word
    counts) and ``score`` (the model's). A null or empty text has just its end.
    Without training texts the model falls back to its first weights.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held"),
        F.col(text_column).alias("text"),
    )
    learned = rows.where("not held")
    counts = durable(learned.select("text").mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    least = _held_from(counts)
    held = counts.where(F.col("n") >= least).select(F.xxhash64("word").alias("key"), "n").toPandas()
    tables = Tables(model, _subwords(counts, model), held, total, distinct)
    part = F.pmod(F.xxhash64("id", "text"), F.lit(PARTS))
    for turn, taught in enumerate([part == 0, part > 0]):
        tables.weights = _trained(learned.where(taught), tables, 0.1 * 0.5**turn)
    scored = rows.mapInArrow(
        partial(_score, tables),
        "row long, key long, spelled double, id long, held boolean, tokens long, known long,"
        " base double, score double",
    )
    rare = counts.where(F.col("n") < least).select(F.xxhash64("word").alias("key"), F.col("n").alias("c"))
    times = F.coalesce("c", F.lit(0)) + 1
    mixed = F.when(F.col("c").isNull(), F.col("spelled")).otherwise(F.log10(F.pow(F.lit(10.0), "spelled") + tables.unit * F.col("c")))
    return (
        scored.join(rare, "key", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.max("held").alias("held_out"),
            F.max("tokens").alias("n_tokens"),
            (F.max("known") + F.count("c")).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.max("base") + F.sum(F.log10(times))).alias("base_score"),
            (F.max("score") + F.coalesce(F.sum(mixed), F.lit(0))).alias("score"),
        )
        .drop("row")
    )


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): how often a task's texts hold each word, and their ends as the empty word."""
    found: Counter[bytes] = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"]
        )

    for batch in batches:
        for part in slices(batch, "text"):
            for text in text_bytes(part.column("text")):
                found.update(text.lower().split())
            found[END] += part.num_rows
            if len(found) > REMEMBERED:
                yield out()
                found.clear()
    if found:
        yield out()


def _held_from(counts: DataFrame) -> float:
    """The count from which on words number at most ``HELD_WORDS``."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    least, words = float("inf"), 0
    for row in sorted(levels.collect(), reverse=True):
        words += row.words
        if words > HELD_WORDS:
            break
        least = row.least
    return least


def _subwords(counts: DataFrame, model: bytes) -> np.ndarray:
    """How often the training texts have each subword id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(model)
        found = np.zeros(speller.size, np.int64)
        for batch in batches:
            ids, first = speller.spell(batch.column("word").to_pylist())
            each = np.repeat(batch.column("n").to_numpy(), np.diff(first, append=len(ids)))
            found += np.bincount(ids, each, speller.size).astype(np.int64)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], names=["id", "n"])

    out = np.zeros(Speller(model).size, np.int64)
    for row in counts.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


class Speller:
    """Subword ids of many words at once."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.size, self.end = self.library.get_piece_size(), self.library.eos_id()
        self.leads = np.array([i == self.end or self.library.id_to_piece(i)[0] == "▁" for i in range(self.size)])

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one word after the other, and where each word's ids begin; the end has an id of its own."""
        texts = [w.decode("utf-8", "replace").replace("▁", "_") or "_" for w in words]
        lines = (" ".join(texts[i : i + LINE]) for i in range(0, len(texts), LINE))
        ids = np.array([i for line in lines for i in self.library.encode(line)], np.int64)
        first = np.flatnonzero(self.leads[ids]) if len(ids) else np.zeros(0, np.int64)
        ends = np.array([not w for w in words], bool)
        ids[first[ends]] = self.end
        return ids, first


class Tables:
    """What a task needs to score: counts of frequent words, subwords by frequency and attention weights."""

    def __init__(self, model: bytes, subwords: np.ndarray, held: object, total: int, distinct: int) -> None:
        self.model = model
        order = np.argsort(held["key"].to_numpy())
        self.keys, self.counts = held["key"].to_numpy()[order], held["n"].to_numpy()[order]
        self.known_from = math.log10(total + distinct + 1)
        self.unit = COUNTED / max(1, total)
        leads = Speller(model).leads
        order, self.border = np.lexsort((-subwords, ~leads)), int(leads.sum())
        self.rank = np.argsort(order)
        self.starts = attention.class_starts(subwords[order], self.border)
        self.weights = attention.first_weights(subwords[order], self.border)


class Words(dict):
    """Numbers of words, given when first asked for, and what scoring needs of each."""

    def __init__(self, tables: Tables) -> None:
        self.tables, self.speller = tables, Speller(tables.model)
        self.end = int(tables.rank[self.speller.end])
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.times, self.keys = np.zeros(0), np.zeros(0, np.int64)  # count and one, NaN if not held
        self.pieces, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)  # all words' subwords, and where each begins
        self.number(END)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        self.new.append(word)
        return found

    def number(self, *words: bytes) -> np.ndarray:
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self.learn()
        return numbers

    def learn(self) -> None:
        tables = self.tables
        ids, first = self.speller.spell(self.new)
        keys = np.array([xxhash.xxh64_intdigest(w, 42) for w in self.new], np.uint64).view(np.int64)
        at = np.minimum(np.searchsorted(tables.keys, keys), max(0, len(tables.keys) - 1))
        held = tables.keys[at] == keys if len(tables.keys) else np.zeros(len(keys), bool)
        times = np.where(held, tables.counts[at] + 1 if len(tables.keys) else 0, np.nan)
        self.times, self.keys = np.append(self.times, times), np.append(self.keys, keys)
        self.first = np.concatenate([self.first[:-1], len(self.pieces) + first, [len(self.pieces) + len(ids)]])
        self.pieces = np.append(self.pieces, tables.rank[ids])
        self.new = []

    def spelled(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of a sequence of words, and where each word begins."""
        sizes = self.first[numbers + 1] - self.first[numbers]
        begins = np.cumsum(sizes) - sizes
        return self.pieces[np.repeat(self.first[numbers] - begins, sizes) + np.arange(sizes.sum())], begins


def _sequences(batches: Iterator[pa.RecordBatch], words: Words) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the input with the numbers of their words and each text's size, end included."""
    for batch in batches:
        for part in slices(batch, "text"):
            if len(words) > REMEMBERED:
                words.restart()
            texts = [[*t.lower().split(), END] for t in text_bytes(part.column("text"))]
            yield part, words.number(*(w for t in texts for w in t)), np.fromiter(map(len, texts), np.int64, len(texts))


def _text_sizes(begins: np.ndarray, words: np.ndarray, total: int) -> np.ndarray:
    """Subwords in each text, from where the words begin and how many each text has."""
    return np.diff(begins[np.cumsum(words) - words], append=total)


def _trained(rows: DataFrame, tables: Tables, rate: float) -> attention.Weights:
    """The mean of the weights that each task reaches on its texts, weighted by their subwords."""
    start = tables.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights, state, seen = Words(tables), {k: w.copy() for k, w in start.items()}, {}, 0
        for _, numbers, sizes in _sequences(batches, words):
            pieces, begins = words.spelled(numbers)
            attention.train(weights, tables.starts, pieces, _text_sizes(begins, sizes, len(pieces)), words.end, rate, state)
            seen += len(pieces)
        if seen:
            moved = np.concatenate([(weights[k] - start[k]).ravel() for k in start])
            parts = [p.tobytes() for p in np.array_split(moved, CHUNKS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(CHUNKS), pa.int32()), pa.array(parts, pa.binary()), pa.array([seen] * CHUNKS)],
                names=["chunk", "moved", "seen"],
            )

    def mean(each: pa.Table) -> pa.Table:
        seen = each.column("seen").to_numpy()
        total = sum(np.frombuffer(m.as_buffer(), np.float32) * float(n) for m, n in zip(each.column("moved"), seen))
        made = (total / seen.sum()).astype(np.float32).tobytes()
        return pa.table({"chunk": each.column("chunk")[:1], "moved": pa.array([made], pa.binary())})

    made = rows.select("text").mapInArrow(run, "chunk int, moved binary, seen long")
    means = sorted(made.groupBy("chunk").applyInArrow(mean, "chunk int, moved binary").collect())
    if not means:
        return start
    flat, out, at = np.frombuffer(b"".join(m.moved for m in means), np.float32), {}, 0
    for name, own in start.items():
        out[name] = own + flat[at : at + own.size].reshape(own.shape)
        at += own.size
    return out


def _score(tables: Tables, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each of its words whose count is still to be joined."""
    words, row = Words(tables), TaskContext.get().partitionId() << 36
    for part, numbers, sizes in _sequences(batches, words):
        first, n = np.cumsum(sizes) - sizes, len(sizes)
        pieces, begins = words.spelled(numbers)
        spelled = math.log10(1 - COUNTED) + attention.word_log_probability(
            tables.weights, tables.starts, pieces, begins, sizes, words.end, tables.border
        )
        times = words.times[numbers]
        known = ~np.isnan(times)
        times = np.where(known, times, 1)
        score = np.zeros(len(times))
        score[known] = np.log10(10 ** spelled[known] + tables.unit * (times[known] - 1))
        ids, rare = row + np.arange(n), np.flatnonzero(~known)
        lack = [None] * len(rare)

        def both(ofs: np.ndarray, more: np.ndarray) -> pa.Array:
            return pa.array(np.concatenate([ofs, more]))

        def just(of: pa.Array) -> pa.Array:
            return pa.concat_arrays([of, pa.array(lack, of.type)])

        yield pa.RecordBatch.from_arrays(
            [
                both(ids, np.repeat(ids, sizes)[rare]),
                both(ids, words.keys[numbers[rare]]),
                pa.concat_arrays([pa.nulls(n, pa.float64()), pa.array(spelled[rare])]),
                just(part.column("id")),
                just(part.column("held")),
                just(pa.array(sizes)),
                just(pa.array(np.add.reduceat(known.astype(np.int64), first))),
                just(pa.array(np.add.reduceat(np.log10(times), first) - sizes * tables.known_from)),
                just(pa.array(np.add.reduceat(score, first))),
            ],
            names=["row", "key", "spelled", "id", "held", "tokens", "known", "base", "score"],
        )
        row += n
