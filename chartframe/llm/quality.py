"""Ordinal quality classifier: hashed-text weights shared by all grades, and one threshold between neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from chartframe.llm.common import slices, text_bytes

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PLAIN = bytes(range(256)).translate(bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))).lower()
SIGNS = b"#$%&*+<=>@^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class OrdinalModel:
    """Probability of a grade above k: logistic of the sum of a text's weights less threshold k."""

    weights: dict[int, float]
    thresholds: list[float]

    def above(self, features: set[int]) -> np.ndarray:
        total = sum(map(self.weights.get, features, repeat(0.0)))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - total, -500, 500)))


def text_features(text: bytes) -> set[int]:
    """Hashes of a text's distinct words, and of its shape in tenths: repeats, capitals, signs and exclamations."""
    raw, words = text.split(), text.translate(PLAIN).split()
    n = max(1, len(raw))
    shape = {
        "again": sum(map(eq, raw, raw[1:])) / n,
        "capitals": (len(text) - len(text.translate(None, CAPITALS))) / max(1, len(text)),
        "signs": (len(text) - len(text.translate(None, SIGNS))) / n,
        "shouts": text.count(b"!!") / n,
    }
    named = (f"{name} {min(10, int(10 * share))}" for name, share in shape.items())
    return set(map(xxhash.xxh64_intdigest, {*words, *named}))


def fit_quality(
    docs: DataFrame,
    grades: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = 6000,
) -> OrdinalModel:
    """Fit on at most ``sample`` graded texts, those with the smallest hash of their id.

    ``grades`` has the id and ``grade``, an integer from 0 (worst); of several
    grades for one id the lowest counts. Without graded texts every text gets the
    same probabilities.
    """
    known = grades.where(F.col(id_column).isNotNull() & F.col("grade").isNotNull())
    known = known.groupBy(id_column).agg(F.min("grade").cast("long").alias("grade"))
    drawn = known.orderBy(F.xxhash64(id_column), id_column).limit(sample)
    rows = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(drawn), id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [sorted(text_features(t)) for t in text_bytes(part.column("text"))]
                lists = pa.array([np.array(f, np.uint64).view(np.int64) for f in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("grade"), lists], names=["grade", "features"])

    texts = rows.select("grade", "text").mapInArrow(run, "grade long, features array<long>").toArrow()
    found = texts["features"].combine_chunks()
    return fit_ordinal(texts["grade"].to_numpy(), found.flatten().to_numpy(), found.value_lengths().to_numpy())


def fit_ordinal(
    grades: np.ndarray, features: np.ndarray, sizes: np.ndarray, least: int = 5, steps: int = 300
) -> OrdinalModel:
    """Cumulative-link regression by proximal gradient steps, which leave most weights at zero.

    ``features`` holds the texts' features one after the other, ``sizes`` how many each text has.
    """
    if not len(grades):
        return OrdinalModel({}, [0.0])
    top = max(1, int(grades.max()))
    names, count = np.unique(features, return_counts=True)
    names = names[(count >= least) & (count <= 0.5 * len(grades))]
    column = np.searchsorted(names, features)
    kept = names[np.minimum(column, len(names) - 1)] == features if len(names) else np.zeros(len(features), bool)
    row, column = np.repeat(np.arange(len(grades)), sizes)[kept], column[kept]
    above = grades[:, None] > np.arange(top)  # one yes or no for every threshold
    share = np.clip(above.mean(axis=0), 0.01, 0.99)
    thresholds, weights = -np.log(share / (1 - share)), np.zeros(len(names))
    pace, squares, base = 0.3, np.full(len(names), 1e-4), np.full(top, 1e-4)
    for _ in range(steps):
        total = np.bincount(row, weights[column], len(grades))
        miss = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -50, 50))) - above
        slope = np.bincount(column, miss.sum(axis=1)[row], len(names)) / len(grades)
        squares, base = squares + slope**2, base + miss.mean(axis=0) ** 2
        step = pace / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * 4e-4)
        thresholds = np.sort(thresholds + pace / np.sqrt(base) * miss.mean(axis=0))
    kept = np.flatnonzero(weights)
    return OrdinalModel(dict(zip(names[kept].view(np.uint64).tolist(), weights[kept].tolist())), thresholds.tolist())


def grade_texts(docs: DataFrame, model: OrdinalModel, text_column: str = "text", least: float = 0.6) -> DataFrame:
    """All rows and columns of ``docs`` with ``expected_grade``, ``top_probability`` and ``selected``.

    ``top_probability`` is that of the highest grade; a text is selected if it
    is at least ``least``. A null text counts as empty. A column of ``docs``
    that has one of the new names is replaced.
    """
    new = ["expected_grade", "top_probability", "selected"]
    rows = docs.drop(*new)
    plain = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    at = rows.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"c{at}"):
                found = np.array([model.above(text_features(t)) for t in text_bytes(part.column(at))])
                made = [found.sum(axis=1), found[:, -1], found[:, -1] >= least]
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, made)], names=[*part.schema.names, *new])

    kinds = [StructField(n, k) for n, k in zip(new, (DoubleType(), DoubleType(), BooleanType()))]
    return plain.mapInArrow(run, StructType([*plain.schema.fields, *kinds])).toDF(*rows.columns, *new)
