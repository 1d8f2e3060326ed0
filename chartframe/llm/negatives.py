"""Hard negatives for anchors in a table of labelled vectors, by exact whole-number scores.

Every vector has angles to a few reference directions. Vectors of one label that
lie close together form a window with a range of angles and norms. By the
triangle inequality these bound the score of an anchor with anything in the
window, so only windows whose bounds meet the scores looked for are scored. The
bounds change the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.common import durable, partitions_for

#: Vectors that the reference directions are chosen from, and how many there are.
SAMPLED, REFERENCES = 1000, 16
#: Most vectors in a window, anchors in a block, and vectors that meet an anchor in one task.
WINDOW, BLOCK, SLOT = 2048, 2048, 1 << 17
#: Best rows that a task keeps before it hands them on.
HELD = 1 << 20
#: Scores of an anchor in one window that are looked at one by one; of more, only the best are.
FEW = 256
#: Vectors that are scored first, so that their best scores bound what is looked for in the others.
FIRST = 128
#: Angles are widened by this, which is far above their rounding error.
SLACK = 1e-6
LOW, HIGH = -(1 << 62), 1 << 62


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The best-scored rows of other labels within a share of the score of each anchor's positives.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. Rows where ``anchor`` is true are compared with
    all others. The positives of an anchor are its best ``positives`` other rows
    of the same label; for each, the best ``negatives`` rows of other labels are
    returned whose score is at least the first and at most the second percentage
    in ``share`` of the positive's. Ties go to the smaller id. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, a label or a
    vector, or with a component that is null or not finite, take no part. Equal
    rows count once, and shorter vectors as if filled up with zeros.
    """
    parts = F.transform(F.col(f"`{vector_column}`"), lambda x: x.cast("double"))
    known = rows.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.col(f"`{label_column}`").cast("long").alias("label"),
        parts.alias("parts"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and forall(parts, x -> coalesce(abs(x) < double('infinity'), false))")
    vectors = known.select("id", "label", "anchor", F.transform("parts", lambda x: F.floor(x * scale)).alias("vector"))
    references = _references(vectors)
    placed = vectors.mapInArrow(
        partial(_place, references), "id long, label long, anchor boolean, vector binary, near int, angle double"
    )
    placed = placed.withColumn("asked", F.array().cast("array<long>"))
    windows = durable(_packed(placed, references, WINDOW))
    total = windows.agg(F.sum(F.octet_length("ids") / 8)).first()[0] or 0
    slots = _apart(rows, partitions_for(rows, total, SLOT))
    # Neighbouring windows go to different tasks, the same number to each.
    nth = F.pmod(F.monotonically_increasing_id(), F.lit(len(slots))).cast("int")
    dealt = windows.withColumn("slot", F.get(F.lit(slots), nth))

    def best(anchors: DataFrame, kept: int, alike: bool) -> DataFrame:
        """For each anchor and positive asked for, the best rows of the same or other labels."""
        blocks = _packed(anchors, references, BLOCK).select(
            *[F.col(c).alias(f"a_{c}") for c in windows.columns], F.explode(F.lit(slots)).alias("slot")
        )
        same = F.col("label") == F.col("a_label")
        # The work grows with the pairs and not the bytes, so small slots keep tasks of their own.
        pairs = blocks.repartition(len(slots), "slot").join(dealt.repartition(len(slots), "slot"), "slot").where(same if alike else ~same).drop("slot", "label", "a_label")
        found = pairs.mapInArrow(partial(_score, kept, share, alike), "anchor long, asked long, wanted long, id long, score long")
        order = Window.partitionBy("anchor", "asked").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)

    anchors = placed.where("anchor")
    near = best(anchors, positives, True).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.array("id", "score")).alias("own"))
    asking = durable(anchors.drop("asked").join(near.select("id", F.flatten("own").alias("asked")), "id"))
    return best(asking, negatives, False).select(
        F.col("anchor").alias("anchor_id"),
        F.col("asked").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("wanted").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _apart(rows: DataFrame, tasks: int) -> list[int]:
    """A key for each of ``tasks`` partitions: rows dealt by them do not meet in one task while others have none."""
    numbers = rows.sparkSession.range(32 * tasks).select(F.col("id").cast("int").alias("key"))
    found = numbers.groupBy(F.pmod(F.hash("key"), F.lit(tasks))).agg(F.min("key").alias("key"))
    return sorted(r.key for r in found.collect())


def _references(vectors: DataFrame) -> np.ndarray:
    """Directions of vectors that lie far apart, from a sample of fixed size."""
    sample = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLED).select("vector").collect()]
    made = np.zeros((len(sample), max(map(len, sample), default=0)))
    for row, vector in zip(made, sample):
        row[: len(vector)] = vector
    made = made[np.abs(made).sum(axis=1) > 0]
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    chosen, nearest = [], np.full(len(made), -2.0)
    while len(chosen) < min(REFERENCES, len(made)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, made @ made[chosen[-1]])
    return made[chosen]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products over the components that both have."""
    size = min(a.shape[1], b.shape[1])
    return a[:, :size] @ b[:, :size].T


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to the references; a right angle for a vector of zeros."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    cosines = _common(vectors.astype(float), references) / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def _place(references: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes, with its nearest reference and the angle to it."""
    for batch in batches:
        column = batch.column("vector")
        sizes = column.value_lengths().to_numpy()
        made = np.zeros((len(sizes), max(1, sizes.max(initial=0))), np.int64)
        made[np.arange(made.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
        angles = _angles(made, references)[1] if len(references) else np.zeros((len(made), 1))
        near = np.argmin(angles, axis=1)
        own = {k: batch.column(k) for k in ("id", "label", "anchor")}
        own |= {"vector": pa.array([v.tobytes() for v in made], pa.binary()), "near": pa.array(near.astype(np.int32))}
        yield pa.RecordBatch.from_pydict(own | {"angle": pa.array(angles[np.arange(len(near)), near])})


def _packed(placed: DataFrame, references: np.ndarray, size: int) -> DataFrame:
    """Vectors of one label by nearest reference and angle, ``size`` at most in each row, with their norms and angles."""
    keys = ["label", "near", "angle", "id", "vector"]
    ordered = placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ordered.select("id", "label", "vector", "asked").mapInArrow(
        partial(_pack, references, size), "label long, ids binary, vectors binary, norms binary, angles binary, asked binary"
    )


def _stored(norms: np.ndarray) -> type:
    """The type that holds the components of packed vectors with these norms."""
    return np.int16 if norms.max(initial=0) < 32000 else np.int64


def _pack(references: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        ids, labels = (batch.column(k).to_pylist() for k in ("id", "label"))
        raw, asked = batch.column("vector").to_pylist(), batch.column("asked").to_pylist()
        rows = list(zip(labels, ids, raw, asked))
        fresh = [row for row, last in zip(rows, [before, *rows]) if row != last]
        before, start = rows[-1] if rows else before, 0
        while start < len(fresh):
            end = next((i for i in range(start, min(len(fresh), start + size)) if fresh[i][0] != fresh[start][0]), min(len(fresh), start + size))
            part, start = fresh[start:end], end
            width = max(len(v) for _, _, v, _ in part)
            vectors = np.frombuffer(b"".join(v.ljust(width, b"\0") for _, _, v, _ in part), np.int64).reshape(len(part), -1)
            norms, angles = _angles(vectors, references) if len(references) else (np.zeros(len(part)), np.zeros((len(part), 1)))
            wide = max(2, *(len(a) for *_, a in part))
            wanted = np.array([[*a, *[-1] * (wide - len(a))] for *_, a in part], np.int64)
            own = (np.array([i for _, i, _, _ in part]), vectors.astype(_stored(norms)), norms, angles, wanted)
            names = ("ids", "vectors", "norms", "angles", "asked")
            yield pa.RecordBatch.from_pydict({"label": [part[0][0]]} | {k: pa.array([x.tobytes()], pa.binary()) for k, x in zip(names, own)})


class Block:
    """Anchors, the range of scores looked for with each positive, and the best rows so far."""

    def __init__(self, row: dict[str, bytes], kept: int, share: tuple[int, int], alike: bool) -> None:
        self.ids, self.vectors, self.norms, self.angles = unpacked(row, "a_")
        asked = np.frombuffer(row["a_asked"], np.int64).reshape(len(self.ids), -1, 2)
        self.kept, self.alike, self.asked, self.wanted = kept, alike, asked[..., 0], asked[..., 1]
        self.low = np.full(self.wanted.shape, LOW) if alike else -(-share[0] * self.wanted // 100)
        self.high = np.full(self.wanted.shape, HIGH) if alike else share[1] * self.wanted // 100
        self.found = np.zeros((3, 0), np.int64)  # place of the anchor and positive, id, score

    def meet(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> None:
        """Take in a window: score it with the anchors whose bounds allow a row that is looked for."""
        if len(ids) > FIRST and not self.found.size:
            for some in (slice(FIRST), slice(FIRST, None)):
                self.meet(ids[some], vectors[some], norms[some], angles[some])
            return
        apart = np.maximum(angles.min(axis=0) - self.angles, self.angles - angles.max(axis=0)).max(axis=1) - SLACK
        wide = (self.angles + angles.max(axis=0)).min(axis=1) + SLACK
        most, least = np.cos(np.clip(apart, 0, np.pi)), np.cos(np.clip(wide, 0, np.pi))
        top = self.norms * np.where(most > 0, norms.max(), norms.min()) * most
        bottom = self.norms * np.where(least > 0, norms.min(), norms.max()) * least
        spare = 1 + 1e-9 * self.norms * norms.max()
        some = np.flatnonzero(((self.low <= (top + spare)[:, None]) & (self.high >= (bottom - spare)[:, None])).any(axis=1))
        if not len(some):
            return
        # Sums of whole numbers below 2^24 or 2^53 are exact as floats.
        greatest = self.norms.max() * norms.max()
        kind = np.float32 if greatest < 1 << 23 else np.float64 if greatest < 1 << 52 else np.int64
        scores = _common(self.vectors[some].astype(kind), vectors.astype(kind))
        low, high = self.low[some], self.high[some]
        near = np.flatnonzero(scores >= low.min(axis=1).astype(kind)[:, None])
        new = [self.found]
        if len(near) <= FEW * len(some):
            row, column = np.divmod(near, len(ids))
            score = scores.ravel()[near].astype(np.int64)
            for nth in range(low.shape[1]):
                fits = np.flatnonzero((score >= low[row, nth]) & (score <= high[row, nth]))
                new.append(self._rows(some[row[fits]], nth, ids[column[fits]], score[fits]))
        else:
            scores = scores.astype(np.int64)
            for nth in range(low.shape[1]):
                fits = (scores >= low[:, nth, None]) & (scores <= high[:, nth, None])
                if self.alike:
                    fits &= self.ids[some, None] != ids  # before the best are chosen
                if len(ids) > self.kept and fits.sum() > 4 * self.kept * len(some):
                    fits &= scores >= np.partition(np.where(fits, scores, LOW), -self.kept, axis=1)[:, -self.kept, None]
                row, column = np.nonzero(fits)
                new.append(self._rows(some[row], nth, ids[column], scores[row, column]))
        place, other, score = np.concatenate(new, axis=1)
        order = np.lexsort([other, -score, place])
        place, other, score = place[order], other[order], score[order]
        nth = np.arange(len(place)) - np.searchsorted(place, place)
        full = nth == self.kept - 1
        self.low.ravel()[place[full]] = score[full]
        self.found = np.stack([place, other, score])[:, nth < self.kept]

    def _rows(self, anchors: np.ndarray, nth: int, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Found rows of the anchors' ``nth`` positives, without the anchors themselves."""
        other = self.ids[anchors] != ids
        return np.stack([anchors * self.low.shape[1] + nth, ids, scores])[:, other if self.alike else slice(None)]

    def rows(self) -> pa.RecordBatch:
        place, other, score = self.found
        own = (np.repeat(self.ids, self.low.shape[1])[place], self.asked.ravel()[place], self.wanted.ravel()[place], other, score)
        self.found = self.found[:, :0]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in own], names=["anchor", "asked", "wanted", "id", "score"])


def unpacked(row: dict[str, bytes], before: str = "") -> tuple[np.ndarray, ...]:
    """Ids, vectors, norms and angles of a window or block."""
    ids, norms = np.frombuffer(row[before + "ids"], np.int64), np.frombuffer(row[before + "norms"])
    vectors = np.frombuffer(row[before + "vectors"], _stored(norms)).reshape(len(ids), -1)
    return ids, vectors, norms, np.frombuffer(row[before + "angles"]).reshape(len(ids), -1)


def _score(
    kept: int, share: tuple[int, int], alike: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The best rows of every anchor and positive among the windows that a task meets."""
    blocks: dict[bytes, Block] = {}
    for batch in batches:
        for i in range(batch.num_rows):
            row = {k: batch.column(k)[i].as_buffer() for k in batch.schema.names}
            key = row["a_ids"].to_pybytes()
            if key not in blocks:
                if sum(b.low.size for b in blocks.values()) * kept > HELD:
                    yield from (b.rows() for b in blocks.values())
                    blocks.clear()
                blocks[key] = Block(row, kept, share, alike)
            blocks[key].meet(*unpacked(row))
    yield from (b.rows() for b in blocks.values())
