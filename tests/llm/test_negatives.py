"""Hard negatives against a search that scores every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartframe.llm import negatives
from chartframe.llm.negatives import hard_negatives

COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def every_pair(rows, anchors, scale=256):
    """rows: (id, vector, label)."""
    known = {
        (i, tuple(math.floor(scale * x) for x in v), c)
        for i, v, c in rows
        if i is not None and v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for i, v, c in known:
        if i % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, d) for j, w, d in known if j != i)
        for p, j, _ in [s for s in scored if s[2] == c][:5]:
            near = [(n, k) for n, k, d in scored if d != c and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(i, j, r, k, -p, -n) for r, (n, k) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_against_every_pair(spark, spread):
    draw = random.Random(8)
    middles = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(700):
        vector = [x + draw.gauss(0, spread) for x in draw.choice(middles)]
        rows.append((i, [round(x, 1) for x in vector] if i % 3 else vector, 0 if draw.random() < 0.4 else draw.randint(0, 4)))
    rows += rows[10:40] + [(900, [0.0] * 6, 1), (910, [1.0, 2.0], 1), (920, [], 2), (930, [50000.0] * 6, 1)]
    rows += [(940, None, 1), (950, [1.0, None], 1), (960, [math.nan, 1.0], 1), (970, [math.inf], 1), (None, [1.0], 1), (980, [1.0], None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, id int, asked string")
    got = hard_negatives(docs.repartition(5), F.col("vec_id") % 10 == 0).select(*COLUMNS).collect()
    want = every_pair(rows, 10)
    assert want and sorted(map(tuple, got)) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(none, F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], none.schema)
    assert hard_negatives(alone, F.lit(True)).collect() == []


def test_every_task_scores_windows(spark):
    keys = negatives._apart(spark.range(1), 16)
    dealt = spark.createDataFrame([(k,) for k in keys], "key int").repartition(16, "key")
    assert dealt.select(F.spark_partition_id()).distinct().count() == len(keys) == 16


@pytest.mark.parametrize("few", [0, 1 << 20])
def test_windows_scored_by_either_way(monkeypatch, few):
    monkeypatch.setattr(negatives, "FEW", few)
    draw = np.random.default_rng(5)
    vectors, ids = draw.integers(-90, 90, (900, 8)), np.arange(900)
    norms, angles = negatives._angles(vectors, np.eye(8))
    row = {"a_ids": ids[:40], "a_vectors": vectors[:40].astype(np.int16), "a_norms": norms[:40], "a_angles": angles[:40]}
    asked = np.stack([np.arange(40), np.full(40, 9000)], axis=1)
    for alike in (True, False):
        block = negatives.Block({k: v.tobytes() for k, v in (row | {"a_asked": asked}).items()}, 3, (50, 95), alike)
        block.meet(ids, vectors, norms, angles)
        want = []
        for i, scores in enumerate(vectors[:40] @ vectors.T):
            fits = [(-s, j) for j, s in enumerate(scores) if (j != i if alike else 4500 <= s <= 8550)]
            want += [(i, j, -s) for s, j in sorted(fits)[:3]]
        assert list(zip(*block.found.tolist())) == want
