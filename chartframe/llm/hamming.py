"""Links between 64-bit fingerprints that differ in few bits, by a generalised pigeonhole search.

The bits are split into partitions, each with a distance of its own. If the
partitions' distances add up to the wanted distance less the number of
partitions plus one, two fingerprints within the wanted distance agree within
the partition's distance in at least one partition. So looking up every
fingerprint's neighbourhood there finds all links.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many lookups one candidate pair costs: it is compared, and candidates gather on few keys.
CANDIDATE_COST = 10


def hamming_links(fingerprints: DataFrame, distance: int, sample: int = 4096) -> DataFrame:
    """(a, b), a < b, for all pairs of distinct values of column ``fp`` within ``distance`` bits.

    The split and its distances are chosen by estimated cost from at most
    ``sample`` fingerprints; they change the work done, never the result.
    """
    count = fingerprints.count()
    drawn = fingerprints.orderBy(F.xxhash64("fp"), "fp").limit(sample).collect()
    plan = partition_plan(np.array([r.fp for r in drawn], np.int64).view(np.uint64), count, distance)
    parts = F.array(
        *[
            F.struct(
                F.lit(i).alias("part"),
                F.lit(_signed(mask)).alias("mask"),
                F.lit([_signed(x) for x in patterns(mask, within)]).cast("array<long>").alias("flips"),
            )
            for i, (mask, within) in enumerate(plan)
        ]
    )
    stored = fingerprints.select(F.col("fp").alias("b"), F.inline(parts))
    probes = stored.select(F.col("b").alias("a"), "part", "mask", F.explode("flips").alias("flip")).select(
        "a", "part", F.col("a").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("key")
    )
    stored = stored.select("b", "part", F.col("b").bitwiseAND(F.col("mask")).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(stored, ["part", "key"]).where(near).select("a", "b").distinct()


def partition_plan(sample: np.ndarray, count: int, distance: int) -> list[tuple[int, int]]:
    """The cheapest (bit mask, distance) partitions for ``count`` fingerprints; unused ones are left out."""
    best_cost, best = float("inf"), []
    for parts in range(1, distance + 2):
        masks = correlated_masks(sample, parts)
        costs = [_costs(sample, mask, count, distance) for mask in masks]
        cost, within = allocate(costs, distance - parts + 1)
        if cost < best_cost:
            best_cost, best = cost, [(m, t) for m, t in zip(masks, within) if t >= 0]
    return best


def correlated_masks(sample: np.ndarray, parts: int) -> list[int]:
    """Split the 64 bits into ``parts`` groups of similar width whose bits go together in the sample."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0) if len(sample) else np.zeros((1, 64))
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    linked = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, masks = list(range(64)), []
    for i in range(parts):
        width = len(free) // (parts - i)
        group = [max(free, key=lambda b: linked[b, free].sum())]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: linked[b, group].sum()))
            free.remove(group[-1])
        masks.append(sum(1 << b for b in group))
    return masks


def _costs(sample: np.ndarray, mask: int, count: int, distance: int) -> list[float]:
    """Cost of distance 0, 1, ... in one partition: lookups, and candidates as the sample has them."""
    apart = np.zeros(65)
    kept = sample & np.uint64(mask)
    for i in range(1, len(kept)):
        apart += np.bincount(np.bitwise_count(kept[i:] ^ kept[i - 1]), minlength=65)
    share = np.cumsum(apart) / max(1, apart.sum())
    width = mask.bit_count()
    lookups = np.cumsum([comb(width, d) for d in range(distance + 1)])
    return [count * float(n) + CANDIDATE_COST * count * count * (s + 2.0**-width * n) for n, s in zip(lookups, share)]


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Distances of at least -1 (no lookup) that add up to ``total`` at the least cost, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for within, more in [(-1, 0.0), *enumerate(own)]:
                if (to := used + within) not in step or cost + more < step[to][0]:
                    step[to] = (cost + more, [*chosen, within])
        best = step
    return best[total]


def patterns(mask: int, within: int) -> list[int]:
    """Every way to flip up to ``within`` bits of the mask."""
    bits = [b for b in range(64) if mask >> b & 1]
    return [sum(1 << b for b in chosen) for n in range(within + 1) for chosen in combinations(bits, n)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
