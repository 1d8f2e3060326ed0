"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.common import durable

#: Documents of one source and bin are put in order by one task.
PER_BIN = 2000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add ``weight`` and ``target`` to the sources (none, source, source_size), one row each.

    In order of their names, null last, the sources take the weights in turn.
    They share all sizes by weight; a target stops at ``most`` times its
    source's size, and what is over is shared again among the others.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("none", "source")) - 1, F.lit(len(weights)))
    own = durable(sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn)))
    level, full = 0.0, F.col("source_size") * most
    while True:
        stopped = full <= F.col("weight") * level
        held, free = own.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(stopped, full)), F.lit(0)),
            F.sum(F.when(~stopped, F.col("weight"))),
        ).first()
        if not free or held / free <= level:
            break
        level = held / free
    return own.withColumn("target", F.least(full, F.col("weight") * F.lit(level)).cast("double"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """All rows and columns of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    Each source queues its documents in an order drawn by hash, up to ``most``
    times over. A document's virtual finish time is the sum of sizes up to it
    in its source, divided by the source's weight. The mix takes documents in
    the order of these times until it has as many words as ``docs``. ``taken``
    counts each taking; equal rows are told apart by their order alone. A null
    size counts as 0. Columns of ``docs`` with the new names are replaced.
    """
    names = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    sized = docs.withColumn("size", F.coalesce(size, F.lit(0)).cast("long")).select(*[f"`{c}`" for c in names], "size")
    keyed = sized.withColumns(
        {
            "_none": F.col(source_column).isNull(),
            "_source": F.coalesce(F.col(source_column).cast("string"), F.lit("")),
            "_draw": F.xxhash64(F.lit(17), id_column, "size"),
        }
    )
    small = durable(keyed.select("_none", "_source", "_draw", "size"))
    bins = max(1, small.count() // PER_BIN)
    in_bin = F.pmod("_draw", F.lit(bins)).alias("_bin")
    parts = small.groupBy("_none", "_source", in_bin).agg(F.sum("size").alias("words"))
    whole = parts.groupBy(F.col("_none").alias("none"), F.col("_source").alias("source"))
    targets = source_targets(whole.agg(F.sum("words").alias("source_size")), weights, most)
    before = Window.partitionBy("_none", "_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    starts = durable(
        starts.join(targets, (F.col("_none") == F.col("none")) & (F.col("_source") == F.col("source"))).select(
            "_none", "_source", "_bin", "before", "source_size", "target", "weight"
        )
    )

    def queued(rows: DataFrame) -> DataFrame:
        """Each row's finish times, one for every taking."""
        order = Window.partitionBy("_none", "_source", "_bin").orderBy("_draw", "size")
        placed = rows.withColumn("_bin", in_bin).join(starts, ["_none", "_source", "_bin"])
        upto = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
        times = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: (upto + k * F.col("source_size")) / F.col("weight"))
        return placed.withColumn("_times", times)

    budget = parts.agg(F.sum("words")).first()[0] or 0
    last = _last_taken(queued(small).select("size", F.explode("_times").alias("time"), "_draw"), budget)
    taken = F.filter("_times", lambda t: F.struct(t, F.col("_draw")) <= F.struct(F.lit(last[0]), F.lit(last[1]).cast("long")))
    return queued(keyed).select(
        *[F.col(f"`{c}`") for c in names], "size", "source_size", "target", (F.col("size") * F.size(taken)).alias("taken")
    )


def _last_taken(queue: DataFrame, budget: int) -> tuple[float, int]:
    """Time and draw of the last document taken: sort the queue by ranges, add up their sizes, stop at the budget."""
    ranged = durable(
        queue.where("size > 0").repartitionByRange("time", "_draw").withColumn("part", F.spark_partition_id())
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    sums = ranged.groupBy("part").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    upto = F.sum("size").over(Window.partitionBy("part").orderBy("time", "_draw"))
    reached = ranged.join(F.broadcast(sums), "part").withColumn("upto", F.col("start") + upto)
    last = reached.where(F.col("upto") <= budget).agg(F.max(F.struct("time", "_draw")).alias("last")).first().last
    return (last["time"], last["_draw"]) if last else (-1.0, 0)
