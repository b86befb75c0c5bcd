"""Mix document sources to target weights by weighted fair queueing.

Each source gets a share of the word budget.  Its documents queue in a
shuffled order, once per allowed repeat, and each copy gets a virtual finish
time: the words queued so far in its source, divided by the source's target.
Taking copies by finish time serves all sources in proportion, up to the
budget.

Running totals over a source, and over the whole queue, are sums per slice
of the order plus a running total within the slice, so no source and no total
passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.llm.rows import join_same, row_key, settle

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``source, source_size, target, budget`` of each source, from ``source, source_size`` rows.

    Sources in code point order, null last, take the weights in turn.
    Together the targets are ``share`` of all words.  A target stops at
    ``repeats`` times its source's size, and what is over goes to the others
    by weight.  There is one row per source, few enough for one task.
    """
    table = F.array(*map(F.lit, map(float, weights)))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("level", F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.get(table, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("most", repeats * F.col("source_size").cast("double"))
        .withColumn("level", F.col("most") / F.col("weight"))
        # words per unit of weight if all sources with a lower level are full
        .withColumn("fill", (F.col("budget") - before) / left)
        .withColumn("fill", F.min(F.when(F.col("fill") < F.col("level"), F.struct("level", "fill"))).over(everything)["fill"])
        .withColumn("target", F.coalesce(F.least("most", F.col("weight") * F.col("fill")), "most"))
        .select("source", "source_size", "target", "budget")
    )


def _running(frame: DataFrame, within: list[str], slice_: Column, order: list[str], total: str) -> DataFrame:
    """Add ``total``: the sum of ``size`` up to each row, by slices that ascend with the order."""
    frame = frame.withColumn("slice", slice_)
    keys = [*within, "slice"]
    earlier = Window.partitionBy(*within).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = frame.groupBy(*keys).agg(F.sum("size").alias("sum")).select(*keys, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return join_same(frame, sums, keys).withColumn(total, F.col("earlier") + F.sum("size").over(own)).drop("slice", "earlier")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """How often a mixture of ``share`` times all words takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    input row: ``id, sign`` (see ``row_key``), ``source``, ``size`` in words,
    ``source_size``, ``target`` (words wanted from the source), ``copies``,
    ``taken`` (words taken, copies counted) and ``finish`` (virtual finish
    time of the first copy, by which the mixture is ordered).

    Whole documents are taken, so a source misses its target by less than one
    document.  Null and empty texts have size 0 and add nothing.  The shuffle
    depends on ids alone: reruns agree.  Repeated rows queue one by one.
    """
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(*row_key(), F.col("source").cast("string").alias("source"), size.alias("size"))
    rows = settle(rows.withColumn("turn", F.xxhash64(F.lit("mixture"), "id", "sign")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    queue = _running(rows, ["source"], F.pmod(F.shiftright("turn", 24), F.lit(slices)), ["turn", "size"], "queued")
    own = Window.partitionBy("source", "queued", "turn").orderBy("size")
    queue = queue.withColumn("twin", F.row_number().over(own))
    queue = settle(join_same(queue, targets, ["source"]))

    finish = (F.col("queued") + F.col("round") * F.col("source_size")) / F.col("target")
    copies = (
        queue.where("size > 0 and target > 0")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", finish)
        .where(F.col("finish") - F.col("size") / F.col("target") < 1)
    )
    order = ["finish", "id", "sign", "twin", "round"]
    copies = _running(copies, [], F.least(F.floor(F.col("finish") * slices), F.lit(slices)), order, "total").where("total <= budget")
    key = ["id", "sign", "source", "queued", "twin"]
    taken = copies.groupBy(*key).agg(F.count("*").cast("int").alias("copies"), F.min("finish").alias("finish"))
    return join_same(queue, taken, key, "left").select(
        "id", "sign", "source", "size", "source_size", "target",
        F.coalesce("copies", F.lit(0)).alias("copies"),
        (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"),
        "finish",
    )
