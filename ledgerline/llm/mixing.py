"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue, which can be gone through a few
times. A copy's virtual finish time is the number of words its source has sent by then
over the source's weight; its own words count half, so that a long document comes neither
too early nor too late. All copies are sorted by it, across all sources, and the mix
ends where the words sent reach the budget. Up to any moment sources have thus sent
words by weight, except those that had no more to send, whose share goes to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerline.session import stored

MAX_REPEATS = 3
DOCUMENTS_PER_STRETCH = 4_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget_share: float = 1.0,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight) rows, one row per source.

    Sources share ``budget_share`` of all words by weight. None may exceed
    ``max_repeats`` times its size; what it cannot take goes to the others by
    weight. In order of cap over weight, the level is what is left of the budget
    over the weights left; it is highest just after the last capped source.
    """
    cap = F.col("source_size") * F.lit(max_repeats)
    everything = Window.partitionBy()
    before = everything.orderBy(cap / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(cap).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    return (sources.withColumn("level", (budget - earlier) / weights)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
            .drop("level"))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, by code point with NULL last, the weights in turn."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None,
                budget_share: float = 1.0, row: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` holds (source, weight); without it the sources get 1, 2, 3 in
    turn. Returns doc_id, source, size, source_size, target, copies and finish,
    the virtual finish time of the first copy. A copy is taken if its middle
    lies within the budget, so a source misses its target by half a document or so.
    NULL and empty texts have size 0 and are never taken; NULL is a source of
    its own. ``row`` names a column that tells rows apart whose doc_id is NULL or
    repeated; it is returned too. A queue is cut into stretches of its shuffled order, whose sums are
    carried forward, so no task holds a whole source.
    """
    spark = documents.sparkSession
    own = [row] if row else []
    key = F.xxhash64(F.coalesce(*[F.col(c).cast("string") for c in ["doc_id", *own]]),
                     F.lit("mix"))
    sized = stored(documents.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"),
        word_count().alias("size"), key.alias("ticket"), *own), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    if weights is None:
        sources = cycled_weights(sources)
    else:
        given = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sources = stored(source_targets(sources, budget_share), "mix-sources")

    stretches = F.ceil(F.col("documents") / DOCUMENTS_PER_STRETCH)
    queued = (sized.join(sources.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("stretch", F.floor(
                  (F.col("ticket") / F.lit(2.0 ** 64) + 0.5) * stretches)))
    sent = Window.partitionBy("source").orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (queued.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
               .select(F.col("source").alias("_source"), F.col("stretch").alias("_stretch"),
                       F.coalesce(F.sum("words").over(sent), F.lit(0)).alias("carried")))
    queue = (Window.partitionBy("source", "stretch").orderBy("ticket", "doc_id", *own)
             .rowsBetween(Window.unboundedPreceding, 0))
    position = F.sum("size").over(queue)
    placed = queued.withColumn("position", position).join(
        carried, F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("stretch") == F.col("_stretch")))
    middle = F.col("carried") + F.col("position") - F.col("size") / 2
    placed = stored(placed.select(
        "doc_id", "source", "size", "source_size", "target", "ticket", *own,
        F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda n: F.struct(
            ((middle + n * F.col("source_size")) / F.col("weight")).alias("finish"),
            F.col("ticket").alias("ticket"))).alias("turns")), "mix-queues")
    last = last_turn(placed.where("size > 0").select("size", F.inline("turns")),
                     sources.agg(F.sum("source_size")).first()[0], budget_share)
    taken = F.size(F.filter("turns", lambda turn: (turn["finish"] < last.finish) | (
        (turn["finish"] == last.finish) & (turn["ticket"] <= last.ticket)))) if last else F.lit(0)
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("size") == 0, 0).otherwise(taken).cast("int").alias("copies"),
                         F.col("turns")[0]["finish"].alias("finish"), *own)


def last_turn(turns: DataFrame, words: int | None, budget_share: float) -> Row | None:
    """The last (finish, ticket) within the budget, from (finish, ticket, size) rows.

    They are sorted by range. Each range is summed up, and what the ranges before it hold
    is carried into it, so no task sees more than its own range.
    """
    ranges = stored(turns.repartitionByRange("finish", "ticket")
                    .withColumn("range", F.spark_partition_id()), "mix-order")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("range").agg(F.sum("size").alias("words")).select(
        "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("carried"))
    inside = Window.partitionBy("range").orderBy("finish", "ticket").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("carried") + F.col("sent") - F.col("size") / 2
    return (ranges.withColumn("sent", F.sum("size").over(inside)).join(carried, "range")
            .where(middle <= F.lit((words or 0) * budget_share))
            .agg(F.max(F.struct("finish", "ticket")).alias("last")).first().last)
