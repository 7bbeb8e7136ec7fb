"""Mixing document sources to target weights by weighted fair queueing.

Every source is shuffled and read up to a few times over. Each copy of a document gets a
virtual finish time: the words its source has given by then, divided by the source's
target. Taking copies in order of finish time until the budget is spent serves all
sources in proportion to their targets. The decision comes down to a few limits per
source, so texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import stage

MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A name for each source that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _order_key(text: Column) -> Column:
    """The shuffled place of a document: equal rows share it, on every run."""
    return F.xxhash64(F.lit("mix"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce(text, F.lit("")))


def running_total(rows: DataFrame, keys: list[str], block: str, order: str, value: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` up to each row, per ``keys``.

    ``block`` must rise with ``order``. Sums of blocks are added up first, rows only
    within their block, so a key may hold any share of the rows.
    """
    sums = rows.groupBy(*keys, block).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(*keys, block).orderBy(order)
    return rows.join(before, [*keys, block]) \
        .withColumn("total", F.col("_before") + F.sum(value).over(inside)).drop("_before")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (a row per source) with ``weight`` dealt out in source order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the words each should give.

    All sizes together are shared by weight. No target exceeds ``max_repeats`` times its
    source's size; what is left over is shared among the others the same way. Filling
    sources in order of limit per weight finds the shares in one pass.
    """
    everything = Window.partitionBy()
    filled = Window.orderBy("_limit_per_weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sources.withColumn("_limit_per_weight", limit / F.col("weight")) \
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(
            F.sum(limit).over(filled), F.lit(0.0))) \
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    level = F.col("_left") / F.col("_weights")
    fits = F.when(level <= F.col("_limit_per_weight"), F.struct("_limit_per_weight", level.alias("level")))
    return ranked.withColumn("_level", F.min(fits).over(everything)["level"]) \
        .withColumn("target", F.least(limit, F.coalesce(F.col("_level") * F.col("weight"), limit))) \
        .drop("_limit_per_weight", "_left", "_weights", "_level")


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place) per row of ``docs``, stored once for later passes."""
    text = F.col("text")
    return stage(docs.select("doc_id", "source", word_count(text).alias("size"), _order_key(text).alias("place")),
                 "mix-sizes")


def plan_mix(sizes: DataFrame, weights=cycled_weights, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source_size, target, and ``last``, the last place taken of each copy.

    ``sizes`` comes from :func:`sized`; ``weights`` adds column weight to the sources.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    sources = stage(targets(weights(by_source), max_repeats).withColumn("_key", _source_key(F.col("source"))), "mix-sources")
    totals = sources.agg(F.sum("source_size"), F.sum("_docs")).first()
    budget, blocks = totals[0] or 0, int((max_repeats * (totals[1] or 0)) ** 0.5) + 1

    share = F.col("place") / F.lit(2.0 ** 64) + 0.5
    queue = sizes.where("size > 0").withColumn("_key", _source_key(F.col("source"))).drop("source") \
        .join(sources.select("_key", "source_size", "target", "_docs"), "_key") \
        .withColumn("_block", F.floor(share * F.ceil(F.sqrt("_docs"))))
    given = running_total(queue, ["_key"], "_block", "place", "size")
    copies = given.select("_key", "place", "size", "total", "source_size", "target",
                          F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy")) \
        .withColumn("finish", (F.col("copy") * F.col("source_size") + F.col("total")) / F.col("target")) \
        .select("_key", "place", "size", "copy", "finish",
                F.floor(F.col("finish") / (F.col("finish") + 1) * blocks).alias("_block"))
    taken = running_total(copies, [], "_block", "finish", "size").where(F.col("total") <= F.lit(budget))
    last = taken.groupBy("_key", "copy").agg(F.max("place").alias("place")) \
        .groupBy("_key").agg(F.collect_list("place").alias("last"))
    return sources.join(last, "_key", "left").drop("_docs", "weight")


def with_copies(docs: DataFrame, plan: DataFrame, place: Column) -> DataFrame:
    """``docs`` with its source's ``source_size`` and ``target``, and ``copies`` to take.

    A document without words costs nothing and is taken once.
    """
    known = plan.drop("source")
    count = F.size(F.filter(F.coalesce("last", F.array().cast("array<bigint>")), lambda end: F.col("_place") <= end))
    return docs.withColumn("_place", place).withColumn("_key", _source_key(F.col("source"))).join(known, "_key") \
        .withColumn("copies", F.when(F.col("size") > 0, count).otherwise(1)).drop("_key", "_place", "last")


def mix_report(docs: DataFrame, weights=cycled_weights, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) per row of ``docs``.

    ``size`` counts words, ``taken`` those that the mix takes, repeats included. Null
    texts have no words, null sources form one of their own, rows that are equal in
    doc_id and text are treated alike, and an empty table gives an empty one.
    """
    sizes = sized(docs)
    found = with_copies(sizes, stage(plan_mix(sizes, weights, max_repeats), "mix-plan"), F.col("place"))
    return found.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights=cycled_weights, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents that the mix takes, each as often as it takes it, columns unchanged."""
    plan = stage(plan_mix(sized(docs), weights, max_repeats), "mix-plan")
    text = F.col("text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source",
                       word_count(text).alias("size"), _order_key(text).alias("_at"))
    return with_copies(rows, plan, F.col("_at")).where("copies > 0") \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
