"""Exact and approximate quantiles.

``exact_quantiles`` never gathers the values of a group into one task: values are
first counted per distinct value, the distinct values are cut into ranges by
approximate quantiles, and running counts are computed per range in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import stage as stage_table


def _check_probs(probs: Sequence[float]) -> list[float]:
    probs = [float(p) for p in probs]
    if not probs:
        raise ValueError("at least one probability is needed")
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} is outside 0..1")
    return probs


def _counted_ranks(counted: DataFrame, value: str, group: list[str], ranges: int | None = None,
                   accuracy: int = 10_000) -> DataFrame:
    """``counted`` (distinct values per group, each ``_c`` times) with the positions
    ``_start`` to ``_end`` (exclusive) that a value takes in its group's order, and the group's size ``_n``."""
    if ranges is None:
        ranges = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if ranges > 1:
        cuts = counted.groupBy(*group).agg(
            F.percentile_approx(value, [i / ranges for i in range(1, ranges)], accuracy).alias("_cuts"))
        counted = counted.join(cuts, group) \
            .withColumn("_r", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    else:
        counted = counted.withColumn("_r", F.lit(0))

    per_range = counted.groupBy(*group, "_r").agg(F.sum("_c").alias("_rc"))
    before = Window.partitionBy(*group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range \
        .withColumn("_off", F.coalesce(F.sum("_rc").over(before), F.lit(0))) \
        .withColumn("_n", F.sum("_rc").over(Window.partitionBy(*group))) \
        .drop("_rc")
    running = Window.partitionBy(*group, "_r").orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.join(per_range, group + ["_r"]) \
        .withColumn("_end", F.col("_off") + F.sum("_c").over(running)) \
        .withColumn("_start", F.col("_end") - F.col("_c"))


def scores_by_rank(df: DataFrame, columns: Sequence[str], levels: int = 5) -> DataFrame:
    """``df`` with ``<column>_score`` from 1 to ``levels`` for each column, without NULLs.

    A score is 1 + floor(levels * w / n), where w of the n rows have a smaller value, so
    equal values share a score. Values are counted once and ranked in ranges; only the
    ``levels - 1`` bounds of each column return to the rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("decimal(38,6)").alias("_value")) for c in columns])
    counted = stage_table(df.select(F.inline(pairs)).groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_c")),
                          "value_counts")
    # A row scores above k if its value exceeds that at position ceil(k n / levels) - 1.
    last = [F.ceil(F.lit(k) * F.col("_n") / F.lit(levels)) - 1 for k in range(1, levels)]
    bounds = _counted_ranks(counted, "_value", ["_column"]).groupBy("_column").agg(
        *[F.max(F.when((F.col("_start") <= at) & (at < F.col("_end")), F.col("_value"))).alias(f"_b{k}")
          for k, at in enumerate(last)])
    per_column = F.map_from_entries(F.collect_list(F.struct("_column", F.array(*[f"_b{k}" for k in range(levels - 1)]))))
    found = bounds.agg(per_column).scalar()

    def score(c: str):
        bound = F.element_at(found, F.lit(c))
        return sum(((F.col(c).cast("decimal(38,6)") > bound[k]).cast("int") for k in range(levels - 1)), F.lit(1))

    return df.withColumns({f"{c}_score": score(c) for c in columns})


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (),
                    ranges: int | None = None, accuracy: int = 10_000, weight: str | None = None,
                    stage: bool = True) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For n non-null values a_0 <= ... <= a_(n-1) and h = p (n - 1), the quantile is
    a_floor(h) + (h - floor(h)) (a_ceil(h) - a_floor(h)). Returns ``*keys, prob,
    quantile`` (double). Without keys there is one row per probability, NULL when
    there is no value; with keys, one row per group and probability.

    ``ranges`` splits each group's distinct values into that many value ranges so the
    running counts are computed in parallel; the split only affects speed. By
    default there are as many as shuffle partitions. With ``weight``, each input row stands for that many copies of its value (an input
    already counted per value).

    With ``stage`` the per-value counts, which every later step reads, are written
    once as a table in the shared checkpoint folder: the input is read once
    and the rest of the work runs on the (much smaller) table of distinct values.
    """
    probs = _check_probs(probs)
    keys = list(keys)
    group = keys or ["_all"]
    copies = F.sum(weight) if weight else F.count(F.lit(1))
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(copies.alias("_c")) \
        .where(F.col("_c") > 0)
    if stage:
        counted = stage_table(counted, "value_counts")
    if not keys:
        counted = counted.withColumn("_all", F.lit(0))

    ranked = _counted_ranks(counted, value, group, ranges, accuracy)

    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        h = F.lit(Decimal(repr(p))) * (F.col("_n") - 1)
        for name, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("_start") <= rank) & (rank < F.col("_end"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{name}{i}"))
    summary = ranked.groupBy(*keys).agg(*aggs)

    rows = []
    for i, p in enumerate(probs):
        h = F.lit(Decimal(repr(p))) * (F.col("_n") - 1)
        frac = (h - F.floor(h)).cast("double")
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        rows.append(F.struct(F.lit(p).alias("prob"), (lo + frac * (hi - lo)).alias("quantile")))
    return summary.select(*keys, F.explode(F.array(*rows)).alias("_q")) \
        .select(*keys, "_q.prob", "_q.quantile")


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles whose rank error is at most n / accuracy, each an actual value.

    One pass with mergeable sketches; returns ``prob, quantile`` in the value's type.
    """
    probs = _check_probs(probs)
    est = df.agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    return est.select(F.posexplode("_q").alias("_i", "quantile")) \
        .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("prob"), "quantile")
