"""Column profiles, frequency tables, histograms and group statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, non-null and null counts, rows.

    All counts come from a single aggregate pass; the types come from the schema.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(fields)]
    return counts.select("_rows", F.explode(F.array(*entries)).alias("_e")).select(
        "_e.column_name", "_e.position", "_e.data_type", "_e.non_null",
        (F.col("_rows") - F.col("_e.non_null")).alias("nulls"), F.col("_rows").alias("rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, and its percentage of all input rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.col(column).alias("value"), "rows",
                         (F.col("rows") * 100.0 / total).alias("pct"))


def level_counts(df: DataFrame, columns: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Distinct non-null values of several text columns with their row counts."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value") \
        .where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name))


def numeric_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, min, max, mean, sum and sample standard deviation of each column, as doubles.

    One aggregate pass computes every column's statistics; the result has one row
    per column (``measure``). stddev is NULL below two values, the rest when n = 0.
    """
    stats = []
    for i, column in enumerate(columns):
        c = F.col(column)
        stats += [F.count(c).alias(f"_n{i}"), F.min(c).cast("double").alias(f"_min{i}"),
                  F.max(c).cast("double").alias(f"_max{i}"), F.avg(c).cast("double").alias(f"_mean{i}"),
                  F.sum(c).cast("double").alias(f"_sum{i}"), F.stddev_samp(c).cast("double").alias(f"_sd{i}")]
    rows = [F.struct(F.lit(column).alias("measure"), F.col(f"_n{i}").alias("n"), F.col(f"_min{i}").alias("min"),
                     F.col(f"_max{i}").alias("max"), F.col(f"_mean{i}").alias("mean"), F.col(f"_sum{i}").alias("sum"),
                     F.when(F.col(f"_n{i}") >= 2, F.col(f"_sd{i}")).alias("stddev"))
            for i, column in enumerate(columns)]
    return df.agg(*stats).select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def equal_width_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each column's minimum to its maximum.

    The maximum falls in the last bin; empty bins are kept. When all of a column's
    values are equal its range is widened by 0.5 each way; a column without values
    gives no rows. One aggregate finds every column's range (a scalar subquery),
    one pass over the exploded values counts the bins. Returns
    ``column_name, bin, lower, upper, rows``.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, got {bins}")
    spark: SparkSession = df.sparkSession
    ranges = df.select(F.struct(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                           F.max(F.col(c).cast("double")).alias("hi")).alias(f"r{i}")
                                  for i, c in enumerate(columns)])).scalar()

    def per_column(field: str):
        pick = None
        for i, c in enumerate(columns):
            v = ranges.getField(f"r{i}").getField(field)
            pick = F.when(F.col("column_name") == c, v) if pick is None else pick.when(F.col("column_name") == c, v)
        return pick

    lo_raw, hi_raw = per_column("lo"), per_column("hi")
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / bins
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("double").alias("_x")) for c in columns]))
                       .alias("_v")).select("_v.*").where(F.col("_x").isNotNull())
    bin_of = F.least(F.floor((F.col("_x") - lo) / width).cast("int"), F.lit(bins - 1))
    counts = values.groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"),
                                     F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")) \
        .where(lo_raw.isNotNull())
    return frame.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"), F.coalesce("rows", F.lit(0)).alias("rows"))


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """``equal_width_histograms`` of one column: ``bin, lower, upper, rows``."""
    return equal_width_histograms(df, [column], bins).drop("column_name")


def share_of_total(df: DataFrame, key: str, value: str, name: str = "share_pct") -> DataFrame:
    """Each group's total of ``value`` and its percentage of the grand total (a double;
    NULL when the grand total is 0). The grand total is a scalar subquery."""
    totals = df.groupBy(key).agg(F.sum(value).alias(value))
    grand = df.select(F.sum(value)).scalar()
    return totals.select(key, value, F.when(grand != 0, F.col(value).cast("double") * 100.0
                                            / grand.cast("double")).alias(name))


def group_stability(df: DataFrame, key: str, value: str) -> DataFrame:
    """How steady a measurement is per group.

    Per group: n, mean, min, max, sample deviation, coefficient of variation in
    percent, its band (low below 5, medium 5 to 10, high above 10), the ratio of the
    mean to the lowest group mean, and flags for the lowest-mean and the steadiest
    group (earliest key on ties). The closing windows run over one row per group.
    """
    v = F.col(value)
    stats = df.groupBy(key).agg(
        F.count(v).alias("n"), F.avg(v).cast("double").alias("mean"),
        F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max"),
        F.stddev_samp(v).cast("double").alias("stddev"))
    stats = stats.withColumn("stddev", F.when(F.col("n") >= 2, F.col("stddev")))
    cv = F.when(F.col("mean") != 0, F.col("stddev") * 100.0 / F.col("mean"))
    stats = stats.withColumn("cv_pct", cv).withColumn(
        "band", F.when(F.col("cv_pct") < 5, "low").when(F.col("cv_pct") <= 10, "medium")
        .when(F.col("cv_pct") > 10, "high"))
    everything = Window.partitionBy()
    by_mean = Window.orderBy(F.asc_nulls_last("mean"), F.asc(key))
    by_cv = Window.orderBy(F.asc_nulls_last("cv_pct"), F.asc(key))
    return stats.select(
        key, "n", "mean", "min", "max", "stddev", "cv_pct", "band",
        F.try_divide(F.col("mean"), F.min("mean").over(everything)).alias("ratio_to_lowest"),
        ((F.row_number().over(by_mean) == 1) & F.col("mean").isNotNull()).alias("is_lowest_mean"),
        ((F.row_number().over(by_cv) == 1) & F.col("cv_pct").isNotNull()).alias("is_steadiest"))
