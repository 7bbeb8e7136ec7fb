"""Daily demand per product: a forecast for the coming days and its test on the latest known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import calendar_day
from salescope.session import stage

HISTORY_DAYS = 28  # whole weeks, so every weekday counts alike


def _expected(daily: DataFrame, products: DataFrame, start, h: int) -> DataFrame:
    """``product_id, day, forecast_units`` for ``h`` days from ``start``, from the days before it.

    A product sells its mean of the last weeks times the weekday's share of all products' sales.
    """
    first = F.greatest(F.date_sub(start, HISTORY_DAYS), daily.select(F.min("day")).scalar())
    known = daily.where((F.col("day") >= first) & (F.col("day") < start))
    days = F.greatest(F.datediff(start, first), F.lit(1))
    levels = known.groupBy("product_id").agg((F.sum("units") / days).alias("level"))
    calendar = daily.sparkSession.range(HISTORY_DAYS).select(F.date_sub(start, F.col("id").cast("int") + 1).alias("day")) \
        .where(F.col("day") >= first)
    totals = calendar.join(known.groupBy("day").agg(F.sum("units").alias("units")), "day", "left") \
        .groupBy(F.weekday("day").alias("weekday")).agg(F.avg(F.coalesce("units", F.lit(0))).alias("mean"))
    typical = F.avg("mean").over(Window.partitionBy())  # over seven weekdays
    factors = totals.select("weekday", F.when(typical > 0, F.greatest(F.col("mean") / typical, F.lit(0.0))).alias("factor"))
    coming = F.explode(F.sequence(start, F.date_add(start, h - 1))).alias("day")
    return products.select("product_id", coming).withColumn("weekday", F.weekday("day")) \
        .join(levels, "product_id", "left").join(factors, "weekday", "left") \
        .select("product_id", "day", F.greatest(F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
                .alias("forecast_units"))


def demand_forecast(sales: DataFrame, products: DataFrame, h: int = 7) -> DataFrame:
    """Units per catalogue product and day: forecast for the ``h`` days after the last sale and,
    beside the actual units, for the last ``h`` days from the sales before them.

    Returns count as negative units; a forecast is never below 0. Without any dated sale
    there are no days to forecast, and no rows.
    """
    if h < 1:
        raise ValueError(f"the forecast needs at least one day, got {h}")
    daily = stage(sales.where(F.col("sales_date").isNotNull()).groupBy("product_id", calendar_day("sales_date").alias("day"))
                  .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")), "daily_units")
    after = F.date_add(daily.select(F.max("day")).scalar(), 1)
    tested = F.date_sub(after, h)
    rows = _expected(daily, products, tested, h).union(_expected(daily, products, after, h))
    actual = F.when(F.col("day") < after, F.coalesce("units", F.lit(0)))
    return rows.join(daily, ["product_id", "day"], "left").select("product_id", "day", actual.alias("actual_units"),
                                                                  "forecast_units")
