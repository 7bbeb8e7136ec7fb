"""Price repair and revenue by time of day and week.

The stored sale total is unusable (almost always zero), so each sale is priced
from the catalogue: amount = quantity * price * (1 - discount), exact in decimal.
The catalogue is a fixed-size dimension; Spark broadcasts it to the fact scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import (AMOUNT_TYPE, day_of_week, day_type, dollar_label,
                                             hour_label, hour_of_day, line_amount, relative_gap)
from salescope.operators.selection import argmax_first, top_k
from salescope.plans.reference_sql import PRICED
from salescope.sources.tables import SALES_COLUMNS


def priced_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale with its catalogue ``price`` and computed ``amount``.

    A left lookup: orphans, undated and NULL-product sales keep their row with NULL
    price and amount. The stored ``total_price`` is kept untouched.
    """
    return sales.join(products.select("product_id", "price"), "product_id", "left") \
        .select(*SALES_COLUMNS, "price", line_amount().alias("amount"))


def _revenue(amount: str = "amount"):
    return F.coalesce(F.sum(amount), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue")


def revenue_by_hour(priced: DataFrame) -> DataFrame:
    """``hour, revenue`` for each hour of day with a dated sale."""
    return priced.where(F.col("sales_date").isNotNull()) \
        .groupBy(hour_of_day("sales_date").alias("hour")).agg(_revenue())


def peak_hour(priced: DataFrame) -> DataFrame:
    """The hour with most revenue (earliest on a tie) and its label, such as 16:00."""
    best = argmax_first(revenue_by_hour(priced), "revenue", ["hour"])
    return best.select("hour", hour_label("hour").alias("hour_label"), "revenue")


def top_hours(priced: DataFrame, k: int = 5) -> DataFrame:
    """The k hours with most revenue, numbered 1..k (earlier hour first on ties)."""
    best = top_k(revenue_by_hour(priced), "revenue", k, ["hour"])
    order = Window.orderBy(F.desc("revenue"), F.asc("hour"))
    return best.select(F.row_number().over(order).alias("position"), "hour", "revenue")


def revenue_by_day_type(priced: DataFrame, missing_label: str | None = None) -> DataFrame:
    """``day_type, revenue``; an undated sale counts as a weekend sale, so the two
    revenues add up to the grand total, unless ``missing_label`` groups undated
    sales on their own."""
    return priced.groupBy(day_type("sales_date", missing_label).alias("day_type")).agg(_revenue())


def weekday_weekend_gap(priced: DataFrame) -> DataFrame:
    """Weekday and weekend revenue, their gap, the gap as a percentage of the smaller,
    and the leader (a tie goes to the weekend)."""
    by_type = revenue_by_day_type(priced)
    zero = F.lit(0).cast(AMOUNT_TYPE)

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("day_type") == kind, F.col("revenue"))), zero) \
            .cast(AMOUNT_TYPE)

    both = by_type.agg(total("weekday").alias("weekday_revenue"), total("weekend").alias("weekend_revenue"))
    return both.select(
        "weekday_revenue", "weekend_revenue",
        F.abs(F.col("weekday_revenue") - F.col("weekend_revenue")).cast(AMOUNT_TYPE).alias("gap"),
        relative_gap("weekday_revenue", "weekend_revenue").alias("gap_pct"),
        F.when(F.col("weekday_revenue") > F.col("weekend_revenue"), "weekday").otherwise("weekend")
        .alias("leader"))


def revenue_by_weekday(priced: DataFrame) -> DataFrame:
    """``day_of_week, revenue`` (0 Monday .. 6 Sunday) for dated sales."""
    return priced.where(F.col("sales_date").isNotNull()) \
        .groupBy(day_of_week("sales_date").alias("day_of_week")).agg(_revenue())


def day_type_share(priced: DataFrame) -> DataFrame:
    """Each day type's revenue and percentage of the total (over at most two rows)."""
    total = F.sum("revenue").over(Window.partitionBy())
    return revenue_by_day_type(priced).select(
        "day_type", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") * 100.0 / total.cast("double")).alias("share_pct"))


def revenue_report_labels(priced: DataFrame) -> DataFrame:
    """The hourly report as text: ``09:00`` and ``$1,234.50``."""
    return revenue_by_hour(priced).select(
        "hour", hour_label("hour").alias("hour_label"), dollar_label("revenue").alias("revenue_label"))


# ------------------------------------------------------------- reference SQL

PRICED_SALES_SQL = "WITH " + PRICED + "\nSELECT * FROM priced"

_BY_HOUR = PRICED + """,
by_hour AS (SELECT CAST(hour(sales_date) AS INTEGER) AS hour,
                   CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue
            FROM priced WHERE sales_date IS NOT NULL GROUP BY 1)"""

REVENUE_BY_HOUR_SQL = "WITH " + _BY_HOUR + "\nSELECT * FROM by_hour"

PEAK_HOUR_SQL = "WITH " + _BY_HOUR + """
SELECT hour, lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS hour_label, revenue
FROM by_hour ORDER BY revenue DESC, hour LIMIT 1"""

TOP_HOURS_SQL = "WITH " + _BY_HOUR + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, hour) AS INTEGER) AS position, hour, revenue
FROM by_hour ORDER BY revenue DESC, hour LIMIT 5"""

_BY_DAY_TYPE = PRICED + """,
by_type AS (SELECT CASE WHEN isodow(sales_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
                   CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue
            FROM priced GROUP BY 1)"""

REVENUE_BY_DAY_TYPE_SQL = "WITH " + _BY_DAY_TYPE + "\nSELECT * FROM by_type"

WEEKDAY_WEEKEND_GAP_SQL = "WITH " + _BY_DAY_TYPE + """,
both_ AS (SELECT CAST(coalesce(sum(revenue) FILTER (day_type = 'weekday'), 0) AS DECIMAL(38,6)) AS wd,
                 CAST(coalesce(sum(revenue) FILTER (day_type = 'weekend'), 0) AS DECIMAL(38,6)) AS we FROM by_type)
SELECT wd AS weekday_revenue, we AS weekend_revenue, CAST(abs(wd - we) AS DECIMAL(38,6)) AS gap,
       CASE WHEN least(wd, we) <> 0 THEN CAST(abs(wd - we) AS DOUBLE) * 100 / CAST(least(wd, we) AS DOUBLE) END AS gap_pct,
       CASE WHEN wd > we THEN 'weekday' ELSE 'weekend' END AS leader
FROM both_"""

REVENUE_BY_WEEKDAY_SQL = "WITH " + PRICED + """
SELECT CAST(isodow(sales_date) - 1 AS INTEGER) AS day_of_week,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue
FROM priced WHERE sales_date IS NOT NULL GROUP BY 1"""

DAY_TYPE_SHARE_SQL = "WITH " + _BY_DAY_TYPE + """
SELECT day_type, revenue,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_pct
FROM by_type"""

REVENUE_REPORT_LABELS_SQL = "WITH " + _BY_HOUR + """
SELECT hour, lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS hour_label,
       '$' || format('{:,.2f}', round(revenue, 2)) AS revenue_label
FROM by_hour"""
