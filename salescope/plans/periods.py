"""Daily revenue and the best run of consecutive sales days.

The daily series has one row per calendar day with sales, however large the fact
is, so the series windows below order a bounded table in a single partition.
"Consecutive" means consecutive rows: a window may span days without sales.
All sums stay exact decimals, so the window and running-total methods agree exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.expressions import AMOUNT_TYPE, calendar_day, day_of_week
from salescope.operators.profiling import group_stability
from salescope.operators.windows import lagged_difference, rolling_sum, running_total
from salescope.plans.reference_sql import DAILY
from salescope.sources.sinks import csv_scan
from salescope.sources.tables import SALES_COLUMNS, SALES_SCHEMA

# Schema of the priced-sales CSV export: the nine sale columns, price and amount.
# sales_date is read as text and parsed strictly afterwards.
PRICED_EXPORT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "sales_date" else f.dataType)
     for f in SALES_SCHEMA.fields]
    + [T.StructField("price", T.DecimalType(12, 4)), T.StructField("amount", T.DecimalType(38, 6))])

SERIES_COLUMNS = ["day", "revenue"]


def daily_revenue(priced: DataFrame) -> DataFrame:
    """``day, revenue`` for each calendar day with a dated sale; days without sales are absent."""
    return priced.where(F.col("sales_date").isNotNull()) \
        .groupBy(calendar_day("sales_date").alias("day")) \
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"))


def read_priced_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the priced-sales CSV export with its declared schema.

    ``sales_date`` is parsed strictly: a non-empty value that is not a timestamp
    fails the job instead of silently becoming NULL.
    """
    raw = csv_scan(spark, path, PRICED_EXPORT_SCHEMA)
    text = F.trim("sales_date")
    return raw.withColumn("sales_date", F.when(text != "", text).cast("timestamp_ntz")) \
        .select(*SALES_COLUMNS, "price", "amount")


def series_coverage(daily: DataFrame) -> DataFrame:
    """Number of days and the first and last day of the series."""
    return daily.agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"),
                     F.max("day").alias("last_day"))


def _check_length(n: int) -> None:
    if n < 1:
        raise ValueError(f"window length must be at least 1, got {n}")


def _best_of(windows: DataFrame, n: int, total: str, start: str) -> DataFrame:
    """Pick the window with the largest total (earliest start on a tie).

    One global aggregate over the series also counts its rows; an empty series or a
    window longer than the series fails the job when the result is computed.
    """
    best = F.max(F.when(F.col(total).isNotNull(),
                        F.struct(F.col(total).alias("revenue"), (-F.unix_date(start)).alias("_neg"),
                                 F.col(start).alias("start_day"), F.col("day").alias("end_day"))))
    agg = windows.agg(F.count(F.lit(1)).alias("_rows"), best.alias("_best"))
    failure = F.when(F.col("_rows") == 0, F.raise_error(F.lit("the daily series is empty"))) \
        .when(F.col("_rows") < n, F.raise_error(F.concat(
            F.lit(f"window length {n} exceeds the "), F.col("_rows").cast("string"), F.lit(" days of the series"))))
    return agg.select(
        F.coalesce(failure.cast("date"), F.col("_best.start_day")).alias("start_day"),
        F.col("_best.end_day").alias("end_day"),
        F.col("_best.revenue").cast(AMOUNT_TYPE).alias("revenue"),
        F.lit(n).cast("int").alias("days"))


def best_period(daily: DataFrame, n: int = 5) -> DataFrame:
    """The n consecutive rows with most revenue, from trailing window sums."""
    _check_length(n)
    frame = Window.orderBy("day").rowsBetween(-(n - 1), Window.currentRow)
    windows = rolling_sum(daily, "day", "revenue", n, "_window") \
        .withColumn("_start", F.min("day").over(frame))
    return _best_of(windows, n, "_window", "_start")


def best_period_cumulative(daily: DataFrame, n: int = 5) -> DataFrame:
    """The same answer as ``best_period`` from running totals: each window sum is a
    difference of two running totals, so the cost does not depend on n."""
    _check_length(n)
    w = Window.orderBy("day")
    windows = lagged_difference(running_total(daily, "day", "revenue", "_cum"), "day", "_cum", n, "_window") \
        .withColumn("_start", F.lag("day", n - 1).over(w))
    return _best_of(windows, n, "_window", "_start")


def best_day(daily: DataFrame) -> DataFrame:
    """The single day with most revenue (earliest on a tie), in the best-period shape."""
    return _best_of(daily.withColumn("_start", F.col("day")), 1, "revenue", "_start")


def best_period_breakdown(daily: DataFrame, n: int = 5) -> DataFrame:
    """The daily rows of the winning window (the one-row result is broadcast)."""
    best = F.broadcast(best_period(daily, n).select("start_day", "end_day"))
    return daily.join(best, (F.col("day") >= F.col("start_day")) & (F.col("day") <= F.col("end_day"))) \
        .select("day", "revenue")


def period_reconciliation(daily: DataFrame, n: int = 5, tolerance: float = 0.01) -> DataFrame:
    """Both methods' best revenue, their difference and whether it is below ``tolerance``."""
    window = best_period(daily, n).select(F.lit(1).alias("_k"), F.col("revenue").alias("window_revenue"))
    cumulative = best_period_cumulative(daily, n).select(F.lit(1).alias("_k"),
                                                         F.col("revenue").alias("cumulative_revenue"))
    diff = F.abs(F.col("window_revenue") - F.col("cumulative_revenue")).cast(AMOUNT_TYPE)
    return window.join(cumulative, "_k").select(
        "window_revenue", "cumulative_revenue", diff.alias("difference"),
        (diff < F.lit(tolerance)).alias("agree"))


def rolling_revenue(daily: DataFrame, n: int = 5) -> DataFrame:
    """Each day's revenue and the trailing n-row sum (NULL until n rows are seen)."""
    return rolling_sum(daily, "day", "revenue", n, "rolling_revenue") \
        .select("day", "revenue", F.col("rolling_revenue").cast(AMOUNT_TYPE).alias("rolling_revenue"))


def cumulative_revenue(daily: DataFrame) -> DataFrame:
    """Each day's revenue and the running total up to it."""
    return running_total(daily, "day", "revenue", "running_revenue") \
        .select("day", "revenue", F.col("running_revenue").cast(AMOUNT_TYPE).alias("running_revenue"))


def weekday_stability(daily: DataFrame) -> DataFrame:
    """How steady daily revenue is on each weekday (0 Monday .. 6 Sunday)."""
    return group_stability(daily.withColumn("day_of_week", day_of_week("day")), "day_of_week", "revenue")


def best_period_sweep(daily: DataFrame, max_n: int = 14) -> DataFrame:
    """The best window for every length 1..max_n (up to the series length).

    One ordered pass computes, for each row, the sums of the windows of every length
    ending there as differences of running totals; a grouped maximum per length then
    picks the best (earliest start on a tie).
    """
    _check_length(max_n)
    w = Window.orderBy("day")
    series = running_total(daily, "day", "revenue", "_cum").withColumn("_pos", F.row_number().over(w))
    lagged = series
    for n in range(1, max_n + 1):
        lagged = lagged.withColumn(f"_t{n}", F.when(F.col("_pos") >= n, F.col("_cum") - F.lag("_cum", n, 0).over(w))) \
            .withColumn(f"_s{n}", F.lag("day", n - 1).over(w))
    ends = [F.struct(F.lit(n).alias("n"), F.col(f"_t{n}").alias("total"), F.col(f"_s{n}").alias("start_day"))
            for n in range(1, max_n + 1)]
    windows = lagged.select("day", F.explode(F.array(*ends)).alias("_w")) \
        .select("day", "_w.n", "_w.total", "_w.start_day").where(F.col("total").isNotNull())
    best = windows.groupBy("n").agg(F.max(F.struct(
        F.col("total").alias("revenue"), (-F.unix_date("start_day")).alias("_neg"),
        "start_day", F.col("day").alias("end_day"))).alias("_b"))
    return best.select(F.col("n").cast("int").alias("n"), "_b.start_day", "_b.end_day",
                       F.col("_b.revenue").cast(AMOUNT_TYPE).alias("revenue"))


# ------------------------------------------------------------- reference SQL

DAILY_REVENUE_SQL = "WITH " + DAILY + "\nSELECT * FROM daily"

SERIES_COVERAGE_SQL = "WITH " + DAILY + """
SELECT count(*) AS days, min(day) AS first_day, max(day) AS last_day FROM daily"""

_WINDOWS5 = DAILY + """,
w AS (SELECT day AS end_day,
             min(day) OVER (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS start_day,
             count(*) OVER (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS k,
             sum(revenue) OVER (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS total
      FROM daily),
best AS (SELECT start_day, end_day, CAST(total AS DECIMAL(38,6)) AS revenue, CAST(5 AS INTEGER) AS days
         FROM w WHERE k = 5 ORDER BY total DESC, start_day LIMIT 1)"""

BEST_PERIOD_SQL = "WITH " + _WINDOWS5 + "\nSELECT * FROM best"

BEST_PERIOD_BREAKDOWN_SQL = "WITH " + _WINDOWS5 + """
SELECT d.day, d.revenue FROM daily d, best b WHERE d.day BETWEEN b.start_day AND b.end_day"""

BEST_DAY_SQL = "WITH " + DAILY + """
SELECT day AS start_day, day AS end_day, revenue, CAST(1 AS INTEGER) AS days
FROM daily ORDER BY revenue DESC, day LIMIT 1"""

PERIOD_RECONCILIATION_SQL = "WITH " + _WINDOWS5 + """
SELECT revenue AS window_revenue, revenue AS cumulative_revenue, CAST(0 AS DECIMAL(38,6)) AS difference,
       true AS agree FROM best"""

ROLLING_REVENUE_SQL = "WITH " + DAILY + """
SELECT day, revenue,
       CASE WHEN count(*) OVER (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
            THEN CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DECIMAL(38,6))
       END AS rolling_revenue
FROM daily"""

CUMULATIVE_REVENUE_SQL = "WITH " + DAILY + """
SELECT day, revenue, CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                          AS DECIMAL(38,6)) AS running_revenue
FROM daily"""

GROUP_STABILITY_SQL = "WITH " + DAILY + """,
g AS (SELECT CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, count(revenue) AS n,
             CAST(avg(revenue) AS DOUBLE) AS mean, CAST(min(revenue) AS DOUBLE) AS min,
             CAST(max(revenue) AS DOUBLE) AS max,
             CASE WHEN count(revenue) >= 2 THEN stddev_samp(CAST(revenue AS DOUBLE)) END AS stddev
      FROM daily GROUP BY 1),
c AS (SELECT *, CASE WHEN mean <> 0 THEN stddev * 100 / mean END AS cv_pct FROM g)
SELECT day_of_week, n, mean, min, max, stddev, cv_pct,
       CASE WHEN cv_pct < 5 THEN 'low' WHEN cv_pct <= 10 THEN 'medium' WHEN cv_pct > 10 THEN 'high' END AS band,
       mean / min(mean) OVER () AS ratio_to_lowest,
       coalesce(day_of_week = (SELECT day_of_week FROM c ORDER BY mean, day_of_week LIMIT 1), false)
           AS is_lowest_mean,
       coalesce(day_of_week = (SELECT day_of_week FROM c WHERE cv_pct IS NOT NULL
                               ORDER BY cv_pct, day_of_week LIMIT 1), false) AS is_steadiest
FROM c"""

BEST_PERIOD_SWEEP_SQL = "WITH " + DAILY + """,
numbered AS (SELECT day, revenue, row_number() OVER (ORDER BY day) AS pos FROM daily),
lengths AS (SELECT range AS n FROM range(1, 15)),
w AS (SELECT l.n, s.day AS start_day, e.day AS end_day,
             (SELECT sum(revenue) FROM numbered x WHERE x.pos BETWEEN s.pos AND e.pos) AS total
      FROM lengths l JOIN numbered s ON true JOIN numbered e ON e.pos = s.pos + l.n - 1)
SELECT CAST(n AS INTEGER) AS n, start_day, end_day, CAST(total AS DECIMAL(38,6)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY n ORDER BY total DESC, start_day) AS rn FROM w) WHERE rn = 1"""
