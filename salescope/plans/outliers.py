"""Sale-amount quartiles, 1.5-IQR outlier flags and their summaries.

Quartiles are exact (linear interpolation) and computed without gathering the
amounts in one task; the bounds reach the fact scan as one scalar subquery that
Spark evaluates once and ships to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import calendar_day
from salescope.operators.quantiles import exact_quantiles
from salescope.session import stage
from salescope.plans.reference_sql import PRICED


def iqr_bounds(priced: DataFrame, factor: float = 1.5, column: str = "amount") -> DataFrame:
    """One row: ``q1, q3, iqr, lower_bound, upper_bound`` of the non-NULL values."""
    q = exact_quantiles(priced, column, [0.25, 0.75])
    quartiles = q.agg(F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
                      F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select("q1", "q3", iqr.alias("iqr"),
                            (F.col("q1") - factor * iqr).alias("lower_bound"),
                            (F.col("q3") + factor * iqr).alias("upper_bound"))


def outlier_flag(priced: DataFrame, factor: float = 1.5, column: str = "amount"):
    """A 0/1 column: 1 when the value lies strictly outside the IQR bounds; NULL gives 0."""
    bounds = iqr_bounds(priced, factor, column).select(
        F.struct("lower_bound", "upper_bound").alias("b")).scalar()
    value = F.col(column)
    outside = (value < bounds.getField("lower_bound")) | (value > bounds.getField("upper_bound"))
    return F.when(outside, F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_outliers(priced: DataFrame, factor: float = 1.5) -> DataFrame:
    """``sales_id, amount, is_outlier`` for every priced sale."""
    return priced.select("sales_id", "amount", outlier_flag(priced, factor).alias("is_outlier"))


def outlier_summary(flagged: DataFrame) -> DataFrame:
    """Outlier and normal counts and percentages over all flagged rows."""
    counts = flagged.agg(F.count(F.lit(1)).alias("sales"),
                         F.coalesce(F.sum("is_outlier"), F.lit(0)).cast("long").alias("outliers"))

    def share(c):
        return F.when(F.col("sales") != 0, F.col(c) * 100.0 / F.col("sales"))

    return counts.select("sales", "outliers", (F.col("sales") - F.col("outliers")).alias("normal")) \
        .select("sales", "outliers", "normal", share("outliers").alias("outlier_pct"),
                share("normal").alias("normal_pct"))


def outlier_sample(flagged: DataFrame, priced: DataFrame, n: int = 5) -> DataFrame:
    """The first n outliers by sales_id with their pricing columns."""
    first = flagged.where(F.col("is_outlier") == 1).orderBy("sales_id").limit(n).select("sales_id", "is_outlier")
    return priced.join(F.broadcast(first), "sales_id") \
        .select("sales_id", "quantity", "price", "discount", "amount", "is_outlier")


def outlier_box_stats(flagged: DataFrame) -> DataFrame:
    """Box-plot statistics of the amount for normal sales against outliers.

    Per ``is_outlier`` group: n, quartiles and median (exact), iqr, the whiskers at
    the furthest amounts within 1.5 IQR of the quartiles, and the count beyond them.
    The flagged sales are first counted per (group, amount); quartiles, whiskers and
    counts all read that small table, which Spark computes once.
    """
    counted = stage(flagged.where(F.col("amount").isNotNull()).groupBy("is_outlier", "amount")
                    .agg(F.count(F.lit(1)).alias("_w")), "amount_counts")
    q = exact_quantiles(counted, "amount", [0.25, 0.5, 0.75], keys=["is_outlier"], weight="_w", stage=False)

    def pick(p):
        return F.max(F.when(F.col("prob") == p, F.col("quantile")))

    stats = q.groupBy("is_outlier").agg(pick(0.25).alias("q1"), pick(0.5).alias("median"),
                                        pick(0.75).alias("q3"))
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    x = F.col("amount").cast("double")
    outside = (x < F.col("_lo")) | (x > F.col("_hi"))
    fences = counted.join(F.broadcast(stats.select("is_outlier", "_lo", "_hi")), "is_outlier") \
        .groupBy("is_outlier").agg(
            F.sum("_w").alias("n"),
            F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
            F.coalesce(F.sum(F.when(outside, F.col("_w"))), F.lit(0)).cast("long").alias("beyond"))
    return stats.join(fences, "is_outlier").select(
        F.col("is_outlier").cast("int").alias("is_outlier"), F.col("n").cast("long").alias("n"), "q1", "median",
        "q3", "lower_whisker", "upper_whisker", "beyond")


def excess_returns(sales: DataFrame) -> DataFrame:
    """``sales_id`` of returns (quantity below 0) of more units than the customer has bought of the product.

    A return without customer, product or date is always one. Sums are taken per day
    first, then by time within the day, so a busy customer's sales are not one group.
    """
    pair = ["customer_id", "product_id"]
    complete = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("sales_date").isNotNull()
    returned = F.col("quantity") < 0
    dated = sales.where(complete).select("sales_id", *pair, "quantity", "sales_date", calendar_day("sales_date").alias("day"))
    taken = dated.join(dated.where(returned).select(*pair).distinct(), pair, "left_semi")
    earlier = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = taken.groupBy(*pair, "day").agg(F.sum("quantity").alias("_units")) \
        .select(*pair, "day", F.coalesce(F.sum("_units").over(earlier), F.lit(0)).alias("_before"))
    until = F.sum("quantity").over(Window.partitionBy(*pair, "day").orderBy("sales_date"))  # equal times included
    balance = taken.withColumn("_until", until).where(returned).join(before, [*pair, "day"])
    return balance.where(F.col("_before") + F.col("_until") < 0).select("sales_id") \
        .union(sales.where(returned & ~complete).select("sales_id"))


def suspicious_sales(priced: DataFrame, employees: DataFrame, factor: float = 1.5) -> DataFrame:
    """Sales worth a fraud check, with a flag per reason: an unusual amount, more units
    returned than bought, or a seller who is unknown or was not yet employed."""
    staff = employees.select(F.col("employee_id").alias("salesperson_id"), "hire_date", F.lit(True).alias("_known"))
    excess = excess_returns(priced).select("sales_id", F.lit(True).alias("_excess"))
    early = F.coalesce(F.col("sales_date") < F.col("hire_date"), F.lit(False))
    flagged = priced.withColumn("unusual_amount", outlier_flag(priced, factor) == 1) \
        .join(staff, "salesperson_id", "left").join(excess, "sales_id", "left")
    return flagged.select("sales_id", "salesperson_id", "customer_id", "amount", "unusual_amount",
                          F.coalesce("_excess", F.lit(False)).alias("excess_return"),
                          (F.col("_known").isNull() | early).alias("seller_not_employed")) \
        .where("unusual_amount OR excess_return OR seller_not_employed")


# ------------------------------------------------------------- reference SQL

_BOUNDS = PRICED + """,
q AS (SELECT CAST(quantile_cont(CAST(amount AS DOUBLE), 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(CAST(amount AS DOUBLE), 0.75) AS DOUBLE) AS q3 FROM priced),
bounds AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound,
                  q3 + 1.5 * (q3 - q1) AS upper_bound FROM q),
flagged AS (SELECT p.sales_id, p.amount,
                   CAST(CASE WHEN p.amount < b.lower_bound OR p.amount > b.upper_bound THEN 1 ELSE 0 END AS INTEGER)
                   AS is_outlier
            FROM priced p, bounds b)"""

IQR_BOUNDS_SQL = "WITH " + _BOUNDS + "\nSELECT * FROM bounds"

FLAG_OUTLIERS_SQL = "WITH " + _BOUNDS + "\nSELECT * FROM flagged"

OUTLIER_SUMMARY_SQL = "WITH " + _BOUNDS + """
SELECT count(*) AS sales, CAST(sum(is_outlier) AS BIGINT) AS outliers, count(*) - sum(is_outlier) AS normal,
       sum(is_outlier) * 100.0 / count(*) AS outlier_pct, (count(*) - sum(is_outlier)) * 100.0 / count(*) AS normal_pct
FROM flagged"""

OUTLIER_SAMPLE_SQL = "WITH " + _BOUNDS + """
SELECT f.sales_id, p.quantity, p.price, p.discount, p.amount, f.is_outlier
FROM flagged f JOIN priced p USING (sales_id) WHERE f.is_outlier = 1 ORDER BY f.sales_id LIMIT 5"""

OUTLIER_BOX_STATS_SQL = "WITH " + _BOUNDS + """,
g AS (SELECT is_outlier, count(*) AS n,
             quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3
      FROM flagged WHERE amount IS NOT NULL GROUP BY 1)
SELECT g.is_outlier, g.n, g.q1, g.median, g.q3,
       min(CAST(f.amount AS DOUBLE)) FILTER (CAST(f.amount AS DOUBLE) >= g.q1 - 1.5 * (g.q3 - g.q1)) AS lower_whisker,
       max(CAST(f.amount AS DOUBLE)) FILTER (CAST(f.amount AS DOUBLE) <= g.q3 + 1.5 * (g.q3 - g.q1)) AS upper_whisker,
       count(*) FILTER (CAST(f.amount AS DOUBLE) < g.q1 - 1.5 * (g.q3 - g.q1)
                        OR CAST(f.amount AS DOUBLE) > g.q3 + 1.5 * (g.q3 - g.q1)) AS beyond
FROM g JOIN flagged f ON f.is_outlier = g.is_outlier AND f.amount IS NOT NULL
GROUP BY g.is_outlier, g.n, g.q1, g.median, g.q3"""

EXACT_QUANTILES_SQL = "WITH " + PRICED + """
SELECT unnest([0.05, 0.25, 0.5, 0.75, 0.95]) AS prob,
       unnest(quantile_cont(CAST(amount AS DOUBLE), [0.05, 0.25, 0.5, 0.75, 0.95])) AS quantile
FROM priced"""

SUSPICIOUS_SALES_SQL = "WITH " + _BOUNDS + """,
balance AS (SELECT sales_id, sum(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY sales_date) AS held
            FROM priced WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND sales_date IS NOT NULL),
marked AS (
  SELECT p.sales_id, p.salesperson_id, p.customer_id, p.amount, f.is_outlier = 1 AS unusual_amount,
         coalesce(p.quantity < 0 AND (b.sales_id IS NULL OR b.held < 0), false) AS excess_return,
         e.employee_id IS NULL OR coalesce(p.sales_date < e.hire_date, false) AS seller_not_employed
  FROM priced p JOIN flagged f USING (sales_id) LEFT JOIN balance b USING (sales_id)
  LEFT JOIN sales_staff e ON e.employee_id = p.salesperson_id)
SELECT * FROM marked WHERE unusual_amount OR excess_return OR seller_not_employed"""
