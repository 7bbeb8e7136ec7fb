"""Customer reports: value segments, weekly retention, and products bought together.

Each report sums the fact per customer (and day or week) first, so that busy customers
cost no more than others, and only those summaries are joined or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import AMOUNT_TYPE, calendar_day
from salescope.operators.quantiles import scores_by_rank
from salescope.plans.reference_sql import PRICED
from salescope.session import stage


def _revenue() -> Column:
    return F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue")


def customer_segments(priced: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Every buying customer scored from 1 to 5 by how recently, how often and for how much they bought.

    Undated sales and returns count as sales; a customer without a dated sale is the least
    recent. ``segment`` joins the three scores, so '555' is the best fifth in all of them.
    Customers without an account keep their row, without city and country.
    """
    bought = stage(priced.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(calendar_day("sales_date")).alias("last_day"), F.count(F.lit(1)).alias("sales"), _revenue()),
        "customer_totals")
    undated = F.lit(-2 ** 31)
    scored = scores_by_rank(bought.select("*", F.coalesce(F.unix_date("last_day"), undated).alias("recency"),
                                          F.col("sales").alias("frequency")), ["recency", "frequency", "revenue"])
    scores = [f"{name}_score" for name in ("recency", "frequency", "revenue")]
    return scored.join(customers.select("customer_id", "city_id"), "customer_id", "left") \
        .join(cities.select("city_id", "country_id"), "city_id", "left") \
        .select("customer_id", "city_id", "country_id", "last_day", "sales", "revenue", *scores,
                F.concat(*[F.col(s).cast("string") for s in scores]).alias("segment"))


def customer_retention(priced: DataFrame) -> DataFrame:
    """Per week of first purchase and later week: customers who came back, and what they spent.

    Weeks start on Monday. Every cohort has a row for each week up to that of the last sale.
    """
    weekly = priced.where(F.col("customer_id").isNotNull() & F.col("sales_date").isNotNull()) \
        .groupBy("customer_id", F.to_date(F.date_trunc("week", "sales_date")).alias("week")) \
        .agg(F.sum("amount").alias("amount"))
    first = F.min("week").over(Window.partitionBy("customer_id"))
    cells = stage(weekly.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("active_customers"), _revenue()), "retention_cells")
    last = cells.select(F.max("week")).scalar()
    cohorts = cells.where("week = cohort_week").select(
        "cohort_week", F.col("active_customers").alias("customers"),
        F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    active = F.coalesce("active_customers", F.lit(0))
    return cohorts.join(cells, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"), "customers",
        active.alias("active_customers"), (active / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"))


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that customers bought on the same day, and how much more often than by chance.

    A basket is the set of products of one customer and day, so its size is bounded by the
    number of products. Its pairs are made row by row and added up before they are shuffled.
    ``sales`` may hold repeated rows.
    """
    bought = sales.select("customer_id", "product_id", calendar_day("sales_date").alias("day")).dropna()
    baskets = stage(bought.groupBy("customer_id", "day").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
                    .select("items"), "baskets")
    total = baskets.select(F.count(F.lit(1))).scalar()
    # Each product is also paired with itself, which counts its baskets.
    pairs = baskets.select("items", F.posexplode("items").alias("at", "product_a")) \
        .select("product_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("product_b"))
    counts = stage(pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")), "basket_pairs")
    alone = counts.where("product_a = product_b").join(products.select(
        F.col("product_id").alias("product_a"), "product_name"), "product_a", "left")

    def described(side: str) -> DataFrame:
        return alone.select(F.col("product_a").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"),
                            F.col("baskets").alias(f"with_{side}"))

    return counts.where("product_a < product_b").join(described("a"), "product_a").join(described("b"), "product_b") \
        .select("product_a", "product_b", "name_a", "name_b", "baskets",
                (F.col("baskets") / F.col("with_a")).alias("share_of_a"),
                (F.col("baskets") / F.col("with_b")).alias("share_of_b"),
                (F.col("baskets") * total.cast("double") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))


# ------------------------------------------------------------- reference SQL

CUSTOMER_SEGMENTS_SQL = "WITH " + PRICED + """,
c AS (SELECT customer_id, CAST(max(sales_date) AS DATE) AS last_day, count(*) AS sales,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue
      FROM priced WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_day NULLS FIRST) - 1 AS wr,
             rank() OVER (ORDER BY sales) - 1 AS wf, rank() OVER (ORDER BY revenue) - 1 AS wm FROM c),
s AS (SELECT *, CAST(1 + 5 * wr // n AS INTEGER) AS recency_score, CAST(1 + 5 * wf // n AS INTEGER) AS frequency_score,
             CAST(1 + 5 * wm // n AS INTEGER) AS revenue_score FROM r)
SELECT s.customer_id, a.city_id, ci.country_id, last_day, sales, revenue, recency_score, frequency_score, revenue_score,
       concat(recency_score, frequency_score, revenue_score) AS segment
FROM s LEFT JOIN customer_accounts a USING (customer_id) LEFT JOIN cities ci ON ci.city_id = a.city_id"""

CUSTOMER_RETENTION_SQL = "WITH " + PRICED + """,
w AS (SELECT customer_id, CAST(date_trunc('week', sales_date) AS DATE) AS week, amount,
             min(CAST(date_trunc('week', sales_date) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_week
      FROM priced WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL),
k AS (SELECT cohort_week, count(DISTINCT customer_id) AS customers FROM w GROUP BY 1),
g AS (SELECT k.*, CAST(n AS INTEGER) AS week_number
      FROM k, range(0, 1 + (SELECT (max(week) - min(week)) // 7 FROM w)) AS t(n)
      WHERE cohort_week + CAST(7 * n AS INTEGER) <= (SELECT max(week) FROM w))
SELECT g.cohort_week, g.week_number, g.customers, count(DISTINCT w.customer_id) AS active_customers,
       count(DISTINCT w.customer_id) / g.customers AS retention,
       CAST(coalesce(sum(w.amount), 0) AS DECIMAL(38,6)) AS revenue
FROM g LEFT JOIN w ON w.cohort_week = g.cohort_week AND w.week = g.cohort_week + 7 * g.week_number
GROUP BY 1, 2, 3"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, CAST(sales_date AS DATE) AS day, product_id FROM retail_sales
           WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL AND product_id IS NOT NULL),
t AS (SELECT count(*) AS total FROM (SELECT DISTINCT customer_id, day FROM b)),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
ab AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
       FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.day = y.day AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, ka.product_name AS name_a, kb.product_name AS name_b, baskets, baskets / pa.n AS share_of_a,
       baskets / pb.n AS share_of_b, CAST(baskets AS DOUBLE) * total / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM ab JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
LEFT JOIN product_catalog ka ON ka.product_id = product_a LEFT JOIN product_catalog kb ON kb.product_id = product_b, t"""
