"""Ranking reports: top products by units, their sellers, customer reach and
category standing.

"Top" always means by units sold. Every report starts from one aggregate of the
fact table by product and seller (partial aggregation before the shuffle, so a hot
product costs no more than a cold one); product totals, seller rankings and
shares are derived from that small summary and the fixed-size dimensions. Top-k
results hold at most ``k`` rows and are broadcast to the second pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import (full_name, hundredths_label, hundredths_to_pct,
                                             percent_hundredths)
from salescope.operators.windows import first_per_group
from salescope.plans.reference_sql import SALES, hundredths, label
from salescope.session import stage


def seller_units_summary(sales: DataFrame) -> DataFrame:
    """Units per (product_id, salesperson_id), NULL seller included as its own group."""
    return sales.where(F.col("product_id").isNotNull()) \
        .groupBy("product_id", "salesperson_id").agg(F.sum("quantity").alias("units"))


def product_units(sales: DataFrame) -> DataFrame:
    """Units per non-NULL product: ``product_id, total_units``."""
    return sales.where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.sum("quantity").alias("total_units"))


def _top(units: DataFrame, products: DataFrame, k: int, *more: str) -> DataFrame:
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    return units.join(products.select("product_id", "product_name"), "product_id") \
        .orderBy(F.desc("total_units"), F.asc("product_id")).limit(k) \
        .select("product_id", "product_name", "total_units", *more)


def top_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k catalogue products with most units: ``product_id, product_name, total_units``.

    Units are summed before the join, so the fact never meets the catalogue row by row.
    Ties go to the lower product id.
    """
    return _top(product_units(sales), products, k)


def seller_product_units(sales: DataFrame) -> DataFrame:
    """Units, sales and distinct customers for every (product, seller) pair that occurs."""
    return sales.where(F.col("product_id").isNotNull() & F.col("salesperson_id").isNotNull()) \
        .groupBy("product_id", "salesperson_id").agg(
            F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("sales"),
            F.count_distinct("customer_id").alias("customers"))


def _top_with_sellers(sales: DataFrame, products: DataFrame, employees: DataFrame, k: int) -> DataFrame:
    """Top-k products joined to every known seller of them, with seller units."""
    summary = seller_units_summary(sales)
    totals = summary.groupBy("product_id").agg(F.sum("units").alias("total_units"))
    top = _top(totals, products, k)
    staff = employees.select(F.col("employee_id").alias("salesperson_id"),
                             full_name("first_name", "last_name").alias("seller_name"))
    return summary.join(top, "product_id").join(staff, "salesperson_id") \
        .select("product_id", "product_name", "total_units", "salesperson_id", "seller_name",
                F.col("units").alias("seller_units"))


def top_seller_per_product(sales: DataFrame, products: DataFrame, employees: DataFrame,
                           k: int = 5) -> DataFrame:
    """For each top-k product, the known seller with most units (lowest id on a tie)."""
    rows = _top_with_sellers(sales, products, employees, k)
    return first_per_group(rows, ["product_id"], [F.desc("seller_units"), F.asc("salesperson_id")])


def seller_share_ranking(sales: DataFrame, products: DataFrame, employees: DataFrame,
                         k: int = 5) -> DataFrame:
    """Every known seller of each top-k product with their share of its units and rank.

    The share is rounded half away from zero to 2 decimals from the exact ratio; the
    rank orders the unrounded share (seller units over the same total), then seller id.
    """
    rows = _top_with_sellers(sales, products, employees, k)
    hundredths = percent_hundredths("seller_units", "total_units")
    # Within one product the total is shared, so the exact share orders like the
    # seller's units; a negative total reverses that order.
    exact_share = F.when(F.col("total_units") > 0, F.col("seller_units")) \
        .when(F.col("total_units") < 0, -F.col("seller_units"))
    w = Window.partitionBy("product_id").orderBy(F.desc_nulls_last(exact_share), F.asc("salesperson_id"))
    return rows.select("*", hundredths_to_pct(hundredths).alias("share_pct"),
                       F.row_number().over(w).alias("seller_rank"))


def seller_concentration(sales: DataFrame, products: DataFrame, employees: DataFrame,
                         k: int = 5, threshold_pct: float = 10.0) -> DataFrame:
    """Whether each top-k product's leading seller holds more than ``threshold_pct``
    of its units, tested on the rounded share."""
    ranked = seller_share_ranking(sales, products, employees, k).where(F.col("seller_rank") == 1)
    hundredths = percent_hundredths("seller_units", "total_units")
    return ranked.select("product_id", "product_name", "total_units", "salesperson_id", "seller_name",
                         "seller_units", hundredths_label(hundredths).alias("share_label"),
                         (F.col("share_pct") > F.lit(float(threshold_pct))).alias("exceeds_threshold"))


def _buyers(sales: DataFrame) -> DataFrame:
    """Units per (product_id, customer_id) pair; a NULL product or customer forms pairs too."""
    return sales.groupBy("product_id", "customer_id").agg(F.sum("quantity").alias("units"))


def _top_with_customers(buyers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The top-k products with their distinct non-NULL customers, from :func:`_buyers` pairs."""
    per_product = buyers.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("units").alias("total_units"), F.count("customer_id").alias("unique_customers"))
    return _top(per_product, products, k, "unique_customers").drop("total_units")


def product_unique_customers(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Distinct non-NULL customers of each top-k product.

    Units and customers both come from one aggregate by product and customer, so the
    fact is read once and a hot product is spread over its customers.
    """
    return _top_with_customers(_buyers(sales), products, k)


def customer_reach(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Share of all buying customers reached by each top-k product."""
    buyers = stage(_buyers(sales), "buyers")
    total = buyers.select(F.count_distinct("customer_id")).scalar()
    hundredths = percent_hundredths("unique_customers", "total_customers")
    return _top_with_customers(buyers, products, k).withColumn("total_customers", total).select(
        "product_id", "product_name", "unique_customers", "total_customers",
        hundredths_to_pct(hundredths).alias("reach_pct"), hundredths_label(hundredths).alias("reach_label"))


def _sold_catalogue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units of every catalogue product with at least one sale, with its category id."""
    return product_units(sales).join(products.select("product_id", "product_name", "category_id"),
                                     "product_id")


def category_share(sales: DataFrame, products: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """Each top-k product's category, the category's units, its share and rank there.

    The top products are chosen first; one whose category is unknown then has no row.
    Category totals and ranks cover every sold product of the category; they are
    computed on the per-product summary, never on fact rows.
    """
    sold = _sold_catalogue(sales, products)
    in_category = Window.partitionBy("category_id")
    ranked = sold.select("product_id", "category_id",
                         F.sum("total_units").over(in_category).alias("category_units"),
                         F.rank().over(in_category.orderBy(F.desc("total_units"))).alias("category_rank"))
    top = _top(sold.select("product_id", "total_units"), products, k)
    hundredths = percent_hundredths("total_units", "category_units")
    return top.join(ranked, "product_id").join(categories, "category_id").select(
        "product_id", "product_name", "total_units", "category_name", "category_units",
        hundredths_label(hundredths).alias("share_label"), "category_rank")


def _candidates(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sold catalogue products of a known category, with units and category name."""
    return _sold_catalogue(sales, products).join(categories, "category_id")


def top_products_with_category(sales: DataFrame, products: DataFrame, categories: DataFrame,
                               k: int = 10) -> DataFrame:
    """The k products with most units among products of a known category."""
    return _candidates(sales, products, categories) \
        .orderBy(F.desc("total_units"), F.asc("product_id")).limit(k) \
        .select("product_id", "product_name", "category_id", "category_name", "total_units")


def _ranked_candidates(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    in_category = Window.partitionBy("category_id")
    return _candidates(sales, products, categories).select(
        "*", F.rank().over(in_category.orderBy(F.desc("total_units"))).alias("category_rank"),
        F.count(F.lit(1)).over(in_category).alias("products_in_category"))


def category_product_ranking(sales: DataFrame, products: DataFrame, categories: DataFrame,
                             k: int = 10) -> DataFrame:
    """Every sold product of each category that holds a top-k product, ranked within
    its category by units (ties share a rank).

    A semi-join on the categories replaces joining the top products on category,
    which would repeat products once per top product of the same category.
    """
    ranked = _ranked_candidates(sales, products, categories)
    top = top_products_with_category(sales, products, categories, k)
    return ranked.join(top.select("category_id"), "category_id", "left_semi").select(
        "product_id", "product_name", "category_id", "category_name", "category_rank",
        "products_in_category")


def top_products_category_rank(sales: DataFrame, products: DataFrame, categories: DataFrame,
                               k: int = 10) -> DataFrame:
    """The top-k products of a known category with their rank among the category's
    sold products and the number of those products."""
    ranked = _ranked_candidates(sales, products, categories)
    top = top_products_with_category(sales, products, categories, k)
    return top.join(ranked.select("product_id", "category_rank", "products_in_category"), "product_id") \
        .select("product_id", "product_name", "category_id", "category_name", "total_units",
                "category_rank", "products_in_category")


def ranking_report(sales: DataFrame, products: DataFrame, categories: DataFrame, employees: DataFrame,
                   k: int = 5, threshold_pct: float = 10.0) -> DataFrame:
    """The ranking script as one report, one row per top-k product.

    Combines the leading seller and whether their share passes ``threshold_pct``,
    the customer reach, and the category share and rank. The sales are staged once
    (deduplicated, pruned to the four columns the reports read, written as a table
    in the checkpoint folder). All parts but the reach then work on units per product and
    seller, a table that doesn't grow with the sales.
    """
    staged = stage(sales.select("product_id", "salesperson_id", "customer_id", "quantity"), "ranking_sales")
    units = stage(seller_units_summary(staged).withColumnRenamed("units", "quantity"), "seller_units")
    sellers = seller_concentration(units, products, employees, k, threshold_pct).select(
        "product_id", "salesperson_id", "seller_name", "seller_units",
        F.col("share_label").alias("seller_share_label"), "exceeds_threshold")
    reach = customer_reach(staged, products, k).select("product_id", "unique_customers",
                                                        "total_customers", "reach_label")
    category = category_share(units, products, categories, k).select(
        "product_id", "category_name", "category_units",
        F.col("share_label").alias("category_share_label"), "category_rank")
    return top_products(units, products, k) \
        .join(sellers, "product_id", "left").join(reach, "product_id", "left") \
        .join(category, "product_id", "left")


# ------------------------------------------------------------- reference SQL

_UNITS = SALES + """,
units AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units
          FROM sales WHERE product_id IS NOT NULL GROUP BY product_id)"""

_TOP5 = _UNITS + """,
top AS (SELECT u.product_id, p.product_name, u.total_units
        FROM units u JOIN product_catalog p USING (product_id)
        ORDER BY u.total_units DESC, u.product_id LIMIT 5)"""

TOP_PRODUCTS_SQL = "WITH " + _TOP5 + "\nSELECT * FROM top"

_SELLERS = _TOP5 + """,
seller_units AS (
  SELECT t.product_id, t.product_name, t.total_units, s.salesperson_id,
         e.first_name || ' ' || e.last_name AS seller_name, CAST(sum(s.quantity) AS BIGINT) AS seller_units
  FROM top t JOIN sales s USING (product_id) JOIN sales_staff e ON e.employee_id = s.salesperson_id
  GROUP BY ALL),
ranked AS (
  SELECT *, """ + hundredths("seller_units", "total_units") + """ AS h,
         CAST(row_number() OVER (PARTITION BY product_id ORDER BY
              CASE WHEN total_units <> 0 THEN seller_units / total_units END DESC NULLS LAST,
              salesperson_id) AS INTEGER) AS seller_rank
  FROM seller_units)"""

TOP_SELLER_PER_PRODUCT_SQL = "WITH " + _SELLERS + """
SELECT t.product_id, t.product_name, t.total_units, w.salesperson_id, w.seller_name, w.seller_units
FROM top t JOIN (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seller_units DESC,
                 salesperson_id) AS rn FROM seller_units) w ON w.product_id = t.product_id AND w.rn = 1"""

SELLER_SHARE_RANKING_SQL = "WITH " + _SELLERS + """
SELECT product_id, product_name, total_units, salesperson_id, seller_name, seller_units,
       h / 100.0 AS share_pct, seller_rank FROM ranked"""

SELLER_CONCENTRATION_SQL = "WITH " + _SELLERS + """
SELECT product_id, product_name, total_units, salesperson_id, seller_name, seller_units,
       """ + label("h") + """ AS share_label, h / 100.0 > 10 AS exceeds_threshold
FROM ranked WHERE seller_rank = 1"""

_REACH = _TOP5 + """,
reach AS (
  SELECT t.product_id, t.product_name,
         (SELECT count(DISTINCT customer_id) FROM sales s WHERE s.product_id = t.product_id) AS unique_customers
  FROM top t)"""

PRODUCT_UNIQUE_CUSTOMERS_SQL = "WITH " + _REACH + "\nSELECT * FROM reach"

CUSTOMER_REACH_SQL = "WITH " + _REACH + """,
tot AS (SELECT count(DISTINCT customer_id) AS total_customers FROM sales),
h AS (SELECT r.*, tot.total_customers, """ + hundredths("unique_customers", "total_customers") + """ AS h
      FROM reach r, tot)
SELECT product_id, product_name, unique_customers, total_customers, h / 100.0 AS reach_pct,
       """ + label("h") + """ AS reach_label FROM h"""

CATEGORY_SHARE_SQL = "WITH " + _TOP5 + """,
sold AS (SELECT u.product_id, u.total_units, p.category_id FROM units u JOIN product_catalog p USING (product_id)),
cat AS (SELECT category_id, CAST(sum(total_units) AS BIGINT) AS category_units FROM sold GROUP BY 1),
r AS (SELECT t.product_id, t.product_name, t.total_units, c.category_name, cat.category_units,
             """ + hundredths("t.total_units", "cat.category_units") + """ AS h,
             CAST(1 + (SELECT count(*) FROM sold o WHERE o.category_id = s.category_id
                       AND o.total_units > t.total_units) AS INTEGER) AS category_rank
      FROM top t JOIN sold s USING (product_id) JOIN product_categories c ON c.category_id = s.category_id
      JOIN cat ON cat.category_id = s.category_id)
SELECT product_id, product_name, total_units, category_name, category_units, """ + label("h") + """ AS share_label,
       category_rank FROM r"""

_CANDIDATES = _UNITS + """,
cand AS (SELECT u.product_id, p.product_name, p.category_id, c.category_name, u.total_units
         FROM units u JOIN product_catalog p USING (product_id) JOIN product_categories c USING (category_id)),
top10 AS (SELECT * FROM cand ORDER BY total_units DESC, product_id LIMIT 10),
ranked AS (SELECT cand.*,
                  CAST(rank() OVER (PARTITION BY category_id ORDER BY total_units DESC) AS INTEGER) AS category_rank,
                  count(*) OVER (PARTITION BY category_id) AS products_in_category FROM cand)"""

TOP_PRODUCTS_WITH_CATEGORY_SQL = "WITH " + _CANDIDATES + "\nSELECT * FROM top10"

CATEGORY_PRODUCT_RANKING_SQL = "WITH " + _CANDIDATES + """
SELECT product_id, product_name, category_id, category_name, category_rank, products_in_category
FROM ranked WHERE category_id IN (SELECT category_id FROM top10)"""

TOP_PRODUCTS_CATEGORY_RANK_SQL = "WITH " + _CANDIDATES + """
SELECT t.*, r.category_rank, r.products_in_category FROM top10 t JOIN ranked r USING (product_id)"""

SELLER_PRODUCT_UNITS_SQL = "WITH " + SALES + """
SELECT product_id, salesperson_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sales,
       count(DISTINCT customer_id) AS customers
FROM sales WHERE product_id IS NOT NULL AND salesperson_id IS NOT NULL GROUP BY 1, 2"""
