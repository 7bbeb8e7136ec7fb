"""Further revenue breakdowns: the weekly busy-hour grid, revenue by the buyer's
city, return rates per product and sellers ranked by revenue.

Each one aggregates the priced fact first (map-side partial aggregation keeps hot
products, sellers and customers cheap) and joins dimensions to the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.expressions import (AMOUNT_TYPE, day_of_week, full_name, hour_of_day,
                                             hundredths_to_pct, percent_hundredths)
from salescope.plans.reference_sql import PRICED, SALES, hundredths


def _revenue(column: str = "amount"):
    return F.coalesce(F.sum(column), F.lit(0)).cast(AMOUNT_TYPE)


def weekday_hour_revenue(priced: DataFrame) -> DataFrame:
    """Revenue and sales per (day_of_week, hour) cell of dated sales: a weekly heat map."""
    return priced.where(F.col("sales_date").isNotNull()).groupBy(
        day_of_week("sales_date").alias("day_of_week"), hour_of_day("sales_date").alias("hour")).agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).alias("sales"))


def revenue_by_city(priced: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Revenue, sales and buying customers per city (and its country) of the buyer.

    Sales are summed per customer before the customer table is joined, so the join
    sees one row per buying customer rather than one per sale. Sales of unknown
    customers, or customers without a known city, form the NULL city.
    """
    per_customer = priced.groupBy("customer_id").agg(
        F.sum("amount").alias("_revenue"), F.count(F.lit(1)).alias("_sales"))
    located = per_customer.join(customers.select("customer_id", F.col("city_id").alias("_city")),
                                "customer_id", "left") \
        .join(cities.select("city_id", "country_id"), F.col("_city") == F.col("city_id"), "left")
    return located.groupBy("city_id", "country_id").agg(
        _revenue("_revenue").alias("revenue"), F.sum("_sales").alias("sales"),
        F.count("customer_id").alias("customers"))


def return_rate_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product with sales: sales, returns (quantity <= 0), units returned
    and the share of its sales that are returns, in percent rounded to 2 decimals."""
    per_product = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("quantity") <= 0).alias("returns"),
        F.coalesce(F.sum(F.when(F.col("quantity") <= 0, -F.col("quantity"))), F.lit(0)).alias("returned_units"))
    return per_product.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "sales", "returns", "returned_units",
        hundredths_to_pct(percent_hundredths("returns", "sales")).alias("return_pct"))


def seller_revenue_ranking(priced: DataFrame, employees: DataFrame) -> DataFrame:
    """Known sellers ranked by revenue (ties share a rank), with units, their share of
    all revenue (known sellers or not) and their name."""
    per_seller = priced.groupBy("salesperson_id").agg(
        F.sum("amount").alias("_revenue"), F.sum("quantity").alias("units"))
    total = priced.select(_revenue()).scalar()
    staff = employees.select(F.col("employee_id").alias("salesperson_id"),
                             full_name("first_name", "last_name").alias("seller_name"))
    known = per_seller.join(staff, "salesperson_id") \
        .withColumn("revenue", F.coalesce("_revenue", F.lit(0)).cast(AMOUNT_TYPE))
    share = F.when(total != 0, F.col("revenue").cast("double") * 100.0 / total.cast("double"))
    return known.select(
        "salesperson_id", "seller_name", "revenue", "units", share.alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"))


def category_month_revenue(priced: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, units and sales per category and calendar month of dated sales.

    Summed per (product, month) first; only that summary meets the catalogue.
    Sales of unknown products or categories form the NULL category.
    """
    per_product = priced.where(F.col("sales_date").isNotNull()).groupBy(
        "product_id", F.trunc(F.to_date("sales_date"), "month").alias("month")).agg(
        F.sum("amount").alias("_revenue"), F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_sales"))
    named = per_product.join(products.select("product_id", F.col("category_id").alias("_cat")), "product_id", "left") \
        .join(categories.select("category_id", "category_name"), F.col("_cat") == F.col("category_id"), "left")
    return named.groupBy("category_id", "category_name", "month").agg(
        _revenue("_revenue").alias("revenue"), F.sum("_units").alias("units"), F.sum("_sales").alias("sales"))


def customer_repeat_rate(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold catalogue product: distinct buyers, buyers with two or more sales of it,
    and their share in percent (2 decimals, half away from zero)."""
    per_buyer = sales.where(F.col("product_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per_product = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_n") >= 2).alias("repeat_buyers"))
    return per_product.join(products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "buyers", "repeat_buyers",
        hundredths_to_pct(percent_hundredths("repeat_buyers", "buyers")).alias("repeat_pct"))


def discount_effect(priced: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales, units and revenue per category and discount level.

    Summed per (product, discount) first. Sales without a known product and category form
    the NULL category, and those without a discount a level of their own.
    """
    per_product = priced.groupBy("product_id", "discount").agg(
        F.sum("amount").alias("_revenue"), F.sum("quantity").alias("_units"), F.count("quantity").alias("_counted"),
        F.count(F.lit(1)).alias("_sales"))
    named = per_product.join(products.select("product_id", F.col("category_id").alias("_cat")), "product_id", "left") \
        .join(categories.select("category_id", "category_name"), F.col("_cat") == F.col("category_id"), "left")
    units = F.sum("_units")
    return named.groupBy("category_id", "category_name", "discount").agg(
        F.sum("_sales").alias("sales"), F.coalesce(units, F.lit(0)).alias("units"),
        F.try_divide(units, F.sum("_counted")).alias("units_per_sale"), _revenue("_revenue").alias("revenue"))


# ------------------------------------------------------------- reference SQL

WEEKDAY_HOUR_REVENUE_SQL = "WITH " + PRICED + """
SELECT CAST(isodow(sales_date) - 1 AS INTEGER) AS day_of_week, CAST(hour(sales_date) AS INTEGER) AS hour,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue, count(*) AS sales
FROM priced WHERE sales_date IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_CITY_SQL = "WITH " + PRICED + """
SELECT ci.city_id, ci.country_id, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,6)) AS revenue, count(*) AS sales,
       count(DISTINCT p.customer_id) AS customers
FROM priced p LEFT JOIN customer_accounts a ON a.customer_id = p.customer_id
LEFT JOIN cities ci ON ci.city_id = a.city_id
GROUP BY 1, 2"""

RETURN_RATE_BY_PRODUCT_SQL = "WITH " + SALES + """,
r AS (SELECT product_id, count(*) AS sales, count(*) FILTER (quantity <= 0) AS returns,
             CAST(coalesce(sum(-quantity) FILTER (quantity <= 0), 0) AS BIGINT) AS returned_units
      FROM sales WHERE product_id IS NOT NULL GROUP BY 1)
SELECT r.product_id, p.product_name, r.sales, r.returns, r.returned_units,
       """ + hundredths("r.returns", "r.sales") + """ / 100.0 AS return_pct
FROM r JOIN product_catalog p USING (product_id)"""

SELLER_REVENUE_RANKING_SQL = "WITH " + PRICED + """,
s AS (SELECT salesperson_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS revenue,
             CAST(sum(quantity) AS BIGINT) AS units FROM priced GROUP BY 1),
t AS (SELECT coalesce(sum(amount), 0) AS total FROM priced)
SELECT s.salesperson_id, e.first_name || ' ' || e.last_name AS seller_name, s.revenue, s.units,
       CASE WHEN t.total <> 0 THEN CAST(s.revenue AS DOUBLE) * 100 / CAST(t.total AS DOUBLE) END AS revenue_share_pct,
       CAST(rank() OVER (ORDER BY s.revenue DESC) AS INTEGER) AS revenue_rank
FROM s JOIN sales_staff e ON e.employee_id = s.salesperson_id, t"""

CATEGORY_MONTH_REVENUE_SQL = "WITH " + PRICED + """
SELECT c.category_id, c.category_name, CAST(date_trunc('month', p.sales_date) AS DATE) AS month,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,6)) AS revenue, CAST(sum(p.quantity) AS BIGINT) AS units,
       count(*) AS sales
FROM priced p LEFT JOIN product_catalog k ON k.product_id = p.product_id
LEFT JOIN product_categories c ON c.category_id = k.category_id
WHERE p.sales_date IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_REPEAT_RATE_SQL = "WITH " + SALES + """,
b AS (SELECT product_id, customer_id, count(*) AS n FROM sales
      WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT product_id, count(*) AS buyers, count(*) FILTER (n >= 2) AS repeat_buyers FROM b GROUP BY 1)
SELECT r.product_id, p.product_name, r.buyers, r.repeat_buyers,
       """ + hundredths("r.repeat_buyers", "r.buyers") + """ / 100.0 AS repeat_pct
FROM r JOIN product_catalog p USING (product_id)"""

DISCOUNT_EFFECT_SQL = "WITH " + PRICED + """
SELECT c.category_id, c.category_name, p.discount, count(*) AS sales, CAST(coalesce(sum(p.quantity), 0) AS BIGINT) AS units,
       CAST(avg(p.quantity) AS DOUBLE) AS units_per_sale, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(38,6)) AS revenue
FROM priced p LEFT JOIN product_catalog k ON k.product_id = p.product_id
LEFT JOIN product_categories c ON c.category_id = k.category_id
GROUP BY 1, 2, 3"""
