"""Reports on a handful of made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from salescope.operators.profiling import group_stability
from salescope.plans import features, rankings


@pytest.fixture(scope="module")
def shop(spark):
    """Sales, products, categories and employees. Products 2 and 3 tie; seller 9 is unknown."""
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, 6), (2, 1, 2, 2, 4), (3, 2, 1, 1, 5), (4, 3, 2, 3, 5), (5, 4, 9, None, 3)],
        "sales_id long, product_id long, salesperson_id long, customer_id long, quantity long")
    products = spark.createDataFrame([(1, "green", 1), (2, "black", 1), (3, "white", 1), (4, "kettle", 2)],
                                     "product_id long, product_name string, category_id long")
    categories = spark.createDataFrame([(1, "tea"), (2, "tools")], "category_id long, category_name string")
    employees = spark.createDataFrame([(1, "Ana", "Ruiz"), (2, "Bo", "Lund")],
                                      "employee_id long, first_name string, last_name string")
    return sales, products, categories, employees


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_leading_sellers(shop):
    sales, products, _, employees = shop
    assert _rows(rankings.top_seller_per_product(sales, products, employees, 2),
                 "product_id", "seller_name", "seller_units") == [(1, "Ana Ruiz", 6), (2, "Ana Ruiz", 5)]
    assert _rows(rankings.seller_share_ranking(sales, products, employees, 2),
                 "product_id", "seller_rank", "salesperson_id", "share_pct") == [
        (1, 1, 1, 60.0), (1, 2, 2, 40.0), (2, 1, 1, 100.0)]


def test_categories(shop):
    sales, products, categories, _ = shop
    assert _rows(rankings.category_share(sales, products, categories, 2),
                 "product_id", "category_name", "category_units", "share_label", "category_rank") == [
        (1, "tea", 20, "50.0%", 1), (2, "tea", 20, "25.0%", 2)]
    assert _rows(rankings.category_product_ranking(sales, products, categories, 2),
                 "product_id", "category_rank", "products_in_category") == [(1, 1, 3), (2, 2, 3), (3, 2, 3)]


def test_ranking_report(shop):
    sales, products, categories, employees = shop
    report = rankings.ranking_report(sales, products, categories, employees, k=2, threshold_pct=60.0)
    assert _rows(report, "product_id", "total_units", "seller_name", "seller_share_label", "exceeds_threshold",
                 "unique_customers", "total_customers", "reach_label", "category_share_label", "category_rank") == [
        (1, 10, "Ana Ruiz", "60.0%", False, 2, 3, "66.67%", "50.0%", 1),
        (2, 5, "Ana Ruiz", "100.0%", True, 1, 3, "33.33%", "25.0%", 2)]


def test_means_by_gender_round_ties_to_even(spark):
    rows = [("F", 30, 0), ("F", 30, 0), ("F", 30, 0), ("F", 31, 3), (None, 90, 90)]
    stats = features.employee_stats_by_gender(
        spark.createDataFrame(rows, "gender string, age_at_hire long, experience_at_sale long")).collect()
    assert [(r.gender, r.sales, float(r.mean_age_at_hire), float(r.mean_experience_at_sale)) for r in stats] == [
        ("F", 4, 30.2, 0.8)]


def test_group_stability(spark):
    rows = spark.createDataFrame([("a", 10.0), ("a", 10.0), ("b", 18.0), ("b", 22.0)], "day string, amount double")
    a, b = group_stability(rows, "day", "amount").orderBy("day").collect()
    assert (a.cv_pct, a.band, a.ratio_to_lowest, a.is_lowest_mean, a.is_steadiest) == (0.0, "low", 1.0, True, True)
    assert (b.band, b.ratio_to_lowest, b.is_lowest_mean, b.is_steadiest) == ("high", 2.0, False, False)
    assert b.cv_pct == pytest.approx(100 * 8 ** 0.5 / 20)
