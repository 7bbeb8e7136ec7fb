import pytest

from salescope import jobs
from salescope.plans import rankings
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.top_products, rankings.TOP_PRODUCTS_SQL),
    (jobs.top_seller_per_product, rankings.TOP_SELLER_PER_PRODUCT_SQL),
    (jobs.seller_share_ranking, rankings.SELLER_SHARE_RANKING_SQL),
    (jobs.seller_concentration, rankings.SELLER_CONCENTRATION_SQL),
    (jobs.product_unique_customers, rankings.PRODUCT_UNIQUE_CUSTOMERS_SQL),
    (jobs.customer_reach, rankings.CUSTOMER_REACH_SQL),
    (jobs.category_share, rankings.CATEGORY_SHARE_SQL),
    (jobs.top_products_with_category, rankings.TOP_PRODUCTS_WITH_CATEGORY_SQL),
    (jobs.category_product_ranking, rankings.CATEGORY_PRODUCT_RANKING_SQL),
    (jobs.top_products_category_rank, rankings.TOP_PRODUCTS_CATEGORY_RANK_SQL),
    (jobs.seller_product_units, rankings.SELLER_PRODUCT_UNITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_top_products_order_and_ties(spark):
    # Products 1 and 2 tie on units; the lower id comes first.
    sales = spark.createDataFrame(
        [(1, 1, 10), (2, 2, 10), (3, 3, 7), (4, 99, 50), (5, None, 80)],
        "sales_id long, product_id long, quantity long")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "product_id long, product_name string")
    rows = rankings.top_products(sales, products, 2).collect()
    assert [(r.product_id, r.total_units) for r in rows] == [(1, 10), (2, 10)]


def test_share_labels_and_threshold(spark):
    from salescope.functions.expressions import hundredths_label, hundredths_to_pct, percent_hundredths
    df = spark.createDataFrame([(143, 1000), (10004, 100000), (1, 0), (725, 10000), (-1, 8)], "p long, w long")
    h = percent_hundredths("p", "w")
    rows = df.select(hundredths_label(h).alias("l"), (hundredths_to_pct(h) > 10).alias("x")).collect()
    assert [r.l for r in rows] == ["14.3%", "10.0%", None, "7.25%", "-12.5%"]
    assert [r.x for r in rows] == [True, False, None, False, False]
