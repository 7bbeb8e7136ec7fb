import pytest

from salescope import jobs
from salescope.plans import breakdowns
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.weekday_hour_revenue, breakdowns.WEEKDAY_HOUR_REVENUE_SQL),
    (jobs.revenue_by_city, breakdowns.REVENUE_BY_CITY_SQL),
    (jobs.return_rate_by_product, breakdowns.RETURN_RATE_BY_PRODUCT_SQL),
    (jobs.seller_revenue_ranking, breakdowns.SELLER_REVENUE_RANKING_SQL),
    (jobs.category_month_revenue, breakdowns.CATEGORY_MONTH_REVENUE_SQL),
    (jobs.customer_repeat_rate, breakdowns.CUSTOMER_REPEAT_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_weekday_hour_cells_add_up_to_dated_revenue(spark):
    from pyspark.sql import functions as F
    d = data_dir("sf0.01")
    cells = jobs.weekday_hour_revenue(spark, d).agg(F.sum("revenue")).first()[0]
    daily = jobs.cumulative_revenue(spark, d).agg(F.max("running_revenue")).first()[0]
    assert cells == daily
