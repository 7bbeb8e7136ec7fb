"""Customer, discount, fraud and demand reports against reference SQL and hand-made cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.operators.quantiles import scores_by_rank
from salescope.plans import breakdowns, customers, features, forecast, outliers
from salescope.sources.tables import SALES_SCHEMA
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    (jobs.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (jobs.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.discount_effect, breakdowns.DISCOUNT_EFFECT_SQL),
    (jobs.suspicious_sales, outliers.SUSPICIOUS_SALES_SQL),
    (jobs.target_encoding_summary, features.TARGET_ENCODING_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def _sale(n, customer=1, product=1, quantity=1, day=1, hour=12):
    return (n, 1, customer, product, quantity, Decimal("0.00"), None, dt.datetime(2018, 3, day, hour), None)


@pytest.mark.parametrize("n", [1, 3, 5, 11, 40])
def test_scores_equal_a_plain_ranking(spark, n):
    values = [(i * i) % 7 for i in range(n)]
    rows = scores_by_rank(spark.createDataFrame([(v,) for v in values], "v long"), ["v"]).collect()
    assert sorted(map(tuple, rows)) == sorted((v, 1 + 5 * sum(o < v for o in values) // n) for v in values)


def test_one_basket_of_very_many_products(spark):
    sales = spark.range(1, 1501).select(*[F.lit(v).cast(f.dataType).alias(f.name) if f.name != "product_id"
                                          else F.col("id").alias("product_id")
                                          for f, v in zip(SALES_SCHEMA, _sale(1))])
    pairs = customers.products_bought_together(sales, spark.createDataFrame([], "product_id long, product_name string"))
    assert pairs.agg(F.count("*"), F.min("lift"), F.max("baskets")).first() == (1500 * 1499 // 2, 1.0, 1)


def test_returns_beyond_what_was_bought(spark):
    rows = [_sale(1, quantity=3, day=1), _sale(2, quantity=-2, day=2), _sale(3, quantity=-2, day=3), _sale(4, quantity=9, day=4),
            _sale(5, customer=2, quantity=-1, hour=9), _sale(6, customer=2, quantity=1, hour=9), _sale(7, customer=None, quantity=-1)]
    found = outliers.excess_returns(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert sorted(r.sales_id for r in found) == [3, 7]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_repetition(spark, scale):
    rows = jobs.demand_forecast(spark, data_dir(scale)).collect()
    last = max(r.day for r in rows if r.actual_units is not None)
    assert len(rows) == 14 * len({r.product_id for r in rows}) and min(r.forecast_units for r in rows) >= 0
    assert {r.day for r in rows} == {last + dt.timedelta(d) for d in range(-6, 8)}
    sales = spark.read.parquet(f"{data_dir(scale)}/retail_sales.parquet").dropDuplicates(["sales_id"])
    units = {(r[0], r[1]): r[2] or 0 for r in sales.groupBy("product_id", F.to_date("sales_date")).agg(F.sum("quantity")).collect()}
    tested = [r for r in rows if r.day <= last]
    assert all(r.actual_units == units.get((r.product_id, r.day), 0) for r in tested)
    week = dt.timedelta(7)
    assert sum((r.forecast_units - r.actual_units) ** 2 for r in tested) \
        <= sum((units.get((r.product_id, r.day - week), 0) - r.actual_units) ** 2 for r in tested)


def test_forecast_uses_no_sale_of_the_tested_days(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    history = [_sale(d, quantity=d % 3 + 1, day=d) for d in range(1, 25)]

    def tested(latest):
        rows = history + [_sale(90 + d, quantity=latest, day=d) for d in range(25, 32)]
        found = forecast.demand_forecast(spark.createDataFrame(rows, SALES_SCHEMA), products).collect()
        return sorted((r.product_id, r.day, r.forecast_units) for r in found if r.actual_units is not None)

    assert tested(1) == tested(5000)
    assert forecast.demand_forecast(spark.createDataFrame([], SALES_SCHEMA), products).count() == 0
