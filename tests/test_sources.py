"""Reading the star schema from headed CSV gives the same answers as from Parquet."""

import pytest

from salescope import jobs
from salescope.plans import periods, pricing
from salescope.sources.sinks import csv_scan, csv_sink
from salescope.sources.tables import SALES_SCHEMA, TABLE_SCHEMAS, RetailTables
from tests.conftest import assert_rows_equal, data_dir

# Made up for the test: texts that a careless export would change.
AWKWARD = [None, "", " ", "  AB12 ", "a\nb", "a\r\nb", "\r", '"', '""', 'a"b', "\\", 'a\\"b', "a,b", "\\N", "null", "\t x \t"]


@pytest.fixture(scope="module")
def csv_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv-tables"))
    parquet = RetailTables(spark, data_dir("odd"))
    for name in TABLE_SCHEMAS:
        csv_sink(parquet.raw(name), f"{folder}/{name}.csv")
    return RetailTables(spark, folder, fmt="csv")


@pytest.mark.parametrize("job", [jobs.table_profile, jobs.top_products, jobs.seller_share_ranking,
                                 jobs.employee_features, jobs.feature_table, jobs.ingest_sale_feed,
                                 jobs.feed_quality_report, jobs.append_new_sales, jobs.best_period],
                         ids=lambda j: j.__name__)
def test_csv_round_trip(spark, csv_tables, job):
    from_parquet = [tuple(r) for r in job(spark, data_dir("odd")).collect()]
    from_csv = [tuple(r) for r in job(spark, csv_tables).collect()]
    assert_rows_equal(from_csv, from_parquet)


def test_csv_stream(spark, csv_tables, work_dir):
    from_parquet = [tuple(r) for r in jobs.streaming_sale_ingest(spark, data_dir("odd"), f"{work_dir}/p").collect()]
    from_csv = [tuple(r) for r in jobs.streaming_sale_ingest(spark, csv_tables, f"{work_dir}/c").collect()]
    assert_rows_equal(from_csv, from_parquet)


def test_awkward_texts_come_back_from_csv_as_they_were(spark, work_dir):
    rows = spark.createDataFrame(list(enumerate(AWKWARD)), "n int, text string")
    csv_sink(rows, f"{work_dir}/texts")
    assert sorted(csv_scan(spark, f"{work_dir}/texts", rows.schema).collect()) == sorted(rows.collect())


def test_exported_revenue_counts_sales_with_awkward_texts(spark, work_dir):
    import datetime as dt
    from decimal import Decimal

    day = dt.datetime(2018, 3, 1, 12)
    sales = spark.createDataFrame([(i, 1, 1, 1, 2, Decimal("0.10"), None, day, text) for i, text in enumerate(AWKWARD)],
                                  SALES_SCHEMA)
    products = spark.createDataFrame([(1, Decimal("10.50"))], "product_id long, price decimal(12,4)")
    priced = pricing.priced_sales(sales, products)
    csv_sink(priced, f"{work_dir}/priced")
    stored = periods.read_priced_export(spark, f"{work_dir}/priced")
    assert {r.sales_id: r.transaction_number for r in stored.collect()} == dict(enumerate(AWKWARD))
    assert periods.daily_revenue(stored).collect() == periods.daily_revenue(priced).collect() == \
        [(day.date(), Decimal("18.900000") * len(AWKWARD))]
