"""Plan-level checks: batch jobs stay in the JVM, and results do not depend on how
the data is partitioned."""

import pytest

from salescope import jobs
from tests.conftest import assert_rows_equal, data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    jobs.top_products, jobs.seller_share_ranking, jobs.customer_reach, jobs.category_share,
    jobs.category_product_ranking, jobs.revenue_by_hour, jobs.weekday_weekend_gap, jobs.best_period,
    jobs.best_period_sweep, jobs.outlier_summary, jobs.exact_quantiles, jobs.amount_histogram,
    jobs.orphan_key_audit, jobs.feature_table, jobs.label_encode, jobs.target_encode,
    jobs.feed_quality_report, jobs.threshold_crossings, jobs.revenue_by_city,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_have_no_python(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("job", [jobs.top_seller_per_product, jobs.category_share, jobs.threshold_crossings,
                                 jobs.best_period_cumulative, jobs.outlier_box_stats, jobs.label_mapping],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    d = data_dir("sf0.01")
    kwargs = {"threshold": 1000} if job is jobs.threshold_crossings else {}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in job(spark, d, **kwargs).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in job(spark, d, **kwargs).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_rows_equal(few, many)
