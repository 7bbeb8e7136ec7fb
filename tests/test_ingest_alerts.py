import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from tests.conftest import  data_dir


def test_append_new_sales_is_rerun_safe(spark, work_dir):
    d = data_dir("sf0.01")
    first = jobs.append_new_sales(spark, d, output_dir=work_dir).count()
    again = jobs.append_new_sales(spark, d, output_dir=work_dir).count()
    assert first > 0 and again == 0
    stored = spark.read.parquet(f"{work_dir}/appended_sales")
    assert stored.count() == first == stored.select("sales_id").distinct().count()


def test_clustered_layout_groups_without_shuffle(spark, work_dir):
    from pyspark.sql import functions as F
    d = data_dir("sf0.01")
    stored = jobs.clustered_sales_layout(spark, d, buckets=8, output_dir=work_dir)
    for keys in (["product_id"], ["product_id", "salesperson_id"]):
        agg = stored.groupBy(*keys).agg(F.sum("quantity"))
        plan = agg._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
    assert stored.count() == jobs.dedupe_sales(spark, d).count()
