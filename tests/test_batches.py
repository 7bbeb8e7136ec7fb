"""Feeds that arrive in several batches, odd feed ids, many levels, and bucket order."""

import glob
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salescope import jobs, session
from salescope.plans import features
from salescope.sources.sinks import clustered_sales
from salescope.sources.tables import FEED_SCHEMA, SALES_SCHEMA
from tests.conftest import data_dir


def _sales(spark, rows):
    values = [{"sales_id": i, "product_id": 1, "quantity": q} for i, q in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in SALES_SCHEMA.fieldNames()) for v in values], SALES_SCHEMA)


def _feed(spark, rows, first_seq):
    """Made-up feed lines of product 1 with the given sale ids and quantities."""
    out = []
    for at, (i, q) in enumerate(rows):
        line = {"feed_seq": first_seq + at, "batch_id": first_seq, "sales_id": i, "quantity": str(q), "salesperson_id": "1",
                "customer_id": "1", "product_id": "1", "discount": "0"}
        out.append(tuple(line.get(c) for c in FEED_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, FEED_SCHEMA)


def _folder(spark, path, sales, feed):
    sales.write.parquet(f"{path}/retail_sales.parquet")
    feed.write.parquet(f"{path}/sale_feed.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/product_catalog.parquet").write.parquet(f"{path}/product_catalog.parquet")
    return path


def test_second_batch_alerts_after_out_of_order_ids(spark, work_dir):
    history = _sales(spark, [(1, 80)])
    first = _folder(spark, f"{work_dir}/a", history, _feed(spark, [("20", -50), ("10", 60)], 1))
    second = _folder(spark, f"{work_dir}/b", history, _feed(spark, [("30", 20)], 3))
    out = f"{work_dir}/out"
    assert jobs.incremental_alerts(spark, first, 100, out).collect() == []
    found = jobs.incremental_alerts(spark, second, 100, out).collect()
    assert [(r.product_id, r.total_units, r.sales_id) for r in found] == [(1, 110, 30)]
    assert jobs.incremental_alerts(spark, second, 100, out).collect() == []


def test_one_hot_keeps_every_level(spark):
    rows = spark.range(1001).select(F.col("id").alias("sales_id"), F.format_string("v%04d", "id").alias("kind"))
    levels = features.one_hot_levels(rows, ["kind"])
    assert levels == {"kind": [f"v{i:04d}" for i in range(1001)]}
    assert len(features.one_hot_columns(levels)) == 1001


def test_files_of_a_bucket_hold_separate_sorted_ranges(spark, work_dir):
    rows = spark.range(4000).select(F.col("id").alias("sales_id"), (F.col("id") * 7 % 50).alias("product_id"),
                                    (F.col("id") % 9).alias("salesperson_id")).repartition(6)
    clustered_sales(rows, f"{work_dir}/clustered", buckets=4)
    buckets = {}
    for path in glob.glob(f"{work_dir}/clustered/*.parquet"):
        table = pq.read_table(path, columns=["product_id", "salesperson_id"]).to_pylist()
        keys = [(r["product_id"], r["salesperson_id"]) for r in table]
        assert keys == sorted(keys)
        buckets.setdefault(re.search(r"_(\d{5})\.", path)[1], []).append((keys[0], keys[-1]))
    assert len(buckets) == 4
    for ranges in buckets.values():
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_encoders_read_only_their_tables(spark):
    for job in (jobs.label_encode, jobs.target_encode, jobs.one_hot_encode, jobs.category_revenue_profile):
        files = " ".join(job(spark, data_dir("sf0.001")).inputFiles())
        assert "retail_sales" in files and "customer_accounts" not in files and "cities" not in files


def test_staged_tables_are_released(spark):
    with session.staged_tables_released(spark):
        table = session.stage(spark.range(5), "numbers")
        path = table.inputFiles()[0].removeprefix("file://")
        assert table.count() == 5 and os.path.exists(path)
    assert not os.path.exists(path)
