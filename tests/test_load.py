"""The load run against reference SQL, in several runs, and stopped after each of its steps."""

import pytest
from pyspark.sql import functions as F
from salescope.plans import load
from salescope.session import write_once
from salescope.sources.tables import RetailTables
from tests.conftest import assert_rows_equal, data_dir

TABLES = ["quarantine", "sales", "alert_log", "product_units", "daily_revenue", "ledger"]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _stored(spark, out):
    """All tables of a load, without the time at which alerts were registered."""
    return {name: sorted(map(str, _rows(spark.read.parquet(f"{out}/{name}").drop("registered_at")))) for name in TABLES}


def test_several_runs_add_up_to_one(spark, work_dir):
    t = RetailTables(spark, data_dir("sf0.01"))
    half = t.feed.agg(F.expr("percentile_approx(batch_id, 0.5)")).first()[0]
    parts = [_rows(load.sales_load(t.feed.where(part), t.raw_sales, t.products, f"{work_dir}/parts", 1000))
             for part in (F.col("batch_id") <= half, F.col("batch_id") > half)]
    whole = load.sales_load(t.feed, t.raw_sales, t.products, f"{work_dir}/whole", 1000)
    assert_rows_equal(parts[0] + parts[1], _rows(whole))


def test_a_run_stopped_after_any_step_is_taken_up(spark, work_dir):
    t = RetailTables(spark, data_dir("sf0.001"))
    taken = []

    def run(out, stop=None):
        taken.clear()

        def step(build, path, session):
            if len(taken) == stop:
                raise InterruptedError("made-up stop between two steps")
            taken.append(path)
            return write_once(build, path, session)

        return load.sales_load(t.feed, t.raw_sales, t.products, out, 100, step)

    run(f"{work_dir}/whole")
    expected = _stored(spark, f"{work_dir}/whole")
    for stop in range(1, len(taken)):
        out = f"{work_dir}/stopped-{stop}"
        with pytest.raises(InterruptedError):
            run(out, stop)
        run(out)
        assert _stored(spark, out) == expected
