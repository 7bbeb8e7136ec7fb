import math

import pytest

from salescope import jobs
from salescope.plans import profiles
from tests.conftest import assert_matches_sql, data_dir, duck_rows

CASES = [
    (jobs.table_profile, profiles.TABLE_PROFILE_SQL),
    (jobs.zero_value_audit, profiles.ZERO_VALUE_AUDIT_SQL),
    (jobs.value_counts, profiles.VALUE_COUNTS_SQL),
    (jobs.distinct_values, profiles.DISTINCT_VALUES_SQL),
    (jobs.numeric_summary, profiles.NUMERIC_SUMMARY_SQL),
    (jobs.amount_histogram, profiles.AMOUNT_HISTOGRAM_SQL),
    (jobs.tenure_histogram, profiles.TENURE_HISTOGRAM_SQL),
    (jobs.orphan_key_audit, profiles.ORPHAN_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_unique_customers_within_five_percent(spark, scale):
    got = {r.product_id: r for r in jobs.approx_unique_customers(spark, data_dir(scale)).collect()}
    _, exact = duck_rows("""WITH sales AS (SELECT DISTINCT * FROM retail_sales)
        SELECT product_id, count(DISTINCT customer_id), count(*) FROM sales
        WHERE product_id IN (SELECT product_id FROM product_catalog) GROUP BY 1""", data_dir(scale))
    assert set(got) == {r[0] for r in exact}
    for pid, customers, sales in exact:
        assert got[pid].exact_sales == sales
        assert abs(got[pid].est_customers - customers) <= 0.05 * customers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, scale):
    _, amounts = duck_rows("""WITH sales AS (SELECT DISTINCT * FROM retail_sales)
        SELECT CAST(s.quantity AS DECIMAL(18,0)) * p.price * (1 - s.discount) FROM sales s
        JOIN product_catalog p USING (product_id)""", data_dir(scale))
    values = sorted(float(a[0]) for a in amounts if a[0] is not None)
    n = len(values)
    for row in jobs.approx_amount_quantiles(spark, data_dir(scale)).collect():
        q = float(row.amount_quantile)
        below = sum(v < q for v in values)
        at_or_below = sum(v <= q for v in values)
        assert below <= row.prob * n + 0.001 * n
        assert at_or_below >= row.prob * n - 0.001 * n
        assert any(math.isclose(q, v) for v in values)


def test_histogram_edges(spark):
    from salescope.operators.profiling import equal_width_histogram
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    assert [r.rows for r in equal_width_histogram(df, "x", 5).orderBy("bin").collect()] == [1, 1, 1, 0, 1]
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = equal_width_histogram(same, "x", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.rows) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert equal_width_histogram(empty, "x", 3).count() == 0


@pytest.mark.parametrize("ranges", [1, 7])
def test_exact_quantiles_any_range_split(spark, ranges):
    from salescope.operators.quantiles import exact_quantiles
    from tests.conftest import assert_rows_equal
    # Made-up values with ties, a NULL and a heavy repeated value.
    rows = [(float(v),) for v in [5, 1, 1, 2, 9, 9, 9, 9, 3, 100, -4, 2.5]] + [(None,)] + [(7.0,)] * 40
    df = spark.createDataFrame(rows, "x double")
    got = exact_quantiles(df, "x", [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0], ranges=ranges).collect()
    _, expected = duck_rows(
        "SELECT unnest([0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]), unnest(quantile_cont(x, "
        "[0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0])) FROM (SELECT unnest(CAST([" +
        ",".join("NULL" if r[0] is None else repr(r[0]) for r in rows) + "] AS DOUBLE[])) AS x)",
        "/nonexistent")
    assert_rows_equal([tuple(r) for r in got], expected)


def test_exact_quantiles_grouped_split(spark):
    from salescope.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(k, float(v)) for k in (0, 1) for v in range(k, 200, 3)], "k int, x double")
    one = {(r.k, r.prob): r.quantile for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["k"], ranges=1).collect()}
    many = {(r.k, r.prob): r.quantile for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["k"], ranges=5).collect()}
    assert one == many and len(one) == 6
