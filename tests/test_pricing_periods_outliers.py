import pytest

from salescope import jobs
from salescope.plans import outliers, periods, pricing
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (jobs.revenue_by_hour, pricing.REVENUE_BY_HOUR_SQL),
    (jobs.peak_hour, pricing.PEAK_HOUR_SQL),
    (jobs.top_hours, pricing.TOP_HOURS_SQL),
    (jobs.revenue_by_day_type, pricing.REVENUE_BY_DAY_TYPE_SQL),
    (jobs.weekday_weekend_gap, pricing.WEEKDAY_WEEKEND_GAP_SQL),
    (jobs.revenue_by_weekday, pricing.REVENUE_BY_WEEKDAY_SQL),
    (jobs.day_type_share, pricing.DAY_TYPE_SHARE_SQL),
    (jobs.revenue_report_labels, pricing.REVENUE_REPORT_LABELS_SQL),
    (jobs.priced_sales, pricing.PRICED_SALES_SQL),
    (jobs.daily_revenue, periods.DAILY_REVENUE_SQL),
    (jobs.series_coverage, periods.SERIES_COVERAGE_SQL),
    (jobs.best_period, periods.BEST_PERIOD_SQL),
    (jobs.best_period_cumulative, periods.BEST_PERIOD_SQL),
    (jobs.best_period_breakdown, periods.BEST_PERIOD_BREAKDOWN_SQL),
    (jobs.best_day, periods.BEST_DAY_SQL),
    (jobs.period_reconciliation, periods.PERIOD_RECONCILIATION_SQL),
    (jobs.rolling_revenue, periods.ROLLING_REVENUE_SQL),
    (jobs.cumulative_revenue, periods.CUMULATIVE_REVENUE_SQL),
    (jobs.group_stability, periods.GROUP_STABILITY_SQL),
    (jobs.best_period_sweep, periods.BEST_PERIOD_SWEEP_SQL),
    (jobs.iqr_bounds, outliers.IQR_BOUNDS_SQL),
    (jobs.flag_outliers, outliers.FLAG_OUTLIERS_SQL),
    (jobs.outlier_summary, outliers.OUTLIER_SUMMARY_SQL),
    (jobs.outlier_sample, outliers.OUTLIER_SAMPLE_SQL),
    (jobs.outlier_box_stats, outliers.OUTLIER_BOX_STATS_SQL),
    (jobs.exact_quantiles, outliers.EXACT_QUANTILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale), rel=1e-9)
