"""Property tests on generated inputs: independent methods must agree exactly."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from salescope.plans import periods

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

daily_series = st.lists(
    st.tuples(st.integers(0, 400), st.decimals(min_value=-50, max_value=5000, places=2, allow_nan=False)),
    min_size=1, max_size=40, unique_by=lambda r: r[0])


def _daily(spark, rows):
    start = dt.date(2018, 1, 1)
    data = [(start + dt.timedelta(days=d), Decimal(v)) for d, v in rows]
    return spark.createDataFrame(data, "day date, revenue decimal(38,6)")


@SETTINGS
@given(rows=daily_series, n=st.integers(1, 6))
def test_window_and_running_total_methods_agree(spark, rows, n):
    daily = _daily(spark, rows)
    if n > len(rows):
        return
    a = periods.best_period(daily, n).collect()
    b = periods.best_period_cumulative(daily, n).collect()
    assert a == b
    # Brute force over consecutive rows, earliest start on ties.
    ordered = sorted((d, Decimal(v)) for d, v in rows)
    best = max(range(len(ordered) - n + 1), key=lambda i: (sum(v for _, v in ordered[i:i + n]), -i))
    assert a[0].revenue == sum(v for _, v in ordered[best:best + n])
    assert a[0].start_day == dt.date(2018, 1, 1) + dt.timedelta(days=ordered[best][0])


@SETTINGS
@given(rows=daily_series)
def test_sweep_matches_single_lengths(spark, rows):
    daily = _daily(spark, rows)
    sweep = {r.n: (r.start_day, r.end_day, r.revenue) for r in periods.best_period_sweep(daily, 5).collect()}
    assert set(sweep) == set(range(1, min(5, len(rows)) + 1))
    for n, got in sweep.items():
        r = periods.best_period(daily, n).first()
        assert got == (r.start_day, r.end_day, r.revenue)
    day = periods.best_day(daily).first()
    assert (day.start_day, day.end_day, day.revenue) == sweep[1]


def test_period_length_checks(spark):
    import pytest
    daily = _daily(spark, [(0, "5"), (1, "1"), (4, "9"), (5, "1"), (6, "2")])
    best = periods.best_period(daily, 2).first()
    assert (best.start_day, best.end_day, best.revenue) == (dt.date(2018, 1, 2), dt.date(2018, 1, 5), Decimal("10"))
    with pytest.raises(ValueError):
        periods.best_period(daily, 0)
    with pytest.raises(Exception, match="exceeds"):
        periods.best_period(daily, 6).collect()
    with pytest.raises(Exception, match="empty"):
        periods.best_period(daily.where(F.lit(False)), 1).collect()


events = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), st.integers(-30, 40))),
                  min_size=1, max_size=60)
