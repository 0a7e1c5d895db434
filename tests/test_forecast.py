"""Forecasts on series whose next week is known."""

from __future__ import annotations

import datetime as dt

from panelflow.plans.forecast import forecast_cases

DAY = dt.date(2024, 1, 7)


def _forecast(spark, *series):
    rows = [(str(k), DAY, week - len(cases) + 1, float(n)) for k, cases in enumerate(series) for week, n in enumerate(cases) if n is not None]
    return {r.location: r for r in forecast_cases(spark.createDataFrame(rows, "location string, last_date date, week int, cases double")).collect()}


def test_steady_growth_is_carried_on_and_a_flat_series_repeated(spark):
    found = _forecast(spark, [1000 * 2**k for k in range(10)], [70] * 10, [100, 900] * 8)
    assert found["0"].growth_carried == 1.0 and abs(found["0"].forecast_7d / 1_024_000 - 1) < 0.001
    assert found["0"].mean_error < found["0"].repeat_error
    assert (found["1"].forecast_7d, found["1"].low, found["1"].high, found["1"].mean_error) == (70, 70, 70, 0)
    assert found["2"].growth_carried == 0.0  # growth that turns every week is no guide


def test_one_week_and_weeks_apart(spark):
    found = _forecast(spark, [40], [10, None, 30])
    assert (found["0"].forecast_7d, found["0"].n_past, found["0"].mean_error, found["0"].low) == (40, 0, None, None)
    assert (found["1"].forecast_7d, found["1"].n_past) == (30, 0)


def test_past_forecasts_know_nothing_of_later_weeks(spark):
    """The error of past weeks stays the same whatever the last week brings, but for the forecast of that week."""
    weeks = [50, 80, 120, 90, 60, 75]
    short, longer = _forecast(spark, weeks, [*weeks, 4000]).values()
    assert abs(longer.mean_error * longer.n_past - short.mean_error * short.n_past - abs(4000 - short.forecast_7d)) < 1e-6
