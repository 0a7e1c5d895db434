"""Chunked windows over long series equal the whole-entity windows, row for row."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.operators import series_split
from panelflow.plans import panel
from tests.feeds import feed, series


@pytest.fixture(scope="module")
def long_panel(spark):
    """One long location with gaps, a day repeated 30 times and negative corrections,
    plus two short ones (made-up figures)."""
    start = dt.date(2023, 1, 1)
    cases = [(i * 7) % 23 - (5 if i % 17 == 0 else 0) for i in range(120)]
    rows = series("Long", start, cases, [100000 + i for i in range(120)], step=2)
    burst = [dict(rows[50], new_cases=str(i % 5)) for i in range(30)]
    rows = rows[:51] + burst + rows[51:]
    rows[10]["population"] = "0"
    rows += series("Short", start, [1, 2, 3, 4, 5, 6, 7, 8, 9], [1000] * 9)
    rows += series("Tiny", start, [5], [10])
    return panel.clean_panel(feed(spark, rows))


@pytest.mark.parametrize("chunk_rows", [1, 2, 7, 13, 14, 25, 60, 149, 150, 10_000])
def test_chunked_metrics_equal_whole(spark, long_panel, chunk_rows):
    whole = panel.panel_metrics_7d(long_panel, chunk_rows=None).collect()
    split = panel.panel_metrics_7d(long_panel, chunk_rows=chunk_rows).collect()
    assert len(split) == len(whole) == long_panel.count()
    assert sorted(split) == sorted(whole)


def test_chunked_means_equal_whole(spark, long_panel):
    for fn in (panel.incidence_7d, panel.rolling_mean_cases_7d):
        assert sorted(fn(long_panel, chunk_rows=5).collect()) == sorted(fn(long_panel, chunk_rows=None).collect())


def chunk_sizes(rows, keys):
    return [r["count"] for r in rows.where(~F.col("_halo")).groupBy(*keys).count().collect()]


def test_long_days_are_cut(spark, long_panel):
    cmap = series_split.chunk_map(long_panel, ["location"], chunk_rows=10).collect()
    assert {r["location"] for r in cmap} == {"Long"}
    rows, keys = series_split.split_series(long_panel, ["location"], chunk_rows=10)
    assert keys == ["location", "_chunk"]
    assert max(chunk_sizes(rows, keys)) <= 2 * 10


def test_a_late_burst_of_one_day_is_cut_by_rows(spark, long_panel):
    day = F.lit("2024-01-01").cast("date")
    line = F.when(F.col("id") == 0, 1).otherwise(1_000_000 + F.col("id"))  # one early line, 999 late repeats
    burst = spark.range(1000).select(*[
        {"line_no": line, "date": day, "location": F.lit("Hot"), "new_cases": F.col("id").cast("double")}
        .get(c, F.lit(1000.0)).cast(t).alias(c) for c, t in long_panel.dtypes])
    rows, keys = series_split.split_series(burst, ["location"], chunk_rows=100)
    assert max(chunk_sizes(rows, keys)) <= 2 * 100
    whole = panel.panel_metrics_7d(burst, chunk_rows=None).collect()
    assert sorted(panel.panel_metrics_7d(burst, chunk_rows=100).collect()) == sorted(whole)


def test_report_keys_with_run_prefix(spark, long_panel):
    tagged = long_panel.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("run_id"), "*")
    keys = ("run_id", "location")
    whole = panel.with_window_metrics(tagged, keys, chunk_rows=None).collect()
    split = panel.with_window_metrics(tagged, keys, chunk_rows=9).collect()
    assert sorted(split) == sorted(whole)
