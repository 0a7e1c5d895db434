"""Cleaning, the 7-row windows and the summaries on made-up panels with known results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.plans import panel, summary
from tests.feeds import feed, golden, series

D0 = dt.date(2024, 1, 1)

# (name, step, new_cases, population, incidencia_7, factor_crec_7d, cases_7d, cases_7d_prev)
CASES = [
    ("ramp", 1, list(range(1, 16)), [100000] * 15, 12.0, 2.4, 84, 35),
    ("gaps", 3, list(range(1, 16)), [100000] * 15, 12.0, 2.4, 84, 35),
    ("short", 1, [3, None, 6], [100000] * 3, 3.0, 0.0, 0, 0),
    ("thirteen_rows", 1, [1] * 13, [100000] * 13, 1.0, 0.0, 7, 0),
    ("from_zero", 1, [0] * 7 + [1] * 7, [100000] * 14, 1.0, 0.0, 7, 0),
    ("to_zero", 1, [1] * 7 + [0] * 7, [100000] * 14, 0.0, 0.0, 0, 7),
    ("negative", 1, [1] * 7 + [-9.7] + [0] * 6, [100000] * 14, -1.386, -1.39, -9, 7),
    ("zero_population", 1, [9, 5, 7], [0, 100000, 0], 5.0, 0.0, 0, 0),
    ("changing_population", 1, [10, 10], [100000, 200000], 7.5, 0.0, 0, 0),
    ("exact_tie", 1, [0] * 6 + [8] + [0] * 6 + [1], [100000] * 14, 0.143, 0.12, 1, 8),
    ("binary_tie", 1, [0] * 6 + [40] + [0] * 6 + [23], [100000] * 14, 3.286, 0.57, 23, 40),
]


@pytest.fixture(scope="module")
def cases_feed(spark):
    rows = []
    for name, step, cases, pop, *_ in CASES:
        rows += series(name, D0, cases, pop, step=step)
    return feed(spark, rows)


def test_golden_summary(spark):
    got = summary.metrics_summary(panel.clean_panel(golden(spark), ["Ecuador", "Peru"]))
    assert got.columns == list(summary.SUMMARY_COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Ecuador", "04/08/2024", "04/08/2024", 0.125, "04/08/2024", 0.95, 157, 166),
        ("Peru", "04/08/2024", "04/08/2024", 0.0, "04/08/2024", 0.0, 0, 0),
    ]


def test_golden_latest_totals(spark):
    got = summary.latest_totals(panel.clean_panel(golden(spark)))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Ecuador", dt.date(2024, 8, 4), 1077445.0, None),
        ("Peru", dt.date(2024, 8, 4), 4526977.0, None),
    ]


def test_summary_cases(spark, cases_feed):
    got = {r["location"]: r for r in summary.metrics_summary(panel.clean_panel(cases_feed)).collect()}
    for name, _, _, _, inc, growth, c7, c7p in CASES:
        r = got[name]
        assert (r["incidencia_7"], r["factor_crec_7d"], r["cases_7d"], r["cases_7d_prev"]) == \
            (inc, growth, c7, c7p), name


def _series(df, location, col):
    rows = df.where(F.col("location") == location).orderBy("date", "line_no").select(col).collect()
    return [r[0] for r in rows]


def test_unrounded_series(spark, cases_feed):
    p = panel.clean_panel(cases_feed)
    inc = panel.incidence_7d(p)
    growth = panel.growth_factor_7d(p)
    ramp_inc = _series(inc, "ramp", "incidencia_7d")
    assert [ramp_inc[i] for i in (0, 1, 6, 7)] == pytest.approx([1, 1.5, 4, 5], abs=1e-9)
    ramp_growth = _series(growth, "ramp", "factor_crec_7d")
    assert ramp_growth[:13] == [None] * 13
    assert ramp_growth[13:] == pytest.approx([2.75, 2.4], abs=1e-9)
    assert _series(growth, "from_zero", "factor_crec_7d")[13] is None
    assert _series(growth, "to_zero", "factor_crec_7d")[13] == 0.0
    assert _series(inc, "zero_population", "incidencia_7d") == [None, 5.0, 5.0]
    assert inc.count() == growth.count() == p.count()


def test_clean_panel_rules(spark):
    rows = series("A", D0, [1, 2, 3, 4, 5, 6], [100] * 6)
    rows[0]["location"] = None
    rows[1]["population"] = None
    rows[2]["date"] = "2024-02-30"
    rows[3]["population"] = "bad"
    rows[4]["new_cases"] = "bad"
    rows[5]["population"] = "-1"
    rows.append(dict(rows[5], location="a"))
    p = panel.clean_panel(feed(spark, rows), ["A"])
    got = [(r["new_cases"], r["population"]) for r in p.orderBy("line_no").collect()]
    assert got == [(4.0, None), (0.0, 100.0), (6.0, -1.0)]
    assert p.columns == list(panel.PANEL_COLUMNS)


def test_repeated_key_latest_is_last_in_file_order(spark):
    rows = series("A", D0, [1, 2], [100, 100], total_cases=[10, 20])
    rows += [dict(rows[-1], total_cases="21"), dict(rows[-1], total_cases="22")]
    p = panel.clean_panel(feed(spark, rows))
    assert summary.latest_totals(p).first()["total_cases"] == 22.0
    assert panel.latest_panel_rows(p).first()["line_no"] == 4


def test_entities_do_not_affect_each_other(spark, cases_feed):
    p = panel.clean_panel(cases_feed)
    alone = panel.panel_metrics_7d(p.where(F.col("location") == "ramp"))
    together = panel.panel_metrics_7d(p).where(F.col("location") == "ramp")
    assert sorted(alone.collect()) == sorted(together.collect())


def test_results_ignore_partitioning(spark, cases_feed):
    p = panel.clean_panel(cases_feed)
    a = summary.metrics_summary(p).collect()
    b = summary.metrics_summary(p.repartition(7, "line_no")).collect()
    assert sorted(a) == sorted(b)


def test_separate_incidence_keeps_both_sides(spark, cases_feed):
    p = panel.clean_panel(cases_feed)
    only_growth = p.where(F.col("location").isin("ramp", "gaps"))
    inc = panel.incidence_7d(p.where(F.col("location").isin("gaps", "short")))
    got = {r["location"]: r for r in summary.metrics_summary(only_growth, incidence=inc).collect()}
    assert set(got) == {"ramp", "gaps", "short"}
    assert got["short"]["fecha_factor"] is None and got["short"]["factor_crec_7d"] == 0.0
    assert got["short"]["cases_7d"] == 0 and got["short"]["incidencia_7"] == 3.0
    assert got["ramp"]["fecha_incidencia"] is None and got["ramp"]["incidencia_7"] == 0.0
    assert got["gaps"]["incidencia_7"] == 12.0 and got["gaps"]["factor_crec_7d"] == 2.4


def test_fused_summary_equals_joined_summary(spark, cases_feed):
    p = panel.clean_panel(cases_feed)
    fused = summary.metrics_summary(p).collect()
    joined = summary.metrics_summary(p, incidence=panel.incidence_7d(p)).collect()
    assert sorted(fused) == sorted(joined)


def test_death_metrics(spark):
    rows = series("A", D0, [0] * 14, [100000] * 14, new_deaths=[1] * 7 + [2] * 7)
    d = panel.death_panel(feed(spark, rows))
    assert _series(panel.death_incidence_7d(d), "A", "deaths_incidencia_7d")[-1] == 2.0
    assert _series(panel.death_growth_factor_7d(d), "A", "factor_deaths_7d")[-1] == 2.0


def test_rolling_mean_of_cases(spark):
    rows = series("A", D0, [7, None, 1], [1, 1, 1])
    got = _series(panel.rolling_mean_cases_7d(panel.clean_panel(feed(spark, rows))), "A", "cases_mean_7")
    assert got == [7.0, 3.5, 8 / 3]


def test_country_summary_keeps_listed_countries(spark):
    rows = [dict(r, iso_code="AA") for r in series("A1", D0, [1] * 8, [10] * 8)]
    rows += [dict(r, iso_code="AA") for r in series("A2", D0, [2] * 8, [10] * 8)]
    rows += [dict(r, iso_code="BB") for r in series("B1", D0, [3] * 8, [10] * 8)]
    f = feed(spark, rows)
    assert sorted(r["location"] for r in summary.country_summary(f, ["AA"]).collect()) == ["A1", "A2"]
    codes = spark.createDataFrame([("BB",), ("ZZ",)], "iso_code string")
    assert [r["location"] for r in summary.country_summary(f, codes).collect()] == ["B1"]
