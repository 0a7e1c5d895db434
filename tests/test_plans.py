"""Physical plans: one exchange for a panel's windows, map-side limits, pruned scans, no Python."""

from __future__ import annotations

import pytest

from panelflow.plans import catalog, panel, summary


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return catalog.cleaned_panel(spark, small_dir)


def test_all_metrics_share_one_exchange(clean):
    plan = plan_of(panel.panel_metrics_7d(clean, chunk_rows=None))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan


def test_summary_limits_rows_before_the_exchange(clean):
    plan = plan_of(summary.metrics_summary(clean))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_exchange


def test_scan_reads_only_needed_columns(clean):
    plan = plan_of(panel.incidence_7d(clean, chunk_rows=None))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    for unused in ("people_fully_vaccinated", "total_deaths", "new_deaths", "continent", "published_at"):
        assert unused not in schema


@pytest.mark.parametrize("name", ["clean_panel", "incidence_7d", "panel_metrics_7d", "check_input",
                                  "profile_columns", "run_requested_profiles", "summary_as_published",
                                  "country_summary"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate's partial rows may be gathered in one partition.
            assert "Aggregate" in lines[i + 1], lines[i + 1]


def test_latest_rows_are_hashed_not_sorted(clean):
    for df in (summary.latest_totals(clean), panel.latest_panel_rows(clean)):
        plan = plan_of(df)
        assert "HashAggregate" in plan and "Sort" not in plan
