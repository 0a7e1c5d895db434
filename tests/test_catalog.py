"""Every catalog dataset against its independently written SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelflow.plans import catalog, summary
from panelflow.plans import reference_sql as sql
from tests.conftest import duck, rows_of

CASES = {
    "ingest_feed": (catalog.ingest_feed, sql.INGESTED_FEED_SQL),
    "raw_snapshot": (catalog.raw_snapshot, sql.RAW_FEED_SQL),
    "csv_sink_roundtrip": (catalog.csv_sink_roundtrip, sql.LATEST_TOTALS_SQL),
    "check_not_null_keys": (catalog.check_not_null_keys, sql.CHECK_NOT_NULL_KEYS_SQL),
    "check_positive_population": (catalog.check_positive_population, sql.CHECK_POSITIVE_POPULATION_SQL),
    "check_unique_keys": (catalog.check_unique_keys, sql.CHECK_UNIQUE_KEYS_SQL),
    "check_not_future": (catalog.check_not_future, sql.CHECK_NOT_FUTURE_SQL),
    "check_input": (catalog.check_input, sql.CHECK_INPUT_SQL),
    "check_input_breakdown": (catalog.check_input_breakdown, sql.CHECK_INPUT_BREAKDOWN_SQL),
    "check_incidence_range": (catalog.check_incidence_range, sql.CHECK_INCIDENCE_RANGE_SQL),
    "clean_panel": (catalog.clean_panel, sql.CLEAN_PANEL_SQL),
    "incidence_7d": (catalog.incidence_7d, sql.INCIDENCE_7D_SQL),
    "growth_factor_7d": (catalog.growth_factor_7d, sql.GROWTH_FACTOR_7D_SQL),
    "weekly_case_totals": (catalog.weekly_case_totals, sql.WEEKLY_CASE_TOTALS_SQL),
    "panel_metrics_7d": (catalog.panel_metrics_7d, sql.PANEL_METRICS_7D_SQL),
    "hot_location_metrics": (catalog.hot_location_metrics, sql.HOT_LOCATION_METRICS_SQL),
    "rolling_mean_cases_7d": (catalog.rolling_mean_cases_7d, sql.ROLLING_MEAN_CASES_7D_SQL),
    "death_incidence_7d": (catalog.death_incidence_7d, sql.DEATH_INCIDENCE_7D_SQL),
    "death_growth_factor_7d": (catalog.death_growth_factor_7d, sql.DEATH_GROWTH_FACTOR_7D_SQL),
    "latest_panel_rows": (catalog.latest_panel_rows, sql.LATEST_PANEL_ROWS_SQL),
    "latest_totals": (catalog.latest_totals, sql.LATEST_TOTALS_SQL),
    "metrics_summary": (catalog.metrics_summary, sql.METRICS_SUMMARY_SQL),
    "summary_report": (catalog.summary_report, sql.SUMMARY_REPORT_SQL),
    "summary_report_with_incidence": (catalog.summary_report_with_incidence,
                                      sql.SUMMARY_REPORT_WITH_INCIDENCE_SQL),
    "report_bundle": (catalog.report_bundle, sql.REPORT_BUNDLE_SQL),
    "country_summary": (catalog.country_summary, sql.COUNTRY_SUMMARY_SQL),
    "summary_as_published": (catalog.summary_as_published, sql.SUMMARY_AS_PUBLISHED_SQL),
    "profile_table": (catalog.profile_table, sql.PROFILE_TABLE_SQL),
    "profile_columns": (catalog.profile_columns, sql.PROFILE_COLUMNS_SQL),
    "profile_all_columns": (catalog.profile_all_columns, sql.PROFILE_ALL_COLUMNS_SQL),
    "profiling_job": (catalog.profiling_job, sql.PROFILING_JOB_SQL),
    "run_requested_profiles": (catalog.run_requested_profiles, sql.RUN_REQUESTED_PROFILES_SQL),
    "materialize_all": (catalog.materialize_all, sql.MATERIALIZE_ALL_SQL),
    "quarantine_violations": (catalog.quarantine_violations, sql.QUARANTINE_VIOLATIONS_SQL),
    "restated_days": (catalog.restated_days, sql.RESTATED_DAYS_SQL),
    "reporting_gaps": (catalog.reporting_gaps, sql.REPORTING_GAPS_SQL),
    "regional_comparison": (catalog.regional_comparison, sql.REGIONAL_COMPARISON_SQL),
    "sorted_panel_report": (catalog.sorted_panel_report, sql.SORTED_PANEL_REPORT_SQL),
    "repaired_panel": (catalog.repaired_panel, sql.REPAIRED_PANEL_SQL),
    "area_report": (catalog.area_report, sql.AREA_REPORT_SQL),
    "growth_phases": (catalog.growth_phases, sql.GROWTH_PHASES_SQL),
    "vaccination_milestones": (catalog.vaccination_milestones, sql.VACCINATION_MILESTONES_SQL),
    "compare_sources": (catalog.compare_sources, sql.COMPARE_SOURCES_SQL),
    "check_requested_names": (catalog.check_requested_names, sql.CHECK_REQUESTED_NAMES_SQL),
    "case_forecast": (catalog.case_forecast, sql.CASE_FORECAST_SQL),
    "revised_incidence": (catalog.revised_incidence, sql.REVISED_INCIDENCE_SQL),
    "run_requested_reports": (catalog.run_requested_reports, sql.RUN_REQUESTED_REPORTS_SQL),
}

# Datasets also checked on the odd tables (nulls, repeated rows and keys).
ODD = ("ingest_feed", "clean_panel", "check_input_breakdown", "panel_metrics_7d", "latest_panel_rows",
       "metrics_summary", "profile_table", "profile_all_columns", "run_requested_profiles",
       "quarantine_violations", "restated_days", "reporting_gaps", "regional_comparison", "sorted_panel_report",
       "repaired_panel", "area_report", "growth_phases", "vaccination_milestones", "compare_sources", "revised_incidence", "case_forecast",
       "materialize_all", "run_requested_reports", "report_bundle")


def _compare(spark, sf_dir, name):
    query, statement = CASES[name]
    df = query(spark, sf_dir)
    res = duck(sf_dir).execute(statement)
    assert df.columns == [d[0] for d in res.description]
    assert rows_of(df.collect()) == rows_of(res.fetchall())


@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    _compare(spark, small_dir, name)


def test_latest_vaccination_totals(spark, odd_dir):
    """Each row holds the latest totals, and two more measures of the very same feed line."""
    found = catalog.latest_vaccination_totals(spark, odd_dir)
    totals = summary.latest_totals(catalog.cleaned_panel(spark, odd_dir))
    assert rows_of(found.select(totals.columns).collect()) == rows_of(totals.collect())
    line = {r.location: r.line_no for r in sorted(
        catalog.cleaned_panel(spark, odd_dir).select("date", "line_no", "location").collect())}
    text = {r.line_no: r for r in catalog.read_table(spark, odd_dir, "daily_reports").collect()}
    for r in found.collect():
        source = text[line[r.location]]
        for value, written in ((r.people_fully_vaccinated, source.people_fully_vaccinated), (r.total_deaths, source.total_deaths)):
            assert (value is None and not (written or "").strip().replace(".", "").isdigit()) or value == float(written)


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    _compare(spark, odd_dir, name)


def test_panel_files_follow_reading_order(spark, small_dir):
    """Plain readers that go through the files by name meet the rows in order, and so do Spark's."""
    report = catalog.sorted_panel_report(spark, small_dir)
    places = [r.position for r in report.select("position").collect()]
    assert places == list(range(1, len(places) + 1))
    extents = report.groupBy(F.input_file_name().alias("file")).agg(F.min("position"), F.max("position")).orderBy("file").collect()
    ends = [place for _, first, last in extents for place in (first, last)]
    assert ends == sorted(ends)


def test_results_of_two_folders_are_kept_apart(spark, small_dir, odd_dir):
    first = catalog.latest_totals(spark, small_dir)
    n_rows = first.count()
    catalog.latest_totals(spark, odd_dir)
    assert first.count() == n_rows


def test_ingest_reports_the_shape(spark, small_dir, caplog):
    with caplog.at_level("INFO", logger="panelflow"):
        feed = catalog.ingest_feed(spark, small_dir)
    assert f"a feed of {feed.count()} rows and {len(feed.columns)} columns" in caplog.text
