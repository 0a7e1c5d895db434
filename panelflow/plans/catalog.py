"""Ready-to-run datasets over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``daily_reports``, ``countries``, ``run_requests`` as ``<name>.parquet``) and
returns the dataset as a lazy ``DataFrame``. Functions whose dataset is also a
file output (CSV tables, reports, snapshots) write it under the session's
shared output folder (see ``panelflow.sources.storage``) and return what was
written, read back. Every function runs over the whole tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions import parse_number
from panelflow.operators import checks
from panelflow.operators.aggregates import table_shape
from panelflow.operators.series_split import series_lengths
from panelflow.plans import audits, forecast, jobs, panel, profiles, repairs, revisions, summary
from panelflow.sources import feed as feeds
from panelflow.sources import sinks, storage

log = logging.getLogger(__name__)

#: Days at whose end the summary is replayed.
REPLAY_CUTOFFS = ("2020-06-30", "2021-03-31", "2022-01-15", "2023-06-30", "2024-08-04")

#: The last day of the series that newly published lines revise.
REVISION_CUTOFF = dt.date(2023, 6, 30)
#: Percentages of the population whose vaccination is dated.
MILESTONES = (10, 25, 50, 70)


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def feed_sources(sf_dir: str) -> list[str]:
    """The ordered feed sources of a table folder: the published feed."""
    return [table_path(sf_dir, "daily_reports")]


def ingested_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed line, tokens as nulls and ``date`` parsed."""
    return feeds.ingest(spark, feed_sources(sf_dir))


def cleaned_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.clean_panel(ingested_feed(spark, sf_dir))


def feed_lengths(spark: SparkSession, sf_dir: str, table: str = "daily_reports") -> DataFrame:
    """Lines of each location, its panel rows at most: one column of the feed, nothing parsed."""
    return series_lengths(read_table(spark, sf_dir, table), ["location"])


def death_cases_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.death_panel(ingested_feed(spark, sf_dir))


# ---------------------------------------------------------------- sources and sinks


def ingest_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ingested feed; its shape is logged, which reads no column of the Parquet files."""
    feed = ingested_feed(spark, sf_dir)
    shape = table_shape(feed).first()
    log.info("read a feed of %d rows and %d columns", shape["n_rows"], shape["n_cols"])
    return feed


def raw_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = feeds.source_failover(spark, feed_sources(sf_dir))
    return feeds.raw_snapshot(raw, storage.job_output_dir(spark, "raw_snapshot", sf_dir))


def csv_sink_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = storage.job_output_dir(spark, "csv_sink_roundtrip", sf_dir)
    sinks.csv_sink(summary.latest_totals(cleaned_panel(spark, sf_dir)), path)
    return sinks.csv_read(spark, path, jobs.LATEST_TOTALS_SCHEMA)


# ---------------------------------------------------------------- checks


def check_not_null_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_not_null(ingested_feed(spark, sf_dir), ["location", "date"])


def check_positive_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = ingested_feed(spark, sf_dir).withColumn("population", parse_number("population"))
    return checks.check_positive(rows, "population")


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_unique(ingested_feed(spark, sf_dir), ["location", "date"])


def check_not_future(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_not_future(ingested_feed(spark, sf_dir), "date")


def _with_population_value(df: DataFrame) -> DataFrame:
    return df.withColumn("population_value", parse_number("population"))


def check_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_input(_with_population_value(ingested_feed(spark, sf_dir)))


def check_input_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_input_breakdown(_with_population_value(ingested_feed(spark, sf_dir)))


def check_incidence_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.check_range(incidence_7d(spark, sf_dir), "incidencia_7d", 0.0, 2000.0)


# ---------------------------------------------------------------- panel and metrics


def clean_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaned_panel(spark, sf_dir)


def incidence_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.incidence_7d(cleaned_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def growth_factor_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.growth_factor_7d(cleaned_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def weekly_case_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.weekly_case_totals(cleaned_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def panel_metrics_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.panel_metrics_7d(cleaned_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def hot_location_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same metrics over the feed in which one location sends half of all lines."""
    feed = feeds.ingest(spark, [table_path(sf_dir, "resent_reports")])
    return panel.panel_metrics_7d(panel.clean_panel(feed), lengths=feed_lengths(spark, sf_dir, "resent_reports"))


def latest_vaccination_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary.latest_vaccination_totals(ingested_feed(spark, sf_dir))


def rolling_mean_cases_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.rolling_mean_cases_7d(cleaned_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def death_incidence_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.death_incidence_7d(death_cases_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def death_growth_factor_7d(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.death_growth_factor_7d(death_cases_panel(spark, sf_dir), lengths=feed_lengths(spark, sf_dir))


def latest_panel_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = cleaned_panel(spark, sf_dir)
    return panel.latest_panel_rows(rows)


# ---------------------------------------------------------------- summaries and reports


def latest_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest totals, written as a CSV table and returned as read back."""
    path = storage.job_output_dir(spark, "latest_totals", sf_dir)
    sinks.csv_sink(summary.latest_totals(cleaned_panel(spark, sf_dir)), path)
    return sinks.csv_read(spark, path, jobs.LATEST_TOTALS_SCHEMA)


def metrics_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metrics summary, written as a CSV table and returned as read back."""
    path = storage.job_output_dir(spark, "metrics_summary", sf_dir)
    sinks.csv_sink(summary.metrics_summary(cleaned_panel(spark, sf_dir)), path)
    return sinks.csv_read(spark, path, jobs.SUMMARY_SCHEMA)


def summary_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five-column summary report, written as the table ``resumen``."""
    path = storage.job_output_dir(spark, "summary_report", sf_dir)
    sinks.summary_report(spark, summary.metrics_summary(cleaned_panel(spark, sf_dir)), path)
    return spark.read.parquet(f"{path}/resumen")


def summary_report_with_incidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The summary report with the latest 7-day incidence included, written as ``resumen``."""
    path = storage.job_output_dir(spark, "summary_report_with_incidence", sf_dir)
    sinks.summary_report(spark, summary.metrics_summary(cleaned_panel(spark, sf_dir)), path,
                         columns=sinks.SUMMARY_REPORT_WITH_INCIDENCE_COLUMNS)
    return spark.read.parquet(f"{path}/resumen")


def report_bundle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incidence, growth and summary published as one three-table report; returns the manifest."""
    out = storage.job_output_dir(spark, "report_bundle", sf_dir)
    return jobs.publish_bundle(spark, cleaned_panel(spark, sf_dir), out, lengths=feed_lengths(spark, sf_dir))


def busiest_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``iso_code`` with the most feed lines (ties: the smallest code), as a one-row DataFrame.

    Computed lazily with Spark: a grouped count and a top-1, nothing collected.
    """
    counts = read_table(spark, sf_dir, "daily_reports").groupBy("iso_code").count()
    return counts.orderBy(F.col("count").desc(), F.col("iso_code").asc()).limit(1).select("iso_code")


def country_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metrics summary of every location (the nation and all its regions) of the country
    with the most feed lines."""
    return summary.country_summary(ingested_feed(spark, sf_dir), busiest_country(spark, sf_dir))


def summary_as_published(spark: SparkSession, sf_dir: str) -> DataFrame:
    return jobs.summary_as_published(ingested_feed(spark, sf_dir), REPLAY_CUTOFFS)


# ---------------------------------------------------------------- audits


def quarantine_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = storage.job_output_dir(spark, "quarantine_violations", sf_dir)
    return audits.quarantine_violations(ingested_feed(spark, sf_dir), out)


def restated_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.restated_days(ingested_feed(spark, sf_dir))


def reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.reporting_gaps(cleaned_panel(spark, sf_dir))


def regional_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = storage.job_output_dir(spark, "regional_comparison", sf_dir)
    return audits.regional_comparison(ingested_feed(spark, sf_dir), read_table(spark, sf_dir, "countries"), out)


# ---------------------------------------------------------------- the repaired feed and its reports


def _repaired(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    out = storage.job_output_dir(spark, job, sf_dir)
    return repairs.repair_feed(spark, ingested_feed(spark, sf_dir), read_table(spark, sf_dir, "locations"), out)


def repaired_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _repaired(spark, sf_dir, "repaired_panel").select(*panel.PANEL_COLUMNS)


def area_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = _repaired(spark, sf_dir, "area_report")
    return repairs.area_report(rows, read_table(spark, sf_dir, "locations"), read_table(spark, sf_dir, "countries"))


def growth_phases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repairs.growth_phases(_repaired(spark, sf_dir, "growth_phases"))


def vaccination_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repairs.vaccination_milestones(_repaired(spark, sf_dir, "vaccination_milestones"), MILESTONES)


def compare_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repairs.compare_sources(ingested_feed(spark, sf_dir), feeds.ingest(spark, [table_path(sf_dir, "resent_reports")]))


def check_requested_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repairs.check_requested_names(
        read_table(spark, sf_dir, "run_requests"), cleaned_panel(spark, sf_dir), read_table(spark, sf_dir, "locations"))


def revised_incidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revisions.revise_incidence(spark, ingested_feed(spark, sf_dir), REVISION_CUTOFF, storage.scratch_dir(spark, "revised_incidence"))


# ---------------------------------------------------------------- jobs


def sorted_panel_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = storage.job_output_dir(spark, "sorted_panel_report", sf_dir)
    return jobs.sorted_panel_report(spark, cleaned_panel(spark, sf_dir), out)


def materialize_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = storage.job_output_dir(spark, "materialize_all", sf_dir)
    return jobs.publish_report(spark, ingested_feed(spark, sf_dir), out)


def run_requested_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = storage.job_output_dir(spark, "run_requested_reports", sf_dir)
    runs = read_table(spark, sf_dir, "run_requests")
    return jobs.requested_reports(spark, ingested_feed(spark, sf_dir), out, runs)


def profile_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.profile_table(ingested_feed(spark, sf_dir))


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.profile_columns(ingested_feed(spark, sf_dir))


def profile_all_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiles.profile_all_columns(ingested_feed(spark, sf_dir))


def profiling_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = feeds.source_failover(spark, feed_sources(sf_dir))
    return jobs.profiling_job(spark, raw, storage.job_output_dir(spark, "profiling_job", sf_dir))


def run_requested_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    runs = read_table(spark, sf_dir, "run_requests")
    return jobs.run_requested_profiles(ingested_feed(spark, sf_dir), runs)


def case_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return forecast.forecast_cases(forecast.weekly_cases(ingested_feed(spark, sf_dir), read_table(spark, sf_dir, "locations")))
