"""Whole jobs: the report job (once, or once per requested run), the profiling job
and the summary replayed as published.

The report job writes every dataset it produces and reads the written tables
back, so later steps start from storage rather than from a long lineage, and a
lost executor costs at most the step it was in. Its outputs are published
together (``panelflow.sources.editions``), so a stopped job leaves the report
before it in place.

A location's metrics do not depend on the run that asks for them. Requested
runs therefore share one set of tables over all locations, computed once. A
small table of runs and locations is joined to them, so counting, checking and
writing take as many steps for a hundred runs as for one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.operators.aggregates import duplicate_count_expr, row_count
from panelflow.operators.checks import check_range, not_null_violations, range_violations
from panelflow.operators.series_split import series_lengths
from panelflow.operators.tables import filter_entities, last_rows, latest_row, sort_panel
from panelflow.plans.panel import ORDER, clean_panel, panel_lines, panel_metrics_7d, parsed_lines, with_window_metrics
from panelflow.plans.profiles import entity_list, kpi_rows, profile_aggregates, profile_columns, profile_table
from panelflow.plans.summary import (
    LATEST_TOTALS_COLUMNS,
    SUMMARY_DEPTH,
    latest_totals,
    metrics_summary,
    summary_from_metrics,
    summary_of_latest,
)
from panelflow.sources import editions
from panelflow.sources.feed import ingest_table, raw_snapshot
from panelflow.sources.sinks import MANIFEST_SCHEMA, csv_sink, report_bundle, summary_report_table, write_table
from panelflow.sources.storage import checkpointed

log = logging.getLogger(__name__)

STATUS_SCHEMA = "name string, n_rows long, passed boolean"
SUMMARY_SCHEMA = (
    "location string, ultima_fecha string, fecha_incidencia string, incidencia_7 double, "
    "fecha_factor string, factor_crec_7d double, cases_7d long, cases_7d_prev long"
)
LATEST_TOTALS_SCHEMA = "location string, date date, total_cases double, people_vaccinated double"


# ---------------------------------------------------------------- report job


@dataclass
class ReportTables:
    """Saved tables that reports are made from.

    ``days`` has, for each date of the unfiltered feed, its lines and how often
    they break a rule that needs no reference day; the others are per location.
    """

    days: DataFrame
    panel: DataFrame
    metrics: DataFrame
    totals: DataFrame
    summary: DataFrame


def _lines_by_day(lines: DataFrame) -> DataFrame:
    broken = (not_null_violations(["location", "date"])
              + F.count_if(F.coalesce("population", F.lit(0.0)) <= 0)
              + duplicate_count_expr(["location", "date"]))
    return lines.groupBy("date").agg(row_count().alias("n_lines"), broken.alias("n_broken"))


def report_tables(spark: SparkSession, feed: DataFrame, out: str,
                  entities: Iterable[str] | DataFrame | None = None) -> ReportTables:
    """Compute each table once, save it under ``out`` and read it back. The feed is read and parsed once."""

    def saved(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    lines = saved(parsed_lines(feed), "feed_lines")
    days = saved(_lines_by_day(lines), "feed_days")
    panel = saved(filter_entities(panel_lines(lines), "location", entities), "clean_panel")
    lengths = saved(series_lengths(panel, ["location"]), "location_rows")
    metrics = saved(with_window_metrics(panel, lengths=lengths), "panel_metrics")
    latest = saved(latest_row(metrics, ["location"], ORDER), "latest_rows")
    return ReportTables(days, panel, metrics, latest.select(*LATEST_TOTALS_COLUMNS), summary_of_latest(latest))


def _input_verdict(days: DataFrame, as_of: dt.date | str | None) -> tuple[str, int, bool]:
    day = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    late = F.when(F.col("date") > day, F.col("n_lines")).otherwise(0)
    lines, broken = days.agg(F.sum("n_lines"), F.sum(F.col("n_broken") + late)).first()
    return "check_input", lines or 0, not broken


def _incidence(metrics: DataFrame) -> DataFrame:
    return metrics.select("location", "date", "incidencia_7d", "line_no")


def _growth(metrics: DataFrame) -> DataFrame:
    return metrics.select("location", "date", "factor_crec_7d", "line_no")


def write_reports(spark: SparkSession, tables: ReportTables, out: str, as_of: dt.date | str | None = None,
                  report_format: str = "parquet") -> list[tuple[str, int, bool | None]]:
    """Write the reports under ``out``; one status row per output and check.

    Tables with one row per location are written in order of location.
    """
    totals = sort_panel(tables.totals, ["location"], [])
    summary = sort_panel(tables.summary, ["location"], [])
    in_range = check_range(_incidence(tables.metrics), "incidencia_7d", 0.0, 2000.0).first()
    status = [
        _input_verdict(tables.days, as_of),
        ("clean_panel", tables.panel.count(), None),
        ("incidence_7d", write_table(_incidence(tables.metrics), f"{out}/report/incidencia7d", report_format), None),
        ("check_incidence_range", in_range["n_rows"], in_range["passed"]),
        ("growth_factor_7d", write_table(_growth(tables.metrics), f"{out}/report/factor7d", report_format), None),
        ("latest_totals", csv_sink(totals, f"{out}/latest_totals"), None),
        ("metrics_summary", csv_sink(summary, f"{out}/metrics_summary"), None),
    ]
    write_table(summary, f"{out}/report/resumen", report_format)
    report = write_table(summary_report_table(summary), f"{out}/summary_report/resumen", report_format)
    status.append(("summary_report", report, None))
    write_table(spark.createDataFrame(status, STATUS_SCHEMA).coalesce(1), f"{out}/status")
    return status


def report_job(spark: SparkSession, feed: DataFrame, out: str, entities: Iterable[str] | DataFrame | None = None,
               as_of: dt.date | str | None = None, report_format: str = "parquet") -> DataFrame:
    """Run the report job and return one status row per output and check.

    ``feed`` holds ingest rows (tokens nulled, date parsed); ``as_of`` is the
    reference day of the "no future dates" rule, today by default. Written under
    ``out``: ``clean_panel``, ``panel_metrics``, ``latest_totals`` and
    ``metrics_summary`` (CSV with a header), the three-table report
    ``report/{incidencia7d,factor7d,resumen}``, ``summary_report/resumen`` and
    the ``status`` rows. Failed checks are data and stop nothing.
    """
    out = out.rstrip("/")
    tables = report_tables(spark, feed, out, entities)
    return spark.createDataFrame(write_reports(spark, tables, out, as_of, report_format), STATUS_SCHEMA)


#: Where the report job puts the output that a status row counts.
_PLACES = {"clean_panel": "clean_panel", "incidence_7d": "report/incidencia7d", "growth_factor_7d": "report/factor7d",
           "latest_totals": "latest_totals", "metrics_summary": "metrics_summary", "summary_report": "summary_report/resumen"}


def publish_report(spark: SparkSession, feed: DataFrame, path: str, entities: Iterable[str] | DataFrame | None = None,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """The report job as an edition of ``path`` (``panelflow.sources.editions``): readers get all its outputs at once."""
    status: list = []

    def write(folder: str) -> list[tuple[str, int]]:
        status.extend(report_job(spark, feed, folder, entities, as_of).collect())
        sizes = [(_PLACES[r.name], r.n_rows) for r in status if r.name in _PLACES]
        summaries = next(r.n_rows for r in status if r.name == "metrics_summary")
        return [*sizes, ("report/resumen", summaries), ("status", len(status))]

    editions.publish(spark, path, write)
    return spark.createDataFrame(status, STATUS_SCHEMA)


def bundle_tables(metrics: DataFrame) -> list[tuple[str, DataFrame]]:
    """The three tables of the report, by name, from saved ``panel_metrics_7d`` rows."""
    return [("incidencia7d", _incidence(metrics)), ("factor7d", _growth(metrics)), ("resumen", summary_from_metrics(metrics))]


def publish_bundle(spark: SparkSession, panel: DataFrame, path: str, lengths: DataFrame | None = None, label: str | None = None,
                   tables: Callable[[DataFrame], Iterable[tuple[str, DataFrame]]] = bundle_tables) -> DataFrame:
    """Publish incidence, growth and summary of a panel as one edition of ``path``; returns the manifest.

    The windows run once, before the tables are written. ``tables`` may choose others from their result.
    """
    manifest: list = []

    def write(folder: str) -> list[tuple[str, int]]:
        write_table(panel_metrics_7d(panel, lengths=lengths), f"{folder}/panel_metrics")
        metrics = spark.read.parquet(f"{folder}/panel_metrics")
        manifest.extend(report_bundle(spark, tables(metrics), folder).collect())
        return [(r.name, r.n_rows) for r in manifest]

    editions.publish(spark, path, write, label)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


# ---------------------------------------------------------------- requested runs

#: The tables that every run gets, with their format.
RUN_TABLES = {"clean_panel": "parquet", "report/incidencia7d": "parquet", "report/factor7d": "parquet", "report/resumen": "parquet",
              "summary_report/resumen": "parquet", "latest_totals": "csv", "metrics_summary": "csv"}


def run_locations(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """``(run_id, location)`` for every known location that a run asks for; a null list asks for all."""
    named = run_entity_names(runs).join(locations, "location").select("run_id", "location")
    # Runs are parameters that people typed, not data: few and small.
    every = [r.run_id for r in runs.where("entities IS NULL").select("run_id").collect()]
    ids = F.array(*map(F.lit, every)).cast("array<long>")
    return named.unionByName(locations.select(F.explode(ids).alias("run_id"), "location"))


def run_statuses(tables: ReportTables, runs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The status rows of all runs together: each table is read once, however many runs there are.

    Rows are counted per location, and runs add up those counts. Future dates are counted per day
    and handed to each run whose reference day lies before.
    """
    in_range = range_violations("incidencia_7d", 0.0, 2000.0)
    sizes = tables.metrics.groupBy("location").agg(row_count().alias("n"), F.count("incidencia_7d").alias("n_in"), in_range.alias("v_in"))
    per_run = wanted.join(sizes, "location").groupBy("run_id").agg(
        F.sum("n").alias("n"), F.sum("n_in").alias("n_in"), F.sum("v_in").alias("v_in"), row_count().alias("n_loc"))
    days = F.array(*[F.struct(F.lit(r.run_id).cast("long").alias("run_id"),
                              F.current_date().alias("as_of") if r.as_of is None else F.lit(r.as_of).alias("as_of"))
                     for r in runs.select("run_id", "as_of").collect()])
    late = (tables.days.select("n_lines", F.explode(F.filter(days, lambda r: r["as_of"] < F.col("date"))).alias("r"))
            .groupBy("r.run_id").agg(F.sum("n_lines").alias("late")))
    lines, broken = tables.days.agg(F.sum("n_lines"), F.sum("n_broken")).first()
    counted = runs.select("run_id").join(per_run, "run_id", "left").join(late, "run_id", "left").fillna(0)

    def row(name: str, n_rows: Column, passed: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("name"), n_rows.cast("long").alias("n_rows"),
                        (F.lit(None) if passed is None else passed).cast("boolean").alias("passed"))

    per_line = [row(name, F.col("n")) for name in ("clean_panel", "incidence_7d", "growth_factor_7d")]
    per_location = [row(name, F.col("n_loc")) for name in ("latest_totals", "metrics_summary", "summary_report")]
    return counted.select("run_id", F.inline(F.array(
        row("check_input", F.lit(lines or 0), F.col("late") + F.lit(broken or 0) == 0),
        row("check_incidence_range", F.col("n_in"), F.col("v_in") == 0), *per_line, *per_location)))


def write_runs(tables: ReportTables, wanted: DataFrame, folder: str) -> None:
    """Write each run's outputs to ``<folder>/<table>/run_id=<id>``, every table for all runs at once.

    Tables with one row per location stand in order of location.
    """
    for name, fmt in RUN_TABLES.items():
        rows = {"clean_panel": tables.panel, "report/incidencia7d": _incidence(tables.metrics), "report/factor7d": _growth(tables.metrics),
                "latest_totals": tables.totals, "summary_report/resumen": summary_report_table(tables.summary)}.get(name, tables.summary)
        chosen = rows.join(wanted, "location").select("run_id", *rows.columns)
        if name not in ("clean_panel", "report/incidencia7d", "report/factor7d"):
            chosen = sort_panel(chosen, ["run_id", "location"], [])
        write_table(chosen, f"{folder}/{name}", fmt, partition_by=["run_id"], add=True)


def requested_reports(spark: SparkSession, feed: DataFrame, out: str, runs: DataFrame) -> DataFrame:
    """The report job for every row of ``runs``: ``run_id``, ``entities`` (comma list, null for all), ``as_of``.

    All runs are published as one edition of ``out``, each run's outputs apart under ``run_id=<id>``
    of every table. They are written together. Should that fail, each run is written on its own, so
    that one that cannot be written stops no other; the edition then holds the others, which are those
    with status rows, and an error names the failed ones. Returns the status rows of all runs.
    """
    failed: dict[int, BaseException] = {}

    def write(folder: str) -> list[tuple[str, int]]:
        tables = report_tables(spark, feed, f"{folder}/all_locations")
        write_table(run_locations(runs, tables.totals.select("location")), f"{folder}/run_locations")
        wanted = spark.read.parquet(f"{folder}/run_locations")
        write_table(run_statuses(tables, runs, wanted).coalesce(1), f"{folder}/all_statuses")
        status = spark.read.parquet(f"{folder}/all_statuses")
        place = "runs"
        try:
            write_runs(tables, wanted, f"{folder}/{place}")
        except Exception:
            log.exception("the runs could not be written together; each is now written on its own")
            place = "single_runs"
            for run_id in [r.run_id for r in runs.select("run_id").collect()]:  # one by one: they share the tables' folders
                try:
                    write_runs(tables, wanted.where(F.col("run_id") == run_id), f"{folder}/{place}")
                except Exception as error:
                    log.exception("report run %s failed", run_id)
                    failed[run_id] = error
        status = status.where(~F.col("run_id").isin(list(failed)))
        n_rows = write_table(status, f"{folder}/{place}/status", partition_by=["run_id"])
        sizes = {r.name: r.n_rows for r in status.groupBy("name").agg(F.sum("n_rows").alias("n_rows")).collect()}
        names = {place_: sizes.get(name, 0) for name, place_ in _PLACES.items()} | {"report/resumen": sizes.get("metrics_summary", 0)}
        return [*((f"{place}/{name}", n) for name, n in names.items()), (f"{place}/status", n_rows)]

    editions.publish(spark, out, write)
    if failed:
        raise RuntimeError(f"report runs failed: {sorted(failed)}") from next(iter(failed.values()))
    tables = editions.edition_tables(spark, out)
    status = spark.read.parquet(next(path for name, path in tables.items() if name.endswith("/status")))
    return status.select(F.col("run_id").cast("long").alias("run_id"), "name", "n_rows", "passed")


def sorted_panel_report(spark: SparkSession, panel: DataFrame, out: str) -> DataFrame:
    """Publish the clean panel in reading order: by location, date and ``line_no``, numbered from 1.

    Rows are sorted once, over the whole cluster. The sorted partitions are kept, the rows of
    all earlier ones are added to the places in each, and every partition writes its own file, so
    the files of ``out/clean_panel`` follow each other in order of ``position``.
    ``latest_totals`` and ``metrics_summary`` lie beside it in order of location.
    """
    out = out.rstrip("/")
    # The id has the partition's number above bit 33 and counts its rows below.
    ordered = checkpointed(sort_panel(panel, ["location"], ORDER).withColumn("place", F.monotonically_increasing_id()))
    lines = ordered.withColumn("task", F.shiftright("place", 33))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("task").agg(row_count().alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    position = F.col("start") + F.col("place").bitwiseAND(2 ** 33 - 1) + 1
    # One row per partition: the broadcast is as small as the list of tasks, and the lines stay where they are.
    numbered = lines.join(F.broadcast(starts), "task").select(position.alias("position"), *panel.columns)
    write_table(numbered, f"{out}/clean_panel")
    csv_sink(sort_panel(latest_totals(ordered), ["location"], []), f"{out}/latest_totals")
    csv_sink(sort_panel(metrics_summary(ordered), ["location"], []), f"{out}/metrics_summary")
    return spark.read.parquet(f"{out}/clean_panel").orderBy("position")


# ---------------------------------------------------------------- profiling job


def profiling_job(spark: SparkSession, raw: DataFrame, out: str,
                  entities: str | Iterable[str] | None = None) -> DataFrame:
    """Snapshot the raw feed, then write the table and column profiles of the chosen entities.

    The profiles are computed from the saved copy, not from the source, and
    written as CSV tables ``tabla_perfilado`` and ``tabla_perfilado_detalle``.
    Returns the manifest ``(name, n_rows)``.
    """
    out = out.rstrip("/")
    saved = raw_snapshot(raw, f"{out}/raw_snapshot")
    feed = ingest_table(saved)
    wanted = entity_list(entities)
    rows = [
        ("tabla_perfilado", csv_sink(profile_table(feed, wanted), f"{out}/tabla_perfilado", True)),
        ("tabla_perfilado_detalle",
         csv_sink(profile_columns(feed, wanted), f"{out}/tabla_perfilado_detalle", True)),
    ]
    return spark.createDataFrame(rows, "name string, n_rows long")


def run_entity_names(runs: DataFrame) -> DataFrame:
    """``(run_id, location)`` for every name in the runs' comma lists.

    Names are trimmed, empty names dropped and repeats kept once; matching is
    then exact. Runs whose list is null (all entities) give no rows here.
    """
    names = runs.where(F.col("entities").isNotNull()).select(
        "run_id", F.explode(F.split("entities", ",")).alias("location"))
    names = names.select("run_id", F.regexp_replace("location", r"(?U)^\s+|\s+$", "").alias("location"))
    return names.where(F.col("location") != "").distinct()


def run_requested_profiles(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The four-line table profile of every requested run, tagged with ``run_id``.

    Lines are profiled once per location; runs add up those small rows, and a
    run over all entities takes their total. A run whose names match nothing
    still gets its four rows (``0``, null, null, ``True``).
    """
    sums = [F.sum("filas").alias("filas"), F.min("fecha_min").alias("fecha_min"),
            F.max("fecha_max").alias("fecha_max"), F.sum("n_dup").alias("n_dup")]
    locations = feed.groupBy("location").agg(*profile_aggregates())
    named = run_entity_names(runs).join(locations, "location").groupBy("run_id").agg(*sums)
    total = locations.agg(*sums).withColumn("everyone", F.lit(True))
    everyone = runs.where(F.col("entities").isNull()).select("run_id", F.lit(True).alias("everyone"))
    every = everyone.join(total, "everyone").select(named.columns)
    per_run = runs.select("run_id").join(named.unionByName(every), on="run_id", how="left")
    return per_run.select(
        "run_id",
        F.inline(kpi_rows(F.col("filas"), F.col("fecha_min"), F.col("fecha_max"), F.col("n_dup"))),
    )


# ---------------------------------------------------------------- replay


def summary_as_published(
    feed: DataFrame,
    cutoffs: Sequence[dt.date | str],
    entities: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """The metrics summary as it read at the end of each cutoff day.

    A line counts from the first cutoff on or after the day it was published.
    A summary depends on a location's last 14 rows, and the last 14 at a cutoff
    are among the last 14 that each cutoff so far brought in; only those rows
    are copied to later cutoffs.
    """
    days = F.array(*[F.lit(day).cast("date") for day in sorted({str(d) for d in cutoffs})])
    published = F.col("published_at")
    seen = F.get(F.filter(days, lambda d: published < F.date_add(d, 1).cast("timestamp_ntz")), 0)
    lines = feed.withColumn("cutoff", seen).where("cutoff IS NOT NULL")
    keys = ("cutoff", "location")
    new = last_rows(clean_panel(lines, entities, carry=["cutoff"]), keys, ORDER, SUMMARY_DEPTH)
    later = F.explode(F.filter(days, lambda d: d >= F.col("cutoff")))
    return metrics_summary(new.withColumn("cutoff", later), keys=keys)
