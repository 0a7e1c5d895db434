"""The report job and the profiling job on made-up feeds: outputs, status rows, reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.plans import jobs, panel
from tests.feeds import feed, golden, raw_feed, series

AS_OF = dt.date(2024, 8, 4)


def _status(df):
    return {r["name"]: (r["n_rows"], r["passed"]) for r in df.collect()}


def test_report_job_outputs_and_status(spark, tmp_path):
    out = str(tmp_path / "job")
    status = _status(jobs.report_job(spark, golden(spark), out, as_of=AS_OF))
    assert status == {
        "check_input": (28, True), "clean_panel": (28, None), "incidence_7d": (28, None),
        "check_incidence_range": (28, True), "growth_factor_7d": (28, None),
        "latest_totals": (2, None), "metrics_summary": (2, None), "summary_report": (2, None),
    }
    summary = spark.read.option("header", True).csv(f"{out}/metrics_summary")
    assert sorted(r["location"] for r in summary.collect()) == ["Ecuador", "Peru"]
    report = spark.read.parquet(f"{out}/summary_report/resumen")
    assert report.columns == ["location", "ultima_fecha", "fecha_incidencia", "fecha_factor", "factor_crec_7d"]


def test_failed_check_stops_nothing_and_rerun_replaces(spark, tmp_path):
    out = str(tmp_path / "job")
    jobs.report_job(spark, golden(spark), out, as_of=AS_OF)
    rows = series("Solo", dt.date(2024, 7, 1), [1] * 3, [100, 0, 100])
    status = _status(jobs.report_job(spark, feed(spark, rows), out, as_of=AS_OF))
    assert status["check_input"] == (3, False)
    assert status["metrics_summary"] == (1, None)
    assert [r["location"] for r in spark.read.parquet(f"{out}/report/resumen").collect()] == ["Solo"]
    assert spark.read.parquet(f"{out}/clean_panel").count() == 3


def test_runs_are_kept_apart(spark, tmp_path):
    runs = spark.createDataFrame(
        [(1, "Ecuador", dt.date(2024, 8, 1)), (2, None, None), (3, "Nowhere", AS_OF)],
        "run_id long, entities string, as_of date")
    status = jobs.requested_reports(spark, golden(spark), str(tmp_path / "runs"), runs)
    got = {(r["run_id"], r["name"]): (r["n_rows"], r["passed"]) for r in status.collect()}
    assert got[(1, "clean_panel")] == (14, None) and got[(2, "clean_panel")] == (28, None)
    assert got[(3, "clean_panel")] == (0, None) and got[(3, "check_incidence_range")] == (0, True)
    assert got[(1, "check_input")] == (28, False) and got[(3, "check_input")] == (28, True)
    assert len(got) == 24


def test_as_many_jobs_for_many_runs_as_for_few(spark, tmp_path):
    """Spark's job numbers tell how many jobs each call started."""
    tracker, n_jobs = spark.sparkContext.statusTracker(), []
    for n in (2, 40):
        runs = spark.createDataFrame([(k, "Peru" if k % 2 else None, AS_OF) for k in range(n)], "run_id long, entities string, as_of date")
        spark.sparkContext.setJobGroup(f"runs-{tmp_path}-{n}", "")
        status = jobs.requested_reports(spark, golden(spark), str(tmp_path / f"runs-{n}"), runs)
        n_jobs.append(len(tracker.getJobIdsForGroup(f"runs-{tmp_path}-{n}")))
        assert status.count() == 8 * n
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert n_jobs[0] > 10 and abs(n_jobs[1] - n_jobs[0]) <= 3


def test_the_panel_is_sorted_once(spark, tmp_path, monkeypatch):
    plans = []
    write_table = jobs.write_table

    def spy(df, path, *rest, **more):
        plans.append(df._jdf.queryExecution().toString())
        return write_table(df, path, *rest, **more)

    monkeypatch.setattr(jobs, "write_table", spy)
    jobs.sorted_panel_report(spark, panel.clean_panel(golden(spark)), str(tmp_path))
    assert len(plans) == 1 and "rangepartitioning" not in plans[0]


def test_replay_takes_late_and_revised_lines_from_their_cutoff_on(spark):
    """20 days of one case each; later lines revise the last day and add one before it."""
    rows = series("A", dt.date(2024, 1, 1), [1] * 20, [100000] * 20)
    rows += series("A", dt.date(2024, 1, 20), [8], [100000]) + series("A", dt.date(2024, 1, 19), [15], [100000])
    published = F.when(F.col("line_no") <= 20, F.lit("2024-02-01 10:00:00")).otherwise(F.lit("2024-02-02 23:59:59"))
    lines = feed(spark, rows).withColumn("published_at", published.cast("timestamp_ntz"))
    found = jobs.summary_as_published(lines, ["2024-02-03", "2024-01-31", "2024-02-01", "2024-02-02"]).collect()
    # From 2 February on the last 7 rows hold the cases 1 1 1 1 15 1 8.
    assert {str(r.cutoff): (r.cases_7d, r.cases_7d_prev, r.incidencia_7) for r in found} == {
        "2024-02-01": (7, 7, 1.0), "2024-02-02": (28, 7, 4.0), "2024-02-03": (28, 7, 4.0)}


def test_profiling_job(spark, tmp_path):
    rows = series("A", dt.date(2024, 1, 1), [1, None, 3], [10, 10, 10])
    rows += series("B", dt.date(2024, 1, 1), [5], [10])
    manifest = jobs.profiling_job(spark, raw_feed(spark, rows), str(tmp_path / "prof"), "A")
    assert [tuple(r) for r in manifest.collect()] == [("tabla_perfilado", 4), ("tabla_perfilado_detalle", 3)]
    table = spark.read.option("header", True).csv(str(tmp_path / "prof" / "tabla_perfilado"))
    assert {r["kpi"]: r["valor"] for r in table.collect()}["filas"] == "3"
    detail = spark.read.option("header", True).csv(str(tmp_path / "prof" / "tabla_perfilado_detalle"))
    assert detail.where(F.col("columna") == "new_cases").first()["n_nulos"] == "1"
