"""Sources and sinks: CSV scans, failover, snapshots and report writes, checked by reading back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from panelflow.plans import panel, summary
from panelflow.sources import feed as feeds
from panelflow.sources import sinks
from tests.feeds import golden, raw_feed, series

# A made-up feed file: columns in another order, an extra column, quoted names
# with commas and doubled quotes, missing tokens and padded numbers.
CSV_TEXT = '''population,location,date,new_cases,extra,line_no,iso_code,continent,new_deaths,total_cases,total_deaths,people_vaccinated,people_fully_vaccinated,published_at
100, Quito ,2024-01-01, 157 ,x,1,EC,South America,NA,,,n/a,NULL,2024-01-02 00:00:00
NaN,"Lima, ""centro""",2024-1-2,157.0,y,2,PE,South America,1,2,3,4,5,2024-01-03 00:00:00
-nan,Cusco,04/08/2022,bad,z,3,PE,,,,,,,2024-01-04 00:00:00
'''


def test_csv_scan_keeps_text_and_nulls_tokens(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    df = feeds.csv_scan(spark, str(path))
    assert df.columns == list(feeds.FEED_COLUMNS)
    rows = {r["line_no"]: r for r in df.collect()}
    assert rows[1]["location"] == " Quito " and rows[1]["new_cases"] == " 157 "
    assert rows[1]["new_deaths"] is None and rows[1]["people_vaccinated"] is None
    assert rows[1]["people_fully_vaccinated"] is None and rows[1]["total_cases"] is None
    assert rows[2]["location"] == 'Lima, "centro"' and rows[2]["population"] is None
    assert rows[3]["population"] is None and rows[3]["continent"] is None
    assert rows[3]["date"] == "04/08/2022" and rows[3]["new_cases"] == "bad"
    assert rows[1]["published_at"] == dt.datetime(2024, 1, 2)


def test_failover_reads_fallback_then_raises(spark, tmp_path):
    good = tmp_path / "good"
    raw_feed(spark, series("A", dt.date(2024, 1, 1), [1, 2], [1, 1])).write.parquet(str(good))
    missing = str(tmp_path / "missing")
    with pytest.warns(RuntimeWarning):
        df = feeds.source_failover(spark, [missing, str(good)])
    assert df.count() == 2
    with pytest.warns(RuntimeWarning), pytest.raises(RuntimeError):
        feeds.source_failover(spark, [missing, str(tmp_path / "also_missing")])


def test_failover_skips_only_what_cannot_be_opened(spark, tmp_path):
    good, corrupt, narrow = tmp_path / "good", tmp_path / "corrupt.parquet", tmp_path / "narrow"
    feed = raw_feed(spark, series("A", dt.date(2024, 1, 1), [1, 2], [1, 1]))
    feed.write.parquet(str(good))
    feed.drop("population").write.parquet(str(narrow))
    corrupt.write_text("no table")  # made up: a damaged download
    for primary in (str(corrupt), "nowhere://host/feed", "hdfs://no.such.host:1/feed"):
        with pytest.warns(RuntimeWarning):
            assert feeds.source_failover(spark, [primary, str(good)]).count() == 2
    with pytest.raises(AnalysisException):
        feeds.source_failover(spark, [str(narrow), str(good)])


def test_csv_keeps_line_breaks(spark, tmp_path):
    table = spark.createDataFrame([("North\nSouth", 1), ("East", 2)], "location string, n int")
    assert sinks.csv_sink(table, str(tmp_path / "names")) == 2
    assert sorted(sinks.csv_read(spark, str(tmp_path / "names"), table.schema).collect()) == sorted(table.collect())


def test_raw_snapshot_replaces_last_copy(spark, tmp_path):
    path = str(tmp_path / "snap")
    first = raw_feed(spark, series("A", dt.date(2024, 1, 1), [1, 2, 3], [1, 1, 1]))
    assert feeds.raw_snapshot(first, path).count() == 3
    second = raw_feed(spark, series("B", dt.date(2024, 1, 1), [1], [1]))
    again = feeds.raw_snapshot(second, path)
    assert [r["location"] for r in again.collect()] == ["B"]


def test_csv_sink_round_trip(spark, tmp_path):
    path = str(tmp_path / "totals")
    table = summary.latest_totals(panel.clean_panel(golden(spark)))
    assert sinks.csv_sink(table, path) == 2
    back = sinks.csv_read(spark, path, "location string, date date, total_cases double, "
                                       "people_vaccinated double")
    assert sorted(back.collect()) == sorted(table.collect())
    text = "".join(p.read_text() for p in sorted((tmp_path / "totals").glob("part-*.csv")))
    assert "Ecuador,2024-08-04,1077445.0," in text


def test_report_bundle_and_summary_report(spark, tmp_path):
    p = panel.clean_panel(golden(spark))
    metrics = panel.panel_metrics_7d(p)
    s = summary.metrics_summary(p)
    manifest = sinks.report_bundle(spark, [
        ("incidencia7d", metrics.select("location", "date", "incidencia_7d")),
        ("factor7d", metrics.select("location", "date", "factor_crec_7d")),
        ("resumen", s)], str(tmp_path / "report"))
    assert [tuple(r) for r in manifest.orderBy("position").collect()] == [
        (1, "incidencia7d", 28), (2, "factor7d", 28), (3, "resumen", 2)]
    assert spark.read.parquet(str(tmp_path / "report" / "resumen")).count() == 2
    sinks.summary_report(spark, s, str(tmp_path / "summary"))
    cols = spark.read.parquet(str(tmp_path / "summary" / "resumen")).columns
    assert cols == ["location", "ultima_fecha", "fecha_incidencia", "fecha_factor", "factor_crec_7d"]
    wider = sinks.summary_report_table(s, ["location", "incidencia_7", "missing"])
    assert wider.columns == ["location", "incidencia_7"]
