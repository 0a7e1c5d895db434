"""Streaming jobs end equal to the batch datasets over the same lines, late and repeated lines included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.functions import parse_number
from panelflow.operators import checks
from panelflow.plans import panel, profiles, summary
from panelflow.sources.feed import ingest_table
from panelflow.streaming import feed_stream as fs
from tests.feeds import raw_feed, series

AS_OF = dt.date(2024, 8, 4)


def _rows():
    a = series("A", dt.date(2024, 7, 1), list(range(1, 21)), [100000] * 20,
               total_cases=list(range(20)), people_vaccinated=[5] * 19 + [None])
    b = series("B", dt.date(2024, 7, 10), [3] * 16, [50000] * 16, total_cases=[1] * 16)
    lines = []
    for i in range(max(len(a), len(b))):
        lines += a[i:i + 1] + b[i:i + 1]
    late = dict(a[3], new_cases="99")      # a revised line that arrives late
    repeat = dict(b[5])                     # a repeated line
    odd = dict(a[0], date="2024-02-30", population="bad")
    return lines[:20] + [late] + lines[20:] + [repeat, odd]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The made-up feed landed as four Parquet files, in line order."""
    root = tmp_path_factory.mktemp("landing")
    raw = raw_feed(spark, _rows())
    n = raw.count()
    step = n // 4 + 1
    for i in range(4):
        part = raw.where(F.col("line_no").between(i * step + 1, (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(str(root / "feed"))
    return str(root / "feed"), raw


def _stream(spark, landed, tmp_path):
    landing, raw = landed
    return fs.read_feed_stream(spark, landing), str(tmp_path / "out"), str(tmp_path / "cp"), raw


def test_clean_panel_stream(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    got = fs.stream_clean_panel(stream, out, cp)
    want = panel.clean_panel(ingest_table(raw))
    assert sorted(got.collect()) == sorted(want.collect())


def test_latest_totals_stream(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    got = fs.stream_latest_totals(stream, out, cp)
    want = summary.latest_totals(panel.clean_panel(ingest_table(raw)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_metrics_summary_stream(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    got = fs.stream_metrics_summary(stream, out, cp)
    want = summary.metrics_summary(panel.clean_panel(ingest_table(raw)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_incidence_stream(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    got = fs.stream_incidence_7d(stream, out, cp)
    want = panel.incidence_7d(panel.clean_panel(ingest_table(raw)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_check_input_stream(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    got = fs.stream_check_input(stream, out, cp, as_of=AS_OF).collect()
    feed = ingest_table(raw).withColumn("population_value", parse_number("population"))
    want = checks.check_input(feed, as_of=AS_OF).collect()
    assert got == want
    assert not got[0]["passed"] and got[0]["n_violations"] >= 3


def test_check_input_stream_after_a_later_start(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    feed = ingest_table(raw).withColumn("population_value", parse_number("population"))
    found = []
    for day in (dt.date(2024, 7, 5), dt.date(2024, 7, 12)):
        got = fs.stream_check_input(stream, out, cp, as_of=day).collect()
        assert got == checks.check_input(feed, as_of=day).collect()
        found.append(got[0]["n_violations"])
    assert found[0] > found[1]


def test_profile_table_stream(spark, landed, tmp_path):
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    got = fs.stream_profile_table(stream, out, cp).collect()
    assert got == profiles.profile_table(ingest_table(raw)).collect()


def test_restart_takes_only_new_files(spark, landed, tmp_path):
    landing, raw = landed
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    fs.stream_clean_panel(fs.read_feed_stream(spark, landing), out, cp)
    again = fs.stream_clean_panel(fs.read_feed_stream(spark, landing), out, cp)
    assert again.count() == panel.clean_panel(ingest_table(raw)).count()


RESTARTS = {
    "clean_panel": (fs.stream_clean_panel, lambda f: panel.clean_panel(f)),
    "latest_totals": (fs.stream_latest_totals, lambda f: summary.latest_totals(panel.clean_panel(f))),
    "metrics_summary": (fs.stream_metrics_summary, lambda f: summary.metrics_summary(panel.clean_panel(f))),
    "incidence_7d": (fs.stream_incidence_7d, lambda f: panel.incidence_7d(panel.clean_panel(f))),
    "profile_table": (fs.stream_profile_table, profiles.profile_table),
    "check_input": (lambda *a: fs.stream_check_input(*a, as_of=AS_OF), lambda f: checks.check_input(
        f.withColumn("population_value", parse_number("population")), as_of=AS_OF)),
}


@pytest.mark.parametrize("name", list(RESTARTS))
def test_restart_with_new_files(spark, tmp_path, name):
    """Stopped after some of the lines, a job goes on with those that landed since, late ones included."""
    job, batch = RESTARTS[name]
    raw = raw_feed(spark, _rows())
    landing, out, cp = (str(tmp_path / folder) for folder in ("feed", "out", "cp"))
    for lines in (F.col("line_no") <= 18, F.col("line_no") > 18):
        raw.where(lines).repartition(2).write.mode("append").parquet(landing)
        got = job(fs.read_feed_stream(spark, landing, max_files=2), out, cp)
        assert sorted(got.collect()) == sorted(batch(ingest_table(spark.read.parquet(landing))).collect())


def test_no_file_has_landed(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    stream = fs.read_feed_stream(spark, str(tmp_path / "feed"))
    for name in ("latest_totals", "metrics_summary", "incidence_7d"):
        assert RESTARTS[name][0](stream, str(tmp_path / name), str(tmp_path / f"cp-{name}")).count() == 0


def _days(spark, location, first, n, step=1, line=1):
    """Panel rows of a made-up location, ``step`` days apart."""
    start = dt.date.fromisoformat(first)
    return spark.createDataFrame(
        [(location, start + dt.timedelta(days=k * step), float((line + k) % 13), 1000.0, line + k) for k in range(n)], fs.TAIL_SCHEMA)


def test_a_batch_reads_the_months_it_touches(spark, tmp_path):
    """Besides a new line's month, those with the six rows before and after: one each for daily
    series, more for one that reports every twelve days."""
    store = fs.IncidenceStore(spark, str(tmp_path))
    store.prepare()
    batches = [_days(spark, "Daily", "2023-01-01", 365).union(_days(spark, "Rare", "2023-01-05", 30, 12, 1000)),
               _days(spark, "Daily", "2023-06-10", 1, line=2000), _days(spark, "Rare", "2023-06-10", 1, line=2001),
               _days(spark, "Daily", "2024-01-01", 3, line=2002)]
    read = []
    for number, batch in enumerate(batches):
        store.write(batch, number)
        read.append(sorted(r.month[2:] for r in spark.read.parquet(f"{tmp_path}/reads/batch_id={number}").select("month").distinct().collect()))
    assert read[1] == ["23-05", "23-06", "23-07"]
    assert read[2] == ["23-03", "23-04", "23-05", "23-06", "23-07", "23-08", "23-09"]
    assert read[3] == ["23-12", "24-01"]
    store.write(batches[3], 3)  # a batch that is replayed changes nothing
    everything = batches[0].union(batches[1]).union(batches[2]).union(batches[3])
    assert sorted(store.series().collect()) == sorted(panel.incidence_7d(everything).collect())


def test_incidence_batches_hold_what_windows_read(spark, landed, tmp_path, monkeypatch):
    """Other columns are not parsed, and the newest values are found without sorting the series for groups."""
    stream, out, cp, _ = _stream(spark, landed, tmp_path)
    columns, write = [], fs.IncidenceStore.write

    def spy(store, batch, batch_id):
        columns.append(tuple(batch.columns))
        write(store, batch, batch_id)

    monkeypatch.setattr(fs.IncidenceStore, "write", spy)
    series = fs.stream_incidence_7d(stream, out, cp)
    assert set(columns) == {fs.TAIL_COLUMNS}
    assert "SortAggregate" not in series._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["profile_table", "check_input"])
def test_key_counts_need_no_state(spark, landed, tmp_path, name):
    """Counts add up in the store, so a batch looks up none of the earlier keys."""
    stream, out, cp, raw = _stream(spark, landed, tmp_path)
    job, batch = RESTARTS[name]
    assert job(stream, out, cp).collect() == batch(ingest_table(raw)).collect()
    assert (tmp_path / "cp" / "offsets").exists() and not list((tmp_path / "cp").glob("state/*"))
