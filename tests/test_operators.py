"""Table operators and global aggregates on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from panelflow.operators import aggregates, tables

D = dt.date


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([
        ("B", D(2024, 1, 2), 3.0, 1),
        ("A", D(2024, 1, 3), None, 2),
        ("A", D(2024, 1, 1), 1.0, 3),
        (None, D(2024, 1, 5), 2.0, 4),
        ("A", None, 5.0, 5),
        ("A", D(2024, 1, 1), 7.0, 6),
    ], "location string, date date, v double, line_no long")


def test_sort_panel_orders_keys_then_dates_nulls_last(rows):
    got = [(r["location"], r["date"], r["line_no"]) for r in
           tables.sort_panel(rows, ["location"], ["date", "line_no"]).collect()]
    assert got == [("A", D(2024, 1, 1), 3), ("A", D(2024, 1, 1), 6), ("A", D(2024, 1, 3), 2),
                   ("A", None, 5), ("B", D(2024, 1, 2), 1), (None, D(2024, 1, 5), 4)]


def test_latest_row_keeps_whole_row_with_nulls(rows):
    got = {r["location"]: (r["date"], r["v"]) for r in
           tables.latest_row(rows.dropna(subset=["date"]), ["location"], ["date", "line_no"]).collect()}
    assert got == {"A": (D(2024, 1, 3), None), "B": (D(2024, 1, 2), 3.0), None: (D(2024, 1, 5), 2.0)}


def test_selects_renames_and_fills(rows):
    with pytest.raises(AnalysisException):
        tables.select_required(rows, ["location", "missing"]).columns
    assert tables.select_existing(rows, ["v", "missing", "location"]).columns == ["v", "location"]
    assert tables.rename_columns(rows, {"date": "fecha"}).columns[1] == "fecha"
    assert tables.drop_null_keys(rows, ["location", "date"]).count() == 4
    assert tables.fill_nulls(rows, ["v"]).where("v = 0").count() == 1


def test_filter_entities_exact_and_by_table(spark, rows):
    assert tables.filter_entities(rows, "location", ["A"]).count() == 4
    assert tables.filter_entities(rows, "location", ["a", " A"]).count() == 0
    assert tables.filter_entities(rows, "location", None).count() == 6
    names = spark.createDataFrame([("B",), (None,), ("B",)], "name string")
    assert tables.filter_entities(rows, "location", names).count() == 1
    assert tables.split_entities(" Ecuador ,Peru,,Peru, ") == ["Ecuador", "Peru"]
    assert tables.split_entities(None) is None


def test_outer_join_keeps_both_sides(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2)], "k string, x int")
    right = spark.createDataFrame([("B", 3), ("C", 4)], "k string, y int")
    got = sorted(tuple(r) for r in tables.outer_join(left, right, ["k"]).collect())
    assert got == [("A", 1, None), ("B", 2, 3), ("C", None, 4)]


def test_shape_extent_and_duplicates(rows):
    assert tuple(aggregates.table_shape(rows).first()) == (6, 4)
    assert tuple(aggregates.date_extent(rows, "date").first()) == (D(2024, 1, 1), D(2024, 1, 5))
    assert aggregates.duplicate_count(rows, ["location", "date"]).first()[0] == 1
    empty = rows.where("false")
    assert tuple(aggregates.table_shape(empty).first()) == (0, 4)
    assert tuple(aggregates.date_extent(empty, "date").first()) == (None, None)


def test_column_stats_with_absent_column(rows):
    got = {r["columna"]: tuple(r)[1:] for r in aggregates.column_stats(rows, ["v", "nope"]).collect()}
    assert got == {"v": (1, 16.67, 1.0, 7.0), "nope": (6, 100.0, None, None)}
