"""Scalar expressions on hand-made odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelflow.functions import (
    format_date,
    latest_date,
    null_tokens,
    parse_date,
    parse_number,
    rate_per,
    round_half_even,
    round_share,
    safe_ratio,
    truncate_int,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_null_tokens_only_exact_matches(spark):
    values = ["", "NA", "n/a", "NaN", "-nan", "1.#IND", "NULL", "None", " NA", "na", "157", None]
    got = [r[0] for r in one_column(spark, values).select(null_tokens("v")).collect()]
    assert got == [None, None, None, None, None, None, None, None, " NA", "na", "157", None]


@pytest.mark.parametrize("text,value", [
    ("157", 157.0), ("157.0", 157.0), (" 157 ", 157.0), ("-9.7", -9.7), ("+3", 3.0),
    ("1.2e6", 1.2e6), (".5", 0.5), ("5.", 5.0),
    ("bad", None), ("12,5", None), ("inf", None), ("-inf", None), ("NaN", None),
    ("1.2e6x", None), ("", None), ("1e999", None), (None, None), ("1d", None),
])
def test_parse_number(spark, text, value):
    got = one_column(spark, [text]).select(parse_number("v")).first()[0]
    assert got == value


@pytest.mark.parametrize("text,value", [
    ("2021-02-28", dt.date(2021, 2, 28)), ("2021-2-3", dt.date(2021, 2, 3)),
    ("2021-02-30", None), ("2022-13-01", None), ("04/08/2022", None), ("n/a", None),
    ("", None), ("2021-02-28 10:00", None), (None, None), ("2042-03-01", dt.date(2042, 3, 1)),
])
def test_parse_date(spark, text, value):
    got = one_column(spark, [text]).select(parse_date("v")).first()[0]
    assert got == value


def test_rate_and_ratio_never_raise(spark):
    df = spark.createDataFrame([(10.0, 0.0), (0.0, 0.0), (5.0, None), (3.0, 100000.0), (0.0, -5.0)],
                               "a double, b double")
    got = df.select(rate_per("a", "b"), safe_ratio("a", "b")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (None, None), (3.0, 3e-05),
                                       (-0.0, -0.0)]


def test_round_half_even_on_binary_value(spark):
    df = one_column(spark, [0.125, 23 / 40, 2.5, -1.3857142857, None], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [0.12, 0.57, 2.5, -1.39, None]
    assert df.select(round_half_even("v", 3)).first()[0] == 0.125


def test_round_share_matches_python_round(spark):
    values = [i * 100.0 / 7 for i in range(8)] + [1.005, 2.675, 1234567.125, 0.0]
    got = [r[0] for r in one_column(spark, values, "v double").select(round_share("v")).collect()]
    assert got == [round(v, 2) for v in values]


def test_truncate_toward_zero(spark):
    df = one_column(spark, [157.9, -9.7, None, 1e30], "v double")
    assert [r[0] for r in df.select(truncate_int("v")).collect()] == [157, -9, None, None]


def test_dates_latest_and_format(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 4), None), (None, None),
                                (dt.date(2024, 1, 2), dt.date(2024, 1, 3))], "a date, b date")
    got = df.select(format_date(latest_date("a", "b")), format_date("a", "yyyy-MM-dd")).collect()
    assert [tuple(r) for r in got] == [("04/08/2024", "2024-08-04"), (None, None),
                                       ("03/01/2024", "2024-01-02")]


def test_expressions_stay_in_the_jvm(spark):
    df = one_column(spark, ["1"]).select(parse_number("v").alias("x"), parse_date(F.lit("2020-1-1")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_parse_date_needs_no_formatter(spark):
    """A format costs several times as much as the cast, on every line of the feed."""
    dates = one_column(spark, ["2024-2-3", "2024-02-03\n"]).select(parse_date("v").alias("d"))
    assert "gettimestamp" not in dates._jdf.queryExecution().optimizedPlan().toString()
    assert [str(r.d) for r in dates.collect()] == ["2024-02-03", "None"]
