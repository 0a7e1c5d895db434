"""Data-quality checks and profiles: one passing and one failing case per rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelflow.functions import parse_number
from panelflow.operators import aggregates, checks
from panelflow.plans import jobs, profiles
from tests.feeds import feed, golden, series

AS_OF = dt.date(2024, 8, 4)


def with_population(df):
    return df.withColumn("population_value", parse_number("population"))


def verdict(df):
    r = df.first()
    return r["passed"], r["n_violations"]


def test_input_check_passes_on_golden(spark):
    r = checks.check_input(with_population(golden(spark)), as_of=AS_OF).first()
    assert (r["check"], r["passed"], r["n_rows"], r["n_violations"], r["max_date"]) == \
        ("check_input", True, 28, 0, AS_OF)


def _golden_rows():
    return series("Ecuador", dt.date(2024, 7, 22), [1] * 14, [18000000] * 14)


def test_input_check_rule_by_rule(spark):
    changes = {
        "null location": ({"location": None}, "check_not_null"),
        "bad date": ({"date": "2024-02-30"}, "check_not_null"),
        "null population": ({"population": None}, "check_positive"),
        "zero population": ({"population": "0"}, "check_positive"),
        "negative population": ({"population": "-1"}, "check_positive"),
        "junk population": ({"population": "bad"}, "check_positive"),
        "future date": ({"date": "2024-08-05"}, "check_not_future"),
    }
    for label, (change, rule) in changes.items():
        rows = _golden_rows()
        rows[3] = dict(rows[3], **change)
        breakdown = checks.check_input_breakdown(with_population(feed(spark, rows)), as_of=AS_OF)
        failed = {r["check"]: r["n_violations"] for r in breakdown.collect() if not r["passed"]}
        assert failed == {rule: 1}, label
        assert verdict(checks.check_input(with_population(feed(spark, rows)), as_of=AS_OF)) == (False, 1)


def test_three_equal_keys_count_two(spark):
    rows = _golden_rows()
    rows += [dict(rows[-1]), dict(rows[-1])]
    f = feed(spark, rows)
    assert verdict(checks.check_unique(f)) == (False, 2)
    assert aggregates.duplicate_count(f, ["location", "date"]).first()[0] == 2


def test_null_keys_compare_equal_when_counting_duplicates(spark):
    rows = _golden_rows()[:2]
    rows[0]["location"] = None
    rows[1]["location"] = None
    rows[1]["date"] = rows[0]["date"]
    assert verdict(checks.check_unique(feed(spark, rows))) == (False, 1)


def test_no_rows_pass(spark):
    empty = with_population(feed(spark, _golden_rows()).where(F.lit(False)))
    r = checks.check_input(empty, as_of=AS_OF).first()
    assert (r["passed"], r["n_rows"], r["max_date"]) == (True, 0, None)
    assert checks.check_range(empty.select(F.lit(1.0).alias("x")), "x").first()["passed"]


def test_range_check(spark):
    ok = spark.createDataFrame([(0.0,), (2000.0,), (None,)], "x double")
    r = checks.check_range(ok, "x").first()
    assert (r["passed"], r["n_rows"]) == (True, 2)
    for bad in (-0.001, 2000.001):
        assert not checks.check_range(ok.union(spark.createDataFrame([(bad,)], "x double")), "x").first()["passed"]


def test_check_not_future_reports_latest_date(spark):
    f = feed(spark, _golden_rows())
    r = checks.check_not_future(f, "date", as_of=dt.date(2024, 8, 1)).first()
    assert (r["passed"], r["n_violations"], r["max_date"]) == (False, 3, AS_OF)


def test_profile_table_golden(spark):
    got = profiles.profile_table(golden(spark), "Ecuador, Peru").collect()
    assert [tuple(r) for r in got] == [("filas", "28"), ("fecha_min", "2024-07-22"),
                                       ("fecha_max", "2024-08-04"), ("unicos_location_date", "True")]


def test_profile_no_match(spark):
    got = profiles.profile_table(golden(spark), "Nowhere").collect()
    assert [tuple(r) for r in got] == [("filas", "0"), ("fecha_min", None), ("fecha_max", None),
                                       ("unicos_location_date", "True")]
    cols = profiles.profile_columns(golden(spark), ["Nowhere"]).collect()
    assert [tuple(r) for r in cols][0] == ("new_cases", 0, 0.0, None, None)


def test_profile_columns_golden(spark):
    got = {r["columna"]: tuple(r) for r in profiles.profile_columns(golden(spark), "Ecuador,Peru").collect()}
    assert got["new_cases"] == ("new_cases", 14, 50.0, 0.0, 166.0)
    assert got["people_vaccinated"] == ("people_vaccinated", 2, 7.14, 100.0, 100.0)


def test_profile_of_absent_column_is_all_null(spark):
    f = golden(spark).drop("people_vaccinated")
    got = {r["columna"]: tuple(r) for r in profiles.profile_columns(f, None).collect()}
    assert got["people_vaccinated"] == ("people_vaccinated", 28, 100.0, None, None)


def test_run_profiles_parse_entity_lists(spark):
    runs = spark.createDataFrame(
        [(1, " Ecuador ,Peru,Peru"), (2, "ecuador, Nowhere"), (3, None)],
        "run_id long, entities string")
    got = jobs.run_requested_profiles(golden(spark), runs)
    filas = {r["run_id"]: r["valor"] for r in got.where(F.col("kpi") == "filas").collect()}
    assert filas == {1: "28", 2: "0", 3: "28"}


def test_checks_are_one_aggregate_pass(spark):
    f = with_population(feed(spark, series("A", dt.date(2024, 1, 1), [1] * 3, [1] * 3)))
    plan = checks.check_input_breakdown(f, as_of=AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") + plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") == 1
