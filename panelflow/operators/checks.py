"""Data-quality checks.

A check never raises and never stops a job: its verdict is data, one row
``(check, passed, n_rows, n_violations[, max_date])``. Violations are counted
rather than reduced with ``bool_and`` (which skips nulls and is null on an
empty table), so "no rows" passes. The rules are aggregate expressions, and
``check_input`` evaluates all four in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.operators.aggregates import duplicate_count_expr, row_count

CHECK_SCHEMA = "check string, passed boolean, n_rows long, n_violations long"
CHECK_DATE_SCHEMA = CHECK_SCHEMA + ", max_date date"


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The reference day of a check; ``None`` means the run's own date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def not_null_violations(cols: Sequence[str]) -> Column:
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.count_if(any_null)


def positive_violations(c: str) -> Column:
    """Rows whose value is null, zero or negative: null fails."""
    return F.count_if(F.coalesce(F.col(c), F.lit(0)) <= 0)


def future_violations(c: str, as_of: Column) -> Column:
    return F.count_if(F.col(c) > as_of)


def range_violations(c: str, lo: float, hi: float) -> Column:
    """Non-null values outside ``[lo, hi]``; nulls are ignored."""
    return F.count_if(~F.col(c).between(lo, hi))


def _verdict(name: str, n_rows: Column, n_viol: Column, max_date: Column | None = None) -> list[Column]:
    out = [
        F.lit(name).alias("check"),
        (n_viol == 0).alias("passed"),
        n_rows.cast("long").alias("n_rows"),
        n_viol.cast("long").alias("n_violations"),
    ]
    if max_date is not None:
        out.append(max_date.cast("date").alias("max_date"))
    return out


def check_not_null(df: DataFrame, cols: Sequence[str] = ("location", "date")) -> DataFrame:
    one = df.agg(row_count().alias("n"), not_null_violations(cols).alias("v"))
    return one.select(*_verdict("check_not_null", F.col("n"), F.col("v")))


def check_positive(df: DataFrame, col: str = "population") -> DataFrame:
    one = df.agg(row_count().alias("n"), positive_violations(col).alias("v"))
    return one.select(*_verdict("check_positive", F.col("n"), F.col("v")))


def check_unique(df: DataFrame, keys: Sequence[str] = ("location", "date")) -> DataFrame:
    one = df.agg(row_count().alias("n"), duplicate_count_expr(keys).alias("v"))
    return one.select(*_verdict("check_unique", F.col("n"), F.col("v")))


def check_not_future(df: DataFrame, col: str = "date", as_of=None) -> DataFrame:
    a = as_of_column(as_of)
    one = df.agg(row_count().alias("n"), future_violations(col, a).alias("v"), F.max(col).alias("m"))
    return one.select(*_verdict("check_not_future", F.col("n"), F.col("v"), F.col("m")))


def check_range(df: DataFrame, col: str, lo: float = 0.0, hi: float = 2000.0,
                name: str = "check_incidence_range") -> DataFrame:
    """Values of ``col`` lie in ``[lo, hi]``; ``n_rows`` counts the non-null values."""
    one = df.agg(F.count(col).alias("n"), range_violations(col, lo, hi).alias("v"))
    return one.select(*_verdict(name, F.col("n"), F.col("v")))


def input_rule_counts(feed: DataFrame, as_of=None, population: str = "population_value") -> DataFrame:
    """One row with the row count, the four rule violation counts and the latest date.

    ``feed`` holds ingest rows (parsed ``date``) plus the population parsed to a
    double in the column named by ``population``.
    """
    a = as_of_column(as_of)
    return feed.agg(
        row_count().alias("n_rows"),
        not_null_violations(["location", "date"]).alias("v_not_null"),
        positive_violations(population).alias("v_positive"),
        duplicate_count_expr(["location", "date"]).alias("v_unique"),
        future_violations("date", a).alias("v_future"),
        F.max("date").alias("max_date"),
    )


def check_input(feed: DataFrame, as_of=None, population: str = "population_value") -> DataFrame:
    """All four input rules on the unfiltered feed, one verdict; reports ``max_date``."""
    c = input_rule_counts(feed, as_of, population)
    total = F.col("v_not_null") + F.col("v_positive") + F.col("v_unique") + F.col("v_future")
    return c.select(*_verdict("check_input", F.col("n_rows"), total, F.col("max_date")))


def check_input_breakdown(feed: DataFrame, as_of=None, population: str = "population_value") -> DataFrame:
    """The four input rules as four verdict rows, from one pass over the feed."""
    c = input_rule_counts(feed, as_of, population)
    null_date = F.lit(None).cast("date")
    rows = [
        F.struct(*_verdict("check_not_null", F.col("n_rows"), F.col("v_not_null"), null_date)),
        F.struct(*_verdict("check_positive", F.col("n_rows"), F.col("v_positive"), null_date)),
        F.struct(*_verdict("check_unique", F.col("n_rows"), F.col("v_unique"), null_date)),
        F.struct(*_verdict("check_not_future", F.col("n_rows"), F.col("v_future"), F.col("max_date"))),
    ]
    return c.select(F.inline(F.array(*rows)))
