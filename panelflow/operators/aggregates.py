"""Global aggregates used by profiles and checks.

Each helper returns aggregate *expressions* so that a caller can fuse any
number of them into one ``agg`` (one scan, partial aggregation on the map
side, one small exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions import round_share


def row_count() -> Column:
    return F.count(F.lit(1))


def duplicate_count_expr(keys: Sequence[str]) -> Column:
    """Rows beyond the first of each key; null key parts compare equal.

    The keys are wrapped in a struct: ``count(DISTINCT a, b)`` would skip rows
    with a null part and overcount duplicates.
    """
    return row_count() - F.count_distinct(F.struct(*keys))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_cols``."""
    return df.agg(row_count().alias("n_rows"), F.lit(len(df.columns)).cast("long").alias("n_cols"))


def date_extent(df: DataFrame, col: str) -> DataFrame:
    """One row: earliest and latest non-null value of ``col``."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``n_duplicates``, the rows after the first of each key."""
    return df.agg(duplicate_count_expr(keys).alias("n_duplicates"))


def null_share(n_null: Column, n_rows: Column) -> Column:
    """Percentage of nulls rounded to 2 decimals; 0.0 on an empty table."""
    return F.coalesce(round_share(F.try_divide(n_null * F.lit(100.0), n_rows)), F.lit(0.0))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``columna``, ``n_nulos``, ``pct_nulos``, ``min``, ``max``.

    Columns are expected to be numeric already. A name absent from ``df``
    counts as all null. All statistics come from a single ``agg``.
    """
    present = set(df.columns)
    aggs = [row_count().alias("_n")]
    for i, c in enumerate(cols):
        if c in present:
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"_z{i}"),
                F.min(c).cast("double").alias(f"_lo{i}"),
                F.max(c).cast("double").alias(f"_hi{i}"),
            ]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        if c in present:
            n_null, lo, hi = F.col(f"_z{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        else:
            n_null, lo, hi = F.col("_n"), F.lit(None).cast("double"), F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(c).alias("columna"),
                n_null.cast("long").alias("n_nulos"),
                null_share(n_null, F.col("_n")).alias("pct_nulos"),
                lo.alias("min"),
                hi.alias("max"),
            )
        )
    return one.select(F.inline(F.array(*rows)))
