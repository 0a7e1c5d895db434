"""Table-shaping operators over panels.

None of these shuffle except ``outer_join``, ``sort_panel`` and ``latest_row``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def select_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select and reorder columns; a missing column raises ``AnalysisException``."""
    return df.select(*cols)


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select, in list order, those of ``cols`` that exist; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(subset=list(cols))


def split_entities(text: str | None) -> list[str] | None:
    """Parse a comma list of entity names as typed by a user.

    Names are trimmed, empty names dropped and repeats kept once; ``None``
    means every entity.
    """
    if text is None:
        return None
    seen: dict[str, None] = {}
    for part in text.split(","):
        name = part.strip()
        if name:
            seen.setdefault(name, None)
    return list(seen)


def filter_entities(
    df: DataFrame, key: str, values: Iterable[str] | DataFrame | None
) -> DataFrame:
    """Keep rows whose ``key`` is one of ``values`` (exact, case-sensitive).

    ``values`` is a list of names, a one-column DataFrame of names (joined as a
    left semi join, so the list never passes through the driver) or ``None``
    for every entity. Null keys never match.
    """
    if values is None:
        return df
    if isinstance(values, DataFrame):
        wanted = values.select(F.col(values.columns[0]).alias(key)).dropna().distinct()
        return df.join(wanted, on=key, how="left_semi")
    return df.where(F.col(key).isin(list(values)))


def fill_nulls(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    return df.fillna(value, subset=list(cols))


def outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join with one column per key."""
    return left.join(right, on=list(keys), how="full")


def sort_panel(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Ascending sort by entity keys then order columns, nulls last (for output only)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*keys, *order]])


def latest_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """The whole last row per entity by ``order``, a date column and then a whole-number column.

    Nulls are kept, never replaced by an earlier value. Every column is a grouped
    ``max_by`` over one number made of both, so rows are hashed, not sorted (unless
    ``cols`` holds text), and a hot entity sends one row per input partition
    through the shuffle, not its whole history.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    day, line = order
    # Days count in steps of 10^20, wider than the range of a long.
    place = (F.unix_date(day).cast("decimal(10,0)") * F.lit(Decimal(10 ** 20))
             + F.coalesce(F.col(line), F.lit(-(2 ** 63))).cast("decimal(20,0)"))
    rows = df.withColumn("_place", place)
    return rows.groupBy(*keys).agg(*[F.max_by(c, "_place").alias(c) for c in cols])


def last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows of each entity by ``order`` (ties broken by the full order).

    Written as ``row_number() <= n`` over the descending order, which Spark
    plans as a group limit applied on the map side before the exchange: a hot
    entity ships at most ``n`` rows per input partition, not its history.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
