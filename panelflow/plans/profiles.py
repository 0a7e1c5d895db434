"""Profiles of the raw feed: a four-line table profile and per-column statistics.

Profiles read ingest rows (tokens nulled, date parsed) that are filtered to
the chosen entities but not cleaned, so null daily counts are visible. Each
profile is one global aggregate: partial aggregates on every partition, one
small exchange, then an unpivot of the single result row. Profiles of many
entity lists at once group by a list key instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions import format_date, parse_number
from panelflow.operators.aggregates import column_stats, duplicate_count_expr, row_count
from panelflow.operators.tables import filter_entities, split_entities
from panelflow.sources.feed import MEASURE_COLUMNS

PROFILE_MEASURES = ("new_cases", "people_vaccinated", "population")
KPI_SCHEMA = "kpi string, valor string"


def entity_list(entities: str | Iterable[str] | DataFrame | None):
    """Entities as given to a profile: a comma list is split and trimmed."""
    if isinstance(entities, str):
        return split_entities(entities)
    return entities


def profile_aggregates() -> list[Column]:
    """The four statistics of a table profile, as aggregate expressions."""
    return [
        row_count().alias("filas"),
        F.min("date").alias("fecha_min"),
        F.max("date").alias("fecha_max"),
        duplicate_count_expr(["location", "date"]).alias("n_dup"),
    ]


def kpi_rows(n_rows: Column, lo: Column, hi: Column, n_dup: Column) -> Column:
    """The four ``(kpi, valor)`` rows of a profile as an array of structs, for ``inline``."""
    unique = F.when(F.coalesce(n_dup, F.lit(0)) == 0, F.lit("True")).otherwise(F.lit("False"))
    pairs = [
        ("filas", F.coalesce(n_rows, F.lit(0)).cast("string")),
        ("fecha_min", format_date(lo, "yyyy-MM-dd")),
        ("fecha_max", format_date(hi, "yyyy-MM-dd")),
        ("unicos_location_date", unique),
    ]
    return F.array(*[F.struct(F.lit(k).alias("kpi"), v.alias("valor")) for k, v in pairs])


def profile_table(feed: DataFrame, entities: str | Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Rows, first and last date, and key uniqueness of the chosen entities' raw lines.

    The boolean is spelled ``True``/``False``. No matching line gives
    ``0``, null, null, ``True``.
    """
    rows = filter_entities(feed, "location", entity_list(entities))
    one = rows.agg(*profile_aggregates())
    return one.select(F.inline(kpi_rows(F.col("filas"), F.col("fecha_min"), F.col("fecha_max"),
                                        F.col("n_dup"))))


def parse_measures(feed: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse the measure text columns of ``feed`` that exist to doubles."""
    present = [c for c in cols if c in feed.columns]
    return feed.withColumns({c: parse_number(c) for c in present})


def profile_columns(
    feed: DataFrame,
    entities: str | Iterable[str] | DataFrame | None = None,
    cols: Sequence[str] = PROFILE_MEASURES,
) -> DataFrame:
    """Null count, null share, minimum and maximum per measure for the chosen entities."""
    rows = filter_entities(feed, "location", entity_list(entities))
    return column_stats(parse_measures(rows, cols), cols)


def profile_all_columns(feed: DataFrame) -> DataFrame:
    """Column statistics of every measure over the whole raw feed."""
    return column_stats(parse_measures(feed, MEASURE_COLUMNS), MEASURE_COLUMNS)
