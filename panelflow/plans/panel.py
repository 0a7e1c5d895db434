"""The clean panel and its 7-row metrics.

A panel row is one feed line that has a location, a parseable date and a
population. Metrics are computed per entity over rows ordered by date then
``line_no`` (the file order), so repeated dates take window slots and date gaps
are ignored. Extra partition keys (a run or a cutoff) may precede ``location``;
entities never affect each other.

All windows of one panel share one hash exchange and one sort: the exchange
moves each row once, and parallelism grows with the number of entities. An
entity whose series is very long (a huge share of all rows, or one day
repeated very many times) is cut into ordered chunks with a halo of the 13
rows before each chunk (``panelflow.operators.series_split``), so no entity
outgrows a task and results stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions import parse_number, rate_per, safe_ratio
from panelflow.operators.series_split import CHUNK_ROWS, own_rows, split_series
from panelflow.operators.tables import filter_entities, latest_row
from panelflow.operators.windows import entity_window, lag_rows, rolling_mean, rolling_sum

ORDER = ("date", "line_no")
# Preceding rows a metric row reads: 6 for its 7-row frame, 7 more for the
# previous week's sum.
HALO_ROWS = 13
PANEL_COLUMNS = ("location", "date", "new_cases", "total_cases", "people_vaccinated", "population", "line_no")


def clean_panel(
    feed: DataFrame,
    entities: Iterable[str] | DataFrame | None = None,
    measure: str = "new_cases",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Clean ingest rows into a typed panel.

    Drops lines whose location, date or population is null (before parsing,
    so a junk population survives as null), parses the measures, zero-fills
    the daily ``measure`` (negative corrections stay) and keeps the listed
    entities. Every other line stays, repeats included; ``line_no`` is the
    file-order tie-breaker. ``carry`` columns are kept in front.
    """
    return filter_entities(panel_lines(parsed_lines(feed, measure, carry)), "location", entities)


def parsed_lines(feed: DataFrame, measure: str = "new_cases", carry: Sequence[str] = ()) -> DataFrame:
    """Every feed line with the columns of the panel, parsed, and ``has_population``: whether any text stands there."""
    cols = [*carry, "location", "date", F.coalesce(parse_number(measure), F.lit(0.0)).alias(measure)]
    cols += [parse_number(c).alias(c) for c in ("total_cases", "people_vaccinated", "population")]
    return feed.select(*cols, "line_no", F.col("population").isNotNull().alias("has_population"))


def panel_lines(lines: DataFrame) -> DataFrame:
    """Those of ``parsed_lines`` that belong to the panel."""
    return lines.where("location IS NOT NULL AND date IS NOT NULL AND has_population").drop("has_population")


def _windowed(panel: DataFrame, keys: Sequence[str], chunk_rows: int | None,
              add: Callable[[DataFrame, list[str]], DataFrame], lengths: DataFrame | None = None) -> DataFrame:
    """Apply ``add(rows, window_keys)`` per entity; long series are split into chunks first.

    ``chunk_rows=None`` windows each entity whole (for inputs already cut to a
    few rows per entity). ``lengths``: rows of each entity, where they are known (``series_lengths``).
    """
    if chunk_rows is None:
        return add(panel, list(keys))
    rows, window_keys = split_series(panel, keys, ORDER, HALO_ROWS, chunk_rows, lengths)
    return own_rows(add(rows, window_keys))


def with_window_metrics(
    panel: DataFrame,
    keys: Sequence[str] = ("location",),
    measure: str = "new_cases",
    names: dict[str, str] | None = None,
    chunk_rows: int | None = CHUNK_ROWS,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Add the 7-row incidence, weekly sums and growth factor to every panel row.

    ``names`` renames the outputs ``incidencia_7d``, ``cases_7d``,
    ``cases_7d_prev`` and ``factor_crec_7d``.
    """
    n = {"incidencia_7d": "incidencia_7d", "cases_7d": "cases_7d",
         "cases_7d_prev": "cases_7d_prev", "factor_crec_7d": "factor_crec_7d", **(names or {})}

    def add(rows: DataFrame, window_keys: list[str]) -> DataFrame:
        w = entity_window(window_keys, ORDER)
        first = rows.withColumns({
            n["incidencia_7d"]: rolling_mean(rate_per(measure, "population"), w),
            n["cases_7d"]: rolling_sum(F.col(measure), w),
        })
        second = first.withColumn(n["cases_7d_prev"], lag_rows(F.col(n["cases_7d"]), w))
        return second.withColumn(n["factor_crec_7d"], safe_ratio(n["cases_7d"], n["cases_7d_prev"]))

    return _windowed(panel, keys, chunk_rows, add, lengths)


def _rolling_mean_of(panel: DataFrame, keys: Sequence[str], value, name: str,
                     chunk_rows: int | None, lengths: DataFrame | None) -> DataFrame:
    def add(rows: DataFrame, window_keys: list[str]) -> DataFrame:
        return rows.withColumn(name, rolling_mean(value, entity_window(window_keys, ORDER)))

    return _windowed(panel, keys, chunk_rows, add, lengths)


def incidence_7d(panel: DataFrame, keys: Sequence[str] = ("location",),
                 chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Per row, the mean of the daily rates per 100,000 people over the last 7 rows.

    A rate is null when the population is null or 0; the mean skips null
    rates and is null when none is left. Unrounded.
    """
    m = _rolling_mean_of(panel, keys, rate_per("new_cases", "population"), "incidencia_7d", chunk_rows, lengths)
    return m.select(*keys[:-1], "location", "date", "incidencia_7d", "line_no")


def growth_factor_7d(panel: DataFrame, keys: Sequence[str] = ("location",),
                     chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Per row, cases of the last 7 rows over the 7 rows before (null for x/0); unrounded."""
    m = with_window_metrics(panel, keys, chunk_rows=chunk_rows, lengths=lengths)
    return m.select(*keys[:-1], "location", "date", "factor_crec_7d", "line_no")


def weekly_case_totals(panel: DataFrame, keys: Sequence[str] = ("location",),
                       chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Per row, the 7-row case sum and the same sum 7 rows earlier."""
    m = with_window_metrics(panel, keys, chunk_rows=chunk_rows, lengths=lengths)
    return m.select(*keys[:-1], "location", "date", "cases_7d", "cases_7d_prev", "line_no")


def panel_metrics_7d(panel: DataFrame, keys: Sequence[str] = ("location",),
                     chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Incidence, weekly sums and growth factor of every row, from one window pass."""
    m = with_window_metrics(panel, keys, chunk_rows=chunk_rows, lengths=lengths)
    return m.select(*keys[:-1], "location", "date", "incidencia_7d", "cases_7d", "cases_7d_prev",
                    "factor_crec_7d", "line_no")


def rolling_mean_cases_7d(panel: DataFrame, keys: Sequence[str] = ("location",),
                          chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Per row, the mean daily cases over the last 7 rows (partial windows count)."""
    m = _rolling_mean_of(panel, keys, F.col("new_cases"), "cases_mean_7", chunk_rows, lengths)
    return m.select(*keys[:-1], "location", "date", "cases_mean_7", "line_no")


def death_panel(feed: DataFrame, entities: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """The clean panel with daily deaths in place of daily cases."""
    return clean_panel(feed, entities, measure="new_deaths")


def death_incidence_7d(death: DataFrame, keys: Sequence[str] = ("location",),
                       chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Per row, the 7-row mean of daily deaths per 100,000 people."""
    m = _rolling_mean_of(death, keys, rate_per("new_deaths", "population"), "deaths_incidencia_7d",
                         chunk_rows, lengths)
    return m.select(*keys[:-1], "location", "date", "deaths_incidencia_7d", "line_no")


def death_growth_factor_7d(death: DataFrame, keys: Sequence[str] = ("location",),
                           chunk_rows: int | None = CHUNK_ROWS, lengths: DataFrame | None = None) -> DataFrame:
    """Per row, deaths of the last 7 rows over the 7 rows before."""
    m = with_window_metrics(death, keys, measure="new_deaths",
                            names={"cases_7d": "deaths_7d", "cases_7d_prev": "deaths_7d_prev",
                                   "factor_crec_7d": "factor_deaths_7d",
                                   "incidencia_7d": "deaths_incidencia_7d"},
                            chunk_rows=chunk_rows, lengths=lengths)
    return m.select(*keys[:-1], "location", "date", "factor_deaths_7d", "line_no")


def latest_panel_rows(panel: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """The whole last row of each location by date then ``line_no``, nulls included."""
    cols = [c for c in panel.columns if c not in keys]
    last = latest_row(panel, keys, ORDER, cols=cols)
    return last.select(*panel.columns)
