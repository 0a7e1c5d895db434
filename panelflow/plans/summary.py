"""Per-location summaries: latest totals and the formatted metrics summary.

Both take each location's last panel row (by date, then ``line_no``). The
metrics summary is fused: it keeps the last 14 rows of each location (a group
limit applied before the exchange, so a location's history never crosses the
network), computes incidence, weekly sums and growth from one window pass over
them, and takes the latest row with a grouped ``max_by`` on the same
partitioning: one scan and one small hash exchange on the entity keys.
When an incidence table is supplied separately, the two snapshots are joined
with a full outer join, keeping entities found on either side only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions import format_date, latest_date, parse_number, round_half_even, truncate_int
from panelflow.operators.tables import filter_entities, last_rows, latest_row, outer_join, rename_columns
from panelflow.plans.panel import ORDER, clean_panel, with_window_metrics

SUMMARY_COLUMNS = (
    "location", "ultima_fecha", "fecha_incidencia", "incidencia_7", "fecha_factor",
    "factor_crec_7d", "cases_7d", "cases_7d_prev",
)
LATEST_TOTALS_COLUMNS = ("location", "date", "total_cases", "people_vaccinated")

# Rows a latest summary row depends on: itself, the 6 before it for the
# 7-row frame and 7 more for the previous week's sum.
SUMMARY_DEPTH = 14


def latest_totals(panel: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Cumulative cases and people vaccinated on each location's last row, nulls kept."""
    last = latest_row(panel, keys, ORDER, cols=["date", "total_cases", "people_vaccinated"])
    return last.select(*keys[:-1], *LATEST_TOTALS_COLUMNS)


def latest_vaccination_totals(feed: DataFrame) -> DataFrame:
    """People fully vaccinated and total deaths on the same line as each location's latest totals."""
    more = ["people_fully_vaccinated", "total_deaths"]
    panel = clean_panel(feed, carry=more).withColumns({c: parse_number(c) for c in more})
    last = latest_row(panel, ["location"], ORDER, cols=["date", "total_cases", "people_vaccinated", *more])
    return last.select(*LATEST_TOTALS_COLUMNS, *more)


def _zero_if_null(c: Column) -> Column:
    # Adding 0.0 also turns a negative zero into 0.0.
    return F.coalesce(c, F.lit(0.0)) + F.lit(0.0)


def format_summary(snap: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Format a joined snapshot into the report layout.

    ``snap`` has ``fecha_incidencia`` and ``fecha_factor`` (dates), the raw
    ``incidencia_7d``, ``factor_crec_7d``, ``cases_7d`` and ``cases_7d_prev``.
    Dates become ``dd/MM/yyyy`` text after the later one is taken; incidence is
    rounded to 3 decimals and growth to 2 (half to even on the binary value);
    undefined numbers become 0.
    """
    return snap.select(
        *keys[:-1],
        "location",
        format_date(latest_date("fecha_incidencia", "fecha_factor")).alias("ultima_fecha"),
        format_date("fecha_incidencia").alias("fecha_incidencia"),
        _zero_if_null(round_half_even("incidencia_7d", 3)).alias("incidencia_7"),
        format_date("fecha_factor").alias("fecha_factor"),
        _zero_if_null(round_half_even("factor_crec_7d", 2)).alias("factor_crec_7d"),
        F.coalesce(truncate_int("cases_7d"), F.lit(0).cast("long")).alias("cases_7d"),
        F.coalesce(truncate_int("cases_7d_prev"), F.lit(0).cast("long")).alias("cases_7d_prev"),
    )


def summary_from_metrics(metrics: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """The formatted summary from per-row metrics already computed (``panel_metrics_7d`` rows)."""
    last = latest_row(metrics, keys, ORDER,
                      cols=["date", "incidencia_7d", "factor_crec_7d", "cases_7d", "cases_7d_prev"])
    return summary_of_latest(last, keys)


def summary_of_latest(last: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """The formatted summary of latest rows with their metrics."""
    return format_summary(last.withColumns({"fecha_incidencia": F.col("date"), "fecha_factor": F.col("date")}), keys)


def metrics_summary(
    panel: DataFrame,
    incidence: DataFrame | None = None,
    keys: Sequence[str] = ("location",),
) -> DataFrame:
    """One formatted summary row per location.

    Without ``incidence`` every metric is read from the location's last panel
    row (one window pass). With ``incidence`` (rows of ``incidence_7d``), the
    growth snapshot comes from the panel and the incidence snapshot from that
    table, joined on the keys so that a location on one side only is kept
    with a null date and zero numbers on the other.
    """
    # The latest row's metrics read at most its 13 predecessors, so only the
    # last 14 rows of each location enter the windows.
    metrics = with_window_metrics(last_rows(panel, keys, ORDER, SUMMARY_DEPTH), keys, chunk_rows=None)
    if incidence is None:
        return summary_from_metrics(metrics, keys)
    growth = latest_row(metrics, keys, ORDER,
                        cols=["date", "factor_crec_7d", "cases_7d", "cases_7d_prev"])
    growth = rename_columns(growth, {"date": "fecha_factor"})
    inc = latest_row(incidence, keys, ORDER, cols=["date", "incidencia_7d"])
    inc = rename_columns(inc, {"date": "fecha_incidencia"})
    return format_summary(outer_join(inc, growth, keys), keys)


def country_summary(feed: DataFrame, codes: Iterable[str] | DataFrame) -> DataFrame:
    """The metrics summary over the feed lines of the listed countries only.

    ``codes`` is a list of ``iso_code`` values (matched exactly) or a
    one-column DataFrame of them, applied as a left semi join so the list
    never passes through the driver. Every other rule is the summary's.
    """
    lines = filter_entities(feed, "iso_code", codes)
    return metrics_summary(clean_panel(lines))
