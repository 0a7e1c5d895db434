"""Each location's cases in the coming week, with the errors that the same method made in past weeks.

Weeks are counted back from the location's last reported day, so a week reported on one day is one
week all the same. A forecast repeats the last week, moved on by a share of its growth over the week
before. Which share is best differs between locations and times: each forecast takes the one that
did best in the weeks known by then. Past forecasts are made likewise, from what came before them,
so their errors are those a reader would have seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions import parse_number
from panelflow.operators.checks import as_of_column
from panelflow.plans.repairs import listed_spelling

#: Shares of the last week's growth that a forecast may carry on; 0 repeats the week.
CARRIED = (0.0, 0.25, 0.5, 0.75, 1.0)
#: Weekly growth beyond this factor, up or down, is taken for a change in reporting.
MOST_GROWTH = 3.0
#: Past weeks that errors are judged by.
MEMORY_WEEKS = 26
#: Share of past errors that the range around a forecast covers.
COVERED = 0.8


def weekly_cases(feed: DataFrame, locations: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Cases per location and week: ``week`` 0 ends on the last day with a count (``last_date``), -1 a week before.

    ``feed`` holds ingest rows. A day counts once, by its newest line that gives a number; days after
    ``as_of`` are typing errors. Weeks without any count have no row; corrections never make one negative.
    """
    lines = listed_spelling(feed, locations).select("location", "date", parse_number("new_cases").alias("cases"), "line_no")
    known = lines.where(F.col("location").isNotNull() & F.col("cases").isNotNull() & (F.col("date") <= as_of_column(as_of)))
    days = known.groupBy("location", "date").agg(F.max_by("cases", "line_no").alias("cases"))
    last = F.max("date").over(Window.partitionBy("location"))
    ago = F.floor(F.datediff("last_date", "date") / 7).cast("int")
    return (days.withColumn("last_date", last).groupBy("location", "last_date", (-ago).alias("week"))
            .agg(F.greatest(F.sum("cases"), F.lit(0.0)).alias("cases")))


def forecast_cases(weeks: DataFrame) -> DataFrame:
    """One row per location of ``weekly_cases``: the forecast for the seven days after ``last_date``.

    ``low`` and ``high`` lie as far from it as most past errors reached. ``mean_error`` and ``repeat_error``
    are the mean absolute errors of past forecasts and of repeating each week; without past weeks they are null.
    """
    by_week = Window.partitionBy("location").orderBy("week")

    def week_at(offset: int):
        return F.max("cases").over(by_week.rangeBetween(offset, offset))

    growth = F.coalesce((F.col("cases") + 1) / (F.col("before") + 1), F.lit(1.0))
    tried = weeks.withColumns({"before": week_at(-1), "next": week_at(1)}).withColumn(
        "growth", F.least(F.greatest(growth, F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH)))
    tried = tried.withColumns({f"guess_{k}": F.round(F.col("cases") * F.pow("growth", F.lit(share))) for k, share in enumerate(CARRIED)})
    past = by_week.rangeBetween(-MEMORY_WEEKS, -1)
    options = [F.struct(F.avg(F.abs(F.col(f"guess_{k}") - F.col("next"))).over(past).alias("past_error"),
                        F.lit(share).alias("carried"), F.col(f"guess_{k}").alias("guess")) for k, share in enumerate(CARRIED)]
    # Structs compare by their first field: the least past error, then the smallest share.
    chosen = tried.withColumn("best", F.array_min(F.array(*options)))
    error = F.when(F.col("week") >= -MEMORY_WEEKS, F.abs(F.col("best.guess") - F.col("next")))
    repeat_error = F.when(F.col("week") >= -MEMORY_WEEKS, F.abs(F.col("cases") - F.col("next")))
    found = chosen.groupBy("location", "last_date").agg(
        F.max_by(F.struct("cases", "best"), "week").alias("now"), F.count(error).alias("n_past"), F.avg(error).alias("mean_error"),
        F.avg(repeat_error).alias("repeat_error"), F.percentile(error, F.lit(COVERED)).alias("reach"))
    forecast = F.col("now.best.guess")
    return found.select(
        "location", "last_date", F.col("now.cases").alias("cases_7d"), F.col("now.best.carried").alias("growth_carried"),
        forecast.alias("forecast_7d"), F.when(F.col("reach").isNotNull(), F.greatest(forecast - F.col("reach"), F.lit(0.0))).alias("low"),
        (forecast + F.col("reach")).alias("high"), "n_past", "mean_error", "repeat_error")
