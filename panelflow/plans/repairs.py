"""A feed put in order, and the reports that need it so.

The repaired panel has one row per location and day and passes the input check. Reports on top of it
add locations up to areas, find phases of growth and date vaccination milestones. Two more look at
the inputs themselves: how far two feeds agree, and which requested names nobody reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.functions import parse_number, rate_per, safe_ratio
from panelflow.operators.checks import as_of_column
from panelflow.operators.windows import entity_window, lag_rows, rolling_mean, rolling_sum
from panelflow.plans.jobs import run_entity_names
from panelflow.plans.panel import PANEL_COLUMNS, clean_panel, parsed_lines
from panelflow.sources import editions
from panelflow.sources.sinks import write_table

#: Differences in case counts up to this are rounding.
SAME_COUNT = 1e-6
EDGE_SPACE = r"(?U)^\s+|\s+$"


def _folded(name: str) -> Column:
    return F.lower(F.regexp_replace(name, EDGE_SPACE, ""))


def listed_spelling(feed: DataFrame, locations: DataFrame) -> DataFrame:
    """The feed with each location spelt as in ``locations``, where case and outer white space leave one name there."""
    names = locations.where("location IS NOT NULL").groupBy(_folded("location").alias("_folded")).agg(
        F.min("location").alias("_name"), F.max("location").alias("_last")).where("_name = _last").drop("_last")
    found = feed.withColumn("_folded", _folded("location")).join(names, "_folded", "left")
    return found.withColumn("location", F.coalesce("_name", "location")).select(*feed.columns)


def broken_rule(as_of: dt.date | str | None) -> Column:
    """The first rule that makes a feed line unusable; null when none does."""
    return (F.when(F.col("location").isNull() | F.col("date").isNull(), "not_null")
            .when(F.coalesce(parse_number("population"), F.lit(0.0)) <= 0, "positive_population")
            .when(F.col("date") > as_of_column(as_of), "not_future"))


def repair_feed(spark: SparkSession, feed: DataFrame, locations: DataFrame, out: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per location and day, from the newest usable line, with that line's ``iso_code``.

    ``feed`` holds ingest rows. The panel and the unusable lines, each with the rule it breaks, are
    published together as an edition of ``out``. A day that was sent very many times is reduced on
    the map side.
    """

    def write(folder: str) -> list[tuple[str, int]]:
        lines = listed_spelling(feed, locations).withColumn("rule", broken_rule(as_of))
        usable = parsed_lines(lines.where("rule IS NULL"), carry=["iso_code"])
        rest = [c for c in ("iso_code", *PANEL_COLUMNS) if c not in ("location", "date")]
        newest = usable.groupBy("location", "date").agg(F.max_by(F.struct(*rest), "line_no").alias("r"))
        panel = newest.select("location", "date", *[F.col("r")[c].alias(c) for c in rest])
        return [("panel", write_table(panel, f"{folder}/panel")),
                ("unusable", write_table(lines.where("rule IS NOT NULL"), f"{folder}/unusable"))]

    editions.publish(spark, out, write)
    return spark.read.parquet(editions.edition_tables(spark, out)["panel"])


def _weekly(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """7-row incidence and case totals of series with one row per day, which no key makes long."""
    w = entity_window(keys, ["date"])
    return (days.withColumns({"incidencia_7d": rolling_mean(rate_per("new_cases", "population"), w), "cases_7d": rolling_sum(F.col("new_cases"), w)})
            .withColumn("cases_7d_prev", lag_rows(F.col("cases_7d"), w)))


def area_report(panel: DataFrame, locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily cases, incidence and growth of countries, continents and the world, added up from their locations.

    A national series is left out where the country's regions report too.
    """
    regions = locations.where("level = 'region'").select("iso_code").distinct()
    national = locations.where("level = 'country'").join(regions, "iso_code", "left_semi").select("location").distinct()
    rows = panel.join(national, "location", "left_anti").join(countries.select("iso_code", "continent"), "iso_code", "left")
    areas = F.array(*[F.struct(F.lit(level).alias("level"), area.alias("area")) for level, area in (
        ("country", F.col("iso_code")), ("continent", F.col("continent")), ("world", F.lit("world")))])
    days = (rows.select(F.inline(areas), "date", "new_cases", "population").where("area IS NOT NULL").groupBy("level", "area", "date")
            .agg(F.count(F.lit(1)).alias("n_locations"), F.sum("new_cases").alias("new_cases"), F.sum("population").alias("population")))
    growth = safe_ratio("cases_7d", "cases_7d_prev").alias("factor_crec_7d")
    return _weekly(days, ["level", "area"]).select("level", "area", "date", "n_locations", "new_cases", "population", "incidencia_7d", growth)


def growth_phases(panel: DataFrame) -> DataFrame:
    """Each location's unbroken runs of rows whose weekly cases exceed those of the week before."""
    by_date = Window.partitionBy("location").orderBy("date")
    grows = F.coalesce(F.col("cases_7d") > F.col("cases_7d_prev") + SAME_COUNT, F.lit(False))
    # The rows that do not grow number the runs between them.
    rows = _weekly(panel, ["location"]).withColumn("grows", grows).withColumns({
        "run": F.count_if(~F.col("grows")).over(by_date.rowsBetween(Window.unboundedPreceding, 0)),
        "is_last": F.lead("date").over(by_date).isNull()}).where("grows")
    peak = F.max("cases_7d").over(Window.partitionBy("location", "run"))
    return (rows.withColumn("peak", peak).groupBy("location", "run").agg(
        F.min("date").alias("phase_start"), F.max("date").alias("phase_end"), F.count(F.lit(1)).alias("n_rows"),
        F.max("peak").alias("peak_cases_7d"), F.min(F.when(F.col("cases_7d") >= F.col("peak") - SAME_COUNT, F.col("date"))).alias("peak_date"),
        F.bool_or("is_last").alias("ongoing")).drop("run"))


def vaccination_milestones(panel: DataFrame, shares: Sequence[float]) -> DataFrame:
    """When each location first had each share (in percent) of its people vaccinated, and its last known figure."""
    reached = [F.min(F.when(F.col("people_vaccinated") * 100 >= share * F.col("population"), F.col("date"))) for share in map(float, shares)]
    last = F.max_by(F.struct("date", "people_vaccinated", "population"), "date").alias("last")
    known = panel.where("people_vaccinated IS NOT NULL").groupBy("location").agg(last, *[c.alias(f"r{k}") for k, c in enumerate(reached)])
    each = F.array(*[F.struct(F.lit(float(share)).alias("share"), F.col(f"r{k}").alias("reached_on")) for k, share in enumerate(shares)])
    return known.select("location", F.inline(each), "last").select(
        "location", "share", "reached_on", F.col("last.date").alias("last_date"), F.col("last.people_vaccinated").alias("last_vaccinated"),
        (F.col("last.people_vaccinated") / F.col("last.population") * 100).alias("last_pct"))


def compare_sources(first: DataFrame, second: DataFrame) -> DataFrame:
    """What two feeds (ingest rows) report per location and day, each by its newest line."""

    def newest(feed: DataFrame, name: str) -> DataFrame:
        return clean_panel(feed).groupBy("location", "date").agg(F.max_by("new_cases", "line_no").alias(name))

    both = newest(first, "first_cases").join(newest(second, "second_cases"), ["location", "date"], "full")
    difference = F.col("second_cases") - F.col("first_cases")
    status = (F.when(F.col("second_cases").isNull(), "only_first").when(F.col("first_cases").isNull(), "only_second")
              .when(difference == 0, "same").otherwise("differs"))
    return both.select("location", "date", status.alias("status"), "first_cases", "second_cases", difference.alias("difference"))


def check_requested_names(runs: DataFrame, panel: DataFrame, locations: DataFrame) -> DataFrame:
    """Panel rows of each name that a run asks for; for a name without any, the listed name most like it.

    Requested names are typed by people and few, so each listed name is compared with all of them.
    """
    names = run_entity_names(runs).select("run_id", F.col("location").alias("name"))
    sizes = panel.groupBy(F.col("location").alias("name")).agg(F.count(F.lit(1)).alias("n_rows"))
    counted = names.join(sizes, "name", "left").fillna(0, ["n_rows"])
    typed = [r.name for r in counted.where("n_rows = 0").select("name").distinct().collect()]
    unknown = F.array(*map(F.lit, typed)).cast("array<string>")
    pairs = locations.select("location", F.explode(unknown).alias("name"))
    distance = F.levenshtein(F.lower("location"), F.lower("name"))
    nearest = pairs.groupBy("name").agg(F.min(F.struct(distance.alias("distance"), "location")).alias("near"))
    return counted.join(nearest, "name", "left").select(
        "run_id", "name", "n_rows", F.col("near.location").alias("suggestion"), F.col("near.distance").cast("long").alias("distance"))
