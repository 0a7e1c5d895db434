"""Small made-up feeds for tests, shaped like ingest rows (text measures, parsed date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelflow.sources.feed import FEED_COLUMNS, parse_feed

RAW_SCHEMA = (
    "line_no long, iso_code string, continent string, location string, date string, "
    "new_cases string, new_deaths string, total_cases string, total_deaths string, "
    "people_vaccinated string, people_fully_vaccinated string, population string, "
    "published_at timestamp_ntz"
)


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def series(location: str, start: dt.date, new_cases, population, step: int = 1,
           total_cases=None, people_vaccinated=None, new_deaths=None) -> list[dict]:
    """Rows of one location, ``step`` days apart, as the feed publishes them."""
    n = len(new_cases)
    out = []
    for i in range(n):
        day = start + dt.timedelta(days=step * i)
        out.append({
            "location": location, "date": day.isoformat(), "new_cases": text(new_cases[i]),
            "population": text(population[i]),
            "total_cases": text(total_cases[i]) if total_cases else None,
            "people_vaccinated": text(people_vaccinated[i]) if people_vaccinated else None,
            "new_deaths": text(new_deaths[i]) if new_deaths else None,
        })
    return out


def raw_feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw feed table (every measure as text); ``line_no`` follows list order."""
    data = []
    for i, r in enumerate(rows, start=1):
        day = r.get("date")
        published = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)
        data.append(tuple(
            i if c == "line_no" else published if c == "published_at" else
            r.get(c, "XX" if c == "iso_code" else None) if c != "date" else day
            for c in FEED_COLUMNS))
    return spark.createDataFrame(data, RAW_SCHEMA)


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ingest rows: the raw feed with ``date`` parsed."""
    return parse_feed(raw_feed(spark, rows))


def golden(spark: SparkSession) -> DataFrame:
    """Two locations of 14 days ending 2024-08-04, made up so that the summary is known."""
    start = dt.date(2024, 7, 22)
    ec = series("Ecuador", start, [0] * 6 + [166] + [0] * 6 + [157], [18000000] * 14,
                total_cases=[1077122] * 6 + [1077288] * 7 + [1077445],
                people_vaccinated=[100] * 13 + [None])
    pe = series("Peru", start, [None] * 14, [34000000] * 14, total_cases=[4526977] * 14,
                people_vaccinated=[100] * 13 + [None])
    return feed(spark, ec + pe)
