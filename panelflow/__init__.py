"""panelflow: panel time-series analytics on Spark.

A panel is a long table keyed by an entity (``location``) and a day (``date``)
with numeric measures. The package reads a raw daily-report feed, checks and
cleans it, computes rolling per-capita rates, week-over-week growth factors and
latest-row summaries, profiles the feed, and writes report tables. Every step is
a function from DataFrames to a DataFrame, so Catalyst plans whole jobs and the
work scales with the number of entities and executors.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
