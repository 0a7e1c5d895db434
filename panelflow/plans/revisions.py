"""Bringing a saved incidence series up to date with newly published lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.plans.panel import clean_panel
from panelflow.streaming.feed_stream import IncidenceStore

#: Relative change of an incidence that counts as one.
MOVED = 1e-9


def revise_incidence(spark: SparkSession, feed: DataFrame, cutoff: dt.date, out: str) -> DataFrame:
    """Save the series of the lines published until ``cutoff``, add the later lines, and list what is new or has changed.

    Late lines revise up to six later rows of their location. Only the months they touch are read
    again (``IncidenceStore``, at ``out``); afterwards the saved series equals that of all lines.
    """
    later = F.col("published_at") >= F.lit(cutoff + dt.timedelta(days=1)).cast("timestamp_ntz")
    panel, store = clean_panel(feed, carry=["published_at"]), IncidenceStore(spark, out)
    store.prepare()
    store.write(panel.where(~later), 0)
    old = store.series().select("line_no", F.col("incidencia_7d").alias("old_incidence"), F.lit(True).alias("known"))
    store.write(panel.where(later), 1)
    now = store.changes(1).withColumnRenamed("incidencia_7d", "new_incidence")
    both = now.join(old, "line_no", "left")
    moved = F.abs(F.col("new_incidence") - F.col("old_incidence")) > MOVED * F.greatest(F.lit(1.0), F.abs("old_incidence"))
    revised = F.coalesce(moved, F.col("new_incidence").isNull() != F.col("old_incidence").isNull())
    change = F.when(F.col("known").isNull(), "new").when(revised, "revised")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "line_no", "location", "date", "change", "old_incidence", "new_incidence")
