"""Structured Streaming jobs over the report feed.

The feed arrives as Parquet files in a landing folder, in publication order.
Every job reads it with ``readStream`` and keeps its progress in a checkpoint
folder, so a stopped job restarts where it stopped without losing or
repeating lines. Jobs run with ``trigger(availableNow=True)``: they take
everything that has landed, in as many micro-batches as ``max_files`` allows,
and stop.

Stateful results are kept as updates per micro-batch in an ``UpdateStore``
(``panelflow.streaming.update_store``), which merges them from time to time. Per job:

* clean panel: stateless, Spark's exactly-once file sink.
* latest totals: a streaming aggregation (``max_by`` per location), written in update mode.
* input check and table profile: each batch adds the line count and the rule counts
  of its ``(location, date)`` keys, which are summed when they are read; the verdict
  and the profile are sums over the keys, and "lines beyond
  the first of each key" is ``n - 1`` per key, so duplicates are counted over
  all lines seen, not per batch.
* incidence series: the panel is stored by month, with a small table of how
  many rows each location has in each month. From these counts a batch knows which
  months hold the rows whose 7-row window contains a new line, and the 6 rows
  before them; it reads those months and no others.
* metrics summary: a stored table holds the last 14 rows of each location, all that
  a summary row reads. A batch trims its own lines to 14 a location before they are
  exchanged, and merges them with the stored ones.

The state of the latest totals lies in RocksDB on the executors' disks, with a log of
changes in the checkpoint folder, so it may outgrow their memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelflow.functions import parse_number, rate_per
from panelflow.operators.checks import as_of_column
from panelflow.operators.series_split import CHUNK_ROWS, own_rows, split_series
from panelflow.operators.tables import filter_entities, last_rows
from panelflow.operators.windows import entity_window, rolling_mean
from panelflow.plans.jobs import LATEST_TOTALS_SCHEMA
from panelflow.plans.panel import HALO_ROWS, ORDER, clean_panel
from panelflow.plans.profiles import entity_list, kpi_rows
from panelflow.plans.summary import (
    LATEST_TOTALS_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_DEPTH,
    metrics_summary,
)
from panelflow.sources.feed import FEED_COLUMNS, ingest_table
from panelflow.streaming.update_store import UpdateStore

FEED_SCHEMA = (
    "line_no long, iso_code string, continent string, location string, date string, "
    "new_cases string, new_deaths string, total_cases string, total_deaths string, "
    "people_vaccinated string, people_fully_vaccinated string, population string, "
    "published_at timestamp_ntz"
)


def read_feed_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """The landed feed as a stream of ingest rows (tokens nulled, date parsed)."""
    raw = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files)
           .parquet(landing))
    return ingest_table(raw.select(*FEED_COLUMNS))


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _run(spark: SparkSession, query_builder: DataStreamWriter, checkpoint: str) -> None:
    """Take everything that has landed. A query keeps the state store that the session names when it starts."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    error = query.exception()
    if error is not None:
        raise error


def _keep(stream: DataFrame, store: UpdateStore, checkpoint: str) -> None:
    """Run an aggregation in update mode and keep its updates."""
    store.prepare()
    _run(stream.sparkSession, stream.writeStream.outputMode("update").foreachBatch(store.write), checkpoint)


# ---------------------------------------------------------------- clean panel


def stream_clean_panel(stream: DataFrame, out: str, checkpoint: str,
                       entities: Iterable[str] | None = None) -> DataFrame:
    """Clean every arriving line into the panel table at ``out``; returns that table."""
    rows = clean_panel(stream, entities)
    _run(stream.sparkSession, rows.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint)
    return stream.sparkSession.read.parquet(out)


# ---------------------------------------------------------------- latest totals


def stream_latest_totals(stream: DataFrame, out: str, checkpoint: str,
                         entities: Iterable[str] | None = None) -> DataFrame:
    """Keep each location's row that is last by date then ``line_no``."""
    rows = clean_panel(stream, entities)
    cols = [c for c in LATEST_TOTALS_COLUMNS if c != "location"]
    latest = rows.groupBy("location").agg(
        F.max_by(F.struct(*cols, "line_no"), F.struct(*ORDER)).alias("_last"))
    latest = latest.select("location", *[F.col("_last")[c].alias(c) for c in cols])
    store = UpdateStore(stream.sparkSession, out, LATEST_TOTALS_SCHEMA, ["location"])
    _keep(latest, store, checkpoint)
    return store.newest().select(*LATEST_TOTALS_COLUMNS)


# ---------------------------------------------------------------- key counts: check and profile


def _add_key_counts(stream: DataFrame, store: UpdateStore, checkpoint: str, counts: Sequence[Column]) -> DataFrame:
    """Add the counts of every batch to the store; returns those of all lines by ``(location, date)``."""
    store.prepare()

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.groupBy("location", "date").agg(*counts), batch_id)

    _run(stream.sparkSession, stream.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return store.newest()


def _rule_counts() -> list[Column]:
    population = parse_number("population")
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("location").isNull() | F.col("date").isNull()).alias("v_null"),
        F.count_if(F.coalesce(population, F.lit(0.0)) <= 0).alias("v_pos"),
    ]


def stream_check_input(stream: DataFrame, out: str, checkpoint: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Keep per-key line and rule counts; returns the current ``check_input`` verdict.

    What lies in the future is decided when the counts are read, so a later
    ``as_of`` holds for lines of earlier runs too.
    """
    schema = "location string, date date, n long, v_null long, v_pos long"
    store = UpdateStore(stream.sparkSession, out, schema, ["location", "date"], add=True)
    lines = stream.select("location", "date", "population")  # a batch is computed with all its columns
    keys = _add_key_counts(lines, store, checkpoint, _rule_counts())
    late = F.when(F.col("date") > as_of_column(as_of), F.col("n")).otherwise(0)
    one = keys.agg(
        F.sum("n").alias("n"),
        (F.sum("v_null") + F.sum("v_pos") + F.sum(F.col("n") - 1) + F.sum(late)).alias("v"),
        F.max("date").alias("max_date"),
    )
    v = F.coalesce(F.col("v"), F.lit(0)).cast("long")
    return one.select(F.lit("check_input").alias("check"), (v == 0).alias("passed"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"),
                      v.alias("n_violations"), F.col("max_date"))


def stream_profile_table(stream: DataFrame, out: str, checkpoint: str,
                         entities: str | Iterable[str] | None = None) -> DataFrame:
    """Keep per-key line counts of the chosen entities; returns the four-line profile."""
    rows = filter_entities(stream, "location", entity_list(entities)).select("location", "date")
    store = UpdateStore(stream.sparkSession, out, "location string, date date, n long", ["location", "date"], add=True)
    keys = _add_key_counts(rows, store, checkpoint, [F.count(F.lit(1)).alias("n")])
    one = keys.agg(F.sum("n").alias("filas"), F.min("date").alias("lo"), F.max("date").alias("hi"),
                   F.sum(F.col("n") - 1).alias("dup"))
    return one.select(F.inline(kpi_rows(F.col("filas"), F.col("lo"), F.col("hi"), F.col("dup"))))


# ---------------------------------------------------------------- windowed results

#: Rows before a row that its 7-row window holds.
REACH = 6


def months_to_read(counts: DataFrame) -> DataFrame:
    """``(location, month)`` of every month that a batch has to read, with ``n_rows``, all rows of the location.

    ``counts`` has, per location and month, its rows ``n`` and whether the batch brought some
    (``is_new``). Needed are these months, those with the 6 rows after them, whose windows may
    hold a new line, and those with the 6 rows before.
    """
    by_month = Window.partitionBy("location").orderBy("month")
    so_far, onwards = by_month.rowsBetween(Window.unboundedPreceding, 0), by_month.rowsBetween(0, Window.unboundedFollowing)
    placed = counts.withColumn("end", F.sum("n").over(so_far)).withColumn("start", F.col("end") - F.col("n"))
    n_rows = F.sum("n").over(by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    since = F.col("start") - F.max(F.when(F.col("is_new"), F.col("end"))).over(so_far)
    until = F.min(F.when(F.col("is_new"), F.col("start"))).over(onwards) - F.col("end")
    return placed.select("location", "month", n_rows.alias("n_rows"), since.alias("since"), until.alias("until")).where(
        f"since < {REACH} OR until < {REACH}").select("location", "month", "n_rows")


class IncidenceStore:
    """The panel by month at ``out``, and the incidence of the rows that each batch changes.

    Rows of earlier batches that a batch changes lie in folders of their own (``restated``). They are few,
    so the newest value of every row is found without grouping the whole series.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch_id long").parquet(f"{self.out}/{table}")

    def prepare(self) -> None:
        """Make sure that there is a result to read, even when no line has arrived."""
        self.spark.createDataFrame([], INCIDENCE_SCHEMA).write.mode("ignore").parquet(f"{self.out}/result/batch_id=-1/restated=false")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        rows = batch.select(*TAIL_COLUMNS, F.date_format("date", "yyyy-MM").alias("month"))
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{self.out}/panel/{folder}")
        # With its schema given, a batch without rows (and so without files) reads as empty.
        landed = self.spark.read.schema(f"{TAIL_SCHEMA}, month string").parquet(f"{self.out}/panel/{folder}")
        landed.groupBy("location", "month").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{self.out}/months/{folder}")
        counts = self._read("months", "location string, month string, n long").where(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == batch_id
        touched = counts.where(new).select("location").distinct()
        months = counts.join(touched, "location", "left_semi").groupBy("location", "month").agg(
            F.sum("n").alias("n"), F.max(new).alias("is_new"))
        months_to_read(months).write.mode("overwrite").parquet(f"{self.out}/reads/{folder}")
        needed = self.spark.read.schema("location string, month string, n_rows long").parquet(f"{self.out}/reads/{folder}")
        # As many values as there are months in the feed; they prune the folders.
        names = [r.month for r in needed.select("month").distinct().collect()]
        stored = self._read("panel", f"{TAIL_SCHEMA}, month string").where((F.col("batch_id") <= batch_id) & F.col("month").isin(names))
        history = stored.join(needed, ["location", "month"], "left_semi").drop("month")
        lengths = needed.groupBy("location").agg(F.max("n_rows").alias("n_rows"))
        changes = _incidence_changes(history, new, lengths)
        changes.write.mode("overwrite").partitionBy("restated").parquet(f"{self.out}/result/{folder}")

    def _results(self) -> DataFrame:
        return self._read("result", f"{INCIDENCE_SCHEMA}, restated boolean")

    def changes(self, batch_id: int) -> DataFrame:
        """The rows that a batch brought or whose window it changed, with their incidence."""
        return self._results().where(F.col("batch_id") == batch_id).drop("batch_id", "restated")

    def series(self) -> DataFrame:
        """The incidence of every row, from the newest batch that changed it."""
        restated = self._results().where("restated").groupBy("line_no").agg(F.max("batch_id").alias("newest"))
        rows = self._results().join(restated, "line_no", "left").where("newest IS NULL OR batch_id = newest")
        return rows.select("location", "date", "incidencia_7d", "line_no")


def _incidence_changes(history: DataFrame, is_new: Column, lengths: DataFrame) -> DataFrame:
    """Rows of touched locations whose 7-row window contains a line of this batch.

    Very long series are cut into chunks first. The incidence and the "has a new line among the last 7
    rows" flag share one exchange and sort. A row more than 6
    rows after every new line keeps its old window, so it is not emitted again. ``restated`` marks rows of
    earlier batches.
    """
    rows, keys = split_series(history, ("location",), ORDER, HALO_ROWS, CHUNK_ROWS, lengths)
    w = entity_window(keys, ORDER)
    flagged = rows.withColumns({
        "incidencia_7d": rolling_mean(rate_per("new_cases", "population"), w),
        "_touched": F.max(is_new.cast("int")).over(w.rowsBetween(-REACH, 0)),
    })
    return own_rows(flagged).where(F.col("_touched") == 1).select(
        "location", "date", "incidencia_7d", "line_no", (~is_new).alias("restated"))


# The panel columns that windows read.
TAIL_COLUMNS = ("location", "date", "new_cases", "population", "line_no")
TAIL_SCHEMA = "location string, date date, new_cases double, population double, line_no long"
INCIDENCE_SCHEMA = "location string, date date, incidencia_7d double, line_no long"


def stream_incidence_7d(stream: DataFrame, out: str, checkpoint: str,
                        entities: Iterable[str] | None = None) -> DataFrame:
    """Keep the 7-row incidence series current, late lines included."""
    # A batch is computed as it is given, so columns that nobody reads are dropped before.
    rows, store = clean_panel(stream, entities).select(*TAIL_COLUMNS), IncidenceStore(stream.sparkSession, out)
    store.prepare()
    _run(stream.sparkSession, rows.writeStream.outputMode("append").foreachBatch(store.write), checkpoint)
    return store.series()


# A location's last rows as one value; the order of its fields is the order of rows.
LAST_ROWS_SCHEMA = "location string, tail array<struct<date: date, line_no: long, new_cases: double, population: double>>"


def _merge_tails(store: UpdateStore, depth: int) -> Callable[[DataFrame, int], None]:
    """Merge the new lines of a batch with the stored last rows of their locations; the last ``depth`` stay.

    New lines are trimmed to ``depth`` a location on the map side, so even a hot location sends few.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = last_rows(batch, ["location"], ORDER, depth).groupBy("location").agg(
            F.collect_list(F.struct("date", "line_no", "new_cases", "population")).alias("new"))
        both = new.join(store.newest(before=batch_id), "location", "left")
        rows = F.concat("new", F.coalesce("tail", F.array().cast(both.schema["tail"].dataType)))
        store.write(both.select("location", F.slice(F.sort_array(rows, asc=False), 1, depth).alias("tail")), batch_id)

    return write


def stream_metrics_summary(stream: DataFrame, out: str, checkpoint: str,
                           entities: Iterable[str] | None = None) -> DataFrame:
    """Keep the per-location metrics summary current, late lines included.

    A summary row reads only the last 14 rows of its location, and a late line older than
    those cannot change them, so a stored table of these rows is all that has to be kept.
    """
    rows = clean_panel(stream, entities).select(*TAIL_COLUMNS)
    store = UpdateStore(stream.sparkSession, out, LAST_ROWS_SCHEMA, ["location"])
    store.prepare()
    _run(stream.sparkSession, rows.writeStream.outputMode("append").foreachBatch(_merge_tails(store, SUMMARY_DEPTH)), checkpoint)
    tails = store.newest().select("location", F.inline("tail"))
    return metrics_summary(tails).select(*SUMMARY_COLUMNS)
