"""The daily-report feed: scanning, failover between sources, raw snapshots and ingest.

A feed line carries every measure as text, as published. Reading keeps every
line (repeats, revisions and junk included); missing-value tokens become
nulls, and only ``date`` is parsed at ingest.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelflow.functions import null_tokens, parse_date

log = logging.getLogger(__name__)

TEXT_COLUMNS = (
    "iso_code", "continent", "location", "date", "new_cases", "new_deaths", "total_cases",
    "total_deaths", "people_vaccinated", "people_fully_vaccinated", "population",
)
FEED_COLUMNS = ("line_no", *TEXT_COLUMNS, "published_at")
MEASURE_COLUMNS = (
    "new_cases", "new_deaths", "total_cases", "total_deaths", "people_vaccinated",
    "people_fully_vaccinated", "population",
)

# Options that keep CSV text exactly as written: doubled quotes inside quoted
# fields, no trimming of white space on either side.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _typed_feed(df: DataFrame, nulled: bool) -> DataFrame:
    """Select the feed columns by name, typing ``line_no`` and ``published_at``."""
    cols = [F.col("line_no").try_cast("long").alias("line_no")]
    for c in TEXT_COLUMNS:
        text = F.col(c).cast("string")
        cols.append((null_tokens(text) if nulled else text).alias(c))
    cols.append(F.col("published_at").try_cast("timestamp_ntz").alias("published_at"))
    return df.select(*cols)


def _open_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    options = CSV_TEXT_OPTIONS | {"inferSchema": "false", "multiLine": str(multi_line).lower()}
    return spark.read.options(**options).csv(path)


def csv_scan(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read feed CSV files with a header; every field is text, tokens become null.

    Columns are bound by header name, so their order does not matter and extra
    columns are ignored. With ``multi_line`` quoted fields may hold line breaks;
    each file is then read by one task.
    """
    return _typed_feed(_open_csv(spark, path, multi_line), nulled=True)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def source_failover(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The feed from the first readable of an ordered list of sources.

    A path ending in ``.csv`` is read as CSV, any other as Parquet. Each failure
    to open a source (missing, corrupt, unreachable) is logged as a warning before
    the next one is tried; when none can be read the last error is raised. A source
    that opens is never skipped: if it lacks a column, that raises.
    """
    if not paths:
        raise ValueError("source_failover needs at least one source")
    error: Exception | None = None
    for i, path in enumerate(paths):
        try:
            raw = _open_csv(spark, path) if _is_csv(path) else spark.read.parquet(path)
        except Exception as exc:  # storage clients raise errors of many kinds
            error = exc
            msg = f"feed source {path} could not be read ({type(exc).__name__}); "
            msg += "trying the next source" if i + 1 < len(paths) else "no source left"
            warnings.warn(msg, RuntimeWarning, stacklevel=2)
            log.warning(msg)
        else:
            if i:
                log.warning("read feed from fallback source %s", path)
            return _typed_feed(raw, nulled=_is_csv(path))
    raise RuntimeError(f"no feed source could be read: {list(paths)}") from error


def raw_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save the unfiltered, unparsed feed to ``path`` (replacing the last copy) and read it back.

    Downstream steps then read the saved copy, not the source.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def null_feed_tokens(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into nulls in every text column of the feed."""
    return df.withColumns({c: null_tokens(c) for c in TEXT_COLUMNS})


def ingest(
    spark: SparkSession, paths: Sequence[str], observation: Observation | None = None
) -> DataFrame:
    """Every line and column of the feed, tokens as nulls and ``date`` parsed.

    Nothing is dropped, filtered or sorted. When an ``Observation`` is given,
    the row count is observed during the first action that reads the feed, so
    reporting the shape costs no extra pass.
    """
    feed = parse_feed(null_feed_tokens(source_failover(spark, paths)))
    if observation is not None:
        feed = feed.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    log.info("feed has %d columns", len(feed.columns))
    return feed


def parse_feed(df: DataFrame) -> DataFrame:
    """Parse ``date`` of token-nulled feed rows (``yyyy-M-d``, real days only)."""
    return df.withColumn("date", parse_date("date"))


def ingest_table(df: DataFrame) -> DataFrame:
    """Ingest an already loaded feed table (tokens nulled, date parsed)."""
    return parse_feed(null_feed_tokens(_typed_feed(df, nulled=False)))
