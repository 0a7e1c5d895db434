"""Writing result tables: CSV tables, named report bundles and the summary report.

Every write is distributed (one part file per task) and replaces what was at
the target. Row counts come from an ``Observation`` attached to the write, so
counting costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.operators.tables import select_existing
from panelflow.sources.feed import CSV_TEXT_OPTIONS

CSV_WRITE_OPTIONS = {
    **CSV_TEXT_OPTIONS,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

MANIFEST_SCHEMA = "position int, name string, n_rows long"


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header, nulls as empty fields, replacing ``path``.

    Returns the number of rows written. ``single_file`` coalesces to one part
    file and is meant only for small report tables.
    """
    out, obs = _counted(df.coalesce(1) if single_file else df, "csv_sink")
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["n_rows"])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), add: bool = False) -> int:
    """Write one table (Parquet or CSV), replacing ``path`` or, with ``add``, next to what is there; returns its row count."""
    out, obs = _counted(df, "write_table")
    writer = out.write.mode("append" if add else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["n_rows"])


def csv_read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by ``csv_sink`` back by header name, typing each column.

    The schema gives the wanted names and types; fields are read as text and
    bound by header, never by position. Quoted fields may hold line breaks.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    raw = spark.read.options(**CSV_TEXT_OPTIONS).option("inferSchema", "false").option("multiLine", "true").csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def report_bundle(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]], path: str,
                  fmt: str = "parquet") -> DataFrame:
    """Export named tables as one report under ``path/<name>/``, in order.

    Returns the manifest ``(position, name, n_rows)``.
    """
    rows = []
    for position, (name, df) in enumerate(tables, start=1):
        rows.append((position, name, write_table(df, f"{path.rstrip('/')}/{name}", fmt)))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


SUMMARY_REPORT_COLUMNS = (
    "location", "ultima_fecha", "fecha_incidencia", "incidencia_7d", "fecha_factor", "factor_crec_7d",
)


# The report columns with the summary's incidence (named ``incidencia_7``) included.
SUMMARY_REPORT_WITH_INCIDENCE_COLUMNS = (
    "location", "ultima_fecha", "fecha_incidencia", "incidencia_7", "fecha_factor", "factor_crec_7d",
)


def summary_report_table(summary: DataFrame, columns: Sequence[str] = SUMMARY_REPORT_COLUMNS) -> DataFrame:
    """The listed summary columns that exist, in list order.

    The summary names its incidence ``incidencia_7``, so with the default list
    the incidence is left out and five columns remain; pass ``columns`` to
    choose others.
    """
    return select_existing(summary, columns)


def summary_report(spark: SparkSession, summary: DataFrame, path: str,
                   columns: Sequence[str] = SUMMARY_REPORT_COLUMNS, fmt: str = "parquet") -> DataFrame:
    """Write the summary report as one table named ``resumen``; returns its manifest."""
    return report_bundle(spark, [("resumen", summary_report_table(summary, columns))], path, fmt)
