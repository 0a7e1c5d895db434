"""Shared steps of the text operators: reading tables, cutting lineage, bounded broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelflow.sources.storage import shared_root

#: Tables of at most so many rows may be broadcast; callers keep the rows narrow.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the shared checkpoint folder, safe from lost executors."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a table for broadcast when its counted rows are few; else joins on it shuffle.

    The table must be cheap to count (stored or checkpointed).
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], object]) -> object:
    """What `fit` makes of all rows of a sample of bounded size; None without rows.

    It runs in a task, which spares the driver's memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        model = fit(pa.Table.from_batches(rows)) if rows else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0].model) if found else None


def extended(schema: StructType, columns: dict[str, str]) -> StructType:
    """The schema with further columns, given by name and SQL type, at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in columns.items())).fields])
