"""Splitting very long entity series into ordered chunks for row-frame windows.

A row-frame window partitioned by entity puts each entity's whole history in
one task. That is fine for ordinary series (one row per reported day), but an
entity holding a large share of all rows, or a day repeated very many times,
would make one straggler task. ``split_series`` cuts such entities into
chunks that are contiguous in the window order and bounded in size, and gives
every chunk a *halo*: copies of the rows just before it, enough for the
frames and lags of its own rows. The windows are then partitioned by entity
and chunk, and halo rows are dropped afterwards, so results are exactly those
of the unsplit window.

How chunks are found, without ever collecting a series:

* one grouped count per entity (aggregated on the map side, or saved with the
  table) finds the long entities; usually there is none, and the series is windowed whole;
* for long entities only, rows are counted per ``(entity, date, block)``, where a
  block is a range of ``chunk_rows`` values of the unique ``line_no``, so none has
  more rows than that; a running count over them cuts a chunk about every
  ``chunk_rows`` rows, also within a day that is repeated very many times;
* the list of long entities and the chunk map are written to scratch folders of
  the shared root, so their size is known and Spark picks the join by it;
* halo rows come from the last ``halo`` rows of each chunk (a group limit
  applied before the exchange): among those tails, the ``halo`` rows before a
  chunk's first row are exactly its predecessors, and they are matched to
  the chunk by an equi-join on their running position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.operators.tables import last_rows
from panelflow.sources import storage

# Rows per chunk of a long series; an entity at or below this stays whole.
CHUNK_ROWS = 2_000_000

CHUNK = "_chunk"
HALO = "_halo"
_HELPERS = (CHUNK, HALO)
_BLOCK = "_block"


def _block(tie: str, chunk_rows: int) -> Column:
    return F.floor(F.col(tie) / F.lit(chunk_rows)).cast("long")


def chunk_map(df: DataFrame, keys: Sequence[str], chunk_rows: int = CHUNK_ROWS,
              date: str = "date", tie: str = "line_no") -> DataFrame:
    """``(keys, date, _block, _chunk)`` for every day and block of an entity with more than
    ``chunk_rows`` rows. No chunk has more than twice as many. Ordinary entities do not appear."""
    keys = list(keys)
    units = df.groupBy(*keys, date, _block(tie, chunk_rows).alias(_BLOCK)).agg(F.count(F.lit(1)).alias("_n"))
    by_entity = Window.partitionBy(*keys)
    before = by_entity.orderBy(F.col(date).asc_nulls_first(), _BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    units = units.withColumns({
        "_cum": F.coalesce(F.sum("_n").over(before), F.lit(0)),
        "_total": F.sum("_n").over(by_entity),
    })
    return units.where(F.col("_total") > chunk_rows).select(
        *keys, date, _BLOCK, F.floor(F.col("_cum") / F.lit(chunk_rows)).cast("long").alias(CHUNK))


def _write_small(df: DataFrame, name: str) -> tuple[DataFrame, int, str]:
    """Write a small derived table to a fresh scratch folder of the shared root; read it back
    and count it. Writing costs one pass; an eager ``checkpoint`` would compute its input twice."""
    spark = df.sparkSession
    path = storage.scratch_dir(spark, name)
    df.write.parquet(path)
    saved = spark.read.parquet(path)
    return saved, saved.count(), path


def series_lengths(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``n_rows`` of every entity; reads no other column."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def split_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("date", "line_no"),
    halo: int = 13,
    chunk_rows: int = CHUNK_ROWS,
    lengths: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Rows of ``df`` tagged with chunk columns, plus halo copies; and the window partition keys.

    ``lengths`` (``series_lengths`` of the table, or of one that it is a part of) spares the pass
    over ``df`` that finds long entities.

    ``order`` is ``(date, tie)``: the day column and a unique tie-breaker
    (``line_no``). Keys and days are expected to be non-null, as in a clean
    panel. ``halo`` is how many preceding rows a row's window reads (13 for
    a 7-row frame followed by a 7-row lag). Filter results with
    ``own_rows`` to drop the halo copies.
    """
    keys = list(keys)
    date, tie = order
    part_keys = [*keys, CHUNK]
    counts = series_lengths(df, keys) if lengths is None else lengths
    long_keys, n_long, keys_path = _write_small(
        counts.where(F.col("n_rows") > chunk_rows).select(*keys), "long_entities")
    if n_long == 0:
        storage.remove_own_dir(df.sparkSession, keys_path)
        whole = df.withColumns({CHUNK: F.lit(0).cast("long"), HALO: F.lit(False)})
        return whole, part_keys
    long_series = df.join(long_keys, on=keys, how="left_semi")
    cmap, _, _ = _write_small(chunk_map(long_series, keys, chunk_rows, date, tie), "chunk_map")
    tagged = df.withColumn(_BLOCK, _block(tie, chunk_rows)).join(cmap, on=[*keys, date, _BLOCK], how="left")
    tagged = tagged.withColumns({
        "_long": F.col(CHUNK).isNotNull(),
        CHUNK: F.coalesce(F.col(CHUNK), F.lit(0)).cast("long"),
        HALO: F.lit(False),
    }).drop(_BLOCK)

    long_rows = tagged.where(F.col("_long"))
    tails = last_rows(long_rows, part_keys, order, halo)
    positioned = tails.withColumn(
        "_tpos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    sizes = tails.groupBy(*part_keys).agg(F.count(F.lit(1)).alias("_s"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *keys, F.col(CHUNK).alias("_to_chunk"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_k"))
    reach = F.sequence(F.col("_tpos"), F.col("_tpos") + F.lit(halo - 1))
    halo_rows = (positioned.withColumn("_k", F.explode(reach))
                 .join(starts.where(F.col("_k") > 0), on=[*keys, "_k"], how="inner")
                 .withColumns({CHUNK: F.col("_to_chunk"), HALO: F.lit(True)}))
    columns = [*df.columns, CHUNK, HALO]
    rows = tagged.select(*columns).unionByName(halo_rows.select(*columns))
    return rows, part_keys


def own_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies and the chunk columns."""
    return df.where(~F.col(HALO)).drop(*_HELPERS)
