"""Repeated passages across documents, found by content-defined chunks.

A gear hash rolls over the bytes of every text; a chunk ends where the hash is the largest within
REACH bytes to both sides. Borders depend only on the bytes around them, so text inserted
elsewhere never shifts them, and a passage is cut alike in every document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelflow.llm.words import hash_ranges, small_batches, text_bytes

#: Bytes that the rolling hash looks back on: each step shifts it by one bit.
WIDTH = 32
#: Chunks are longer than this many bytes, and about twice as long on average.
REACH = 24
#: Repeated passages of fewer bytes are left alone: common phrases and single lines.
LEAST_BYTES = 100

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def _rolled(gear: np.ndarray) -> np.ndarray:
    """h = 2 h + gear modulo 2**32 along the last axis, by doubling the stretch that each value covers."""
    value, span = gear, 1
    while span < WIDTH:
        value[..., span:] += value[..., :-span] << np.uint32(span)
        span *= 2
    return value


def rolling_hash(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Gear hash at every byte of texts that lie one after another between the offsets `at`."""
    value = _rolled(_GEAR[data])
    place, inside = _edges(at, WIDTH)  # there the hash must not look back into the text before
    value[place[inside]] = _rolled(np.where(inside, _GEAR[data[place]], np.uint32(0)))[inside]
    return value


def _edges(at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `width` positions of every text that has bytes, and which of them lie in it."""
    start, end = at[:-1][np.diff(at) > 0], at[1:][np.diff(at) > 0]
    place = start[:, None] + np.arange(width)
    return np.minimum(place, end[:, None] - 1), place < end[:, None]


def _window_max(value: np.ndarray, width: int) -> np.ndarray:
    """Largest of value[i : i + width] at each i, by doubling; beyond the end counts as 0."""
    out, span = value.copy(), 1
    while span < width:
        step = min(span, width - span)
        out[:-step] = np.maximum(out[:-step], out[step:])
        span += step
    return out


def chunk_borders(data: np.ndarray, at: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Positions after which a chunk ends: strict maxima of the hash within `reach` bytes of the same text."""
    if not len(data):
        return np.zeros(0, int)
    value = rolling_hash(data, at)
    largest = _window_max(np.concatenate([np.zeros(reach, np.uint32), value, np.zeros(reach, np.uint32)]), reach)
    behind, ahead = largest[: len(value)].copy(), largest[reach + 1 : reach + 1 + len(value)].copy()
    place, inside = _edges(at, reach)
    so_far = np.maximum.accumulate(np.where(inside, value[place], np.uint32(0)), 1)
    behind[place[:, 0]] = 0
    behind[place[:, 1:][inside[:, 1:]]] = so_far[:, :-1][inside[:, 1:]]
    last = len(data) - 1  # the same from the other end
    place, inside = _edges((len(data) - at)[::-1], reach)
    place = last - place
    so_far = np.maximum.accumulate(np.where(inside, value[place], np.uint32(0)), 1)
    ahead[place[:, 0]] = 0
    ahead[place[:, 1:][inside[:, 1:]]] = so_far[:, :-1][inside[:, 1:]]
    return np.flatnonzero((value > ahead) & (value > behind)) + 1


def _chunks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, number in the text, first and end code point and digest of every whole chunk."""
    data, at = text_bytes(texts)
    cut = np.unique(np.concatenate([chunk_borders(data, at), at]))
    start, end = cut[:-1], cut[1:]
    text = np.searchsorted(at, start, side="right") - 1
    point = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = point[at[text]]
    number = np.arange(len(start)) - np.searchsorted(start, at[text])
    return text, number, point[start] - base, point[end] - base, hash_ranges(data, start, end, lower=False)


def chunk_documents(docs: DataFrame) -> DataFrame:
    """One row per chunk of every text: doc_id, chunk (from 0), start, end (code points), digest."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, number, start, end, digest = _chunks(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), *(pa.array(x, pa.int32()) for x in (number, start, end)),
                 pa.array(digest.view(np.int64))], ["doc_id", "chunk", "start", "end", "digest"])

    return (docs.filter("doc_id IS NOT NULL AND length(text) > 0").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(chunk, "doc_id long, chunk int, start int, end int, digest long"))


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Passages that an earlier document (by doc_id) or an earlier place of the same one holds too.

    One row per passage: doc_id, start, end (code points), first_doc_id (the smallest id of the
    documents where its chunks stand first) and copies (the most often that one of them occurs).
    Cutting these spans removes every
    repetition and keeps the first. Passages shorter than `least_bytes` characters, null and empty
    texts and rows without doc_id give nothing; rows that repeat a doc_id count as one document, but each in `copies`.
    """
    chunks = chunk_documents(docs)
    place = F.struct("doc_id", "chunk")
    known = (chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1"))
    again = (chunks.join(known, "digest").filter(place > F.col("first"))
             .select("doc_id", "chunk", "start", "end", F.col("first.doc_id").alias("first_doc_id"), "copies"))
    order = Window.partitionBy("doc_id").orderBy("chunk")
    return (again.withColumn("run", F.col("chunk") - F.dense_rank().over(order))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
                 F.max("copies").alias("copies"))
            .filter(F.col("end") - F.col("start") >= least_bytes).drop("run"))
