"""Drawing documents that resemble a target: importance resampling with an exact parallel ranking.

Words are hashed into buckets. A bucket gains by how much more often the target uses it than the
corpus does; a document weighs the mean gain of its words. A random number with a Gumbel
distribution is added to every weight, so that taking the highest scores is a draw without
putting back in proportion to the weights.

Ranks come from parallel sorting by regular sampling. Every partition sorts its own rows. Rows taken
from these runs at regular steps are sorted and give splitters, which cut every run into segments of
about equal total size. Segments that can hold a drawn document are exchanged and merged, and the
row counts of the segments before give each row its rank. No task sees more than one segment.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.llm.tables import cut_lineage
from panelflow.llm.words import LOWER, PUNCTUATION, small_batches, split_words

#: Rows of one segment, about.
SEGMENT_ROWS = 500_000
#: Rows sampled from the runs for each segment; no segment then exceeds its share by more than the runs' last steps.
SAMPLES = 32
#: Words longer than this are hashed one at a time.
LONG_WORD = 64

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def crc32_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of the bytes of each range, continued from the checksums `before`."""
    length = end - start
    state = np.full(len(start), before, np.uint32) if np.isscalar(before) else before.astype(np.uint32)
    out = ~state
    open_ = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    step = 0
    while len(open_):
        now = out[open_]
        out[open_] = _CRC[(now ^ data[start[open_] + step]) & 0xFF] ^ (now >> np.uint32(8))
        step += 1
        open_ = open_[length[open_] > step]
    out = ~out
    for k in np.flatnonzero(length > LONG_WORD).tolist():
        out[k] = zlib.crc32(data[start[k] : end[k]].tobytes(), int(state[k]))
    return out


def features(texts: pa.Array, buckets: int, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to `longest` words, and the number of words of each text.

    A run is its lower-cased words with one space between them.
    """
    words = split_words(texts, PUNCTUATION)
    data = LOWER[words.data]
    space = np.full(1, 0x20, np.uint8)
    value, text, bucket = crc32_ranges(data, words.start, words.end), [], []
    for size in range(1, longest + 1):
        n = max(0, len(words.text) - size + 1)
        if size > 1:
            zero = np.zeros(n, int)
            value = crc32_ranges(space, zero, zero + 1, value[:n])
            value = crc32_ranges(data, words.start[size - 1 :], words.end[size - 1 :], value)
        whole = words.text[:n] == words.text[size - 1 :][:n]
        text.append(words.text[:n][whole])
        bucket.append(value[:n][whole] % buckets)
    return np.concatenate(text), np.concatenate(bucket), words.per_text()


def bucket_counts(docs: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            total += np.bincount(features(batch["text"], buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = docs.select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # as many rows as buckets, at most
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the corpus, in thousandths; one is added to every count."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def chance(doc_id: int | None, seed: int) -> int:
    """A random number with a Gumbel distribution, in thousandths, that depends on the id and the seed alone."""
    number = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 0) -> DataFrame:
    """`doc_id`, `n_words`, `n_features`, `weight` and `score` of every row; texts without words weigh 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, bucket, n_words = features(batch["text"], len(gains), longest)
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, text, gains[bucket])
            weight = total // np.maximum(n, 1)
            luck = np.array([chance(k, seed) for k in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (n_words, n, weight, weight + luck))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _order() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("_place")]


def _cut_runs(runs: DataFrame, splitters: list[tuple]) -> DataFrame:
    """Add `_segment`: how many splitters stand before the row."""
    n = len(splitters)

    def keys(score, doc_id, place) -> list[np.ndarray]:
        """Sort keys, the last one first."""
        doc_id = pa.array(doc_id, pa.int64())
        return [np.asarray(place), doc_id.fill_null(0).to_numpy(), doc_id.is_null().to_numpy(zero_copy_only=False), -np.asarray(score)]

    cuts = keys(*zip(*splitters, strict=True)) if n else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.zeros(batch.num_rows, np.int64)
            if n:
                rows = keys(*(batch[name].to_pylist() if name == "doc_id" else batch[name].to_numpy() for name in ("score", "doc_id", "_place")))
                order = np.lexsort([np.concatenate(pair) for pair in zip(cuts, rows, strict=True)])
                passed = np.cumsum(order < n)
                of_row = order >= n
                segment[order[of_row] - n] = passed[of_row]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "_segment"])

    return runs.mapInArrow(cut, f"{', '.join(f'{f.name} long' for f in runs.schema)}, _segment long")


def rank_highest(scored: DataFrame, eligible: str, percent: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Every row with `rank` added: 1, 2, 3, ... for that percentage of the eligible rows with the highest
    `score`, rounded down; null for the others. Ties go to the smaller `doc_id`, nulls last.

    All columns are longs. Equal rows are ranked in any order.
    """
    runs = cut_lineage(scored.sortWithinPartitions(F.expr(eligible).desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
                       .withColumn("_place", F.monotonically_increasing_id()))
    good = runs.filter(eligible)
    total = good.count()
    drawn = percent * total // 100
    step = max(1, segment_rows // SAMPLES)
    # The low 33 bits of a place count the rows of its run; each run begins to count elsewhere, so that short ones give samples too.
    at = F.col("_place").bitwiseAND(2**33 - 1) + F.pmod(F.xxhash64(F.shiftright("_place", 33)), F.lit(step))
    sample = good.filter(at % step == 0).select("score", "doc_id", "_place")
    splitters = [tuple(row) for row in sample.orderBy(*_order()).collect()[SAMPLES - 1 :: SAMPLES]]
    cut = _cut_runs(good, splitters)
    start, starts = 0, []
    for segment, n in sorted(map(tuple, cut.groupBy("_segment").count().collect())):
        starts.append((segment, start))
        start += n
    ahead = [(segment, before) for segment, before in starts if before < drawn]
    columns = scored.columns
    none = F.lit(None).cast("long").alias("rank")
    others = runs.filter(f"NOT ({eligible})").select(*columns, none)
    if not ahead:
        return others.unionByName(good.select(*columns, none))
    behind = cut.filter(F.col("_segment") > ahead[-1][0]).select(*columns, none)
    first = F.broadcast(scored.sparkSession.createDataFrame(ahead, "_segment long, _start long"))
    merged = Window.partitionBy("_segment").orderBy(*_order())
    rank = F.row_number().over(merged) + F.col("_start")
    front = cut.filter(F.col("_segment") <= ahead[-1][0]).join(first, "_segment").withColumn("rank", rank)
    front = front.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return front.unionByName(behind).unionByName(others)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 0, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Draw `percent` of the documents so that their words resemble those of `target`, a table with `text`.

    Returns `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` for every row; `rank` is null
    unless drawn. Texts of fewer than `least_words` words are never drawn. A null or empty text has no
    words. Repeated rows are documents of their own with the same score. Of an empty table nothing is drawn.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    return rank_highest(score_documents(docs, gains, longest, seed), f"n_words >= {least_words}", percent, segment_rows)
