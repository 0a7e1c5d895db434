"""Uniform shuffle of all rows into shards of exact size.

The number of rows that go from each partition to each block of a shard is drawn from the
multivariate hypergeometric distribution, which is how a uniform permutation spreads them. Each
partition then deals its rows in random order by its own line of that matrix, the rows are
exchanged, and every block is permuted again. No task needs more than its own line: lines are
drawn by halving the range of partitions with seeded draws, so any task can find its own alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, lgamma, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelflow.llm.tables import extended

#: Rows of a block at most: the unit that one task permutes.
BLOCK_ROWS = 20_000
#: Above this, numpy's hypergeometric draws refuse the population.
LARGEST = 10**9 - 1


def even_sizes(total: int, parts: int) -> list[int]:
    """Sizes that sum to total and differ by one at most, larger ones first."""
    return [total // parts + (k < total % parts) for k in range(parts)]


def draw_one(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of `sample` rows, drawn without putting back, are among the `good`; for any population.

    Ratio of uniforms: candidates under a hat around the mean are accepted by their chance against
    that of the mode, so the time does not depend on the numbers.
    """
    total, low, high = good + bad, max(0, sample - bad), min(good, sample)
    if low == high:
        return low

    def log_chance(k: int) -> float:
        return -lgamma(k + 1) - lgamma(good - k + 1) - lgamma(sample - k + 1) - lgamma(bad - sample + k + 1)

    mean = sample * good / total
    deviation = sqrt(mean * (bad / total) * (total - sample) / (total - 1) + 0.5)
    width = 2 * sqrt(2 / np.e) * deviation + 3 - 2 * sqrt(3 / np.e)
    best = log_chance((sample + 1) * (good + 1) // (total + 2))
    while True:
        u = 1 - rng.random()
        k = floor(mean + 0.5 + width * (rng.random() - 0.5) / u)
        if low <= k <= high and 2 * log(u) <= log_chance(k) - best:
            return k


def draw(rng: np.random.Generator, sizes: np.ndarray, sample: int) -> np.ndarray:
    """How many of `sample` rows, drawn without putting back, come from each of the sizes.

    Larger populations are halved until numpy draws them, which takes few draws of their own.
    """
    if len(sizes) == 1:
        return np.array([sample], np.int64)
    if sizes.sum() <= LARGEST:
        return rng.multivariate_hypergeometric(sizes, sample, method="marginals")
    first, second = np.array_split(sizes, 2)
    taken = draw_one(rng, int(first.sum()), int(second.sum()), sample)
    return np.concatenate([draw(rng, first, taken), draw(rng, second, sample - taken)])


def matrix_line(counts: list[int], blocks: np.ndarray, line: int, seed: int) -> np.ndarray:
    """Rows that partition `line` sends to each block. `counts`: rows of every partition."""
    total, low, high = np.concatenate([[0], np.cumsum(counts)]), 0, len(counts)
    while high - low > 1:
        middle = (low + high) // 2
        first = draw(np.random.default_rng([seed, low, high]), blocks, int(total[middle] - total[low]))
        blocks, low, high = (first, low, middle) if line < middle else (blocks - first, middle, high)
    return blocks


def lay_blocks(total: int, shards: int, block_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, first slot and number of rows of every block."""
    split = [even_sizes(size, max(1, -(-size // block_rows))) for size in even_sizes(total, shards)]
    return (np.repeat(np.arange(shards, dtype=np.int32), [len(parts) for parts in split]),
            np.concatenate([np.cumsum([0, *parts[:-1]], dtype=np.int64) for parts in split]),
            np.concatenate([np.array(parts, np.int64) for parts in split]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_rows = sum(batch.num_rows for batch in batches)
    yield pa.RecordBatch.from_pydict({"line": [TaskContext.get().partitionId()], "n_rows": [n_rows]})


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every row of `docs` with `shard` and `slot` added, as a uniform random permutation.

    Shard sizes differ by one row at most; slots count from 0 without gaps in every shard. Equal
    rows and rows with nulls are rows like any other. An empty table gives no rows. Columns named
    `shard` or `slot` are replaced; all other names are free. The table is read twice and must give
    each partition the same rows both times; a partition that has another number of rows is an error.
    """
    kept = docs.drop("shard", "slot")
    rows = kept.select(F.struct(*kept.columns).alias("row"))
    found = {r.line: r.n_rows for r in rows.mapInArrow(_count, "line long, n_rows long").collect()}
    counts = [found.get(line, 0) for line in range(max(found, default=0) + 1)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, done = TaskContext.get().partitionId(), 0
        expected = counts[line] if line < len(counts) else 0
        shard, start, sizes = lay_blocks(sum(counts), shards, block_rows)
        rng = np.random.default_rng([seed, line])
        sent = matrix_line(counts, sizes, line, seed) if expected else np.zeros_like(sizes)
        order = rng.permutation(np.repeat(np.arange(len(sent)), sent))
        for batch in batches:
            block = order[done : done + batch.num_rows]
            done += batch.num_rows
            if done > expected:
                break
            added = [shard[block], start[block], rng.random(len(block)), np.full(len(block), line)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)], ["row", "shard", "start", "chance", "line"])
        if done != expected:
            raise RuntimeError("the table gives other rows each time it is read; store it before the shuffle")

    dealt = rows.mapInArrow(deal, extended(rows.schema, {"shard": "int", "start": "long", "chance": "double", "line": "long"}))
    inside = Window.partitionBy("shard", "start").orderBy("chance", "line")
    slot = F.col("start") + F.row_number().over(inside) - 1
    return dealt.select("row", "shard", slot.alias("slot")).select("row.*", "shard", "slot")
