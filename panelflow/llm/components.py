"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import cut_lineage

#: So many links (16 MB) fit one task; a graph with more is first reduced in rounds.
LAST_LINKS = 1_000_000


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over at most LAST_LINKS links."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([find(x) for x in parent], pa.int64())],
                                     ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b).

    While the links are too many for one task, rounds reduce them: every node moves to its smallest
    neighbour if that is smaller, and links are redrawn between the places moved to. Numbers of
    nodes should be unrelated to their links, such as hashes: then each round leaves only a fraction.
    """
    links = cut_lineage(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moves = []
    while links.count() > LAST_LINKS:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = cut_lineage(both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("node"), F.least("a", "to").alias("to")))
        moves.append(move)
        links = (links.join(move.toDF("a", "a_to"), "a").join(move.toDF("b", "b_to"), "b").filter("a_to != b_to")
                 .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
        links = cut_lineage(links)
    found = cut_lineage(links.repartition(1).mapInArrow(_finish, "node long, component long"))
    while moves:
        last = found.toDF("to", "component")
        found = moves.pop().join(last, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
