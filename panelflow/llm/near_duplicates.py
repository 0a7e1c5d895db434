"""Similarity join of whole documents on their sets of word shingles, exact at any threshold.

1. Every document's set is hashed into more groups than two linked sets can differ in tokens. So
   at least one group is the same in both, and documents that agree in a group meet in a block.
2. In each block an R-tree over the group counts finds the pairs that can share enough tokens, and
   parities of finer groups drop those that only seem to, which otherwise grow with the square of the corpus.
   Documents connected in this way form clusters, which are nearly the final ones.
3. Each cluster is joined again by an R-tree, now with the shingles of the whole texts at hand to
   verify every link. A large one is joined in parts; what these leave unconnected meets all others.

Equal sets are one node throughout, named by a digest of the set, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.components import connected_components
from panelflow.llm.count_tree import group_counts, groups_for, join_sets
from panelflow.llm.tables import broadcast_if_small, cut_lineage, extended
from panelflow.llm.words import WHITE_SPACE, mix, shingles, small_batches, split_words

#: Set sizes of one level lie within this factor of each other.
LEVEL = 1.5
#: Shingles that are joined in one task; clusters with more are split into parts.
PART_SHINGLES = 1_000_000
#: Rows of a block that are compared; all rows of a block with more count as connected to its first.
BLOCK_ROWS = 4096

#: Texts that are split at once; their number takes 12 bits beside 52 of a shingle's hash.
TEXTS = 2000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of up to TEXTS texts: their hashes by text, where each text's begin, and set digests."""
    text, value = shingles(split_words(texts, WHITE_SPACE), size)
    key = np.sort((text.astype(np.uint64) << np.uint64(52)) | (value >> np.uint64(12)))
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    token = mix(key & np.uint64((1 << 52) - 1))
    at = np.searchsorted(key, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    total = np.append(np.uint64(0), np.cumsum(mix(token + np.uint64(1))))
    return token, at, mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64))


@lru_cache
def level_start(level: int) -> int:
    """Smallest set size of a level; level 0 holds the sets of one shingle."""
    return 1 if level == 0 else max(level_start(level - 1) + 1, int(level_start(level - 1) * LEVEL))


@lru_cache
def level_groups(level: int, similarity: int) -> tuple[int, int]:
    """Number of groups of a level, and how many of them may be empty without losing a link."""
    differ = 2 * (level_start(level + 1) - 1) * (100 - similarity) // (100 + similarity)
    low = max(1, level_start(level) * similarity // 100)
    empty = (differ + 1) * np.exp(-low / (differ + 1))
    spare = min(int(empty + 2 * np.sqrt(empty)), differ // 4 + 1) if differ else 0
    return differ + 1 + spare, spare


def block_keys(token: np.ndarray, at: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place in the batch and key of every block that each set belongs to.

    A set joins its own level and every higher one where a linked set can be. A set with more empty
    groups than its level can spare also gives its first shingles in hash order: of two linked
    sets, those share one.
    """
    sizes = np.diff(at)
    higher = int(np.ceil(np.log(100 / similarity) / np.log(4 / 3)))  # small levels are this much apart at least
    starts = np.array([level_start(k) for k in range(int(np.log(max(2, sizes.max(initial=1))) / np.log(1.4)) + 3 + higher)])
    own = np.searchsorted(starts, sizes, side="right") - 1
    places, keys = [], []
    for up in range(higher + 1):
        level = np.maximum(own, 0) + up
        chosen = np.flatnonzero((sizes > 0) & ((up == 0) | (100 * sizes >= similarity * starts[level])))
        if not len(chosen):
            continue
        groups, spare = np.array([level_groups(int(k), similarity) for k in level[chosen]]).T
        first = np.append(0, np.cumsum(groups))
        member = np.repeat(np.arange(len(chosen)), sizes[chosen])
        where = np.arange(len(member)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen]) + at[chosen][member]
        value = token[where]
        group = first[member] + (((value >> np.uint64(32)) * groups[member].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        total = np.append(np.uint64(0), np.cumsum(mix(value[order] ^ np.uint64(0x5851F42D4C957F2D))))
        edge = np.searchsorted(group[order], np.arange(first[-1] + 1))
        filled = np.flatnonzero(np.diff(edge))
        holder = np.searchsorted(first, filled, side="right") - 1
        name = ((filled - first[holder]) << 8 | level[chosen][holder]).astype(np.uint64)
        places.append(chosen[holder])
        keys.append(mix(total[edge[filled + 1]] - total[edge[filled]] + mix(name)))
        short = groups - np.bincount(holder, minlength=len(chosen)) > spare
        for k in chosen[short]:
            values = np.sort(token[at[k] : at[k + 1]])
            head = values[: len(values) - -(-similarity * len(values) // 100) + 1]
            places.append(np.full(len(head), k))
            keys.append(mix(head + np.uint64(3)))
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(keys)


def parities(token: np.ndarray, size: int) -> bytes:
    """In `size` bytes, for each bit whether an odd number of the set's tokens falls on it."""
    return np.packbits(np.bincount((token & np.uint64(8 * size - 1)).astype(np.int64), minlength=8 * size) & 1, bitorder="little").tobytes()


def _alike(points: list[bytes], sizes: np.ndarray, similarity: int) -> Callable[[int, int], bool]:
    """Whether two sets can be linked: they differ in no fewer tokens than their parities do in bits."""

    def possible(i: int, j: int) -> bool:
        a, b = sorted((points[i], points[j]), key=len)
        bits = int.from_bytes(a, "little")
        for k in range(0, len(b), len(a)):
            bits ^= int.from_bytes(b[k : k + len(a)], "little")
        return (100 + similarity) * bits.bit_count() <= (100 - similarity) * int(sizes[i] + sizes[j])

    return possible


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, node (digest of the set), n_shingles and point (group counts, then parities) of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS):
            token, at, node = shingle_sets(batch["text"], size)
            points = [np.minimum(group_counts(token[a:b], groups_for(b - a)), 255).astype(np.uint8).tobytes()
                      + parities(token[a:b], groups_for(b - a)) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(node.view(np.int64)), pa.array(np.diff(at)), pa.array(points, pa.binary())],
                ["doc_id", "node", "n_shingles", "point"])

    return docs.mapInArrow(describe, "doc_id long, node long, n_shingles long, point binary")


def _shared_blocks(docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """(block, node) of the blocks that hold more than one node.

    Near copies agree in most of their groups; blocks of the same nodes get one name and count once.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS):
            token, at, node = shingle_sets(batch["text"], size)
            _, once = np.unique(node, return_index=True)  # copies within the batch go no further
            sizes = np.diff(at)
            once = np.sort(once)
            take = np.repeat(at[once] - np.append(0, np.cumsum(sizes[once]))[:-1], sizes[once]) + np.arange(sizes[once].sum())
            place, key = block_keys(token[take], np.append(0, np.cumsum(sizes[once])), similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(node[once][place].view(np.int64))], ["block", "node"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, node, given = np.zeros(0, np.int64), np.zeros(0, np.int64), False
        for batch in batches:  # in order of block and node; the last row waits for the next batch
            block, node = np.append(block, batch["block"].to_numpy()), np.append(node, batch["node"].to_numpy())
            new = np.append(True, (block[1:] != block[:-1]) | (node[1:] != node[:-1]))
            block, node = block[new], node[new]
            same = block[1:] == block[:-1]
            keep = np.append(False, same) | np.append(same, False)
            edge = np.append(np.flatnonzero(np.append(True, ~same)), len(block))
            total = np.append(np.uint64(0), np.cumsum(mix(node.view(np.uint64))))
            name = mix(total[edge[1:]] - total[edge[:-1]]).view(np.int64)
            for k in [0, -1] if given else [-1]:  # blocks that other batches have rows of keep their names
                name[k] = block[edge[:-1][k]]
            name = np.repeat(name, np.diff(edge))
            if given:
                keep[0] = False
            given = bool(keep[-1]) or (given and len(block) == 1)
            yield pa.RecordBatch.from_arrays([pa.array(name[keep]), pa.array(node[keep])], ["block", "node"])
            block, node = block[-1:], node[-1:]

    rows = docs.select("text").mapInArrow(keys, "block long, node long")
    found = rows.repartition("block").sortWithinPartitions("block", "node").mapInArrow(shared, "block long, node long")
    return found.repartition("node").dropDuplicates(["block", "node"])


def _by_group(batches: Iterator[pa.RecordBatch], columns: list[str], most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Rows of each group of a stream sorted by `columns`; with `most`, large groups come in pieces.

    The second value says whether the rows continue the group before.
    """
    waiting: list[pa.RecordBatch] = []
    last, going_on = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[c].to_numpy() for c in columns], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(keys[a])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting), going_on
                waiting, going_on = [], False
            elif key != last:
                going_on = False
            last = key
            waiting.append(batch.slice(a, b - a))
            if most and sum(x.num_rows for x in waiting) >= most:
                yield pa.Table.from_batches(waiting), going_on
                waiting, going_on = [], True
    if waiting:
        yield pa.Table.from_batches(waiting), going_on


def _candidate_links(blocks: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect all nodes of a block whose points allow enough shared tokens."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: set[tuple[int, int]] = set()
        head: list[int] = []
        for table, going_on in _by_group(batches, ["block"], BLOCK_ROWS):
            node, sizes = table["node"].to_pylist(), table["n_shingles"].to_numpy()
            if going_on:
                out.update((head[0], x) for x in [*head[1:], *node])
            elif len(node) > 1:
                points = table["point"].to_pylist()
                counts = [np.frombuffer(x, np.uint8, len(x) // 2) for x in points]
                possible = _alike([x[len(x) // 2 :] for x in points], sizes, similarity)
                out.update((node[i], node[j]) for i, j in join_sets(counts, sizes, similarity, possible))
            head = head[:1] if going_on else node
            if len(out) > 50_000:
                yield _links(out)
                out.clear()
        yield _links(out)

    return (blocks.repartition("block").sortWithinPartitions("block")
            .mapInArrow(compare, "a long, b long"))


def _links(pairs: set[tuple[int, int]] | list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _verifier(sets: list[np.ndarray], similarity: int) -> Callable[[int, int], bool]:
    def linked(i: int, j: int) -> bool:
        a, b = sorted((sets[i], sets[j]), key=len)
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        both = int((b[at] == a).sum())
        return 100 * both >= similarity * (len(a) + len(b) - both)

    return linked


def _verified_links(texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links of each (cluster, left, right) group of `texts`, checked on the shingles themselves."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int]] = []
        for table, _ in _by_group(batches, ["cluster", "left", "right"]):
            sets: list[np.ndarray] = []
            nodes: list[int] = []
            for part in small_batches(table.to_batches(), TEXTS):
                token, at, node = shingle_sets(part["text"], size)
                sets += [np.sort(token[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                nodes += node.view(np.int64).tolist()
            sizes = np.array([len(x) for x in sets])
            points = [group_counts(x, groups_for(len(x))) for x in sets]
            out += [(nodes[i], nodes[j]) for i, j in join_sets(points, sizes, similarity, _verifier(sets, similarity))]
            if len(out) > 50_000:
                yield _links(out)
                out.clear()
        yield _links(out)

    keys = ["cluster", "left", "right"]
    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verify, "a long, b long")


def with_set_digest(docs: DataFrame, size: int, name: str) -> DataFrame:
    """Every row of `docs` with the digest of its text's shingle set in the new column `name`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, TEXTS):
            node = pa.array(shingle_sets(batch["text"], size)[2].view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, node], [*batch.schema.names, name])

    return docs.mapInArrow(rows, extended(docs.schema, {name: "long"}))


def _links_in_clusters(docs: DataFrame, members: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links (a, b) that connect all linked nodes of each cluster of `members` (doc_id, node, cluster, n_shingles).

    A large cluster is cut into parts, twice in different ways, and joined within these. That connects
    nearly all of it, so only the rest still has to meet every part: texts are sent a few times
    each, however large the cluster is.
    """
    texts = docs.select("doc_id", "text")

    def links(dealt: DataFrame) -> DataFrame:
        chosen = broadcast_if_small(cut_lineage(dealt.select("doc_id", "cluster", "left", "right")))
        return cut_lineage(_verified_links(texts.join(chosen, "doc_id"), size, similarity))

    def parts(total: str) -> Column:
        return F.ceil(F.expr(total) / PART_SHINGLES).cast("int")

    cut = members.join(members.groupBy("cluster").agg(parts("sum(n_shingles)").alias("parts")), "cluster")
    ways = F.explode(F.when(F.col("parts") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    within = links(cut.withColumn("left", ways).withColumn("right", F.pmod(F.xxhash64("node", "left"), "parts").cast("int")))

    large = cut.filter("parts > 1").drop("parts")
    if large.isEmpty():
        return within
    placed = cut_lineage(large.join(connected_components(within), "node", "left").withColumn("component", F.coalesce("component", "node")))
    sizes = placed.groupBy("cluster", "component").agg(F.sum("n_shingles").alias("n"))
    main = sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), parts("max(n)").alias("parts"),
        parts("sum(n) - max(n)").alias("rest")).filter("rest > 0")
    # Parts of the largest component come first, then those of the rest; pairs within the former are known.
    in_main, last = F.col("component") == F.col("main"), F.col("parts") + F.col("rest") - 1
    part = F.when(in_main, F.pmod(F.xxhash64("node"), "parts")).otherwise(F.col("parts") + F.pmod(F.xxhash64("node"), "rest")).cast("int")
    other = F.explode(F.sequence(F.when(in_main, F.col("parts")).otherwise(0), last))
    return within.unionByName(links(placed.join(main, "cluster").withColumn("part", part).withColumn("other", other).withColumns(
        {"left": F.least("part", "other"), "right": F.greatest("part", "other")})))


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text); see `link_sets`."""
    return link_sets(docs, shingle_words, similarity).select("doc_id", "n_shingles", "component_id")


def link_sets(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, `node` and `component` of every row of `docs` (doc_id, text).

    `node` is the digest of the row's shingle set, `component` that of its component's smallest set; it tells
    apart components whose smallest doc_id is the same because ids repeat.

    Two documents link when their sets of lower-cased (A-Z) word shingles share `similarity`
    percent of all shingles in both; a text with fewer words is one shingle. `component_id` is the
    smallest doc_id reachable by links. A text without words (or a null one) links with nothing. Rows
    with a null doc_id get a null component; rows that repeat a doc_id are linked by their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = cut_lineage(describe_sets(docs, shingle_words))
    known = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                      F.first("point").alias("point"))
    blocks = _shared_blocks(docs.filter("doc_id IS NOT NULL"), shingle_words, similarity)
    candidates = _candidate_links(blocks.join(nodes.drop("doc_id"), "node"), similarity)
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")
    members = cut_lineage(clusters.join(nodes.drop("point"), "node"))
    found = connected_components(_links_in_clusters(docs, members, shingle_words, similarity))
    placed = sets.join(found, "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    smallest = placed.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        "node", "component")
