"""An R-tree over group counts of token sets, joined with itself.

Hashing tokens into groups turns a set into a point: the number of its tokens in each group. Two
sets share no more tokens than the sum over the groups of the smaller count. The tree bounds that
sum for whole boxes of points, so only promising pairs are looked at.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Points of a leaf.
LEAF = 32


class Forest:
    """Union-find: which items are known to be connected."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> None:
        self.parent[max(a, b)] = min(a, b)


def group_counts(tokens: np.ndarray, groups: int) -> np.ndarray:
    """Tokens of one set in each group: the upper bits of the hash choose it, so halving `groups` adds pairs."""
    return np.bincount((tokens >> np.uint64(64 - groups.bit_length() + 1)).astype(np.int64), minlength=groups) if groups > 1 \
        else np.array([len(tokens)])


def groups_for(n: int) -> int:
    """Number of groups, a power of two, with four to eight tokens each."""
    return 1 << max(4, (max(int(n), 1) // 4).bit_length() - 1)


def fold(points: list[np.ndarray]) -> np.ndarray:
    """Points with the fewest groups that any of them has."""
    least = min(map(len, points))
    if all(len(p) == least for p in points):
        return np.stack(points).astype(np.int32)
    return np.stack([p.reshape(least, -1).sum(1, dtype=np.int32) for p in points])


class _Box:
    """A node of the tree: largest counts and smallest set size below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, items: np.ndarray):
        self.top, self.size, self.items = points[items].max(0), int(sizes[items].min()), items
        self.parts: list[_Box] = []
        if len(items) > LEAF:
            spread = points[items].max(0) - points[items].min(0)
            order = items[np.argsort(points[items, int(spread.argmax())], kind="stable")]
            half = len(order) // 2
            self.parts = [_Box(points, sizes, order[:half]), _Box(points, sizes, order[half:])]


def join_sets(points: list[np.ndarray], sizes: np.ndarray, similarity: int,
              verify: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets with 100 * shared >= similarity * all tokens of both.

    Pairs that are already connected through others are skipped, so a large group of copies costs
    little more than one look at each. Without `verify`, pairs count by the bound alone.
    """
    sizes = np.asarray(sizes, np.int64)
    counts, forest, links = fold(points), Forest(len(points)), []

    def enough(bound: np.ndarray | int, total: np.ndarray | int):
        return (100 + similarity) * bound >= similarity * total

    def look(left: np.ndarray, right: np.ndarray) -> None:
        bound = np.minimum(counts[left][:, None], counts[right][None]).sum(2)
        for i, j in zip(*np.nonzero(enough(bound, sizes[left][:, None] + sizes[right][None])), strict=True):
            a, b = int(left[i]), int(right[j])
            x, y = forest.find(a), forest.find(b)
            if x != y and (verify is None or verify(a, b)):
                forest.join(x, y)
                links.append((a, b))

    root = _Box(counts, sizes, np.arange(len(points)))
    open_ = [(root, root)]
    while open_:
        one, two = open_.pop()
        if one is not two and not enough(int(np.minimum(one.top, two.top).sum()), one.size + two.size):
            continue
        if not one.parts and not two.parts:
            if len({forest.find(int(x)) for x in (*one.items, *two.items)}) > 1:
                look(one.items, two.items)
        elif one is two:
            a, b = one.parts
            open_ += [(a, b), (b, b), (a, a)]
        elif one.parts and (not two.parts or len(one.items) >= len(two.items)):
            open_ += [(part, two) for part in one.parts]
        else:
            open_ += [(one, part) for part in two.parts]
    return links
