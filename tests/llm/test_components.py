"""Connected components of random graphs, in one task and in rounds."""

from __future__ import annotations

import random

import pytest

from panelflow.llm.components import connected_components


@pytest.mark.parametrize("last", [0, 20, 1_000_000])
def test_components(spark, monkeypatch, last):
    monkeypatch.setattr("panelflow.llm.components.LAST_LINKS", last)
    rng = random.Random(last)
    nodes = [rng.getrandbits(62) for _ in range(120)]
    links = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)] + list(zip(nodes[:30], nodes[1:31], strict=True))
    group = {n: {n} for pair in links if pair[0] != pair[1] for n in pair}
    for a, b in links:
        if a != b and group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(found) == set(group)
    assert {frozenset(n for n in found if found[n] == c) for c in found.values()} == {frozenset(g) for g in group.values()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
