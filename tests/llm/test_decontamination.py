"""Benchmark passages against a comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from panelflow.llm.decontamination import find_benchmark_passages

SCHEMA = "doc_id long, text string"


def every_window(docs, items):
    """Best similarity of any window of each document for each item, where it is 0.8 or more."""
    def weights(words):
        return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    found = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            target = (item or "").lower().split()
            wanted = weights(target)
            for at in range(max(1, len(words) - 4)) if wanted else []:
                window = weights(words[at : at + len(target)])
                share = (window & wanted).total() / max(1, (window | wanted).total())
                if share >= max(0.8, found.get((doc_id, item_id), 0)):
                    found[doc_id, item_id] = share
    return {key: round(share, 9) for key, share in found.items()}


def test_equals_every_window(spark):
    rng = random.Random(5)  # all words are invented
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    items = [(k, text(rng.choice([12, 30, 60]))) for k in range(12)] + [(90, None), (91, "too short"), (92, "")]
    items.append((93, items[0][1]))
    docs = [(0, None), (1, ""), (2, text(400)), (3, items[1][1]), (4, "b c d")]
    for k in range(60):
        item = rng.choice(items[:12])[1].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            item[rng.randrange(len(item))] = "changed"
        if k % 7 == 0:
            item.insert(len(item) // 2, "more")
        docs.append((10 + k, f"{text(rng.randint(0, 40))}\n{' '.join(item).upper()} \t{text(rng.randint(0, 300))}"))
    for k, item in items[:12]:  # the end of the passage stands in front
        words = item.split()
        docs.append((100 + k, " ".join([text(100), *words[-12:], *words[:-12], text(50)])))
    found = find_benchmark_passages(spark.createDataFrame(docs, SCHEMA).repartition(3),
                                    spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found.collect()} == every_window(docs, items)


def test_odd_rows(spark):
    passage = "one two three four five six seven"
    items = spark.createDataFrame([(None, passage), (7, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(None, passage), (1, passage), (1, passage)], SCHEMA).selectExpr("*", "1 AS item_id")
    found = find_benchmark_passages(docs, items)
    assert [tuple(r) for r in found.collect()] == [(1, 7, 0, 7, 1.0)]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert find_benchmark_passages(docs, items.limit(0)).count() == 0
