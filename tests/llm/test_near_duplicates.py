"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from panelflow.llm import near_duplicates
from panelflow.llm.components import connected_components
from panelflow.llm.near_duplicates import _candidate_links, link_near_duplicates


def shingle_set(text, size):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))


def components(rows, size, similarity):
    """Smallest reachable id of every document, from all pairs."""
    sets = [shingle_set(text, size) for _, text in rows]
    found = [key for key, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= similarity * len(a | b) and found[j] < found[i]:
                    found[i], changed = found[j], True
    return {key: (len(s), c) for (key, _), s, c in zip(rows, sets, found, strict=True)}


def made_up_documents(seed):
    """Chains of edited copies, exact copies, short and empty texts; all words are invented."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7)))
    common = " ".join(word() for _ in range(20))
    texts = [None, "", " \n ", "one", "ONE", "one two", "One\tTwo", "a b c", "x" * 5000]
    for length in (4, 8, 12, 20, 40, 80, 200, 700, 3000):
        for _ in range(3):
            words = (common + " " + " ".join(word() for _ in range(length))).split() if length > 30 else [word() for _ in range(length)]
            for _ in range(6):
                texts.append(" ".join(words))
                for _ in range(rng.choice([0, 0, 1, 1, 2, 1 + length // 60])):
                    spot = rng.randrange(len(words))
                    words[spot : spot + rng.randint(0, 2)] = [word() for _ in range(rng.randint(0, 2))]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_texts_inside_much_longer_ones_are_linked(spark):
    """At low thresholds a set may link with one of twice its size and more."""
    rows = []
    for k, (part, whole) in enumerate([(12, 20), (8, 13), (10, 20), (3, 6), (50, 99), (400, 800)]):
        words = [f"w{k}x{n}" for n in range(whole)]
        rows += [(2 * k, " ".join(words[:part])), (2 * k + 1, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for similarity in (50, 60):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, 1, similarity).collect()}
        assert found == components(rows, 1, similarity)


@pytest.mark.parametrize(("size", "similarity"), [(3, 90), (5, 80), (1, 60)])
def test_equals_all_pairs(spark, size, similarity):
    rows = made_up_documents(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, size, similarity).collect()}
    assert found == components(rows, size, similarity)


def test_large_clusters_in_parts(spark, monkeypatch):
    monkeypatch.setattr("panelflow.llm.near_duplicates.PART_SHINGLES", 500)
    rows = made_up_documents(9)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, 3, 90).collect()}
    assert found == components(rows, 3, 90)


def test_texts_of_a_large_cluster_are_sent_a_few_times(spark, monkeypatch):
    """However many parts it has; the copies are made up."""
    sent, verified = [], near_duplicates._verified_links

    def counted(texts, *args):
        sent.append(texts.count())
        return verified(texts, *args)

    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 1000)
    monkeypatch.setattr(near_duplicates, "_verified_links", counted)
    words = [f"w{n}" for n in range(100)]
    rows = [(k, " ".join([*words[:k], f"new{k}", *words[k + 1 :]])) for k in range(100)]
    docs = spark.createDataFrame([*rows, (100, " ".join(words[:89]))], "doc_id long, text string")
    found = link_near_duplicates(docs, 3, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components([(r.doc_id, r.text) for r in docs.collect()], 3, 80)
    assert sum(sent) <= 4 * len(found)


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Blocks of more than two rows come in pieces."""
    monkeypatch.setattr("panelflow.llm.near_duplicates.BLOCK_ROWS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_large_blocks_equal_all_pairs(spark, small_blocks):
    rows = made_up_documents(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, 5, 80).collect()}
    assert found == components(rows, 5, 80)


def test_large_block_connects_copies_in_different_pieces(spark, small_blocks):
    point = lambda k: bytes(20 * (group == k) for group in range(16))
    rows = [(1, node, 20, point(node % 10)) for node in (1, 2, 3, 4, 11, 12, 13, 14)]  # 1 and 11 are alike, and so on
    blocks = spark.createDataFrame(rows, "block long, node long, n_shingles long, point binary").coalesce(1)
    found = {r.node: r.component for r in connected_components(_candidate_links(blocks, 80)).collect()}
    assert all(k in found and found[k] == found.get(10 + k) for k in (1, 2, 3, 4))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "A B C D"), (3, None)],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in link_near_duplicates(docs).collect()) == [
        (0, None), (1, 1), (1, 1), (2, 1), (3, 3)]
    assert link_near_duplicates(docs.limit(0)).count() == 0
