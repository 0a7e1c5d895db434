"""Every stage of the corpus pipeline on small tables with odd rows, and all of them in a row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, component int"


_RNG = random.Random(0)
#: Invented words that all texts draw from, as texts of one language do.
VOCABULARY = ["".join(_RNG.choices("abcdeghilmnorstu", k=_RNG.randint(2, 8))) for _ in range(300)]


def words(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


ITEM = words(900, 60)
#: Stands for an insult; it has no meaning.
SLUR = "zorgblat"


def rows():
    """Made-up documents: (doc_id, text)."""
    plain = [(k, words(k, 80)) for k in range(60)]
    toxic = [(100 + k, f"{words(100 + k, 30)} {SLUR} you {SLUR} {words(200 + k, 30)}") for k in range(40)]
    return [*plain, *toxic,
            (200, plain[0][1]), (201, plain[1][1] + " tail"),  # copies
            (1, words(300, 80)), (1, plain[0][1]),  # an id again: with a text of its own, and with a copy
            (202, f"{words(301, 50)} {ITEM} {words(302, 50)}"),
            (203, f"{words(303, 50)} write to someone@mail.example.com {words(304, 20)}"),
            (300, None), (301, ""), (302, " \n"), (301, ""), (None, words(305, 70)), (303, words(306, 30_000))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, t, "en", None, None if t is None else len(t), "x", 1) for k, t in rows()], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(100 <= k < 140)) for k in [*range(60), *range(100, 140)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stage(spark, folder, name, keep="true"):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(keep)
    found = dict(pipeline.STAGES)[name](spark, docs, folder)
    if name != "packing":
        assert found.schema.simpleString() == docs.schema.simpleString()
    return found


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_toxic_documents_go(spark, folder):
    found = kept(stage(spark, folder, "toxicity"))
    wanted = sorted((r for r in rows() if SLUR not in (r[1] or "")), key=str)
    assert found == wanted


def test_one_of_each_group_of_copies_stays(spark, folder):
    gone = [(200, words(0, 80)), (201, words(1, 80) + " tail"), (1, words(0, 80)), (301, "")]
    wanted = rows()
    for row in gone:
        wanted.remove(row)
    assert kept(stage(spark, folder, "near_duplicates")) == sorted(wanted, key=str)
    once = stage(spark, folder, "near_duplicates", "doc_id NOT IN (1, 301) OR doc_id IS NULL")
    assert kept(once) == sorted((r for r in rows() if r[0] not in (1, 301, 200)), key=str)


def test_documents_with_benchmark_passages_go(spark, folder):
    assert kept(stage(spark, folder, "decontamination")) == sorted((r for r in rows() if r[0] != 202), key=str)


def test_personal_data_is_masked(spark, folder):
    found = stage(spark, folder, "personal_data").collect()
    assert len(found) == len(rows())
    text = next(r for r in found if r.doc_id == 203)
    assert "write to <email> " in text.text and text.n_chars == len(text.text)
    untouched = {t for _, t in rows() if t is None or "@" not in t}
    assert untouched <= {r.text for r in found}


def test_packing_takes_every_row(spark, folder):
    found = stage(spark, folder, "packing")
    tokens = found.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id for r in tokens} == {k for k, _ in rows()}
    assert all(r.n % r.doc_tokens == 0 for r in tokens)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_no_documents(spark, folder, name):
    assert stage(spark, folder, name, "false").count() == 0


def test_all_stages(spark, folder):
    found = {r.doc_id for r in pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    gone = {k for k in range(100, 140)} | {200, 201, 202}
    assert found == {k for k, _ in rows()} - gone
