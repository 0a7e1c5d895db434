"""Resampling against a plain restatement, with segments small enough to need many of them."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from made_up import table, texts

from panelflow.llm import resampling
from panelflow.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)], len(words)


def expected(docs, target, percent, least, longest, seed, buckets):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(x) for _, text in docs for x in runs(text, longest)[0])
    t = Counter(bucket(x) for text in target for x in runs(text, longest)[0])
    all_s, all_t = s.total(), t.total()
    out = []
    for doc_id, text in docs:
        found, n_words = runs(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, n_words, len(found), weight, score))
    good = sorted((-r[4], r[0] is None, r[0] or 0) for r in out if r[1] >= least)
    return out, good[: percent * len(good) // 100]


@pytest.mark.parametrize(("segment_rows", "longest", "percent"), [(32, 1, 10), (64, 2, 70), (10**6, 1, 100), (32, 1, 0)])
def test_equals_brute_force(spark, segment_rows, longest, percent):
    rows = texts(5, n=500) + ["word " * 100] * 20 + ["q" * 5000 + " " + "ä b " * 20]
    docs = [(k, t) for k, t in enumerate(rows)] + [(3, "again " * 30), (7, rows[7]), (None, "no id " * 20), (None, None)]
    target = [rows[20], rows[30], None]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, _segment int").repartition(7)
    found = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, 1000, longest, 9, segment_rows).collect()
    wanted, drawn = expected(docs, target, percent, 20, longest, 9, 1000)
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, wanted))
    ranked = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(-r.score, r.doc_id is None, r.doc_id or 0) for r in ranked] == drawn


def test_segments_stay_near_their_share(spark):
    """Many short runs and one score that most rows share."""
    rows = spark.range(20_000).selectExpr("id % 50 AS doc_id", "IF(id % 3 = 0, id, 7) AS score").repartition(40)
    seen = []
    cut = resampling._cut_runs

    def spy(runs, splitters):
        out = cut(runs, splitters)
        seen.extend(r["count"] for r in out.groupBy("_segment").count().collect())
        return out

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(resampling, "_cut_runs", spy)
        ranked = resampling.rank_highest(rows, "score >= 0", 50, 1000)
    assert ranked.filter("rank IS NOT NULL").count() == 10_000
    assert max(seen) < 2000 and len(seen) > 10


def test_empty_tables(spark):
    none = table(spark, ["a"]).limit(0)
    assert resample(none, none).count() == 0
    assert [r["rank"] for r in resample(table(spark, ["a b", None]), none).collect()] == [None, None]
