"""Packing, sharding, passages, toxicity and archive records: round trips, invariants and brute force."""

from __future__ import annotations

import datetime
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from made_up import table, texts
from tokenizers import Tokenizer

from panelflow.llm.packing import fill, pack_documents
from panelflow.llm.passages import _GEAR, REACH, chunk_borders, repeated_passages
from panelflow.llm.sharding import draw_one, lay_blocks, matrix_line, shuffle_into_shards
from panelflow.llm.toxicity import detect_toxicity, train
from panelflow.llm.vocabulary import load_vocabulary
from panelflow.llm.warc import resolve_revisits
from panelflow.llm.words import text_bytes


def test_packing_gives_every_token_back(spark):
    rows = texts(4, 300)
    pieces = pack_documents(table(spark, rows), load_vocabulary("byte_bpe_50k.json"), end_id=1).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length * 4 == len(p.ids) > 0
    for k, text in enumerate(rows):
        parts = sorted(documents[k])
        assert [start for start, _ in parts] == np.cumsum([0, *(len(ids) for _, ids in parts)])[:-1].tolist()
        assert sum((ids for _, ids in parts), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        offsets, lengths = zip(*sorted(parts), strict=True)
        assert list(offsets) == np.cumsum([0, *lengths])[:-1].tolist()
        assert sum(lengths) == 2048 or (sum(lengths) < 2048 and sum(lengths).bit_count() == 1)


def test_fill_finds_the_fullest_choice():
    rng = random.Random(0)
    for _ in range(200):
        counts = Counter(rng.randint(1, 60) for _ in range(rng.randint(1, 9)))
        chosen = fill(counts, 64)
        sums = {0}
        for n in (rest := list((counts - Counter([max(counts)])).elements())):
            sums |= {s + n for s in sums}
        assert all(times <= counts[n] for n, times in chosen.items()) and len(rest) == sum(counts.values()) - 1
        assert sum(n * times for n, times in chosen.items()) == max(counts) + max(s for s in sums if s <= 64 - max(counts))


def test_shards_hold_every_row_once(spark):
    docs = table(spark, texts(5, 500)).unionByName(table(spark, [None] * 7))
    found = shuffle_into_shards(docs, 24, block_rows=10).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(docs.limit(0), 3).count() == 0


def test_shuffle_is_uniform(spark):
    docs = spark.range(40).repartition(4)
    together = sum(r.shard == 0 for seed in range(25) for r in shuffle_into_shards(docs, 2, seed).filter("id < 10").collect())
    assert 95 < together < 155  # 125 expected of 250, with a deviation of about 7


def test_draws_follow_the_exact_chances():
    rng = np.random.default_rng(3)
    for good, bad, sample in ((12, 9, 10), (3, 400, 60), (700, 20, 500), (5000, 5000, 4000)):
        low, high = max(0, sample - bad), min(good, sample)
        chances = {k: math.comb(good, k) * math.comb(bad, sample - k) / math.comb(good + bad, sample) for k in range(low, high + 1)}
        n = 20_000
        found = Counter(draw_one(rng, good, bad, sample) for _ in range(n))
        assert set(found) <= set(chances)
        likely = [k for k in chances if n * chances[k] >= 10]
        misfit = sum((found[k] - n * chances[k]) ** 2 / (n * chances[k]) for k in likely)
        assert misfit < len(likely) + 5 * math.sqrt(2 * len(likely))
    large = [draw_one(rng, 6 * 10**9, 4 * 10**9, 5 * 10**9) for _ in range(2000)]
    deviation = math.sqrt(5e9 * 0.6 * 0.4 * 0.5)
    assert abs(np.mean(large) - 3e9) < 5 * deviation / math.sqrt(2000) and 0.9 < np.std(large) / deviation < 1.1


def test_lines_of_a_table_of_billions_add_up():
    counts = [10**9 + 7, 3 * 10**9, 0, 5]
    _, _, sizes = lay_blocks(sum(counts), 24, 20_000_000)
    lines = [matrix_line(counts, sizes, line, seed=1) for line in range(len(counts))]
    assert [int(line.sum()) for line in lines] == counts
    assert (sum(lines) == sizes).all() and min(line.min() for line in lines) >= 0


def test_shards_keep_columns_of_any_name(spark):
    docs = spark.sql("SELECT id AS line, id * 2 AS start, null AS `row`, 'x' AS shard, id AS `_block` FROM range(50)")
    found = shuffle_into_shards(docs, 3)
    assert found.columns == ["line", "start", "row", "_block", "shard", "slot"]
    assert sorted((r.line, r.start, r._block) for r in found.collect()) == [(k, 2 * k, k) for k in range(50)]


def test_chunks_depend_on_their_text_alone():
    rows = [text for text in texts(6, 60) if text]
    data, at = text_bytes(pa.array(rows))
    borders = chunk_borders(data, at)
    for k, text in enumerate(rows):
        alone, its = text_bytes(pa.array([text]))
        inside = borders[(borders > at[k]) & (borders <= at[k + 1])] - at[k]
        assert inside.tolist() == chunk_borders(alone, its).tolist()
        value = [sum(int(_GEAR[alone[i - d]]) << d for d in range(min(32, i + 1))) % 2**32 for i in range(min(len(alone), 3000))]
        assert [b - 1 for b in inside if b < 2900] == [i for i in range(min(len(alone), 2899)) if value[i] > max(
            value[max(0, i - REACH) : i] + value[i + 1 : i + 1 + REACH], default=0)]


def test_passages(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghé", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = prose(60)
    rows = [prose(200) for _ in range(40)] + [None, "", "short", "short"]
    for k in range(10):
        rows.append(f"{prose(rng.randint(0, 50))} {shared} {prose(rng.randint(0, 50))}")
    rows += [rows[0], "x" * 50_000]
    found = repeated_passages(table(spark, rows)).collect()
    assert {r.doc_id for r in found} == {*range(45, 54), 54}
    for r in found:
        passage = rows[r.doc_id][r.start : r.end]
        assert len(passage) >= 100
        assert any(passage[k : k + 90] in rows[r.first_doc_id] for k in range(len(passage) - 89))
    assert repeated_passages(table(spark, rows).limit(0)).count() == 0


def test_passage_of_a_repeated_row_stays_whole(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    shared = prose(80)
    rows = [(1, f"{prose(20)} {shared}"), (2, f"{prose(20)} {shared} {prose(20)}")]
    spans = lambda rows: sorted((r.doc_id, r.start, r.end) for r in repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    once = spans(rows)
    assert len(once) == 1 and spans([*rows, rows[1]]) == once


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(7)  # invented words; those with "zork" stand for insults
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    toxic = [rng.random() < 0.3 for _ in range(900)]
    rows = [" ".join(f"Zork{word()}" if bad and k in (7, 8) else word() for k in range(40)) for bad in toxic]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic) if k < 600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = detect_toxicity(docs.unionByName(table(spark, [None, ""]).selectExpr("doc_id + 900 AS doc_id", "text", "lang", "score")), train(docs, labels))
    found = {r.doc_id: r for r in scored.collect()}
    wrong = sum((found[k].toxicity_score >= 0.5) != toxic[k] for k in range(600, 900))
    assert wrong <= 6
    for k in range(600, 900):
        assert all(rows[k][s.start : s.end].startswith("Zork") for s in found[k].toxic_spans)
    assert found[900].toxicity_score == found[901].toxicity_score < 0.5
    untaught = detect_toxicity(docs.limit(5), train(docs, labels.limit(0)))
    assert all(r.toxicity_score < 0.5 for r in untaught.collect())


def test_weak_tags_and_chosen_content(spark):
    """A weak tag confirms the strong one; addresses that differ in `ref` are different pages."""
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, "https://example.com/a?ref=v1", at, "response", 200, '"abc"', None, "d1", {}), (2, "https://example.com/a?ref=v2", at, "response", 200, '"xyz"', None, "d2", {}),
            (3, "https://example.com/a?ref=v1", at + datetime.timedelta(days=1), "revisit", 304, 'W/"abc"', None, None, {})]
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, etag string, last_modified string, payload_digest string, headers map<string,string>"
    records = spark.createDataFrame(rows, schema)
    assert [(r.original_id, r.verdict, r.payload_digest) for r in resolve_revisits(records).collect()] == [(1, "etag", "d1")]
    assert resolve_revisits(records.limit(0)).count() == 0


def test_revisits(spark):
    rng = random.Random(8)
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for k in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = rng.choice(["http://www.Example.com/a/", "https://example.com/a#x", "https://example.com/b?b=2&a=1&utm_source=x", "http://example.com:80/b?a=1&b=2", None])
        moment = rng.choice([None] + [start + datetime.timedelta(minutes=rng.randint(0, 3000)) for _ in range(20)])
        tag, digest = rng.choice([None, "t1", "t2"]), rng.choice([None, "d1", "d2"])
        rows.append((k, url, moment, kind, 200 if kind == "response" and rng.random() < 0.8 else 304, tag, None, digest,
                     {"server": f"s{k}", "date": str(moment), "etag": str(tag)}))
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, etag string, last_modified string, payload_digest string, headers map<string,string>"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema), slice_seconds=600).collect()}
    assert set(found) == {r[0] for r in rows if r[3] == "revisit"}
    page = lambda url: url and ("b" if "/b" in url else "a")
    for k, url, moment, kind, *_, tag, _, digest, headers in [r for r in rows if r[3] == "revisit"]:
        before = [r for r in rows if r[3] == "response" and r[4] == 200 and url and moment and r[2] and page(r[1]) == page(url) and r[2] < moment]
        r = found[k]
        if not before:
            assert (r.original_id, r.verdict, r.headers) == (None, "missing", None)
            continue
        original = max(before, key=lambda x: (x[2], x[0]))
        verdict = "unchecked"
        for name, own, stored in (("digest", digest, original[7]), ("etag", tag, original[5])):
            if own and stored:
                verdict = name if own == stored else "changed"
        assert (r.original_id, r.verdict) == (original[0], verdict)
        agreed = verdict in ("etag", "digest")
        assert r.headers == ({"server": f"s{original[0]}", "date": headers["date"], "etag": headers["etag"]} if agreed else None)
        assert r.payload_digest == (original[7] if agreed else None)
