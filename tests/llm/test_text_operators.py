"""Operators on single texts against plain restatements of their rules."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from made_up import LICENCES, PRIVATE, table, texts

from panelflow.llm.licences import automaton, evaluate, scan_licences, scan_text
from panelflow.llm.personal_data import _stretches, find_personal_data, mask_personal_data, passes_luhn, pattern_spans, train_tagger
from panelflow.llm.quality import check_quality
from panelflow.llm.vocabulary import load_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = {k + d for k, run in enumerate(runs) if times[run] > 1 for d in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        again += line in seen and bool(WORD.search(line))
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_quality_counts(spark):
    rows = texts(1)
    found = check_quality(table(spark, rows), load_vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert len(found) == len(rows)
    for r in found:
        wanted = counts(rows[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, rows[r.doc_id]
        assert r.base_failed == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
        assert not (r.base_failed and r.kept)
        assert r.chars_per_token >= 0 and 0 <= r.byte_share <= 1 and 0 <= r.token_entropy <= 1.0000001


def test_quality_rejects_what_the_vocabulary_does_not_fit(spark):
    words = "the house river stands near old bridge people walk every morning while children play outside and birds sing".split()
    plain = [" ".join(random.Random(k).choices(words, k=120)) for k in range(60)]
    noise = " ".join(f"q{k:x}zxj{k * 7919:x}vvk{k * 31:x}" for k in range(60))
    found = check_quality(table(spark, [*plain, noise]), load_vocabulary("byte_bpe_multi_50k.tiktoken"))
    assert [r.doc_id for r in found.filter("NOT kept AND NOT base_failed").collect()] == [60]


def test_licence_names(spark):
    rows = texts(2, extra=LICENCES) + LICENCES
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in scan_licences(table(spark, rows)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(rows[r.doc_id]))
        places = {(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k : k + len(p)]) == p}
        assert r.licence_words == len(words)
        assert sorted((x.word, x.label) for x in r.licence_names) == sorted(places)
        assert {label for _, label in places} <= set(r.licence_labels) and 0 <= r.licence_score <= 1


@pytest.mark.parametrize(("expression", "labels", "freedom"), [
    ("MIT", {"mit"}, 1.0),
    ("GPL-2.0-only OR MIT AND CC-BY-NC-4.0", {"gpl-2.0-only", "mit", "cc-by-nc-4.0"}, 0.4),
    ("(GPL-2.0-only OR MIT) AND Apache-2.0 */", {"gpl-2.0-only", "mit", "apache-2.0"}, 1.0),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", {"gpl-2.0-or-later"}, 0.4),
    ("MIT ) rest", {"mit"}, 1.0),
])
def test_licence_expressions(expression, labels, freedom):
    assert evaluate(expression) == (labels, freedom)


def test_longest_notice_wins(spark):
    rows = ["Under CC BY-NC 4.0.", "GNU Lesser General Public License", "SPDX-License-Identifier: see file", None, "",
            "SPDX-License-Identifier: EPL-2.0", "cc by and cc by nc"]
    found = {r.doc_id: (r.licence_labels, r.licence_score) for r in scan_licences(table(spark, rows)).collect()}
    assert found == {0: (["cc-by-nc"], 0.1), 1: (["gpl", "lgpl"], 0.6), 2: ([], 0.0), 3: ([], 0.0), 4: ([], 0.0), 5: (["epl-2.0"], 0.2),
                     6: (["cc-by", "cc-by-nc"], 0.1)}
    assert scan_licences(table(spark, rows).limit(0)).count() == 0


def test_licence_scan_takes_time_in_proportion():
    """A text of 4 MB with 160,000 notices; counting from its start for each would take minutes."""
    phrases, begin = automaton({"mit license": ("name", "mit")}), time.perf_counter()
    n, found, _ = scan_text("some MIT License here " * 160_000, phrases)
    assert (n, len(found), found[-1][1]) == (640_000, 160_000, 639_997)
    assert time.perf_counter() - begin < 20


@pytest.mark.parametrize("expression", ["", "AND MIT", "(MIT", "MIT OR", "()", "see file"])
def test_malformed_licence_expressions(expression):
    assert evaluate(expression) is None


def plain_patterns(text):
    """The four patterns as plain regular expressions, with their checks."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for k, d in enumerate(digits))
        found += [("card", *m.span())] * (16 <= len(digits) <= 19 and total % 10 == 0)
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def test_personal_data_patterns():
    for text in texts(3, 300, PRIVATE) + PRIVATE + ["".join(PRIVATE)]:
        if text and len(text) < 20_000:
            assert pattern_spans(text) == plain_patterns(text), text


def test_tagger_finds_other_spellings(spark):
    sentence = "Please write to {} or call us at {} before the end of page {}."
    rows = [sentence.format(f"user{k}.x@mail{k % 9}.example.com", f"+1 ({200 + k}) 555-0{100 + k}", k) for k in range(300)]
    tagger = train_tagger(table(spark, rows))
    new = [sentence.format("nobody", f"({300 + k}) 555-0{200 + k}", k) for k in range(50)]
    found = find_personal_data(table(spark, [*new, None, "", "On page 7 of 12."]), tagger).collect()
    right = sum([(s.kind, new[r.doc_id][s.start : s.end]) for s in r.tagger_spans] == [("phone", f"({300 + r.doc_id}) 555-0{200 + r.doc_id}")]
                for r in found if r.doc_id < 50)
    assert right >= 45
    assert all(not r.pattern_spans and not r.tagger_spans for r in found if r.doc_id >= 50)


def test_tagger_reads_whole_words_and_respects_checks(spark):
    """All addresses and numbers are made up."""
    sentence = "Please write to {} or use card {} before the end."
    card = lambda k: next(c for d in range(10) if passes_luhn((c := f"41{k:013d}{d}")))
    rows = [sentence.format(f"user{'x' * (k % 40)}.y@mail{'z' * (k % 30)}.example.com", card(k)) for k in range(400)]
    tagger = train_tagger(table(spark, rows))
    assert tagger
    long = "a-very-long-name-that-goes-on-and-on @ the-host-with-a-long-name.example.com"
    assert [long[a:b] for a, b in _stretches(long)] == [long]
    failing = [sentence.format("nobody", f"41{k:013d}{(int(card(k)[-1]) + 1) % 10}") for k in range(40)]
    assert all(not s.tagger_spans for s in find_personal_data(table(spark, failing), tagger).collect())


def test_masking(spark):
    docs = table(spark, [None, "", "mail ann@example.com, from 10.0.0.1", "no data"])
    found = {r.doc_id: r.text for r in mask_personal_data(docs, None).collect()}
    assert found == {0: None, 1: "", 2: "mail <email>, from <ip>", 3: "no data"}
    assert train_tagger(docs.filter("doc_id = 3")) is None
    assert mask_personal_data(docs.limit(0), None).count() == 0
