"""Licences named in texts: notice phrases, identifier tags and the licence expressions they hold.

One Aho-Corasick automaton finds every phrase in a single pass over a text's words. Where an
identifier tag stands, its expression is parsed with the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from panelflow.llm.tables import extended
from panelflow.llm.words import LOWER, PUNCTUATION

#: Licence names as consecutive words, with the label of each.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Further notices, with the label of each.
NOTICES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely text under a licence may be reused, from 0 (not) to 1; by the label's first parts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
#: First parts of further licence identifiers in the public SPDX list, apart from those in FREEDOM.
FAMILIES = frozenset(
    "0bsd aal adsl afl apl apsl artistic beerware blueoak boost bsl cal cc cddl cecill cpal cpl curl ecl efl epl eupl fdl ftl gfdl "
    "glwtpl hpnd icu ijg imagemagick intel ipa ipl json libpng libtiff licenseref liliq lppl miros motosoto ms mulanpsl multics naist nasa "
    "naumen ncsa ngpl nokia nosl npl ntp oclc odbl odc ofl ogl oldap openssl oset osl pddl php postgresql psf python qpl rpl rpsl rscpl "
    "ruby simpl sissl sleepycat spl ucl upl vim vsl w3c watcom wtfpl x11 xnet zend zlib zpl".split())
#: Freedom of a licence that is named but not rated.
UNKNOWN = 0.2

_WORDS = bytes(0x20 if PUNCTUATION[b] else int(LOWER[b]) for b in range(256))
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
#: Operators of licence expressions: the tightest binds first.
_BINDS = {"with": 3, "and": 2, "or": 1}


def automaton(phrases: dict[str, tuple[str, str]]) -> ahocorasick.Automaton:
    """Finds each phrase between word borders; its value comes back with the phrase's length and one."""
    found = ahocorasick.Automaton()
    for phrase, value in phrases.items():
        found.add_word(f" {phrase} ", (value, len(phrase) + 1))
    found.make_automaton()
    return found


def freedom(label: str) -> float | None:
    """Freedom of the longest known beginning of a label, such as cc-by-nc of cc-by-nc-4.0; None if it names no licence."""
    parts = label.lower().rstrip("+").split("-")
    for n in range(len(parts), 0, -1):
        if (known := "-".join(parts[:n])) in FREEDOM:
            return FREEDOM[known]
    return UNKNOWN if parts[0] in FAMILIES else None


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of a licence expression; None if it is malformed or names no licence.

    `or` lets the reader choose, so the freest side counts; `and` binds to the strictest; `with`
    adds an exception, which keeps the licence's own value. Text after a complete expression, such
    as the end of a comment, is ignored.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        kind, right, left = waiting.pop(), values.pop(), values.pop()
        if kind == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (max if kind == "or" else min)(left[1], right[1])))

    operand = False  # whether a licence or a closing bracket stands before
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _BINDS and operand:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand = False
        elif token == ")" and operand:
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif operand:
            break
        elif token == "(":
            waiting.append(token)
        elif token != ")" and word not in _BINDS:
            value = freedom(word)
            if value is None and waiting[-1:] != ["with"]:  # an exception is no licence, and its value does not count
                return None
            values.append(({word}, value or 0.0))
            operand = True
        else:
            return None
    if not operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def scan_text(text: str | None, phrases: ahocorasick.Automaton) -> tuple[int, list[tuple], list[tuple[set[str], float]]]:
    """Number of words; (value, first word, whether a longer phrase covers it) of each phrase; value of each tagged expression."""
    words = b" ".join((text or "").encode().translate(_WORDS).split())
    if not words:
        return 0, [], []
    padded = (b" " + words + b" ").decode("latin-1")
    matches = sorted((end - length, -end, value) for end, (value, length) in phrases.iter(padded))
    found, tagged, reach, at, word = [], False, 0, 0, 0
    for start, end, value in matches:
        word, at = word + padded.count(" ", at, start), start
        if value[1] == TAG:
            tagged = True
        else:
            found.append((value, word, -end <= reach))
        reach = max(reach, -end)
    tags = [value for x in _EXPRESSION.findall(text) if (value := evaluate(x))] if tagged else []
    return words.count(b" ") + 1, found, tags


def scan_licences(docs: DataFrame, names: dict[str, str] = NAMES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every row of `docs` with the licences of its whole text added.

    `licence_words`: number of words; `licence_names`: label and first word (from 0) of every name;
    `licence_labels`: labels of names, notices and tagged expressions, distinct and sorted;
    `licence_score`: how freely the strictest of them lets the text be reused (0 without any). Where
    a longer phrase covers a shorter one, the shorter is no notice, and as a name it does not count in the score.
    A null text counts as empty. Time grows in proportion to the text. Repeated rows stay as they are.
    """
    phrases = {p: ("notice", label) for p, label in notices.items()} | {TAG: ("tag", TAG)}
    phrases |= {p: ("name", label) for p, label in names.items()}
    added = {"licence_words": "long", "licence_names": "array<struct<label:string,word:long>>",
             "licence_labels": "array<string>", "licence_score": "double"}
    kept = docs.drop(*added)
    kinds = [pa.int64(), pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])),
             pa.list_(pa.string()), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(phrases)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, places, tags = scan_text(text.as_py(), found)
                labels = {value[1] for value, _, covered in places if value[0] == "name" or not covered}
                scores = [freedom(value[1]) or 0.0 for value, _, covered in places if not covered] + [score for _, score in tags]
                rows.append((n, [{"label": v[1], "word": at} for v, at, _ in places if v[0] == "name"],
                             sorted(labels.union(*(x for x, _ in tags))), min(scores, default=0.0)))
            new = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows \
                else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    return kept.mapInArrow(scan, extended(kept.schema, added))
