"""Personal data in whole texts: exact patterns, and what a trained character tagger adds to them.

Every kind of span contains a digit or an "@", so the tagger reads the text around those characters
and nothing else. It is trained on spans that the patterns find in a bounded sample, also written
in ways the patterns do not know.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.char_tagger import WINDOW, CharTagger, classes, tag_stretches
from panelflow.llm.tables import extended, fit_in_task

KINDS = ("email", "ip", "card", "phone")
#: Texts that the tagger is trained on, at most; chosen by a hash of the text.
TRAINING_ROWS = 1_500
#: Windows that the tagger is trained on, at most.
TRAINING_WINDOWS = 8_000
#: Characters read to either side of a digit or "@", at least; the word that the last one is in is read to its end.
MARGIN = 24

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_DIGIT = re.compile(r"[0-9]")
_WORD_END = re.compile(r"\S*")
#: Digits that a span found by the tagger needs at least.
_LEAST_DIGITS = {"email": 0, "ip": 4, "card": 13, "phone": 7}


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Goes from one "@" to the next, so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield "email", start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of the patterns, by kind and place; matches that fail their check are dropped."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _stretches(text: str) -> list[tuple[int, int]]:
    """Stretches of whole words around digits and "@", joined where they touch."""
    out: list[tuple[int, int]] = []
    for m in re.finditer(r"[0-9@]+", text):
        before = out[-1][1] if out else 0
        start, end = max(0, m.start() - MARGIN), max(before, min(len(text), m.end() + MARGIN))
        while start > before and not text[start - 1].isspace():
            start -= 1
        end = _WORD_END.match(text, end).end()
        if out and start <= before:
            out[-1] = out[-1][0], end
        else:
            out.append((start, end))
    return out


def _rewritten(kind: str, value: str, rng: np.random.Generator) -> str:
    """The same data in a spelling that no pattern covers."""
    digits = "".join(_DIGIT.findall(value))
    if kind == "phone" and len(digits) >= 10:
        area, rest, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return [f"({area}) {rest}-{last}", f"{area}-{rest}-{last}", f"{area}.{rest}.{last}"][rng.integers(3)]
    if kind == "card":
        return ".".join(digits[k : k + 4] for k in range(0, len(digits), 4))
    return value.replace("@", " @ ") if kind == "email" else value


def training_windows(texts: list[str], seed: int = 0, most: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and "@" with the tag of each character; every text also in a rewritten form."""
    rng = np.random.default_rng(seed)
    x, gold = [], []
    for text in texts:
        for rewrite in (False, True):
            parts, tags, at = [], [], 0
            for kind, start, end in sorted(pattern_spans(text), key=lambda s: s[1:]):
                if start < at:
                    continue
                value = _rewritten(kind, text[start:end], rng) if rewrite else text[start:end]
                parts += [text[at:start], value]
                tags += [np.zeros(start - at, np.int64), np.full(len(value), 1 + KINDS.index(kind))]
                at = end
            whole, tag = "".join([*parts, text[at:]]), np.concatenate([*tags, np.zeros(len(text) - at, np.int64)])
            codes = classes(whole)
            for start, end in _stretches(whole):
                begin = max(0, start - int(rng.integers(0, 16)))
                for low in range(begin, end, WINDOW):
                    n = min(WINDOW, len(codes) - low)
                    x.append(np.pad(codes[low : low + n], (0, WINDOW - n)))
                    gold.append(np.pad(tag[low : low + n], (0, WINDOW - n)))
            if len(x) >= most:
                return np.array(x[:most]), np.array(gold[:most])
    return np.array(x).reshape(-1, WINDOW), np.array(gold).reshape(-1, WINDOW)


def train_tagger(docs: DataFrame, rows: int = TRAINING_ROWS) -> CharTagger | None:
    """A tagger trained on at most `rows` different texts with digits or "@"; None if there are none."""
    texts = docs.filter(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("key"))
    last = texts.select("key").distinct().orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    sample = texts.filter(F.col("key") <= last).dropDuplicates(["key"])

    def fit(found: pa.Table) -> CharTagger:
        tagger = CharTagger(1 + len(KINDS))
        tagger.fit(*training_windows(found.sort_by("key")["text"].to_pylist()))
        return tagger

    return None if last is None else fit_in_task(sample, fit)


def _runs(tags: np.ndarray, offset: int) -> Iterator[Span]:
    edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if tags[a]:
            yield KINDS[tags[a] - 1], offset + a, offset + b


def _plausible(kind: str, value: str) -> bool:
    """Whether a span that the tagger found can be of its kind; a number that fails its kind's check is not."""
    digits = _DIGIT.findall(value)
    if len(digits) < _LEAST_DIGITS[kind]:
        return False
    if kind == "email":
        return "@" in value.strip()[1:-1]
    if kind == "card":
        return passes_luhn("".join(digits))
    return kind != "ip" or all(int(part) < 256 for part in re.findall(r"[0-9]{1,9}", value))


def find_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Of each text, the spans of the patterns and those that the tagger adds where no pattern matched."""
    base = [pattern_spans(text) if _TRIGGER.search(text) else [] for text in texts]
    more: list[list[Span]] = [[] for _ in texts]
    if tagger:
        places, codes = [], []
        for k, text in enumerate(texts):
            if _TRIGGER.search(text):
                code = classes(text)
                for start, end in _stretches(text):
                    places.append((k, start))
                    codes.append(code[start:end])
        for (k, offset), tags in zip(places, tag_stretches(tagger, codes), strict=True):
            for kind, start, end in _runs(tags, offset):
                value = texts[k][start:end]
                start, end = end - len(value.lstrip()), start + len(value.rstrip())
                if _plausible(kind, value) and not any(a < end and start < b for _, a, b in base[k]):
                    more[k].append((kind, start, end))
    return [(found, sorted(extra, key=lambda s: (KINDS.index(s[0]), s[1]))) for found, extra in zip(base, more, strict=True)]


def _span_column(rows: list[list[Span]]) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in rows], kind)


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Every row of `docs` with `pattern_spans` and `tagger_spans` added: kind, start and end in code points.

    Spans are ordered by kind (as in KINDS) and start. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    added = dict.fromkeys(("pattern_spans", "tagger_spans"), "array<struct<kind:string,start:int,end:int>>")
    kept = docs.drop(*added)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans([text or "" for text in batch["text"].to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(_span_column([x[k] for x in found]) for k in (0, 1))],
                                             [*batch.schema.names, *added])

    return kept.mapInArrow(find, extended(kept.schema, added))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """`docs` with all personal data in `text` masked; other columns and null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = find_spans([text or "" for text in texts], shared.value)
            new = [text and masked(text, base + more) for text, (base, more) in zip(texts, found, strict=True)]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(new, pa.string()))

    return docs.mapInArrow(mask, docs.schema)
