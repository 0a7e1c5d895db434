"""Quality rules: counts of words, symbols and repetitions, and how well a public vocabulary fits a text.

A vocabulary trained on ordinary text spends few tokens on ordinary text. Characters per token,
the share of tokens that are single bytes of characters, and the entropy of the tokens are
measured for every document; documents far outside the range of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import cut_lineage, extended
from panelflow.llm.vocabulary import Vocabulary
from panelflow.llm.words import WHITE_SPACE, Words, mix, small_batches, split_words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Half width of a language's accepted band, in median absolute deviations from its median.
BAND = 6.0
#: Least half width of each measure's band, so that languages of very even texts reject nothing ordinary.
LEAST = {"chars_per_token": 0.15, "byte_share": 0.08, "token_entropy": 0.12}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ADDED = {name: "long" for name in COUNTS} | {name: "double" for name in LEAST}


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the marks of each text's bytes."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[at[1:]] - total[at[:-1]]


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, the words inside a run of `size` words that occurs there twice or more."""
    n = max(0, len(words.hash) - size + 1)
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = mix(run * np.uint64(3) + words.hash[k : k + n])
    place = np.flatnonzero(words.text[:n] == words.text[size - 1 :]) if n else np.zeros(0, int)
    key = mix(run[place] + mix(words.text[place].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = place[order[np.append(same, False) | np.append(False, same)]] if len(place) else place
    covered = np.zeros(len(words.hash), bool)
    for k in range(size):
        covered[again + k] = True
    return np.bincount(words.text[covered], minlength=words.n_texts)


def repeated_lines(words: Words) -> np.ndarray:
    r"""Per text, the \n-separated lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.unique(np.concatenate([words.text_start[:-1][np.diff(words.text_start) > 0], breaks + 1]))
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    ended = np.isin(end - 1, breaks)
    out = np.zeros(words.n_texts, int)
    if not len(start):
        return out
    text = np.searchsorted(words.text_start, start, side="right") - 1
    count = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
    seen: set[tuple[int, bytes]] = set()
    raw, now = words.data.tobytes(), -1
    for t, a, b in zip(*(x[count > 0].tolist() for x in (text, start, end - ended)), strict=True):
        if t != now:
            now, seen = t, set()
        if (line := raw[a:b]) in seen:
            out[t] += 1
        seen.add(line)
    return out


def token_measures(texts: pa.Array, vocabulary: Vocabulary, partial: np.ndarray) -> np.ndarray:
    """Per text: characters per token, share of byte tokens, and entropy over its largest value (0 to 1)."""
    encode, out = vocabulary.encoding.encode_ordinary, np.zeros((len(texts), 3))
    for k, text in enumerate(texts.to_pylist()):
        if text:
            ids = np.array(encode(text))
            counts = np.unique(ids, return_counts=True)[1]
            share = counts / len(ids)
            entropy = -(share * np.log(share)).sum() / np.log(len(ids)) if len(ids) > 1 else 1.0
            out[k] = len(text) / len(ids), partial[ids].mean(), entropy
    return out


def measure(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every row of `docs` with its counts and token measures added; a null text has none of anything."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.drop(*_ADDED)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(max(shared.value.ranks.values()) + 1, bool)
        partial[list(shared.value.partial_characters())] = True
        for batch in small_batches(batches):
            words = split_words(batch["text"], WHITE_SPACE, lower=False)
            data, at = words.data, words.text_start
            counts = [words.per_text(), _per_text(((data & 0xC0) != 0x80) & ~WHITE_SPACE[data], at),
                      _per_text(SYMBOLS[data], at), repeated_lines(words), repeated_words(words)]
            new = [pa.array(x, pa.int64()) for x in counts]
            new += [pa.array(x) for x in token_measures(batch["text"], shared.value, partial).T]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *_ADDED])

    return kept.mapInArrow(rows, extended(kept.schema, _ADDED))


def _median(column: Column) -> Column:
    """Median from a summary of bounded size, which tasks merge; its rank is within 1 in 10,000."""
    return F.percentile_approx(column, 0.5, 10_000)


def apply_rules(measured: DataFrame, language: str = "lang", band: float = BAND) -> DataFrame:
    """Add `base_failed` and `kept` to measured documents.

    The bands of each language come from all its documents that pass the base rules: the median,
    and `band` median absolute deviations to either side. `measured` is read three times, so it
    should be stored. A null language is a language of its own.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed).withColumn("_language", F.coalesce(F.col(language), F.lit("")))
    good = rows.filter("NOT base_failed")
    middle = good.groupBy("_language").agg(*(_median(F.col(name)).alias(f"_mid_{name}") for name in LEAST))
    spread = (good.join(F.broadcast(middle), "_language").groupBy("_language")
              .agg(*(F.first(f"_mid_{name}").alias(f"_mid_{name}") for name in LEAST),
                   *(_median(F.abs(F.col(name) - F.col(f"_mid_{name}"))).alias(f"_dev_{name}") for name in LEAST)))
    inside = F.lit(True)
    for name, least in LEAST.items():
        inside &= F.abs(F.col(name) - F.col(f"_mid_{name}")) <= F.greatest(F.lit(least), band * F.col(f"_dev_{name}"))
    return (rows.join(F.broadcast(spread), "_language", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("_language", *(f"_{kind}_{name}" for name in LEAST for kind in ("mid", "dev"))))


def check_quality(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Measures and verdict of every document by `doc_id` and `lang`, without the texts."""
    return apply_rules(cut_lineage(measure(docs.select("doc_id", "lang", "text"), vocabulary).drop("text")))
