"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is clean or toxic; a path of tags over a document has a weight for each toxic word, made of
the word's features, and one for each toxic word that follows another. Documents carry one label each,
which says whether any word of theirs is toxic. The weights maximise the likelihood of those labels,
summed over all paths, so no word needs a label of its own. A document's score is the chance that it
has a toxic word; forward-backward marginals mark the words.

A word without any known feature is clean, or very long documents would pass for toxic by their length
alone. The chain passes each run of such words in one step, so sums over whole documents are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import extended, fit_in_task
from panelflow.llm.words import LOWER, PUNCTUATION, Words, small_batches, split_words

#: Labelled documents that a model is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 3_000
#: Lengths in bytes of the word beginnings that count as features, besides the whole word.
STEMS = (4, 5, 6)
#: Features must occur in these shares of the toxic documents: the common ones are found first, then
#: those of documents that have none of them.
COVERAGE = (0.05, 0.02, 0.01)
#: Features must occur in so many toxic documents, and in more than so many for each other document.
LEAST_TEXTS, LEAST_LIFT = 3, 1
#: Steps of gradient ascent, their size, and the weight of the squared weights held against them.
STEPS, RATE, PENALTY = 150, 0.2, 0.005


@dataclass
class ToxicityModel:
    """Known features of each kind with their weights; the weights of any toxic word and of one after another."""

    keys: list[np.ndarray]
    weights: list[np.ndarray]
    word: float = -4.0
    stay: float = 0.0


@dataclass
class Chain:
    """The words with evidence of a batch, in order, and how many without stand before each and at each text's end."""

    place: np.ndarray
    text: np.ndarray
    before: np.ndarray
    tail: np.ndarray


def word_keys(words: Words) -> list[np.ndarray]:
    """The whole word's hash, then its first bytes as a number for each length in STEMS."""
    data = LOWER[words.data]
    keys, stem = [words.hash], np.zeros(len(words.start), np.uint64)
    for k in range(max(STEMS)):
        at = words.start + k
        byte = np.where(at < words.end, data[np.minimum(at, len(data) - 1)], 0) if len(data) else stem
        stem = (stem << np.uint64(8)) | byte.astype(np.uint64)
        if k + 1 in STEMS:
            keys.append(stem)
    return keys


def find_features(model: ToxicityModel, words: Words) -> list[np.ndarray]:
    """For each kind of feature, the place of every word's among the known ones; their number where it is unknown."""
    found = []
    for key, known in zip(word_keys(words), model.keys, strict=True):
        at = np.searchsorted(known, key)
        found.append(np.where(known[np.minimum(at, len(known) - 1)] == key, at, len(known)) if len(known) else at)
    return found


def lay_chain(words: Words, features: list[np.ndarray], model: ToxicityModel) -> Chain:
    """The chain of every text over its words with a known feature."""
    place = np.flatnonzero(np.any([at < len(known) for at, known in zip(features, model.keys, strict=True)], axis=0))
    text, counts = words.text[place], words.per_text()
    begin = np.cumsum(counts) - counts
    first = np.append(True, text[1:] != text[:-1])[: len(text)]
    before = place - np.where(first, begin[text], np.append(0, place[:-1] + 1)[: len(place)])
    tail = counts.copy()
    last = np.append(first[1:], True)[: len(text)]
    tail[text[last]] = (begin + counts)[text[last]] - place[last] - 1
    return Chain(place, text, before, tail)


def sum_paths(chain: Chain, evidence: np.ndarray, word: float, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log of each text's sum over all paths, where the clean path weighs 1; and each chain word's chance to be toxic."""
    step = np.array([[1.0, 1.0], [1.0, np.exp(stay)]])

    def passing(n: np.ndarray) -> np.ndarray:
        """Matrices of runs of n words without evidence: after any, the chain is at clean."""
        return np.where(n[:, None, None] > 0, [[1.0, 0.0], [1.0, 0.0]], np.eye(2))

    log_sum = np.zeros(len(chain.tail))
    texts, first, length = np.unique(chain.text, return_index=True, return_counts=True)
    order = np.argsort(-length, kind="stable")  # longest first, so the open ones are a prefix
    texts, first, length = texts[order], first[order], length[order]
    open_ = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    emit = np.stack([np.ones(len(evidence)), np.exp(np.minimum(word + evidence, 300))], 1)
    run, state = passing(chain.before), np.tile([1.0, 0.0], (len(chain.tail), 1))
    forward = np.zeros((len(evidence), 2))
    for t, n in enumerate(open_):
        at, text = first[:n] + t, texts[:n]
        after = np.einsum("ni,nij->nj", state[text], run[at]) @ step * emit[at]
        total = after.sum(1)
        log_sum[text] += np.log(total)
        state[text] = forward[at] = after / total[:, None]
    back = passing(chain.tail).sum(2)
    log_sum += np.log((state * back).sum(1))
    chance = np.zeros(len(evidence))
    for t, n in reversed(list(enumerate(open_))):
        at, text = first[:n] + t, texts[:n]
        both = forward[at] * back[text]
        chance[at] = both[:, 1] / both.sum(1)
        before = np.einsum("nij,nj->ni", run[at], (emit[at] * back[text]) @ step.T)
        back[text] = before / before.sum(1, keepdims=True)
    return np.maximum(log_sum, 0), chance


def _choose_features(words: Words, label: np.ndarray) -> list[np.ndarray]:
    """Features of each kind that tell toxic texts from others; the rest get no weight.

    Once a feature tells a toxic text, the other words of that text need not, so that copies of one
    toxic text don't make features of all its words.
    """
    kinds = []
    for key in word_keys(words):
        keys, at = np.unique(key, return_inverse=True)
        pair = np.unique(at * words.n_texts + words.text)
        kinds.append((keys, pair // max(1, words.n_texts), pair % max(1, words.n_texts)))
    chosen, told = [np.zeros(len(keys), bool) for keys, _, _ in kinds], np.zeros(len(label), bool)
    for share in COVERAGE:
        open_ = label & ~told
        for (keys, at, text), known in zip(kinds, chosen, strict=True):
            toxic = np.bincount(at, weights=open_[text], minlength=len(keys))
            other = np.bincount(at, weights=~label[text], minlength=len(keys))
            known |= (toxic >= max(LEAST_TEXTS, share * label.sum())) & (toxic > LEAST_LIFT * other)
        for (_, at, text), known in zip(kinds, chosen, strict=True):
            told[text[known[at]]] = True
    return [keys[known] for (keys, _, _), known in zip(kinds, chosen, strict=True)]


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit a model on whole labelled texts. Without any toxic one, every score is near 0."""
    words, label = split_words(texts, PUNCTUATION), labels.astype(bool)
    keys = _choose_features(words, label)
    model = ToxicityModel(keys, [np.zeros(len(known)) for known in keys])
    if not label.any():
        return model
    features = find_features(model, words)
    chain = lay_chain(words, features, model)
    features = [at[chain.place] for at in features]
    ends = np.cumsum([len(known) for known in keys])[:-1]
    values = np.concatenate([[model.word, model.stay], *[np.ones(len(known)) for known in keys]])
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def evidence() -> np.ndarray:
        return sum(np.append(weight, 0)[at] for weight, at in zip(np.split(values[2:], ends), features, strict=True))

    def likelihood(word: float, stay: float) -> float:
        log_sum = sum_paths(chain, now, word, stay)[0]
        return np.where(label, np.log(np.maximum(-np.expm1(-log_sum), 1e-12)), -log_sum).sum()

    for k in range(1, STEPS + 1):
        now, (word, stay) = evidence(), values[:2]
        log_sum, chance = sum_paths(chain, now, word, stay)
        # What one more expected toxic word changes: it speaks for toxic labels that are not yet explained, and against clean ones.
        pull = np.where(label, 1 / np.maximum(np.expm1(np.minimum(log_sum, 50)), 1e-12), -1.0)[chain.text] * chance
        slopes = [np.bincount(at, weights=pull, minlength=len(known) + 1)[:-1] for at, known in zip(features, keys, strict=True)]
        h = 1e-3
        slope = np.concatenate([[(likelihood(word + h, stay) - likelihood(word - h, stay)) / (2 * h),
                                 (likelihood(word, stay + h) - likelihood(word, stay - h)) / (2 * h)], *slopes])
        slope[1:] -= PENALTY * values[1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    return ToxicityModel(keys, np.split(values[2:], ends), float(values[0]), float(values[1]))


def score_texts(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text, and its toxic words as code points (end exclusive)."""
    words = split_words(texts, PUNCTUATION)
    features = find_features(model, words)
    chain = lay_chain(words, features, model)
    evidence = sum(np.append(weight, 0)[at[chain.place]] for weight, at in zip(model.weights, features, strict=True))
    log_sum, chance = sum_paths(chain, evidence, model.word, model.stay)
    spans: list[list[dict]] = [[] for _ in range(words.n_texts)]
    toxic = chain.place[chance >= 0.5]
    if len(toxic):
        point = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        text = words.text[toxic]
        base = point[words.text_start[text]]
        for t, a, b in zip(text, point[words.start[toxic]] - base, point[words.end[toxic]] - base, strict=True):
            spans[t].append({"start": int(a), "end": int(b)})
    return -np.expm1(-log_sum), spans


def train(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most `rows` documents of `docs` whose `doc_id` has a `toxic` label in `labelled`.

    Rows without a label or id are left out; of several labels of a document the highest counts.
    """
    chosen = (labelled.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"]).select("text", "_toxic"))
    model = fit_in_task(sample, lambda rows: fit(rows["text"], rows["_toxic"].to_numpy() > 0))
    return model or fit(pa.array([], pa.string()), np.zeros(0))


def detect_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of `docs` with `toxicity_score` (0 to 1) and `toxic_spans` (code points) added.

    A null or empty text has no toxic words and gets the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity_score", "toxic_spans")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, spans = score_texts(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(spans, kind)],
                [*batch.schema.names, "toxicity_score", "toxic_spans"])

    added = {"toxicity_score": "double", "toxic_spans": "array<struct<start:int,end:int>>"}
    return kept.mapInArrow(score, extended(kept.schema, added))
