"""The tagging chain against sums over every path of tags, and its weights against labels that are known."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from panelflow.llm.toxicity import ToxicityModel, find_features, fit, lay_chain, score_texts, sum_paths, word_keys
from panelflow.llm.words import PUNCTUATION, split_words

BAD = {"zork": 3.0, "blag": 5.0, "murf": -1.0}  # made-up words that stand for insults


def _model(word: float, stay: float) -> ToxicityModel:
    key = word_keys(split_words(pa.array(list(BAD)), PUNCTUATION))[0]
    order, none = np.argsort(key), np.zeros(0)
    return ToxicityModel([key[order], *[none.astype(np.uint64)] * 3], [np.array(list(BAD.values()))[order], none, none, none], word, stay)


@pytest.mark.parametrize(("word", "stay"), [(-2.0, 0.7), (-6.0, 5.5), (0.3, -1.0)])
def test_sums_and_marginals_equal_those_over_all_paths(word, stay):
    rng = random.Random(1)
    texts = [" ".join(rng.choice([*BAD, "so", "it", "goes"]) for _ in range(n)) for n in range(11)] + [None, "so it goes", "Zork"]
    model = _model(word, stay)
    words = split_words(pa.array(texts), PUNCTUATION)
    chain = lay_chain(words, features := find_features(model, words), model)
    log_sum, chance = sum_paths(chain, np.append(model.weights[0], 0)[features[0][chain.place]], word, stay)
    found = iter(chance)
    for k, text in enumerate(texts):
        tokens = (text or "").lower().split()
        paths = list(itertools.product(*[(0, 1) if token in BAD else (0,) for token in tokens]))
        weight = np.array([np.exp(sum(tag * (word + BAD.get(token, 0)) for tag, token in zip(path, tokens, strict=True))
                                  + stay * sum(a & b for a, b in itertools.pairwise(path))) for path in paths])
        assert log_sum[k] == pytest.approx(np.log(weight.sum()), abs=1e-9)
        for place, token in enumerate(tokens):
            if token in BAD:
                assert next(found) == pytest.approx(sum(w for w, path in zip(weight, paths, strict=True) if path[place]) / weight.sum())


def test_very_long_texts_are_summed_whole():
    model = _model(-1.0, 0.0)
    plain = "so it goes " * 200_000
    scores, spans = score_texts(model, pa.array([plain + "blag", "blag " + plain, plain, "", "blag"]))
    assert scores[0] == pytest.approx(scores[1]) == pytest.approx(scores[4]) and scores[4] > 0.9
    assert scores[2] == scores[3] == 0 and spans[2:] == [[], [], [{"start": 0, "end": 4}]]


def test_weights_are_learnt_from_labels_of_whole_texts():
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    bad = [rng.random() < 0.2 for _ in range(800)]
    texts = [" ".join([*rng.choices(plain, k=30), *(["zork"] if b else []), *rng.choices(plain, k=30)]) for b in bad]
    model = fit(pa.array(texts), np.array(bad))
    scores, spans = score_texts(model, pa.array(["abc zork, def", "abc def", " ".join(plain)]))
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1 and spans == [[{"start": 4, "end": 8}], [], []]
