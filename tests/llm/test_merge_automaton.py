"""The merge automaton against merging pair by pair, and against the library that reads the same files."""

from __future__ import annotations

import json
import os
import random

import pytest
from made_up import table, texts
from tokenizers import Tokenizer

from panelflow.llm.merge_automaton import END, MergeAutomaton, decode_ids, encode_texts, load_word_tokenizer

FILE = "word_bpe_49k.json"


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Byte-pair encoding by its definition: each merge in turn, from the left."""
    parts = [*word[:-2], word[-2:]]
    for pair in merges:
        k = 0
        while k < len(parts) - 1:
            if (parts[k], parts[k + 1]) == pair:
                parts[k : k + 2] = ["".join(pair)]
            k += 1
    return parts


@pytest.mark.parametrize("seed", range(8))
def test_paths_are_the_merged_words(seed):
    """Merges are drawn as training finds them: among pairs that stand in some merged word."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aab", k=rng.randint(1, 12))) + END for _ in range(80)]
    merges: list[tuple[str, str]] = []
    for _ in range(25):
        pairs = {pair for word in words for parts in [merged(word, merges)] for pair in zip(parts, parts[1:])}
        if pairs:
            merges.append(rng.choice(sorted(pairs)))
    labels = {x: k for k, x in enumerate(["a", "b", "a" + END, "b" + END, *("".join(pair) for pair in merges)])}
    name = {k: x for x, k in labels.items()}
    automaton = MergeAutomaton(labels, merges)
    for word in [*words, *("".join(rng.choices("ab", k=30)) + END for _ in range(100))]:
        assert [name[k] for k in automaton.path(word)] == merged(word, merges), (word, merges)


def test_equals_library_on_odd_texts(spark):
    rng = random.Random(1)
    rows = [*texts(4), "a" * 30_000, "<|endoftext|>a <|startoftext|><|endoftext|>", "I'M don't ΣΑΣ İstanbul ½ x\x1cy\x85z\xa0",
            *("".join(chr(rng.choice([rng.randint(1, 0x52F), rng.randint(97, 122), rng.randint(1, 0xD7FF)])) for _ in range(200)) for _ in range(50))]
    tokenizer, library = load_word_tokenizer(FILE), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    docs = table(spark, [*rows, rows[5]]).withColumnRenamed("score", "token_ids")
    found = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    assert found.columns == ["doc_id", "text", "lang", "token_ids", "decoded_text"]
    found = found.collect()
    assert len(found) == len(rows) + 1
    for r in found:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == ids, r.text
        assert r.decoded_text == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), tokenizer).count() == 0


def test_every_merge_of_the_file_is_an_arc():
    encoder = load_word_tokenizer(FILE).encoder
    with open(os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as file:
        assert len(encoder.automaton.made) == len(json.load(file)["model"]["merges"])
