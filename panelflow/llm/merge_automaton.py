"""Byte-pair encoding with a deterministic automaton over tokens.

The automaton's arcs are labelled with tokens, and its paths are exactly the ways in which byte-pair
encoding splits words. It starts as one state with an arc for every single symbol. Each merge of
`u` and `v` then adds one gadget:

* a new state, which takes over all `u` arcs: it is a copy of the state they led to, without its `v` arc;
* an arc for the merged token beside every `u` arc, to where the `v` arc led.

So the state after a token depends on that token alone, and differs from an earlier state by one
missing arc. Two tables hold all of it: the state that each merge made, and the two parts of each token.

Since only one path spells a word, encoding follows the arcs from the left, the longest label first,
and gives up a position for good once no arc leads on from it. Decoding writes out the arc labels.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from panelflow.llm.tables import extended
from panelflow.llm.vocabulary import _printable_bytes
from panelflow.llm.words import small_batches

#: Marks the end of a word inside labels; no printable byte character is a line break.
END = "\n"
#: A number beyond that of every merge.
LAST = 1 << 62
#: Encoded words, and looked-up arcs, that a process remembers at most.
REMEMBERED = 300_000
#: Below this character all Unicode versions agree on letters, numbers and lower case.
SETTLED = "԰"

_BUILT: dict[int, WordEncoder] = {}


class _Bounded(dict):
    """What `find` gives for each key, found when first asked for; starts anew when it has `size` keys."""

    def __init__(self, find: Callable, size: int):
        super().__init__()
        self.find, self.size = find, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        self[key] = value = self.find(key)
        return value


class MergeAutomaton:
    """Automaton of a vocabulary `{label: id}` and its merges `[(left label, right label)]`, most urgent first."""

    def __init__(self, labels: dict[str, int], merges: list[tuple[str, str]]):
        #: The state that the merge of two tokens made, by number.
        self.made: dict[tuple[int, int], int] = {}
        #: First part, second part and number of the merge of every token that is not a single symbol.
        self.parts: dict[int, tuple[int, int, int]] = {}
        arcs = {label for label in labels if len(label.removesuffix(END)) == 1}
        for number, (left, right) in enumerate(merges):
            u, v = labels[left], labels[right]
            if left in arcs and right in arcs and self.has_arc(u, v):
                self.made[u, v] = number
                self.parts[labels[left + right]] = u, v, number
                arcs.add(left + right)
        #: Rows of the transition table, as far as texts have asked for them.
        self.arcs = _Bounded(lambda pair: self.has_arc(*pair), REMEMBERED)
        # Labels as a tree: every node has its token, if any, and the nodes by next character.
        self.root: list = [None, {}]
        self.length: dict[int, int] = {}
        #: The longest token that is a proper prefix of each token.
        self.shorter: dict[int, int | None] = {}
        for label in sorted(arcs):  # prefixes come first
            node, prefix = self.root, None
            for character in label:
                prefix = node[0] if node[0] is not None else prefix
                node = node[1].setdefault(character, [None, {}])
            node[0] = labels[label]
            self.length[labels[label]], self.shorter[labels[label]] = len(label), prefix

    def has_arc(self, u: int, v: int) -> bool:
        """Whether the state after token `u` has an arc for token `v`.

        A state lacks the arcs that it or the states it was copied from lost. An arc for a merged token
        stands wherever one for its first part stood at the time of the merge.
        """
        before = LAST
        while True:
            token, limit = u, before
            while True:
                if self.made.get((token, v), limit) < limit:
                    return False
                if token not in self.parts:
                    break
                _, token, number = self.parts[token]
                limit = min(limit, number)
            if v not in self.parts:
                return True
            v, _, number = self.parts[v]
            before = min(before, number + 1)

    def path(self, word: str) -> list[int]:
        """The tokens whose labels spell the word, which ends with END."""
        tokens: list[int] = []
        at, closed, arcs, length = 0, set(), self.arcs, self.length
        while at < len(word):
            node, token = self.root, None
            for k in range(at, len(word)):
                node = node[1].get(word[k])
                if node is None:
                    break
                token = node[0] if node[0] is not None else token
            while True:
                while token is not None and (at + length[token] in closed or tokens and not arcs[tokens[-1], token]):
                    token = self.shorter[token]
                if token is not None:
                    break
                closed.add(at)
                token = tokens.pop()
                at -= length[token]
                token = self.shorter[token]
            tokens.append(token)
            at += length[token]
        return tokens


class WordTokenizer:
    """A tokenizer file of lower-cased words with marked word ends, as text, so that tasks can read it."""

    def __init__(self, content: str):
        self.content = content

    @property
    def encoder(self) -> WordEncoder:
        """Built at the first use in a process."""
        key = hash(self.content)
        if key not in _BUILT:
            _BUILT[key] = WordEncoder(json.loads(self.content))
        return _BUILT[key]


class WordEncoder:
    def __init__(self, content: dict):
        model, split = content["model"], content["pre_tokenizer"]["pretokenizers"][0]
        suffix = model["end_of_word_suffix"]

        def label(token: str) -> str:
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.automaton = MergeAutomaton({label(token): k for token, k in model["vocab"].items() if token not in self.special},
                                        [tuple(map(label, pair)) for pair in model["merges"]])
        self.character = {byte: character for character, byte in _printable_bytes().items()}
        self.known = _Bounded(self.encode_word, REMEMBERED)
        written = model["vocab"] | self.special
        self.labels = [""] * (max(written.values()) + 1)
        for token, k in written.items():
            self.labels[k] = token
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.later = regex.compile(f"[^\\x00-{chr(ord(SETTLED) - 1)}]")
        self._split = split["pattern"]["Regex"]

    @cached_property
    def normalizer(self) -> normalizers.Normalizer:
        return normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

    @cached_property
    def splitter(self) -> pre_tokenizers.PreTokenizer:
        return pre_tokenizers.Split(Regex(self._split), "removed", invert=True)

    def words(self, text: str) -> list[str]:
        """Lower-cased words of a text without special tokens."""
        if self.later.search(text):
            return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() has a second small sigma at word ends
        return self.pattern.findall(text.lower())

    def encode_word(self, word: str) -> bytes:
        spelled = "".join(map(self.character.__getitem__, word.encode())) + END
        return np.array(self.automaton.path(spelled), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, four bytes each, lowest first."""
        pieces = self.any_special.split(text) if self.any_special and self.any_special.search(text) else [text]
        ids = []
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece].to_bytes(4, "little"))
            else:
                ids += map(self.known.__getitem__, self.words(piece))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """Labels of the ids with a space between them, word ends and special tokens included."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_word_tokenizer(name: str, folder: str | None = None) -> WordTokenizer:
    """Read a tokenizer file from `folder`, by default the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return WordTokenizer(file.read())


def encode_texts(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Every row of `docs` with `token_ids` added: the ids of its whole text, four bytes each, lowest first.

    A null or empty text has no ids. Repeated rows stay. A column that is called `token_ids` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = docs.drop("token_ids")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoder.encode
        for batch in small_batches(batches):
            ids = pa.array([encode(text or "") for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    return kept.mapInArrow(rows, extended(kept.schema, {"token_ids": "binary"}))


def decode_ids(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Every row of `encoded` with `decoded_text` added, the labels of `token_ids`; null ids give an empty text.

    A column that is called `decoded_text` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    kept = encoded.drop("decoded_text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.encoder.decode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([decode(ids or b"") for ids in part["token_ids"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded_text"])

    return kept.mapInArrow(rows, extended(kept.schema, {"decoded_text": "string"}))
