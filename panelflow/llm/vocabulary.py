"""Public byte-level BPE vocabularies for use inside Spark tasks.

The vocabulary file is read once where the job starts and sent to the tasks, which build the
encoder once per Python process; executors need no copy of the file.
"""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property

import tiktoken

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BUILT: dict[int, tiktoken.Encoding] = {}


class Vocabulary:
    """Token bytes with their ids, and special tokens by their string."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.ranks, self.special = ranks, special

    @cached_property
    def key(self) -> int:
        return hash((len(self.ranks), tuple(self.ranks.items()), tuple(self.special.items())))

    @property
    def encoding(self) -> tiktoken.Encoding:
        """The encoder, built at the first use in a process."""
        if self.key not in _BUILT:
            _BUILT[self.key] = tiktoken.Encoding(
                f"vocabulary-{self.key}", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)
        return _BUILT[self.key]

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special}

    def partial_characters(self) -> set[int]:
        """Ids of tokens that are no whole characters: the fallback to single bytes."""
        out = set()
        for token, number in self.ranks.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                out.add(number)
        return out


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in tokenizer JSON files: themselves if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Read `name` (a .json of byte-level BPE or a .tiktoken rank file) from `folder`.

    The folder defaults to the environment variable TOKENIZER_DIR. In the JSON files the ids of
    merged tokens follow the order of the merges, so ids serve as ranks.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        if name.endswith(".tiktoken"):
            return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}, {})
        content = json.load(file)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    byte = _printable_bytes()
    ranks = {bytes(map(byte.__getitem__, token)): number
             for token, number in content["model"]["vocab"].items() if token not in special}
    return Vocabulary(ranks, special)
