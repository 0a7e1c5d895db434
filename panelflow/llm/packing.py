"""Packing of tokenised documents into training sequences by minimum bin slack.

Each task packs its own documents while it reads them. Pieces wait in a window; for every
sequence, a subset-sum over the waiting lengths (as bits of one integer) finds the choice that
fills it closest to capacity. What no choice fills is filled by cutting one piece, so only the
last sequence of a task is shorter; it is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.vocabulary import Vocabulary

#: Tokens of a full sequence.
CAPACITY = 2048
#: Pieces that wait for a sequence; more give a closer fit.
WINDOW = 256

#: A piece: its document's place in the batch list, first token there, and length.
Piece = tuple[object, int, int]


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take for the fullest sequence; the longest is always in it.

    `counts` has the waiting pieces by length. Bit s of `reached` says that some choice sums to s.
    """
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = counts[length] - (length == longest)
        times = 1
        while left > 0 and length * times <= room and not reached >> room & 1:
            take = min(times, left)
            steps.append((reached, length, take))
            reached |= (reached << length * take) & ((2 << room) - 1)
            left -= take
            times *= 2
    total = reached.bit_length() - 1
    chosen = {longest: 1}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


class Packer:
    """Packs pieces in the order they come; `emit(document, start, length, sequence, offset)` gets the result."""

    def __init__(self, emit: Callable[[object, int, int, int, int], None], capacity: int = CAPACITY, window: int = WINDOW):
        self.emit, self.capacity, self.window = emit, capacity, window
        self.waiting: dict[int, list[Piece]] = {}
        self.pieces = self.sequence = 0

    def add(self, document: object, tokens: int) -> None:
        """Whole sequences of a long document go out at once; the rest waits."""
        start = 0
        while tokens - start >= self.capacity:
            self.emit(document, start, self.capacity, self.sequence, 0)
            self.sequence += 1
            start += self.capacity
        if start < tokens:
            self._wait((document, start, tokens - start))
        while self.pieces > self.window:
            self._pack()

    def close(self) -> None:
        """Pack what still waits."""
        while self.pieces:
            self._pack()

    def _wait(self, piece: Piece) -> None:
        self.waiting.setdefault(piece[2], []).append(piece)
        self.pieces += 1

    def _take(self, length: int) -> Piece:
        same = self.waiting[length]
        piece = same.pop()
        if not same:
            del self.waiting[length]
        self.pieces -= 1
        return piece

    def _pack(self) -> None:
        chosen = fill({length: len(same) for length, same in self.waiting.items()}, self.capacity)
        taken = [self._take(length) for length, times in chosen.items() for _ in range(times)]
        room = self.capacity - sum(piece[2] for piece in taken)
        if room and self.waiting:  # every piece left is longer than the room
            document, start, length = self._take(min(self.waiting))
            taken.append((document, start, room))
            self._wait((document, start + room, length - room))
            room = 0
        if room:
            self._last(taken)
        else:
            self._put(taken)

    def _put(self, pieces: list[Piece]) -> None:
        offset = 0
        for document, start, length in pieces:
            self.emit(document, start, length, self.sequence, offset)
            offset += length
        self.sequence += 1

    def _last(self, pieces: list[Piece]) -> None:
        total = sum(piece[2] for piece in pieces)
        while total:
            size = 1 << (total.bit_length() - 1)
            total -= size
            part = []
            while size:
                document, start, length = pieces.pop(0)
                part.append((document, start, min(size, length)))
                if length > size:
                    pieces.insert(0, (document, start + size, length - size))
                size -= part[-1][2]
            self._put(part)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = CAPACITY,
                   window: int = WINDOW) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and pack them; one row per piece.

    `ids` holds the piece's token ids as little-endian unsigned 32-bit numbers. `end_id` closes
    every document, also an empty or null text. `sequence_id` is unique, not gapless: its upper
    bits are the task's. Rows with equal or null ids are separate documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = ["start", "length", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encoding.encode
        first = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        packer = Packer(lambda *piece: out.append(piece), capacity, window)

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            numbers = [(start, length, len(doc[1]), first + sequence, offset)
                       for doc, start, length, sequence, offset in pieces]
            ids = [doc[1][start : start + length].tobytes() for doc, start, length, _, _ in pieces]
            return pa.RecordBatch.from_arrays(
                [pa.array([piece[0][0] for piece in pieces], pa.int64()), pa.array(ids, pa.binary()),
                 *(pa.array(column, pa.int64()) for column in np.array(numbers, np.int64).reshape(-1, 5).T)],
                ["doc_id", "ids", *columns])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py() or "", allowed_special="all")
                ids.append(end_id)
                packer.add((doc_id, np.array(ids, "<u4")), len(ids))
                if len(out) >= 2000:
                    yield batch_of(out)
                    out.clear()
        packer.close()
        yield batch_of(out)

    schema = "doc_id long, ids binary, " + ", ".join(f"{column} long" for column in columns)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
