"""Repair of conversations whose turns are blank, repeated, cut off, or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. Its
repair is the cheapest list of edits that makes it one. Edits are deductions over items "these turns,
read from one state of that grammar, end in another", and the search is Knuth's: an agenda gives up the
lightest item first, by cost and then by the letters of its edits. Since no deduction makes an item
lighter than its parts, an item is final when it leaves the agenda.

Items span any run of turns, so a long conversation is cut into blocks that are solved apart from
every state and then joined by the same search. Texts take no part in it; they are read once more, in
order, to write out the repaired turns.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.tables import broadcast_if_small, cut_lineage

WHITE_SPACE = " \t\n\v\f\r"
#: A block has two to this power turns at most.
BLOCK_BITS = 10

#: The grammar: state after each state and role initial. A state is named by the initial read last.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES, COMPLETE = ("", "s", "u", "a"), ("", "a")
#: The role that an inserted or renamed turn has after each state.
WANTED = {"": "user", "s": "user", "u": "assistant", "a": "user"}

RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

Edge = tuple[str, str, int, str]  # state before, state after, cost, letters of the edits
INSERTS: list[Edge] = [(state, role[0], INSERT, "I") for state, role in WANTED.items()]

ITEM = "struct<before: string, after: string, cost: long, audit: string>"
COUNTS = ("blank", "duplicate", "truncated", "illegal")
SPAN = (f"conv_id long, place long, {', '.join(f'{c} long' for c in COUNTS)}, first_role string, last_role string, "
        f"first_turn long, last_turn long, turns long, items array<{ITEM}>")
PLAN = f"conv_id long, gaps long, {', '.join(f'{c} long' for c in COUNTS)}, cost long, audit string"


def turn_edits(initial: str, fault: int) -> list[Edge]:
    """What may become of one turn: kept (K), given another role (R) or deleted (D)."""
    edits = [(state, state, DELETE, "D") for state in STATES]
    if fault in (SOUND, TRUNCATED):
        more = CUT_OFF if fault == TRUNCATED else 0
        edits += [(state, NEXT[state, initial], more, "K") for state in STATES if (state, initial) in NEXT]
        edits += [(state, role[0], more + RENAME, "R") for state, role in WANTED.items()]
    return edits


def lightest_edits(parts: list[list[Edge]], starts: Iterable[str], between: list[Edge] = INSERTS) -> list[Edge]:
    """The lightest edits that lead through all parts, from each start to each state that can be reached.

    A part is a turn or a run of turns; `between` may be used any number of times around parts.
    """
    after: list[dict[str, list[Edge]]] = [{state: [e for e in part if e[0] == state] for state in STATES} for part in parts]
    out = []
    for start in starts:
        agenda, final, goals = [(0, "", 0, start)], set(), len(STATES)
        while agenda and goals:
            cost, audit, done, state = heapq.heappop(agenda)
            if (done, state) in final:
                continue
            final.add((done, state))
            if done == len(parts):
                out.append((start, state, cost, audit))
                goals -= 1
            else:
                for _, then, more, letters in after[done][state]:
                    if (done + 1, then) not in final:
                        heapq.heappush(agenda, (cost + more, audit + letters, done + 1, then))
            for before, then, more, letters in between:
                if before == state and (done, then) not in final:
                    heapq.heappush(agenda, (cost + more, audit + letters, done, then))
    return out


def _solve_block(row: dict, size: int) -> dict:
    """A span from turns in order: `place`, `turn`, `initial`, `fault`. `size`: places of a block."""
    turns = row["turns"]
    roles = [t["initial"] for t in turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    faults = [t["fault"] for t in turns]
    # A conversation that does not begin at the first place of its block begins inside it.
    starts = STATES if turns[0]["place"] % size == 0 else STATES[:1]
    items = lightest_edits([turn_edits(t["initial"], t["fault"]) for t in turns], starts)
    return {
        "conv_id": row["conv_id"], "place": turns[0]["place"], "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED), "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "first_role": roles[0], "last_role": roles[-1], "first_turn": min(numbers, default=None),
        "last_turn": max(numbers, default=None), "turns": len(set(numbers)),
        "items": [dict(zip(("before", "after", "cost", "audit"), item, strict=True)) for item in items]}


def _join_spans(row: dict) -> dict:
    """The plan of a conversation from its spans in order."""
    spans = row["spans"]
    out = {"conv_id": row["conv_id"]} | {name: sum(s[name] for s in spans) for name in COUNTS}
    out["illegal"] += sum(a["last_role"] + b["first_role"] not in ("su", "ua", "au") for a, b in zip(spans, spans[1:]))
    numbered = [s for s in spans if s["turns"]]
    out["gaps"] = 0
    if numbered:
        turns = sum(s["turns"] for s in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
        out["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns
    parts = [[(i["before"], i["after"], i["cost"], i["audit"]) for i in s["items"]] for s in spans]
    found = parts[0] if len(parts) == 1 else lightest_edits(parts, STATES[:1], between=[])
    out["cost"], out["audit"] = min((cost, audit) for before, after, cost, audit in found if before == "" and after in COMPLETE)
    return out


def _mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """`function` on every row as a dictionary, a few hundred rows at a time."""
    names = [field.split()[0] for field in schema.replace(f"array<{ITEM}>", "array").split(", ")]
    item = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    text = ("first_role", "last_role", "audit")
    types = pa.schema([(n, item if n == "items" else pa.string() if n in text else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_pylist([function(row) for row in batch.slice(start, 500).to_pylist()], types)

    return df.mapInArrow(run, schema)


def _digest() -> Column:
    """Equal for turns with the same role and text."""
    role = F.coalesce("role", F.lit(""))
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce("text", F.lit(""))).cast("binary"))


def _in_order(*more: str) -> list[Column]:
    return [F.asc("conv_id"), *map(F.asc, more), F.asc_nulls_first("turn"), F.asc("same")]


def plan_repairs(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The cheapest repair of every conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    Turns are read in order of `turn`, nulls first; those with the same number stand in an order that
    depends on role and text alone. A turn's fault is the first of: `blank` (nothing but white space),
    `duplicate` (role and text as in an earlier turn), `truncated` (the last character is none of . ! ?).
    Keeping a turn costs nothing, a new role 1, deleting 2, inserting an empty turn 5; truncated turns
    that stay cost 5 more, blank and duplicate ones must go. `audit` has one letter for every edit in order
    (K, R, D, I); of equally cheap repairs it is the first by letters.

    Returns one row per conversation: `gaps` (numbers missing between the first and the last turn), the
    counts of faults, `illegal` (neighbours whose roles do not follow each other), `cost`, `audit`. A null
    role or text counts as empty; turns without `conv_id` are one conversation. An empty table gives no rows.
    """
    whole = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    fault = F.when(whole == "", BLANK).when(F.right(whole, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    light = turns.select("conv_id", "turn", F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("initial"),
                         _digest().alias("same"), fault.alias("fault"), F.monotonically_increasing_id().alias("source"))
    # Equal rows are told apart by their source, so that even very many of them can be dealt to several tasks.
    keys = [*_in_order(), F.asc("source")]
    placed = cut_lineage(light.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("source")
                         .withColumn("place", F.monotonically_increasing_id()))
    again = (placed.filter(F.col("fault") != BLANK).groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first"))
    found = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same"))
    judged = placed.join(broadcast_if_small(cut_lineage(again)), found, "left").withColumn(
        "fault", F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault")))
    block = F.shiftright("place", block_bits).alias("block")
    blocks = judged.groupBy("conv_id", block).agg(F.sort_array(F.collect_list(F.struct("place", "turn", "initial", "fault"))).alias("turns"))
    spans = _mapped(blocks.select("conv_id", "turns"), partial(_solve_block, size=1 << block_bits), SPAN)
    # A conversation's plan is one value with a letter for every turn; its spans hold a few such values.
    parts = F.struct("place", *(f.name for f in spans.schema if f.name not in ("conv_id", "place")))
    joined = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(parts)).alias("spans"))
    return _mapped(joined, _join_spans, PLAN)


class _Writer:
    """Writes the turns of a conversation, one edit after another."""

    def __init__(self, audit: str, conv_id: int | None):
        self.audit, self.conv_id, self.at, self.state, self.written = audit, conv_id, 0, "", 0

    def _turn(self, edit: str, role: str, text: str) -> tuple:
        self.state, self.written = role[0], self.written + 1
        return self.conv_id, self.written, edit, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._turn("I", WANTED[self.state], "")

    def turn(self, role: str | None, text: str | None) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._turn(edit, role if edit == "K" else WANTED[self.state], text)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: `conv_id`, `place` from 1, `edit`, `role` and `text`.

    `plans` is what `plan_repairs` gives for the same turns. The turns of a conversation follow each other in
    one partition. They pass through it as a stream: a task keeps one batch of turns, not the conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text", _digest().alias("same"), F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind"))
    none = [F.lit(None).cast(t).alias(n) for n, t in (("turn", "long"), ("role", "string"), ("text", "string"), ("same", "string"))]
    both = plans.select("conv_id", *none, "audit", F.lit(0).alias("kind")).unionByName(rows)
    ordered = both.repartition("conv_id").sortWithinPartitions(*_in_order("kind")).select("conv_id", "kind", "audit", "role", "text")
    types = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer("", None)
        for batch in batches:
            out = []
            for conv_id, kind, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    out += writer.inserted()
                    writer = _Writer(audit, conv_id)
                else:
                    out += writer.turn(role, text)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.types)] if out else
                                             [pa.array([], t) for t in types.types], schema=types)
        yield pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in writer.inserted()], types)

    return ordered.mapInArrow(write, "conv_id long, place long, edit string, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as `role:text` lines, by `conv_id`.

    Reads what `repair_conversations` gives as it comes, without another exchange.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if place == 1:
                    if digest is not None:
                        done.append((open_, digest.hexdigest()))
                    open_, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text or ''}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(run, "conv_id long, sha256 string")
