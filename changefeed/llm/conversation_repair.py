"""Repair conversations into alternating turns at the least cost.

The edits of a conversation form a lattice: one layer of nodes per turn, and in it
one node for each role that may have come last. An auction finds the cheapest path.
Every node has a price, never above the cost of any arc plus the price at its end.
A path starts at a node and is extended along arcs that meet this limit exactly;
where none does, the last node's price is raised and the path contracts. Layers are
settled from the last turn backwards, so a path ends as soon as it reaches the layer
behind. The prices are then the exact costs of finishing from each node, and the
arcs that are still tight form all cheapest repairs. A second pass follows them from
the first turn on, choosing the smallest edit letter wherever several are tight.

Both passes stream over sorted turns and hold one layer at a time, so the length of
a conversation is not bounded by memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of an edit, and of leaving a truncated turn in place.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Which role came last: none, a system turn, a user or an assistant. By role
#: initial, the node that a turn leads to; a conversation may end at START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
NODES = range(4)
#: In place of a turn's fault: the layer behind the last turn.
END = "end"

_WHITE = " \t\n\x0b\f\r"


@lru_cache(maxsize=None)
def arcs(initial: str, fault: str | None, node: int) -> list[tuple[str, int, bool, int]]:
    """Edits possible at a node, by letter: (letter, cost, whether the turn is used up, next node)."""
    inserts = [("I", INSERT, False, to) for to in FOLLOWS[node].values() if to in ROLES]
    if fault == END:
        return [("", 0, True, node)] * (node in (START, ASSISTANT)) + inserts
    found = [("D", DELETE, True, node), *inserts]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        found += [("K", extra, True, to) for letter, to in FOLLOWS[node].items() if letter == initial]
        found += [("R", REROLE + extra, True, to) for to in FOLLOWS[node].values() if to in ROLES]
    return found


def settle(initial: str, fault: str | None, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of a turn's nodes, given those of the layer behind it."""
    least = min(behind)
    return tuple(price + least for price in _auction(initial, fault, tuple(price - least for price in behind)))


@lru_cache(maxsize=1 << 16)
def _auction(initial: str, fault: str | None, behind: tuple[int, ...]) -> tuple[int, ...]:
    prices, settled = [0] * len(behind), set()
    for origin in NODES:
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            cost, used, to = min((cost + (behind if used else prices)[to], used, to) for _, cost, used, to in arcs(initial, fault, node))
            if prices[node] < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            elif used:
                break
            else:
                path.append(to)
        settled.update(path)
    return tuple(prices)


def tight_edits(initial: str, fault: str | None, prices: tuple[int, ...], behind: tuple[int, ...], node: int) -> tuple[tuple[str, int], ...]:
    """The edits of one turn on the first of the cheapest paths: letters and the nodes that they lead to."""
    least = min(behind)
    return _tight_edits(initial, fault, tuple(price - least for price in prices), tuple(price - least for price in behind), node)


@lru_cache(maxsize=1 << 16)
def _tight_edits(initial: str, fault: str | None, prices: tuple[int, ...], behind: tuple[int, ...], node: int) -> tuple[tuple[str, int], ...]:
    edits, used = [], False
    while not used:
        tight = [arc for arc in arcs(initial, fault, node) if prices[node] == arc[1] + (behind if arc[2] else prices)[arc[3]]]
        letter, _, used, node = min(tight)
        edits.append((letter, node))
    return tuple(edits)


def priced_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its first fault and the prices of its layer and of the one behind.

    All turns of a conversation lie in one partition, sorted by turn (nulls first),
    role and text.
    """
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.rtrim("text", F.lit(_WHITE))
    fault = (
        F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated")
    )
    rows = (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(said))
        .withColumn("fault", fault)
    )
    backwards = ["conv_id", F.col("turn").desc_nulls_last(), *(F.col(c).desc() for c in ("role", "text", "copy"))]
    schema = rows.schema.simpleString()[len("struct<") : -1] + ",prices:array<int>,behind:array<int>"

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, behind = None, ()
        for batch in batches:
            layers = []
            for conversation, role, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "fault"))):
                if current != (conversation,):
                    current, behind = (conversation,), settle("", END, (0, 0, 0, 0))
                prices = settle(role[:1], fault, behind)
                layers.append((prices, behind))
                behind = prices
            own, after = ([layer[i] for layer in layers] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.list_(pa.int32())), pa.array(after, pa.list_(pa.int32()))], [*batch.schema.names, "prices", "behind"])

    forwards = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    return rows.sortWithinPartitions(*backwards).mapInArrow(price, schema).sortWithinPartitions(*forwards)


@dataclass
class Edit:
    """One edit: its letter, and role and text of the turn after it (before it, if deleted)."""

    letter: str
    role: str
    text: str


@dataclass
class Turn:
    """A turn of a conversation with its edits; `fault` is END behind the last turn."""

    conversation: object
    turn: int | None
    role: str
    fault: str | None
    edits: list[Edit]
    cost: int


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    """Follow the cheapest repair through the sorted, priced turns."""
    last = settle("", END, (0, 0, 0, 0))
    current, node = None, START

    def turn(conversation, number, role, text, fault, prices, behind):
        nonlocal node
        edits, start = [], prices[node]
        for letter, node in tight_edits(role[:1], fault, prices, behind, node):
            if letter == "I":
                edits.append(Edit(letter, ROLES[node], ""))
            elif letter:
                edits.append(Edit(letter, ROLES[node] if letter == "R" else role, text))
        return Turn(conversation, number, role, fault, edits, start - behind[node])

    for batch in batches:
        for conversation, number, role, text, _, fault, prices, behind in zip(*(column.to_pylist() for column in batch.columns)):
            if current != (conversation,):
                if current:
                    yield turn(*current, None, "", "", END, last, (0, 0, 0, 0))
                current, node = (conversation,), START
            yield turn(conversation, number, role, text, fault, tuple(prices), tuple(behind))
    if current:
        yield turn(*current, None, "", "", END, last, (0, 0, 0, 0))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation alternate between user and assistant.

    `turns` has `conv_id`, `turn`, `role` and `text`. A repaired conversation is
    empty, or has pairs of a user and an assistant turn, after a system turn if
    there is one. A turn's first fault counts: `blank` (no text but white space),
    `duplicate` (role and text seen earlier) or `truncated` (does not end in one of
    `.!?`). Blank and duplicate turns have to go.

    Returns one row per edit: `conv_id`, `step` (from 0), `edit` (K keep, R give
    another role, D delete, I insert an empty turn), `role` and `text` after the
    edit (of a deleted turn, as they were), `turn` and `fault` of the turn it
    applies to (null for a turn inserted at the end). Among equally cheap repairs,
    the one whose letters come first is taken.

    Null roles and texts count as empty. Turns with equal numbers are taken by role,
    then text, and turns without a number come first. Rows with a null conv_id form
    one conversation. Other columns are ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "step", "edit", "role", "text", "turn", "fault"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, block = 0, []
        for turn in _edited(batches):
            fault = None if turn.fault == END else turn.fault
            for edit in turn.edits:
                block.append((turn.conversation, step, edit.letter, edit.role, edit.text, turn.turn, fault))
                step += 1
            if turn.fault == END:
                step = 0
            if len(block) >= 1000:
                yield _batch(block, names)
                block = []
        yield _batch(block, names)

    return priced_turns(turns).mapInArrow(rows, f"conv_id {kind}, step long, edit string, role string, text string, turn long, fault string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema([(name, _TYPES.get(name, pa.int64())) for name in names]))


_TYPES = {name: pa.string() for name in ("edit", "role", "text", "fault", "audit", "repaired_sha256")}


@dataclass
class _Report:
    """What one conversation's summary needs, gathered turn by turn."""

    numbers: list[int] = field(default_factory=list)
    distinct: int = 0
    faults: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    cost: int = 0
    audit: list[str] = field(default_factory=list)
    text: object = field(default_factory=hashlib.sha256)
    started: bool = False
    before: str | None = None

    def add(self, turn: Turn) -> None:
        self.cost += turn.cost
        for edit in turn.edits:
            self.audit.append(edit.letter)
            if edit.letter != "D":
                self.text.update(f"{chr(10) * self.started}{edit.role}:{edit.text}".encode())
                self.started = True
        if turn.fault == END:
            return
        if turn.turn is not None and turn.turn != (self.numbers or [None])[-1]:
            self.numbers = [*self.numbers[:1], turn.turn]
            self.distinct += 1
        if turn.fault:
            self.faults[turn.fault] += 1
        initial = turn.role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial

    def row(self, conversation: object) -> tuple:
        gaps = self.numbers[-1] - self.numbers[0] + 1 - self.distinct if self.numbers else 0
        return (conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and its repair by `repaired_turns` in short.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` count
    turns by their first fault, and `illegal` neighbours whose roles may not follow
    each other. `cost` and `audit` (the letters of the edits) describe the repair,
    and `repaired_sha256` is the digest of its lines `role:text`.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, block = _Report(), []
        for turn in _edited(batches):
            report.add(turn)
            if turn.fault == END:
                block.append(report.row(turn.conversation))
                report = _Report()
            if len(block) >= 1000:
                yield _batch(block, names)
                block = []
        yield _batch(block, names)

    counts = ", ".join(f"{name} long" for name in names[1:7])
    return priced_turns(turns).mapInArrow(rows, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string")
