"""Cheapest edits that make conversations well formed, found as their turns stream by.

A conversation is well formed if it is empty, or an optional system turn
followed by turns of user and assistant in alternation, from a user's to an
assistant's.  A turn may be kept, given another role or deleted, and empty
turns may be inserted; blank and repeated turns must go.

A Viterbi search keeps the cheapest way to each of four states (nothing yet,
or the role of the last turn).  The ways share a tree of back pointers with
reference counts.  As soon as all that survive have an ancestor in common,
everything up to it is settled and leaves the tree, so a task holds only the
turns that are still open, however long the conversation is.  Ways of equal
cost are compared by all their open edits, and the first in the alphabet wins.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: States by the last turn: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn with this role initial; other turns don't fit.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: State after a turn whose role can be chosen, and that role.
CHOSEN = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
WELL_FORMED_PAIRS = {"su", "ua", "au"}
_WHITE = " \t\n\v\f\r"
REPORT_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class _Step:
    """One edit on a way; ``uses`` counts the steps and states that build on it."""

    __slots__ = ("depth", "edit", "parent", "turn", "uses")

    def __init__(self, parent: _Step | None, edit: str, turn: tuple | None):
        self.parent, self.edit, self.turn, self.uses = parent, edit, turn, 0
        self.depth = parent.depth + 1 if parent else 0
        if parent:
            parent.uses += 1


def _first(a: tuple[int, _Step], b: tuple[int, _Step]) -> bool:
    """Whether way ``a`` is cheaper than ``b`` or, at equal cost, comes first by its edits.

    Insertions cost something, so of two equally dear ways neither goes on from the other.
    """
    if a[0] != b[0]:
        return a[0] < b[0]
    x, y = a[1], b[1]
    while x.depth > y.depth:
        x = x.parent
    while y.depth > x.depth:
        y = y.parent
    while x.parent is not y.parent:
        x, y = x.parent, y.parent
    return x.edit < y.edit


class Repair:
    """The search over one conversation; `add` and `finish` return the edits that are settled by then, in order.

    An edit is its initial (Keep, Relabel, Delete, Insert), the number of the
    turn as it came (none for an insertion), role and text.
    """

    def __init__(self):
        self.root = _Step(None, "", None)
        self.root.uses = 1
        self.ways: dict[int, tuple[int, _Step]] = {START: (0, self.root)}
        self._insert(self.ways)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        ways: dict[int, tuple[int, _Step]] = {}
        extra = CUT_SHORT if fault == "truncated" else 0
        for state, (cost, step) in self.ways.items():
            self._offer(ways, state, cost + DELETE, _Step(step, "D", (turn, role, None)))
            if fault not in ("blank", "duplicate"):
                if (state, role[:1]) in NEXT:
                    self._offer(ways, NEXT[state, role[:1]], cost + extra, _Step(step, "K", (turn, role, text)))
                after, chosen = CHOSEN[state]
                self._offer(ways, after, cost + extra + RELABEL, _Step(step, "R", (turn, chosen, text)))
        self._insert(ways)
        # What can follow START or SYSTEM can follow ASSISTANT too, at most one deletion dearer.
        for state, more in ((START, DELETE), (SYSTEM, 0)):
            if state in ways and ways[state][0] > ways[ASSISTANT][0] + more:
                self._drop(ways.pop(state)[1])
        old, self.ways = self.ways, ways
        for _, step in old.values():
            self._drop(step)
        return self._settled()

    def finish(self) -> tuple[int, list[tuple]]:
        """The cost of all edits, and those not returned before."""
        best = self.ways[ASSISTANT]
        if START in self.ways and _first(self.ways[START], best):
            best = self.ways[START]
        steps, step = [], best[1]
        while step is not self.root:
            steps.append((step.edit, *step.turn))
            step = step.parent
        return best[0], steps[::-1]

    def _offer(self, ways: dict, state: int, cost: int, step: _Step) -> None:
        step.uses += 1
        if state in ways:
            if not _first((cost, step), ways[state]):
                self._drop(step)
                return
            self._drop(ways[state][1])
        ways[state] = (cost, step)

    def _insert(self, ways: dict) -> None:
        """Two insertions in a row can only help from the start, and no way gains by more."""
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in ways:
                cost, step = ways[state]
                after, chosen = CHOSEN[state]
                self._offer(ways, after, cost + INSERT, _Step(step, "I", (None, chosen, "")))

    @staticmethod
    def _drop(step: _Step) -> None:
        """One use less; steps that nothing builds on leave the tree."""
        step.uses -= 1
        while not step.uses and step.parent:
            step = step.parent
            step.uses -= 1

    def _settled(self) -> list[tuple]:
        """Moves the root to the last step that all ways share, and returns the edits passed."""
        if self.root.uses > 1:
            return []
        path, step = [], next(iter(self.ways.values()))[1]
        while step is not self.root:
            path.append(step)
            step = step.parent
        passed = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.parent = None
            passed.append((self.root.edit, *self.root.turn))
        return passed


def _fault(text: str, repeated: bool) -> str | None:
    shown = text.rstrip(_WHITE)
    if not shown:
        return "blank"
    if repeated:
        return "duplicate"
    return None if shown[-1] in ".!?" else "truncated"


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one task, by turn number, role and text, with a mark on repeated ones.

    Both sorts can spill, and a task reads the turns as a stream, so a very
    long conversation needs no more memory than a short one.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("place", place).sortWithinPartitions("conv_id", "turn", "role", "text", "place")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Conversations in a stream of sorted turns: id, and an iterator of turn, role, text and fault."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for key, turns in groupby(rows, itemgetter(0)):
        yield key, ((turn, role, text, _fault(text, place > 1)) for _, turn, role, text, place in turns)


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    repair = Repair()
    for row in rows:
        yield from repair.add(*row)
    yield from repair.finish()[1]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All edits of all conversations in order: ``conv_id``, ``place`` (from 0), ``edit``, ``turn``, ``role``, ``text``.

    The repaired conversation is what remains without the deleted turns, whose
    text is null here.  Inserted turns have no turn number.  A null role or
    text counts as one space; turns without a number come first; other columns
    are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for key, rows in _by_conversation(batches):
                yield from ((key, place, *edit) for place, edit in enumerate(_edits(rows)))

        yield from _sent(edits(), schema)

    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(),
                        "text": pa.string()})
    return _in_order(turns).mapInArrow(run, "conv_id long, place long, edit string, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """For every conversation its faults, the cost and initials of the edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other.  Each turn counts for its first fault only: blank,
    duplicate (same role and text as an earlier one) or truncated (no closing
    mark).  Nulls and other columns are treated as in `repaired_turns`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _sent((_report(key, rows) for key, rows in _by_conversation(batches)), schema)

    schema = pa.schema({"conv_id": pa.int64()} | {name: pa.int64() for name in REPORT_COUNTS}
                       | {"audit": pa.string(), "repaired_sha256": pa.string()})
    columns = ", ".join(f"{name} long" for name in REPORT_COUNTS)
    return _in_order(turns).mapInArrow(run, f"conv_id long, {columns}, audit string, repaired_sha256 string")


def _report(key: int | None, rows: Iterator[tuple]) -> tuple:
    repair, audit, digest, joint = Repair(), [], hashlib.sha256(), b""
    faults, illegal = Counter(), 0
    first = last = before = None
    numbers = 0

    def note(edits: list[tuple]) -> None:
        nonlocal joint
        for edit, _, role, text in edits:
            audit.append(edit)
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"

    for turn, role, text, fault in rows:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        faults[fault] += 1
        illegal += before is not None and before + role[:1] not in WELL_FORMED_PAIRS
        before = role[:1]
        note(repair.add(turn, role, text, fault))
    cost, rest = repair.finish()
    note(rest)
    gaps = last - first + 1 - numbers if numbers else 0
    return key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()


def _sent(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
