"""Repair of the order of speakers in conversations, by the cheapest edits that a Viterbi search finds.

A repaired conversation is empty, or user and assistant take turns in it, the user first and the assistant last, after at
most one system message. Rows are read in order. For each state that a conversation can be in, the search keeps the cheapest edits that
lead there, as a leaf of a tree whose nodes point back at the edits before. A node that no leaf leads back to goes. Once
all leaves have an ancestor in common, the edits up to it are settled: they are passed on and forgotten, so memory holds
only the rows that are still open, and not a conversation.

Of equally cheap edits the first in ASCII order win, compared from the start of the conversation. All leaves have
edited the same rows, so that none's edits can be the beginning of another's; the order of the leaves, kept from row
to row, therefore tells the order of their whole open edits, however long.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import prepare
from strata.llm.quality import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a row that breaks off costs if it stays.
TRUNCATED_COST = 5

#: States: nothing yet, after the system message, after the user, after the assistant. Where each speaker's initial leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
COMPLETE = (NOTHING, ASSISTANT)
#: From any state, two insertions and one deletion at most make up for not being in another one.
HOPELESS = 2 * COSTS[INSERT] + COSTS[DELETE]

REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"


class Node:
    """One row's edits on the way to a state: insertions before it, then what becomes of the row itself."""

    __slots__ = ("before", "edits", "state", "after")

    def __init__(self, before: Node | None, edits: str, state: int):
        self.before, self.edits, self.state, self.after = before, edits, state, set()


def moves(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """What can be done with a row in ``state``: cost, edits and the next state."""
    inserted, cost = "", 0
    while True:
        yield cost + COSTS[DELETE], inserted + DELETE, state
        if fault not in ("blank", "duplicate"):
            stays = cost + (TRUNCATED_COST if fault else 0)
            if state in STEPS.get(initial, ()):
                yield stays + COSTS[KEEP], inserted + KEEP, STEPS[initial][state]
            for role in "ua":
                if role != initial and state in STEPS[role]:
                    yield stays + COSTS[REROLE], inserted + REROLE, STEPS[role][state]
        if len(inserted) == 2:
            return
        inserted, cost, state = inserted + INSERT, cost + COSTS[INSERT], ASSISTANT if state == USER else USER


#: The moves for each initial and fault, by state.
MOVES = {(i, f): [list(moves(s, i, f)) for s in range(4)] for i in ("s", "u", "a", "") for f in (None, "truncated", "blank", "duplicate")}


class Search:
    """The search through one conversation. Rows go in one by one; edits come out as soon as they are settled."""

    def __init__(self):
        self.root = Node(None, "", NOTHING)
        self.leaves = [(0, self.root)]  # cost and node, in the order of the edits
        self.open = deque()  # the rows whose edits aren't settled

    def add(self, row: tuple, initial: str, fault: str | None) -> Iterator[tuple]:
        self.open.append(row)
        options, best = MOVES[initial if initial in STEPS else "", fault], {}
        for rank, (cost, leaf) in enumerate(self.leaves):
            for more, edits, state in options[leaf.state]:
                found = (cost + more, rank, edits)
                if state not in best or found < best[state]:
                    best[state] = found
        limit = min(best.values())[0] + HOPELESS
        old, self.leaves = self.leaves, []
        for rank, edits, cost, state in sorted((rank, edits, cost, state) for state, (cost, rank, edits) in best.items() if cost <= limit):
            node = Node(old[rank][1], edits, state)
            node.before.after.add(node)
            self.leaves.append((cost, node))
        for _, node in old:
            self.release(node)
        return self.settled()

    @staticmethod
    def release(node: Node) -> None:
        """Take a node that nothing leads on from out of the tree, and then those before it for which that is so."""
        while not node.after and node.before is not None:
            node.before.after.discard(node)
            node = node.before

    def settled(self) -> Iterator[tuple]:
        """The edits up to the nearest common ancestor of all leaves."""
        while len(self.root.after) == 1:
            state, self.root = self.root.state, self.root.after.pop()
            self.root.before = None
            yield from self.edited(self.root.edits, state, self.open.popleft())

    @staticmethod
    def edited(edits: str, state: int, row: tuple | None) -> Iterator[tuple]:
        """One output row for each edit."""
        for edit in edits:
            if edit == INSERT:
                state = ASSISTANT if state == USER else USER
                yield None, None, "", None, INSERT, NAMES[state]
                continue
            turn, role, text, fault = row
            if edit == REROLE:
                state = ASSISTANT if state == USER else USER
            yield turn, role, text, fault, edit, {KEEP: role, REROLE: NAMES.get(state), DELETE: None}[edit]

    def end(self) -> Iterator[tuple]:
        """The remaining edits, when there are no more rows."""
        def closed(state: int) -> str:
            return "" if state in COMPLETE else INSERT if state == USER else 2 * INSERT

        ends = [(cost + COSTS[INSERT] * len(closed(leaf.state)), rank) for rank, (cost, leaf) in enumerate(self.leaves)]
        kept = self.leaves[min(ends)[1]][1]
        for _, leaf in self.leaves:
            if leaf is not kept:
                self.release(leaf)
        yield from self.settled()
        yield from self.edited(closed(kept.state), kept.state, None)


def with_first_turns(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_known``, the first turn in which their conversation has the same role and text, for those it has twice."""
    said = F.xxhash64("role", "text")
    first = rows.groupBy(F.col("conv_id").alias("_conv"), said.alias("_said")).agg(F.min(F.struct("turn")).alias("_known"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (said == F.col("_said")), "left").drop("_conv", "_said")


def nonblank_end(text: Column) -> Column:
    """The last character that isn't white space; an empty string if there is none."""
    return F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that put the speakers of each conversation (conv_id, turn, role, text) in order.

    Rows are taken by turn, null turns first, then role and text; null roles and texts are empty. A row's ``fault`` is
    ``blank`` (white space alone), else ``duplicate`` (the conversation said the same in the same role before), else
    ``truncated`` (no full stop, exclamation or question mark at the end), else null. Edits: K keeps a row, R gives it to
    the user or the assistant, D deletes it, as it must blank and duplicate ones, and I inserts an empty message.

    Returns a row for each edit: conv_id, turn, role, text, fault, edit, new_role. ``new_role`` is null for deleted rows,
    turn and role are for inserted ones. All rows of a conversation stand together in one partition, in order. One
    task reads a conversation from start to end, but holds only the rows whose edits later rows can still change.
    """
    prepare(conversations.sparkSession)
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_first_turns(rows).withColumns({"_end": nonblank_end(F.col("text")), "_repeats": F.col("_known").isNotNull(), "_later": ~F.col("turn").eqNullSafe(F.col("_known.turn"))})
    names = ["conv_id", "turn", "role", "text", "_end", "_repeats", "_later"]

    def fault_of(end: str, repeats: bool, later: bool, same: bool) -> str | None:
        if not end:
            return "blank"
        if repeats and (later or same):
            return "duplicate"
        return None if end in ".!?" else "truncated"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("conv_id", "turn") else pa.string()) for n in ("conv_id", "turn", "role", "text", "fault", "edit", "new_role")])
        batch_of = lambda found: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * len(schema), schema.types)], schema=schema)
        search = conv = last = None
        for batch in batches:
            found = []
            for now, turn, role, text, end, repeats, later in zip(*[batch.column(c).to_pylist() for c in names]):
                if search is None or now != conv:
                    found += [(conv, *edit) for edit in search.end()] if search else []
                    search, conv, last = Search(), now, None
                fault = fault_of(end, repeats, later, (turn, role, text) == last)
                found += [(conv, *edit) for edit in search.add((turn, role, text, fault), role[:1], fault)]
                last = (turn, role, text)
            yield batch_of(found)
        if search:
            yield batch_of([(conv, *edit) for edit in search.end()])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(names).mapInArrow(work, REPAIRED)


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what repaired it, from the rows of repair() as they stand there.

    Returns conv_id; gaps, the turns that are missing between the first and the last one; the numbers of blank,
    duplicate and truncated rows, and of illegal ones, whose speaker may not follow the one before; cost; audit, the
    edits in order; and repaired_sha256 over the repaired messages as ``role:text``, joined by newlines.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
        batch_of = lambda found: pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema)
        report = None
        for batch in batches:
            found = []
            for conv, turn, role, text, fault, edit, new_role in zip(*[c.to_pylist() for c in batch.columns]):
                if report is None or conv != report.conv:
                    found += [report.row()] if report else []
                    report = Report(conv)
                report.add(turn, role, text, fault, edit, new_role)
            yield batch_of(found)
        if report:
            yield batch_of([report.row()])

    return repaired.mapInArrow(work, ", ".join(f"{n} {'string' if n in ('audit', 'repaired_sha256') else 'long'}" for n in names))


class Report:
    """Sums over the edits of one conversation."""

    def __init__(self, conv: int | None):
        self.conv, self.faults, self.illegal, self.cost = conv, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first = self.turn = self.speaker = None
        self.turns, self.audit, self.digest, self.said = 0, bytearray(), hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        if edit != INSERT:
            self.illegal += self.speaker is not None and self.speaker + role[:1] not in ("su", "ua", "au")
            self.speaker = role[:1]
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        self.audit += edit.encode()
        if edit != DELETE:
            self.digest.update(("\n" * self.said + f"{new_role}:{text}").encode())
            self.said = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()
