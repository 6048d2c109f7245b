"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Every row of a damaged one is kept, given another role or deleted, and
empty turns may be inserted anywhere.  The cheapest edits are found by Viterbi's method:
one survivor, the cheapest way so far, for each role that the last turn may have.

Conversations are read row by row.  The survivors' edits form a tree of back pointers
that counts what refers to each edit.  Ways that no survivor uses any more are dropped,
and as soon as all survivors share an edit, it is settled and leaves the tree.  So a task
holds the undecided rows only: a few as a rule, but more where the first of many faulty
rows depends on the last, as in a long run of turns of one role.

Equally cheap ways are told apart by all their undecided edits, whose letters are compared
in order.  Ways that end with the same row, with nothing inserted behind it, are never
the beginning of each other.  So their order among themselves stays as it is when edits
follow, and it is enough to keep each one's rank.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What the last turn may be: none yet, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The turns that may follow, by the first letter of their role.
FOLLOWS = {
    NONE: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
# Where a turn of a chosen role leads: user and assistant take turns.
CHOSEN = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (NONE, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")
# Rows of one Arrow batch, and about how many characters of text it may hold.
BATCH_ROWS, BATCH_CHARS = 10_000, 8 << 20

EDITS_SCHEMA = (
    "conv_id bigint, turn bigint, edit string, role string, text string, fault string, illegal boolean, cost int"
)
SUMMARY_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


class Edit:
    """One edit in the tree of survivors; ``users`` counts the edits after it and survivors at it."""

    __slots__ = ("before", "after", "users", "name", "role", "row")

    def __init__(self, before, name, role, row):
        self.before, self.name, self.role, self.row = before, name, role, row
        self.after, self.users = [], 0


class Survivors:
    """The cheapest edits so far for each state, as (cost, order, last edit).

    ``order`` compares equally cheap ways: the way's rank when the last row was added, and
    the letters of the edits since.
    """

    def __init__(self):
        self.root = Edit(None, "", None, None)
        self.root.users = 1
        self.best = {NONE: (0, (0, ""), self.root)}
        self._insert()

    @staticmethod
    def _offer(ways: dict, state: int, way: tuple, cost: int, name: str, role, row) -> bool:
        """Let ``way``, continued by an edit, into ``ways`` if it is better than the one there."""
        spent, (rank, letters), last = way
        spent, order = spent + cost, (rank, letters + name)
        if state in ways and (spent, order) >= ways[state][:2]:
            return False
        ways[state] = (spent, order, Edit(last, name, role, row))
        return True

    def _replace(self, ways: dict) -> None:
        """Make ``ways`` the survivors and drop what only the old ones used."""
        for _, _, edit in ways.values():
            edit.users += 1
            while edit.users == 1 and edit is not self.root:  # not in the tree yet
                edit.before.after.append(edit)
                edit = edit.before
                edit.users += 1
        for _, _, edit in self.best.values():
            edit.users -= 1
            while edit.users == 0 and edit is not self.root:
                edit.before.after.remove(edit)
                edit = edit.before
                edit.users -= 1
        self.best = ways

    def _insert(self) -> None:
        """Let survivors go on with inserted turns where that is cheaper."""
        ways = dict(self.best)
        changed = True
        while changed:
            changed = False
            for state, way in list(ways.items()):
                onward = CHOSEN[state]
                changed |= self._offer(ways, onward, way, INSERT_COST, INSERT, ROLES[onward], None)
        # Behind an assistant turn all goes on as at the start, but that a system turn must be
        # deleted.  So a start that costs more than that in addition can't win any more.
        limit = ways[ASSISTANT][0] + DELETE_COST
        self._replace({state: way for state, way in ways.items() if way[0] <= limit or state in ROLES})

    def add(self, row: tuple, initial: str, droppable: bool, truncated: bool) -> None:
        """Go on with the next row; ``droppable`` rows must be deleted."""
        ways: dict = {}
        extra = TRUNCATED_COST if truncated else 0
        for state, way in self.best.items():
            self._offer(ways, state, way, DELETE_COST, DELETE, None, row)
            if not droppable:
                kept = FOLLOWS[state].get(initial)
                if kept is not None:
                    self._offer(ways, kept, way, extra, KEEP, None, row)
                onward = CHOSEN[state]
                self._offer(ways, onward, way, REROLE_COST + extra, REROLE, ROLES[onward], row)
        ranked = sorted(ways.items(), key=lambda item: item[1][1])
        self._replace({state: (cost, (rank, ""), edit) for rank, (state, (cost, _, edit)) in enumerate(ranked)})
        self._insert()

    def settled(self):
        """Take the edits that all survivors share out of the tree, in order."""
        while self.root.users == 1 and self.root.after:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root

    def finish(self):
        """Settle all edits of the cheapest sound end."""
        state = min((s for s in ENDS if s in self.best), key=lambda s: self.best[s][:2])
        self._replace({state: self.best[state]})
        yield from self.settled()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair every conversation of ``conversations`` (conv_id, turn, role, text) at the least cost.

    Rows are read by turn, null turns first, rows of one turn by role and text.  A null role
    or text counts as empty.  A row's ``fault`` is the first that applies: ``blank`` (nothing
    but white space), ``duplicate`` (the conversation had its role and text before) or
    ``truncated`` (its last visible character ends no sentence); else null.

    Blank and duplicate rows are deleted.  Deleting costs 3, changing a role or inserting an
    empty turn 2, leaving a truncated row in 1 more.  Of equally cheap repairs, the one
    whose edits' letters come first in the alphabet is taken.

    Returns the edits: conv_id, turn, edit (``K`` kept, ``R`` given another role, ``D``
    deleted, ``I`` inserted, with a null turn), the new role (the old one of a deleted row),
    text, fault, illegal (the row's role may not follow that of the row before) and cost.
    Each conversation's edits lie in order in one partition.  Rows without a conv_id are left
    out, other columns are not read.
    """
    text_key = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    rows = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("key", text_key)
    repeated = rows.groupBy("conv_id", "key").agg(F.min(when).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = rows.join(repeated.drop("n"), ["conv_id", "key"], "left").select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.coalesce(when > F.col("first"), F.lit(False)).alias("seen"),
        F.expr(r"text rlike '[^\\x20\\x09-\\x0D]'").alias("visible"),
        F.expr(r"text rlike '[.!?][\\x20\\x09-\\x0D]*\\z'").alias("complete"),
    )
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches):
        edits, held = [], 0

        def settle(found, conv_id):
            nonlocal held
            for edit in found:
                if edit.row is None:
                    edits.append((conv_id, None, INSERT, edit.role, "", None, False, INSERT_COST))
                    continue
                turn, role, text, fault, illegal = edit.row
                cost = DELETE_COST if edit.name == DELETE else TRUNCATED_COST * (fault == "truncated")
                cost += REROLE_COST * (edit.name == REROLE)
                edits.append((conv_id, turn, edit.name, edit.role or role, text, fault, illegal, cost))
                held += len(text)

        def batch_of_edits():
            nonlocal held
            columns = list(zip(*edits)) or [[]] * 8
            edits.clear()
            held = 0
            types = (pa.int64(), pa.int64(), *[pa.string()] * 4, pa.bool_(), pa.int32())
            names = [field.split()[0] for field in EDITS_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        current, last, survivors = None, None, None
        for batch in batches:
            for conv_id, turn, role, text, seen, visible, complete in zip(*(c.to_pylist() for c in batch.columns)):
                if survivors is None or conv_id != current:
                    if survivors is not None:
                        settle(survivors.finish(), current)
                    current, last, survivors = conv_id, None, Survivors()
                fault = None
                if not visible:
                    fault = "blank"
                elif seen or last == (turn, role, text):
                    fault = "duplicate"
                elif not complete:
                    fault = "truncated"
                illegal = last is not None and last[1][:1] + role[:1] not in SOUND_PAIRS
                last = (turn, role, text)
                survivors.add((*last, fault, illegal), role[:1], fault in ("blank", "duplicate"), fault == "truncated")
                settle(survivors.settled(), current)
                if len(edits) >= BATCH_ROWS or held >= BATCH_CHARS:
                    yield batch_of_edits()
        if survivors is not None:
            settle(survivors.finish(), current)
        yield batch_of_edits()

    return ordered.mapInArrow(repair, EDITS_SCHEMA)


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, as :func:`repair_conversations` returns them.

    Returns conv_id, gaps (turn numbers missing between the first and the last), the rows
    with each fault and with an illegal role, cost, audit (the edits' letters) and
    repaired_sha256 (of the repaired turns as ``role:text``, joined by line ends).  The
    edits are read in order, one at a time, as the checksum needs them.
    """

    def summarise(batches):
        current, state = None, None

        def summary():
            turns, gaps = state["turns"], 0
            if turns is not None:
                gaps = turns[1] - turns[0] + 1 - turns[2]
            faults = (state[f] for f in ("blank", "duplicate", "truncated", "illegal", "cost"))
            return (current, gaps, *faults, "".join(state["audit"]), state["hash"].hexdigest())

        def batch_of(rows):
            fields = [field.split() for field in SUMMARY_SCHEMA.split(", ")]
            columns = list(zip(*rows)) or [[]] * len(fields)
            types = [pa.int64() if kind == "bigint" else pa.string() for _, kind in fields]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f for f, _ in fields])

        for batch in batches:
            rows = []
            for conv_id, turn, edit, role, text, fault, illegal, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        rows.append(summary())
                    current = conv_id
                    state = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
                    state |= {"turns": None, "audit": [], "hash": hashlib.sha256(), "written": False}
                if turn is not None:
                    first, last, distinct = state["turns"] or (turn, None, 0)
                    state["turns"] = (first, turn, distinct + (turn != last))
                if fault:
                    state[fault] += 1
                state["illegal"] += illegal
                state["cost"] += cost
                state["audit"].append(edit)
                if edit != DELETE:
                    state["hash"].update(("\n" if state["written"] else "").encode() + f"{role}:{text}".encode())
                    state["written"] = True
            yield batch_of(rows)
        if state is not None:
            yield batch_of([summary()])

    return edits.mapInArrow(summarise, SUMMARY_SCHEMA)
