"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's turn and an assistant's answer.  Turns are kept, given another role,
deleted or inserted; the repair is the lightest derivation of a weighted
deduction system:

* An item says that a conversation's first rows have been turned into a
  beginning of a sound one, which now stands in a certain state.
* An item and the next row together derive the item after that row, at the price
  of the edit; an insertion derives another state at the same row.
* Items are ordered by cost and then by the letters of their edits.  Both only
  grow in a deduction, so the agenda's smallest item is final when it is popped,
  and the search ends when the goal is.

A conversation of many turns is searched in runs: the final items of one run are
the axioms of the next.  Its texts wait in a file of the task while they exceed
a fixed size, so memory grows by a few bytes a turn only.

Defined cases: NULL roles and texts count as empty.  A row with neither role nor text holds
no turn and only names its conversation.  Rows without a conversation id form
one conversation.  Turns without number come first, and rows of one number are
ordered by role and text.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SPACE = r"[\x20\x09-\x0D]"
ENDED = r"[.!?]" + SPACE + r"*\z"

START, SYSTEM, USER, PAIR = range(4)
#: (state, initial of the next role) -> state
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}
SOUND = (START, PAIR)
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5
#: Rows searched at a time, and bytes of one conversation's texts held in memory.
RUN_ROWS = 1_000
HELD_BYTES = 32_000_000

LOG = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("turn", pa.int64()), ("initial", pa.string()), ("fault", pa.string())]
    + [("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())]
)


def wanted_role(state: int) -> str:
    return "assistant" if state == USER else "user"


def edits(state: int, initial: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of each edit that uses up a row."""
    yield "D", COSTS["D"], state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if (state, initial) in NEXT:
            yield "K", COSTS["K"] + extra, NEXT[state, initial]
        yield "R", COSTS["R"] + extra, NEXT[state, wanted_role(state)[0]]


@lru_cache(maxsize=20_000)
def lightest(axioms: tuple, rows: tuple, last: bool) -> tuple:
    """The final items after ``rows``: (state, cost, letters, number of the axiom they come from).

    ``axioms`` are (state, cost, order), where ``order`` compares like the
    letters so far; ``rows`` are (initial, fault).  With ``last``, only the
    cheapest item in which the conversation is sound.
    """
    agenda = [(cost, order, 0, state, i) for i, (state, cost, order) in enumerate(axioms)]
    heapq.heapify(agenda)
    final, ends = set(), []
    while agenda and len(ends) < 4:
        cost, letters, row, state, origin = heapq.heappop(agenda)
        if (row, state) in final:
            continue
        final.add((row, state))
        if row == len(rows):
            ends.append((state, cost, letters, origin))
            if last and state in SOUND:
                return (ends[-1],)
        else:
            for letter, price, after in edits(state, *rows[row]):
                heapq.heappush(agenda, (cost + price, letters + letter, row + 1, after, origin))
        heapq.heappush(agenda, (cost + COSTS["I"], letters + "I", row, NEXT[state, wanted_role(state)[0]], origin))
    return tuple(ends)


def shorter_orders(ends: tuple) -> tuple:
    """The ends as axioms whose short ``order`` compares like their letters, also after the same letters are added to all."""
    axioms, base, rank = {}, None, 0
    for state, cost, letters, _ in sorted(ends, key=lambda e: e[2]):
        if base is None or not letters.startswith(base):
            base, rank = letters, rank + 1
        axioms[state] = (state, cost, chr(rank) + letters[len(base) :])
    return tuple(axioms[e[0]] for e in ends)


class Conversation:
    """Rows of one conversation as they arrive, and the live derivations over them."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.axioms = ((START, 0, ""),)
        self.paths = [None]  # for each axiom: (path before, its letters)
        self.held, self.bytes, self.file, self.writer = [], 0, None, None

    def add(self, part: pa.RecordBatch, last: bool) -> None:
        for start in range(0, part.num_rows, RUN_ROWS):
            rows = part.slice(start, RUN_ROWS)
            codes = tuple(zip(rows.column("initial").to_pylist(), rows.column("fault").to_pylist()))
            self._search(codes, last and start + RUN_ROWS >= part.num_rows)
        self.held.append(part)
        self.bytes += part.nbytes
        if self.bytes > HELD_BYTES:
            if self.writer is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, part.schema)
            for waiting in self.held:
                self.writer.write_batch(waiting)
            self.held, self.bytes = [], 0

    def _search(self, codes: tuple, last: bool) -> None:
        ends = lightest(self.axioms, codes, last)
        self.paths = [(self.paths[origin], letters[len(self.axioms[origin][2]) :]) for _, _, letters, origin in ends]
        self.axioms = shorter_orders(ends)

    def letters(self) -> str:
        self._search((), True)
        path, parts = self.paths[0], []
        while path is not None:
            path, part = path
            parts.append(part)
        return "".join(reversed(parts))

    def rows(self) -> Iterator[dict]:
        if self.writer is not None:
            self.writer.close()
            self.file.seek(0)
            for part in pa.ipc.open_stream(self.file):
                yield from part.to_pylist()
            self.file.close()
        for part in self.held:
            yield from part.to_pylist()

    def log(self) -> Iterator[dict]:
        """One row for each edit, in order."""
        rows, state, letters = self.rows(), START, self.letters()
        for step, edit in enumerate(letters, 1):
            if edit == "I":
                row = {"conv_id": self.conv_id, "text": ""}
            else:
                row = next(rows)
            if edit == "D":
                row["role"] = row["text"] = None
            else:
                if edit != "K":
                    row["role"] = wanted_role(state)
                state = NEXT[state, row["role"][0]]
            late = TRUNCATED if edit != "D" and row.get("fault") == "truncated" else 0
            yield {**row, "step": step, "edit": edit, "cost": COSTS[edit] + late}
        if not letters:
            yield {"conv_id": self.conv_id, "step": 0}


def _conversations(parts: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """Complete conversations from rows ordered by conversation."""
    current = None
    for part in parts:
        ids = part.column("conv_id").to_pylist()
        starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
        for start, stop in zip(starts, starts[1:] + [len(ids)]):
            if current is None or current.conv_id != ids[start]:
                if current is not None:
                    yield current
                current = Conversation(ids[start])
            rows = part.slice(start, stop - start)
            rows = rows.slice(rows.column("role").null_count)  # rows that only name the conversation come first
            if rows.num_rows:
                current.add(rows, stop < len(ids))
    if current is not None:
        yield current


def _repair(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for conversation in _conversations(parts):
        for row in conversation.log():
            out.append(row)
            size += len(row.get("text") or "") + 100
            if size > HELD_BYTES // 4:
                yield pa.RecordBatch.from_pylist(out, schema=LOG)
                out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, schema=LOG)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns(conv_id, turn, role, text)``, one row each.

    ``step`` counts them from 1 in a conversation.  ``edit`` is K (keep), R (give
    another role), D (delete) or I (insert); ``role`` and ``text`` are the
    repaired turn's, NULL for a deleted one.  ``turn``, ``initial`` (of the role)
    and ``fault`` (blank, duplicate, truncated or NULL) tell of the turn before
    its repair and are NULL for an inserted one.  A conversation without turns
    gives one row with step 0.  The rows of a conversation stand together, in order.
    """
    named = F.col("role").isNull() & F.col("text").isNull()
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.when(~named, F.coalesce("role", F.lit(""))).alias("role"),
        F.when(~named, F.coalesce("text", F.lit(""))).alias("text"),
    ).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("text").rlike(ENDED), "truncated")
    )
    order = ["conv_id", F.col("role").isNotNull(), F.col("turn").asc_nulls_first(), "role", "text"]
    return (
        rows.withColumn("fault", fault)
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "role", "text")
        .sortWithinPartitions(*order)
        .mapInArrow(_repair, from_arrow_schema(LOG))
    )
