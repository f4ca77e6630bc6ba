"""Conversations with missing, repeated or broken turns, and the cheapest edits that mend them.

A sound conversation may start with a system turn, and then user and assistant
take turns until the assistant has the last word. Turns are kept (free), given
another role, deleted, or put in empty where one is missing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What it costs to leave a turn in that breaks off.
TRUNCATED = 3
#: Where a conversation stands: nothing yet, or the role that spoke last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Who speaks next, if not the system.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Kinds of turns: one that must go, then for each role and any other one that is whole and one that breaks off.
SYMBOLS = 9
#: Turns looked up at once.
BLOCK = 4
_SPACE = " \t\n\x0b\x0c\r"
_MARKED = ("conv_id bigint, turn bigint, role string, text string, copy int, fault string, symbol smallint, "
           "behind smallint")
_EDITS = ("conv_id bigint, turn bigint, fault string, was string, edit string, role string, text string")
_REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")
Costs = tuple[int, ...]


def _with_inserts(costs: Costs) -> Costs:
    """The least costs if missing turns may be put in first."""
    for _ in STATES:
        costs = tuple(min(c, COST[INSERT] + costs[NEXT[s]]) for s, c in enumerate(costs))
    return costs


def _choices(symbol: int, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """(edit, next state, cost from here on) of all that can be done with a turn itself."""
    yield DELETE, state, COST[DELETE] + after[state]
    if symbol:
        role, extra = (symbol + 1) // 2, TRUNCATED * ((symbol + 1) % 2)
        if role == NEXT[state] or role == SYSTEM and state == START:
            yield KEEP, role, COST[KEEP] + extra + after[role]
        yield REROLE, NEXT[state], COST[REROLE] + extra + after[NEXT[state]]


def _before(symbol: int, after: Costs) -> Costs:
    """Costs per state with one more turn ahead."""
    return _with_inserts(tuple(min(cost for *_, cost in _choices(symbol, s, after)) for s in STATES))


class Tables(NamedTuple):
    """Least costs to mend the rest of a conversation, for each state it may be in.

    Less their minimum these costs take few values, which are numbered. So what any block
    of ``BLOCK`` turns does to them is looked up: ``block`` has the number before each
    block and ``within`` those behind each of its turns. ``edits`` has what to do with a
    turn, by the number behind it, its kind and the state before it.
    """

    end: int
    step: np.ndarray
    block: np.ndarray
    within: np.ndarray
    edits: list[list[list[tuple[str, int]]]]


@lru_cache(maxsize=1)
def tables() -> Tables:
    """Precompute the transitions of all blocks."""
    far = COST[DELETE] * 10
    start = _with_inserts((0, far, far, 0))
    numbers, vectors, step = {start: 0}, [start], []
    for after in vectors:
        row = []
        for symbol in range(SYMBOLS):
            costs = _before(symbol, after)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            row.append(numbers[costs])
        step.append(row)
    steps = np.array(step, np.int16)
    symbols = np.indices((SYMBOLS,) * BLOCK).reshape(BLOCK, -1)
    now = np.repeat(np.arange(len(vectors), dtype=np.int16)[:, None], symbols.shape[1], axis=1)
    within = np.zeros((*now.shape, BLOCK), np.int16)
    for place in range(BLOCK):  # a block is given from its last turn to its first
        within[..., place] = now
        now = steps[now, symbols[place]]
    return Tables(0, steps, now, within, [[[_edit(v, symbol, s) for s in STATES] for symbol in range(SYMBOLS)]
                                          for v in vectors])


def _edit(after: Costs, symbol: int, state: int) -> tuple[str, int]:
    """The cheapest edits up to and including one turn, and the state they lead to. Of
    equally cheap ones the first by letter is taken, at each step."""
    costs, letters = _before(symbol, after), ""
    while True:
        options = [*_choices(symbol, state, after), (INSERT, NEXT[state], COST[INSERT] + costs[NEXT[state]])]
        edit, following, _ = min(o for o in options if o[2] == costs[state])
        letters, state = letters + edit, following
        if edit != INSERT:
            return letters, state


def _costs_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``behind`` to turns that come from each conversation's last to its first:
    the number of the costs behind each one."""
    table = tables()
    powers = SYMBOLS ** np.arange(BLOCK)[::-1]
    conversation, now = None, table.end
    for batch in batches:
        ids, symbols = batch["conv_id"].fill_null(-(1 << 63)).to_numpy(), batch["symbol"].to_numpy()
        behind = np.zeros(len(ids), np.int16)
        edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for first, last in zip(edges, edges[1:], strict=False):
            if first == last:
                continue
            if ids[first] != conversation:
                conversation, now = ids[first], table.end
            whole = last - (last - first) % BLOCK
            for at, code in zip(range(first, whole, BLOCK),
                                (symbols[first:whole].reshape(-1, BLOCK) @ powers).tolist(), strict=True):
                behind[at:at + BLOCK] = table.within[now, code]
                now = table.block[now, code]
            for at in range(whole, last):
                behind[at] = now
                now = table.step[now, symbols[at]]
        yield batch.append_column("behind", pa.array(behind))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to do with each turn, in order. Rows of ``_EDITS``."""
    edits, names = tables().edits, ["conv_id", "turn", "fault", "role", "text", "symbol", "behind"]
    conversation, state = None, START

    def inserted(rows: list, letters: int) -> None:
        nonlocal state
        for _ in range(letters):
            state = NEXT[state]
            rows.append((conversation, None, None, None, INSERT, ROLE[state], ""))

    def missing_end(rows: list) -> None:
        inserted(rows, {SYSTEM: 2, USER: 1}.get(state, 0))

    def batch_of(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=[c.split()[0] for c in _EDITS.split(", ")])

    for batch in batches:
        rows: list[tuple] = []
        for conv, turn, fault, role, text, symbol, behind in zip(
                *(batch[n].to_pylist() for n in names), strict=True):
            if conv != conversation:
                missing_end(rows)
                conversation, state = conv, START
            letters, following = edits[behind][symbol][state]
            inserted(rows, len(letters) - 1)
            edit, state = letters[-1], following
            kept = None if edit == DELETE else role if edit == KEEP else ROLE[state]
            rows.append((conv, turn, fault, role, edit, kept, text))
        yield batch_of(rows)
    rows = []
    missing_end(rows)
    yield batch_of(rows)


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, fault, was, edit, role, text): the cheapest edits that make each conversation sound.

    ``turns`` has conv_id, turn, role and text; other columns are dropped. Rows
    come in the order of each conversation, whole conversations to a partition. ``edit``
    is K (kept), R (role changed), D (deleted; role is null) or I (put in; turn and was are null). ``fault`` is the
    first that holds of blank, duplicate (same role and text as an earlier turn) and
    truncated (no full stop, exclamation or question mark at the end). The first two
    are deleted. Null roles and texts count as one space, turns without a number come first, and
    turns with the same number are ordered by role and text. Rows without a conv_id form one
    conversation. No turns give no rows.

    Turns are read twice, in order, and only the state between two of them is held: from last to first for
    the costs behind each, then from first to last to choose. So a conversation of any length needs little memory.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    role = (F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER)
            .when(F.startswith("role", F.lit("a")), ASSISTANT).otherwise(ASSISTANT + 1))
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~last.isin(*".!?"), "truncated"))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        2 * role - F.when(F.col("fault").isNull(), 1).otherwise(0))
    marked = (rows.repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
              .select("conv_id", "turn", "role", "text", "copy", "fault", symbol.cast("smallint").alias("symbol")))
    order = ["conv_id", "turn", "role", "text", "copy"]
    behind = marked.sortWithinPartitions(*(F.desc(c) for c in order)).mapInArrow(
        _costs_behind, _MARKED)
    return behind.sortWithinPartitions(*order).mapInArrow(_edited, _EDITS)


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``_REPORT`` per conversation, from its edits in order."""
    names = [c.split()[0] for c in _REPORT.split(", ")]
    conversation, report = None, None

    def fresh() -> dict:
        return {"turns": [None, None, 0], "faults": {"blank": 0, "duplicate": 0, "truncated": 0}, "illegal": 0, "cost": 0,
                "audit": [], "was": None, "sha": hashlib.sha256(), "gap": b""}

    def finished() -> tuple:
        first, last, distinct = report["turns"]
        return (conversation, last - first + 1 - distinct if distinct else 0, *report["faults"].values(),
                report["illegal"], report["cost"], "".join(report["audit"]), report["sha"].hexdigest())

    def batch_of(rows: list) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        rows = []
        for conv, turn, fault, was, edit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report is None or conv != conversation:
                if report is not None:
                    rows.append(finished())
                conversation, report = conv, fresh()
            report["audit"].append(edit)
            report["cost"] += COST[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            if fault:
                report["faults"][fault] += 1
            if turn is not None:
                first, last, distinct = report["turns"]
                report["turns"] = [turn if first is None else first, turn, distinct + (turn != last)]
            if was is not None:
                if report["was"] is not None:
                    report["illegal"] += report["was"] + was[:1] not in ("su", "ua", "au")
                report["was"] = was[:1]
            if role is not None:
                report["sha"].update(report["gap"] + f"{role}:{text}".encode())
                report["gap"] = b"\n"
        yield batch_of(rows)
    yield batch_of([finished()] if report is not None else [])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, what mending it costs and a digest of the result.

    gaps counts turn numbers missing between the least and the greatest; blank, duplicate and truncated
    count turns by their fault; illegal counts neighbours whose roles may not follow each other. audit has the letters of all
    edits, see ``repair``; repaired_sha256 is that of the mended turns as lines of role:text.

    A digest is computed from its first byte to its last, so one task reads each conversation. It does so turn by
    turn and holds none of the texts.
    """
    return repair(turns).mapInArrow(_reported, _REPORT)
