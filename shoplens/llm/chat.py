"""Repairs the order of roles in conversations at the least cost, and renders them for training.

Legal chats are an optional system turn, then user and assistant in turn.  A
turn may be merged into the one before it, given another role, or have empty
turns put before it; dynamic programming over the automaton of legal turns
finds the cheapest way.  The costs of a stretch of turns form a small matrix
(state before, state after), so a conversation that spans several tasks is
solved from two matrices a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers
from shoplens.session import checkpoint_root

ROLES = ("system", "user", "assistant")
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 1.0  # NAME: give a role to a turn that has none of the known ones
#: State 0 is the start, state k follows a turn of role k - 1. Empty turns needed before a role, by state; None: impossible.
NEEDED = (
    ((), (), ("user",)),
    (None, (), ("user",)),
    (None, ("assistant",), ()),
    (None, (), ("user",)),
)
STATES = range(4)


def _moves() -> tuple[np.ndarray, dict]:
    """Costs by role, state before and state after, and what the cheapest move does: (action, empty turns)."""
    cost, what = np.full((4, 4, 4), np.inf), {}
    for role in range(4):
        for state in STATES:
            for target in range(3):
                change = 0 if role == target else NAME if role == 3 else RELABEL
                choices = []
                if NEEDED[state][target] is not None:
                    choices.append((INSERT * len(NEEDED[state][target]) + change, "relabel" if change else "keep", NEEDED[state][target]))
                if state == target + 1:
                    choices.append((MERGE + change, "merge", ()))
                if choices:
                    cost[role, state, target + 1], *what[role, state, target + 1] = min(choices)
    return cost, what


COST, MOVE = _moves()


def transfer(roles: list[int]) -> np.ndarray:
    """Least cost of a stretch of turns by state before and state after."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COST[role][None]).min(axis=1)
    return total


def solve(roles: list[int], start: int = 0, end: int | None = None) -> list[int]:
    """The states after each turn on the cheapest way from ``start`` (to ``end``, if given)."""
    total, back = [0.0 if s == start else np.inf for s in STATES], []
    for role in roles:
        ways = [min((total[s] + COST[role, s, t], s) for s in STATES) for t in STATES]
        total = [w[0] for w in ways]
        back.append([w[1] for w in ways])
    state = min(STATES, key=lambda s: (total[s], s)) if end is None else end
    states = []
    for step in reversed(back):
        states.append(state)
        state = step[state]
    return states[::-1]


def render(role: int, text: str, before: int, after: int, last: bool) -> tuple[str, str, float, str]:
    """Role, action, cost and text of a turn; a message is closed where the next begins or the chat ends."""
    action, empty = MOVE[role, before, after]
    name, closing = ROLES[after - 1], "<|im_end|>\n"
    if action == "merge":
        out = "\n" + text
    else:
        out = (closing if before else "") + "".join(f"<|im_start|>{e}\n{closing}" for e in empty) + f"<|im_start|>{name}\n{text}"
    return name, "insert" if empty and action == "keep" else action, float(COST[role, before, after]), out + (closing if last else "")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """The rows of each conversation that follow each other in a task."""
    waiting, key = [], None
    for batch in batches:
        keys = batch.column(0).to_pylist()
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                if waiting and key != keys[start]:
                    yield key, pa.Table.from_batches(waiting)
                    waiting = []
                key = keys[start]
                waiting.append(batch.slice(start, end - start))
                start = end
    if waiting:
        yield key, pa.Table.from_batches(waiting)


def _codes(roles: list[str | None]) -> list[int]:
    return [ROLES.index(r.strip().lower()) if r and r.strip().lower() in ROLES else 3 for r in roles]


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The transfer matrices of a task's first and last conversation."""
    first = last = None
    for key, rows in _stretches(batches):
        last = (key, transfer(_codes(rows["role"].to_pylist())).ravel().tolist())
        first = first or last
    if first:
        rows = [first] if first is last else [first, last]
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"task": pa.array([task] * len(rows), pa.int32()), "place": pa.array(range(len(rows)), pa.int32()), "key": pa.array([repr(k) for k, _ in rows]), "costs": pa.array([c for _, c in rows], pa.list_(pa.float64()))})


def join_ends(ends: list[tuple[int, int, str, list[float]]]) -> dict[tuple[int, int], tuple[int, int | None, bool]]:
    """State before, state after and whether more follows, for each stretch of a conversation in several tasks."""
    fixed: dict[tuple[int, int], tuple[int, int | None, bool]] = {}
    chain: list[tuple[int, int, str, np.ndarray]] = []

    def settle() -> None:
        if len(chain) > 1:
            totals = [np.array([0.0, np.inf, np.inf, np.inf])]
            for *_, costs in chain:
                totals.append((totals[-1][:, None] + costs).min(axis=0))
            state = int(totals[-1].argmin())
            for (task, place, _, costs), total in zip(reversed(chain), reversed(totals[:-1]), strict=True):
                before = int((total + costs[:, state]).argmin())
                fixed[task, place] = (before, state, (task, place) != chain[-1][:2])
                state = before

    for task, place, key, costs in sorted(ends, key=lambda e: e[:2]):
        if chain and (key != chain[-1][2] or task == chain[-1][0]):
            settle()
            chain = []
        chain.append((task, place, key, np.array(costs).reshape(4, 4)))
    settle()
    return fixed


def repair_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: the key, ``turn``, ``piece``, ``role``, ``action``, ``cost`` and ``rendered``.

    A conversation's ``rendered`` texts, joined in the order of ``piece``, are
    the repaired chat.  ``action`` is keep, merge, relabel or insert (of empty
    turns before it).  Null texts are empty, unknown and null roles get a role
    by position; turns with equal numbers follow each other by role and text,
    and rows with a null key form one conversation.
    """
    checkpoint_root(turns.sparkSession)
    prepare_workers(turns.sparkSession)
    columns = [F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")]
    order = ["key", "turn", "role", "text"]
    # Both passes below must see the same rows in the same tasks.
    sorted_ = turns.select(columns).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ends = sorted_.select("key", "role").mapInArrow(_ends, "task int, place int, key string, costs array<double>").collect()
    fixed = join_ends([tuple(r) for r in ends])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        piece, stretches, place = task << 33, _stretches(batches), 0
        ahead = next(stretches, None)
        while ahead:
            (_, rows), ahead = ahead, next(stretches, None)
            at_edge = place == 0 or ahead is None
            start, end, goes_on = fixed.get((task, place), (0, None, False)) if at_edge else (0, None, False)
            roles = _codes(rows["role"].to_pylist())
            states = solve(roles, start, end)
            turns_ = enumerate(zip(roles, rows["text"].to_pylist(), [start, *states], states, strict=False), 1)
            out = [render(r, t or "", before, after, n == len(roles) and not goes_on) for n, (r, t, before, after) in turns_]
            names, actions, costs, texts = zip(*out, strict=True)
            made = pa.Table.from_arrays([rows["key"], rows["turn"], pa.array(range(piece, piece + len(out)), pa.int64()), pa.array(names), pa.array(actions), pa.array(costs), pa.array(texts, pa.string())], ["key", "turn", "piece", "role", "action", "cost", "rendered"])
            yield from made.combine_chunks().to_batches()
            piece, place = piece + len(out), 1

    kinds = {c: turns.schema[c].dataType.simpleString() for c in (key, turn)}
    result = sorted_.mapInArrow(repaired, f"key {kinds[key]}, turn {kinds[turn]}, piece long, role string, action string, cost double, rendered string")
    return result.withColumnsRenamed({"key": key, "turn": turn})
