"""Repairing the turns of conversations by generalised LR parsing.

A conversation may open with a system turn; then user and assistant alternate,
ending with the assistant. The parser reads the turns as they are and follows
every way to keep, delete or rerole a turn or to insert one. Ways whose stacks
end in the same state share what lies below and are merged: only the cheapest
goes on.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# dialogue: nothing, or closed
# closed:   open assistant
# open:     user, or system user, or closed user
SHIFT = {(0, "s"): 1, (0, "u"): 4, (1, "u"): 5, (2, "a"): 6, (3, "u"): 5}
# After these states: how many states to take off the stack, and what they amount to.
REDUCE = {4: (1, "open"), 5: (2, "open"), 6: (2, "closed")}
GOTO = {(0, "open"): 2, (0, "closed"): 3}
COMPLETE = (0, 3)

SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}


class Costs(NamedTuple):
    """What each edit costs; ``truncated`` is added for a turn that is left in though it breaks off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Way(NamedTuple):
    """One way to read the turns so far. ``stack`` is a state and the stack below it."""

    cost: int
    audit: str
    stack: tuple


def push(stack: tuple, role: str) -> tuple | None:
    """The stack after one more turn, None where the grammar has none."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        count, name = REDUCE[stack[0]]
        for _ in range(count):
            stack = stack[1]
        stack = (GOTO[stack[0], name], stack)
    return stack


def _merged(ways: Iterable[Way]) -> dict[int, Way]:
    """The cheapest way for each top of the stack, ties to the least audit.

    In this grammar the top settles all that lies below, so nothing is lost.
    """
    best: dict[int, Way] = {}
    for way in ways:
        top = way.stack[0]
        if top not in best or way[:2] < best[top][:2]:
            best[top] = way
    return best


def _with_inserts(ways: dict[int, Way], cost: int) -> dict[int, Way]:
    """Also the ways that insert turns here; two inserts lead back to where they began."""
    for _ in ROLES:
        new = [Way(w.cost + cost, w.audit + "I", stack) for w in ways.values() for r in ROLES
               if (stack := push(w.stack, r))]
        ways = _merged([*ways.values(), *new])
    return ways


def cheapest_edits(turns: Iterable[tuple[str, str]], costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and audit (K, R, D and I in order) of the cheapest repair of turns given as (role initial, fault)."""
    settled: list[str] = []
    ways = {0: Way(0, "", (0, None))}
    for role, fault in turns:
        new = []
        for cost, audit, stack in _with_inserts(ways, costs.insert).values():
            new.append(Way(cost + costs.delete, audit + "D", stack))
            if fault in ("blank", "duplicate"):
                continue
            left = cost + (costs.truncated if fault == "truncated" else 0)
            for edit, to, price in (("K", role, 0), *(("R", r, costs.rerole) for r in ROLES)):
                if after := push(stack, to):
                    new.append(Way(left + price, audit + edit, after))
        ways = _merged(new)
        # What all ways have in common is settled, so the audits compared stay short.
        common = len(os.path.commonprefix([w.audit for w in ways.values()]))
        if common:
            settled.append(next(iter(ways.values())).audit[:common])
            ways = {top: w._replace(audit=w.audit[common:]) for top, w in ways.items()}
    last = min(w[:2] for top, w in _with_inserts(ways, costs.insert).items() if top in COMPLETE)
    return last[0], "".join(settled) + last[1]


def edited(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) after the edits of an audit."""
    rows, before = iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if before == "u" else "u"]
        before = role[:1]
        yield role, text


def faults(turns: list[tuple[str, str]]) -> Iterator[str]:
    """The first fault of each turn: blank, duplicate, truncated, or none."""
    seen = set()
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        yield "blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else ""
        seen.add(turn)


def _repaired(conversation, numbers: list[int | None], turns: list[tuple[str, str]], costs: Costs) -> dict:
    found = list(faults(turns))
    roles = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(zip(roles, found), costs)
    known = {n for n in numbers if n is not None}
    return {"conv_id": conversation, "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in edited(turns, audit)]}


def repair_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and the repaired turns.

    Turns are read by number, nulls first, then by role and text. Returns the id
    with gaps (missing turn numbers), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbouring roles that may not follow each
    other), cost, audit (the edits' initials: Keep, Rerole, Delete, Insert) and
    turns (role, text). Blank turns and repeats are always deleted.

    A null role or text counts as empty; rows with a null id are one
    conversation; a repeated row is a duplicate turn. An empty table gives no
    rows, other columns are left out. Turns are sorted by Spark and read as a
    stream; one conversation, which becomes one row, is in memory at a time.
    """
    ordered = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, turns array<struct<role:string,text:string>>"

    def repair(batches):
        current, numbers, held, types = None, [], [], None
        for batch in batches:
            done = []
            types = types or pa.schema([
                ("conv_id", batch.schema.field(0).type), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
            for conversation, number, *said in zip(*(c.to_pylist() for c in batch.columns)):
                if held and conversation != current:
                    done.append(_repaired(current, numbers, held, costs))
                    numbers, held = [], []
                current = conversation
                numbers.append(number)
                held.append(tuple(said))
            if done:
                yield pa.RecordBatch.from_pylist(done, types)
        if held:
            yield pa.RecordBatch.from_pylist([_repaired(current, numbers, held, costs)], types)

    return ordered.mapInArrow(repair, schema).withColumnRenamed("conv_id", conv_id)
