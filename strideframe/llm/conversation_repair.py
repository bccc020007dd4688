"""Repair of damaged conversations at the least cost, planned once for all that end alike.

A conversation's signature has a letter for each row: its role and whether the row
is blank, repeated or cut short. What a repair costs from a row onwards depends
only on the letters that follow, so signatures share an automaton that is built
from their ends: each of its nodes stands for one ending and holds, for every
state of the turn grammar ``(system? (user assistant)+)?``, the least cost and
the first edits of the best repair. Distinct signatures are sorted by their
reversed letters and dealt by ranges; a task then holds only the nodes of the
current signature and goes back to where the next one branches off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideframe.llm.shared import SPACE_BYTES

#: What each edit costs; a row that is cut short adds TRUNCATED_COST unless deleted.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

_SPACE = SPACE_BYTES.decode()
# States of the grammar: nothing yet, or the last role's initial. The role that may always follow:
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_STATES = tuple(_NEXT)
_SALTS = 16


class _Plan(NamedTuple):
    """The best repair from a node and state on: ``edits`` up to the next node, entered in ``state``."""

    cost: int
    edits: str
    rank: int  # place of the next node's plan for ``state`` among that node's plans, by their audits
    state: str


class _Node(NamedTuple):
    plans: dict[str, _Plan]
    ranks: dict[str, int]


def _node(own: dict[str, _Plan]) -> _Node:
    """Add insertions before a row to its own plans and order the states' audits."""
    plans = {}
    for state in _STATES:
        options, at = [], state
        for inserted in range(3):  # a third insertion leads back to an earlier state
            if at in own:
                p = own[at]
                options.append(_Plan(p.cost + EDIT_COSTS["I"] * inserted, "I" * inserted + p.edits, p.rank, p.state))
            at = _NEXT[at]
        plans[state] = min(options)
    order = sorted({p[1:3] for p in plans.values()})
    return _Node(plans, {state: order.index(p[1:3]) for state, p in plans.items()})


#: After the last row: only complete conversations may end.
_END = _node({"": _Plan(0, "", 0, ""), "a": _Plan(0, "", 0, "a")})


def _before(letter: str, following: _Node) -> _Node:
    """The node of a row followed by the rows of another node."""
    own = {}
    initial = letter.lower()
    extra = TRUNCATED_COST if letter.isupper() else 0
    for state in _STATES:
        edits = [("D", state, 0)]
        if initial != "x":
            edits.append(("R", _NEXT[state], extra))
            if initial == _NEXT[state] or (initial == "s" and state == ""):
                edits.append(("K", initial, extra))
        own[state] = min(
            _Plan(EDIT_COSTS[edit] + more + following.plans[then].cost, edit, following.ranks[then], then) for edit, then, more in edits
        )
    return _node(own)


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of each signature; rows come sorted by their reversed signature."""
    path, last = [_END], ""
    for batch in batches:
        costs, audits = [], []
        for ending in batch.column("ending").to_pylist():
            shared = 0
            for a, b in zip(last, ending):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for letter in ending[shared:]:
                path.append(_before(letter, path[-1]))
            last, state, edits = ending, "", []
            costs.append(path[-1].plans[state].cost)
            for node in reversed(path):
                edits.append(node.plans[state].edits)
                state = node.plans[state].state
            audits.append("".join(edits))
        yield pa.record_batch({"ending": batch.column("ending"), "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string())})


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """``ending``, ``cost`` and ``audit`` for each distinct ``ending`` (a reversed signature) of a frame."""
    dealt = signatures.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    return dealt.mapInArrow(_plan_batches, "ending string, cost long, audit string")


_FOUND = T.StructType().add("ending", T.StringType())
for _count in ("blank", "duplicate", "truncated", "illegal", "gaps"):
    _FOUND = _FOUND.add(_count, T.LongType())
_TURNS = T.ArrayType(T.StructType().add("role", T.StringType()).add("text", T.StringType()))


@F.udf(_FOUND, useArrow=True)
def _judged(rows):
    """A conversation's reversed signature and how many faults of each kind it has."""
    seen, letters, turns = set(), [], set()
    illegal, previous = 0, None
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        role, text = row["role"] or "", row["text"] or ""
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        said = text.rstrip(_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        if fault:
            count[fault] += 1
        letters.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        seen.add((role, text))
        previous = initial
        if row["turn"] is not None:
            turns.add(row["turn"])
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return "".join(reversed(letters)), *count.values(), illegal, gaps


@F.udf(_TURNS, useArrow=True)
def _repaired(rows, audit):
    """The turns that are left when an audit's edits are made."""
    state, out, at = "", [], 0
    for edit in audit:
        row = None if edit == "I" else rows[at]
        at += edit != "I"
        if edit == "D":
            continue
        initial = row["role"][:1] if edit == "K" else _NEXT[state]
        out.append((row["role"] if edit == "K" else _ROLES[initial], row["text"] if row else ""))
        state = initial
    return out


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of each conversation of rows ``(conv_id, turn, role, text)`` and repair it.

    Rows stand in the order of ``turn``, nulls first, equal ones by role and text.
    A row's first fault counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text of an earlier row) or ``truncated`` (does not end in ``.``, ``!``
    or ``?``). Edits keep a row (K), give it the role user or assistant (R), delete
    it (D; blank and duplicate rows always are) or insert an empty turn (I). Of all
    ways to end with ``(system? (user assistant)+)?`` the cheapest is taken, of
    equal ones that with the least ``audit``, its edits' letters.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbouring rows whose roles may not follow each
    other), ``cost``, ``audit`` and ``turns``, the repaired ``role`` and ``text``.
    A null text is blank, a null role matches none, rows without ``conv_id`` form
    one conversation, other columns are ignored, and an empty table gives no rows.
    """
    # The id stands in a struct, as a null equals itself there: one shuffle serves the grouping and the last join.
    whole = rows.groupBy(F.struct("conv_id").alias("conv")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    judged = whole.select("conv", _judged("rows").alias("found")).select("conv", "found.*")
    # Many conversations have the same signature: spread them over several keys.
    salted = judged.withColumn("salt", F.pmod(F.xxhash64("conv"), F.lit(_SALTS)).cast("int"))
    plans = plan_repairs(judged).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return (
        whole.join(salted.join(plans, ["ending", "salt"]), "conv")
        .select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", _repaired("rows", "audit").alias("turns"))
    )
