"""Repair of conversations whose turns are missing, empty, repeated, cut off or under a wrong role.

A repaired conversation is empty, or may begin with a system turn and then alternates between user and assistant,
ending with the assistant. The repair is the cheapest list of edits that gives such an order: K keeps a turn, R puts
it under the role due, D deletes it and I inserts an empty turn of the role due. Empty and repeated turns are
deleted; a turn that lacks its last punctuation mark costs extra unless it is deleted. Of equally cheap lists
the first in alphabetical order is taken.

The order is an automaton of four states. Costs from the beginning and costs to the end meet in the middle of a
conversation; the state with the least sum there, by the least list on ties, cuts it into two halves that are
solved alike. So a conversation needs two vectors of four numbers besides its list of edits. A task sees
a few dozen bytes of each turn; texts are joined to their edits afterwards.

Turns are taken by number, those without one first, then by role and a hash of the text. Null roles and texts count as
empty. A turn equal to an earlier one in role and text is a repeat, wherever it is. Turns without a
conv_id belong to no conversation and are left out. An empty table gives no edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3  # costs

NO_FAULT, BLANK, DUPLICATE, CUT = range(4)
FAULTS = ["", "blank", "duplicate", "truncated"]
INITIALS = "sua"
_BEGIN, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = {_BEGIN: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}  # the role after each state
_NEVER = 1 << 60
#: Cost and edits that end a conversation after each state.
_ENDS = [(0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, "")]
_NO_TURN = -(1 << 63)
_WHITE = r"[\x20\x09-\x0D]"

EDITS = ("conv_id {}, step long, edit string, turn long, old_role string, digest binary, fault int, wrong_order boolean, "
         "role string")


def _moves(state: int, initial: int, fault: int) -> Iterator[tuple[int, int, str]]:
    """Next state, cost and edit of every way to treat a turn."""
    yield state, DELETE, "D"
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED if fault == CUT else 0
    yield _DUE[state], REROLE + extra, "R"
    if state == _BEGIN and initial == 0 or initial == _DUE[state] - 1:
        yield initial + 1, extra, "K"


def _steps(initial: int, fault: int) -> list[list[tuple[int, int, str]]]:
    """By state after a turn: the state before, cost and least edits, up to two inserted turns included."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            for after, cost, edit in _moves(state, initial, fault):
                way = cost + inserted * INSERT, "I" * inserted + edit
                best[before, after] = min(best.get((before, after), way), way)
            state = _DUE[state]
    return [[(before, *way) for (before, to), way in best.items() if to == after] for after in range(4)]


#: Steps of each kind of turn: its initial's place in INITIALS (3: another), times four, plus its fault.
_STEPS = [_steps(initial, fault) for initial, fault in product(range(4), range(4))]


def _forward(kinds: bytes, state: int) -> tuple[list[int], list[int]]:
    """Least cost of reaching each state after the turns, and the alphabetical rank of its edits."""
    costs, ranks = [_NEVER] * 4, [0] * 4
    costs[state] = 0
    for kind in kinds:
        ways = [min((costs[before] + cost, ranks[before], edits) for before, cost, edits in steps) for steps in _STEPS[kind]]
        order = sorted(way[1:] for way in ways)
        costs, ranks = [way[0] for way in ways], [order.index(way[1:]) for way in ways]
    return costs, ranks


def _backward(kinds: bytes, state: int) -> list[int]:
    """Least cost from each state before the turns to `state` after them."""
    costs = [_NEVER] * 4
    costs[state] = 0
    for kind in reversed(kinds):
        before = [_NEVER] * 4
        for after, steps in enumerate(_STEPS[kind]):
            for state, cost, _ in steps:
                before[state] = min(before[state], cost + costs[after])
        costs = before
    return costs


def _between(kinds: bytes, first: int, last: int) -> str:
    """The least edits among the cheapest that lead from one state to another over the turns."""
    if len(kinds) == 1:
        return next(edits for before, _, edits in _STEPS[kinds[0]][last] if before == first)
    half = len(kinds) // 2
    costs, ranks = _forward(kinds[:half], first)
    rest = _backward(kinds[half:], last)
    _, _, middle = min((costs[state] + rest[state], ranks[state], state) for state in range(4))
    return _between(kinds[:half], first, middle) + _between(kinds[half:], middle, last)


def cheapest_edits(kinds: bytes) -> tuple[str, str]:
    """The edits of a conversation, and for each the initial of the turn's new role; a space keeps it, - deletes it."""
    if not kinds:
        return "", ""
    costs, ranks = _forward(kinds, _BEGIN)
    _, _, last = min((costs[state] + _ENDS[state][0], ranks[state], state) for state in range(4))
    edits = _between(kinds, _BEGIN, last) + _ENDS[last][1]
    roles, state, turns = [], _BEGIN, iter(kinds)
    for edit in edits:
        kind = 0 if edit == "I" else next(turns)
        if edit == "K":
            state = kind // 4 + 1
        elif edit != "D":
            state = _DUE[state]
        roles.append({"K": " ", "D": "-"}.get(edit) or INITIALS[state - 1])
    return edits, "".join(roles)


_remembered = lru_cache(1 << 16)(cheapest_edits)


def _whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables that end where the sorted column changes; rows of one value are never apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[column][len(batch) - 1]
        if held and held[-1][column][len(held[-1]) - 1] == last:
            held.append(batch)
            continue
        values = batch[column]
        start = len(batch) - 1
        while start and values[start - 1] == last:
            start -= 1
        yield pa.Table.from_batches([*held, batch.slice(0, start)])
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def _edit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches, "conv_id"):
        if not len(rows):
            continue
        kinds = rows["kind"].to_numpy().astype(np.uint8).tobytes()
        starts = np.append(np.flatnonzero(rows["first"].to_numpy()), len(rows)).tolist()
        solved = [(_remembered if b - a < 64 else cheapest_edits)(kinds[a:b])
                  for a, b in zip(starts[:-1], starts[1:], strict=True)]
        edits, roles = (np.array(list("".join(x[i] for x in solved))) for i in (0, 1))
        lengths = np.array([len(edits) for edits, _ in solved])
        inserted = edits == "I"
        of_turn = pa.array(np.cumsum(~inserted) - 1, mask=inserted)  # every other edit takes the next turn
        columns = {name: rows[name].take(of_turn) for name in ("turn", "old_role", "digest", "fault", "wrong_order")}
        new_role = pa.array([None, "assistant", "user"]).take(pa.array(np.searchsorted(["-", "a", "u"], roles) % 3))
        yield from pa.table({
            "conv_id": rows["conv_id"].take(pa.array(np.repeat(starts[:-1], lengths))),
            "step": np.arange(len(edits)) - np.repeat(np.cumsum(lengths) - lengths, lengths),
            "edit": pa.array(edits, pa.string()), **columns,
            "role": pc.if_else(pa.array(roles == " "), columns["old_role"], new_role)}).to_batches()


def _number() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(_NO_TURN))


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def plan_edits(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation, in order of step: what happens to which turn, and the role it gets.

    turns: conv_id, turn, role, text. Of a turn, the edit has its number, old role, hash of the text, fault (a place
    in FAULTS) and whether its role can't follow that of the turn before. Inserted turns have none of these.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", _number().alias("turn"),
        F.coalesce("role", F.lit("")).alias("old_role"), _digest("text").alias("digest"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(rf"[.!?]{_WHITE}*\z")).alias("cut")).repartition("conv_id")
    order = [F.asc("turn"), F.asc("old_role"), F.asc("digest")]
    copy = F.row_number().over(Window.partitionBy("conv_id", "old_role", "digest").orderBy("turn"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(F.col("cut"), CUT).otherwise(NO_FAULT)
    initial = F.substring("old_role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy(*order, "copy"))
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = (rows.withColumn("copy", copy).withColumn("fault", fault).withColumn("before", before)
            .select("conv_id", "turn", "old_role", "digest", "copy", "fault", (place * 4 + F.col("fault")).alias("kind"),
                    F.col("before").isNull().alias("first"),
                    (F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au")).alias("wrong_order"))
            .sortWithinPartitions("conv_id", *order, "copy"))
    return rows.mapInArrow(_edit, EDITS.format(turns.schema["conv_id"].dataType.simpleString()))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """conv_id, step, role and text of the repaired conversations; edits: those of plan_edits for the same turns."""
    key = ["conv_id", "turn", "old_role", "digest"]
    # copies of a turn: one of them stays
    texts = turns.select("conv_id", _number().alias("turn"), F.coalesce("role", F.lit("")).alias("old_role"),
                         _digest("text").alias("digest"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(key)
    kept = edits.where(F.col("role").isNotNull())
    return kept.where("edit <> 'I'").join(texts, key).select("conv_id", "step", "role", "text").unionByName(
        kept.where("edit = 'I'").select("conv_id", "step", "role", F.lit("").alias("text")))


def conversation_report(edits: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by first fault, wrong successions of roles, cost and all edits."""
    turn = F.when(F.col("turn") > _NO_TURN, F.col("turn"))
    costs = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    cost = F.element_at(F.create_map(*[F.lit(x) for pair in costs.items() for x in pair]), F.col("edit"))
    left_cut = F.when((F.col("fault") == CUT) & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    return edits.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == i).alias(name) for i, name in enumerate(FAULTS) if name],
        F.count_if("wrong_order").alias("illegal"), F.sum(cost + left_cut).alias("cost"),
        F.expr("listagg(edit) WITHIN GROUP (ORDER BY step)").alias("audit"))


def _hash_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text")), strict=True):
            if digest is None or conv != conversation:
                if digest is not None:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _named(done, batch.schema)
    if digest is not None:
        yield _named([(conversation, digest.hexdigest())], batch.schema)


def _named(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], schema.field("conv_id").type),
                                       pa.array([x[1] for x in rows], pa.string())], ["conv_id", "sha256"])


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines `role:text`; a task reads its turns one after the other, holding none."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").select(
        "conv_id", "role", "text").mapInArrow(_hash_turns, f"conv_id {kind}, sha256 string")
