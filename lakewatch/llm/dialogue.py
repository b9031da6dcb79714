"""Repair of conversations whose turns no longer follow one another.

A sound conversation is one system turn at most, then user and assistant in turn,
ending with the assistant.  A damaged one is brought back there by the cheapest
edits: a turn is kept, given another role or deleted, and missing turns are put in.

After every turn a conversation is in one of four states, so a stretch of turns
is summed up by the least costs from state to state.  The search for the edits
divides and conquers: costs forward from the start and backward from the end meet
in the middle of the conversation, the best state to cross there is fixed, and
both halves are searched in the same way.  That needs memory for the costs of one
place at a time.  Very long conversations lie in several tasks; the states at the
borders are chosen in the same manner, from the costs of each task's stretch.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.tables import fixed
from lakewatch.operators.sizing import broadcast_if_small

#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: States: before the first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
INITIALS = "sua"
#: The state after a turn that is put in or given a new role.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What it takes to end in each state, and the edits for it.
_END_COSTS, _END_EDITS = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")
_NEVER = 1 << 60
#: A turn's kind: its initial's place in ``INITIALS`` (3: another), 4 if it must go, plus 8 if truncated.
OTHER, MUST_GO, CUT = 3, 4, 8


def _choices(kind: int) -> list[tuple[int, int, int, str]]:
    """``(state before, state after, cost, edits)`` of every way to take a turn."""
    ways = [(state, state, DELETE, "D") for state in STATES]
    role, extra = kind % CUT, TRUNCATED if kind >= CUT else 0
    if role == MUST_GO:
        return ways
    for state in STATES:
        for cost, before, edits in ((extra, state, ""), (extra + INSERT, _NEXT[state], "I")):
            ways.append((state, _NEXT[before], cost + REROLE, edits + "R"))
            if role + 1 == _NEXT[before] or (role == 0 and before == START):
                ways.append((state, role + 1, cost, edits + "K"))
    return ways


_WAYS = {kind: _choices(kind) for kind in (*range(5), *range(CUT, CUT + 5))}
_WAYS_FROM = {kind: [[w for w in ways if w[0] == state] for state in STATES] for kind, ways in _WAYS.items()}

#: Cost and order of each state's edits; the order is that of the edit texts.
Crossing = list[tuple[int, int]]


def _ordered(best: list[tuple[int, tuple]]) -> Crossing:
    """Number the best ways into the states by their edit texts."""
    order = {text: i for i, text in enumerate(sorted({text for _, text in best}))}
    return [(cost, order[text]) for cost, text in best]


def _forward(kinds: bytes, crossing: Crossing) -> Crossing:
    """Costs and order after ``kinds``, from those before.

    No edit text is the beginning of another one that takes the same turns, so
    the order of the texts so far decides, and one number stands for each text.
    """
    for kind in kinds:
        best = [(_NEVER, (_NEVER, ""))] * 4
        for before, after, cost, edits in _WAYS[kind]:
            way = (crossing[before][0] + cost, (crossing[before][1], edits))
            if way < best[after]:
                best[after] = way
        crossing = _ordered(best)
    return crossing


def _from(state: int) -> Crossing:
    return [(0, 0) if s == state else (_NEVER, 1) for s in STATES]


def _backward(kinds: bytes, costs: Sequence[int]) -> Sequence[int]:
    """Least costs from each state before ``kinds`` to the end."""
    for kind in reversed(kinds):
        costs = [min(cost + costs[after] for _, after, cost, _ in ways) for ways in _WAYS_FROM[kind]]
    return costs


def edits_between(kinds: bytes, start: int, costs: Sequence[int]) -> tuple[list[str], int]:
    """The cheapest edits of each turn from ``start``, and the state they end in.

    ``costs`` are those of ending in each state.  Of equally cheap edits the least
    text is taken.
    """
    if len(kinds) == 1:
        _, edits, after = min((cost + costs[after], edits, after) for _, after, cost, edits in _WAYS_FROM[kinds[0]][start])
        return [edits], after
    middle = len(kinds) // 2
    left, right = _forward(kinds[:middle], _from(start)), _backward(kinds[middle:], costs)
    _, _, state = min((left[s][0] + right[s], left[s][1], s) for s in STATES)
    first, _ = edits_between(kinds[:middle], start, [0 if s == state else _NEVER for s in STATES])
    second, end = edits_between(kinds[middle:], state, costs)
    return first + second, end


def with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, digest, fault, twin)`` of every turn.

    The first fault that fits: ``blank`` (no character but white space),
    ``duplicate`` (an earlier turn of the conversation has the role and the text),
    ``truncated`` (the last such character is none of ``.!?``).  Where equal turns
    have one number too, ``twin`` is set and all but the first of them are duplicates.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text"), 256)))
    key = ["conv_id", "role", "digest"]
    repeated = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("turn").alias("first_turn"),
                                       F.bool_or(F.col("turn").isNull()).alias("in_front"))
                .where("n > 1").select(*(F.col(c).alias(f"same_{c}") for c in key), "first_turn", "in_front"))
    same = F.lit(True)
    for column in key:
        same = same & F.col(column).eqNullSafe(F.col(f"same_{column}"))
    turn = F.col("turn")
    earlier = turn.isNotNull() & (F.col("in_front") | (turn > F.col("first_turn")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.join(broadcast_if_small(repeated), same, "left").select(
        "conv_id", "turn", "role", "text", "digest", fault.alias("fault"),
        F.when(F.col("in_front").isNotNull() & ~earlier, F.concat("digest", F.col("role").cast("binary"))).alias("twin"))


def _kind(fault: Column, initial: Column) -> Column:
    """A turn's kind as one number."""
    role = F.lit(OTHER)
    for i, letter in enumerate(INITIALS):
        role = F.when(initial == letter, i).otherwise(role)
    return (F.when(fault.isin("blank", "duplicate"), MUST_GO)
            .otherwise(role + F.when(fault == "truncated", CUT).otherwise(0))).cast("int")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bytes]]:
    """Id and kinds of turns of each conversation, in the order of the rows."""
    kinds, current, before = bytearray(), None, None
    for batch in batches:
        for conversation, kind, twin in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "twin")), strict=True):
            if kinds and conversation != current:
                yield current, bytes(kinds)
                kinds, before = bytearray(), None
            current = conversation
            kinds.append(MUST_GO if twin is not None and twin == before else kind)
            before = twin
    if kinds:
        yield current, bytes(kinds)


def _border_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs from state to state of a task's first and last conversation.

    Only these can go on in another task.
    """
    seen = None

    def noted() -> Iterator[pa.RecordBatch]:
        nonlocal seen
        for batch in batches:
            seen = batch.slice(0, 1)
            yield batch

    stretches: list[tuple[bool, object, bytes]] = []
    for conversation, kinds in _conversations(noted()):
        stretches[1:] = [(bool(stretches), conversation, kinds)]
    for last, conversation, kinds in stretches:
        ways = [way for state in STATES for way in _forward(kinds, _from(state))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation], seen.column("conv_id").type), seen.column("part"), pa.array([last]), pa.array([[cost for cost, _ in ways]], pa.list_(pa.int64())),
             pa.array([[order for _, order in ways]], pa.list_(pa.int64()))],
            names=["conv_id", "part", "last", "costs", "orders"])


def _border_states(stretches: pd.DataFrame) -> pd.DataFrame:
    """The states in which the cheapest edits enter and leave each stretch of a conversation."""
    stretches = stretches.sort_values(["part", "last"])
    crossing, origins = _from(START), []
    for costs, orders in zip(stretches["costs"], stretches["orders"], strict=True):
        ways = [min((crossing[p][0] + int(costs[4 * p + q]), (crossing[p][1], int(orders[4 * p + q])), p) for p in STATES)
                for q in STATES]
        origins.append([origin for _, _, origin in ways])
        crossing = _ordered([way[:2] for way in ways])
    state = min(STATES, key=lambda s: (crossing[s][0] + _END_COSTS[s], crossing[s][1]))
    borders = []
    for origin in reversed(origins):
        borders.append((origin[state], state))
        state = origin[state]
    enter, leave = zip(*reversed(borders), strict=True)
    final = np.arange(len(stretches)) == len(stretches) - 1
    return stretches[["part", "last"]].assign(enter=enter, leave=leave, final=final)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's edits and the roles of the turns that they leave."""
    waiting: deque[pa.RecordBatch] = deque()
    solved: list[tuple[int, str, list[str | None]]] = []

    def arriving() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting.append(batch)
            yield batch

    def solve(kinds: bytes, border: dict | None) -> None:
        state, final = (border["enter"], border["final"]) if border else (START, True)
        costs = _END_COSTS if final else [0 if s == border["leave"] else _NEVER for s in STATES]
        edits, end = edits_between(kinds, state, costs)
        if final:
            edits[-1] += _END_EDITS[end]
        for kind, letters in zip(kinds, edits, strict=True):
            roles: list[str | None] = []
            for letter in letters.replace("D", ""):
                state = kind % CUT + 1 if letter == "K" else _NEXT[state]
                roles.append(None if letter == "K" else ROLES[state])
            solved.append((kind, letters, roles))

    def finished() -> Iterator[pa.RecordBatch]:
        while waiting and waiting[0].num_rows <= len(solved):
            batch = waiting.popleft()
            rows, solved[:batch.num_rows] = solved[:batch.num_rows], []
            faults = ["duplicate" if kind == MUST_GO and fault != "blank" else fault
                      for (kind, *_), fault in zip(rows, batch.column("fault").to_pylist(), strict=True)]
            roles = [[role or own for role in new] for (*_, new), own in zip(rows, batch.column("role").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEPT), pa.array(faults, pa.string()),
                 pa.array([edits for _, edits, _ in rows], pa.string()), pa.array(roles, pa.list_(pa.string()))],
                names=[*KEPT, "fault", "edits", "roles"])

    held, borders = None, {}
    for i, (_, kinds) in enumerate(_conversations(arriving())):
        if held is None:
            borders = {b["last"]: b for b in next(b for b in waiting if b.num_rows).column("borders")[0].as_py()}
        else:
            solve(held, borders[False] if i == 1 else None)
            yield from finished()
        held, last = kinds, i > 0
    if held is not None:
        solve(held, borders[last])
        yield from finished()


KEPT = ("conv_id", "part", "place", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its ``fault`` and the ``edits`` that repair its conversation.

    ``edits`` holds the initials of Keep, Rerole, Delete and Insert; ``roles`` are the
    roles of the turns that these leave, of which only a kept or reroled one has the
    ``text``.  ``part`` and ``place`` give the order of the turns in a conversation:
    by ``turn``, NULL first, and equal numbers by role and a hash of the text.

    Rows with a NULL ``conv_id`` are one conversation.  A NULL role or text counts as a
    single blank.  Other columns are ignored; an empty table gives an empty result.
    """
    order = ["conv_id", "turn", "role", "digest"]
    ordered = fixed(with_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
        "turn", "role", "text", "fault", "twin", _kind(F.col("fault"), F.substring("role", 1, 1)).alias("kind")))
    types = {f.name: f.dataType.simpleString() for f in ordered.schema.fields}
    stretches = ordered.select("conv_id", "part", "twin", "kind").mapInArrow(
        _border_costs, f"conv_id {types['conv_id']}, part int, last boolean, costs array<long>, orders array<long>")
    borders = (stretches.groupBy("conv_id")
               .applyInPandas(_border_states, "part int, last boolean, enter int, leave int, final boolean")
               .groupBy("part").agg(F.collect_list(F.struct("last", "enter", "leave", "final")).alias("borders")))
    # One row a task: the first and the last conversation in it.
    return ordered.join(F.broadcast(borders), "part").mapInArrow(
        _repair, ", ".join(f"{c} {types[c]}" for c in KEPT) + ", fault string, edits string, roles array<string>")


def repaired_turns(steps: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``(conv_id, part, place, nth, role, text)``.

    ``part``, ``place`` and ``nth`` give their order.
    """
    letter = F.substring(F.replace("edits", F.lit("D"), F.lit("")), F.col("nth") + 1, F.lit(1))
    return (steps.select("conv_id", "part", "place", "text", "edits", F.posexplode("roles").alias("nth", "new_role"))
            .select("conv_id", "part", "place", "nth", F.col("new_role").alias("role"),
                    F.when(letter == "I", "").otherwise(F.col("text")).alias("text")))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its turns, which come in order."""
    current, report = None, None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if report is None or row["conv_id"] != current:
                if report:
                    rows.append(report.row(current))
                current, report = row["conv_id"], _Report()
            report.add(**row)
        if rows:
            yield _batch(rows, batch.schema.field("conv_id").type)
    if report:
        yield _batch([report.row(current)], batch.schema.field("conv_id").type)


class _Report:
    """Running figures of one conversation; texts go into the hash and are not kept."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.gaps = self.illegal = self.cost = 0
        self.turn = self.initial = None
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, conv_id: object, turn: int | None, role: str, text: str, fault: str | None, edits: str,
            roles: list[str], **_) -> None:
        if self.turn is not None and turn != self.turn:
            self.gaps += turn - self.turn - 1
        if self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.turn, self.initial = turn, role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += (sum(EDIT_COSTS[letter] for letter in edits)
                      + (TRUNCATED if fault == "truncated" and "D" not in edits else 0))
        self.audit.append(edits)
        for letter, new in zip(edits.replace("D", ""), roles, strict=True):
            self.digest.update(f"{'' if self.empty else chr(10)}{new}:{'' if letter == 'I' else text}".encode(errors="surrogatepass"))
            self.empty = False

    def row(self, conv_id: object) -> tuple:
        return (conv_id, self.gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


EDIT_COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=["conv_id", *COUNTS, "audit", "repaired_sha256"])


def repair_report(steps: DataFrame) -> DataFrame:
    """One row a conversation: missing turn numbers, faults, costs, edits and a hash.

    ``repaired_sha256`` is that of the repaired conversation's ``role:text`` lines.
    A hash takes its text in order, so the turns of a conversation pass through one
    task; they are read in turn and not kept.
    """
    kind = dict(steps.dtypes)["conv_id"]
    return (steps.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
            .mapInArrow(_reports, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"))
