"""Conversations brought back to a system turn, if any, and then user and assistant in turn.

Each turn is a symbol: its role, and whether it must go (blank or said before)
or is cut off.  Equal symbols in a row are one run.  A row of a symbol changes
the least cost to finish from each state of the conversation by a min-plus
matrix, and a run of n rows by its n-th power, which is put together from
cached powers of two.  Edits are then read off from the start; long runs are
halved, and halves that look alike are solved once.

Turns are sorted by conversation and read as a stream, first without their
text to find the edits, then with it to apply them, so that a conversation of
any length needs about a byte of memory a turn.  A conversation is read by one
task, since every edit depends on those before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5
"""What a cut-off turn costs more if it stays."""
NEVER = 1 << 60

# States: nothing yet, after the system, after the user, after the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SPOKEN = (USER, USER, ASSISTANT, USER)
"""The state after a turn that is made to fit."""
END = (0, NEVER, NEVER, 0)
STATES = range(4)

Costs = tuple[int, int, int, int]


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, state after) for a row of this symbol: its role's initial, and a fault (x: must go, t: cut off)."""
    role, fault = symbol[:-1], symbol[-1]
    yield DELETE, COST[DELETE], state
    if fault != "x":
        extra = CUT_OFF if fault == "t" else 0
        if (state, role) in NEXT:
            yield KEEP, COST[KEEP] + extra, NEXT[state, role]
        yield REROLE, COST[REROLE] + extra, SPOKEN[state]


def with_inserts(after: Costs) -> Costs:
    """Least cost to finish from each state if turns may first be put in; two always lead back to the same state."""
    once = tuple(min(after[s], COST[INSERT] + after[SPOKEN[s]]) for s in STATES)
    return tuple(min(once[s], COST[INSERT] + once[SPOKEN[s]]) for s in STATES)


@lru_cache(1 << 12)
def power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least cost from state to state over 2**exponent rows of a symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in STATES) for t in STATES) for s in STATES)
    columns = []
    for target in STATES:
        direct = tuple(min((cost for _, cost, after in _choices(symbol, s) if after == target), default=NEVER) for s in STATES)
        columns.append(with_inserts(direct))
    return tuple(zip(*columns))


@lru_cache(1 << 14)
def before_run(symbol: str, length: int, after: Costs) -> Costs:
    """Least cost to finish before a run, from that after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(step[t] + after[t] for t in STATES) for step in power(symbol, exponent))
    return after


@lru_cache(1 << 14)
def unrolled(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The least of the cheapest edit texts for a run, and the state it leads to.  ``after`` has 0 as its least cost."""
    if length > 1:
        first = 1 << (length - 1).bit_length() - 1
        edits, state = unrolled(symbol, first, state, _relative(before_run(symbol, length - first, after)))
        more, state = unrolled(symbol, length - first, state, after)
        return edits + more, state
    edits, here = "", with_inserts(tuple(min(cost + after[t] for _, cost, t in _choices(symbol, s)) for s in STATES))
    while True:
        options = [(edit, t) for edit, cost, t in _choices(symbol, state) if cost + after[t] == here[state]]
        if COST[INSERT] + here[SPOKEN[state]] == here[state]:
            options.append((INSERT, SPOKEN[state]))
        edit, state = min(options)
        edits += edit
        if edit != INSERT:
            return edits, state


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(min(cost - least, NEVER) for cost in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits that bring runs of (symbol, length) in order; of equally cheap texts of edits the least."""
    costs = [with_inserts(END)]
    for symbol, length in reversed(runs):
        costs.append(before_run(symbol, length, costs[-1]))
    total, state, edits = costs.pop()[NOTHING], NOTHING, []
    for symbol, length in runs:
        some, state = unrolled(symbol, length, state, _relative(costs.pop()))
        edits.append(some)
    while END[state]:
        edits.append(INSERT)
        state = SPOKEN[state]
    return total, "".join(edits)


_WHITE = " \t\n\x0b\f\r"
_ORDER = ["conversation", "turn", "role", "text", "again"]
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def with_faults(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conversation, turn, role, text, again, fault): a turn's first fault is blank, duplicate, truncated or null."""
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).cast("string").alias("role"), F.col(text_col).alias("text"))
    said = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_WHITE))
    return rows.withColumn("again", F.row_number().over(said)).withColumn(
        "fault", F.when(text == "", "blank").when(F.col("again") > 1, "duplicate").when(~F.substring(text, -1, 1).isin(*".!?"), "truncated"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conversation").sortWithinPartitions("conversation", *first, *_ORDER[1:])


def _report(rows: Iterator[tuple]) -> tuple:
    """The counts and edits of one conversation from its (turn, role, fault) in order."""
    runs: list[list] = []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    low = high = before = None
    numbers = illegal = 0
    for turn, role, fault in rows:
        initial = (role or " ")[:1]
        faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        if turn is not None and turn != high:
            low, high, numbers = turn if low is None else low, turn, numbers + 1
        symbol = initial + {None: ".", "truncated": "t"}.get(fault, "x")
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    gaps = 0 if low is None else high - low + 1 - numbers
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(runs)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def repaired(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation, and the conversations with the cheapest edits applied.

    The first table has (conversation, gaps, blank, duplicate, truncated,
    illegal, cost, audit), where ``audit`` has a letter for each edit in order:
    keep, rerole, delete or insert.  The second has (conversation, place, role,
    text, sha256) for each turn that stays or is put in; ``sha256`` covers the
    lines "role:text" from the conversation's start up to this turn.

    Turns are read by their number, those without one first, ties by role and
    text.  A null text is blank; a role other than system, user and assistant,
    or null, must change.  Rows that repeat a turn are duplicates.  Rows without
    a conversation id form a conversation of their own.  A conversation of which
    nothing stays is in the first table only.
    """
    rows = saved(with_faults(turns, id_col, turn_col, role_col, text_col), "turns")
    id_type = dict(rows.dtypes)["conversation"]
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    texts = pa.string()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conversation, *_report(row[1:] for row in own)) for conversation, own in groupby(_rows(batches), lambda row: row[0]))
        names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return _batches(found, pa.schema(list(zip(names, [arrow_id, *[pa.int64()] * 6, texts]))))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = zip(["conversation", "place", "role", "text", "sha256"], [arrow_id, pa.int64(), texts, texts, texts])
        return _batches(edited(_rows(batches)), pa.schema(list(names)))

    report = saved(_in_order(rows).select("conversation", "turn", "role", "fault").mapInArrow(
        judge, f"conversation {id_type}, {_REPORT}"), "edits")
    both = rows.select(*_ORDER, F.lit(None).cast("string").alias("audit")).unionByName(
        report.select("conversation", "audit"), allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    return report, _in_order(both, "is_turn").select("conversation", "role", "text", "audit").mapInArrow(
        edit, f"conversation {id_type}, place long, role string, text string, sha256 string")


def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that stay; each conversation's rows (conversation, role, text, edits) begin with its edits."""
    for conversation, own in groupby(rows, lambda row: row[0]):
        state, place, so_far = NOTHING, 0, sha256()
        for letter in next(own)[3]:
            _, role, text, _ = next(own) if letter != INSERT else (None, None, "", None)
            if letter == DELETE:
                continue
            state = NEXT[state, role[:1]] if letter == KEEP else SPOKEN[state]
            role = role if letter == KEEP else "assistant" if state == ASSISTANT else "user"
            so_far.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, place, role, text, so_far.hexdigest()
            place += 1
