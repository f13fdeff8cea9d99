"""Repair the structure of damaged conversations with the cheapest edits.

A whole conversation has an optional system turn and then pairs of a user and an
assistant turn. Four edits lead there: K keeps a turn, R gives it the role user
or assistant, D deletes it and I inserts an empty turn. Among equally cheap edits
the first in alphabetical order are taken.

The least cost from each turn to the end depends on four states only. These
costs are worked out backwards but stored for every k-th turn alone, k being the
square root of the number of turns; walking forwards, each block between two such
checkpoints is worked out again. Turns are streamed through a task in order: it
holds one byte for each turn of the present conversation and no text.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: Added for each turn that stays although its text is cut off.
CUT_OFF = 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEEDED = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
#: Cost from each state once no turn is left; a conversation may end empty or after an assistant turn.
END = (0, 2 * INSERT, INSERT, 0)
#: What a turn looks like to the search: role s, u, a or another, and whether it is whole, cut off or must go.
INITIALS, CONDITIONS = "sua-", ("whole", "cut off", "must go")


def turn_code(role: str, fault: str | None) -> int:
    """One byte for a turn, from its role's initial and its fault."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else "-"
    condition = 2 if fault in ("blank", "duplicate") else 1 if fault == "truncated" else 0
    return 3 * INITIALS.index(initial) + condition


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done with a turn."""
    initial, condition = INITIALS[code // 3], CONDITIONS[code % 3]
    moves = [("D", DELETE, state)]
    if condition != "must go":
        extra = CUT_OFF if condition == "cut off" else 0
        if (state, initial) in NEXT:
            moves.append(("K", KEEP + extra, NEXT[state, initial]))
        moves.append(("R", REROLE + extra, NEXT[state, NEEDED[state][0]]))
    return moves


@lru_cache(maxsize=None)
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _moves(code, state)) for state in range(4)]
    for _ in range(2):  # more than two turns in a row are never worth inserting
        costs = [min(costs[state], INSERT + costs[NEXT[state, NEEDED[state][0]]]) for state in range(4)]
    return tuple(costs)


@lru_cache(maxsize=None)
def _lowered(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The costs less the least of them, and that least one: few different vectors remain."""
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=None)
def _edits(code: int, after: tuple[int, ...], states: frozenset[int]) -> tuple[str, frozenset[int]]:
    """Alphabetically first of the cheapest edits up to and with one turn, and the states that they may lead to."""
    before, edits = _before(code, after), ""
    while not edits or edits[-1] == "I":
        best = [(edit, to) for s in states for edit, cost, to in _moves(code, s) if cost + after[to] == before[s]]
        inserted = [("I", NEXT[s, NEEDED[s][0]]) for s in states]
        best += [("I", to) for s, (_, to) in zip(states, inserted) if INSERT + before[to] == before[s]]
        first = min(edit for edit, _ in best)
        edits, states = edits + first, frozenset(to for edit, to in best if edit == first)
    return edits, states


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, given the codes of its turns."""
    block = isqrt(len(codes)) + 1
    costs, total, checkpoints = END, 0, {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0:
            checkpoints[i + 1] = costs
        costs, least = _lowered(_before(codes[i], costs))
        total += least
    total += costs[START]
    states, audit = frozenset([START]), []
    for first in range(0, len(codes), block):
        part = codes[first:first + block]
        after = [checkpoints.get(first + block, END)]
        for code in part[:0:-1]:
            after.append(_lowered(_before(code, after[-1]))[0])
        for code, costs in zip(part, reversed(after)):
            edits, states = _edits(code, costs, states)
            audit.append(edits)
    left = END[next(iter(states))]
    return total, "".join(audit) + "I" * (left // INSERT)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` by conversation and turn, each with its first ``fault`` or null.

    A turn is blank (nothing but white space), a duplicate (role and text came
    earlier in the conversation) or truncated (it does not end in ``.``, ``!`` or
    ``?``). Turns without a number come first; turns of one number follow each
    other by role and text. A null role or text counts as one space. Rows with
    ``first`` set come before the conversation's turns.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"), "first").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text", "first").orderBy(F.col("turn").asc_nulls_first())
    turns = turns.withColumn("time", F.row_number().over(same))
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("time") > 1, "duplicate") \
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return turns.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.desc("first"), F.col("turn").asc_nulls_first(), "role", "text", "time")


def _conversations(batches, columns):
    """(conversation, row) of every row in order, and (conversation, None) after the last row of each."""
    nothing = object()
    last = nothing
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in columns)):
            if last is not nothing and row[0] != last:
                yield last, None
            last = row[0]
            yield last, row[1:]
    if last is not nothing:
        yield last, None


def _batches(rows, schema: pa.Schema, size: int = 2000, most_characters: int = 1 << 24):
    """Record batches of the rows, with a bounded number of rows and about as many characters at most."""
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or characters >= most_characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the ``cost`` and edits (``audit``) of its cheapest repair.

    ``gaps`` counts missing turn numbers between the first and the last,
    ``illegal`` successive turns whose roles cannot follow each other.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])

    def plans(batches):
        def rows():
            codes, counts, previous, numbers = bytearray(), dict.fromkeys(COUNTS, 0), None, None
            for conversation, row in _conversations(batches, ["conv_id", "turn", "initial", "fault"]):
                if row is None:
                    counts["cost"], audit = cheapest_edits(bytes(codes))
                    yield conversation, *counts.values(), audit
                    codes, counts, previous, numbers = bytearray(), dict.fromkeys(COUNTS, 0), None, None
                    continue
                turn, initial, fault = row
                codes.append(turn_code(initial, fault))
                if fault:
                    counts[fault] += 1
                counts["illegal"] += previous is not None and previous + initial not in ("su", "ua", "au")
                previous = initial
                if turn is not None:
                    counts["gaps"] += 0 if numbers is None or turn == numbers else turn - numbers - 1
                    numbers = turn
        yield from _batches(rows(), schema)

    ordered = ordered_turns(turns.withColumn("first", F.lit(False)))
    return ordered.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.substring("role", 1, 1).alias("initial"), "fault") \
                  .mapInArrow(plans, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text``, in order within each partition."""
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches):
        def rows():
            audit, at, state, position = "", 0, START, 0

            def placed(conversation, role, text):
                nonlocal state, position
                state, position = NEXT[state, role[0]], position + 1
                return conversation, position - 1, role, text

            for conversation, row in _conversations(batches, ["conv_id", "first", "role", "text"]):
                if row is not None and row[0]:
                    audit, at, state, position = row[2], 0, START, 0
                    continue
                while audit[at:at + 1] == "I":
                    at += 1
                    yield placed(conversation, NEEDED[state], "")
                if row is not None:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        yield placed(conversation, row[1] if edit == "K" else NEEDED[state], row[2])
        yield from _batches(rows(), schema)

    heads = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit(True).alias("first"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.lit(False).alias("first"))
    return ordered_turns(rows.unionByName(heads)).select("conv_id", "first", "role", "text") \
                                                 .mapInArrow(repaired, "conv_id long, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the ordered partitions of ``repaired_turns``."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digests(batches):
        def rows():
            digest = None
            for conversation, row in _conversations(batches, ["conv_id", "role", "text"]):
                if row is None:
                    yield conversation, digest.hexdigest()
                    digest = None
                else:
                    line = f"{row[0]}:{row[1]}"
                    if digest is None:
                        digest = hashlib.sha256(line.encode())
                    else:
                        digest.update(f"\n{line}".encode())
        yield from _batches(rows(), schema)

    return repaired.mapInArrow(digests, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations(conv_id)``: faults, cheapest repair and digest of what it gives.

    A conversation without any turn has no faults and no edits. Columns of
    ``turns`` other than the number, role and text are not read.
    """
    from tickcast.session import stored

    plans = stored(repair_plans(turns), "repair_plans")
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "digest_of")
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    joined = ids.join(plans, F.col("id").eqNullSafe(F.col("conv_id")), "left") \
                .join(digests, F.col("id").eqNullSafe(F.col("digest_of")), "left")
    return joined.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
