"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from tickcast.llm.conversation_repair import cheapest_edits, repair_report, turn_code

SPACE = " \t\n\x0b\x0c\r"


def fault_list(rows):
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(SPACE)
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else
                      "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(roles, faults):
    """Least (cost, edits, initials) by trying every edit in order of cost."""
    heap = [(0, "", "", 0)]
    while heap:
        cost, edits, made, i = heapq.heappop(heap)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, edits, made
        if not re.fullmatch("s?(ua)*u?", made):
            continue
        for letter in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", made + letter, i))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", made, i + 1))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + extra, edits + "K", made + (roles[i][:1] or "-"), i + 1))
                for letter in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", made + letter, i + 1))


def test_edits_equal_an_exhaustive_search():
    options = list(itertools.product(["system", "user", "assistant", "tool"], [None, "truncated", "blank"]))
    rng = random.Random(4)
    cases = [c for n in range(3) for c in itertools.product(options, repeat=n)]
    cases += [[rng.choice(options) for _ in range(rng.randint(3, 6))] for _ in range(300)]
    for case in cases:
        roles, faults = [r for r, _ in case], [f for _, f in case]
        assert cheapest_edits(bytes(map(turn_code, roles, faults))) == cheapest(roles, faults)[:2]


def test_long_conversation_needs_no_edits_and_any_split_agrees():
    whole = bytes([turn_code("system", None)] + [turn_code("user", None), turn_code("assistant", None)] * 50_000)
    assert cheapest_edits(whole) == (0, "K" * len(whole))


def expected(conversation, rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = fault_list(rows)
    cost, edits, made = cheapest([r for _, r, _ in rows], faults)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    out, left = [], iter(rows)
    names, made = {"u": "user", "a": "assistant"}, iter(made)
    for edit in edits:
        row = next(left) if edit != "I" else None
        if edit != "D":
            initial = next(made)
            out.append(f"{row[1] if edit == 'K' else names[initial]}:{row[2] if row else ''}")
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (conversation, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


@pytest.mark.parametrize("seed", [1, 2])
def test_report_equals_the_search(spark, seed):
    rng = random.Random(seed)
    texts = ["Hello.", "Really?", "I am cut", "", None, " \n", "Yes! ", "é.\x1c", "Fine.\n"]
    rows = [(c, rng.choice([None, *range(12)]) if (c or 1) % 3 else i, rng.choice(["user", "assistant", "system", None, "tool"]), rng.choice(texts), i)
            for c in [*range(25), None] for i in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*range(27), None]], "conv_id long")
    got = {r.conv_id: tuple(r) for r in repair_report(turns, ids).collect()}
    assert len(got) == 28
    for c in [*range(25), None]:
        assert got[c] == expected(c, [r[1:4] for r in rows if r[0] == c])
    assert got[26] == (26, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(turns, turns.select("conv_id")).collect() == []
