"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from itertools import groupby

from lendspark.llm import dialogue


def cheapest_by_search(symbols):
    """Least (cost, edits) over every sequence of edits, cheapest first."""
    begun = re.compile(r"s?(ua)*u?")
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(symbols) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        steps = [(5, "I", 0, role) for role in "ua"]
        if i < len(symbols):
            role, fault = symbols[i]
            steps.append((2, "D", 1, ""))
            if fault != "x":
                more = 5 if fault == "t" else 0
                steps += [(more, "K", 1, role), (more + 1, "R", 1, "u"), (more + 1, "R", 1, "a")]
        for price, edit, step, role in steps:
            if begun.fullmatch(roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, i + step, roles + role))


def test_edits_equal_a_search():
    draw = random.Random(3)
    for _ in range(4000):
        symbols = [s for _ in range(draw.randrange(6)) for s in [draw.choice("suua ") + draw.choice("..tx")] * draw.choice([1, 1, 2, 5])]
        assert dialogue.cheapest_edits([(s, len(list(own))) for s, own in groupby(symbols)]) == cheapest_by_search(symbols)


def test_a_very_long_run_takes_few_steps():
    cost, edits = dialogue.cheapest_edits([("u.", 10 ** 6)])
    assert cost == 500_000 and edits == "KR" * 500_000


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "assistant", "Hello."), (1, 5, "user", "How are"),
            (2, None, None, "Who?"), (2, 3, "assistant", "Me."), (2, 3, "assistant", "Me."),
            (3, 0, "user", None), (3, 1, "assistant", " \t"), (None, 7, "user", "Lost? \n")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, fault string")
    report, repaired = dialogue.repaired(turns)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (1, 0, 1, 1, 1, 4, "KKDKD"), 2: (0, 0, 1, 0, 2, 3, "RKD"), 3: (0, 2, 0, 0, 0, 4, "DD"), None: (0, 0, 0, 0, 0, 2, "D")}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conversation, r.place)):
        lines.setdefault(r.conversation, []).append(f"{r.role}:{r.text}")
        assert r.sha256 == hashlib.sha256("\n".join(lines[r.conversation]).encode()).hexdigest()
    assert lines == {1: ["system:Be kind.", "user:Hi!", "assistant:Hello."], 2: ["user:Who?", "assistant:Me."]}
    assert [df.count() for df in dialogue.repaired(turns.limit(0))] == [0, 0]
