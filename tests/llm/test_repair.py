"""Conversation repair against a search of all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from thermoscope.llm.repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_edits(rows):
    """All repairs in order of cost and audit; the first good one is right."""
    waiting = [(0, "", 0, ())]
    while True:
        cost, audit, at, turns = heapq.heappop(waiting)
        roles = "".join(role[0] for role, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in turns)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if audit.count("I") < 3:
            for role in ("user", "assistant"):
                heapq.heappush(waiting, (cost + 5, audit + "I", at, (*turns, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, turns))
            if fault not in ("blank", "duplicate"):
                stay = cost + 5 * (fault == "truncated")
                if role[0] in "sua":
                    heapq.heappush(waiting, (stay, audit + "K", at + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (stay + 1, audit + "R", at + 1, (*turns, (new, text))))


def expected(rows):
    rows = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, judged = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    cost, audit, text = cheapest_edits(judged)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")],
            sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_equal_a_search_of_all_edits(spark):
    draw = random.Random(7)
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                  draw.choice(["Hi.", "Yes!", "é? ", "cut", "", " \n", None, "Well. "])) for _ in range(draw.randint(1, 6))]
             for i in range(120)}
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    report = repair_report(spark.createDataFrame([*rows, (None, 1, "user", "Nobody's.")], SCHEMA)).collect()
    assert {r.conv_id: tuple(r)[1:] for r in report} == {i: expected(talk) for i, talk in talks.items()}


def test_long_and_missing_conversations(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(70_000)]
    (long,) = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    text = "\n".join(f"{role}:{text}" for _, _, role, text in rows)
    assert (long.cost, long.audit) == (0, "K" * 70_000)
    assert long.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
