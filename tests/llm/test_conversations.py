"""Conversation repair against an exhaustive search. All turns in these tests are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from kvartal.llm.conversations import conversation_digests, least_edits, repair_conversations
from tests.llm.helpers import by_id

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def exhaustive(roles, faults):
    """The least (cost, edits) over every sequence of edits with at most two inserted turns in a place."""
    best = None
    slots = ["", "I", "II"]
    for edits in itertools.product("DKR", repeat=len(roles)):
        if any(f in "bd" and e != "D" for f, e in zip(faults, edits, strict=True)):
            continue
        for inserts in itertools.product(slots, repeat=len(roles) + 1):
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:], strict=True))
            rows = iter(zip(roles, faults, strict=True))
            cost, choices = 0, []
            for e in audit:
                if e == "I":
                    cost, choices = cost + 2, [*choices, "ua"]
                    continue
                role, fault = next(rows)
                cost += {"D": 3, "K": 0, "R": 2}[e] + (fault == "t" and e != "D")
                if e != "D":
                    choices.append(role if e == "K" else "ua")
            if (best is None or (cost, audit) < best) and any(
                re.fullmatch("(s?(ua)+)?", "".join(c)) for c in itertools.product(*choices)
            ):
                best = (cost, audit)
    return best


def test_edits_equal_exhaustive_search():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 3, 3, 4):
        for _ in range(12):
            roles = "".join(rng.choice("suuaao") for _ in range(n))
            faults = "".join(rng.choice("---td") for _ in range(n))
            assert least_edits(roles, faults) == exhaustive(roles, faults), (roles, faults)


def test_very_long_conversation_is_repaired():
    cost, audit = least_edits("s" + "uau" * 40_000, "-" * 120_001)
    assert cost == 80_000 and audit.count("K") + audit.count("R") + audit.count("D") == 120_001


def test_report_and_turns(spark):
    rows = [
        (1, 2, "user", "Why?", "x"), (1, None, "system", "Be kind.", None), (1, 5, "assistant", "So", None), (1, 5, "assistant", "So", None),
        (2, 0, "tool", "Done.", None), (2, 1, None, None, None),
        (3, 0, "user", "\t\n ", None),
        (4, 0, "user", "a.\nb   .  ", None), (4, 1, "assistant", "Yes!" + " " * 50_000, None),
        (None, 0, "user", "Lost.", None),
    ]
    repaired, report = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = by_id(report, "conv_id")
    assert sorted(found) == [1, 2, 3, 4]
    keys = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [found[1][k] for k in keys] == [2, 0, 1, 1, 1, 4, "KKKD"]
    assert [found[2][k] for k in keys] == [0, 1, 0, 0, 1, 6, "DD"]
    assert (found[3]["cost"], found[3]["audit"]) == (3, "D")
    assert [found[4][k] for k in keys] == [0, 0, 0, 0, 0, 0, "KK"]
    turns = sorted(map(tuple, repaired.collect()))
    assert turns[:3] == [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So")]
    assert [t[0] for t in turns] == [1, 1, 1, 4, 4]
    digest = by_id(conversation_digests(repaired), "conv_id")[1]["repaired_sha256"]
    assert digest == hashlib.sha256(b"system:Be kind.\nuser:Why?\nassistant:So").hexdigest()


def test_no_conversations(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == conversation_digests(repaired).count() == 0
