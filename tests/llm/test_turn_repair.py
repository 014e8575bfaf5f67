"""Repairs of conversations against a search through all edits; the turns are made up here."""

import hashlib
import random
from itertools import product

import pytest

from cardledger.llm import queries, turn_repair
from cardledger.llm.turn_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, letter string, conversation string"


def roles_fit(roles):
    turns = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (turns != "" and turns == "ua" * (len(turns) // 2))


def best_by_search(letters):
    """The least (cost, audit) of all edits with at most two turns inserted at a place."""
    found = []
    options = [["D"] if letter in "1234" else ["D", "K", "Ru", "Ra"] for letter in letters]
    inserts = ["", "u", "a", "ua", "au"]
    for edits in product(*options):
        for added in product(inserts, repeat=len(letters) + 1):
            cost, roles, audit = 0, "", ""
            for extra, letter, edit in zip(added, [*letters, ""], [*edits, ""]):
                roles, audit, cost = roles + extra, audit + "I" * len(extra), cost + 2 * len(extra)
                if edit:
                    roles += {"K": letter.lower(), "D": ""}.get(edit, edit[1:])
                    audit += edit[0]
                    cost += {"K": 0, "D": 3}.get(edit, 2) + (letter in "SUAX" and edit != "D")
            if roles_fit(roles):
                found.append((cost, audit))
    cost, audit = min(found)
    return audit, cost


def test_edits_are_the_cheapest():
    pick = random.Random(5)
    for n in (0, 1, 1, 2, 2, 2, *[3] * 12):
        letters = "".join(pick.choice("suaxSUAX14") for _ in range(n))
        assert cheapest_edits(letters) == best_by_search(letters), letters


@pytest.mark.parametrize("longest", [0, 3])
def test_long_runs_equal_single_steps(monkeypatch, longest):
    letters = "s" + "u" * 1000 + "ua" * 50 + "A" * 77 + "1" * 13 + "a"
    expected = cheapest_edits(letters)
    monkeypatch.setattr(turn_repair, "LONGEST", longest)
    assert cheapest_edits(letters) == expected
    assert sum(edit != "I" for edit in expected[0]) == len(letters)


@pytest.mark.parametrize("part", [1, 1 << 16])
def test_repaired_conversations(spark, monkeypatch, part):
    monkeypatch.setattr(turn_repair, "PART", part)
    # Invented chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),  # sound, turn 2 missing
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "user", "And you"), (2, None, None, "Who?"),
        (3, 5, "assistant", None), (3, 6, "assistant", " \n"),
        (None, 1, "user", "Why?"), (None, 2, "assistant", "Because. "),
    ]
    frame = spark.createDataFrame([(*r, 7, "x", "y") for r in rows], SCHEMA)
    found = repair_conversations(frame)
    summary = {r.conv_id: tuple(r)[1:] for r in found.summary.collect()}
    assert summary == {
        1: (1, 0, 0, 0, 0, 0, "KKK"),
        # An unknown role before all others, a greeting said twice, and a question that breaks off.
        2: (0, 0, 1, 1, 3, 9, "DKDR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = {}
    for r in found.turns.orderBy("conv_id", "step").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 2: ["user:Hi.", "assistant:And you"], None: ["user:Why?", "assistant:Because. "]}
    hashes = {r.conv_id: r.repaired_sha256 for r in queries.repaired_conversations(frame).collect()}
    assert hashes == {i: hashlib.sha256("\n".join(turns.get(i, [])).encode()).hexdigest() for i in summary}
    assert queries.repaired_conversations(frame.limit(0)).count() == 0
