"""Repairs against a plain search over the whole lattice. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerline.llm import conversation_repair as repair

TURN = "conv_id long, turn int, role string, text string, seen string, mark string"


def cheapest(turns: str, start: int, ends: tuple[int, ...]):
    """Labels are improved until none changes."""
    labels, changed = {(0, start): (0, "")}, True
    while changed:
        changed = False
        for (place, state), (cost, audit) in list(labels.items()):
            for to, after, extra, edit in repair._steps(turns, place, state):
                if (label := (cost + extra, audit + edit)) < labels.get((to, after), (1e9, "")):
                    labels[to, after], changed = label, True
    return min((labels[len(turns), end] for end in ends if (len(turns), end) in labels), default=None)


def test_searches_from_both_ends_find_the_least_audit():
    rng = random.Random(4)
    for _ in range(3000):
        turns = "".join(rng.choices("suaxSUAX-", k=rng.randrange(9)))
        start, ends = rng.randrange(4), rng.choice([(0, 3), (0,), (1,), (2,), (3,)])
        assert repair.cheapest_repair(turns, start, ends) == cheapest(turns, start, ends)


def _turns(spark, rows):
    return spark.createDataFrame([(*row, "x", "x") for row in rows], TURN)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_fault_and_its_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "Hel"),  # repeated, cut
        (3, 5, "user", "One."), (3, 6, "user", "Two."), (3, 7, None, "Three."),
        (4, None, "assistant", None), (4, None, "user", ""),
        (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found."),
    ]
    ids = spark.createDataFrame([(1,), (9,), (9,), (2,), (3,), (4,), (None,)], "conv_id long")
    for piece in (1, 2, 200):
        got = {r.conv_id: tuple(r)[1:] for r in
               repair.repair_conversations(_turns(spark, rows), ids, piece).collect()}
        assert got == {
            1: (0, 0, 0, 0, 0, 0, "KKK", _digest("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
            2: (2, 0, 1, 1, 1, 7, "KDK", _digest("user:Hi!\nassistant:Hel")),
            3: (0, 0, 0, 0, 2, 6, "KIKR",
                _digest("user:One.\nassistant:\nuser:Two.\nassistant:Three.")),
            4: (0, 2, 0, 0, 0, 8, "DD", _digest("")),
            9: (0, 0, 0, 0, 0, 0, "", _digest("")),
            None: (0, 0, 0, 0, 0, 0, "KK", _digest("user:Lost?\nassistant:Found.")),
        }


@pytest.mark.parametrize("piece", [7, 200])
def test_a_long_conversation_is_solved_in_pieces(spark, piece):
    rng = random.Random(5)
    rows = [(1, turn, rng.choice(["user", "assistant", "tool"]), f"{turn}{rng.choice('.! ')}")
            for turn in range(900)] + [(2, 0, "user", "word " * 250_000 + ".")]
    letters = "".join({"u": "u", "a": "a", "t": "x"}[role[0]] for _, _, role, _ in rows[:-1])
    letters = "".join(c.upper() if text[-1] == " " else c for c, (*_, text) in zip(letters, rows))
    got = {r.conv_id: r for r in repair.repair_conversations(_turns(spark, rows), None, piece).collect()}
    cost, audit = cheapest(letters, 0, (0, 3))
    assert (got[1].cost, got[1].audit) == (cost, audit)
    lines = repair.repaired_lines([r[2] for r in rows], [r[3] for r in rows], audit)
    assert got[1].repaired_sha256 == _digest("\n".join(lines))
    assert got[2].audit == "KI"


def test_no_turns(spark):
    none = _turns(spark, [])
    assert repair.repair_conversations(none).count() == 0
    assert repair.repair_conversations(none, none.select("conv_id")).count() == 0
