"""Turn repair against a plain search over all edits, and on odd rows. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from eventlens.llm.turn_repair import align, repair, repair_conversations, repair_digests

TURNS = "conv_id long, turn long, role string, text string, number string, letters int"


def plain_repair(turns: str) -> tuple[int, str]:
    """The best edits by turn and last role, without role strings, bands or pieces."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def with_additions(found):
        for _ in range(3):  # more than two additions in a row never help
            for last, (cost, edits) in list(found.items()):
                role, option = follows[last], (cost + 2, edits + "I")
                found[role] = min(found.get(role, option), option)
        return found

    best = with_additions(best)
    for turn in turns:
        found = {}
        for last, (cost, edits) in best.items():
            options = [(last, (cost + 3, edits + "D"))]
            if turn != "-":
                cut_off, role = turn.isupper(), follows[last]
                options.append((role, (cost + cut_off + 2 * (turn.lower() != role), edits + ("K" if turn.lower() == role else "R"))))
                if last == "" and turn.lower() == "s":
                    options.append(("s", (cost + cut_off, edits + "K")))
            for role, option in options:
                found[role] = min(found.get(role, option), option)
        best = with_additions(found)
    return min(best[last] for last in ("", "a") if last in best)


def test_every_short_conversation_is_repaired_at_the_least_cost():
    for size in range(5):
        for turns in map("".join, product("-suaoUA", repeat=size)):
            assert repair(turns) == plain_repair(turns), turns


def test_long_conversations_are_repaired_in_pieces():
    rnd = random.Random(3)
    for size in (63, 64, 65, 130, 300):
        turns = "".join(rnd.choice("uaUA" if rnd.random() < 0.9 else "-so") for _ in range(size))
        assert repair(turns) == plain_repair(turns)


def test_a_limit_leaves_cheap_alignments_alone():
    rnd = random.Random(4)
    for _ in range(300):
        turns = "".join(rnd.choice("-suaUo") for _ in range(rnd.randint(0, 9)))
        roles = "s" * rnd.randint(0, 1) + "ua" * rnd.randint(0, 5)
        cost, edits = align(turns, roles)
        assert align(turns, roles, cost) == (cost, edits)
        assert cost == 0 or align(turns, roles, cost - 1)[1] == ""


ROWS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi!")],
    2: [(0, "user", "One."), (0, "user", "One."), (3, "user", "Two"), (4, "assistant", "Three. \n")],
    3: [(None, "tool", "x."), (1, None, None), (1, "assistant", " \t"), (5, "assistant", "End.")],
    4: [(None, "user", "a."), (None, "assistant", "b.")],  # ordered by role
}


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [(conv, *turn, "extra", 1) for conv, turns in ROWS.items() for turn in turns]
    return spark.createDataFrame([*rows, (None, 0, "user", "No id.", "extra", 1)], TURNS)


def test_reports_and_turns(conversations):
    report, turns = repair_conversations(conversations)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 6, "KDDK"),
        3: (3, 2, 0, 0, 3, 8, "RDDK"),
        4: (0, 0, 0, 0, 0, 4, "IKKI"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    said = {}
    for row in sorted(turns.collect(), key=lambda r: (r.conv_id or 0, r.place)):
        said.setdefault(row.conv_id, []).append((row.role, row.text))
    assert said[2] == [("user", "One."), ("assistant", "Three. \n")]
    assert said[3] == [("user", "x."), ("assistant", "End.")]
    assert said[None] == [("user", "No id."), ("assistant", "")]
    assert all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns)) for turns in said.values())


def test_digests_cover_conversations_without_turns(spark, conversations):
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_digests(conversations, ids).collect()}
    lines = "\n".join(f"{role}:{text}" for _, role, text in ROWS[1])
    assert found[1].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert tuple(found[9]) == (9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(found) == 3


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert [part.count() for part in repair_conversations(nothing)] == [0, 0]


def test_a_busy_conversation_is_ordered_across_tasks(spark):
    rows = [(7, turn, "ua"[turn % 2].replace("u", "user").replace("a", "assistant"), f"{turn}.", "", 1) for turn in range(5000)]
    report, turns = repair_conversations(spark.createDataFrame(rows[::-1], TURNS).repartition(4))
    assert report.first().audit == "K" * 5000
    assert [r.text for r in turns.orderBy("place").collect()] == [f"{turn}." for turn in range(5000)]
