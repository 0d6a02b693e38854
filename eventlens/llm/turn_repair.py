"""Conversations brought back to an alternating order of turns at the least cost.

A repaired conversation may start with a system turn, and then user and assistant
take turns; the assistant has the last word. Turns can be kept, given to the
other role, deleted, or inserted without text. Blank and repeated turns have to go.

The roles of a repaired conversation are one string for every length, such as
``sua`` or ``uaua``. A conversation's turns are aligned with the string of each length
by edit distance. The cheapest alignment so far bounds the next one: strings that
can't be as cheap are skipped, and only the diagonals of the table that could be
are filled. Among equally cheap alignments, the one whose edits come first in the
alphabet is taken.

The alignment needs one letter per turn. So the texts are never gathered by
conversation, and a conversation of any length is read in pieces. Between two
pieces only the last role counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import keep
from eventlens.operators.sequences import prefix_across_buckets

KEEP, RETELL, DROP, ADD = 0, 2, 3, 2
#: Added to the cost of a kept turn whose text breaks off.
CUT_OFF = 1
#: Turns that are aligned at once.
PIECE = 64
#: Turns of one conversation that a task puts in order.
BUCKET_TURNS = 1024

#: The letter of a turn that has to go; others have their role's initial, in capitals if the text breaks off.
MUST_GO = "-"
OTHER_ROLE = "o"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_MAY_END = ("", "a")


def _step(turn: str, role: str) -> float:
    """The cost of using a turn for a role."""
    if turn == MUST_GO or (role == "s" and turn.lower() != "s"):
        return inf
    return (KEEP if turn.lower() == role else RETELL) + (CUT_OFF if turn.isupper() else 0)


_STEPS = {turn + role: _step(turn, role) for turn in "-suaoSUAO" for role in "sua"}


def _off(diagonal: int) -> int:
    """The least cost of leaving the main diagonal that far: additions to the right, deletions to the left."""
    return ADD * diagonal if diagonal > 0 else -DROP * diagonal


def align(turns: str, roles: str, limit: float = inf) -> tuple[float, str]:
    """The least cost of turning ``turns`` into ``roles``, and its edits: the first in the alphabet.

    Edits are ``D`` (delete), ``I`` (insert), ``K`` (keep) and ``R`` (change the role).
    Above ``limit`` the cost is infinite.
    """
    size, length = len(turns), len(roles)
    band = [d for d in range(-size, length + 1) if _off(d) + _off(length - size - d) <= limit]
    if not band:
        return inf, ""
    # rest[i][j] is the cost of turning turns[i:] into roles[j:].
    rest: list[dict[int, float]] = [{} for _ in range(size + 2)]
    for i in range(size, -1, -1):
        here, below = rest[i], rest[i + 1]
        for j in range(min(length, i + band[-1]), max(0, i + band[0]) - 1, -1):
            cost = 0 if i == size and j == length else below.get(j, inf) + DROP
            if j < length:
                if roles[j] != "s":
                    cost = min(cost, here.get(j + 1, inf) + ADD)
                if i < size:
                    cost = min(cost, below.get(j + 1, inf) + _STEPS[turns[i] + roles[j]])
            here[j] = cost
    total = rest[0].get(0, inf)
    if total > limit or total == inf:
        return inf, ""
    edits, i, j = [], 0, 0
    while i < size or j < length:
        cost = rest[i][j]
        if i < size and rest[i + 1].get(j, inf) + DROP == cost:
            edits.append("D")
            i += 1
        elif j < length and roles[j] != "s" and rest[i].get(j + 1, inf) + ADD == cost:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == roles[j] else "R")
            i, j = i + 1, j + 1
    return total, "".join(edits)


def _role_strings(last: str, longest: int) -> Iterator[str]:
    """The roles that may follow ``last``, for every length."""
    for first in ("", "s") if last == "" else ("",):
        roles = first
        while len(roles) <= longest:
            yield roles
            roles += _NEXT[roles[-1:] or last]


def _aligned_piece(turns: str, last: str, is_end: bool) -> dict[str, tuple[float, str]]:
    """Cost and edits of the best alignment of a piece after ``last``, by the last role afterwards."""
    live = len(turns) - turns.count(MUST_GO)

    def least(roles: str) -> int:
        return DROP * (len(turns) - live) + _off(len(roles) - live)

    best: dict[str, tuple[float, str]] = {}
    for roles in sorted(_role_strings(last, 2 * len(turns) + 3), key=least):
        then = roles[-1:] or last
        limit = best.get(then, (inf, ""))[0]
        if least(roles) <= limit and (then in _MAY_END or not is_end):
            found = align(turns, roles, limit)
            if found[0] < inf:
                best[then] = min(best.get(then, found), found)
    return best


def repair(turns: str) -> tuple[int, str]:
    """The least cost of repairing a conversation given by one letter per turn, and its edits."""
    best: dict[str, tuple[float, str]] = {"": (0, "")}
    for start in range(0, len(turns), PIECE):
        found: dict[str, tuple[float, str]] = {}
        for last, (cost, edits) in best.items():
            piece = _aligned_piece(turns[start : start + PIECE], last, start + PIECE >= len(turns))
            for then, (more, further) in piece.items():
                option = cost + more, edits + further
                found[then] = min(found.get(then, option), option)
        best = found
    cost, edits = min(best.values())
    return int(cost), edits


def repaired_turns(edits: str) -> list[tuple[int | None, str | None]]:
    """Every turn after the edits: its number before them, and its role if that is new."""
    length = len(edits) - edits.count("D")
    out, number = [], 0
    for edit in edits:
        if edit != "D":
            role = ROLES["ua"[(len(out) - length % 2) % 2]]
            out.append((None if edit == "I" else number, None if edit == "K" else role))
        number += edit != "I"
    return out


REPAIR = "cost long, audit string, illegal long, turns array<struct<number: long, role: string>>"


def _repairs(turns: pd.Series, initials: pd.Series) -> pd.DataFrame:
    """Repairs of some conversations; those with the same letters need the same edits."""
    repairs = {letters: repair(letters) for letters in turns.unique()}
    found = [repairs[letters] for letters in turns]
    return pd.DataFrame({
        "cost": [cost for cost, _ in found],
        "audit": [edits for _, edits in found],
        "illegal": [sum(a + b not in ("su", "ua", "au") for a, b in zip(s, s[1:])) for s in initials],
        "turns": [[{"number": n, "role": role} for n, role in repaired_turns(edits)] for _, edits in found],
    })


def _numbered(conversations: DataFrame) -> DataFrame:
    """Turns with their ``number`` from 0, by turn, role and text; a missing turn comes first.

    ``conversation`` holds the id in a struct, so that turns without an id join like others.
    """
    rows = conversations.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BUCKET_TURNS), F.lit(-(2**62))).alias("turns_near"),
    )
    order = ["turn", "role", "text"]
    counted = prefix_across_buckets(rows, ["conversation"], "turns_near", order, F.lit(1), "sum", "number")
    return keep(counted.select("conversation", "turn", "role", "text", (F.col("number") - 1).alias("number")), "numbered-turns")


def _joined(letters: Column) -> Column:
    """Letters in the order of their numbers, from structs of number and letter."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(letters)), lambda x: x["letters"]), "")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how it was repaired, and the repaired turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. The report has ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``: missing turn numbers, turns by their first fault, pairs of
    neighbours that don't alternate, the cost, and the edits' initials in order.
    The turns have ``conv_id, place, role, text``, with places from 0.

    Missing texts are blank, missing roles are like unknown ones. Turns without a number
    come first; turns with one number are ordered by role and text. Turns without a
    ``conv_id`` are one conversation. An empty table gives two empty ones.
    """
    rows = _numbered(conversations)
    marked = rows.withColumn("text_digest", F.sha2("text", 256))
    same = ["conversation", "role", "text_digest"]
    repeats = marked.groupBy(*same).agg(F.min("number").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*ROLES), initial).otherwise(OTHER_ROLE)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("number") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    marked = marked.join(repeats, same, "left").select("conversation", "turn", "number", initial.alias("initial"), fault.alias("fault"))
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    pieces = marked.groupBy("conversation", F.floor(F.col("number") / BUCKET_TURNS).alias("number")).agg(
        _joined(F.struct("number", letter.alias("letters"))).alias("letters"),
        _joined(F.struct("number", F.col("initial").alias("letters"))).alias("initials"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
    )
    whole = pieces.groupBy("conversation").agg(
        _joined(F.struct("number", "letters")).alias("letters"),
        _joined(F.struct("number", F.col("initials").alias("letters"))).alias("initials"),
        *[F.sum(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
    )
    spans = (
        rows.groupBy("conversation", "turn").agg(F.lit(1))
        .groupBy("conversation")
        .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    )
    found = keep(whole.join(spans, "conversation").withColumn("repair", F.pandas_udf(_repairs, REPAIR)("letters", "initials")), "repairs")
    report = found.select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit"
    )
    edited = found.select("conversation", F.posexplode("repair.turns").alias("place", "edit")).select(
        "conversation", "place", F.col("edit.number").alias("number"), F.col("edit.role").alias("new_role")
    )
    turns = edited.join(rows, ["conversation", "number"], "left").select(
        "conversation.conv_id",
        "place",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return report, turns


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The report of every conversation in ``conv_ids``, with a digest of its repaired turns.

    ``repaired_sha256`` is of ``role:text`` lines. A conversation without turns
    needs no repair: its counts are 0 and its digest is that of an empty text.
    """
    report, turns = repair_conversations(conversations)
    line = F.struct("place", F.concat_ws(":", "role", "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"])
    digests = turns.groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    ids = conv_ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = [c for c in report.columns if c not in ("conv_id", "audit")]
    return (
        ids.join(report, F.col("id").eqNullSafe(report["conv_id"]), "left").drop("conv_id")
        .join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
        .select(
            F.col("id").alias("conv_id"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
