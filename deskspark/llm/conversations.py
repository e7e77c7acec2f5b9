"""Broken conversations repaired at the least cost, by Knuth's lightest derivations.

A repair reads the turns in order and keeps, renames or deletes each, and may insert empty
turns anywhere. What is left has to be nothing, or an optional system turn and then exchanges
of user and assistant. An item (turns read, role last written) is deduced from another by one
edit; its weight is the cost and then the letters of the edits, its audit. Edits only add to a
weight, so items taken from an agenda lightest first are final when taken, and so is the goal.

Keeping costs 0, a new role 1, deleting 2, inserting 5, and a truncated turn that stays 5 more.
Blank and repeated turns must go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text

KEEP, RENAME, DELETE, INSERT = "KRDI"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Turns repaired at a time; the agenda holds about their number squared in letters.
BLOCK_TURNS = 1000

GOOD, BLANK, DUPLICATE, TRUNCATED = "gbdt"

# What was written last: nothing, the system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role that each initial writes, and after which ones it may stand.
_AFTER = {"s": (_SYSTEM, (_NOTHING,)), "u": (_USER, (_NOTHING, _SYSTEM, _ASSISTANT)), "a": (_ASSISTANT, (_USER,))}

_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_PAIRS = {"su", "ua", "au"}


Weight = tuple[int, str]


@lru_cache(maxsize=100_000)
def _derived(initials: str, faults: str, start: int, goals: tuple[int, ...]) -> dict[int, Weight]:
    """The lightest repair of some turns after ``start`` was written last, by what it writes last:
    all of them, or only the lightest one that ends in one of ``goals``."""
    agenda = [(0, "", 0, start)]
    final: dict[tuple[int, int], Weight] = {}
    while agenda:
        cost, audit, i, last = heappop(agenda)
        if (i, last) in final:
            continue
        final[i, last] = cost, audit
        if i == len(initials) and last in goals:
            return {last: (cost, audit)}
        following = _ASSISTANT if last == _USER else _USER
        heappush(agenda, (cost + INSERT_COST, audit + INSERT, i, following))
        if i == len(initials):
            continue
        heappush(agenda, (cost + DELETE_COST, audit + DELETE, i + 1, last))
        if faults[i] in (BLANK, DUPLICATE):
            continue
        stays = cost + (TRUNCATED_COST if faults[i] == TRUNCATED else 0)
        heappush(agenda, (stays + RENAME_COST, audit + RENAME, i + 1, following))
        writes, after = _AFTER.get(initials[i], (None, ()))
        if last in after:
            heappush(agenda, (stays, audit + KEEP, i + 1, writes))
    return {last: weight for (i, last), weight in final.items() if i == len(initials)}


def lightest_repair(initials: str, faults: str, block: int = BLOCK_TURNS) -> Weight:
    """Cost and audit of the cheapest repair of turns with these role initials (``?`` for a role
    that has to be changed) and faults; of equally cheap ones, the first in ASCII order.

    Long conversations are repaired in blocks. An item of all blocks so far and one of the
    next block, where the first ends and the second starts alike, give an item of both.
    """
    whole: dict[int, Weight] = {_NOTHING: (0, "")}
    for at in range(0, max(len(initials), 1), block):
        goals = (_NOTHING, _ASSISTANT) if at + block >= len(initials) else ()
        joined: dict[int, Weight] = {}
        for start, (cost, audit) in whole.items():
            for last, (more, edits) in _derived(initials[at : at + block], faults[at : at + block], start, goals).items():
                joined[last] = min(joined.get(last, (cost + more, audit + edits)), (cost + more, audit + edits))
        whole = joined
    return min(whole.values())


def repaired_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that the edits of ``audit`` leave."""
    out, left = [], iter(turns)
    for edit in audit:
        following = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == INSERT:
            out.append((following, ""))
            continue
        role, said = next(left)
        if edit != DELETE:
            out.append((role if edit == KEEP else following, said))
    return out


def _faults(turns: list[tuple[str, str]]) -> str:
    seen, out = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        if last is None:
            out.append(BLANK)
        elif turn in seen:
            out.append(DUPLICATE)
        else:
            out.append(GOOD if last.group() in ".!?" else TRUNCATED)
        seen.add(turn)
    return "".join(out)


def _repair(conv_id: int | None, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    faults = _faults(turns)
    initials = "".join(role[:1] or "?" for role, _ in turns)
    cost, audit = lightest_repair(initials, faults)
    known = {n for n in numbers if n is not None}
    return {
        "conv_id": conv_id,
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in _PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "turns": [{"role": role, "text": said} for role, said in repaired_turns(turns, audit)],
    }


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()),
     ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, turn, role, text -> a row per conv_id: faults of its turns, the cost and
    audit (``K``eep, ``R``ename, ``D``elete, ``I``nsert) of its cheapest repair, and the
    repaired ``turns``.

    Turns are read by number, those without one first; role and text decide ties. A null role
    or text counts as one space. ``gaps`` counts missing turn numbers and ``illegal`` neighbours
    whose roles can't follow each other. Each turn counts for its first fault: blank, the same
    role and text as an earlier turn, or no end mark at its end. Rows without conv_id are one
    conversation. Other columns are not read. A conversation is one training example and is
    repaired by one task, which holds its turns.
    """
    blank = F.lit(" ")
    rows = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), blank).alias("role"), F.coalesce(F.col("text").cast("string"), blank).alias("text"),
    )
    rows = rows.select("*", F.col("conv_id").isNull().alias("unnamed"), F.coalesce("conv_id", F.lit(0)).alias("name"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for group in text.groups(batches, ["unnamed", "name"]):
            roles, texts = group.column("role").to_pylist(), group.column("text").to_pylist()
            done.append(_repair(group.column("conv_id")[0].as_py(), group.column("turn").to_pylist(), list(zip(roles, texts))))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, _SCHEMA)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, _SCHEMA)

    ordered = rows.repartition("unnamed", "name").sortWithinPartitions("unnamed", "name", F.col("turn").asc_nulls_first(), "role", "text")
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return ordered.mapInArrow(run, f"conv_id bigint, {counts}, audit string, turns array<struct<role: string, text: string>>")
