"""Cheapest repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A good conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Each turn may be kept, given another role or deleted, and empty turns may be inserted, each at a
cost. The repair is a weighted parse over intervals of turns:

* The grammar is in Chomsky normal form. A symbol names the first and last role of what is left of an
  interval, and a rule joins two neighbours whose touching roles may follow each other.
* A cell holds, for each symbol of its interval, the least (cost, audit). The audit has one letter per
  edit. Of equal cost the least text wins; neither audit can be the beginning of the other, so the
  choice stays right whatever follows.
* Cells of one turn are closed under insertion, which covers every gap, as each one is next to a turn.
* Intervals are joined bottom-up by length: 1, 2, 4 and so on. The symbols tell all that matters of an
  interval, so one way to split it is enough.

Turns are numbered over the whole table and parsed in stretches of ``STRETCH`` numbers, then the
stretches' cells are joined. So a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlane.functions.keys import flag_repeats
from basketlane.functions.numbering import number_rows
from basketlane.llm.frames import stored

RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
STRETCH = 2048

FOLLOWS = {"su", "ua", "au"}
GOOD = ["", "sa", "ua"]
SYMBOLS = ["", "ss", "su", "sa", "uu", "ua", "au", "aa"]
RULES = [
    (left, right, left[:1] + right[1:] if left and right else left + right)
    for left in SYMBOLS
    for right in SYMBOLS
    if not left or not right or left[1] + right[0] in FOLLOWS
]
ROLES = {"u": "user", "a": "assistant"}

_Cell = dict[str, tuple[int, str]]
_rowwise = partial(F.udf, useArrow=True)
_CELLS = "cells map<string,struct<cost:long,audit:string>>, first string, last string, illegal long"
_BEST = "cost long, audit string, illegal long, parts array<struct<place:long,position:long,audit:string,system:boolean>>"
_EDITS = "array<struct<place:long,position:long,edit:string,role:string>>"


class Repair(NamedTuple):
    """``summary`` has one row per conversation, ``turns`` the repaired turns."""

    summary: DataFrame
    turns: DataFrame


def joined(left: _Cell, right: _Cell) -> _Cell:
    """The cell of two neighbouring intervals."""
    out: _Cell = {}
    for a, b, symbol in RULES:
        if a in left and b in right:
            cost = left[a][0] + right[b][0]
            if symbol not in out or cost <= out[symbol][0]:
                new = (cost, left[a][1] + right[b][1])
                out[symbol] = min(out.get(symbol, new), new)
    return out


@cache
def turn_cell(role: str, fault: str) -> _Cell:
    """The cell of one turn by the first letter of its role and its fault, with insertions around it."""
    cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        cell |= {x + x: (RELABEL + extra, "R") for x in ROLES}
        if role in ("s", "u", "a"):
            cell[role + role] = (extra, "K")
    inserted = {"": (0, "")} | {x + x: (INSERT, "I") for x in ROLES}
    while True:
        wider = joined(joined(inserted, cell), inserted)
        if wider == cell:
            return cell
        cell = wider


def parsed(cells: list[_Cell]) -> _Cell:
    """The cell of a row of neighbouring intervals, joined in pairs until one is left."""
    while len(cells) > 1:
        cells = [joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _stretch(turns: list) -> tuple:
    """The cell of a stretch of turns (place, initial, fault), and how its roles follow each other."""
    turns = sorted(turns)
    roles = [initial for _, initial, _ in turns]
    cell = parsed([turn_cell(initial, fault) for _, initial, fault in turns])
    return cell, roles[0], roles[-1], sum(a + b not in FOLLOWS for a, b in zip(roles, roles[1:], strict=False))


def _best(stretches: list, first_place: int) -> tuple:
    """The cheapest repair of a conversation, with its audit cut into parts of at most ``STRETCH`` letters."""
    stretches = sorted(stretches, key=lambda s: s["stretch"])
    cell = parsed([{k: tuple(v) for k, v in s["cells"].items()} for s in stretches])
    (cost, audit), symbol = min((cell[s], s) for s in GOOD if s in cell)
    illegal = sum(s["illegal"] for s in stretches)
    illegal += sum(a["last"] + b["first"] not in FOLLOWS for a, b in zip(stretches, stretches[1:], strict=False))
    parts, place, position = [], first_place, 0
    for at in range(0, len(audit), STRETCH):
        part = audit[at : at + STRETCH]
        parts.append((place, position, part, symbol == "sa"))
        place += len(part) - part.count("I")
        position += len(part) - part.count("D")
    return cost, audit, illegal, parts


def _edits(part: tuple) -> list:
    """Each turn that a part of an audit leaves: its old and new place and, if edited, its new role."""
    place, position, audit, system = part
    out = []
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else ROLES["ua"[(position - system) % 2]]
            out.append((None if edit == "I" else place, position, edit, role))
            position += 1
        place += edit != "I"
    return out


def repair(turns: DataFrame) -> Repair:
    """Finds the faults and the cheapest repair of each conversation in ``conv_id, turn, role, text``.

    Turns are taken by ``turn``, nulls first, then by role and text. A turn's fault is the first that
    holds: ``blank`` (only ASCII white space), ``duplicate`` (same role and text as an earlier turn),
    ``truncated`` (doesn't end in a full stop, question or exclamation mark). Blank and duplicate turns
    are deleted. Null roles and texts count as empty; turns without ``conv_id`` are one conversation.

    ``summary``: ``conv_id``, ``gaps`` (turn numbers missing), the number of turns per fault, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit`` (Keep, Relabel, Delete,
    Insert by their first letters, of equal cost the least text).
    ``turns``: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text`` of what the repair leaves.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.md5(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), role, text))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), said.alias("said"))
    end = F.right(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), F.lit(1))
    narrow = rows.select("conv_id", "turn", "role", "said", end.alias("end"))
    placed = number_rows(narrow, ["conv_id", "turn", "role", "said"], "place")
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate")
    fault = fault.when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("")
    judged = stored(
        flag_repeats(placed, "said", "again", "place").select(
            "conv_id", "turn", "place", "said", "role", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")
        )
    )
    turn_of = F.struct("place", "initial", "fault")
    stretches = (
        judged.groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch"))
        .agg(F.min("place").alias("place"), _rowwise(_stretch, _CELLS)(F.collect_list(turn_of)).alias("s"))
        .select("conv_id", "place", F.struct("stretch", "s.*").alias("s"))
    )
    best = stored(
        stretches.groupBy("conv_id")
        .agg(_rowwise(_best, _BEST)(F.collect_list("s"), F.min("place")).alias("b"))
        .select("conv_id", "b.*")
    )
    counts = judged.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    summary = best.join(counts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    edits = best.select("conv_id", F.explode("parts").alias("part")).select("conv_id", F.explode(_rowwise(_edits, _EDITS)("part")).alias("e"))
    edits = edits.select("conv_id", "e.place", "e.position", "e.edit", F.col("e.role").alias("new_role"))
    inserted = edits.where("place is null").select("conv_id", "position", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    left = edits.join(judged.select("place", "said", "role"), "place")
    texts = rows.select("said", "text").dropDuplicates(["said"])  # no two turns that are left say the same
    left = left.join(texts, "said").select("conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    return Repair(summary, left.unionByName(inserted))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, conversation = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([conversation], kind), "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is None or conv != conversation:
                if digest is not None:
                    yield row()
                digest, conversation = hashlib.sha256(), conv
            else:
                digest.update(b"\n")
            digest.update(line.encode())
    if digest is not None:
        yield row()


def digests(turns: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's turns as lines ``role:text``, hashed one after another."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(_hashed, f"conv_id {kind}, repaired_sha256 string")
