"""Repair conversations so that user and assistant turns alternate after an optional system turn.

The cheapest edits come from weighted interval parsing.  The grammar has one
symbol `from>to` for every pair of `STATES`: what takes the conversation from
one state to the other.  In normal form `p>q` is either one edited turn or
`p>r r>q`.  A span's cell holds the least (cost, audit) of each symbol, closed
under insertions, and spans are combined bottom-up by length: first inside
blocks of turns, then block with block, so that a conversation of any length is
parsed by many tasks.  Every path through a span passes one state at each split,
so a single split finds the minimum.  No audit of a span starts with another one
of equal cost, so the least audit of the whole is made of least audits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gradshard.session import checkpoint_dir

#: Least (cost, audit) per (state before, state after) of a span of turns.
Cells = dict[tuple[int, int], tuple[int, str]]

#: State after a turn, by state and the role's initial.  0: start, 1: after the system, 2: after the user, 3: after the assistant.
STATES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
START, ENDS = 0, (0, 3)
#: Costs of edits; a turn that is cut off costs more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Consecutive turn numbers that are put in order by one task, and turns of a block that is parsed by one call.
TURNS_TOGETHER, BLOCK = 256, 256

WHITE = " \t\n\x0b\f\r"
CELL = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
SPAN = pa.schema(
    [("conv_id", pa.int64()), ("n", pa.int64()), ("first", pa.string()), ("last", pa.string())]
    + [(count, pa.int64()) for count in ("blank", "duplicate", "truncated", "illegal")] + [("cells", pa.list_(CELL))]
)
EDITS = "conv_id long, part long, turns array<array<struct<place: long, edit: string, role: string>>>"


def _combined(left: Cells, right: Cells) -> Cells:
    best: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in best or (cost + more, audit + rest) < best[p, q]):
                best[p, q] = cost + more, audit + rest
    return best


@lru_cache
def _insertions() -> Cells:
    """Ways to get from state to state by inserted turns alone."""
    cells: Cells = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for (p, role), q in STATES.items() if role != "s"}
    while (longer := _combined(cells, cells)) != cells:
        cells = longer
    return cells


@lru_cache
def _turn(initial: str, fault: str) -> Cells:
    """Edits of one turn: keep, rerole or delete it, with insertions on both sides."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in "bd":
        more = CUT_OFF if fault == "t" else 0
        cells |= {(p, q): (REROLE + more, "R") for (p, role), q in STATES.items() if role != "s"}
        cells |= {(p, q): (more, "K") for (p, role), q in STATES.items() if role == initial}
    return _combined(_combined(_insertions(), cells), _insertions())


@lru_cache(maxsize=10_000)
def _short_span(codes: str) -> Cells:
    return _span(codes)


def _span(codes: str) -> Cells:
    """Cells of a span; codes hold two letters for each turn: the role's initial and its fault."""
    cells = [_turn(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]
    while len(cells) > 1:
        cells = [_combined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse blocks of turns (conv_id, n, codes)."""
    for batch in batches:
        spans = []
        for block in batch.to_pylist():
            codes = block["codes"]
            roles, faults = codes[::2], codes[1::2]
            span = {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"), "first": roles[0], "last": roles[-1]}
            span["illegal"] = sum(not _legal(*pair) for pair in zip(roles, roles[1:]))
            spans.append({"conv_id": block["conv_id"], "n": block["n"], **span, "cells": _listed(_short_span(codes) if len(codes) <= 32 else _span(codes))})
        yield pa.RecordBatch.from_pylist(spans, SPAN)


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine spans that follow each other (conv_id, n, spans: one or two)."""
    for batch in batches:
        joined = []
        for pair in batch.to_pylist():
            left, *rest = pair["spans"]
            for right in rest:
                cells = [{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in side["cells"]} for side in (left, right)]
                sums = {count: left[count] + right[count] for count in ("blank", "duplicate", "truncated", "illegal")}
                sums["illegal"] += not _legal(left["last"], right["first"])
                left = {"first": left["first"], "last": right["last"], **sums, "cells": _listed(_combined(*cells))}
            joined.append({**left, "conv_id": pair["conv_id"], "n": pair["n"]})
        yield pa.RecordBatch.from_pylist(joined, SPAN)


def _listed(cells: Cells) -> list[dict[str, int | str]]:
    return [{"before": p, "after": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cells.items()]


def _in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, `part` (turn numbers put in order together) and `place` in the part."""
    clean = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    parted = clean.withColumn("part", _part(F.col("turn")))
    return parted.withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")))


def _part(turn: Column) -> Column:
    """Parts ascend with the turn number; turns without a number come first."""
    return F.coalesce(F.floor(turn / TURNS_TOGETHER), F.lit(-(2**62)))


def diagnose(turns: DataFrame) -> DataFrame:
    """Return one row per conversation with its faults and its cheapest repair.

    turns: `conv_id`, `turn`, `role`, `text`; other columns are ignored.  Turns
    are taken by number, those without one first, ties by role and text.  A null
    role or text counts as empty; rows without conv_id are left out.

    `blank`, `duplicate` and `truncated` count turns by their first fault: no
    visible character, role and text seen earlier in the conversation, last
    visible character not one of `.!?`.  `illegal` counts neighbours whose
    roles may not follow each other, `gaps` the missing turn numbers.  `cost` and
    `audit` describe the repair: one letter per edit, K(eep), R(erole), D(elete)
    or I(nsert); equally cheap repairs are decided by the least audit.
    """
    checkpoint_dir(turns.sparkSession)
    seen = F.rtrim("text", F.lit(WHITE))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    fault = F.when(seen == "", "b").when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "t").otherwise("-")
    content = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    rows = _in_order(turns).select("conv_id", "turn", "part", "place", initial.alias("initial"), fault.alias("fault"), content.alias("content")).checkpoint()

    # only contents that recur are joined back
    repeated = rows.groupBy("conv_id", "content").agg(F.min(F.struct("part", "place")).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    repeat = F.struct("part", "place") > F.col("earliest")
    marked = rows.join(repeated, ["conv_id", "content"], "left").withColumn("fault", F.when(repeat & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))

    block = F.floor((F.col("place") - 1) / BLOCK).alias("block")
    letters = F.sort_array(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code"))))
    blocks = marked.groupBy("conv_id", "part", block).agg(F.array_join(letters["code"], "").alias("codes"))
    numbered = blocks.select("conv_id", (F.row_number().over(Window.partitionBy("conv_id").orderBy("part", "block")) - 1).cast("long").alias("n"), "codes").checkpoint()
    spans = numbered.mapInArrow(_parse_blocks, from_arrow_schema(SPAN))
    blocks_left = (numbered.agg(F.max("n")).first()[0] or 0) + 1
    while blocks_left > 1:
        pairs = spans.groupBy("conv_id", F.floor(F.col("n") / 2).alias("n")).agg(F.sort_array(F.collect_list(F.struct(*SPAN.names[1:]))).alias("spans"))
        spans = pairs.mapInArrow(_join_spans, from_arrow_schema(SPAN)).checkpoint()
        blocks_left = (blocks_left + 1) // 2

    whole = F.filter("cells", lambda c: (c["before"] == START) & c["after"].isin(*ENDS))
    best = F.array_min(F.transform(whole, lambda c: F.struct(c["cost"], c["audit"])))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    report = spans.select("conv_id", "blank", "duplicate", "truncated", "illegal", best.alias("best")).join(rows.groupBy("conv_id").agg(gaps), "conv_id")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit")


def _deal_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the edits of audits (conv_id, audit, parts) to the turns of each part, in order."""
    edit = pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("turns", pa.list_(pa.list_(edit)))])
    for batch in batches:
        dealt = []
        for row in batch.to_pylist():
            turns, start = _edits_by_turn(row["audit"]), 0
            for part in row["parts"]:
                dealt.append({"conv_id": row["conv_id"], "part": part["part"], "turns": turns[start : start + part["turns"]]})
                start += part["turns"]
        yield pa.RecordBatch.from_pylist(dealt, schema)


def _edits_by_turn(audit: str) -> list[list[dict[str, int | str | None]]]:
    """What becomes of each turn: itself, if it stays, and the turns inserted before it (or after the last one)."""
    place, system = 0, (len(audit) - audit.count("D")) % 2
    turns: list[list[dict[str, int | str | None]]] = [[]]
    for edit in audit:
        if edit != "D":
            place += 1
            role = None if edit == "K" else "user" if (place - system) % 2 else "assistant"
            turns[-1].append({"place": place, "edit": edit, "role": role})
        if edit != "I":
            turns.append([])
    last = turns.pop()
    turns[-1].extend(last)
    return turns


def repair(turns: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the repaired conversations: conv_id, place (from 1), role, text and edit (K, R or I).

    turns: as given to `diagnose`, whose result is the second argument.
    Inserted turns have an empty text; turns that are cut off stay as they are.
    """
    sizes = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"), _part(F.col("turn").cast("long")).alias("part")).agg(F.count("*").alias("turns"))
    parts = sizes.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "turns"))).alias("parts"))
    edits = diagnoses.join(parts, "conv_id").select("conv_id", "audit", "parts").mapInArrow(_deal_edits, EDITS)
    edited = _in_order(turns).join(edits, ["conv_id", "part"]).select("conv_id", "role", "text", F.explode(F.col("turns")[F.col("place") - 1]).alias("as"))
    text = F.when(F.col("as.edit") == "I", "").otherwise(F.col("text")).alias("text")
    return edited.select("conv_id", "as.place", F.coalesce("as.role", "role").alias("role"), text, "as.edit")
