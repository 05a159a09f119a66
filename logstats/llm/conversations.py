"""Repair conversations whose turns are missing, blank, repeated, cut off or given to the wrong speaker.

A sound conversation has one system turn or none, then user and assistant in turn, ending with
the assistant. Each row can be kept (no cost), given to the other speaker (2) or deleted (3), and an
empty turn can be inserted anywhere (2). Blank rows and repeats must go; a kept row that
ends without ``.``, ``!`` or ``?`` costs 1. The cheapest edits are a shortest path through a lattice of rows read
and turns written so far. It is searched from both ends, and among equally cheap paths the one with the
alphabetically first list of edits is taken.

A conversation may be of any length: rows reach a task in order, and a task keeps a few bytes of each
row while it looks for the edits, then applies them to the texts as they pass by.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
SPEAKER = {"u": "user", "a": "assistant"}
_OTHER = {"u": "a", "a": "u"}

# What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_NEXT = {0: "u", 1: "u", 2: "a", 3: "u"}
_COMPLETE = (0, 3)

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# Lattices of conversations up to this length are remembered, as most short ones are alike.
_REMEMBERED_TURNS = 32


def _steps(row: str | None, written: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible at a row (None: after the last): edit, rows read, turns written afterwards, cost.

    A row is its speaker's initial, in upper case if it is cut off, or ``-`` if it must be deleted.
    """
    speaker = _AFTER[written, _NEXT[written]]
    yield INSERT, 0, speaker, COST[INSERT]
    if row is None:
        return
    yield DELETE, 1, written, COST[DELETE]
    if row != "-":
        cut_off = int(row.isupper())
        if (written, row.lower()) in _AFTER:
            yield KEEP, 1, _AFTER[written, row.lower()], COST[KEEP] + cut_off
        yield REROLE, 1, speaker, COST[REROLE] + cut_off


def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the alphabetically first edits that have it."""
    return _remembered(rows) if len(rows) <= _REMEMBERED_TURNS else _search(rows)


@lru_cache(maxsize=100_000)
def _remembered(rows: str) -> tuple[int, str]:
    return _search(rows)


def _search(rows: str) -> tuple[int, str]:
    n = len(rows)

    def onward(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        read, written = node
        for edit, more, after, cost in _steps(rows[read] if read < n else None, written):
            yield edit, (read + more, after), cost

    def back(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        for read in (node[0], node[0] - 1):
            for written in range(4) if read >= 0 else ():
                for edit, then, cost in onward((read, written)):
                    if then == node:
                        yield edit, (read, written), cost

    # settled nodes with their distance from the start and from the nearest end
    settled: tuple[dict, dict] = ({}, {})
    heaps = [[(0, (0, 0))], [(0, (n, written)) for written in _COMPLETE]]
    best = COST[DELETE] * n  # deleting every row is a repair
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        distance, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = distance
        if node in settled[1 - side]:
            best = min(best, distance + settled[1 - side][node])
        for _, then, cost in (back if side else onward)(node):
            if then not in settled[side]:
                heapq.heappush(heaps[side], (distance + cost, then))
            if then in settled[1 - side]:
                best = min(best, distance + cost + settled[1 - side][then])

    start, end = settled
    # nodes near the start that lie on a cheapest path, found from all places where the searches cross
    crossing = [u for u, d in start.items() if d + end.get(u, best + 1) == best
                or any(d + cost + end.get(v, best + 1) == best for _, v, cost in onward(u))]
    leading = set(crossing)
    while crossing:
        node = crossing.pop()
        for _, before, cost in back(node):
            if before not in leading and start.get(before, best + 1) + cost == start[node]:
                leading.add(before)
                crossing.append(before)

    edits, node, spent = [], (0, 0), 0
    while not (node[0] == n and node[1] in _COMPLETE and spent == best):
        ahead = ((edit, then, cost) for edit, then, cost in onward(node)
                 if spent + cost + end.get(then, best + 1) == best or (then in leading and spent + cost == start[then]))
        edit, node, cost = min(ahead)
        edits.append(edit)
        spent += cost
    return best, "".join(edits)


def _rows(turns: DataFrame) -> DataFrame:
    """Turns with nulls in role and text as one space."""
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation in ``turns`` (``conv_id, turn, role, text``) and its cheapest edits.

    Rows are taken by turn, rows without a turn first, equal turns by role and text. Returns per ``conv_id``:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: rows by their first fault (no text but white space; role and text of an earlier row; cut off);
    * ``illegal``: neighbouring rows whose speakers cannot follow each other;
    * ``cost`` and ``audit``: cost and initials of the edits, in order (``K``, ``R``, ``D``, ``I``).

    Other columns are ignored. An empty table gives none.
    """
    text = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = F.when(text == "", "-").when(~F.substring(text, -1, 1).isin(".", "!", "?"), "t").otherwise("")
    said = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    rows = _rows(turns).select("conv_id", "turn", "role", "text", fault.alias("fault"), said.alias("said"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    compact = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "said")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string").fields])

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = (_repair(conversation, members) for conversation, members in groupby(rows, lambda row: row[0]))
        yield from _in_batches(found, schema)

    return compact.mapInArrow(repairs, schema)


def _repair(conversation: object, rows: Iterator[tuple]) -> tuple:
    seen, codes, faults = set(), [], {"-": 0, "d": 0, "t": 0, "": 0}
    first = last = before = None
    turns = illegal = 0
    for _, turn, initial, fault, said in rows:
        if turn is not None:
            first, turns, last = turn if first is None else first, turns + (turn != last), turn
        if before is not None and before + initial not in ("su", "ua", "au"):
            illegal += 1
        before = initial
        if fault != "-" and said in seen:
            fault = "d"
        seen.add(said)
        faults[fault] += 1
        speaker = initial if initial in ("s", "u", "a") else "o"
        codes.append("-" if fault in ("-", "d") else speaker.upper() if fault == "t" else speaker)
    cost, audit = cheapest_edits("".join(codes))
    gaps = last - first + 1 - turns if turns else 0
    return conversation, gaps, faults["-"], faults["d"], faults["t"], illegal, cost, audit


def _in_batches(rows: Iterator[tuple], schema: T.StructType, size: int = 5000, characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow, held, length = to_arrow_schema(schema), [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)

    for row in rows:
        held.append(row)
        length += len(row[-1] or "")
        if len(held) >= size or length > characters:
            yield batch()
            held, length = [], 0
    if held:
        yield batch()


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, edit, role, text`` of every edit, in order, from rows led by their conversation's audit."""
    conversation, audit, at, last = None, "", 0, ""

    def inserts() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at : at + 1] == INSERT:
            at, last = at + 1, _OTHER.get(last, "u")
            yield conversation, INSERT, SPEAKER[last], ""

    for batch in batches:
        for conv_id, is_row, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield from inserts()
            if not is_row:
                conversation, audit, at, last = conv_id, text, 0, ""
                continue
            edit, at = audit[at], at + 1
            if edit == REROLE:
                role = SPEAKER[_OTHER.get(last, "u")]
            if edit != DELETE:
                last = role[:1]
            yield conv_id, edit, role, text
    yield from inserts()


def _with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    rows = _rows(turns).select("conv_id", F.lit(True).alias("is_row"), "turn", "role", "text")
    nothing = F.lit(None)
    leads = repairs.select("conv_id", F.lit(False).alias("is_row"), nothing.cast(turns.schema["turn"].dataType).alias("turn"), nothing.cast("string").alias("role"), F.col("audit").alias("text"))
    both = rows.unionByName(leads).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "is_row", F.asc_nulls_first("turn"), "role", "text").select("conv_id", "is_row", "role", "text")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: ``conv_id, position`` (from 0), ``edit, role, text``."""
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("position long, edit string, role string, text string").fields])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (step for step in _edited(batches) if step[1] != DELETE)
        numbered = ((c, i, *step[1:]) for c, steps in groupby(kept, lambda step: step[0]) for i, step in enumerate(steps))
        yield from _in_batches(numbered, schema)

    return _with_edits(turns, repairs).mapInArrow(write, schema)


def repair_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of the repaired ``role:text`` lines joined by line feeds."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digest(steps: Iterator[tuple]) -> str:
        total, joint = hashlib.sha256(), b""
        for _, edit, role, text in steps:
            if edit != DELETE:
                total.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        return total.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((c, digest(steps)) for c, steps in groupby(_edited(batches), lambda step: step[0])), schema)

    return _with_edits(turns, repairs).mapInArrow(digests, schema)
