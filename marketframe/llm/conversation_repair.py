"""Repair of conversations to an optional system turn followed by pairs of a user and an assistant turn.

Each turn may be kept, given the role that fits (``R``) or deleted, and turns
without text may be inserted; the repair with the lowest cost is taken, of
equally cheap ones that with the least audit string.  The audit names the edits in
order: ``K``, ``R``, ``D`` and ``I``.

The allowed conversations form a grammar whose symbols are pairs of places in
the dialogue: (p, q) covers the turns that lead from place p to place q, and
every binary rule reads (p, q) -> (p, r) (r, q).  A span of turns has a cell per
symbol with its lowest (cost, audit).  Cells of single turns include the turns
that may be inserted before them; longer spans are combined from their halves,
bottom-up by length.  Two parts of any span always meet at one place r, so one
cut of each span gives the same cells as all cuts would, and long conversations
can be parsed in pieces by different tasks.

Turns are ordered by number (nulls first), role and text.  A turn's first fault counts:
``blank`` without text, ``duplicate`` if an earlier turn has its role and text,
``truncated`` if it doesn't end with one of ``.!?``.  The first two must be deleted; a
truncated turn costs extra unless deleted.  A null role or text counts as empty.
Rows without a conversation id are left out.  Repeated rows are duplicates.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, product

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from marketframe.session import new_work_dir

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
PIECE_TURNS = 2000
PIECE_BYTES = 8 << 20

# Places in a dialogue: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
RULES = [((p, q), (p, r), (r, q)) for p, r, q in product(range(4), repeat=3)]
ADJACENT = ("su", "ua", "au")

Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts."""
    out: Cells = {}
    for whole, first, second in RULES:
        if first in left and second in right:
            (a, x), (b, y) = left[first], right[second]
            best = out.get(whole)
            if best is None or a + b < best[0] or a + b == best[0] and x + y < best[1]:
                out[whole] = (a + b, x + y)
    return out


def combine_all(spans: list[Cells]) -> Cells:
    """Cells of neighbouring spans together, combined in pairs until one is left."""
    while len(spans) > 1:
        spans = [combine(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache
def insertions() -> Cells:
    """Cells of a span without turns: whatever can be inserted there."""
    cells = {(p, p): (0, "") for p in range(4)}
    one = cells | {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role != "s"}
    while (more := combine(cells, one)) != cells:
        cells = more
    return cells


@lru_cache
def turn_cells(initial: str, fault: str | None) -> Cells:
    """Cells of one turn with its role's initial, and of what is inserted before it."""
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        cells |= {(p, q): (extra, "K") if role == initial else (REROLE + extra, "R") for (p, role), q in NEXT.items() if role in (initial, "u", "a")}
    return combine(insertions(), cells)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``copies`` and the ``fault`` of the first of them; any further copy is a duplicate."""
    turns = (turns.where("conv_id is not null")
             .select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    message = ["conv_id", "role", "message"]
    hashed = turns.withColumn("message", F.md5("text"))
    # a null turn comes first, and min() skips it
    repeated = (hashed.groupBy(*message).agg(F.count("*").alias("times"), F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
                .where("times > 1").drop("times"))
    found = hashed.join(repeated, message, "left")
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(end == "", "blank").when(~F.col("first.turn").eqNullSafe(F.col("turn")) & F.col("first").isNotNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return found.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def _pieces(turns: DataFrame) -> DataFrame:
    """Runs of neighbouring turns with their cells; a conversation's pieces are numbered in order."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = _parse_datatype_string(
        f"conv_id {id_type}, piece long, roles array<string>, texts array<string>, copies array<long>, cells string, size long, "
        "blank long, duplicate long, truncated long, illegal long, first_turn long, last_turn long, turns long, first_role string, last_role string")

    def piece(conv_id: object, number: int, rows: list[dict]) -> dict:
        spans, pairs, faults = [], 0, {"blank": 0, "duplicate": 0, "truncated": 0}
        for at, row in enumerate(rows):
            initial, more = row["role"][:1], row["copies"] - 1
            spans.append(turn_cells(initial, row["fault"]))
            if more:
                spans.append({(p, p): (DELETE * more, "D" * more) for p in range(4)})
                faults["blank" if row["fault"] == "blank" else "duplicate"] += more
                pairs += more  # no role may follow itself
            if row["fault"]:
                faults[row["fault"]] += 1
            if at:
                pairs += rows[at - 1]["role"][:1] + initial not in ADJACENT
        cells = combine_all(spans)
        numbers = [r["turn"] for r in rows if r["turn"] is not None]
        return faults | {"conv_id": conv_id, "piece": number, "roles": [r["role"] for r in rows], "texts": [r["text"] for r in rows],
                         "copies": [r["copies"] for r in rows], "cells": write_cells(cells), "size": sum(r["copies"] for r in rows), "illegal": pairs,
                         "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None, "turns": len(set(numbers)),
                         "first_role": rows[0]["role"][:1], "last_role": rows[-1]["role"][:1]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size, own = TaskContext.get().partitionId() << 33, [], 0, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held and (row["conv_id"] != own or len(held) >= PIECE_TURNS or size >= PIECE_BYTES):
                    done.append(piece(own, number, held))
                    number, held, size = number + 1, [], 0
                own = row["conv_id"]
                held.append(row)
                size += len(row["text"]) + row["copies"]
            if done:
                yield batch_of(done, schema)
        if held:
            yield batch_of([piece(own, number, held)], schema)

    # the start of a text keeps the sampled range bounds small
    placed = turns.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(100)))
    return placed.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, schema)


def batch_of(rows: list[dict], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))


def write_cells(cells: Cells) -> str:
    return " ".join(f"{p}{q}{cost}{audit}" for (p, q), (cost, audit) in cells.items())


def read_cells(text: str) -> Cells:
    out = {}
    for cell in text.split(" "):
        body = cell[2:]
        audit = body.lstrip("0123456789")
        out[int(cell[0]), int(cell[1])] = (int(body[:len(body) - len(audit)]), audit)
    return out


def _plan(parts: list[dict]) -> Iterator[dict]:
    whole = combine(combine_all([read_cells(p["cells"]) for p in parts]), insertions())
    cost, audit = min(whole[START, q] for q in COMPLETE if (START, q) in whole)
    numbered = [p for p in parts if p["turns"]]
    turns = sum(p["turns"] for p in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    report = {fault: sum(p[fault] for p in parts) for fault in ("blank", "duplicate", "truncated", "illegal")}
    report["illegal"] += sum(a["last_role"] + b["first_role"] not in ADJACENT for a, b in zip(parts, parts[1:]))
    report |= {"gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0, "cost": cost, "audit": audit}
    led = (len(audit) - audit.count("D")) % 2 == 1  # only a system turn makes the number odd
    at, before = 0, 0
    for part in parts:
        end, left = at, part["size"]
        while left:
            left -= audit[end] != "I"
            end += 1
        edits = audit[at:] if part is parts[-1] else audit[at:end]
        yield {"conv_id": part["conv_id"], "piece": part["piece"], "edits": edits, "before": before, "led": led} | (report if part is parts[0] else {})
        at, before = end, before + len(edits) - edits.count("D")


def _plans(pieces: DataFrame) -> DataFrame:
    """Join each conversation's pieces: per piece its ``edits`` and the number of turns ``before`` it; the first has the report."""
    id_type = pieces.schema["conv_id"].dataType.simpleString()
    schema = _parse_datatype_string(f"conv_id {id_type}, piece long, edits string, before long, led boolean, gaps long, blank long, duplicate long, "
                                    "truncated long, illegal long, cost long, audit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for _, parts in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            done += _plan(list(parts))
            if len(done) >= 5000:
                yield batch_of(done, schema)
                done = []
        yield batch_of(done, schema)

    narrow = pieces.drop("roles", "texts", "copies").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return narrow.mapInArrow(run, schema)


def edited_turns(piece: dict) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of each turn that the edits of one piece leave."""
    edits, at, place = piece["edits"], 0, piece["before"] + piece["led"]
    for role, text, copies in [*zip(piece["roles"], piece["texts"], piece["copies"]), (None, None, None)]:
        while at < len(edits) and (role is None or copies):
            edit, at = edits[at], at + 1
            if edit != "I":
                copies -= 1
            if edit != "D":
                fitting = "assistant" if place % 2 else "user"
                yield role if edit == "K" else fitting, "" if edit == "I" else text, edit
                place += 1


class RepairedConversations:
    """Results of ``repair_conversations``, read from the session's shared folder."""

    def __init__(self, plans: DataFrame, pieces: DataFrame):
        self._id_type = pieces.schema["conv_id"].dataType.simpleString()
        self._plans = plans
        self._pieces = pieces.select("conv_id", "piece", "roles", "texts", "copies").join(
            plans.select("conv_id", "piece", "edits", "before", "led"), ["conv_id", "piece"])

    def reports(self) -> DataFrame:
        """Per conversation with turns: its faults, and the ``cost`` and ``audit`` of its repair."""
        return self._plans.where("audit is not null").drop("piece", "edits", "before", "led")

    def turns(self) -> DataFrame:
        """The repaired turns: ``conv_id``, ``position`` (from 0), ``role``, ``text`` and the turn's ``edit``."""
        schema = _parse_datatype_string(f"conv_id {self._id_type}, position long, role string, text string, edit string")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in (row for batch in batches for row in batch.to_pylist()):
                yield batch_of([{"conv_id": piece["conv_id"], "position": piece["before"] + i, "role": role, "text": text, "edit": edit}
                                for i, (role, text, edit) in enumerate(edited_turns(piece))], schema)

        return self._pieces.mapInArrow(run, schema)

    def digests(self) -> DataFrame:
        """Per conversation ``repaired_sha256``, the hash of its repaired ``role:text`` lines.

        A hash needs its text in order, so one task reads a conversation, but only a batch of pieces at a time.
        """
        schema = _parse_datatype_string(f"conv_id {self._id_type}, repaired_sha256 string")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            done = []
            for conv_id, pieces in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
                digest, line_end = hashlib.sha256(), b""
                for piece in pieces:
                    for role, text, _ in edited_turns(piece):
                        digest.update(line_end + f"{role}:{text}".encode())
                        line_end = b"\n"
                done.append({"conv_id": conv_id, "repaired_sha256": digest.hexdigest()})
                if len(done) >= 5000:
                    yield batch_of(done, schema)
                    done = []
            yield batch_of(done, schema)

        return self._pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> RepairedConversations:
    """Repair conversations given as ``conv_id``, ``turn``, ``role`` and ``text``."""
    spark = turns.sparkSession
    pieces_path, plans_path = new_work_dir(spark, "conversation-pieces"), new_work_dir(spark, "conversation-plans")
    _pieces(faulty_turns(turns)).write.parquet(pieces_path)
    pieces = spark.read.parquet(pieces_path)
    _plans(pieces).write.parquet(plans_path)
    return RepairedConversations(spark.read.parquet(plans_path), pieces)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report and ``repaired_sha256`` of every id in ``conversations``; those without turns have zeros, an empty audit and no text."""
    repaired = repair_conversations(turns)
    found = repaired.reports().join(repaired.digests(), "conv_id")
    empty = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
            .fillna(empty | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
