"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of place.

Turns are sorted over all tasks at once, so the longest conversation is split
among several.  A task finds the cheapest edits of every conversation that
lies within it.  Of one that goes on in another task, or is very long, it
keeps pieces with the cheapest edits between all pairs of states; these are
joined in order, and the pieces are then edited as the joined path says.

Turns follow their number, nulls first, then role and text.  A null role or
text is read as one space.  A turn is faulty if it is blank, repeats an
earlier turn's role and text, or doesn't end in ``.``, ``!`` or ``?``; the
first of these that applies counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.store import map_arrow, stored
from chatpulse.llm.turn_search import COMPLETE, NOTHING, STATES, Turn, best, cheapest, edited, inserted, joined

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns of a conversation that one task holds at a time.
PIECE_TURNS = 1024
ORDER = ["conv_id", "turn", "role", "text", "_tie"]
COUNTS = ["blank", "duplicate", "truncated", "illegal"]
REPORT = f"gaps long, {', '.join(f'{name} long' for name in COUNTS)}, cost long, audit string"
PIECE = (f"{', '.join(f'{name} long' for name in COUNTS)}, numbers long, first_number long, last_number long, first_role string, last_role string, "
         "paths array<struct<start: int, end: int, cost: long, edits: string>>, roles array<string>, texts array<string>, faults array<string>, "
         "repaired string")


def with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)`` and ``_tie``, which tells equal turns apart."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("_tie"))
    said = F.md5(F.concat_ws("\0", F.col("conv_id").isNull().cast("string"), F.col("conv_id").cast("string"),
                             F.length("role").cast("string"), "role", "text").cast("binary"))
    rows = rows.withColumn("_said", said)
    repeated = (rows.groupBy("_said").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("turn", "_tie")).alias("_first"))
                .where("_n > 1").select("_said", F.col("_first._tie").alias("_first")))
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (F.when(visible == "", "blank").when(F.col("_first") != F.col("_tie"), "duplicate")
             .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.join(repeated, "_said", "left").select(*ORDER, fault.alias("fault"))


def _piece(rows: list[dict], whole: bool) -> dict:
    """What is known of consecutive turns of one conversation; ``whole`` if there are no others."""
    turns = [Turn(row["role"], row["text"], row["fault"]) for row in rows]
    numbers = [row["turn"] for row in rows if row["turn"] is not None]
    initials = [turn.role[:1] for turn in turns]
    piece = {"conv_id": rows[0]["conv_id"], "illegal": sum(map(_illegal, initials, initials[1:])),
             **{name: sum(turn.fault == name for turn in turns) for name in COUNTS[:3]},
             "numbers": len(set(numbers)), "first_number": min(numbers, default=None), "last_number": max(numbers, default=None),
             "first_role": initials[0], "last_role": initials[-1], "roles": None, "texts": None, "faults": None, "repaired": None}
    paths = cheapest(turns, (NOTHING,), COMPLETE) if whole else cheapest(turns)
    if whole:
        piece["repaired"] = _text(turns, best(paths)[1])
    else:
        piece |= {"roles": [t.role for t in turns], "texts": [t.text for t in turns], "faults": [t.fault for t in turns]}
    return piece | {"paths": [{"start": s, "end": e, "cost": cost, "edits": edits} for (s, e), (cost, edits) in paths.items()]}


def _illegal(one: str, next_one: str) -> bool:
    return one + next_one not in ("su", "ua", "au")


def _text(turns: list[Turn], edits: str) -> str:
    lines, state, used = edited(turns, edits)
    return "\n".join(lines + inserted(edits[used:], state))


def _pieces(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pieces of sorted turns, numbered by task and place.  A task's first and last conversation may go on elsewhere."""
    rows = (row for batch in batches for row in batch.to_pylist())
    place, first, held = 0, True, []

    def flushed(whole: bool) -> pa.RecordBatch:
        nonlocal place
        place += 1
        return pa.RecordBatch.from_pylist([{"at": (held[0]["_task"] << 40) + place, **_piece(held, whole)}], schema)

    for row in rows:
        over = bool(held) and row["conv_id"] != held[0]["conv_id"]
        if over or len(held) == PIECE_TURNS:
            yield flushed(over and not first)
            first, held = not over, []
        held.append(row)
    if held:
        yield flushed(False)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row["conv_id"])


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Join each conversation's pieces in order."""
    for conv_id, pieces in _by_conversation(batches):
        counts, paths, role, low, high, numbers = dict.fromkeys(COUNTS, 0), {(s, s): (0, "") for s in STATES}, None, None, None, 0
        for piece in pieces:
            counts = {name: counts[name] + piece[name] for name in COUNTS}
            counts["illegal"] += role is not None and _illegal(role, piece["first_role"])
            role = piece["last_role"]
            if piece["numbers"]:
                numbers += piece["numbers"] - (high == piece["first_number"])
                low, high = piece["first_number"] if low is None else low, piece["last_number"]
            paths = joined(paths, {(p["start"], p["end"]): (p["cost"], p["edits"]) for p in piece["paths"]})
        cost, audit = best(paths)
        gaps = high - low + 1 - numbers if numbers else 0
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "gaps": gaps, **counts, "cost": cost, "audit": audit}], schema)


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edit pieces in order; each conversation's edits come first."""
    for conv_id, pieces in _by_conversation(batches):
        edits, at, used, state = next(pieces)["audit"], 0, 0, NOTHING
        for piece in pieces:
            turns = [Turn(*turn) for turn in zip(piece["roles"], piece["texts"], piece["faults"])]
            length = _edits_for(edits, used, len(turns))
            lines, state, _ = edited(turns, edits[used:used + length], state)
            at, used = piece["at"], used + length
            if lines:
                yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "at": at, "repaired": "\n".join(lines)}], schema)
        if rest := inserted(edits[used:], state):
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "at": at + 1, "repaired": "\n".join(rest)}], schema)


def _edits_for(edits: str, used: int, turns: int) -> int:
    """How many edits from ``used`` on it takes to use up ``turns`` turns."""
    at = used
    while turns:
        turns -= edits[at] != "I"
        at += 1
    return at - used


def _mapped(df: DataFrame, function, fields: str) -> DataFrame:
    schema = df.sparkSession.createDataFrame([], fields).toArrow().schema
    return map_arrow(df, lambda batches: function(batches, schema), fields)


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for conv_id, parts in _by_conversation(batches):
        digest = hashlib.sha256()
        for i, part in enumerate(parts):
            digest.update(("\n" * (i > 0) + part["repaired"]).encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}], schema)


def text_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: the checksum of each repaired conversation's lines, read row by row."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return _mapped(ordered, _digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the repaired conversations.

    ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``.  The report
    counts missing turn numbers (``gaps``), faults and illegal neighbours, and
    has the cheapest edits (``audit``) and their ``cost``.  Repaired turns are
    lines ``role:text``; a very long conversation has several rows, in the
    order of ``at``, and an emptied one has none or an empty text.
    """
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_faults(turns).repartitionByRange(tasks, *ORDER).sortWithinPartitions(*ORDER)
    pieces = stored(_mapped(ordered.withColumn("_task", F.spark_partition_id().cast("long")), _pieces, f"at long, {key}, {PIECE}"),
                    "conversation-pieces")

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "at")

    reports = stored(_mapped(in_order(pieces.drop("roles", "texts", "faults", "repaired")), _reports, f"{key}, {REPORT}"),
                     "conversation-reports")
    split = pieces.where("repaired is null").select("conv_id", "at", F.lit(None).cast("string").alias("audit"), "roles", "texts", "faults")
    listed = split.select(F.col("conv_id").alias("_listed")).distinct()
    paths = (reports.join(listed, F.col("conv_id").eqNullSafe(F.col("_listed")), "left_semi")
             .select("conv_id", F.lit(-1).cast("long").alias("at"), "audit"))
    edited_pieces = _mapped(in_order(paths.unionByName(split, allowMissingColumns=True)), _edited, f"{key}, at long, repaired string")
    return reports, pieces.where("repaired is not null").select("conv_id", "at", "repaired").unionByName(edited_pieces)
