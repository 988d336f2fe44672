"""Repair of conversation structure by a Viterbi search in parallel chunks.

A well-formed conversation is empty, or has turns of user and assistant in
alternation, the last one of the assistant, after at most one system turn. The
cheapest edits that make it so are found by dynamic programming over its turns.

Conversations can be of any length, so turns are cut into chunks. What the turns
after a chunk cost, for each state in which the chunk can end, is at first only
supposed. Every chunk works out its own costs from that; a chunk whose neighbour
then gives it other costs than supposed is run again, until they differ only by
a constant, which changes no decision. Costs soon stop depending on what comes
far behind, so few passes are needed. The edits are then traced forwards, in the
same way, with the state in which the turns before a chunk end.

Of equally cheap edits, those are taken whose letters come first: D(elete),
I(nsert), K(eep), R(ename the role).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslake.llm.batches import map_rows
from newslake.session import materialize

#: Turns in a chunk, as a power of two.
CHUNK_BITS = 16
RENAME, INSERT, DELETE, CUT_OFF = 2, 2, 3, 1
#: States: nothing yet, after a system turn, after a user's, after an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn that is inserted or renamed, and what it costs to end in each.
FOLLOWS = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * INSERT, INSERT, 0)
#: The states in which a turn with this role can stand as it is.
FITS = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,), NOTHING: ()}
ROLES = {USER: "user", ASSISTANT: "assistant"}

SPACE = r"\x20\x09-\x0D"
ORDER = ("conv_id", "turn", "role", "text")


def edge_costs(turns: list[int], after: list[int]) -> list[list[int]]:
    """The least cost from each turn on, for each state before it. ``after`` has those behind the last turn.

    A turn is its role's state, plus 4 if it was cut off, plus 8 if it has to go.
    """
    out = [list(after)]
    for turn in reversed(turns):
        then = out[-1]
        best = [DELETE + cost for cost in then]
        if turn < 8:
            cut = CUT_OFF if turn & 4 else 0
            best = [min(cost, RENAME + cut + then[FOLLOWS[state]]) for state, cost in enumerate(best)]
            for state in FITS[turn & 3]:
                best[state] = min(best[state], cut + then[turn & 3])
        for _ in range(2):  # two turns can be inserted in a row
            best = [min(cost, INSERT + best[FOLLOWS[state]]) for state, cost in enumerate(best)]
        out.append(best)
    return out[::-1]


def trace(turns: list[int], after: list[int], state: int, last: bool) -> tuple[str, int, int]:
    """The letters of the cheapest edits from a state on, their cost, and the state at the end."""
    costs, letters, total = edge_costs(turns, after), [], 0
    for at, turn in enumerate(turns):
        cut = CUT_OFF if turn & 4 else 0
        while True:
            best, then = costs[at][state], costs[at + 1]
            if best == DELETE + then[state]:
                letter, price = "D", DELETE
            elif best == INSERT + costs[at][FOLLOWS[state]]:
                letter, price, state = "I", INSERT, FOLLOWS[state]
            elif state in FITS[turn & 3] and best == cut + then[turn & 3]:
                letter, price, state = "K", cut, turn & 3
            else:
                letter, price, state = "R", RENAME + cut, FOLLOWS[state]
            letters.append(letter)
            total += price
            if letter != "I":
                break
    while last and AT_END[state]:
        letters.append("I")
        total, state = total + INSERT, FOLLOWS[state]
    return "".join(letters), total, state


def _settled(chunks: DataFrame, edge: str, kind: str, at_edge: str, run: Callable, backwards: bool) -> DataFrame:
    """Add ``edge``, what each chunk's neighbour passes on to it.

    ``run`` gives what a chunk itself passes on; None if that is what it gets.
    ``at_edge`` is passed on to a conversation's outermost chunk, and supposed of
    all others at first.
    """
    def once(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != "passed"]
        schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
        return map_rows(rows.select(*others), f"{schema}, passed {kind}", lambda: lambda *row: (
            *row, run(dict(zip(others, row)))))

    supposed = F.expr(at_edge).cast(kind)
    # Where a conversation has one chunk, nothing is supposed.
    done = chunks.where("chunks = 1").withColumn(edge, supposed)
    rows, _folder = materialize(once(chunks.where("chunks > 1").withColumn(edge, supposed)), "chunk-edges")
    before = Window.partitionBy("conv_id").orderBy(F.desc("chunk") if backwards else F.asc("chunk")).rowsBetween(
        Window.unboundedPreceding, -1)
    while True:
        given = rows.withColumn("given", F.coalesce(F.last("passed", ignorenulls=True).over(before), supposed))
        if given.where(F.col("given") != F.col(edge)).isEmpty():
            return done.unionByName(rows.drop("passed"))
        same = given.where(F.col("given") == F.col(edge)).drop("given")
        again = once(given.where(F.col("given") != F.col(edge)).withColumn(edge, F.col("given")).drop("given"))
        rows, _folder = materialize(same.unionByName(again), "chunk-edges")


def _costs_before(chunk: dict) -> list[int] | None:
    if min(chunk["turns"]) >= 8:
        return None
    costs = edge_costs(chunk["turns"], chunk["after"])[0]
    return [cost - min(costs) for cost in costs]


def _state_after(chunk: dict) -> int | None:
    return None if min(chunk["turns"]) >= 8 else trace(chunk["turns"], chunk["after"], chunk["state"], False)[2]


def _faults(turns: DataFrame) -> DataFrame:
    """Add the first fault of each turn, if any, and ``code`` for the search."""
    look = F.xxhash64("role", "text")
    seen = turns.groupBy("conv_id", look.alias("look")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("conv_id").alias("seen_in"), "look", "first")
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    small = turns.withColumn("look", look).join(
        seen, F.col("conv_id").eqNullSafe(F.col("seen_in")) & (seen["look"] == look), "left").withColumn("fault", fault)
    more = F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    return small.select("conv_id", "turn", "place", "fault", (state + more).alias("code"))


def _illegal(turns: list[int]) -> int:
    return sum((a & 3, b & 3) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(turns, turns[1:]))


def _edited(places: list[int], edits: str, state: int, turns: list[int]) -> Iterator[tuple]:
    """(place, at, role, kept) of the turns that stay or are new; the role is null where it stays."""
    row, new = 0, 0
    for letter in edits:
        if letter in "IR":
            state = FOLLOWS[state]
        elif letter == "K":
            state = turns[row] & 3
        # Turns inserted at the end stand behind the last one.
        place, at = (places[row], new) if row < len(places) else (places[-1], len(edits) + new)
        if letter == "I":
            new += 1
            yield place, at, ROLES[state], False
            continue
        if letter != "D":
            yield place, at, ROLES[state] if letter == "R" else None, True
        row, new = row + 1, 0


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report of each conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. A null role or text counts as one
    space. Turns stand in order of number, those without one first; equal numbers
    in order of role and text. Rows with a null conv_id are one conversation.
    Other columns are ignored.

    The report has conv_id; gaps, the turn numbers missing between the first and
    the last; blank, duplicate and truncated turns, each counted by its first
    fault; illegal, neighbouring turns whose roles cannot follow each other; the
    cost of the edits, and their letters as audit. The repaired turns have
    conv_id, role and text, and place and at for their order.
    """
    space = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    # Sorted ranges spread a very long conversation over tasks; places are numbered across them.
    placed, _folder = materialize(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *space).repartitionByRange(*ORDER)
                                  .sortWithinPartitions(*ORDER).withColumn("place", F.monotonically_increasing_id()), "placed-turns")
    faults, _folder = materialize(_faults(placed), "turn-faults")
    chunks = faults.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", "code"))).alias("rows"))
    whole = Window.partitionBy("conv_id")
    chunks, _folder = materialize(chunks.select(
        "conv_id", "chunk", F.col("rows.place").alias("places"), F.col("rows.code").alias("turns"),
        F.count(F.lit(1)).over(whole).alias("chunks"), (F.max("chunk").over(whole) == F.col("chunk")).alias("last"),
        F.lag(F.element_at("rows.code", -1)).over(whole.orderBy("chunk")).alias("before")), "turn-chunks")
    costs = _settled(chunks, "after", "array<int>", f"array{AT_END}", _costs_before, backwards=True)
    states, _folder = materialize(_settled(costs, "state", "int", str(NOTHING), _state_after, backwards=False), "chunk-states")

    def edit():
        def row(conv_id, chunk, places, codes, last, before, after, state):
            letters, cost, _ = trace(codes, after, state, last)
            kept = [dict(zip(("place", "at", "role", "kept"), x)) for x in _edited(places, letters, state, codes)]
            return conv_id, chunk, letters, cost, _illegal(codes if before is None else [before, *codes]), kept
        return row

    kind = placed.schema["conv_id"].dataType.simpleString()
    edits, _folder = materialize(map_rows(
        states.select("conv_id", "chunk", "places", "turns", "last", "before", "after", "state"),
        f"conv_id {kind}, chunk long, audit string, cost long, illegal long, "
        "kept array<struct<place:long,at:int,role:string,kept:boolean>>", edit), "turn-edits")
    by_fault = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    numbers = faults.groupBy("conv_id", "turn").agg(*by_fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
    audits = edits.groupBy(F.col("conv_id").alias("edited_id")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    report = numbers.join(audits, F.col("conv_id").eqNullSafe(F.col("edited_id"))).drop("edited_id")
    kept = edits.select("conv_id", F.inline("kept"))
    texts = placed.select(F.col("place"), F.col("role").alias("old"), "text")
    repaired = kept.where("kept").join(texts, "place").select(
        "conv_id", "place", "at", F.coalesce("role", "old").alias("role"), "text").unionByName(
        kept.where("not kept").select("conv_id", "place", "at", "role", F.lit("").alias("text")))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of role:text lines, for repaired turns. No conversation is held in memory."""
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(conv_id, digest):
            return pa.RecordBatch.from_arrays([pa.array([conv_id], arrow), pa.array([digest.hexdigest()])],
                                              names=["conv_id", "repaired_sha256"])
        current, digest, arrow = None, None, None
        for batch in batches:
            arrow = batch.column(0).type
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is not None and conv_id == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        yield out(current, digest)
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield out(current, digest)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "at").select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind.simpleString()}, repaired_sha256 string")


def conversations_repaired(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The report of each conversation in ``ids``, with a digest of its repaired turns.

    One without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    ids = ids.select("conv_id").distinct()
    parts = [report.withColumnRenamed("conv_id", "id0"), conversation_digests(repaired).withColumnRenamed("conv_id", "id1")]
    joined = reduce(lambda df, x: df.join(x[1], F.col("conv_id").eqNullSafe(F.col(f"id{x[0]}")), "left"), enumerate(parts), ids)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
