"""Repair of conversations: every one becomes an optional system turn and pairs of user and assistant turns.

The cheapest edits come from a dynamic program over the turns of a conversation
and four states. It keeps the costs of the remaining turns only at every
square-root-th turn and computes the others again, block by block, while it
walks forward and writes down the edits. It sees two letters per turn; the
texts themselves pass through in order and are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.llm.text import text_slices
from kvartal.plans.storage import materialize

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# States by what was written last: nothing, a system turn, a user turn, an assistant turn.
FITTING = ("su", "u", "a", "u")
AFTER = {"s": 1, "u": 2, "a": 3}
WRITTEN = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


def moves(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that a turn allows, in the order of their letters."""
    yield "D", DELETE, state
    if fault in "-t":
        extra = TRUNCATED if fault == "t" else 0
        if role in FITTING[state]:
            yield "K", extra, AFTER[role]
        yield "R", REROLE + extra, WRITTEN[state]


def with_inserts(costs: list[int]) -> list[int]:
    """The least costs per state if up to two turns may be inserted first; more never pay."""
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[WRITTEN[s]]) for s in range(4)]
    return costs


ENDED = with_inserts([0, 1 << 60, 1 << 60, 0])


def costs_before(roles: str, faults: str, at: int, after: list[int]) -> list[int]:
    """Least costs from turn `at` on, per state, given those from the next turn on."""
    return with_inserts([min(c + after[to] for _, c, to in moves(roles[at], faults[at], s)) for s in range(4)])


def least_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair and its edits: D(elete), I(nsert), K(eep) and R(erole), the ASCII-least of the cheapest.

    `roles` has the initials of the turns and `faults` a letter for each: b(lank)
    and d(uplicate) turns must go, t(runcated) ones cost one more, - is none.
    """
    n = len(roles)
    width = isqrt(n) + 1
    kept, costs = {n: ENDED}, ENDED
    for at in range(n - 1, -1, -1):
        costs = costs_before(roles, faults, at, costs)
        if at % width == 0:
            kept[at] = costs
    total, state, edits = costs[0], 0, []
    for start in range(0, n, width):
        stop = min(start + width, n)
        block = [kept[stop]]
        for at in range(stop - 1, start - 1, -1):
            block.append(costs_before(roles, faults, at, block[-1]))
        for at in range(start, stop):
            here, after = block[stop - at], block[stop - at - 1]
            while True:
                tight = [(e, to) for e, c, to in moves(roles[at], faults[at], state) if c + after[to] == here[state]]
                if here[state] == INSERT + here[WRITTEN[state]]:
                    tight.append(("I", WRITTEN[state]))
                edit, state = min(tight)
                edits.append(edit)
                if edit != "I":
                    break
    while ENDED[state]:
        edits.append("I")
        state = WRITTEN[state]
    return total, "".join(edits)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their `place` in the order of conversation, turn, role and text, and what the edits depend on.

    Sorting by ranges deals a conversation of very many turns to several tasks.
    """
    by_turn = ["conv_id", F.asc_nulls_first("turn")]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    first = F.substring("role", 1, 1)
    placed = turns.repartitionByRange(*by_turn).sortWithinPartitions(*by_turn, "role", "text").withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "initial": F.when(first.isin("s", "u", "a"), first).otherwise("o"),
            "fault": F.when(last == "", "b").when(~last.rlike("[.!?]"), "t").otherwise("-"),
            "digest": F.unhex(F.sha2("text", 256)),
        }
    )
    # Stored: the bounds of the ranges are sampled, so another run could number the turns differently.
    return materialize(placed, "conversation-turns")


def joined(letters: str, order: str) -> Column:
    """The strings of a group in order, as one string."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, letters))), lambda x: x[letters]), "").alias(letters)


def conversation_letters(placed: DataFrame) -> DataFrame:
    """Per conversation `initials` and `faults`, a letter for each turn, and `gaps`, the turn numbers missing between its first and last."""
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    repeated = F.col("is_first").isNull() & (F.col("fault") != "b")
    turns = placed.select("conv_id", "place", "initial", "fault").join(firsts, "place", "left").withColumn(
        "fault", F.when(repeated, "d").otherwise(F.col("fault"))
    )
    # First by runs of at most a million places, so that a task holds one letter a turn of a very long conversation.
    runs = turns.groupBy("conv_id", F.shiftright("place", 20).alias("run")).agg(joined("initial", "place"), joined("fault", "place"))
    letters = runs.groupBy("conv_id").agg(joined("initial", "run").alias("initials"), joined("fault", "run").alias("faults"))
    numbers = placed.groupBy("conv_id").agg(F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("known"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("known"), F.lit(0)).alias("gaps")
    return letters.join(numbers.select("conv_id", gaps), "conv_id")


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def planned_repairs(letters: DataFrame) -> DataFrame:
    """Per conversation its faults and the edits that repair it at the least cost."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short_edits = lru_cache(1 << 16)(least_edits)
        for batch in batches:
            rows = []
            for roles, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist(), strict=True):
                cost, audit = (short_edits if len(roles) <= 64 else least_edits)(roles, faults)
                illegal = sum(pair not in LEGAL for pair in zip(roles, roles[1:], strict=False))
                rows.append((*map(faults.count, "bdt"), illegal, cost, audit))
            made = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.string())]
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *made], names)

    return letters.mapInArrow(plan, f"conv_id {letters.schema['conv_id'].dataType.simpleString()}, {REPORT}")


def edited_turns(placed: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of `repairs`, numbered from 0; each partition holds whole conversations in order.

    The edits of a conversation come just before its turns, so a task holds
    only them and the turn at hand.
    """
    kind = placed.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = placed.select("conv_id", "place", "role", "text", F.lit(None).cast("string").alias("audit")).unionByName(edits)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, turn, state = "", 0, 0, 0
        for part in text_slices(batches):
            rows: list[tuple] = []

            def write(conversation, role: str, text: str) -> None:
                nonlocal turn, state
                rows.append((conversation, turn, role, text))
                turn, state = turn + 1, AFTER[role[0]]

            for conversation, role, text, edits in zip(*[part.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit")], strict=True):
                if edits is not None:
                    audit, at, turn, state = edits, 0, 0, 0
                else:
                    if audit[at] != "D":
                        write(conversation, role if audit[at] == "K" else ROLES[WRITTEN[state]], text)
                    at += 1
                while audit[at : at + 1] == "I":
                    write(conversation, ROLES[WRITTEN[state]], "")
                    at += 1
            if rows:
                types = [part.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "text"])

    return both.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(edit, f"conv_id {kind}, turn long, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the newline-joined `role:text` lines of each conversation, in `repaired_sha256`.

    `turns` are as `edited_turns` gives them: whole conversations in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None
        for part in batches:
            done = []
            for conversation, turn, role, text in zip(*[part.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")], strict=True):
                if turn == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    state, current = hashlib.sha256(), conversation
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if done:
                yield batch_of(done, part)
        if state:
            yield batch_of([(current, state.hexdigest())], part)

    def batch_of(done: list[tuple], part: pa.RecordBatch) -> pa.RecordBatch:
        ids, digests = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, part.schema.field("conv_id").type), pa.array(digests)], ["conv_id", "repaired_sha256"])

    return turns.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (`conv_id`, `turn`, `role`, `text`) and a report with a row per conversation.

    A repaired conversation is empty, or pairs of a user and an assistant turn,
    with a system turn before them at most. Keeping a turn costs nothing, giving
    it another role 2, inserting an empty one 2 and deleting one 3. Blank turns
    and repetitions must be deleted. A kept turn that breaks off, without a
    closing mark at its end, costs one more. Of equally cheap repairs the one
    whose edits are least as text is taken.

    The report has `gaps` (turn numbers missing in between), the number of
    `blank`, `duplicate` and `truncated` turns, each counted for its first fault,
    `illegal` (neighbours whose roles do not follow each other), `cost` and
    `audit`, the edits by their initials.

    Turns are ordered by number, nulls first, then by role and text. A null role
    or text is read as empty. Turns without a conversation id take no part, and
    other columns are left out.
    """
    known = turns.filter(F.col("conv_id").isNotNull())
    given = known.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = numbered_turns(given)
    repairs = materialize(planned_repairs(conversation_letters(placed)), "conversation-repairs")
    return edited_turns(placed, repairs), repairs
