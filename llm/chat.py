"""Repair the order of roles in conversations at the least cost, and render them for training.

A legal conversation is an optional system turn, then user and assistant in
alternation, starting with the user.  Dynamic programming over this automaton
decides for every turn whether to keep its role, merge it into the turn before,
relabel it, or put an empty turn in front of it.

Conversations are cut into segments of bounded length.  A segment's costs from
each state to each state are a small matrix; those of a long conversation are
combined in order, which gives each segment its first and last state, and the
segments are then repaired independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiered.session import materialize

ROLES = ["system", "user", "assistant"]
START = 3
FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL, LABEL = 1.0, 2.0, 3.0, 0.5

SEGMENT_TURNS = 512

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"

SEGMENTS = "conv_id long, part long, roles array<string>, texts array<string>"
RENDERED = "conv_id long, part long, text string, merged long, relabelled long, inserted long, cost double"


def moves(state: int, role: int | None) -> list[tuple[int, float, int | None]]:
    """Ways to take a turn of ``role`` after ``state``: the new state, the cost, and the empty turn put before it, if any."""
    found = []
    for new in range(len(ROLES)):
        cost = 0.0 if new == role else LABEL if role is None else RELABEL
        if new == state:
            found.append((new, cost + MERGE, None))
        elif new in FOLLOWS[state]:
            found.append((new, cost, None))
        else:
            found += [(new, cost + INSERT, empty) for empty in FOLLOWS[state] if new in FOLLOWS[empty]][:1]
    return found


MOVES = {(state, role): moves(state, role) for state in FOLLOWS for role in [None, 0, 1, 2]}


def known_role(role: str | None) -> int | None:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else None


def costs(roles: list[str | None], first: int) -> list[dict[int, tuple[float, int, int | None]]]:
    """For each turn the least cost of every state after it, the state before, and the empty turn inserted."""
    table, at = [], {first: 0.0}
    for role in map(known_role, roles):
        step: dict[int, tuple[float, int, int | None]] = {}
        for state, so_far in at.items():
            for new, cost, empty in MOVES[state, role]:
                if new not in step or so_far + cost < step[new][0]:
                    step[new] = (so_far + cost, state, empty)
        table.append(step)
        at = {state: best[0] for state, best in step.items()}
    return table


def render(roles: list[str | None], texts: list[str | None], first: int = START, last: int | None = None, closing: bool = True) -> tuple:
    """The repaired segment as text, with the numbers of merged, relabelled and inserted turns and the cost."""
    table = costs(roles, first)
    state = min(table[-1], key=lambda s: (table[-1][s][0], s)) if last is None else last
    cost, path = table[-1][state][0], []
    for step in reversed(table):
        path.append((state, step[state][1], step[state][2]))
        state = step[state][1]
    out, counts = [], [0, 0, 0]
    for (new, before, empty), role, text in zip(reversed(path), roles, texts):
        text = (text or "").replace("<|", "< |")
        if new == before:
            out.append("\n" + text)
        else:
            out.append("" if before == START else CLOSE)
            out.append("" if empty is None else OPEN.format(role=ROLES[empty]) + CLOSE)
            out.append(OPEN.format(role=ROLES[new]) + text)
        counts[0] += new == before
        counts[1] += new != known_role(role)
        counts[2] += empty is not None
    return "".join(out) + CLOSE * closing, *counts, cost


def _segments(turns: DataFrame) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in ("conv_id", "turn", "role", "text")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))
            out = []
            for conv_id, own in groupby(rows, key=lambda r: r[0]):
                own = list(own)
                for i in range(0, len(own), SEGMENT_TURNS):
                    some = own[i : i + SEGMENT_TURNS]
                    out.append((conv_id, part, [r[1] for r in some], [r[2] for r in some]))
                    part += 1
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["conv_id", "part", "roles", "texts"])

    ordered = turns.select("conv_id", "turn", "role", "text").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(cut, SEGMENTS)


def _realigned(segments: DataFrame) -> DataFrame:
    """The same turns in segments that begin at every ``SEGMENT_TURNS`` turns of a conversation, numbered from 0."""
    size = F.size("roles")
    before = F.sum(size).over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = segments.withColumn("begin", F.coalesce(before, F.lit(0))).withColumn("end", F.col("begin") + size)
    numbers = F.sequence(F.expr(f"begin div {SEGMENT_TURNS}"), F.expr(f"(end - 1) div {SEGMENT_TURNS}"))
    pieces = placed.withColumn("number", F.explode(numbers))
    first = F.greatest(F.col("number") * SEGMENT_TURNS - F.col("begin"), F.lit(0)).cast("int")
    last = F.least((F.col("number") + 1) * SEGMENT_TURNS - F.col("begin"), size).cast("int")
    own = [F.slice(c, first + 1, last - first).alias(c) for c in ("roles", "texts")]
    gathered = pieces.select("conv_id", "number", F.struct("part", *own).alias("piece")).groupBy("conv_id", "number")
    gathered = gathered.agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return gathered.select("conv_id", F.col("number").alias("part"), F.flatten("pieces.roles").alias("roles"), F.flatten("pieces.texts").alias("texts"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every conversation of ``turns`` (conv_id, turn, role, text) with its roles repaired.

    Returns conv_id, part, text, merged, relabelled, inserted and cost.  A
    conversation has one row, with part 0, or one for every ``SEGMENT_TURNS`` turns,
    whose texts in order make up its own.  Rows equal
    in all four columns are one turn; turns with equal numbers go by role and
    text, those without a number come last.  Case and padding of roles are
    ignored; a missing or unknown role may become any at a small cost.  A missing
    text is empty, and markers within a text are broken up.  Rows without a
    conv_id are one conversation.  Other columns are ignored; an empty table
    gives no rows.
    """
    segments = materialize(_segments(turns), "chat-segments")

    def repeated(table: DataFrame, name: str) -> tuple[DataFrame, Column]:
        found = table.groupBy(F.col("conv_id").alias(name)).agg(F.count("*").alias("n")).filter("n > 1").select(name)
        return found, F.col("conv_id").eqNullSafe(F.col(name))

    # Tasks and batches may have cut short conversations too.
    cut = repeated(segments, "cut_id")
    whole = segments.join(*cut, "left_anti").withColumn("part", F.lit(0).cast("long"))
    realigned = materialize(_realigned(segments.join(*cut, "left_semi")), "chat-parts")
    several = realigned.join(*repeated(realigned, "long_id"), "left_semi").select("conv_id", "part", "roles")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for roles in batch.column("roles").to_pylist():
                ends = [costs(roles, first)[-1] for first in range(4)]
                found.append([end[s][0] if s in end else np.inf for end in ends for s in range(4)])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), pa.array(found)], ["conv_id", "part", "costs"])

    def join_up(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        steps = np.array(group.column("costs").to_pylist()).reshape(-1, 4, 4)
        at, came = np.array([np.inf, np.inf, np.inf, 0.0]), []
        for step in steps:
            total = at[:, None] + step
            came.append(total.argmin(axis=0))
            at = total.min(axis=0)
        last = [int(at.argmin())]
        for best in reversed(came):
            last.append(int(best[last[-1]]))
        last = last[::-1]
        closing = [False] * (len(steps) - 1) + [True]
        ids = {"id": group.column("conv_id"), "number": group.column("part")}
        return pa.table({**ids, "first": last[:-1], "last": last[1:], "closing": closing})

    states = several.mapInArrow(weigh, "conv_id long, part long, costs array<double>").groupBy("conv_id")
    states = states.applyInArrow(join_up, "id long, number long, first long, last long, closing boolean")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text", "merged", "relabelled", "inserted", "cost"]
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "first", "last", "closing")))
            found = [render(r, t, START if a is None else a, b, c is None or c) for r, t, a, b, c in rows]
            columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([], k) for k in [pa.string()] + [pa.int64()] * 3 + [pa.float64()]]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), *columns], ["conv_id", "part", *names])

    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("number"))
    joined = realigned.join(states, same, "left").drop("id", "number")
    return whole.unionByName(joined, allowMissingColumns=True).mapInArrow(write, RENDERED)


def chat_report(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation of ``root`` as training text, with what its repair took."""
    return format_chats(spark.read.parquet(f"{root}/conversations.parquet"))
