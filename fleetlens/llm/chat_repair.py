"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation has at most one system turn, at its start, and then user
and assistant turns in alternation, the user first. Each turn can be kept,
merged into the turn before it, given another role, or preceded by an empty
turn. Dynamic programming over the last role chooses the cheapest repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read_table, stored

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
# The roles that may follow each state.
LEGAL = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, GUESS, INSERT = 2, 3, 1, 4
NEVER = 1 << 40
# Turns that one step of a long conversation covers at most.
BLOCK_TURNS = 1000
# Equal turns have equal keys, so their order does not matter.
ORDER = ("conv_id", "turn", "role", "turn_key")


def _moves() -> dict[str | None, list[tuple[int, int, int, str, str | None]]]:
    """By a turn's own role: (from, to, cost, action, inserted role)."""
    moves: dict[str | None, list] = {}
    for own in (*ROLES, None):
        found = []
        for a, before in enumerate(STATES):
            for b, role in enumerate(STATES[1:], 1):
                base = 0 if role == own else GUESS if own is None else RELABEL
                action = "keep" if role == own else "relabel"
                if role in LEGAL[before]:
                    found.append((a, b, base, action, None))
                elif role == before:
                    found.append((a, b, base + MERGE, "merge", None))
                elif between := [x for x in LEGAL[before] if role in LEGAL[x]]:
                    found.append((a, b, base + INSERT, action, between[0]))
        moves[own] = found
    return moves


MOVES = _moves()


def block_costs(roles: list[str | None]) -> list[list[int]]:
    """The least cost of repairing these turns between any two states."""
    rows = []
    for entry in range(len(STATES)):
        costs = [0 if s == entry else NEVER for s in range(len(STATES))]
        for role in roles:
            after = [NEVER] * len(STATES)
            for a, b, cost, _, _ in MOVES[role]:
                after[b] = min(after[b], costs[a] + cost)
            costs = after
        rows.append(costs)
    return rows


def repair(roles: list[str | None], entry: int = 0, leave: int | None = None) -> list[tuple[int, int, str, str | None]]:
    """The cheapest moves (from, to, action, inserted) from a state to another.

    Without ``leave``, the conversation may end after any role.
    """
    costs, trace = [0 if s == entry else NEVER for s in range(len(STATES))], []
    for role in roles:
        after, back = [NEVER] * len(STATES), [None] * len(STATES)
        for a, b, cost, action, inserted in MOVES[role]:
            if costs[a] + cost < after[b]:
                after[b], back[b] = costs[a] + cost, (a, b, action, inserted)
        costs = after
        trace.append(back)
    state, path = costs.index(min(costs)) if leave is None else leave, []
    for back in reversed(trace):
        path.append(back[state])
        state = back[state][0]
    return path[::-1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """The rows of each block; a partition has them one after the other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, some in groupby(rows, lambda r: (r["conv_id"], r["block"])):
        yield key, list(some)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (conversation, block), rows in _blocks(batches):
        flat = [c for line in block_costs([r["known"] for r in rows]) for c in line]
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conversation], pa.int64()), "block": pa.array([block], pa.int64()), "costs": pa.array([flat], pa.list_(pa.int64()))})


def _choose_borders(blocks: pa.Table) -> pa.Table:
    """The states at which the cheapest repair crosses from block to block."""
    blocks = blocks.sort_by("block")
    n, costs, trace = len(STATES), [0] + [NEVER] * (len(STATES) - 1), []
    for flat in blocks.column("costs").to_pylist():
        options = [min((costs[a] + flat[a * n + b], a) for a in range(n)) for b in range(n)]
        costs = [c for c, _ in options]
        trace.append([a for _, a in options])
    leave, borders = costs.index(min(costs)), []
    for back in reversed(trace):
        borders.append((back[leave], leave))
        leave = back[leave]
    borders.reverse()
    return pa.table(
        {
            "of": blocks.column("conv_id"),
            "at": blocks.column("block"),
            "entry": pa.array([a for a, _ in borders], pa.int32()),
            "leave": pa.array([b for _, b in borders], pa.int32()),
        }
    )


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repair of each turn, and what is rendered before its text."""
    open_turn, close_turn = "<|im_start|>{}\n", "<|im_end|>\n"
    ready: list[dict] = []
    schema = pa.schema([("turn_key", pa.binary()), ("action", pa.string()), ("inserted", pa.string()), ("new_role", pa.string()), ("opening", pa.string())])
    for _, rows in _blocks(batches):
        path = repair([r["known"] for r in rows], rows[0]["entry"] or 0, rows[0]["leave"])
        for row, (a, b, action, inserted) in zip(rows, path, strict=True):
            opening = "\n"
            if action != "merge":
                empty = open_turn.format(inserted) + close_turn if inserted else ""
                opening = (close_turn if a else "") + empty + open_turn.format(STATES[b])
            ready.append({"turn_key": row["turn_key"], "action": action, "inserted": inserted, "new_role": STATES[b], "opening": opening})
        if len(ready) >= 5000:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, schema)


def divide_conversations(rows: DataFrame, block_turns: int) -> DataFrame:
    """Add a ``block`` to turns; none has over ``block_turns`` of a conversation.

    Conversations of more turns are sorted as a whole over many tasks, and the
    blocks are counted off in that order, so neither missing nor repeated turn
    numbers matter. All other conversations are block -1.
    """
    long_ones = rows.groupBy("conv_id").count().where(F.col("count") > block_turns).select(F.col("conv_id").alias("long_id"))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ranked = rows.join(long_ones, is_long, "left_semi").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    # The id grows by one from row to row, and by more between tasks.
    ranked = ranked.withColumn("block", F.floor(F.monotonically_increasing_id() / block_turns))
    whole = rows.join(long_ones, is_long, "left_anti").withColumn("block", F.lit(-1).cast("long"))
    return whole.unionByName(stored(ranked, "long-conversations"))


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repair and render every turn of every conversation.

    One row per turn: ``conv_id``, ``turn``, ``role``, ``action`` (keep, merge
    or relabel), ``inserted`` (role of an empty turn put before it),
    ``new_role`` and ``rendered``. A conversation's rendered pieces, joined in
    order and closed with the end mark, are its training text.

    Turns are ordered by number, then role and a digest of the turn; those
    without a number come first. Exact repeats of a numbered turn count once;
    turns without a number are all kept, since equal replies may be real. Roles
    are matched without regard to case and outer spaces; null and unknown ones
    take any role cheaply. A null text is empty. Turns without a conversation
    form one conversation. An empty table gives an empty result.

    Only roles and digests are sorted and repaired; each text is shuffled once,
    to meet its repair. Long conversations are repaired in blocks of at most
    ``block_turns`` turns: each block yields its cost between any two states,
    those few numbers decide where the best repair crosses the borders, and then
    every block is repaired by itself.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    rows = rows.withColumn("turn_key", F.unhex(F.md5(F.to_json(F.struct("conv_id", "turn", "role", "text")).cast("binary"))))
    role = F.lower(F.trim("role"))
    keys = rows.select("conv_id", "turn", "role", "turn_key", F.when(role.isin(*ROLES), role).alias("known"))
    # Several steps start from the keys, and none of them should read the texts again.
    keys = stored(keys, "turn-keys")
    keys = keys.where("turn is not null").distinct().unionByName(keys.where("turn is null"))
    keys = divide_conversations(keys, block_turns)
    order = ["conv_id", "block", *ORDER[1:]]
    divided = keys.where("block >= 0")
    costs = divided.repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(_measure, "conv_id long, block long, costs array<long>")
    borders = costs.groupBy("conv_id").applyInArrow(_choose_borders, "of long, at long, entry int, leave int")
    placed = keys.join(borders, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left").drop("of", "at")
    repairs = placed.repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(
        _plan, "turn_key binary, action string, inserted string, new_role string, opening string"
    )
    texts = rows.groupBy("turn_key").agg(F.first(F.struct("conv_id", "turn", "role", "text")).alias("own"))
    rendered = F.concat("opening", F.coalesce("own.text", F.lit(""))).alias("rendered")
    return repairs.join(texts, "turn_key").select("own.conv_id", "own.turn", "own.role", "action", "inserted", "new_role", rendered)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn, with its repair and its rendered text."""
    return repair_conversations(read_table(spark, folder, "conversations"))
