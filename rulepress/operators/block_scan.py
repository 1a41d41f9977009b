"""Parallel prefix scan of a small state machine over the blocks of each file.

Each block has a transition table that maps every entry state to an exit state and the number of
records completed. These tables compose, so the actual entry state of every block is computed by
a tree aggregation in which no task handles more than ``fan_in`` tables at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    element_at,
    expr,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
)

from rulepress.functions.arrays import sorted_list
from rulepress.storage.scratch import checkpoint

FAN_IN = 1024


def with_entry_states(
    blocks: DataFrame, n_positions: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Replace ``moves`` with ``entry``, the state and completed record count before each block.

    ``blocks`` has ``file_id``, ``place`` (the block's position in its file, in
    ``[0, n_positions)``, gaps allowed) and ``moves``, an array of ``struct<state, closed>``
    transitions indexed by entry state. Each file starts in state 0. The transitions of its last
    block are unused and may be null.
    """
    passthrough_cols = [
        name for name in blocks.columns if name not in ("file_id", "place", "moves")
    ]
    members = sorted_list(struct("place", "moves", *passthrough_cols)).alias("members")
    transitions = col("members.moves")
    if n_positions <= fan_in or _max_blocks_per_file(blocks) <= fan_in:
        groups = blocks.groupBy("file_id").agg(
            members, _progress_struct(lit(0), lit(0)).alias("entry")
        )
    else:
        group_position = expr(f"place div {fan_in}").alias("place")
        groups = checkpoint(blocks.groupBy("file_id", group_position).agg(members))
        composed = groups.select(
            "file_id", "place", _compose_transitions(transitions).alias("moves")
        )
        entry_states = with_entry_states(composed, -(-n_positions // fan_in), fan_in)
        groups = groups.join(entry_states.hint("shuffle_hash"), ["file_id", "place"])

    prefix_states = aggregate(
        transitions,
        array("entry").cast("array<struct<state: int, closed: bigint>>"),
        lambda acc, table: array_append(
            acc, _apply_transition(element_at(acc, -1), table)
        ),
    )
    member_states = arrays_zip(
        col("members"), F.slice(prefix_states, 1, size("members")).alias("entry")
    )
    return groups.select("file_id", inline(member_states)).select(
        "file_id",
        *(f"members.{name}" for name in ("place", *passthrough_cols)),
        "entry",
    )


def _max_blocks_per_file(blocks: DataFrame) -> int:
    return blocks.groupBy("file_id").count().agg(F.max("count")).first()[0] or 0


def _progress_struct(state: Column, n_completed: Column) -> Column:
    return struct(state.alias("state"), n_completed.cast("bigint").alias("closed"))


def _apply_transition(progress: Column, moves: Column) -> Column:
    transition = get(moves, progress["state"])
    return _progress_struct(
        transition["state"], progress["closed"] + transition["closed"]
    )


def _compose_transitions(tables: Column) -> Column:
    """Compose the transition tables of consecutive blocks into a single table."""
    return transform(
        tables[0],
        lambda _, state: aggregate(
            tables, _progress_struct(state, lit(0)), _apply_transition
        ),
    )
