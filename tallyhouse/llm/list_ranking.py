"""Distributed list ranking by block-wise list contraction.

Each round hashes contiguous ID ranges (of width ``stretch``) to blocks and assigns each element to
the lower of its own block and its successor's. Each task merges the adjacent elements in its block
into runs by pointer jumping, and those runs become the next round's elements. Adjacent elements
almost always share a block if their IDs are close, and otherwise do so with probability at least
1/3, so the list shrinks geometrically. Positions are then propagated from the last round back to
the first. Every round is materialized, so losing an executor only requires recomputing one round.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.storage import materialize

BLOCK_SIZE = 1 << 16
_STRETCHES_PER_BLOCK = 8


def _link_local_runs(block: pa.Table) -> pa.Table:
    """Add the columns ``run`` (the run's first ID), ``before`` (offset in the run) and ``is_last``."""
    successors = pc.index_in(block["next"], block["id"]).fill_null(-1).to_numpy()
    linked_indices = np.flatnonzero(successors >= 0)
    predecessors = np.arange(len(block))
    offsets = np.zeros(len(block), np.int64)
    predecessors[successors[linked_indices]] = linked_indices
    offsets[successors[linked_indices]] = block["length"].to_numpy()[linked_indices]
    for _ in range(len(block).bit_length()):
        offsets = offsets + offsets[predecessors]
        predecessors = predecessors[predecessors]
    run_columns = {
        "run": block["id"].take(predecessors),
        "before": offsets,
        "is_last": successors < 0,
    }
    return pa.table(dict(zip(block.column_names, block.columns)) | run_columns)


def _contract(
    elements: DataFrame, n_blocks: int, stretch: int, seed: int
) -> tuple[DataFrame, int]:
    """Run one contraction round; return its materialized rows and the count of runs with a successor."""
    block_expr = f"pmod(xxhash64({{}} div {stretch}, {seed}), {n_blocks})".format
    min_block_expr = (
        f"least({block_expr('id')}, {block_expr('coalesce(next, id)')}) AS block"
    )
    blocked_df = elements.selectExpr("*", min_block_expr)
    observation = Observation()
    schema = f"{blocked_df.schema.toNullable().toDDL()}, run long, before long, is_last boolean"
    runs_df = blocked_df.groupBy("block").applyInArrow(_link_local_runs, schema)
    linked_run_count = F.expr("count_if(is_last AND next IS NOT NULL) AS count")
    return (
        materialize(runs_df.observe(observation, linked_run_count)),
        observation.get["count"],
    )


def rank_list(
    links: DataFrame, n_links: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``(id, payload, position)`` for each element of a linked list, with 0-based positions.

    ``links`` has ``n_links`` rows of ``(id, next, payload)`` that must form a single list: IDs are
    unique integers, and ``next`` is null only for the tail. A task typically holds ``block_size``
    elements at a time, and at most about twice that.
    """
    elements = links.selectExpr("id", "next", "payload", "1L AS length")
    n_elements = n_links
    rounds = []
    stretch = max(block_size // _STRETCHES_PER_BLOCK, 1)
    for seed in count():
        n_blocks = n_elements // block_size + 1
        round_df, n_linked_runs = _contract(elements, n_blocks, stretch, seed)
        if not n_linked_runs:
            break
        if n_blocks == 1:
            raise ValueError("A link leads to an id that the list does not have")
        rounds.append(round_df)
        elements = round_df.where("is_last").selectExpr(
            "run id", "next", "before + length AS length"
        )
        n_elements = n_linked_runs + 1

    ranked_df = round_df.withColumnRenamed("before", "position")
    for i, round_df in enumerate(reversed(rounds)):
        run_starts_df = ranked_df.selectExpr("id AS run", "position AS run_start")
        joined_df = round_df.join(
            materialize(run_starts_df) if i else run_starts_df, "run"
        )
        ranked_df = joined_df.withColumn("position", F.expr("run_start + before"))
    return ranked_df.select("id", "payload", "position")
