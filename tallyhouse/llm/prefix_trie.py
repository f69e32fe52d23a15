"""A trie of conversation prefixes, with subtree aggregates computed by the Euler tour technique.

A node is identified by a 128-bit hash of its turns, computed as a running XOR, so no text is
shuffled and no conversation is collected. Each node has an entry arc and an exit arc. Together the
arcs form an Euler tour, in which a subtree is the range between the two arcs of its root. Once the
tour is ranked, a subtree's total is the difference of two prefix sums (Tarjan and Vishkin, 1985).
The number of steps is therefore independent of both the trie's depth and its fan-out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import alias_columns
from tallyhouse.llm.list_ranking import BLOCK_SIZE, rank_list
from tallyhouse.llm.tasks import freeing_shuffles
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ordering import (
    BlockFunction,
    OrderedGroups,
    block_lead,
    group_sum,
    running_sum,
)
from tallyhouse.storage import materialize, materialize_with_count

_CONTENT_HASH_EXPR = (
    "struct(xxhash64(1, role, text) AS high, xxhash64(2, role, text) AS low)"
)
_PREFIX_HASH_COLUMNS = ["high", "low"]
_IDS_PER_CHUNK_BITS = 14


def _running_xor(expression: str) -> BlockFunction:
    xor_agg = F.bit_xor(F.expr(expression))
    start = Window.unboundedPreceding
    return BlockFunction(
        lambda position: xor_agg,
        lambda summary, block_window: F.bit_xor(summary).over(
            block_window.rowsBetween(start, -1)
        ),
        lambda carry, row_window: (
            xor_agg.over(row_window.rowsBetween(start, 0)).bitwiseXOR(
                F.coalesce(carry, F.lit(0))
            )
        ),
    )


def _normalise_turns(turns: DataFrame, size: str) -> DataFrame:
    text_exprs = {name: f"coalesce(string({name}), '')" for name in ("role", "text")}
    columns = alias_columns(
        conv_id="bigint(conv_id)", **text_exprs, size=f"coalesce(bigint({size}), 0)"
    )
    return turns.select("turn", *columns).where("conv_id IS NOT NULL")


def _compute_prefix_hashes(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and depth, with a unique ``step`` id and the prefix hash."""
    turn_columns = alias_columns(
        content=_CONTENT_HASH_EXPR, is_turn="true", copy="monotonically_increasing_id()"
    )
    hashed_turns = materialize(turns.select("conv_id", "turn", "size", *turn_columns))
    id_sources = (
        [hashed_turns] if conversations is None else [hashed_turns, conversations]
    )
    conv_ids = union_all(
        df.select(*alias_columns(conv_id="bigint(conv_id)")) for df in id_sources
    )
    root_rows = derive_columns(conv_ids.dropna().distinct(), is_turn="false", size="0L")

    sort_keys = ["is_turn", "turn", "content", "copy"]
    with_depth = OrderedGroups.of(
        union_all([hashed_turns, root_rows]), ["conv_id"], sort_keys
    ).with_columns(depth=running_sum("int(is_turn)"), n_turns=group_sum("int(is_turn)"))
    # Hash each turn with its depth, so that reordering the same turns gives a different XOR.
    turn_hashes = {
        half: f"xxhash64(content.{half}, depth)" for half in _PREFIX_HASH_COLUMNS
    }
    prefix_hashes = {half: _running_xor(sql) for half, sql in turn_hashes.items()}
    steps = replace(with_depth, order_by=["depth"]).with_columns(**prefix_hashes).rows
    step_columns = alias_columns(
        step="monotonically_increasing_id()",
        is_end="depth = n_turns",
        **{
            f"parent_{half}": f"if(is_turn, {half} ^ {sql}, NULL)"
            for half, sql in turn_hashes.items()
        },
    )
    return materialize(
        steps.select(
            "conv_id", "depth", "size", "content", *_PREFIX_HASH_COLUMNS, *step_columns
        )
    )


def _deduplicate_prefixes(steps: DataFrame) -> DataFrame:
    """Return one node per distinct prefix, identified by the ``step`` of its lowest ``conv_id``."""
    group_keys = [*_PREFIX_HASH_COLUMNS, "parent_high", "parent_low", "depth", "size"]
    aggregates = alias_columns(
        node="min_by(step, conv_id)", conv_id="min(conv_id)", n_convs="count(*)"
    )
    return materialize(steps.groupBy(*group_keys).agg(*aggregates))


def _add_tree_links(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent``, ``next_sibling``, ``first_child`` and ``n_children``."""
    parents = nodes.selectExpr(
        "high AS parent_high",
        "low AS parent_low",
        "node AS parent",
        "conv_id AS parent_conv_id",
    )
    with_parents = skew_safe_join(nodes, parents, ["parent_high", "parent_low"]).select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "size", "n_convs"
    )
    siblings = OrderedGroups.of(with_parents, ["parent"], ["node"])
    children = siblings.rows.groupBy(F.col("parent").alias("node")).agg(
        *alias_columns(first_child="min(node)", n_children="count(*)")
    )
    with_siblings = siblings.with_columns(next_sibling=block_lead("node")).rows
    return with_siblings.join(children, "node", "left").fillna(0, "n_children")


def _build_euler_tour_arcs(tree: DataFrame) -> DataFrame:
    """Emit entry arc ``2n`` and exit arc ``2n + 1`` per node. The exit arc holds its metrics."""
    next_after_entry = "coalesce(2 * first_child, 2 * node + 1)"
    next_after_exit = "coalesce(2 * next_sibling, 2 * parent + 1)"
    return tree.selectExpr("*", "explode(array(0, 1)) AS leaving").selectExpr(
        "2 * node + leaving AS id",
        f"if(leaving = 1, {next_after_exit}, {next_after_entry}) AS next",
        """struct(
            leaving * int(n_children = 0) AS leaves, leaving * (n_convs - 1) * size AS saved
        ) AS payload""",
    )


def _subtree_totals(tour: DataFrame) -> DataFrame:
    prefix_sums = {
        "n_leaves": running_sum("leaves"),
        "saved_tokens": running_sum("saved"),
    }
    ordered_arcs = OrderedGroups.of(
        tour.select("id", "position", "payload.*"), [], ["position"]
    )
    differences = {
        name: f"sum(if(id % 2 = 1, {name}, -{name}))" for name in prefix_sums
    }
    aggregates = alias_columns(
        **differences, entered_at="min(position)", left_at="max(position)"
    )
    return (
        ordered_arcs.with_columns(**prefix_sums)
        .rows.groupBy(*alias_columns(node="id div 2"))
        .agg(*aggregates)
    )


def _digest_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a streaming SHA-256 per node over sorted ``(node, ids)`` chunks, joined by commas."""
    current_node = digest = None
    for batch in batches:
        completed = []
        for node, ids in zip(*batch.to_pydict().values()):
            if node == current_node:
                digest.update(b"," + ids)
            else:
                completed += (
                    [{"node": current_node, "ends_sha256": digest.hexdigest()}]
                    if digest
                    else []
                )
                current_node, digest = node, hashlib.sha256(ids)
        if completed:
            yield pa.RecordBatch.from_pylist(completed)
    if digest:
        yield pa.RecordBatch.from_pylist(
            [{"node": current_node, "ends_sha256": digest.hexdigest()}]
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, their last turns' ``texts``, and the node where a conversation ``ends``.

    Each node has an id ``node``, a ``parent``, a ``depth`` and the ``size`` of its last turn.
    ``n_convs`` conversations share its prefix, and ``conv_id`` is the lowest of their ids
    (``parent_conv_id`` is the same for its parent). ``n_leaves`` and ``saved_tokens`` aggregate its
    subtree, including the node itself; the latter is the saving from processing each node's turn
    once instead of once per conversation. A node is a descendant of another if and only if its
    ``entered_at`` is between the other's ``entered_at`` and ``left_at``.
    """

    nodes: DataFrame
    texts: DataFrame
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return ``(node, ends_sha256)`` for each node at which a conversation ends.

        The digest covers the ids of those conversations, in ascending order and joined by commas.
        Ids are sorted and concatenated in parallel, in chunks of bounded size. SHA-256 is
        sequential, so one task then hashes all of a node's chunks, holding one batch at a time.
        """
        ids_expr = (
            "binary(array_join(sort_array(collect_list(conv_id))::array<string>, ','))"
        )
        chunk_key = alias_columns(chunk=f"shiftright(conv_id, {_IDS_PER_CHUNK_BITS})")
        chunks = self.ends.groupBy("node", *chunk_key).agg(*alias_columns(ids=ids_expr))
        sorted_chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "chunk")
            .drop("chunk")
        )
        return sorted_chunks.mapInArrow(_digest_chunks, "node long, ends_sha256 string")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    size: str = "octet_length(string(text))",
    block_size: int = BLOCK_SIZE,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows, with one node per distinct prefix.

    ``size`` is a SQL expression for a turn's cost, by default its length in UTF-8 bytes; pass a
    token count column if one is available. Each ``conv_id`` in ``conversations`` is included even
    if it has no turns, in which case it ends at the root. With no conversations at all, the trie
    has no nodes, not even a root.

    A null ``turn`` sorts first, a null role or text is treated as empty, and a null size as 0. Rows
    without a ``conv_id`` and extra columns are ignored. Duplicate rows count as separate turns.
    Ties are broken by a hash of role and text, so identical conversations get the same order. Long
    texts are only hashed, and long conversations are distributed across tasks like any other rows.
    """
    normalised = _normalise_turns(turns, size)
    with freeing_shuffles(turns.sparkSession):
        steps = _compute_prefix_hashes(normalised, conversations)
        prefixes = _deduplicate_prefixes(steps)
        tree, n_nodes = materialize_with_count(_add_tree_links(prefixes))
        totals = _subtree_totals(
            rank_list(_build_euler_tour_arcs(tree), 2 * n_nodes, block_size)
        )

    text_lookup = normalised.selectExpr(
        f"{_CONTENT_HASH_EXPR} AS content", "role", "text"
    ).distinct()
    last_turns = steps.selectExpr("step AS node", "content").join(tree, "node", "semi")
    ends = skew_safe_join(
        steps.where("is_end"),
        prefixes.select(*_PREFIX_HASH_COLUMNS, "node"),
        _PREFIX_HASH_COLUMNS,
        "inner",
    )
    return PrefixTrie(
        nodes=tree.drop("next_sibling", "first_child").join(totals, "node"),
        texts=skew_safe_join(last_turns, text_lookup, ["content"]).drop("content"),
        ends=ends.select("conv_id", "node"),
    )
