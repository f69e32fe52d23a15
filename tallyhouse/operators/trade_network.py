"""Graph algorithms on the billing network: connected components, supply tiers and cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.operators.rankings import billed_amounts
from tallyhouse.storage import materialize, materialize_with_count

# Compact the tier tables into one when there are this many, to keep query plans small.
_MAX_TIER_TABLES = 16


def _undirected_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct undirected edges as ``(node, other)``. A null endpoint yields a self-loop."""
    endpoints = f"{src_col}, {dst_col}"
    return df.selectExpr(
        f"least({endpoints}) AS node", f"greatest({endpoints}) AS other"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = "struct(other AS node, node AS other)"
    return edges.selectExpr(f"inline(array(struct(node, other), {reverse_edge}))")


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``leaders``, if it has one."""
    joined = skew_safe_join(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbors."""
    candidates = [
        f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS leader)"
        for endpoint in ("node", "other")
    ]
    leader = f"min(least({', '.join(candidates)})).leader"
    return _symmetrize_edges(edges).groupBy("node").agg(*alias_columns(leader=leader))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the ``(node, other)`` edges with its component's representative.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into its representative (``leader``), shrinking the graph by a constant factor. This takes
    O(log n) iterations even on a long chain, and a high-degree node costs only a partial aggregate.
    """
    mappings, n_edges = [], None
    while n_edges != 0:
        representatives = _choose_representatives(edges, seed=len(mappings))
        # One step of pointer jumping is cheap and saves full passes over the edges.
        leaders = materialize(
            _relabel_nodes(representatives, "leader", representatives)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", leaders), "other", leaders
        ).where("node != other")
        edges, n_edges = materialize_with_count(
            _undirected_edges(contracted, "node", "other")
        )
        mappings.append(leaders)

    leaders = mappings.pop()
    while mappings:
        leaders = _relabel_nodes(mappings.pop(), "leader", leaders)
    return leaders


def trade_groups(invoices: DataFrame) -> DataFrame:
    """Return each firm with the id (smallest tax id) and size of its connected component."""
    edges = materialize(
        _undirected_edges(invoices, "issuer_tax_id", "recipient_tax_id").dropna()
    )
    members = materialize(connected_components(edges).toDF("tax_id", "leader"))
    groups = members.groupBy("leader").agg(
        *alias_columns(group_id="min(tax_id)", group_size="count(*)")
    )
    return skew_safe_join(members, groups, ["leader"]).drop("leader")


def supply_tiers(invoices: DataFrame, root: str | None = None) -> DataFrame:
    """Find all direct and indirect suppliers of ``root``, with the shortest distance as ``tier``.

    The root defaults to the recipient with the most invoices. Each breadth-first search step joins
    only the frontier to the edges, and materializes only the newly visited firms.
    """
    supplies = invoices.selectExpr(
        "issuer_tax_id AS tax_id", "recipient_tax_id AS buyer"
    )
    edges = materialize(
        deduplicate_with_counts(supplies.where("tax_id != buyer"), "n_invoices")
    )
    if root is None:
        buyers = edges.groupBy("buyer").agg(
            *alias_columns(n_invoices="sum(n_invoices)")
        )
        root_df = buyers.orderBy(F.desc("n_invoices"), "buyer").limit(1)
    else:
        root_df = invoices.sparkSession.sql(f"SELECT {literal(root)} AS buyer")

    frontier, frontier_size = materialize_with_count(
        root_df.selectExpr(
            "buyer AS tax_id", "0 AS tier", "string(NULL) AS supplies_to"
        )
    )
    tiers = [frontier]
    while frontier_size:
        suppliers = (
            skew_safe_join(
                edges,
                frontier.selectExpr("tax_id AS buyer", "tier"),
                ["buyer"],
                "inner",
            )
            .groupBy("tax_id")
            .agg(*alias_columns(tier="min(tier) + 1", supplies_to="min(buyer)"))
        )
        frontier, frontier_size = materialize_with_count(
            suppliers.join(union_all(tiers), "tax_id", "anti")
        )
        tiers.append(frontier)
        if len(tiers) == _MAX_TIER_TABLES:
            tiers = [materialize(union_all(tiers))]
    return union_all(tiers)


def _orient_edges_by_degree(flows: DataFrame) -> DataFrame:
    """Return one edge per pair of firms, from the lower-degree firm (``low``) to ``high``.

    ``up`` is the amount ``low`` bills ``high`` and ``down`` the reverse; one of them may be null.
    """
    # A firm that only buys or only sells cannot be part of a cycle.
    ranks = (
        flows.selectExpr(
            "posexplode(array(issuer_tax_id, recipient_tax_id)) AS (side, tax_id)"
        )
        .groupBy("tax_id")
        .agg(*alias_columns(degree="count(*)", buys_and_sells="min(side) < max(side)"))
        .where("buys_and_sells")
        .selectExpr("tax_id", "struct(degree, tax_id) AS rank")
    )
    for join_key, rank_col in (
        ("issuer_tax_id", "biller"),
        ("recipient_tax_id", "billed"),
    ):
        flows = skew_safe_join(
            flows, ranks.toDF(join_key, rank_col), [join_key], "inner"
        )
    endpoints = alias_columns(
        low="least(biller, billed).tax_id", high="greatest(biller, billed).tax_id"
    )
    amounts = alias_columns(
        up="max(if(biller < billed, amount, NULL))",
        down="max(if(biller > billed, amount, NULL))",
    )
    return flows.groupBy(*endpoints).agg(*amounts)


def _triangle_cycle_sql(firm_cols: str, amount_cols: Sequence[str]) -> str:
    """Build SQL for a three-firm cycle starting at the smallest id, or null if an edge is missing."""
    min_flow = f"least({', '.join(amount_cols)}) AS circulating_amount"
    rotations = [
        f"struct({a} AS firm_a, {b} AS firm_b, {c} AS firm_c, 3 AS n_firms, {min_flow})"
        for a, b, c in (firm_cols[start:] + firm_cols[:start] for start in range(3))
    ]
    is_cycle = " AND ".join(f"{amount} IS NOT NULL" for amount in amount_cols)
    return f"if({is_cycle}, least({', '.join(rotations)}), NULL)"


def find_billing_cycles(invoices: DataFrame) -> DataFrame:
    """Find all directed cycles of two or three firms, with the minimum flow along each.

    Triangles are enumerated only along edges oriented from lower to higher degree (Schank and
    Wagner, 2005). A high-degree node has almost no outgoing edges, so its neighbors are never
    paired up, and the work is bounded by O(m^1.5) for m edges.
    """
    flows = billed_amounts(invoices.where("issuer_tax_id != recipient_tax_id"))
    edges = materialize(_orient_edges_by_degree(materialize(flows)))
    two_cycles = edges.dropna().selectExpr(
        "least(low, high) AS firm_a",
        "greatest(low, high) AS firm_b",
        "string(NULL) AS firm_c",
        "2 AS n_firms",
        "least(up, down) AS circulating_amount",
    )
    paths = edges.toDF("x", "y", "xy", "yx").join(edges.toDF("y", "z", "yz", "zy"), "y")
    triangles = paths.join(edges.toDF("x", "z", "xz", "zx"), ["x", "z"])
    forward = _triangle_cycle_sql("xyz", ["xy", "yz", "zx"])
    backward = _triangle_cycle_sql("xzy", ["xz", "zy", "yx"])
    three_cycles = triangles.selectExpr(
        f"inline(array({forward}, {backward}))"
    ).dropna()
    return two_cycles.unionByName(three_cycles)
