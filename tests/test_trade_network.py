import random
from decimal import Decimal
from itertools import permutations

from tallyhouse.operators import trade_network
from tests.comparing import assert_rows


def invoices(spark, edges):
    rows = [
        (issuer, recipient, Decimal(*amount or [1]))
        for issuer, recipient, *amount in edges
    ]
    schema = (
        "issuer_tax_id string, recipient_tax_id string, invoice_amount decimal(18,2)"
    )
    return spark.createDataFrame(rows, schema)


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = [f"c{n:04}" for n in range(2_000)]
    spokes = [f"s{n}" for n in range(300)]
    edges = [*zip(chain, chain[1:]), *[(spoke, "zhub") for spoke in spokes]]
    edges += [("alone", None), ("self", "self"), (None, None)]
    assert_rows(
        trade_network.trade_groups(invoices(spark, edges)),
        [
            *[(firm, "c0000", 2_000) for firm in chain],
            *[(firm, "s0", 301) for firm in (*spokes, "zhub")],
            *[(firm, firm, 1) for firm in ("alone", "self")],
        ],
    )


def test_supply_tiers_use_shortest_path_from_root(spark, monkeypatch):
    monkeypatch.setattr(trade_network, "_MAX_TIER_TABLES", 3)
    edges = ["ba", "cb", "dc", "ed", "fe", "af", "xa", "cx", "dx", "zy"]
    assert_rows(
        trade_network.supply_tiers(invoices(spark, edges), root="a"),
        [
            ("a", 0, None),
            *[("b", 1, "a"), ("x", 1, "a")],
            *[("c", 2, "b"), ("d", 2, "x")],
            *[("e", 3, "d"), ("f", 4, "e")],
        ],
    )


def test_billing_cycles_match_brute_force_search(spark):
    rng = random.Random(2)
    firms = "abcdefghijkl"
    edge_amounts = {
        pair: rng.randint(1, 99)
        for pair in permutations(firms, 2)
        if rng.random() < 0.4
    }
    expected = []
    for cycle in (*permutations(firms, 2), *permutations(firms, 3)):
        cycle_edges = list(zip(cycle, cycle[1:] + cycle[:1]))
        if cycle[0] == min(cycle) and all(edge in edge_amounts for edge in cycle_edges):
            expected.append(
                (
                    *(*cycle, None)[:3],
                    len(cycle),
                    min(map(edge_amounts.get, cycle_edges)),
                )
            )
    edges = [(*pair, amount) for pair, amount in edge_amounts.items()] + [
        ("a", "a"),
        ("a", "b", -5),
    ]
    assert_rows(trade_network.find_billing_cycles(invoices(spark, edges)), expected)
