import random

from tallyhouse.llm.components import connected_components
from tests.comparing import assert_rows


def test_handles_shuffled_chain_star_and_degenerate_edges(spark):
    chain_nodes = random.Random(1).sample(range(100), 100)
    star_edges = [(5000, leaf) for leaf in range(1000, 3000)]
    degenerate_edges = [(7000, 7000), (7001, None), (7003, 7002), (7002, 7003)]
    edges_df = spark.createDataFrame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *degenerate_edges],
        "x long, y long",
    )
    expected = [(node, 0) for node in range(1, 100)] + [(7003, 7002)]
    expected += [(node, 1000) for node in (*range(1001, 3000), 5000)]
    assert_rows(connected_components(edges_df), expected)


def test_no_edges(spark):
    assert (
        connected_components(spark.createDataFrame([], "x string, y string")).count()
        == 0
    )
