"""Tests for the prefix trie and list ranking. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tallyhouse.llm import list_ranking
from tallyhouse.llm.list_ranking import rank_list
from tallyhouse.llm.prefix_trie import build_trie
from tests.comparing import assert_rows
from tests.llm.corpus import table

METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def build_turns_df(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **types).selectExpr(
        "*", "'x' node", "'x' depth", "'x' content"
    )


def reference_trie_metrics(conversations):
    """Yield the metrics for each trie node by enumerating every prefix of every conversation."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        parent_conv_id = min(ids_by_prefix[prefix[:-1]]) if prefix else None
        n_leaves = sum(node not in parents for node in subtree)
        yield min(ids), len(prefix), parent_conv_id, len(ids), parents.count(
            prefix
        ), n_leaves, saved_tokens


def test_ranks_shuffled_list_with_bounded_rounds_and_block_sizes(spark, monkeypatch):
    node_ids = random.Random(0).sample(range(-(10**9), 10**9), 600)
    rows = zip(node_ids, [*node_ids[1:], None], map(str, node_ids))
    rounds = []
    original_contract = list_ranking._contract
    monkeypatch.setattr(
        list_ranking,
        "_contract",
        lambda *args: rounds.append(original_contract(*args)) or rounds[-1],
    )
    ranked_df = rank_list(
        spark.createDataFrame(rows, "id long, next long, payload string"), 600, 64
    )
    assert_rows(
        ranked_df,
        [
            (node_id, str(node_id), position)
            for position, node_id in enumerate(node_ids)
        ],
    )
    assert 3 <= len(rounds) <= 7
    assert (
        max(size for _, size in rounds[0][0].groupBy("block").count().collect())
        < 2.5 * 64
    )


def test_rank_list_rejects_dangling_pointer(spark):
    with pytest.raises(ValueError, match="does not have"):
        rank_list(spark.sql("SELECT 1L AS id, 2L AS next, 0 AS payload"), 1)


def test_trie_matches_brute_force_prefix_enumeration(spark, many_blocks):
    rng = random.Random(1)
    messages = [
        ("user", "a"),
        ("user", "olá"),
        ("bot", "a"),
        ("", "usera"),
        ("user", ""),
    ]
    conversations = {
        conv_id: rng.choices(messages, [8, 4, 1, 1, 1], k=rng.randint(0, 6))
        for conv_id in rng.sample(range(-50_000, 50_000), 120)
    }
    conversations[50_000] = rng.choices(messages, k=180)
    conversations[50_001] = conversations[50_000][:150]
    rows = [
        (conv_id, 10 * turn_index - 20, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(
        build_turns_df(spark, rng.sample(rows, len(rows))), conv_ids_df, block_size=256
    )
    nodes = trie.nodes.join(trie.texts, "node").collect()
    actual_metrics = [tuple(node[name] for name in METRIC_COLUMNS) for node in nodes]
    assert sorted(actual_metrics) == sorted(reference_trie_metrics(conversations))

    prefixes = {node.node: conversations[node.conv_id][: node.depth] for node in nodes}
    for root in nodes:
        assert (root.role, root.text) == (prefixes[root.node] or [(None, None)])[-1]
        subtree = {
            n.node for n in nodes if root.entered_at <= n.entered_at < root.left_at
        }
        assert subtree == {
            n for n in prefixes if prefixes[n][: root.depth] == prefixes[root.node]
        }

    ids_by_end_node = defaultdict(list)
    for conv_id, node in sorted(trie.ends.collect()):
        assert prefixes[node] == conversations.pop(conv_id)
        ids_by_end_node[node].append(b"%d" % conv_id)
    digests = {
        node: hashlib.sha256(b",".join(ids)).hexdigest()
        for node, ids in ids_by_end_node.items()
    }
    assert not conversations
    assert_rows(trie.end_digests(), digests.items())


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 2_000_000
    tied_turns = [(0, "user", "x"), (0, "user", "y")]
    rows = [
        *[
            (1, *turn)
            for turn in [*tied_turns, (None, None, None), (1, "bot", long_text)]
        ],
        *[
            (2, *turn)
            for turn in [(-5, "", ""), *tied_turns[::-1], *[(1, "bot", long_text)] * 2]
        ],
        (None, 0, "user", "nobody's"),
    ]
    assert_rows(
        build_trie(build_turns_df(spark, rows)).nodes.select(*METRIC_COLUMNS),
        [
            (1, 0, None, 2, 1, 1, 4_000_002),
            *[
                (1, depth, 1, 2, 1, 1, 4_000_000 + min(4 - depth, 2))
                for depth in (1, 2, 3, 4)
            ],
            (2, 5, 1, 1, 0, 1, 0),
        ],
    )


def test_handles_deep_conversation_and_high_fanout_node(spark, many_blocks):
    n = 30_000
    deep_conversation_df = spark.range(n).selectExpr(
        "-1 conv_id", "0 turn", "'u' role", "'again' text"
    )
    shared_prefix_df = spark.range(2 * n).selectExpr(
        "id div 2", "id % 2", "'u'", "string(id % 2 * id)"
    )
    trie = build_trie(
        deep_conversation_df.union(shared_prefix_df).selectExpr("*", "7 cost"),
        size="cost",
    )
    assert_rows(
        trie.nodes.where(f"depth IN (0, 1, {n})").select(*METRIC_COLUMNS),
        [
            (-1, 0, None, n + 1, 2, n + 1, 7 * (n - 1)),
            (-1, 1, -1, 1, 1, 1, 0),
            (-1, n, -1, 1, 0, 1, 0),
            (0, 1, -1, n, n, n, 7 * (n - 1)),
        ],
    )


def test_empty_table_returns_empty_trie(spark):
    trie = build_trie(build_turns_df(spark, []))
    assert trie.nodes.isEmpty() and trie.end_digests().isEmpty()
