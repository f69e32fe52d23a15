import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard, side_tables
from tallyhouse.llm.arrays import splitmix64_mix
from tallyhouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
    find_similar_pairs,
)
from tallyhouse.llm.prefix_signatures import prefix_signatures
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import documents, generate_text

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text, config):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - config.shingle_words + 1, 1) if words else 0)
    return {tuple(words[start : start + config.shingle_words]) for start in starts}


def brute_force_clusters(rows, config):
    sets = [build_shingles(text, config) for _, text in rows]
    clusters = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= config.min_percent * len(
            sets[a] | sets[b]
        ):
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    return [
        (
            doc_id,
            len(shingles),
            min(row[0] for row, other in zip(rows, clusters) if other == cluster),
        )
        for (doc_id, _), shingles, cluster in zip(rows, sets, clusters)
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(["ta", "new", "mi"], k=1)
    return " ".join(words[: len(words) - rng.randint(0, len(words) // 12)])


def generate_near_duplicates(seed):
    """Generate texts by mutating earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed + size, size) for size in (2, 6, 12, 25, 60, 61, 150)]
    texts += [f"{texts[-1]} {generate_text(size, size)}" for size in range(1, 60, 4)]
    while len(texts) < 260:
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 3)))
    return texts


@pytest.mark.parametrize("min_percent", [30, 60, 80, 90, 100])
@pytest.mark.parametrize("class_limits", [(), (1,), (3, 10), (1, 1, 1)])
def test_similar_sets_share_a_signature_that_passes_positional_filter(
    min_percent, class_limits
):
    rng = random.Random(min_percent)
    universe = splitmix64_mix(np.arange(400)).view(np.int64).tolist()
    sets = [
        frozenset(rng.sample(universe, size)) for size in (1, 2, 4, 9, 20, 42, 85, 170)
    ]
    while len(sets) < 150:
        parent = sorted(rng.choice(sets))
        subset = rng.sample(parent, len(parent) - rng.randint(0, len(parent) // 8))
        sets.append(
            frozenset(
                subset + rng.sample(universe, rng.randint(0, 1 + len(parent) // 8))
            )
        )
    counts = Counter(token for token_set in sets for token in token_set)
    shared = [
        sorted((counts[token], token) for token in token_set if counts[token] > 1)
        for token_set in sets
    ]
    frequencies, tokens = np.array(
        [pair for pairs in shared for pair in pairs]
    ).T.copy()
    n_shared = np.array(list(map(len, shared)))
    sizes = np.array(list(map(len, sets)))

    positions = [{} for _ in sets]
    signature_arrays = prefix_signatures(
        tokens, frequencies, n_shared, sizes, min_percent, class_limits
    )
    for set_index, signature, position in zip(*signature_arrays):
        positions[set_index][signature] = position
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if 100 * overlap >= min_percent * len(sets[a] | sets[b]):
            assert any(
                min(sizes[a] - positions[a][key], sizes[b] - positions[b][key])
                >= overlap
                for key in positions[a].keys() & positions[b].keys()
            )


def test_clusters_match_brute_force_on_edge_cases(spark):
    long_text = generate_text(9, 60_000)
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "a b",
        "A\x0bb",
        "a\xa0b",
        "a a a a a",
    ]
    edge_cases += [
        long_text,
        long_text + " end",
        " ".join("abcdefghijkl"),
        " ".join("abcdefghijk"),
    ]
    texts = generate_near_duplicates(1) + edge_cases
    ids = random.Random(2).sample(range(-100, 10_000), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (20_000, generate_text(3, 50)),
        (20_000, generate_text(4, 50)),
    ]
    config = SimilarityConfig(3, 90, class_limits=(3, 12), tile_sets=8)
    clusters_df = cluster_similar_documents(
        documents(spark, [*rows, (None, texts[0])]), config
    )
    assert_rows(clusters_df, brute_force_clusters(rows, config))


def test_tiled_join_finds_all_edges_without_leader_pairs_or_broadcast(
    spark, monkeypatch
):
    empty_pairs_df = spark.createDataFrame([], "a long, b long")
    monkeypatch.setattr(jaccard, "_leader_pairs", lambda *_: empty_pairs_df)
    monkeypatch.setattr(side_tables, "BROADCAST_BYTES", 0)
    rows = list(enumerate(generate_near_duplicates(5)))
    config = SimilarityConfig(class_limits=(2, 6), tile_sets=4)
    assert_rows(
        cluster_similar_documents(documents(spark, rows), config),
        brute_force_clusters(rows, config),
    )


def test_similar_pairs_match_brute_force(spark):
    texts = generate_near_duplicates(7)
    config = SimilarityConfig(2, 70, class_limits=(2, 8), tile_sets=16)
    sets = [build_shingles(text, config) for text in texts]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, list(enumerate(texts))), config
    )
    assert_rows(
        members_df,
        [
            (doc_id, len(shingles), sets.index(shingles))
            for doc_id, shingles in enumerate(sets)
        ],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(map(sets.index, sets))), 2)
        if 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b])
    ]
    assert len(expected) > 100
    assert_rows(pairs_df, expected)


def test_candidate_pair_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    text = generate_text(1, 100)
    rows = [(doc_id, f"{text} copy{doc_id}") for doc_id in range(2000)]
    rows += [rows[0], (5000, None), (5001, None), (None, text)]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 5000, 5001]
    assert sum(candidate_counts) <= 2 * len(rows)


def test_empty_table_and_invalid_config(spark):
    assert cluster_similar_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=0)


def test_sample_groups_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus_dir), corpus_dir, NEAR_DUPLICATE_GROUPS
    )
