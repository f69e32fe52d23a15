import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import splitmix64_mix
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.queries import benchmark_leaks
from tallyhouse.llm.tiling import greedy_string_tiling
from tallyhouse.sources.tables import read_tables
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, fetch_sql_rows, table

BENCHMARK_ITEM_WORDS = [f"word{number}" for number in range(20)]
parametrize_join_strategy = pytest.mark.parametrize(
    "join", [{}, {"broadcast_bytes": -1}], ids=["broadcast", "shuffle"]
)


def items(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(item_start, text_start):
        pairs = [*zip(item[item_start:], text[text_start:]), (0, 1)]
        return next(size for size, (a, b) in enumerate(pairs) if a != b)

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        ]
        negative_size, item_start, text_start = min(matches, default=(0, 0, 0))
        if (size := -negative_size) < min_match:
            return sorted(tiles)
        item[item_start : item_start + size], text[text_start : text_start + size] = (
            "i" * size,
            "t" * size,
        )
        tiles.append((item_start, text_start, size))


tokens = st.lists(st.integers(0, 2), max_size=45)


@settings(max_examples=300, deadline=None)
@given(tokens, tokens, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, text, min_match):
    hashed = [
        splitmix64_mix(np.array(token_ids, np.int64)) for token_ids in (item, text)
    ]
    assert greedy_string_tiling(*hashed, min_match) == brute_force_tiles(
        item, text, min_match
    )


@parametrize_join_strategy
def test_detects_reordered_and_partial_items(spark, join):
    reordered = [
        *BENCHMARK_ITEM_WORDS[12:],
        "and",
        *BENCHMARK_ITEM_WORDS[6:12],
        "or",
        *BENCHMARK_ITEM_WORDS[:6],
    ]
    doc_rows = [
        (1, f"{generate_text(1, 100_000)} {', '.join(BENCHMARK_ITEM_WORDS).upper()}."),
        (2, " ".join(reordered)),
        (3, " ".join(BENCHMARK_ITEM_WORDS[:10])),
        (3, " ".join(BENCHMARK_ITEM_WORDS[:10])),
        (4, " ".join(BENCHMARK_ITEM_WORDS[:9] * 5)),
        (5, " ".join(reversed(BENCHMARK_ITEM_WORDS))),
        (6, "too short"),
        (7, "la " * 20_000),
        (8, ""),
        (9, None),
        (None, " ".join(BENCHMARK_ITEM_WORDS)),
    ]
    item_rows = [
        *[(1, " ".join(BENCHMARK_ITEM_WORDS))] * 2,
        (2, "too short"),
        (3, None),
        (None, "la " * 40),
    ]
    leaks_df = find_contamination(
        documents(spark, doc_rows), items(spark, item_rows), **join
    )
    expected = [
        (1, 1, 20, 20, 1.0, [(0, 100_000, 20)]),
        (2, 1, 20, 20, 1.0, [(0, 16, 6), (6, 9, 6), (12, 0, 8)]),
        *[(3, 1, 20, 10, 0.5, [(0, 0, 10)])] * 2,
        (6, 2, 2, 2, 1.0, [(0, 0, 2)]),
        (7, None, 40, 40, 1.0, [(0, 0, 40)]),
        (None, 1, 20, 20, 1.0, [(0, 0, 20)]),
    ]
    assert_rows(leaks_df, expected)
    clean_df = drop_contaminated(
        documents(spark, doc_rows), items(spark, item_rows), **join
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5, 8, 9]


@parametrize_join_strategy
def test_detects_short_cjk_and_unicode_whitespace_items(spark, join):
    chinese = "长江是亚洲最长的河流，它发源于青藏高原并最终注入东海。"
    item_texts = [
        "Name three primes",
        chinese,
        "\u00a0".join(BENCHMARK_ITEM_WORDS[:8]),
        " ".join(BENCHMARK_ITEM_WORDS[8:]),
    ]
    doc_texts = [
        f"{generate_text(1, 50)} name THREE primes! {generate_text(2, 50)}",
        f"据说{chinese[12:]}而且{chinese[:12]}",
        " ".join(BENCHMARK_ITEM_WORDS[:8]),
        "\u2003".join(BENCHMARK_ITEM_WORDS[8:]),
        "Name three cities, and primes. 长江很长。",
    ]
    docs_df = documents(spark, [*enumerate(doc_texts)])
    benchmark_df = items(spark, [*enumerate(item_texts)])
    leaks_df = find_contamination(docs_df, benchmark_df, **join).select(
        "doc_id", "item_id", "coverage"
    )
    assert_rows(leaks_df, [(i, i, 1.0) for i in range(4)])


@parametrize_join_strategy
def test_empty_tables(spark, join):
    rows = [(1, " ".join(BENCHMARK_ITEM_WORDS))]
    assert (
        find_contamination(documents(spark, []), items(spark, rows), **join).count()
        == 0
    )
    assert (
        find_contamination(documents(spark, rows), items(spark, []), **join).count()
        == 0
    )


@parametrize_join_strategy
def test_phrase_shared_by_all_items_counts_toward_coverage(spark, join):
    rng = random.Random(1)
    shared_prefix = BENCHMARK_ITEM_WORDS[:9]
    item_words = [
        shared_prefix + generate_text(seed, rng.randint(3, 20)).split()
        for seed in range(50)
    ]
    doc_words = [words[rng.randint(0, 4) : rng.randint(8, 20)] for words in item_words]
    expected = [
        (doc_id, item_id, n_covered)
        for doc_id, text in enumerate(doc_words)
        for item_id, item in enumerate(item_words)
        if 2 * (n_covered := sum(n for *_, n in brute_force_tiles(item, text, 4)))
        >= len(item)
    ]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists)))
        for word_lists in (doc_words, item_words)
    )
    leaks_df = find_contamination(
        documents(spark, doc_rows), items(spark, item_rows), **join
    )
    assert_rows(leaks_df.select("doc_id", "item_id", "n_covered"), expected)


def test_detects_sample_leaks_with_either_join_strategy(spark, corpus_dir):
    normalised_expr = (
        r"trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS plain"
    )
    sql = f"""SELECT doc_id, item_id FROM (SELECT doc_id, {normalised_expr} FROM documents) d
        JOIN (SELECT item_id, {normalised_expr} FROM benchmark) b ON contains(d.plain, b.plain)"""
    leaks = collect_sorted_rows(benchmark_leaks(spark, corpus_dir))
    exact_matches = set(fetch_sql_rows(corpus_dir, sql))
    assert exact_matches and exact_matches == {
        leak[:2] for leak in leaks if leak[4] == 1 and len(leak[5]) == 1
    }

    docs_df, benchmark_df = read_tables(spark, corpus_dir, "documents", "benchmark")
    assert_rows(find_contamination(docs_df, benchmark_df, broadcast_bytes=3000), leaks)
