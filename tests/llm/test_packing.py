import math
import random
import subprocess
import sys
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.best_fit import pack_best_fit
from tallyhouse.llm.packing import pack_documents, padded, explode_pieces
from tallyhouse.llm.pieces import read_tokenizer
from tallyhouse.llm.queries import packed_pieces
from tallyhouse.llm.token_store import LONG_PIECE_BYTES
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text, fetch_sql_rows


def reference_pieces(rows, capacity, eos_id):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan_of_open_bins(sizes, max_open_bins):
    open_loads, closed_loads = [], []
    for size in sizes:
        if best_load := max(
            (load for load in open_loads if load + size <= 20), default=0
        ):
            open_loads.remove(best_load)
        elif size < 20 and len(open_loads) == max_open_bins:
            closed_loads.append(max(open_loads))
            open_loads.remove(max(open_loads))
        (closed_loads if best_load + size == 20 else open_loads).append(
            best_load + size
        )
    bins = list(pack_best_fit(zip(sizes, range(len(sizes))), 20, max_open_bins))
    assert [
        sum(sizes[item] for item in items) for items in bins
    ] == closed_loads + sorted(open_loads)[::-1]
    assert sorted(sum(bins, [])) == list(range(len(sizes)))


def test_packs_entire_sample_with_minimal_padding(spark, corpus_dir):
    pieces_df = packed_pieces(spark, corpus_dir)
    rows = fetch_sql_rows(corpus_dir, "SELECT doc_id, text FROM documents")
    assert_rows(
        pieces_df.drop("sequence_id", "offset"), reference_pieces(rows, 2048, 0)
    )
    lengths = sequence_lengths(pieces_df.collect())
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )


@pytest.mark.parametrize("open_bins", [1, 64])
def test_handles_edge_case_rows_and_lengths_near_capacity(spark, open_bins):
    rows = [(1, None), (2, ""), (None, "no id"), *[(3, "twice <|endoftext|> 😀")] * 2]
    rows += [(length, " a" * length) for length in (14, 15, 16, 31, 32)]
    rows += [(99, generate_text(0, 30_000)), *[(100 + n, " a" * 8) for n in range(40)]]
    sequences_df = pack_documents(
        documents(spark, rows), 16, 70_000, open_bins=open_bins
    )
    pieces_df = explode_pieces(sequences_df)
    actual_df = pieces_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    assert_rows(actual_df, reference_pieces(rows, 16, 70_000))
    lengths = sequence_lengths(pieces_df.collect())
    assert max(lengths) == 16
    assert_rows(
        sequences_df.selectExpr("n_tokens", "len(ids)"), [(n, 4 * n) for n in lengths]
    )


def test_long_texts_without_whitespace_match_reference_tokenizer(spark):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=LONG_PIECE_BYTES + 1))
    cjk_text = "".join(
        random.Random(0).choices("的一是不了。", k=LONG_PIECE_BYTES // 3 + 1)
    )
    rows = [
        (1, "before"),
        (2, f"short {long_word} and, more"),
        (3, cjk_text),
        (4, "after"),
    ]
    pieces_df = explode_pieces(
        pack_documents(documents(spark, rows).coalesce(1), 2048, 0)
    )
    actual_df = pieces_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
    assert_rows(actual_df, reference_pieces(rows, 2048, 0))


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_encoding_long_word_uses_bounded_memory_per_input_byte(request):
    # The tokenizer library's allocations only show up in peak RSS, so measure in a fresh process.
    script = """if True:
        import re, pyarrow as pa
        from tallyhouse.llm.token_store import library_encoder, read_tokenizer
        encode = library_encoder(read_tokenizer())
        for n_bytes in (600_000, 3_600_000):
            encode(pa.array(["etaoinshrd" * (n_bytes // 10)]))
            print(re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
    """
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=request.config.rootpath
    )
    small_peak_kb, large_peak_kb = map(int, stdout.split())
    assert large_peak_kb - small_peak_kb < 30 * 3_000


def test_merges_partial_sequences_across_partitions(spark):
    docs_df = documents(spark, [(n, " a" * 9) for n in range(20)]).repartition(10)
    assert_rows(pack_documents(docs_df, 100, 0).select("n_tokens"), [(100,), (100,)])


def test_documents_round_trip_through_padded_sequences(spark):
    texts = {1: None, 2: "one two three", 3: generate_text(0, 40), 4: " a" * 5}
    sequences_df = pack_documents(documents(spark, list(texts.items())), 16, 0)
    ids_by_piece = {}
    for row in padded(sequences_df, 16, -1).join(sequences_df, "sequence_id").collect():
        n_padding = 16 - row.n_tokens
        assert row.input_ids[row.n_tokens :] == [-1] * n_padding
        assert (
            row.position_ids
            == [n for length in row.lengths for n in range(length)] + [0] * n_padding
        )
        for piece in row.pieces:
            ids_by_piece[piece.doc_id, piece.piece] = row.input_ids[piece.offset :][
                : piece.length
            ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, text in texts.items():
        ids = sum(
            (
                ids
                for (piece_doc_id, _), ids in sorted(ids_by_piece.items())
                if piece_doc_id == doc_id
            ),
            [],
        )
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_empty_table_and_invalid_capacity(spark):
    sequences_df = pack_documents(documents(spark, []), 16, 0)
    assert sequences_df.isEmpty() and padded(sequences_df, 16, 0).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), 0, 0)
