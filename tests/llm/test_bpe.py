import hashlib
import json
import os
import random
import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from tallyhouse.llm.pieces import PieceEncoder, read_tokenizer
from tallyhouse.llm.queries import token_round_trip
from tests.comparing import assert_rows, run_sql
from tests.llm.corpus import documents, generate_text, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "é",
    "中",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "a",
    "aa",
    "the",
    "ing",
    "0",
    "00",
    "-",
    "=",
    ".",
    "😀",
    "\0",
]
FRAGMENTS += ["×", "÷", "É", "Z", "!", ",", "@", "`", "'ll"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encode():
    config = json.loads(read_tokenizer())
    piece_encoder = PieceEncoder(config, BacktrackingEncoder(config))
    return lambda texts: piece_encoder(pa.array(texts, pa.string())).to_pylist()


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_library_for_arbitrary_text(library, encode, texts):
    assert encode(texts) == [encode_with_library(library, text) for text in texts]


@pytest.fixture(scope="module")
def whole_encoder():
    return BacktrackingEncoder(json.loads(read_tokenizer()))


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 7, 11, 30]))
    )
)
def test_chunked_pretokenization_matches_library(library, whole_encoder, runs):
    text = "".join(fragment * n_repeats for fragment, n_repeats in runs)
    with mock.patch.object(bpe, "_STRETCH", 12):
        assert list(whole_encoder.encode(text)) == encode_with_library(library, text)


@pytest.mark.parametrize("alphabet", ["etaoin", "0123456789"])
def test_long_word_encoding_has_bounded_memory_overhead(
    library, whole_encoder, alphabet
):
    word = "".join(random.Random(0).choices(alphabet, k=5_000)) * 40
    assert list(whole_encoder.encode(word)) == encode_with_library(library, word)
    tracemalloc.start()
    whole_encoder.encode(word)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 15 * len(word)


@pytest.mark.parametrize("cache_bytes", [1, 5_000, 1 << 20])
def test_backtracks_on_concatenated_tokens(library, cache_bytes):
    config = json.loads(read_tokenizer())
    encode = PieceEncoder(config, BacktrackingEncoder(config), cache_bytes)
    rng = random.Random(1)
    for _ in range(5):
        concatenated = [
            library.decode(rng.choices(range(50_256), k=4)) for _ in range(2000)
        ]
        texts = [text.replace(" ", "") for text in concatenated] + concatenated
        for _ in range(2):
            assert encode(pa.array(texts)).to_pylist() == [
                encode_with_library(library, text) for text in texts
            ]


def test_encodes_letters_and_symbols_within_latin_words(library, encode):
    texts = [
        f"in{chr(code_point)}s {chr(code_point)}{chr(code_point)}e"
        for code_point in range(0x300)
    ]
    assert encode(texts) == [encode_with_library(library, text) for text in texts]


def test_cache_distinguishes_pieces_with_common_prefix(library, encode):
    texts = [
        prefix + char * n
        for prefix in ("", "-")
        for char in ("\0", "-", "q")
        for n in range(40)
    ]
    for _ in range(3):
        assert encode(texts) == [encode_with_library(library, text) for text in texts]


def test_rare_words_do_not_evict_frequent_word_from_cache():
    config = json.loads(read_tokenizer())
    cache_misses = []
    encoder = BacktrackingEncoder(config)

    def record_and_encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return encoder(pieces)

    encode = PieceEncoder(config, record_and_encode, cache_bytes=500)
    for start in range(0, 2_000, 100):
        encode(pa.array([" ".join(["the", *map(str, range(start, start + 100))])]))
    assert cache_misses.count("the") == 1


def test_edge_case_rows_round_trip(spark, library):
    texts = [
        None,
        "",
        " ",
        "a" * 100_000,
        generate_text(1, 30_000).replace(" ", ""),
        generate_text(2, 400_000),
    ]
    rows = [*enumerate(texts), (2, " "), (None, "x <|endoftext|>")]
    encoded_df = encode_documents(documents(spark, rows))
    assert_rows(
        encoded_df,
        [(doc_id, encode_with_library(library, text)) for doc_id, text in rows],
    )
    assert_rows(
        decode_documents(encoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_malformed_input_handling_matches_library(spark, library):
    # Synthetic corruption: a truncated multi-byte character, an unknown token ID and invalid UTF-8.
    id_lists = [[127], [64, 127, 64], [64, 99_999, 65], []]
    rows = [*enumerate(id_lists), (8, None), (9, [64, None, -1])]
    expected = [
        (doc_id, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(id_lists)
    ]
    encoded_df = table(spark, rows, doc_id=pa.int64(), given=pa.list_(pa.int64()))
    decoded_df = decode_documents(encoded_df.selectExpr("doc_id", "given AS ids"))
    assert_rows(decoded_df, [*expected, (8, ""), (9, "a")])
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert_rows(
        encode_documents(invalid_df), [(1, encode_with_library(library, "a\ufffd"))]
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert decode_documents(encode_documents(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            documents(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_sample_digests_match_library(spark, corpus_dir, library):
    def build_expected_row(doc_id, text):
        ids = encode_with_library(library, text)
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    docs = run_sql(corpus_dir, "SELECT doc_id, text FROM documents").to_pylist()
    assert_rows(
        token_round_trip(spark, corpus_dir), [build_expected_row(**doc) for doc in docs]
    )
