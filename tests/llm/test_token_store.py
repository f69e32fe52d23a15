import os
import zlib
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import token_store
from tallyhouse.llm.arrays import splitmix64_mix
from tallyhouse.llm.perfect_hash import assign_buckets, find_pilots, compute_slots
from tallyhouse.llm.pieces import read_tokenizer
from tallyhouse.llm.queries import stored_tokens
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text, fetch_sql_rows


def expected_rows(texts, end_id, tokenizer_path=None):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_path))
    keys = sorted(texts)
    encodings = tokenizer.encode_batch(
        [texts[key] or "" for key in keys], add_special_tokens=False
    )
    token_ids = [[*encoding.ids, end_id] for encoding in encodings]
    return list(
        zip(
            keys,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )


@pytest.mark.parametrize("n_keys", [*range(12), 1000, 150_000])
def test_hash_is_minimal_and_perfect(n_keys):
    hashes = splitmix64_mix(np.arange(n_keys) * 7 - 20)
    pilots = find_pilots(hashes)
    slots = compute_slots(hashes, pilots[assign_buckets(hashes, n_keys)], n_keys)
    assert np.array_equal(np.sort(slots), np.arange(n_keys))


def test_edge_case_rows_round_trip_by_key(spark, out):
    texts = {key: generate_text(key, key % 30) for key in range(-50, 400, 3)}
    texts |= {
        2**63 - 1: None,
        -(2**63): "",
        1000: generate_text(1, 400_000),
        1001: "a  <|endoftext|> é\n",
    }
    docs = documents(
        spark, [*texts.items(), (1001, texts[1001]), (1001, "z"), (None, "x")]
    )
    write_token_store(docs, str(out), 2, shards=4, keys_per_index_part=2)
    store = TokenStore.open(spark, str(out))
    expected = expected_rows(texts, 2)

    keys = docs.select("doc_id").union(spark.range(-60, 500))
    assert_rows(store.read(keys), expected)
    assert_rows(
        store.read(keys.where("doc_id % 5 = 0")), [r for r in expected if r[0] % 5 == 0]
    )
    assert all(store.get(doc_id).tolist() == ids for doc_id, _, _, ids in expected)
    assert all(store.get(key) is None for key in range(-60, 500) if key not in texts)
    raw = b"".join(
        shard.read_bytes() for shard in sorted(Path(str(out)).glob("shards/*"))
    )
    assert np.frombuffer(raw, "<u2").tolist() == [
        token for *_, ids in expected for token in ids
    ]


def test_shards_are_balanced_with_skewed_keys(spark, out):
    docs = spark.range(20_000).selectExpr("id * id * id AS doc_id", "'a' AS text")
    store = write_token_store(docs, str(out), 2, shards=5)
    assert sum(store.shard_tokens) == 40_000
    assert store.shard_tokens == pytest.approx([8_000] * 5, rel=0.25)
    assert_rows(
        store.read(docs).select("doc_id", "start"),
        [(n**3, 2 * n) for n in range(20_000)],
    )


def test_write_tolerates_task_failures(spark, out, lose_first_attempts):
    lose_first_attempts(token_store)
    texts = {key: generate_text(key, 20) for key in range(100)}
    docs = documents(spark, list(texts.items()))
    assert_rows(
        write_token_store(docs, str(out), 2, shards=3).read(docs),
        expected_rows(texts, 2),
    )
    assert len(list(Path(str(out)).glob("shards/*.draft"))) == 3


def test_failed_job_can_be_rerun_and_shard_count_scales_with_input_size(
    spark, corpus_dir, out, monkeypatch
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            token_store, "_write_index", mock.Mock(side_effect=OSError("power cut"))
        )
        write_token_store(
            docs.selectExpr("doc_id", "'other' AS text"), str(out), 2, shards=2
        )
    n_bytes = os.path.getsize(f"{corpus_dir}/documents.parquet")
    monkeypatch.setattr(token_store, "INPUT_BYTES_PER_SHARD", n_bytes // 10)
    store = write_token_store(docs.selectExpr("doc_id", "'' AS text"), str(out), 2)
    assert len(store.shard_tokens) == 11
    assert_rows(store.read(docs).select("ids").distinct(), [([2],)])


def test_custom_tokenizer_and_32_bit_token_ids(spark, out):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = {1: "Two  words", 2: None}
    docs = documents(spark, list(texts.items()))
    store = write_token_store(docs, str(out), 70_000, path)
    assert store.id_type == "<u4"
    assert_rows(store.read(docs), expected_rows(texts, 70_000, path))


def test_empty_store_returns_no_rows_and_is_not_overwritten(spark, out):
    store = write_token_store(documents(spark, []), str(out), 2)
    assert store.get(1) is None
    assert store.read(documents(spark, [(1, "")])).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(out), 2)


def test_sample_documents_round_trip(spark, corpus_dir):
    texts = dict(fetch_sql_rows(corpus_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_rows(texts, 2)
    ]
    assert_rows(stored_tokens(spark, corpus_dir), expected)
