"""Token ids in raw binary shards, with a minimal perfect hash index on document keys.

    shards/N.bin   raw little-endian token ids, sorted by doc_id within and across shards
    index/N.mph    the key count (8 bytes), the pilots, then one entry per key
    store.json     the id dtype, index partition count and tokens per shard; written last

A lookup hashes the key to select an index partition, then reads one pilot and one entry. The entry
holds the key's fingerprint, used to reject unknown keys, and the location of its token ids.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_string_buffers,
    splitmix64_mix,
    lengths_to_offsets,
    run_start_mask,
)
from tallyhouse.llm.bpe import BacktrackingEncoder, supports_backtracking
from tallyhouse.llm.perfect_hash import (
    PILOT_DTYPE,
    assign_buckets,
    count_buckets,
    find_pilots,
    compute_slots,
)
from tallyhouse.llm.pieces import (
    ID_LIST_TYPE,
    Encoder,
    PieceEncoder,
    is_plain_byte_level,
    read_tokenizer,
)
from tallyhouse.llm.tasks import map_slices, cache_per_worker, iter_slices, select_texts
from tallyhouse.sources.tables import get_total_file_size
from tallyhouse.storage import SharedPath, materialize_with_count
from tallyhouse.task_files import open_file, publish_file

KEYS_PER_INDEX_PART = 1 << 17
INPUT_BYTES_PER_SHARD = 256 << 20
# The tokenizers library needs about 100x the size of an unsplit piece of text in memory. Above
# this threshold, the backtracking encoder produces the same ids with a tenth of that memory.
LONG_PIECE_BYTES = 512 << 10
_KEY_COUNT = np.dtype("<u8")
_ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_PLACES = "doc_id long, shard int, offset long, n_tokens int"
_SPARK_HASH_SEED = 42
_SAMPLED_KEYS_PER_SHARD = 200


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:06d}.bin"


def _read_array(
    file: pa.NativeFile, kind: np.dtype, offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(file.read_at(kind.itemsize * count, offset), kind, count)


def _read_index_layout(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return an index partition's key count and the byte offsets of its pilots and entries."""
    n_keys = int(_read_array(file, _KEY_COUNT, 0)[0])
    pilots_offset = _KEY_COUNT.itemsize
    return (
        n_keys,
        pilots_offset,
        pilots_offset + PILOT_DTYPE.itemsize * count_buckets(n_keys),
    )


@dataclass(frozen=True)
class TokenStore:
    """A handle to a completed token store, safe to pass to Spark tasks and training processes."""

    folder: str
    id_type: str
    index_parts: int
    shard_tokens: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        root = SharedPath(spark, str(folder))
        return cls(root.qualified(), **json.loads((root / "store.json").read_text()))

    def _index_path(self, part: int) -> str:
        return f"{self.folder}/index/{part:06d}.mph"

    def _index_part(self):
        return F.pmod(F.xxhash64("doc_id"), F.lit(self.index_parts)).alias("part")

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        with open_file(_shard_path(self.folder, shard)) as file:
            return _read_array(file, dtype, dtype.itemsize * int(offset), int(n_tokens))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four reads at any store size."""
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key.tobytes(), _SPARK_HASH_SEED)
        part = int.from_bytes(digest, "big", signed=True) % self.index_parts
        with open_file(self._index_path(part)) as file:
            n_keys, pilots_offset, entries_offset = _read_index_layout(file)
            if not n_keys:
                return None
            bucket = assign_buckets(splitmix64_mix(key), n_keys)[0]
            pilot = _read_array(
                file, PILOT_DTYPE, pilots_offset + PILOT_DTYPE.itemsize * bucket
            )
            slot = compute_slots(splitmix64_mix(key), pilot, n_keys)[0]
            entry = _read_array(file, _ENTRY, entries_offset + _ENTRY.itemsize * slot)[
                0
            ]
        if entry["fingerprint"] != splitmix64_mix(key)[0]:
            return None
        return self._read_ids(entry["shard"], entry["offset"], entry["n_tokens"])

    def _look_up(self, part: int, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        with open_file(self._index_path(part)) as file:
            n_keys, pilots_offset, entries_offset = _read_index_layout(file)
            pilots = _read_array(
                file, PILOT_DTYPE, pilots_offset, count_buckets(n_keys)
            )
            entries = _read_array(file, _ENTRY, entries_offset, n_keys)
        if n_keys:
            hashes = splitmix64_mix(keys)
            candidates = entries[
                compute_slots(hashes, pilots[assign_buckets(hashes, n_keys)], n_keys)
            ]
            is_match = candidates["fingerprint"] == hashes
            locations = {
                name: candidates[name][is_match]
                for name in ("shard", "offset", "n_tokens")
            }
            yield pa.record_batch({"doc_id": keys[is_match], **locations})

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``(doc_id, shard, offset, n_tokens)`` for each distinct key found in the store."""

        def look_up_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = batch["part"].to_numpy()
                doc_ids = batch["doc_id"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(run_start_mask(parts)), len(parts)]
                ):
                    yield from self._look_up(parts[start], doc_ids[start:end])

        distinct_keys = keys.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        by_part = distinct_keys.select("doc_id", self._index_part()).repartition("part")
        return by_part.sortWithinPartitions("part").mapInArrow(look_up_keys, _PLACES)

    def read(self, keys: DataFrame, *, packed: bool = False) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for each distinct key found in the store.

        ``start`` is the document's token offset across all shards. ``ids`` is an array, or a binary
        value of little-endian unsigned 32-bit integers if ``packed`` is set.
        """
        shard_starts = lengths_to_offsets(self.shard_tokens)

        def fetch_ids(batch: pa.RecordBatch) -> dict:
            shards, offsets, lengths = (
                batch[n].to_numpy() for n in ("shard", "offset", "n_tokens")
            )
            bounds = lengths_to_offsets(lengths)
            # Fetch contiguous documents in a single read.
            runs = pairwise(
                [
                    *np.flatnonzero(run_start_mask(shards, offsets - bounds[:-1])),
                    len(batch),
                ]
            )
            chunks = [
                self._read_ids(shards[a], offsets[a], bounds[b] - bounds[a])
                for a, b in runs
            ]
            ids = np.concatenate(chunks).astype("<i4")
            return {
                "doc_id": batch["doc_id"],
                "start": shard_starts[shards] + offsets,
                "n_tokens": lengths.astype(np.int64),
                "ids": (
                    to_binary_array(ids, 4 * bounds)
                    if packed
                    else to_list_array(ids, lengths)
                ),
            }

        by_shard = self.locate(keys).repartitionById(len(self.shard_tokens), "shard")
        ids_sql_type = "binary" if packed else "array<int>"
        return map_slices(
            by_shard.sortWithinPartitions("shard", "offset"),
            fetch_ids,
            f"doc_id long, start long, n_tokens long, ids {ids_sql_type}",
            lambda batch: 4 * batch["n_tokens"].to_numpy().astype(np.int64),
        )


def library_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder matching the tokenizers library: no special tokens, padding or truncation."""
    # Each task has one core, so the library's thread pool would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer_json)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    if not is_plain_byte_level(config):
        return encode_texts

    # In a byte-level vocabulary, each character of a token represents one byte.
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )

    def encode_pieces(pieces: pa.Array) -> pa.ListArray:
        """Encode short pieces as one sequence for speed, then split the ids by byte offset."""
        (encoding,) = tokenizer.encode_batch_fast(
            [pieces.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        bounds = np.searchsorted(
            lengths_to_offsets(token_bytes[ids]), get_string_buffers(pieces)[1]
        )
        return to_list_array(ids, np.diff(bounds))

    get_backtracking_encoder = cache(
        lambda: BacktrackingEncoder(json.loads(tokenizer_json))
    )

    def encode_by_length(pieces: pa.Array) -> pa.ListArray:
        is_long = np.diff(get_string_buffers(pieces)[1]) > LONG_PIECE_BYTES
        if not is_long.any():
            return encode_pieces(pieces)
        chunks = [
            encode_pieces(pieces.filter(~is_long)),
            get_backtracking_encoder()(pieces.filter(is_long)),
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(is_long, kind="stable").argsort()
        )

    return PieceEncoder(
        config, encode_by_length if supports_backtracking(config) else encode_pieces
    )


def _partition_by_key_range(df: DataFrame, shards: int) -> DataFrame:
    """Range-partition by ``doc_id`` into ``shards`` partitions with roughly equal row counts.

    ``repartitionByRange`` would rescan the text column just to compute the range bounds. Instead,
    sample only the key column and assign each row to its partition with a binary search.
    """
    keys = df.select("doc_id")
    fraction = min(_SAMPLED_KEYS_PER_SHARD * shards / max(keys.count(), 1), 1.0)
    sample = np.sort(keys.sample(fraction, seed=0).toArrow()["doc_id"].to_numpy())
    lower_bounds = [
        f"{chunk[0]}L" for chunk in np.array_split(sample, shards)[1:] if len(chunk)
    ]
    bounds_sql = f"CAST(array({', '.join(lower_bounds)}) AS array<long>)"
    steps = ", ".join(str(1 << bit) for bit in reversed(range(shards.bit_length())))
    search_step_sql = (
        f"if(get({bounds_sql}, shard + step - 1) <= doc_id, shard + step, shard)"
    )
    return df.repartitionById(
        shards,
        F.expr(f"aggregate(array({steps}), 0, (shard, step) -> {search_step_sql})"),
    )


def _deduplicate_sorted_batches(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_key = None
    for batch in parts:
        keys = batch["doc_id"].to_numpy()
        is_first = run_start_mask(keys)
        is_first[0], previous_key = keys[0] != previous_key, keys[-1]
        if is_first.any():
            yield batch.filter(is_first)


def _write_shards(
    sorted_df: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_type: str
) -> DataFrame:
    """Write each partition as a shard and return the location of every document."""
    get_encoder = cache_per_worker(
        sorted_df.sparkSession, library_encoder, tokenizer_json
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _deduplicate_sorted_batches(iter_slices(batches))
        if (first := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with publish_file(_shard_path(folder, shard)) as file:
            for batch in chain([first], slices):
                id_lists = get_encoder()(batch["text"])
                lengths = id_lists.value_lengths().to_numpy()
                ids = np.insert(
                    id_lists.flatten().to_numpy().astype(id_type),
                    lengths.cumsum(),
                    end_id,
                )
                file.write(ids.tobytes())
                offsets = tokens_written + lengths_to_offsets(lengths + 1)[:-1]
                tokens_written += len(ids)
                columns = [
                    batch["doc_id"],
                    np.full(len(batch), shard, np.int32),
                    offsets,
                    lengths + 1,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )

    return sorted_df.mapInArrow(write_shard, _PLACES)


def _write_index(store: TokenStore, places: DataFrame) -> None:
    def write_index_part(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        table = table.drop_null()
        hashes = splitmix64_mix(table["doc_id"].to_numpy())
        pilots = find_pilots(hashes)
        entries = np.zeros(len(table), _ENTRY)
        slots = compute_slots(
            hashes, pilots[assign_buckets(hashes, len(table))], len(table)
        )
        entries["fingerprint"][slots] = hashes
        for name in ("shard", "offset", "n_tokens"):
            entries[name][slots] = table[name].to_numpy()
        with publish_file(store._index_path(part)) as file:
            for section in (np.array([len(table)], _KEY_COUNT), pilots, entries):
                file.write(section.tobytes())
        return pa.table({"part": [part]})

    # Add a null-key placeholder row per index partition so that empty partitions also get a file.
    all_parts = places.sparkSession.range(store.index_parts).toDF("part")
    index_df = places.select("*", store._index_part()).unionByName(
        all_parts, allowMissingColumns=True
    )
    written_parts = index_df.groupBy("part").applyInArrow(write_index_part, "part long")
    written_parts.write.format("noop").mode("append").save()


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    *,
    shards: int | None = None,
    keys_per_index_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize ``docs`` with the tokenizers library into a new store, appending ``end_id`` to each.

    Defaults to one shard per 256 MB of input files, and at least one per shuffle partition. Ids are
    stored as uint16 if they all fit, otherwise as uint32. A null or empty text is stored as just
    ``end_id``; a very long text is encoded in full by a single task. Rows with a null ``doc_id`` are
    dropped, and duplicate keys keep the text that sorts first. Empty input produces an empty store,
    and extra columns are ignored. A completed store is never overwritten, but a failed job can be
    rerun with the same folder.
    """
    spark = docs.sparkSession
    root = SharedPath(docs.sparkSession, str(folder))
    if (root / "store.json").exists():
        raise FileExistsError(f"{root} holds a finished store already")
    tokenizer_json = read_tokenizer(tokenizer_path)
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_id < 1 << 16 else "<u4"
    if not shards:
        min_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        shards = max(get_total_file_size(docs) // INPUT_BYTES_PER_SHARD + 1, min_shards)

    valid_df = select_texts(docs).where("doc_id IS NOT NULL")
    sorted_df = _partition_by_key_range(valid_df, shards).sortWithinPartitions(
        "doc_id", "text"
    )
    locations, n_docs = materialize_with_count(
        _write_shards(sorted_df, root.qualified(), tokenizer_json, end_id, id_type)
    )
    token_counts = dict(locations.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_tokens = [
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=0) + 1)
    ]
    store = TokenStore(
        root.qualified(), id_type, n_docs // keys_per_index_part + 1, shard_tokens
    )
    _write_index(store, locations)
    metadata = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    temp_path = root / f".{uuid.uuid4().hex}.draft"
    temp_path.write_text(json.dumps(metadata))
    temp_path.move_to(root / "store.json")
    return store
