"""Pack whole documents into training sequences of bounded length (Ding et al., 2024).

Each task tokenizes and packs its own documents using bounded-space online best-fit bin packing,
which avoids shuffling the corpus. Within each slice of texts, the longest pieces are packed first.
Only the few underfilled sequences, such as the last one in each task, are shuffled and repacked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    positions_in_runs,
)
from tallyhouse.llm.best_fit import pack_best_fit
from tallyhouse.llm.pieces import read_tokenizer
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    map_slices,
    cache_per_worker,
    iter_slices,
    limit_arrow_batch_size,
    select_texts,
)
from tallyhouse.llm.token_store import library_encoder
from tallyhouse.storage import materialize

MAX_OPEN_BINS = 1_024
TOKEN_ID_DTYPE = np.dtype("<u4")
# A sequence is underfilled if more than this fraction of its capacity is unused.
_MAX_WASTE_RATIO = 0.02
_PIECE_LOCATION_TYPE = pa.struct(
    {"doc_id": pa.int64(), "piece": pa.int32()}
    | dict.fromkeys(["start", "length", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_LOCATION_TYPE),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> Iterator[_Piece]:
    """Split a slice of tokenized documents into pieces and yield them longest first."""
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy().astype(TOKEN_ID_DTYPE),
        doc_lengths.cumsum(),
        eos_id,
    )
    doc_indices = lengths_to_parent_indices(doc_lengths // capacity + 1)
    piece_indices = positions_in_runs(doc_indices)
    ends = (doc_lengths % capacity + 1)[doc_indices] + piece_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    columns = [
        doc_indices,
        piece_indices,
        starts,
        ends - starts,
        lengths_to_offsets(doc_lengths + 1)[doc_indices] + starts,
    ]
    order = np.argsort(starts - ends, kind="stable")
    doc_id_list = doc_ids.to_pylist()
    for doc_idx, piece_idx, start, length, offset in np.column_stack(columns)[
        order
    ].tolist():
        yield _Piece(
            doc_id_list[doc_idx],
            piece_idx,
            start,
            length,
            ids[offset : offset + length].tobytes(),
        )


def _build_sequence(pieces: list[_Piece]) -> dict:
    locations, offset = [], 0
    for piece in pieces:
        locations.append((piece.doc_id, piece.piece, piece.start, piece.length, offset))
        offset += piece.length
    return {
        "n_tokens": offset,
        "ids": b"".join(piece.ids for piece in pieces),
        "pieces": locations,
    }


def _pack_pieces(
    pieces: Iterable[_Piece], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    closed_bins = pack_best_fit(
        ((piece.length, piece) for piece in pieces), capacity, open_bins
    )
    batch_size = SLICE_BYTES // (TOKEN_ID_DTYPE.itemsize * capacity) + 1
    while sequences := [
        _build_sequence(bin_pieces) for bin_pieces in islice(closed_bins, batch_size)
    ]:
        yield pa.RecordBatch.from_pylist(sequences, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``sequence_id, doc_id, piece, start, length, offset`` and its ``ids``."""
    bytes_per_id = TOKEN_ID_DTYPE.itemsize
    pieces_df = sequences.selectExpr("sequence_id", "inline(pieces)", "ids")
    return pieces_df.withColumn(
        "ids",
        F.expr(f"substr(ids, {bytes_per_id} * offset + 1, {bytes_per_id} * length)"),
    )


def padded(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Convert sequences to training inputs: ``sequence_id, input_ids, position_ids, lengths``.

    Token IDs are right-padded to ``capacity`` with ``pad_id``. Position IDs restart at 0 for each
    piece and are 0 for padding. The piece ``lengths`` can be used to mask cross-document attention.
    """

    def pad_sequences(batch: pa.RecordBatch) -> dict:
        token_mask = np.arange(capacity) < batch["n_tokens"].to_numpy()[:, None]
        ids = np.full(token_mask.shape, pad_id, np.int32)
        positions = np.zeros(token_mask.shape, np.int32)
        ids[token_mask] = np.frombuffer(
            b"".join(batch["ids"].to_pylist()), TOKEN_ID_DTYPE
        )
        positions[token_mask] = positions_in_runs(
            lengths_to_parent_indices(batch["lengths"].flatten().to_numpy())
        )
        padded_lengths = np.full(len(batch), capacity)
        return {
            "sequence_id": batch["sequence_id"],
            "input_ids": to_list_array(ids.ravel(), padded_lengths),
            "position_ids": to_list_array(positions.ravel(), padded_lengths),
            "lengths": batch["lengths"],
        }

    return map_slices(
        sequences.selectExpr(
            "sequence_id", "n_tokens", "ids", "pieces.length AS lengths"
        ),
        pad_sequences,
        "sequence_id long, input_ids array<int>, position_ids array<int>, lengths array<long>",
        lambda batch: np.full(len(batch), TOKEN_ID_DTYPE.itemsize * capacity),
    )


def pack_documents(
    docs: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer_path: str | None = None,
    *,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, and pack into sequences of up to ``capacity`` tokens.

    Returns a materialized DataFrame of ``sequence_id, n_tokens, ids, pieces``, where ``ids`` is a
    binary column of little-endian 32-bit integers. Each piece records its ``doc_id``, its index
    ``piece``, its ``start`` in the document, its ``length`` and its ``offset`` in the sequence. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest
    are full length.

    A null or empty text is encoded as just ``eos_id``, and empty input returns no sequences. Every
    row is packed, including duplicates and rows with a null ``doc_id``. Extra columns are ignored.
    Pieces of equal length keep their input order, so which documents share a sequence depends on
    the input partitioning. Each task holds ``open_bins`` sequences in memory plus one slice of texts
    or one oversized text. Such a text needs a few dozen times its size, even if it is a single word.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("Packing needs room for a token, and an open bin")
    get_encoder = cache_per_worker(
        docs.sparkSession, library_encoder, read_tokenizer(tokenizer_path)
    )

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_slices = (
            (batch["doc_id"], get_encoder()(batch["text"]))
            for batch in iter_slices(batches)
        )
        pieces = chain.from_iterable(
            _split_into_pieces(*encoded, eos_id, capacity) for encoded in encoded_slices
        )
        return _pack_pieces(pieces, capacity, open_bins)

    def repack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (_Piece(**row) for batch in batches for row in batch.to_pylist())
        return _pack_pieces(pieces, capacity, open_bins)

    def materialize_with_ids(sequences: DataFrame, parity: int) -> DataFrame:
        id_expr = f"2 * monotonically_increasing_id() + {parity} AS sequence_id"
        with limit_arrow_batch_size(docs.sparkSession):
            return materialize(sequences.selectExpr(id_expr, "*"))

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    underfilled_stats = Observation()
    is_underfilled = F.col("n_tokens") < capacity * (1 - _MAX_WASTE_RATIO)
    packed_df = select_texts(docs).mapInArrow(pack_texts, schema)
    packed_df = materialize_with_ids(
        packed_df.observe(underfilled_stats, F.count_if(is_underfilled).alias("count")),
        0,
    )
    if underfilled_stats.get["count"] < 2:
        return packed_df
    repacked_df = (
        explode_pieces(packed_df.where(is_underfilled))
        .repartition(underfilled_stats.get["count"] // open_bins + 1, "sequence_id")
        .sortWithinPartitions(F.desc("length"), "sequence_id", "offset")
        .select(*_Piece._fields)
        .mapInArrow(repack_pieces, schema)
    )
    return packed_df.where(~is_underfilled).union(materialize_with_ids(repacked_df, 1))
