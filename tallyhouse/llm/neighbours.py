"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on int8 codes.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is
processed as one group. Within a group, tiled int8 matrix products estimate every similarity to
within a known quantisation error. Only pairs that could still be in a query's top k are rescored
in double precision and pushed onto its heap. The error bounds always hold, so no neighbour is missed.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import positions_in_runs

# Average number of vector components per block. Larger blocks replicate each vector fewer times.
BLOCK_VALUES = 1 << 22
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_RESCORE_BATCH_VALUES = 1 << 20
_MAX_QUANTISED_VALUE = 127
# Allows for float32 rounding error in the estimates and bounds.
_ROUNDING_TOLERANCE = 1e-5
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _QuantisedBlock(NamedTuple):
    """Vectors and their int8 codes. Each unit vector is within L2 distance ``error`` of ``step * codes``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    def rows(self, indices: slice | np.ndarray) -> _QuantisedBlock:
        return self._make(column[indices] for column in self)


def _quantise(table: pa.Table) -> _QuantisedBlock:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    max_abs, exponents = np.frexp(np.abs(vectors).max(axis=1))
    vectors = np.ldexp(vectors, -exponents[:, None])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    scaled = vectors * (_MAX_QUANTISED_VALUE / max_abs)[:, None]
    codes = np.rint(scaled).astype(np.int8)
    steps = max_abs / _MAX_QUANTISED_VALUE / norms
    errors = np.linalg.norm(scaled - codes, axis=1) * steps + _ROUNDING_TOLERANCE
    ids = table["vec_id"].to_numpy()
    return _QuantisedBlock(
        ids, vectors, norms, codes, steps.astype(np.float32), errors.astype(np.float32)
    )


def _drop_excess_duplicates(block: _QuantisedBlock, k: int) -> _QuantisedBlock:
    """Keep the ``k + 1`` smallest IDs per distinct vector; the rest always lose the tie-break."""
    vector_bytes = block.vectors.view(f"V{block.vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((block.ids, group_ids))
    return block.rows(np.sort(order[positions_in_runs(group_ids[order]) <= k]))


def _cosine_bounds(
    queries: _QuantisedBlock, candidates: _QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    # BLAS has no integer matrix multiplication, but these dot products are exact in floating point.
    exact_dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    products = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates = products * queries.steps[:, None] * candidates.steps
    errors = np.outer(1 + queries.errors, 1 + candidates.errors) - 1
    return estimates - errors, estimates + errors


def _exact_cosines(
    queries: _QuantisedBlock,
    candidates: _QuantisedBlock,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    dot_products = np.empty(len(query_idx))
    batch_size = max(_RESCORE_BATCH_VALUES // queries.vectors.shape[1], 1)
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            queries.vectors[query_idx[batch]] * candidates.vectors[candidate_idx[batch]]
        ).sum(axis=1)
    return dot_products / (queries.norms[query_idx] * candidates.norms[candidate_idx])


def _search_tile(
    queries: _QuantisedBlock,
    candidates: _QuantisedBlock,
    heaps: list,
    k: int,
    skip_own: bool,
) -> None:
    """Update each query's top-k heap of ``(score, -vec_id)`` with the candidates in one tile."""
    lower, upper = _cosine_bounds(queries, candidates)
    if skip_own:
        is_self_match = queries.ids[:, None] == candidates.ids
        lower[is_self_match], upper[is_self_match] = -np.inf, np.nan
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if np.isinf(thresholds).any() and len(candidates.ids) >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])

    query_idx, candidate_idx = np.nonzero(upper >= thresholds[:, None])
    scores = _exact_cosines(queries, candidates, query_idx, candidate_idx)
    ids = candidates.ids[candidate_idx]
    order = np.lexsort((ids, -scores, query_idx))
    top_k = order[
        (positions_in_runs(query_idx[order]) < k)
        & (scores >= thresholds[query_idx])[order]
    ]
    for query, score, vec_id in zip(
        query_idx[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        push = heapq.heappush if len(heaps[query]) < k else heapq.heappushpop
        push(heaps[query], (score, -vec_id))


def _search_blocks(table: pa.Table, k: int, skip_own: bool) -> pa.Table:
    query_rows = table.filter(pc.field("is_query"))
    candidate_rows = table.filter(~pc.field("is_query"))
    if not len(query_rows) or not len(candidate_rows):
        return _NEIGHBOUR_SCHEMA.empty_table()
    queries = _quantise(query_rows)
    candidates = _drop_excess_duplicates(_quantise(candidate_rows), k)
    heaps = [[] for _ in queries.ids]
    for query_start in range(0, len(heaps), _TILE_QUERIES):
        query_slice = slice(query_start, query_start + _TILE_QUERIES)
        for candidate_start in range(0, len(candidates.ids), _TILE_CANDIDATES):
            tile = candidates.rows(
                slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            )
            _search_tile(
                queries.rows(query_slice), tile, heaps[query_slice], k, skip_own
            )
    neighbours = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for query_id, heap in zip(queries.ids.tolist(), heaps)
        for score, negated_id in heap
    ]
    return pa.Table.from_pylist(neighbours, _NEIGHBOUR_SCHEMA)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    grouped = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(F.min("embedding").alias("embedding"))


def _count_blocks(df: DataFrame, block_values: int) -> int:
    n_values = df.selectExpr("sum(greatest(size(embedding), 0))").first()[0] or 0
    return n_values // block_values + 1


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    skip_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query. Both inputs are ``(vec_id, embedding)``.

    Returns ``query_id, rank, vec_id, score``, where ``score`` is the double-precision cosine
    similarity. Ties are broken by smallest ID. ``skip_own`` excludes the query's own ID.

    Rows with a null ID are dropped, as are vectors that are null, empty, all zero, or contain a null
    or non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated
    by ID, keeping the lexicographically smallest vector. If either input is empty, no rows are
    returned. Extra columns are ignored, and higher dimensions just mean fewer vectors per block.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = _count_blocks(queries, block_values)
    n_candidate_blocks = max(
        _count_blocks(candidates, block_values), parallelism // n_query_blocks
    )
    query_df = _clean_embeddings(queries).selectExpr(
        "*",
        "true AS is_query",
        f"int(pmod(xxhash64(vec_id), {n_query_blocks})) AS query_block",
        f"explode(sequence(0, {n_candidate_blocks - 1})) AS candidate_block",
    )
    candidate_df = _clean_embeddings(candidates).selectExpr(
        "*",
        "false AS is_query",
        f"explode(sequence(0, {n_query_blocks - 1})) AS query_block",
        f"int(pmod(xxhash64(vec_id), {n_candidate_blocks})) AS candidate_block",
    )

    def search_blocks(table: pa.Table) -> pa.Table:
        return _search_blocks(table, k, skip_own)

    # Groups are CPU-heavy for their size, so set the partition count to stop AQE from coalescing.
    group_keys = ["query_block", "candidate_block", "n_components"]
    block_top_k_df = (
        query_df.unionByName(candidate_df)
        .withColumn("n_components", F.size("embedding"))
        .repartition(
            min(2 * n_query_blocks * n_candidate_blocks, 64 * parallelism), *group_keys
        )
        .groupBy(*group_keys)
        .applyInArrow(search_blocks, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = block_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(F.col("rank") <= k)
