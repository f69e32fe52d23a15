"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

1. A document whose prefix contains only shingles unique to it has no signature. For most documents
   a subset of the hash range is enough to prove this, and they skip the remaining steps.
2. Identical sets are deduplicated, shingle frequencies are counted, and each set gets its prefix
   signatures: single rare tokens, and combinations of frequent ones (``prefix_signatures``).
3. Sets that share a signature are verified against two leaders of that group. This connects a large
   cluster of near-duplicates in linear time.
4. The remaining candidates are pairs that share a signature but are not yet connected. They are
   generated in tiles, pruned by size, position and bitmap filters, and then verified.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.prefix_signatures import (
    BITMAP_WORDS,
    parity_bitmaps,
    prefix_signatures,
    shingle_sets,
)
from tallyhouse.llm.side_tables import anti_join_ids, semi_join_ids, broadcast_if_small
from tallyhouse.llm.tasks import freeing_shuffles, map_slices, select_texts
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.storage import materialize, materialize_with_count


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning options for the Jaccard self-join.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``min_percent`` percent. The other fields only affect performance. Tokens that occur in more
    than ``class_limits[i]`` sets are indexed in combinations of ``i + 2``, and each tile of the
    candidate join has about ``tile_sets`` sets per side.
    """

    shingle_words: int = 5
    min_percent: int = 80
    class_limits: Sequence[int] = (64, 4096)
    tile_sets: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def links(self, overlap: str, size_sum: str) -> str:
        """Return the SQL match predicate, given the intersection size and the sum of set sizes."""
        return f"{100 + self.min_percent} * ({overlap}) >= {self.min_percent} * ({size_sum})"

    def may_link(self, a: str, b: str) -> str:
        """Return the SQL size and position filter for two sets that share a signature."""
        overlap = f"least({a}.size - {a}.position, {b}.size - {b}.position)"
        return self.links(overlap, f"{a}.size + {b}.size")


def _prefilter_documents(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, size)`` per id; ``size`` is null unless it provably has no match."""
    # Sample twice the prefix fraction of the hash range, so that a text can usually be ruled out
    # when at least half of its shingles are unique to it.
    sample_percent = min(2 * (100 - rule.min_percent) + 1, 100)
    max_token = (2**64 - 1) * sample_percent // 100 - 2**63

    def sample_tokens(batch: pa.RecordBatch) -> dict:
        tokens, sizes = shingle_sets(batch["text"], rule.shingle_words)
        mask = tokens <= max_token
        counts = np.bincount(
            lengths_to_parent_indices(sizes)[mask], minlength=len(batch)
        )
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "tokens": to_list_array(tokens[mask], counts),
        }

    singletons = (
        map_slices(texts, sample_tokens, "doc_id long, size long, tokens array<long>")
        .selectExpr("doc_id", "size", "explode(tokens) AS token")
        .groupBy("token")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .where("n = 1")
        .groupBy("doc_id", "size")
        .count()
        .where(f"count > size * {100 - rule.min_percent} div 100")
        .drop("count")
    )
    id_counts = texts.groupBy("doc_id").count().join(singletons, "doc_id", "left")
    return materialize(
        id_counts.selectExpr("doc_id", "if(count = 1, size, NULL) AS size")
    )


def _build_shingle_sets(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build each row's shingle set, with a unique ``set_no``, a fingerprint and a bitmap."""

    def compute_set_columns(batch: pa.RecordBatch) -> dict:
        tokens, sizes = shingle_sets(batch["text"], rule.shingle_words)
        token_sets = np.split(tokens, lengths_to_offsets(sizes)[1:-1])
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(token_set.tobytes()) for token_set in token_sets
            ],
            "bitmap": to_list_array(
                parity_bitmaps(tokens, sizes), np.full(len(batch), BITMAP_WORDS)
            ),
            "tokens": to_list_array(tokens, sizes),
        }

    schema = "doc_id long, size long, fingerprint binary, bitmap array<long>, tokens array<long>"
    sets = map_slices(texts, compute_set_columns, schema)
    return materialize(sets.withColumn("set_no", F.monotonically_increasing_id()))


def _build_signatures(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``(signature, set_no, size, position, typicality)`` for each prefix signature.

    ``typicality`` is the mean log document frequency of the set's tokens.
    """
    postings = sets.selectExpr("set_no", "size", "explode(tokens) AS token")
    shared_tokens = (
        postings.groupBy("token").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    )
    sorted_tokens = (
        skew_safe_join(postings, shared_tokens, ["token"], "inner")
        .groupBy("set_no", "size")
        .agg(F.expr("sort_array(collect_list(struct(n_sets, token))) AS shared"))
    )

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        frequencies, tokens = (
            column.to_numpy() for column in batch["shared"].flatten().flatten()
        )
        n_shared = batch["shared"].value_lengths().to_numpy()
        sizes = batch["size"].to_numpy()
        set_indices, signatures, positions = prefix_signatures(
            tokens, frequencies, n_shared, sizes, rule.min_percent, rule.class_limits
        )
        typicality = (
            np.bincount(
                lengths_to_parent_indices(n_shared), np.log(frequencies), len(batch)
            )
            / sizes
        )
        return {
            "signature": signatures,
            "set_no": batch["set_no"].to_numpy()[set_indices],
            "size": sizes[set_indices],
            "position": positions,
            "typicality": typicality.astype(np.float32)[set_indices],
        }

    schema = "signature long, set_no long, size long, position long, typicality float"
    return materialize(
        map_slices(
            sorted_tokens,
            compute_signatures,
            schema,
            lambda batch: 16 * batch["shared"].value_lengths().to_numpy(),
        )
    )


def _leader_pairs(signatures: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Pair each set in a signature group with the highest-typicality set and one chosen by hash.

    Leader selection depends only on the sets, so a cluster of near-duplicates produces the same few
    pairs across all of its signatures.
    """
    members = signatures.selectExpr("*", "struct(set_no, size, position) AS member")
    leaders = (
        members.groupBy("signature")
        .agg(
            F.count("*").alias("n_members"),
            F.expr("max_by(member, struct(typicality, set_no)) AS typical"),
            F.expr("max_by(member, xxhash64(set_no)) AS arbitrary"),
        )
        .where("n_members > 1")
        .drop("n_members")
    )
    return (
        skew_safe_join(
            members.select("signature", "member"), leaders, ["signature"], "inner"
        )
        .selectExpr("member", "explode(array(typical, arbitrary)) AS leader")
        .where(
            f"member.set_no != leader.set_no AND {rule.may_link('member', 'leader')}"
        )
        .selectExpr("member.set_no AS a", "leader.set_no AS b")
    )


def _find_unresolved_members(
    signatures: DataFrame, sets: DataFrame, clusters: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return ``(signature, member)`` where sets in different ``clusters`` could still match."""
    labels = broadcast_if_small(clusters.toDF("set_no", "label"))
    labelled = skew_safe_join(signatures, labels, ["set_no"]).withColumn(
        "label", F.coalesce("label", "set_no")
    )
    # A member chosen by hash most likely belongs to the largest cluster, so use that as the main one.
    mixed_groups = (
        labelled.groupBy("signature")
        .agg(
            F.expr("min(label) != max(label) AS is_mixed"),
            F.expr("max_by(label, xxhash64(set_no)) AS main_label"),
            F.expr("min(size) AS least_size"),
        )
        .where("is_mixed")
    )
    candidates = skew_safe_join(labelled, mixed_groups, ["signature"], "inner").where(
        rule.links("size - position", "size + least_size")
    )
    member_expr = "struct(set_no, size, position, label, label = main_label AS is_main, bitmap) member"
    with_bitmaps = skew_safe_join(
        candidates, sets.select("set_no", "bitmap"), ["set_no"], "inner"
    )
    return materialize(with_bitmaps.selectExpr("signature", member_expr))


def _generate_candidate_pairs(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return cross-cluster pairs that share a signature and pass size, position and bitmap filters.

    The row side of a signature's tile grid holds only members outside its main cluster, so the cost
    is linear for a very large group with few such members.
    """
    grids = (
        members.groupBy("signature")
        .agg(
            F.expr(f"ceil(count_if(NOT member.is_main) / {rule.tile_sets}) AS n_rows"),
            F.expr(f"ceil(count(*) / {rule.tile_sets}) AS n_columns"),
        )
        .where("n_rows > 0")
    )
    with_grids = skew_safe_join(members, grids, ["signature"], "inner")

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, name: str
    ) -> DataFrame:
        return df.selectExpr(
            "signature",
            f"pmod(xxhash64(member.set_no), n_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0, n_{replicate_axis}s - 1)) AS tile_{replicate_axis}",
            f"member AS {name}",
        )

    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    non_main_members = assign_tiles(
        with_grids.where("NOT member.is_main"), "row", "column", "b"
    )
    return (
        assign_tiles(with_grids, "column", "row", "a")
        .join(non_main_members, ["signature", "tile_row", "tile_column"])
        .where(f"(a.is_main OR a.label < b.label) AND {rule.may_link('a', 'b')}")
        .where(
            rule.links(
                f"(a.size + b.size - ({hamming_distance})) div 2", "a.size + b.size"
            )
        )
        .selectExpr("a.set_no AS a", "b.set_no AS b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``(a, b, jaccard)`` for pairs whose exact similarity meets the threshold.

    ``b`` may be a hot key.
    """
    grouped_pairs = pairs.groupBy(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    )
    unique_pairs = grouped_pairs.agg(F.max("b").alias("b")).selectExpr(
        "if(b = low, high, low) AS a", "b"
    )
    pairs, n_pairs = materialize_with_count(unique_pairs)
    if not n_pairs:
        return pairs.withColumn("jaccard", F.lit(0.0))
    candidate_sets = semi_join_ids(
        sets, pairs.selectExpr("explode(array(a, b)) AS set_no").distinct(), "set_no"
    )
    for side in ("a", "b"):
        tokens = candidate_sets.selectExpr(
            f"set_no AS {side}", f"tokens AS {side}_tokens"
        )
        pairs = skew_safe_join(pairs, tokens, [side], "inner")
    overlap = "bigint(size(array_intersect(a_tokens, b_tokens)))"
    size_sum = "bigint(size(a_tokens)) + size(b_tokens)"
    matches = pairs.where(rule.links(overlap, size_sum))
    return matches.selectExpr(
        "a", "b", f"{overlap} / ({size_sum} - {overlap}) AS jaccard"
    )


class _SignatureIndex:
    """Prefix signature index over a corpus.

    ``alone`` holds the documents ruled out by the prefilter, and ``sets`` the shingle sets of the
    rest. ``distinct`` has one row per unique non-empty set, and ``signatures`` their signatures.
    """

    def __init__(self, docs: DataFrame, rule: SimilarityConfig):
        self.rule = rule
        texts = select_texts(docs).where("doc_id IS NOT NULL")
        with freeing_shuffles(docs.sparkSession):
            prefiltered = _prefilter_documents(texts, rule)
            self.alone = prefiltered.where("size IS NOT NULL")
            self.sets = _build_shingle_sets(
                semi_join_ids(texts, prefiltered.where("size IS NULL")), rule
            )
            self.distinct = materialize(
                self.sets.where("size > 0")
                .groupBy("fingerprint")
                .agg(F.min("set_no").alias("set_no"), F.min("doc_id").alias("first_id"))
            )
            self.signatures = _build_signatures(
                semi_join_ids(self.sets, self.distinct, "set_no"), rule
            )

    def links_to_leaders(self) -> DataFrame:
        return _verified(
            _leader_pairs(self.signatures, self.rule), self.sets, self.rule
        )

    def links_between(self, clusters: DataFrame) -> DataFrame:
        """Return all matching pairs of sets that belong to different clusters."""
        members = _find_unresolved_members(
            self.signatures, self.sets, clusters, self.rule
        )
        return _verified(
            _generate_candidate_pairs(members, self.rule), self.sets, self.rule
        )

    def per_document(self, names: DataFrame, name: str) -> DataFrame:
        """Look up column ``name`` by each document's fingerprint, defaulting to its ``doc_id``."""
        sets = self.sets.select("doc_id", "size", "fingerprint")
        labelled = skew_safe_join(
            sets, names.select("fingerprint", name), ["fingerprint"]
        )
        return labelled.unionByName(self.alone, allowMissingColumns=True).selectExpr(
            "doc_id", "size AS n_shingles", f"coalesce({name}, doc_id) AS {name}"
        )


def cluster_similar_documents(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each input row with a non-null ``doc_id``.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A text shorter than the
    shingle size forms a single shingle. A text that is null or has no words has no shingles and
    never matches. ``component_id`` is the minimum ``doc_id`` in the document's connected component.
    Rows with a duplicate ``doc_id`` are compared like any others, and the threshold is inclusive.
    Empty input gives an empty result, and other columns are ignored. Long texts are not truncated;
    each is held in one row at eight bytes per shingle.
    """
    index = _SignatureIndex(docs, rule)
    initial_clusters = connected_components(index.links_to_leaders().drop("jaccard"))
    all_edges = initial_clusters.union(
        index.links_between(initial_clusters).drop("jaccard")
    )
    components = connected_components(all_edges).toDF("set_no", "component")
    clustered_sets = skew_safe_join(index.distinct, components, ["set_no"]).withColumn(
        "component", F.coalesce("component", "set_no")
    )
    component_ids = clustered_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return index.per_document(
        skew_safe_join(clustered_sets, component_ids, ["component"]), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, and each document's representative.

    The pairs are the edges underlying ``cluster_similar_documents``. Returns ``(doc_id, other_id,
    jaccard)`` with the smaller id first, and ``(doc_id, n_shingles, representative_id)``. Documents
    with identical sets are represented in pairs by their minimum id. Unlike components, the number
    of pairs grows quadratically with the size of a near-duplicate cluster.
    """
    index = _SignatureIndex(docs, rule)
    pairs = index.links_between(index.distinct.select("set_no", "set_no").limit(0))
    for side in ("a", "b"):
        ids = index.distinct.selectExpr(f"set_no AS {side}", f"first_id AS {side}_id")
        pairs = skew_safe_join(pairs, ids, [side])
    representatives = index.distinct.withColumnRenamed("first_id", "representative_id")
    return (
        pairs.selectExpr(
            "least(a_id, b_id) doc_id", "greatest(a_id, b_id) other_id", "jaccard"
        ),
        index.per_document(representatives, "representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` with the minimum ``doc_id`` per component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null ``doc_id`` are dropped.
    """
    duplicate_ids = materialize(
        cluster_similar_documents(docs, rule)
        .groupBy("doc_id")
        .agg(
            F.expr("any(doc_id = component_id) AS stays"),
            F.expr("count(*) > 1 AS repeats"),
        )
        .where("repeats OR NOT stays")
    )
    unique_docs = anti_join_ids(docs, duplicate_ids)
    ids_to_deduplicate = duplicate_ids.where("stays")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_ids(docs, ids_to_deduplicate).dropDuplicates(["doc_id", "text"])
    )
