"""Benchmark contamination detection using greedy string tiling.

A seed is a word n-gram of length ``min_match``, or the whole item if it is shorter. Documents are
joined to benchmark items on seed hashes, and pairs that share enough seeds are verified by tiling.
Tiles may appear in any order, so an item is detected even if its sentences were reordered or
interleaved with other text.

A benchmark whose measured size is small enough is broadcast, and the corpus is scanned once without
a shuffle. A larger one stays distributed and is shuffle-joined to the corpus on the seeds.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.side_tables import anti_join_ids, broadcast_if_small
from tallyhouse.llm.tasks import (
    map_slices,
    cache_per_worker,
    select_texts,
    clean_text_column,
)
from tallyhouse.llm.tiling import greedy_string_tiling
from tallyhouse.llm.words import TokenizedTexts, split_words
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.storage import materialize

BENCHMARK_BROADCAST_BYTES = 16 << 20
# Number of seed hash bits used to index the prefilter: a 16 MB boolean array for the broadcast
# path, and a 32 MB bitmap for the shuffle path.
_SCREEN_BITS, _WIDE_SCREEN_BITS = 24, 28
# Size in bits of the bitmaps returned by Spark's bitmap_construct_agg.
_BITMAP_BITS = 32_768
# Seeds that occur more often than this in the benchmark are boilerplate, such as instructions.
_COMMON_SEED_THRESHOLD = 32
# Matches Unicode whitespace, and single characters of scripts that are written without spaces.
_WORD_DELIMITER_PATTERN = (
    r"[\p{Z}\x{85}]"
    r"|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*"
)
_CONTAMINATION_SCHEMA = (
    "doc_id long, item_id long, n_item_words long, n_covered long, "
    "tiles array<struct<item_word: long, doc_word: long, n_words: long>>"
)


def _tokenize_normalised(texts: pa.Array) -> TokenizedTexts:
    return (
        split_words(texts)
        .divided_around(_WORD_DELIMITER_PATTERN)
        .reduced_to(r"\p{L}\p{M}\p{N}")
    )


def _word_hashes_per_text(words: TokenizedTexts) -> list[np.ndarray]:
    return np.split(words.hashes(), lengths_to_offsets(words.counts())[1:-1])


def _seed_lengths(n_words: np.ndarray, min_match: int) -> set[int]:
    return {
        min_match,
        *np.unique(n_words[(n_words > 0) & (n_words < min_match)]).tolist(),
    }


def _build_item_seeds(words: TokenizedTexts, min_match: int) -> list[np.ndarray]:
    """Return the hash and item index of each seed."""
    tokens = words.hashes()
    lengths = np.minimum(words.counts(), min_match)
    seeds_by_length = []
    for n in _seed_lengths(lengths, min_match):
        mask = (lengths == n)[words.owners]
        seeds_by_length.append(ngram_hashes(tokens[mask], words.owners[mask], n))
    return list(map(np.concatenate, zip(*seeds_by_length)))


def _hash_text_ngrams(
    tokens: np.ndarray, text_indices: np.ndarray, lengths: Collection[int]
) -> list[np.ndarray]:
    """Return the hash and text index of every word n-gram of the given lengths."""
    return list(
        map(
            np.concatenate,
            zip(*[ngram_hashes(tokens, text_indices, n) for n in lengths]),
        )
    )


def _prefilter_slots(seeds: np.ndarray, bits: int = _SCREEN_BITS) -> np.ndarray:
    return (seeds >> np.uint64(64 - bits)).astype(np.intp)


class _SeedIndex:
    """In-memory index of a batch of benchmark items, holding word hashes and sorted seeds."""

    def __init__(self, items: pa.Table, min_match: int):
        words = _tokenize_normalised(items["text"].combine_chunks())
        self.ids = items["item_id"].to_pylist()
        self.tokens = words.hashes()
        self.sizes = words.counts()
        self.offsets = lengths_to_offsets(self.sizes)
        self.seed_lengths = _seed_lengths(self.sizes, min_match)
        seeds, item_indices = _build_item_seeds(words, min_match)
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.owners = item_indices[order]
        self.screen = np.zeros(1 << _SCREEN_BITS, bool)
        self.screen[_prefilter_slots(seeds)] = True

    def words_of(self, item_idx: int) -> np.ndarray:
        return self.tokens[self.offsets[item_idx] : self.offsets[item_idx + 1]]

    def join(self, seeds: np.ndarray, texts: np.ndarray) -> Iterator[tuple]:
        """Yield ``(text index, item indices, shared seed counts)`` per text with a seed match."""
        mask = self.screen[_prefilter_slots(seeds)]
        seeds, texts = seeds[mask], texts[mask]
        offsets = np.searchsorted(self.seeds, seeds)
        counts = np.searchsorted(self.seeds, seeds, "right") - offsets
        order = np.lexsort((seeds, texts))
        hits = order[run_start_mask(texts[order], seeds[order]) & (counts[order] > 0)]
        offsets = offsets[hits]
        counts = counts[hits]
        texts = texts[hits]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(texts)), len(texts)]
        ):
            item_indices = self.owners[
                concat_ranges(offsets[start:end], counts[start:end])
            ]
            yield texts[start], *np.unique(item_indices, return_counts=True)


def _match_candidate_pairs(
    doc_ids: pa.Array, pairs: Iterable[tuple], min_match: int, min_coverage: float
) -> dict:
    """Tile candidate pairs and return those that reach ``min_coverage`` as output columns.

    Each pair is ``(text index, item_id, item word hashes, text word hashes)``.
    """
    matches = []
    for text_idx, item_id, item_words, text_words in pairs:
        tiles = greedy_string_tiling(
            item_words, text_words, min(min_match, len(item_words))
        )
        n_covered = sum(size for _, _, size in tiles)
        if n_covered / len(item_words) >= min_coverage:
            matches.append((text_idx, item_id, len(item_words), n_covered, tiles))
    column_names = ("doc_id", "item_id", "n_item_words", "n_covered", "tiles")
    columns = {
        name: [match[i] for match in matches] for i, name in enumerate(column_names)
    }
    return columns | {
        "doc_id": pc.take(doc_ids, pa.array(columns["doc_id"], pa.int32()))
    }


def _find_contamination_broadcast(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    build_index = partial(_SeedIndex, min_match=min_match)
    get_index = cache_per_worker(texts.sparkSession, build_index, items.toArrow())

    def iter_candidate_pairs(words: TokenizedTexts) -> Iterator[tuple]:
        index = get_index()
        tokens = words.hashes()
        offsets = lengths_to_offsets(words.counts())
        for text_idx, item_indices, n_seeds in index.join(
            *_hash_text_ngrams(tokens, words.owners, index.seed_lengths)
        ):
            text_words = tokens[offsets[text_idx] : offsets[text_idx + 1]]
            for item_idx in item_indices[
                n_seeds * min_match / index.sizes[item_indices] >= min_coverage
            ]:
                yield text_idx, index.ids[item_idx], index.words_of(
                    item_idx
                ), text_words

    def match_documents(batch: pa.RecordBatch) -> dict:
        pairs = iter_candidate_pairs(_tokenize_normalised(batch["text"]))
        return _match_candidate_pairs(batch["doc_id"], pairs, min_match, min_coverage)

    return map_slices(texts, match_documents, _CONTAMINATION_SCHEMA)


def _select_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return ``(seed, item_no, n_words, n_granted)``, the seeds used as each item's join keys.

    Joining on a boilerplate seed would pair every item with every text that contains it. Such seeds
    are dropped unless they alone can reach ``min_coverage``. Candidate filtering then assumes that
    their words (``n_granted``) are covered.
    """

    def extract_seeds(batch: pa.RecordBatch) -> dict:
        words = _tokenize_normalised(batch["text"])
        seeds, item_indices = _build_item_seeds(words, min_match)
        return {
            "seed": seeds.view(np.int64),
            "item_no": batch["item_no"].take(item_indices),
            "n_words": words.counts()[item_indices],
            "place": positions_in_runs(item_indices),
        }

    schema = "seed long, item_no long, n_words long, place long"
    seeds = materialize(map_slices(items, extract_seeds, schema))
    common_seeds = (
        seeds.groupBy("seed").count().where(F.col("count") > _COMMON_SEED_THRESHOLD)
    )
    gap_to_next = (
        "lead(place) OVER (PARTITION BY item_no ORDER BY is_stock, place) - place"
    )
    return materialize(
        skew_safe_join(seeds, common_seeds, ["seed"])
        .selectExpr("*", "count IS NOT NULL AS is_stock")
        .selectExpr("*", f"if(is_stock, least({min_match}, {gap_to_next}), 0) AS width")
        .selectExpr("*", "sum(width) OVER (PARTITION BY item_no) AS n_stock_words")
        .withColumn("needs_more", F.expr("n_stock_words / n_words") < min_coverage)
        .where("NOT (is_stock AND needs_more)")
        .selectExpr(
            "seed",
            "item_no",
            "n_words",
            "if(needs_more, n_stock_words, 0) AS n_granted",
        )
    )


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size prefilter bitmap with the bit for every seed set."""
    slot = f"shiftrightunsigned(seed, {64 - _WIDE_SCREEN_BITS})"
    buckets = seeds.groupBy(F.expr(f"{slot} div {_BITMAP_BITS}")).agg(
        F.expr(f"bitmap_construct_agg({slot} % {_BITMAP_BITS})")
    )
    bitmap = np.zeros(
        ((1 << _WIDE_SCREEN_BITS) // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8
    )
    for bucket_idx, bits in buckets.collect():
        bitmap[bucket_idx] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _find_contamination_shuffle(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Find contamination with a shuffle join on seeds.

    Only seeds that pass the bitmap prefilter are shuffled, and identical texts are deduplicated for
    the seed join.
    """
    items = materialize(items.withColumn("item_no", F.monotonically_increasing_id()))
    item_seeds = _select_item_seeds(items, min_match, min_coverage)
    seed_bitmap = texts.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(item_seeds)
    )
    short_lengths = (
        item_seeds.where(F.col("n_words") < min_match).select("n_words").distinct()
    )
    lengths = {min_match, *[row.n_words for row in short_lengths.collect()]}
    keyed_texts = texts.withColumn("text_key", F.xxhash64("text"))

    def prefilter_seeds(batch: pa.RecordBatch) -> dict:
        words = _tokenize_normalised(batch["text"])
        seeds, text_indices = _hash_text_ngrams(words.hashes(), words.owners, lengths)
        slots = _prefilter_slots(seeds, _WIDE_SCREEN_BITS)
        mask = (seed_bitmap.value[slots // 8] >> slots % 8) & 1 > 0
        keys = batch["text_key"].take(text_indices[mask])
        return {"text_key": keys, "seed": seeds[mask].view(np.int64)}

    def match_candidates(batch: pa.RecordBatch) -> dict:
        word_hashes = (
            _word_hashes_per_text(_tokenize_normalised(batch[column]))
            for column in ("item_text", "text")
        )
        pairs = zip(range(len(batch)), batch["item_id"].to_pylist(), *word_hashes)
        return _match_candidate_pairs(batch["doc_id"], pairs, min_match, min_coverage)

    def measure_pair_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            pc.binary_length(batch[column]).to_numpy()
            for column in ("item_text", "text")
        )

    text_seeds = map_slices(
        keyed_texts, prefilter_seeds, "text_key long, seed long"
    ).distinct()
    candidate_keys = (
        skew_safe_join(text_seeds, item_seeds, ["seed"], "inner")
        .groupBy("text_key", "item_no", "n_words", "n_granted")
        .count()
        .where(F.expr(f"(n_granted + count * {min_match}) / n_words") >= min_coverage)
    )
    candidates = skew_safe_join(candidate_keys, items, ["item_no"], "inner").selectExpr(
        "text_key", "item_id", "text AS item_text"
    )
    pairs = skew_safe_join(
        keyed_texts, broadcast_if_small(candidates), ["text_key"], "inner"
    )
    return map_slices(
        pairs, match_candidates, _CONTAMINATION_SCHEMA, measure_pair_bytes
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    broadcast_bytes: int = BENCHMARK_BROADCAST_BYTES,
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id, text``) that appear in each document.

    Returns ``doc_id, item_id, n_item_words, n_covered, coverage, tiles`` for pairs where tiles of
    at least ``min_match`` words cover at least ``min_coverage`` of the item's words. Items shorter
    than ``min_match`` must match in full. Text is split on any whitespace, and in scripts written
    without spaces each character is a word. Words are lower-cased and stripped to letters and
    digits before comparison; tile positions are zero-based indices into these words. A benchmark
    larger than ``broadcast_bytes`` uses a shuffle join, which gives the same result.

    Texts and items that are null or have no words never match, and the result is empty if either
    input is. Duplicate items are deduplicated, while duplicate documents produce duplicate rows.
    Ties between matches of equal length are broken by position in the item, then in the text. Other
    columns are ignored. Long texts are not truncated and use a few dozen bytes of memory per word.
    """
    items = benchmark.select(
        F.expr("bigint(item_id) AS item_id"), clean_text_column()
    ).distinct()
    n_bytes = items.selectExpr("sum(octet_length(text) + 16L)").first()[0] or 0
    find_matches = (
        _find_contamination_broadcast
        if n_bytes <= broadcast_bytes
        else _find_contamination_shuffle
    )
    return find_matches(select_texts(docs), items, min_match, min_coverage).selectExpr(
        "doc_id",
        "item_id",
        "n_item_words",
        "n_covered",
        "n_covered / n_item_words AS coverage",
        "tiles",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is null or flagged by ``find_contamination``."""
    return anti_join_ids(
        docs, find_contamination(docs, benchmark, **kwargs).select("doc_id").distinct()
    )
