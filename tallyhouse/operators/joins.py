"""Join utilities that stay parallel on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.storage import materialize

_COPIES_PER_STEP = 65_536
_COPIES_IN_PLACE = 64
# Bitmap size in 64-bit words. One million keys give a false positive rate of 3%.
_BITMAP_WORDS = 2**19


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of a join come
    directly from a shuffle. A table just aggregated by the join keys does not: Spark reuses its
    partitioning, and the hot key stays in one task. Null-safe equality hashes different expressions
    than the aggregate did, which forces a separate shuffle and lets AQE split the join. For the
    same reason, materialize the rows between two lookups on the same keys. Spark still broadcasts
    the lookup table if it is small enough.
    """
    if not nulls_match:
        lookup_df = lookup_df.where(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``keys_df`` (null-safe), plus some false positives.

    Works like a Bloom filter: rows are checked, without a shuffle, against a broadcast bitmap of
    key hashes whose size is bounded regardless of the key count. An exact join must follow.
    """
    hash_expr = f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)}) AS _digest"
    word_index = f"pmod(shiftright(_digest, 6), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(_digest & 63))"
    key_bits = keys_df.selectExpr(hash_expr).selectExpr(
        f"{word_index} AS _word", f"{bit_mask} AS _bit"
    )
    bitmap = key_bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    is_bit_set = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0")
    return (
        rows.selectExpr("*", hash_expr)
        .join(F.broadcast(bitmap), is_bit_set, "semi")
        .drop("_digest")
    )


def deduplicate_with_counts(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in column ``name``.

    Downstream joins can then multiply the counts instead of producing every pair of duplicates.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(name))


def expand_copies(rows: DataFrame, name: str) -> DataFrame:
    """Replicate each row by the count in column ``name``, in chunks distributed across tasks."""
    chunk_end = f"least({name}, _first_copy + {_COPIES_PER_STEP - 1})"
    # Chunks are tiny until exploded, so set an explicit partition count to prevent AQE coalescing.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.selectExpr(
            "*", f"explode(sequence(1, {name}, {_COPIES_PER_STEP})) AS _first_copy"
        )
        .repartition(n_partitions)
        .selectExpr("*", f"explode(sequence(_first_copy, {chunk_end})) AS _copy")
        .drop(name, "_first_copy", "_copy")
    )


def store_copies(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``expand_copies`` to shared storage, repartitioning only high-count rows."""
    is_low_count = f"{name} <= {_COPIES_IN_PLACE}"
    observation = Observation()
    observed_df = rows.observe(
        observation, F.expr(f"count_if(NOT {is_low_count}) AS n_heavy")
    )
    exploded_df = observed_df.selectExpr(
        "*", f"explode(sequence(1, if({is_low_count}, {name}, 1))) AS _copy"
    )
    materialized_df = materialize(exploded_df.drop("_copy"))
    if not observation.get["n_heavy"]:
        return materialized_df.drop(name)
    high_count_df = materialize(
        expand_copies(materialized_df.where(f"NOT {is_low_count}"), name)
    )
    return materialized_df.where(is_low_count).drop(name).union(high_count_df)
