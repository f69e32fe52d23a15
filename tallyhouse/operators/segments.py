"""Segment issuers by their sales category mix using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.money import ratio, sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.operators.ordering import OrderedGroups, group_sum, running_sum
from tallyhouse.storage import materialize

_MAX_ITERATIONS = 40
_SEED = 7


def category_shares(tables: InvoiceTables) -> DataFrame:
    """Return each issuer's ``total`` over positive lines and each category's ``share`` of it."""
    amounts = materialize(
        tables.require("category")
        .lines("inner")
        .where("issuer_tax_id IS NOT NULL AND category IS NOT NULL AND line_amount > 0")
        .groupBy("issuer_tax_id", "category")
        .agg(*alias_columns(amount=sum_money("line_amount")))
    )
    totals = amounts.groupBy("issuer_tax_id").agg(
        *alias_columns(total=sum_money("amount"))
    )
    # Whole cents are exact as doubles, so equal proportions produce identical shares.
    share = ratio("amount * 100", "total * 100")
    return (
        skew_safe_join(amounts, totals, ["issuer_tax_id"])
        .withColumn("share", share)
        .drop("amount")
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build each issuer's ``profile``: a JSON sparse vector with one dimension per category."""
    categories = OrderedGroups.of(
        shares.select("category").distinct(), [], ["category"]
    )
    category_index = categories.with_columns(
        number=running_sum("1"), n_categories=group_sum("1")
    ).rows
    entry_aggs = alias_columns(
        entries="sort_array(collect_list(struct(number - 1 AS place, share)))"
    )
    vector_expr = "struct(0 AS type, n_categories AS size, entries.place indices, entries.share values)"
    per_issuer = skew_safe_join(shares, category_index, ["category"]).groupBy(
        "issuer_tax_id", "n_categories"
    )
    return per_issuer.agg(*entry_aggs).selectExpr(
        "issuer_tax_id", f"to_json({vector_expr}) AS profile"
    )


def _fill_empty_segments(
    assignments: DataFrame, empty_segments: list[int]
) -> DataFrame:
    """Fill each empty k-means segment with a profile from a segment that has several profiles."""
    for segment in empty_segments:
        profile_bounds = assignments.groupBy("segment").agg(
            *alias_columns(low="min(profile)", high="max(profile)")
        )
        (profile_to_move,) = (
            profile_bounds.where("low != high").agg(F.max("high")).first()
        )
        new_segment = F.when(
            F.col("profile") == F.lit(profile_to_move), segment
        ).otherwise(F.col("segment"))
        assignments = assignments.withColumn("segment", new_segment)
    return assignments


def _assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    sample_profiles = sorted(
        row.profile
        for row in profiles.select("profile").distinct().take(n_segments + 1)
    )
    if len(sample_profiles) <= n_segments:
        return derive_columns(
            profiles,
            segment=f"int(array_position({literal(sample_profiles)}, profile) - 1)",
        )
    # Parsing JSON is the only way to build a sparse vector without a Python UDF.
    schema = StructType().add("vector", VectorUDT())
    features = F.from_json(F.format_string('{"vector":%s}', "profile"), schema)[
        "vector"
    ]
    features_df = profiles.withColumn("features", features)
    kmeans = KMeans(
        k=n_segments, predictionCol="segment", maxIter=_MAX_ITERATIONS, seed=_SEED
    )
    model = kmeans.fit(features_df)
    non_empty_segments = {
        segment for segment, size in enumerate(model.summary.clusterSizes) if size
    }
    return _fill_empty_segments(
        model.transform(features_df), sorted({*range(n_segments)} - non_empty_segments)
    )


def _centroid_distances(shares: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each issuer's distance to its centroid, joining only the categories it sells."""
    member_shares = skew_safe_join(shares, segments, ["issuer_tax_id"])
    share_sums = member_shares.groupBy("segment", "category").agg(
        *alias_columns(summed="sum(share)")
    )
    sums_with_sizes = skew_safe_join(
        share_sums,
        deduplicate_with_counts(segments.select("segment"), "size"),
        ["segment"],
    )
    centroids = materialize(
        sums_with_sizes.selectExpr("segment", "category", "summed / size AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(
        *alias_columns(all_squares="sum(mean * mean)", n_all="count(*)")
    )
    issuer_aggs = alias_columns(
        gaps="sum(pow(share - mean, 2))",
        own_squares="sum(mean * mean)",
        n_own="count(*)",
    )
    per_issuer = (
        skew_safe_join(member_shares, centroids, ["segment", "category"])
        .groupBy("issuer_tax_id", "total", "segment")
        .agg(*issuer_aggs)
    )
    # Categories an issuer does not sell have a zero share, so each adds its squared centroid value.
    unsold_squares = "if(n_own < n_all, greatest(all_squares - own_squares, 0), 0)"
    return skew_safe_join(per_issuer, squared_norms, ["segment"]).selectExpr(
        "issuer_tax_id",
        "total",
        "segment",
        f"sqrt(gaps + {unsold_squares}) AS distance",
    )


def segment_issuers(tables: InvoiceTables, n_segments: int = 8) -> DataFrame:
    """Return each issuer's ``segment`` and Euclidean ``distance`` to that segment's centroid."""
    shares = category_shares(tables)
    segments = _assign_segments(materialize(_build_feature_vectors(shares)), n_segments)
    return _centroid_distances(shares, segments.select("issuer_tax_id", "segment"))
