"""Deduplication by key, change detection and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import alias_columns


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # One aggregate per column lets the optimizer prune unused columns.
        latest = grouped.agg(
            *alias_columns(
                **{name: f"max_by({name}, {order_by[0]})" for name in value_cols}
            )
        )
    else:
        latest_struct = (
            f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
        )
        latest = grouped.agg(*alias_columns(_latest=latest_struct)).select(
            *keys, "_latest.*"
        )
    return latest.selectExpr(*df.columns)


def detect_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest update, with the target row as ``stored`` and an ``is_change`` flag.

    An update is a no-op if it equals the stored row (null-safe) or is older by ``order_by``; a
    target without those columns is treated as older than any update. The target is semi-joined to
    the update keys, so it is not shuffled as long as those keys can be broadcast.
    """
    keys = list(keys)

    def comparison_sql(columns: Sequence[str], operator: str) -> str:
        new, old = (
            ", ".join(prefix + name for name in columns) for prefix in ("", "stored.")
        )
        return f"struct({new}) {operator} struct({old})"

    is_equal = comparison_sql(
        [name for name in updates.columns if name in target.columns], "<=>"
    )
    is_older = (
        comparison_sql(order_by, "<")
        if set(order_by) <= set(target.columns)
        else "false"
    )
    matched = target.join(updates.select(*keys).distinct(), keys, "semi")
    joined = latest_per_key(updates, keys, order_by).join(
        matched.selectExpr(*keys, "struct(*) AS stored"), keys, "left"
    )
    return joined.selectExpr(
        "*", f"stored IS NULL OR NOT ({is_equal} OR {is_older}) AS is_change"
    )


def apply_changes(
    target: DataFrame, flagged_updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the rows that ``detect_changes`` flagged as changes into ``target``."""
    changes = flagged_updates.where("is_change").select(*target.columns)
    return target.join(changes.select(*keys), list(keys), "anti").unionByName(changes)


def upsert_table(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge ``updates`` into a ``target`` that has one row per key, matching columns by name.

    Each key's latest update replaces the whole target row, nulls included, unless that row is
    newer. New keys are inserted. The result has the target's columns, ``action`` (``updated`` for
    any matched key, ``inserted`` or ``kept``) and ``is_change``, so writers can skip unchanged rows.
    """
    unmatched = target.join(updates.select(*keys).distinct(), list(keys), "anti")
    upserted = detect_changes(target, updates, keys, order_by).selectExpr(
        *[f"if(is_change, {name}, stored.{name}) AS {name}" for name in target.columns],
        "nvl2(stored, 'updated', 'inserted') AS action",
        "is_change",
    )
    return upserted.unionByName(
        unmatched.selectExpr("*", "'kept' AS action", "false AS is_change")
    )
