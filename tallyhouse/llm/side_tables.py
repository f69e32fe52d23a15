"""Join narrow side tables to wide tables, broadcasting where safe to avoid a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.storage import materialize

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 16
_CELL_BYTES = 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is estimated to fit ``BROADCAST_BYTES``.

    The schema must be flat. A larger table falls back to a shuffle join, with the same result.
    """
    varlen_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = [f"coalesce(octet_length(`{name}`), 0L)" for name in varlen_columns]
    row_size = " + ".join(
        [str(_ROW_BYTES + _CELL_BYTES * len(df.columns)), *length_exprs]
    )
    observation = Observation()
    materialized = materialize(
        df.observe(observation, F.expr(f"coalesce(sum({row_size}), 0) AS n_bytes"))
    )
    return (
        F.broadcast(materialized)
        if observation.get["n_bytes"] <= BROADCAST_BYTES
        else materialized
    )


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose join key is in ``ids``."""
    included_ids = broadcast_if_small(ids.select(key))
    return df.join(included_ids, df[key] == included_ids[key], "semi")


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose join key is non-null and not in ``ids``."""
    excluded_ids = broadcast_if_small(ids.select(key))
    return df.where(df[key].isNotNull()).join(
        excluded_ids, df[key] == excluded_ids[key], "anti"
    )
