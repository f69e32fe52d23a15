"""Parquet folders bucketed by a join key, so that Spark can join them without a shuffle.

Spark keeps bucketing metadata only in its catalog, but these folders do not depend on one. Each
reader registers them as an external table in its own session; dropping that table keeps the files.

A join cannot split a bucket across tasks, so rows with skewed keys are stored outside the buckets.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.storage import NO_SUCCESS_FILE_OPTIONS, SharedPath, materialize

# Each bucket is joined by one task. Smaller tables still get one bucket per core, unless tiny.
MOST_ROWS_PER_BUCKET = 4_000_000
LEAST_ROWS_PER_BUCKET = 100_000
# A task that joins and writes this many wide rows can sort them in memory.
_ROWS_PER_WRITER = 1_000_000
# Spark's own limit, ``spark.sql.sources.bucketing.maxBuckets``.
_MOST_BUCKETS = 100_000
# A key is skewed if its row count exceeds both this number and this fraction of an average bucket.
_CROWDED_ROWS, _CROWDED_SHARE = 2_000, 0.25


class BucketSpec(NamedTuple):
    """A bucket layout that tables can share. ``name`` distinguishes it from earlier layouts."""

    key: str
    count: int
    name: str

    def number(self) -> Column:
        """Return the bucket ID that Spark assigns to each row."""
        return F.expr(f"pmod(hash({self.key}), {self.count})")

    def gather(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Rebalance rows by partition columns and bucket ID."""
        with_bucket_id = df.withColumn("_bucket", self.number())
        return with_bucket_id.hint("rebalance", *partition_by, "_bucket").drop(
            "_bucket"
        )

    def write(
        self,
        df: DataFrame,
        folder: SharedPath,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write sorted files to a new folder, roughly one per partition and bucket."""
        self.write_in_place(
            self.gather(df, partition_by), folder, partition_by, **options
        )

    def write_in_place(
        self,
        df: DataFrame,
        folder: SharedPath,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write without a shuffle. Each task writes one file per partition and bucket it holds."""
        table = f"tallyhouse_{uuid.uuid4().hex}"
        writer = df.write.options(
            **NO_SUCCESS_FILE_OPTIONS, **options, path=folder.qualified()
        )
        writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            table, "parquet", partitionBy=list(partition_by) or None
        )
        df.sparkSession.sql(f"DROP TABLE {table}")

    def _describe(
        self, folder: SharedPath, schema: StructType, partition_clause: str = ""
    ) -> str:
        ddl = f"""({schema.toDDL()}) USING parquet {partition_clause}
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
            LOCATION {literal(folder.qualified())}"""
        table = (
            f"tallyhouse_{hashlib.sha256((self.name + ddl).encode()).hexdigest()[:32]}"
        )
        folder.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {ddl}")
        return table

    def read(self, folder: SharedPath, schema: StructType) -> DataFrame:
        return folder.spark.table(self._describe(folder, schema))

    def read_partitions(
        self,
        table_path: SharedPath,
        schema: StructType,
        column: str,
        locations: Mapping[str, str],
    ) -> DataFrame:
        """Read several partition folders in a single scan.

        ``locations`` maps partition values to fully qualified paths, and must not change for a
        given ``table_path``.
        """
        table = self._describe(table_path, schema, f"PARTITIONED BY ({column})")
        partitions = [
            f"PARTITION ({column} = {literal(value)}) LOCATION {literal(location)}"
            for value, location in locations.items()
        ]
        if partitions:
            table_path.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        return table_path.spark.table(table)


class BucketPlan(NamedTuple):
    """The bucket spec for a table of ``n_rows`` rows, and its skewed keys (``crowded``), if any."""

    buckets: BucketSpec
    crowded: DataFrame | None
    n_rows: int

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str,
        buckets: BucketSpec | None = None,
        most_rows: int | None = None,
        present_count: int | None = None,
    ) -> BucketPlan:
        """Build a plan from the row count per key.

        Unless ``buckets`` is given, buckets are sized to hold up to ``most_rows`` each. Data that
        is already bucketed keeps its bucket count, ``present_count``, until it outgrows it by 25%.
        """
        stats = Observation()
        metrics = alias_columns(
            n_rows="coalesce(sum(n), 0)", largest="coalesce(max(n), 0)"
        )
        key_counts = deduplicate_with_counts(df.select(key), "n").observe(
            stats, *metrics
        )
        frequent_keys = materialize(key_counts.where(f"n > {_CROWDED_ROWS}"))
        n_rows = stats.get["n_rows"]
        cores = df.sparkSession.sparkContext.defaultParallelism

        def estimate_bucket_count(row_count: int) -> int:
            min_buckets = math.ceil(row_count / (most_rows or MOST_ROWS_PER_BUCKET))
            return max(min_buckets, min(cores, row_count // LEAST_ROWS_PER_BUCKET + 1))

        if buckets is None:
            reuse_count = (
                present_count
                and estimate_bucket_count(n_rows * 4 // 5) <= present_count
            )
            n_buckets = present_count if reuse_count else estimate_bucket_count(n_rows)
            buckets = BucketSpec(key, min(n_buckets, _MOST_BUCKETS), uuid.uuid4().hex)
        skew_threshold = max(_CROWDED_ROWS, _CROWDED_SHARE * n_rows / buckets.count)
        skewed_keys = frequent_keys.where(f"n > {skew_threshold}").select(key)
        return cls(
            buckets,
            skewed_keys if stats.get["largest"] > skew_threshold else None,
            n_rows,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the key so that each task holds one bucket, or part of one.

        DataFrames co-partitioned this way can be joined and written without another shuffle.
        """
        tasks_per_bucket = max(
            1, math.ceil(self.n_rows / self.buckets.count / _ROWS_PER_WRITER)
        )
        return df.repartition(tasks_per_bucket * self.buckets.count, self.buckets.key)

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into the rows to bucket and the rows with skewed keys (``None`` without skew)."""
        if self.crowded is None:
            return df, None
        join_keys = [self.buckets.key]
        return (
            skew_safe_join(df, self.crowded, join_keys, "anti", nulls_match=True),
            skew_safe_join(df, self.crowded, join_keys, "semi", nulls_match=True),
        )
