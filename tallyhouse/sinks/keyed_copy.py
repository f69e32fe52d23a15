"""A persistent copy of a static table, laid out for key lookups from micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sinks.buckets import BucketPlan, BucketSpec
from tallyhouse.sinks.tables import VersionedFolder
from tallyhouse.storage import SharedPath

ROWS_PER_BUCKET = 250_000
# Parquet skips whole pages of a sorted file, so small pages make key lookups cheap. Each scanned
# row is compared with every pushed-down key, so above this many keys whole buckets are cheaper.
_SMALL_PAGES = {"parquet.page.row.count.limit": "500"}
_KEYS_PER_FILTER = 256
# Spark evaluates this once per file, and again for each row of the files that it opens.
_BUCKET_OF_FILE = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)


class BucketedLookupTable(VersionedFolder):
    """A lookup table that stores the rows with a non-null key in small sorted buckets.

    A batch reads at most one bucket per key and never shuffles the lookup table. The table is
    rebuilt only if the source ``revision`` is unknown, or the revision, schema or key has changed.
    """

    def __init__(
        self, root: SharedPath, df: DataFrame, key: str, revision: str | None = None
    ):
        super().__init__(root)
        source = [revision, df.schema.simpleString(), key]
        latest = self.newest()
        if revision is None or latest is None or latest.facts["source"] != source:
            self._copy(df.where(F.col(key).isNotNull()), key, source)
        folder, metadata = self.newest()
        self.key = key
        self._buckets = BucketSpec(*metadata["buckets"])
        self.bucketed = self._buckets.read(folder / "buckets", df.schema.toNullable())
        reader = root.spark.read.schema(df.schema)
        self._crowded = (
            reader.parquet(str(folder / "crowded")) if metadata["crowded"] else None
        )

    def _copy(self, df: DataFrame, key: str, source: list) -> None:
        plan = BucketPlan.measure(df, key, most_rows=ROWS_PER_BUCKET)
        non_skewed_df, skewed_df = plan.divide(df)
        metadata = {
            "source": source,
            "buckets": plan.buckets,
            "crowded": skewed_df is not None,
        }
        with self.new_version(**metadata) as folder:
            plan.buckets.write(non_skewed_df, folder / "buckets", **_SMALL_PAGES)
            if skewed_df is not None:
                sorted_df = skewed_df.hint("rebalance", key).sortWithinPartitions(key)
                sorted_df.write.parquet(str(folder / "crowded"))

    def _pushed_filters(self, keys: DataFrame) -> tuple[str, str]:
        """Return the bucket-pruning and page-skipping predicates for ``keys``."""
        hex_keys = keys.select(
            self._buckets.number(), F.hex(F.col(self.key).cast("string"))
        )
        first_keys = hex_keys.sort(*hex_keys).limit(_KEYS_PER_FILTER + 1).collect()
        if len(first_keys) > _KEYS_PER_FILTER:
            bucket_rows, predicates = keys.select(
                self._buckets.number()
            ).distinct().collect(), ["true"]
        else:
            # Use equality predicates: Parquet would check only the min and max of an IN list.
            key_type = keys.schema[self.key].dataType.simpleString()
            bucket_rows = first_keys
            predicates = [
                f"{self.key} = CAST(string(X'{hex_key}') AS {key_type})"
                for _, hex_key in first_keys
            ]
        bucket_ids = {str(row[0]) for row in bucket_rows}
        bucket_filter = f"{_BUCKET_OF_FILE} IN ({', '.join(bucket_ids) or 'NULL'})"
        can_prune = len(bucket_ids) < self._buckets.count
        return bucket_filter if can_prune else "true", " OR ".join(
            ["false", *predicates]
        )

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the batch. The batch is evaluated several times."""
        keys = batch_df.select(self.key).dropna().distinct()
        bucket_filter, page_filter = self._pushed_filters(keys)
        # Force a co-partitioned sort-merge join. Otherwise Spark either underestimates the keys and
        # broadcasts them via the driver, or shuffles the lookup table to match ``distinct``.
        partitioned_keys = keys.repartition(self._buckets.count, self.key).hint("merge")
        matches = (
            self.bucketed.where(bucket_filter)
            .where(page_filter)
            .join(partitioned_keys, self.key, "semi")
        )
        if self._crowded is None:
            return matches
        skewed_matches = skew_safe_join(
            self._crowded.where(page_filter), keys.hint("merge"), [self.key], "semi"
        )
        return matches.unionByName(skewed_matches)
