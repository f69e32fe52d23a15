"""The published invoice tables: typed, with one header per key, partitioned by issue month."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import IN_BUCKET, InvoiceTables
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.month_changes import compare_months
from tallyhouse.operators.upserts import apply_changes, detect_changes
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.sinks.buckets import BucketPlan, BucketSpec
from tallyhouse.sinks.tables import Version, VersionedFolder, repartition_for_write
from tallyhouse.storage import NO_SUCCESS_FILE_OPTIONS, SharedPath, materialize

# ``None`` selects the partition of invoices without a date.
Months = Collection[str | None]

_MONTH_COLUMN = "issue_month"
_KEY_COLUMNS = ["access_key"]


def _in_months(months: Months) -> Column:
    months_sql = literal([month or "" for month in months])
    return F.expr(f"array_contains({months_sql}, coalesce({_MONTH_COLUMN}, ''))")


def _partition_dir_name(month: str | None) -> str:
    return f"{_MONTH_COLUMN}={month or '__HIVE_DEFAULT_PARTITION__'}"


class _MonthPartitionedTables(VersionedFolder):
    """Tables that are committed together. A version overwrites all or some month partitions.

    Each commit maps every live partition to the version folder that holds it, so a reader opens
    one commit file and never scans stale data, however often partitions were rewritten.
    """

    bucketed: Collection[str] = ()

    def _publish(
        self, tables: Mapping[str, DataFrame], months: Months | None, **metadata: Any
    ) -> None:
        manifest = {name: {} for name in tables}
        if months is not None and (previous := self.newest()):
            self._require_stored_columns(tables, previous)
            replaced = set(map(_partition_dir_name, months))
            for name, versions in previous.facts["live"].items():
                manifest[name] = {
                    month: version
                    for month, version in versions.items()
                    if month not in replaced
                }

        def write_table(name: str, folder: SharedPath) -> None:
            if name in self.bucketed:
                BucketSpec(*metadata["buckets"]).write_in_place(
                    tables[name], folder / name, [_MONTH_COLUMN]
                )
            else:
                writer = tables[name].write.options(**NO_SUCCESS_FILE_OPTIONS)
                writer.parquet(str(folder / name), partitionBy=_MONTH_COLUMN)
            partitions = [
                month
                for month in (folder / name).names()
                if month.startswith(_MONTH_COLUMN)
            ]
            manifest[name] |= dict.fromkeys(partitions, str(folder).rpartition("/")[2])

        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        with self.new_version(schemas=schemas, live=manifest, **metadata) as folder:
            run_concurrently(
                self.root.spark,
                *[partial(write_table, name, folder) for name in tables],
            )

    def _require_stored_columns(
        self, tables: Mapping[str, DataFrame], version: Version
    ) -> None:
        for name in tables.keys() & version.facts["schemas"].keys():
            schema = StructType.fromJson(version.facts["schemas"][name])
            stored_dtypes = {
                (field.name, field.dataType.simpleString()) for field in schema
            }
            if mismatched := sorted(
                {column for column, _ in stored_dtypes ^ set(tables[name].dtypes)}
            ):
                raise ValueError(
                    f"The {name} differ from those in {self.root} in {', '.join(mismatched)}. "
                    "Publish all months to change the columns."
                )

    def _read(self, name: str, version: Version, like: str | None = None) -> DataFrame:
        schema = StructType.fromJson(
            version.facts["schemas"][like or name]
        ).toNullable()
        root = self.root.qualified()
        locations = {
            month.partition("=")[2]: f"{root}/{version_dir}/{name}/{month}"
            for month, version_dir in version.facts["live"][name].items()
        }
        if name in self.bucketed:
            bucket_spec = BucketSpec(*version.facts["buckets"])
            df = bucket_spec.read_partitions(
                version.folder / name, schema, _MONTH_COLUMN, locations
            )
        else:
            # ``ignoreInvalidPartitionPaths`` lets one scan read partitions under different parents.
            reader = self.root.spark.read.options(
                basePath=root, ignoreInvalidPartitionPaths=True
            )
            df = reader.schema(schema).parquet(
                *locations.values() or [str(version.folder / name)]
            )
        return df.selectExpr(*schema.names)

    def headers(self) -> DataFrame:
        return self._read("headers", self.live_versions()[0])

    def superseded_folders(self) -> list[SharedPath]:
        """Return older versions with no live partition, and the stale partitions of the others."""
        latest = self.newest()
        manifest = latest.facts["live"] if latest else {}
        live_dirs = {
            self.root / v / name / month
            for name in manifest
            for month, v in manifest[name].items()
        }
        superseded = []
        for version_dir in super().superseded_folders():
            table_dirs = [version_dir / name for name in manifest]
            month_dirs = [
                table_dir / month
                for table_dir in table_dirs
                for month in table_dir.names()
            ]
            stale_dirs = [
                month_dir for month_dir in month_dirs if month_dir not in live_dirs
            ]
            superseded += [version_dir] if stale_dirs == month_dirs else stale_dirs
        return superseded


def add_month_to_items(tables: InvoiceTables, how: str = "inner") -> InvoiceTables:
    """Add the invoice's issue month to each item. A ``left`` join also keeps orphan items."""
    if tables.split_by_month:
        return tables
    invoice_months = tables.invoices.select("access_key", _MONTH_COLUMN)
    items = skew_safe_join(tables.items, invoice_months, _KEY_COLUMNS, how)
    return InvoiceTables(tables.invoices, items, split_by_month=True)


def _prepare_bucketed_items(
    tables: InvoiceTables, plan: BucketPlan, months: Months | None, how: str
) -> tuple[DataFrame, DataFrame | None]:
    """Add the issue month, and return the items ready for a bucketed write and any skewed items."""
    month_filter = "true" if months is None else _in_months(months)
    items, skewed_items = plan.divide(
        add_month_to_items(tables, how).items.where(month_filter)
    )
    if months is None and not tables.split_by_month:
        # Co-partition both sides so that one shuffle serves the join and the bucketed write.
        invoice_months = plan.deal(tables.invoices.select(*_KEY_COLUMNS, _MONTH_COLUMN))
        joined = plan.deal(plan.divide(tables.items)[0]).join(
            invoice_months, _KEY_COLUMNS, how
        )
        return joined.select(*items.columns), skewed_items
    if tables.n_buckets == plan.buckets.count and IN_BUCKET in items.columns:
        rebalanced = plan.buckets.gather(
            items.where(f"{IN_BUCKET} IS NOT TRUE"), [_MONTH_COLUMN]
        )
        return items.where(IN_BUCKET).union(rebalanced), skewed_items
    return plan.buckets.gather(items, [_MONTH_COLUMN]), skewed_items


class InvoiceStore(_MonthPartitionedTables):
    """A header table and an item table that are updated in one atomic commit.

    Items are partitioned by their invoice's month, and both tables are bucketed by access key so
    that they join without a shuffle. Items with skewed keys are stored separately, unbucketed, and
    use a shuffle join whose partitions Spark can split.
    """

    bucketed = ("headers", "items")

    def __init__(self, folder: SharedPath):
        super().__init__(folder / "invoice_store")

    def _items(self, version: Version) -> DataFrame:
        items = self._read("items", version).withColumn(IN_BUCKET, F.lit(True))
        if not version.facts["live"].get("crowded_items"):
            return items
        skewed_items = self._read("crowded_items", version, like="items")
        return items.union(skewed_items.withColumn(IN_BUCKET, F.lit(False)))

    def items(self) -> DataFrame:
        return self._items(self.live_versions()[0]).drop(IN_BUCKET)

    def read(self) -> InvoiceTables:
        version = self.live_versions()[0]
        n_buckets = BucketSpec(*version.facts["buckets"]).count
        return InvoiceTables(
            self._read("headers", version), self._items(version), True, n_buckets
        )

    def replace(
        self,
        tables: InvoiceTables,
        months: Months | None = None,
        sized_by: DataFrame | None = None,
        how: str = "inner",
        plan: BucketPlan | None = None,
    ) -> InvoiceTables:
        """Publish all months anew, or only these.

        If a correction moved an invoice, name both its old month and its new one. Single months
        must have the stored columns. The buckets are ``sized_by`` the items' keys, or by those of
        a table that holds at least these and is cheaper to read. A ``plan`` that was measured so
        before can serve again, for all months. Items that have no month yet need an invoice, unless
        ``how`` is ``left``.
        """
        previous = None if months is None else self.newest()
        if previous and plan:
            raise ValueError(
                "Single months keep the stored buckets, and cannot follow a new plan"
            )
        plan = plan or BucketPlan.measure(
            tables.items if sized_by is None else sized_by,
            "access_key",
            previous and BucketSpec(*previous.facts["buckets"]),
            present_count=tables.n_buckets,
        )
        headers = tables.invoices.where(
            "true" if months is None else _in_months(months)
        )
        items, skewed_items = _prepare_bucketed_items(tables, plan, months, how)
        outputs = {
            "headers": plan.buckets.gather(headers, [_MONTH_COLUMN]),
            "items": items.drop(IN_BUCKET),
        }
        if skewed_items is not None:
            outputs["crowded_items"] = repartition_for_write(
                skewed_items.drop(IN_BUCKET), [_MONTH_COLUMN]
            )
        self._publish(outputs, months, buckets=plan.buckets)
        return self.read()

    def refresh(self, tables: InvoiceTables) -> DataFrame:
        """Sync the store with ``tables``, overwriting only the months that changed, if any.

        Returns each ``issue_month`` with its ``action`` from ``compare_months``.
        """
        actions = materialize(
            compare_months(self.read() if self.exists() else None, tables)
        )
        action_by_month = dict(actions.collect())
        changed_months = [
            month for month, action in action_by_month.items() if action != "unchanged"
        ]
        if len(changed_months) == len(action_by_month):
            self.replace(tables)
        elif changed_months:
            self.replace(tables, changed_months)
        return actions


class MergedHeaders(_MonthPartitionedTables):
    """An invoice header table that posted headers are upserted into. Items are not rewritten."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder / "merged_headers")

    def start(self, headers: DataFrame, item_folder: SharedPath) -> None:
        """Write the initial headers, and record the data folder that holds their items."""
        initial_headers = repartition_for_write(
            derive_columns(headers, was_loaded="true"), [_MONTH_COLUMN]
        )
        self._publish(
            {"headers": initial_headers}, None, item_folder=item_folder.qualified()
        )

    def item_folder(self) -> str:
        return self.live_versions()[0].facts["item_folder"]

    def headers(self) -> DataFrame:
        return super().headers().drop("was_loaded")

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert headers, and return the full table with each row's ``action`` in this merge.

        An invoice without an update is ``kept``. One with an update, even an identical or stale
        one, is ``inserted`` if it first entered the table as a posted header and ``updated``
        otherwise, which makes the result idempotent. Only months with an actual change are
        rewritten, and their other rows need no shuffle as long as the changed keys can be broadcast.
        """
        existing = super().headers()
        observation = Observation()
        changes = derive_columns(
            detect_changes(existing, updates, _KEY_COLUMNS, ARRIVAL_ORDER),
            was_loaded="coalesce(stored.was_loaded, event_id IS NULL)",
        )
        changed_months_sql = (
            "collect_set(if(is_change AND {}, coalesce({}, ''), NULL))".format
        )
        metrics = alias_columns(
            gaining=changed_months_sql("true", _MONTH_COLUMN),
            losing=changed_months_sql("stored IS NOT NULL", f"stored.{_MONTH_COLUMN}"),
        )
        changes = materialize(changes.observe(observation, *metrics).drop("stored"))
        if months := {*observation.get["gaining"], *observation.get["losing"]}:
            merged = apply_changes(
                existing.where(_in_months(months)), changes, _KEY_COLUMNS
            )
            self._publish({"headers": merged}, months, item_folder=self.item_folder())
        actions = changes.selectExpr(
            *_KEY_COLUMNS, "if(was_loaded, 'updated', 'inserted') AS action"
        )
        return (
            self.headers().join(actions, _KEY_COLUMNS, "left").fillna("kept", "action")
        )
