"""Invoices and their items: flat lines, per-invoice subtotals and nested documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.cells import normalize_fiscal_code
from tallyhouse.functions.days import Period, month_of
from tallyhouse.functions.documents import invoice_json, invoice_struct, item_struct
from tallyhouse.functions.sql import SqlFunction, literal, alias_columns
from tallyhouse.operators.columns import (
    MissingColumnsError,
    derive_columns,
    require_columns,
    union_all,
)
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.upserts import latest_per_key
from tallyhouse.schemas import SALES_CFOPS, PAYLOAD_ITEMS
from tallyhouse.storage import materialize

# Marks the stored items that are bucketed like their invoices, and among which no key is hot.
IN_BUCKET = "in_bucket"


def get_latest_headers(
    records: DataFrame, order_by: Sequence[str] = ("header_seq",)
) -> DataFrame:
    """One header per non-null access key: the record loaded last."""
    keyed = records.where("access_key IS NOT NULL")
    if "issue_month" not in records.columns:
        return latest_per_key(keyed, ["access_key"], order_by)
    # Deriving the month afterwards keeps text out of the aggregate, so that it can use hashing.
    latest = latest_per_key(keyed.drop("issue_month"), ["access_key"], order_by)
    return derive_columns(latest, issue_month=month_of("issue_date"))


def keyless(records: DataFrame) -> DataFrame:
    """Records without an access key, which belong to no invoice."""
    return records.where("access_key IS NULL")


def find_orphan_items(
    items: DataFrame, headers: DataFrame, keys: Sequence[str] = ("access_key",)
) -> DataFrame:
    """Items that match no header record, with the ``reason``: ``no_key`` or ``no_header``.

    The orphaned keys are found and stored first. They are usually few, and then the wide item
    rows need no shuffle at all.
    """
    item_keys, header_keys = (
        rows.select(*keys).distinct() for rows in (items, headers)
    )
    orphaned = materialize(item_keys.join(header_keys, list(keys), "anti"))
    orphans = skew_safe_join(items, orphaned, keys, "semi", nulls_match=True)
    return derive_columns(
        orphans, reason="if(access_key IS NULL, 'no_key', 'no_header')"
    )


@SqlFunction
def has_code(column: str, codes: Sequence[str]) -> str:
    """Whether a normalised code is among ``codes``, which may be written with dots."""
    return f"{column} IN ({', '.join(normalize_fiscal_code.sql(literal(code)) for code in codes)})"


def filter_by_period(rows: DataFrame, period: Period | None) -> DataFrame:
    """Rows issued in the period, both ends included; all rows without a period."""
    if period is None:
        return rows
    require_columns(rows, ["issue_date"], "The invoice table")
    return rows.where(period.holds("issue_date"))


def _filter_by_code(
    rows: DataFrame, column: str, codes: Sequence[str] | None
) -> DataFrame:
    if not codes:
        return rows
    return require_columns(rows, [column], "The item table").where(
        has_code(column, codes)
    )


def filter_by_cfop(rows: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Rows with one of the fiscal operation codes; all rows without any codes."""
    return _filter_by_code(rows, "cfop", codes)


def filter_by_ncm(rows: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Rows with one of the product codes; all rows without any codes."""
    return _filter_by_code(rows, "ncm", codes)


def _join_invoices(rows: DataFrame, invoices: DataFrame, how: str) -> DataFrame:
    """Join bucket by bucket where the rows allow it, and else so that a hot key can be split."""
    if IN_BUCKET not in rows.columns:
        return skew_safe_join(rows, invoices, ["access_key"], how)
    crowded = skew_safe_join(
        rows.where(f"{IN_BUCKET} IS NOT TRUE"), invoices, ["access_key"], how
    )
    bucketed = rows.where(IN_BUCKET).join(invoices, "access_key", how)
    return crowded.unionByName(bucketed).drop(IN_BUCKET)


def filter_by_key(
    items: DataFrame, keys: DataFrame, how: str, *, keys_fit: bool = False
) -> DataFrame:
    """The items with (``semi``) or without (``anti``) one of the access ``keys``.

    Bucketed items are neither shuffled nor sorted. Their task holds only those of the keys that its
    bucket has, however many others there are. Finding those takes a second scan, which is spared if
    the ``keys_fit``, because each was counted as a row when the buckets were planned.
    """
    if IN_BUCKET not in items.columns:
        return skew_safe_join(items, keys, ["access_key"], how)
    crowded = skew_safe_join(
        items.where(f"{IN_BUCKET} IS NOT TRUE"), keys, ["access_key"], how
    )
    bucketed = items.where(IN_BUCKET)
    if not keys_fit:
        stored_keys = bucketed.select("access_key").distinct()
        keys = stored_keys.join(keys.hint("merge"), "access_key", "semi")
    return crowded.unionByName(
        bucketed.join(keys.hint("shuffle_hash"), "access_key", how)
    )


@dataclass(frozen=True)
class InvoiceTables:
    """Typed ``invoices``, one per access key, and typed ``items``.

    If they are ``split_by_month``, both carry the ``issue_month`` of the folder they lie in. Items
    that are marked ``IN_BUCKET`` are read from ``n_buckets`` buckets.
    """

    invoices: DataFrame
    items: DataFrame
    split_by_month: bool = False
    n_buckets: int | None = None

    def require(self, *columns: str) -> InvoiceTables:
        """Stop and name the columns that neither table has."""
        missing = set(columns) - {*self.invoices.columns, *self.items.columns}
        if missing:
            raise MissingColumnsError("The invoice data", missing)
        return self

    def narrow(
        self,
        period: Period | None = None,
        cfops: Sequence[str] | None = None,
        ncms: Sequence[str] | None = None,
    ) -> InvoiceTables:
        """Filter both tables ahead of an inner join, skipping the folders of other months."""
        invoices = filter_by_period(self.invoices, period)
        items = filter_by_ncm(filter_by_cfop(self.items, cfops), ncms)
        if period is not None and self.split_by_month:
            first, last = (month_of.sql(literal(day)) for day in period)
            months = f"issue_month >= {first} AND issue_month <= {last}"
            invoices = invoices.where(months)
            items = items.where(months)
        return replace(self, invoices=invoices, items=items)

    def lines(self, how: str = "left") -> DataFrame:
        """Every item with its invoice's columns; ``inner`` drops items without an invoice."""
        shared = set(self.items.columns) - {"access_key"}
        return _join_invoices(self.items, self.invoices.drop(*shared), how)

    def lines_and_bare_invoices(self) -> DataFrame:
        """The inner ``lines``, and a row for each invoice that has none.

        This is a right join, but one that can be split on the item side, where the hot keys are.
        """
        bare = self.invoices.join(
            self.items.select("access_key").distinct(), "access_key", "anti"
        )
        return union_all([self.lines("inner"), bare])

    def subtotals(
        self, *aggregates: Column, apart_by: Sequence[str] = (), how: str = "left"
    ) -> DataFrame:
        """Per access key: its ``line_total``, ``n_lines``, other aggregates and invoice columns.

        Where a result groups only by header columns, this beats ``lines``: the items shrink
        before the shuffle, no key is hot, and the join reuses both aggregates' partitioning. Item
        columns among ``apart_by`` split an invoice's row.
        """
        item_columns = [name for name in apart_by if name not in self.invoices.columns]
        sums = alias_columns(line_total="sum(line_amount)", n_lines="count(*)")
        item_columns += {IN_BUCKET} & set(self.items.columns)
        per_key = self.items.groupBy("access_key", *item_columns).agg(
            *sums, *aggregates
        )
        if item_columns:
            return _join_invoices(per_key, self.invoices, how)
        return per_key.join(self.invoices, "access_key", how)

    def sales(self, cfops: Sequence[str] = SALES_CFOPS) -> DataFrame:
        """The ``subtotals`` of sales lines, on invoices with a known issuer and date."""
        per_invoice = self.narrow(cfops=cfops).subtotals(how="inner")
        return per_invoice.where("issuer_tax_id IS NOT NULL AND issue_date IS NOT NULL")


def collect_items(items: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Each invoice's ``items`` as an array in file order, with repeats kept."""
    in_order = f"sort_array(collect_list(struct({order_by}, {item_struct.sql()} AS item))).item"
    return items.groupBy(*keys).agg(*alias_columns(items=in_order))


def nest_invoices(
    headers: DataFrame,
    items: DataFrame,
    keys: Sequence[str] = ("access_key",),
    order_by: str = "item_seq",
    *,
    matched: bool = False,
) -> DataFrame:
    """Add the nested ``document`` to every header record, with an empty array for no items.

    Items without a header, keyless ones among them, are dropped before any array is built. The
    only groups ever gathered are thus the documents that the result itself consists of. Items that
    were ``matched`` with these headers before need no second look at the keys.
    """
    if not matched:
        items = skew_safe_join(items, headers.select(*keys).distinct(), keys, "semi")
    # The arrays outweigh their headers, so a broadcast would only pass them through the driver.
    nested = skew_safe_join(
        headers, collect_items(items, keys, order_by).hint("merge"), keys
    )
    return derive_columns(
        nested, document=invoice_struct("coalesce(items, array())")
    ).drop("items")


def with_json_body(nested: DataFrame, *columns: str) -> DataFrame:
    """The chosen columns of nested invoices, with ``n_items`` and the JSON ``body``."""
    wire = alias_columns(
        n_items=f"bigint(size(document.{PAYLOAD_ITEMS}))", body=invoice_json("document")
    )
    return nested.select(*columns, *wire)
