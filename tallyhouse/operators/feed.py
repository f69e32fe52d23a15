"""Upsert posted invoice documents into the stored tables and reconcile the two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.documents import invoice_json, invoice_struct, wire_items
from tallyhouse.functions.money import as_total, sum_money
from tallyhouse.functions.sql import alias_columns
from tallyhouse.functions.text import labels_that_apply
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.invoices import InvoiceTables, filter_by_key, with_json_body
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.ordering import (
    OrderedGroups,
    block_lead,
    group_sum,
    number_in_sequence,
    block_lag,
    running_sum,
)
from tallyhouse.operators.upserts import detect_changes, latest_per_key
from tallyhouse.schemas import ARRIVAL_ORDER, PAYLOAD_HEADER_FIELDS, PAYLOAD_ITEM_FIELDS

# Sequence numbers of posted headers and items start here, so they sort after all loaded records.
_POSTED_SEQ_OFFSET = 2**62
_MERGED_COLUMNS = (
    "access_key",
    *PAYLOAD_HEADER_FIELDS,
    "issue_date",
    "issue_month",
    "header_seq",
    *ARRIVAL_ORDER,
)


def get_latest_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the most recently received document for each access key."""
    projected = documents.select("access_key", *ARRIVAL_ORDER, *columns)
    return latest_per_key(projected, ["access_key"], ARRIVAL_ORDER)


def to_merge_target(invoices: DataFrame) -> DataFrame:
    """Align loaded invoices to the ``extract_posted_headers`` schema, with null event metadata."""
    aligned = derive_columns(
        invoices, event_id="bigint(NULL)", received_at="CAST(NULL AS TIMESTAMP_NTZ)"
    )
    return aligned.select(*_MERGED_COLUMNS)


def extract_posted_headers(documents: DataFrame) -> DataFrame:
    """Extract each document's header, with a ``header_seq`` that sorts after all loaded headers."""
    sequenced = derive_columns(
        documents, header_seq=f"try_add({_POSTED_SEQ_OFFSET}, event_id)"
    )
    return sequenced.select(*_MERGED_COLUMNS)


def serialize_posted_documents(documents: DataFrame) -> DataFrame:
    """Serialize each invoice's latest document to the same JSON ``body`` as an equal loaded invoice."""
    latest_documents = get_latest_documents(documents, *PAYLOAD_HEADER_FIELDS, "items")
    nested = derive_columns(
        latest_documents, document=invoice_struct(wire_items.sql("items"))
    )
    return with_json_body(nested, "access_key")


def classify_merge_effects(invoices: DataFrame, posted_headers: DataFrame) -> DataFrame:
    """Classify the effect of merging each invoice's latest posted header.

    ``posted_headers`` is the output of ``extract_posted_headers`` and is scanned twice. The
    ``effect`` is ``new``, ``same``, ``changed``, or ``outdated`` if a later post is already merged.
    ``amount_change`` is the net change in the invoiced total, treating null amounts as 0.
    """
    compare_columns = [
        "access_key",
        *PAYLOAD_HEADER_FIELDS,
        "issue_month",
        *ARRIVAL_ORDER,
    ]
    target = invoices.select(
        *[name for name in compare_columns if name in invoices.columns]
    )
    changes = detect_changes(
        target, posted_headers.select(*compare_columns), ["access_key"], ARRIVAL_ORDER
    )
    differs = "stored IS NOT NULL AND {0} IS DISTINCT FROM stored.{0}".format
    changed_fields = labels_that_apply(
        {name: differs(name) for name in PAYLOAD_HEADER_FIELDS}
    )
    amount_delta = "coalesce(invoice_amount, 0) - coalesce(stored.invoice_amount, 0)"
    output_columns = alias_columns(
        effect="""CASE
            WHEN stored IS NULL THEN 'new'
            WHEN changed_fields = '' THEN 'same'
            WHEN is_change THEN 'changed'
            ELSE 'outdated'
        END""",
        changed_fields="changed_fields",
        stored_month="stored.issue_month",
        posted_month="issue_month",
        amount_change=as_total(f"if(is_change, {amount_delta}, 0)"),
    )
    return derive_columns(changes, changed_fields=changed_fields).select(
        "access_key", "event_id", *output_columns
    )


def upsert_documents(
    tables: InvoiceTables, latest_documents: DataFrame, *, keys_fit: bool = False
) -> InvoiceTables:
    """Upsert the latest documents, replacing the header and all items of existing invoices.

    Documents have no CFOP, NCM or category codes. A posted item inherits them from the first loaded
    item with the same key and description, or gets nulls. ``tables`` must be split by month, and
    both inputs are scanned several times. Set ``keys_fit`` if the buckets were sized from
    ``select_item_keys``, so that the posted keys fit in them.
    """
    posted_keys = latest_documents.select("access_key")
    join_keys = ["access_key", "description"]
    code_columns = [
        name for name in ("cfop", "ncm", "category") if name in tables.items.columns
    ]
    replaced_items = filter_by_key(tables.items, posted_keys, "semi", keys_fit=keys_fit)
    first_codes = alias_columns(
        codes=f"min_by(struct({', '.join(code_columns)}), item_seq)"
    )
    code_lookup = replaced_items.groupBy(*join_keys).agg(*first_codes)
    posted_items = latest_documents.selectExpr(
        "access_key", "issue_month", "inline(items)"
    ).selectExpr(
        "*", f"{_POSTED_SEQ_OFFSET} + monotonically_increasing_id() AS item_seq"
    )
    enriched_items = skew_safe_join(posted_items, code_lookup, join_keys).select(
        *posted_items.columns, "codes.*"
    )
    headers = extract_posted_headers(latest_documents).drop(*ARRIVAL_ORDER)
    return InvoiceTables(
        union_all([tables.invoices.join(posted_keys, "access_key", "anti"), headers]),
        union_all(
            [
                filter_by_key(tables.items, posted_keys, "anti", keys_fit=keys_fit),
                enriched_items,
            ]
        ),
        split_by_month=True,
        n_buckets=tables.n_buckets,
    )


def select_item_keys(tables: InvoiceTables, latest_documents: DataFrame) -> DataFrame:
    """Return the access key of every loaded or posted item, and of each document with no items."""
    posted_items = latest_documents.selectExpr("access_key", "explode_outer(items)")
    return tables.items.select("access_key").union(posted_items.select("access_key"))


def upsert_items(items: DataFrame, latest_documents: DataFrame) -> DataFrame:
    """Replace all stored items of each posted invoice with the ``items`` of its latest document.

    ``item_no`` numbers an invoice's items from 1. Items with a null key are dropped.
    """
    posted_items = latest_documents.selectExpr(
        "access_key", "posexplode(items) AS (place, item)"
    ).selectExpr("access_key", "place + 1 AS item_no", "item.*", "'posted' AS origin")
    keyed_items = items.where("access_key IS NOT NULL")
    unchanged_items = skew_safe_join(
        keyed_items, latest_documents.select("access_key"), ["access_key"], "anti"
    )
    stored_items = number_in_sequence(
        unchanged_items, "access_key", "item_seq", "item_no"
    ).selectExpr(
        "access_key",
        "int(item_no) AS item_no",
        *PAYLOAD_ITEM_FIELDS,
        "'stored' AS origin",
    )
    return stored_items.unionByName(posted_items)


def build_version_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of identical documents for an invoice.

    Each document is reduced to a SHA-256 digest of its typed values before any shuffle.
    """
    content_json = invoice_json.sql(
        f"struct({', '.join(PAYLOAD_HEADER_FIELDS)}, items)"
    )
    digest = f"unhex(sha2({content_json}, 256)) AS content"
    posts = documents.selectExpr(
        "access_key", *ARRIVAL_ORDER, digest, "invoice_amount", "n_items"
    )
    versions = (
        OrderedGroups.of(posts.distinct(), ["access_key"], ARRIVAL_ORDER)
        .with_columns(
            before=block_lag("content"), post_no=running_sum("1"), n_all=group_sum("1")
        )
        .where("content IS DISTINCT FROM before")
        .with_columns(
            version_no=running_sum("1"),
            after=block_lead("struct(received_at, post_no)"),
        )
    )
    return versions.rows.selectExpr(
        "access_key",
        "int(version_no) AS version_no",
        "event_id",
        "received_at AS valid_from",
        "after.received_at AS valid_to",
        "coalesce(after.post_no, n_all + 1) - post_no AS n_posts",
        "invoice_amount",
        "n_items",
    )


def compute_feed_coverage(invoices: DataFrame, documents: DataFrame) -> DataFrame:
    """Count and total invoices per issuer and status: stored only, posted only, same or other amount."""

    def nest_as(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "access_key", f"struct(issuer_tax_id, invoice_amount) AS {alias}"
        )

    latest_documents = get_latest_documents(
        documents, "issuer_tax_id", "invoice_amount"
    )
    compared = derive_columns(
        nest_as(invoices, "loaded").join(
            nest_as(latest_documents, "posted"), "access_key", "full"
        ),
        issuer_tax_id="coalesce(loaded, posted).issuer_tax_id",
        status="""CASE
            WHEN posted IS NULL THEN 'not_posted'
            WHEN loaded IS NULL THEN 'not_stored'
            WHEN loaded.invoice_amount <=> posted.invoice_amount THEN 'same_amount'
            ELSE 'other_amount'
        END""",
    )
    aggregates = alias_columns(
        n_invoices="count(*)",
        stored_total=sum_money("loaded.invoice_amount"),
        posted_total=sum_money("posted.invoice_amount"),
    )
    return compared.groupBy("issuer_tax_id", "status").agg(*aggregates)
