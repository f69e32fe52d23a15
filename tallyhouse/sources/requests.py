"""Read and parse the webhook request log, where each body should contain one invoice document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.cells import to_date_lenient
from tallyhouse.functions.days import month_of
from tallyhouse.functions.documents import (
    complete_document,
    document_header,
    document_item_count,
    document_items,
    document_key,
    parse_body,
)
from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.schemas import PAYLOAD_HEADER_FIELDS
from tallyhouse.sources.tables import (
    create_file_stream_reader,
    read_table,
    repartition_for_parsing,
)

REQUEST_SCHEMA = (
    "event_id long, received_at timestamp_ntz, headers string, path_params string, "
    "query_params string, body string, webhook_url string, execution_mode string"
)

DOCUMENT_COLUMNS = (
    "access_key",
    *PAYLOAD_HEADER_FIELDS,
    "issue_date",
    "issue_month",
    "n_items",
    "items",
)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log in batch mode, repartitioned for parsing if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, "webhook_requests"))


def stream_requests(
    spark: SparkSession,
    folder: str,
    file_format: str = "json",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream requests from a gateway's log directory."""
    reader = create_file_stream_reader(spark, REQUEST_SCHEMA, files_per_batch)
    return reader.load(str(folder), file_format, recursiveFileLookup=True)


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``status`` and the typed ``DOCUMENT_COLUMNS``, preserving all rows.

    The status is ``malformed`` if the body is not a single complete JSON object, ``no_key`` if it
    has no access key, and ``ok`` otherwise. The document columns are null unless the status is ``ok``.
    """
    # Wrap the parser in a generator so the optimizer does not inline it into every downstream filter.
    keyed_df = (
        requests_df.selectExpr(
            "*", f"explode(array({parse_body.sql('body')})) AS _parsed"
        )
        .withColumn("_document", complete_document("_parsed", "body"))
        .withColumn("access_key", document_key("_document"))
    )

    def if_accepted(expr: str) -> str:
        return f"if(access_key IS NULL, NULL, {expr})"

    parsed_df = derive_columns(
        keyed_df,
        status="if(access_key IS NOT NULL, 'ok', if(_document IS NULL, 'malformed', 'no_key'))",
        _header=if_accepted(document_header.sql("_document")),
    )
    issue_date = to_date_lenient.sql("_header.issued_at")
    derived_columns = alias_columns(
        issue_date=issue_date,
        issue_month=month_of(issue_date),
        n_items=if_accepted(document_item_count.sql("_document")),
        items=if_accepted(document_items.sql("_document")),
    )
    return parsed_df.select(
        *requests_df.columns, "status", "access_key", "_header.*", *derived_columns
    )


def filter_accepted_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed requests that contain an invoice."""
    return parsed_df.where("access_key IS NOT NULL")


def read_posted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the request log in batch mode, keeping requests that contain an invoice."""
    return filter_accepted_documents(parse_requests(read_requests(spark, data_dir)))


def rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the deduplicated requests that contain no invoice, with their status and raw body."""
    return parsed_df.where("access_key IS NULL").drop(*DOCUMENT_COLUMNS).distinct()


def clear_accepted_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out ``body`` for accepted requests before writing, since the typed columns duplicate it."""
    return derive_columns(parsed_df, body="if(access_key IS NULL, body, NULL)")
