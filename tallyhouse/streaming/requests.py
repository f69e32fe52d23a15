"""Streaming jobs over the webhook request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.execution import run_concurrently
from tallyhouse.functions.days import hour_of
from tallyhouse.functions.documents import items_total
from tallyhouse.functions.money import sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.totals import invoice_total_aggs
from tallyhouse.schemas import ARRIVAL_ORDER, PAYLOAD_HEADER_FIELDS
from tallyhouse.sinks.tables import Table, UpsertTable
from tallyhouse.sources.requests import (
    REQUEST_SCHEMA,
    filter_accepted_documents,
    parse_requests,
    clear_accepted_bodies,
)
from tallyhouse.sources.tables import repartition_for_parsing
from tallyhouse.storage import SharedPath, materialized
from tallyhouse.streaming.job import StreamingJob
from tallyhouse.streaming.state import StatefulUpsertTable, reduce_by_key, is_replay


def _parse_request_stream(stream: DataFrame) -> DataFrame:
    return parse_requests(repartition_for_parsing(stream))


class RequestIngest(StreamingJob):
    """Append one typed row per event to ``log``. Only rejected requests keep their raw body."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.log = Table(folder / "log")

    def prepare(self, stream: DataFrame) -> DataFrame:
        log_df = clear_accepted_bodies(_parse_request_stream(stream)).select(
            "event_id",
            "received_at",
            "status",
            "access_key",
            "issue_date",
            "issuer_tax_id",
            "invoice_amount",
            "n_items",
            "body",
        )
        self.log.create(log_df.schema)
        return log_df.dropDuplicates(["event_id"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not is_replay(self.log, batch, batch_id):
            self.log.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.log.read().drop("body")


class RequestUpsert(StreamingJob):
    """Upsert the latest raw request for each exact value of the ``match_on`` column.

    Null keys never match each other, so those requests are deduplicated by event ID instead.
    """

    def __init__(self, folder: SharedPath, match_on: str = "headers"):
        super().__init__(folder)
        self.columns = StructType.fromDDL(REQUEST_SCHEMA).names
        if match_on not in self.columns:
            raise ValueError(
                f"Cannot match on {match_on}; choose one of {self.columns}"
            )
        self.match_on = match_on
        keys = [match_on, "lone_event"]
        self.requests = StatefulUpsertTable(
            folder / "requests", self.checkpoint, keys, ARRIVAL_ORDER
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fallback_key_expr = f"if({self.match_on} IS NULL, event_id, NULL) AS lone_event"
        keyed_df = stream.selectExpr(*self.columns, fallback_key_expr)
        self.requests.create(keyed_df.schema)
        return self.requests.follow(keyed_df)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not is_replay(self.requests, batch, batch_id):
            self.requests.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.requests.current().select(*self.columns)


class InvoiceUpsert(StreamingJob):
    """Upsert each invoice's latest document and items, storing rejected requests separately."""

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        keys = ["access_key"]
        self.invoices = StatefulUpsertTable(
            folder / "invoices", self.checkpoint, keys, ARRIVAL_ORDER
        )
        self.rejected = UpsertTable(
            folder / "rejected_requests", ["event_id"], ["received_at"]
        )

    @staticmethod
    def _divide(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        rejected_df = df.where("access_key IS NULL").select("rejected.*")
        return filter_accepted_documents(df).drop("lone_event", "rejected"), rejected_df

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Rejected requests share the state store, keyed by event ID, so bodies are parsed once.
        parsed_df = _parse_request_stream(stream).selectExpr(
            "access_key",
            "event_id",
            "received_at",
            *PAYLOAD_HEADER_FIELDS,
            "n_items",
            f"{items_total.sql('items')} AS item_total",
            "items",
            "if(access_key IS NULL, event_id, NULL) AS lone_event",
            f"if(access_key IS NULL, struct({', '.join(stream.columns)}, status), NULL) rejected",
        )
        for table, table_df in zip(
            (self.invoices, self.rejected), self._divide(parsed_df)
        ):
            table.create(table_df.schema)
        return self.invoices.follow(parsed_df, "lone_event")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(batch, self.folder.spark) as latest_df:
            invoices_df, rejected_df = self._divide(latest_df)
            run_concurrently(
                self.folder.spark,
                lambda: self.invoices.append(invoices_df, batch_id),
                lambda: self.rejected.append(rejected_df, batch_id),
            )

    def result(self) -> DataFrame:
        return filter_accepted_documents(self.invoices.current()).drop("items")


class IssuerTotals(StreamingJob):
    """Maintain monthly totals per issuer over the latest document of each invoice.

    The state tracks each invoice's contribution, so a correction can retract the old amount. Each
    batch appends its net deltas to ``totals``. Fully retracted groups are omitted from the result.
    """

    _GROUP = ("issuer_tax_id", "issue_month")

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.totals = Table(folder / "totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        documents_df = filter_accepted_documents(_parse_request_stream(stream))
        amounts_df = documents_df.select(*self._GROUP, "invoice_amount")
        self.totals.create(
            amounts_df.groupBy(*self._GROUP).agg(*invoice_total_aggs()).schema
        )

        # Prefix each serialized document with a fixed-width arrival key, so max picks the latest.
        arrival_micros = (
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
        )
        to_sortable_hex = "lpad(coalesce(hex({} ^ shiftleft(1L, 63)), ''), 16)".format
        json_expr = f"to_json(struct({', '.join(amounts_df.columns)}))"
        value_expr = f"{to_sortable_hex(arrival_micros)} || {to_sortable_hex('event_id')} || {json_expr}"
        schema_ddl = literal(amounts_df.schema.toDDL())
        return (
            reduce_by_key(documents_df, "access_key", value_expr, max)
            .selectExpr("stack(2, after, 1, before, -1) AS (text, n_invoices)")
            .where("text IS NOT NULL")
            .selectExpr(
                "n_invoices",
                f"inline(array(from_json(substr(text, 33), {schema_ddl})))",
            )
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        aggs = alias_columns(
            n_invoices="sum(n_invoices)", invoice_total=sum_money("invoice_total")
        )
        return df.groupBy(*self._GROUP).agg(*aggs)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not is_replay(self.totals, batch, batch_id):
            deltas_df = derive_columns(
                batch, invoice_total="n_invoices * invoice_amount"
            )
            self.totals.append(self._summed(deltas_df), batch_id)

    def result(self) -> DataFrame:
        return self._summed(self.totals.read()).where("n_invoices > 0")


class FeedHealth(StreamingJob):
    """Maintain hourly counts of requests, rejections, distinct invoices and repeated invoices.

    Distinct counts are not additive, but first occurrences are. The stream deduplicates events, and
    invoices within each hour, and each batch adds the remaining rows to the small ``hours`` table.
    """

    _COUNTS = ("n_requests", "n_rejected", "n_invoices", "n_repeats")

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.hours = Table(folder / "hours")

    def prepare(self, stream: DataFrame) -> DataFrame:
        schema_ddl = ", ".join(
            ["hour_start timestamp_ntz", *[f"{name} long" for name in self._COUNTS]]
        )
        self.hours.create(StructType.fromDDL(schema_ddl))
        stack_expr = "stack(2, true, event_id, NULL, false, NULL, access_key) AS (is_event, event, key)"
        return (
            _parse_request_stream(stream)
            .selectExpr(
                f"{hour_of.sql('received_at')} hour_start",
                "status = 'ok' accepted",
                stack_expr,
            )
            .where("is_event OR accepted")
            .dropDuplicates(["hour_start", "event", "key"])
            .selectExpr(
                "hour_start",
                "bigint(is_event) AS n_requests",
                "bigint(NOT accepted) AS n_rejected",
                "bigint(NOT is_event) AS n_invoices",
                "if(is_event, bigint(accepted), -1) AS n_repeats",
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not is_replay(self.hours, batch, batch_id):
            aggs = alias_columns(**{name: f"sum({name})" for name in self._COUNTS})
            combined_df = self.hours.read().unionByName(batch)
            self.hours.replace(combined_df.groupBy("hour_start").agg(*aggs), batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
